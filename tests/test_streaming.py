"""Test that streams reach the same state regardless of micro-batch boundaries or failures."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farebox import Store
from farebox.jobs.requests import outcome_table, rejected_requests_table
from farebox.operators import billing, journeys, subscriptions
from farebox.streaming import gates, requests
from farebox.streaming.inbox import run_file_stream
from tests.clerk import ReferenceModel, find
from tests.crowded import generate_skewed_exports
from tests.support import (
    get_arrow_schema,
    assert_same_rows,
    read_exports,
    rows,
    write_exports,
)
from tests.village import TODAY


class FlakyStore(Store):
    """Store that fails after its second commit, forcing Spark to replay a committed micro-batch."""

    def commit(self, *args, **kwargs):
        super().commit(*args, **kwargs)
        if self.version == 2:
            raise OSError("connection lost")


class StreamingHarness:
    """Runs a streaming job and a reference model initialized from the same skewed exports."""

    def __init__(self, spark, folder):
        self.folder = folder
        exports_dir = write_exports(folder / "exports", generate_skewed_exports(seed=8))
        self.given = read_exports(exports_dir)
        self.clerk = ReferenceModel(self.given, TODAY)
        self.store = FlakyStore(spark, folder / "store", exports_dir)

    def deliver(self, job, export_name, records):
        input_dir = self.folder / "inbox"
        input_dir.mkdir(exist_ok=True)
        file_path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records, get_arrow_schema(export_name)), file_path
        )
        run_file_stream(
            self.store,
            job,
            export_name,
            str(input_dir),
            str(self.folder / "checkpoint"),
            True,
            2,
        )

    def run_with_a_failure(self, job, export_name, records):
        batch_size = len(records) // 3
        self.deliver(job, export_name, records[:batch_size])
        with pytest.raises(StreamingQueryException, match="connection lost"):
            self.deliver(job, export_name, records[batch_size : 2 * batch_size])
        self.store = Store(self.store.spark, self.folder / "store")
        self.deliver(job, export_name, records[2 * batch_size :])

    def check_table(self, name, expected_records):
        stored_df = self.store.read(name).drop("start_month", "end_month").distinct()
        assert_same_rows(
            rows(stored_df),
            [tuple(map(row.get, stored_df.columns)) for row in expected_records],
        )

    def check_outcomes(self, operator, expected):
        outcomes_df = self.store.read(outcome_table(operator))
        rejected_df = self.store.read(rejected_requests_table(operator))
        assert_same_rows(rows(outcomes_df, "seq", "outcome"), expected)
        expected_rejections = rows(
            outcomes_df.where("outcome <> 'ok'"), "seq", "reason"
        )
        assert_same_rows(rows(rejected_df, "seq", "reason"), expected_rejections)

    def check_like_clerk(self, job, operator):
        sorted_requests = sorted(
            self.clerk.requests, key=lambda request: request["seq"]
        )
        self.run_with_a_failure(job, "requests", sorted_requests)
        model_results = self.clerk.answer_all(*operator.kinds)
        self.check_outcomes(
            operator, [(result["seq"], result["outcome"]) for result in model_results]
        )

    def run_gates_and_repeat_everything(self, job):
        self.run_with_a_failure(job, "journeys", self.given["journeys"][::-1])
        version = self.store.version
        self.deliver(job, "journeys", self.given["journeys"])
        assert self.store.version == version + 1
        assert "RocksDB" in Path(self.folder, "checkpoint/offsets/0").read_text()


def journeys_are_neither_lost_nor_admitted_twice(trial):
    trial.check_like_clerk(requests.admit_journeys, journeys.ingest_journeys)
    trial.check_table("journey", trial.clerk.journeys)


def status_changes_are_neither_lost_nor_logged_twice(trial):
    trial.check_like_clerk(
        requests.track_statuses, subscriptions.set_subscription_status
    )
    trial.check_table("subscription", trial.clerk.subscriptions)
    history_df = trial.store.read("subscription_status_history").drop("archive_id")
    assert_same_rows(rows(history_df), trial.clerk.status_history)


def payments_may_come_in_any_order_and_unmatched_ones_are_kept(trial):
    trial.run_with_a_failure(
        requests.record_payments, "requests", trial.given["requests"]
    )
    expected = []
    for payment in (
        request for request in trial.clerk.requests if request["kind"] == "pay_bill"
    ):
        payer = find(trial.clerk.travelers, email=payment["email"])
        bill = payer and trial.clerk.bill_of(payer["id"], payment)
        if is_matched := bool(bill and bill["amount"]):
            bill["is_paid"] = True
        expected.append((payment["seq"], "ok" if is_matched else "rejected"))
    trial.check_outcomes(billing.record_payments, expected)
    trial.check_table("billing", trial.clerk.bills)


def station_traffic_ignores_late_repeats(trial):
    trial.run_gates_and_repeat_everything(gates.count_station_traffic)
    hourly_counts = defaultdict(Counter)
    for journey in trial.clerk.journeys:
        for endpoint in ("start", "end"):
            station = journey[f"{endpoint}_station"]
            event_time = journey[f"{endpoint}_time"]
            if event_time and find(trial.clerk.stations, id=station):
                hourly_counts[station, event_time.replace(minute=0)][endpoint] += 1
    expected = [
        (*key, counts["start"], counts["end"]) for key, counts in hourly_counts.items()
    ]
    assert_same_rows(rows(trial.store.read(gates.STATION_TRAFFIC)), expected)


def ride_charges_ignore_late_repeats(trial):
    trial.run_gates_and_repeat_everything(gates.track_ride_charges)
    start_times, expected = defaultdict(list), []
    for journey in trial.clerk.journeys:
        if find(trial.clerk.travelers, id=journey["traveler_id"]):
            month = journey["start_time"].date().replace(day=1)
            start_times[journey["traveler_id"], month].append(journey["start_time"])
    for (traveler_id, month), times in start_times.items():
        bill = trial.clerk.bill_of(
            traveler_id, {"bill_year": month.year, "bill_month": month.month}
        )
        expected.append(
            (traveler_id, month, len(times), 10.0 * len(times), max(times), bool(bill))
        )
    assert_same_rows(rows(trial.store.read(gates.RIDE_CHARGE)), expected)


STREAM_SCENARIOS = [
    journeys_are_neither_lost_nor_admitted_twice,
    status_changes_are_neither_lost_nor_logged_twice,
    payments_may_come_in_any_order_and_unmatched_ones_are_kept,
    station_traffic_ignores_late_repeats,
    ride_charges_ignore_late_repeats,
]


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("streams")
    return side_by_side(
        test_stream,
        lambda scenario: scenario(StreamingHarness(spark, root / scenario.__name__)),
    )


@pytest.mark.parametrize(
    "case",
    [(scenario,) for scenario in STREAM_SCENARIOS],
    ids=lambda case: case[0].__name__,
)
def test_stream(checks, case):
    checks[case].result()
