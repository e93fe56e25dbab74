"""A batch has the outcomes, and leaves the tables, of its requests taken one at a time."""

from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from farebox import Exports, Store
from farebox.jobs.billing import close_month
from farebox.jobs.requests import (
    ROLLOUT_OPERATORS,
    WRITE_OPERATORS,
    apply_requests,
    network_rollout,
    outcome_table,
    rejected_requests_table,
    replay_request_log,
)
from farebox.operators import journeys
from farebox.operators.batches import filter_by_kind
from farebox.queries import expected_sql
from farebox.sources.exports import tables_to_exports
from tests.clerk import ReferenceModel
from tests.crowded import generate_skewed_exports
from tests.support import assert_same_rows, read_exports, rows, write_exports

TODAY = date(2024, 3, 1)

# Each operator with the details of its outcomes to compare, and the exports that it changes.
OPERATORS = {
    "ingest_travelers": ("traveler_id", "travelers"),
    "ingest_offers": ("", "offers"),
    "set_offer_prices": ("old_price", "offers"),
    "ingest_subscriptions": ("traveler_id subscription_id", "subscriptions"),
    "set_subscription_status": ("old_status", "subscriptions"),
    "subscription_lifecycle": ("subscription_id", "subscriptions"),
    "ingest_services": ("service_id", "services"),
    "set_service_discounts": ("old_discount", "services"),
    "ingest_contracts": ("login contract_id", "staff_contracts travelers"),
    "close_contracts": ("traveler_id closed", "staff_contracts"),
    "staff_lifecycle": ("login contract_id", "staff_contracts travelers"),
    "set_employee_emails": ("traveler_id old_email", "travelers"),
    "ingest_journeys": ("traveler_id journey_id", "journeys"),
    "billing_backfill": ("new_bills total", "bills"),
    "issue_bills": ("bill_id amount discount", "bills"),
    "settle_bills": ("bill_id amount", "bills"),
}
WITHOUT_SQL = sorted(OPERATORS.keys() - expected_sql().keys())


class DifferentialHarness:
    """A store and a clerk that start from the same exports."""

    def __init__(self, spark, folder, root):
        self.store = Store(spark, root, over=str(folder))
        self.backlog = Exports(spark, folder)["requests"]
        self.clerk = ReferenceModel(read_exports(folder), TODAY)

    def check_outcomes(self, outcomes, answers, details=""):
        columns = ["seq", "kind", "outcome", *details.split()]
        expected = [tuple(answer[column] for column in columns) for answer in answers]
        assert_same_rows(rows(outcomes, *columns), expected, "outcomes")

    def check_tables(self, names=None):
        tables = self.store.tables()
        for name, frame in tables_to_exports(tables).items():
            if names is None or name in names.split():
                expected = [
                    tuple(map(row.get, frame.columns))
                    for row in getattr(self.clerk, name)
                ]
                actual = rows(frame.distinct() if name == "journeys" else frame)
                assert_same_rows(actual, expected, name)
        prices = tables.offer_price_history
        statuses = tables.subscription_status_history
        assert_same_rows(rows(prices.drop("archive_id")), self.clerk.price_history)
        assert_same_rows(rows(statuses.drop("archive_id")), self.clerk.status_history)

    def check_quarantine(self, operator):
        """Exactly the refused requests are kept, with all their arguments and their reasons."""
        refused = self.store.read(outcome_table(operator)).where("outcome <> 'ok'")
        reasons = {
            seq: tuple(rest) for seq, *rest in rows(refused, "seq", "outcome", "reason")
        }
        sent = rows(filter_by_kind(self.backlog, *operator.kinds))
        expected = [
            request + reasons[request[0]] for request in sent if request[0] in reasons
        ]
        assert_same_rows(
            rows(self.store.read(rejected_requests_table(operator))),
            expected,
            "quarantine",
        )

    def check_operator(self, name):
        operator, (details, changed) = WRITE_OPERATORS[name], OPERATORS[name]
        # Outside a replay, status updates reach only the subscriptions stored before the batch.
        self.clerk.reachable_subscription = {
            s["id"]: s for s in self.clerk.subscriptions
        }.get
        options = {"today": TODAY} if "bills" in changed else {}
        outcomes = apply_requests(self.store, operator, self.backlog, **options)
        self.check_outcomes(outcomes, self.clerk.answer_all(*operator.kinds), details)
        self.check_tables(changed)
        self.check_quarantine(operator)


def rollout_goes_stage_by_stage_and_commits_once(trial):
    answers = [
        each
        for step in ROLLOUT_OPERATORS
        for each in trial.clerk.answer_all(*step.kinds)
    ]
    for _ in range(2):
        trial.check_outcomes(network_rollout(trial.store, trial.backlog), answers)
    trial.check_tables("transport_types fare_zones stations line_stops")
    for operator in ROLLOUT_OPERATORS:
        trial.check_quarantine(operator)
    assert trial.store.version == 1


def month_end_close_resumes_after_its_first_stage(trial):
    apply_requests(trial.store, journeys.ingest_journeys, trial.backlog)
    summary = close_month(trial.store, trial.backlog, 2024, 2, TODAY)

    for kind in ("add_journey", "update_status", "update_offer_price"):
        trial.clerk.answer_all(kind)
    trial.clerk.generate_bill({"bill_year": 2024, "bill_month": 2})
    billed = trial.clerk.note["new_bills"], pytest.approx(trial.clerk.note["total"])
    trial.clerk.answer_all("pay_bill")
    trial.check_tables("journeys subscriptions offers bills")
    assert rows(summary.where("stage = 'bill travelers'"), "items", "amount") == [
        billed
    ]
    revenue = trial.store.read("close/2024-02/monthly_revenue")
    assert sum(count for (count,) in rows(revenue, "bills")) == len(trial.clerk.bills)


def replay_at_once(trial, installments=1):
    outcomes = replay_request_log(
        trial.store, trial.backlog, TODAY, installments=installments
    )
    trial.check_outcomes(outcomes, trial.clerk.answer_all())
    trial.check_tables()
    assert (
        replay_request_log(trial.store, trial.backlog, TODAY).count()
        == trial.backlog.count()
    )
    assert trial.store.version == installments


def replay_in_two_installments(trial):
    replay_at_once(trial, installments=2)


def replay_with_calls_that_build_on_earlier_ones(trial):
    outcomes = replay_request_log(trial.store, trial.backlog, TODAY)
    trial.check_outcomes(outcomes, trial.clerk.answer_all())
    trial.check_tables()


def add_follow_up_requests(sample):
    """The sample exports with one backlog of both kinds of call, which may share seq values."""
    exports = read_exports(sample)
    follow_ups = pq.read_table(sample / "followup_requests.parquet").to_pylist()
    backlogs = enumerate([exports["requests"], follow_ups])
    calls = [
        call | {"seq": 2 * call["seq"] + n}
        for n, backlog in backlogs
        for call in backlog
    ]
    return exports | {"requests": calls}


# Each case is a job and the seed of its crowded exports, or None for the sample exports.
JOBS = [
    (replay_with_calls_that_build_on_earlier_ones, None),
    (replay_in_two_installments, 6),
    (replay_at_once, None),
    (month_end_close_resumes_after_its_first_stage, 5),
    (rollout_goes_stage_by_stage_and_commits_once, 4),
]


@pytest.fixture(scope="module")
def checks(spark, strained, data_dir, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("trials")

    def crowded(seed):
        return write_exports(root / f"exports-{seed}", generate_skewed_exports(seed))

    inputs = {"sample": (spark, data_dir / "sf0.01"), "crowded": (strained, crowded(2))}

    def check_job(job, seed):
        folder = crowded(seed) if seed else data_dir / "sf0.001"
        if job is replay_with_calls_that_build_on_earlier_ones:
            folder = write_exports(root / "follow-ups", add_follow_up_requests(folder))
        job(DifferentialHarness(spark, folder, root / job.__name__))

    def check_operator(name, kind):
        DifferentialHarness(*inputs[kind], root / kind / name).check_operator(name)

    return side_by_side(test_job, check_job) | side_by_side(
        test_operator, check_operator
    )


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_job(checks, case):
    checks[case].result()


@pytest.mark.parametrize(
    "case",
    [*product(OPERATORS, ["crowded"]), *product(WITHOUT_SQL, ["sample"])],
    ids="-".join,
)
def test_operator(checks, case):
    checks[case].result()
