"""Test store loading, commits and recovery after an interruption."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from farebox import Exports, Store
from farebox.jobs import loading
from farebox.jobs.billing import bill_month, close_month
from farebox.jobs.requests import apply_requests
from farebox.operators import subscriptions
from farebox.plans.concurrency import run_concurrently
from farebox.schema import TABLES
from farebox.session import MAX_FOLDERS
from farebox.sources.exports import FORMATS, SCHEMAS, InvalidExport
from farebox.sources.files import StoragePath
from farebox.sources.store import StoreError
from tests.crowded import generate_skewed_exports
from tests.support import assert_same_rows, rows, write_exports
from tests.village import TODAY, BASE_EXPORTS, parse_timestamp, backlog


def make_status_updates(*statuses, first_seq=1):
    calls = [(3, status) for status in statuses]
    return backlog(
        "update_status", "subscription_id status", *calls, first_seq=first_seq
    )


def stop(*_):
    raise KeyboardInterrupt


def test_load_tables_is_idempotent_and_matches_schema(spark, village, tmp_path):
    exports, store = village(), Store(spark, tmp_path)
    row_counts = dict(rows(loading.load_tables(store, exports)))
    bill_month(store, 2024, 1, TODAY)
    assert dict(rows(loading.load_tables(store, exports))) == row_counts
    assert (
        row_counts["journey"],
        row_counts["line"],
        row_counts["offer_price_history"],
    ) == (5, 3, 0)
    assert store.names() == sorted(TABLES)
    for name, fields in TABLES.items():
        assert store.read(name).dtypes == [(field.name, field.type) for field in fields]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_edge_case_rows(spark, tmp_path, file_format):
    export_data = generate_skewed_exports(seed=7, requests=0)
    export_data["travelers"].append(
        (99, ' a,"b"\\ ', "", "x", "\t", "one\ntwo", "𝒜", " ", None)
    )
    export_data["journeys"].append(
        (1, 1, parse_timestamp("03-31 02:30:00.000001"), None, 1, None)
    )
    original = Exports(spark, write_exports(tmp_path / "original", export_data))
    copy = Exports(spark, tmp_path / "copy", file_format)
    loading.save_tables(original.tables(histories=True), copy)
    for name in SCHEMAS.keys() - {"requests"}:
        copy.require(name)
        assert_same_rows(rows(copy[name]), rows(original[name]), name)


def test_load_tables_reports_missing_export_or_column(spark, village, tmp_path):
    store = Store(spark, tmp_path / "store")
    with pytest.raises(InvalidExport, match="transport_types is missing"):
        loading.load_tables(store, Exports(spark, tmp_path))
    exports = village()
    path = exports.location("bills").path
    pq.write_table(pq.read_table(path).drop_columns(["amount", "is_paid"]), path)
    with pytest.raises(InvalidExport, match=r"bills lacks the columns \['amount'\]"):
        loading.load_tables(store, exports)
    assert store.names() == []


def test_commit_is_atomic_when_a_write_fails(spark, tmp_path):
    failing_df = spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
    with pytest.raises(PySparkException):
        Store(spark, tmp_path).commit({"good": spark.range(3), "bad": failing_df})
    with pytest.raises(StoreError, match="no table good"):
        Store(spark, tmp_path).read("good")


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    stores = {f"table{n}": Store(spark, tmp_path) for n in range(6)}
    commits = [
        partial(writer.commit, {name: spark.range(3)})
        for name, writer in stores.items()
    ]
    with pytest.raises(StoreError, match="another job"):
        run_concurrently(spark, commits)
    store = Store(spark, tmp_path)
    (committed_table,) = store.names()
    assert store.version == 1 and store.read(committed_table).count() == 3


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    first_writer.commit({"numbers": spark.range(1)})
    with pytest.raises(StoreError, match="another job"):
        stale_writer.commit({"numbers": spark.range(5)})
    stale_writer.refresh()
    assert stale_writer.read("numbers").count() == 1


def test_interrupted_batch_commits_nothing_and_retry_applies_it_exactly_once(
    spark, village, tmp_path, monkeypatch
):
    exports = village(
        requests=make_status_updates("Registered", "Pending", "Incomplete")
    )
    operator = subscriptions.set_subscription_status

    def open_store():
        return Store(spark, tmp_path, over=exports.folder.path)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(StoragePath, "create_text", stop)
        apply_requests(open_store(), operator, exports["requests"])
    assert open_store().tables().subscription_status_history.isEmpty()

    for _ in range(2):
        assert apply_requests(open_store(), operator, exports["requests"]).count() == 3
    apply_requests(
        open_store(), subscriptions.subscription_lifecycle, exports["requests"]
    )
    assert open_store().tables().subscription_status_history.count() == 3


def test_overlapping_batches_apply_incrementally_and_compaction_preserves_rows(
    spark, village, tmp_path
):
    exports = village(
        requests=make_status_updates("Registered", "Pending", "Incomplete")
    )
    store = Store(spark, tmp_path, over=exports.folder.path)
    requests_df = exports["requests"]
    apply_requests(
        store, subscriptions.set_subscription_status, requests_df.where("seq = 1")
    )
    earlier_snapshot = store.tables()
    outcomes_df = apply_requests(
        store, subscriptions.set_subscription_status, requests_df
    )
    old_statuses = rows(outcomes_df.orderBy("seq"), "old_status")
    assert old_statuses == [("Pending",), ("Registered",), ("Pending",)]

    rows_before_compaction = rows(store.read("subscription"))
    store.compact("subscription", "journey")
    assert_same_rows(rows(store.read("subscription")), rows_before_compaction)
    assert rows(store.read("subscription").where("id = 3"), "status") == [
        ("Incomplete",)
    ]
    assert rows(earlier_snapshot.subscription.where("id = 3"), "status") == [
        ("Registered",)
    ]
    assert store.tables().distinct_journeys().count() == 5


def test_compaction_bounds_folder_count_across_many_commits(spark, tmp_path, configure):
    configure({MAX_FOLDERS.key: 6})
    store, folder_counts = Store(spark, tmp_path), []
    for i in range(30):
        row_df = spark.range(i, i + 1, 1, 1)
        store.commit(
            {"log": row_df},
            {"service": row_df.selectExpr("id % 7 AS id", "id AS discount")},
        )
        store.compact(*store.fragmented())
        for name in ("log", "service"):
            folder_counts.append(
                len({Path(file).parent for file in store.read(name).inputFiles()})
            )
    assert max(folder_counts) <= 6
    assert sorted(rows(store.read("log"))) == [(n,) for n in range(30)]
    assert dict(rows(Store(spark, tmp_path).read("service"))) == {
        n % 7: n for n in range(30)
    }


def test_batch_reads_only_outcome_tables_for_its_request_kind(spark, village, tmp_path):
    exports = village(requests=make_status_updates("Registered"))
    store = Store(spark, tmp_path, over=exports.folder.path)
    # This dummy outcome table has none of the expected columns, so the batch fails if it reads it.
    store.commit({"outcomes/ingest_zones": spark.range(1)})
    outcomes_df = apply_requests(
        store, subscriptions.set_subscription_status, exports["requests"]
    )
    assert rows(outcomes_df, "outcome") == [("ok",)]


def test_close_month_summarizes_only_its_own_requests(spark, village, tmp_path):
    calls = ("YR", 1.0), ("YR", 2.0), ("YR", 3.0)
    exports = village(
        requests=backlog("update_offer_price", "offer_code price", *calls)
    )
    store = Store(spark, tmp_path, over=exports.folder.path)
    for month, predicate, expected_count in ((1, "seq < 3", 2), (2, "seq = 3", 1)):
        summary_df = close_month(
            store, exports["requests"].where(predicate), 2024, month, TODAY
        )
        assert rows(
            summary_df.where("stage = 'change prices'"), "outcome", "items"
        ) == [("ok", expected_count)]


def test_bill_month_is_idempotent(spark, village, tmp_path):
    existing_bill = (70, 2, 1, 2024, 1.0, True, None)
    store = Store(spark, tmp_path, over=village(bills=[existing_bill]).folder.path)
    for _ in range(2):
        assert rows(bill_month(store, 2024, 1, TODAY), "traveler_id", "bill_id") == [
            (1, 71)
        ]
    new_bill = (71, 1, 1, 2024, 15.03, False, 50)
    assert_same_rows(rows(store.read("billing")), [existing_bill, new_bill])


def test_reloaded_feed_is_deduplicated_and_partitioned_by_month(
    spark, village, tmp_path
):
    february_journey = (
        6,
        1,
        parse_timestamp("02-03 08:00"),
        parse_timestamp("02-03 08:10"),
        1,
        2,
    )
    exports = village(
        journeys=[
            *BASE_EXPORTS["journeys"],
            february_journey,
            (7, 1, parse_timestamp("02-03 09:00"), None, 1, 2),
        ]
    )
    store = Store(spark, tmp_path)
    for feed_df in (exports["journeys"].where("id > 3"), exports["journeys"]):
        report_df = loading.load_journey_feed(store, feed_df, exports.tables())
    assert sorted(rows(store.read("journey"), "id")) == [(n,) for n in range(1, 7)]
    assert sorted(rows(report_df.where("journey_id IN (5, 7)"))) == [
        (5, date(2024, 1, 1), "stored", 2),
        (7, date(2024, 2, 1), "no_exit", 1),
    ]
    partitions = {
        Path(file).parents[1].name for file in store.read("journey").inputFiles()
    }
    assert partitions == {"start_month=2024-01-01", "start_month=2024-02-01"}


def test_journey_with_conflicting_id_is_quarantined(spark, village, tmp_path):
    store = Store(spark, tmp_path, over=village().folder.path)
    feed_df = village(
        journeys=[
            (1, 2, parse_timestamp("02-03 08:00"), parse_timestamp("02-03 08:10"), 1, 2)
        ]
    )["journeys"]
    for _ in range(2):
        report_df = loading.load_journey_feed(store, feed_df)
    assert sorted(rows(report_df.where("journey_id = 1"), "verdict")) == [
        ("id_taken",),
        ("stored",),
    ]


def test_save_tables_does_not_overwrite_existing_folder(village):
    exports = village()
    with pytest.raises(InvalidExport, match="already exists"):
        loading.save_tables(exports.tables(), exports)
