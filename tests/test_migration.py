"""Tests for migrating history tables through exports and enforcing constraints on load."""

import pytest
from pyspark.sql import DataFrameWriter

from farebox import Exports, Store
from farebox.jobs import loading
from farebox.jobs.requests import apply_in_stages
from farebox.operators import history, offers, subscriptions
from farebox.sources.exports import ARCHIVE_BY_TABLE, InvalidExport
from tests.steps import plan_of
from tests.support import assert_same_rows, rows, write_exports
from tests.village import BASE_EXPORTS, parse_timestamp, backlog

ARCHIVES = {
    "price_archive": [
        (7, "OLD", parse_timestamp("01-02"), None, 1.5),
        (9, "OLD", parse_timestamp("01-02"), None, 1.5),
    ],
    "status_archive": [
        (4, None, "MON", parse_timestamp("01-03"), "Incomplete", "pending")
    ],
}
UPDATES = [
    *backlog("update_offer_price", "offer_code price", ("YR", 31.0), ("YR", 32.0)),
    *backlog("update_status", "subscription_id status", (3, "Registered"), first_seq=3),
]


def test_history_tables_round_trip_through_exports(spark, village, tmp_path):
    exports = village(requests=UPDATES, **ARCHIVES)
    store = Store(spark, tmp_path / "store")
    loading.load_tables(store, exports)
    operators = offers.set_offer_prices, subscriptions.set_subscription_status
    apply_in_stages(store, [operators], exports["requests"])

    first_export, second_export = (
        Exports(spark, tmp_path / name) for name in ("first", "second")
    )
    counts = dict(rows(loading.save_tables(store.tables(), first_export)))
    restored = Store(spark, tmp_path / "restored")
    loading.load_tables(restored, first_export)
    second_export.write(restored.tables())

    assert (counts["price_archive"], counts["status_archive"]) == (4, 2)
    for get_log in (history.offer_price_log, history.subscription_status_log):
        assert rows(get_log(restored.tables())) == rows(get_log(store.tables()))
    price_rows = sorted(rows(second_export["price_archive"], "id", "new_price"))
    assert price_rows == [(7, 1.5), (9, 1.5), (10, 31.0), (11, 32.0)]
    for name in ARCHIVE_BY_TABLE.values():
        assert_same_rows(rows(second_export[name]), rows(first_export[name]))


def test_migration_is_idempotent_and_allows_missing_archive(spark, tmp_path):
    source_data = BASE_EXPORTS | ARCHIVES | {"requests": UPDATES}
    source = Exports(
        spark,
        write_exports(tmp_path / "source", source_data, without=["price_archive"]),
    )
    target = Exports(spark, tmp_path / "target")
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        audit_rows = rows(
            loading.restore_histories(source, target, store), "new_price", "new_status"
        )
    assert_same_rows(
        audit_rows,
        [(31.0, None), (32.0, None), (None, "pending"), (None, "Registered")],
    )
    assert rows(store.read("offer").where("code = 'YR'"), "price") == [(32.0,)]


def test_zone_rejection_cascades_to_dependent_rows(spark, village, tmp_path):
    zones = [
        (*zone[:2], 0.0) if zone[0] == 3 else zone
        for zone in BASE_EXPORTS["fare_zones"]
    ]
    stops = [
        *BASE_EXPORTS["line_stops"],
        ("M1", "M", 1, 9),
        ("M1", "M", 2, None),
        ("LONG", "B", 4, 1),
    ]
    store = Store(spark, tmp_path / "store")
    quarantine = Store(spark, tmp_path / "quarantine")
    exports = village(fare_zones=zones, line_stops=stops)
    rejected_df = loading.enforce_constraints(exports, store, quarantine)
    assert sorted(rows(rejected_df)) == [
        ("journey", "2", "orphan"),
        ("line", "LONG|B", "too_wide"),
        ("offer", "YR", "orphan"),
        ("station", "3", "orphan"),
        ("station_line", "LONG|4|1", "too_wide"),
        ("station_line", "M1|1|9", "duplicate"),
        ("station_line", "M1|2|", "missing"),
        ("station_line", "M1|3|7", "orphan"),
        ("subscription", "2", "orphan"),
        ("zone", "3", "check"),
    ]
    assert rows(quarantine.read("zone")) == [(3, "Outer", 0.0, "3", "check")]
    assert sorted(rows(store.read("journey"), "id")) == [(1,), (3,), (4,), (5,)]
    assert len(store.names()) == 15


def test_store_is_not_published_when_row_count_reconciliation_fails(
    spark, village, tmp_path
):
    duplicate_id_exports = village(services=[(1, "Ops", 50), (1, "Other", 500)])
    with pytest.raises(InvalidExport, match="service cannot be sorted out"):
        stores = (Store(spark, tmp_path / name) for name in ("store", "quarantine"))
        loading.enforce_constraints(duplicate_id_exports, *stores)
    assert Store(spark, tmp_path / "store").names() == []


def test_journeys_are_scanned_and_deduplicated_once(
    village, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    exports, plans = village(), []

    def capture_plans(cls, action, get_df):
        original_method = getattr(cls, action)

        def wrapper(self, *args):
            plans.append(plan_of(get_df(self)))
            return original_method(self, *args)

        monkeypatch.setattr(cls, action, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count"):
        capture_plans(type(exports["journeys"]), action, lambda df: df)
    stores = (Store(exports.spark, tmp_path / name) for name in ("store", "quarantine"))
    loading.enforce_constraints(exports, *stores)
    assert "".join(plans).count("/journeys.parquet") == 1
