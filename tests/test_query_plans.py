"""Check the query plan properties that the jobs need in order to scale to large tables."""

import re
from datetime import date

import pytest

from farebox import Exports, Store, Tables
from farebox.functions.dates import PeriodRange
from farebox.jobs.loading import load_tables
from farebox.jobs.publishing import register_sql, report_builders
from farebox.operators import fares, journeys, pricing, revenue, ridership, staff
from tests.steps import plan_of
from tests.support import assert_same_rows, rows
from tests.village import TODAY

JANUARY = PeriodRange.between(date(2024, 1, 1), date(2024, 1, 1))
FORBIDDEN_PLAN_NODES = (
    "Python|Arrow|CartesianProduct|BroadcastExchange|BroadcastNestedLoopJoin"
)
READ_ONLY_QUERIES = {
    **report_builders(TODAY),
    "non_staff_on_date": lambda tables: staff.non_staff_on_date(tables, [TODAY]),
    "trip_fares": fares.trip_fares,
    "zone_fare_billing": revenue.zone_fare_billing,
    "bill_reconciliation": revenue.bill_reconciliation,
    "journey_overlap_audit": journeys.journey_overlap_audit,
    "network_peak_load": ridership.network_peak_load,
    "line_segment_loads": ridership.line_segment_loads,
}


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("store"))
    load_tables(store, Exports(spark, data_dir / "sf0.001"))
    return store.tables()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(loaded, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(READ_ONLY_QUERIES[name](loaded))
    assert not re.search(FORBIDDEN_PLAN_NODES, plan)


def test_sql_functions_are_planned_as_equi_joins(spark, loaded, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    register_sql(spark, loaded, TODAY)
    trip_fare_sql = "SELECT id, trip_fare(start_station, end_station) FROM journey"
    for statement in (
        trip_fare_sql,
        "FROM line, LATERAL stations_of_line(line.line_code)",
        "FROM zone, LATERAL modes_of_zone(zone.id)",
        "FROM offer, LATERAL subscribers_of(offer.code)",
        "FROM traveler, LATERAL stations_near(traveler.email)",
        "FROM traveler, LATERAL timeline_of(traveler.email)",
    ):
        assert not re.search(
            FORBIDDEN_PLAN_NODES, plan_of(spark.sql(statement))
        ), statement
    assert_same_rows(rows(spark.sql(trip_fare_sql)), rows(fares.trip_fares(loaded)))


def test_billing_pushes_down_month_filter_on_raw_exports(village, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = plan_of(pricing.monthly_rides(village().tables(), JANUARY))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "GreaterThanOrEqual(start_time,2024-01-01" in pushed_filters
    assert "LessThan(start_time,2024-02-01" in pushed_filters


def test_billing_prunes_partitions_and_columns_and_shuffles_once(loaded, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = plan_of(pricing.monthly_rides(loaded, JANUARY))
    assert re.search(r"PartitionFilters: \[.*start_month#\d+ >= 2024-01-01", plan)
    assert "ReadSchema: struct<traveler_id:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_next_id_does_not_scan_loaded_table(loaded, monkeypatch):
    max_id = loaded.journey.selectExpr("max(id)").collect()[0][0]
    monkeypatch.delattr(Tables, "__getitem__")
    assert loaded.next_id("journey") == max_id + 1
