"""Check each standard query against its expected schema and its reference SQL in DuckDB."""

from itertools import product
from operator import itemgetter
from pathlib import Path

import pytest

from farebox.queries import expected_sql, standard_queries
from tests.crowded import generate_skewed_exports
from tests.support import (
    assert_same_rows,
    format_schema,
    connect_duckdb,
    rows,
    write_exports,
)

SQL_STATEMENTS = expected_sql()
COLUMN_LINES = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
EXPECTED_COLUMNS = dict(line.split(": ") for line in COLUMN_LINES)
CASES = [
    *product(standard_queries(), ["sample"]),
    *product(SQL_STATEMENTS, ["crowded"]),
]

# Sort key columns for each ordered report.
SORTED_BY = {
    "modes_by_capacity": "name",
    "stations_in_town": "station",
    "station_zones": "zone station",
    "stations_per_mode": "stations type",
    "line_durations": "type line",
    "station_capacity_by_prefix": "station capacity",
    "stations_on_lines": "line_code stop_position",
    "zone_modes": "zone_id type",
    "short_name_travelers": "lastname firstname",
    "traveler_offers": "offer user",
    "unsubscribed_offers": "offer",
    "pending_subscriptions": "date_subscribed",
    "stale_subscriptions": "lastname firstname subscription",
    "offer_subscribers": "offer_code subscriber",
    "active_subscriptions": "seq offer_code",
    "current_employees": "lastname firstname login",
    "service_headcount": "service",
    "staff_on_date": "on_date login",
    "non_staff_on_date": "on_date has_worked lastname firstname",
    "traveler_timelines": "email start_date",
    "all_bills": "bill_number",
    "monthly_revenue": "year month",
    "unpaid_bills": "lastname firstname bill_number",
    "station_daily_traffic": "type station",
    "offer_price_log": "modification_datetime",
    "subscription_status_log": "modification",
}


def assert_query_matches_sql(name, spark, exports_dir):
    result_df = standard_queries()[name](spark, exports_dir)
    assert format_schema(result_df) == EXPECTED_COLUMNS[name]
    if name not in SQL_STATEMENTS:
        assert rows(result_df)
        return
    cursor = connect_duckdb(exports_dir).execute(SQL_STATEMENTS[name])
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = rows(result_df)
    expected = cursor.fetchall()
    assert_same_rows(actual, expected)
    if name in SORTED_BY:
        sort_key = itemgetter(*map(result_df.columns.index, SORTED_BY[name].split()))
        assert list(map(sort_key, actual)) == list(map(sort_key, expected))


@pytest.fixture(scope="module")
def checks(spark, strained, data_dir, tmp_path_factory, side_by_side):
    skewed_dir = write_exports(
        tmp_path_factory.mktemp("crowded"), generate_skewed_exports(seed=1)
    )
    inputs = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "crowded": (strained, skewed_dir),
    }
    return side_by_side(
        test_query,
        lambda name, dataset: assert_query_matches_sql(name, *inputs[dataset]),
    )


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
