"""Test locale-aware collation in reports. All personal data is synthetic."""

from datetime import date

import pytest

from farebox import Exports
from farebox.cli import main
from farebox.jobs.publishing import LOOKUP_VIEWS, register_sql, report_builders
from farebox.operators import revenue, staff, subscribers, travelers
from tests.support import rows, write_exports
from tests.village import TODAY, BASE_EXPORTS, make_traveler

# The two forms of "Éon" (NFD and NFC) have different code points but collate equally in French.
FRENCH_SORTED_NAMES = (
    "abel Abel Côte Cuny E\u0301on \xc9on Eve Œuf Orn zola Zulu".split()
)
SHUFFLED_NAMES = list(
    enumerate(FRENCH_SORTED_NAMES[1::2] + FRENCH_SORTED_NAMES[::2], start=1)
)
COLLATION_EXPORTS = BASE_EXPORTS | {
    "travelers": [
        make_traveler(n, "X", name, f"{n}@x", "Paris", f"L{n}")
        for n, name in SHUFFLED_NAMES
    ],
    "subscriptions": [
        (n, n, "MON", date(2020, 1, 1), "Pending") for n, _ in SHUFFLED_NAMES
    ],
    "staff_contracts": [
        (n, n, "Ops", date(2025, 1, 1), None) for n, _ in SHUFFLED_NAMES
    ],
    "bills": [(n, n, 1, 2024, 1.0, False, None) for n, _ in SHUFFLED_NAMES],
    "stations": [(n, name, "Paris", 1, "M") for n, name in SHUFFLED_NAMES],
}
REPORTS = report_builders(TODAY)
# Maps each report sorted by name to the column whose values start with that name.
NAME_COLUMN_BY_REPORT = {
    travelers.short_name_travelers: "lastname",
    subscribers.traveler_offers: "user",
    subscribers.offer_subscribers: "subscriber",
    REPORTS["stale_subscriptions"]: "lastname",
    REPORTS["station_zones"]: "station",
    REPORTS["station_daily_traffic"]: "station",
    staff.current_employees: "lastname",
    lambda tables: staff.non_staff_on_date(tables, [TODAY]): "lastname",
    revenue.unpaid_bills: "lastname",
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    return Exports(
        spark, write_exports(tmp_path_factory.mktemp("town"), COLLATION_EXPORTS)
    )


def collect_names(df, column):
    return [text.split()[0] for (text,) in rows(df, column)][: len(FRENCH_SORTED_NAMES)]


def test_reports_support_french_collation_and_default_to_code_point_order(town):
    for report, column in NAME_COLUMN_BY_REPORT.items():
        assert (
            collect_names(report(town.tables().collated("fr")), column)
            == FRENCH_SORTED_NAMES
        )
        assert collect_names(report(town.tables()), column) == sorted(
            FRENCH_SORTED_NAMES
        )


def test_collation_preserves_schemas_and_applies_to_sql_functions(spark, town):
    french_tables = town.tables().collated("fr")
    for builder in (REPORTS | LOOKUP_VIEWS).values():
        assert builder(french_tables).dtypes == builder(town.tables()).dtypes
    register_sql(spark, french_tables, TODAY)
    assert (
        collect_names(spark.sql("FROM subscribers_of('MON')"), "subscriber")
        == FRENCH_SORTED_NAMES
    )
    assert (
        collect_names(spark.sql("FROM non_staff_on(DATE '2024-03-01')"), "lastname")
        == FRENCH_SORTED_NAMES
    )


def test_lowercase_station_names_are_sorted_within_each_town(town):
    lowercase_names = list(dict.fromkeys(name.lower() for name in FRENCH_SORTED_NAMES))
    for collation, expected in (
        ("fr", lowercase_names),
        (None, sorted(lowercase_names)),
    ):
        nearby_df = travelers.stations_near_travelers(town.tables().collated(collation))
        assert collect_names(nearby_df.where("email = '1@x'"), "station") == expected


def test_cli_accepts_collation_option(spark, town, tmp_path):
    store_args = ["--store", str(tmp_path / "store"), "--over", town.folder.path]
    output_args = ["--output", str(tmp_path / "out")]
    query = "FROM short_name_travelers LIMIT 1"
    assert main([*output_args, "sql", *store_args, "--collation", "fr", query]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [("abel", "X")]


def test_rejects_unknown_collation(town):
    with pytest.raises(Exception, match="COLLATION_INVALID_NAME"):
        travelers.short_name_travelers(town.tables().collated("no such language"))
