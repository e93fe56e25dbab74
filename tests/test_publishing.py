"""Tests for report output directories, SQL lookup functions and the CLI."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farebox import Exports
from farebox.cli import main
from farebox.jobs.publishing import publish_reports, register_sql
from farebox.queries import expected_sql
from tests.support import rows, write_exports
from tests.village import TODAY, BASE_EXPORTS, backlog

SQL_STATEMENTS = expected_sql()


@pytest.fixture(scope="class")
def village_in_sql(spark, tmp_path_factory):
    folder = write_exports(tmp_path_factory.mktemp("village"), BASE_EXPORTS)
    register_sql(spark, Exports(spark, folder).tables(), TODAY)


@pytest.mark.usefixtures("village_in_sql")
class TestSql:
    @pytest.mark.parametrize(
        "statement, expected",
        [
            ("FROM line_durations", [("Bus", "B1", 0), ("Metro", "M1", 4)]),
            ("FROM stale_subscriptions", [("Roy", "zack", "Monthly", "Pending")]),
            ("FROM stations_of_line('M1')", [(1, "Alma"), (2, "arago"), (7, "Cité")]),
            ("FROM stations_of_line('none')", []),
            ("FROM modes_of_zone(1)", [("Bus",), ("Metro",)]),
            ("FROM stations_near('a@x')", [("arago",)]),
            ("FROM subscribers_of('MON')", [("Martinez Anne",), ("Roy zack",)]),
            ("FROM passes_held('a@x', DATE '2023-02-28')", [("MON",)]),
            ("FROM passes_held('a@x', DATE '2023-03-01')", []),
            ("FROM staff_on(DATE '2024-01-01')", [("Martin_A",), ("Roy_z",)]),
            (
                "FROM non_staff_on(DATE '2024-01-01')",
                [
                    ("Martinez", "Anne", "YES"),
                    ("Martineau", "Alex", "NO"),
                    ("Roy", "zack", "NO"),
                ],
            ),
            (
                "FROM timeline_of('a@x')",
                [
                    ("ctr", "Ops", date(2023, 1, 1), timedelta(365)),
                    ("sub", "Monthly", date(2023, 1, 31), timedelta(28)),
                ],
            ),
            (
                "SELECT type FROM zone, LATERAL modes_of_zone(zone.id) WHERE id = 5",
                [("Bus",)],
            ),
            (
                "SELECT trip_fare(3, 1), trip_fare(1, 99), trip_fare(1, 5)",
                [(6.75, 0.0, None)],
            ),
            (
                "SELECT trip_fare(start_station, end_station) FROM journey WHERE id = 2",
                [(5.25,)],
            ),
        ],
    )
    def test_statement(self, spark, statement, expected):
        assert rows(spark.sql(statement)) == expected


def test_cli_runs_load_billing_and_settlement(spark, village, tmp_path, capsys):
    payment_requests = backlog(
        "pay_bill", "email bill_year bill_month", ("a@x", 2024, 1)
    )
    exports_args = ["--exports", village(requests=payment_requests).folder.path]
    store_args = ["--store", str(tmp_path / "store")]
    today_args = ["--today", TODAY.isoformat()]

    assert main(["load", *store_args, *exports_args]) == 0
    assert (
        main(["bill", *store_args, *today_args, "--year", "2024", "--month", "3"]) == 1
    )
    assert "2024-03 is not over" in capsys.readouterr().err
    assert (
        main(["bill", *store_args, *today_args, "--year", "2024", "--month", "1"]) == 0
    )
    assert main(["apply", "settle_bills", *store_args, *exports_args, *today_args]) == 0
    assert (
        main(
            ["--output", str(tmp_path / "out"), "sql", *store_args, "FROM unpaid_bills"]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("Martineau", "Alex", 2, 50.0)
    ]
