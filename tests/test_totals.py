"""Test that incremental report refreshes match a full recompute without rescanning history."""

from pathlib import Path

import pytest

from farebox import Store, Tables
from farebox.cli import main
from farebox.jobs.billing import bill_month
from farebox.jobs.publishing import INCREMENTAL_REPORTS, refresh_report
from farebox.operators import revenue
from farebox.tables import Change, project_to_table_schema
from farebox.totals import ALL_AGGREGATES, ARRIVALS, REVENUE
from tests.support import assert_same_rows, rows
from tests.village import TODAY, parse_timestamp

BILLS = [
    (1, 2, 1, 2024, 0.1, False, None),
    (2, 1, 12, 2023, 0.2, True, None),
    (3, 1, 13, 2023, 1e19, None, None),
]
# Covers an existing (station, day) group, a new group backdated by months, and a missing exit.
LATE_JOURNEYS = [
    (6, 4, parse_timestamp("01-05 12:00"), parse_timestamp("01-05 12:10"), 1, 2),
    (
        7,
        4,
        parse_timestamp("01-01 12:00").replace(year=2023),
        parse_timestamp("01-01 12:10").replace(year=2023),
        1,
        2,
    ),
    (8, 4, parse_timestamp("01-07 12:00"), None, 1, None),
]


@pytest.fixture
def store(spark, village, tmp_path):
    """Return a store with journeys, bills and a payment added after its aggregates were built."""
    store = Store(spark, tmp_path, over=village(bills=BILLS).folder.path)
    store.update_totals(*ALL_AGGREGATES)
    store.commit({"journey": village(journeys=LATE_JOURNEYS).tables().journey})
    bill_month(store, 2024, 1, TODAY)
    paid_df = project_to_table_schema(
        "billing", store.read("billing").where("id = 1"), is_paid="true"
    )
    store.commit(updated={"billing": paid_df})
    return store


def recompute_from_full_history(store, build_report):
    return rows(build_report(Tables(store.read)))


def get_scanned_folders(df):
    return {file.partition("/batch=")[0].split("/")[-2] for file in df.inputFiles()}


def test_incremental_refresh_matches_full_recompute(store):
    assert sorted(rows(store.read("billing").where("id > 3"), "amount")) == [
        (15.03,),
        (20.0,),
    ]
    for name, (build_report, aggregate) in INCREMENTAL_REPORTS.items():
        expected = recompute_from_full_history(store, build_report)
        pre_refresh_df = store.tables().totals(aggregate)
        assert all(store.root.path in file for file in pre_refresh_df.inputFiles())
        assert rows(build_report(store.tables())) == expected

        assert rows(refresh_report(store, name)) == expected
        assert get_scanned_folders(store.tables().totals(aggregate)) == {
            Path(aggregate.name).name
        }
    version = store.version
    store.update_totals(REVENUE, ARRIVALS)
    assert store.version == version
    assert main(["refresh", "monthly_revenue", "--store", store.root.path]) == 0


def test_aggregates_stay_correct_after_compaction_uncommitted_change_and_overwrite(
    store,
):
    expected = {
        aggregate.name: rows(Tables(store.read).totals(aggregate))
        for aggregate in ALL_AGGREGATES
    }
    store.compact("journey", REVENUE.name)
    for aggregate in ALL_AGGREGATES:
        assert_same_rows(rows(store.read(aggregate.name)), expected[aggregate.name])
        assert_same_rows(
            rows(store.tables().totals(aggregate)), expected[aggregate.name]
        )

    december_df = store.read("billing").where("bill_month = 12")
    uncommitted_tables = store.tables().apply(
        Change(december_df, inserted={"billing": december_df})
    )
    assert rows(revenue.monthly_revenue(uncommitted_tables))[0] == (2023, 12, 2, 0.4)
    store.commit(replaced={"billing": december_df})
    assert rows(refresh_report(store, "monthly_revenue")) == [(2023, 12, 1, 0.2)]
