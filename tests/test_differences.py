"""Tests that snapshot diffs join only the ID ranges whose checksums differ."""

from datetime import datetime

import pytest

from farebox import Tables
from farebox.operators import history
from farebox.plans.differences import (
    RANGE_BITS,
    find_changed_ranges,
    prune_to_changed_ranges,
)
from farebox.session import MAX_CHANGED_RANGES, MIN_PREFILTER_INPUT_BYTES
from tests.steps import largest_shuffle, watching
from tests.support import rows

RANGE_WIDTH = 1 << RANGE_BITS


def make_snapshot(spark, status_expr):
    ids_df = spark.range(0, 100 * RANGE_WIDTH, 1, 4)
    columns = (
        "id",
        "id AS traveler_id",
        "'MON' AS offer_code",
        f"{status_expr} AS status",
    )
    tables = {
        "subscription": ids_df.selectExpr(*columns),
        "traveler": ids_df.selectExpr("id", "id || '@x' AS email"),
    }
    return Tables(tables.get)


def test_one_changed_row_shuffles_one_range(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, MIN_PREFILTER_INPUT_BYTES.key: 0}
    )
    before = make_snapshot(spark, "IF(id % 2 = 0, 'Pending', 'Incomplete')")
    after = make_snapshot(
        spark, "IF(id % 2 = 0 OR id = 54321, 'Pending', 'Incomplete')"
    )
    with watching(largest_shuffle) as shuffle_sizes:
        changes_df = history.diff_status_snapshots(before, after, datetime(2024, 3, 1))
    assert max(*shuffle_sizes, largest_shuffle(changes_df)) == RANGE_WIDTH
    assert rows(changes_df, "user_email", "old_status") == [("54321@x", "Incomplete")]
    assert history.diff_status_snapshots(after, after, datetime(2024, 3, 1)).isEmpty()


@pytest.mark.parametrize("most_ranges", [100, 2], ids=["broadcast", "too-many"])
def test_changed_ranges_cover_inserts_updates_and_deletes(
    spark, configure, most_ranges
):
    configure({MAX_CHANGED_RANGES.key: most_ranges})
    unchanged = [(5 * RANGE_WIDTH, "a", None), (6 * RANGE_WIDTH, None, None)]
    old = [
        (0, "a", "a"),
        (1, "b", "b"),
        (RANGE_WIDTH, "a", None),
        (-1, "gone", ""),
        (-(2**63), "", ""),
    ]
    new = [
        (0, "b", "b"),
        (1, "a", "a"),
        (RANGE_WIDTH, None, "a"),
        (2**63 - 1, "came", ""),
    ]
    dfs = [
        spark.createDataFrame(unchanged + changed, ["id", "x", "y"]).coalesce(1)
        for changed in (old, new)
    ]
    ranges = rows(find_changed_ranges(*dfs, "id", ["x", "y"]))
    assert set(ranges) == {(row[0] >> RANGE_BITS,) for row in old + new}
    for pruned_df, changed in zip(
        prune_to_changed_ranges(*dfs, "id", ["x", "y"]), (old, new)
    ):
        assert set(rows(pruned_df)) == set(changed + unchanged * (most_ranges == 2))
