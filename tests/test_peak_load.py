"""Tests that peak loads are independent of partitioning and that rows per task stay bounded."""

import random
import re
from datetime import timedelta

import pytest

from farebox.operators import ridership
from farebox.queries import expected_sql
from tests.steps import get_shuffle_subplans
from tests.support import assert_same_rows, connect_duckdb, rows
from tests.village import parse_timestamp

ROWS_PER_TASK = 20


@pytest.mark.parametrize("count", [400, 1600])
def test_partition_count_scales_with_journey_count(village, configure, count):
    rng, journeys = random.Random(count), []
    for journey_id in range(count):
        start = parse_timestamp("03-30") + timedelta(minutes=5 * rng.randrange(700))
        minutes = rng.choice([0, 5, 10, 15, 20, 45, 400, 1440, 1445])
        journeys.append(
            (
                journey_id,
                1,
                start,
                start + timedelta(minutes=minutes),
                journey_id % 7,
                2,
            )
        )
    exports = village(journeys=journeys + journeys[::10])
    configure({"spark.farebox.taskJourneys": ROWS_PER_TASK})
    peaks_df = ridership.network_peak_load(exports.tables())

    exchange_pattern = r"Exchange hashpartitioning\((?:id|quarter)#.*?, (\d+)\)"
    plans = get_shuffle_subplans(peaks_df)
    partition_counts = [
        int(match[1]) for plan in plans if (match := re.match(exchange_pattern, plan))
    ]
    assert len(partition_counts) == 2 and min(partition_counts) >= count / ROWS_PER_TASK
    assert "Aggregate" not in plans[-1]
    expected = connect_duckdb(exports.folder.path).execute(
        expected_sql()["network_peak_load"]
    )
    assert_same_rows(rows(peaks_df), expected.fetchall())
