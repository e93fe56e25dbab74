"""Tests that trip linking uses a single shuffle and handles duplicate or incomplete journeys."""

import random
from datetime import timedelta

import pytest

from farebox.operators import ridership
from farebox.queries import expected_sql
from farebox.session import MIN_SLICE_ROWS
from tests.steps import plan_of, get_shuffle_subplans
from tests.support import assert_same_rows, connect_duckdb, rows
from tests.village import parse_timestamp


def timestamp_at_minute(minute):
    return parse_timestamp("03-01") + timedelta(minutes=minute)


def test_journeys_are_shuffled_and_sorted_once(village):
    trips_df = ridership.linked_trips(village().tables())
    assert len(get_shuffle_subplans(trips_df)) == 1
    assert plan_of(trips_df).count("Sort [") == 1
    assert plan_of(trips_df).count("Window [") == 2


@pytest.mark.parametrize("slice_rows", [3, MIN_SLICE_ROWS.default])
def test_deduplicates_journeys_with_skewed_traveler_key(village, configure, slice_rows):
    rng, journeys = random.Random(5), []
    for journey_id in range(400):
        traveler_id = rng.choice([1, 1, 1, 2, 3])
        start_minute = 20 * journey_id
        end_time = timestamp_at_minute(start_minute + rng.choice([0, 5, 10, 20, 1500]))
        stations = rng.choice([1, 1, 1, 2]), rng.choice([1, 1, 1, None])
        journeys += [
            (
                journey_id,
                traveler_id,
                timestamp_at_minute(start_minute),
                end_time,
                *stations,
            )
        ] * rng.choice([1, 2, 7])
    rng.shuffle(journeys)
    exports = village(journeys=journeys)
    configure({MIN_SLICE_ROWS.key: slice_rows})
    trips_df = ridership.linked_trips(exports.tables())

    assert ("_slice" in plan_of(trips_df)) == (slice_rows == 3)
    expected = connect_duckdb(exports.folder.path).execute(
        expected_sql()["linked_trips"]
    )
    columns = (column[0] for column in expected.description)
    assert_same_rows(rows(trips_df, *columns), expected.fetchall())


def test_deduplication_is_null_safe_and_drops_only_exact_duplicates(village):
    null_traveler = (1, None, timestamp_at_minute(0), timestamp_at_minute(10), None, 2)
    next_leg = (2, None, timestamp_at_minute(20), timestamp_at_minute(30), 2, 3)
    shorter = (3, 7, timestamp_at_minute(0), timestamp_at_minute(10), 1, 2)
    longer = (3, 7, timestamp_at_minute(0), timestamp_at_minute(15), 1, 4)
    null_id = (None, 8, timestamp_at_minute(0), timestamp_at_minute(10), 1, 2)
    journeys = [null_traveler, shorter, longer, next_leg, null_id] * 2
    assert_same_rows(
        rows(ridership.linked_trips(village(journeys=journeys).tables())),
        [
            (1, None, timestamp_at_minute(0), timestamp_at_minute(30), None, 3, 2),
            (3, 7, timestamp_at_minute(0), timestamp_at_minute(15), 1, 4, 2),
            (None, 8, timestamp_at_minute(0), timestamp_at_minute(10), 1, 2, 1),
        ],
    )


def test_empty_input_returns_no_trips(village):
    assert rows(ridership.linked_trips(village(journeys=[]).tables())) == []
