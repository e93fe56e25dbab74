"""Tests that a batch is anti-joined with prior outcomes only if it may contain processed requests."""

import pytest

from farebox import Store
from farebox.jobs.requests import apply_requests, rejected_requests_table
from farebox.operators.journeys import ingest_journeys
from tests.steps import watching
from tests.support import assert_same_rows, rows
from tests.village import parse_timestamp, backlog

JOURNEY_ARGUMENTS = "email start_time end_time start_station end_station"
# Synthetic journey requests: the third overlaps the first.
JOURNEY_REQUESTS = backlog(
    "add_journey",
    JOURNEY_ARGUMENTS,
    *(
        (
            "d@x",
            parse_timestamp(f"02-0{day} 08:00"),
            parse_timestamp(f"02-0{day} 09:00"),
            1,
            2,
        )
        for day in (1, 2, 1, 3)
    ),
)


@pytest.mark.parametrize("later, is_joined", [("seq > 2", False), ("seq > 1", True)])
def test_anti_join_runs_only_for_overlapping_batches(
    spark, village, tmp_path, later, is_joined
):
    exports = village(requests=JOURNEY_REQUESTS)
    store = Store(spark, tmp_path, exports.folder.path)
    apply_requests(store, ingest_journeys, exports["requests"].where("seq <= 2"))
    with watching() as plans:
        outcomes_df = apply_requests(
            store, ingest_journeys, exports["requests"].where(later)
        )

    assert any("LeftAnti" in plan for plan in plans) == is_joined
    assert_same_rows(
        rows(outcomes_df, "seq", "journey_id"), [(1, 6), (2, 7), (3, None), (4, 8)]
    )
    assert rows(store.read(rejected_requests_table(ingest_journeys)), "seq") == [(3,)]


def test_empty_and_repeated_batches_commit_nothing(spark, village, tmp_path):
    exports = village(requests=JOURNEY_REQUESTS)
    store = Store(spark, tmp_path, exports.folder.path)
    for batch_filter in ("true", "false", "seq > 2"):
        apply_requests(store, ingest_journeys, exports["requests"].where(batch_filter))
    assert store.version == 1


def test_new_requests_with_null_or_duplicate_seq_each_get_an_outcome(
    spark, village, tmp_path
):
    invalid_requests = [
        {**JOURNEY_REQUESTS[1], "seq": seq, "email": None} for seq in (None, 9, 9)
    ]
    exports = village(requests=JOURNEY_REQUESTS[:1] + invalid_requests)
    store = Store(spark, tmp_path, exports.folder.path)
    for batch_filter in ("email IS NOT NULL", "email IS NULL"):
        outcomes_df = apply_requests(
            store, ingest_journeys, exports["requests"].where(batch_filter)
        )
    expected = [(1, "ok"), (None, "rejected"), (9, "rejected"), (9, "rejected")]
    assert_same_rows(rows(outcomes_df, "seq", "outcome"), expected)
