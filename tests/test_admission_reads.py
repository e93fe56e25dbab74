"""Test that journey ingestion reuses results from earlier steps instead of rescanning tables."""

import pytest

from farebox import Exports
from farebox.operators import journeys
from farebox.plans.scratch import materialize_with_metrics
from farebox.plans.windows import as_of, total
from tests.steps import watching
from tests.support import assert_same_rows, rows
from tests.village import parse_timestamp, backlog, make_traveler


def ride(day, start="08:00", end="09:00"):
    return (
        parse_timestamp(f"02-0{day} {start}"),
        parse_timestamp(f"02-0{day} {end}"),
        1,
        2,
    )


def make_journey_requests(*request_args):
    return backlog(
        "add_journey",
        "email start_time end_time start_station end_station",
        *request_args,
    )


def run_journey_ingestion(exports):
    outcomes_df = journeys.ingest_journeys(
        exports.tables(), exports["requests"]
    ).outcomes
    return rows(outcomes_df, "seq", "outcome", "journey_id")


def test_row_counts_and_id_lower_bound_come_from_step_metrics(village, monkeypatch):
    stored = [(40, 4, *ride(1)), (70, 1, *ride(5))]
    request_args = [("d@x", *ride(day)) for day in (1, 2, 2)]
    exports = village(journeys=stored, requests=make_journey_requests(*request_args))
    collected_plans = []
    df_class = type(exports["requests"])
    original_collect = df_class.collect

    def record_plan_and_collect(self):
        collected_plans.append(self._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(self)

    monkeypatch.setattr(df_class, "collect", record_plan_and_collect)
    monkeypatch.setattr(
        df_class, "count", lambda self: pytest.fail("a pass just to count")
    )
    assert_same_rows(
        run_journey_ingestion(exports),
        [(1, "rejected", None), (2, "ok", 71), (3, "rejected", None)],
    )
    (max_id_plan,) = (plan for plan in collected_plans if "max(id" in plan)
    assert ">= 40" in max_id_plan
    assert not any("max(count" in plan for plan in collected_plans)


@pytest.mark.parametrize("people, scans", [(4, 1), (5000, 2)])
def test_only_small_batches_are_rescanned_for_traveler_lookup(village, people, scans):
    # Synthetic travelers; the first two share an email.
    travelers = [
        make_traveler(n, "A", "B", f"{max(n, 2)}@x", "Paris") for n in range(1, people)
    ]
    exports = village(
        travelers=travelers,
        requests=make_journey_requests(("2@x", *ride(1)), (None, *ride(1))),
    )
    with watching() as plans:
        outcomes_df = journeys.ingest_journeys(
            exports.tables(), exports["requests"]
        ).outcomes
    assert (
        plans[0].count("FileScan parquet [seq") + plans[0].count("parquet [kind")
        == scans
    )
    assert_same_rows(rows(outcomes_df, "seq", "traveler_id"), [(1, 1), (2, None)])


@pytest.mark.parametrize(
    "stored, first_id",
    [
        ([], 1),
        ([(None, 4, *ride(1, "06:00", "07:00"))], 1),
        ([(None, 4, *ride(1, "06:00", "07:00")), (8, 1, *ride(5))], 9),
        ([(3, 4, *ride(1, "06:00", "07:00"))] * 2, 4),
        ([(3, 4, *ride(1, "06:00", "07:00")), (8, None, None, None, None, None)], 9),
    ],
)
def test_new_ids_start_after_max_stored_id_despite_nulls_and_duplicates(
    village, stored, first_id
):
    exports = village(
        journeys=stored, requests=make_journey_requests(("d@x", *ride(1)))
    )
    assert run_journey_ingestion(exports) == [(1, "ok", first_id)]


def test_handles_duplicate_requests_invalid_requests_and_empty_batches(
    village, strained
):
    requests = make_journey_requests(
        ("d@x", *ride(1)), ("d@x", None, None, 1, 2), (None, *ride(2))
    )
    exports = Exports(strained, village(requests=requests * 2).folder.path)
    expected_failures = [(2, "error", None), (3, "rejected", None)] * 2
    # seq should be unique. The join fans out: each copy of a valid request matches both decisions.
    assert_same_rows(
        run_journey_ingestion(exports),
        [*((1, "ok", journey_id) for journey_id in range(6, 10)), *expected_failures],
    )
    assert run_journey_ingestion(Exports(strained, village().folder.path)) == []


@pytest.mark.parametrize("is_hot", [False, True])
def test_as_of_rematerializes_rows_only_for_hot_keys(spark, strained, is_hot):
    events_df = (
        (strained if is_hot else spark)
        .range(200)
        .selectExpr("0 AS key", "id % 2 AS seq")
    )
    events_df, (row_count, max_seq) = materialize_with_metrics(
        events_df, "count(*)", "max(seq)"
    )
    with watching() as plans:
        result_df = as_of(
            events_df,
            events_df,
            ["key"],
            inclusive=True,
            size=2 * row_count,
            seen=total("1"),
        )
    assert (row_count, max_seq, len(plans)) == (200, 1, int(is_hot))
    assert_same_rows(rows(result_df, "seq", "seen"), [(0, 100), (1, 200)] * 100)
