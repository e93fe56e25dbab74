"""Journey ingestion for a shared travel pass whose continuous overlaps span many chunks."""

import random
from datetime import timedelta
from itertools import product

import pytest

from farebox import Exports
from farebox.operators import journeys
from farebox.session import MAX_SEQUENTIAL_ROWS
from tests.clerk import ReferenceModel
from tests.steps import watching
from tests.support import assert_same_rows, read_exports, rows, write_exports
from tests.village import TODAY, BASE_EXPORTS, parse_timestamp, backlog

NUM_REQUESTS = 1000
# Number of steps in an ingestion run that are independent of the chunk count.
FIXED_STEPS = 12

# Arrival-order sort keys, computed from each journey's position in event time.
ARRIVAL_ORDERS = {
    "as_they_end": lambda n, rng: n + rng.randrange(4),
    "some_very_late": lambda n, rng: n + rng.choice([0] * 30 + [300]),
    "newest_first": lambda n, rng: rng.randrange(4) - n,
    "from_the_middle_outwards": lambda n, rng: abs(n - NUM_REQUESTS // 2),
    "by_three_gates_at_once": lambda n, rng: n % (NUM_REQUESTS // 3 + 1),
    "in_no_order": lambda n, rng: rng.random(),
    "from_both_ends_inwards": lambda n, rng: -abs(n - NUM_REQUESTS // 2),
}
*USUAL_ORDERS, WORST_ORDER = ARRIVAL_ORDERS


def make_journey_requests(order):
    rng, payloads = random.Random(0), []
    for n in range(NUM_REQUESTS):
        start = parse_timestamp("02-02") + timedelta(minutes=n)
        minutes = rng.choice([3, 4, 5, 6] * 8 + [0, -1, 1, 40])
        exit_station = None if minutes == 40 or rng.random() < 0.1 else 2
        payload = "d@x", start, start + timedelta(minutes=minutes), 1, exit_station
        payloads.append((ARRIVAL_ORDERS[order](n, rng), n, payload))
    fields = "email start_time end_time start_station end_station"
    return backlog(
        "add_journey", fields, *(payload for *_, payload in sorted(payloads))
    )


@pytest.fixture(scope="module")
def admissions(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("shared-pass")

    def check_ingestion(order, num_chunks):
        """Check outcomes against the reference model and return each step's query plan."""
        session = spark.newSession()
        session.conf.set(MAX_SEQUENTIAL_ROWS.key, str(NUM_REQUESTS // num_chunks))
        export_dir = write_exports(
            root / f"{order}-{num_chunks}",
            BASE_EXPORTS | {"requests": make_journey_requests(order)},
        )
        exports = Exports(session, export_dir)
        columns = ("seq", "outcome", "journey_id")
        with watching() as plans:
            outcomes = journeys.ingest_journeys(
                exports.tables(), exports["requests"]
            ).outcomes
        reference_results = ReferenceModel(read_exports(export_dir), TODAY).answer_all()
        assert_same_rows(
            rows(outcomes, *columns),
            [tuple(map(result.get, columns)) for result in reference_results],
        )
        return plans

    worst_case = side_by_side(
        test_an_order_that_defeats_the_chains_is_still_settled, check_ingestion
    )
    return worst_case | side_by_side(
        test_the_turns_are_not_taken_one_after_another, check_ingestion
    )


@pytest.mark.parametrize(
    "case",
    [*product(USUAL_ORDERS, [10]), ("as_they_end", 60)],
    ids="{0[0]}-{0[1]}".format,
)
def test_the_turns_are_not_taken_one_after_another(admissions, case):
    plans = admissions[case].result()
    assert sum("InArrow" in plan for plan in plans) <= 8
    if case[0] == "as_they_end":
        assert sum("InArrow" in plan for plan in plans) <= 4
        assert len(plans) <= FIXED_STEPS + case[1].bit_length()


@pytest.mark.parametrize("case", [(WORST_ORDER, 5)], ids=[WORST_ORDER])
def test_an_order_that_defeats_the_chains_is_still_settled(admissions, case):
    assert sum("AS is_due" in plan for plan in admissions[case].result()) < case[1]


def test_double_charges_exclude_journey_overlapping_only_rejected_journey(village):
    times = [parse_timestamp(f"01-05 {hour:02d}:00") for hour in range(8, 12)]
    chain = [(n, 1, times[n], times[n + 1], 1, 2) for n in range(3)]
    other_journeys = [
        (7, 2, *times[:2], 1, 2),
        (8, 1, times[0], None, 1, None),
        chain[1],
    ]
    actual = journeys.double_charged_journeys(
        village(journeys=chain + other_journeys).tables()
    )
    assert rows(actual, "journey_id") == [(1,)]
