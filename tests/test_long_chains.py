"""Batches in which each request's outcome depends on the previous one, across several rounds."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from farebox import Exports
from farebox.operators import contracts, emails, journeys, network
from farebox.plans import turns
from farebox.session import MAX_SEQUENTIAL_ROWS
from tests.support import rows, write_exports
from tests.village import BASE_EXPORTS, parse_timestamp, backlog, make_traveler

CHAIN_LENGTH = 501
SEQUENTIAL_ROW_LIMIT = 201
ALL_SEQS = list(range(1, CHAIN_LENGTH + 1))
ODD_SEQS = ALL_SEQS[::2]


def modes_sharing_a_code_or_name_with_the_next():
    payloads = [(str(n // 2), str((n + 1) // 2), 1, 1) for n in range(CHAIN_LENGTH)]
    requests = backlog(
        "add_transport_type", "type_code name capacity avg_interval", *payloads
    )
    return network.ingest_transport_types, {"requests": requests}, ODD_SEQS


def touching_journeys_under_a_faulty_one_that_spans_them_all():
    times = [
        parse_timestamp("02-02") + timedelta(minutes=n) for n in range(CHAIN_LENGTH + 1)
    ]
    payloads = [("d@x", times[0], times[-1], 1, None)]
    payloads += [("d@x", start, end, 1, 2) for start, end in zip(times, times[1:])]
    fields = "email start_time end_time start_station end_station"
    requests = backlog("add_journey", fields, *payloads, first_seq=0)
    return journeys.ingest_journeys, {"requests": requests}, ODD_SEQS


def one_person_hired_and_let_go_day_after_day():
    payloads = [
        ("d@x", date(2020, 1, 1) + timedelta(n), "Ops") for n in range(CHAIN_LENGTH)
    ]
    requests = backlog("add_contract", "email on_date service_name", *payloads)
    for termination in requests[1::2]:
        termination["kind"] = "end_contract"
    return contracts.staff_lifecycle, {"requests": requests}, ALL_SEQS


def namesakes_who_push_each_others_logins_along():
    initials = {n: 0x4E00 + n // 2 for n in ALL_SEQS}
    travelers = [
        make_traveler(n, chr(initials[n]), "Li", f"{n}@x", "Paris") for n in ALL_SEQS
    ]
    payloads = [(f"{n}@x", date(2024, 1, 1), "Ops") for n in ALL_SEQS]
    requests = backlog("add_contract", "email on_date service_name", *payloads)
    allocated = {}
    for n, initial in initials.items():
        if available := set(range(initial, initial + 27)) - set(allocated.values()):
            allocated[n] = min(available)
    overrides = {"travelers": travelers, "staff_contracts": [], "requests": requests}
    return contracts.ingest_contracts, overrides, list(allocated)


def _make_email_update_chain(first_email):
    travelers = [
        make_traveler(n, "A", "B", f"{n}@x", "Paris", f"L{n}")
        for n in range(CHAIN_LENGTH)
    ]
    payloads = [
        (f"L{n}", f"{n - 1}@x" if n else first_email) for n in range(CHAIN_LENGTH)
    ]
    return {
        "travelers": travelers,
        "requests": backlog("update_employee_mail", "login email", *payloads),
    }


def addresses_handed_down():
    return emails.set_employee_emails, _make_email_update_chain("free@x"), ALL_SEQS


def addresses_held_up_by_the_first_refusal():
    return emails.set_employee_emails, _make_email_update_chain("9@x"), []


CHAIN_SCENARIOS = [
    modes_sharing_a_code_or_name_with_the_next,
    touching_journeys_under_a_faulty_one_that_spans_them_all,
    one_person_hired_and_let_go_day_after_day,
    namesakes_who_push_each_others_logins_along,
    addresses_handed_down,
    addresses_held_up_by_the_first_refusal,
]


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory, side_by_side):
    session = spark.newSession()
    root = tmp_path_factory.mktemp("chains")
    session.conf.set(MAX_SEQUENTIAL_ROWS.key, str(SEQUENTIAL_ROW_LIMIT))

    def check(scenario):
        operator, overrides, expected = scenario()
        exports = Exports(
            session, write_exports(root / scenario.__name__, BASE_EXPORTS | overrides)
        )
        outcomes = operator(exports.tables(), exports["requests"]).outcomes
        assert (
            sorted(seq for (seq,) in rows(outcomes.where("outcome = 'ok'"), "seq"))
            == expected
        )

    return side_by_side(test_chain, check)


@pytest.mark.parametrize(
    "case",
    [(scenario,) for scenario in CHAIN_SCENARIOS],
    ids=lambda case: case[0].__name__,
)
def test_chain(checks, case):
    checks[case].result()


@pytest.fixture(scope="module")
def growth_checks(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("growth")

    def check(scenario):
        session = spark.newSession()
        export_dir = root / scenario.__name__
        session.conf.set(MAX_SEQUENTIAL_ROWS.key, str(CHAIN_LENGTH // 10))
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set("spark.checkpoint.dir", str(export_dir / "scratch"))
        operator, overrides, expected = scenario()
        exports = Exports(session, write_exports(export_dir, BASE_EXPORTS | overrides))
        outcomes = operator(exports.tables(), exports["requests"]).outcomes
        assert (
            sorted(seq for (seq,) in rows(outcomes.where("outcome = 'ok'"), "seq"))
            == expected
        )

        checkpoints = (
            table_dir.rglob("*.parquet")
            for table_dir in (export_dir / "scratch").iterdir()
        )
        row_counts = [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in checkpoints
        ]
        # Rewriting pending requests would checkpoint several rounds' worth of rows in every round.
        assert (
            sum(count > 2 * CHAIN_LENGTH // 10 for count in row_counts) <= 6
            and sum(row_counts) < 10 * CHAIN_LENGTH
        )

    return side_by_side(test_rows_written_do_not_grow_with_the_turns, check)


@pytest.mark.parametrize(
    "case",
    [
        (touching_journeys_under_a_faulty_one_that_spans_them_all,),
        (one_person_hired_and_let_go_day_after_day,),
    ],
    ids=["journeys", "careers"],
)
def test_rows_written_do_not_grow_with_the_turns(growth_checks, case):
    growth_checks[case].result()


def test_non_conflicting_requests_skip_python_udf(village, monkeypatch):
    monkeypatch.delattr(turns, "_ruling_task")
    trips = [
        (
            "d@x",
            parse_timestamp(f"02-0{day} 08:00"),
            parse_timestamp(f"02-0{day} 09:00"),
            1,
            2,
        )
        for day in (1, 2, 3)
    ]
    requests = backlog(
        "add_journey", "email start_time end_time start_station end_station", *trips
    )
    hires = [(email, date(2024, 2, 1), "Ops") for email in ("b@x", "d@x")]
    requests += backlog(
        "add_contract", "email on_date service_name", *hires, first_seq=4
    )
    exports = village(requests=requests)
    for operator, count in (
        (journeys.ingest_journeys, 3),
        (contracts.staff_lifecycle, 2),
    ):
        outcomes = operator(exports.tables(), exports["requests"]).outcomes
        assert rows(outcomes, "outcome") == [("ok",)] * count
