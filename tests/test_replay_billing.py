"""Test replaying a request log that contains repeated billing runs for the same month."""

from datetime import date

from farebox import Exports, Store
from farebox.jobs.requests import apply_requests, replay_request_log
from farebox.operators import journeys, pricing
from farebox.session import MAX_SEQUENTIAL_ROWS, SHUFFLE_CLEANUP_KEY
from farebox.sources.exports import tables_to_exports
from tests.clerk import ReferenceModel
from tests.steps import watching
from tests.support import assert_same_rows, read_exports, rows, write_exports
from tests.village import TODAY, BASE_EXPORTS, parse_timestamp, backlog, make_traveler

INTERLEAVED_RUNS = 40
JOURNEY_ARGUMENTS = "email start_time end_time start_station end_station"
# Travelers 3 to 11 initially owe nothing. These requests make each of them billable in turn,
# except traveler 10.
CALLS = [
    ("update_service", "service_name discount", ("Board", 100)),
    (
        "add_journey",
        JOURNEY_ARGUMENTS,
        ("10@x", parse_timestamp("01-08 08:00"), parse_timestamp("01-08 08:10"), 1, 2),
    ),
    ("update_service", "service_name discount", ("Board", 40)),
    ("update_status", "subscription_id status", (3, "Registered")),
    ("update_offer_price", "offer_code price", ("FREE", 2.0)),
    ("end_contract", "email on_date", ("6@x", date(2023, 12, 1))),
    ("update_status", "subscription_id status", (5, "Registered")),
    (
        "add_journey",
        JOURNEY_ARGUMENTS,
        ("8@x", parse_timestamp("01-09 08:00"), parse_timestamp("01-09 08:10"), 1, 2),
    ),
    ("add_bill", "email bill_year bill_month", ("8@x", 2024, 1)),
    ("update_service", "service_name discount", ("Most", 10)),
    ("add_service", "service_name discount", ("Later", 30)),
]


def exports():
    calls = [("update_status", "subscription_id status", (5, "Pending"))]
    billing_runs = [
        ("generate_bill", "bill_year bill_month", (2024, 1))
    ] * INTERLEAVED_RUNS
    for call in CALLS:
        calls += [*billing_runs, call]
    start_date = date(2023, 1, 1)
    subscriptions = [
        (4, 5, "FREE"),
        (5, 7, "MON"),
        (6, 8, "NIL"),
        (7, 9, "CENT"),
        (8, 10, "MON"),
    ]
    subscriptions += [(9, 6, "MON"), (10, 11, "MON")]
    contracts = [
        (3, 6, "All"),
        (4, 9, "Most"),
        (5, 10, "All"),
        (6, 11, "All"),
        (7, 11, "Later"),
    ]
    extra_rows = {
        "travelers": [
            make_traveler(n, "Eve", "Roy", f"{n}@x", "Melun", f"Roy{n}")
            for n in range(5, 12)
        ],
        "services": [(4, "All", 100), (5, "Most", 90)],
        "staff_contracts": [(*contract, start_date, None) for contract in contracts],
        "offers": [
            (code, code, price, 1, 1, 1)
            for code, price in (("FREE", 0.0), ("NIL", 0.0), ("CENT", 0.01))
        ],
        "subscriptions": [
            (*subscription, start_date, "Registered") for subscription in subscriptions
        ],
    }
    requests = [
        backlog(*call, first_seq=seq)[0]
        for seq, call in enumerate(calls + billing_runs)
    ]
    return (
        BASE_EXPORTS
        | {name: BASE_EXPORTS[name] + extra_rows[name] for name in extra_rows}
        | {"requests": requests}
    )


def test_account_is_repriced_only_after_a_change(spark, tmp_path, monkeypatch):
    priced_counts = []
    original_with_amounts = pricing.with_amounts

    def spy_with_amounts(accounts, tariff):
        priced_counts.append(accounts.count())
        return original_with_amounts(accounts, tariff)

    monkeypatch.setattr(pricing, "with_amounts", spy_with_amounts)
    session = spark.newSession()
    exports_dir = write_exports(tmp_path / "exports", exports())
    session.conf.set(MAX_SEQUENTIAL_ROWS.key, "12")
    store = Store(session, tmp_path / "store", over=exports_dir)
    outcomes_df = replay_request_log(
        store, Exports(session, exports_dir)["requests"], TODAY
    )

    model = ReferenceModel(read_exports(exports_dir), TODAY)
    expected = [(result["seq"], result["outcome"]) for result in model.answer_all()]
    assert_same_rows(rows(outcomes_df, "seq", "outcome"), expected)
    bills_df = tables_to_exports(store.tables())["bills"]
    assert_same_rows(
        rows(bills_df), [tuple(map(bill.get, bills_df.columns)) for bill in model.bills]
    )
    assert [bill["traveler_id"] for bill in model.bills] == [*range(1, 10), 11]
    assert sum(priced_counts) < INTERLEAVED_RUNS


def test_batch_enables_shuffle_cleanup_and_restores_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    requests = backlog(
        "add_journey",
        JOURNEY_ARGUMENTS,
        ("d@x", parse_timestamp("01-09 08:00"), parse_timestamp("01-09 08:10"), 1, 2),
    )
    exports_dir = write_exports(
        tmp_path / "exports", BASE_EXPORTS | {"requests": requests}
    )
    store = Store(session, tmp_path / "store", over=exports_dir)
    with watching(lambda step: session.conf.get(SHUFFLE_CLEANUP_KEY)) as settings:
        apply_requests(
            store, journeys.ingest_journeys, Exports(session, exports_dir)["requests"]
        )
    assert set(settings) == {"true"}
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
