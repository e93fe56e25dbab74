"""Check reports, audits and analyses against hand-computed results for a small dataset."""

from datetime import date

import pytest

from farebox import Exports
from farebox.operators import network, staff, subscribers, travelers
from farebox.queries import standard_queries
from tests.support import assert_same_rows, rows, write_exports
from tests.village import BASE_EXPORTS, parse_timestamp, backlog

JANUARY = date(2024, 1, 1)
FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
REPORT_EXPORTS = BASE_EXPORTS | {
    "subscriptions": [
        *BASE_EXPORTS["subscriptions"],
        (4, 1, "MON", JANUARY, "Registered"),
    ],
    "journeys": [
        (1, 1, parse_timestamp("01-05 08:00"), parse_timestamp("01-05 08:30"), 1, 2),
        (2, 1, parse_timestamp("01-05 09:00"), parse_timestamp("01-05 09:10"), 2, 3),
        (3, 1, parse_timestamp("01-05 09:10"), parse_timestamp("01-05 09:40"), 3, 1),
        *[(4, 2, parse_timestamp("01-05 08:15"), parse_timestamp("01-05 09:05"), 1, 2)]
        * 2,
        (5, 2, parse_timestamp("01-06 10:00"), parse_timestamp("01-06 10:20"), 4, 5),
        (6, 9, parse_timestamp("01-06 11:00"), parse_timestamp("01-06 11:00"), 1, None),
    ],
    "bills": [
        (1, 1, 12, 2023, 10.5, False),
        (2, 1, 11, 2023, 20.0, False),
        (3, 1, 8, 2023, 1.25, False),
        (4, 2, 12, 2023, -3.0, True, 101),
    ],
    "requests": [
        *backlog("update_offer_price", "offer_code price", ("YR", 31.0)),
        *backlog("add_subscription", "offer_code", ("YR",), first_seq=2),
        *backlog("update_offer_price", "offer_code price", ("YR", 32.0), first_seq=3),
        *backlog("add_zone", "name", ("Ring",), first_seq=4),
    ],
    "status_archive": [
        (5, "a@x", "MON", parse_timestamp("01-01"), "Incomplete", "Pending"),
        (8, "a@x", "MON", parse_timestamp("01-01"), "Incomplete", "Pending"),
        (2, "a@x", "MON", parse_timestamp("01-09"), "Pending", "Registered"),
        (3, "a@x", "MON", parse_timestamp("01-09"), "Pending", None),
        (4, None, "MON", parse_timestamp("01-02"), None, "Pending"),
    ],
}

# Expected rows for each query, excluding rows whose metrics are all zero.
EXPECTED_ROWS = {
    "modes_by_capacity": [("Bus",), ("Metro",)],
    "stations_in_town": [("Cité",), ("arago",)],
    "station_zones": [
        ("Alma", "Centre"),
        ("Alma", "Centre"),
        ("arago", "Ring"),
        ("Cité", "Outer"),
        ("Étang", "Far"),
    ],
    "stations_per_mode": [("Metro", 3), ("Bus", 2)],
    "station_capacity_by_prefix": [("Alma", 50), ("Alma", 300), ("arago", 300)],
    "short_name_travelers": [("Roy", "zack"), ("Roy", "zoé")],
    "traveler_offers": [
        ("Martinez Anne", "Monthly"),
        ("Roy zack", "Monthly"),
        ("Martineau Alex", "Yearly"),
    ],
    "unsubscribed_offers": [("Unused",)],
    "pending_subscriptions": [("Roy", "zack", date(2023, 3, 1))],
    "current_employees": [("Roy", "zoé", "Roy_z", "Board")],
    "service_headcount": [("Board", 1), ("Idle", 0), ("Ops", 0)],
    "all_bills": [
        ("Martinez", "Anne", 1, 10.5),
        ("Martinez", "Anne", 2, 20.0),
        ("Martinez", "Anne", 3, 1.25),
        ("Martineau", "Alex", 4, -3.0),
    ],
    "receivables_aging": [(1, "a@x", 3, 31.75, 10.5, 20.0, 1.25, 7)],
    "audit_checks": [
        ("journeys", "6", "end_time"),
        ("bills", "4", "amount"),
        ("bills", "4", "discount_applied"),
    ],
    "audit_keys": [("journeys", "id", "4", 2, 0), ("fare_zones", "name", "Ring", 1, 1)],
    "audit_references": [("journeys", "traveler_id", "6", "9")],
    "journey_overlap_audit": [(2, 1, 1), (3, 1, 1)],
    "assign_ids": [(1, 1), (4, 2), (2, 3), (3, 4), (5, 5), (6, 6)],
    "linked_trips": [
        (1, 1, parse_timestamp("01-05 08:00"), parse_timestamp("01-05 09:10"), 1, 3, 2),
        (3, 1, parse_timestamp("01-05 09:10"), parse_timestamp("01-05 09:40"), 3, 1, 1),
        (4, 2, parse_timestamp("01-05 08:15"), parse_timestamp("01-05 09:05"), 1, 2, 1),
        (5, 2, parse_timestamp("01-06 10:00"), parse_timestamp("01-06 10:20"), 4, 5, 1),
    ],
    "network_peak_load": [
        ("M", FRIDAY, 2, parse_timestamp("01-05 08:15"), 1),
        ("B", SATURDAY, 1, parse_timestamp("01-06 10:00"), 1),
    ],
    "line_segment_loads": [("M1", 1, 2, 2, 1), ("M1", 2, 7, 1, 1)],
    "zone_fare_billing": [
        (1, JANUARY, 3, 0, 1, 12.0, 30.0),
        (2, JANUARY, 2, 1, 0, 3.75, 20.0),
        (9, JANUARY, 1, 1, 0, 0.0, 10.0),
    ],
    "subscriber_base_monthly": [
        ("MON", date(2023, 3, 1), 0, 0, 1),
        ("MON", JANUARY, 1, 1, 0),
        ("MON", date(2024, 2, 1), 1, 0, 0),
        ("MON", date(2024, 3, 1), 0, 0, 1),
    ],
    "station_peak_hours": [
        (1, "weekday", 2, 8, 2, 1),
        (1, "weekend", 1, 11, 1, 1),
        (2, "weekday", 1, 9, 1, 1),
        (3, "weekday", 1, 9, 1, 1),
        (4, "weekend", 1, 10, 1, 1),
    ],
    "origin_destination_matrix": [
        (1, 2, 2, 2, 40.0, 7.5),
        (2, 3, 1, 1, 10.0, 5.25),
        (3, 1, 1, 1, 30.0, 6.75),
        (4, 5, 1, 1, 20.0, None),
    ],
    "network_components": [
        (1, 1, 4, 0),
        (2, 1, 4, 0),
        (3, 1, 4, 0),
        (4, 1, 4, 1),
        (5, 5, 1, 0),
    ],
    "offer_price_at_signup": [(2, "YR", 31.0, 1, 32.0)],
    "approx_frequent_routes": [(1, 2, 2), (2, 3, 1), (3, 1, 1), (4, 5, 1)],
    "subscription_status_periods": [
        (
            5,
            "a@x",
            "MON",
            "Pending",
            parse_timestamp("01-01"),
            parse_timestamp("01-09"),
            "opens",
        ),
        (
            2,
            "a@x",
            "MON",
            "Registered",
            parse_timestamp("01-09"),
            parse_timestamp("01-09"),
            "continues",
        ),
        (3, "a@x", "MON", None, parse_timestamp("01-09"), None, "broken"),
        (4, None, "MON", "Pending", parse_timestamp("01-02"), None, "broken"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("busy"), REPORT_EXPORTS)


@pytest.fixture(scope="module")
def results(spark, folder, side_by_side):
    return side_by_side(
        test_answer, lambda name: rows(standard_queries()[name](spark, folder))
    )


@pytest.mark.parametrize("case", [(name,) for name in EXPECTED_ROWS], ids="".join)
def test_answer(results, case):
    actual = [row for row in results[case].result() if row[-3:] != (0, 0, 0)]
    assert_same_rows(actual, EXPECTED_ROWS[case[0]])


@pytest.mark.parametrize(
    "lookup, key, known, unknown, expected",
    [
        (network.stations_on_lines, "line_code", "B1", "?", (1, "Alma")),
        (network.zone_modes, "zone_id", 5, 4, ("Bus",)),
        (travelers.stations_near_travelers, "email", "d@x", "?", ("étang",)),
        (subscribers.offer_subscribers, "offer_code", "YR", "?", ("Martineau Alex",)),
        (
            staff.traveler_timelines,
            "email",
            "d@x",
            "?",
            ("sub", "Monthly", date(2023, 3, 1), 31),
        ),
    ],
)
def test_lookup_ignores_duplicate_and_unknown_keys(
    spark, folder, lookup, key, known, unknown, expected
):
    keys = spark.createDataFrame([(known,), (known,), (unknown,)], [key]).coalesce(1)
    assert rows(lookup(Exports(spark, folder).tables(), keys)) == [(known, *expected)]
