"""Tests that extreme prices and subscription durations are not dropped or truncated."""

import math
from datetime import date

from farebox import Store
from farebox.jobs.billing import bill_month, rejected_bills_table
from farebox.operators import billing, fares, offers, revenue, staff
from farebox.operators.replay import replay_backlog
from tests.support import assert_same_rows, rows
from tests.village import TODAY, backlog


def priced(**prices):
    return [(code, code, price, 1, 1, 1) for code, price in prices.items()]


def test_extreme_pass_prices_are_not_billed_as_zero(village):
    tables = village(offers=priced(MON=1e18, YR=math.nan)).tables()
    outcomes_df = billing.monthly_billing_run(tables, 2024, 1, TODAY).outcomes
    large_row, nan_row = rows(outcomes_df.orderBy("traveler_id"), "passes", "amount")
    assert large_row == (1e18, 5e17) and all(map(math.isnan, nan_row))
    waived_df = revenue.staff_discount_cost(tables, date(2024, 1, 1), date(2024, 1, 1))
    assert sorted(rows(waived_df, "service", "waived")) == [
        ("Board", 10.0),
        ("Ops", 5e17),
    ]


def test_extreme_zone_price_is_charged_without_affecting_other_fares(spark, village):
    prices = [1.5, 1e18, 0.1, 0.2, math.inf, 3.0]
    tables = village(
        fare_zones=[(n, str(n), price) for n, price in enumerate(prices, start=1)],
        stations=[(n, str(n), "Paris", n, "M") for n in range(1, 7)],
    ).tables()
    trips = [(start, end) for start in range(1, 7) for end in range(1, 7)]
    trips_df = spark.createDataFrame(trips, ["start_station", "end_station"])
    expected = [
        (*trip, round(sum(prices[min(trip) - 1 : max(trip)]), 2)) for trip in trips
    ]
    assert sorted(rows(fares.quote_fares(tables, trips_df))) == expected
    charges = rows(revenue.zone_fare_billing(tables), "traveler_id", "zone_charge")
    assert sorted(charges) == [(1, 2e18), (2, 2e18), (3, 1e18)]


def test_large_negative_old_price_is_logged(village):
    updates = backlog("update_offer_price", "offer_code price", ("A", 1.0), ("B", 2.0))
    exports = village(offers=priced(A=-1e9, B=-1e300), requests=updates)
    inserted = offers.set_offer_prices(exports.tables(), exports["requests"]).inserted
    changes = rows(inserted["offer_price_history"], "old_price", "new_price")
    assert_same_rows(changes, [(-1e9, 1.0), (-1e300, 2.0)])


def test_two_million_year_subscription_has_exact_duration(village):
    tables = village(offers=[("MON", "Forever", 1.0, 24_000_001, 1, 1)]).tables()
    durations = rows(
        staff.traveler_timelines(tables).where("type = 'sub'"), "duration_days"
    )
    assert durations == [(5000 * 146_097 + days,) for days in (28, 31)]


def test_fraction_below_half_cent_rounds_down_in_batch_and_replay(village):
    requests = backlog("add_bill", "email bill_year bill_month", ("b@x", 2023, 5))
    exports = village(offers=priced(YR=10.0049996), requests=requests)
    for operator in (billing.issue_bills, replay_backlog):
        change = operator(exports.tables(), exports["requests"], today=TODAY)
        assert rows(change.inserted["billing"], "amount") == [(10.0,)]


def test_billing_run_rejects_only_invalid_bills(spark, village, tmp_path):
    services = [(1, "Ops", -5), (2, "Board", 10)]
    exports = village(services=services, offers=priced(MON=10.0, YR=-25.0))
    store = Store(spark, tmp_path, over=exports.folder.path)
    for _ in range(2):
        assert rows(bill_month(store, 2024, 1, TODAY), "traveler_id", "bill_id") == [
            (3, 1)
        ]
    assert rows(store.read("billing"), "amount") == [(9.0,)]
    assert sorted(
        rows(
            store.read(rejected_bills_table(2024, 1)), "traveler_id", "amount", "reason"
        )
    ) == [
        (1, 31.5, "discount is not from 0 to 100"),
        (2, -5.0, "amount is negative"),
    ]
