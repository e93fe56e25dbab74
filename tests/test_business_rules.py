"""Test non-obvious business rules against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from farebox.operators import (
    billing,
    contracts,
    emails,
    fares,
    history,
    journeys,
    network,
    offers,
    revenue,
    ridership,
    staff,
    subscribers,
    travelers,
)
from farebox.operators.conform import conform_requests, conform_rows
from farebox.operators.pricing import Tariff
from tests.support import assert_same_rows, rows
from tests.village import TODAY, BASE_EXPORTS, parse_timestamp, backlog, make_traveler


def collect_outcomes(operator, exports, *extra_columns, **options):
    change = operator(exports.tables(), exports["requests"], **options)
    return rows(change.outcomes.orderBy("seq"), "outcome", *extra_columns)


def test_expired_and_future_passes_are_charged_and_half_cents_round_up(village):
    tables = village().tables()
    change = billing.monthly_billing_run(tables, 2024, 1, TODAY)
    bills = sorted(
        rows(change.outcomes, "bill_id", "traveler_id", "discount", "amount")
    )
    assert bills == [(1, 1, 50, 15.03), (2, 2, None, 50.0)]
    assert rows(revenue.monthly_revenue(tables.apply(change))) == [(2024, 1, 2, 65.03)]


def test_tariff_can_override_ride_price_and_charge_only_active_passes(village):
    tariff = Tariff(ride_price=Decimal("2.15"), active_passes_only=True)
    change = billing.monthly_billing_run(village().tables(), 2024, 1, TODAY, tariff)
    assert rows(change.outcomes.orderBy("traveler_id"), "amount") == [(2.15,), (4.3,)]


@pytest.mark.parametrize("year, month", [(2024, 3), (2025, 1), (2023, 13), (2023, 0)])
def test_billing_rejects_invalid_or_incomplete_month(village, year, month):
    with pytest.raises(billing.UnbillableMonth):
        billing.monthly_billing_run(village().tables(), year, month, TODAY)


def test_backfill_handles_many_months_and_extreme_years(village):
    months = [(year, month) for year in range(1990, 2001) for month in range(1, 13)]
    requests = backlog(
        "generate_bill", "bill_year bill_month", *months, (-(2**31), 1), (2**31 - 1, 1)
    )
    exports = village(requests=requests)
    *past_outcomes, future_outcome = collect_outcomes(
        billing.billing_backfill, exports, "total", today=TODAY
    )
    assert past_outcomes == [("ok", 40.05)] * 133
    assert future_outcome == ("rejected", 0.0)


def test_reconciliation_applies_discounts_and_passes_per_month_across_years(village):
    bills = [(1, 1, 2, 1999, 1.0), (2, 1, 2, 2023, 1.0), (3, 1, 1, 2024, 1.0)]
    tables = village(bills=bills).tables()
    tariff = Tariff(active_passes_only=True)
    repriced = rows(revenue.bill_reconciliation(tables, tariff), "bill_id", "repriced")
    assert sorted(repriced) == [(1, 0.0), (2, 5.03), (3, 10.0)]


def test_payment_for_zero_cost_month_succeeds_without_bill(village):
    payments = backlog(
        "pay_bill", "email bill_year bill_month", ("d@x", 2024, 1), ("a@x", 2024, 3)
    )
    outcomes = collect_outcomes(
        billing.settle_bills, village(requests=payments), "bill_id", today=TODAY
    )
    assert outcomes == [("ok", None), ("rejected", None)]


def test_fares_are_symmetric_zero_for_unknown_stations_and_null_across_zone_gaps(
    spark, village
):
    trips_sql = (
        "SELECT * FROM VALUES (1L, 3L), (3, 1), (1, 4), (1, 99), (1, NULL), (1, 5)"
    )
    pairs_df = spark.sql(trips_sql).toDF("start_station", "end_station")
    expected = [
        (1, 3, 6.75),
        (3, 1, 6.75),
        (1, 4, 1.5),
        (1, 99, 0),
        (1, None, 0),
        (1, 5, None),
    ]
    assert_same_rows(rows(fares.quote_fares(village().tables(), pairs_df)), expected)


def test_daily_arrivals_use_start_dates_and_are_truncated_not_rounded(village):
    traffic_df = ridership.station_daily_traffic(village().tables())
    assert rows(traffic_df.where("entries IS NOT NULL")) == [("M", "arago", 1.66)]


def test_nearby_stations_require_exact_town_match_and_are_sorted(village):
    extra_stations = [
        (6, "Zola", "Villejuif", 1, "M"),
        (7, "ARAGO", "Villejuif", 1, "B"),
    ]
    tables = village(stations=extra_stations + BASE_EXPORTS["stations"]).tables()
    nearby_df = travelers.stations_near_travelers(tables)
    assert rows(nearby_df.where("email IN ('a@x', 'c@x')")) == [
        ("a@x", "arago"),
        ("a@x", "zola"),
    ]


def test_monthly_subscription_from_january_31_ends_on_last_day_of_february(village):
    request_args = [
        ("a@x", date(2023, 2, 28)),
        ("a@x", date(2023, 3, 1)),
        ("a@x", date(2023, 1, 30)),
    ]
    exports = village(
        requests=backlog("list_subscription", "email on_date", *request_args)
    )
    active_df = subscribers.active_subscriptions(exports.tables(), exports["requests"])
    assert rows(active_df, "seq", "offer_code") == [(1, "MON")]


def test_employee_is_both_staff_and_non_staff_on_contract_end_date(village):
    tables = village().tables()
    dates = [date(2024, 1, 1)]
    assert rows(staff.staff_on_date(tables, dates), "login") == [
        ("Martin_A",),
        ("Roy_z",),
    ]
    non_staff = rows(staff.non_staff_on_date(tables, dates), "firstname", "has_worked")
    assert non_staff == [("Anne", "YES"), ("Alex", "NO"), ("zack", "NO")]


def test_transport_type_rejected_for_duplicate_code_does_not_reserve_name(village):
    request_args = ("A", "x", 1, 1), ("A", "y", 1, 1), ("C", "y", 1, 1)
    requests = backlog(
        "add_transport_type", "type_code name capacity avg_interval", *request_args
    )
    outcomes = collect_outcomes(
        network.ingest_transport_types, village(requests=requests)
    )
    assert outcomes == [("ok",), ("rejected",), ("ok",)]


def test_zone_rejected_for_duplicate_name_consumes_id(village):
    requests = backlog(
        "add_zone", "name price", ("Tiny", 0.001), ("Ring", 1.0), ("Edge", 1.0)
    )
    outcomes = collect_outcomes(
        network.ingest_zones, village(requests=requests), "zone_id"
    )
    assert outcomes == [("rejected", None), ("rejected", None), ("ok", 7)]


def test_login_collision_increments_initial_code_point_without_wrapping(village):
    request_args = [
        (email, date(2024, 1, day), "Ops") for email, day in [("b@x", 1), ("d@x", 1)]
    ]
    request_args += [("a@x", date(2024, 1, day), "Ops") for day in (1, 2)]
    exports = village(
        requests=backlog("add_contract", "email on_date service_name", *request_args)
    )
    outcomes = collect_outcomes(contracts.ingest_contracts, exports, "login")
    assert outcomes == [
        ("ok", "Martin_B"),
        ("ok", "Roy_{"),
        ("rejected", None),
        ("ok", "Martin_A"),
    ]


def test_contract_end_outcome_omits_login_from_later_rehire(village):
    contracts_without_login = [(1, 2, "Ops", date(2023, 1, 1), None)]
    end_requests = backlog("end_contract", "email on_date", ("b@x", date(2023, 5, 1)))
    rehire_args = "b@x", TODAY, "Ops"
    rehire_requests = backlog(
        "add_contract", "email on_date service_name", rehire_args, first_seq=2
    )
    exports = village(
        staff_contracts=contracts_without_login, requests=end_requests + rehire_requests
    )
    outcomes = collect_outcomes(contracts.staff_lifecycle, exports, "login")
    assert outcomes == [("ok", None), ("ok", "Martin_B")]


def test_journey_overlap_bounds_and_24_hour_limit_are_inclusive(village):
    intervals = [
        ("02-05 08:00", "02-05 09:00"),
        ("02-05 09:00", "02-05 10:00"),
        ("02-05 09:30", "02-05 10:30"),
        ("02-10 08:00", "02-11 08:00"),
        ("02-17 08:00", "02-18 08:00:01"),
        ("02-24 08:00", "02-24 08:00"),
    ]
    request_args = [
        ("d@x", parse_timestamp(start), parse_timestamp(end), 1, 2)
        for start, end in intervals
    ]
    requests = backlog(
        "add_journey",
        "email start_time end_time start_station end_station",
        *request_args
    )
    exports = village(requests=requests)
    outcomes = [
        outcome for (outcome,) in collect_outcomes(journeys.ingest_journeys, exports)
    ]
    assert outcomes == ["ok", "rejected", "ok", "ok", "rejected", "error"]


def test_rejects_journey_overlapping_stored_multi_week_journey(village):
    stored_journeys = [
        (1, 4, parse_timestamp("01-01 08:00"), parse_timestamp("02-20 08:00"), 1, 2)
    ]
    journey_args = (
        "d@x",
        parse_timestamp("02-19 08:00"),
        parse_timestamp("02-19 09:00"),
        1,
        2,
    )
    requests = backlog(
        "add_journey",
        "email start_time end_time start_station end_station",
        journey_args,
    )
    exports = village(journeys=stored_journeys, requests=requests)
    assert collect_outcomes(journeys.ingest_journeys, exports) == [("rejected",)]


def test_sub_cent_price_change_logs_equal_old_and_new_prices(village):
    request_args = (
        ("YR", 30.001),
        ("YR", 0.0),
        ("YR", 1e8),
        ("YR", float("nan")),
        ("YR", 1.005),
    )
    exports = village(
        requests=backlog("update_offer_price", "offer_code price", *request_args)
    )
    change = offers.set_offer_prices(exports.tables(), exports["requests"])
    price_history = rows(
        change.inserted["offer_price_history"].orderBy("seq"), "old_price", "new_price"
    )
    assert price_history == [(30.0, 30.0), (30.0, 1.01)]


def test_snapshot_diff_logs_updates_but_not_inserts(village):
    monthly_offer, *other_offers = BASE_EXPORTS["offers"]
    before = village().tables()
    now = parse_timestamp("03-01")
    after = village(
        offers=[
            ("MON", "Monthly", 11.0, 1, 1, 2),
            ("TOO", *monthly_offer[1:]),
            *other_offers,
        ],
        subscriptions=[(n, 4, "MON", TODAY, "Registered") for n in (1, 3, 4)],
    ).tables()
    price_changes = rows(history.diff_price_snapshots(before, after, now))
    assert price_changes == [(None, "MON", now, 10.05, 11.0, None)]
    status_changes = rows(history.diff_status_snapshots(before, after, now))
    assert status_changes == [(None, "d@x", "MON", now, "Pending", "Registered", None)]


def test_shared_email_is_available_only_after_all_existing_owners_change_it(village):
    traveler_rows = [
        *BASE_EXPORTS["travelers"],
        make_traveler(5, "Twin", "Twin", "a@x", "Paris", "Twin_T"),
    ]
    retried_update = "Roy_z", "a@x"
    request_args = (
        retried_update,
        ("Twin_T", "a@x"),
        ("Martin_A", "m@x"),
        retried_update,
        ("Twin_T", "t@x"),
        retried_update,
    )
    requests = backlog("update_employee_mail", "login email", *request_args)
    exports = village(travelers=traveler_rows, requests=requests)
    outcomes = [
        outcome for (outcome,) in collect_outcomes(emails.set_employee_emails, exports)
    ]
    assert outcomes == ["rejected", "ok", "ok", "rejected", "ok", "ok"]


def test_missing_columns_get_defaults_and_explicit_nulls_are_preserved(spark):
    input_df = spark.sql(
        "SELECT 'MON    ' AS offer_code, boolean(NULL) AS bank_account_provided"
    )
    conformed_df = conform_rows("subscription", input_df)
    columns = (
        "offer_code",
        "bank_account_provided",
        "proof_of_address_provided",
        "violations",
    )
    assert rows(conformed_df, *columns) == [("MON  ", None, False, [])]


def test_requests_are_split_into_valid_and_flagged_rows(village):
    request_args = (
        ("a@x", "YR      ", TODAY),
        ("a@x", "YEARLY", TODAY),
        ("a@x", "YR", None),
    )
    exports = village(
        requests=backlog("add_subscription", "email offer_code on_date", *request_args)
    )
    conformed = conform_requests(exports["requests"])
    valid_rows = rows(
        conformed.rows["subscription"], "seq", "offer_code", "date_subscribed", "status"
    )
    assert valid_rows == [(1, "YR   ", TODAY, "Incomplete")]
    assert sorted(rows(conformed.flagged, "seq")) == [(2,), (3,)]
