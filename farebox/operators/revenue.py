"""Reports on billing, receivables and revenue under alternative tariffs."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.dates import (
    BILL_PERIOD,
    FIRST_DAY_OF_PERIOD,
    PeriodRange,
    period,
    period_of,
)
from farebox.functions.money import (
    as_double,
    to_decimal,
    exact_sum,
    round_double_to_cents,
)
from farebox.operators.fares import with_fares
from farebox.operators.pricing import (
    ACCOUNT_KEY,
    STANDARD_TARIFF,
    Tariff,
    price_accounts,
)
from farebox.operators.subscribers import covers_day, pass_calendar
from farebox.operators.travelers import traveler_emails, traveler_names
from farebox.plans.joins import lookup
from farebox.tables import Tables
from farebox.totals import REVENUE

# Inclusive upper bounds of the recent and late aging buckets. Older debt goes in the old bucket.
RECENT_MONTHS, LATE_MONTHS = 3, 6


def _bills_with_traveler_names(tables: Tables, bills: DataFrame) -> DataFrame:
    return lookup(bills, traveler_names(tables), "traveler_id", "inner").selectExpr(
        "lastname", "firstname", "id AS bill_number", "amount AS bill_amount"
    )


def all_bills(tables: Tables) -> DataFrame:
    """Return all bills of known travelers with their names, ordered by bill number."""
    return _bills_with_traveler_names(tables, tables.billing).orderBy("bill_number")


def unpaid_bills(tables: Tables) -> DataFrame:
    """Return unpaid bills ordered by traveler name, excluding those with a null `is_paid`."""
    unpaid = _bills_with_traveler_names(tables, tables.billing.where("is_paid = false"))
    return unpaid.orderBy(*tables.alphabetical("lastname", "firstname"), "bill_number")


def monthly_revenue(tables: Tables) -> DataFrame:
    """Return the bill count and total amount per month, regardless of payment status."""
    total_expr = f"{as_double('coalesce(regular, 0)', 'outsized')} AS total"
    monthly_totals = tables.totals(REVENUE).selectExpr(
        "year", "month", "bills", total_expr
    )
    return monthly_totals.orderBy("year", "month")


def receivables_aging(tables: Tables, today: date) -> DataFrame:
    """Return the dunning list: each traveler's outstanding balance by aging bucket."""

    def sum_owed(alias: str, condition: str):
        return expr(exact_sum(f"IF({condition}, amount, NULL)")).alias(alias)

    balances = (
        tables.billing.where(
            "is_paid = false AND amount > 0 AND bill_month BETWEEN 1 AND 12"
        )
        .withColumn("age", expr(f"{period(today.year, today.month)} - {BILL_PERIOD}"))
        .groupBy("traveler_id")
        .agg(
            expr("count(*) AS open_bills"),
            sum_owed("owed", "true"),
            sum_owed("owed_recent", f"age <= {RECENT_MONTHS}"),
            sum_owed("owed_late", f"age > {RECENT_MONTHS} AND age <= {LATE_MONTHS}"),
            sum_owed("owed_old", f"age > {LATE_MONTHS}"),
            expr("max(age) AS oldest_months"),
        )
    )
    return traveler_emails(tables).join(balances, "traveler_id")


def bill_reconciliation(tables: Tables, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return bills whose amount differs when repriced, e.g. due to late-arriving journeys."""
    bills = tables.billing.where(
        f"bill_month BETWEEN 1 AND 12 AND bill_year BETWEEN {MINYEAR} AND {MAXYEAR}"
    ).selectExpr(
        "id AS bill_id",
        "traveler_id",
        f"{BILL_PERIOD} AS period",
        f"{round_double_to_cents('amount')} AS billed",
    )
    repriced = price_accounts(tables, bills, PeriodRange.spanned_by(bills), tariff)
    exact_difference = (
        f"CAST({to_decimal('amount')} - {to_decimal('billed')} AS double)"
    )
    return repriced.where("NOT amount <=> billed").selectExpr(
        "bill_id",
        "traveler_id",
        "rides",
        "billed",
        "amount AS repriced",
        f"coalesce({exact_difference}, amount - billed) AS difference",
    )


def staff_discount_cost(
    tables: Tables,
    first_month: date,
    last_month: date,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the headcount, gross charges and waived amount per department and month."""
    periods = PeriodRange.between(first_month, last_month)
    employee_ids = tables.contract.selectExpr("employee_id AS id").distinct()
    accounts = employee_ids.join(tables.traveler, "id", "left_semi").selectExpr(
        "id AS traveler_id",
        f"explode(sequence({periods.first}L, {periods.last}L)) AS period",
    )
    return (
        price_accounts(tables, accounts, periods, tariff, selective=True)
        .where("service_name IS NOT NULL")
        .groupBy(
            expr("service_name AS service"), expr(f"{FIRST_DAY_OF_PERIOD} AS month")
        )
        .agg(
            expr("count(*) AS staff"),
            expr(f"{exact_sum('gross')} AS gross"),
            expr(f"{exact_sum('waived')} AS waived"),
        )
    )


def zone_fare_billing(tables: Tables, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Simulate zone fare charges per traveler and month, waiving rides covered by a pass.

    A ride is covered if one pass spans all its zones on its start date. Rides are pre-aggregated
    by day and zone range, and passes to one calendar per zone range, which bounds the rows per
    traveler on both sides of the join.
    """
    journeys = tables.distinct_journeys(
        "traveler_id",
        f"{period_of('start_month')} AS period",
        "day(start_time) AS day",
        "start_station",
        "end_station",
    )
    ride_counts = (
        with_fares(tables, journeys)
        .groupBy(*ACCOUNT_KEY, "day", "low_zone", "high_zone", "fare")
        .agg(expr("count(*) AS rides"))
    )
    periods = PeriodRange.spanned_by(tables.journey, period_of("start_month"))
    passes = (
        pass_calendar(tables, periods, "zone_from", "zone_to")
        .groupBy(*ACCOUNT_KEY)
        .agg(expr("collect_list(struct(zone_from, zone_to, days)) AS passes"))
    )
    covers_ride = f"p.zone_from <= low_zone AND high_zone <= p.zone_to AND {covers_day('p.days', 'day')}"
    is_covered = f"(fare IS NOT NULL AND exists(passes, p -> {covers_ride})) IS TRUE"
    return (
        ride_counts.join(passes, ACCOUNT_KEY, "left")
        .withColumn("is_covered", expr(is_covered))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            expr("sum(rides) AS rides"),
            expr("sum(IF(fare IS NULL, rides, 0)) AS unpriced"),
            expr("sum(IF(is_covered, rides, 0)) AS covered"),
            expr(f"{exact_sum('IF(is_covered, NULL, fare)', 'rides')} AS zone_charge"),
        )
        .selectExpr(
            "traveler_id",
            f"{FIRST_DAY_OF_PERIOD} AS month",
            "rides",
            "unpriced",
            "covered",
            "zone_charge",
            f"CAST({tariff.ride_charge()} AS double) AS flat_charge",
        )
    )
