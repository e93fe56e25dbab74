"""Reports on subscribers and pass validity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.dates import (
    FIRST_DAY_OF_PERIOD,
    TERM_END,
    PeriodRange,
    date_literal,
    period_of,
)
from farebox.functions.text import FULL_NAME, is_in
from farebox.operators.batches import filter_by_kind, with_traveler
from farebox.operators.subscriptions import UNFINISHED_STATUSES
from farebox.operators.travelers import traveler_names
from farebox.plans.joins import lookup, narrowed
from farebox.tables import Tables


def with_offers(tables: Tables, subscriptions: DataFrame) -> DataFrame:
    """Inner join subscriptions to their offers and add `term_end`."""
    offers = tables.offer.withColumnsRenamed({"code": "offer_code", "name": "offer"})
    joined = lookup(subscriptions, offers, "offer_code", "inner")
    return joined.withColumn("term_end", expr(TERM_END))


def registered_passes(tables: Tables) -> DataFrame:
    """Return passes (subscriptions with status `Registered`) joined to their offers."""
    return with_offers(tables, tables.subscription.where("status = 'Registered'"))


def pass_calendar(
    tables: Tables, periods: PeriodRange, *offer_columns: str
) -> DataFrame:
    """Return the days covered by a registered pass per traveler, period and `offer_columns`.

    `days` is a bitmask with one bit per day of the month; test it with `covers_day`. Each traveler
    has at most one row per offer and month regardless of subscription count, which prevents join
    fan-out. Term start and end dates are both inclusive.
    """
    start_period = period_of("date_subscribed")
    end_period = period_of("term_end")
    bounds = (
        f"greatest({start_period}, {periods.first})",
        f"least({end_period}, {periods.last})",
    )
    first_day = f"IF(period = {start_period}, day(date_subscribed), 1)"
    last_day = f"IF(period = {end_period}, day(term_end), 31)"
    return (
        registered_passes(tables)
        .where(f"date_subscribed <= term_end AND {bounds[0]} <= {bounds[1]}")
        .withColumn("period", expr(f"explode(sequence({bounds[0]}, {bounds[1]}))"))
        .groupBy("traveler_id", "period", *offer_columns)
        .agg(
            expr(
                f"bit_or(shiftleft(2L, {last_day}) - shiftleft(1L, {first_day})) AS days"
            )
        )
    )


def covers_day(days_bitmask: str, day_of_month: str) -> str:
    """Build a SQL predicate that checks whether a pass calendar bitmask includes `day_of_month`."""
    return f"bit_get({days_bitmask}, {day_of_month}) = 1"


def _with_names(tables: Tables, df: DataFrame) -> DataFrame:
    return lookup(df, traveler_names(tables), "traveler_id", "inner")


def traveler_offers(tables: Tables) -> DataFrame:
    """Return the distinct pairs of traveler name and offer across all subscriptions.

    Renewals and travelers with the same name are deduplicated.
    """
    return (
        _with_names(tables, with_offers(tables, tables.subscription))
        .select("lastname", "firstname", "offer")
        .distinct()
        .selectExpr(f"{FULL_NAME} AS `user`", "offer")
        .orderBy(*tables.alphabetical("offer", "`user`"))
    )


def pending_subscriptions(tables: Tables) -> DataFrame:
    """Return subscriptions awaiting approval, oldest first."""
    return (
        _with_names(tables, tables.subscription.where("status = 'Pending'"))
        .orderBy("date_subscribed", "id")
        .select("lastname", "firstname", "date_subscribed")
    )


def stale_subscriptions(tables: Tables, today: date, months: int = 12) -> DataFrame:
    """Return subscriptions still unfinished after at least `months` calendar months."""
    cutoff = f"add_months({date_literal(today)}, {-months})"
    stale = tables.subscription.where(
        f"{is_in('status', UNFINISHED_STATUSES)} AND date_subscribed <= {cutoff}"
    )
    return (
        _with_names(tables, with_offers(tables, stale))
        .orderBy(*tables.alphabetical("lastname", "firstname", "offer"), "id")
        .selectExpr("lastname", "firstname", "offer AS subscription", "status")
    )


def offer_subscribers(tables: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Return the distinct subscriber names per offer across all subscriptions.

    If `keys` is given, results are filtered to its `offer_code` values.
    """
    return (
        _with_names(tables, narrowed(tables.subscription, keys, "offer_code"))
        .selectExpr("offer_code", f"{FULL_NAME} AS subscriber")
        .distinct()
        .orderBy("offer_code", *tables.alphabetical("subscriber"))
    )


def active_subscriptions(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the traveler's passes valid on `on_date` for each ticket check in the backlog."""
    checks = filter_by_kind(requests, "list_subscription")
    checks = checks.withColumn("period", expr(period_of("on_date")))
    calendar = pass_calendar(tables, PeriodRange.spanned_by(checks), "offer_code")
    return (
        lookup(
            with_traveler(tables, checks), calendar, ["traveler_id", "period"], "inner"
        )
        .where(covers_day("days", "day(on_date)"))
        .select("seq", "offer_code", "email", "on_date")
        .orderBy("seq", "offer_code")
    )


def subscriber_base_monthly(
    tables: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Count holders per offer on each month's first day, with month-over-month gains and losses."""
    periods = PeriodRange.between(first_month, last_month)
    calendar = pass_calendar(
        tables, PeriodRange(periods.first - 1, periods.last), "offer_code"
    )
    # Emit each row twice, to count as `now` in its own month and as `before` in the next.
    explode_expr = "inline(array(struct(period, true AS now), struct(period + 1 AS period, false AS now)))"
    counts = (
        calendar.where(covers_day("days", "1"))
        .selectExpr("offer_code", "traveler_id", explode_expr)
        .groupBy("offer_code", "traveler_id", "period")
        .agg(expr("bool_or(now) AS now"), expr("bool_or(NOT now) AS before"))
        .groupBy("offer_code", "period")
        .agg(
            expr("count_if(now) AS holders"),
            expr("count_if(now AND NOT before) AS gained"),
            expr("count_if(before AND NOT now) AS lost"),
        )
    )
    offer_periods = tables.offer.selectExpr(
        "code AS offer_code",
        f"explode(sequence({periods.first}L, {periods.last}L)) AS period",
    )
    return (
        offer_periods.join(counts, ["offer_code", "period"], "left")
        .selectExpr(
            "offer_code", f"{FIRST_DAY_OF_PERIOD} AS month", "holders", "gained", "lost"
        )
        .fillna(0)
    )
