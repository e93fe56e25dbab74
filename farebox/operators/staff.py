"""Reports on staff and their contracts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from farebox.functions.dates import TERM_DAYS, date_array
from farebox.operators.subscribers import with_offers
from farebox.operators.travelers import traveler_emails, traveler_names
from farebox.plans.joins import lookup, narrowed
from farebox.tables import Tables

# On a contract's end date, the employee appears in both the staff and non-staff reports.
ON_STAFF = "date_start <= on_date AND (date_end IS NULL OR date_end >= on_date)"
STAYS_ON_STAFF = "date_start <= on_date AND (date_end IS NULL OR date_end > on_date)"


def employee_contracts(tables: Tables) -> DataFrame:
    """Return the contracts of travelers who have a login, with `traveler_id` and `login`."""
    contracts = tables.contract.withColumnRenamed("employee_id", "traveler_id")
    return lookup(contracts, tables.employee, "traveler_id", "inner")


def _explode_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    return df.withColumn("on_date", expr(f"explode({date_array(dates)})"))


def current_employees(tables: Tables) -> DataFrame:
    """Return one row per contract with no end date.

    Contracts with a future start date are included; those with a future end date are not.
    """
    open_contracts = employee_contracts(tables).where("date_end IS NULL")
    return (
        lookup(open_contracts, traveler_names(tables), "traveler_id", "inner")
        .orderBy(*tables.alphabetical("lastname", "firstname", "login"), "id")
        .selectExpr("lastname", "firstname", "login", "service_name AS service")
    )


def service_headcount(tables: Tables) -> DataFrame:
    """Count open contracts per department, including departments with none."""
    counts = (
        employee_contracts(tables)
        .where("date_end IS NULL")
        .groupBy(expr("service_name AS service"))
        .agg(expr("count(*) AS nb"))
    )
    services = tables.service.selectExpr("name AS service")
    headcounts = services.join(counts, "service", "left").fillna(0)
    return headcounts.orderBy(*tables.alphabetical("service"))


def staff_on_date(tables: Tables, dates: Iterable[date]) -> DataFrame:
    """Return one login per contract active on each date. End dates are inclusive."""
    return (
        _explode_dates(employee_contracts(tables), dates)
        .where(ON_STAFF)
        .orderBy("on_date", *tables.alphabetical("login"), "id")
        .select("on_date", "login")
    )


def non_staff_on_date(tables: Tables, dates: Iterable[date]) -> DataFrame:
    """Return the travelers with no active contract on each date. End dates are exclusive.

    `has_worked` is YES for anyone with a contract, even a future one; these rows sort first.
    """
    dates = list(dates)
    name_order = tables.alphabetical("lastname", "firstname")
    employment_dates = (
        _explode_dates(employee_contracts(tables), dates)
        .groupBy("traveler_id")
        .agg(
            expr(f"collect_set(on_date) FILTER (WHERE {STAYS_ON_STAFF}) AS employed_on")
        )
    )
    return (
        _explode_dates(
            traveler_names(tables).join(employment_dates, "traveler_id", "left"), dates
        )
        .where("array_contains(employed_on, on_date) IS NOT TRUE")
        .withColumn("has_worked", expr("IF(employed_on IS NULL, 'NO', 'YES')"))
        .orderBy("on_date", desc("has_worked"), *name_order, "traveler_id")
        .select("on_date", "lastname", "firstname", "has_worked")
    )


def traveler_timelines(tables: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Return each traveler's subscriptions (`sub`) and contracts (`ctr`), ordered by start date.

    If `keys` is given, results are filtered to its `email` values. `duration_days` is null for
    open contracts and is not capped, however long the term.
    """
    subscriptions = with_offers(tables, tables.subscription).selectExpr(
        "id",
        "traveler_id",
        "'sub' AS type",
        "offer AS name",
        "date_subscribed AS start_date",
        f"{TERM_DAYS} AS duration_days",
    )
    contracts = employee_contracts(tables).selectExpr(
        "id",
        "traveler_id",
        "'ctr' AS type",
        "service_name AS name",
        "date_start AS start_date",
        "bigint(datediff(date_end, date_start)) AS duration_days",
    )
    entries = subscriptions.unionByName(contracts)
    return (
        lookup(
            entries,
            narrowed(traveler_emails(tables), keys, "email"),
            "traveler_id",
            "inner",
        )
        .orderBy("email", "start_date", "type", "id")
        .select("email", "type", "name", "start_date", "duration_days")
    )
