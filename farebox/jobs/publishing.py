"""Publish named reports and lookups as SQL views, SQL functions and stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.text import quoted, sort_keys
from farebox.jobs.loading import row_counts
from farebox.operators import (
    fares,
    history,
    network,
    offers,
    revenue,
    ridership,
    staff,
    subscribers,
    travelers,
)
from farebox.schema import TABLES
from farebox.sources.exports import Exports
from farebox.sources.store import Store
from farebox.tables import Tables
from farebox.totals import ARRIVALS, REVENUE


def report_builders(today: date) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the builders for the 19 standard reports, keyed by report name."""
    return {
        "modes_by_capacity": network.modes_by_capacity,
        "stations_in_town": network.stations_in_town,
        "station_zones": network.station_zones,
        "stations_per_mode": network.stations_per_mode,
        "line_durations": network.line_durations,
        "station_capacity_by_prefix": network.station_capacity_by_prefix,
        "short_name_travelers": travelers.short_name_travelers,
        "traveler_offers": subscribers.traveler_offers,
        "unsubscribed_offers": offers.unsubscribed_offers,
        "pending_subscriptions": subscribers.pending_subscriptions,
        "stale_subscriptions": partial(subscribers.stale_subscriptions, today=today),
        "current_employees": staff.current_employees,
        "service_headcount": staff.service_headcount,
        "all_bills": revenue.all_bills,
        "monthly_revenue": revenue.monthly_revenue,
        "unpaid_bills": revenue.unpaid_bills,
        "station_daily_traffic": ridership.station_daily_traffic,
        "offer_price_log": history.offer_price_log,
        "subscription_status_log": history.subscription_status_log,
    }


# Full-history reports, each with its builder and the running totals it is computed from.
INCREMENTAL_REPORTS = {
    "monthly_revenue": (revenue.monthly_revenue, REVENUE),
    "station_daily_traffic": (ridership.station_daily_traffic, ARRIVALS),
}

# Lookup views cover all keys. The SQL functions below filter them to a single key.
LOOKUP_VIEWS = {
    "stations_on_lines": network.stations_on_lines,
    "zone_modes": network.zone_modes,
    "stations_near_travelers": travelers.stations_near_travelers,
    "offer_subscribers": subscribers.offer_subscribers,
    "traveler_timelines": staff.traveler_timelines,
    "registered_passes": subscribers.registered_passes,
    "employee_contracts": staff.employee_contracts,
    "station_tariffs": fares.station_tariffs,
}

# Each `{column}` placeholder is replaced with that column's sort keys for the tables' collation.
TEXT_SORT_COLUMNS = ("type", "station", "subscriber", "login", "lastname", "firstname")
SQL_FUNCTIONS = (
    """stations_of_line(code string) RETURNS TABLE (stop_position int, station string) RETURN
       SELECT stop_position, station FROM stations_on_lines WHERE line_code = code
       ORDER BY stop_position NULLS LAST""",
    """modes_of_zone(zone bigint) RETURNS TABLE (type string) RETURN
       SELECT type FROM zone_modes WHERE zone_id = zone ORDER BY {type}""",
    """stations_near(traveler_email string) RETURNS TABLE (station string) RETURN
       SELECT station FROM stations_near_travelers WHERE email = traveler_email
       ORDER BY {station}""",
    """subscribers_of(code string) RETURNS TABLE (subscriber string) RETURN
       SELECT subscriber FROM offer_subscribers WHERE offer_code = code ORDER BY {subscriber}""",
    """passes_held(traveler_email string, on_date date) RETURNS TABLE (offer_code string) RETURN
       SELECT DISTINCT offer_code FROM registered_passes JOIN traveler ON traveler.id = traveler_id
       WHERE email = traveler_email AND on_date BETWEEN date_subscribed AND term_end
       ORDER BY offer_code""",
    f"""staff_on(on_date date) RETURNS TABLE (login string) RETURN
        SELECT login FROM employee_contracts WHERE {staff.ON_STAFF} ORDER BY {{login}}""",
    f"""non_staff_on(on_date date)
        RETURNS TABLE (lastname string, firstname string, has_worked string) RETURN
        SELECT lastname, firstname, IF(ever.traveler_id IS NULL, 'NO', 'YES') AS has_worked
        FROM traveler
        ANTI JOIN (SELECT traveler_id FROM employee_contracts WHERE {staff.STAYS_ON_STAFF}) now
          ON now.traveler_id = traveler.id
        LEFT JOIN (SELECT DISTINCT traveler_id FROM employee_contracts) ever
          ON ever.traveler_id = traveler.id
        ORDER BY has_worked DESC, {{lastname}}, {{firstname}}""",
    """timeline_of(traveler_email string)
       RETURNS TABLE (type string, name string, start_date date, duration interval day) RETURN
       SELECT type, name, start_date, try_cast(duration_days AS interval day)
       FROM traveler_timelines WHERE email = traveler_email ORDER BY start_date""",
    f"""tariff_of(station bigint) RETURNS {fares.TARIFF_TYPE} RETURN
        (SELECT max(tariff) FROM station_tariffs WHERE id = station)""",
    f"""fare_between(_start {fares.TARIFF_TYPE}, _end {fares.TARIFF_TYPE}) RETURNS double RETURN
        {fares.QUOTED_FARE}""",
    """trip_fare(from_station bigint, to_station bigint) RETURNS double RETURN
       fare_between(tariff_of(from_station), tariff_of(to_station))""",
)


def register_sql(
    spark: SparkSession, tables: Tables, today: date
) -> dict[str, DataFrame]:
    """Register the tables and reports as temporary views, and the lookups as SQL functions.

    Returns the report DataFrames, keyed by name.
    """
    reports = {
        name: builder(tables) for name, builder in report_builders(today).items()
    }
    views = {name: tables[name] for name in TABLES}
    views |= {name: builder(tables) for name, builder in LOOKUP_VIEWS.items()}
    for name, df in (views | reports).items():
        df.createOrReplaceTempView(name)
    sort_exprs = {
        name: ", ".join(sort_keys(tables.collation, name)) for name in TEXT_SORT_COLUMNS
    }
    for template in SQL_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {template.format(**sort_exprs)}"
        )
    return reports


def publish_reports(
    store: Store, today: date, collation: str | None = None
) -> DataFrame:
    """Register the SQL views and functions and write each sorted report to `reports/<name>`.

    All reports are computed from the same snapshot and written in one commit. Returns each report's
    `row_count` and `folder`. Reading a folder's files in name order preserves the row order.
    """
    reports = register_sql(store.spark, store.tables().collated(collation), today)
    table_names = {name: f"reports/{name}" for name in reports}
    store.commit(replaced={table_names[name]: df for name, df in reports.items()})
    folder_entries = (
        f"{quoted(name)}, {quoted(store.latest_folder(table_names[name]))}"
        for name in reports
    )
    return row_counts(
        {name: store.read(table_names[name]) for name in reports}
    ).selectExpr(
        "table_name AS report",
        "row_count",
        f"map({', '.join(folder_entries)})[table_name] AS folder",
    )


def refresh_report(store: Store, name: str, collation: str | None = None) -> DataFrame:
    """Refresh one of the INCREMENTAL_REPORTS, reading only rows added since the last refresh.

    The store keeps running totals for earlier rows, so the result matches a full recomputation.
    """
    builder, totals = INCREMENTAL_REPORTS[name]
    store.update_totals(totals)
    store.commit(
        replaced={f"reports/{name}": builder(store.tables().collated(collation))}
    )
    return store.read(f"reports/{name}")


def publish_status_periods(store: Store, exports: Exports) -> DataFrame:
    """Store the validity periods of a status archive as `status_periods`, and return them."""
    exports.require("status_archive")
    periods_df = history.subscription_status_periods(exports["status_archive"])
    store.commit(replaced={"status_periods": periods_df})
    return store.read("status_periods")
