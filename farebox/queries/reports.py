"""Standard reports and lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import (
    fares,
    network,
    offers,
    revenue,
    staff,
    subscribers,
    travelers,
)
from farebox.queries.context import TODAY, read_request_backlog, load_export_tables

STAFF_CENSUS_DATES = (date(2023, 6, 30), date(2024, 1, 1), date(2024, 1, 15))


def modes_by_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Return transport modes with a vehicle capacity of 50 to 300 passengers."""
    return network.modes_by_capacity(load_export_tables(spark, folder))


def stations_in_town(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations in Villejuif."""
    return network.stations_in_town(load_export_tables(spark, folder))


def station_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station with its fare zone name."""
    return network.station_zones(load_export_tables(spark, folder))


def stations_per_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Count stations per transport mode."""
    return network.stations_per_mode(load_export_tables(spark, folder))


def line_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's end-to-end running time."""
    return network.line_durations(load_export_tables(spark, folder))


def station_capacity_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations whose name starts with A, with their mode's capacity."""
    return network.station_capacity_by_prefix(load_export_tables(spark, folder))


def stations_on_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's stations in stop order."""
    return network.stations_on_lines(load_export_tables(spark, folder))


def zone_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transport modes available in each fare zone."""
    return network.zone_modes(load_export_tables(spark, folder))


def trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the zone fare for each journey."""
    return fares.trip_fares(load_export_tables(spark, folder))


def short_name_travelers(spark: SparkSession, folder: str) -> DataFrame:
    """Return travelers whose last name has at most four characters."""
    return travelers.short_name_travelers(load_export_tables(spark, folder))


def traveler_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Rank travelers alphabetically using French collation."""
    return travelers.traveler_directory(
        load_export_tables(spark, folder).collated("fr")
    )


def stations_near_travelers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations in each traveler's home town."""
    return travelers.stations_near_travelers(load_export_tables(spark, folder))


def traveler_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return travelers and the offers they have subscribed to."""
    return subscribers.traveler_offers(load_export_tables(spark, folder))


def unsubscribed_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return offers with no subscriptions."""
    return offers.unsubscribed_offers(load_export_tables(spark, folder))


def pending_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscriptions pending approval."""
    return subscribers.pending_subscriptions(load_export_tables(spark, folder))


def stale_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscriptions that are still not finalized after a year."""
    return subscribers.stale_subscriptions(load_export_tables(spark, folder), TODAY)


def offer_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all past and current subscribers of each offer."""
    return subscribers.offer_subscribers(load_export_tables(spark, folder))


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Look up active subscriptions for the ticket checks in the backlog."""
    return subscribers.active_subscriptions(
        load_export_tables(spark, folder), read_request_backlog(spark, folder)
    )


def current_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return current employees with their login and department."""
    return staff.current_employees(load_export_tables(spark, folder))


def service_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Count open contracts per department."""
    return staff.service_headcount(load_export_tables(spark, folder))


def staff_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logins of employees under contract on each census date."""
    return staff.staff_on_date(load_export_tables(spark, folder), STAFF_CENSUS_DATES)


def non_staff_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return travelers not under contract on each census date."""
    return staff.non_staff_on_date(
        load_export_tables(spark, folder), STAFF_CENSUS_DATES
    )


def traveler_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each traveler's subscriptions and contracts in chronological order."""
    return staff.traveler_timelines(load_export_tables(spark, folder))


def all_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill with the traveler's name."""
    return revenue.all_bills(load_export_tables(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bill count and total amount per month."""
    return revenue.monthly_revenue(load_export_tables(spark, folder))


def unpaid_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Return unpaid bills by traveler name."""
    return revenue.unpaid_bills(load_export_tables(spark, folder))
