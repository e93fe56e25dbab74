"""Standard revenue, ridership and network analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import (
    estimates,
    models,
    offers,
    revenue,
    ridership,
    routing,
    subscribers,
)
from farebox.queries.context import TODAY, read_request_backlog, load_export_tables

FIRST_MONTH = date(2023, 7, 1)
LAST_MONTH = date(2024, 2, 1)


def zone_fare_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare travelers' monthly charges under zone fares with the flat charge."""
    return revenue.zone_fare_billing(load_export_tables(spark, folder))


def bill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return bills whose recalculated amount differs from the stored amount."""
    return revenue.bill_reconciliation(load_export_tables(spark, folder))


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return each traveler's outstanding balance by aging bucket."""
    return revenue.receivables_aging(load_export_tables(spark, folder), TODAY)


def staff_discount_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost of staff discounts per department from July 2023 to February 2024."""
    return revenue.staff_discount_cost(
        load_export_tables(spark, folder), FIRST_MONTH, LAST_MONTH
    )


def offer_price_at_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offer price as of each sign-up in the request backlog."""
    return offers.offer_price_at_signup(
        load_export_tables(spark, folder), read_request_backlog(spark, folder)
    )


def subscriber_base_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly subscriber counts, gains and losses per offer over the past year."""
    return subscribers.subscriber_base_monthly(
        load_export_tables(spark, folder), date(2023, 3, 1), TODAY
    )


def station_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's average arrivals per active day."""
    return ridership.station_daily_traffic(load_export_tables(spark, folder))


def origin_destination_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, riders, travel time and fares by origin and destination station."""
    return ridership.origin_destination_matrix(load_export_tables(spark, folder))


def station_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's peak hour on weekdays and weekends."""
    return ridership.station_peak_hours(load_export_tables(spark, folder))


def network_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent passengers per mode and day."""
    return ridership.network_peak_load(load_export_tables(spark, folder))


def linked_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize journeys into trips, allowing transfers of up to 30 minutes."""
    return ridership.linked_trips(load_export_tables(spark, folder))


def line_segment_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Count direct riders on each line segment."""
    return ridership.line_segment_loads(load_export_tables(spark, folder))


def shortest_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest scheduled travel time for each station pair in use."""
    return routing.shortest_travel_times(load_export_tables(spark, folder))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the network."""
    return routing.network_components(load_export_tables(spark, folder))


def station_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stations by centrality in the passenger flow graph."""
    return routing.station_flow_rank(load_export_tables(spark, folder))


def approx_station_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct travelers per station and month."""
    return estimates.approx_station_visitors(load_export_tables(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and upper-tail travel time quantiles between zones."""
    return estimates.approx_duration_quantiles(load_export_tables(spark, folder))


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes that account for at least one in 5,000 journeys."""
    return estimates.frequent_routes(load_export_tables(spark, folder))


def predict_unpaid_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the non-payment risk of each bill from December 2023 onward."""
    return models.predict_unpaid_bills(
        load_export_tables(spark, folder), date(2023, 12, 1)
    )


def forecast_station_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast daily arrivals per station for February 2024."""
    return models.forecast_station_arrivals(
        load_export_tables(spark, folder), LAST_MONTH, date(2024, 2, 29)
    )


def infer_missing_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing journey exits, holding out February 2024 as the test set."""
    return models.infer_missing_exits(load_export_tables(spark, folder), LAST_MONTH)


def segment_travelers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster regular travelers into four segments by time of travel."""
    return models.segment_travelers(load_export_tables(spark, folder))
