"""Approximate ridership metrics that trade a small, known error for constant memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farebox.functions.dates import DURATION_SECONDS, IS_VALID_DURATION
from farebox.operators.ridership import ROUTE_KEY, filter_known_stations, route_demand
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.tables import Tables


def approx_station_visitors(tables: Tables, precision: int = 13) -> DataFrame:
    """Estimate distinct travelers arriving at each station, monthly ('YYYY-MM') and overall ('all').

    Each month uses a HyperLogLog sketch with 2^precision registers (a standard error of about 1% by
    default), and the overall estimate uses their union. The input needs no deduplication.
    """
    monthly_sketches = (
        tables.journey.where("end_station IS NOT NULL")
        .groupBy(expr("end_station AS station_id"), "start_month")
        .agg(expr(f"hll_sketch_agg(traveler_id, {precision}) AS sketch"))
    )
    month_label = "format_string('%04d-%02d', year(start_month), month(start_month))"
    return (
        filter_known_stations(tables, monthly_sketches, "station_id")
        .withColumn("period", expr(f"explode(array({month_label}, 'all'))"))
        .groupBy("station_id", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS travelers"))
    )


def approx_duration_quantiles(tables: Tables, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 travel times per zone pair, with relative rank error 1/accuracy."""
    journeys = tables.distinct_journeys(
        *ROUTE_KEY,
        f"CAST({DURATION_SECONDS} AS double) AS seconds",
        where=IS_VALID_DURATION,
    )
    for endpoint in ("start", "end"):
        zones = tables.station.selectExpr(
            f"id AS {endpoint}_station", f"zone_id AS {endpoint}_zone"
        )
        journeys = lookup(journeys, zones, f"{endpoint}_station", "inner")
    return (
        journeys.groupBy("start_zone", "end_zone")
        .agg(
            expr("count(*) AS journeys"),
            expr(
                f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {accuracy}) AS quantiles"
            ),
        )
        .selectExpr(
            "start_zone",
            "end_zone",
            "journeys",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def frequent_routes(tables: Tables, support_denominator: int = 5000) -> DataFrame:
    """Return station pairs accounting for at least 1/support_denominator of journeys with an exit.

    Counts are exact: the network bounds the number of pairs, so partial aggregation already keeps
    memory constant and a sketch would save nothing.
    """
    demand = materialize(route_demand(tables))
    total_journeys = demand.selectExpr("sum(journeys)").scalar()
    return demand.where(col("journeys") * support_denominator >= total_journeys)
