"""Ridership reports. All metrics are computed on deduplicated journeys."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farebox.functions.dates import (
    DURATION_SECONDS,
    IS_VALID_DURATION,
    START_DAY,
    is_weekend,
)
from farebox.operators.fares import with_fares
from farebox.operators.journeys import RIDE_COLUMNS
from farebox.plans.joins import lookup
from farebox.plans.windows import SlicedWindow, last_non_null
from farebox.session import JOURNEYS_PER_TASK
from farebox.tables import Tables
from farebox.totals import ARRIVALS

ROUTE_KEY = ["start_station", "end_station"]
CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow


def filter_known_stations(tables: Tables, df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where every column in `columns` references an existing station."""
    for column in columns:
        df = lookup(
            df, tables.station.selectExpr(f"id AS {column}"), column, "left_semi"
        )
    return df


def route_demand(tables: Tables) -> DataFrame:
    """Count `journeys` per ordered station pair. Output scales with network size, not traffic."""
    journeys = tables.distinct_journeys(*ROUTE_KEY, where="end_station IS NOT NULL")
    return journeys.groupBy(*ROUTE_KEY).agg(expr("count(*) AS journeys"))


def daily_arrivals(tables: Tables) -> DataFrame:
    """Return `arrivals` per `station_id` and journey start `day`."""
    return tables.totals(ARRIVALS)


def station_daily_traffic(tables: Tables) -> DataFrame:
    """Return each station's average arrivals per active day, truncated to two decimals.

    An active day has at least one arrival; the average is null for stations with none. Stations
    that share a mode and a name are grouped only if they have the same number of active days.
    """
    arrival_totals = (
        daily_arrivals(tables)
        .groupBy(expr("station_id AS id"))
        .agg(expr("sum(arrivals) AS arrivals"), expr("count(*) AS days"))
    )
    return (
        tables.station.join(arrival_totals, "id", "left")
        .groupBy(expr("type_code AS type"), expr("name AS station"), "days")
        .agg(expr("sum(arrivals) AS arrivals"))
        .selectExpr("type", "station", "(100 * arrivals div days) / 100 AS entries")
        .orderBy(*tables.alphabetical("type", "station"))
    )


def station_peak_hours(tables: Tables) -> DataFrame:
    """Return each station's peak departure hour for weekdays and for weekends."""
    key = ["station_id", "day_type"]
    hourly = (
        tables.distinct_journeys(
            "start_station AS station_id",
            f"{START_DAY} AS day",
            "hour(start_time) AS hour",
        )
        .groupBy("station_id", "day", "hour")
        .agg(expr("count(*) AS n"))
        .withColumn("day_type", expr(f"IF({is_weekend('day')}, 'weekend', 'weekday')"))
    )
    by_hour_or_day = hourly.groupingSets(
        [[*key, "hour"], [*key, "day"]], *key, "hour", "day"
    )
    peaks = (
        by_hour_or_day.agg(expr("sum(n) AS n"))
        .withColumn("n", expr("IF(hour IS NULL, 0, n)"))
        .groupBy(*key)
        .agg(
            expr("sum(n) AS departures"),
            expr("max_by(hour, struct(n, -hour)) AS peak_hour"),
            expr("max(n) AS peak_departures"),
            expr("count(day) AS active_days"),
        )
    )
    return filter_known_stations(tables, peaks, "station_id")


def origin_destination_matrix(tables: Tables) -> DataFrame:
    """Return journey and traveler counts, mean duration and zone fare revenue per station pair.

    Only journeys between known stations with a valid duration are included.
    """
    journeys = tables.distinct_journeys(
        *ROUTE_KEY,
        "traveler_id",
        f"{DURATION_SECONDS} AS seconds",
        where=IS_VALID_DURATION,
    )
    route_totals = journeys.groupBy(*ROUTE_KEY).agg(
        expr("count(*) AS journeys"),
        expr("count(DISTINCT traveler_id) AS travelers"),
        expr("sum(seconds) AS seconds"),
    )
    return (
        with_fares(tables, route_totals)
        .where("low_zone IS NOT NULL")
        .selectExpr(
            *ROUTE_KEY,
            "journeys",
            "travelers",
            "CAST(seconds AS double) / (60 * journeys) AS avg_minutes",
            "CAST(fare AS double) * journeys AS fare_revenue",
        )
    )


def network_peak_load(tables: Tables) -> DataFrame:
    """Return the peak concurrent passengers and the vehicles required per mode and day.

    The load is a running sum of boardings and exits; a journey takes the mode of its start station.
    Journeys spanning midnight are added again at the start of the new day, so each mode and day
    can be summed independently. Local peaks are computed per 15-minute bucket, with parallelism
    scaled to the journey count, then offset by the load carried over from earlier buckets.
    """
    spark = tables.journey.sparkSession
    required_tasks = math.ceil(tables.journey.count() / JOURNEYS_PER_TASK.of(spark))
    num_tasks = max(required_tasks, spark.sparkContext.defaultParallelism)
    modes = tables.transport_type.selectExpr("code AS type_code", "capacity")
    stations = tables.station.selectExpr("id AS start_station", "type_code")
    day_key = ["type_code", "day"]
    bucket_key = ["quarter", "type_code"]
    bucket_expr = (
        "unix_date(CAST(time AS date)) * 96L + hour(time) * 4 + minute(time) DIV 15"
    )
    midnight = "CAST(CAST(end_time AS date) AS timestamp_ntz)"
    events_expr = f"""stack(3, start_time, 1, true, end_time, -1, false,
                        IF(start_time < {midnight}, {midnight}, NULL), 1, false)
               AS (time, step, is_boarding)"""
    journeys = tables.distinct_journeys(
        "start_station",
        "start_time",
        "end_time",
        where=IS_VALID_DURATION,
        tasks=num_tasks,
    )
    load_deltas = (
        lookup(journeys, stations, "start_station", "inner")
        .selectExpr("type_code", events_expr)
        .where("time IS NOT NULL")
        .withColumn("quarter", expr(bucket_expr))
        .repartition(num_tasks, *bucket_key)
        .groupBy(*bucket_key, "time")
        .agg(expr("sum(step) AS step"), expr("bool_or(is_boarding) AS has_boarding"))
    )
    bucket_window = (
        Window.partitionBy(*bucket_key).orderBy("time").rowsBetween(*CUMULATIVE_FRAME)
    )
    bucket_peaks = (
        load_deltas.withColumn("riders", F.sum("step").over(bucket_window))
        .groupBy(*bucket_key)
        .agg(
            expr("CAST(min(time) AS date) AS day"),
            expr("sum(step) AS step"),
            expr(
                "min(struct(-riders AS fewer, time)) FILTER (WHERE has_boarding) AS peak"
            ),
        )
    )
    day_window = (
        Window.partitionBy(*day_key).orderBy("quarter").rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        bucket_peaks.withColumn("earlier", F.sum("step").over(day_window) - col("step"))
        .where("peak IS NOT NULL")
        .groupBy(*day_key)
        .agg(
            expr(
                "min(struct(peak.fewer - earlier AS fewer, peak.time AS time)) AS peak"
            )
        )
        .join(modes, "type_code")
        .selectExpr(
            "type_code",
            "day",
            "-peak.fewer AS peak_riders",
            "peak.time AS peak_time",
            "IF(capacity > 0, (-peak.fewer - 1) div capacity + 1, NULL) AS vehicles",
        )
    )


def linked_trips(tables: Tables, transfer_minutes: int = 30) -> DataFrame:
    """Sessionize each traveler's journeys into linked trips.

    A journey is a transfer if it starts at the previous journey's end station, strictly after its
    end time and within `transfer_minutes`.
    """
    is_transfer = f"""
        start_station = came_to AND start_time > came_at
        AND start_time - came_at <= INTERVAL {transfer_minutes} MINUTES
    """
    window = SlicedWindow(tables.journey, ["traveler_id"], ["start_time", "id"])
    legs = tables.distinct_journeys(
        *RIDE_COLUMNS,
        where=f"{IS_VALID_DURATION} AND end_station IS NOT NULL",
        scan=partial(
            window.preceding,
            came_to=last_non_null("end_station"),
            came_at=last_non_null("end_time"),
        ),
    )
    legs = window.running(legs, trip_id=last_non_null(f"IF({is_transfer}, NULL, id)"))
    return legs.groupBy("trip_id", "traveler_id").agg(
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
        expr("min_by(start_station, start_time) AS start_station"),
        expr("max_by(end_station, end_time) AS end_station"),
        expr("count(*) AS legs"),
    )


def line_segment_loads(tables: Tables) -> DataFrame:
    """Count direct journeys in each direction on every segment between consecutive line stops.

    Each route is assigned to the line with the fewest stops between its stations. Its journeys are
    added at the lower stop and subtracted at the higher, so a running sum along the line gives the
    load.
    """
    line_window = "OVER (PARTITION BY line_code ORDER BY stop_position)"
    stops = tables.station_line.where("stop_position IS NOT NULL").selectExpr(
        "*",
        f"row_number() {line_window} AS stop",
        f"lead(stop_position) {line_window} AS to_position",
    )
    boardings = stops.selectExpr(
        "line_code", "station_id AS start_station", "stop AS boards"
    )
    exits = stops.selectExpr("line_code", "station_id AS end_station", "stop AS leaves")
    routes = (
        route_demand(tables)
        .where("start_station <> end_station")
        .join(boardings, "start_station")
        .join(exits, ["line_code", "end_station"])
        .groupBy(*ROUTE_KEY, "journeys")
        .agg(
            expr(
                "min(struct(abs(leaves - boards) AS hops, line_code, boards, leaves)) AS ride"
            )
        )
        .select("journeys", "ride.*")
    )
    delta_expr = (
        "stack(2, least(boards, leaves), journeys, greatest(boards, leaves), -journeys)"
    )
    load_deltas = (
        routes.selectExpr(
            "line_code", "boards < leaves AS upwards", f"{delta_expr} AS (stop, step)"
        )
        .groupBy("line_code", "stop")
        .agg(
            expr("sum(IF(upwards, step, 0)) AS up"),
            expr("sum(IF(upwards, 0, step)) AS down"),
        )
    )
    return (
        stops.join(load_deltas, ["line_code", "stop"], "left")
        .selectExpr(
            "line_code",
            "stop_position AS from_position",
            "to_position",
            f"coalesce(sum(up) {line_window}, 0) AS forward",
            f"coalesce(sum(down) {line_window}, 0) AS backward",
        )
        .where("to_position IS NOT NULL")
    )
