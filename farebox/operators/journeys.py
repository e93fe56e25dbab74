"""Ingest reported journeys, validate the gate feed, and audit overlaps.

Two journeys of a traveler overlap if each starts at or before the other's end (closed intervals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from farebox.functions.dates import (
    IS_VALID_DURATION,
    EXCEEDS_MAX_DURATION,
    PeriodRange,
    period_of,
)
from farebox.functions.guards import apply_guards, error, rejected
from farebox.operators import overlaps
from farebox.operators.batches import (
    UNKNOWN_TRAVELER,
    handles,
    build_insert_change,
    with_traveler,
)
from farebox.plans.concurrency import run_concurrently
from farebox.plans.joins import lookup, mark_known
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    workspace,
)
from farebox.plans.sieves import is_larger_than, sifted
from farebox.plans.windows import SlicedWindow, total
from farebox.schema import START_MONTH
from farebox.tables import Change, Tables

RIDE_COLUMNS = ["traveler_id", "start_time", "end_time", "start_station", "end_station"]
STATIONS_KNOWN = "(start_station_known AND end_station_known)"
# Nearly all journeys are shorter than this. It only affects overlap search performance, not results.
SHORT_RIDE_INTERVAL = "INTERVAL 4 HOURS"

ADMISSION_GUARDS = [
    UNKNOWN_TRAVELER,
    rejected(EXCEEDS_MAX_DURATION, "longer than 24 hours"),
    rejected("timed AND cleared IS NULL", "overlaps another journey"),
    error("NOT timed", "a time is missing"),
    error("end_time <= start_time", "end is not after the start"),
    error(f"NOT {STATIONS_KNOWN}", "unknown station"),
]


def _mark_known_stations(tables: Tables, rides: DataFrame) -> DataFrame:
    for station_column in ("start_station", "end_station"):
        rides = mark_known(rides, station_column, tables.station, "id")
    return rides


def _find_overlap_candidates(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the stored journeys that could overlap a request, to avoid sorting the rest.

    Short journeys are bucketed by start day, so a request only checks the few days around it. The
    rare longer ones go into a sentinel `day` bucket, which every request checks.
    """
    long_ride_bucket = -(2**31)

    def epoch_day_sql(timestamp: str) -> str:
        return f"unix_date(CAST({timestamp} AS date))"

    first_day = epoch_day_sql(f"start_time - {SHORT_RIDE_INTERVAL}")
    last_day = epoch_day_sql("greatest(start_time, end_time)")
    days_sql = f"explode(array_append(sequence({first_day}, {last_day}), {long_ride_bucket})) AS day"
    join_keys = requests.selectExpr("traveler_id", days_sql)
    months = PeriodRange.spanned_by(
        requests, period_of("start_time"), period_of("end_time")
    )
    period_filter = months.journey_filter("end", in_feed=tables.repeated_journeys)
    stored_journeys = tables.journey.where(period_filter).selectExpr(
        "id",
        "traveler_id",
        "start_time",
        "end_time",
        f"IF(end_time - start_time > {SHORT_RIDE_INTERVAL}, {long_ride_bucket}, {epoch_day_sql('start_time')}) AS day",
    )
    return lookup(
        sifted(stored_journeys, join_keys),
        join_keys.distinct(),
        ["traveler_id", "day"],
        "left_semi",
    )


def _decide_admission(tables: Tables, requests: DataFrame) -> tuple[DataFrame, int]:
    """Return the requests with their outcomes, and the id for the first accepted journey."""
    resolved = with_traveler(
        tables, requests, large_batch=is_larger_than(requests, tables.traveler)
    )
    checked = _mark_known_stations(tables, resolved).selectExpr(
        "seq",
        "kind",
        *RIDE_COLUMNS,
        "start_station_known",
        "end_station_known",
        f"(traveler_id IS NOT NULL AND NOT {EXCEEDS_MAX_DURATION}) IS TRUE AS timed",
    )
    # Materialize so the batch size is known; a small batch can then filter journeys without a shuffle.
    checked, eligible_count = materialize_with_count(checked, "timed")
    eligible = checked.where("timed").selectExpr(
        "seq",
        "traveler_id",
        "start_time",
        "end_time",
        f"end_time > start_time AND {STATIONS_KNOWN} AS storable",
    )
    candidates = _find_overlap_candidates(tables, eligible).drop("day")
    candidates, (candidate_count, max_id) = materialize_with_metrics(
        candidates, "count(*)", "max(id)"
    )
    independent_jobs = (
        lambda: overlaps.filter_non_overlapping(
            eligible, candidates, eligible_count + candidate_count
        ),
        lambda: overlaps.build_overlap_window(eligible, eligible_count),
        lambda: tables.next_id("journey", taken=max_id),
    )
    non_overlapping, overlap_window, first_id = run_concurrently(
        requests.sparkSession, independent_jobs
    )
    accepted = overlaps.resolve_overlaps(non_overlapping, overlap_window).selectExpr(
        "seq", "true AS cleared"
    )
    return (
        apply_guards(checked.join(accepted, "seq", "left"), ADMISSION_GUARDS),
        first_id,
    )


@handles("add_journey")
def ingest_journeys(tables: Tables, requests: DataFrame) -> Change:
    """Insert reported journeys that overlap neither a stored journey nor one accepted earlier.

    Any stored journey with an end time can block a request, even if invalid. An invalid request is
    still checked for overlap, which determines `rejected` versus `error`, but never blocks another.
    """
    with workspace(requests.sparkSession) as persist_result:
        evaluated, first_id = _decide_admission(tables, requests)
        with_ids = assign_ids(
            evaluated, ["seq"], first_id, where="outcome = 'ok'", keep=persist_result
        )
    return build_insert_change(
        "add_journey", with_ids, "traveler_id", "start_time", "id AS journey_id"
    )


def validate_feed(tables: Tables, feed: DataFrame) -> DataFrame:
    """Deduplicate the gate feed, adding each journey's row count (`copies`) and validation `verdict`.

    The verdict is `stored` if the journey meets the table's constraints, or else the first violation.
    """
    journeys = feed.groupBy("id", *RIDE_COLUMNS).agg(expr("count(*) AS copies"))
    checked = _mark_known_stations(
        tables, mark_known(journeys, "traveler_id", tables.traveler, "id")
    )
    verdict = f"""
        CASE WHEN end_time IS NULL OR end_station IS NULL THEN 'no_exit'
             WHEN end_time <= start_time THEN 'not_after_start'
             WHEN {EXCEEDS_MAX_DURATION} THEN 'over_24h'
             WHEN NOT traveler_id_known THEN 'unknown_traveler'
             WHEN NOT {STATIONS_KNOWN} THEN 'unknown_station'
             ELSE 'stored' END
    """
    return checked.selectExpr(
        *journeys.columns, f"{START_MONTH} AS start_month", f"{verdict} AS verdict"
    )


def drop_redelivered_journeys(validated: DataFrame, processed: DataFrame) -> DataFrame:
    """Drop validated journeys that have already been processed.

    Reported journeys get their ids here rather than from the gates, so ids can collide. A different
    journey with an existing id gets the verdict `id_taken` instead of being dropped as a duplicate.
    """
    ride = struct(*RIDE_COLUMNS).alias("ride")
    new_journeys = validated.select("*", ride).join(
        processed.select("id", ride), ["id", "ride"], "left_anti"
    )
    verdict = expr("IF(verdict = 'stored' AND id_known, 'id_taken', verdict)")
    flagged = mark_known(new_journeys, "id", processed.select("id").distinct(), "id")
    return flagged.withColumn("verdict", verdict).select(*validated.columns)


def journey_overlap_audit(tables: Tables) -> DataFrame:
    """Return journeys that overlap others by the same traveler, a sign of double taps or pass sharing.

    A journey's overlap count is the number started by its end, minus the number ended before its
    start, minus one for itself. Both are running counts per traveler, which avoids a self-join.
    """
    journeys = tables.distinct_journeys(
        "traveler_id", "start_time", "end_time", where="end_time > start_time"
    )
    tap_events = journeys.selectExpr(
        "traveler_id",
        "id",
        "stack(2, start_time, false, end_time, true) AS (time, is_exit)",
    )
    entry_events = tables.journey.selectExpr(
        "*", "start_time AS time", "false AS is_exit"
    )
    running_counts = SlicedWindow(
        entry_events, ["traveler_id"], ["time", "is_exit", "id"]
    ).running(
        tap_events, started=total("int(NOT is_exit)"), ended=total("int(is_exit)")
    )
    return (
        running_counts.groupBy(expr("id AS journey_id"), "traveler_id")
        .agg(expr("sum(IF(is_exit, started, -ended)) - 1 AS overlap_count"))
        .where("overlap_count > 0")
    )


def double_charged_journeys(tables: Tables) -> DataFrame:
    """Return the journeys that would have been rejected for overlap if ingested in id order.

    The gates do not check for overlaps, and billing charges every journey. Excluding these leaves
    no overlaps per traveler. Only journeys with a positive duration of at most a day are considered.
    """
    journeys = tables.distinct_journeys(*RIDE_COLUMNS[:3], where=IS_VALID_DURATION)
    journeys = materialize(
        journeys.selectExpr("id AS seq", *RIDE_COLUMNS[:3], "true AS storable")
    )
    accepted = overlaps.resolve_overlaps(
        journeys, overlaps.build_overlap_window(journeys)
    )
    return journeys.join(accepted, "seq", "left_anti").selectExpr(
        "seq AS journey_id", *RIDE_COLUMNS[:3]
    )
