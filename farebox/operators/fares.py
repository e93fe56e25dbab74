"""Zone fares: a trip's fare is the sum of zone prices between its two stations, inclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.functions.money import as_double, to_decimal, overflow_amount
from farebox.plans.joins import lookup
from farebox.tables import Tables


def _by_direction(outbound_sql: str, inbound_sql: str) -> str:
    return f"""CASE WHEN _start.zone_id <= _end.zone_id THEN {outbound_sql}
                    WHEN _start.zone_id > _end.zone_id THEN {inbound_sql} END"""


# Expressions over the tariffs of a trip's two stations, `_start` and `_end`.
LOW_ZONE = _by_direction("_start.zone_id", "_end.zone_id")
HIGH_ZONE = _by_direction("_end.zone_id", "_start.zone_id")
ZONE_SUM = _by_direction("_end.through - _start.below", "_start.through - _end.below")
OVERSIZED_ZONE_SUM = _by_direction(
    "get(_end.outsized_from, _start.outsized_below)",
    "get(_start.outsized_from, _end.outsized_below)",
)
FARE = f"IF(_start.stretch = _end.stretch, {as_double(ZONE_SUM, OVERSIZED_ZONE_SUM)}, NULL)"
QUOTED_FARE = f"IF(_start IS NULL OR _end IS NULL, 0, {FARE})"
TARIFF_TYPE = """struct<
    zone_id: bigint, stretch: bigint, below: decimal(35,12), through: decimal(34,12),
    outsized_below: int, outsized_from: array<double>>"""


def station_tariffs(tables: Tables) -> DataFrame:
    """Return each station with the prefix sums of zone prices up to its zone.

    A fare is the difference of two prefix sums, which avoids a zone-pair table or a range join.
    Two zones share a `stretch` if and only if the ids between them are contiguous. Prices that
    overflow the decimal type cannot be subtracted reliably, so each zone stores the suffix sums of
    those up to itself. Zones are the rings of a single network, so the window uses one partition.
    """
    running_window = "OVER (PARTITION BY network ORDER BY id)"
    decimal_price = f"coalesce({to_decimal('price')}, 0)"
    overflow_price = overflow_amount("price")
    prefix_sums = tables.zone.selectExpr("true AS network", "*").selectExpr(
        "id AS zone_id",
        f"{decimal_price} AS price",
        f"{overflow_price} IS NOT NULL AS is_outsized",
        f"count(*) {running_window} AS place",
        f"CAST(sum({decimal_price}) {running_window} AS decimal(34,12)) AS through",
        f"collect_list({overflow_price}) {running_window} AS outsized",
    )
    return tables.station.join(prefix_sums, "zone_id", "left").selectExpr(
        "id",
        """struct(
            zone_id,
            zone_id - place AS stretch,
            through - price AS below,
            through,
            size(outsized) - int(is_outsized) AS outsized_below,
            transform(outsized, (_, first) -> aggregate(
                slice(outsized, first + 1, size(outsized)), 0D, (total, next) -> total + next
            )) AS outsized_from
        ) AS tariff""",
    )


def _with_tariffs(tables: Tables, trips: DataFrame) -> DataFrame:
    tariffs = station_tariffs(tables)
    trips = lookup(trips, tariffs.toDF("start_station", "_start"), "start_station")
    return lookup(trips, tariffs.toDF("end_station", "_end"), "end_station")


def with_fares(tables: Tables, trips: DataFrame) -> DataFrame:
    """Add `low_zone`, `high_zone` and `fare` to rows with a start and end station.

    All three are null if either station is unknown. The fare is also null if a zone in the range
    is missing.
    """
    return _with_tariffs(tables, trips).selectExpr(
        *trips.columns,
        f"{LOW_ZONE} AS low_zone",
        f"{HIGH_ZONE} AS high_zone",
        f"{FARE} AS fare",
    )


def quote_fares(tables: Tables, trips: DataFrame) -> DataFrame:
    """Add each trip's quoted `fare`: 0 if a station is unknown, null if a zone in range is missing."""
    return _with_tariffs(tables, trips).selectExpr(
        *trips.columns, f"{QUOTED_FARE} AS fare"
    )


def trip_fares(tables: Tables) -> DataFrame:
    """Return the zone fare for each journey."""
    journeys = tables.distinct_journeys("start_station", "end_station")
    return quote_fares(tables, journeys).selectExpr("id AS journey_id", "fare")
