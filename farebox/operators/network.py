"""Write operators and queries for transport modes, fare zones, stations, lines and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lower

from farebox.functions.guards import rejected
from farebox.operators.batches import SCHEMA_VIOLATION, handles, build_insert_change
from farebox.operators.conform import conform_arguments
from farebox.plans.joins import lookup, mark_known, narrowed
from farebox.plans.merges import (
    resolve_first_write_wins,
    resolve_first_write_wins_two_keys,
)
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import materialize
from farebox.tables import Change, Tables

# Exclusive lower bound on the price of a new zone.
ZONE_PRICE_FLOOR = 0.001

UNKNOWN_MODE = rejected("NOT type_code_known", "unknown mode")


@handles("add_transport_type")
def ingest_transport_types(tables: Tables, requests: DataFrame) -> Change:
    """Insert transport modes, enforcing uniqueness on both code and name."""
    guards = [
        rejected(
            "capacity <= 0 OR avg_interval <= 0", "capacity or interval is not positive"
        ),
        SCHEMA_VIOLATION,
        rejected("taken", "code or name is taken"),
    ]
    existing = tables.transport_type.withColumnRenamed("code", "type_code")
    conformed = conform_arguments(requests, "add_transport_type")
    resolved = resolve_first_write_wins_two_keys(
        conformed, ("type_code", "name"), existing, guards
    )
    return build_insert_change("add_transport_type", resolved, "type_code")


@handles("add_zone")
def ingest_zones(tables: Tables, requests: DataFrame) -> Change:
    """Insert fare zones with unique names.

    Every request that passes the price check consumes an id, even if it fails a later check. The
    resulting gaps matter: a trip across a missing zone id has no fare.
    """
    price_too_low = f"price <= {ZONE_PRICE_FLOOR}"
    guards = [
        rejected(price_too_low, "price is too low"),
        SCHEMA_VIOLATION,
        rejected("taken", "name is taken"),
    ]
    conformed = conform_arguments(requests, "add_zone")
    resolved = resolve_first_write_wins(
        conformed, "name", tables.zone.select("name"), guards
    )
    consumes_id = f"({price_too_low}) IS NOT TRUE"
    with_ids = assign_ids(resolved, ["seq"], tables.next_id("zone"), where=consumes_id)
    return build_insert_change(
        "add_zone", with_ids, "IF(outcome = 'ok', id, NULL) AS zone_id"
    )


@handles("add_station")
def ingest_stations(tables: Tables, requests: DataFrame) -> Change:
    """Insert stations with caller-supplied ids, requiring an existing zone and mode."""
    guards = [
        rejected("NOT zone_id_known", "unknown zone"),
        UNKNOWN_MODE,
        SCHEMA_VIOLATION,
        rejected("taken", "id is taken"),
    ]
    candidates = conform_arguments(
        requests, "add_station", "station_id", "name", "town"
    )
    candidates = mark_known(candidates, "zone_id", tables.zone, "id")
    candidates = mark_known(candidates, "type_code", tables.transport_type, "code")
    resolved = resolve_first_write_wins(
        candidates, "station_id", tables.station.select("id"), guards
    )
    return build_insert_change("add_station", materialize(resolved), "station_id")


@handles("add_line")
def ingest_lines(tables: Tables, requests: DataFrame) -> Change:
    """Insert lines without stops, requiring an existing mode and a unique code."""
    guards = [UNKNOWN_MODE, SCHEMA_VIOLATION, rejected("taken", "code is taken")]
    candidates = conform_arguments(requests, "add_line", "line_code")
    candidates = mark_known(candidates, "type_code", tables.transport_type, "code")
    resolved = materialize(
        resolve_first_write_wins(
            candidates, "line_code", tables.line.select("line_code"), guards
        )
    )
    return build_insert_change(
        "add_line", resolved, "IF(outcome = 'ok', line_code, NULL) AS line_code"
    )


@handles("add_station_to_line")
def ingest_line_stops(tables: Tables, requests: DataFrame) -> Change:
    """Add stations to lines of the same mode, keeping both station and position unique per line."""
    guards = [
        rejected("type_code IS NULL", "unknown station"),
        rejected("same_mode IS NULL", "no such line in the mode of the station"),
        SCHEMA_VIOLATION,
        rejected("taken", "station or position is already on the line"),
    ]
    stations = tables.station.selectExpr("id AS station_id", "type_code")
    lines = tables.line.selectExpr("line_code", "type_code", "true AS same_mode")
    candidates = conform_arguments(requests, "add_station_to_line", "stop_position")
    candidates = lookup(
        lookup(candidates, stations, "station_id"), lines, ["line_code", "type_code"]
    )
    unique_keys = ("station_id", "stop_position")
    resolved = resolve_first_write_wins_two_keys(
        candidates, unique_keys, tables.occupied_positions(), guards, ["line_code"]
    )
    return build_insert_change("add_station_to_line", resolved)


def _modes(tables: Tables) -> DataFrame:
    return tables.transport_type.withColumnsRenamed(
        {"code": "type_code", "name": "type"}
    )


def modes_by_capacity(tables: Tables, least: int = 50, most: int = 300) -> DataFrame:
    """Return the names of modes with a vehicle capacity between `least` and `most`, inclusive."""
    modes = tables.transport_type.where(col("capacity").between(least, most))
    return modes.select("name").orderBy(*tables.alphabetical("name"))


def stations_in_town(tables: Tables, town: str = "Villejuif") -> DataFrame:
    """Return the stations in `town`, matched case-insensitively."""
    stations = tables.station.where(lower("town") == town.lower())
    return stations.selectExpr("name AS station").orderBy(
        *tables.alphabetical("station")
    )


def station_zones(tables: Tables) -> DataFrame:
    """Return each station in a known zone with its zone name, ordered by zone id (innermost first)."""
    zones = tables.zone.selectExpr("id AS zone_id", "name AS zone")
    stations = tables.station.selectExpr("zone_id", "name AS station")
    ordered = stations.join(zones, "zone_id").orderBy(
        "zone_id", *tables.alphabetical("station")
    )
    return ordered.select("station", "zone")


def stations_per_mode(tables: Tables) -> DataFrame:
    """Return station counts per mode in descending order, omitting modes with no stations."""
    return (
        tables.station.join(_modes(tables), "type_code")
        .groupBy("type")
        .agg(expr("count(*) AS stations"))
        .orderBy(desc("stations"), *tables.alphabetical("type"))
    )


def line_durations(tables: Tables) -> DataFrame:
    """Return each line's end-to-end duration, using its mode's interval between consecutive stops."""
    return (
        tables.station_line.groupBy("line_code", "type_code")
        .agg(expr("count(*) AS stops"))
        .join(_modes(tables), "type_code")
        .selectExpr(
            "type",
            "line_code AS line",
            "greatest((stops - 1) * avg_interval, 0) AS minutes",
        )
        .orderBy(*tables.alphabetical("type", "line"))
    )


def station_capacity_by_prefix(tables: Tables, prefix: str = "A") -> DataFrame:
    """Return stations whose name starts with `prefix` (case-insensitive) and their mode's capacity."""
    return (
        tables.station.where(lower("name").startswith(prefix.lower()))
        .join(_modes(tables), "type_code")
        .selectExpr("name AS station", "capacity")
        .orderBy(*tables.alphabetical("station"), "capacity")
    )


def stations_on_lines(tables: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Return each line's known stations in stop order, optionally filtered by `line_code` in `keys`."""
    station_names = tables.station.selectExpr("id AS station_id", "name AS station")
    return (
        narrowed(tables.station_line, keys, "line_code")
        .join(station_names, "station_id")
        .select("line_code", "stop_position", "station")
        .orderBy("line_code", asc_nulls_last("stop_position"))
    )


def zone_modes(tables: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Return the modes with a station in each zone, optionally filtered by `zone_id` in `keys`."""
    stations = narrowed(tables.station, keys, "zone_id")
    modes_by_zone = stations.join(_modes(tables), "type_code").select("zone_id", "type")
    return modes_by_zone.distinct().orderBy("zone_id", *tables.alphabetical("type"))
