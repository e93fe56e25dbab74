"""Graph analysis of the network: shortest travel times, connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.operators.ridership import ROUTE_KEY, filter_known_stations, route_demand
from farebox.plans.graphs import (
    add_reverse_edges,
    connected_components,
    page_rank,
    shortest_distances,
)
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.tables import Tables, union_all

# Stations with the same name and town form an interchange.
INTERCHANGE_KEY = ["name", "town"]


def _known_route_demand(tables: Tables) -> DataFrame:
    return filter_known_stations(tables, route_demand(tables), *ROUTE_KEY)


def _build_star_edges(stations: DataFrame, group_key: list[str]) -> DataFrame:
    """Link each `station_id` (src) to its group's minimum id (dst), avoiding all-pairs edges."""
    hubs = stations.groupBy(*group_key).agg(
        expr("min(station_id) AS dst"), expr("count(*) AS size")
    )
    return stations.join(hubs.where("size > 1"), group_key).selectExpr(
        "station_id AS src", "dst"
    )


def _build_interchange_edges(tables: Tables) -> DataFrame:
    return _build_star_edges(
        tables.station.withColumnRenamed("id", "station_id"), INTERCHANGE_KEY
    )


def shortest_travel_times(tables: Tables, walk_minutes: int = 5) -> DataFrame:
    """Return the shortest scheduled travel time for each station pair with recorded journeys.

    Travel between consecutive stops of a line takes its mode's `avg_interval` in either direction.
    Changing lines at a station is free; a walk within an interchange takes `walk_minutes`.
    """
    modes = tables.transport_type.where("avg_interval > 0")
    stops = (
        filter_known_stations(tables, tables.station_line, "station_id")
        .where("stop_position IS NOT NULL")
        .join(
            modes.selectExpr("code AS type_code", "avg_interval AS cost"), "type_code"
        )
    )
    next_stop = "lead(station_id) OVER (PARTITION BY line_code, type_code ORDER BY stop_position)"
    ride_edges = stops.selectExpr(
        "string(station_id) AS src", f"string({next_stop}) AS dst", "cost"
    )
    # Model each interchange as a virtual node that costs `walk_minutes` to enter and 0 to leave.
    interchange_edges = _build_interchange_edges(tables).selectExpr(
        "string(src) AS station", "'hall ' || dst AS hall"
    )
    walk_edges = interchange_edges.selectExpr(
        f"stack(2, station, hall, {walk_minutes}, hall, station, 0) AS (src, dst, cost)"
    )
    pairs = _known_route_demand(tables).selectExpr(
        "*", "string(start_station) AS origin", "string(end_station) AS target"
    )
    distances = shortest_distances(
        add_reverse_edges(ride_edges.where("dst IS NOT NULL")).unionByName(walk_edges),
        pairs,
    )
    return distances.selectExpr(*ROUTE_KEY, "journeys", "cost AS minutes")


def network_components(tables: Tables) -> DataFrame:
    """Return each station's connected component, component size and journeys to other components.

    Stations are connected by lines and interchanges.
    """
    stops = filter_known_stations(tables, tables.station_line, "station_id")
    edges = union_all(
        [_build_star_edges(stops, ["line_code"]), _build_interchange_edges(tables)]
    )
    stations = (
        tables.station.selectExpr("id AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS station_id", "coalesce(component, node) AS component")
    )
    component_sizes = stations.groupBy("component").agg(
        expr("count(*) AS component_size")
    )
    unserved_demand = (
        route_demand(tables)
        .join(stations.toDF("start_station", "start_component"), "start_station")
        .join(stations.toDF("end_station", "end_component"), "end_station")
        .where("start_component <> end_component")
        .groupBy(expr("start_station AS station_id"))
        .agg(expr("sum(journeys) AS unserved_journeys"))
    )
    return (
        lookup(stations, component_sizes, "component")
        .join(unserved_demand, "station_id", "left")
        .fillna(0, ["unserved_journeys"])
    )


def station_flow_rank(tables: Tables, damping: float = 0.85) -> DataFrame:
    """Compute station PageRank over passenger flows; arrivals from busy stations count more."""
    flows = materialize(
        _known_route_demand(tables)
        .where("start_station <> end_station")
        .selectExpr("start_station AS src", "end_station AS dst", "journeys AS weight")
    )
    arrivals = flows.groupBy(expr("dst AS node")).agg(expr("sum(weight) AS arrivals"))
    return (
        page_rank(tables.station.selectExpr("id AS node"), flows, damping)
        .join(arrivals, "node", "left")
        .selectExpr("node AS station_id", "coalesce(arrivals, 0) AS arrivals", "score")
    )
