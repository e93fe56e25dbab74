"""Graph algorithms over (`src`, `dst`) edge DataFrames. None has an iteration limit."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize, workspace
from farebox.session import MAX_TASK_EDGES
from farebox.tables import union_all

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel greater than any path cost.
INFINITE_DISTANCE = 2**63 - 1


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node connected to it.

    The smallest node itself is omitted. Alternating large-star and small-star steps (Kiveris et
    al., SoCC 2014) turn every component into a star in about log n iterations, regardless of its
    diameter.
    """

    def with_smallest_neighbour(links: DataFrame) -> DataFrame:
        smallest = links.groupBy("src").agg(expr("least(min(dst), src) AS hub"))
        return lookup(links, smallest, "src", "inner")

    links = materialize(edges.where("src <> dst"))
    while True:
        large_star = with_smallest_neighbour(add_reverse_edges(links)).where(
            "dst > src"
        )
        small_star = with_smallest_neighbour(
            large_star.selectExpr("dst AS src", "hub AS dst")
        )
        star_edges = small_star.selectExpr(
            "IF(dst = hub, src, dst) AS src", "hub AS dst"
        ).distinct()
        links = materialize(star_edges)
        # At convergence, a node with a smaller neighbour has no other neighbour.
        unconverged = expr("min(dst) < src AND count(*) > 1 AS unfinished")
        if (
            add_reverse_edges(links)
            .groupBy("src")
            .agg(unconverged)
            .where("unfinished")
            .isEmpty()
        ):
            return links.toDF("node", "component")


def shortest_distances(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the integer shortest-path `cost` to each (`origin`, `target`) pair, or null if no path.

    If the graph fits in one task, it is broadcast and Dijkstra runs for each origin in parallel.
    Larger graphs use join-based Bellman-Ford from all origins at once.
    """
    spark = edges.sparkSession
    edges = materialize(
        edges.groupBy("src", "dst").agg(expr("bigint(min(cost)) AS cost"))
    )
    if edges.count() > MAX_TASK_EDGES.of(spark):
        pairs = materialize(pairs)
        return pairs.join(_bellman_ford(edges, pairs), ["origin", "target"], "left")

    adjacency = defaultdict(list)
    for src, dst, cost in edges.collect():
        adjacency[src].append((dst, cost))
    graph = spark.sparkContext.broadcast(dict(adjacency))

    def add_path_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_origin, distances = None, {}
        for batch in batches:
            costs = []
            for origin, target in zip(
                batch["origin"].to_pylist(), batch["target"].to_pylist()
            ):
                if origin != cached_origin:
                    cached_origin = origin
                    distances = _dijkstra(graph.value, origin)
                costs.append(distances.get(target))
            yield batch.append_column("cost", pa.array(costs, pa.int64()))

    # The search is CPU-heavy per row, so base the partition count on cores rather than data size.
    num_partitions = spark.sparkContext.defaultParallelism
    by_origin = pairs.repartition(num_partitions, "origin").sortWithinPartitions(
        "origin"
    )
    return by_origin.mapInArrow(
        add_path_costs, pairs.selectExpr("*", "bigint(NULL) AS cost").schema
    )


def _dijkstra(adjacency: dict, origin) -> dict:
    distances, frontier = {}, [(0, origin)]
    while frontier:
        distance, node = heapq.heappop(frontier)
        if node not in distances:
            distances[node] = distance
            for neighbour, cost in adjacency.get(node, ()):
                if neighbour not in distances:
                    heapq.heappush(frontier, (distance + cost, neighbour))
    return distances


def _bellman_ford(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run Bellman-Ford, extending only the paths that improved in the previous iteration.

    Paths that cost at least as much as their origin's farthest target cannot improve any target
    and are pruned. This keeps each search near its origin. Once a search converges, only its
    target rows are retained.
    """
    out_edges = edges.selectExpr("src AS target", "dst", "cost AS step")
    retained = pairs.selectExpr(
        "origin", "target", "true AS wanted", "bigint(NULL) AS known"
    )
    candidates = pairs.selectExpr("origin", "origin AS target", "0L AS cost")
    while True:
        distances = materialize(
            union_all([retained, candidates])
            .groupBy("origin", "target")
            .agg(
                expr("min(cost) AS cost"),
                expr("NOT min(cost) <=> min(known) AS improved"),
                expr("bool_or(wanted) IS TRUE AS wanted"),
            )
        )
        if distances.where("improved").isEmpty():
            return distances.where("wanted").select("origin", "target", "cost")
        bounds = distances.groupBy("origin").agg(
            expr("min(cost) FILTER (WHERE improved) AS nearest"),
            expr(
                f"max(coalesce(cost, {INFINITE_DISTANCE}L)) FILTER (WHERE wanted) AS farthest"
            ),
        )
        distances = lookup(distances, bounds.where("nearest < farthest"), "origin")
        retained = distances.where("wanted OR cost < farthest").selectExpr(
            "origin", "target", "cost", "wanted", "cost AS known"
        )
        frontier = lookup(
            distances.where("improved AND cost < farthest"),
            out_edges,
            "target",
            "inner",
        )
        candidates = frontier.selectExpr(
            "origin", "dst AS target", "cost + step AS cost"
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score`, redistributing dangling mass uniformly.

    Uses power iteration over the partitioned edges, with one join and one sum per iteration. Stops
    once the largest relative change in any score is small enough to bound the total error by
    `tolerance`. The residual and dangling mass are observed during each iteration's write.
    """
    num_nodes = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(expr("sum(weight) AS outflow"))
    state = nodes.join(
        out_weights.withColumnRenamed("src", "node"), "node", "left"
    ).selectExpr(
        "node",
        "outflow IS NULL AS dangling",
        f"1D / {num_nodes} AS score",
        "0D AS before",
    )
    metrics = (
        expr("coalesce(max(abs(score - before) / score), 0) AS residual"),
        expr("coalesce(sum(IF(dangling, score, 0)), 0) AS stranded"),
    )
    with workspace(edges.sparkSession) as keep:
        transitions = lookup(edges, out_weights, "src", "inner")
        transitions = materialize(
            transitions.selectExpr("src AS node", "dst", "weight / outflow AS share")
        )
        while True:
            observation = Observation()
            state = materialize(state.observe(observation, *metrics))
            if observation.get["residual"] * damping <= tolerance * (1 - damping):
                return keep(state.select("node", "score"))
            base_score = (
                1 - damping + damping * observation.get["stranded"]
            ) / num_nodes
            contributions = lookup(
                transitions, state.select("node", "score"), "node", "inner"
            )
            state = (
                union_all(
                    [
                        state,
                        contributions.selectExpr(
                            "dst AS node", "share * score AS inflow"
                        ),
                    ]
                )
                .groupBy("node")
                .agg(
                    expr("max(dangling) AS dangling"),
                    (base_score + damping * expr("coalesce(sum(inflow), 0)")).alias(
                        "score"
                    ),
                    expr("max(score) AS before"),
                )
            )
