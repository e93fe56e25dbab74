"""Resolve each traveler's overlapping journeys as if they were processed one by one in seq order.

Two journeys overlap if each starts at or before the other's end (endpoints are inclusive). A
request is *conflict-free* if it overlaps no previously accepted journey, and is accepted if it is
also `storable`. Throughout this module, the "earliest" request is the one with the lowest seq.

Requests can only conflict within an *island* (as in gaps-and-islands): a contiguous time range
covered by one traveler's requests. Nearly all islands fit in one chunk (a `turn` of at most
MAX_SEQUENTIAL_ROWS rows), which a single task processes sequentially. A shared pass can produce an
arbitrarily large island. In that case two steps alternate, each finding journeys that are
guaranteed to be accepted. Dropping the requests that conflict with them splits the island into
smaller ones.

- Chain traversal. The earliest request is accepted, as is the earliest of those that lie entirely
  beyond an accepted one. All chunks compute their segment of this chain in parallel, for every
  possible entry point, and the segments are then linked at the chunk boundaries. This resolves
  requests that arrive in roughly chronological or reverse order, however many chunks they span.
- Prefix resolution. The earliest requests depend on no others and are resolved as a separate batch.
  One chunk is enough to split an island whose requests arrive in random order. The prefix grows on
  each later pass, up to half the island, so even an order that is adversarial for both steps
  converges in a few iterations.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farebox.plans.chains import find_reachable_nodes
from farebox.plans.joins import lookup, mark_known
from farebox.plans.scratch import materialize, materialize_with_metrics
from farebox.plans.turns import resolve_small_groups
from farebox.plans.windows import (
    SlicedWindow,
    as_of,
    running_max,
    last_non_null,
    running_min,
    total,
)
from farebox.session import MAX_SEQUENTIAL_ROWS
from farebox.tables import union_all

REQUEST_COLUMNS = ["seq", "traveler_id", "start_time", "end_time", "storable"]
# Each island has two sides: journeys that end before its earliest request starts, and the rest.
ISLAND_SIDE_KEY = ["island", "is_before"]
EPOCH = "TIMESTAMP_NTZ '2000-01-01'"


class OverlapResolver:
    """Track one traveler's accepted journeys as sorted, non-overlapping intervals."""

    def __init__(self):
        self.starts, self.ends = [], []

    def rule(self, start_time, end_time, storable) -> int | None:
        index = bisect_right(self.starts, end_time)
        if index and self.ends[index - 1] >= start_time:
            return None
        if storable:
            self.starts.insert(index, start_time)
            self.ends.insert(index, end_time)
        return 1


def build_overlap_window(
    requests: DataFrame, row_count: int | None = None
) -> SlicedWindow:
    """Build the window that `resolve_overlaps` needs for these requests or any subset of them."""
    return SlicedWindow(requests, ["traveler_id"], ["start_time", "seq"], row_count)


def filter_non_overlapping(
    requests: DataFrame, journeys: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the requests that overlap none of the same traveler's `journeys`.

    If both inputs are already materialized, pass their combined `row_count`.
    """
    with_max_end = as_of(
        requests.withColumn("at", col("end_time")),
        journeys.withColumn("at", col("start_time")),
        ["traveler_id"],
        at="at",
        inclusive=True,
        size=row_count,
        reach=running_max("end_time"),
    )
    return with_max_end.where("(reach >= start_time) IS NOT TRUE").drop("at", "reach")


def resolve_overlaps(requests: DataFrame, window: SlicedWindow) -> DataFrame:
    """Return the `seq` of each conflict-free request. REQUEST_COLUMNS must be present and non-null."""
    results = []
    for iteration in count():
        with_islands = _assign_islands(requests.select(*REQUEST_COLUMNS), window)
        candidates, (island_size_bound,) = materialize_with_metrics(
            with_islands, "max(IF(alone, 0, queued))"
        )
        overlapping = candidates.where("NOT alone").drop("queued")
        small_island_results, large_islands = resolve_small_groups(
            overlapping, ["island"], OverlapResolver, at_most=island_size_bound or 0
        )
        results += [candidates.where("alone"), small_island_results]
        if large_islands is None:
            break
        if iteration % 2:
            conflict_free, requests = _resolve_earliest(
                large_islands, window, turns=4 ** (iteration // 2)
            )
        else:
            conflict_free, requests = _resolve_chains(large_islands)
        results.append(conflict_free)
    return union_all(df.select("seq") for df in results)


def _assign_islands(requests: DataFrame, window: SlicedWindow) -> DataFrame:
    """Assign an `island` id, starting a new island at each time gap in a traveler's requests.

    Most requests are the only one in their island (`alone`) and skip sequential processing.
    `queued` is a running count per traveler, so its value on an island's last row is an upper
    bound on the island's size.
    """
    with_max_end = window.preceding(
        requests, reach=running_max("greatest(start_time, end_time)")
    )
    island_id = last_non_null("IF(reach >= start_time, NULL, seq)")
    with_islands = window.running(with_max_end, island=island_id, queued=total("1"))
    flagged = window.mark_run_ends(with_islands, "island", "is_last")
    is_singleton = "island = seq AND is_last AS alone"
    return flagged.selectExpr(*requests.columns, "island", "queued", is_singleton)


def _resolve_earliest(
    large_islands: DataFrame, window: SlicedWindow, turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the conflict-free seqs in each island's prefix and the later, unresolved requests."""
    chunk_size = MAX_SEQUENTIAL_ROWS.of(large_islands.sparkSession)
    ranked = SlicedWindow(large_islands, ["island"], ["seq"]).running(
        large_islands, place=total("1")
    )
    with_counts = lookup(ranked, large_islands.groupBy("island").count(), "island")
    in_prefix = f"place <= greatest({chunk_size}, least({turns * chunk_size}, count DIV 2)) AS is_due"
    flagged = materialize(with_counts.selectExpr(*REQUEST_COLUMNS, in_prefix))
    conflict_free = resolve_overlaps(flagged.where("is_due"), window)
    accepted_journeys = flagged.where("is_due AND storable").join(
        conflict_free, "seq", "left_semi"
    )
    return conflict_free, filter_non_overlapping(
        flagged.where("NOT is_due").drop("is_due"), accepted_journeys
    )


def _resolve_chains(large_islands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return conflict-free requests on or overlapping a chain, and unresolved ones between its nodes.

    Seq increases along a chain, and any request between two nodes has a higher seq than both. A
    request that overlaps a chain is therefore decided by the innermost node it overlaps: it is
    conflict-free only if it has a lower seq than that node, which implies it is not storable.
    """
    with_sides = _assign_sides(large_islands)
    endpoints = with_sides.selectExpr(
        "*", "stack(2, far, false, near, true) AS (at, is_near)"
    )
    # Sort far endpoints first on ties so that journeys sharing an endpoint count as overlapping.
    inward_window = SlicedWindow(endpoints, ISLAND_SIDE_KEY, ["at", "is_near", "seq"])
    chain_nodes = find_reachable_nodes(
        _build_chain_links(endpoints.where("storable"), inward_window),
        [*ISLAND_SIDE_KEY, "turn"],
    ).toDF("seq")
    flagged = mark_known(with_sides, "seq", chain_nodes, "seq")
    sweep_points = flagged.selectExpr(
        "*", "IF(seq_known, far, near) AS at", "NOT seq_known AS is_near"
    )
    with_preceding_node = inward_window.preceding(
        sweep_points, link=last_non_null("IF(seq_known, struct(seq, near), NULL)")
    )
    is_conflict_free = "is_before IS NULL OR IF(link.near >= far, seq < link.seq, NULL)"
    off_chain = with_preceding_node.where("NOT seq_known").selectExpr(
        *REQUEST_COLUMNS, f"{is_conflict_free} AS is_cleared"
    )
    off_chain = materialize(off_chain.where("is_cleared IS NOT FALSE"))
    return union_all([chain_nodes, off_chain.where("is_cleared")]), off_chain.where(
        "is_cleared IS NULL"
    )


def _assign_sides(large_islands: DataFrame) -> DataFrame:
    """Add each request's side and `near`/`far` endpoints, on an axis increasing toward the pivot.

    `is_before` is null for islands with no storable request.
    """
    pivot_expr = expr("min_by(start_time, seq) AS pivot")
    pivots = materialize(
        large_islands.where("storable").groupBy("island").agg(pivot_expr)
    )
    with_sides = lookup(large_islands, pivots, "island").withColumn(
        "is_before", expr("end_time < pivot")
    )
    return with_sides.selectExpr(
        *REQUEST_COLUMNS,
        *ISLAND_SIDE_KEY,
        f"IF(is_before, end_time - {EPOCH}, {EPOCH} - start_time) AS near",
        f"IF(is_before, start_time - {EPOCH}, {EPOCH} - end_time) AS far",
    )


def _build_chain_links(endpoints: DataFrame, inward_window: SlicedWindow) -> DataFrame:
    """Link each request (`node`) to the earliest one entirely beyond it (`next`), chunked by `turn`."""
    with_next = inward_window.preceding(
        endpoints,
        next=running_min("IF(is_near, seq, NULL)"),
        passed=total("int(NOT is_near)"),
    )
    chunk_expr = f"passed DIV {MAX_SEQUENTIAL_ROWS.of(endpoints.sparkSession)} AS turn"
    links = with_next.where("NOT is_near").selectExpr(
        *ISLAND_SIDE_KEY, chunk_expr, "seq AS node", "next"
    )
    start_nodes = endpoints.groupBy(*ISLAND_SIDE_KEY).agg(expr("min(seq) AS seq"))
    flagged = mark_known(links, "node", start_nodes, "seq")
    return materialize(flagged.withColumnRenamed("node_known", "entered"))
