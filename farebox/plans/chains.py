"""Traversal of long chains of linked rows using pointer jumping (Wyllie, 1979).

In each iteration, every row replaces its pointer with its successor's pointer. This doubles the
distance covered, so a chain of n links takes about log2(n) joins instead of n.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.plans.joins import lookup, mark_known
from farebox.plans.scratch import materialize, materialize_with_count


def propagate_root_values(
    df: DataFrame, node_col: str, parent_col: str, value_col: str
) -> DataFrame:
    """Set each row's `value_col` to the value at the root of its tree, and drop `parent_col`.

    `parent_col` is null for roots and otherwise references another row's unique `node_col`.
    The input must be acyclic.
    """
    other_cols = [name for name in df.columns if name not in (parent_col, value_col)]
    while True:
        df, pending_count = materialize_with_count(df, f"{parent_col} IS NOT NULL")
        if not pending_count:
            return df.drop(parent_col)
        parents = df.selectExpr(
            f"{node_col} AS {parent_col}",
            f"struct({parent_col}, {value_col}) AS _above",
        )
        advanced = lookup(df, parents, parent_col, "inner").select(
            *other_cols, "_above.*"
        )
        df = df.where(f"{parent_col} IS NULL").unionByName(advanced)


def find_reachable_nodes(links: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return each `node` that is marked `entered` or is reachable from such a node via `next`.

    Each block of rows sharing the same `block_cols` must fit in one task. Blocks are first
    traversed speculatively in parallel to compute the exit for every possible entry node. Pointer
    jumping over the cross-block edges then finds the reachable entries, and a second traversal
    finds the remaining reachable nodes within each block.
    """
    endpoints_sql = (
        "stack(2, node, exit, entered, exit, NULL, false) AS (node, next, entered)"
    )
    cross_edges = (
        _traverse_blocks(links, block_cols)
        .selectExpr(endpoints_sql)
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("max(next) AS next"), expr("bool_or(entered) AS entered"))
        .where("entered OR count(*) > 1")
    )
    while True:
        cross_edges, pending_count = materialize_with_count(
            cross_edges, "entered AND next IS NOT NULL"
        )
        if not pending_count:
            break
        reached = cross_edges.where("entered").select("next").distinct()
        successors = cross_edges.selectExpr("node AS next", "next AS further")
        cross_edges = lookup(
            mark_known(cross_edges, "node", reached, "next"), successors, "next"
        )
        cross_edges = cross_edges.selectExpr("node", "further", "entered OR node_known")
        cross_edges = cross_edges.toDF("node", "next", "entered")

    links = mark_known(
        links.drop("entered"), "node", cross_edges.where("entered"), "node"
    )
    traversed = _traverse_blocks(
        links.withColumnRenamed("node_known", "entered"), block_cols
    )
    return materialize(traversed.where("visited").select("node"))


def _traverse_blocks(links: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Compute each node's block `exit` and whether it is reachable from an entry (`visited`)."""

    def traverse_block(block: pa.Table) -> pa.Table:
        next_index = (
            pc.index_in(block["next"], block["node"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        pointers = np.where(next_index < 0, np.arange(len(next_index)), next_index)
        visited = np.array(block["entered"])
        for _ in range(len(pointers).bit_length()):
            visited[pointers[visited]] = True
            pointers = pointers[pointers]
        result_cols = {"exit": block["next"].take(pointers), "visited": visited}
        return pa.table(
            {"node": block["node"], "entered": block["entered"], **result_cols}
        )

    grouped = links.select(*block_cols, "node", "next", "entered").groupBy(*block_cols)
    return grouped.applyInArrow(
        traverse_block, "node bigint, entered boolean, exit bigint, visited boolean"
    )
