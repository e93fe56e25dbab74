"""Best-fit packing of documents into training sequences, keeping related documents apart.

A document is split only if it is longer than a sequence (Ding et al., ICML 2024). No sequence gets
two pieces from the same duplicate cluster or source, so that a model cannot predict one by
copying from the other. Pieces are hash-partitioned into shards of a fixed target size, which
spreads a skewed source or cluster evenly, and the shards are packed in parallel.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from farebox.llm.frames import join_by_id, deduplicate_by_id, steps
from farebox.llm.tokens import Tokenizer

# Number of low bits in a bin id that hold its index within the shard; the rest hold the shard id.
BIN_BITS = 24


@dataclass
class _Bin:
    """Bitmaps of the sources and duplicate clusters that a bin holds."""

    sources: int = 0
    clusters: int = 0


def _bits(values: Sequence) -> Iterator[int]:
    """Map each distinct value to a unique single-bit mask, and None to 0."""
    bit_positions = {}
    return (
        0 if value is None else 1 << bit_positions.setdefault(value, len(bit_positions))
        for value in values
    )


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each piece using best-fit bin packing.

    A piece goes into the fullest bin that fits it and contains neither its source nor its
    cluster, or into a new bin if there is none. Ties go to the oldest bin.
    """
    bins: list[_Bin] = []
    bins_by_space: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(sizes, _bits(sources), _bits(clusters)):
        for position in range(
            bisect_left(bins_by_space, (size, 0)), len(bins_by_space)
        ):
            candidate = bins[bins_by_space[position][1]]
            if not (
                candidate.sources & source_mask or candidate.clusters & cluster_mask
            ):
                free_space, bin_index = bins_by_space.pop(position)
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_index].sources |= source_mask
        bins[bin_index].clusters |= cluster_mask
        if free_space > size:
            insort(bins_by_space, (free_space - size, bin_index))
        yield bin_index, capacity - free_space


def assign_bins(
    items: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Assign items (`doc_id`, `n_tokens`, `source`, `cluster`) to bins, largest piece first.

    Returns a row per piece: `doc_id`, `piece`, its `token_start` in the document, its `n_tokens`,
    `source`, `cluster`, `bin_id` and `bin_offset`. Bin ids are unique but not consecutive. An item
    without tokens gets one row with a null bin. A null source or cluster never conflicts, and
    pieces of equal size are ordered by id.
    """
    with steps(items.sparkSession) as checkpoint:
        length_expr = "bigint(greatest(n_tokens, 0)) AS length"
        items = checkpoint(items.selectExpr("doc_id", length_expr, "source", "cluster"))
    split_expr = (
        f"explode(sequence(0L, greatest(length - 1, 0) DIV {capacity})) AS piece"
    )
    pieces = items.selectExpr("*", split_expr).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity} AS token_start",
        f"least(length - piece * {capacity}, {capacity}) AS n_tokens",
        "source",
        "cluster",
    )
    unassigned = pieces.selectExpr(
        "*", "bigint(NULL) AS bin_id", "bigint(NULL) AS bin_offset"
    )
    pieces = pieces.where("n_tokens > 0")
    num_shards = max(math.ceil(pieces.count() / shard_pieces), 1)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bin_indices, offsets = zip(*best_fit(*columns, capacity))
        bin_ids = [key[0].as_py() << BIN_BITS | bin_index for bin_index in bin_indices]
        return shard.append_column("bin_id", [bin_ids]).append_column(
            "bin_offset", [offsets]
        )

    sharded = pieces.withColumn("shard", pmod(xxhash64("doc_id", "piece"), num_shards))
    assigned = sharded.groupBy("shard").applyInArrow(
        pack_shard, unassigned.schema.toNullable()
    )
    return assigned.union(unassigned.where("n_tokens = 0"))


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    cluster: Column | None = None,
    separate_sources: bool = True,
    groups: DataFrame | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`, `source`) by token count using `assign_bins`.

    A document's duplicate cluster is its `component_id` in `groups` (at most one row per `doc_id`),
    falling back to `cluster`. By default, identical texts share a cluster. Disable
    `separate_sources` if there are few sources, as it limits a bin to one document per source.
    Best fit only considers bins in the same shard, so raising `shard_pieces` slightly improves
    bin utilization.

    Null and empty texts get no bin. Ids are handled as in `deduplicate_by_id`, other columns are
    ignored, and an empty table gives an empty result.
    """
    items = deduplicate_by_id(docs).select(
        "doc_id",
        tokenizer.count(col("text")).alias("n_tokens"),
        when(lit(separate_sources), col("source")).alias("source"),
        (xxhash64("text") if cluster is None else cluster).alias("cluster"),
    )
    if groups is not None:
        items = join_by_id(items, groups.select("doc_id", "component_id"), "left")
        items = items.withColumn("cluster", coalesce("component_id", "cluster"))
    return assign_bins(items, capacity, shard_pieces)


def token_sequences(
    docs: DataFrame, pieces: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the packed sequences: one row per `bin_id` with `tokens`, `doc_ids` and `offsets`.

    Null and empty texts are omitted. Ids are handled as in `deduplicate_by_id`, other columns are
    ignored, and an empty table gives no sequences.
    """
    placement_expr = "struct(bin_id, bin_offset, token_start, n_tokens)"
    placements = pieces.where("bin_id IS NOT NULL").groupBy("doc_id")
    placements = placements.agg(expr(f"collect_list({placement_expr}) AS places"))
    slices_expr = """inline(transform(places, place -> struct(place.bin_id, place.bin_offset,
        transform(sequence(place.token_start, place.token_start + place.n_tokens - 1),
            index -> ids[index]) AS tokens)))"""
    return (
        deduplicate_by_id(docs.select("doc_id", "text"))
        .join(placements, "doc_id")
        .select("doc_id", "places", tokenizer.ids(col("text")).alias("ids"))
        .selectExpr("doc_id", slices_expr)
        .toDF("doc_id", "bin_id", "bin_offset", "tokens")
        .groupBy("bin_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(bin_offset, doc_id, tokens))) AS parts"
            )
        )
        .selectExpr(
            "bin_id",
            "flatten(parts.tokens) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.bin_offset AS offsets",
        )
    )
