"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A window is a byte string of the minimum match length. Each has an anchor (the `core` column), a
substring of about half its length selected by a minimizer, so equal windows have equal anchors.
Consecutive windows with the same anchor position form a chunk. Chunks with different anchors share
no window, so Spark can group chunks by anchor and build suffix arrays for each group independently.

Three optimizations keep the groups small. Chunks with a unique anchor are dropped. Identical chunks
are reduced to two representatives, whose suffix array matches apply to every copy. Groups that are
still too large are split into shorter chunks with longer anchors and regrouped. Hashes therefore
only select candidates for comparison: every removal comes from a suffix array match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    count,
    expr,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farebox.llm.frames import (
    giving_memory_back,
    join_by_id,
    deduplicate_by_id,
    estimate_num_shards,
    steps,
    to_utf8_bytes,
)
from farebox.llm.parcels import Batches, Columns, find_duplicate_key_rows
from farebox.llm.suffix_array import SYMBOL_BYTES, find_repeated_windows
from farebox.llm.texts import (
    GOLDEN_RATIO_64,
    iter_text_blocks,
    sliding_uint64_view,
    hash_long_spans,
    join_texts,
)
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize, materialize_with_count
from farebox.tables import union_all

TEXT_BYTES_PER_SHARD = 32 << 20
# Maximum number of candidate anchor positions in a window.
MAX_REACH = 96
# Number of windows processed per batch when selecting anchors.
SCAN_WINDOWS = 1 << 16
# Approximate number of chunks whose suffix arrays are built in one batch.
CHUNKS_PER_BATCH = 8192
# Maximum number of sub-chunks per chunk when splitting an oversized group.
SPLIT_FACTOR = 10

# A chunk spans `windows` windows from byte `start` of its document, with its anchor at offset
# `lead`. `core` and `digest` are 64-bit hashes of the anchor and of the whole chunk.
LOCATION_COLUMNS = ("doc_id", "start", "windows", "lead")
CHUNK_COLUMNS = " ".join(["core", "digest", *LOCATION_COLUMNS])
CHUNK_SCHEMA = ", ".join(f"{name} bigint" for name in CHUNK_COLUMNS.split())
CHUNK_KEY = ["core", "digest"]
# Repeated windows cover the byte range [`since`, `until`) in every chunk with the given key.
MATCH_SCHEMA = pa.schema(dict.fromkeys([*CHUNK_KEY, "since", "until"], pa.int64()))


def _compute_minimizer_offsets(data: bytes, reach: int) -> np.ndarray:
    """Return the offset from each position to the 8-gram with the lowest hash within `reach` bytes."""
    byte_ngrams = sliding_uint64_view(data)
    offsets = np.zeros(len(data), np.uint8)
    positions = np.arange(SCAN_WINDOWS + reach, dtype=np.uint64)
    for start in range(0, len(byte_ngrams) - reach + 1, SCAN_WINDOWS):
        minima = byte_ngrams[start : start + SCAN_WINDOWS + reach - 1] * GOLDEN_RATIO_64
        minima &= np.uint64(0xFFFFFFFF << 32)
        minima |= positions[: len(minima)]
        covered = 1
        while covered < reach:
            step = min(covered, reach - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        offsets[start : start + len(minima)] = (
            minima - positions[: len(minima)]
        ).astype(np.uint8)
    return offsets


def _hashes(
    data: bytes,
    starts: np.ndarray,
    num_windows: np.ndarray,
    anchor_offsets: np.ndarray,
    length: int,
    reach: int,
) -> Columns:
    """Compute each chunk's anchor hash (`core`) and content hash (`digest`)."""
    anchor_starts = starts + anchor_offsets
    return (
        hash_long_spans(data, anchor_starts, anchor_starts + length - reach + 1),
        hash_long_spans(data, starts, starts + num_windows + length - 1),
    )


def _find_candidate_chunks(texts: DataFrame, length: int, reach: int) -> DataFrame:
    def extract_chunks(batches: Batches) -> Iterator[Columns]:
        for ids, block in iter_text_blocks(batches):
            data, offsets = join_texts(block)
            anchor_offsets = _compute_minimizer_offsets(data, reach)
            stops = np.maximum(offsets[1:] - length, offsets[:-1])
            is_boundary = np.append(True, anchor_offsets[1:] + 1 != anchor_offsets[:-1])
            is_boundary[offsets] = is_boundary[stops] = True
            boundaries = np.flatnonzero(is_boundary)[1:]
            for batch_start in range(0, len(boundaries) - 1, SCAN_WINDOWS):
                edges = boundaries[batch_start : batch_start + SCAN_WINDOWS + 1]
                doc_indices = np.searchsorted(offsets[:-1], edges[:-1], "right") - 1
                is_valid = edges[:-1] < stops[doc_indices]
                starts = edges[:-1][is_valid]
                num_windows = np.diff(edges)[is_valid]
                doc_indices = doc_indices[is_valid]
                hashes = _hashes(
                    data, starts, num_windows, anchor_offsets[starts], length, reach
                )
                yield *hashes, ids[doc_indices], starts - offsets[
                    doc_indices
                ], num_windows, anchor_offsets[starts]

    num_shards = estimate_num_shards(texts, TEXT_BYTES_PER_SHARD)
    return find_duplicate_key_rows(texts, extract_chunks, CHUNK_COLUMNS, num_shards)


def _contents(
    data: bytes, starts: np.ndarray, num_windows: np.ndarray, length: int
) -> pa.Array:
    spans = zip(starts.tolist(), (starts + num_windows + length - 1).tolist())
    return pa.array([data[start:end] for start, end in spans], pa.binary())


def _with_content(chunks: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each chunk's bytes as `content`, reading each text once regardless of its chunk count."""
    chunks_by_doc = chunks.groupBy("doc_id").agg(
        collect_list(struct(*chunks.columns)).alias("pieces")
    )

    def extract_content(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            data, offsets = join_texts(batch["text"].to_pylist())
            starts = (
                offsets[batch["pieces"].value_parent_indices()]
                + rows["start"].to_numpy()
            )
            content = _contents(data, starts, rows["windows"].to_numpy(), length)
            yield rows.append_column("content", content)

    schema = chunks.withColumn("content", lit(b"")).schema.toNullable()
    return join_by_id(texts, chunks_by_doc, "inner").mapInArrow(extract_content, schema)


def _split_chunks(chunks: DataFrame, length: int, reach: int) -> DataFrame:
    """Split chunks at multiples of `reach` before the anchor, so equal windows keep equal anchors."""

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = join_texts(batch["content"].to_pylist())
            ids, starts, counts, anchor_offsets = (
                batch[name].to_numpy() for name in LOCATION_COLUMNS
            )
            anchors = anchor_offsets[:, None] - np.arange(
                0, anchor_offsets.max() + 1, reach
            )
            sub_starts = np.maximum(anchors - reach + 1, 0)
            num_windows = np.minimum(anchors + 1, counts[:, None]) - sub_starts
            rows, splits = np.nonzero(num_windows > 0)
            anchors, sub_starts, num_windows = (
                arr[rows, splits] for arr in (anchors, sub_starts, num_windows)
            )
            buffer_starts = offsets[rows] + sub_starts
            hashes = _hashes(
                data, buffer_starts, num_windows, anchors - sub_starts, length, reach
            )
            columns = [arr.view(np.int64) for arr in hashes]
            columns += [
                ids[rows],
                starts[rows] + sub_starts,
                num_windows,
                anchors - sub_starts,
            ]
            columns.append(_contents(data, buffer_starts, num_windows, length))
            yield pa.record_batch(columns, [*CHUNK_COLUMNS.split(), "content"])

    return chunks.mapInArrow(split_batches, f"{CHUNK_SCHEMA}, content binary")


def _batch_by_key(batches: Batches) -> Iterator[list[tuple]]:
    """Yield lists of about CHUNKS_PER_BATCH rows, never splitting a run with the same first column."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer = []
    for _, group in groupby(rows, itemgetter(0)):
        buffer.extend(group)
        if len(buffer) >= CHUNKS_PER_BATCH:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _select_representatives(chunks: DataFrame) -> DataFrame:
    """Select the first and last occurrence of each distinct chunk, dropping unique anchors.

    Adds `is_first`, `copies` (occurrence count) and `rivals` (representatives with that anchor).
    """
    location = struct(*chunks.drop(*CHUNK_KEY).columns)
    first_and_last = array_distinct(array(F.min(location), F.max(location)))
    distinct_chunks = materialize(
        chunks.groupBy(CHUNK_KEY).agg(
            count("*").alias("copies"), first_and_last.alias("ends")
        )
    )
    group_sizes = distinct_chunks.groupBy("core").agg(
        expr("sum(least(copies, 2)) AS rivals")
    )
    return (
        lookup(distinct_chunks, group_sizes.where("rivals > 1"), "core", "inner")
        .selectExpr("*", "posexplode(ends) AS (number, place)")
        .selectExpr(*CHUNK_KEY, "number = 0 AS is_first", "copies", "rivals", "place.*")
    )


def _findings(witnesses: DataFrame, length: int, max_group: int) -> DataFrame:
    """Find suffix array matches (MATCH_SCHEMA) per anchor, or per digest in oversized groups."""

    @giving_memory_back
    def find_matches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_key(batches):
            groups, anchor_hashes, digests, is_first, anchor_offsets, contents = zip(
                *rows
            )
            aligned = [
                (-offset % SYMBOL_BYTES, content)
                for offset, content in zip(anchor_offsets, contents)
            ]
            chunk_indices, offsets = find_repeated_windows(
                aligned, np.array(groups), length
            )
            in_first_copy = np.array(is_first)[chunk_indices]
            chunk_indices, offsets = (
                chunk_indices[in_first_copy],
                offsets[in_first_copy],
            )
            if len(chunk_indices):
                breaks = np.flatnonzero(
                    (np.diff(chunk_indices) != 0) | (np.diff(offsets) != 1)
                )
                run_starts, run_ends = np.append(0, breaks + 1), np.append(
                    breaks, len(chunk_indices) - 1
                )
                chunk_keys = [
                    np.array(column)[chunk_indices[run_starts]]
                    for column in (anchor_hashes, digests)
                ]
                yield pa.record_batch(
                    [*chunk_keys, offsets[run_starts], offsets[run_ends] + length],
                    MATCH_SCHEMA,
                )

    within_limit = f"rivals <= {max_group}"
    return (
        witnesses.where(f"{within_limit} OR copies > 1")
        .withColumn("group", expr(f"IF({within_limit}, core, digest)"))
        .repartition("group")
        .sortWithinPartitions(expr(f"IF({within_limit}, rivals, 2)"), "group")
        .select("group", *CHUNK_KEY, "is_first", "lead", "content")
        .mapInArrow(find_matches, from_arrow_schema(MATCH_SCHEMA))
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of overlapping spans whose union covers exactly the repeated windows."""
    reach = min(MAX_REACH, length // 2)
    chunks = materialize(_find_candidate_chunks(texts, length, reach))
    while True:
        representatives = _select_representatives(chunks)
        if "content" not in representatives.columns:
            representatives = _with_content(representatives, texts, length)
        representatives, num_oversized = materialize_with_count(
            representatives, f"rivals > {max_group}"
        )
        matches = materialize(_findings(representatives, length, max_group))
        matched_chunks = lookup(
            chunks.select(*CHUNK_KEY, "doc_id", "start"), matches, CHUNK_KEY, "inner"
        )
        yield matched_chunks.selectExpr(
            "doc_id", "start + since AS start", "start + until AS end"
        )

        # The loop terminates: at reach 1 a chunk equals its anchor, so groups have at most two rows.
        if not num_oversized:
            return
        reach = math.ceil(reach / SPLIT_FACTOR)
        chunks_to_split = representatives.where(f"is_first AND rivals > {max_group}")
        chunks = materialize(_split_chunks(chunks_to_split, length, reach))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per `doc_id`."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        spans.selectExpr("*", f"max(end) OVER ({window_prefix} 1 PRECEDING) AS reached")
        .selectExpr(
            "*", f"count_if(start > reached) OVER ({window_prefix} CURRENT ROW) AS run"
        )
        .groupBy("doc_id", "run")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(span)) AS spans"))
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_group: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    All occurrences are removed, including the first, both within and across documents. Matches never
    cross document boundaries. Returns each `doc_id` with `n_bytes`, the maximal removed `spans`
    (`start`, exclusive `end`) of its UTF-8 text, and the remaining bytes as `kept`, which may contain
    partial characters. `max_group` limits the number of chunks per anchor that a task holds and does
    not affect the result.

    Null text is treated as empty, and long texts are searched in full. Ids are handled as in
    `deduplicate_by_id`, so a duplicate row does not match itself. Other columns are ignored, and
    empty input produces an empty result.
    """
    if min_bytes < 2 * SYMBOL_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * SYMBOL_BYTES}")
    if max_group < 2:
        raise ValueError("max_group must be at least 2")
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", to_utf8_bytes()
    )
    with steps(docs.sparkSession) as persist_result:
        spans = persist_result(
            _merged(union_all(_find_repeated_spans(texts, min_bytes, max_group)))
        )

    # Bind the text to a lambda variable so it is read once per document instead of once per span.
    remaining_text = """transform(array(text), bytes -> array_join(transform(
        sequence(0, size(spans)), i -> string(substring(
            bytes,
            coalesce(get(spans, i - 1).end, 0) + 1,
            coalesce(get(spans, i).start, length(bytes)) - coalesce(get(spans, i - 1).end, 0)
        ))), ''))[0]"""
    return join_by_id(texts, spans, "left").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"IF(spans IS NULL, text, binary({remaining_text})) AS kept",
    )
