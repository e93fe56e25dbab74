"""Compressed columnar encoding of integer tables for Spark shuffles and storage.

With one row per word or shingle, shuffle data is many times the size of the corpus. A packed block
(the `parcel` column) stores many entries of one shard in a single row, sorted by key and
delta-encoded, at a few bytes per entry. Entries are held as columns of 64-bit integers, the first
of which is the key.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from farebox.llm.frames import giving_memory_back
from farebox.llm.texts import mix64, find_run_starts

Columns = Sequence[np.ndarray]
Batches = Iterable[pa.RecordBatch]

PACKED_BLOCK_SCHEMA = "shard bigint, parcel binary"
# Number of entries a task buffers before sorting and emitting them.
BLOCK_ENTRIES = 1 << 20
# Maximum number of packed blocks per input block. More shards require a multi-stage shuffle.
MAX_FAN_OUT = 1024
# Maximum entries per key that a block sends to the key's own shard during duplicate detection.
DIRECT_ENTRIES = 4
_DIRECT, _WITNESS, _SPREAD = range(3)


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns. Compression is best when the first is sorted in ascending order.

    Values are split into byte planes, and all-zero planes are omitted.
    """
    columns = [column.astype(np.uint64) for column in columns]
    columns[0][1:] -= columns[0][:-1].copy()
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [stream.compress(struct.pack("<QB", len(columns[0]), len(columns)))]
    for column in columns:
        min_value = int(column.min()) if len(column) else 0
        if min_value:
            column -= np.uint64(min_value)
        byte_mask = int(np.bitwise_or.reduce(column)).to_bytes(8, "little")
        parts.append(stream.compress(struct.pack("<Q8s", min_value, byte_mask)))
        for plane in compress(range(8), byte_mask):
            parts.append(stream.compress(column.view(np.uint8)[plane::8].copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress a packed block into unsigned integer columns."""
    stream = io.BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(packed))
    num_rows, num_columns = struct.unpack("<QB", stream.read(9))
    columns = []
    for _ in range(num_columns):
        min_value, byte_mask = struct.unpack("<Q8s", stream.read(16))
        column = np.zeros(num_rows, np.uint64)
        for plane in compress(range(8), byte_mask):
            column.view(np.uint8)[plane::8] = np.frombuffer(
                stream.read(num_rows), np.uint8
            )
        if min_value:
            column += np.uint64(min_value)
        columns.append(column)
    return [columns[0].cumsum(), *columns[1:]]


def to_record_batch(shards: Sequence[int], blocks: Sequence[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array(shards, pa.int64()), "parcel": pa.array(blocks, pa.binary())}
    )


def concat_chunks(
    chunks: Iterable[Columns], min_entries: float = BLOCK_ENTRIES
) -> Iterator[Columns]:
    """Concatenate chunks into blocks of at least `min_entries`. The last block may be smaller."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= min_entries:
            block, buffer, size = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield block
    if size:
        block, buffer = [np.concatenate(column) for column in zip(*buffer)], None
        yield block


def sort_by_key(keys: np.ndarray, *values: np.ndarray) -> Columns:
    """Sort entries by key in ascending order."""
    if np.all(keys[:-1] <= keys[1:]):
        return keys, *values
    order = np.argsort(keys)
    return [column[order] for column in (keys, *values)]


def argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit hashes, along with the sorted hashes.

    Sorting values is about three times as fast as argsort, so each hash's low bits are replaced
    with its index. A second pass fixes the few hashes that this leaves out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~index_mask
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= index_mask
    order = tagged.view(np.int64)
    sorted_hashes = hashes.take(order)
    if np.all(sorted_hashes[:-1] <= sorted_hashes[1:]):
        return order, sorted_hashes
    fixup_order = np.argsort(sorted_hashes, kind="stable")
    return order.take(fixup_order), sorted_hashes.take(fixup_order)


def sum_by_key(*columns: np.ndarray) -> Columns:
    """Return the distinct keys in ascending order, with per-key sums of the other columns."""
    keys, *values = sort_by_key(*columns)
    starts = find_run_starts(keys)
    return [
        keys[starts],
        *(np.add.reduceat(column.astype(np.uint64), starts) for column in values),
    ]


def sum_chunks_by_key(chunks: Iterable[Columns]) -> Columns:
    """Apply `sum_by_key` across chunks, keeping only the running sums and one block in memory."""
    sums: Columns = ()
    for block in concat_chunks(chunks):
        sums = sum_by_key(*(map(np.concatenate, zip(sums, block)) if sums else block))
    return sums


def hash_to_partition(
    hashes: np.ndarray, num_partitions: int | np.ndarray
) -> np.ndarray:
    """Map each 64-bit hash to one of `num_partitions` equal-width ranges."""
    return (hashes >> 32) * np.uint64(num_partitions) >> 32


def partition_entries(
    df: DataFrame,
    extract_entries: Callable[[Batches], Iterable[Columns]],
    partitioner: Callable[..., np.ndarray],
    num_shards: int,
    fan_out: int = MAX_FAN_OUT,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Run `extract_entries` on each partition and pack its output into single-shard blocks."""

    def add_stage(
        source: DataFrame, read_entries: Callable, stride: int, size: int
    ) -> DataFrame:
        @giving_memory_back
        def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for block in concat_chunks(read_entries(batches), size):
                block = sort_by_key(*block)
                targets = (partitioner(*block) // np.uint64(stride)).astype(
                    np.min_scalar_type(num_shards)
                )
                order = np.argsort(targets, kind="stable")
                groups = np.split(order, find_run_starts(targets.take(order))[1:])
                yield to_record_batch(
                    [int(targets[group[0]]) for group in groups],
                    [
                        pack(*(column.take(group) for column in block))
                        for group in groups
                    ],
                )

        return source.mapInArrow(pack_partition, PACKED_BLOCK_SCHEMA)

    stride = 1
    while stride * fan_out < num_shards:
        stride *= fan_out
    packed_df = add_stage(df, extract_entries, stride, block_entries)
    while stride > 1:
        stride //= fan_out
        shuffled_df = packed_df.hint("rebalance", "shard").sortWithinPartitions("shard")
        packed_df = add_stage(shuffled_df, opened, stride, BLOCK_ENTRIES)
    return packed_df


def opened(batches: Batches) -> Iterator[Columns]:
    """Lazily unpack each packed block into its columns."""
    return (unpack(packed.as_py()) for batch in batches for packed in batch["parcel"])


def shuffle_by_shard(packed_df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition and sort packed blocks by shard, for reading with `iter_shards`."""
    return packed_df.repartition("shard").sortWithinPartitions("shard", *sort_columns)


def iter_shards(batches: Batches) -> Iterator[tuple[int, Iterator[Columns]]]:
    """Yield each shard in a partition with an iterator that lazily unpacks its blocks."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["parcel"])
    )
    for shard, group in groupby(rows, itemgetter(0)):
        yield shard, (unpack(packed.as_py()) for _, packed in group)


def shuffle_by_hash(
    df: DataFrame,
    extract_entries: Callable[[Batches], Iterable[Columns]],
    num_shards: int,
    row_id: str = "doc_id",
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Shuffle entries by their hash key, for reading with `iter_duplicate_key_entries`.

    A hot key within a block is already known to be a duplicate. Only a few of its entries go to the
    key's own shard to record this. The rest are salted and distributed evenly to avoid skew.
    Rows are read in `row_id` order, so routing is deterministic across task retries.
    """

    def flag_hot_keys(batches: Batches) -> Iterator[Columns]:
        for keys, *values in concat_chunks(extract_entries(batches), block_entries):
            order, keys = argsort_hashes(keys)
            states = np.full(len(keys), _DIRECT, np.uint8)
            hot_indices = np.flatnonzero(
                keys[DIRECT_ENTRIES:] == keys[:-DIRECT_ENTRIES]
            )
            states[hot_indices] = _WITNESS
            states[hot_indices + DIRECT_ENTRIES] = _SPREAD
            yield keys, *(column.take(order) for column in values), states

    def assign_shards(keys: np.ndarray, *values: np.ndarray) -> np.ndarray:
        hashes = keys.copy()
        to_salt = np.flatnonzero(values[-1] == _SPREAD)
        for column in values[:-1]:
            hashes[to_salt] = mix64(hashes[to_salt] ^ column[to_salt].astype(np.uint64))
        return hash_to_partition(hashes, num_shards)

    sorted_df = df.sortWithinPartitions(row_id)
    return shuffle_by_shard(
        partition_entries(
            sorted_df,
            flag_hot_keys,
            assign_shards,
            num_shards,
            block_entries=block_entries,
        )
    )


def iter_duplicate_key_entries(
    batches: Batches,
) -> Iterator[tuple[Columns, np.ndarray]]:
    """Yield each shard's entries with duplicate keys, sorted by key, along with a hot-key mask.

    For a salted key, the mask flags at least one entry in every shard that contains the key.
    All entries of an unsalted key are in a single shard.
    """
    for _, blocks in iter_shards(batches):
        ((keys, *values, states),) = concat_chunks(blocks, np.inf)
        order, keys = argsort_hashes(keys)
        is_hot = (states != _DIRECT).take(order)
        selected = is_hot.copy()
        duplicates = np.flatnonzero(keys[1:] == keys[:-1])
        selected[duplicates] = selected[duplicates + 1] = True
        selected = np.flatnonzero(selected)
        order, keys = order[selected], keys[selected]
        values = [column.take(order) for column in values]
        yield [keys, *values], is_hot[selected]


def find_duplicate_key_rows(
    df: DataFrame,
    extract_entries: Callable[[Batches], Iterable[Columns]],
    column_names: str,
    num_shards: int,
    row_id: str = "doc_id",
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the entries with duplicate hash keys as a DataFrame of the named bigint columns."""

    @giving_memory_back
    def emit_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns, _ in iter_duplicate_key_entries(batches):
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], column_names.split()
            )

    schema = ", ".join(f"{name} bigint" for name in column_names.split())
    return shuffle_by_hash(
        df, extract_entries, num_shards, row_id, block_entries
    ).mapInArrow(emit_duplicates, schema)
