"""Scan-time prefiltering of large tables using a Bloom filter of a batch's join keys.

When a batch is too large to broadcast, Spark shuffles the entire table it is joined with. A Bloom
filter uses two bytes per key regardless of key length and has a fixed maximum size, so it can be
broadcast instead. The subsequent join then shuffles little more than the matching rows.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a small table with one
row per block. A key sets one bit in each word of its block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from farebox.plans.scratch import materialize
from farebox.session import MAX_PREFILTER_BYTES, MIN_PREFILTER_INPUT_BYTES

WORD_COLUMNS = [f"_word{index}" for index in range(8)]
BLOCK_BYTES = 8 * len(WORD_COLUMNS)
# The false positive rate is about 0.1% at the target load and one third at the maximum load.
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 128


def _block_and_bits(
    keys: Sequence[Column], num_blocks: int
) -> tuple[Column, list[Column]]:
    bit_hash = xxhash64(lit(1), *keys)
    offsets = (
        shiftright(bit_hash, 6 * word).bitwiseAND(63)
        for word in range(len(WORD_COLUMNS))
    )
    one = lit(1).cast("bigint")
    masks = [call_function("shiftleft", one, offset.cast("int")) for offset in offsets]
    return pmod(xxhash64(*keys), lit(num_blocks)), masks


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's sources from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    )


def is_larger_than(df: DataFrame, table: DataFrame) -> bool:
    """Return whether the estimated source size of `df` exceeds that of `table`."""
    return _estimate_source_bytes(df) > _estimate_source_bytes(table)


class BloomFilter:
    """A lazily built Bloom filter over a batch's keys, using all columns of `keys`.

    Tables smaller than `least_bytes` (default: MIN_PREFILTER_INPUT_BYTES) are not worth filtering
    and are returned unchanged.
    """

    def __init__(self, keys: DataFrame, least_bytes: int | None = None):
        self._keys = keys
        default_min_bytes = MIN_PREFILTER_INPUT_BYTES.of(keys.sparkSession)
        self._least_bytes = default_min_bytes if least_bytes is None else least_bytes

    @cached_property
    def _filter(self) -> tuple[DataFrame, int] | None:
        """The filter table and its block count, or None if too many keys would saturate it."""
        keys = list(map(col, self._keys.columns))
        (num_keys,) = self._keys.select(approx_count_distinct(xxhash64(*keys))).first()
        max_blocks = MAX_PREFILTER_BYTES.of(self._keys.sparkSession) // BLOCK_BYTES
        if num_keys >= max_blocks * MAX_KEYS_PER_BLOCK:
            return None
        num_blocks = min(num_keys // KEYS_PER_BLOCK + 1, max_blocks)
        block, masks = _block_and_bits(keys, num_blocks)
        words = (bit_or(mask).alias(word) for mask, word in zip(masks, WORD_COLUMNS))
        return (
            materialize(self._keys.groupBy(block.alias("_block")).agg(*words)),
            num_blocks,
        )

    def sift(self, table: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return rows whose `on` columns match a key, plus false positives, without a shuffle."""
        return self.part(table, on)[0]

    def part(self, table: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `table` into the rows that pass the filter and those that do not."""
        if [dict(table.dtypes)[name] for name in on] != [
            dtype for _, dtype in self._keys.dtypes
        ]:
            raise TypeError(f"{on} would not hash like {self._keys.dtypes}")
        if _estimate_source_bytes(table) < self._least_bytes or self._filter is None:
            return table, table.where("false")
        filter_df, num_blocks = self._filter
        block, masks = _block_and_bits(list(map(col, on)), num_blocks)
        bit_checks = (
            filter_df[word].bitwiseAND(mask) != 0
            for word, mask in zip(WORD_COLUMNS, masks)
        )
        might_contain = reduce(and_, bit_checks, block == filter_df["_block"])
        return tuple(
            table.join(broadcast(filter_df), might_contain, how)
            for how in ("semi", "anti")
        )


def sifted(
    table: DataFrame, keys: DataFrame, least_bytes: int | None = None
) -> DataFrame:
    """Prefilter `table` with a Bloom filter of `keys`, cast to match its same-named columns."""
    dtypes = dict(table.dtypes)
    keys = keys.selectExpr(
        *(f"try_cast({name} AS {dtypes[name]}) {name}" for name in keys.columns)
    )
    return BloomFilter(keys, least_bytes).sift(table, keys.columns)
