"""Change detection between two large table snapshots without shuffling unchanged data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from farebox.plans.scratch import materialize
from farebox.session import MAX_CHANGED_RANGES

# Ids that differ only in this many low-order bits belong to the same range.
RANGE_BITS = 10


def _range_id_sql(key: str) -> str:
    return f"shiftright(bigint({key}), {RANGE_BITS})"


def find_changed_ranges(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return each `id_range` that contains an inserted, deleted or updated row.

    `key` must be a unique integer column. A range's digest is the XOR of its 128-bit row hashes
    from both snapshots, so identical rows cancel out. Each task shuffles only one partial digest
    per range.
    """
    # Hashing skips nulls, so add null flags to detect a null swapping with an adjacent value.
    hash_args = ", ".join([key, *(f"isnull({name}), {name}" for name in compare_cols)])
    digest_halves = (
        expr(f"bit_xor(xxhash64({half}, {hash_args})) AS half{half}") for half in (0, 1)
    )
    combined = old.select(key, *compare_cols).union(new.select(key, *compare_cols))
    digests = combined.groupBy(expr(f"{_range_id_sql(key)} AS id_range")).agg(
        *digest_halves
    )
    return digests.where("half0 <> 0 OR half1 <> 0").select("id_range")


def prune_to_changed_ranges(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prune both snapshots at scan time to the ranges returned by `find_changed_ranges`.

    The overall key bounds are pushed down as a filter. The ranges themselves are broadcast unless
    there are too many, in which case all rows within the bounds are returned.
    """
    ranges = materialize(find_changed_ranges(old, new, key, compare_cols))
    num_ranges, min_range, max_range = ranges.selectExpr(
        "count(*)", "min(id_range)", "max(id_range)"
    ).first()

    def prune(df: DataFrame) -> DataFrame:
        if not num_ranges:
            return df.where("false")
        df = df.where(
            col(key).between(
                min_range << RANGE_BITS, ((max_range + 1) << RANGE_BITS) - 1
            )
        )
        if num_ranges > MAX_CHANGED_RANGES.of(df.sparkSession):
            return df
        return df.join(
            broadcast(ranges), expr(f"{_range_id_sql(key)} = id_range"), "left_semi"
        )

    return prune(old), prune(new)
