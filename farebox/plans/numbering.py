"""Consecutive id assignment without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from farebox.plans.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
ROW_OFFSET_BITS = 33


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return the split points that divide an integer column into ranges of similar row count."""
    if num_ranges <= 1:
        return []
    quantiles = ", ".join(f"{index / num_ranges}D" for index in range(1, num_ranges))
    return (
        df.selectExpr(f"approx_percentile({column}, array({quantiles}))").collect()[0][
            0
        ]
        or []
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    first_id: int,
    name: str = "id",
    where: str = "true",
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Assign consecutive ids to the rows that satisfy `where`; other rows get a null id.

    `order_by` must uniquely identify a row. Rows are range-sorted and materialized with their
    partition offsets, so ids are stable across task retries and repeated reads. Only one count per
    partition is collected to the driver. Pass the function yielded by `workspace` as `keep` to
    retain the result after that workspace is cleaned up.
    """
    ordered = df.withColumn("_skipped", expr(f"({where}) IS NOT TRUE"))
    ordered = ordered.orderBy("_skipped", *order_by)
    indexed = keep(ordered.withColumn("_place", monotonically_increasing_id()))

    partition_sql = f"CAST(shiftright(_place, {ROW_OFFSET_BITS}) AS int)"
    partition_sizes = dict(indexed.groupBy(expr(partition_sql)).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    start_ids = ", ".join(
        f"{start}L" for start in accumulate(ordered_sizes, initial=first_id)
    )
    id_sql = f"array({start_ids})[{partition_sql}] + _place % {1 << ROW_OFFSET_BITS}"
    with_ids = indexed.withColumn(name, expr(f"IF(_skipped, NULL, {id_sql})"))
    return with_ids.drop("_skipped", "_place")
