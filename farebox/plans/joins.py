"""Join helpers for skewed data.

None of these forces a broadcast. Spark broadcasts a side that is below the size threshold and
shuffles otherwise, in which case adaptive query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.plans.scratch import materialize
from farebox.session import overridden


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that is always eligible for AQE skew join optimization.

    Spark skips the optimization if the join shares a shuffle with an adjacent aggregate or join
    on the same key. Adding a hash of the key to the join keys gives this join its own shuffles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(df.dtypes)
    key_hash = expr(
        "hash({})".format(", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys))
    )
    hashed_lookup = lookup_df.withColumn("_route", key_hash)
    return (
        df.withColumn("_route", key_hash)
        .join(hashed_lookup, [*keys, "_route"], how)
        .drop("_route")
    )


def mark_known(df: DataFrame, column: str, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add a `<column>_known` flag for whether `column` matches the unique `key` of `lookup_df`."""
    flag_col = f"{column}_known"
    known_keys = lookup_df.selectExpr(f"{key} AS {column}", f"true AS {flag_col}")
    return lookup(df, known_keys, column).withColumn(
        flag_col, expr(f"{flag_col} IS NOT NULL")
    )


def narrowed(df: DataFrame, keys: DataFrame | None, on: str) -> DataFrame:
    """Filter to rows whose `on` value appears in `keys`, or return all rows if `keys` is None."""
    return (
        df if keys is None else lookup(df, keys.select(on).distinct(), on, "left_semi")
    )


def materialize_bucketed_join(df: DataFrame) -> DataFrame:
    """Materialize joins of bucketed tables without a shuffle, even with additional join keys.

    By default, Spark shuffles unless the tables are bucketed by all of the join keys. That setting
    is only overridden temporarily because `lookup` depends on it.
    """
    with overridden(
        df.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return materialize(df)
