"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from farebox.sources.files import StoragePath

_workspace: ContextVar[StoragePath | None] = ContextVar("workspace", default=None)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="farebox-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """The folder in `spark.checkpoint.dir`. Only a single-process session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(_local_temp_dir().name)
        checkpoint_dir = context.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, purpose: str) -> StoragePath:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"farebox-{purpose}-{uuid.uuid4().hex}"


def _materialize_in(
    parent: StoragePath | None, rows: DataFrame, *partition_by: str
) -> DataFrame:
    spark = rows.sparkSession
    table_dir = (
        parent / uuid.uuid4().hex if parent else new_scratch_path(spark, "table")
    )
    rows.write.partitionBy(*partition_by).parquet(table_dir.path)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame that reads the result.

    This truncates the lineage and survives executor loss. The file size is known, so Spark
    broadcasts the table in later joins only if it is actually small.
    """
    return _materialize_in(_workspace.get(), rows, *partition_by)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize `rows` and compute the given SQL aggregates during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr(agg).alias(agg) for agg in aggregates))
    )
    return materialized, [observation.get[agg] for agg in aggregates]


def materialize_with_count(rows: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching a SQL condition during the write."""
    materialized, (count,) = materialize_with_metrics(rows, f"count_if({condition})")
    return materialized, count


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit, so they do not accumulate.

    Yields a function that materializes a result in the enclosing scope, where it survives cleanup.
    """
    workspace_dir = new_scratch_path(spark, "work")
    keep = partial(_materialize_in, _workspace.get())
    token = _workspace.set(workspace_dir)
    try:
        yield keep
    finally:
        _workspace.reset(token)
        fs, path = workspace_dir.hadoop()
        fs.delete(path, True)
