"""Shared constants and helpers for the standard queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.scratch import new_scratch_path
from farebox.sources.exports import Exports
from farebox.sources.store import Store
from farebox.tables import Tables

# The business date on which the standard queries run.
TODAY = date(2024, 3, 1)


def load_export_tables(spark: SparkSession, folder: str) -> Tables:
    """Load the tables from an exports folder."""
    return Exports(spark, folder).tables()


def read_request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the request backlog from an exports folder."""
    return Exports(spark, folder)["requests"]


def create_scratch_store(
    spark: SparkSession, folder: str | None = None, buckets: int | None = None
) -> Store:
    """Create a store in shared scratch space, either empty or based on the exports in `folder`."""
    return Store(spark, new_scratch_path(spark, "store").path, folder, buckets)
