"""Read and write store directories as bucketed tables to co-locate each traveler's billing data.

Spark tracks bucketing only in its catalog. The tables registered here are external tables over
the directories, so any session can register them again and no metastore is needed.

Journeys are not bucketed, as a shared pass would skew one bucket. Their monthly counts are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from farebox.functions.text import quoted
from farebox.totals import RIDES

# The traveler id column that each table is bucketed by.
BUCKET_KEYS = {
    "traveler": "id",
    "subscription": "traveler_id",
    "contract": "employee_id",
    "billing": "traveler_id",
    RIDES.name: "traveler_id",
}
# The only mutable column in each table.
UPDATED_COLUMN = {
    "traveler": "email",
    "subscription": "status",
    "contract": "date_end",
    "billing": "is_paid",
}
# Files are sorted by month first so that billing can skip other months using Parquet statistics.
MONTH_COLUMNS = {"billing": ["bill_year", "bill_month"], RIDES.name: ["period"]}

_catalog_lock = Lock()


def write_buckets(rows: DataFrame, name: str, folder: str, buckets: int) -> None:
    """Write rows of table `name` to a new directory, with one file per non-empty bucket."""
    key = BUCKET_KEYS[name]
    temp_table = f"farebox_writing_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
    try:
        writer.sortBy(*MONTH_COLUMNS.get(name, []), key).saveAsTable(
            temp_table, "parquet", path=folder
        )
    finally:
        rows.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")


def read_buckets(
    spark: SparkSession,
    name: str,
    schema: StructType,
    base_path: str,
    batches: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read `write_buckets` output from `<base_path>/batch=...`, including the `batch` column."""
    table_ddl = f"""({schema.toDDL()}, batch string) USING parquet PARTITIONED BY (batch)
        CLUSTERED BY ({BUCKET_KEYS[name]}) INTO {buckets} BUCKETS LOCATION {quoted(base_path)}"""
    table = f"farebox_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
    partitions = " ".join(f"PARTITION (batch = {quoted(batch)})" for batch in batches)
    with _catalog_lock:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {table_ddl}")
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
    return spark.table(table).where(col("batch").isin(*batches))


def apply_latest_updates(name: str, rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest update to each row using a bucketed join.

    A union with the updated rows would lose the table's bucketing information.
    """
    join_keys = list(dict.fromkeys([BUCKET_KEYS[name], "id"]))
    column = UPDATED_COLUMN[name]
    latest = updates.groupBy(*join_keys).agg(
        expr(f"max(struct(batch, {column})) AS latest")
    )
    value = expr(f"IF(latest IS NULL, {column}, latest.{column})")
    return (
        rows.join(latest, join_keys, "left")
        .withColumn(column, value)
        .select(*rows.columns)
    )
