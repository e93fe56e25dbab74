"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import gc
import math
import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    octet_length,
    struct,
    translate,
)

from farebox.plans.scratch import workspace
from farebox.plans.sieves import BloomFilter, sifted
from farebox.session import overridden, get_shuffle_partitions

STEP_SETTINGS = {
    # Once a step's result is written, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Per-row overhead in bytes, so that empty texts also count toward the block size.
ROW_BYTES = 16


@contextmanager
def steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a workspace that cleans up shuffle files after each step to limit disk usage."""
    with overridden(spark, STEP_SETTINGS), workspace(spark) as persist_result:
        yield persist_result


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, so that results can be joined back to their documents.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. If
    there are no duplicates, only the ids are shuffled.
    """
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    sort_key = expr("struct(text, to_json(struct(*)))")
    rows = docs.select("doc_id", struct("*").alias("row"), sort_key.alias("rank"))
    return (
        rows.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def join_by_id(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to narrow per-`doc_id` results. A shuffle hash join avoids sorting text."""
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose `doc_id` is in `ids`, filtering out most other rows before the shuffle."""
    ids = ids.select("doc_id")
    return join_by_id(sifted(docs, ids), ids.distinct(), "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose `doc_id` is not in the distinct `ids`. Most of them bypass the shuffle."""
    ids = ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    possible_matches, non_matches = BloomFilter(ids).part(docs, ["doc_id"])
    return non_matches.unionByName(join_by_id(possible_matches, ids, "left_anti"))


def giving_memory_back(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a task to release unused Arrow memory when it ends, as its idle worker stays alive."""

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def freeze_imports() -> None:
    """Exclude a worker's modules from the garbage collection that Spark runs after each task.

    Takes effect once per worker. Reference cycles alive at that point are never collected, so call
    it when the task holds little memory.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def estimate_num_shards(docs: DataFrame, bytes_per_shard: int) -> int:
    """Return the shard count for `bytes_per_shard` of text, at least one per shuffle partition."""
    total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes / bytes_per_shard),
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition into blocks of at most `max_bytes` of `text`, or one oversized row."""
    pending, pending_bytes = [], 0
    for batch in batches:
        start = 0
        for row_index, length in enumerate(
            pc.binary_length(batch["text"]).to_numpy().tolist()
        ):
            if pending_bytes and pending_bytes + length > max_bytes:
                yield pa.concat_batches([*pending, batch[start:row_index]])
                pending, pending_bytes, start = [], 0, row_index
            pending_bytes += length + ROW_BYTES
        pending.append(batch[start:])
    if pending_bytes:
        yield pa.concat_batches(pending)
