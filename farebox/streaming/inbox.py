"""Run streaming jobs on Parquet files as they arrive in an input directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farebox.session import ROCKSDB_STATE_SETTINGS, overridden
from farebox.sources.exports import SCHEMAS
from farebox.sources.store import Store

StreamingJob = Callable[[Store, DataFrame], DataStreamWriter]


def run_file_stream(
    store: Store,
    job: StreamingJob,
    export_name: str,
    input_dir: str,
    checkpoint_dir: str,
    once: bool = False,
    num_partitions: int | None = None,
) -> None:
    """Update a store by streaming files in or below `input_dir`, using the named export's schema.

    With `once`, return after processing all available files. Reuse `checkpoint_dir` to resume.
    State is always stored in RocksDB because it never expires. `num_partitions` sets the number
    of state partitions. It defaults to the shuffle partition count and is fixed on the first run.
    """
    reader = store.spark.readStream.schema(SCHEMAS[export_name]).option(
        "recursiveFileLookup", True
    )
    writer = job(store, reader.parquet(input_dir))
    if once:
        writer = writer.trigger(availableNow=True)
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    with overridden(store.spark, ROCKSDB_STATE_SETTINGS | shuffle_conf):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
