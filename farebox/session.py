"""Recommended Spark session settings and configurable size thresholds."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock, RLock

from pyspark.sql import SparkSession

# The gate streams retain every journey id for deduplication, which requires disk-backed state.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One batch of a write job generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site per column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle files are never reused once a step's result is written.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_conf_override_lock = RLock()
_job_count_lock = Lock()
# Per session: the number of active jobs using shuffle cleanup, and the config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str | None]] = {}


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which a job switches execution strategy. Never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS = SizeThreshold("spark.farebox.minSliceRows", 10_000)
# Target journeys per task in steps that hold state for nearly every journey.
JOURNEYS_PER_TASK = SizeThreshold("spark.farebox.taskJourneys", 500_000)
# Maximum conflicting requests per group that a task evaluates at a time.
MAX_SEQUENTIAL_ROWS = SizeThreshold("spark.farebox.maxTurnRows", 250_000)
# The equivalent limit for array folds, where each accepted request copies the group's state.
MAX_FOLD_ROWS = SizeThreshold("spark.farebox.maxFoldRows", 32_768)
# Minimum table size for Bloom prefiltering, and maximum size of the broadcast filter.
MIN_PREFILTER_INPUT_BYTES = SizeThreshold("spark.farebox.minSiftedBytes", 64 << 20)
MAX_PREFILTER_BYTES = SizeThreshold("spark.farebox.maxSieveBytes", 128 << 20)
# Maximum id ranges to broadcast when comparing two snapshots.
MAX_CHANGED_RANGES = SizeThreshold("spark.farebox.maxChangedRanges", 2_000_000)
# Maximum directories per table before a streaming job compacts it.
MAX_FOLDERS = SizeThreshold("spark.farebox.maxFolders", 500)
# Maximum graph edges that a task holds in memory.
MAX_TASK_EDGES = SizeThreshold("spark.farebox.maxTaskEdges", 2_000_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("farebox")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _conf_override_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                _restore_conf(spark, key, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step instead of waiting for garbage collection.

    Unlike `overridden`, this holds no lock while the block runs, so its worker threads and other
    jobs can still override settings.
    """
    with _job_count_lock:
        job_count, previous = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(SHUFFLE_CLEANUP_KEY, None))
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _shuffle_cleanup_state[spark] = job_count + 1, previous
    try:
        yield
    finally:
        with _job_count_lock:
            job_count, previous = _shuffle_cleanup_state.pop(spark)
            if job_count > 1:
                _shuffle_cleanup_state[spark] = job_count - 1, previous
            else:
                _restore_conf(spark, SHUFFLE_CLEANUP_KEY, previous)


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
