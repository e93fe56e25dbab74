"""State shared between replay stages."""

from __future__ import annotations

from collections import defaultdict
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import accepted, outcomes
from farebox.operators.batches import filter_by_kind
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.tables import Change, Tables, union_all


class ReplayState:
    """Track the initial snapshot (`before`), the current `tables` and each stage's change."""

    def __init__(self, tables: Tables, requests: DataFrame):
        self.spark = requests.sparkSession
        self.before = self.tables = tables
        # Partition by kind once so that no stage has to scan the whole backlog.
        self._requests = materialize(requests.drop("traveler_id"), "kind")
        self._changes: dict[str, Change] = {}
        self._lock = Lock()

    def requests(self, *kinds: str) -> DataFrame:
        return filter_by_kind(self._requests, *kinds)

    def record(self, stage: str, change: Change) -> None:
        with self._lock:
            self._changes[stage] = change
            self.tables = self.tables.apply(change)

    def accepted(self, stage: str) -> DataFrame:
        """Return a recorded stage's accepted outcomes, including stage-specific columns."""
        return accepted(self._changes[stage].outcomes)

    def created(self, stage: str, key: str) -> DataFrame:
        """Return the keys a recorded stage inserted, each with the `seq` of its request."""
        return self.accepted(stage).select(key, "seq")

    def total_change(self) -> Change:
        inserted, updated = defaultdict(list), {}
        for change in self._changes.values():
            # Each table is updated by a single stage, so updates never need merging.
            updated |= change.updated
            for table, df in change.inserted.items():
                inserted[table].append(df)
        return Change(
            union_all(outcomes(change.outcomes) for change in self._changes.values()),
            {table: union_all(dfs) for table, dfs in inserted.items()},
            updated,
        )


def nullify_forward_references(
    requests: DataFrame, key_column: str, created: DataFrame
) -> DataFrame:
    """Set `key_column` to null where its key is created later, so it is treated as unknown."""
    joined = lookup(requests, created.toDF(key_column, "created_at"), key_column)
    key_or_null = expr(f"IF(created_at > seq, NULL, {key_column})")
    return joined.withColumn(key_column, key_or_null).drop("created_at")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows. Assumes neither has duplicates."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .where("count = 1")
        .isEmpty()
    )
