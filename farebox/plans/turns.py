"""Sequential conflict resolution for requests that depend on which earlier ones were accepted.

A rejected request does not block later ones, so a window function cannot determine which of
several conflicting requests succeed: they must be processed in order. Spark groups and sorts the
requests, and a resolver evaluates each one: either a `Board` of SQL expressions or a Python class.

The number of rows per group in a task is bounded. Oversized groups are processed in rounds,
earliest requests first; these do not depend on later requests, so their results are final.
"""

from __future__ import annotations

import inspect
import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.plans.boards import Board
from farebox.plans.graphs import connected_components
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.windows import SlicedWindow, total
from farebox.session import MAX_FOLD_ROWS, MAX_SEQUENTIAL_ROWS
from farebox.tables import union_all


class ConflictResolver(Protocol):
    """Stateful resolver for one group of conflicting requests."""

    def rule(self, *values) -> int | None:
        """Evaluate the next request: return None to reject it, or an integer to store as `ruling`.

        Parameter names select the input columns. Dates and timestamps are passed as integers.
        """


# Adds an integer column `part`; requests in different parts of a group must not conflict.
Split = Callable[[DataFrame], DataFrame]


def split_by_shared_keys(first_key: str, second_key: str) -> Split:
    """Build a split for requests that conflict only when they match on either of two columns."""

    def split(requests: DataFrame) -> DataFrame:
        # A hash collision is harmless: it only merges two independent parts.
        src, dst = (f"xxhash64('{name}', {name})" for name in (first_key, second_key))
        components = connected_components(
            requests.selectExpr(f"{src} AS src", f"{dst} AS dst")
        )
        joined = lookup(requests.withColumn("node", expr(src)), components, "node")
        return joined.selectExpr(*requests.columns, "coalesce(component, node) AS part")

    return split


def _with_default_part(requests: DataFrame) -> DataFrame:
    return requests.withColumn("part", expr("0L"))


def _max_rows_per_round(df: DataFrame, resolver: Board | type[ConflictResolver]) -> int:
    limits = (
        (MAX_SEQUENTIAL_ROWS, MAX_FOLD_ROWS)
        if isinstance(resolver, Board)
        else (MAX_SEQUENTIAL_ROWS,)
    )
    return min(limit.of(df.sparkSession) for limit in limits)


def resolve_round(
    pending: DataFrame,
    group_by: Sequence[str],
    resolver: Board | type[ConflictResolver],
    split: Split = _with_default_part,
    order_by: Sequence[str] = ("seq",),
    split_above: float = math.inf,
) -> tuple[DataFrame, DataFrame | None]:
    """Resolve the earliest requests in each group. `pending` is read more than once.

    A group that is too large for one round, or larger than `split_above`, is first divided by
    `split` into parts that are resolved independently. Returns the accepted requests and the
    deferred requests; the latter is None if every request was processed.
    """
    limit = _max_rows_per_round(pending, resolver)
    due, deferred = _split_due_and_deferred(
        pending, group_by, split, order_by, limit, split_above
    )
    accepted = _apply_resolver(due, [*group_by, "part"], resolver, order_by)
    return materialize(accepted.drop("part")), deferred


def _apply_resolver(
    due: DataFrame,
    group_by: Sequence[str],
    resolver: Board | type[ConflictResolver],
    order_by: Sequence[str] = ("seq",),
) -> DataFrame:
    if isinstance(resolver, Board):
        return resolver.rule(due, group_by, order_by)
    sorted_requests = due.repartition(*group_by).sortWithinPartitions(
        *group_by, *order_by
    )
    schema = due.withColumn("ruling", expr("bigint(NULL)")).schema
    return sorted_requests.mapInArrow(_ruling_task(list(group_by), resolver), schema)


def resolve_small_groups(
    pending: DataFrame,
    group_by: Sequence[str],
    resolver: Board | type[ConflictResolver],
    at_most: float = math.inf,
) -> tuple[DataFrame, DataFrame | None]:
    """Resolve all groups that fit in one round.

    Returns their accepted requests and the unprocessed requests of oversized groups, if any.
    `pending` is read more than once, unless `at_most`, a known upper bound on group size, is within
    the per-round limit.
    """
    limit = _max_rows_per_round(pending, resolver)
    group_sizes = pending.groupBy(*group_by).count()
    max_group_size = (
        at_most if at_most <= limit else group_sizes.selectExpr("max(count)").first()[0]
    )
    if not max_group_size:
        return pending.withColumn("ruling", expr("bigint(NULL)")), None
    if max_group_size <= limit:
        return materialize(_apply_resolver(pending, group_by, resolver)), None
    hot_keys = materialize(group_sizes.where(f"count > {limit}"))
    small, oversized = (
        lookup(pending, hot_keys, group_by, how) for how in ("left_anti", "left_semi")
    )
    return materialize(_apply_resolver(small, group_by, resolver)), oversized


class RoundCarryover(ABC):
    """Carries state between rounds, since each round starts with a new resolver.

    `queue` holds all requests of the groups that need multiple rounds, with the round number in
    the `turn` column.
    """

    def __init__(self, queue: DataFrame):
        self.queue = queue

    def carried(self, accepted: DataFrame, turn: int) -> DataFrame:
        """Return the previously accepted requests that can affect round `turn` or later."""
        return accepted

    @abstractmethod
    def caught_up(self, due: DataFrame, carried: DataFrame) -> DataFrame:
        """Update a round's requests to reflect the accepted requests carried over."""


def resolve_in_order(
    pending: DataFrame,
    group_by: Sequence[str],
    resolver: Board | type[ConflictResolver],
    carryover_cls: type[RoundCarryover],
    unopposed: str | None = None,
) -> DataFrame:
    """Resolve each group's requests in `seq` order and return the accepted ones.

    Large groups are assigned to rounds once, and each round reads only its own requests and the
    carryover, so the cost is linear in group size. `pending` is read more than once.
    `unopposed` is a SQL expression for `ruling` that lets single-request groups skip the resolver.
    """
    if unopposed:
        with_counts = materialize(
            lookup(pending, pending.groupBy(*group_by).count(), group_by)
        )
        single, multiple = (
            with_counts.where(cond).drop("count") for cond in ("count = 1", "count > 1")
        )
        single = single.withColumn("ruling", expr(unopposed)).where(
            "ruling IS NOT NULL"
        )
        return resolve_in_order(
            multiple, group_by, resolver, carryover_cls
        ).unionByName(single)

    accepted, oversized = resolve_small_groups(pending, group_by, resolver)
    if oversized is None:
        return accepted
    ranked = SlicedWindow(oversized, group_by, ["seq"]).preceding(
        oversized, ahead=total("1")
    )
    round_expr = f"ahead DIV {_max_rows_per_round(pending, resolver)} AS turn"
    queue = materialize(ranked.selectExpr(*pending.columns, round_expr), "turn")
    carryover = carryover_cls(queue)
    carried = []
    results = [accepted]
    for turn in range(queue.selectExpr("max(turn)").first()[0] + 1):
        due = queue.where(f"turn = {turn}").drop("turn")
        if turn:
            carried = [
                materialize(carryover.carried(union_all([*carried, results[-1]]), turn))
            ]
            due = carryover.caught_up(due, *carried)
        results.append(materialize(_apply_resolver(due, group_by, resolver)))
    return union_all(results)


def _split_due_and_deferred(
    pending: DataFrame,
    group_by: Sequence[str],
    split: Split,
    order_by: Sequence[str],
    limit: int,
    split_above: float,
) -> tuple[DataFrame, DataFrame | None]:
    hot_keys = (
        pending.groupBy(*group_by).count().where(f"count > {min(limit, split_above)}")
    )
    if hot_keys.isEmpty():
        return _with_default_part(pending), None

    oversized, small = pending, pending.where("false")
    if group_by:
        oversized = lookup(pending, hot_keys, group_by, "left_semi")
        small = lookup(pending, hot_keys, group_by, "left_anti")
    oversized = materialize(split(materialize(oversized)))
    window = SlicedWindow(oversized, [*group_by, "part"], order_by)
    ranked = materialize(window.running(oversized, turn=total("1")))
    due = ranked.where(f"turn <= {limit}").select(*pending.columns, "part")
    deferred = ranked.where(f"turn > {limit}").select(*pending.columns)
    return due.unionByName(_with_default_part(small)), (
        None if deferred.isEmpty() else deferred
    )


def _ruling_task(group_by: list[str], resolver: type[ConflictResolver]):
    # Pickle the resolver's module by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[resolver.__module__])
    input_columns = list(inspect.signature(resolver.rule).parameters)[1:]

    def iter_rows(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple]:
        columns = [batch.column(name) for name in names]
        for index, column in enumerate(columns):
            if pa.types.is_temporal(column.type):
                columns[index] = column.cast(f"int{column.type.bit_width}")
        return zip(*(column.to_pylist() for column in columns))

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, resolve = None, None
        for batch in batches:
            results = []
            for group, request in zip(
                iter_rows(batch, group_by), iter_rows(batch, input_columns)
            ):
                if group != current_group:
                    current_group, resolve = group, resolver().rule
                results.append(resolve(*request))
            column = pa.array(results, pa.int64())
            yield batch.append_column("ruling", column).filter(column.is_valid())

    return resolve_batches
