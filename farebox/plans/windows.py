"""Skew-aware running aggregates and as-of joins that spread a hot key over many tasks.

A standard window sorts each key in one task. This module samples the data to detect hot keys and
range-partitions each into ordered slices. Slices are scanned in parallel, then combined with the
aggregate of all preceding slices. Without hot keys, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode

from farebox.plans.scratch import materialize
from farebox.session import MIN_SLICE_ROWS, get_shuffle_partitions
from farebox.tables import union_all

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20

_id_counter = count()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` that can be computed per slice and merged.

    The SQL templates define the running aggregate within a slice (`scan`), the partial aggregate
    of a whole slice (`summary`), and how to merge in the preceding slices' result (`combine`).
    """

    value: str
    scan: str
    summary: str
    combine: str


def total(value: str) -> RunningAggregate:
    """Return a running sum that defaults to 0 when there are no values."""
    return RunningAggregate(
        value,
        "coalesce(sum({value}) {over}, 0)",
        "sum({value})",
        "coalesce({carried}, 0) + {own}",
    )


def running_max(value: str) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(
        value, "max({value}) {over}", "max({value})", "greatest({carried}, {own})"
    )


def running_min(value: str) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(
        value, "min({value}) {over}", "min({value})", "least({carried}, {own})"
    )


def last_non_null(value: str) -> RunningAggregate:
    """Return an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        "last({value}, true) {over}",
        "max_by({value}, struct({order})) FILTER (WHERE ({value}) IS NOT NULL)",
        "coalesce({own}, {carried})",
    )


class SlicedWindow:
    """A skew-aware window over `partition_by`, ascending by `order_by`, which should have no ties.

    `reference_df` is any DataFrame with those columns and roughly the same distribution as the rows
    to be scanned. It only affects slice boundaries, never the result. Scanned rows may gain a helper
    column that lets later scans of the same window reuse the shuffle. `reference_df` is counted
    unless its row count is passed as `size`.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
    ):
        self._keys = ", ".join(partition_by)
        self._order = ", ".join(order_by)
        self._slice = f"_slice{next(_id_counter)}"
        self._cuts, self._most_cuts = self._find_cuts(
            reference_df.select(*partition_by, *order_by), size
        )

    @property
    def has_hot_keys(self) -> bool:
        return self._cuts is not None

    def running(self, rows: DataFrame, **folds: RunningAggregate) -> DataFrame:
        """Add each aggregate over the key's rows up to and including the current row."""
        return self._scan(rows, folds, "CURRENT ROW")

    def preceding(
        self, rows: DataFrame, distinct: bool = False, **folds: RunningAggregate
    ) -> DataFrame:
        """Add each aggregate over the key's rows before the current row.

        With `distinct`, rows are deduplicated in the same pass. Aggregates still include the
        duplicates, so do not combine it with `total`.
        """
        return self._scan(rows, folds, "1 PRECEDING", distinct)

    def mark_run_ends(
        self, rows: DataFrame, column: str, flag_column: str
    ) -> DataFrame:
        """Flag the last row of each run of equal values in `column`.

        The last row of a hot key's slice is never flagged, as the run may continue in the next slice.
        """
        keys, default_flag = self._keys, "true"
        if self._cuts is not None:
            rows = self._sliced(rows)
            keys = f"{keys}, {self._slice}"
            default_flag = f"{self._slice} IS NULL"
        next_value = f"lead({column}) OVER (PARTITION BY {keys} ORDER BY {self._order})"
        return rows.withColumn(
            flag_column, F.expr(f"coalesce({next_value} <> {column}, {default_flag})")
        )

    def _find_cuts(
        self, reference_df: DataFrame, size: int | None
    ) -> tuple[DataFrame | None, int]:
        """Estimate slice boundaries for each key with more rows than an average shuffle partition.

        In total there are only a few boundaries per shuffle partition, regardless of data size, so
        they are safe to collect and broadcast.
        """
        spark = reference_df.sparkSession
        size = reference_df.count() if size is None else size
        target_slice_rows = size // (
            SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        )
        slice_rows = max(MIN_SLICE_ROWS.of(spark), target_slice_rows)
        if size <= SLICES_PER_PARTITION * slice_rows:
            return None, 0
        step = min(SAMPLES_PER_SLICE, slice_rows)
        boundaries = (
            reference_df.sample(step / slice_rows, seed=0)
            .selectExpr(
                f"struct({self._keys}) AS _key", f"struct({self._order}) AS _cut"
            )
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY _key ORDER BY _cut) AS _rank"
            )
            .where(f"_rank % {step} = 0")
            .groupBy("_key")
            .agg(
                F.expr("sort_array(collect_list(_cut)) AS _cuts"),
                F.expr("count(*) AS _number"),
            )
            .where(f"_number >= {SLICES_PER_PARTITION}")
        )
        collected = boundaries.toArrow()
        if not collected.num_rows:
            return None, 0
        max_boundaries = max(collected["_number"].to_pylist())
        return (
            spark.createDataFrame(collected, boundaries.schema.toNullable()).drop(
                "_number"
            ),
            max_boundaries,
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index using binary search. It is null unless the key is hot."""
        if self._slice in rows.columns:
            return rows
        rows = rows.join(
            broadcast(self._cuts), F.expr(f"struct({self._keys}) = _key"), "left"
        )
        rows = rows.withColumn(self._slice, F.expr("IF(_cuts IS NULL, NULL, 0)"))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = f"{self._slice} + {1 << bit}"
            boundary_reached = f"get(_cuts, {candidate} - 1) <= struct({self._order})"
            rows = rows.withColumn(
                self._slice,
                F.expr(f"IF({boundary_reached}, {candidate}, {self._slice})"),
            )
        # A slice predicate pushed down into the binary search would triple in size at every step.
        # The explode generator blocks predicate pushdown.
        return rows.drop("_key", "_cuts").withColumn(
            self._slice, explode(array(self._slice))
        )

    def _scan(
        self,
        rows: DataFrame,
        folds: dict[str, RunningAggregate],
        end: str,
        distinct: bool = False,
    ) -> DataFrame:
        add_aggregates = (
            _distinct_with_running_aggregates if distinct else _with_running_aggregates
        )
        if self._cuts is None:
            return add_aggregates(rows, folds, self._keys, self._order, end)

        rows = self._sliced(rows)
        slice_keys = f"{self._keys}, {self._slice}"
        # Deduplicating before aggregation lets the hot-key rows share a shuffle with later scans.
        summary_input = (
            add_aggregates(rows, {}, slice_keys, self._order, end) if distinct else rows
        )
        carry_aggs = {f"_carried_{name}": agg for name, agg in folds.items()}
        summaries = (
            summary_input.where(f"{self._slice} IS NOT NULL")
            .groupBy(
                F.expr(f"struct({self._keys}) AS _key"),
                F.expr(f"{self._slice} AS _index"),
            )
            .agg(
                *(
                    F.expr(
                        agg.summary.format(value=agg.value, order=self._order)
                    ).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
        )
        prefix_aggs = {
            name: replace(agg, value=name) for name, agg in carry_aggs.items()
        }
        # Safe to broadcast: with one row per slice, this is as small as the slice boundaries.
        carry = broadcast(
            _with_running_aggregates(
                summaries, prefix_aggs, "_key", "_index", "1 PRECEDING"
            )
        )
        combined = {
            name: F.expr(agg.combine.format(carried=f"_carried_{name}", own=name))
            for name, agg in folds.items()
        }
        return (
            add_aggregates(rows, folds, slice_keys, self._order, end)
            .join(
                carry,
                F.expr(f"struct({self._keys}) = _key AND {self._slice} = _index"),
                "left",
            )
            .withColumns(combined)
            .drop("_key", "_index", *carry_aggs)
        )


def _with_running_aggregates(
    rows: DataFrame, folds: dict[str, RunningAggregate], keys: str, order: str, end: str
) -> DataFrame:
    over = f"OVER (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
    window_exprs = {
        name: agg.scan.format(value=agg.value, over=over) for name, agg in folds.items()
    }
    return rows.withColumns({name: F.expr(expr) for name, expr in window_exprs.items()})


def _distinct_with_running_aggregates(
    rows: DataFrame, folds: dict[str, RunningAggregate], keys: str, order: str, end: str
) -> DataFrame:
    """Add running aggregates and deduplicate rows in the same pass.

    When sorted by all columns, only duplicates tie, and only the first has `row_number() = rank()`.
    """
    order = ", ".join([order, *rows.columns])
    over = f"OVER (PARTITION BY {keys} ORDER BY {order})"
    flagged = rows.withColumn(
        "_is_first", F.expr(f"row_number() {over} = rank() {over}")
    )
    return (
        _with_running_aggregates(flagged, folds, keys, order, end)
        .where("_is_first")
        .drop("_is_first")
    )


def as_of(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    at: str = "seq",
    inclusive: bool = False,
    size: int | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the events with the same join key and an earlier `at` value.

    With `inclusive`, events with an equal `at` value are included. Probes and events are unioned
    into one timeline and scanned once, so the cost scales with the sum of their sizes rather than
    the product. If both are already materialized, pass their total row count as `size` to avoid
    materializing the union when there are no hot keys.
    """
    # The sign of `_side` orders probes and events with the same `at` value. Its magnitude is a salt
    # that lets many tied rows be split across slices, even if they are exact duplicates.
    salt = "(1 + pmod(hash(monotonically_increasing_id()), 65536))"
    values = {f"_event_{name}": agg.value for name, agg in folds.items()}
    events = events.selectExpr(
        *on, at, *(f"{value} AS {name}" for name, value in values.items())
    )
    probe_side = 1 if inclusive else -1
    timeline = union_all(
        rows.withColumn("_side", F.expr(f"{side} * {salt}"))
        for rows, side in ((probes, probe_side), (events, -probe_side))
    )
    if size is None:
        timeline = materialize(timeline)
    window = SlicedWindow(timeline, on, [at, "_side"], size)
    if size is not None and window.has_hot_keys:
        # Slices are read twice, so materialize to keep each row in the same slice on both reads.
        timeline = materialize(timeline)
    aggregated = window.running(
        timeline,
        **{name: replace(agg, value=f"_event_{name}") for name, agg in folds.items()},
    )
    return aggregated.where(f"_side * {probe_side} > 0").select(*probes.columns, *folds)
