"""Snapshots of the back-office tables and the change sets applied to them."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farebox.functions.text import sort_keys
from farebox.plans.sieves import sifted
from farebox.schema import TABLES, UPDATE_KEYS
from farebox.totals import AggregateSpec

# A prefilter that drops the rows of a table that a job does not need.
RowFilter = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(table: str, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `rows`, matching on the table's update key."""
    key_columns = UPDATE_KEYS[table]
    return rows.join(
        updates_df.select(*key_columns), key_columns, "left_anti"
    ).unionByName(updates_df)


def every_row(rows: DataFrame) -> DataFrame:
    return rows


def project_to_table_schema(table: str, rows: DataFrame, **overrides: str) -> DataFrame:
    """Project `rows` onto a table's columns and types.

    Each column uses its SQL expression in `overrides`, falling back to the input column of the
    same name and then to the table's default. Explicit nulls are preserved.
    """
    column_exprs = {name: name for name in rows.columns} | overrides
    return rows.selectExpr(
        *(
            f"CAST({column_exprs.get(col.name) or col.default or 'NULL'} AS {col.type}) AS {col.name}"
            for col in TABLES[table]
        )
    )


@dataclass(frozen=True)
class Change:
    """The change set produced by a write operator.

    `outcomes` holds the result of every request. `inserted` holds new rows per table and `updated`
    the new version of each changed row, so the size depends on the batch, not on the tables.
    """

    outcomes: DataFrame
    inserted: Mapping[str, DataFrame] = field(default_factory=dict)
    updated: Mapping[str, DataFrame] = field(default_factory=dict)


class Tables:
    """The 15 tables as lazy DataFrames, accessed by attribute (`tables.station`) or by name.

    The gate feed delivers some journeys more than once. `repeated_journeys` indicates whether the
    journey table may still contain duplicates; once it is deduplicated, reads skip a shuffle.
    `last_ids` holds each table's maximum id where it is known without a scan. `partial_sums`
    returns the stored partial sums for an aggregate, if any. `bucketed` indicates that all billing
    inputs are bucketed by traveler. Tables with updates to merge on read also provide
    `read_narrowed`, which filters rows before the merge.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        repeated_journeys: bool = True,
        last_ids: Mapping[str, int] | None = None,
        partial_sums: Callable[[AggregateSpec], DataFrame | None] = lambda spec: None,
        bucketed: bool = False,
        read_narrowed: Callable[[str, RowFilter], DataFrame] | None = None,
    ):
        self._read = cache(read)
        self._read_narrowed = read_narrowed or (
            lambda name, row_filter: row_filter(self[name])
        )
        self._last_ids = last_ids or {}
        self.repeated_journeys = repeated_journeys
        self.partial_sums = partial_sums
        self.bucketed = bucketed
        self.collation: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def next_id(self, name: str, taken: int | None = None) -> int:
        """Return the table's maximum id plus one, or 1 if the table is empty.

        Pass an existing id as `taken` to let the scan skip files that contain only smaller ids.
        """
        if name in self._last_ids:
            return self._last_ids[name] + 1
        df = self[name] if taken is None else self[name].where(F.col("id") >= taken)
        return (df.selectExpr("max(id)").collect()[0][0] or 0) + 1

    def distinct_journeys(
        self,
        *columns: str,
        where: str = "true",
        tasks: int | None = None,
        scan: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Select `id` and the given SQL expressions from deduplicated journeys matching `where`.

        If `tasks` is set, deduplication runs in that many partitions with no map-side aggregation.
        If a window `scan` is given, it is applied to the journeys and deduplicates in its shuffle.
        """
        df = self.journey.where(where).selectExpr("id", *columns)
        if scan:
            return scan(df, distinct=self.repeated_journeys)
        if not self.repeated_journeys:
            return df
        return (df.repartition(tasks, "id") if tasks else df).distinct()

    def narrowed(self, row_filters: Mapping[str, RowFilter]) -> Tables:
        """Return a copy with the given prefilters pushed down to the table scans.

        Updated rows may bypass the prefilters, so callers must still apply their own filters.
        """
        tables = copy.copy(self)
        tables._read = lambda name: self._narrowed(
            name, row_filters.get(name, every_row)
        )
        return tables

    def _narrowed(self, name: str, row_filter: RowFilter) -> DataFrame:
        return (
            self[name]
            if row_filter is every_row
            else self._read_narrowed(name, row_filter)
        )

    def sifted(self, name: str, keys: DataFrame) -> DataFrame:
        """Prefilter a table to rows matching `keys` on its columns. False positives may remain."""
        return self._narrowed(name, partial(sifted, keys=keys))

    def totals(self, spec: AggregateSpec) -> DataFrame:
        """Aggregate the whole source table, using stored partial sums when available."""
        partials_df = self.partial_sums(spec)
        if partials_df is None and spec.source == "journey":
            partials_df = self.distinct_journeys(*spec.terms, where=spec.where)
        return (
            spec.of(self[spec.source])
            if partials_df is None
            else spec.merged(partials_df)
        )

    def collated(self, collation: str | None) -> Tables:
        """Return a copy whose reports sort text by the given Spark collation, such as "fr".

        None means code point order. The collation never affects string equality.
        """
        tables = copy.copy(self)
        tables.collation = collation
        return tables

    def alphabetical(self, *columns: str) -> list[Column]:
        """Return sort keys that order the given text columns by the current collation."""
        return list(map(expr, sort_keys(self.collation, *columns)))

    def occupied_positions(self) -> DataFrame:
        """Return the stops of all lines, plus their reserved positions with a null `station_id`."""
        position_sql = "explode(reserved_positions) AS stop_position"
        reserved_df = self.line.selectExpr("line_code", "type_code", position_sql)
        return union_all([self.station_line, reserved_df])

    def apply(self, change: Change) -> Tables:
        """Return a new snapshot with `change` applied, without writing to storage."""

        def read(name: str, row_filter: RowFilter = every_row) -> DataFrame:
            df = self._narrowed(name, row_filter)
            if name in change.inserted:
                df = df.unionByName(change.inserted[name])
            if name in change.updated:
                df = upsert(name, df, change.updated[name])
            return df

        def get_partial_sums(spec: AggregateSpec) -> DataFrame | None:
            partials_df = self.partial_sums(spec)
            if partials_df is None or spec.source not in change.inserted:
                return partials_df
            return partials_df.unionByName(spec.of(change.inserted[spec.source]))

        last_ids = {
            name: n for name, n in self._last_ids.items() if name not in change.inserted
        }
        tables = Tables(
            read,
            self.repeated_journeys,
            last_ids,
            get_partial_sums,
            self.bucketed,
            read,
        )
        return tables.collated(self.collation)
