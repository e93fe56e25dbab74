"""Parquet table storage with atomic multi-table commits.

A commit writes only its inserted and updated rows, each to a new directory, and then publishes a
small manifest listing the active directories. Nothing is overwritten, so a failed job leaves the
previous version intact and readers get snapshot isolation.

    <root>/manifests/0000000007.json
    <root>/<table>/inserted/batch=0000000007-<token>/...
    <root>/<table>/updated/batch=0000000007-<token>/...
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.types import StructType

from farebox.plans.concurrency import run_concurrently
from farebox.schema import AUTO_ID_TABLES, PARTITION_COLUMNS, TABLES, UPDATE_KEYS
from farebox.session import MAX_FOLDERS
from farebox.sources.buckets import (
    BUCKET_KEYS,
    apply_latest_updates,
    read_buckets,
    write_buckets,
)
from farebox.sources.exports import Exports
from farebox.sources.files import StoragePath
from farebox.tables import (
    RowFilter,
    Tables,
    project_to_table_schema,
    every_row,
    union_all,
    upsert,
)
from farebox.totals import ALL_AGGREGATES, AggregateSpec

Frames = Mapping[str, DataFrame]


class StagedRows(NamedTuple):
    """Rows staged under a store's root, which a commit moves into place without rewriting."""

    folder: StoragePath
    schema: StructType


class StoreError(RuntimeError):
    """A table does not exist, or a commit conflicts with a concurrent writer."""


class Store:
    """A versioned table store, opened at the latest commit under `root`.

    Supports one writer at a time and any number of readers. Commits use optimistic concurrency:
    if two jobs start from the same version, the second to commit fails.

    `over` is a directory of exports to read in place as the base data, so changes can be stored
    separately from exports that are too large to copy. `buckets` enables bucketing of all billing
    inputs by traveler, so that billing avoids shuffling them. Neither option can change after the
    first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        over: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._manifest = {
            "version": 0,
            "exports": str(over) if over else None,
            "exported": list(TABLES) if over else [],
            "buckets": buckets,
            "tables": {},
        }
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._manifest = self._latest_manifest() or self._manifest

    def _latest_manifest(self) -> dict | None:
        version = self.version or len((self.root / "manifests").names())
        while self._manifest_file(version + 1).exists():
            version += 1
        return json.loads(self._manifest_file(version).read_text()) if version else None

    def _manifest_file(self, version: int) -> StoragePath:
        return self.root / f"manifests/{version:010d}.json"

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def buckets(self) -> int | None:
        return self._manifest.get("buckets")

    def names(self) -> list[str]:
        return sorted({*self._manifest["tables"], *self._manifest["exported"]})

    def read(self, name: str) -> DataFrame:
        return self._read(self._manifest, name)

    def latest_folder(self, name: str) -> str:
        """Return the latest insert directory, which holds the full table after a replace."""
        return self._folder(
            name, "inserted", self._manifest["tables"][name]["inserted"][-1]
        )

    def tables(self) -> Tables:
        """Return a snapshot of the 15 tables, unaffected by later commits."""
        exported = self._manifest["exported"]
        last_ids = {
            name: entry["last_id"]
            for name, entry in self._manifest["tables"].items()
            if "last_id" in entry and name not in exported
        }
        read, read_sums = (
            partial(fn, self._manifest) for fn in (self._read, self._partial_sums)
        )
        return Tables(
            read, "journey" in exported, last_ids, read_sums, bool(self.buckets), read
        )

    def commit(
        self,
        inserted: Mapping[str, DataFrame | StagedRows] | None = None,
        updated: Frames | None = None,
        replaced: Frames | None = None,
    ) -> None:
        """Append rows, upsert rows by key and replace whole tables in one atomic commit.

        Aggregates over a replaced table are dropped unless they are replaced in the same commit.
        """
        replaced = replaced or {}
        stale = {spec.name for spec in ALL_AGGREGATES if spec.source in replaced}
        self._publish(
            {**(inserted or {}), **replaced}, updated or {}, {*replaced, *stale}
        )

    def reset(
        self,
        tables: Mapping[str, DataFrame | StagedRows],
        verify: Callable[[Tables], None] | None = None,
    ) -> None:
        """Reset the store to `tables`, dropping all others and the record of processed requests.

        `verify` is called with the written tables. If it raises, they are not published.
        """
        self._publish(tables, {}, forget={*self.names(), *tables}, verify=verify)

    @contextmanager
    def staging(
        self, name: str, rows: DataFrame, condition: str
    ) -> Iterator[tuple[StagedRows, DataFrame]]:
        """Stage rows partitioned by `condition`, so matches can be committed without a rewrite.

        Yields the matching rows, to be committed inside the block, and all staged rows.
        """
        staging_dir = self.root / f"_draft-{uuid.uuid4().hex}"
        flagged_df = rows.withColumn("adopted", expr(condition))
        _write_parquet(
            flagged_df, staging_dir.path, ["adopted", *PARTITION_COLUMNS.get(name, [])]
        )
        try:
            written_df = self.spark.read.schema(flagged_df.schema).parquet(
                staging_dir.path
            )
            staged = StagedRows(
                staging_dir / "adopted=true", project_to_table_schema(name, rows).schema
            )
            yield staged, written_df.select(*rows.columns)
        finally:
            fs, path = staging_dir.hadoop()
            fs.delete(path, True)

    def update_totals(self, *specs: AggregateSpec) -> None:
        """Materialize the given aggregates, or refresh them incrementally from new source rows.

        Only the initial build scans the full table. Reports remain correct when aggregates are
        stale, because they include newer rows at read time.
        """
        aggregates = {}
        for spec in specs:
            if spec.name not in self.names():
                aggregates[spec.name] = self.tables().totals(spec)
            elif (rows := self._not_summed(self._manifest, spec)) is not None:
                aggregates[spec.name] = spec.of(rows)
        if aggregates:
            self.commit(aggregates)

    def compact(self, *names: str) -> None:
        """Rewrite tables and their aggregates into one directory each, with updates applied."""
        tables = self.tables()
        frames = {name: self.read(name) for name in names}
        if "journey" in frames and tables.repeated_journeys:
            frames["journey"] = frames["journey"].distinct()
        for spec in ALL_AGGREGATES:
            if spec.name in self.names() and {spec.name, spec.source} & set(names):
                frames[spec.name] = tables.totals(spec)
        if frames:
            self.commit(replaced=frames)

    def fragmented(self) -> list[str]:
        """Return the tables whose directory count exceeds the compaction threshold."""
        limit = MAX_FOLDERS.of(self.spark)
        entries = self._manifest["tables"]
        return [
            name
            for name, entry in entries.items()
            if len(entry.get("inserted", [])) + len(entry.get("updated", [])) > limit
        ]

    def _publish(
        self,
        inserted: Mapping[str, DataFrame | StagedRows],
        updated: Frames,
        forget: Collection[str],
        verify: Callable[[Tables], None] | None = None,
    ) -> None:
        manifest = copy.deepcopy(self._manifest)
        manifest["version"] += 1
        manifest["exported"] = [
            name for name in manifest["exported"] if name not in forget
        ]
        for name in forget:
            manifest["tables"].pop(name, None)

        batch = f"{manifest['version']:010d}-x{uuid.uuid4().hex[:12]}"
        writes, moves = [], []
        for change_type, frames in (("inserted", inserted), ("updated", updated)):
            for name, rows in frames.items():
                new_entry = {"schema": rows.schema.toNullable().jsonValue()}
                entry = manifest["tables"].setdefault(name, new_entry)
                folder = self._folder(name, change_type, batch)
                if isinstance(rows, StagedRows):
                    moves.append((rows.folder, StoragePath(self.spark, folder)))
                elif self._is_bucketed(name):
                    uri = StoragePath(self.spark, folder).absolute()
                    writes.append(partial(write_buckets, rows, name, uri, self.buckets))
                else:
                    partitions = PARTITION_COLUMNS.get(name, [])
                    writes.append(partial(_write_parquet, rows, folder, partitions))
                entry.setdefault(change_type, []).append(batch)
        run_concurrently(self.spark, writes)
        for source, target in moves:
            source.make_folder()
            source.move_to(target)
        if verify:
            verify(Tables(partial(self._read, manifest), repeated_journeys=False))
        auto_id_tables = AUTO_ID_TABLES.intersection(inserted).difference(
            manifest["exported"]
        )
        run_concurrently(
            self.spark,
            [partial(self._note_last_id, manifest, name) for name in auto_id_tables],
        )
        try:
            self._manifest_file(manifest["version"]).create_text(json.dumps(manifest))
        except FileExistsError:
            raise StoreError(
                "another job committed meanwhile; run this one again"
            ) from None
        self._manifest = manifest

    def _note_last_id(self, manifest: dict, name: str) -> None:
        """Record the table's maximum id in the manifest to avoid a scan in the next batch."""
        entry = manifest["tables"][name]
        latest_df = self._scan(
            {**entry, "inserted": entry["inserted"][-1:]}, name, "inserted"
        )
        last_id = latest_df.selectExpr("max(id)").collect()[0][0]
        if last_id is not None:
            entry["last_id"] = max(last_id, entry.get("last_id", last_id))

    def _folder(self, name: str, change_type: str, batch: str) -> str:
        return f"{self.root.path}/{name}/{change_type}/batch={batch}"

    def _is_bucketed(self, name: str) -> bool:
        return bool(self.buckets) and name in BUCKET_KEYS

    def _scan(self, entry: Mapping, name: str, change_type: str) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        base_dir = self.root / name / change_type
        if self._is_bucketed(name):
            uri = base_dir.absolute()
            return read_buckets(
                self.spark, name, schema, uri, entry[change_type], self.buckets
            )
        folders = [
            self._folder(name, change_type, batch) for batch in entry[change_type]
        ]
        reader = self.spark.read.schema(schema.add("batch", "string"))
        return reader.option("basePath", base_dir.path).parquet(*folders)

    def _read(
        self, manifest: Mapping, name: str, row_filter: RowFilter = every_row
    ) -> DataFrame:
        entry = manifest["tables"].get(name, {})
        frames = []
        if name in manifest["exported"]:
            frames.append(Exports(self.spark, manifest["exports"]).tables()[name])
        if "inserted" in entry:
            frames.append(self._scan(entry, name, "inserted").drop("batch"))
        if not frames:
            if "updated" in entry:
                return self._latest_updates(entry, name)
            raise StoreError(f"{self.root.path} has no table {name}")
        rows = union_all(frames)
        if "updated" not in entry:
            return row_filter(rows)
        if self._is_bucketed(name):
            # Apply updates before filtering, since a row may match only on its updated value.
            return row_filter(
                apply_latest_updates(name, rows, self._scan(entry, name, "updated"))
            )
        return upsert(name, row_filter(rows), self._latest_updates(entry, name))

    def _latest_updates(self, entry: Mapping, name: str) -> DataFrame:
        updates = self._scan(entry, name, "updated")
        if len(entry["updated"]) > 1:
            window = Window.partitionBy(*UPDATE_KEYS[name]).orderBy(desc("batch"))
            updates = updates.withColumn("age", row_number().over(window)).where(
                "age = 1"
            )
        return updates.drop("batch", "age")

    def _not_summed(self, manifest: Mapping, spec: AggregateSpec) -> DataFrame | None:
        """Return source rows inserted since the aggregate was last refreshed, or None.

        Relies on batch ids sorting by commit version.
        """
        checkpoint = manifest["tables"][spec.name]["inserted"][-1]
        source = manifest["tables"].get(spec.source, {})
        pending = {
            **source,
            "inserted": [b for b in source.get("inserted", []) if b > checkpoint],
        }
        return (
            self._scan(pending, spec.source, "inserted")
            if pending["inserted"]
            else None
        )

    def _partial_sums(self, manifest: Mapping, spec: AggregateSpec) -> DataFrame | None:
        if spec.name not in manifest["tables"]:
            return None
        stored_df = self._read(manifest, spec.name)
        pending_df = self._not_summed(manifest, spec)
        return (
            stored_df
            if pending_df is None
            else stored_df.unionByName(spec.of(pending_df))
        )


def _write_parquet(rows: DataFrame, folder: str, partitions: list[str]) -> None:
    if partitions:
        rows = rows.hint("rebalance", *partitions)
    rows.write.partitionBy(*partitions).parquet(folder)
