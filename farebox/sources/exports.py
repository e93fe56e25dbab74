"""The data exchange format: one dataset per export, mapped to and from the 15 tables.

Exports denormalize two tables (lines into `line_stops`, employees into `travelers.login`).
`journeys` is the raw gate feed and `requests` is the request backlog. Two optional archives hold
the history tables, with ids assigned in write order.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from farebox.plans.concurrency import run_concurrently
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import workspace
from farebox.schema import PARTITION_COLUMNS, REQUEST_SCHEMA, TABLES, to_ddl
from farebox.sources.files import StoragePath
from farebox.tables import Tables, project_to_table_schema

# The source export for each table.
EXPORT_BY_TABLE = {
    "transport_type": "transport_types",
    "zone": "fare_zones",
    "line": "line_stops",
    "station": "stations",
    "station_line": "line_stops",
    "traveler": "travelers",
    "employee": "travelers",
    "contract": "staff_contracts",
    "journey": "journeys",
    "offer": "offers",
    "subscription": "subscriptions",
    "billing": "bills",
    "service": "services",
}
ARCHIVE_BY_TABLE = {
    "offer_price_history": "price_archive",
    "subscription_status_history": "status_archive",
}

FEED_FIELDS = [
    field
    for field in TABLES["journey"]
    if field.name not in PARTITION_COLUMNS["journey"]
]

SCHEMAS = {
    "transport_types": to_ddl(TABLES["transport_type"]),
    "fare_zones": to_ddl(TABLES["zone"]),
    "stations": to_ddl(TABLES["station"]),
    "line_stops": "line_code string, type_code string, station_id bigint, stop_position int",
    "offers": to_ddl(TABLES["offer"]),
    "services": to_ddl(TABLES["service"]),
    "travelers": to_ddl(TABLES["traveler"]) + ", login string",
    "staff_contracts": to_ddl(TABLES["contract"]),
    "subscriptions": to_ddl(TABLES["subscription"]),
    "journeys": to_ddl(FEED_FIELDS),
    "bills": to_ddl(TABLES["billing"]),
    "requests": REQUEST_SCHEMA,
    "price_archive": """id bigint, offer_code string, modification_datetime timestamp_ntz,
        old_price double, new_price double, seq bigint""",
    "status_archive": """id bigint, user_email string, subscription_code string,
        modification_datetime timestamp_ntz, old_status string, new_status string, seq bigint""",
}

# Columns that an export may omit. All argument columns in `requests` are also optional.
OPTIONAL_COLUMNS = {
    "travelers": {"login"},
    "staff_contracts": {"date_end"},
    "subscriptions": {"bank_account_provided", "proof_of_address_provided"},
    "bills": {"is_paid", "discount_applied"},
    "price_archive": {"seq"},
    "status_archive": {"seq"},
}
REQUIRED_REQUEST_COLUMNS = {"seq", "received_at", "kind"}

# Supported formats and their options. CSV is read by position and follows RFC 4180, with null as
# an empty field and the empty string as "". Line breaks in addresses make a CSV file unsplittable,
# so deliver large exports as many files.
FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    },
}


class InvalidExport(ValueError):
    """An export is missing or lacks a required column, or the output path already exists."""


class Exports:
    """A directory of exports, each stored as a file or directory named `<name>.<format>`."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        self._format = file_format

    def location(self, name: str) -> StoragePath:
        return self.folder / f"{name}.{self._format}"

    def _reader(self) -> DataFrameReader:
        # Use a CSV null marker that never occurs in the data; otherwise "" is also read as null.
        return self.spark.read.format(self._format).options(
            **FORMATS[self._format], nullValue="\0"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._reader().schema(SCHEMAS[name]).load(self.location(name).path)

    def require(self, *names: str) -> None:
        """Validate that the exports exist and contain their required columns.

        With an explicit schema, a missing column would otherwise be silently read as null.
        """
        run_concurrently(self.spark, [partial(self._require, name) for name in names])

    def _require(self, name: str) -> None:
        location = self.location(name)
        if not location.exists():
            raise InvalidExport(f"export {name} is missing: {location.path}")
        required = set(self[name].columns) - OPTIONAL_COLUMNS.get(name, set())
        if name == "requests":
            required = REQUIRED_REQUEST_COLUMNS
        if missing := required - set(self._reader().load(location.path).columns):
            raise InvalidExport(f"export {name} lacks the columns {sorted(missing)}")

    def tables(self, histories: bool = False) -> Tables:
        """Return the 15 tables as views over the exports, without copying data.

        The two history tables are empty unless `histories` is set, which loads existing archives.
        """
        requested = ARCHIVE_BY_TABLE.values() if histories else ()
        archives = [name for name in requested if self.location(name).exists()]
        self.require(*archives)
        return exports_to_tables(self.spark, self, archives)

    def write(self, tables: Tables) -> None:
        """Export a snapshot of the tables to a staging directory, then rename it into place."""
        if self.folder.exists():
            raise InvalidExport(f"{self.folder.path} already exists")
        staging_dir = StoragePath(
            self.spark, f"{self.folder.path}.draft-{uuid.uuid4().hex}"
        )

        def write_export(name: str, df: DataFrame) -> None:
            target = staging_dir / f"{name}.{self._format}"
            df.write.save(target.path, self._format, **FORMATS[self._format])

        with workspace(self.spark):
            exports = tables_to_exports(tables)
            exports |= {
                name: history_to_archive(tables, table)
                for table, name in ARCHIVE_BY_TABLE.items()
            }
            run_concurrently(
                self.spark,
                [partial(write_export, *export) for export in exports.items()],
            )
        staging_dir.move_to(self.folder)


def exports_to_tables(
    spark: SparkSession,
    exports: Exports | Mapping[str, DataFrame],
    archives: Collection[str] = (),
) -> Tables:
    """Normalize exports into the 15 tables.

    A history table is empty unless its archive is listed in `archives`.
    """

    def read_table(table: str) -> DataFrame:
        if ARCHIVE_BY_TABLE.get(table) in archives:
            return project_to_table_schema(
                table, exports[ARCHIVE_BY_TABLE[table]], archive_id="id"
            )
        if table not in EXPORT_BY_TABLE:
            return project_to_table_schema(table, spark.range(1).select()).where(
                "false"
            )
        df = exports[EXPORT_BY_TABLE[table]]
        if table == "line":
            reserved_expr = (
                "sort_array(collect_list(IF(station_id IS NULL, stop_position, NULL)))"
            )
            lines = df.groupBy("line_code", "type_code")
            return lines.agg(expr(f"{reserved_expr} AS reserved_positions"))
        if table == "station_line":
            return project_to_table_schema(table, df.where("station_id IS NOT NULL"))
        if table == "employee":
            return project_to_table_schema(
                table, df.where("login IS NOT NULL"), traveler_id="id"
            )
        return project_to_table_schema(table, df)

    return Tables(read_table)


def tables_to_exports(tables: Tables) -> dict[str, DataFrame]:
    """Denormalize the tables into exports, excluding the history tables."""
    logins = tables.employee.withColumnRenamed("traveler_id", "id")
    lines = tables.line.select("line_code", "type_code")
    return {export: tables[table] for table, export in EXPORT_BY_TABLE.items()} | {
        "line_stops": lines.join(tables.occupied_positions(), lines.columns, "left"),
        "travelers": tables.traveler.join(logins, "id", "left"),
        "journeys": tables.journey.drop(*PARTITION_COLUMNS["journey"]),
    }


def history_to_archive(tables: Tables, history_table: str) -> DataFrame:
    """Convert a history table to its archive format.

    Existing ids are preserved. New rows are assigned subsequent ids in `seq` order.
    """
    entries = tables[history_table].withColumnRenamed("archive_id", "id")
    next_id = (entries.selectExpr("max(id)").first()[0] or 0) + 1
    new_entries = assign_ids(entries.where("id IS NULL"), entries.columns, next_id)
    columns = StructType.fromDDL(SCHEMAS[ARCHIVE_BY_TABLE[history_table]]).names
    return entries.where("id IS NOT NULL").unionByName(new_entries).select(*columns)
