"""Batch audits for schema constraints, which Parquet does not enforce.

Audits take exports keyed by name so that violations refer to the data in its exchange format. To
audit a store, pass `tables_to_exports(store.tables())`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farebox.functions.dates import EXCEEDS_MAX_DURATION
from farebox.functions.text import is_in
from farebox.operators.batches import filter_by_kind
from farebox.operators.subscriptions import STATUSES
from farebox.plans.joins import lookup, mark_known
from farebox.plans.scratch import materialize
from farebox.schema import REQUEST_KINDS
from farebox.sources.exports import Exports
from farebox.tables import union_all

ExportsByName = Exports | Mapping[str, DataFrame]

# Row-level check constraints, by export and rule name.
CHECKS = {
    "transport_types": {"capacity": "capacity > 0", "avg_interval": "avg_interval > 0"},
    "fare_zones": {"price": "price > 0"},
    "staff_contracts": {"date_end": "date_end > date_start"},
    "journeys": {
        "end_time": "end_time > start_time",
        "duration": f"NOT {EXCEEDS_MAX_DURATION}",
    },
    "offers": {
        "price": "price > 0",
        "duration_months": "duration_months > 0",
        "zone_to": "zone_to >= zone_from",
    },
    "subscriptions": {"status": is_in("status", STATUSES)},
    "bills": {
        "bill_month": "bill_month BETWEEN 1 AND 12",
        "amount": "amount >= 0",
        "discount_applied": "discount_applied BETWEEN 0 AND 100",
    },
    "services": {"discount": "discount BETWEEN 0 AND 100"},
}

# Primary and unique keys of each export, mapped to the request kind that inserts new key values.
KEYS = {
    "transport_types": {"code": "add_transport_type", "name": "add_transport_type"},
    "fare_zones": {"id": None, "name": "add_zone"},
    "stations": {"id": "add_station"},
    "line_stops": {
        "line_code+station_id": "add_station_to_line",
        "line_code+stop_position": "add_station_to_line",
    },
    "offers": {"code": "add_offer"},
    "services": {"id": None, "name": "add_service"},
    "travelers": {"id": None, "email": "add_person", "login": None},
    "staff_contracts": {"id": None},
    "subscriptions": {"id": None},
    "journeys": {"id": None},
    "bills": {"id": None, "traveler_id+bill_year+bill_month": None},
}

# Foreign key columns of each export, mapped to the parent entity they reference.
FOREIGN_KEYS = {
    "stations": {"type_code": "mode", "zone_id": "zone"},
    "line_stops": {"type_code": "mode", "station_id": "station"},
    "offers": {"zone_from": "zone", "zone_to": "zone"},
    "journeys": {
        "traveler_id": "traveler",
        "start_station": "station",
        "end_station": "station",
    },
    "subscriptions": {"traveler_id": "traveler", "offer_code": "offer"},
    "bills": {"traveler_id": "traveler"},
    "staff_contracts": {"employee_id": "employee"},
}


def _row_key_sql(df: DataFrame) -> str:
    return f"CAST({df.columns[0]} AS string) AS row_key"


def audit_checks(exports: ExportsByName) -> DataFrame:
    """Return one row per record and violated check. A check that evaluates to null passes."""

    def find_violations(name: str, rules: Mapping[str, str]) -> DataFrame:
        df = exports[name]
        failed_rules_sql = ", ".join(
            f"IF(NOT ({check}), '{rule}', NULL)" for rule, check in rules.items()
        )
        return df.where(
            " OR ".join(f"NOT ({check})" for check in rules.values())
        ).selectExpr(
            f"'{name}' AS table_name",
            _row_key_sql(df),
            f"explode(array_compact(array({failed_rules_sql}))) AS rule",
        )

    return union_all(
        find_violations(name, rules) for name, rules in CHECKS.items()
    ).distinct()


def _find_duplicate_keys(name: str, key: str, df: DataFrame) -> DataFrame:
    """Find duplicate key values, grouping on their native types. Keys with a null are ignored."""
    columns = key.split("+")
    key_value_sql = " || '|' || ".join(
        f"CAST({column} AS string)" for column in columns
    )
    return (
        df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        .groupBy(*columns)
        .agg(expr("count_if(stored) AS stored_rows"), expr("count(*) AS all_rows"))
        .where("all_rows > 1")
        .selectExpr(
            f"'{name}' AS table_name",
            f"'{key}' AS key_name",
            f"{key_value_sql} AS key_value",
            "stored_rows",
            "all_rows - stored_rows AS requested_rows",
        )
    )


def audit_keys(exports: ExportsByName, requests: DataFrame | None = None) -> DataFrame:
    """Find duplicate keys, including those that inserting `requests` unvalidated would create."""
    duplicate_dfs = []
    for name, keys in KEYS.items():
        stored = exports[name].withColumn("stored", lit(True))
        for key, kind in keys.items():
            sources = [stored]
            if kind and requests is not None:
                sources.append(
                    filter_by_kind(requests, kind).withColumnsRenamed(
                        REQUEST_KINDS[kind].stored_as
                    )
                )
            duplicate_dfs.append(_find_duplicate_keys(name, key, union_all(sources)))
    return union_all(duplicate_dfs)


def _find_orphan_traveler_ids(exports: ExportsByName) -> DataFrame:
    """Return each referenced `traveler_id` that has no matching traveler.

    The travelers table is too large to broadcast, but orphan ids are normally few. Materializing
    them gives Spark their size, so the referencing rows are found without shuffling a large table.
    """
    child_exports = (
        name for name, columns in FOREIGN_KEYS.items() if "traveler_id" in columns
    )
    referenced_ids = union_all(
        exports[name].select("traveler_id") for name in child_exports
    ).distinct()
    travelers = exports["travelers"].selectExpr("id AS traveler_id")
    return materialize(referenced_ids.join(travelers, "traveler_id", "left_anti"))


def audit_references(exports: ExportsByName) -> DataFrame:
    """Find foreign keys referencing a missing traveler, employee, station, zone, mode or offer."""
    # List each export's files once, so the orphan ids and their rows come from the same snapshot.
    required_exports = {
        *FOREIGN_KEYS,
        "transport_types",
        "fare_zones",
        "stations",
        "travelers",
        "offers",
    }
    exports = {name: exports[name] for name in required_exports}
    parents = {
        "mode": exports["transport_types"].selectExpr("code AS id"),
        "zone": exports["fare_zones"],
        "station": exports["stations"],
        "employee": exports["travelers"].where("login IS NOT NULL"),
        "offer": exports["offers"].selectExpr("code AS id"),
    }
    orphan_ids = _find_orphan_traveler_ids(exports).withColumn(
        "traveler_id_known", lit(False)
    )

    def find_violations(name: str, columns: Mapping[str, str]) -> DataFrame:
        df = exports[name]
        row_key = _row_key_sql(df)
        for column, parent in columns.items():
            if parent == "traveler":
                df = lookup(df, orphan_ids, column).fillna(True, ["traveler_id_known"])
            else:
                df = mark_known(df, column, parents[parent], "id")
        stack_args = ", ".join(
            f"'{c}', IF({c}_known, NULL, CAST({c} AS string))" for c in columns
        )
        return df.where(
            " OR ".join(f"NOT {column}_known" for column in columns)
        ).selectExpr(
            f"'{name}' AS table_name",
            row_key,
            f"stack({len(columns)}, {stack_args}) AS (column_name, missing_value)",
        )

    return (
        union_all(
            find_violations(name, columns) for name, columns in FOREIGN_KEYS.items()
        )
        .where("missing_value IS NOT NULL")
        .select("table_name", "column_name", "row_key", "missing_value")
        .distinct()
    )
