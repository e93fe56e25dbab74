"""Reject rows that violate schema constraints, cascading to the rows that reference them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from farebox.functions.text import too_wide
from farebox.operators.audits import CHECKS
from farebox.plans.concurrency import run_concurrently
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.schema import TABLES
from farebox.sources.exports import EXPORT_BY_TABLE
from farebox.tables import Tables


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary `key`, `unique` columns and foreign keys to its `parents`.

    Among rows with the same `unique` values, the one with the lowest key is kept.
    """

    key: Sequence[str] = ("id",)
    unique: Sequence[str] = ()
    parents: Mapping[tuple[str, ...], str] = field(default_factory=dict)


# Grouped by dependency level: tables only reference tables in earlier levels.
CONSTRAINTS_BY_LEVEL = (
    {
        "transport_type": TableConstraints(["code"], ["name"]),
        "zone": TableConstraints(unique=["name"]),
        "service": TableConstraints(unique=["name"]),
        "traveler": TableConstraints(unique=["email"]),
    },
    {
        "line": TableConstraints(
            ["line_code", "type_code"],
            ["line_code"],
            {("type_code",): "transport_type"},
        ),
        "station": TableConstraints(
            parents={("type_code",): "transport_type", ("zone_id",): "zone"}
        ),
        "offer": TableConstraints(
            ["code"], parents={("zone_from",): "zone", ("zone_to",): "zone"}
        ),
        "employee": TableConstraints(
            ["traveler_id"], ["login"], {("traveler_id",): "traveler"}
        ),
    },
    {
        "station_line": TableConstraints(
            ["line_code", "station_id", "stop_position"],
            ["line_code", "station_id"],
            {("line_code", "type_code"): "line", ("station_id",): "station"},
        ),
        "subscription": TableConstraints(
            parents={("traveler_id",): "traveler", ("offer_code",): "offer"}
        ),
        "contract": TableConstraints(parents={("employee_id",): "employee"}),
        "billing": TableConstraints(
            unique=["traveler_id", "bill_year", "bill_month"],
            parents={("traveler_id",): "traveler"},
        ),
        "journey": TableConstraints(
            parents={
                ("start_station",): "station",
                ("end_station",): "station",
                ("traveler_id",): "traveler",
            }
        ),
    },
)
TABLE_CONSTRAINTS = {
    name: constraints
    for level in CONSTRAINTS_BY_LEVEL
    for name, constraints in level.items()
}


def check_constraints(
    name: str, df: DataFrame, parents: Tables | Mapping[str, DataFrame]
) -> DataFrame:
    """Add `row_key` and `verdict` (the first violation) to each row. Both are null if it is valid."""
    constraints = TABLE_CONSTRAINTS[name]
    columns = df.columns
    orphan_conditions = []
    for index, (foreign_key, parent) in enumerate(constraints.parents.items()):
        parent_keys = (
            parents[parent]
            .select(*TABLE_CONSTRAINTS[parent].key)
            .distinct()
            .select("*", lit(True))
        )
        df = lookup(df, parent_keys.toDF(*foreign_key, f"_parent{index}"), foreign_key)
        orphan_conditions.append(f"_parent{index} IS NULL")
    checks = {
        "missing": [
            f"{column.name} IS NULL" for column in TABLES[name] if column.required
        ],
        "too_wide": [
            too_wide(column.name, column.width)
            for column in TABLES[name]
            if column.width
        ],
        "check": [
            f"NOT ({check})" for check in CHECKS.get(EXPORT_BY_TABLE[name], {}).values()
        ],
        "orphan": orphan_conditions,
    }
    cases = (
        f"WHEN {' OR '.join(conditions) or False} THEN '{violation}'"
        for violation, conditions in checks.items()
    )
    df = df.withColumn("verdict", expr(f"CASE {' '.join(cases)} END"))

    if constraints.unique:
        (order_column,) = (
            column for column in constraints.key if column not in constraints.unique
        )
        valid_groups = df.where("verdict IS NULL").groupBy(*constraints.unique)
        duplicate_groups = valid_groups.agg(F.min(order_column).alias("_first")).where(
            count("*") > 1
        )
        verdict = expr(
            f"coalesce(verdict, IF({order_column} > _first, 'duplicate', NULL))"
        )
        df = lookup(df, duplicate_groups, constraints.unique).withColumn(
            "verdict", verdict
        )
    row_key = " || '|' || ".join(
        f"coalesce(string({column}), '')" for column in constraints.key
    )
    row_key = f"IF(verdict IS NULL, NULL, {row_key}) AS row_key"
    return df.selectExpr(*columns, row_key, "verdict")


def get_rejected_rows(
    name: str, df: DataFrame, parents: Tables | Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows that `check_constraints` flags as violating a constraint."""
    return check_constraints(name, df, parents).where("verdict IS NOT NULL")


def split_valid_and_rejected(
    tables: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the valid rows of each table, and the rejected rows of those that have constraints.

    A table may be omitted if no other references it. Only rejected rows are materialized, so a
    large table is written just once, when the caller stores it.
    """
    valid, rejected = dict(tables), {}

    def validate_table(name: str) -> None:
        df = tables[name]
        rejected[name] = materialize(get_rejected_rows(name, df, valid))
        join_condition = [
            df[column].eqNullSafe(rejected[name][column])
            for column in TABLE_CONSTRAINTS[name].key
        ]
        valid[name] = df.join(rejected[name], join_condition, "left_anti")

    for level in CONSTRAINTS_BY_LEVEL:
        tasks = [partial(validate_table, name) for name in level if name in tables]
        run_concurrently(tables["zone"].sparkSession, tasks)
    return valid, rejected
