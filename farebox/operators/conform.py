"""Conform incoming values to the schema. Parquet enforces neither widths nor required values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.text import is_in, too_wide, trim_excess_spaces
from farebox.schema import REQUEST_KINDS, TABLES, Field

CONFORMED_KINDS = (
    "add_person",
    "add_journey",
    "add_subscription",
    "add_contract",
    "add_station",
    "add_offer",
)


class ConformResult(NamedTuple):
    """Conforming rows per target table, and the requests that have `violations`."""

    rows: Mapping[str, DataFrame]
    flagged: DataFrame


def _violations_sql(fields: Mapping[str, Field]) -> str:
    """Build a SQL array with one (column_name, violation, chars) struct per invalid value."""

    def build_violation_struct(name: str, violation: str, length_sql: str) -> str:
        return f"struct('{name}' AS column_name, '{violation}' AS violation, {length_sql} AS chars)"

    checks = []
    for name, field in fields.items():
        if field.required:
            checks.append(
                f"IF({name} IS NULL, {build_violation_struct(name, 'missing', 'int(NULL)')}, NULL)"
            )
        if field.width:
            width_violation = build_violation_struct(
                name, "too_wide", f"length({name})"
            )
            checks.append(f"IF({too_wide(name, field.width)}, {width_violation}, NULL)")
    return f"array_compact(array({', '.join(checks)}))"


def _has_violation_sql(fields: Mapping[str, Field]) -> str:
    null_checks = [
        f"{name} IS NULL" for name, field in fields.items() if field.required
    ]
    width_checks = [
        too_wide(name, field.width) for name, field in fields.items() if field.width
    ]
    return f"({' OR '.join(null_checks + width_checks)}) IS TRUE"


def _trim_excess_spaces(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    return df.withColumns(
        {
            name: expr(trim_excess_spaces(name, field.width))
            for name, field in fields.items()
            if field.width
        }
    )


def _with_defaults(table: str, df: DataFrame) -> DataFrame:
    omitted_fields = [
        field
        for field in TABLES[table]
        if field.default and field.name not in df.columns
    ]
    return df.withColumns({field.name: expr(field.default) for field in omitted_fields})


def conform_arguments(requests: DataFrame, kind: str, *arguments: str) -> DataFrame:
    """Trim excess spaces from the arguments (all by default) and flag violations in `misfit`."""
    all_fields = REQUEST_KINDS[kind].fields
    fields = {name: all_fields[name] for name in arguments or all_fields}
    return _trim_excess_spaces(
        requests.withColumn("misfit", expr(_has_violation_sql(fields))), fields
    )


def conform_rows(table: str, df: DataFrame) -> DataFrame:
    """Conform rows that already use the table's column names, and add a `violations` column.

    Omitted columns get their default values, while explicit nulls are preserved.
    """
    fields = {field.name: field for field in TABLES[table] if field.name in df.columns}
    validated = df.withColumn("violations", expr(_violations_sql(fields)))
    return _with_defaults(table, _trim_excess_spaces(validated, fields))


def conform_requests(
    requests: DataFrame, kinds: Sequence[str] = CONFORMED_KINDS
) -> ConformResult:
    """Split insert requests into conforming rows per table and requests with schema violations."""
    rows_by_table = {}
    for kind in kinds:
        spec = REQUEST_KINDS[kind]
        valid = requests.where(
            f"kind = '{kind}' AND NOT {_has_violation_sql(spec.fields)}"
        )
        renamed = valid.select("seq", *spec.arguments).withColumnsRenamed(
            spec.stored_as
        )
        rows_by_table[spec.table] = conform_rows(spec.table, renamed).drop("violations")

    def build_case_by_kind(build_sql) -> str:
        cases = (
            f"WHEN '{kind}' THEN {build_sql(REQUEST_KINDS[kind].fields)}"
            for kind in kinds
        )
        return f"CASE kind {' '.join(cases)} END"

    flagged = requests.where(
        f"{is_in('kind', kinds)} AND {build_case_by_kind(_has_violation_sql)}"
    )
    return ConformResult(
        rows_by_table,
        flagged.withColumn("violations", expr(build_case_by_kind(_violations_sql))),
    )


def list_violations(flagged: DataFrame) -> DataFrame:
    """Explode `violations` into one row per flagged request and invalid argument."""
    violations = flagged.selectExpr("seq", "kind", "inline(violations)")
    return violations.select("seq", "column_name", "kind", "violation", "chars")
