"""Helpers for building small test exports and comparing results."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from farebox.sources.exports import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_arrow_schema(export_name):
    columns = (column.split() for column in SCHEMAS[export_name].split(","))
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def write_exports(export_dir, exports, without=()):
    """Write each export not in `without` as Parquet.

    Rows are dicts or tuples in column order. Exports missing from `exports` are written empty.
    """
    Path(export_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - without:
        schema = get_arrow_schema(name)
        input_rows = exports.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in input_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{export_dir}/{name}.parquet"
        )
    return str(export_dir)


def read_exports(export_dir):
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def connect_duckdb(export_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def format_schema(df):
    return ", ".join(map(" ".join, df.dtypes))


def _sort_key(row):
    normalized = (
        round(float(v), 6) if isinstance(v, (float, Decimal)) else v for v in row
    )
    return [(value is not None, value) for value in normalized]


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected, label=""):
    """Assert that rows match in any order, including duplicates, with a 1e-12 float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{label} {actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{label} {len(actual)} rows, expected {len(expected)}"
