"""Entry points that run each job with standard parameters, given a session and an exports folder.

Queries never modify the exports. A query that writes uses its own scratch store in the shared
checkpoint folder and returns the data read back from it. `sql/` contains DuckDB reference
implementations of most queries, which the tests use to verify the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from farebox.queries import analyses, changes, integrity, reports


def standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (integrity, changes, reports, analyses)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the available DuckDB reference SQL by query name. It reads the exports as views."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(
            (files(__package__) / "sql").iterdir(), key=lambda file: file.name
        )
    }
