"""Shared helpers for the write operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.guards import accepted, error, outcomes, rejected
from farebox.functions.text import is_in
from farebox.plans.joins import lookup
from farebox.schema import REQUEST_KINDS
from farebox.tables import Change, Tables, project_to_table_schema

WriteOperator = Callable[..., Change]

UNKNOWN_TRAVELER = rejected("traveler_id IS NULL", "unknown traveler")
SCHEMA_VIOLATION = error("misfit", "a required value is missing or too wide")


def has_kind(kinds: Sequence[str]) -> str:
    """Build a SQL predicate for `kinds`. If empty, it matches every kind, even unknown ones."""
    return is_in("kind", kinds) if kinds else "true"


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests to the given kinds and drop the argument columns they do not use."""
    arguments = dict.fromkeys(
        name
        for kind in kinds or REQUEST_KINDS
        for name in REQUEST_KINDS[kind].arguments
    )
    optional_columns = [
        name for name in ("received_at", "traveler_id") if name in requests.columns
    ]
    return requests.where(has_kind(kinds)).select(
        "seq", "kind", *optional_columns, *arguments
    )


def handles(*kinds: str) -> Callable[[WriteOperator], WriteOperator]:
    """Declare the request kinds that a write operator handles. Other requests are filtered out."""

    def decorator(operator: WriteOperator) -> WriteOperator:
        @wraps(operator)
        def wrapper(tables: Tables, requests: DataFrame, *args, **kwargs) -> Change:
            return operator(tables, filter_by_kind(requests, *kinds), *args, **kwargs)

        wrapper.kinds = kinds
        return wrapper

    return decorator


def with_traveler(
    tables: Tables, requests: DataFrame, large_batch: bool = False
) -> DataFrame:
    """Look up `traveler_id` by `email`, unless the requests already have that column.

    `large_batch` skips the semi-join that prefilters travelers, avoiding another scan of the batch.
    """
    if "traveler_id" in requests.columns:
        return requests
    # Exports may contain duplicate emails. Only referenced travelers need the second shuffle.
    travelers = tables.sifted("traveler", requests.select("email"))
    if not large_batch:
        travelers = travelers.join(
            requests.select("email").distinct(), "email", "left_semi"
        )
    return lookup(
        requests,
        travelers.groupBy("email").agg(expr("min(id) AS traveler_id")),
        "email",
    )


def build_insert_change(
    kind: str, validated: DataFrame, *detail_columns: str
) -> Change:
    """Insert accepted requests into the kind's table, adding `detail_columns` to the outcomes."""
    spec = REQUEST_KINDS[kind]
    source_columns = {column: argument for argument, column in spec.stored_as.items()}
    new_rows = project_to_table_schema(
        spec.table, accepted(validated), **source_columns
    )
    return Change(outcomes(validated, *detail_columns), inserted={spec.table: new_rows})
