"""Request validation guards and their outcomes.

`ok` means the request was applied, `rejected` that it failed a business rule, and `error` that it
would violate a table constraint. A request that fails validation changes nothing and never fails
the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farebox.functions.text import quoted


class Guard(NamedTuple):
    """A rule that assigns an outcome and reason when its SQL `condition` is true (not null)."""

    condition: str
    outcome: str
    reason: str


def rejected(condition: str, reason: str) -> Guard:
    return Guard(condition, "rejected", reason)


def error(condition: str, reason: str) -> Guard:
    return Guard(condition, "error", reason)


def ok(condition: str, reason: str) -> Guard:
    """Return a guard that accepts a request and short-circuits the remaining guards."""
    return Guard(condition, "ok", reason)


def restrict_to_kind(kind: str, guards: Sequence[Guard]) -> list[Guard]:
    """Restrict guards to one request kind, for batches that contain several kinds."""
    return [
        guard._replace(condition=f"kind = {quoted(kind)} AND ({guard.condition})")
        for guard in guards
    ]


def apply_guards(requests: DataFrame, guards: Sequence[Guard]) -> DataFrame:
    """Add `outcome` and `reason` columns from the first matching guard."""

    def build_case_expr(values: list[str], default: str):
        cases = (
            f"WHEN {g.condition} THEN {quoted(value)}"
            for g, value in zip(guards, values)
        )
        return expr(f"CASE {' '.join(cases)} ELSE {quoted(default)} END")

    return requests.withColumns(
        {
            "outcome": build_case_expr([guard.outcome for guard in guards], "ok"),
            "reason": build_case_expr([guard.reason for guard in guards], "applied"),
        }
    )


def accepted(evaluated_df: DataFrame) -> DataFrame:
    """Return the requests whose outcome is `ok`."""
    return evaluated_df.where("outcome = 'ok'")


def outcomes(evaluated_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one outcome row per request, with the given SQL expressions as extra columns."""
    return evaluated_df.selectExpr("seq", "kind", "outcome", "reason", *extra_exprs)
