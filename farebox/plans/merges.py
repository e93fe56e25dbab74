"""Set-based equivalents of row-by-row inserts and updates in `seq` order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farebox.functions.guards import Guard, accepted, apply_guards
from farebox.plans.boards import Board, taken_mask_sql
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.turns import split_by_shared_keys, resolve_round
from farebox.plans.windows import SlicedWindow, last_non_null
from farebox.tables import union_all


def _filter_valid_ignoring_conflicts(
    requests: DataFrame, guards: Sequence[Guard]
) -> DataFrame:
    return accepted(apply_guards(requests.withColumn("taken", lit(False)), guards))


def resolve_first_write_wins(
    requests: DataFrame,
    key: str,
    stored_keys: DataFrame | None,
    guards: Sequence[Guard],
) -> DataFrame:
    """Resolve conflicts on one unique key. `stored_keys` must have a single column.

    Guards may reference `taken`, which is true if the key is already stored or was assigned to an
    earlier request. An available key goes to the first request that is otherwise valid.
    """
    candidates = _filter_valid_ignoring_conflicts(requests, guards).select(key, "seq")
    if stored_keys is not None:
        candidates = union_all([candidates, stored_keys.toDF(key)])
    key_owners = candidates.groupBy(key).agg(
        expr("min(seq) AS _winner"), expr("bool_or(seq IS NULL) AS _stored")
    )
    is_taken = expr("(_stored OR _winner < seq) IS TRUE")
    flagged = lookup(requests, key_owners, key).withColumn("taken", is_taken)
    return apply_guards(flagged, guards).drop("_winner", "_stored", "taken")


def get_latest_updates(updates: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the latest value and `seq` for each key as `last_<value_col>` and `last_seq`."""
    return updates.groupBy(key).agg(
        expr(f"max_by({value_col}, seq) AS last_{value_col}"),
        expr("max(seq) AS last_seq"),
    )


def resolve_last_write_wins(
    validated: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Track `value_col` across validated updates, starting from their `stored_<value_col>` column.

    Adds `old_<value_col>`, the value just before each accepted update, and `final_<value_col>`,
    the key's value after the whole batch. `is_final` flags the update that set the final value.
    """
    validated = materialize(validated)
    with_previous = SlicedWindow(validated, [key], ["seq"]).preceding(
        validated, _previous=last_non_null(f"IF(outcome = 'ok', {value_col}, NULL)")
    )
    return materialize(
        lookup(
            with_previous, get_latest_updates(accepted(validated), key, value_col), key
        ).selectExpr(
            *validated.columns,
            f"IF(outcome = 'ok', coalesce(_previous, stored_{value_col}), NULL) AS old_{value_col}",
            f"coalesce(last_{value_col}, stored_{value_col}) AS final_{value_col}",
            "seq <=> last_seq AS is_final",
        )
    )


# Accepts a request if neither of its keys is already allocated. Each distinct key maps to a cell.
TWO_KEY_ALLOCATOR = Board(
    layout={
        "first_cell": "2 * dense_rank() OVER ({group} ORDER BY first) - 1",
        "second_cell": "2 * dense_rank() OVER ({group} ORDER BY second)",
    },
    last_cell="greatest(first_cell, second_cell)",
    ruling=f"IF({taken_mask_sql('request.first_cell')} + {taken_mask_sql('request.second_cell')} = 0, 0, NULL)",
    takes=["request.first_cell", "request.second_cell"],
)


def resolve_first_write_wins_two_keys(
    requests: DataFrame,
    keys: tuple[str, str],
    stored: DataFrame,
    guards: Sequence[Guard],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Resolve conflicts on two keys, each of which must be unique within `scope_cols`.

    Guards may reference `taken`. A request rejected on one key does not reserve the other: given
    (A, x), (A, y) and (B, y), the first and third succeed. Requests that are earliest on both keys
    are accepted immediately and eliminate conflicting requests, as in parallel greedy matching
    (Blelloch, Fineman and Shun, SPAA 2012). Only the remaining conflict chains are resolved
    sequentially.
    """
    key_exprs = [*scope_cols, f"{keys[0]} AS first", f"{keys[1]} AS second"]

    def drop_conflicts(candidates: DataFrame, allocated: DataFrame) -> DataFrame:
        for join_keys in ([*scope_cols, "first"], [*scope_cols, "second"]):
            candidates = lookup(
                candidates, allocated.select(*join_keys), join_keys, "left_anti"
            )
        return candidates

    candidates = _filter_valid_ignoring_conflicts(requests, guards).selectExpr(
        "seq", *key_exprs
    )
    candidates = drop_conflicts(candidates, stored.selectExpr(*key_exprs))
    candidates = candidates.groupBy(*scope_cols, "first", "second").agg(
        expr("min(seq) AS seq")
    )
    winners = []
    split = split_by_shared_keys("first", "second")
    while candidates is not None:
        immediate_winners = candidates = materialize(candidates)
        for key in ("first", "second"):
            earliest = candidates.groupBy(*scope_cols, key).agg(expr("min(seq) AS seq"))
            immediate_winners = immediate_winners.join(
                earliest.select("seq"), "seq", "left_semi"
            )
        immediate_winners = materialize(immediate_winners)
        unresolved = materialize(drop_conflicts(candidates, immediate_winners))
        sequential_winners, deferred = resolve_round(
            unresolved, scope_cols, TWO_KEY_ALLOCATOR, split
        )
        winners += [immediate_winners, sequential_winners]
        candidates = (
            None if deferred is None else drop_conflicts(deferred, sequential_winners)
        )

    winner_flags = union_all(winners).selectExpr("seq", "false AS taken")
    return apply_guards(
        requests.join(winner_flags, "seq", "left").fillna(True, ["taken"]), guards
    ).drop("taken")
