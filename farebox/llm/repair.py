"""Repair the structure of logged conversations, with an audit trail of every edit.

Spark detects each turn's faults and applies the edits. The run-length search in `role_edits`
receives only one symbol per turn, never the text.

Conversations are processed in *parts* of bounded size, and most fit in one. For longer ones, each
part's transition matrix is computed in parallel. A tree reduction over the matrices then gives each
part its entry and exit states, so the edits match those of a search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, try_sum
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from farebox.llm import role_edits
from farebox.llm.frames import steps
from farebox.llm.role_edits import (
    CUT_OFF,
    END,
    START,
    VOID,
    EditCosts,
    EditPlanner,
    Transition,
)
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.windows import SlicedWindow, last_non_null, total
from farebox.tables import union_all

TURN_ORDER = ["turn", "role", "text"]
PART_COLUMNS = ["conv_id", "part", "last_part"]
COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
# A turn's contribution to the part size. The fixed overhead limits how many short turns fit.
TURN_WEIGHT = "octet_length(text) + 1024L"
WHITE_SPACE = r"' \t\n\u000B\u000C\r'"

TRANSITION_TYPE = pa.list_(
    pa.list_(pa.struct({"state": pa.int32(), "cost": pa.int64()}))
)
REPAIRED_TURN_TYPE = pa.struct(
    {"source": pa.int32(), "edit": pa.string(), "role": pa.string()}
)
REPAIR_PLAN_TYPE = pa.struct(
    {
        "audit": pa.string(),
        "cost": pa.int64(),
        "survivors": pa.list_(REPAIRED_TURN_TYPE),
    }
)


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Deduplicate long conversations' turns and assign them to parts, with context from earlier parts."""
    turns = materialize(
        turns.groupBy("conv_id", *TURN_ORDER).agg(F.expr("count(*) AS copies"))
    )
    windowed = SlicedWindow(turns, ["conv_id"], TURN_ORDER).preceding(
        turns, ahead=total(TURN_WEIGHT), before=last_non_null("struct(turn, role)")
    )
    derived_cols = f"ahead DIV {part_bytes} AS part", "unhex(sha2(text, 256)) AS digest"
    turns = materialize(windowed.selectExpr(*turns.columns, "before", *derived_cols))
    content_key = ["conv_id", "role", "digest"]
    first_parts = turns.groupBy(*content_key).agg(F.expr("min(part) AS first_part"))
    last_parts = turns.groupBy("conv_id").agg(F.expr("max(part) AS last_part"))
    turns = lookup(lookup(turns, first_parts, content_key), last_parts, "conv_id")
    return turns.withColumn("seen", F.expr("first_part < part")).drop(
        "first_part", "digest"
    )


def _diagnose_parts(assigned_turns: DataFrame) -> DataFrame:
    """Collect each part's distinct `turns` in order, with their faults and occurrence counts.

    No shuffle is needed if the input is already partitioned so that each part is co-located.
    """
    duplicate_window = (
        f"PARTITION BY {', '.join(PART_COLUMNS)}, role, text ORDER BY turn"
    )
    last_char = f"right(trim(TRAILING {WHITE_SPACE} FROM text), 1)"
    fault = f"""CASE WHEN {last_char} = '' THEN 'blank'
                     WHEN seen OR row_number() OVER ({duplicate_window}) > 1 THEN 'duplicate'
                     WHEN {last_char} NOT IN ('.', '!', '?') THEN 'truncated' ELSE 'none' END"""
    turn_struct = f"struct({', '.join(TURN_ORDER)}, copies, fault, before)"
    return (
        assigned_turns.groupBy(*PART_COLUMNS, *TURN_ORDER, "seen", "before")
        .agg(F.expr("sum(copies) AS copies"))
        .withColumn("fault", F.expr(fault))
        .groupBy(*PART_COLUMNS)
        .agg(F.expr(f"sort_array(collect_list({turn_struct})) AS turns"))
    )


def _turn_symbols() -> Column:
    """Encode a part's turns as (`symbol`, `copies`), appending END to a conversation's last part."""
    initial = "IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '?')"
    symbol = f"""CASE t.fault WHEN 'none' THEN {initial}
                              WHEN 'truncated' THEN {initial} || '{CUT_OFF}' ELSE '{VOID}' END"""
    symbols = f"transform(turns, t -> struct({symbol} AS symbol, t.copies AS copies))"
    end_marker = (
        f"array_repeat(struct('{END}' AS symbol, 1L AS copies), int(part = last_part))"
    )
    return F.expr(f"concat({symbols}, {end_marker})")


def _iter_symbol_runs(symbols: list[dict]) -> Iterator[tuple[str, int]]:
    for turn in symbols:
        yield turn["symbol"], 1
        yield VOID, turn["copies"] - 1


def _serialize_transition(transition: Transition) -> list:
    return [[(state, cost) for state, (cost, _) in row.items()] for row in transition]


def _deserialize_transitions(members: pa.ListScalar) -> list[Transition]:
    return [
        [{path["state"]: (path["cost"], "") for path in row} for row in transition]
        for transition in members.as_py()
    ]


def _compute_boundary_states(part_transitions: DataFrame, fan_in: int) -> DataFrame:
    """Compute each part's `entry` and `leaving` states by tree reduction over `transition`."""

    @arrow_udf(from_arrow_type(TRANSITION_TYPE))
    def multiply_transitions(groups: pa.Array) -> pa.Array:
        products = (
            role_edits.product(_deserialize_transitions(members)) for members in groups
        )
        return pa.array(map(_serialize_transition, products), TRANSITION_TYPE)

    @arrow_udf("array<int>")
    def backtrack_states(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        args = (
            map(_deserialize_transitions, groups),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(map(role_edits.waypoints, *args), pa.list_(pa.int32()))

    parent_keys = (
        F.expr(f"{name} DIV {fan_in} AS {name}") for name in PART_COLUMNS[1:]
    )
    members = F.expr("sort_array(collect_list(struct(part, transition))) AS members")
    groups = materialize(part_transitions.groupBy("conv_id", *parent_keys).agg(members))
    if groups.where("last_part > 0").isEmpty():
        groups = groups.withColumns({"entry": lit(START), "leaving": lit(START)})
    else:
        parents = groups.select(
            *PART_COLUMNS,
            multiply_transitions("members.transition").alias("transition"),
        )
        groups = groups.join(
            _compute_boundary_states(parents, fan_in), ["conv_id", "part"]
        )
    boundary_struct = (
        "struct(m.part AS part, states[i] AS entry, states[i + 1] AS leaving)"
    )
    groups = groups.withColumn(
        "states", backtrack_states("members.transition", "entry", "leaving")
    )
    return groups.selectExpr(
        "conv_id", f"inline(transform(members, (m, i) -> {boundary_struct}))"
    )


def _prepare_long_conversations(
    turns: DataFrame, costs: EditCosts, part_bytes: int, fan_in: int
) -> DataFrame:
    @arrow_udf(from_arrow_type(TRANSITION_TYPE))
    def compute_transition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planner = EditPlanner(costs)
        for parts in batches:
            transitions = (
                planner.transition(_iter_symbol_runs(symbols.as_py()))
                for symbols in parts
            )
            yield pa.array(map(_serialize_transition, transitions), TRANSITION_TYPE)

    parts = materialize(
        _diagnose_parts(_split_into_parts(turns, part_bytes).repartition(*PART_COLUMNS))
    )
    part_transitions = parts.select(
        *PART_COLUMNS, compute_transition(_turn_symbols()).alias("transition")
    )
    return parts.join(
        _compute_boundary_states(part_transitions, fan_in), ["conv_id", "part"]
    )


def _prepare_short_conversations(turns: DataFrame) -> DataFrame:
    single_part_cols = "0L AS part", "0L AS last_part", "1L AS copies", "false AS seen"
    assigned_turns = turns.selectExpr(
        "*", *single_part_cols, "IF(false, struct(turn, role), NULL) AS before"
    )
    parts = _diagnose_parts(assigned_turns.repartition("conv_id"))
    return parts.withColumns({"entry": lit(START), "leaving": lit(START)})


def _iter_repaired_turns(
    symbols: list[dict], audit: str, state: int
) -> Iterator[tuple]:
    """Replay the edits in `audit` and yield (source index, edit, new role) for each output turn."""
    audit_pos = 0
    for source_index, turn in enumerate(symbols):
        while audit.startswith("I", audit_pos):
            yield None, "I", role_edits.EXPECTED_ROLE[state]
            audit_pos = audit_pos + 1
            state = role_edits.STATE_AFTER_EXPECTED_ROLE[state]
        edit = audit[audit_pos : audit_pos + 1]
        audit_pos = audit_pos + turn["copies"]
        if edit in ("K", "R"):
            yield source_index, edit, (
                role_edits.EXPECTED_ROLE[state] if edit == "R" else None
            )
            is_system = edit == "K" and turn["symbol"].startswith("s")
            state = (
                role_edits.AFTER_SYSTEM
                if is_system
                else role_edits.STATE_AFTER_EXPECTED_ROLE[state]
            )


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf(from_arrow_type(REPAIR_PLAN_TYPE))
    def plan_repairs(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        planner = EditPlanner(costs)

        def plan_part(part: pa.ListScalar, entry_state: int, exit_state: int) -> tuple:
            symbols = part.as_py()
            audit, cost = planner.edits(
                _iter_symbol_runs(symbols), entry_state, exit_state
            )
            return audit, cost, list(_iter_repaired_turns(symbols, audit, entry_state))

        for symbols, entry_states, exit_states in batches:
            yield pa.array(
                map(
                    plan_part,
                    symbols,
                    entry_states.to_pylist(),
                    exit_states.to_pylist(),
                ),
                REPAIR_PLAN_TYPE,
            )

    def sum_over_turns(expr: str) -> str:
        return f"aggregate(transform(turns, (t, i) -> {expr}), 0L, (sum, n) -> try_add(sum, n))"

    prev_turn, prev_role = (
        f"IF(i = 0, t.before.{name}, turns[i - 1].{name})" for name in ("turn", "role")
    )
    is_illegal_pair = (
        f"left({prev_role}, 1) || left(t.role, 1) NOT IN ('su', 'ua', 'au')"
    )
    count_exprs = {
        "gaps": f"IF(t.turn > {prev_turn}, try_subtract(t.turn - 1, {prev_turn}), 0)",
        "blank": "IF(t.fault = 'blank', t.copies, 0)",
        "duplicate": "IF(t.fault = 'blank', 0, t.copies - int(t.fault <> 'duplicate'))",
        "truncated": "int(t.fault = 'truncated')",
        "illegal": f"IF({is_illegal_pair}, 1, 0) + t.copies - 1",
    }
    source_turn = "get(turns, s.source)"
    repaired_turns = f"""transform(plan.survivors, s -> struct(
        coalesce(s.role, {source_turn}.role) AS role, coalesce({source_turn}.text, '') AS text,
        s.edit AS edit, {source_turn}.turn AS turn))"""
    return parts.withColumn(
        "plan", plan_repairs(_turn_symbols(), "entry", "leaving")
    ).selectExpr(
        *PART_COLUMNS,
        *(f"{sum_over_turns(expr)} AS {name}" for name, expr in count_exprs.items()),
        "plan.cost",
        "plan.audit",
        f"{repaired_turns} AS turns",
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_bytes: int = 4 << 20,
    fan_in: int = 1024,
) -> DataFrame:
    """Repair each conversation in a log of (`conv_id`, `turn`, `role`, `text`) at minimum cost.

    A row is `blank` if it has only ASCII whitespace, otherwise a `duplicate` if its role and text
    appeared earlier, otherwise `truncated` unless it ends in one of `.!?`. Blank and duplicate rows
    are deleted. The rest are kept, assigned another role or deleted, and empty turns are inserted,
    so that the role initials form a valid sequence. Cost ties go to the repair whose `audit` (a
    string of the edit codes K, R, D and I) sorts first.

    Returns one row per `conv_id` and `part`, with counts of faults, `gaps` (missing turn numbers;
    null on 64-bit overflow) and `illegal` pairs of adjacent roles, its `cost` and `audit`, and its
    repaired `turns` (`role`, `text`, `edit`, original `turn`). Parts are numbered from 0 to
    `last_part` and hold about `part_bytes`, or one longer text. Neither `part_bytes` nor `fan_in`,
    the number of transitions multiplied per tree node, affects the repair.

    Rows are ordered by turn (nulls first), role and text; repeated rows count as duplicates. A null
    text or role is treated as empty. Rows with a null `conv_id` are dropped, other columns are
    ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized_cols = (
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turns = turns.where("conv_id IS NOT NULL").selectExpr("conv_id", *normalized_cols)
    with steps(turns.sparkSession) as persist_result:
        sizes = turns.groupBy("conv_id").agg(F.expr(f"sum({TURN_WEIGHT}) AS size"))
        long_ids = materialize(sizes.where(f"size > {part_bytes}").select("conv_id"))
        if long_ids.isEmpty():
            return persist_result(
                _apply_edits(_prepare_short_conversations(turns), costs)
            )
        parts = [
            _prepare_short_conversations(
                lookup(turns, long_ids, "conv_id", "left_anti")
            ),
            _prepare_long_conversations(
                lookup(turns, long_ids, "conv_id", "left_semi"),
                costs,
                part_bytes,
                fan_in,
            ),
        ]
        return persist_result(_apply_edits(union_all(parts), costs))


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` output into counts, cost and full `audit` per conversation.

    `repaired_sha256` hashes the repaired turns as `role:text` lines. SHA-256 is sequential, so the
    parts of a long conversation are streamed through it in order, with one in memory at a time.
    """
    lines = r"array_join(transform(turns, t -> t.role || ':' || t.text), '\n')"
    single_part_report = parts.where("last_part = 0").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", f"sha2({lines}, 256) AS repaired_sha256"
    )
    schema = single_part_report.drop(*COUNT_COLUMNS).schema.toNullable()

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            audits = []
            hasher = hashlib.sha256()
            separator = b""
            for _, audit, text in conv_rows:
                audits.append(audit)
                if text:
                    hasher.update(separator + text)
                    separator = b"\n"
            columns = [[conv_id], ["".join(audits)], [hasher.hexdigest()]]
            yield pa.record_batch(columns, to_arrow_schema(schema))

    long_conv_parts = parts.where("last_part > 0")
    sorted_parts = long_conv_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    texts = sorted_parts.selectExpr("conv_id", "audit", f"binary({lines}) AS lines")
    digests = texts.mapInArrow(hash_conversations, schema)
    totals = long_conv_parts.groupBy("conv_id").agg(
        *(try_sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return single_part_report.unionByName(totals.join(digests, "conv_id"))
