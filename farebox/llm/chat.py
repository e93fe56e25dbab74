"""Render chat logs for training, dropping conversations that are prefixes of longer ones.

A service that logs the full history on every request stores each conversation once per turn.
Every prefix of every conversation gets a rolling 128-bit hash, the XOR of the hashes of its
numbered turns. A conversation is dropped if its hash matches a proper prefix of another.

Prefix deduplication uses only a digest of each turn. The texts are shuffled once, directly into
their output rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from farebox.llm.frames import steps
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.windows import RunningAggregate, SlicedWindow, total

ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
# Sort and deduplication key for the turns within a conversation.
TURN_ORDER = ("unnumbered", "turn", "role", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, its role, a newline, its text, `closing` and a newline.

    Training loss covers the text and closing marker of turns by `trained_role`.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape template markers in a text with a zero-width space to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(
                text, lit(marker), lit(marker[:1] + ZERO_WIDTH_SPACE + marker[1:])
            )
        return text

    def rendered(self, turn: Column) -> Column:
        """Render a turn as a struct of `head`, `body` (no final newline) and a `trained` flag."""
        role = self.defused(regexp_replace(turn.role, r"\s", " "))
        return struct(
            concat(lit(self.opening), role, lit("\n")).alias("head"),
            concat(self.defused(turn.text), lit(self.closing)).alias("body"),
            (turn.role == self.trained_role).alias("trained"),
        )


def _xor_fold(value: str) -> RunningAggregate:
    return RunningAggregate(
        value,
        "bit_xor({value}) {over}",
        "bit_xor({value})",
        "coalesce({carried}, 0) ^ {own}",
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Select `conv_id`, `text` and TURN_ORDER, dropping null ids and filling other nulls."""
    filled = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "isnull(turn) AS unnumbered",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return filled.select("*", _digest(col("text")))


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its `position` and hashes, omitting the text.

    `own0` and `own1` hash the turn; `rolling0` and `rolling1` hash the prefix ending at that turn.
    """
    keys = materialize(turns.select("conv_id", *TURN_ORDER).distinct())
    window = SlicedWindow(keys, ["conv_id"], TURN_ORDER)
    numbered = window.running(keys, position=total("1"))
    turn_hashes = {
        f"own{i}": xxhash64(lit(i), "position", "role", "digest") for i in (0, 1)
    }
    prefix_hashes = {f"rolling{i}": _xor_fold(f"own{i}") for i in (0, 1)}
    hashed = window.running(numbered.withColumns(turn_hashes), **prefix_hashes)
    return hashed.select(*keys.columns, "position", *turn_hashes, *prefix_hashes)


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find the distinct conversations that are not a proper prefix of another.

    Returns the smallest `conv_id`, the `length` and `n_copies` for each.
    """
    key = ["length", "hash0", "hash1"]
    full_hashes = turns.groupBy("conv_id").agg(
        count("*"), bit_xor("own0"), bit_xor("own1")
    )
    grouped = full_hashes.toDF("conv_id", *key).groupBy(*key)
    proper_prefixes = turns.where("position > 1").selectExpr(
        "position - 1", "rolling0 ^ own0", "rolling1 ^ own1"
    )
    return (
        grouped.agg(expr("min(conv_id) AS conv_id"), expr("count(*) AS n_copies"))
        .join(proper_prefixes.toDF(*key).distinct(), key, "left_anti")
        .select("conv_id", "length", "n_copies")
    )


def _collect_turns(turns: DataFrame, overflow: DataFrame) -> DataFrame:
    """Collect distinct `turns` per `conv_id` and `part`; `overflow` maps turns to parts above 0.

    Map-side aggregation deduplicates rows before the shuffle, so each group is limited to one part.
    """
    with_parts = lookup(turns, overflow, ["conv_id", *TURN_ORDER])
    return with_parts.groupBy("conv_id", expr("coalesce(part, 0) AS part")).agg(
        expr("collect_set(struct(unnumbered, turn, role, text)) AS turns")
    )


def _render_sorted_turns(turns: Column, template: ChatTemplate) -> Column:
    """Sort an array of turns by TURN_ORDER and render each with the template."""

    def with_sort_key(turn: Column) -> Column:
        sort_key = (turn.unnumbered, turn.turn, turn.role, _digest(turn.text))
        return struct(*sort_key, template.rendered(turn).alias("rendered"))

    return sort_array(transform(turns, with_sort_key)).rendered


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns_per_row: int = 4096,
) -> DataFrame:
    """Render the maximal conversations in a log of (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, the rendered `text`, its `loss_spans`
    (`start`, exclusive `end`, in code points) and `n_parts`. Each conversation is one row (part 0),
    or is split into several parts if it exceeds `max_turns_per_row` turns. Identical conversations
    are deduplicated, keeping the smallest id. Only the relative order of turn numbers matters.

    Null roles become "unknown" and null texts become empty. Duplicate rows are removed. Null turn
    numbers sort last, and ties are broken by role, then by the SHA-256 of the text. Rows with a
    null `conv_id` are dropped, other columns are ignored, and empty input produces an empty result.
    """
    turns = _clean_turns(turns)
    with steps(turns.sparkSession) as checkpoint:
        hashed = materialize(_compute_prefix_hashes(turns))
        with_parts = hashed.withColumn(
            "part", expr(f"(position - 1) DIV {max_turns_per_row}")
        )
        overflow = checkpoint(
            with_parts.where("part > 0").select("conv_id", *TURN_ORDER, "part")
        )
        n_parts = f"(length - 1) DIV {max_turns_per_row} + 1 AS n_parts"
        maximal = _find_maximal_conversations(hashed).selectExpr(
            "conv_id", "n_copies", n_parts
        )
        retained = checkpoint(
            maximal.selectExpr("*", "explode(sequence(0L, n_parts - 1)) AS part")
        )

    parts = _collect_turns(turns, overflow).join(
        retained.hint("shuffle_hash"), ["conv_id", "part"]
    )
    offsets_expr = """aggregate(turns, array(0L), (starts, turn) ->
        starts || array(element_at(starts, -1) + length(turn.head) + length(turn.body) + 1))"""
    spans_expr = f"""zip_with(turns, {offsets_expr}, (turn, start) -> IF(turn.trained, named_struct(
        'start', start + length(turn.head),
        'end', start + length(turn.head) + length(turn.body)), NULL))"""
    return parts.withColumn(
        "turns", _render_sorted_turns(col("turns"), template)
    ).selectExpr(
        "conv_id",
        "part",
        "bigint(size(turns)) AS n_turns",
        "n_copies",
        r"array_join(transform(turns, turn -> turn.head || turn.body || '\n'), '') AS text",
        f"array_compact({spans_expr}) AS loss_spans",
        "n_parts",
    )
