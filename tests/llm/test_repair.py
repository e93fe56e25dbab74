"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import repair, role_edits
from farebox.llm.role_edits import END, START, VOID, EditCosts, EditPlanner
from tests.llm.support import create_df, add_conflicting_columns
from tests.support import assert_same_rows, rows

LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SYMBOLS = [VOID, "s", "u", "a", "?", "s-", "u-", "a-", "?-"]
SOUND = re.compile("(s?(ua)+)?")
UNFINISHED = re.compile("s?(ua)*u?")


def reference_min_cost_repair(symbols, costs=EditCosts()):
    """Return the cheapest repair's cost, edit script and role initials by exhaustive search."""
    best = {"": (0, "")}

    def update_best(states, initials, cost, edits):
        if UNFINISHED.fullmatch(initials):
            states[initials] = min(states.get(initials, (cost, edits)), (cost, edits))

    for symbol in [*symbols, None]:
        for _ in range(3):
            for (initials, (cost, edits)), role in product(list(best.items()), "ua"):
                update_best(best, initials + role, cost + costs.insert, edits + "I")
        if symbol is None:
            return min(
                (*best[initials], initials)
                for initials in filter(SOUND.fullmatch, best)
            )
        previous, best = best, {}
        for initials, (cost, edits) in previous.items():
            update_best(best, initials, cost + costs.delete, edits + "D")
            if symbol != VOID:
                cost += costs.truncated * symbol.endswith("-")
                update_best(best, initials + symbol[0], cost, edits + "K")
                for role in "ua":
                    update_best(best, initials + role, cost + costs.rerole, edits + "R")


def reference_report(log, costs=EditCosts()):
    log = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in log
    )
    messages = [row[2:] for row in log]
    faults, symbols = [], []
    for index, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_checks = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:index],
            "truncated": last_char not in ".!?",
            "none": True,
        }
        faults.append(next(fault for fault, applies in fault_checks.items() if applies))
        initial = role[0] if role[:1] in ("s", "u", "a") else "?"
        symbols.append(
            {"none": initial, "truncated": initial + "-"}.get(faults[-1], VOID)
        )
    cost, edits, initials = reference_min_cost_repair(symbols, costs)

    lines, message_iter = [], iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit != "D":
            role = (
                role
                if edit == "K"
                else {"u": "user", "a": "assistant"}[initials[len(lines)]]
            )
            lines.append(f"{role}:{text}")
    turn_numbers = {turn for _, turn, _, _ in log} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(messages, messages[1:])
        ),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def run_planner(planner, symbols):
    edits, cost = planner.edits(
        [(symbol, 1) for symbol in [*symbols, END]], START, START
    )
    return cost, edits


def test_short_conversations_get_lexicographically_first_min_cost_edits():
    planner = EditPlanner(EditCosts())
    for symbols in (
        sequence
        for length in range(5)
        for sequence in product(SYMBOLS[:7], repeat=length)
    ):
        assert (
            run_planner(planner, symbols) == reference_min_cost_repair(symbols)[:2]
        ), symbols


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 9)), max_size=6),
    st.builds(EditCosts, *[st.integers(1, 6)] * 4),
)
def test_symbol_runs_match_stepwise_reference_for_any_costs(runs, costs):
    symbols = [symbol for symbol, count in runs for _ in range(count)]
    assert (
        run_planner(EditPlanner(costs), symbols)
        == reference_min_cost_repair(symbols, costs)[:2]
    )


def test_million_turn_run_needs_at_most_20_matrix_products(monkeypatch):
    calls, original_product = [], role_edits.product
    monkeypatch.setattr(
        role_edits, "product", lambda pair: calls.append(1) or original_product(pair)
    )
    edits, cost = EditPlanner(EditCosts()).edits(
        [("u", 1_000_001), (END, 1)], START, START
    )
    assert (edits, cost) == ("D" + "KR" * 500_000, 500_002)
    assert len(calls) <= 20


def generate_malformed_log(seed, length):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    suffixes = [".", ".", "!", "?\n\v\f", "", "\xa0", " "]
    log = []
    for _ in range(length):
        text = f"é{rng.randrange(length)}{rng.choice(suffixes)}"
        text = rng.choice([text] * 12 + [None, "", " \t\r"])
        turn = rng.choice([rng.randrange(-2, 2 * length)] * 9 + [None])
        log += [(turn, rng.choice(roles), text)] * rng.choice([1] * 8 + [2, 3])
    return log


def create_log_df(spark, logs):
    return create_df(
        spark,
        LOG_SCHEMA,
        [(conv_id, *row) for conv_id, log in logs.items() for row in log],
    )


def test_repair_of_malformed_logs_with_conflicting_columns_matches_reference(spark):
    logs = {seed: generate_malformed_log(seed, 1 + seed % 12) for seed in range(150)}
    logs[-1] = [(0, "user", "word " * 1_000_000 + "."), (1, "assistant", "Yes.")]
    logs[-2] = [(0, "user", "Again?")] * 300 + [(5, "assistant", "No.")]
    turns_df = create_log_df(spark, logs | {None: [(0, "user", "Lost.")]})
    parts_df = repair.repair_conversations(
        add_conflicting_columns(turns_df, "part copies fault turns cost audit")
    )
    expected = [(conv_id, *reference_report(log)) for conv_id, log in logs.items()]
    assert_same_rows(rows(repair.build_repair_report(parts_df)), expected)


def test_chunked_repair_of_skewed_conversation_matches_reference(strained):
    costs = EditCosts(rerole=3, delete=3, insert=2, truncated=1)
    logs = {
        1: generate_malformed_log(1, 150),
        2: generate_malformed_log(2, 9),
        3: generate_malformed_log(3, 2),
    }
    logs[4] = [(turn, "user", f"{turn}.") for turn in range(41)]
    parts_df = repair.repair_conversations(
        create_log_df(strained, logs), costs, part_bytes=5000, fan_in=4
    )
    expected = [
        (conv_id, *reference_report(log, costs)) for conv_id, log in logs.items()
    ]
    assert_same_rows(rows(repair.build_repair_report(parts_df)), expected)

    part_rows = sorted(rows(parts_df, "conv_id", "part", "turns"))
    assert len(part_rows) > 30 and max(len(turns) for _, _, turns in part_rows) <= 12
    for _, conv_parts in groupby(part_rows, lambda row: row[0]):
        assert SOUND.fullmatch(
            "".join(turn.role[0] for _, _, turns in conv_parts for turn in turns)
        )


def test_repaired_turns_record_lineage(spark):
    roles = ["system", "user", "user", "user", "assistant", "user"]
    log = [(turn, role, f"Line {turn}.") for turn, role in enumerate(roles)]
    parts_df = repair.repair_conversations(
        create_log_df(spark, {7: log}), EditCosts(rerole=4, delete=9)
    )
    assert [tuple(turn) for turn in parts_df.first().turns] == [
        ("system", "Line 0.", "K", 0),
        ("user", "Line 1.", "K", 1),
        ("assistant", "Line 2.", "R", 2),
        ("user", "Line 3.", "K", 3),
        ("assistant", "Line 4.", "K", 4),
        ("user", "Line 5.", "K", 5),
        ("assistant", "", "I", None),
    ]


def test_empty_log_returns_empty_report(spark):
    assert not rows(
        repair.build_repair_report(
            repair.repair_conversations(create_log_df(spark, {}))
        )
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="positive"):
        EditCosts(insert=0)
