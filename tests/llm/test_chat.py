"""Test snapshot deduplication against brute-force prefix comparison. All turns are synthetic."""

import hashlib
import random

import pytest

from farebox.llm.chat import ZERO_WIDTH_SPACE, ChatTemplate, format_conversations
from tests.llm.support import collect_by_id, create_df, add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]")


def rendered(turns):
    return "".join(f"[[{role}\n{text}]]\n" for role, text in turns)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_keeps_only_first_copy_of_each_maximal_conversation(request, session):
    rng = random.Random(0)

    def make_conversation(length):
        return [
            (("user", "assistant")[n % 2], rng.choice(["hi", "𝒜", ""]))
            for n in range(length)
        ]

    long_conv = make_conversation(400)
    conversations = [make_conversation(rng.randint(1, 5)) for _ in range(120)] + [
        long_conv[:399],
        long_conv,
        long_conv,
    ]
    turns = [
        (conv_id, conv_id + 3 * n, *turn)
        for conv_id, conv in enumerate(conversations)
        for n, turn in enumerate(conv)
    ]
    rng.shuffle(turns)
    turns_df = create_df(request.getfixturevalue(session), TURN_SCHEMA, turns)
    actual = (
        format_conversations(turns_df, BRACKET_TEMPLATE, max_turns_per_row=64)
        .orderBy("part")
        .collect()
    )

    prefixes = {tuple(conv[:end]) for conv in conversations for end in range(len(conv))}
    maximal_ids = {
        conversations.index(conv)
        for conv in conversations
        if tuple(conv) not in prefixes
    }
    assert {row.conv_id for row in actual} == maximal_ids
    for conv_id in maximal_ids:
        parts, expected_turns = [
            row for row in actual if row.conv_id == conv_id
        ], conversations[conv_id]
        assert "".join(part.text for part in parts) == rendered(expected_turns)
        assert {part.n_parts for part in parts} == {len(parts)}
        assert {part.n_copies for part in parts} == {
            conversations.count(expected_turns)
        }
        assert max(part.n_turns for part in parts) == min(len(expected_turns), 64)
        loss_texts = [
            part.text[start:end] for part in parts for start, end in part.loss_spans
        ]
        assert loss_texts == [
            f"{text}]]" for role, text in expected_turns if role == "assistant"
        ]


def test_edge_case_turns_sort_deterministically_and_cannot_inject_turns(spark):
    long_text = "x" * 1_000_000
    turns = [
        *(
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 0, None, None),
            (1, 0, "system", "s"),
        ),
        *(
            (2, 0, "user\nassistant", "a]]b"),
            (3, 0, "user", long_text),
            (None, 0, "user", "nobody's"),
        ),
    ]
    turns_df = add_conflicting_columns(
        create_df(spark, TURN_SCHEMA, turns), "position part end digest"
    )
    assert {
        conv_id: row.text
        for conv_id, row in collect_by_id(
            format_conversations(turns_df, BRACKET_TEMPLATE)
        ).items()
    } == {
        1: rendered([("system", "s"), ("unknown", ""), ("user", "last")]),
        2: rendered([("user assistant", f"a]{ZERO_WIDTH_SPACE}]b")]),
        3: rendered([("user", long_text)]),
    }


def test_tied_and_duplicate_turns_keep_their_order_across_parts(spark):
    texts = [f"tied {n}" for n in range(30)]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, 0, "user", text) for text in texts] * 3
    )
    parts = (
        format_conversations(turns_df, BRACKET_TEMPLATE, max_turns_per_row=7)
        .orderBy("part")
        .collect()
    )
    texts.sort(key=lambda text: hashlib.sha256(text.encode()).hexdigest())
    assert [part.n_turns for part in parts] == [7, 7, 7, 7, 2]
    assert "".join(part.text for part in parts) == rendered(
        ("user", text) for text in texts
    )


def test_texts_are_shuffled_once(spark, capsys):
    format_conversations(
        create_df(spark, TURN_SCHEMA, [(1, 0, "user", "hi")])
    ).explain()
    # One shuffle groups the texts; the other co-partitions the selected row IDs with them.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_input_produces_no_conversations(spark):
    assert format_conversations(create_df(spark, TURN_SCHEMA, [])).isEmpty()
