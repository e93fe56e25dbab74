"""Test suffix arrays against naive sorting, and repeat removal against brute-force window counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import repeats
from farebox.llm.repeats import remove_repeats
from farebox.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    replace_random_words,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

UNITS = st.lists(st.sampled_from([0, 1, 2, 2**64 - 1]), max_size=12)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.tuples(UNITS, st.integers(1, 5)), min_size=1, max_size=4))
def test_suffix_arrays_match_naive_sort(patterns):
    texts = [unit * repetitions + unit[:3] for unit, repetitions in patterns]
    symbols, expected = [], []
    for text in texts:
        symbols += text
        expected += sorted(
            range(len(expected), len(symbols)), key=lambda start: symbols[start:]
        )
    lengths = np.array(list(map(len, texts)))
    assert (
        build_suffix_arrays(np.array(symbols, np.uint64), lengths).tolist() == expected
    )


def assert_repeats_removed(result_df, texts, window_size):
    texts = [(text or "").encode() for text in texts]
    starts = [range(len(text) - window_size + 1) for text in texts]
    window_counts = Counter(
        text[n : n + window_size]
        for text, offsets in zip(texts, starts)
        for n in offsets
    )
    rows_by_id = collect_by_id(result_df)
    assert sorted(rows_by_id) == list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        removal_mask = bytearray(len(text))
        for n in starts[doc_id]:
            if window_counts[text[n : n + window_size]] > 1:
                removal_mask[n : n + window_size] = b"x" * window_size
        row = rows_by_id[doc_id]
        assert list(map(tuple, row.spans)) == [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]
        assert row.kept == bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        assert row.n_bytes == len(text)


def test_removes_exactly_the_repeated_windows(spark, data_dir):
    noise = random.Random(0).randbytes(1000).hex()
    passage = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            noise[:200],
            noise[:200],
            noise[200:399],
            noise[200:399],
        ),
        *(
            f"é{noise[400:600]}é",
            f"©{noise[400:600]}è",
            "a" * 200,
            "b" * 201,
            "ab " * 30_000,
        ),
        # The first two would match the third if matches could span document boundaries.
        *(noise[600:700], noise[700:800], f"{noise[600:700]}\n{noise[700:800]}"),
        *(
            f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed, 20)}"
            for seed in range(3, 100)
        ),
        *(replace_random_words(generate_text(3, 400), seed, 8) for seed in range(20)),
        *(long_text, long_text[300_000:301_000]),
        *(text for (text,) in read_sample_rows(data_dir, "documents", "text")),
    ]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [*enumerate(texts), (10, texts[10]), (None, texts[10])]
    )
    assert_repeats_removed(
        remove_repeats(
            add_conflicting_columns(docs_df, "spans start core kept"), max_group=8
        ),
        texts,
        200,
    )


def test_removes_short_repeats_over_binary_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(80))) for _ in range(400)]
    assert_repeats_removed(
        remove_repeats(
            create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)), 19, max_group=4
        ),
        texts,
        19,
    )


def test_removal_requires_suffix_array_match_and_uses_two_representatives_per_chunk(
    spark, monkeypatch
):
    original_findings = repeats._findings
    chunk_counts = Counter()

    def return_no_matches(representatives_df, *args):
        chunk_counts.update(representatives_df.select(repeats.CHUNK_KEY).collect())
        return original_findings(representatives_df, *args).limit(0)

    monkeypatch.setattr(repeats, "_findings", return_no_matches)
    result_df = remove_repeats(
        create_df(spark, DOCUMENT_SCHEMA, enumerate([generate_text(1, 200)] * 50))
    )
    assert result_df.where("size(spans) > 0").isEmpty()
    assert set(chunk_counts.values()) == {2}


def test_rejects_max_group_below_two(spark):
    with pytest.raises(ValueError, match="max_group"):
        remove_repeats(create_df(spark, DOCUMENT_SCHEMA, []), max_group=1)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
