"""Test quotient filters and phrase mining against naive n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm import phrases
from farebox.llm.phrases import MiningConfig
from farebox.llm.quotient_filter import KeyCounts, KeyLayout, merged
from tests.llm.support import (
    LOWER_ASCII,
    VOCABULARY,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

TEXT_SCHEMA = "lang string, text string"


def build_ngram_counts(layout, ngrams, counts):
    return merged([KeyCounts(layout.keys(np.array(ngrams).T), np.array(counts))])


@pytest.mark.parametrize(
    "length, id_bits", [(2, 2), (2, 32), (3, 7), (3, 21), (3, 22), (5, 40)]
)
def test_merging_sharded_filters_preserves_counts(length, id_bits):
    rng = random.Random(id_bits)
    layout = KeyLayout(length, id_bits)
    ids = [0, (1 << id_bits) - 1, *(rng.getrandbits(id_bits) for _ in range(8))]
    expected, counts_by_shard = Counter(), {}
    for size in (1, 30, 3000):
        ngrams = [tuple(rng.choices(ids, k=length)) for _ in range(size)]
        counts = rng.choices([1] * 20 + [2, 300, 1 << 40], k=size)
        for ngram, count in zip(ngrams, counts):
            expected[ngram] += count
        for shard, shard_filter in layout.filters(
            build_ngram_counts(layout, ngrams, counts), 3
        ):
            counts_by_shard.setdefault(shard, []).append(
                layout.counts(shard_filter, shard, 3)
            )
    actual = [
        (tuple(ngram), count)
        for keys, counts in map(merged, counts_by_shard.values())
        for ngram, count in zip(layout.ids(keys).tolist(), counts.tolist())
    ]
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("id_bits, most_bytes", [(20, 6.5), (30, 10.5)])
def test_common_prefix_ngrams_produce_balanced_compact_filters(id_bits, most_bytes):
    layout, size = KeyLayout(3, id_bits), 64_000
    ngram_counts = build_ngram_counts(
        layout, [(1, 1, last_id) for last_id in range(size)], [1] * size
    )
    filters = [shard_filter for _, shard_filter in layout.filters(ngram_counts, 4)]
    assert (
        len(filters) == 16
        and max(shard_filter.slots for shard_filter in filters) < 1.1 * size / 16
    )
    assert (
        sum(len(buffer) for shard_filter in filters for buffer in shard_filter[1:])
        < most_bytes * size
    )


def reference_frequencies(docs, max_words):
    counts_by_lang = {}
    for lang, text in docs:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_ASCII)
        ):
            words = re.findall(r"[^ \t]+", segment)
            for length in range(1, max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(length))))
    return counts_by_lang


def reference_collocations(docs, config, top_k):
    for lang, counts in sorted(reference_frequencies(docs, config.max_words).items()):
        candidates = [
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= config.min_count
        ]
        padded_phrases = {words: f" {' '.join(words)} " for words in candidates}
        scored = []
        for words, padded in padded_phrases.items():
            superphrase_counts = (
                counts[other]
                for other in candidates
                if other != words and padded in padded_phrases[other]
            )
            if all(
                100 * count < config.absorbed_percent * counts[words]
                for count in superphrase_counts
            ):
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                scores = [
                    10**6 * counts[words] ** 2 // (left * right)
                    for left, right in splits
                ]
                weakest_split = splits[scores.index(min(scores))]
                scored.append(
                    (
                        -min(scores),
                        -counts[words],
                        " ".join(words).encode(),
                        *weakest_split,
                    )
                )
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        for rank, (negated_score, negated_count, phrase, *weakest_split) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -negated_count, *weakest_split, total_words, -negated_score


@pytest.fixture(scope="module")
def docs():
    rng, generated_docs = random.Random(0), []
    for seed in range(90):
        separators = [" "] * 30 + ["\t", "  ", ". ", ",", "\n", "\v", "?!", "\xa0"]
        words = generate_text(seed, 60, [*VOCABULARY[:12], "Tata", "É", "é"]).split()
        generated_docs.append(
            (
                rng.choice(["en", "fr"]),
                "".join(word + rng.choice(separators) for word in words),
            )
        )
    return [
        *generated_docs,
        *[
            ("en", None),
            ("en", ""),
            ("blank", " .\n"),
            ("rare", "once only"),
            ("", "a b. " * 10),
        ],
        *[(None, "New York City")] * 5 + [("und", "new york city. NEW YORK")] * 5,
        *[("und", "new york")] * 5 + [("und", "old town hall, old town")] * 10,
        *[("und", "old town"), ("echo", "la " * 50_000)],
        *[("ties", "\uffff x. 𝒜 y. z w. a b. a\x01 c")] * 10,
    ]


@pytest.mark.parametrize(
    "mining, top",
    [
        (MiningConfig(), 2000),
        (MiningConfig(4, 4, 70, block_bytes=2000, shard_words=1500, fan_out_bits=2), 3),
    ],
    ids=["standard", "split-thrice"],
)
def test_collocations_match_reference(spark, docs, mining, top):
    docs_df = add_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, docs), "words block id ids f phrase rank score"
    )
    actual = rows(phrases.find_collocations(docs_df, mining, top))
    assert actual == list(reference_collocations(docs, mining, top))
    if mining == MiningConfig():
        borderline_phrases = {row[2] for row in actual if row[0] == "und"}
        assert borderline_phrases == {"new york city", "old town hall", "old town"}


def test_counts_all_frequent_phrases_with_auto_broadcast_disabled(
    spark, configure, docs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    actual_df = phrases.count_phrases(
        create_df(spark, TEXT_SCHEMA, docs), MiningConfig(min_count=2, max_words=9)
    )
    expected = [
        (lang, " ".join(words), count)
        for lang, counts in reference_frequencies(docs, 9).items()
        for words, count in counts.items()
        if len(words) > 1 and count >= 2
    ]
    assert_same_rows(rows(actual_df), expected)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15
    words_df = spark.createDataFrame(
        [(1, count, "en"), (2, count + 1, "en")], "id long, f long, lang string"
    )
    bigram_df = spark.createDataFrame([([1, 2], count)], "ids array<bigint>, f bigint")
    assert rows(phrases._score_candidates(bigram_df, bigram_df, words_df), "score") == [
        (999_999,)
    ]


@pytest.mark.parametrize("records", [[], [(None, None)], [("en", "one. " * 20)]])
def test_input_without_phrases_returns_no_rows(spark, records):
    assert not rows(phrases.find_collocations(create_df(spark, TEXT_SCHEMA, records)))
