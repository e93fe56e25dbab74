"""Test the quality rules, and the language model against a reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from farebox.llm import kneser_ney, quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VOCABULARY,
    collect_by_id,
    create_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows

DOCUMENT_WITH_LANGUAGE_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
GIBBERISH = " ".join(f"{random.Random(n).random():.8f}" for n in range(80))
CORPUS = [
    *((n, generate_text(n, 120), "xx") for n in range(60)),
    *((n, generate_text(n, 120, VOCABULARY[:12]), "yy") for n in range(100, 130)),
    (200, GIBBERISH, "xx"),
    (201, GIBBERISH[::-1], "rare"),
    (202, generate_text(202, 120), "yy"),
    *((n, " ".join(f"menu{k}" for k in range(40)), "xx") for n in range(210, 220)),
    (300, None, None),
    (301, "", "xx"),
    (302, " \n\t\n \n", "xx"),
    (303, "a#b <c> 𝒜\xa0é\nline\n \nline\n \nline \r\nline", "xx"),
    (304, "a b c d e " * 2 + generate_text(304, 40), None),
    (305, "a b c d e " * 2 + generate_text(305, 39), None),
    (-(2**62), generate_text(306, 150_000, VOCABULARY[:300]), "zz"),
    (307, "x" * 600_000, "xx"),
]
TEXTS = {doc_id: text for doc_id, text, _ in CORPUS}


def get_bigrams(text):
    return list(pairwise([None, *split_words(text), None])) if split_words(text) else []


def discounts_of(counts):
    count_of_counts = Counter(counts)
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    return [
        0,
        *(
            k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        ),
    ]


class ReferenceKneserNey:
    """Dictionary-based bigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, pruned):
        self.pairs = Counter(bigram for text in texts for bigram in get_bigrams(text))
        self.preceders = Counter(word for _, word in self.pairs)
        self.followers = defaultdict(Counter)
        for (context, _), count in self.pairs.items():
            self.followers[context][count] += 1
        self.high, self.low = map(
            discounts_of, (self.pairs.values(), self.preceders.values())
        )
        if pruned:
            self.high[1] = self.low[1] = 1
        discount_mass = sum(
            self.low[min(count, 3)] for count in self.preceders.values()
        )
        self.floor = discount_mass / (len(self.preceders) + 1)

    def lower(self, context, word, leave_out):
        continuation_count = self.preceders[word] - (
            leave_out and self.pairs[context, word] == 1
        )
        return (
            continuation_count - self.low[min(continuation_count, 3)] + self.floor
        ) / len(self.pairs)

    def chance(self, context, word, leave_out):
        count = self.pairs[context, word]
        lower_order_prob = self.lower(context, word, leave_out)
        count_of_counts = self.followers[context]
        if leave_out:
            count_of_counts = count_of_counts - Counter([count]) + Counter([count - 1])
            count -= 1
        total = sum(k * n_bigrams for k, n_bigrams in count_of_counts.items())
        discount_mass = sum(
            self.high[min(k, 3)] * n_bigrams for k, n_bigrams in count_of_counts.items()
        )
        return (
            (count - self.high[min(count, 3)] + discount_mass * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )

    def nats(self, text, leave_out):
        return -sum(
            math.log(self.chance(*bigram, leave_out)) for bigram in get_bigrams(text)
        )


def reference_quality_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def judged(spark):
    duplicate_and_null_id_rows = [CORPUS[0], (1, "", "xx"), (None, "no id", "xx")]
    docs_df = create_df(
        spark, DOCUMENT_WITH_LANGUAGE_SCHEMA, CORPUS + duplicate_and_null_id_rows
    )
    return collect_by_id(
        quality.evaluate_quality(
            add_conflicting_columns(docs_df, "kept n_words shard nats count")
        )
    )


def test_computes_metrics_once_per_document(judged):
    metrics = {
        doc_id: tuple(row[name] for name in quality.METRIC_COLUMNS)
        for doc_id, row in judged.items()
    }
    assert metrics == {
        doc_id: reference_quality_measures(text) for doc_id, text in TEXTS.items()
    }


def test_rejects_short_and_repetitive_texts_but_allows_20_percent_repetition(judged):
    failed_ids = {
        doc_id for doc_id, row in judged.items() if row.base_failed and doc_id >= 300
    }
    assert failed_ids == {300, 301, 302, 303, 305, 307}
    assert not any(judged[doc_id].kept for doc_id in failed_ids)
    assert [judged[doc_id].perplexity for doc_id in (300, 301, 302)] == [None] * 3


def test_perplexity_matches_leave_one_out_reference(judged):
    reference_model = ReferenceKneserNey(TEXTS.values(), pruned=False)
    for doc_id in (0, 59, 100, 200, 210, 303, 307):
        cross_entropy = reference_model.nats(TEXTS[doc_id], leave_out=True) / len(
            get_bigrams(TEXTS[doc_id])
        )
        assert judged[doc_id].perplexity == pytest.approx(
            math.exp(cross_entropy), rel=1e-5
        )


def test_applies_min_and_max_perplexity_per_language(judged):
    assert all(judged[n].kept for n in range(60))
    assert all(judged[n].kept or judged[n].base_failed for n in range(100, 130))
    gibberish = judged[200]
    boilerplate = judged[210]
    mislabelled = judged[202]
    assert gibberish.perplexity > gibberish.max_perplexity and not gibberish.kept
    assert boilerplate.perplexity < boilerplate.min_perplexity and not boilerplate.kept
    assert (
        mislabelled.max_perplexity < mislabelled.perplexity < gibberish.max_perplexity
    )
    assert not mislabelled.kept


def test_min_word_perplexity_rejects_padding_but_keeps_duplicates(spark):
    padded = f" {VOCABULARY[0]} ".join(generate_text(-1, 120).split())
    texts = [
        padded,
        *(generate_text(n, 400) for n in range(2, 42)),
        *[generate_text(0, 400)] * 10,
    ]
    docs_df = create_df(
        spark,
        DOCUMENT_WITH_LANGUAGE_SCHEMA,
        [(n, text, "xx") for n, text in enumerate(texts)],
    )
    actual = collect_by_id(quality.evaluate_quality(docs_df))
    assert [doc_id for doc_id, row in actual.items() if not row.kept] == [0]
    assert (
        not actual[0].base_failed
        and actual[0].word_perplexity < actual[0].min_word_perplexity
    )
    reference_model = ReferenceKneserNey(texts, pruned=False)
    log_probs = [
        math.log(reference_model.lower(*bigram, leave_out=True))
        for bigram in get_bigrams(padded)
    ]
    assert actual[0].word_perplexity == pytest.approx(
        math.exp(-sum(log_probs) / len(log_probs)), rel=1e-5
    )


def test_rare_language_falls_back_to_global_bounds(judged):
    assert judged[201].perplexity > judged[201].max_perplexity and not judged[201].kept
    assert judged[304].kept


def test_perplexity_bounds_are_inclusive(spark):
    boundary_columns = dict.fromkeys(
        re.findall(r"\w*perplexity", quality.WITHIN_PERPLEXITY_BOUNDS), lit(5.0)
    )
    assert (
        spark.range(1)
        .withColumns(boundary_columns)
        .where(quality.WITHIN_PERPLEXITY_BOUNDS)
        .count()
        == 1
    )


def test_pruned_model_scores_held_out_texts_regardless_of_pass_count(spark):
    train_texts = [generate_text(n, 200) for n in range(20)]
    held_out_texts = [generate_text(99, 50), "ta never seen", None]
    model = kneser_ney.train(
        create_df(spark, DOCUMENT_SCHEMA, enumerate(train_texts)), passes=1
    )
    costs_df = kneser_ney.compute_text_costs(
        model,
        create_df(spark, DOCUMENT_SCHEMA, enumerate(held_out_texts)),
        False,
        passes=3,
    )
    reference_model = ReferenceKneserNey(train_texts, pruned=True)
    expected = {n: reference_model.nats(held_out_texts[n], False) for n in (0, 1)}
    assert dict(rows(costs_df, "doc_id", "nats")) == pytest.approx(expected)
    vocabulary = [*reference_model.preceders, "an unknown word"]
    assert sum(
        reference_model.chance("tata", word, False) for word in vocabulary
    ) == pytest.approx(1)


def test_empty_input_returns_no_rows(spark):
    filtered_df = quality.filter_by_quality(
        create_df(spark, DOCUMENT_WITH_LANGUAGE_SCHEMA, [])
    )
    assert filtered_df.columns == ["doc_id", "text", "lang"] and filtered_df.isEmpty()
