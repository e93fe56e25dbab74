"""Filter out documents that are too short, repetitive, or perplexity outliers in their language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, greatest, lit, log, struct

from farebox.llm import kneser_ney
from farebox.llm.frames import deduplicate_by_id, steps, to_utf8_bytes, exclude_ids
from farebox.llm.parcels import Batches
from farebox.llm.texts import WHITESPACE, Words, iter_text_blocks, find
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize

SYMBOLS = b"#*$%&|<>"
# Non-leading bytes of multi-byte UTF-8 characters.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Resolution of the log-perplexity histogram used to estimate quartiles.
BINS_PER_NAT = 200
WITHIN_PERPLEXITY_BOUNDS = """(perplexity BETWEEN min_perplexity AND max_perplexity
    AND word_perplexity >= min_word_perplexity) IS NOT FALSE"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the per-language perplexity bounds.

    Bounds are computed on a log scale. Good texts with many duplicates have low perplexity, and
    removing them is left to deduplication, so a language's *spread* is the distance from its median
    to its upper quartile. The upper bound is `upper_spread` spreads above the median.

    The lower bound is `lower_spread` spreads below the median of the lower-order model, which is
    unaffected by duplicates. This rejects lists and filler made of the most common tokens. Texts
    below `lower_share` of the full model's median are treated as boilerplate and also rejected.

    Perplexity is noisy for short texts, so it is smoothed as if the text had `slack_words` extra
    words at median perplexity. Languages with fewer than `min_band_documents` documents fall back
    to bounds pooled across all languages.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    upper_spread: float = 3.5
    lower_spread: float = 4.0
    lower_share: float = 0.2
    slack_words: int = 50
    min_band_documents: int = 20


def compute_quality_metrics(docs: DataFrame, repeat_window: int = 5) -> DataFrame:
    """Compute metrics per `doc_id`, splitting words on ASCII whitespace. Null text counts as empty.

    `word_chars` counts the code points in words, `n_symbols` the characters in SYMBOLS,
    `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words
    covered by n-grams of length `repeat_window` that occur more than once in the text.
    """

    def compute_metrics(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_text_blocks(batches):
            words = Words(texts)
            doc_lines = (
                [line for line in text.split(b"\n") if line.strip()] for text in texts
            )
            columns = (
                words.counts,
                [
                    len(text.translate(None, WHITESPACE + UTF8_CONTINUATION_BYTES))
                    for text in texts
                ],
                [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
                [len(lines) - len(set(lines)) for lines in doc_lines],
                _count_repeated_words(words, repeat_window),
            )
            yield pa.record_batch(
                [ids, *map(pa.array, columns)], ["doc_id", *METRIC_COLUMNS]
            )

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *METRIC_COLUMNS))
    return docs.select("doc_id", to_utf8_bytes()).mapInArrow(compute_metrics, schema)


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    starts, hashes = words.windows(window_size)
    hashes += words.owners[starts].astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    repeated, _ = find(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hashes
    )
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[starts[repeated, None] + np.arange(window_size)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))


def _with_perplexity_stats(
    scored: DataFrame, metric: str, rules: QualityRules
) -> DataFrame:
    """Add `typical_<metric>`, a struct of the per-language `median` and `spread` of log(metric)."""
    log_bin = F.round(log(metric) * BINS_PER_NAT) / BINS_PER_NAT
    # Also count every text under a null language to get statistics pooled across all languages.
    valid = scored.where("NOT base_failed").withColumn(
        "lang", expr("explode(array(lang, NULL))")
    )
    histogram = valid.groupBy("lang", log_bin.alias("level")).count()
    lang_window = Window.partitionBy("lang")
    cumulative = histogram.withColumns(
        {
            "size": F.sum("count").over(lang_window),
            "so_far": F.sum("count").over(lang_window.orderBy("level")),
        }
    )
    median, upper_quartile = (
        expr(f"min(level) FILTER (WHERE 4 * so_far >= {quartile} * size)")
        for quartile in (2, 3)
    )
    # Enforce a minimum spread: the observed one is meaningless if most documents are identical.
    spread = greatest(upper_quartile - median, median / 50, lit(1 / BINS_PER_NAT))
    eligible_langs = cumulative.where(f"size >= {rules.min_band_documents}").groupBy(
        "lang"
    )
    lang_stats = materialize(
        eligible_langs.agg(median.alias("median"), spread.alias("spread"))
    )

    pooled = lang_stats.where("lang IS NULL").first()
    fields = (
        coalesce(name, lit(pooled and pooled[name])).alias(name)
        for name in ("median", "spread")
    )
    stats_struct = struct(*fields).alias(f"typical_{metric}")
    return lookup(scored, lang_stats, "lang").select(*scored.columns, stats_struct)


def _perplexity_bound(metric: str, num_spreads: float, rules: QualityRules) -> Column:
    stats = col(f"typical_{metric}")
    length_factor = 1 + rules.slack_words / (col("n_words") + 1)
    return exp(stats.median + num_spreads * stats.spread * length_factor)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check each document (`doc_id`, `text`, `lang`) against base rules and perplexity bounds.

    Returns the metrics from `compute_quality_metrics`, `base_failed`, `kept`, and the `perplexity`
    under a Kneser-Ney model trained on all documents, with the `min_perplexity` and `max_perplexity`
    for the document's language and length. `word_perplexity` comes from the lower-order model and
    has the lower bound `min_word_perplexity`.

    Null or empty texts fail the base rules and have no perplexity; long texts are scored in full.
    A null language is treated as "". If the corpus has too few documents to estimate bounds, only
    the base rules apply. Bounds are inclusive. Ids are handled as in `deduplicate_by_id`, other
    columns are ignored, and an empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "lang"))
    with steps(docs.sparkSession) as persist:
        costs = kneser_ney.compute_text_costs(
            kneser_ney.train(docs), docs, counted=True
        )
        too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        scored = materialize(
            compute_quality_metrics(docs, rules.repeat_window)
            .join(docs.selectExpr("doc_id", "coalesce(lang, '') AS lang"), "doc_id")
            .join(costs, "doc_id", "left")
            .withColumn(
                "base_failed", expr(f"n_words < {rules.min_words} OR {too_repetitive}")
            )
            .withColumn("perplexity", expr("exp(nats / (n_words + 1))"))
            .withColumn("word_perplexity", expr("exp(word_nats / (n_words + 1))"))
        )
        bounds = {
            "min_perplexity": exp(col("typical_perplexity.median") * rules.lower_share),
            "max_perplexity": _perplexity_bound(
                "perplexity", rules.upper_spread, rules
            ),
            "min_word_perplexity": _perplexity_bound(
                "word_perplexity", -rules.lower_spread, rules
            ),
        }
        for metric in ("perplexity", "word_perplexity"):
            scored = _with_perplexity_stats(scored, metric, rules)
        with_bounds = scored.withColumns(bounds)
        return persist(
            with_bounds.selectExpr(
                "doc_id",
                *METRIC_COLUMNS,
                "base_failed",
                f"NOT base_failed AND {WITHIN_PERPLEXITY_BOUNDS} AS kept",
                "perplexity",
                "min_perplexity",
                "max_perplexity",
                "word_perplexity",
                "min_word_perplexity",
            )
        )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns."""
    rejected = evaluate_quality(docs, rules).where("NOT kept").select("doc_id")
    return exclude_ids(deduplicate_by_id(docs), rejected)
