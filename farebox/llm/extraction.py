"""Extract the main text of web pages by maximum subsequence (Pasternack and Roth, WWW 2009).

Labelled pages are used to estimate, per token feature, the probability of belonging to the main
text. A word scores that probability and a tag scores TAG_COST times its (negative) logarithm. The
main text is the contiguous token span with the highest total score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, udf, xxhash64

from farebox.llm.layout import (
    LIST_TAGS,
    Token,
    iter_self_and_ancestors,
    tokens_to_text,
    tokenize_html,
)
from farebox.llm.markup import INLINE_TAGS, PROSE_TAGS
from farebox.llm.parcels import Batches

TAG_COST = 1.5
# Smoothing pseudocount: the prior carries the same weight as this many labelled tokens.
PRIOR_TOKENS = 20
# Labelled pages cover only some layouts, so floor probabilities at this fraction of the prior.
MIN_PRIOR_FRACTION = 0.2
# Maximum words added when extending a span to its container's end, relative to its word count.
SHORT_TAIL_RATIO = 0.25

# (is_tag, name, in_content), where in_content is None on pages without content markup. Names come
# from a fixed vocabulary, so there are at most a few hundred distinct features.
Feature = tuple[bool, str, bool | None]


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the earliest slice with the largest positive sum, or an empty slice, in one pass."""
    best = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best, best_total = slice(start, index + 1), total
    return best


def _token_feature(token: Token) -> Feature:
    return token.is_tag, token.name, token.in_content


def _prior_probability(is_tag: bool, name: str, in_article: bool | None) -> float:
    """Return the prior probability that a token belongs to the main text."""
    if in_article is not None:
        return 0.99 if in_article else 0.001
    is_text = (
        not is_tag or name in PROSE_TAGS or name in LIST_TAGS or name in INLINE_TAGS
    )
    return 0.9 if is_text and name != "a" else 0.1


def _token_weight(is_tag: bool, probability: float) -> float:
    return TAG_COST * math.log(probability) if is_tag else probability


def _extend_to_container_end(tokens: list[Token], span: slice) -> slice:
    """Extend a span over its container's trailing blocks that are too short to offset tag costs.

    The container is the nearest enclosing element that is not an inline, prose or list element.
    The span is unchanged if the container is the whole page, or if the trailing tokens include
    links or boilerplate or exceed SHORT_TAIL_RATIO.
    """
    end_ancestors = set(iter_self_and_ancestors(tokens[span.stop - 1].element))
    common_ancestors = (
        element
        for element in iter_self_and_ancestors(tokens[span.start].element)
        if element in end_ancestors
    )
    container = next(
        element
        for element in common_ancestors
        if element.name not in INLINE_TAGS | PROSE_TAGS | LIST_TAGS
    )
    tail = list(
        takewhile(
            lambda t: not (t.is_tag and t.element is container), tokens[span.stop :]
        )
    )
    span_words, tail_words = (
        sum(t.count for t in part if not t.is_tag) for part in (tokens[span], tail)
    )
    has_boilerplate = any(token.name in ("links", "furniture") for token in tail)
    if (
        container.name in ("", "html", "body")
        or has_boilerplate
        or tail_words > SHORT_TAIL_RATIO * span_words
    ):
        return span
    return slice(span.start, span.stop + len(tail))


def extract_main_text(html: str, weights: Mapping[Feature, float]) -> str:
    """Return the text of a page's highest-scoring token span."""
    tokens = tokenize_html(html)

    def score_token(token: Token) -> float:
        feature = _token_feature(token)
        return token.count * (
            weights.get(feature)
            or _token_weight(token.is_tag, _prior_probability(*feature))
        )

    best_span = find_max_subarray(map(score_token, tokens))
    if best_span.stop and tokens[0].in_content is None:
        best_span = _extend_to_container_end(tokens, best_span)
    return tokens_to_text(tokens[best_span])


def _valid_utf8_html() -> Column:
    return make_valid_utf8(coalesce("html", lit(""))).alias("html")


def label_by_article(pages: DataFrame, max_pages: int = 5000) -> DataFrame:
    """Build labelled examples (`html`, `text`) from pages with exactly one `<article>` element.

    Samples deterministically by taking the first `max_pages` distinct pages in hash order.
    """
    article_pages = pages.select(_valid_utf8_html()).where(
        r"regexp_count(html, '(?i)<article[\\s>]') = 1"
    )
    article_pages = article_pages.withColumn("lot", xxhash64("html"))
    sampled_hashes = (
        article_pages.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    max_hash = sampled_hashes.select(F.max("lot")).first()[0]

    @udf("string", useArrow=True)
    def extract_article_text(html):
        return tokens_to_text(
            [token for token in tokenize_html(html) if token.in_content]
        )

    sample = article_pages.where(col("lot") <= max_hash).select("html").distinct()
    return sample.withColumn("text", extract_article_text("html"))


def _find_labelled_span(tokens: list[Token], text: str) -> list[Token]:
    """Return the span that best matches the label `text`, with its first and last block's tags."""
    text = " ".join(text.split())
    span = find_max_subarray(
        (
            0
            if token.is_tag
            else token.count if tokens_to_text([token]) in text else -token.count
        )
        for token in tokens
    )

    def is_text_tag(token: Token) -> bool:
        return token.is_tag and (token.name in PROSE_TAGS or token.name in INLINE_TAGS)

    leading_tags = takewhile(is_text_tag, reversed(tokens[: span.start]))
    return [*leading_tags, *tokens[span], *takewhile(is_text_tag, tokens[span.stop :])]


def learn_weights(labelled_pages: DataFrame) -> dict[Feature, float]:
    """Learn a weight for each token feature from pages (`html`) labelled with their main `text`.

    Each page is also counted with its content and boilerplate markup ignored, to train for pages
    without such markup. Pages with a null or empty label are skipped.
    """

    def count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for batch in batches:
            for html, text in zip(*batch.to_pydict().values()):
                for tokens in (
                    tokenize_html(html),
                    tokenize_html(html, trust_marks=False),
                ):
                    for counter, part in (
                        (total_counts, tokens),
                        (content_counts, _find_labelled_span(tokens, text)),
                    ):
                        for token in part:
                            counter[_token_feature(token)] += token.count
        if total_counts:
            columns = zip(
                *(
                    (*feature, content_counts[feature], total_counts[feature])
                    for feature in total_counts
                )
            )
            yield pa.record_batch(
                list(columns), "is_tag name in_article inside total".split()
            )

    schema = (
        "is_tag boolean, name string, in_article boolean, inside bigint, total bigint"
    )
    feature_counts = (
        labelled_pages.where("text <> ''")
        .select(_valid_utf8_html(), "text")
        .mapInArrow(count_features, schema)
        .groupBy("is_tag", "name", "in_article")
        .sum("inside", "total")
    )
    weights = {}
    for *feature, content_count, total_count in feature_counts.collect():
        prior = _prior_probability(*feature)
        probability = (content_count + PRIOR_TOKENS * prior) / (
            total_count + PRIOR_TOKENS
        )
        weights[tuple(feature)] = _token_weight(
            feature[0], max(probability, MIN_PRIOR_FRACTION * prior)
        )
    return weights


def extract_text(
    pages: DataFrame, weights: Mapping[Feature, float] | None = None
) -> DataFrame:
    """Replace the `html` column with a `text` column containing each page's main text.

    Character references are decoded, and whitespace and block boundaries become single spaces.
    Menus, ads, forms and reader comments are removed even inside the best span. If `weights` is
    omitted, they are learned from the input pages using `label_by_article`.

    Null pages and pages without main text produce "". Runtime is linear in page length, and ties
    go to the earliest span. Each input row produces one output row, an existing `text` column is
    overwritten, and empty input returns an empty DataFrame.
    """
    weights = dict(
        learn_weights(label_by_article(pages)) if weights is None else weights
    )
    extract_udf = udf(
        lambda html: extract_main_text(html, weights), "string", useArrow=True
    )
    return pages.withColumn("text", extract_udf(_valid_utf8_html())).drop("html")
