"""Redact personal data (PII) and the terms that disclose it, using only built-in Spark functions.

Protected entities are detected with regular expressions. A term discloses an entity if their
pointwise mutual information (PMI), estimated from the documents in which they occur near each
other, reaches a given fraction of the entity's information content (Sanchez and Batet,
JASIST 2016). All positions are 0-based code point offsets, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
)

from farebox.llm.frames import (
    join_by_id,
    deduplicate_by_id,
    estimate_num_shards,
    steps,
    filter_by_ids,
)
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.session import overridden

# The possessive quantifiers and lookbehinds do not affect what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Every valid identifier contains this pattern, which is much cheaper to search for.
PREFILTER_PATTERN = r"@|[0-9][ ().0-9-]{6}"
# Tie-break order for spans with the same start offset.
SPAN_KINDS = (*IDENTIFIER_PATTERNS, "name", "term")
IS_VALID = """CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> try_cast(part AS int) <= 255)
    WHEN 'card' THEN length(digits) BETWEEN 12 AND 19 AND luhn_check(digits)
    WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
    ELSE true END"""
LETTER = r"[\p{L}\p{M}\p{N}]"
# Terms are already partitioned by document, so joining on document and offset bin needs no shuffle.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Each task sorts one row per word, which takes many times the size of the input text.
TEXT_BYTES_PER_SHARD = 1 << 20


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control what is redacted and how strictly.

    `names` are protected in addition to the identifiers, matched as case-insensitive whole words.
    A term is masked if it reveals at least 1 / `strictness` of an entity's information content.
    This applies in documents where it occurs within `reach` code points of the entity, or in all
    documents if `everywhere` is set. The term is truncated to its first `stem` characters if that
    prefix is below the disclosure threshold, and removed otherwise.

    A term and an entity that co-occur in only one document may do so by chance, so that document
    is weighted by `lone_weight` (above 0; 1 disables smoothing) among those containing the term.
    A term that occurs nowhere else reveals all of the entity's information at any weight.
    """

    names: tuple[str, ...] = ()
    strictness: float = 1.5
    reach: int = 100
    lone_weight: float = 0.5
    stem: int = 3
    everywhere: bool = False


def _find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches (`kind`, `value`, `start`, `end`)."""
    match_structs = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        )
        for kind, pattern in patterns.items()
    )
    end = "int(sum(gap + length(value)) OVER (PARTITION BY doc_id, kind ORDER BY pos)) AS end"
    return (
        texts.select("doc_id", inline(array(*match_structs)))
        .select("doc_id", "kind", posexplode(arrays_zip("value", "gap")))
        .select("doc_id", "kind", "pos", "col.*")
        .where("value IS NOT NULL")
        .selectExpr("doc_id", "kind", "value", end)
        .withColumn("start", expr("end - length(value)"))
    )


def _find_entity_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Find protected entity spans. `entity` is a hash of the kind and normalized value."""
    matches = _find_matches(
        texts.where(col("text").rlike(PREFILTER_PATTERN)), IDENTIFIER_PATTERNS
    )
    if names := sorted(filter(None, policy.names), key=len, reverse=True):
        pattern = f"(?iu)(?<!{LETTER})(?:{'|'.join(map(re.escape, names))})(?!{LETTER})"
        matches = matches.union(_find_matches(texts, {"name": pattern}))
    normalized = "IF(kind IN ('card', 'phone'), digits, lower(value))"
    return (
        matches.withColumn("digits", regexp_replace("value", "[^0-9]", ""))
        .where(IS_VALID)
        .selectExpr(
            "doc_id", "kind", "start", "end", f"xxhash64(kind, {normalized}) AS entity"
        )
    )


def _extract_terms(
    texts: DataFrame, mentions: DataFrame, max_distance: int
) -> DataFrame:
    """Return each `term` outside the mentions, its span and `entities` within `max_distance`."""
    terms = _find_matches(texts, {"term": f"{LETTER}+"}).selectExpr(
        "doc_id", "lower(value) AS term", "start", "end"
    )
    # Join on offset bins to avoid a cross product of terms and mentions in long texts.
    bin_template = "explode(sequence(({}) DIV {reach}, ({}) DIV {reach})) AS stretch"
    binned_terms = terms.selectExpr(
        "*", bin_template.format("start", "end", reach=max_distance)
    )
    binned_mentions = mentions.selectExpr(
        "doc_id",
        "entity",
        "start AS first",
        "end AS last",
        bin_template.format(
            f"start - {max_distance}", f"end + {max_distance}", reach=max_distance
        ),
    )
    is_near = f"start - last <= {max_distance} AND first - end <= {max_distance}"
    return (
        binned_terms.join(
            binned_mentions.hint("shuffle_hash"), ["doc_id", "stretch"], "left"
        )
        .groupBy(*terms.columns)
        .agg(
            expr(f"collect_set(entity) FILTER (WHERE {is_near}) AS entities"),
            expr("count_if(start < last AND first < end) AS overlaps"),
        )
        .where("overlaps = 0")
        .drop("overlaps")
    )


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return the document frequency (`with_term`) of each term in the corpus."""
    terms = array_distinct(regexp_extract_all(lower("text"), lit(f"{LETTER}+"), 0))
    grouped = texts.select(explode(terms).alias("term")).groupBy("term")
    return grouped.agg(expr("count(*) AS with_term"))


def _find_disclosing_spans(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the spans of terms that meet the disclosure threshold, with their `replacement`."""
    entity_counts = materialize(
        mentions.groupBy("entity").agg(expr("count(DISTINCT doc_id) AS with_entity"))
    )
    # Materialize first, or Spark moves the join past the repartition and drops the repartition.
    candidates = (
        texts if policy.everywhere else materialize(filter_by_ids(texts, mentions))
    )
    candidates = candidates.repartition(
        estimate_num_shards(candidates, TEXT_BYTES_PER_SHARD), "doc_id"
    )
    terms = _extract_terms(candidates, mentions, policy.reach)
    if not policy.everywhere:
        has_nearby_entity = expr(
            "max(size(entities)) OVER (PARTITION BY doc_id, term) > 0"
        )
        terms = (
            terms.withColumn("meets", has_nearby_entity).where("meets").drop("meets")
        )
    with overridden(texts.sparkSession, COPARTITIONED_JOIN_SETTINGS):
        terms = materialize(terms)
    frequencies = materialize(_compute_document_frequencies(texts))

    cooccurrences = terms.selectExpr(
        "doc_id", "term", "explode(entities) AS entity"
    ).distinct()
    pair_counts = cooccurrences.groupBy("term", "entity").agg(
        expr("count(*) AS with_both")
    )
    pairs = lookup(
        lookup(pair_counts, entity_counts, "entity", "inner"), frequencies, "term"
    )
    # A stem occurs in at least as many documents as its most frequent term, which bounds its PMI.
    stem = substring("term", 1, policy.stem).alias("stem")
    stems = frequencies.groupBy(stem).agg(expr("max(with_term) AS with_stem"))
    num_docs = f"{texts.count()}D"
    threshold = f"ln({num_docs} / with_entity) / {policy.strictness}D"
    joint_count = f"IF(with_both = 1, {policy.lone_weight}D, with_both)"
    term_only_count = "greatest(with_term - with_both, 0)"
    pmi = f"ln({num_docs} / with_entity * ({joint_count} / ({joint_count} + {term_only_count})))"
    is_safe_stem = f"stem <> term AND ln({num_docs} / with_stem) < {threshold}"
    disclosing = (
        lookup(pairs.select("*", stem), stems, "stem")
        .where(f"{pmi} >= {threshold} AND {pmi} > 0")
        .selectExpr(
            "term", "entity", f"IF({is_safe_stem}, stem || '*', '') AS replacement"
        )
    )

    join_keys = ["term"] if policy.everywhere else ["doc_id", "term"]
    if not policy.everywhere:
        disclosing = lookup(cooccurrences, disclosing, ["term", "entity"], "inner")
    replacements = disclosing.groupBy(*join_keys).agg(
        expr("min(replacement) AS replacement")
    )
    return lookup(terms, replacements, join_keys, "inner").withColumn(
        "kind", lit("term")
    )


def find_sensitive_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return `spans` (`start`, `end`, `kind`, `replacement`) for each `doc_id` with sensitive text.

    Spans are sorted by start, then in SPAN_KINDS order, and spans of different kinds may overlap.
    `after` is the maximum end offset of all preceding spans. IP addresses with an octet over 255,
    card numbers that fail the Luhn check and phone numbers of invalid length are excluded.

    Null and empty texts have no spans, and long texts are searched in full. Duplicate texts count
    as separate documents, and a term exactly at the threshold is masked. Ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and an empty input produces an empty result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    columns = ("doc_id", "start", "end", "kind", "replacement")
    rank = array_position(lit(list(SPAN_KINDS)), col("kind"))
    span_window = Window.partitionBy("doc_id").orderBy("start", "rank")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with steps(docs.sparkSession) as persist:
        mentions = materialize(_find_entity_mentions(texts, policy))
        entity_spans = mentions.withColumn(
            "replacement", expr("'[' || upper(kind) || ']'")
        )
        term_spans = _find_disclosing_spans(texts, mentions, policy)
        span = "struct(start, rank, end, kind, replacement, after)"
        return persist(
            entity_spans.select(*columns)
            .union(term_spans.select(*columns))
            .withColumn("rank", rank)
            .withColumn("after", coalesce(max_prev_end, lit(0)))
            .groupBy("doc_id")
            .agg(expr(f"sort_array(collect_list({span})) AS spans"))
        )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact the spans from `find_sensitive_spans`, leaving other text and columns unchanged.

    An entity is replaced by its kind in brackets. Overlapping spans use the first one's replacement.
    """
    docs = deduplicate_by_id(docs)
    spans = find_sensitive_spans(docs, policy)
    # UTF-32 is fixed-width, so offsets resolve without scanning the text. Prepending a byte order
    # mark (BOM) preserves any BOM that the text itself has at the start of a slice.
    slice_sql = "decode(X'0000FEFF' || substring(wide, 4 * ({0}) + 1, 4 * ({1} - ({0}))), 'UTF-32')"
    last_end = "array_max(spans.end)"
    redacted = f"""transform(array(encode(make_valid_utf8(doc.text), 'UTF-32')), wide ->
        array_join(transform(
            filter(spans, span -> span.start >= span.after),
            span -> {slice_sql.format("span.after", "span.start")} || span.replacement
        ), '') || {slice_sql.format(last_end, "int(length(wide) / 4)")})[0]"""
    text = expr(f"IF(spans IS NULL, doc.text, {redacted})")
    joined = join_by_id(docs.select("doc_id", struct("*").alias("doc")), spans, "left")
    return joined.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
