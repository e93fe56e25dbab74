"""Corpus operators with default parameters, as functions of a SparkSession and a table directory.

The directory contains the Parquet tables `documents`, `pages`, `benchmark` and `conversations`.
`sql/` contains DuckDB reference queries for some operators, which the tests compare against.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    sha2,
    size,
    transform,
)

from farebox.llm import (
    bpe,
    chat,
    decontamination,
    extraction,
    jaccard,
    packing,
    phrases,
    privacy,
    quality,
    repeats,
    urls,
)
from farebox.llm.tokens import Tokenizer

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and whether it passes the filter."""
    return quality.evaluate_quality(read_table(spark, sf_dir, "documents"))


def disclosure_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII and disclosure term spans, formatted as kind:start:end.

    `base_sha256` is a hash of the identifier spans only.
    """
    docs = read_table(spark, sf_dir, "documents")
    ids = docs.where("doc_id IS NOT NULL").select("doc_id").distinct()
    spans = coalesce("spans", array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(selected: Column) -> Column:
        formatted = transform(
            selected, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return ids.join(privacy.find_sensitive_spans(docs), "doc_id", "left").select(
        "doc_id",
        *map(count_spans, privacy.IDENTIFIER_PATTERNS),
        sha2(format_spans(filter_spans(*privacy.IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        count_spans("term"),
    )


def parity_sketch_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = extraction.extract_text(read_table(spark, sf_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def maximal_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logged conversations that are not a prefix of another, formatted for training."""
    return chat.format_conversations(read_table(spark, sf_dir, "conversations"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, directly by a rule or through an alias."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.classify_urls(read_table(spark, sf_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings repeated anywhere in the corpus."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def conflict_free_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each chunk.

    Near duplicates never share a sequence. Texts without words have no near duplicates and
    conflict only if they are identical.
    """
    docs = read_table(spark, sf_dir, "documents")
    groups = jaccard.near_duplicate_groups(docs).where("n_shingles > 0")
    return packing.pack_documents(docs, Tokenizer(spark), groups=groups)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.Vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by cohesion."""
    return phrases.find_collocations(read_table(spark, sf_dir, "documents"))


def expected_sql() -> dict[str, str]:
    """Load the DuckDB reference queries, keyed by name. They expect the tables to exist as views."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (files(__package__) / "sql").iterdir()
    }
