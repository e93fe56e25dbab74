"""Detect and remove benchmark contamination in training documents.

The normalised word n-grams (sliding windows) of the benchmark items are broadcast as a hash index.
Every document n-gram is looked up in it, and each hit is verified against the actual words.
Benchmarks too large for one broadcast are sharded over several scans that write only their hits.
The final scan merges those in, shuffling only the documents that may have earlier hits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from farebox.llm.frames import giving_memory_back, lower_ascii, to_utf8_bytes
from farebox.llm.texts import Words, iter_block_slices, find
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.plans.sieves import BloomFilter
from farebox.tables import union_all

# After ASCII lowercasing, words consist of a-z, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Memory overhead per index entry in bytes, excluding the n-gram text and item id.
ENTRY_OVERHEAD = 250
# Number of leading hash bits that index the prefilter table, which rules out most n-grams.
PREFILTER_BITS = 22

SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "hit_words": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)
# Schema and join key of the hits passed between scans.
HITS_TYPE = pa.struct(
    [SCAN_RESULT_TYPE.field("items"), SCAN_RESULT_TYPE.field("hit_words")]
)
TEXT_DIGEST = "sha2(coalesce(doc.text, ''), 256) AS digest"


def build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return distinct (`words`, `item`) pairs, where `words` is a space-joined n-gram.

    An item with fewer than `size` words produces a single, shorter n-gram.
    """
    words = regexp_extract_all(lower_ascii("text"), lit(WORD), 0).alias("words")
    ngrams_expr = f"""transform(sequence(1, greatest(size(words) - {size - 1}, 1)),
        first -> array_join(transform(sequence(first, first + {size - 1}),
            place -> get(words, place - 1)), ' '))"""
    items = benchmark.select(expr("coalesce(string(item_id), '') AS item"), words)
    ngrams = items.where("size(words) > 0").selectExpr(
        f"explode({ngrams_expr}) AS words", "item"
    )
    return ngrams.distinct()


def _build_window_index(ngrams: Iterable[tuple[str, str]]) -> tuple[dict, dict]:
    """Build two mappings: n-gram to item ids, and length in words to sorted n-gram hashes."""
    items = defaultdict(list)
    by_length = defaultdict(list)
    for ngram, item in ngrams:
        items[ngram.encode()].append(item)
    for ngram in items:
        by_length[ngram.count(b" ") + 1].append(ngram)
    hashes = {
        length: np.sort(
            np.concatenate(
                [
                    Words(group[rows]).windows(length)[1]
                    for rows in iter_block_slices(group)
                ]
            )
        )
        for length, group in by_length.items()
    }
    return dict(items), hashes


class _WindowScanner:
    """Matches document n-grams against one hash index."""

    def __init__(self, items: dict[bytes, list[str]], hashes: dict[int, np.ndarray]):
        self._items, self._hashes = items, hashes
        self._screen = np.zeros(1 << PREFILTER_BITS, bool)
        for indexed_hashes in hashes.values():
            self._screen[indexed_hashes >> 64 - PREFILTER_BITS] = True

    def _hits(self, words: Words) -> Iterator[tuple[int, int, bytes]]:
        """Yield (word position, length, n-gram) for each occurrence of an indexed n-gram."""
        for length, indexed_hashes in self._hashes.items():
            positions, hashes = words.windows(length)
            is_candidate = self._screen[(hashes >> 64 - PREFILTER_BITS).view(np.int64)]
            matches, _ = find(indexed_hashes, hashes[is_candidate])
            for pos in positions[is_candidate][matches].tolist():
                spans = zip(words.starts[pos : pos + length], words.ends[pos:])
                ngram = b" ".join([words.data[start:end] for start, end in spans])
                if ngram in self._items:
                    yield pos, length, ngram

    def findings(
        self, texts: list[bytes], prior_hits: list[dict | None]
    ) -> Iterator[dict]:
        """Yield a scan result for each text, merged with its hits from other index shards."""
        words = Words(texts, SEPARATORS, lower=True)
        is_hit = np.zeros(len(words.hashes), bool)
        ngrams = defaultdict(set)
        for pos, length, ngram in self._hits(words):
            is_hit[pos : pos + length] = True
            ngrams[words.owners[pos]].add(ngram)

        for row, (n_words, prior) in enumerate(zip(words.counts.tolist(), prior_hits)):
            prior = prior or {
                "n_words": n_words,
                "n_hit": 0,
                "items": [],
                "hit_words": [],
            }
            if row not in ngrams and not prior["hit_words"]:
                yield prior
                continue
            word_offset = words.bounds[row]
            hit_mask = is_hit[word_offset : word_offset + n_words]
            for span in prior["hit_words"]:
                hit_mask[span["start"] : span["end"]] = True
            edges = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            clean_starts = [
                0,
                *(words.ends[word_offset + ends - 1] - words.offsets[row]),
            ]
            clean_ends = [
                *(words.starts[word_offset + starts] - words.offsets[row]),
                None,
            ]
            yield {
                "n_words": n_words,
                "n_hit": int(hit_mask.sum()),
                "items": sorted(
                    set(prior["items"]).union(*map(self._items.get, ngrams[row]))
                ),
                "hit_words": [
                    {"start": start, "end": end} for start, end in zip(starts, ends)
                ],
                "remainder": b"".join(
                    texts[row][start:end]
                    for start, end in zip(clean_starts, clean_ends)
                ),
            }


def _scan_documents(df: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    """Scan each `doc` against the index and return its `finding`, merged with `earlier` hits."""

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    @giving_memory_back
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = _WindowScanner(*broadcast_index.value)
        for texts, prior_hits in batches:
            texts, prior_hits = texts.to_pylist(), prior_hits.to_pylist()
            results = (
                scanner.findings(texts[rows], prior_hits[rows])
                for rows in iter_block_slices(texts)
            )
            yield pa.array(
                [result for block in results for result in block], SCAN_RESULT_TYPE
            )

    return df.select("doc", scan(to_utf8_bytes("doc.text"), "earlier").alias("finding"))


def _join_previous_hits(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge prior hits (one row per text and scan) and join them on text digest as `earlier`."""
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in HITS_TYPE.names)
    merged = materialize(
        hits.groupBy("digest").agg(struct(*agg_exprs).alias("earlier"))
    )
    with_digest = df.selectExpr("*", TEXT_DIGEST)
    candidates, unmatched = BloomFilter(merged.select("digest")).part(
        with_digest, ["digest"]
    )
    return lookup(candidates.drop("earlier"), merged, "digest").unionByName(unmatched)


def _with_scan_results(
    docs: DataFrame, benchmark: DataFrame, size: int, max_bytes: int
) -> DataFrame:
    """Return each row as `doc` with its `finding`, sharding the index if it exceeds `max_bytes`."""
    ngrams = materialize(build_benchmark_windows(benchmark, size))
    index_bytes = F.sum(octet_length("words") + octet_length("item") + ENTRY_OVERHEAD)
    n_shards = math.ceil((ngrams.select(index_bytes).first()[0] or 1) / max_bytes)
    null_hits = lit(None).cast(from_arrow_type(HITS_TYPE))
    df = docs.select(struct("*").alias("doc"), null_hits.alias("earlier"))

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard = ngrams.where(pmod(xxhash64("words", "item"), n_shards) == shard_id)
        return docs.sparkSession.sparkContext.broadcast(
            _build_window_index(shard.collect())
        )

    hits = []
    for broadcast_index in map(broadcast_shard, range(1, n_shards)):
        matched = _scan_documents(df, broadcast_index).where("finding.n_hit > 0")
        shard_hits = matched.selectExpr(
            TEXT_DIGEST, "finding.items", "finding.hit_words"
        )
        hits.append(materialize(shard_hits.distinct()))
        broadcast_index.destroy()
    return _scan_documents(
        _join_previous_hits(df, union_all(hits)) if hits else df, broadcast_shard(0)
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Find n-gram overlaps between each document and the benchmark items (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by a matching n-gram), the
    sorted matching `items`, the `hit_words` spans (`start`, exclusive `end`) and, for texts with
    hits, the `remainder` after removing those spans.

    Null texts have no words, and items without words match nothing. A null item id becomes "", and
    rows that share an item id are treated as one item. Every document row gets its own result, even
    if its id is null or duplicated, and texts are never truncated. Other columns are ignored, and
    either input may be empty.
    """
    scanned = _with_scan_results(
        docs.select("doc_id", "text"), benchmark, window, max_broadcast_bytes
    )
    scanned = scanned.select("doc.doc_id", "finding.*")
    return scanned.withColumn("remainder", col("remainder").cast("string"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove the contaminated "documents" or "spans", as detected by `find_overlaps`."""
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    scanned = _with_scan_results(docs, benchmark, window, max_broadcast_bytes)
    if remove == "documents":
        return scanned.where("finding.n_hit = 0").select("doc.*")
    clean_text = expr("coalesce(string(finding.remainder), doc.text)")
    return scanned.select(col("doc").withField("text", clean_text).alias("doc")).select(
        "doc.*"
    )
