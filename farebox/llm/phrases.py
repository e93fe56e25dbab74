"""Collocation mining: find phrases whose words occur together far more often than apart.

1. Texts are read once and tokenized into blocks, each with its own dictionary encoding.
2. Spark counts the words and assigns ids to the frequent ones, since only those can be part of a
   frequent phrase. The ids are joined back to the blocks, so vocabulary size is not limited.
3. Tasks count their n-grams in quotient filters, which are shuffled by shard and merged.
   A phrase takes one slot per filter regardless of its frequency.
4. The frequent n-grams are scored and ranked using joins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from farebox.llm.frames import steps, iter_text_blocks, to_utf8_bytes
from farebox.llm.quotient_filter import (
    KeyCounts,
    QuotientFilter,
    KeyLayout,
    merged,
    merge_in_batches,
)
from farebox.plans.joins import lookup
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import materialize, workspace
from farebox.session import overridden, get_shuffle_partitions
from farebox.tables import union_all

Batches = Iterable[pa.RecordBatch]

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
DELIMITER_TRANSLATION = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"." * len(PHRASE_DELIMITERS) + b" "
)
SCORE_SCALE = 1_000_000
BLOCKS_PER_TASK = 8

BLOCK_SCHEMA = "lang string, words array<binary>, counts array<bigint>, tokens binary"
FILTER_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("length", "shard", QuotientFilter._fields[0])]
    + [(name, pa.binary()) for name in QuotientFilter._fields[1:]]
)


@dataclass(frozen=True)
class MiningConfig:
    """Candidate thresholds and partition sizing for phrase mining.

    A candidate has 2 to `max_words` words and occurs at least `min_count` times. It is subsumed by
    any longer candidate that contains it and has at least `absorbed_percent` of its frequency.

    The other settings do not affect results. A block holds `block_bytes` of text, and a shard holds
    the n-grams of `shard_words` words. A filter is split at most 2 ** `fan_out_bits` ways per stage
    to keep filters well filled; higher shard counts use additional merge-and-split stages.
    """

    min_count: int = 10
    max_words: int = 3
    absorbed_percent: int = 50
    block_bytes: int = 8 << 20
    shard_words: int = 2 << 20
    fan_out_bits: int = 10

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.fan_out_bits < 1:
            raise ValueError(
                "phrases need two words, and filters must split at least two ways"
            )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _tokenize_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts into single-language blocks with distinct `words`, `counts` and `tokens`.

    A token is a 32-bit, 1-based index into `words`, or 0 for a phrase delimiter.
    """

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            by_language = defaultdict(list)
            for lang, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
                by_language[lang].append(text)
            for lang, texts in by_language.items():
                normalized = (
                    b".".join([b"", *texts])
                    .lower()
                    .translate(DELIMITER_TRANSLATION)
                    .replace(b".", b" . ")
                )
                words = pc.split_pattern(
                    pa.array([normalized], pa.large_binary()), " "
                ).flatten()
                encoded = words.filter(
                    pc.not_equal(pc.binary_length(words), 0)
                ).dictionary_encode()
                tokens = encoded.indices.to_numpy()
                columns = {
                    "lang": [lang],
                    "words": _to_single_list_array(
                        encoded.dictionary[1:].cast(pa.binary())
                    ),
                    "counts": _to_single_list_array(np.bincount(tokens)[1:]),
                    "tokens": [tokens.astype("<i4").tobytes()],
                }
                yield pa.record_batch(columns)

    texts = docs.select(expr("coalesce(string(lang), 'und') AS lang"), to_utf8_bytes())
    blocks = texts.mapInArrow(tokenize, BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _find_frequent_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent `word` per `lang`, with its frequency `f` and a 1-based `id`."""
    block_counts = blocks.selectExpr("lang", "inline(arrays_zip(words, counts))")
    words = block_counts.groupBy("lang", expr("words AS word")).agg(
        expr("sum(counts) AS f")
    )
    return assign_ids(
        materialize(words.where(f"f >= {min_count}")), ["word", "lang"], 1
    )


def _with_word_ids(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Return each block's `tokens` with its frequent words' local indices (`places`) and `ids`."""
    exploded = blocks.selectExpr("block", "lang", "posexplode(words) AS (place, word)")
    grouped = (
        lookup(exploded, words, ["word", "lang"], "inner")
        .repartition("block")
        .groupBy("block")
    )
    id_map = grouped.agg(expr("collect_list(struct(place + 1 AS place, id)) AS known"))
    id_map = materialize(
        id_map.selectExpr("block", "known.place AS places", "known.id AS ids")
    )
    num_tasks = max(
        id_map.count() // BLOCKS_PER_TASK, get_shuffle_partitions(blocks.sparkSession)
    )
    return (
        blocks.select("block", "tokens")
        .repartition(num_tasks, "block")
        .join(id_map, "block")
    )


def _extract_ngrams(ids: np.ndarray, layout: KeyLayout) -> KeyCounts:
    """Extract all n-grams of `layout.length` ids, skipping those that contain a 0."""
    num_windows = max(len(ids) - layout.length + 1, 0)
    columns = [ids[offset : offset + num_windows] for offset in range(layout.length)]
    is_valid = reduce(np.logical_and, columns)
    keys = layout.keys([column[is_valid] for column in columns])
    return KeyCounts(keys, np.ones(keys.shape[1], np.int64))


def _to_filter_batches(
    chunks: Iterable[KeyCounts], layout: KeyLayout, shard_bits: int
) -> Iterator[pa.RecordBatch]:
    for key_counts in merge_in_batches(chunks):
        filters = layout.filters(key_counts, shard_bits)
        rows = [
            (layout.length, shard, *shard_filter) for shard, shard_filter in filters
        ]
        yield pa.record_batch(list(zip(*rows)), FILTER_SCHEMA)


def _iter_shard_counts(
    batches: Batches, id_bits: int, shard_bits: int
) -> Iterator[tuple[KeyLayout, Iterator[KeyCounts]]]:
    """Yield the layout and lazily decoded filters per length and shard of a sorted partition."""
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for (length, shard), group in groupby(rows, itemgetter(0, 1)):
        layout = KeyLayout(length, id_bits)
        yield layout, (
            layout.counts(QuotientFilter(*row[2:]), shard, shard_bits) for row in group
        )


def _count_block_ngrams(
    blocks: DataFrame, config: MiningConfig, id_bits: int, shard_bits: int
) -> DataFrame:
    """Count each block's n-grams into sharded quotient filters."""

    def to_word_ids(
        tokens: pa.Scalar, indices: pa.ListScalar, word_ids: pa.ListScalar
    ) -> np.ndarray:
        tokens = np.frombuffer(tokens.as_buffer(), "<i4")
        ids = np.zeros(tokens.max() + 1, np.min_scalar_type(1 << id_bits))
        ids[indices.values.to_numpy()] = word_ids.values.to_numpy()
        return ids[tokens]

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = list(
                map(to_word_ids, batch["tokens"], batch["places"], batch["ids"])
            )
            for length in range(2, config.max_words + 1):
                layout = KeyLayout(length, id_bits)
                yield from _to_filter_batches(
                    (_extract_ngrams(ids, layout) for ids in sequences),
                    layout,
                    shard_bits,
                )

    return blocks.mapInArrow(count_ngrams, from_arrow_schema(FILTER_SCHEMA))


def _reshard_filters(
    filters: DataFrame, id_bits: int, source_bits: int, target_bits: int
) -> DataFrame:
    def split_filters(batches: Batches) -> Iterator[pa.RecordBatch]:
        for layout, chunks in _iter_shard_counts(batches, id_bits, source_bits):
            yield from _to_filter_batches(chunks, layout, target_bits)

    shuffled = filters.hint("rebalance", "length", "shard").sortWithinPartitions(
        "length", "shard"
    )
    return shuffled.mapInArrow(split_filters, filters.schema)


def _find_frequent_ngrams(
    blocks: DataFrame, words: DataFrame, config: MiningConfig
) -> DataFrame:
    """Return the word `ids` and frequency `f` of every candidate."""
    vocab_size, occurrences = words.selectExpr(
        "count(*)", "coalesce(sum(f), 0)"
    ).first()
    num_shards = max(
        occurrences // config.shard_words + 1,
        get_shuffle_partitions(words.sparkSession),
    )
    shard_bits = num_shards.bit_length()
    id_bits = max(vocab_size.bit_length(), math.ceil(shard_bits / 2))
    stage_bits = [
        *range(config.fan_out_bits, shard_bits, config.fan_out_bits),
        shard_bits,
    ]
    filters = _count_block_ngrams(
        _with_word_ids(blocks, words), config, id_bits, stage_bits[0]
    )
    for source_bits, target_bits in zip(stage_bits, stage_bits[1:]):
        filters = _reshard_filters(filters, id_bits, source_bits, target_bits)

    def emit_frequent_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for layout, chunks in _iter_shard_counts(batches, id_bits, shard_bits):
            keys, counts = reduce(lambda *pair: merged(pair), merge_in_batches(chunks))
            is_frequent = counts >= config.min_count
            ids = layout.ids(keys[:, is_frequent])
            offsets = np.arange(len(ids) + 1, dtype=np.int32) * layout.length
            columns = {
                "ids": pa.ListArray.from_arrays(offsets, ids.ravel()),
                "f": counts[is_frequent],
            }
            yield pa.record_batch(columns)

    shuffled = filters.repartition(num_shards, "length", "shard")
    sorted_filters = shuffled.sortWithinPartitions("length", "shard")
    return sorted_filters.mapInArrow(
        emit_frequent_ngrams, "ids array<bigint>, f bigint"
    )


def _compute_frequencies(
    docs: DataFrame, config: MiningConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the frequent words, the candidates, and the total word count `n` per `lang`."""
    with workspace(docs.sparkSession) as persist:
        blocks = _tokenize_blocks(docs, config.block_bytes)
        words = persist(_find_frequent_words(blocks, config.min_count))
        word_count = expr("sum(aggregate(counts, 0L, (n, count) -> n + count)) AS n")
        lang_totals = persist(blocks.groupBy("lang").agg(word_count))
        return words, persist(_find_frequent_ngrams(blocks, words, config)), lang_totals


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer one that has at least `percent` of their frequency.

    Checking one-word extensions is enough: if any longer candidate subsumes a phrase, so does a
    candidate with just one more word.
    """
    subphrase_expr = (
        "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids)))) AS ids"
    )
    subphrases = candidates.where("size(ids) > 2").selectExpr(subphrase_expr, "f")
    extension_counts = subphrases.groupBy("ids").agg(expr("max(f) AS longer"))
    joined = candidates.join(extension_counts, "ids", "left")
    return joined.where(f"(100BD * longer >= {percent}BD * f) IS NOT TRUE").drop(
        "longer"
    )


def _score_candidates(
    selected: DataFrame, candidates: DataFrame, words: DataFrame
) -> DataFrame:
    """Return `lang`, `a`, `l`, `r` and `score` for each selected phrase's lowest-scoring split."""
    frequencies = union_all(
        [candidates, words.selectExpr("array(id) AS ids", "f", "lang")]
    )
    splits = selected.selectExpr(
        "ids", "f AS a", "explode(sequence(1, size(ids) - 1)) AS k"
    )
    for side, part in (
        ("l", "slice(ids, 1, k)"),
        ("r", "slice(ids, k + 1, size(ids))"),
    ):
        parts = frequencies.selectExpr(
            "ids AS part", f"f AS {side}", f"lang AS {side}_lang"
        )
        splits = lookup(splits.withColumn("part", expr(part)), parts, "part", "inner")
    score = f"({SCORE_SCALE}BD * a * a) DIV (CAST(l AS decimal(19, 0)) * r)"
    min_split = expr(f"min(struct({score} AS score, k, l, r)) AS cut")
    scored = splits.groupBy("ids", "a").agg(min_split, expr("max(l_lang) AS lang"))
    return scored.select("ids", "lang", "a", "cut.l", "cut.r", "cut.score")


def _decode_phrases(df: DataFrame, words: DataFrame) -> DataFrame:
    """Replace each row's word `ids` with the corresponding `phrase` and `lang`."""
    other_columns = [name for name in df.columns if name != "lang"]
    exploded = df.selectExpr(*other_columns, "posexplode(ids) AS (place, id)")
    phrase = (
        "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS phrase"
    )
    joined = lookup(
        exploded, words.selectExpr("id", "lang", "string(word) AS word"), "id", "inner"
    )
    return joined.groupBy("lang", *other_columns).agg(expr(phrase)).drop("ids")


def _prefilter_top_k(scored: DataFrame, top_k: int) -> DataFrame:
    """Keep rows that could rank in their language's `top_k`, using a 400-bin score histogram."""
    scored = scored.withColumn("level", expr("int(20 * log2(score + 1))"))
    count_above = (
        "sum(count) OVER (PARTITION BY lang ORDER BY level DESC) - count AS better"
    )
    histogram = (
        scored.groupBy("lang", "level").count().selectExpr("lang", "level", count_above)
    )
    cutoffs = (
        histogram.where(f"better < {top_k}")
        .groupBy("lang")
        .agg(expr("min(level) AS floor"))
    )
    with_cutoffs = lookup(scored, materialize(cutoffs), "lang")
    return with_cutoffs.where("level >= floor").drop("level", "floor")


def count_phrases(docs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Return the `lang`, `phrase` and exact frequency `f` of every candidate, even if subsumed.

    Tokenization and edge cases are handled as in `find_collocations`.
    """
    with steps(docs.sparkSession) as persist:
        words, candidates, _ = _compute_frequencies(docs, config)
        return persist(_decode_phrases(candidates, words).select("lang", "phrase", "f"))


def find_collocations(
    docs: DataFrame, config: MiningConfig = MiningConfig(), top_k: int = 2000
) -> DataFrame:
    """Return the `top_k` non-subsumed candidates per language from documents (`text`, `lang`).

    ASCII letters are lowercased, and text is split on spaces, tabs and PHRASE_DELIMITERS. A phrase
    that occurs `a` times, including overlaps, can be split into two parts that occur `l` and `r`
    times. Its `score` is the exact minimum of floor(1000000 * a * a / (l * r)) over all splits, and
    the first split with that score is reported.
    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, the language's word count `n`, and `score`.
    Phrases are ranked by score, then by frequency, then in byte order.

    A null language is treated as "und", and null or empty texts contribute no words. Long texts are
    not truncated, and duplicate rows are each counted. Other columns are ignored. A language without
    candidates produces no rows, and an empty input produces an empty result.
    """
    # Let Spark keep only each task's top rows before ranking within a language.
    limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_k)}
    with steps(docs.sparkSession) as persist, overridden(docs.sparkSession, limit_conf):
        words, candidates, lang_totals = _compute_frequencies(docs, config)
        selected = _drop_subsumed_phrases(candidates, config.absorbed_percent)
        scored = materialize(_score_candidates(selected, candidates, words))
        rank = "bigint(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase))"
        ranked = _decode_phrases(_prefilter_top_k(scored, top_k), words).withColumn(
            "rank", expr(rank)
        )
        top_phrases = ranked.where(f"rank <= {top_k}").join(lang_totals, "lang")
        result = persist(
            top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )
    return result.orderBy("lang", "rank")
