"""A word bigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model grows with the corpus, so it is never collected or broadcast. Each word is a 32-bit hash,
and a bigram key concatenates two of them. Bigrams are stored as sorted arrays in the cells of a
square grid, partitioned into rows by the first word and into columns by the second. A cell
therefore needs only one row's contexts and one column's words to score its bigrams, and a frequent
word is spread over a whole row or column. Texts are scored by shuffling their bigrams to the cells.

Singleton counts are not stored. This is lossless for the training texts, where any missing entry
must have occurred exactly once. For other texts it amounts to pruning singletons from the model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farebox.llm import parcels
from farebox.llm.frames import (
    giving_memory_back,
    estimate_num_shards,
    steps,
    to_utf8_bytes,
)
from farebox.llm.parcels import (
    Batches,
    Columns,
    shuffle_by_shard,
    partition_entries,
    iter_shards,
    hash_to_partition,
)
from farebox.llm.texts import Words, iter_text_blocks, find, mix64, find_run_starts
from farebox.plans.scratch import materialize
from farebox.tables import union_all

TEXT_BYTES_PER_CELL = 16 << 20
# Sentinel word that marks the start and end of a text.
BOUNDARY = 0
# Costs are integer multiples of 1 / COST_UNIT nats, so totals do not depend on summation order.
COST_UNIT = 1 << 20
# Bigrams with more than 1 / MAX_COMMON_PAIRS of all occurrences are scored map-side.
# There are at most MAX_COMMON_PAIRS of them, which bounds their broadcast at 24 MB.
MAX_COMMON_PAIRS = 1 << 20
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Per query id (`asker`): the cost of its bigrams and the continuation cost of their second words.
COST_COLUMNS = ["asker", "cost", "word_cost"]
COST_SCHEMA = ", ".join(f"{name} bigint" for name in COST_COLUMNS)
COUNT_STATS_COLUMNS = ("types", "total", "n1", "n2", "n3", "n4")
PACKED_COUNTS_SCHEMA = ", ".join(
    [parcels.PACKED_BLOCK_SCHEMA, *(f"{name} bigint" for name in COUNT_STATS_COLUMNS)]
)


@dataclass(frozen=True)
class CountStats:
    """Statistics for one n-gram order: distinct n-grams, total count and counts of counts 1-4."""

    types: int
    total: int
    n1: int
    n2: int
    n3: int
    n4: int

    def discounts(self, pruned: bool) -> np.ndarray:
        """Return discounts for counts of 0, 1, 2 and 3+. Pruning discounts singletons fully."""
        selected = FALLBACK_DISCOUNTS
        count_freqs = (self.n1, self.n2, self.n3, self.n4)
        if all(count_freqs):
            ratio = self.n1 / (self.n1 + 2 * self.n2)
            estimated = [
                k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimated) > 0:
                selected = (0.0, *estimated)
        return np.array([0.0, 1.0 if pruned else selected[1], *selected[2:]])


@dataclass(frozen=True)
class KneserNeyModel:
    """Tables of packed sorted arrays, plus the count statistics used to estimate discounts.

    `pairs` holds each cell's bigrams and their counts. `contexts` holds each row's first words,
    their counts, and how many words follow them once, twice and more often. `words` holds each
    column's second words and their continuation counts (the number of distinct preceding words).
    """

    side: int
    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    pair_tally: CountStats
    word_tally: CountStats


@dataclass(frozen=True)
class _CorpusPass:
    """One of several passes over the corpus, each covering a subset of the grid cells."""

    side: int
    index: int = 0
    passes: int = 1

    def cell_of(self, keys: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return hash_to_partition(keys, self.side) * np.uint64(
            self.side
        ) + hash_to_partition(keys << 32, self.side)

    def pairs_in(self, batches: Batches) -> Iterator[Columns]:
        """Yield the key and `doc_id` of each bigram that belongs to this pass's cells."""
        for doc_ids, texts in iter_text_blocks(batches):
            words = Words(texts)
            non_empty = np.flatnonzero(words.counts)
            word_ids = np.maximum(words.hashes >> 32, BOUNDARY + 1)
            second_words = np.insert(word_ids, words.bounds[non_empty + 1], BOUNDARY)
            keys = np.roll(second_words, 1) << 32 | second_words
            in_pass = np.flatnonzero(
                self.cell_of(keys).astype(np.uint32) % self.passes == self.index
            )
            yield keys[in_pass], np.repeat(
                doc_ids[non_empty], words.counts[non_empty] + 1
            )[in_pass]

    def deal(
        self, df: DataFrame, produce: Callable[[Batches], Iterable[Columns]]
    ) -> DataFrame:
        return partition_entries(df, produce, self.cell_of, self.side**2)


def train(docs: DataFrame, passes: int = 2) -> KneserNeyModel:
    """Train the model by counting the bigrams in every `text`. Null texts count as empty.

    `passes` sets how many scans of the corpus are used to fill the cells. More passes take more
    time and less scratch disk, and produce the same model.
    """
    texts = docs.select("doc_id", to_utf8_bytes())
    grid_size = math.isqrt(estimate_num_shards(texts, TEXT_BYTES_PER_CELL) - 1) + 1

    def partition_by_word(word_ids: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return hash_to_partition(word_ids << 32, grid_size)

    def count_contexts(batches: Batches) -> Iterator[Columns]:
        for keys, counts in parcels.opened(batches):
            yield parcels.sum_by_key(
                keys >> 32, counts, counts == 1, counts == 2, counts > 2
            )

    def count_continuations(batches: Batches) -> Iterator[Columns]:
        for keys, _ in parcels.opened(batches):
            yield _count_keys(keys << 32 >> 32)

    with steps(docs.sparkSession) as checkpoint:
        corpus_passes = (
            _CorpusPass(grid_size, index, passes) for index in range(passes)
        )
        pair_counts = union_all(
            materialize(_count_pairs(texts, corpus_pass))
            for corpus_pass in corpus_passes
        )
        pairs = checkpoint(_merge_partial_counts(pair_counts, least=2))
        contexts, words = (
            checkpoint(
                _merge_partial_counts(
                    shuffle_by_shard(
                        partition_entries(
                            pair_counts, count_fn, partition_by_word, grid_size
                        )
                    ),
                    least=2,
                )
            )
            for count_fn in (count_contexts, count_continuations)
        )
    return KneserNeyModel(
        grid_size,
        pairs,
        contexts,
        words,
        _collect_count_stats(pairs),
        _collect_count_stats(words),
    )


def _count_keys(keys: np.ndarray) -> Columns:
    keys = np.sort(keys)
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _count_pairs(texts: DataFrame, corpus_pass: _CorpusPass) -> DataFrame:
    def iter_partial_counts(batches: Batches) -> Iterator[Columns]:
        key_chunks = ((keys,) for keys, _ in corpus_pass.pairs_in(batches))
        for (keys,) in parcels.concat_chunks(key_chunks):
            yield _count_keys(keys)

    return _merge_partial_counts(
        shuffle_by_shard(corpus_pass.deal(texts, iter_partial_counts)), least=1
    )


def _merge_partial_counts(partial_counts: DataFrame, least: int) -> DataFrame:
    """Sum each shard's partial counts into sorted arrays, dropping counts below `least`.

    The count statistics include the dropped entries.
    """

    @giving_memory_back
    def sum_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, chunks in iter_shards(batches):
            columns = parcels.sum_chunks_by_key(chunks)
            counts = columns[1]
            packed = parcels.pack(*(column[counts >= least] for column in columns))
            row = parcels.to_record_batch([shard], [packed])
            stats = (
                len(counts),
                counts.sum(),
                *(np.sum(counts == k) for k in (1, 2, 3, 4)),
            )
            for name, value in zip(COUNT_STATS_COLUMNS, stats):
                row = row.append_column(name, pa.array([int(value)], pa.int64()))
            yield row

    return partial_counts.mapInArrow(sum_counts, PACKED_COUNTS_SCHEMA)


def _collect_count_stats(packed_counts: DataFrame) -> CountStats:
    return CountStats(
        *packed_counts.selectExpr(
            *(f"coalesce(sum({name}), 0)" for name in COUNT_STATS_COLUMNS)
        ).first()
    )


def _lookup_values(
    arrays: Columns, keys: np.ndarray, defaults: Sequence[int]
) -> list[np.ndarray]:
    """Look up the values for `keys` in sorted arrays, using `defaults` for missing keys."""
    found, indices = find(arrays[0], keys)
    values = [np.full(len(keys), default, np.int64) for default in defaults]
    for value, column in zip(values, arrays[1:]):
        value[found] = column[indices]
    return values


@dataclass(frozen=True)
class _Smoothing:
    """Converts a cell's counts into smoothed costs (negative log probabilities).

    `own` is the leave-one-out count: 1 when scoring the training texts, otherwise 0.
    """

    pair_tally: CountStats
    word_tally: CountStats
    own: int

    def costs(
        self, keys: np.ndarray, pairs: Columns, contexts: Columns, words: Columns
    ) -> Columns:
        held_out = self.own
        (count,) = _lookup_values(pairs, keys, [held_out])
        total, *follower_counts = _lookup_values(
            contexts, keys >> 32, [held_out, held_out, 0, 0]
        )
        (continuation_counts,) = _lookup_values(words, keys << 32 >> 32, [held_out])

        discounts = self.pair_tally.discounts(pruned=not held_out)
        discount = discounts[np.minimum(count - held_out, 3)]
        backoff_mass = sum(d * n for d, n in zip(discounts[1:], follower_counts))
        backoff_mass += discount - discounts[np.minimum(count, 3)]
        lower_order = self._continuation(continuation_counts - held_out * (count == 1))
        interpolated = (
            count - held_out - discount + backoff_mass * lower_order
        ) / np.maximum(total - held_out, 1)
        probs = np.where(total > held_out, interpolated, lower_order), lower_order
        return [np.rint(-np.log(prob) * COST_UNIT).astype(np.int64) for prob in probs]

    def _continuation(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return continuation probabilities. Unknown words share one extra vocabulary entry."""
        stats = self.word_tally
        if not stats.total:
            return np.ones(len(continuation_counts))
        discounts = stats.discounts(pruned=not self.own)
        backoff_mass = discounts[1:] @ [
            stats.n1,
            stats.n2,
            stats.types - stats.n1 - stats.n2,
        ]
        discounted_counts = (
            continuation_counts - discounts[np.minimum(continuation_counts, 3)]
        )
        return (discounted_counts + backoff_mass / (stats.types + 1)) / stats.total


def _query_costs(
    model: KneserNeyModel,
    smoothing: _Smoothing,
    corpus_pass: _CorpusPass,
    queries: DataFrame,
) -> DataFrame:
    """Return total costs per query id (`asker`), given packed bigram keys and query ids."""
    grid_size = model.side
    replicate_expr = f"explode(sequence(0, {grid_size - 1})) AS other"
    parts = (
        model.pairs.select("shard", "parcel"),
        model.contexts.selectExpr("*", replicate_expr).selectExpr(
            f"shard * {grid_size} + other", "parcel"
        ),
        model.words.selectExpr("*", replicate_expr).selectExpr(
            f"other * {grid_size} + shard", "parcel"
        ),
        queries,
    )
    cells = union_all(
        df.toDF("shard", "parcel").withColumn("part", lit(part_index))
        for part_index, df in enumerate(parts)
    ).where(f"shard % {corpus_pass.passes} = {corpus_pass.index}")
    # Encode the part index in the shard id so that each part arrives as its own group, in order.
    grouped = shuffle_by_shard(cells, "part").selectExpr(
        "shard * 4 + part AS shard", "parcel"
    )

    def score_queries(batches: Batches) -> Iterator[Columns]:
        current_cell, arrays = None, []
        for group_id, chunks in iter_shards(batches):
            cell, part = divmod(group_id, 4)
            if cell != current_cell:
                current_cell = cell
                arrays = [[np.empty(0, np.uint64)]] * 3
            if part < 3:
                (arrays[part],) = chunks
            else:
                for keys, query_ids in parcels.concat_chunks(
                    chunks, parcels.BLOCK_ENTRIES // 16
                ):
                    yield parcels.sum_by_key(query_ids, *smoothing.costs(keys, *arrays))

    @giving_memory_back
    def sum_costs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, chunks in iter_shards(batches):
            sums = [
                column.view(np.int64) for column in parcels.sum_chunks_by_key(chunks)
            ]
            yield pa.record_batch(sums, COST_COLUMNS)

    partial_costs = partition_entries(
        grouped,
        score_queries,
        lambda query_ids, *_: hash_to_partition(mix64(query_ids), grid_size**2),
        grid_size**2,
    )
    return shuffle_by_shard(partial_costs).mapInArrow(sum_costs, COST_SCHEMA)


def _compute_common_pair_costs(model: KneserNeyModel, smoothing: _Smoothing) -> Columns:
    """Return sorted keys and costs for the most frequent bigrams (at most MAX_COMMON_PAIRS)."""
    threshold = model.pair_tally.total // MAX_COMMON_PAIRS
    full_pass = _CorpusPass(model.side)

    def iter_common_pairs(batches: Batches) -> Iterator[Columns]:
        for keys, counts in parcels.opened(batches):
            yield [keys[counts > threshold]] * 2

    cost_table = _query_costs(
        model, smoothing, full_pass, full_pass.deal(model.pairs, iter_common_pairs)
    ).toArrow()
    keys, *costs = (column.to_numpy() for column in cost_table.columns)
    return parcels.sort_by_key(keys.view(np.uint64), *costs)


def compute_text_costs(
    model: KneserNeyModel, docs: DataFrame, counted: bool, passes: int = 2
) -> DataFrame:
    """Return the negative log probability (`nats`) for each `doc_id` that has words.

    The score includes the end-of-text marker. `word_nats` is the same score under the lower-order
    model alone. That model counts the distinct contexts of each word, so duplicating a text does
    not increase its probability.

    Set `counted` when scoring the training texts. Each bigram is then scored leave-one-out, so
    that gibberish does not score well merely because the model was trained on it.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", to_utf8_bytes())
    smoothing = _Smoothing(model.pair_tally, model.word_tally, int(counted))

    with steps(spark) as checkpoint:
        common_costs = spark.sparkContext.broadcast(
            _compute_common_pair_costs(model, smoothing)
        )

        def score_common_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
            for keys, doc_ids in _CorpusPass(1).pairs_in(batches):
                found, indices = find(common_costs.value[0], keys)
                sums = parcels.sum_by_key(
                    doc_ids[found],
                    *(costs[indices] for costs in common_costs.value[1:]),
                )
                yield pa.record_batch(
                    [column.view(np.int64) for column in sums], COST_COLUMNS
                )

        def score_rare_pairs(corpus_pass: _CorpusPass) -> DataFrame:
            def iter_rare_pairs(batches: Batches) -> Iterator[Columns]:
                for keys, doc_ids in corpus_pass.pairs_in(batches):
                    found, _ = find(common_costs.value[0], keys)
                    yield keys[~found], doc_ids[~found]

            return materialize(
                _query_costs(
                    model,
                    smoothing,
                    corpus_pass,
                    corpus_pass.deal(texts, iter_rare_pairs),
                )
            )

        costs = [
            score_rare_pairs(_CorpusPass(model.side, index, passes))
            for index in range(passes)
        ]
        costs.append(texts.mapInArrow(score_common_pairs, COST_SCHEMA))
        totals = union_all(costs).groupBy(col("asker").alias("doc_id"))
        totals = totals.agg(*(F.sum(name) / COST_UNIT for name in COST_COLUMNS[1:]))
        doc_costs = checkpoint(totals.toDF("doc_id", "nats", "word_nats"))
    common_costs.unpersist()
    return doc_costs
