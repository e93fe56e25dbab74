"""Exact Jaccard similarity join on word shingles, using parity sketches.

A sketch is an array of blocks, and each shingle's hash is XORed into one of them. Shingles that two
documents share cancel out, so the Hamming distance of their sketches, in blocks or in bits, is at
most the size of their symmetric difference, which the threshold limits to some k. By the
pigeonhole principle, two similar documents agree on at least one of any k + 1 blocks.

1. Banding: documents of similar size form a band and get sketches of the same length.
2. Prefix filtering: each document joins on its k + 1 rarest blocks, so common passages produce few
   candidates. Documents that share a block form a bucket, and identical buckets are deduplicated.
3. Hamming filtering: candidates must pass the distance bounds of two sketches in which each shingle
   flips one bit: a short one, and then one that grows with the band.
4. Verification: the remaining pairs are compared on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from farebox.llm.frames import (
    freeze_imports,
    giving_memory_back,
    deduplicate_by_id,
    steps,
    to_utf8_bytes,
    filter_by_ids,
    exclude_ids,
)
from farebox.llm.parcels import (
    Batches,
    Columns,
    shuffle_by_hash,
    shuffle_by_shard,
    partition_entries,
    iter_shards,
    concat_chunks,
    argsort_hashes,
    hash_to_partition,
    iter_duplicate_key_entries,
)
from farebox.llm.texts import Words, iter_text_blocks, mix64, find_run_starts
from farebox.plans.graphs import connected_components
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize, workspace
from farebox.session import get_shuffle_partitions

SHINGLES_PER_SHARD = 1 << 20
# Number of sketch blocks sorted at a time. A task holds several copies in addition to its texts.
BLOCKS_PER_SORT = 1 << 18
# Key bits that identify a block within a shard. About one in 4,000 blocks collides with another,
# which can only add a false-positive candidate.
KEY_BITS_PER_SHARD = 32
# A band covers the set sizes of one bit length, so there are fewer bands than this.
MAX_BANDS = 64
# Sentinel frequency for a block that is too common to be counted in one shard.
UNCOUNTED = 0
# Length of the short parity sketch, in 64-bit words.
PARITY_WORDS = 16
# The long sketch has 2 ** (band + LONG_PARITY_SHIFT) bits, so few differing shingles cancel out.
LONG_PARITY_SHIFT = 3
# Approximate maximum number of bucket members per comparison chunk.
CHUNK_MEMBERS = 256
# Up to this many unresolved pairs per bucket member, comparing them is cheaper than new pivots.
FEW_PAIRS_PER_MEMBER = 4


def _find_runs_within_bounds(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts of equal-value runs, split at `bounds`, and the run count before each bound."""
    is_run_start = np.zeros(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:-1])
    is_run_start[bounds] = True
    starts = np.flatnonzero(is_run_start[:-1])
    return starts, np.searchsorted(starts, bounds)


def _row_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. The columns must not be empty."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.append(True, changes))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: documents match if their Jaccard similarity is at least `percent`%.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace and ASCII-lowercased.
    A shorter text is a single shingle. Null or blank texts have no shingles and never match.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be over 50 percent"
            )

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words(texts, lower=True)
        window_starts, hashes = words.windows(self.shingle_words)
        bounds = np.searchsorted(window_starts, words.bounds)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct_indices, bounds = _find_runs_within_bounds(hashes, bounds)
        hashes = hashes.take(distinct_indices)
        sets = [hashes[start:end] for start, end in pairwise(bounds.tolist())]
        for text_index in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            sets[text_index] = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes)], np.uint64
            )
        return sets

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (band, maximum symmetric difference) for each band in which a set may match.

        Two sets are compared in the band of the smaller one.
        """
        own_band = size.bit_length()
        max_diff_percent = 100 - self.percent
        yield own_band, size * max_diff_percent // self.percent
        for band in range(math.ceil(size * self.percent / 100).bit_length(), own_band):
            yield band, (size + (1 << band)) * max_diff_percent // (100 + self.percent)

    def filled_blocks(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the values of the non-empty blocks in a set's sketch.

        Empty blocks would match between unrelated sets. They are not needed, because the sketch is
        long enough to fill about 1.5 times as many blocks as two similar sets can differ in.
        """
        return self.sketches([shingles], [band])[0]

    def sketches(
        self, sets: Sequence[np.ndarray], bands: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated `filled_blocks` of each set in its band, and per-set counts."""
        sizes = list(map(len, sets))
        shingles = np.concatenate(sets)
        lengths = 64 + (3 * (100 - self.percent) << np.array(bands)) // (
            4 * self.percent - 200
        )
        block_indices = hash_to_partition(
            shingles, np.repeat(lengths.astype(np.uint64), sizes)
        )
        starts, bounds = _find_runs_within_bounds(block_indices, np.cumsum([0, *sizes]))
        # XORing the suffix XORs at consecutive block starts leaves only one block's shingles.
        suffix_xors = np.bitwise_xor.accumulate(shingles[::-1])[::-1][starts]
        return suffix_xors ^ np.append(suffix_xors[1:], np.uint64(0)), np.diff(bounds)


def parity_bits(shingles: np.ndarray, bits: int = 64 * PARITY_WORDS) -> np.ndarray:
    """Build a parity sketch of length `bits` in which each shingle flips one bit."""
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.intp), minlength=bits)
    return np.packbits(flips & 1).view(np.int64)


def long_parity(shingles: np.ndarray) -> bytes:
    """Return a `parity_bits` sketch sized for the set's band, as bytes."""
    bits = max(1 << len(shingles).bit_length() + LONG_PARITY_SHIFT, 64)
    return parity_bits(shingles, bits).tobytes()


def long_distance(left: bytes, right: bytes) -> int:
    """Return the Hamming distance of two long sketches after XOR-folding them to equal length."""
    shorter, longer = (
        np.frombuffer(sketch, np.uint64) for sketch in sorted((left, right), key=len)
    )
    folded = np.bitwise_xor.reduce(longer.reshape(-1, len(shorter)))
    return int(np.bitwise_count(shorter ^ folded).sum())


def common_shingles(left: bytes, right: bytes) -> int:
    """Return the intersection size of two sets, each serialized as sorted uint64 hashes."""
    merged = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def _group_identical_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and the smallest id with the same non-empty set."""

    @giving_memory_back
    def fingerprint_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, text_block in iter_text_blocks(batches):
            sets = similarity.sets(text_block)
            columns = [
                ids,
                list(map(len, sets)),
                list(map(xxhash.xxh3_128_digest, sets)),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest"])
        freeze_imports()

    schema = "doc_id bigint, n_shingles bigint, digest binary"
    fingerprints = materialize(texts.mapInArrow(fingerprint_sets, schema))
    by_digest = fingerprints.where("n_shingles > 0").groupBy("digest")
    duplicate_groups = by_digest.agg(F.min("doc_id").alias("first")).where(
        count("*") > 1
    )
    return lookup(fingerprints, duplicate_groups, "digest").selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS representative"
    )


def _iter_shared_blocks(batches: Batches) -> Iterator[Columns]:
    """Yield document id, sketch, frequency and bucket columns for blocks in multiple sketches.

    A bucket id is a hash of the sketches that contain the block, so hundreds of blocks shared by
    the same few near-duplicates map to one bucket. An uncounted block gets its own bucket.
    """
    for (keys, ids, sketches), is_spread in iter_duplicate_key_entries(batches):
        starts = find_run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        is_common = np.logical_or.reduceat(is_spread, starts)
        membership_hashes = np.add.reduceat(mix64(mix64(ids) + sketches), starts)
        buckets = np.where(is_common, keys[starts], membership_hashes)
        counts = np.where(is_common, UNCOUNTED, sizes)
        yield ids, sketches, counts.repeat(sizes), buckets.repeat(sizes)


def _select_prefix_blocks(*held: np.ndarray) -> list[np.ndarray]:
    """Return the document id, sketch and bucket of the blocks needed for prefix filtering.

    `held` must contain all `_iter_shared_blocks` rows for its documents. Each sketch drops its
    uncounted blocks first, then the most frequent ones. If it cannot drop all uncounted blocks, it
    keeps them all. Only their rows retain a drop budget for later pruning.
    """
    ids, sketches, _, buckets = held
    order, _ = argsort_hashes(mix64(mix64(ids) + sketches) ^ buckets)
    held = [column.take(order).view(np.int64) for column in held]
    starts = _row_run_starts(*held)
    ids, sketches, counts, buckets = (column[starts] for column in held)
    weights = np.diff(starts, append=len(order))

    order = np.lexsort((buckets, -counts, counts != UNCOUNTED, sketches, ids))
    ids, sketches, buckets, weights = (
        column[order] for column in (ids, sketches, buckets, weights)
    )
    is_common, starts = counts[order] == UNCOUNTED, _row_run_starts(ids, sketches)
    sizes = np.diff(starts, append=len(ids))
    cumulative_weights = np.cumsum(weights)
    drop_budget, bands = np.divmod(sketches, MAX_BANDS)
    keep_mask = (
        cumulative_weights - (cumulative_weights - weights)[starts].repeat(sizes)
        > drop_budget
    )
    keep_mask |= (
        np.add.reduceat(weights * is_common, starts).repeat(sizes) > drop_budget
    )
    repeats = keep_mask * np.where(is_common, weights, 1)
    return [
        column.repeat(repeats)
        for column in (ids, np.where(is_common, sketches, bands), buckets)
    ]


def _find_rarest_blocks(
    texts: DataFrame, similarity: SimilarityConfig, num_shards: int
) -> DataFrame:
    """Return (`bucket`, `doc_id`) for the shared blocks among each sketch's k + 1 rarest."""
    surplus_bits = np.uint64(max(64 - num_shards.bit_length() - KEY_BITS_PER_SHARD, 0))

    def iter_sketch_blocks(batches: Batches) -> Iterator[Columns]:
        for ids, text_block in iter_text_blocks(batches):
            sketch_inputs = [
                (shingles, doc_id, *band)
                for doc_id, shingles in zip(ids.tolist(), similarity.sets(text_block))
                if len(shingles)
                for band in similarity.bands(len(shingles))
            ]
            if not sketch_inputs:
                continue
            sets, *metadata = zip(*sketch_inputs)
            doc_ids, bands, tolerances = np.array(metadata)
            values, block_counts = similarity.sketches(sets, bands)
            if (is_sparse := block_counts <= tolerances).any():
                # Two sparse sketches may agree only on empty blocks, so add one as a join key.
                values = np.insert(values, np.cumsum(block_counts)[is_sparse], 0)
                block_counts = block_counts + is_sparse
            labels = np.maximum(block_counts - tolerances - 1, 0) * MAX_BANDS + bands
            keys = mix64(values + np.repeat(bands.view(np.uint64), block_counts))
            yield keys >> surplus_bits << surplus_bits, doc_ids.repeat(
                block_counts
            ), labels.repeat(block_counts)

    def shard_by_doc_id(ids: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return hash_to_partition(mix64(ids), num_shards)

    @giving_memory_back
    def apply_prefix_filter(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, chunks in iter_shards(batches):
            for columns in concat_chunks(chunks, np.inf):
                yield pa.record_batch(
                    _select_prefix_blocks(*columns), ["doc_id", "sketch", "bucket"]
                )

    by_block = shuffle_by_hash(
        texts, iter_sketch_blocks, num_shards, block_entries=BLOCKS_PER_SORT
    )
    shared_blocks = partition_entries(
        by_block,
        _iter_shared_blocks,
        shard_by_doc_id,
        num_shards,
        block_entries=BLOCKS_PER_SORT,
    )
    schema = "doc_id bigint, sketch bigint, bucket bigint"
    prefix_blocks = materialize(
        shuffle_by_shard(shared_blocks).mapInArrow(apply_prefix_filter, schema)
    )
    # Only sketches that could not drop all their uncounted blocks still need to rank them.
    common_block_counts = materialize(
        prefix_blocks.where(f"sketch >= {MAX_BANDS}").groupBy("bucket").count()
    )
    return (
        lookup(prefix_blocks, common_block_counts, "bucket")
        .selectExpr("doc_id", "sketch", "coalesce(count, 0) AS count", "bucket")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_prune_common_blocks, "bucket bigint, doc_id bigint, degree bigint")
    )


def _rebatch_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `doc_id` so that no document is split across batches."""
    pending = []
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        if last_doc_start := len(ids) and int(np.searchsorted(ids, ids[-1])):
            yield pa.concat_batches([*pending, batch[:last_doc_start]])
            pending = []
        pending.append(batch[last_doc_start:])
    if pending:
        yield pa.concat_batches(pending)


def _prune_common_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop each sketch's most frequent blocks, up to its drop budget.

    The output `degree` is the number of blocks kept for the document.
    """
    for batch in _rebatch_by_document(batches):
        ids, sketches, counts, buckets = (column.to_numpy() for column in batch.columns)
        order = np.argsort(buckets)
        order = order[np.lexsort((-counts[order], sketches[order], ids[order]))]
        sketches = sketches[order]
        starts = np.union1d(find_run_starts(ids), find_run_starts(sketches))
        ranks = np.arange(len(ids)) - np.repeat(
            starts, np.diff(starts, append=len(ids))
        )
        keep_indices = order[ranks >= sketches // MAX_BANDS]
        degrees = np.diff(find_run_starts(ids[keep_indices]), append=len(keep_indices))
        columns = [
            buckets[keep_indices],
            ids[keep_indices],
            np.repeat(degrees, degrees),
        ]
        yield pa.record_batch(columns, ["bucket", "doc_id", "degree"])


def _build_buckets(
    texts: DataFrame, membership: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of buckets with multiple representatives, deduplicating identical buckets."""
    duplicate_ids = membership.where("doc_id <> representative").select("doc_id")
    total_shingles = (
        membership.where("doc_id = representative")
        .select(F.sum("n_shingles"))
        .first()[0]
    )
    num_shards = max(
        (total_shingles or 0) // SHINGLES_PER_SHARD,
        get_shuffle_partitions(texts.sparkSession),
    )
    members = materialize(
        _find_rarest_blocks(exclude_ids(texts, duplicate_ids), similarity, num_shards)
    )
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), expr("bit_xor(xxhash64(doc_id)) AS digest"))
        .where("size > 1")
        .groupBy("size", "digest")
        .agg(F.min("bucket").alias("bucket"))
    )
    return lookup(members, distinct_buckets.hint("shuffle_hash"), "bucket", "left_semi")


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the `shingles`, set `size` and parity sketches for every document in a bucket."""

    @giving_memory_back
    def build_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, text_block in iter_text_blocks(batches):
            sets = similarity.sets(text_block)
            columns = {
                "doc_id": ids,
                "size": pa.array(map(len, sets), pa.int64()),
                "parity": pa.array(map(parity_bits, sets), pa.list_(pa.int64())),
                "long_parity": pa.array(map(long_parity, sets), pa.binary()),
                "shingles": pa.array(
                    [shingles.tobytes() for shingles in sets], pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    sketch_fields = "parity array<bigint>, long_parity binary"
    schema = f"doc_id bigint, size bigint, {sketch_fields}, shingles binary"
    return filter_by_ids(texts, members).mapInArrow(build_sets, schema)


def _close(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`src`, `dst`) whose long sketches are within the Hamming distance bound."""

    @arrow_udf("bigint")
    def hamming_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(long_distance, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    for side in ("src", "dst"):
        sketches = sets.selectExpr(
            f"doc_id AS {side}", f"struct(size, long_parity) AS of_{side}"
        )
        pairs = lookup(pairs, sketches, side, "inner")
    scaled_distance = hamming_distance("of_src.long_parity", "of_dst.long_parity") * (
        100 + similarity.percent
    )
    scaled_bound = expr(f"(of_src.size + of_dst.size) * {100 - similarity.percent}")
    return pairs.where(scaled_distance <= scaled_bound).select("src", "dst")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`src`, `dst`) that meet the threshold, with their `jaccard` similarity."""

    @arrow_udf("bigint")
    def count_common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(common_shingles, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    for side in ("src", "dst"):
        shingles = sets.selectExpr(
            f"doc_id AS {side}", f"size AS {side}_size", f"shingles AS {side}_set"
        )
        pairs = lookup(pairs, shingles, side, "inner")
    # Wrapping the UDF in explode() stops the optimizer from evaluating it once per reference.
    intersection_size = explode(
        array(count_common_shingles("src_set", "dst_set"))
    ).alias("common")
    return (
        pairs.select(
            "src", "dst", expr("src_size + dst_size AS sizes"), intersection_size
        )
        .where(f"100 * common >= {similarity.percent} * (sizes - common)")
        .selectExpr("src", "dst", "common / (sizes - common) AS jaccard")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds the bucket's `population`, its `largest` component, and how many members are `outside` it.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("sum(count) AS population"),
            expr("sum(count) - max(count) AS outside"),
            expr("max_by(component, struct(count, component)) AS largest"),
        )
    )
    return lookup(members, bucket_stats.where("outside > 0"), "bucket", "inner")


def _generate_candidate_pairs(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs in unresolved buckets that pass the size and Hamming filters.

    Members of a bucket's largest component are never compared with each other. Large buckets are
    split into chunks to distribute their comparisons across tasks.
    """
    num_chunks = expr(f"population DIV {CHUNK_MEMBERS} + 1")
    # Every pair reads the parity words, which is faster from columns than from an array.
    parity_columns = (f"parity[{i}] AS parity{i}" for i in range(PARITY_WORDS))
    members = members.join(sets.selectExpr("doc_id", "size", *parity_columns), "doc_id")
    outside_largest = members.where("component <> largest")
    left = outside_largest.withColumn(
        "chunk", explode(sequence(lit(0), num_chunks - 1))
    )
    right = members.withColumn("chunk", pmod(xxhash64("doc_id"), num_chunks))
    hamming_sql = " + ".join(
        f"bit_count(a.parity{i} ^ b.parity{i})" for i in range(PARITY_WORDS)
    )
    join_condition = expr(f"""a.bucket = b.bucket AND a.chunk = b.chunk
        AND (b.component = b.largest OR a.component < b.component)
        AND greatest(abs(a.size - b.size), {hamming_sql}) * {100 + similarity.percent}
            <= (a.size + b.size) * {100 - similarity.percent}""")
    pairs = left.alias("a").join(right.alias("b"), join_condition)
    pair_columns = (
        "least(a.doc_id, b.doc_id) AS src",
        "greatest(a.doc_id, b.doc_id) AS dst",
    )
    return _close(pairs.selectExpr(*pair_columns).distinct(), sets, similarity)


def _generate_pivot_pairs(members: DataFrame, iteration: int) -> DataFrame:
    """Choose a pivot per bucket and pair each document with one pivot from another component.

    The first iteration picks the member that is in the most buckets, which is typically the
    original among edited copies. Later iterations pick pseudorandomly by hash.
    """
    score_sql = "degree" if iteration == 0 else f"xxhash64(doc_id, {iteration})"
    pivot = expr(f"max(struct({score_sql} AS merit, doc_id, component)) AS pivot")
    return (
        lookup(members, members.groupBy("bucket").agg(pivot), "bucket", "inner")
        .where("component <> pivot.component")
        .groupBy(col("doc_id").alias("src"))
        .agg(expr("max(pivot).doc_id AS dst"))
    )


def _find_connected_components(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `component`) for matched representatives without enumerating every edge.

    Pivots connect a group of near-duplicates with one comparison per member. New pivots are chosen
    while they keep halving the unresolved pairs, and the remainder is compared exhaustively.
    """
    components = members.sparkSession.range(0).selectExpr(
        "id AS node", "id AS component"
    )

    def merge_components(pairs: DataFrame) -> DataFrame:
        edges = materialize(_verified(pairs, sets, similarity).select("src", "dst"))
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    members = members.withColumn("component", col("doc_id"))
    iteration, prev_unresolved_pairs = 0, math.inf
    while True:
        components = merge_components(_generate_pivot_pairs(members, iteration))
        labels = components.toDF("doc_id", "label")
        labelled_members = members.join(labels, "doc_id", "left").selectExpr(
            "bucket", "doc_id", "degree", "coalesce(label, doc_id) AS component"
        )
        members = materialize(_find_unresolved_buckets(labelled_members))
        num_members, unresolved_pairs = members.selectExpr(
            "count(*)", "sum(double(outside))"
        ).first()
        if not num_members:
            return components
        if (
            unresolved_pairs <= FEW_PAIRS_PER_MEMBER * num_members
            or unresolved_pairs > prev_unresolved_pairs / 2
        ):
            return merge_components(
                _generate_candidate_pairs(members, sets, similarity)
            )
        iteration = iteration + 1
        prev_unresolved_pairs = unresolved_pairs


def _prepare_similarity_inputs(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", to_utf8_bytes()
    )
    membership = materialize(_group_identical_sets(texts, similarity))
    with workspace(docs.sparkSession) as persist_result:
        members = persist_result(_build_buckets(texts, membership, similarity))
    return (
        membership,
        members,
        materialize(_build_shingle_sets(texts, members, similarity)),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns the pairs (`src` < `dst`, `jaccard`) of representatives, and each `doc_id` with its
    `n_shingles` and `representative`, the smallest id with the same set. A group of n
    near-duplicates has n^2 / 2 pairs; `near_duplicate_groups` avoids enumerating them. See that
    function for how edge cases are handled.
    """
    with steps(docs.sparkSession) as persist_result:
        membership, members, sets = _prepare_similarity_inputs(docs, similarity)
        members = _find_unresolved_buckets(
            members.withColumn("component", col("doc_id"))
        )
        similar_pairs = _verified(
            _generate_candidate_pairs(members, sets, similarity), sets, similarity
        )
        return persist_result(similar_pairs), persist_result(membership)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

    The similarity threshold is inclusive. Null and empty texts form singleton groups, and long
    texts are not truncated. Null and duplicate ids are handled as in `deduplicate_by_id`, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    with steps(docs.sparkSession) as persist_result:
        membership, members, sets = _prepare_similarity_inputs(docs, similarity)
        components = _find_connected_components(members, sets, similarity).toDF(
            "representative", "component"
        )
        return persist_result(
            lookup(membership, components, "representative").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, representative) AS component_id",
            )
        )


def keep_one_per_group(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    duplicates = near_duplicate_groups(docs, similarity).where("doc_id <> component_id")
    return exclude_ids(deduplicate_by_id(docs), duplicates)
