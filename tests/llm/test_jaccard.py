"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import jaccard
from farebox.llm.frames import to_utf8_bytes
from farebox.llm.jaccard import SimilarityConfig
from farebox.session import MIN_PREFILTER_INPUT_BYTES
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LOWER_ASCII,
    replace_random_words,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_edge_case_texts():
    original = generate_text(1, 140)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    return [
        *(
            None,
            None,
            "",
            " \n",
            "Few words",
            "few\tWORDS ",
            "few words more",
            "É",
            "é",
        ),
        # Pairs exactly at and just below the threshold, spanning a size band boundary.
        *(
            make_numbered_words("a", 0, 28),
            make_numbered_words("a", 0, 36),
            make_numbered_words("b", 0, 28),
            make_numbered_words("b", 0, 37),
        ),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 12)
        ),
        *(replace_random_words(original, seed, 1 + seed % 5) for seed in range(300)),
        *[original] * 150,
        *(f"{passage} {generate_text(seed, seed % 40)}" for seed in range(100, 180)),
        *(
            long_text,
            replace_random_words(long_text, 0, 1000),
            replace_random_words(long_text, 1, 3000),
        ),
    ]


def get_shingles(text, size):
    words = split_words((text or "").translate(LOWER_ASCII))
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size, 0) + 1)
        if words
    }


def links_between(shingle_sets, threshold_percent):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield left_id, right_id, overlap / (len(left) + len(right) - overlap)


def test_groups_match_connected_components_of_similar_pairs(spark, data_dir, configure):
    configure({MIN_PREFILTER_INPUT_BYTES.key: 0})
    texts = make_edge_case_texts() + [
        text for (text,) in read_sample_rows(data_dir, "documents", "text")
    ]
    docs = list(zip(random.Random(0).sample(range(-5000, 5000), len(texts)), texts))
    shingle_sets = {doc_id: get_shingles(text, 5) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in links_between(shingle_sets, 75):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)

    input_df = create_df(spark, DOCUMENT_SCHEMA, [*docs, docs[20], (None, texts[20])])
    actual = jaccard.near_duplicate_groups(
        add_conflicting_columns(input_df, "component_id bucket size src")
    )
    assert_same_rows(
        rows(actual),
        [
            (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_pairs_of_distinct_sets_with_custom_config(spark):
    rng = random.Random(1)
    originals = [generate_text(seed, rng.randint(3, 70)) for seed in range(25)]
    texts = [
        replace_random_words(rng.choice(originals), seed, seed % 4)
        for seed in range(200)
    ]
    shingle_sets = {
        doc_id: frozenset(get_shingles(text, 2)) for doc_id, text in enumerate(texts)
    }
    first_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    distinct_sets = {doc_id: shingles for shingles, doc_id in first_id_by_set.items()}

    docs = create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
    pairs, members = jaccard.find_similar_pairs(docs, SimilarityConfig(2, 60))
    assert_same_rows(rows(pairs), list(links_between(distinct_sets, 60)))
    assert_same_rows(
        rows(members),
        [
            (doc_id, len(shingles), first_id_by_set[shingles])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_sketches_lower_bound_set_distance_and_fill_enough_blocks():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    for size in (1, 7, 63, 64, 85, 1023, 5000):
        hashes = rng.integers(0, 2**64, 2 * size, np.uint64)
        left, right = np.sort(hashes[:size]), np.sort(hashes[size // 8 :][:size])
        diff_bits = jaccard.parity_bits(left) ^ jaccard.parity_bits(right)
        assert np.unpackbits(diff_bits.view(np.uint8)).sum() <= 2 * (size // 8)
        for band, tolerance in config.bands(size):
            left_blocks, right_blocks = (
                set(config.filled_blocks(shingles, band)) for shingles in (left, right)
            )
            assert (
                len(left_blocks - right_blocks) <= 2 * (size // 8)
                and len(left_blocks) > tolerance
            )


def test_long_sketches_give_tight_distance_bound_across_bands():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    left = jaccard.long_parity(hashes[:4000])
    right = jaccard.long_parity(hashes[500:])
    assert (
        len(right) == 2 * len(left)
        and 1400 < jaccard.long_distance(left, right) <= 1500
    )


def test_long_texts_just_below_threshold_avoid_all_pairs_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    original = make_numbered_words("w", 0, 3000)
    texts = [replace_random_words(original, seed, 56) for seed in range(60)]
    assert not list(
        links_between({n: get_shingles(text, 5) for n, text in enumerate(texts)}, 75)
    )
    actual = jaccard.near_duplicate_groups(
        create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
    )
    assert actual.where("doc_id <> component_id").isEmpty() and sum(
        pair_counts
    ) <= 4 * len(texts)


def test_rejects_threshold_of_50_percent():
    with pytest.raises(ValueError, match="over 50"):
        SimilarityConfig(percent=50)


def test_empty_input_produces_empty_output(spark):
    assert jaccard.keep_one_per_group(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_prunes_most_common_blocks_per_sketch_at_any_batch_size(batch_rows):
    rng, entries, expected = random.Random(0), [], []
    for doc_id in range(20):
        retained_blocks = []
        for band in range(rng.randint(1, 2)):
            n_prunable = rng.randrange(4)
            blocks = [
                (rng.randint(2, 4), key) for key in rng.sample(range(-9, 9), doc_id % 6)
            ]
            entries += [
                (doc_id, n_prunable * jaccard.MAX_BANDS + band, *block)
                for block in blocks
            ]
            retained_blocks += sorted(blocks, key=lambda block: (-block[0], block[1]))[
                n_prunable:
            ]
        expected += [
            (bucket, doc_id, len(retained_blocks)) for _, bucket in retained_blocks
        ]
    table = pa.table(
        list(map(list, zip(*entries))), ["doc_id", "sketch", "count", "bucket"]
    )
    actual = jaccard._prune_common_blocks(table.to_batches(batch_rows))
    assert_same_rows(
        [tuple(row.values()) for batch in actual for row in batch.to_pylist()], expected
    )


def collect_rarest_blocks(spark, texts):
    docs = (
        create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
        .coalesce(1)
        .select("doc_id", to_utf8_bytes())
    )
    return rows(
        jaccard._find_rarest_blocks(docs, SimilarityConfig(), 8), "bucket", "doc_id"
    )


@pytest.mark.parametrize(("words", "bands"), [(3000, 1), (2400, 2)])
def test_near_duplicate_pair_shares_one_bucket_per_band(spark, words, bands):
    original = make_numbered_words("w", 0, words)
    actual = collect_rarest_blocks(
        spark,
        [
            original,
            replace_random_words(original, 0, 5),
            make_numbered_words("x", 0, words),
        ],
    )
    buckets = {bucket for bucket, _ in actual}
    assert len(buckets) == bands
    assert_same_rows(actual, list(product(buckets, (0, 1))))


def test_bucket_size_stays_within_cluster_size_when_clusters_share_a_passage(spark):
    originals = [
        f"{make_numbered_words('both', 0, 100)} {make_numbered_words(prefix, 0, 350)}"
        for prefix in "ab"
    ]
    actual = collect_rarest_blocks(
        spark, [replace_random_words(originals[n % 2], n, 2) for n in range(60)]
    )
    assert {doc_id for _, doc_id in actual} == set(range(60))
    assert max(Counter(bucket for bucket, _ in actual).values()) <= 30


def test_prefix_filter_selects_buckets_of_all_unprunable_blocks():
    rng, entries, expected = random.Random(0), [], []
    doc_frequencies = [jaccard.UNCOUNTED] * 3 + [4, 4, 3, 3, 2, 2, 2]
    for doc_id, band in product(range(-30, 30), (3, 4)):
        n_prunable, buckets = rng.randrange(7), sorted(
            rng.choices(range(10), k=rng.randrange(12))
        )
        sketch = n_prunable * jaccard.MAX_BANDS + band
        entries += [
            (doc_id, sketch, doc_frequencies[bucket], bucket) for bucket in buckets
        ]
        common_buckets = [
            bucket for bucket in buckets if doc_frequencies[bucket] == jaccard.UNCOUNTED
        ]
        expected += [
            (doc_id, sketch, bucket)
            for bucket in common_buckets
            if len(common_buckets) > n_prunable
        ]
        expected += [
            (doc_id, band, bucket)
            for bucket in set(buckets[n_prunable:]) - set(common_buckets)
        ]
    rng.shuffle(entries)
    actual = jaccard._select_prefix_blocks(*np.array(entries).view(np.uint64).T)
    assert_same_rows(list(zip(*(column.tolist() for column in actual))), expected)


def test_batched_sketches_match_reference():
    config = SimilarityConfig()
    shingle_sets = config.sets(
        [b"a", b"a", b"a b c d e", b"a b c d e", generate_text(0, 300).encode()]
    )
    bands = [len(shingles).bit_length() for shingles in shingle_sets]
    expected = []
    for shingles, band in zip(shingle_sets, bands):
        sketch = defaultdict(int)
        for shingle in shingles.tolist():
            sketch[(shingle >> 32) * (64 + (3 << band) // 4) >> 32] ^= shingle
        expected.append(list(sketch.values()))
    values, sizes = config.sketches(shingle_sets, bands)
    assert bands == [1, 1, 1, 1, 9]
    assert [
        blocks.tolist() for blocks in np.split(values, np.cumsum(sizes)[:-1])
    ] == expected
