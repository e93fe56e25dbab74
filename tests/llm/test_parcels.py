"""Test word hashing and the packed shuffle against pure Python references."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import parcels
from farebox.llm.texts import Words, mix64
from tests.support import rows

FRAGMENTS = st.sampled_from([b"a", b"\0", b"b" * 7, b"c" * 23, b" ", b"\v"])
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(-(2**63), 2**63 - 1))))
def test_pack_round_trips_64_bit_integers(entries):
    keys = np.array([key for key, _ in entries], np.uint64)
    values = np.array([value for _, value in entries], np.int64)
    keys, values = parcels.unpack(parcels.pack(keys, values))
    assert list(zip(keys.tolist(), values.view(np.int64).tolist())) == entries


@hypothesis_settings
@given(st.lists(st.lists(FRAGMENTS).map(b"".join)))
def test_hashes_match_iff_words_are_equal(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_multi_stage_shuffle_routes_entries_to_correct_shard(spark):
    def generate_entries(batches):
        for batch in batches:
            yield mix64(batch["id"].to_numpy()), batch["id"].to_numpy()

    def assign_shards(keys, _):
        return parcels.hash_to_partition(keys, 11)

    partitioned_df = parcels.partition_entries(
        spark.range(0, 500, 1, 2), generate_entries, assign_shards, 11, fan_out=3
    )
    unpacked = [
        (shard, *parcels.unpack(payload)) for shard, payload in partitioned_df.collect()
    ]
    assert all(
        set(assign_shards(keys, ids).tolist()) == {shard}
        for shard, keys, ids in unpacked
    )
    assert sorted(np.concatenate([ids for _, _, ids in unpacked])) == list(range(500))


def test_hot_key_duplicates_are_found_and_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    entries_df = spark.range(0, 3000, 1, 2).selectExpr(
        "IF(id % 3 = 0, -1, id % 2500) AS key", "id"
    )

    def generate_entries(batches):
        for batch in batches:
            yield mix64(batch["key"].to_numpy()), batch["id"].to_numpy()

    duplicates_df = parcels.find_duplicate_key_rows(
        entries_df, generate_entries, "key id", 16, row_id="id"
    )
    partition_by_id = dict(rows(duplicates_df.selectExpr("id", "spark_partition_id()")))
    key_counts = Counter(key for key, _ in rows(entries_df))
    assert set(partition_by_id) == {
        row_id for key, row_id in rows(entries_df) if key_counts[key] > 1
    }
    assert (
        len(
            {
                partition
                for row_id, partition in partition_by_id.items()
                if row_id % 3 == 0
            }
        )
        >= 4
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_hash_sort_is_stable_even_when_only_low_bits_differ(hashes):
    sort_indices, sorted_hashes = parcels.argsort_hashes(np.array(hashes, np.uint64))
    assert sort_indices.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
    assert sorted_hashes.tolist() == sorted(hashes)


def test_all_zero_byte_positions_are_omitted_and_restored():
    values = np.arange(200, dtype=np.uint64)
    shifted_payload = parcels.pack(values << 24, values << 48)
    assert len(shifted_payload) <= len(parcels.pack(values, values)) + 8
    assert np.array_equal(parcels.unpack(shifted_payload), [values << 24, values << 48])
