"""Tests that compare the distributed primitives with brute-force reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from farebox.plans import graphs
from farebox.plans.joins import lookup
from farebox.plans.merges import TWO_KEY_ALLOCATOR
from farebox.plans.numbering import assign_ids
from farebox.plans.scratch import materialize, get_checkpoint_dir, workspace
from farebox.plans.turns import split_by_shared_keys, resolve_round
from farebox.plans.windows import (
    SlicedWindow,
    as_of,
    running_max,
    last_non_null,
    running_min,
    total,
)
from farebox.session import MAX_TASK_EDGES, MAX_SEQUENTIAL_ROWS, MIN_SLICE_ROWS
from tests.steps import plan_of
from tests.support import assert_same_rows, rows


def create_df(spark, columns, records):
    arrays = [pa.array(values, pa.int64()) for values in zip(*records)]
    return spark.createDataFrame(pa.table(arrays, columns.split()))


@pytest.fixture
def skewed():
    """Return (key, place, value) rows with mostly null values; keys 7 and null each cover about a third."""
    rng = random.Random(0)
    keys = [rng.choice([7, None, rng.randrange(40)]) for _ in range(900)]
    values = [rng.randrange(-50, 50) if rng.random() < 0.05 else None for _ in keys]
    return list(zip(keys, rng.sample(range(-2000, 2000), len(keys)), values))


def reference_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        sum(non_null),
        max(non_null, default=None),
        min(non_null, default=None),
        (non_null or [None])[-1],
    )


def build_all_aggregates():
    return {
        "a": total("value"),
        "b": running_max("value"),
        "c": running_min("value"),
        "d": last_non_null("value"),
    }


@pytest.mark.parametrize("scan, reach", [("running", 1), ("preceding", 0)])
def test_sliced_window_matches_unsliced_reference(strained, skewed, scan, reach):
    df = create_df(strained, "key place value", skewed)
    result_df = getattr(SlicedWindow(df, ["key"], ["place"]), scan)(
        df, **build_all_aggregates()
    )
    sorted_rows = sorted(skewed, key=lambda row: row[1])
    expected = [
        (
            position,
            *reference_aggregates(
                v for k, p, v in sorted_rows if k == key and p < position + reach
            ),
        )
        for key, position, _ in skewed
    ]
    assert_same_rows(rows(result_df, "place", "a", "b", "c", "d"), expected)


def test_sliced_window_splits_hot_key_across_partitions(spark, configure, skewed):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": False, MIN_SLICE_ROWS.key: 3}
    )
    df = create_df(spark, "key place value", skewed)
    result_df = SlicedWindow(df, ["key"], ["place"]).running(df, seen=total("1"))
    result_rows = result_df.select("key", "seen", spark_partition_id()).collect()
    assert len({partition_id for key, _, partition_id in result_rows if key == 7}) >= 4


def test_plan_size_stays_bounded_as_slice_count_grows(spark):
    def get_plan_size(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set(MIN_SLICE_ROWS.key, 3)
        df = session.range(2000).selectExpr("id % 2 AS key", "id AS place")
        result_df = SlicedWindow(df, ["key"], ["place"]).running(df, seen=total("1"))
        return len(plan_of(result_df))

    assert get_plan_size(50) < 2 * get_plan_size(4)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_aggregates_earlier_events_and_includes_ties_only_if_inclusive(
    strained, skewed, inclusive
):
    events = [(key, position // 400, value) for key, position, value in skewed]
    probes = [(key, position) for key in (7, 8, 99) for position in range(-6, 6)]
    result_df = as_of(
        create_df(strained, "key place", probes),
        create_df(strained, "key place value", events),
        ["key"],
        at="place",
        inclusive=inclusive,
        so_far=total("value"),
    )
    expected = [
        (
            key,
            position,
            sum(v or 0 for k, p, v in events if k == key and p < position + inclusive),
        )
        for key, position in probes
    ]
    assert_same_rows(rows(result_df), expected)


def test_as_of_distributes_identical_rows_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": False, MIN_SLICE_ROWS.key: 3}
    )
    duplicates_df = create_df(spark, "key seq", [(1, 1)] * 500)
    result_df = as_of(
        duplicates_df, duplicates_df, ["key"], inclusive=True, seen=total("1")
    )
    counts, partition_ids = map(
        set, zip(*rows(result_df, "seen", spark_partition_id()))
    )
    assert counts == {500} and len(partition_ids) >= 4


def test_ids_are_consecutive_across_partitions_and_skip_excluded_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3000).selectExpr("id * id * id - 5 AS seq").repartition(5)
    id_by_seq = dict(rows(assign_ids(df, ["seq"], 2**40, where="seq % 3 <> 0")))
    matching_seqs = sorted(seq for seq in id_by_seq if seq % 3)
    assert [id_by_seq[seq] for seq in matching_seqs] == list(
        range(2**40, 2**40 + len(matching_seqs))
    )
    assert {id_by_seq[seq] for seq in id_by_seq if not seq % 3} == {None}


def test_lookup_against_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 200_000, 1, 8).selectExpr("IF(id % 10 > 0, 0, id) AS key", "id")
    joined_df = lookup(df, df.groupBy("key").count(), "key").selectExpr(
        "sum(id + count)"
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_workspace_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    names_before = set(get_checkpoint_dir(spark).names())
    with workspace(spark):
        workspace_file = materialize(spark.range(3)).inputFiles()[0]
    assert not any(
        name in workspace_file
        for name in set(get_checkpoint_dir(spark).names()) - names_before
    )
    assert outer_df.count() == 3


def test_independent_chains_in_large_group_resolve_in_one_round(spark, configure):
    configure({MAX_SEQUENTIAL_ROWS.key: 5})
    records = [
        (c + n, c + n // 2, c + (n + 1) // 2)
        for c in range(0, 300, 10)
        for n in range(5)
    ]
    requests_df = create_df(spark, "seq first second", records)
    accepted_df, pending = resolve_round(
        requests_df, [], TWO_KEY_ALLOCATOR, split_by_shared_keys("first", "second")
    )
    assert pending is None
    assert sorted(rows(accepted_df, "seq")) == [
        (seq,) for seq, _, _ in records if seq % 2 == 0
    ]


def test_connected_components_handles_long_chains_in_any_id_order(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1200), 200)
    chains = [list(range(200)), shuffled_ids, [500, 501], [600, 600]]
    edges_df = create_df(
        spark, "src dst", [pair for chain in chains for pair in zip(chain, chain[1:])]
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(rows(graphs.connected_components(edges_df))) == expected


@pytest.fixture
def weighted_edges():
    """Return weighted edges for a 12-node graph in which node 10 is a sink and node 11 is isolated."""
    rng = random.Random(2)
    pairs = rng.sample([(a, b) for a in range(10) for b in range(11) if a != b], 25)
    return [(a, b, rng.randint(1, 9)) for a, b in pairs]


@pytest.mark.parametrize("task_edges", [1000, 5], ids=["broadcast", "joins"])
def test_shortest_distances_match_floyd_warshall(
    spark, configure, weighted_edges, task_edges
):
    configure({MAX_TASK_EDGES.key: task_edges})
    dist = np.where(np.eye(12), 0, np.inf)
    for src, dst, cost in weighted_edges:
        dist[src, dst] = cost
    for via in range(12):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    pairs = [(a, b) for a in range(12) for b in range(12)]
    result_df = graphs.shortest_distances(
        create_df(spark, "src dst cost", weighted_edges),
        create_df(spark, "origin target", pairs),
    )
    expected = [
        (*pair, int(dist[pair]) if dist[pair] < np.inf else None) for pair in pairs
    ]
    assert_same_rows(rows(result_df), expected)


def test_join_based_search_stops_at_targets(strained, monkeypatch):
    row_counts = []
    original_materialize = graphs.materialize

    def materialize_and_count(df):
        df = original_materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    path_edges = [(node, node + 1, 1) for node in range(200)]
    costly_edge = (0, 3, 5)
    result_df = graphs.shortest_distances(
        create_df(strained, "src dst cost", [*path_edges, costly_edge]),
        create_df(
            strained, "origin target", [(0, 3), (50, 51), (50, 51), (70, 70), (199, 0)]
        ),
    )
    assert_same_rows(
        rows(result_df), [(0, 3, 3), *[(50, 51, 1)] * 2, (70, 70, 0), (199, 0, None)]
    )
    assert len(row_counts) < 10 and max(row_counts[1:]) < 15


@pytest.mark.parametrize("damping, tolerance", [(0.85, 1e-11), (0.5, 1e-4)])
def test_page_rank_is_within_tolerance(spark, weighted_edges, damping, tolerance):
    adjacency = np.zeros((12, 12))
    for src, dst, weight in weighted_edges:
        adjacency[src, dst] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(12) - damping * transition, np.full(12, (1 - damping) / 12)
    )
    edges_df = create_df(spark, "src dst weight", weighted_edges)
    scores = dict(
        rows(
            graphs.page_rank(spark.range(12).toDF("node"), edges_df, damping, tolerance)
        )
    )
    assert (
        sum(abs(scores[node] - expected[node]) for node in range(12)) <= 2 * tolerance
    )
