"""Tests comparing skew-resistant operators with brute-force results on data with a hot key."""

from collections import Counter, deque
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    spark_partition_id,
    when,
    xxhash64,
)

from cohortlake.operators.relational.graph import (
    follow_edges,
    find_reachable_nodes,
    filter_unvisited,
)
from cohortlake.operators.relational.intervals import find_overlapping_pairs
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.ordering import with_nearest_value, with_row_number
from cohortlake.operators.relational.partners import SaltedJoinSide
from cohortlake.operators.relational.sieve import bloom_prefilter
from cohortlake.operators.relational.versions import (
    get_rows_to_upsert,
    current_versions,
)
from cohortlake.sources import bucketed
from tests.support import (
    timestamp_at,
    get_executed_plan,
    make_df,
    settings,
    collect_sorted,
)

SKEWED_KEYS = ["hot"] * 12 + ["a", "z", None]


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def keyed_values():
    rng = Random(3)
    values = [None] * 60 + [1, 2, 3]
    return [
        (rng.choice(SKEWED_KEYS), position, rng.choice(values))
        for position in range(500)
    ]


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = make_df(spark, "k string, n int", [("a", 1), (None, 2), ("", 3)])
    lookup_df = make_df(spark, "k string, v int", [("a", 10), (None, 20)])
    assert collect_sorted(lookup_join(df, lookup_df, ["k"]), "n", "v") == [
        (1, 10),
        (2, 20),
        (3, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_aqe_skew_join_with_aggregated_table(spark, how):
    key = (
        when(col("id") % 3 == 0, 0)
        .otherwise(col("id") % 5000)
        .cast("string")
        .alias("k")
    )
    df = spark.range(90_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    lookup_df = (
        df.groupBy("k").agg(F.max("payload").alias("latest")).filter("latest != 0")
    )
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, cluster_like_conf):
        assert "skew=true" in get_executed_plan(lookup_join(df, lookup_df, ["k"], how))
        assert "skew=true" not in get_executed_plan(df.join(lookup_df, "k", how))


def test_row_numbers_are_consecutive_across_partitions(
    spark, many_slices, keyed_values
):
    key_counts, expected = Counter(), []
    for key, position, _ in sorted(
        keyed_values, key=lambda r: (r[2] is None, r[2] or 0, r[1])
    ):
        key_counts[key] += 1
        expected.append((position, key_counts[key]))
    df = make_df(spark, "k string, position int, v int", keyed_values)
    numbered_df = with_row_number(
        df, ["k"], [asc_nulls_last("v"), asc("position")], "n"
    )
    assert numbered_df.columns == [*df.columns, "n"]
    assert collect_sorted(numbered_df, "position", "n") == sorted(expected)


@pytest.mark.parametrize("look_ahead", [False, True])
def test_nearest_value_propagates_across_all_null_partitions(
    spark, many_slices, keyed_values, look_ahead
):
    nearest_by_key, expected = {}, {}
    for key, position, value in keyed_values[:: -1 if look_ahead else 1]:
        expected[position] = nearest_by_key.get(key)
        nearest_by_key[key] = value or nearest_by_key.get(key)
    df = make_df(spark, "k string, position int, v int", keyed_values)
    filled_df = with_nearest_value(
        df, ["k"], ["position"], col("v"), "near", look_ahead=look_ahead
    )
    assert dict(collect_sorted(filled_df, "position", "near")) == expected


def test_overlapping_pairs_match_filtered_cross_join(spark):
    rng = Random(5)

    def make_intervals():
        starts = [
            date(2024, 1, 1) + timedelta(rng.randrange(0, 200, 4)) for _ in range(80)
        ]
        ends = [start + timedelta(rng.choice([0, 4, 32, 64, 500])) for start in starts]
        ends = [rng.choice([end, end, None]) for end in ends]
        intervals = [*zip(starts, ends), (date.min, date.max)]
        return [
            (n, rng.choice(SKEWED_KEYS[:-1]), *interval)
            for n, interval in enumerate(intervals)
        ]

    left, right = make_intervals(), make_intervals()
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] == b[1] and max(a[2], b[2]) <= min(a[3] or date.max, b[3] or date.max)
    ]
    schema = "n int, k string, start_date date, end_date date"
    pairs_df = find_overlapping_pairs(
        make_df(spark, schema, left), make_df(spark, schema, right), "k"
    )
    assert (
        collect_sorted(pairs_df.selectExpr("left.n AS a", "right.n AS b")) == expected
    )


@pytest.mark.parametrize("max_depth", [0, 2, None])
def test_bfs_matches_reference_on_graph_with_cycles_and_hub(
    spark, monkeypatch, max_depth
):
    rng = Random(9)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(45)]
    edges += [(0, node) for node in range(0, 30, 3)] + [(7, 7)]
    expected = {}
    for origin in (0, 4, 99):
        queue = deque([(origin, 0)])
        while queue:
            node, depth = queue.popleft()
            if (origin, node) not in expected and (
                max_depth is None or depth <= max_depth
            ):
                expected[origin, node] = depth
                queue.extend((dst, depth + 1) for src, dst in edges if src == node)
    seeds_df = make_df(
        spark, "origin int, node int", [(0, 0), (0, 0), (4, 4), (99, 99)]
    )
    salted_edges = SaltedJoinSide(
        make_df(spark, "node int, next_node int", edges), ["node"], per_share=2
    )
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 2)
    reachable_df = find_reachable_nodes(
        seeds_df, lambda frontier_df: follow_edges(frontier_df, salted_edges), max_depth
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert collect_sorted(reachable_df) == sorted(
        (*pair, depth) for pair, depth in expected.items()
    )


def test_bfs_with_null_origin_terminates_on_cycle(spark):
    salted_edges = SaltedJoinSide(
        make_df(spark, "node int, next_node int", [(1, 2), (2, 1)]), ["node"]
    )
    seeds_df = make_df(spark, "origin int, node int", [(None, 1)])
    reachable_df = find_reachable_nodes(
        seeds_df,
        lambda frontier_df: follow_edges(frontier_df, salted_edges),
        max_depth=5,
    )
    assert collect_sorted(reachable_df) == [(None, 1, 0), (None, 2, 1)]


def test_bfs_iteration_does_not_shuffle_visited_table(spark):
    visits_df = spark.range(100).selectExpr("id % 7 AS origin", "id AS node")
    with bucketed.BucketedTable(spark, ["origin", "node"], "depth") as visited:
        visited.append(visited.dealt(visits_df.filter("node < 60")), 0)
        frontier_df = filter_unvisited(visits_df.union(visits_df), visited)
        plan = get_executed_plan(frontier_df)
        assert (
            frontier_df.count() == 40
            and plan.count("Exchange") == 1
            and "Bucketed: true" in plan
        )


def test_salted_join_spreads_hub_node_across_partitions(spark, many_slices):
    salted_edges = SaltedJoinSide(
        spark.range(400).selectExpr("0 AS node", "id AS next_node"), ["node"], 10
    )
    frontier_df = spark.range(50).selectExpr("id AS origin", "int(id / 99) AS node")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = dict(
            collect_sorted(
                follow_edges(frontier_df, salted_edges)
                .groupBy(spark_partition_id())
                .count()
            )
        ).values()
    assert (
        sum(partition_sizes) == 50 * 400
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_upsert_overwrites_values_only_with_newer_versions(spark):
    def make_versions(*rows):
        schema = "k string, row_id int, ingested_at timestamp, v string, fixed int"
        return current_versions(make_df(spark, schema, rows), ["k"])

    stored_df = make_versions(
        *(
            (key, 5, timestamp_at(days=5), "stored", 1)
            for key in ("newer", "older", "same")
        )
    )
    incoming_df = make_versions(
        ("newer", 6, timestamp_at(days=5), None, 2),
        ("newer", 9, timestamp_at(days=4), "not the latest", 2),
        ("older", 7, timestamp_at(days=1), "late", 2),
        ("same", 5, timestamp_at(days=5), "stored", 2),
        ("unseen", 8, timestamp_at(days=9), "new", 2),
    )
    upserts_df = get_rows_to_upsert(stored_df, incoming_df, ["k"], keep=["fixed"])
    assert collect_sorted(upserts_df, "k", "v", "fixed", "first_ingested_at") == [
        ("newer", None, 1, timestamp_at(days=4)),
        ("older", "stored", 1, timestamp_at(days=1)),
        ("unseen", "new", 2, timestamp_at(days=9)),
    ]


@pytest.mark.parametrize(("index_bits", "most"), [(1, 1000), (19, 53)])
def test_bloom_prefilter_has_no_false_negatives_at_any_fill_ratio(
    spark, index_bits, most
):
    matching_keys = [
        (None, None),
        (None, 1),
        ("a", None),
        *(("a", n) for n in range(50)),
    ]
    unmatched_keys = [("b", n) for n in range(2000)]
    df, lookup_df = (
        make_df(spark, "k string, n long", keys)
        for keys in (matching_keys + unmatched_keys, matching_keys)
    )
    candidates = collect_sorted(bloom_prefilter(df, lookup_df, ["k", "n"], index_bits))
    assert (
        set(matching_keys) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most
    )
