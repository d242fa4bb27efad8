"""Test the skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators.chains import find_roots
from recordflow.operators.sequences import get_latest_per_key, with_nearest_non_null
from recordflow.operators.skew import (
    HOT_KEY_ROWS_CONF,
    IS_HOT_COLUMN,
    find_hot_keys,
    fits_broadcast,
    lookup,
)
from recordflow.session import clone_session
from tests.support import assert_same_rows, to_multiset, make_df, get_physical_plan


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def third_is_hot(spark):
    """Return 600,000 rows, a third of which share one key, in a session with the default hot-key threshold."""
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    df = clone_session(spark, conf).range(0, 600_000, 1, 32)
    return df.select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )


def test_only_frequent_keys_are_hot(third_is_hot):
    hot_keys = find_hot_keys(third_is_hot, ["key"])
    assert hot_keys.mark(third_is_hot).filter(IS_HOT_COLUMN).count() == 200_000
    assert hot_keys.rows() == pytest.approx(200_000, rel=0.25)
    assert find_hot_keys(third_is_hot, ["id"]) is None


@pytest.mark.parametrize(("partitions", "hot_keys"), [(8, 1), (1_200, 3_001)])
def test_all_keys_above_quarter_of_mean_partition_size_are_hot(
    spark, partitions, hot_keys
):
    conf = {"spark.sql.shuffle.partitions": str(partitions), HOT_KEY_ROWS_CONF: "10"}
    df = (
        clone_session(spark, conf)
        .range(0, 40_000, 1, 1)
        .selectExpr("least(id div 10, 3000) AS key")
    )
    assert find_hot_keys(df, ["key"]).table.count() == hot_keys


def test_lookup_distributes_hot_key_across_partitions(third_is_hot):
    lookup_df = third_is_hot.groupBy("key").count()
    assert max_partition_fraction(third_is_hot.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_fraction(lookup(third_is_hot, lookup_df, ["key"], "inner")) < 0.1
    )


def test_nearest_non_null_distributes_hot_key_across_partitions(third_is_hot):
    assert (
        max_partition_fraction(
            with_nearest_non_null(third_is_hot, "previous", F.col("id"), "key", ["id"])
        )
        < 0.15
    )


def test_nearest_non_null_shuffles_once_without_hot_keys(third_is_hot):
    uniform_df = third_is_hot.withColumn("key", F.col("id") % 1000)
    assert (
        get_physical_plan(
            with_nearest_non_null(uniform_df, "previous", F.col("id"), "key", ["id"])
        ).count(") Exchange")
        == 1
    )


@pytest.mark.parametrize("key", [None, 1])
def test_nearest_non_null_deduplicates_hot_key_rows(large_scale, key):
    df = make_df(large_scale, [(key, 5)] * 300 + [(key, 6), (2, 7)], "key int, id int")
    result_df = with_nearest_non_null(df, "previous", F.col("id"), "key", ["id"])
    assert "Union" in get_physical_plan(result_df), "the copies must count as a hot key"
    assert_same_rows(result_df, [(key, 5, None), (key, 6, key and 5), (2, 7, None)])


def test_only_tables_within_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))
    assert "Broadcast" not in get_physical_plan(
        lookup(spark.range(10), spark.range(10**9), ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large_scale, how):
    rng = random.Random(0)
    keys = [rng.choice([None, 1, 2, rng.randrange(99)]) for _ in range(400)]
    df = make_df(large_scale, [(key, "same") for key in keys], "key int, note string")
    lookup_df = make_df(
        large_scale,
        [(None, 0), *((key, -key) for key in range(1, 99, 2))],
        "key bigint, value int",
    )
    joined_df = lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_lookup_computes_costly_input_once_despite_sampling(large_scale):
    counts_df = large_scale.range(100).groupBy("id").count()
    joined_df = lookup(counts_df, large_scale.range(10), ["id"], "inner", costly=True)
    assert joined_df.count() == 10 and "Aggregate" not in get_physical_plan(joined_df)


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_nearest_non_null_propagates_across_all_null_slices(request, session, ahead):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 1, 1, 2, rng.randrange(60)]),
            rng.randrange(3),
            id_,
            id_ if rng.random() < 0.1 else None,
        )
        for id_ in range(600)
    ]

    def find_nearest(key, time, id_):
        candidates = [
            row[1:]
            for row in rows
            if key is not None and row[0] == key and row[3] is not None
        ]
        following = [
            candidate for candidate in candidates if candidate[:2] > (time, id_)
        ]
        preceding = [
            candidate for candidate in candidates if candidate[:2] < (time, id_)
        ]
        return (
            min(following, default=[None]) if ahead else max(preceding, default=[None])
        )[-1]

    df_with_duplicates = make_df(
        request.getfixturevalue(session),
        rows + rows[:50],
        "key int, time int, id int, value int",
    )
    result_df = with_nearest_non_null(
        df_with_duplicates,
        "nearest",
        F.col("value"),
        "key",
        ["time", "id"],
        ahead=ahead,
    )
    assert_same_rows(result_df, [(*row, find_nearest(*row[:3])) for row in rows])


def test_get_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        [("a", 1, 1), (None, 1, 2), ("b", None, 0)],
        "value string, key int, version int",
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["version"]), [(None, 1, 2), ("b", None, 0)]
    )


def test_find_roots_handles_deep_chain_star_and_random_trees(spark):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 1025)}
    parents |= dict.fromkeys(range(2001, 3000), 2000)
    parents |= {
        node: rng.randrange(3000, node)
        for node in range(3001, 3500)
        if rng.random() < 0.9
    }

    def get_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = find_roots(make_df(spark, list(parents.items()), "node int, parent int"))
    assert_same_rows(
        roots_df.select("node", "root", "depth"),
        [(node, *get_root_and_depth(node)) for node in parents],
    )


def test_find_roots_resolves_long_chain_when_edges_exceed_broadcast_threshold(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"})
    edges_df = session.range(1, 50_000).select(
        F.col("id").alias("node"), F.expr("if(id <= 20, id - 1, -id) AS parent")
    )
    long_chain_df = find_roots(edges_df).filter("root != -node OR depth != 1")
    assert_same_rows(
        long_chain_df.select("node", "root", "depth"),
        [(node, 0, node) for node in range(1, 21)],
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_find_roots_does_not_report_single_chain_as_cycle(spark, length):
    edges_df = make_df(
        spark, [(node + 1, node) for node in range(length)], "node int, parent int"
    )
    assert_same_rows(
        find_roots(edges_df).select("root", "depth"),
        [(0, node + 1) for node in range(length)],
    )


def test_find_roots_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(make_df(spark, [(1, 2), (2, 3), (3, 1)], "node int, parent int"))
