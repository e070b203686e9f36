"""Tests for the skew-resistant core operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    percentile,
    row_number,
    spark_partition_id,
)

from tests.comparison import assert_results_equal, rows
from tillmark.functions.aggregates import interpolated_percentile
from tillmark.operators.core import components
from tillmark.operators.core.components import (
    connected_components,
    find_local_components,
)
from tillmark.operators.core.cooccurrence import TILE_SIZE, count_co_occurrences
from tillmark.operators.core.grouping import with_aggregates
from tillmark.operators.core.ordering import with_dense_rank, with_position


def make_skewed_df(spark):
    """Build a DataFrame where half of the rows have a null key and a third share one value."""
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 7) AS key",
        "IF(id % 3 = 0, 5, hash(id) % 40) AS value",
    )


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_positions_match_row_number_across_range_partitions(spark):
    df = make_skewed_df(spark)
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        row_number()
        .over(window.orderBy(desc("value"), "id"))
        .cast("long")
        .alias("position"),
        count("*").over(window).alias("group_size"),
    )
    assert_results_equal(with_position(df, [desc("value"), "id"], by=["key"]), expected)


def test_positions_are_global_without_group_keys(spark):
    positions = with_position(spark.range(50), [desc("id")])
    assert rows(positions) == [(n, 50 - n, 50) for n in range(50)]


def test_dense_rank_matches_window_function(spark):
    df = make_skewed_df(spark)
    rank = (
        dense_rank().over(Window.partitionBy("key").orderBy(desc("value"))).cast("long")
    )
    actual = with_dense_rank(df, col("value"), ["key"], "rank", unique=["id"])
    assert_results_equal(actual, df.withColumn("rank", rank))


def test_interpolated_percentile_matches_exact_percentile(spark):
    groups = with_position(make_skewed_df(spark), ["value", "id"], by=["key"]).groupBy(
        "key"
    )
    p90 = interpolated_percentile("value", "position", "group_size", 0.9)
    assert_results_equal(
        groups.agg(p90.alias("p90")), groups.agg(percentile("value", 0.9).alias("p90"))
    )


def test_aggregates_include_null_key_group(spark):
    totals = with_aggregates(make_skewed_df(spark), ["key"], members=count("*"))
    assert rows(totals.filter("key IS NULL").select("members").distinct()) == [(300,)]


def test_co_occurrences_across_tile_boundaries(spark):
    rng = random.Random(1)
    sizes = [0, 1, 2, 2, 3, TILE_SIZE - 1, TILE_SIZE, TILE_SIZE + 1, 3 * TILE_SIZE + 5]
    sets = [sorted(rng.sample(range(120), size)) for size in sizes] * 2
    pairs = count_co_occurrences(
        spark.createDataFrame(pa.table({"members": sets})), "members", (), "xy"
    )
    expected = Counter(pair for members in sets for pair in combinations(members, 2))
    assert {
        (x, y): n for x, y, n in pairs.groupBy("x", "y").sum("sets").collect()
    } == expected


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(-500, 500), 1000)
    edges = list(zip(chain, chain[1:])) + [(2**62 + 900, 2**62 + n) for n in range(400)]
    edges += [(700, 701), (701, 702), (702, 700), (700, 701), (800, 800)]
    left, right = zip(*edges, (None, 3), (900, None))
    actual = connected_components(
        spark.createDataFrame(pa.table({"a": left, "b": right})), "a", "b"
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert rows(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("step", "hub"),
    [
        (components._large_star, "id AS node, id DIV 9999 AS root"),
        (components._small_star, "9999 + id DIV 9999 AS node, id AS root"),
    ],
)
def test_hub_edges_are_distributed_across_partitions(spark, configure, step, hub):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    edges = step(spark.sql(f"SELECT {hub} FROM range(1, 3001)"))
    sizes = [
        size
        for _, size in rows(edges.groupBy(spark_partition_id().alias("task")).count())
    ]
    assert sum(sizes) == 3000 and max(sizes) < 1000


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_match_reference_on_small_graphs(edges):
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    expected = reference_connected_components(edges)
    assert find_local_components(30, left, right).tolist() == [
        expected.get(n, n) for n in range(30)
    ]
