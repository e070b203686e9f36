"""Tests for graph metrics against brute-force references, with single and multiple blocks."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparison import spark_to_pandas, rows, run_reference_sql_as_pandas
from tests.samples import BRANDS
from tillmark.operators.substitution import network
from tillmark.operators.substitution.positioning import build_positioning_map
from tillmark.plans import substitution

SLICE_KEYS = ["category", "fis_quarter_id"]
GROUPS = ["ABCD", "EFGH", "IJKL"]
PARAMETRIZE_BLOCK_SIZE = pytest.mark.parametrize("block_size", [400, 4])


def make_symmetric_scores(edge_list: list[tuple]) -> pd.DataFrame:
    """Build scores in both directions from ``(category, brand, brand, chi_sq)`` edges."""
    symmetric_edges = edge_list + [
        (category, y, x, chi_sq) for category, x, y, chi_sq in edge_list
    ]
    edges = pd.DataFrame(
        symmetric_edges, columns=["category", "brand_x", "brand_y", "chi_sq"]
    )
    share = edges["chi_sq"] / edges.groupby(["category", "brand_x"])[
        "chi_sq"
    ].transform("sum")
    return edges.assign(fis_quarter_id="2023Q1", chi_sq_pct=share, chi_dist=1 / share)


@pytest.fixture(scope="module")
def edges() -> pd.DataFrame:
    """Build a dense slice with tied scores and a disconnected component, plus a two-brand slice."""
    rng = random.Random(4)
    pairs = [
        *rng.sample(list(combinations(BRANDS[:11], 2)), 30),
        *combinations("XYZ", 2),
    ]
    edge_list = [
        ("soda", x, y, rng.choice([1.0, 2.0, 2.0 + 1e-9, 9.0])) for x, y in pairs
    ]
    return make_symmetric_scores([*edge_list, ("", "A", "B", 3.0)])


def to_spark(spark, edges):
    return spark.createDataFrame(pa.Table.from_pandas(edges))


def reference_paths(edges: pd.DataFrame) -> list:
    edge_list = list(
        edges[[*SLICE_KEYS, "brand_x", "brand_y", "chi_dist"]].itertuples(index=False)
    )
    paths = []
    for *key, source in {edge[:3] for edge in edge_list}:
        slice_edges = [edge[2:] for edge in edge_list if list(edge[:2]) == key]
        shortest = {source: (0, 0)}
        for _ in slice_edges:
            for x, y, weight in slice_edges:
                if x in shortest:
                    candidate = (shortest[x][0] + weight, shortest[x][1] + 1)
                    shortest[y] = tuple(map(min, shortest.get(y, candidate), candidate))
        paths += [
            (*key, source, target, *path)
            for target, path in shortest.items()
            if target != source
        ]
    return [pytest.approx(path) for path in sorted(paths)]


def reference_merges(edges: pd.DataFrame) -> list:
    merges = []
    for key, pairs in edges.query("brand_x < brand_y").groupby(SLICE_KEYS):
        clusters, step = {}, 0
        slice_edges = zip(
            -pairs["chi_sq"].round(6),
            pairs["brand_x"],
            pairs["brand_y"],
            pairs["chi_sq"],
        )
        for _, x, y, chi_sq in sorted(slice_edges):
            if y not in clusters.get(x, {x}):
                merged = clusters.get(x, {x}) | clusters.get(y, {y})
                step = step + 1
                clusters |= dict.fromkeys(merged, merged)
                merges.append((*key, step, x, y, chi_sq, len(merged)))
    return [pytest.approx(merge) for merge in sorted(merges)]


@PARAMETRIZE_BLOCK_SIZE
def test_shortest_paths_match_reference(spark, edges, block_size):
    paths_df = network.compute_shortest_paths(to_spark(spark, edges), block_size)
    assert rows(paths_df) == reference_paths(edges)


@PARAMETRIZE_BLOCK_SIZE
def test_substitution_tree_matches_reference(spark, edges, block_size):
    assert rows(
        network.build_substitution_tree(to_spark(spark, edges), block_size)
    ) == reference_merges(edges)


def test_centrality_satisfies_pagerank_equations_with_linear_row_count(
    spark, edges, on_write
):
    chain = make_symmetric_scores(
        [("chain", f"{n:03}", f"{n + 1:03}", 10.0 ** (n % 7)) for n in range(600)]
    )
    edges = pd.concat([edges, chain], ignore_index=True)
    row_counts = on_write(lambda df: df.count())
    ranks = spark_to_pandas(
        network.compute_substitution_centrality(to_spark(spark, edges))
    )
    assert max(row_counts) == len(edges) + len(ranks)
    ranks = ranks.set_index(["category", "brand"])["centrality"].sort_index()
    contributions = (
        edges["chi_sq_pct"]
        * ranks[list(zip(edges["category"], edges["brand_x"]))].to_numpy()
    )
    incoming_rank = (
        contributions.groupby([edges["category"], edges["brand_y"]]).sum().to_numpy()
    )
    brand_counts = ranks.groupby("category").transform("size")
    np.testing.assert_allclose(
        ranks, 0.15 / brand_counts + 0.85 * incoming_rank, atol=1e-12
    )


def test_groups_follow_mutual_edges_without_grouped_map_udf(spark):
    chain = [f"brand {i:02}" for i in range(40)]
    edge_list = [("soda", x, y, 1.0) for x, y in zip(chain, chain[1:])]
    edge_list += [("soda", "fan", neighbor, 1.0) for neighbor in (chain[0], "unlisted")]
    top_substitutes = make_symmetric_scores(
        [*edge_list, ("chips", chain[5], chain[6], 1.0)]
    ).query("brand_y != 'fan'")
    groups_df = network.find_substitution_groups(to_spark(spark, top_substitutes))
    assert rows(groups_df, "category", "brand", "group_brand", "group_size") == [
        *[("chips", brand, chain[5], 2) for brand in chain[5:7]],
        *[("soda", brand, chain[0], 40) for brand in chain],
        ("soda", "fan", "fan", 1),
    ]
    assert (
        "FlatMapGroups" not in groups_df._jdf.queryExecution().executedPlan().toString()
    )


def test_paths_and_trees_match_reference_on_messy_input(spark, messy_dir):
    pairs = run_reference_sql_as_pandas(messy_dir, "substitutes")
    assert rows(
        substitution.substitution_path_distances(spark, messy_dir)
    ) == reference_paths(pairs)
    assert rows(substitution.substitution_tree(spark, messy_dir)) == reference_merges(
        pairs
    )


def make_brand_map_edges() -> list[tuple]:
    """Build edges for the positioning map tests.

    Covers a ring of three groups, a single pair, two minor brands attached to many major
    brands, and disconnected pairs.
    """
    edge_list = [
        ("soda", x, y, 10.0) for group in GROUPS for x, y in combinations(group, 2)
    ]
    edge_list += [("soda", x, y, 0.1) for x, y in ("AE", "FI", "JB")] + [
        ("pair", "", "A", 1.0)
    ]
    rng = random.Random(1)
    major_brands = [f"major {i}" for i in range(70)]
    pairs = rng.sample([*combinations(major_brands, 2)], 600)
    edge_list += [("tea", x, y, rng.uniform(50, 99)) for x, y in pairs]
    edge_list += [
        ("tea", "p", "q", 2.0),
        ("tea", "p", major_brands[0], 0.2),
        ("tea", "q", major_brands[40], 0.2),
    ]
    return edge_list + [("islands", f"{i:02} a", f"{i:02} b", 1.0) for i in range(60)]


@pytest.fixture(scope="module")
def placed(spark) -> pd.DataFrame:
    positions = spark_to_pandas(
        build_positioning_map(
            to_spark(spark, make_symmetric_scores(make_brand_map_edges()))
        )
    )
    return positions.set_index(["category", "brand"]).sort_index()


def points(positions: pd.DataFrame, category: str) -> pd.Series:
    return positions["map_x"][category] + 1j * positions["map_y"][category]


def test_map_clusters_substitution_groups(placed):
    coords = points(placed, "soda")
    small_slices = placed.loc[["soda", "pair"]]
    distances = {
        x + y: abs(coords[x] - coords[y]) for x, y in combinations("".join(GROUPS), 2)
    }
    in_group_pairs = {x + y for group in GROUPS for x, y in combinations(group, 2)}
    assert len(small_slices) == 14 and small_slices["stress"].max() < 0.25
    assert max(distances[p] for p in in_group_pairs) < min(
        distances[p] for p in distances.keys() - in_group_pairs
    )


def test_mutually_substituting_minor_brands_are_nearest_neighbors(placed):
    coords = points(placed, "tea")
    for brand, substitute in ("pq", "qp"):
        assert (coords.drop(brand) - coords[brand]).abs().idxmin() == substitute


def test_map_separates_disconnected_brands(placed):
    coords = points(placed, "islands").to_numpy()
    pair_ids = np.arange(120) // 2
    distances = np.abs(coords[:, None] - coords)
    is_connected = pair_ids[:, None] == pair_ids
    assert distances[is_connected].max() < distances[~is_connected].min()


def test_map_is_independent_of_row_order_and_partitioning(spark, configure, placed):
    configure("spark.sql.shuffle.partitions", 1)
    recomputed = spark_to_pandas(
        build_positioning_map(
            to_spark(spark, make_symmetric_scores(make_brand_map_edges()[::-1]))
        )
    )
    pd.testing.assert_frame_equal(
        recomputed.set_index(["category", "brand"]).sort_index(), placed
    )


def test_map_includes_every_brand_with_a_substitute(spark, messy_dir):
    positions = spark_to_pandas(substitution.brand_positioning_map(spark, messy_dir))
    pairs = run_reference_sql_as_pandas(messy_dir, "substitutes")
    expected = sorted(set(zip(pairs["category"], pairs["brand_x"])))
    assert sorted(zip(positions["category"], positions["brand"])) == expected
    assert np.isfinite(positions[["map_x", "map_y", "stress"]]).all(axis=None)
