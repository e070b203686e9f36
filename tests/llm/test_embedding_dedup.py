"""Tests for cover trees and embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import documents, reference_component_ids
from tillmark.llm import embedding_dedup
from tillmark.llm.cover_tree import build_tree, find_similar_pairs
from tillmark.llm.embedding_dedup import group_similar_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count: int, dims: int, seed: int) -> np.ndarray:
    """Generate clustered unit vectors, from near-identical to far below the similarity threshold."""
    centers = np.random.default_rng(dims).normal(size=(6, dims))
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0, 1e-9, 0.01, 0.1, 0.15, 0.2, 2], (count, 1))
    points = centers[rng.integers(6, size=count)] + noise_scale * rng.normal(
        size=(count, dims)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dims", [1, 2, 5, 64])
@pytest.mark.parametrize("min_cosine", [0.98, 0.3, -0.5])
def test_dual_tree_traversal_matches_brute_force(dims, min_cosine):
    trees = [
        build_tree(generate_clustered_vectors(count, dims, count))[0]
        for count in (400, 300, 1)
    ]
    for left in trees:
        for right in trees:
            expected = left.points @ right.points.T >= min_cosine
            assert np.array_equal(find_similar_pairs(left, right, min_cosine), expected)


def test_tree_levels_are_nested_and_radii_halve():
    tree, _ = build_tree(generate_clustered_vectors(2000, 3, 0))
    for start, stop, radius, first_child, count in tree.nodes[
        tree.nodes["radius"] > 1e-3
    ].tolist():
        children = tree.nodes[first_child : first_child + count]
        distances = np.linalg.norm(tree.points[start:stop] - tree.points[start], axis=1)
        assert distances.max() < radius + 1e-7
        assert [*children["start"], stop] == [start, *children["stop"]]
        assert (
            children["radius"].max() <= 2 ** (math.ceil(math.log2(radius)) - 1) + 1e-7
        )


@pytest.mark.parametrize("tile_bytes", [1, 10_000, 1 << 20])
def test_groups_match_brute_force_across_blocks_levels_and_tiles(spark, tile_bytes):
    points = generate_clustered_vectors(700, 6, 1)
    rng = np.random.default_rng(2)
    labels = rng.choice([0, 0, 0, 1, 2], len(points))
    ids = rng.permutation(len(points)).tolist()
    scaled = points * rng.choice([0.5, 1, 1, 1e200], (len(points), 1))
    adjacency = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = sorted(
        zip(ids, adjacency.sum(axis=1), components, np.equal(ids, components))
    )
    df = documents(spark, zip(ids, scaled.tolist(), labels.tolist()), SCHEMA)
    assert (
        rows(group_similar_embeddings(df, block_vectors=30, tile_bytes=tile_bytes))
        == expected
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    boundary = np.float32(math.tan(math.acos(0.98)))
    inside, outside = (
        float(np.nextafter(boundary, np.float32(direction))) for direction in (0, 1)
    )
    y_label_pairs = [(0.0, 0), (inside, 0), (0.0, 1), (outside, 1)]
    vectors = [(n, [1.0, y], label) for n, (y, label) in enumerate(y_label_pairs)]
    df = documents(spark, vectors, SCHEMA.replace("double", "float"))
    assert rows(group_similar_embeddings(df), "vec_id", "n_links") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


@pytest.fixture
def compared(monkeypatch) -> list[tuple]:
    """Record the block pairs sent to Spark tasks for comparison."""
    block_pairs = []
    original_traverse = embedding_dedup._traverse

    def traverse_spy(trees, pairs, min_cosine):
        block_pairs.extend(rows(pairs, "left", "right"))
        return original_traverse(trees, pairs, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_traverse", traverse_spy)
    return block_pairs


def test_prunes_distant_block_pairs(spark, compared):
    angles = [
        (0.6 + quadrant * math.pi / 2 + step / 100)
        for quadrant in range(4)
        for step in range(20)
    ]
    vectors = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    groups = group_similar_embeddings(
        documents(spark, vectors, SCHEMA), block_vectors=20
    )
    assert compared == [(f"/{n}", f"/{n}") for n in range(4)]
    assert rows(groups.filter("kept"), "vec_id", "n_links") == [
        (n, 19) for n in (0, 20, 40, 60)
    ]


def test_prunes_block_pairs_for_noisy_high_dimensional_clusters(spark, compared):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(100, 64)), 40, axis=0) + rng.normal(
        0, 0.14, (4000, 64)
    )
    points[::100] = rng.normal(size=(40, 64))
    df = documents(
        spark, ((n, row, 0) for n, row in enumerate(points.tolist())), SCHEMA
    )
    groups = rows(group_similar_embeddings(df, block_vectors=50), "vec_id", "n_links")
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert groups == list(
        enumerate((normalized @ normalized.T >= 0.98).sum(axis=1) - 1)
    )
    n_blocks = sum(left == right for left, right in compared)
    assert n_blocks >= 100 and len(compared) < 0.1 * n_blocks * (n_blocks + 1) / 2


def test_splits_collinear_vectors_into_blocks(spark, compared):
    df = documents(spark, [(n, [n + 1.0, 0.0], 0) for n in range(90)], SCHEMA)
    groups = group_similar_embeddings(df, block_vectors=40)
    assert (
        rows(groups, "n_links", "component_id") == [(89, 0)] * 90 and len(compared) >= 6
    )


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    vectors += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in vectors]
    vectors += [*[(30, [1.0, 1.0], 1)] * 2, (None, [2.0, 2.0], 1)]
    expected = [(None, 2, 30, False), *singletons, *[(30, 2, 30, True)] * 2]
    assert rows(group_similar_embeddings(documents(spark, vectors, SCHEMA))) == expected
    assert group_similar_embeddings(documents(spark, [], SCHEMA)).collect() == []
