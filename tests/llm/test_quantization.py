"""Tests for adaptive bounds and product quantization against brute-force centroid search."""

import math
from hashlib import sha256

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import documents
from tillmark.llm.adaptive_bounds import (
    adapt_bound_count,
    update_bounds,
    compute_exact_bounds,
)
from tillmark.llm.quantization import quantize_vectors
from tillmark.llm.queries import compressed_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def update_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    assignments = squared_distances(points, codebook).argmin(axis=1)
    clusters = (points[assignments == i] for i in range(len(codebook)))
    return np.array(
        [
            c.sum(axis=0) // len(c) if len(c) else centroid
            for c, centroid in zip(clusters, codebook)
        ]
    )


def reference_quantization(
    vectors: np.ndarray, n_subspaces: int, n_centroids: int, iterations: int
) -> tuple:
    """Return per-row codes, per-row errors and the codebooks for integer vectors sorted by ID."""
    distances, codebooks = [], []
    for points in np.split(vectors, n_subspaces, axis=1):
        codebook = points[:n_centroids]
        for _ in range(iterations):
            codebook = update_centroids(points, codebook)
        distances.append(squared_distances(points, codebook))
        codebooks.append(codebook)
    codes = [bytes(row.tolist()) for row in np.argmin(distances, axis=2).T]
    return codes, np.min(distances, axis=2).sum(axis=0), np.array(codebooks)


@pytest.mark.parametrize("entries", [1, 2, 3, 16, 40])
@pytest.mark.parametrize("span", [2, 30, 5000, 300_000_000])
def test_bounds_hold_and_assignments_match_brute_force_for_any_bound_count(
    entries, span
):
    rng = np.random.default_rng(entries)
    points = rng.integers(-span, span, (600, 3))
    codebook = points[:entries]
    bounds = compute_exact_bounds(points, codebook, 4)
    for n_candidates in (4, 1, 3, 7, 7, 2, 2, 5):
        old_codebook = codebook
        codebook = update_centroids(points, codebook)
        bounds, _ = update_bounds(points, bounds, old_codebook, codebook, n_candidates)
        sq_distances = squared_distances(points, codebook)
        assert bounds.entries.shape == bounds.lower.shape == (600, n_candidates + 1)
        assert np.array_equal(bounds.entries[:, 0], sq_distances.argmin(axis=1))
        assert (bounds.upper**2 >= sq_distances.min(axis=1)).all()
        assert (np.diff(bounds.lower) >= 0).all()
        for centroid_ids, lower in zip(bounds.entries.T, bounds.lower.T):
            sq_distances[np.arange(600), centroid_ids] = np.iinfo(np.int64).max
            assert (lower**2 <= sq_distances.min(axis=1)).all()


def test_converged_clusters_skip_search_and_reduce_bound_count():
    rng = np.random.default_rng(0)
    points = np.tile(rng.integers(-9000, 9000, (16, 8)), (50, 1)) + rng.integers(
        0, 99, (800, 8)
    )
    old_codebook = points[:16]
    new_codebook = update_centroids(points, points[:16])
    _, depths = update_bounds(
        points,
        compute_exact_bounds(points, old_codebook, 4),
        old_codebook,
        new_codebook,
        4,
    )
    assert not depths.any()
    assert adapt_bound_count(np.bincount(depths, minlength=6), 16) == 2


@pytest.mark.parametrize(
    ("depth_counts", "rivals"),
    [
        ([50, 20, 15, 12, 1, 2], 3),
        ([30, 20, 15, 15, 12, 8], 4),
        ([5, 5, 10, 20, 30, 30], 5),
    ],
)
def test_bound_count_adapts_to_pruning_effectiveness(depth_counts, rivals):
    assert adapt_bound_count(np.array(depth_counts), 16) == rivals


@pytest.mark.parametrize("scale", [1, 20_000_000])
def test_tied_and_large_distances_are_exact(spark, scale):
    points = np.random.default_rng(3).normal(size=(300, 6))
    df = documents(
        spark, ((n, row, 0) for n, row in enumerate(points.tolist())), SCHEMA
    )
    quantized = quantize_vectors(df, parts=2, entries=20, iterations=3, scale=scale)
    codes, errors, codebooks = reference_quantization(
        np.floor(scale * points).astype(int), 2, 20, 3
    )
    assert rows(quantized.rows) == list(zip(range(300), codes, errors))
    assert np.array_equal(quantized.codebooks, codebooks)


def test_handles_invalid_rows_and_fewer_vectors_than_centroids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1e9, 0.0, 0.0],
        [1e300] * 3,
        [1.0] * 9000,
    ]
    valid_rows = [
        *[(9, [1.0, -2.0, 0.25], 1)] * 2,
        (9, [0.0, 0.0, 0.0], None),
        (None, [3.0] * 3, 2),
    ]
    df = documents(
        spark,
        [*((n, v, 0) for n, v in enumerate(invalid_vectors)), *valid_rows],
        SCHEMA,
    )
    quantized = quantize_vectors(df, parts=2, iterations=2, scale=4)
    assert rows(quantized.rows) == [
        (None, b"\3\3", 0),
        (9, b"\0\0", 0),
        *[(9, b"\1\1", 0)] * 2,
    ]
    reconstructed = quantized.rows.filter("code = X'0101'").select(quantized.restored())
    assert reconstructed.first()[0] == [1.125, -1.875, 0.375, 0.125]


def test_query_matches_reference_quantization(spark, tmp_path):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(500, 16)) / 8
    labels = [None, 1, 1, 1, 2] * 100
    points[::3] = points[0]
    input_rows = [
        *zip(range(500), points.tolist(), labels),
        (-1, [math.inf] * 16, 1),
        (-2, None, 2),
    ]
    documents(spark, reversed(input_rows), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    codes, errors, codebooks = reference_quantization(
        np.floor(4096 * points).astype(int), 8, 16, 6
    )
    error_by_label = {label: errors[np.equal(labels, label)].sum() for label in labels}
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    assert rows(compressed_embeddings(spark, str(tmp_path))) == [
        (n, codes[n].hex(), errors[n], error_by_label[labels[n]], digest)
        for n in range(500)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert compressed_embeddings(spark, str(tmp_path)).collect() == []
