"""Test merged scatter statistics against exact arithmetic on the full centered dataset."""

from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import documents
from tillmark.llm.saved_models import load_scatter_stats, save_scatter_stats
from tillmark.llm.spreads import ScatterStats, compute_scatter_stats, merge_spreads
from tillmark.llm.whitening import fit_whitening, fit_whitening_from_stats

SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, points):
    return documents(spark, enumerate(np.asarray(points, float).tolist()), SCHEMA)


def assert_stats_match(stats: ScatterStats, points: np.ndarray) -> None:
    exact = points.astype(object)
    scaled_deviations = len(exact) * exact - exact.sum(axis=0)
    expected_scatter = (
        scaled_deviations.T @ scaled_deviations / len(exact) ** 2
    ).astype(float)
    assert stats.count == len(points)
    np.testing.assert_allclose(
        stats.mean, (exact.sum(axis=0) / len(exact)).astype(float), 1e-15
    )
    actual_scatter = stats.triangle.T @ stats.triangle
    np.testing.assert_allclose(
        actual_scatter, expected_scatter, rtol=0, atol=1e-13 * expected_scatter.max()
    )


def test_stats_are_numerically_stable_with_large_offset_and_drift(spark):
    drift = np.arange(5000)[:, None] // 700
    points = np.random.default_rng(0).integers(-9, 9, (5000, 4)) + drift + 10**12
    df = embeddings(spark, points)
    assert_stats_match(compute_scatter_stats(df.coalesce(1)), points)
    assert_stats_match(
        compute_scatter_stats(df.repartitionByRange(5, "vec_id"), fan_in=2), points
    )


def test_merging_saved_batch_stats_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(1)
    batches = [
        rng.integers(-50, 50, (size, 3)) + 40 * size for size in (0, 1, 30, 0, 2)
    ]
    for batch_id, points in enumerate(batches):
        save_scatter_stats(
            spark,
            compute_scatter_stats(embeddings(spark, points)),
            f"{tmp_path}/{batch_id}",
        )
    merged = reduce(
        merge_spreads, (load_scatter_stats(spark, f"{tmp_path}/{n}") for n in range(5))
    )
    assert_stats_match(merged, np.vstack(batches))
    full_model = fit_whitening(embeddings(spark, np.vstack(batches)), components=2)
    for actual, expected in zip(
        fit_whitening_from_stats(merged, components=2), full_model
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-10)
    with pytest.raises(ValueError, match="width 3 and 1"):
        merge_spreads(merged, compute_scatter_stats(embeddings(spark, [[1.0]])))
