"""PCA whitening of embeddings using the SVD of the centered data.

``spreads`` reduces the centered rows to a triangular R factor by QR decomposition. R has the same
singular values and right singular vectors as the full matrix, and ``bidiagonal`` computes them. The
covariance matrix is never formed, because squaring would lose half the significant digits in
low-variance directions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, when

from tillmark.llm.bidiagonal import (
    EPSILON,
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from tillmark.llm.spreads import (
    FAN_IN,
    ScatterStats,
    compute_scatter_stats,
    reduce_vectors,
)
from tillmark.llm.vectors import as_matrix, as_vectors, is_finite


class Whitening(NamedTuple):
    """A whitening transform fitted on ``count`` rows.

    ``directions`` holds unit column vectors in descending order of standard deviation.
    ``explained`` is the explained variance ratio of each direction.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, fan_in: int = FAN_IN
) -> Whitening:
    """Fit a whitening transform on ``embedding``, keeping the top ``components`` (default: all).

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ
    from the most common length. Duplicate rows are included and other columns are ignored.
    Zero-variance directions are dropped, so empty input or a single vector yields no components.
    Directions with equal variance may be any orthonormal basis of their subspace. Signs are chosen
    so that each direction's largest-magnitude entry is positive.

    Each task holds one Arrow batch and one R factor, whose size is quadratic in the embedding
    dimension, and merges at most ``fan_in`` R factors.
    """
    return fit_whitening_from_stats(
        compute_scatter_stats(embeddings, fan_in), components
    )


def fit_whitening_from_stats(
    stats: ScatterStats, components: int | None = None
) -> Whitening:
    """Fit like ``fit_whitening`` from scatter statistics, such as those merged across batches."""
    count = stats.count
    mean = stats.mean + stats.mean_error
    dim = len(stats.mean)
    r_factor = np.pad(stats.triangle, ((0, dim - len(stats.triangle)), (0, 0)))
    scale = np.abs(r_factor).max(initial=0)
    if not scale:
        return Whitening(count, mean, np.zeros((dim, 0)), np.zeros(0), np.zeros(0))
    bidiagonal = bidiagonalize(r_factor / scale)
    eigenvalues = squared_singular_values(bidiagonal)
    stddevs = scale * np.sqrt(eigenvalues / count)
    # Rounding error that the Householder reflections and the mean leave in a zero-variance direction.
    noise_floor = dim * EPSILON * (4 * stddevs[0] + np.abs(mean).max())
    top_indices = np.flatnonzero(stddevs > noise_floor)[:components]
    directions = right_singular_vectors(bidiagonal, eigenvalues[top_indices])
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), top_indices])
    return Whitening(
        count,
        mean,
        directions,
        stddevs[top_indices],
        eigenvalues[top_indices] / eigenvalues.sum(),
    )


def whiten(
    embeddings: DataFrame, model: Whitening, output_col: str = "whitened"
) -> DataFrame:
    """Add the centered, rotated and scaled ``embedding`` as ``output_col``.

    The result is null for vectors that fitting would skip. An existing ``output_col`` is replaced.
    No shuffle is needed, and the model size depends only on the embedding dimension.
    """
    mean = model.mean
    transform = model.directions / model.deviations

    def project(vectors: pa.Array) -> pa.Array:
        projected = as_vectors(
            (as_matrix(vectors.drop_null(), len(mean)) - mean) @ transform
        )
        is_not_null = vectors.is_valid().to_numpy(False)
        return projected.take(pa.array(np.cumsum(is_not_null) - 1, mask=~is_not_null))

    vector = col("embedding").cast("array<double>")
    valid_vector = when(is_finite(vector) & (size(vector) == len(mean)), vector)
    return embeddings.withColumn(
        output_col, arrow_udf(project, "array<double>")(valid_vector)
    )


def identity_error(embeddings: DataFrame, model: Whitening) -> float | None:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on other data. Returns ``None`` if
    no rows can be whitened.
    """
    num_components = len(model.deviations)
    whitened = whiten(embeddings.select("embedding"), model, "vector").select("vector")
    count, *_, r_factor = reduce_vectors(whitened, num_components)
    return (
        float(np.abs(r_factor.T @ r_factor / count - np.eye(num_components)).max())
        if count
        else None
    )
