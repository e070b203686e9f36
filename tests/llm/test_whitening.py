"""Tests for the bidiagonal solver and whitening against dense decompositions and exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.comparison import rows
from tests.llm.corpus import documents
from tillmark.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from tillmark.llm.queries import whitened_embeddings
from tillmark.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [1.0, 2.0, 3.0],
]


def make_matrix_with_spectrum(
    values: list[float], rows: int | None = None
) -> np.ndarray:
    """Build a matrix with the given singular values, centered if it has more rows than columns."""
    rng = np.random.default_rng(len(values))
    size = len(values)
    samples = rng.normal(size=(rows or size, size))
    left = np.linalg.qr(samples - samples.mean(axis=0) if rows else samples)[0]
    return left * values @ np.linalg.qr(rng.normal(size=(size, size)))[0]


def assert_valid_svd(matrix: np.ndarray) -> None:
    bidiagonal = bidiagonalize(matrix)
    squares = squared_singular_values(bidiagonal)
    expected = np.linalg.svd(matrix, compute_uv=False)
    np.testing.assert_allclose(
        np.sqrt(squares), expected, rtol=0, atol=1e-13 * expected[0]
    )
    squares = squares[squares > 1e-24 * squares[0]]
    vectors = right_singular_vectors(bidiagonal, squares)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-13)
    gram_product = matrix.T @ (matrix @ vectors)
    np.testing.assert_allclose(
        gram_product, vectors * squares, rtol=0, atol=1e-11 * expected[0] ** 2
    )


@pytest.mark.parametrize(
    "matrix",
    [
        np.array([[-3.0]]),
        np.eye(5),
        np.ones((6, 6)),
        np.triu(np.random.default_rng(0).normal(size=(64, 64))),
        make_matrix_with_spectrum([1.0] * 40),
        make_matrix_with_spectrum([3, 3, 3, 2 + 1e-14, 2, 2, 2 - 1e-9, 1, 0, 0]),
        make_matrix_with_spectrum(np.logspace(0, -10, 30)),
        np.diag(np.abs(np.arange(-15.0, 16)) + 1) + np.eye(31, k=1),
    ],
    ids=[
        "one",
        "identity",
        "flat",
        "random",
        "sphere",
        "clusters",
        "graded",
        "mirrored",
    ],
)
def test_singular_values_and_vectors_match_dense_svd(matrix):
    assert_valid_svd(matrix)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.integers(1, 7).flatmap(
        lambda n: arrays(float, (n, n), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_zeros_and_repeated_values(matrix):
    assert_valid_svd(matrix)


def test_zero_pivot_does_not_yield_spurious_null_vector():
    matrix = np.zeros((7, 7))
    matrix[[0, 2, 3, 6], [4, 0, 5, 3]] = 2, 2, 1, 1
    assert_valid_svd(matrix)


def test_tiny_singular_values_have_high_relative_accuracy():
    diagonal = np.logspace(-60, 0, 7)
    upper = np.logspace(-50, 0, 6)
    q, e = ([Fraction(x) ** 2 for x in band] for band in (diagonal, upper))

    def exact_count_below(shift: Fraction) -> int:
        count, offset = 0, -shift
        for q_i, e_i in zip(q, [*e, 0]):
            count += q_i + offset < 0
            offset = offset * e_i / (q_i + offset) - shift
        return count

    squares = squared_singular_values(Bidiagonal(diagonal, upper, np.eye(7)))
    for index, value in enumerate(squares[::-1]):
        bracket = (Fraction(value * (1 + sign * 1e-14)) for sign in (-1, 1))
        assert list(map(exact_count_below, bracket)) == [index, index + 1]


def test_tree_qr_preserves_low_variance_components(spark):
    deviations = np.logspace(0, -9, 6)
    points = make_matrix_with_spectrum(deviations * math.sqrt(3000), rows=3000) + 1
    df = documents(spark, enumerate(points.tolist()), SCHEMA).repartition(7)
    model = fit_whitening(df, fan_in=2)
    np.testing.assert_allclose(model.deviations, deviations, rtol=1e-5)
    whitened = np.array(
        [vector for _, vector in rows(whiten(df, model), "vec_id", "whitened")]
    )
    max_error = np.abs(np.cov(whitened.T, bias=True) - np.eye(6)).max()
    assert max_error < 1e-5 and identity_error(df, model) == pytest.approx(
        max_error, abs=1e-12
    )


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    collinear_rows = [(None, [0.0, 0.0]), *[(7, [3.0, 4.0])] * 2, (8, [6.0, 8.0])]
    df = documents(spark, [*enumerate(INVALID_VECTORS), *collinear_rows], SCHEMA)
    model = fit_whitening(df)
    assert model.count == 4 and model.explained == pytest.approx([1])
    assert model.directions.ravel() == pytest.approx([0.6, 0.8])
    result = whiten(df, model, "score")
    assert result.columns == df.columns
    actual = [
        vector and round(vector[0], 6) for _, vector in rows(result, "vec_id", "score")
    ]
    assert actual == [-1.414214, *[None] * 6, 0, 0, 1.414214]


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]] * 3], ids=["none", "null", "same"]
)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    df = documents(spark, enumerate(vectors), SCHEMA)
    assert not len(fit_whitening(df).deviations)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_eigendecomposition_of_deduplicated_vectors(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(90, 20)) * np.linspace(0.1, 2, 20)
    points[60:] = points[0]
    invalid_rows = [
        (-1 - n, vector) for n, vector in enumerate([*INVALID_VECTORS, [1e30] * 20])
    ]
    df = documents(spark, [*invalid_rows, *enumerate(points.tolist())], SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = np.array(rows(whitened_embeddings(spark, str(tmp_path)))).reshape(
        90, 16, 7
    )

    quantized = np.floor(64 * points).astype(int) + 1_000_000
    distinct = quantized[:60]
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((quantized - distinct.mean(axis=0)) @ directions / np.sqrt(variances))[
        :, :-17:-1
    ]
    assert (actual[:, :, 1] == np.arange(1, 17)).all() and (actual[:, :, 2] == 60).all()
    assert (
        actual[:, :, 3].T == ((60 * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual[0, :, 4] * expected[0])
    np.testing.assert_allclose(actual[:, :, 4], expected * signs, atol=1e-10)
    np.testing.assert_allclose(actual[0, :, 5], variances[:-17:-1] / variances.sum())
    assert actual[:, :, 6].max() < 1e-12
