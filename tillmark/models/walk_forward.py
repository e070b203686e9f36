"""Walk-forward ridge regression: one model per period, fitted on all preceding periods.

A ridge fit needs only the row count, means and covariances, and these sufficient statistics can be
merged across periods. A single aggregation therefore serves every model, and the data collected to
the driver scales with the number of periods rather than the number of samples.
"""

from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop

from tillmark.columns import QUARTER
from tillmark.functions.numeric import zero_if_null

_MODEL_SCHEMA = f"{QUARTER} string, training_rows bigint, intercept double, coefficients map<string,double>"


class _Moments(NamedTuple):
    """Summary statistics for the features and the label, with the label in the last position."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def fit_walk_forward(
    samples: DataFrame, features: Sequence[str], label: str, penalty: float = 0.1
) -> DataFrame:
    """Fit a ridge model for each quarter after the first, using only earlier quarters' samples.

    Each model minimizes the mean squared error plus ``penalty`` times the squared coefficients of
    the standardized features. Coefficients are returned on the original feature scales. Nulls are
    treated as 0, and constant features get a zero coefficient.
    """
    moments_by_quarter = _quarterly_moments(samples, [*features, label])
    quarters, models = sorted(moments_by_quarter), []
    for quarter, train_moments in zip(
        quarters[1:], accumulate(map(moments_by_quarter.get, quarters), _pooled)
    ):
        weights = _solve_ridge(train_moments, penalty)
        intercept = float(train_moments.mean[-1] - train_moments.mean[:-1] @ weights)
        models.append(
            (
                quarter,
                train_moments.rows,
                intercept,
                dict(zip(features, weights.tolist())),
            )
        )
    return samples.sparkSession.createDataFrame(models, _MODEL_SCHEMA)


def predict_walk_forward(
    samples: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``predicted_score`` using each quarter's model, dropping samples that have no model."""
    terms = (
        col("coefficients")[name] * zero_if_null(name).cast("double")
        for name in features
    )
    score = sum(terms, col("intercept")).alias("predicted_score")
    return samples.join(models, QUARTER).select(*samples.columns, score)


def _quarterly_moments(
    samples: DataFrame, columns: Sequence[str]
) -> dict[str, _Moments]:
    values = [zero_if_null(name).cast("double") for name in columns]
    stats_df = samples.groupBy(QUARTER).agg(
        count("*"),
        array(*(covar_pop(*pair) for pair in combinations_with_replacement(values, 2))),
        *(array(*map(agg_func, values)) for agg_func in (avg, F.min, F.max)),
    )
    moments = {}
    for quarter, row_count, upper_triangle, *stats in stats_df.collect():
        covariance = np.zeros((len(values), len(values)))
        upper_idx = np.triu_indices(len(values))
        covariance[upper_idx] = covariance.T[upper_idx] = upper_triangle
        mean, minimum, maximum = np.array(stats)
        moments[quarter] = _Moments(row_count, mean, covariance, minimum, maximum)
    return moments


def _pooled(one: _Moments, other: _Moments) -> _Moments:
    row_count = one.rows + other.rows
    mean_delta = other.mean - one.mean
    weight = other.rows / row_count
    within_cov = (1 - weight) * one.covariance + weight * other.covariance
    between_cov = weight * (1 - weight) * np.outer(mean_delta, mean_delta)
    bounds = np.minimum(one.least, other.least), np.maximum(
        one.greatest, other.greatest
    )
    return _Moments(
        row_count, one.mean + weight * mean_delta, within_cov + between_cov, *bounds
    )


def _solve_ridge(moments: _Moments, penalty: float) -> np.ndarray:
    nonconstant = np.flatnonzero(moments.least[:-1] < moments.greatest[:-1])
    std = np.sqrt(moments.covariance[nonconstant, nonconstant])
    correlations = moments.covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
        std, std
    )
    system = correlations + penalty * np.eye(len(nonconstant))
    weights = np.zeros(len(moments.mean) - 1)
    weights[nonconstant] = (
        np.linalg.solve(system, moments.covariance[nonconstant, -1] / std) / std
    )
    return weights
