"""Per-category ridge regressions showing which pre-period features are associated with growth."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, covar_pop, lit

from tillmark.columns import CATEGORY, MODEL_INPUTS
from tillmark.functions.aggregates import safe_stddev_pop
from tillmark.functions.numeric import zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.grouping import apply_per_group
from tillmark.operators.growth.ranking import GROWTH


def fit_category_coefficients(
    brands: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    label_col: str = GROWTH,
    penalty: float = 0.1,
) -> DataFrame:
    """Return the coefficient of each standardized feature per category, or 0 if it is constant.

    The fit minimizes the mean squared error plus ``penalty`` times the sum of squared coefficients.
    It needs only the covariances, which Spark aggregates, so each category reduces to one small
    linear system regardless of its row count.
    """
    stack_args = ", ".join(
        f"{i}, '{name}', double({name})" for i, name in enumerate(features)
    )
    stack_expr = f"stack({len(features)}, {stack_args}) AS (place, feature, value)"
    moments = (
        brands.where(all_not_null(CATEGORY))
        .selectExpr(CATEGORY, *features, label_col, stack_expr)
        .groupBy(CATEGORY, "place", "feature")
        .agg(
            count("*").alias("training_rows"),
            zero_if_null(safe_divide(lit(1), safe_stddev_pop("value"))).alias("scale"),
            array(*(covar_pop("value", name) for name in features)).alias(
                "with_features"
            ),
            covar_pop("value", label_col).alias("with_label"),
        )
    )
    result_schema = "feature string, coefficient double, training_rows bigint"
    return apply_per_group(
        moments, [CATEGORY], partial(_solve_ridge, penalty=penalty), result_schema
    )


def _solve_ridge(moments: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Solve the normal equations from one row of covariances per feature."""
    moments = moments.sort_values("place")
    scale = moments["scale"].to_numpy()
    correlations = np.stack(moments["with_features"]) * np.outer(scale, scale)
    ridge_matrix = correlations + penalty * np.eye(len(scale))
    return moments.assign(
        coefficient=np.linalg.solve(ridge_matrix, moments["with_label"] * scale)
    )
