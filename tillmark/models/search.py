"""Cross-validate several model families and blend the best-performing ones."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.util import inheritable_thread_target

from tillmark.columns import ITEM_KEYS, MODEL, MODEL_INPUTS
from tillmark.functions.aggregates import safe_corr
from tillmark.models.growth import RIDGE_PENALTY, build_feature_stages
from tillmark.sources.scratch import materialize

LABEL = "actual_score"
BLEND = "blend"
LEADERBOARD_SCHEMA = (
    "model_rank int, model_name string, blend_weight double, cv_rmse double, "
    "cv_correlation double, later_rmse double, later_correlation double"
)

_ALL_FOLDS = -1
_CONCURRENT_FITS = 8
_BLEND_ITERATIONS = 20


@dataclass(frozen=True)
class SearchResult:
    """The ``leaderboard``, and the refitted ``blend`` (``None`` if there were too few brands)."""

    leaderboard: DataFrame
    blend: PipelineModel | None


def default_families(seed: int = 0) -> dict[str, Estimator]:
    """Return the default candidate estimators.

    Tree models learn nonlinearities directly, so they use only the raw ``numbers`` vector.
    """
    tree_params = {"featuresCol": "numbers", "minInstancesPerNode": 10, "seed": seed}
    return {
        "ridge": LinearRegression(regParam=RIDGE_PENALTY, solver="normal"),
        "elastic_net": LinearRegression(
            regParam=0.01, elasticNetParam=0.5, solver="normal"
        ),
        "random_forest": RandomForestRegressor(
            numTrees=20, maxDepth=7, featureSubsetStrategy="0.6", **tree_params
        ),
        "boosted_trees": GBTRegressor(
            maxIter=12, maxDepth=3, stepSize=0.25, **tree_params
        ),
    }


def search_models(
    train_df: DataFrame,
    test_df: DataFrame,
    families: Mapping[str, Estimator] | None = None,
    folds: int = 3,
    seed: int = 0,
) -> SearchResult:
    """Rank model families by cross-validated RMSE on ``train_df`` and blend the best.

    Both cohorts must contain ``actual_score``. Folds are grouped by brand to prevent label leakage
    from duplicate rows. ``test_df`` is excluded from model selection and used only for the
    ``later_*`` metrics, which are the unbiased estimates for the blend.
    """
    spark = train_df.sparkSession
    estimators = {
        name: family.copy().setParams(labelCol=LABEL, predictionCol=name)
        for name, family in (families or default_families(seed)).items()
    }
    assembler = VectorAssembler(
        inputCols=[f"{n}_value" for n in MODEL_INPUTS], outputCol="numbers"
    )
    feature_stages = [*build_feature_stages(), assembler]
    fold = pmod(xxhash64(lit(seed), *ITEM_KEYS), lit(folds)).alias("fold")
    features_df = PipelineModel(feature_stages).transform(train_df)
    cv_df = materialize(features_df.select(fold, "features", "numbers", LABEL))
    nonempty_folds = cv_df.agg(collect_set("fold")).first()[0]
    if len(nonempty_folds) < 2:
        return SearchResult(spark.createDataFrame([], LEADERBOARD_SCHEMA), None)

    train_splits = {
        fold_id: cv_df.filter(col("fold") != fold_id) for fold_id in nonempty_folds
    }
    models_by_fold = _fit_all(estimators, {**train_splits, _ALL_FOLDS: cv_df})
    oof_predictions = materialize(
        _predict_out_of_fold(cv_df, {n: models_by_fold[n] for n in nonempty_folds})
    )
    weights = _fit_blend_weights(oof_predictions, list(estimators))
    blend_sql = " + ".join(
        f"{weight}D * {name}" for name, weight in weights.items() if weight
    )

    def evaluate_with_blend(predictions: DataFrame, prefix: str) -> DataFrame:
        return _evaluate_predictions(
            predictions.withColumn(BLEND, expr(blend_sql)), [*estimators, BLEND], prefix
        )

    refitted_models = models_by_fold[_ALL_FOLDS]
    test_predictions = PipelineModel(
        [*feature_stages, *refitted_models.values()]
    ).transform(test_df)
    metrics_df = evaluate_with_blend(oof_predictions, "cv").join(
        evaluate_with_blend(test_predictions, "later"), MODEL, "left"
    )
    base_models = [model for name, model in refitted_models.items() if weights[name]]
    blend_stage = SQLTransformer(
        statement=f"SELECT *, {blend_sql} AS prediction FROM __THIS__"
    )
    return SearchResult(
        _build_leaderboard(metrics_df, weights),
        PipelineModel([*feature_stages, *base_models, blend_stage]),
    )


def _fit_all(
    estimators: Mapping[str, Estimator], train_splits: Mapping[int, DataFrame]
) -> dict[int, dict[str, Transformer]]:
    """Fit every estimator on every split, concurrently since each fit is a series of short jobs."""
    spark = next(iter(train_splits.values())).sparkSession
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures_by_fold = {
            fold: {
                name: pool.submit(
                    inheritable_thread_target(spark)(estimator.copy().fit), train_df
                )
                for name, estimator in estimators.items()
            }
            for fold, train_df in train_splits.items()
        }
    return {
        fold: {name: future.result() for name, future in futures.items()}
        for fold, futures in futures_by_fold.items()
    }


def _predict_out_of_fold(
    cv_df: DataFrame, models_by_fold: Mapping[int, Mapping[str, Transformer]]
) -> DataFrame:
    fold_predictions = [
        PipelineModel(list(models.values()))
        .transform(cv_df.filter(col("fold") == fold))
        .select(LABEL, *models)
        for fold, models in models_by_fold.items()
    ]
    return reduce(DataFrame.unionByName, fold_predictions)


def _evaluate_predictions(
    predictions: DataFrame, models: Iterable[str], prefix: str
) -> DataFrame:
    squared_error = F.pow(col("prediction") - col(LABEL), 2)
    return (
        predictions.unpivot(LABEL, list(models), MODEL, "prediction")
        .groupBy(MODEL)
        .agg(
            sqrt(avg(squared_error)).alias(f"{prefix}_rmse"),
            safe_corr("prediction", LABEL).alias(f"{prefix}_correlation"),
        )
    )


def _fit_blend_weights(
    oof_predictions: DataFrame, models: list[str]
) -> dict[str, float]:
    """Fit blend weights by greedy ensemble selection with replacement.

    A blend's MSE can be derived from the mean pairwise products of its models' residuals, so one
    aggregation is enough. The best blend across iterations is returned, and it is never worse than
    the best single model.
    """
    residual_products = [
        f"avg(({a} - {LABEL}) * ({b} - {LABEL}))" for a in models for b in models
    ]
    moments = np.reshape(
        oof_predictions.selectExpr(*residual_products).first(), (len(models), -1)
    )

    def compute_mse(counts: np.ndarray) -> float:
        return counts @ moments @ counts / counts.sum() ** 2

    ensembles = [np.zeros(len(models))]
    for _ in range(_BLEND_ITERATIONS):
        ensembles.append(min(ensembles[-1] + np.eye(len(models)), key=compute_mse))
    best_counts = min(ensembles[1:], key=compute_mse)
    return dict(zip(models, (best_counts / best_counts.sum()).tolist()))


def _build_leaderboard(
    metrics_df: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Rank ``metrics_df`` (one row per model) by cross-validated RMSE and add blend weights."""
    fields = ("cv_rmse", MODEL, "cv_correlation", "later_rmse", "later_correlation")
    sorted_df = metrics_df.agg(
        sort_array(collect_list(struct(*fields))).alias("models")
    )
    ranked_df = sorted_df.select(posexplode("models")).select("pos", "col.*")
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    return ranked_df.select(
        (col("pos") + 1).alias("model_rank"),
        MODEL,
        try_element_at(weight_map, MODEL).alias("blend_weight"),
        *(name for name in fields if name != MODEL),
    )
