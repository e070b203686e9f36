"""Distributed model inference and tracking of externally generated predictions."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    desc,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from tillmark.columns import BRAND, CATEGORY, MODEL, MODEL_INPUTS, ROW_ID
from tillmark.functions.numeric import finite_or_null, zero_if_null
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.grouping import join_group_values
from tillmark.operators.core.ordering import top_n_per_group
from tillmark.sources.schemas import require_columns

PredictorFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]

_NUMERIC_TERM_FIELDS = ("lower_bound", "upper_bound", "base", "slope")


def predict_scores(
    df: DataFrame,
    model: Transformer | PredictorFactory,
    input_cols: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Add a ``prediction`` column by running a trained model on the executors.

    ``model`` is a fitted MLlib model or pipeline, or a factory that loads any other model (once
    per worker) and returns a function mapping a matrix of ``input_cols`` to a vector of scores.
    """
    if isinstance(model, Transformer):
        return model.transform(df).select(*df.columns, "prediction")
    predict_udf = predict_batch_udf(
        model,
        return_type=DoubleType(),
        batch_size=10_000,
        input_tensor_shapes=[[len(input_cols)]],
    )
    inputs = [
        zero_if_null(finite_or_null(col(name).cast("double"))) for name in input_cols
    ]
    return df.withColumn("prediction", predict_udf(array(*inputs)))


def predict_with_models(
    features: DataFrame, models: Mapping[str, Transformer | PredictorFactory]
) -> DataFrame:
    """Score every row with each named model, in a single scan and without a shuffle."""
    scored = features.select(ROW_ID, *MODEL_INPUTS)
    prediction_structs = []
    for index, (name, model) in enumerate(models.items()):
        scored = predict_scores(scored, model).withColumnRenamed(
            "prediction", f"_model_{index}"
        )
        prediction_structs.append(
            struct(lit(name).alias(MODEL), col(f"_model_{index}").alias("value"))
        )
    prediction_array = array(*prediction_structs).cast(
        f"array<struct<{MODEL}:string,prediction:double>>"
    )
    return scored.select(ROW_ID, inline(prediction_array))


def score_additive_models(features: DataFrame, terms: DataFrame) -> DataFrame:
    """Score every row with each additive model in a table of piecewise linear terms.

    A term adds ``base + slope * value`` when its input is within its bounds, and a term without
    an input (an intercept) always adds its base. Terms containing a non-finite number are skipped.
    The models are broadcast as a single value to avoid shuffling the feature rows.
    """
    inputs = [
        zero_if_null(finite_or_null(col(name).cast("double"))) for name in MODEL_INPUTS
    ]
    feature_vectors = features.select(ROW_ID, array(lit(0.0), *inputs).alias("values"))

    def add_term(acc: Column, term: Column) -> Column:
        value = col("values")[term["input"]]
        out_of_bounds = (term["input"] > 0) & (
            (value < term.lower_bound) | (value >= term.upper_bound)
        )
        return when(out_of_bounds, acc).otherwise(acc + term.base + term.slope * value)

    joined = join_group_values(feature_vectors, _pack_models(terms)).select(
        ROW_ID, "values", inline("models")
    )
    return joined.select(
        ROW_ID, MODEL, aggregate("terms", lit(0.0), add_term).alias("prediction")
    )


def join_predictions(
    df: DataFrame,
    predictions: DataFrame,
    join_keys: Sequence[str] = (ROW_ID,),
    also: Iterable[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join finite predictions to ``df`` as ``predicted_score``, along with the columns in ``also``.

    With ``how="left"``, unmatched rows are kept with nulls.
    """
    require_columns(predictions, (*join_keys, "prediction"), "predictions")
    scores = predictions.select(
        *join_keys, *also, finite_or_null("prediction").alias("predicted_score")
    )
    return df.join(scores.filter(all_not_null("predicted_score")), list(join_keys), how)


def get_latest_predictions(
    predictions: DataFrame, keys: Sequence[str] = (MODEL, ROW_ID)
) -> DataFrame:
    """Return the latest finite prediction per key, breaking ties by highest prediction.

    Row order and duplicates do not affect the output, so this can also merge earlier results and
    supports streaming.
    """
    return (
        predictions.filter(isnotnull(finite_or_null("prediction")))
        .groupBy(*reversed(keys))
        .agg(F.max(struct("scored_ts", "prediction")).alias("latest"))
        .select(*keys, "latest.prediction", "latest.scored_ts")
    )


def get_top_predictions(
    predictions: DataFrame, count: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` brands by prediction for each model, category and ``by`` group."""
    order_by = [desc("prediction"), BRAND, ROW_ID]
    group_keys = [MODEL, CATEGORY, *by]
    top_predictions = top_n_per_group(
        predictions, count, order_by, group_keys, "leader_rank"
    )
    return top_predictions.select(
        *group_keys, "leader_rank", ROW_ID, BRAND, "prediction"
    )


def _pack_models(terms: DataFrame) -> DataFrame:
    """Collect all models and their finite terms into a single row with a ``models`` array.

    A term's ``input`` is a 1-based index into ``MODEL_INPUTS``, or 0 for an intercept.
    """
    is_valid = isnull("feature") | col("feature").isin(*MODEL_INPUTS)
    for field in _NUMERIC_TERM_FIELDS:
        is_valid &= equal_null(field, finite_or_null(field))
    input_index = zero_if_null(
        array_position(lit(list(MODEL_INPUTS)), col("feature"))
    ).cast("int")
    term = when(is_valid, struct(input_index.alias("input"), *_NUMERIC_TERM_FIELDS))
    models = terms.groupBy(MODEL).agg(sort_array(collect_list(term)).alias("terms"))
    return models.agg(collect_list(struct(MODEL, "terms")).alias("models"))
