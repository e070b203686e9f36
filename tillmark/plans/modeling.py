"""Growth model plans: training, model selection, explanation, scoring and prediction tracking."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import ITEM_KEYS, MODEL_INPUTS, ROW_ID
from tillmark.models import growth
from tillmark.models.coefficients import fit_category_coefficients
from tillmark.models.search import search_models
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.predictions import predict_scores, score_additive_models
from tillmark.operators.growth.ranking import growth_ranking, with_growth_scores
from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import clears_scratch
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.deliveries import iter_daily_batches, merge_predictions


def model_batch_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Score every brand with every saved additive model, and publish ``model_predictions``."""
    inputs = Inputs(spark, input_dir)
    features = inputs.table("brand_features", (ROW_ID, *MODEL_INPUTS))
    predictions = score_additive_models(features, inputs.table("model_terms"))
    return Warehouse(spark, output_dir, prefix).replace(
        "model_predictions", predictions
    )


@clears_scratch
def prediction_runs_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Upsert daily batches of scoring runs into the table of each model's latest predictions."""
    runs = Inputs(spark, input_dir).table("prediction_runs")
    warehouse = Warehouse(spark, output_dir, prefix)
    for batch in iter_daily_batches(runs):
        merged = merge_predictions(warehouse, "current_predictions", batch)
    return merged


@clears_scratch
def growth_model_out_of_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    rules: GrowthRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a growth model on the earlier cohort and score the later cohort's eligible brands.

    The model is saved as ``growth_model`` and reloaded for scoring.
    """
    inputs = Inputs(spark, input_dir, rules)
    eligible = inputs.eligible()
    model = growth.fit_growth_model(with_growth_scores(inputs.training_brands()))
    if model is None:
        scored = growth.empty_predictions(eligible, "prediction")
    else:
        model_path = Warehouse(spark, output_dir, prefix).save_model(
            "growth_model", model
        )
        scored = predict_scores(eligible, PipelineModel.load(model_path))
    return scored.select(
        ROW_ID, *ITEM_KEYS, scored["prediction"].alias("predicted_score")
    )


@clears_scratch
def winner_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    rules: GrowthRules = DEFAULT_RULES,
) -> DataFrame:
    """Train and save ``winner_model``, and predict each eligible brand's winner probability."""
    inputs = Inputs(spark, input_dir, rules)
    eligible = inputs.eligible()
    model = growth.fit_winner_classifier(
        growth_ranking(inputs.training_brands(), rules)
    )
    if model is not None:
        Warehouse(spark, output_dir, prefix).save_model("winner_model", model)
    scored = growth.with_probability(eligible, model, "winner_probability")
    return scored.select(ROW_ID, *ITEM_KEYS, "winner_probability")


@clears_scratch
def growth_model_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    rules: GrowthRules = DEFAULT_RULES,
    folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate several model families, blend the best, and publish the leaderboard.

    Overwrites ``model_leaderboard`` and the saved ``blended_model``.
    """
    inputs = Inputs(spark, input_dir, rules)
    train_df = inputs.training_brands()
    test_df = inputs.eligible()
    result = search_models(
        with_growth_scores(train_df),
        with_growth_scores(test_df),
        folds=folds,
        seed=seed,
    )
    warehouse = Warehouse(spark, output_dir, prefix)
    if result.blend is not None:
        warehouse.save_model("blended_model", result.blend)
    return warehouse.replace("model_leaderboard", result.leaderboard)


def growth_prediction_reasons(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: GrowthRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Report which features drive the growth model, overall and for each predicted winner.

    Loads the model saved by ``growth_model_out_of_time`` from ``model_path``, or trains a new one.
    """
    inputs = Inputs(spark, input_dir, rules)
    eligible = inputs.eligible()
    if model_path is None:
        model = growth.fit_growth_model(with_growth_scores(inputs.training_brands()))
    else:
        model = PipelineModel.load(model_path)
    return growth.explain_predictions(eligible, model, rules)


def growth_driver_coefficients(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Fit a linear growth model per category and return its pre-period feature coefficients."""
    return fit_category_coefficients(Inputs(spark, input_dir, rules).training_brands())
