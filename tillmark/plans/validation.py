"""Validation reports that evaluate growth model predictions against actual outcomes.

Reports that accept ``backtest_path`` read the table written there by ``growth_backtest_job``.
If it is omitted, they run the backtest with the default rules.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import MODEL_INPUTS, ROW_ID
from tillmark.functions.predicates import all_not_null
from tillmark.operators.growth import drift, ranking, validation
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.predictions import get_latest_predictions
from tillmark.plans.inputs import Inputs
from tillmark.sources.csv_files import write_csv_report
from tillmark.sources.files import Folder
from tillmark.sources.scratch import clears_scratch
from tillmark.sources.warehouse import Warehouse, read_published


@clears_scratch
def confusion_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    path: str | None = None,
    backtest_path: str | None = None,
) -> DataFrame:
    """Write the backtest's confusion matrix, class rates, precision and accuracy as CSV.

    Overwrites any existing report in the ``path`` directory, which defaults to
    ``confusion_report`` under the output directory.
    """
    report = validation.confusion_report(
        _load_backtest(spark, input_dir, backtest_path)
    )
    default_folder = Warehouse(spark, output_dir, prefix).folder("confusion_report")
    return write_csv_report(report, Folder(spark, path) if path else default_folder)


def score_correlations(
    spark: SparkSession, input_dir: str, *, backtest_path: str | None = None
) -> DataFrame:
    """Compute correlations between predicted and actual scores, ranks and category ranks."""
    backtest_df = _load_backtest(spark, input_dir, backtest_path, category_ranks=True)
    return validation.score_correlations(backtest_df)


def quintile_crosstab(
    spark: SparkSession, input_dir: str, *, backtest_path: str | None = None
) -> DataFrame:
    """Return the distribution of actual growth quintiles within each predicted quintile."""
    return validation.quintile_crosstab(_load_backtest(spark, input_dir, backtest_path))


def quintile_profile(
    spark: SparkSession, input_dir: str, *, backtest_path: str | None = None
) -> DataFrame:
    """Compute the mean actual growth of the brands in each predicted quintile."""
    return validation.quintile_profile(_load_backtest(spark, input_dir, backtest_path))


def misclassification_profile(
    spark: SparkSession, input_dir: str, *, backtest_path: str | None = None
) -> DataFrame:
    """Profile the correctly classified and misclassified brands."""
    return validation.misclassification_profile(
        _load_backtest(spark, input_dir, backtest_path)
    )


def winner_cutoff_sweep(
    spark: SparkSession, input_dir: str, *, backtest_path: str | None = None
) -> DataFrame:
    """Compute precision, recall and lift as the share of brands predicted to win increases."""
    return validation.cutoff_sweep(_load_backtest(spark, input_dir, backtest_path))


def winner_profile(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Profile the actual winners, which are the ground truth for model evaluation."""
    return validation.winner_profile(Inputs(spark, input_dir, rules).ranking(), rules)


def department_backtest(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Run the backtest per department to compare how well the model identifies winners."""
    inputs = Inputs(spark, input_dir, rules)
    group_cols = ["department"]
    predictions = inputs.table("brand_predictions")
    brands = (
        inputs.eligible()
        .filter(all_not_null(*group_cols))
        .select(*group_cols, *ranking.RANKED_COLUMNS)
    )
    actuals = ranking.with_actual_winners(brands, rules, group_cols)
    return validation.group_performance(
        ranking.with_predicted_winners(actuals, predictions, group_cols), group_cols
    )


def model_comparison(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Compare all candidate models on winners identified, ranking quality and correlation."""
    inputs = Inputs(spark, input_dir, rules)
    latest_predictions = get_latest_predictions(inputs.table("prediction_runs"))
    return validation.model_comparison(inputs.ranking(), latest_predictions)


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each model feature's drift between the training and current cohorts."""
    inputs = Inputs(spark, input_dir)
    columns = (ROW_ID, *MODEL_INPUTS)
    return drift.feature_drift(
        inputs.table("brand_history", columns), inputs.table("brand_features", columns)
    )


def _load_backtest(
    spark: SparkSession,
    input_dir: str,
    backtest_path: str | None,
    category_ranks: bool = False,
) -> DataFrame:
    if backtest_path is not None:
        return read_published(Folder(spark, backtest_path))
    inputs = Inputs(spark, input_dir)
    predictions = inputs.table("brand_predictions")
    if category_ranks:
        return inputs.backtest(predictions)
    return ranking.backtest(inputs.ranking(), predictions)
