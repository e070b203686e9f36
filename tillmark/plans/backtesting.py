"""End-to-end backtest jobs for serialized models and for a walk-forward growth model."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import (
    BRAND_QUARTER_KEYS,
    ITEM_KEYS,
    MODEL,
    MODEL_INPUTS,
    QUARTER,
    ROW_ID,
)
from tillmark.models.shipping import export_additive_models, find_models, load_model
from tillmark.models.walk_forward import fit_walk_forward, predict_walk_forward
from tillmark.operators.growth import cases, ranking, validation
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.predictions import predict_with_models
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.plans.stages import BRAND_MEASURES, Stages
from tillmark.sources.csv_files import write_csv, write_csv_reports
from tillmark.sources.files import Folder
from tillmark.sources.readers import Sources
from tillmark.sources.scratch import clears_scratch, materialize
from tillmark.sources.warehouse import Warehouse

_CASE_INPUT_COLUMNS = ("spend", *BRAND_MEASURES)


@clears_scratch
def model_file_backtest_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    rules: GrowthRules = DEFAULT_RULES,
    model_dir: str | None = None,
    market_csv: str | None = None,
) -> DataFrame:
    """Backtest and compare all growth models in a directory of ONNX, pickle or JSON files.

    If ``model_dir`` is omitted, the saved additive models are first exported to ``model_files``.
    If ``market_csv`` is omitted, market sales are exported to ``market_sales_csv``. Overwrites
    ``model_backtests`` and the per-model CSV confusion reports in ``model_confusion_reports``.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix)
    if model_dir is None:
        paths = export_additive_models(
            inputs.table("model_terms"), warehouse.folder("model_files")
        )
    else:
        paths = find_models(Folder(spark, model_dir))
    if market_csv is None:
        market_csv = write_csv(
            inputs.table("market_sales"), warehouse.folder("market_sales_csv")
        )

    eligible = Inputs(spark, input_dir, rules, market_csv).eligible()
    required_columns = dict.fromkeys([*ranking.RANKED_COLUMNS, *MODEL_INPUTS])
    actuals = ranking.with_actual_winners(eligible.select(*required_columns), rules)
    models = {name: load_model(spark, path) for name, path in paths.items()}
    predictions = materialize(predict_with_models(actuals, models))
    backtests = ranking.backtest_each_model(actuals.drop(*MODEL_INPUTS), predictions)
    scored = warehouse.replace(
        "model_backtests", validation.with_classification(backtests)
    )

    model_names = spark.createDataFrame([(name,) for name in models], f"{MODEL} string")
    reports = validation.confusion_reports(scored, model_names)
    write_csv_reports(reports, warehouse.folder("model_confusion_reports"), MODEL)
    return scored.select(
        *(
            MODEL,
            ROW_ID,
            *ITEM_KEYS,
            "actual_score",
            "predicted_score",
            "cutoff",
            "actual_rank",
        ),
        *("pred_rank", "pred_quintile", "pred_category_rank", "classification"),
    )


@clears_scratch
def walk_forward_growth_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    winner_quantile: float = DEFAULT_RULES.winner_quantile,
    penalty: float = 0.1,
    run_id: str | None = None,
) -> DataFrame:
    """Fit a growth model per quarter on earlier quarters' shopper metrics and predict next winners.

    Writes the same tables as ``brand_metrics_run`` and resumes the same way. Then overwrites
    ``growth_cases`` (features and outcomes per sample), ``walk_forward_models`` (coefficients per
    quarter), ``walk_forward_backtest``, and the per-quarter CSV confusion reports in
    ``walk_forward_reports``. A quarter's predictions never use transactions from later quarters.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix)
    calendar = inputs.calendar()
    rules = GrowthRules(winner_quantile=winner_quantile)
    stages = Stages(inputs, warehouse, run_id)
    samples = cases.growth_cases(
        stages.brand_metrics(), stages.brand_totals(), calendar
    )
    saved_samples = warehouse.replace("growth_cases", samples, tables.BY_QUARTER)
    fitted_models = fit_walk_forward(
        saved_samples, _CASE_INPUT_COLUMNS, "actual_score", penalty
    )
    models = warehouse.replace("walk_forward_models", fitted_models)

    output_columns = [
        *BRAND_QUARTER_KEYS,
        "spend",
        *cases.OUTCOME_COLUMNS,
        "predicted_score",
    ]
    predictions = predict_walk_forward(
        saved_samples, models, _CASE_INPUT_COLUMNS
    ).select(*output_columns)
    scored = warehouse.replace(
        "walk_forward_backtest", cases.flag_quarterly_winners(predictions, rules)
    )
    reports = validation.confusion_reports(scored, models.select(QUARTER))
    write_csv_reports(reports, warehouse.folder("walk_forward_reports"), QUARTER)
    return scored.select(*output_columns, "actual_winner", "predicted_winner")
