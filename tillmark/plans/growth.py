"""Growth plans: brand eligibility, growth ranking and backtesting of model predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.columns import ITEM_KEYS, MODEL_INPUTS, TARGET_COLUMNS, QUARTER, ROW_ID
from tillmark.models.shipping import load_model
from tillmark.operators.growth import eligibility, like_for_like, prospects, ranking
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.market import MARKET_SALES
from tillmark.operators.growth.predictions import predict_scores
from tillmark.operators.growth.ranking import GAIN, GROWTH
from tillmark.operators.purchases import baskets
from tillmark.operators.purchases.loyalty import build_loyalty_scorecard
from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import clears_scratch, materialize
from tillmark.sources.warehouse import Warehouse

_ACTUAL_RANK_COLUMNS = ("actual_rank", "actual_quintile", "actual_category_rank")
_PREDICTED_RANK_COLUMNS = ("pred_rank", "pred_quintile", "pred_category_rank")


@clears_scratch
def growth_backtest_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    rules: GrowthRules = DEFAULT_RULES,
    market_csv: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Rank small brands by actual and by predicted growth, and flag the winners of each.

    Overwrites ``growth_backtest``, which also includes brand sales; every validation report
    accepts it as ``backtest_path``. ``market_csv`` overrides the market sales table. If
    ``model_path`` is given, predictions come from that model instead of the predictions table. It
    can be a saved MLlib pipeline or an ONNX, pickle or JSON file.
    """
    inputs = Inputs(spark, input_dir, rules, market_csv)
    if model_path is None:
        predictions = inputs.table("brand_predictions")
    else:
        predictions = predict_scores(inputs.eligible(), load_model(spark, model_path))
    scored = inputs.backtest(predictions)
    published = Warehouse(spark, output_dir, prefix).replace("growth_backtest", scored)
    return published.select(
        *(ROW_ID, *ITEM_KEYS, GAIN, "actual_score", "predicted_score", "cutoff"),
        *(
            *_ACTUAL_RANK_COLUMNS,
            "actual_winner",
            *_PREDICTED_RANK_COLUMNS,
            "predicted_winner",
        ),
    )


def market_totals(
    spark: SparkSession, input_dir: str, *, market_csv: str | None = None
) -> DataFrame:
    """Compute total market sales per brand."""
    return Inputs(spark, input_dir, market_csv=market_csv).market_totals()


def eligible_brands(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Return small, well-distributed manufacturer brands, with missing values imputed."""
    eligible = Inputs(spark, input_dir, rules).eligible()
    return eligible.select(
        ROW_ID, *ITEM_KEYS, "department", *MODEL_INPUTS, *TARGET_COLUMNS, MARKET_SALES
    )


def eligibility_audit(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Report why each brand row is included in or excluded from the backtest."""
    inputs = Inputs(spark, input_dir)
    features = inputs.table("brand_features")
    predictions = inputs.table("brand_predictions")
    return eligibility.eligibility_audit(
        features, inputs.market_totals(), predictions, rules
    )


def standardized_growth(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Compute z-scores of the eligible brands' sales, sales gain and growth rate."""
    z_score_columns = {
        "z_preperiod": "preperiod_sales",
        "z_target": "target_sales",
        "z_gain": GAIN,
        "z_growth": GROWTH,
    }
    eligible = ranking.with_sales_gain(Inputs(spark, input_dir, rules).eligible())
    return ranking.standardize(eligible, z_score_columns).select(
        ROW_ID, *z_score_columns
    )


def growth_ranking(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all eligible brands by actual growth, overall and within their category."""
    ranked = Inputs(spark, input_dir, rules).ranking()
    return ranking.category_rank(ranked, "actual_score", "actual_category_rank").select(
        ROW_ID,
        *ITEM_KEYS,
        GAIN,
        "actual_score",
        *_ACTUAL_RANK_COLUMNS,
        "cutoff",
        "actual_winner",
    )


def sales_weighted_ranking(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: GrowthRules = DEFAULT_RULES,
    measures: Sequence[str] = ("target_sales", GROWTH),
    weights: Sequence[float] = (0.7, 0.3),
) -> DataFrame:
    """Rerank brands by a score that weights sales above growth, and report each rank change."""
    actual_ranking = Inputs(spark, input_dir, rules).ranking(also=measures)
    return ranking.reweighted_ranking(actual_ranking, measures, weights).select(
        ROW_ID, "weighted_score", "weighted_rank", "weighted_winner", "rank_shift"
    )


def approx_growth_quintiles(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each eligible brand's growth quintile and winner flag without a global sort."""
    scored = ranking.with_growth_scores(Inputs(spark, input_dir, rules).eligible())
    return ranking.estimate_quintiles(
        materialize(scored.select(ROW_ID, "actual_score")), rules
    )


def growth_shortlist(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: GrowthRules = DEFAULT_RULES,
    count: int = 5,
) -> DataFrame:
    """Shortlist small brands sold in the latest quarter by predicted growth, with buyer metrics."""
    inputs = Inputs(spark, input_dir, rules)
    eligible = inputs.eligible()
    predictions = inputs.table("brand_predictions")
    lines = inputs.lines(baskets.PURCHASE_COLUMNS)
    latest_lines = lines.filter(col(QUARTER) == baskets.latest_quarter(lines))
    buyer_metrics = prospects.compute_buyer_metrics(
        materialize(baskets.basket_rollup(latest_lines))
    )
    return prospects.growth_shortlist(eligible, predictions, buyer_metrics, count)


def loyalty_by_growth_quintile(
    spark: SparkSession, input_dir: str, *, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean loyalty per growth quintile to compare fast- and slow-growing brands."""
    inputs = Inputs(spark, input_dir, rules)
    scorecard = build_loyalty_scorecard(inputs.loyalty_lines(period=None), period=None)
    return prospects.loyalty_by_quintile(inputs.ranking(), scorecard)


@clears_scratch
def same_weeks_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Publish ``same_weeks_features``: growth over the weeks a brand sold in both years."""
    inputs = Inputs(spark, input_dir)
    lines = inputs.lines(like_for_like.SALES_COLUMNS)
    features = like_for_like.same_weeks_growth(lines, inputs.calendar())
    return Warehouse(spark, output_dir, prefix).replace("same_weeks_features", features)


@clears_scratch
def shopper_growth_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Publish ``shopper_features``: same-weeks growth joined to pre-period loyalty and penetration.

    Use this feature table to test whether shopper behavior predicts brand growth.
    """
    inputs = Inputs(spark, input_dir)
    lines = inputs.lines(baskets.PURCHASE_COLUMNS)
    calendar = inputs.calendar()
    growth = like_for_like.same_weeks_growth(lines, calendar)
    features = growth.join(
        prospects.compute_shopper_features(lines, calendar), list(ITEM_KEYS), "left"
    )
    return Warehouse(spark, output_dir, prefix).replace("shopper_features", features)


def same_store_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each brand's sales change into same-store growth and stores gained or lost."""
    inputs = Inputs(spark, input_dir)
    lines = inputs.lines(like_for_like.SALES_COLUMNS)
    return like_for_like.same_store_growth(lines, inputs.calendar())
