"""Build quarter-over-quarter growth samples for model training and evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmark.columns import BRAND_QUARTER_KEYS, ITEM_KEYS, QUARTER
from tillmark.functions.numeric import to_money, zero_if_null, safe_divide
from tillmark.operators.growth import ranking
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.purchases.calendar import QUARTER_NO, index_quarters
from tillmark.sources.scratch import materialize

OUTCOME_COLUMNS = ("sales_gain", "growth", "actual_score")


def growth_cases(
    metrics: DataFrame, totals: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Label ``metrics`` with next-quarter outcomes.

    Only rows with positive ``spend`` and a following quarter are kept. ``sales_gain`` is the change
    in spend, treating a brand missing from the next quarter as zero spend. ``growth`` is that gain
    divided by spend. ``actual_score`` combines their z-scores within each quarter's samples.
    """
    next_quarter_window = (
        Window.partitionBy(*ITEM_KEYS).orderBy(QUARTER_NO).rangeBetween(1, 1)
    )
    sales_gain = to_money(
        zero_if_null(F.max("spend").over(next_quarter_window)) - col("spend")
    )
    outcomes = (
        totals.select(*BRAND_QUARTER_KEYS, col("brand_spend").alias("spend"))
        .join(index_quarters(calendar), QUARTER)
        .withColumn("sales_gain", sales_gain)
        .filter((col("spend") > 0) & (col("later_quarters") > 0))
        .select(
            *BRAND_QUARTER_KEYS,
            "spend",
            "sales_gain",
            safe_divide("sales_gain", "spend").alias("growth"),
        )
    )
    samples = materialize(metrics.join(outcomes, list(BRAND_QUARTER_KEYS)))
    score_inputs = samples.withColumn("_gain", col("sales_gain").cast("double"))
    return ranking.with_composite_score(
        score_inputs, measures=("_gain", "growth"), by=[QUARTER], constant=0.0
    ).drop("_gain")


def flag_quarterly_winners(
    scored_df: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``actual_winner`` and ``predicted_winner``, flagging each quarter's top rows by score."""
    for prefix in ("actual", "predicted"):
        ranked_df = ranking.with_global_rank(
            scored_df, f"{prefix}_score", f"{prefix}_rank", [QUARTER]
        )
        cutoff_df = ranking.with_winner_cutoff(ranked_df, rules)
        scored_df = ranking.flag_winners(
            cutoff_df, f"{prefix}_rank", f"{prefix}_winner"
        )
    return scored_df
