"""Prospect shortlists and loyalty reports that combine brand growth with shopper metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, min_by, struct

from tillmark.columns import (
    BRAND,
    BRAND_QUARTER_KEYS,
    CATEGORY,
    ITEM_KEYS,
    QUARTER,
    ROW_ID,
    WEEK,
)
from tillmark.operators.core.ordering import top_n_per_group
from tillmark.operators.growth.predictions import join_predictions
from tillmark.operators.purchases.baskets import basket_rollup
from tillmark.operators.purchases.calendar import get_comparison_weeks
from tillmark.operators.purchases.loyalty import build_loyalty_scorecard
from tillmark.operators.purchases.penetration import adjusted_penetration, exposure
from tillmark.operators.purchases.repeat import REPEAT_RATE, repeat_rate
from tillmark.sources.scratch import materialize

_BUYER_METRICS = ("brand_hhs", REPEAT_RATE, "penetration")
_LOYALTY_METRICS = ("exclusive_share", "fav_share_ratio", "sor_revenue", "sor_units")


def compute_buyer_metrics(purchases: DataFrame) -> DataFrame:
    """Compute buyer count, repeat rate and adjusted penetration per brand and quarter.

    ``purchases`` should already be materialized.
    """
    metrics = adjusted_penetration(
        repeat_rate(purchases), exposure(purchases), how="left"
    )
    return metrics.select(*BRAND_QUARTER_KEYS, *_BUYER_METRICS)


def growth_shortlist(
    eligible: DataFrame,
    predictions: DataFrame,
    buyer_metrics: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` eligible brands by prediction in each category.

    ``buyer_metrics`` is the output of ``compute_buyer_metrics`` for one quarter; brands missing
    from it are excluded. A brand with several feature rows is deduplicated to the row with the
    highest prediction.
    """
    best_row_id = min_by(ROW_ID, struct(-col("predicted_score"), ROW_ID))
    candidates = (
        join_predictions(eligible, predictions)
        .groupBy(*ITEM_KEYS)
        .agg(best_row_id.alias(ROW_ID), F.max("predicted_score").alias("prediction"))
        .join(buyer_metrics, list(ITEM_KEYS))
    )
    order_by = [desc("prediction"), BRAND]
    shortlist = top_n_per_group(
        candidates, count, order_by, [CATEGORY], "shortlist_rank"
    )
    return shortlist.select(
        CATEGORY, "shortlist_rank", BRAND, ROW_ID, "prediction", *_BUYER_METRICS
    )


def loyalty_by_quintile(ranking: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Average the loyalty metrics per actual growth quintile, over brands with loyalty data."""
    return (
        ranking.join(loyalty, list(ITEM_KEYS), "left")
        .groupBy("actual_quintile")
        .agg(
            F.count("*").alias("brand_count"),
            F.count("exclusive_share").alias("matched_count"),
            *(avg(metric).alias(f"avg_{metric}") for metric in _LOYALTY_METRICS),
        )
    )


def compute_shopper_features(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute buyer count, repeat rate, penetration and loyalty per item over the whole pre-period.

    Later lines are excluded, so these can be used as model inputs without target leakage.
    """
    preperiod_weeks = get_comparison_weeks(calendar).filter(~col("is_target"))
    preperiod_lines = lines.join(preperiod_weeks, WEEK, "left_semi").withColumn(
        QUARTER, lit("pre-period")
    )
    purchases = materialize(basket_rollup(preperiod_lines))
    loyalty = build_loyalty_scorecard(preperiod_lines, period=None)
    return (
        compute_buyer_metrics(purchases)
        .join(loyalty, list(ITEM_KEYS), "left")
        .select(*ITEM_KEYS, *_BUYER_METRICS, *_LOYALTY_METRICS)
    )
