"""Backtest substitution scores against observed buyer behavior in the following quarter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, explode, struct, when

from tillmark.columns import BRAND, CATEGORY, ITEM_KEYS, QUARTER, SLICE_KEYS
from tillmark.functions.aggregates import sum_where
from tillmark.functions.numeric import to_flag, to_money, zero_if_null, safe_divide
from tillmark.operators.purchases.calendar import QUARTER_NO, index_quarters
from tillmark.operators.purchases.volume import SHOPPER_KEY
from tillmark.operators.substitution.scores import PAIR_KEY
from tillmark.sources.scratch import materialize

_MARKET_KEY = (CATEGORY, QUARTER_NO)


def backtest_substitution(
    scores: DataFrame, spend_changes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Measure where lapsed buyers moved their spend in the next quarter, per scored brand and quarter.

    ``capture`` is the share of their switched spend that went to the brand's substitutes, and
    ``fair_share`` is the share expected from the substitutes' size alone. ``spend_changes`` is the
    output of ``compute_spend_changes``.
    """
    increase = struct(col(BRAND).alias("brand_y"), "rise")
    increases = collect_list(when(col("rise") > 0, increase))
    is_lapsed = col("spend") == 0
    spend_changes = materialize(
        spend_changes.withColumn(
            "rises", when(is_lapsed, increases.over(Window.partitionBy(*SHOPPER_KEY)))
        )
    )
    flows = (
        spend_changes.select("*", explode("rises").alias("to"))
        .groupBy(*_MARKET_KEY, col(BRAND).alias("brand_x"), "to.brand_y")
        .agg(
            F.sum(col("switched_out") * col("to.rise") / col("all_rises")).alias("flow")
        )
    )
    brand_totals = materialize(
        spend_changes.groupBy(*_MARKET_KEY, BRAND).agg(
            F.sum("spend").alias("spend"),
            count_if(is_lapsed).alias("leaver_hhs"),
            to_money(sum_where(is_lapsed, "prior_spend")).alias("left_spend"),
            sum_where(is_lapsed, "switched_out").alias("moved_spend"),
        )
    )
    quarters_with_next = index_quarters(calendar).filter(col("later_quarters") > 0)
    substitute_totals = (
        scores.select(*PAIR_KEY)
        .join(
            quarters_with_next.select(QUARTER, (col(QUARTER_NO) + 1).alias(QUARTER_NO)),
            QUARTER,
        )
        .join(flows, [*_MARKET_KEY, "brand_x", "brand_y"], "left")
        .join(
            brand_totals.withColumnRenamed(BRAND, "brand_y"),
            [*_MARKET_KEY, "brand_y"],
            "left",
        )
        .groupBy(*_MARKET_KEY, QUARTER, col("brand_x").alias(BRAND))
        .agg(
            zero_if_null(F.sum("flow")).alias("substitute_spend"),
            zero_if_null(F.sum("spend")).alias("substitutes_size"),
        )
    )
    market_totals = brand_totals.groupBy(*_MARKET_KEY).agg(
        F.sum("spend").alias("market_size")
    )
    active_brands = brand_totals.filter(col("spend") > 0)
    last_sales = active_brands.groupBy(*ITEM_KEYS).agg(F.max(QUARTER_NO).alias("last"))
    return (
        substitute_totals.join(brand_totals, [*_MARKET_KEY, BRAND], "left")
        .join(market_totals, list(_MARKET_KEY), "left")
        .join(last_sales, list(ITEM_KEYS), "left")
        .fillna(0)
        .select(
            *(*SLICE_KEYS, col(BRAND).alias("brand_x"), "leaver_hhs", "left_spend"),
            *("moved_spend", "substitute_spend"),
            safe_divide("substitute_spend", "moved_spend").alias("capture"),
            safe_divide("substitutes_size", col("market_size") - col("spend")).alias(
                "fair_share"
            ),
            to_flag(col("last") < col(QUARTER_NO)).alias("delisted"),
        )
    )
