"""Brand loyalty metrics: exclusivity, favorite share and share of requirements.

Lines are first aggregated to one row per household and brand. Later window partitions hold at most
one row per brand in a category, even for a hot key such as a courtesy card with a third of all lines.

``period`` is the name of the time period column; ``None`` treats the whole history as one period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    isnotnull,
    lit,
    when,
)

from tillmark.columns import (
    BASKET,
    BRAND,
    CATEGORY,
    HOUSEHOLD,
    ITEM_KEYS,
    QUANTITY,
    QUARTER,
    SPEND,
)
from tillmark.functions.aggregates import sum_where
from tillmark.functions.numeric import round_for_comparison, to_money, safe_divide
from tillmark.operators.purchases.baskets import filter_valid_lines
from tillmark.sources.schemas import require_columns

LOYALTY_METRICS = ("sor_revenue", "sor_units", "fav_share_ratio", "exclusive_share")
# A single visit is not enough to measure loyalty.
MIN_CATEGORY_VISITS = 2

_MEASURES = ("spend", "units", "visits")


def get_loyalty_columns(period: str | None = QUARTER) -> list[str]:
    """Return the purchase line columns required by the loyalty operators."""
    return [HOUSEHOLD, BASKET, *_brand_key(period), SPEND, QUANTITY]


def household_brand_summary(
    lines: DataFrame,
    period: str | None = QUARTER,
    min_category_visits: int = MIN_CATEGORY_VISITS,
) -> DataFrame:
    """Aggregate spend, units and visits per household and brand for net buyers with enough category visits.

    A visit is a basket with a positive-quantity line. Category visits (``hh_comm_visits``) are counted
    before brands without positive spend and units are dropped. To scan the input only once, each
    positive-quantity line is duplicated with a null brand that represents the category total.
    """
    require_columns(lines, get_loyalty_columns(period), "purchase lines")
    rollup_brands = when(col(QUANTITY) > 0, array(BRAND, lit(None))).otherwise(
        array(BRAND)
    )
    exploded = filter_valid_lines(lines, period).withColumn(
        BRAND, explode(rollup_brands)
    )
    # The maximum is the category total, since no brand appears in more baskets than its category.
    category_visits = F.max("hh_upc_visits").over(_household_window(period))
    measures = ["hh_comm_visits", *(f"hh_upc_{measure}" for measure in _MEASURES)]
    return (
        _aggregate_household_brands(_aggregate_by_basket(exploded, period), period)
        .withColumn("hh_comm_visits", category_visits)
        .filter(isnotnull(BRAND) & _is_net_buyer())
        .filter(col("hh_comm_visits") >= min_category_visits)
        .select(*_market_key(period), HOUSEHOLD, BRAND, *measures)
    )


def summarize_returning_buyers(
    lines: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Return the rows of ``household_brand_summary`` without the category visit count.

    Omitting that count halves the rows shuffled, so the loyalty metrics use this as their input.
    """
    return summarize_baskets(aggregate_brand_baskets(lines, period), period)


def aggregate_brand_baskets(
    lines: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Aggregate net spend, units and a visit flag per basket and brand. Supports streaming input."""
    require_columns(lines, get_loyalty_columns(period), "purchase lines")
    return _aggregate_by_basket(filter_valid_lines(lines, period), period)


def summarize_baskets(baskets: DataFrame, period: str | None = QUARTER) -> DataFrame:
    """Compute the ``summarize_returning_buyers`` result from ``aggregate_brand_baskets`` output.

    A household is returning if and only if the minimum and maximum basket ids of its visits differ.
    """
    household_window = _household_window(period)
    is_returning = F.min("least_basket").over(household_window) < F.max(
        "greatest_basket"
    ).over(household_window)
    return (
        _aggregate_household_brands(baskets, period)
        .withColumn("came_back", is_returning)
        .filter(col("came_back") & _is_net_buyer())
        .drop("came_back", "least_basket", "greatest_basket")
    )


def add_engagement_score(summary: DataFrame, period: str | None = QUARTER) -> DataFrame:
    """Add the brand's shares of the household's category spend, units and visits, and their sum."""
    shares = {
        f"pct_hh_sub_{m}": safe_divide(f"hh_upc_{m}", f"hh_cat_{m}") for m in _MEASURES
    }
    spend_share, unit_share, visit_share = map(col, shares)
    with_shares = _with_household_totals(summary, period).withColumns(shares)
    return with_shares.withColumn("rank_summ", spend_share + unit_share + visit_share)


def add_household_brand_rank(
    engagement: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Add ``product_rank``, the dense rank of a household's brands by descending engagement score."""
    rank_window = _household_window(period).orderBy(
        round_for_comparison("rank_summ").desc()
    )
    return engagement.withColumn("product_rank", dense_rank().over(rank_window))


def rank_household_brands(lines: DataFrame, period: str | None = QUARTER) -> DataFrame:
    """Score and rank each returning household's brands by engagement, starting from purchase lines."""
    return add_household_brand_rank(
        add_engagement_score(summarize_returning_buyers(lines, period), period), period
    )


def compute_brand_exclusivity(
    summary: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Compute the count and share of each brand's buyers who buy no other brand in the category."""
    return (
        _with_household_totals(summary, period)
        .groupBy(*_brand_key(period))
        .agg(*_exclusivity_aggs())
    )


def compute_favorite_share(
    ranked: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Compute the share of each brand's spend that comes from households that rank it first."""
    return ranked.groupBy(*_brand_key(period)).agg(*_favorite_share_aggs())


def compute_share_of_requirements(
    summary: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Compute each brand's share of its own buyers' category spend and units."""
    totals = _with_household_totals(summary, period)
    return totals.groupBy(*_brand_key(period)).agg(*_share_of_requirements_aggs())


def build_loyalty_scorecard(
    lines: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Compute share of requirements, favorite share and exclusivity per brand in a single pass."""
    measures = [
        *_share_of_requirements_aggs(),
        *_favorite_share_aggs(),
        *_exclusivity_aggs(),
    ]
    return (
        rank_household_brands(lines, period).groupBy(*_brand_key(period)).agg(*measures)
    )


def add_category_index(
    scorecard: DataFrame,
    metrics: Sequence[str] = LOYALTY_METRICS,
    period: str | None = QUARTER,
) -> DataFrame:
    """Add each metric's unweighted mean across the category's brands, and its ratio to that mean."""
    category_window = Window.partitionBy(*_market_key(period))
    with_means = scorecard.withColumns(
        {f"avg_{m}": avg(m).over(category_window) for m in metrics}
    )
    return with_means.withColumns(
        {f"ind_{m}": safe_divide(m, f"avg_{m}") for m in metrics}
    )


def build_indexed_scorecard(
    lines: DataFrame, period: str | None = QUARTER
) -> DataFrame:
    """Build the published loyalty table: the metrics with their category means and indexes."""
    scorecard = build_loyalty_scorecard(lines, period).drop(
        "total_hhs", "exclusive_hhs"
    )
    return add_category_index(scorecard, period=period)


def _market_key(period: str | None) -> list[str]:
    return [CATEGORY, period] if period else [CATEGORY]


def _brand_key(period: str | None) -> list[str]:
    return [*ITEM_KEYS, period] if period else [*ITEM_KEYS]


def _household_key(period: str | None) -> list[str]:
    return [HOUSEHOLD, *_market_key(period)]


def _household_window(period: str | None) -> WindowSpec:
    return Window.partitionBy(*_household_key(period))


def _aggregate_by_basket(lines: DataFrame, period: str | None) -> DataFrame:
    return lines.groupBy(*_household_key(period), BRAND, BASKET).agg(
        F.sum(SPEND).alias("spend"),
        F.sum(QUANTITY).alias("units"),
        bool_or(col(QUANTITY) > 0).alias("is_visit"),
    )


def _aggregate_household_brands(baskets: DataFrame, period: str | None) -> DataFrame:
    visit_basket_id = when(col("is_visit"), col(BASKET))
    return baskets.groupBy(*_household_key(period), BRAND).agg(
        to_money(F.sum("spend")).alias("hh_upc_spend"),
        F.sum("units").alias("hh_upc_units"),
        count(visit_basket_id).alias("hh_upc_visits"),
        F.min(visit_basket_id).alias("least_basket"),
        F.max(visit_basket_id).alias("greatest_basket"),
    )


def _is_net_buyer() -> Column:
    return (col("hh_upc_spend") > 0) & (col("hh_upc_units") > 0)


def _with_household_totals(summary: DataFrame, period: str | None) -> DataFrame:
    household_window = _household_window(period)
    totals = {
        f"hh_cat_{m}": F.sum(f"hh_upc_{m}").over(household_window) for m in _MEASURES
    }
    return summary.withColumns(
        {**totals, "hh_brands": count("*").over(household_window)}
    )


def _exclusivity_aggs() -> list[Column]:
    buyers = count("*")
    exclusive_buyers = count_if(col("hh_brands") == 1)
    return [
        buyers.alias("total_hhs"),
        exclusive_buyers.alias("exclusive_hhs"),
        safe_divide(exclusive_buyers, buyers).alias("exclusive_share"),
    ]


def _favorite_share_aggs() -> list[Column]:
    favorite_spend = sum_where(col("product_rank") == 1, "hh_upc_spend")
    total_spend = F.sum("hh_upc_spend")
    return [
        to_money(favorite_spend).alias("upc_fav_spend"),
        to_money(total_spend).alias("upc_tot_spend"),
        safe_divide(favorite_spend, total_spend).alias("fav_share_ratio"),
    ]


def _share_of_requirements_aggs() -> list[Column]:
    return [
        safe_divide(F.sum("hh_upc_spend"), F.sum("hh_cat_spend")).alias("sor_revenue"),
        safe_divide(F.sum("hh_upc_units"), F.sum("hh_cat_units")).alias("sor_units"),
    ]
