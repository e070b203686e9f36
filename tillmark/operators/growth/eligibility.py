"""Eligibility filters for the growth ranking, and an audit of exclusion reasons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tillmark.columns import BRAND, ROW_ID
from tillmark.functions.numeric import round_for_comparison, finite_or_null
from tillmark.functions.text import normalize_name
from tillmark.operators.growth.market import MARKET_SALES
from tillmark.sources.schemas import require_columns

_ELIGIBILITY_COLUMNS = (BRAND, "preperiod_sps", "numstores", "is_private_label")


@dataclass(frozen=True)
class GrowthRules:
    """Eligibility and winner thresholds for the growth ranking.

    A brand is eligible if it has more than ``min_stores`` stores and total market sales of at most
    ``max_market_sales``. Brands in the top ``winner_quantile`` of the ranking are winners.
    """

    min_stores: int = 25
    max_market_sales: float = 100_000_000.0
    winner_quantile: float = 0.25

    def __post_init__(self) -> None:
        if not 0 <= self.winner_quantile <= 1:
            raise ValueError("winner_quantile must lie between 0 and 1")


DEFAULT_RULES = GrowthRules()


def filter_distributed_brands(
    features: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Keep manufacturer brands with pre-period sales and more than ``rules.min_stores`` stores.

    Null and non-finite numeric values are filled with 0 after filtering.
    """
    require_columns(features, _ELIGIBILITY_COLUMNS, "brand features")
    float_cols = [
        name for name, dtype in features.dtypes if dtype in ("double", "float")
    ]
    filtered = features.withColumns({name: finite_or_null(name) for name in float_cols})
    for condition in _row_level_checks(rules).values():
        filtered = filtered.filter(condition)
    return filtered.fillna(0)


def eligible_brands(
    features: DataFrame, market_totals: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``filter_distributed_brands`` and the market sales limit, and add market sales.

    Brands missing from the market data are dropped; ``eligibility_audit`` reports them.
    """
    return filter_distributed_brands(features, rules).join(
        market_totals.filter(_is_within_sales_limit(rules)), BRAND
    )


def eligibility_audit(
    features: DataFrame,
    market_totals: DataFrame,
    predictions: DataFrame,
    rules: GrowthRules = DEFAULT_RULES,
) -> DataFrame:
    """Label each feature or prediction row ``scored`` or with its first backtest exclusion reason."""
    require_columns(features, (ROW_ID, *_ELIGIBILITY_COLUMNS), "brand features")
    normalized_names = market_totals.select(
        normalize_name(BRAND).alias("similar_name")
    ).distinct()
    has_market_sales = isnotnull(MARKET_SALES)
    checks = {
        "orphan_prediction": col("has_features"),
        **_row_level_checks(rules),
        "no_market_row": has_market_sales | isnotnull("similar_name"),
        "name_mismatch": has_market_sales,
        "too_large": _is_within_sales_limit(rules),
        "no_prediction": isnotnull(finite_or_null("prediction")),
    }
    failures = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in checks.items()
    ]
    return (
        features.select(ROW_ID, *_ELIGIBILITY_COLUMNS, lit(True).alias("has_features"))
        .join(market_totals, BRAND, "left")
        .join(normalized_names, normalize_name(BRAND) == col("similar_name"), "left")
        .join(predictions, ROW_ID, "full")
        .select(ROW_ID, coalesce(*failures, lit("scored")).alias("status"))
    )


def _row_level_checks(rules: GrowthRules) -> dict[str, Column]:
    """Return the conditions each feature row must satisfy, keyed by failure reason."""
    return {
        "no_sales": finite_or_null("preperiod_sps") > 0,
        "few_stores": col("numstores") > rules.min_stores,
        "private_label": col("is_private_label") == 0,
    }


def _is_within_sales_limit(rules: GrowthRules) -> Column:
    return round_for_comparison(MARKET_SALES, 6) <= rules.max_market_sales
