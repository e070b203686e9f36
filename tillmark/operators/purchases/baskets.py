"""Validation of raw transaction lines and their aggregation into net purchases per basket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, lit, when

from tillmark.columns import (
    BASKET,
    BRAND,
    CATEGORY,
    CONVERTED_HOUSEHOLD,
    HOUSEHOLD,
    ITEM_KEYS,
    QUANTITY,
    QUARTER,
    SPEND,
    STORE,
    TRANSACTION_TIME,
    WEEK,
)
from tillmark.functions.aggregates import sum_where
from tillmark.functions.instants import utc_week_start
from tillmark.functions.numeric import to_money, zero_if_null
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.partitioning import (
    repartition_by_hash,
    repartition_by_range,
)
from tillmark.sources.schemas import require_columns

PURCHASE_KEY = (
    HOUSEHOLD,
    BASKET,
    STORE,
    WEEK,
    QUARTER,
    CATEGORY,
    BRAND,
    CONVERTED_HOUSEHOLD,
)
PURCHASE_COLUMNS = (*PURCHASE_KEY, SPEND, QUANTITY)
VISIT_COLUMNS = (HOUSEHOLD, BASKET, *ITEM_KEYS, TRANSACTION_TIME, QUANTITY)
SHOPPER_KEY = (QUARTER, HOUSEHOLD, CATEGORY)

ACCEPTED = "accepted"
# Columns required to attribute a line, in validation order, with the status to assign if null.
_STATUS_IF_MISSING = {
    HOUSEHOLD: "no_household",
    BASKET: "no_basket",
    QUARTER: "no_quarter",
    CATEGORY: "no_category",
    BRAND: "no_brand",
}


def filter_valid_lines(lines: DataFrame, period: str | None = QUARTER) -> DataFrame:
    """Keep lines with a non-null household, basket, category, brand and, if given, ``period``."""
    return lines.filter(
        all_not_null(HOUSEHOLD, BASKET, *ITEM_KEYS, *([period] if period else []))
    )


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add a ``status`` identifying the first null required column, or ``accepted`` if none."""
    failures = [
        when(isnull(column), status) for column, status in _STATUS_IF_MISSING.items()
    ]
    return lines.withColumn("status", coalesce(*failures, lit(ACCEPTED)))


def line_totals(lines: DataFrame, *by: str) -> DataFrame:
    """Compute line count, spend and units per group as control totals for load reconciliation."""
    return lines.groupBy(*by).agg(
        count("*").alias("line_count"),
        to_money(F.sum(SPEND)).alias("spend"),
        F.sum(QUANTITY).alias("units"),
    )


def aggregate_net_baskets(lines: DataFrame) -> DataFrame:
    """Sum net spend and units per basket and brand, regardless of sign. Supports streaming."""
    require_columns(lines, PURCHASE_COLUMNS, "purchase lines")
    return (
        filter_valid_lines(lines)
        .groupBy(*PURCHASE_KEY)
        .agg(to_money(F.sum(SPEND)).alias("spend"), F.sum(QUANTITY).alias("units"))
    )


def by_shopper(rows: DataFrame) -> DataFrame:
    """Range-partition lines or purchases by quarter, household and category.

    Including category and quarter limits skew from hot household keys such as courtesy cards.
    """
    return repartition_by_range(rows, SHOPPER_KEY)


def by_basket(lines: DataFrame) -> DataFrame:
    """Hash-partition lines by household and basket, for netting with no later household rollup.

    This avoids skew: a courtesy card's share of a category grows with the size of the chain, but
    its baskets are distributed evenly.
    """
    return repartition_by_hash(lines, [HOUSEHOLD, BASKET])


def basket_rollup(lines: DataFrame, partitioned: bool = False) -> DataFrame:
    """Aggregate lines into purchases: basket-brand rows with positive net units.

    A void offsets a sale in the same basket; a return in a later basket does not.

    Unless ``partitioned`` is true, the lines are repartitioned with ``by_shopper``. Downstream
    aggregations per household, item and quarter reuse that partitioning.
    """
    require_columns(lines, PURCHASE_COLUMNS, "purchase lines")
    return aggregate_net_baskets(lines if partitioned else by_shopper(lines)).filter(
        col("units") > 0
    )


def latest_quarter(lines: DataFrame) -> Column:
    """Return the latest quarter with a purchase as a literal, or null if there is none.

    The last basket with a sale is checked first. It almost always contains a net purchase, which
    avoids aggregating the other baskets.
    """
    sales = filter_valid_lines(lines).filter(col(QUANTITY) > 0)
    last_baskets = sales.groupBy(QUARTER).agg(F.max(BASKET))
    quarter, basket_id = last_baskets.orderBy(desc(QUARTER)).first() or (None, None)
    last_basket_lines = lines.filter(
        (col(QUARTER) == quarter) & (col(BASKET) == basket_id)
    )
    if basket_rollup(last_basket_lines, partitioned=True).isEmpty():
        quarter = basket_rollup(lines).agg(F.max(QUARTER)).first()[0]
    return lit(quarter)


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Compute line count, spend, units and returns per item and UTC week. Supports streaming."""
    quantity = col(QUANTITY)
    return (
        lines.filter(all_not_null(TRANSACTION_TIME, *ITEM_KEYS))
        .groupBy(utc_week_start(TRANSACTION_TIME).alias("week_start"), *ITEM_KEYS)
        .agg(
            count("*").alias("line_count"),
            to_money(zero_if_null(F.sum(SPEND))).alias("spend"),
            zero_if_null(F.sum(quantity)).alias("units"),
            sum_where(quantity < 0, -quantity).alias("returned_units"),
        )
    )


def timed_visits(lines: DataFrame) -> DataFrame:
    """Return the earliest timestamp of positive-quantity lines per household, basket and item."""
    require_columns(lines, VISIT_COLUMNS, "purchase lines")
    return (
        filter_valid_lines(lines, period=TRANSACTION_TIME)
        .filter(col(QUANTITY) > 0)
        .groupBy(HOUSEHOLD, *ITEM_KEYS, BASKET)
        .agg(F.min(TRANSACTION_TIME).alias(TRANSACTION_TIME))
    )
