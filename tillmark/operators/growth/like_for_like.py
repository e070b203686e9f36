"""Like-for-like growth between the calendar's first and last year, from transaction lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from tillmark.columns import ITEM_KEYS, QUANTITY, SPEND, STORE, WEEK
from tillmark.functions.aggregates import sum_where
from tillmark.functions.numeric import to_money, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.purchases.calendar import get_comparison_weeks
from tillmark.sources.schemas import require_columns
from tillmark.sources.scratch import materialize

SALES_COLUMNS = (*ITEM_KEYS, WEEK, STORE, SPEND, QUANTITY)


def same_weeks_growth(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute growth model inputs per item, using only weeks of the year with sales in both years.

    This prevents launches, delistings and seasonal gaps from distorting growth.
    """
    item_week_keys = [*ITEM_KEYS, "week_of_year"]
    sales = _filter_comparable_lines(lines, calendar)
    is_target = col("is_target")
    is_sale = col(QUANTITY) > 0
    same_weeks = materialize(
        sales.groupBy(*item_week_keys, "years_apart")
        .agg(
            sum_where(~is_target, SPEND).alias("preperiod_sales"),
            sum_where(is_target, SPEND).alias("target_sales"),
            (bool_or(is_sale & is_target) & bool_or(is_sale & ~is_target)).alias(
                "sold_in_both"
            ),
        )
        .filter("sold_in_both")
    )
    store_counts = (
        sales.filter(is_sale & ~is_target)
        .join(same_weeks, item_week_keys, "left_semi")
        .groupBy(*ITEM_KEYS)
        .agg(count_distinct(STORE).alias("numstores"))
    )
    pre_sales = col("preperiod_sales")
    target_sales = col("target_sales")
    totals = same_weeks.groupBy(*ITEM_KEYS, "years_apart").agg(
        count("*").alias("same_weeks"),
        to_money(F.sum(pre_sales)).alias("preperiod_sales"),
        to_money(F.sum(target_sales)).alias("target_sales"),
    )
    cagr = F.pow(safe_divide(target_sales, pre_sales), 1 / col("years_apart")) - 1
    return totals.join(store_counts, list(ITEM_KEYS)).select(
        *ITEM_KEYS,
        *("same_weeks", "numstores", "preperiod_sales", "target_sales"),
        safe_divide(pre_sales, "numstores").alias("preperiod_sps"),
        when((pre_sales > 0) & (target_sales > 0), cagr).alias("target_cagr_sales"),
    )


def same_store_growth(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Break down each item's sales by same stores (sales in both years), new and lost stores."""
    has_pre_sales = col("before") > 0
    has_target_sales = col("after") > 0
    is_same = has_pre_sales & has_target_sales
    is_new = ~has_pre_sales
    is_lost = ~has_target_sales
    return (
        _filter_comparable_lines(lines, calendar)
        .filter(all_not_null(STORE))
        .groupBy(*ITEM_KEYS, STORE)
        .agg(
            sum_where(~col("is_target"), SPEND).alias("before"),
            sum_where(col("is_target"), SPEND).alias("after"),
        )
        .filter(has_pre_sales | has_target_sales)
        .groupBy(*ITEM_KEYS)
        .agg(
            count_if(is_same).alias("same_stores"),
            count_if(is_new).alias("new_stores"),
            count_if(is_lost).alias("lost_stores"),
            to_money(sum_where(is_same, "before")).alias("same_pre_sales"),
            to_money(sum_where(is_same, "after")).alias("same_target_sales"),
            to_money(sum_where(is_new, "after")).alias("new_sales"),
            to_money(sum_where(is_lost, "before")).alias("lost_sales"),
        )
        .withColumn(
            "same_store_ratio", safe_divide("same_target_sales", "same_pre_sales")
        )
    )


def _filter_comparable_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    require_columns(lines, SALES_COLUMNS, "purchase lines")
    return lines.filter(all_not_null(*ITEM_KEYS)).join(
        get_comparison_weeks(calendar), WEEK
    )
