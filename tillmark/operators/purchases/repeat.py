"""Repeat purchase metrics: repeat buyer counts, repeat rates and repurchase intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    struct,
    unix_micros,
    when,
)

from tillmark.columns import (
    BASKET,
    BRAND_QUARTER_KEYS,
    HOUSEHOLD,
    ITEM_KEYS,
    TRANSACTION_TIME,
)
from tillmark.functions.aggregates import interpolated_percentile
from tillmark.functions.instants import MICROS_PER_DAY, utc_epoch_day
from tillmark.functions.numeric import to_money, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.ordering import with_position
from tillmark.operators.purchases.calendar import QUARTER_NO, with_quarter_no

BUYER_COUNT_COLUMNS = ("brand_hhs", "brand_repeats", "brand_repeaters")
VISIT_COUNT_COLUMNS = ("visits", *BUYER_COUNT_COLUMNS)
TOTALS = ("brand_spend", "brand_units", "brand_hhs")
REPEAT_RATE = "brand_repeatrate_adj"


def aggregate_brand_activity(
    baskets: DataFrame, by: Sequence[str] = BRAND_QUARTER_KEYS
) -> DataFrame:
    """Aggregate spend, units, visits and buyers with at least 1, 2 and 3 visits per brand and period.

    The first aggregation yields one row per buyer, so the second needs no distinct count.
    """
    visits = col("visits")
    return (
        baskets.groupBy(*by, HOUSEHOLD)
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("units").alias("units"),
            count_distinct(BASKET).alias("visits"),
        )
        .groupBy(*by)
        .agg(
            to_money(F.sum("spend")).alias("brand_spend"),
            F.sum("units").alias("brand_units"),
            F.sum(visits).alias("visits"),
            count("*").alias("brand_hhs"),
            count_if(visits >= 2).alias("brand_repeats"),
            count_if(visits >= 3).alias("brand_repeaters"),
        )
    )


def count_brand_buyers(
    baskets: DataFrame, by: Sequence[str] = BRAND_QUARTER_KEYS
) -> DataFrame:
    """Count distinct buyers per brand and period."""
    return baskets.groupBy(*by).agg(count_distinct(HOUSEHOLD).alias("brand_hhs"))


def brand_totals(
    baskets: DataFrame, by: Sequence[str] = BRAND_QUARTER_KEYS
) -> DataFrame:
    """Return spend, units and distinct buyers per brand and period."""
    return aggregate_brand_activity(baskets, by).select(*by, *TOTALS)


def repeat_buyers(
    baskets: DataFrame, by: Sequence[str] = BRAND_QUARTER_KEYS
) -> DataFrame:
    """Count visits and buyers with at least 1, 2 and 3 visits per brand and period."""
    return aggregate_brand_activity(baskets, by).select(*by, *VISIT_COUNT_COLUMNS)


def repeat_rate_expr() -> Column:
    """Return the repeat rate expression: repeat buyers divided by all buyers."""
    return safe_divide("brand_repeats", "brand_hhs")


def compute_rate_from_counts(
    counts: DataFrame, by: Sequence[str] = BRAND_QUARTER_KEYS
) -> DataFrame:
    """Build the repeat-rate table from precomputed buyer counts."""
    return counts.select(
        *by, *BUYER_COUNT_COLUMNS, repeat_rate_expr().alias(REPEAT_RATE)
    )


def repeat_rate(
    baskets: DataFrame, by: Sequence[str] = BRAND_QUARTER_KEYS
) -> DataFrame:
    """Compute the share of a brand's buyers who bought it in two or more baskets in the period."""
    return compute_rate_from_counts(repeat_buyers(baskets, by), by)


def compute_repeat_rate_trend(rates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each repeat rate with its previous-quarter, year-ago and trailing-year rates.

    Window frames range over calendar quarters rather than rows, so quarters without sales still count.
    """
    item_window = Window.partitionBy(*ITEM_KEYS).orderBy(QUARTER_NO)
    year_window = item_window.rangeBetween(-3, 0)
    trailing_rate = safe_divide(
        F.sum("brand_repeats").over(year_window), F.sum("brand_hhs").over(year_window)
    )
    return with_quarter_no(rates, calendar).select(
        *BRAND_QUARTER_KEYS,
        REPEAT_RATE,
        F.max(REPEAT_RATE)
        .over(item_window.rangeBetween(-1, -1))
        .alias("previous_rate"),
        F.max(REPEAT_RATE)
        .over(item_window.rangeBetween(-4, -4))
        .alias("year_ago_rate"),
        trailing_rate.alias("trailing_rate"),
        count("*").over(year_window).cast("int").alias("trailing_quarters"),
    )


def diff_repeat_rates(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Compare two repeat-rate tables, returning the change type and new values per brand-quarter."""
    counts = struct(*BUYER_COUNT_COLUMNS)
    old_counts = old_rates.select(*BRAND_QUARTER_KEYS, counts.alias("old_counts"))
    change_type = (
        when(isnull("old_counts"), "inserted")
        .when(isnull("brand_hhs"), "deleted")
        .when(col("old_counts") == counts, "unchanged")
        .otherwise("updated")
    )
    return new_rates.join(old_counts, list(BRAND_QUARTER_KEYS), "full").select(
        *BRAND_QUARTER_KEYS,
        change_type.alias("change_type"),
        *BUYER_COUNT_COLUMNS,
        REPEAT_RATE,
    )


def compute_repurchase_intervals(visits: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between a household's visits, per item."""
    gaps = with_position(
        _compute_visit_gaps(visits), ["days", HOUSEHOLD, BASKET], by=ITEM_KEYS
    )
    return gaps.groupBy(*ITEM_KEYS).agg(
        count("*").alias("gap_count"),
        count_distinct(HOUSEHOLD).alias("repeat_hhs"),
        avg("days").alias("mean_days"),
        interpolated_percentile("days", "position", "group_size", 0.5).alias(
            "median_days"
        ),
        interpolated_percentile("days", "position", "group_size", 0.9).alias(
            "p90_days"
        ),
    )


def _compute_visit_gaps(visits: DataFrame) -> DataFrame:
    """Compute the days since the household's previous purchase of the same item.

    Shared cards cause skew, so a household's full history is never sorted in one task. The lag is
    computed within each day, and only each day's first visit looks up the previous purchase day.
    """
    buyer_keys = (HOUSEHOLD, *ITEM_KEYS)
    intraday_window = Window.partitionBy(*buyer_keys, "day").orderBy("time")
    full_day_window = intraday_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_partition_key = when(isnotnull("earlier_today"), col("day"))
    first_visit_window = Window.partitionBy(*buyer_keys, day_partition_key).orderBy(
        "time"
    )
    previous_time = coalesce(
        "earlier_today", lag("last_today").over(first_visit_window)
    )
    return (
        visits.withColumns(
            {
                "time": unix_micros(TRANSACTION_TIME),
                "day": utc_epoch_day(TRANSACTION_TIME),
            }
        )
        .withColumns(
            {
                "earlier_today": lag("time").over(intraday_window),
                "last_today": F.max("time").over(full_day_window),
            }
        )
        .select(
            *buyer_keys,
            BASKET,
            ((col("time") - previous_time) / MICROS_PER_DAY).alias("days"),
        )
        .filter(all_not_null("days"))
    )
