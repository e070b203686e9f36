"""Helpers for the fiscal calendar and the category-quarter reporting grid.

Both are dimension tables whose size depends on the date range, not on purchase volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    lit,
    posexplode,
    size,
)

from tillmark.columns import CATEGORY, QUARTER, SLICE_KEYS, WEEK, YEAR
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.operators.core.grouping import join_group_values, with_aggregates

QUARTER_NO, WEEK_NO = "quarter_no", "week_no"


def index_quarters(calendar: DataFrame) -> DataFrame:
    """Return each quarter with its 0-based chronological index and the number of later quarters."""
    quarters = calendar.agg(collect_sorted_set(QUARTER).alias("quarters"))
    indexed = quarters.select("*", posexplode("quarters").alias(QUARTER_NO, QUARTER))
    later_quarters = size("quarters") - 1 - col(QUARTER_NO)
    return indexed.select(QUARTER, QUARTER_NO, later_quarters.alias("later_quarters"))


def with_quarter_no(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the chronological quarter index, dropping rows whose quarter is not in the calendar."""
    return df.join(index_quarters(calendar).select(QUARTER, QUARTER_NO), QUARTER)


def with_week_no(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the 1-based chronological week index, dropping rows whose week is not in the calendar.

    The index is looked up in an array literal, which preserves the existing partitioning.
    """
    weeks = lit(calendar.agg(collect_sorted_set(WEEK)).first()[0]).cast("array<long>")
    indexed = df.withColumn(WEEK_NO, array_position(weeks, col(WEEK)))
    return indexed.filter(col(WEEK_NO) > 0)


def index_weeks(calendar: DataFrame) -> DataFrame:
    """Return each week with its quarter and chronological index."""
    return with_week_no(calendar.select(WEEK, QUARTER), calendar)


def get_lookback_weeks(
    calendar: DataFrame, quarters: Sequence[str], window_weeks: int
) -> list[int]:
    """Return the weeks covered by any window of ``window_weeks`` weeks that ends in ``quarters``."""
    window_ends = (
        calendar.filter(col(QUARTER).isin(list(quarters)))
        .select(WEEK)
        .toDF("window_end")
    )
    windows = trailing_windows(calendar, window_weeks).join(window_ends, "window_end")
    return windows.agg(collect_sorted_set(WEEK)).first()[0]


def with_fiscal_year(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the fiscal year, dropping rows whose week is not in the calendar."""
    return df.join(calendar.select(WEEK, YEAR), WEEK)


def trailing_windows(calendar: DataFrame, window_weeks: int) -> DataFrame:
    """Map each week to the ``window_end`` of every window of ``window_weeks`` weeks that contains it."""
    weeks = calendar.agg(collect_sorted_set(WEEK).alias("weeks"))
    indexed = weeks.select("*", posexplode("weeks").alias("index", WEEK))
    window_ends = F.slice("weeks", col("index") + 1, window_weeks)
    return indexed.select(WEEK, explode(window_ends).alias("window_end"))


def get_latest_weeks(calendar: DataFrame, count: int) -> list[int]:
    """Return the last ``count`` calendar weeks in descending order."""
    return [
        week
        for (week,) in calendar.select(WEEK).distinct().orderBy(desc(WEEK)).take(count)
    ]


def get_comparison_weeks(calendar: DataFrame) -> DataFrame:
    """Return the weeks of the first fiscal year (the pre-period) and the last (the target).

    The result is empty if the calendar covers only one year.
    """
    first_year = col("first_year")
    last_year = col("last_year")
    return (
        with_aggregates(calendar, first_year=F.min(YEAR), last_year=F.max(YEAR))
        .filter((first_year < last_year) & col(YEAR).isin(first_year, last_year))
        .select(
            WEEK,
            "week_of_year",
            (col(YEAR) == last_year).alias("is_target"),
            (last_year - first_year).alias("years_apart"),
        )
    )


def build_slice_grid(category_universe: DataFrame) -> DataFrame:
    """Build the Cartesian product of the distinct categories and quarters in ``category_universe``."""
    categories = category_universe.select(CATEGORY).dropna().distinct()
    quarters = category_universe.agg(collect_sorted_set(QUARTER).alias("quarters"))
    return join_group_values(categories, quarters).select(
        CATEGORY, explode("quarters").alias(QUARTER)
    )


def filter_to_grid(df: DataFrame, grid: DataFrame | None) -> DataFrame:
    """Filter to the grid's category-quarters, or return all rows if ``grid`` is ``None``."""
    return df if grid is None else df.join(grid, list(SLICE_KEYS), "left_semi")


def find_empty_slices(grid: DataFrame, result: DataFrame) -> DataFrame:
    """Return the grid's category-quarters that have no rows in ``result``."""
    slices = grid.select(*SLICE_KEYS).distinct()
    return slices.join(
        result.select(*SLICE_KEYS).distinct(), list(SLICE_KEYS), "left_anti"
    )
