"""Aggregate expressions with small, mergeable buffers for partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    covar_pop,
    greatest,
    lit,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from tillmark.functions.numeric import as_column, zero_if_null


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching the condition, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def safe_stddev_pop(value: Column | str) -> Column:
    """Return the population standard deviation.

    A constant column yields null rather than floating-point noise.
    """
    return when(F.min(value) < F.max(value), stddev_pop(value))


def safe_corr(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    return try_divide(
        covar_pop(left, right), safe_stddev_pop(left) * safe_stddev_pop(right)
    )


def collect_sorted_set(value: Column | str) -> Column:
    """Collect the distinct values into an array in ascending order.

    Use only for dimension values, such as brands or quarters, so the array size is bounded by the
    dimension's cardinality regardless of the group's row count.
    """
    return sort_array(collect_set(value))


def interpolated_percentile(
    value_col: str, row_number_col: str, count_col: str, fraction: float
) -> Column:
    """Compute an exact percentile from precomputed ascending row numbers and group sizes.

    Interpolates linearly between the two rows around the target position. All other rows get zero
    weight, so the group's values never need to be collected.
    """
    target_position = 1 + fraction * (col(count_col) - 1)
    weight = greatest(1 - F.abs(col(row_number_col) - target_position), lit(0.0))
    return F.sum(col(value_col) * weight)
