"""Numeric expressions that tolerate invalid values and do not depend on summation order."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

MONEY_TYPE = "decimal(38,4)"
SCORE_DECIMALS = 12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def to_money(value: Column | str) -> Column:
    """Cast an amount to the decimal type used in published tables."""
    return as_column(value).cast(MONEY_TYPE)


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def round_for_comparison(value: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a double so floating-point error does not affect ties or threshold checks.

    Unlike ``F.round``, this does not allocate a decimal object per row. Values too large to
    represent that many decimal places are returned unchanged.
    """
    column, scale = as_column(value), 10.0**decimals
    return when(
        F.abs(column) < 2**53 / scale, rint(column * scale) / scale
    ).otherwise(column)


def bin_index(value: Column | str, edges: Iterable[Column | str]) -> Column:
    """Return the zero-based bin index: the number of edges strictly below the value."""
    column = as_column(value)
    return sum((to_flag(as_column(edge) < column) for edge in edges), lit(0))
