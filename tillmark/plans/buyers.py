"""Exact buyer counts for any week range and aggregation level, from precomputed bitmaps.

Given ``bitmaps_path``, reports read the output of ``buyer_bitmaps_job`` (``visit_bitmaps_job`` for
repeat metrics) without scanning purchase lines. Otherwise they build the bitmaps on the fly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.columns import BRAND_QUARTER_KEYS, QUARTER, WEEK
from tillmark.operators.purchases import buyer_sets, visit_sets
from tillmark.operators.purchases.calendar import get_latest_weeks
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.sources.catalog import unsorted_writes
from tillmark.sources.scratch import clears_scratch, keeps_only_result, materialize
from tillmark.sources.warehouse import Warehouse

_HOUSEHOLD_NUMBERS_TABLE = "household_numbers"


@clears_scratch
def buyer_bitmaps_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish weekly buyer bitmaps for each brand and return exact quarterly buyer counts.

    Overwrites ``buyer_bitmaps`` (only ``quarters``, if given) and extends ``household_numbers``.
    Numbers are never reused, so bitmaps from different runs can be merged, even after a failure.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    warehouse = Warehouse(spark, output_dir, prefix)
    purchases = materialize(buyer_sets.weekly_purchases(inputs.baskets()))
    bitmaps = buyer_sets.build_weekly_bitmaps(
        purchases, _update_household_numbers(warehouse, purchases)
    )
    published = _publish_bitmaps(
        warehouse, tables.BUYER_BITMAPS, bitmaps, inputs.scope()
    )
    return buyer_sets.count_buyers(published, BRAND_QUARTER_KEYS)


@keeps_only_result
def rolling_buyers(
    spark: SparkSession,
    input_dir: str,
    *,
    bitmaps_path: str | None = None,
    weeks: int = 13,
) -> DataFrame:
    """Compute exact rolling, cumulative and new buyer counts per brand and week."""
    inputs = Inputs(spark, input_dir)
    return buyer_sets.rolling_buyers(
        inputs.buyer_bitmaps(bitmaps_path), inputs.calendar(), weeks
    )


@keeps_only_result
def span_buyers(
    spark: SparkSession,
    input_dir: str,
    *,
    bitmaps_path: str | None = None,
    weeks: int = 8,
    weeks_ago: int = 0,
) -> DataFrame:
    """Count buyers retained, gained and lost between adjacent periods, from brand to chain level.

    Each period is ``weeks`` long. The later one ends ``weeks_ago`` weeks before the calendar ends.
    """
    inputs = Inputs(spark, input_dir)
    compared_weeks = get_latest_weeks(inputs.calendar(), weeks_ago + 2 * weeks)[
        weeks_ago:
    ]
    return buyer_sets.compare_period_buyers(
        inputs.buyer_bitmaps(bitmaps_path),
        compared_weeks[:weeks],
        compared_weeks[weeks:],
    )


@keeps_only_result
def span_sole_buyers(
    spark: SparkSession,
    input_dir: str,
    *,
    bitmaps_path: str | None = None,
    weeks: int = 26,
    weeks_ago: int = 0,
) -> DataFrame:
    """Count each brand's exclusive buyers in its category over a period that may span quarters.

    The period is ``weeks`` long and ends ``weeks_ago`` weeks before the calendar ends.
    """
    inputs = Inputs(spark, input_dir)
    in_period = col(WEEK).isin(
        get_latest_weeks(inputs.calendar(), weeks_ago + weeks)[weeks_ago:]
    )
    return buyer_sets.count_exclusive_buyers(
        inputs.buyer_bitmaps(bitmaps_path).filter(in_period)
    )


@clears_scratch
def visit_bitmaps_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish weekly visit bitmaps for each brand and return exact repeat buyer counts.

    Overwrites ``visit_bitmaps`` (only ``quarters``, if given) and extends ``household_numbers``,
    which is shared with ``buyer_bitmaps_job``. The quarterly counts match ``repeat_rate_job``.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    warehouse = Warehouse(spark, output_dir, prefix)
    visits = materialize(visit_sets.aggregate_weekly_visits(inputs.baskets()))
    bitmaps = visit_sets.visit_bitmaps(
        visits, _update_household_numbers(warehouse, visits)
    )
    published = _publish_bitmaps(warehouse, "visit_bitmaps", bitmaps, inputs.scope())
    return visit_sets.compute_repeat_counts(published, [QUARTER])


@keeps_only_result
def span_repeat_rate(
    spark: SparkSession,
    input_dir: str,
    *,
    bitmaps_path: str | None = None,
    weeks: int = 26,
    weeks_ago: int = 0,
) -> DataFrame:
    """Compute exact repeat buyers and repeat rate per brand over a period that may span quarters.

    The period is ``weeks`` long and ends ``weeks_ago`` weeks before the calendar ends.
    """
    inputs = Inputs(spark, input_dir)
    in_period = col(WEEK).isin(
        get_latest_weeks(inputs.calendar(), weeks_ago + weeks)[weeks_ago:]
    )
    return visit_sets.compute_repeat_counts(
        inputs.visit_bitmaps(bitmaps_path).filter(in_period)
    )


@keeps_only_result
def repeat_buildup(
    spark: SparkSession, input_dir: str, *, bitmaps_path: str | None = None
) -> DataFrame:
    """Compute cumulative buyers, repeat buyers and repeat rate per brand and week."""
    inputs = Inputs(spark, input_dir)
    return visit_sets.compute_cumulative_repeat_counts(
        inputs.visit_bitmaps(bitmaps_path), inputs.calendar()
    )


def _publish_bitmaps(
    warehouse: Warehouse, name: str, bitmaps: DataFrame, scope: DataFrame | None
) -> DataFrame:
    repartitioned = buyer_sets.repartition_by_quarter(bitmaps)
    with unsorted_writes(warehouse.spark):
        return warehouse.replace(name, repartitioned, tables.BY_QUARTER_IN_PLACE, scope)


def _update_household_numbers(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    existing = (
        warehouse.scan(_HOUSEHOLD_NUMBERS_TABLE)
        if warehouse.has(_HOUSEHOLD_NUMBERS_TABLE)
        else None
    )
    return warehouse.replace(
        _HOUSEHOLD_NUMBERS_TABLE, buyer_sets.index_households(purchases, existing)
    )
