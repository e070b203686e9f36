"""Brand penetration, household exposure and distribution jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import QUARTER
from tillmark.operators.purchases import buyer_sets, exposure_spans, penetration, repeat
from tillmark.operators.purchases.calendar import (
    find_empty_slices,
    get_latest_weeks,
    get_lookback_weeks,
)
from tillmark.plans import steps, tables
from tillmark.plans.inputs import Inputs
from tillmark.sources.catalog import cost_based_planning
from tillmark.sources.scratch import clears_scratch, keeps_only_result, materialize
from tillmark.sources.warehouse import Warehouse


@clears_scratch
def exposed_households_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    staged: bool = False,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish exposed household counts per brand for the requested slices.

    A household is exposed to a brand if it shopped in a store-week in which the brand sold.
    Overwrites ``exposed_households`` and records empty slices in ``exposure_empty_slices``.
    If ``staged`` is set, reads the store-week tables from ``repeat_rate_job`` instead of the
    purchase lines, so the join can use their bucketing and statistics.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    warehouse = Warehouse(spark, output_dir, prefix)
    grid = inputs.grid()
    scope = inputs.scope()
    if staged:
        table_names = (tables.BRAND_STORE_WEEKS, tables.HOUSEHOLD_STORE_WEEKS)
        store_week_dfs = [
            warehouse.scan(name, grid.select(QUARTER)) for name in table_names
        ]
    else:
        store_week_dfs = inputs.store_weeks(grid)
    with cost_based_planning(spark):
        counts_df = penetration.exposed_households(*store_week_dfs, grid)
        exposure_df = warehouse.replace(
            tables.EXPOSED_HOUSEHOLDS, counts_df, tables.BY_QUARTER, scope
        )
    warehouse.report_gaps(
        "exposure_empty_slices", find_empty_slices(grid, exposure_df), scope
    )
    return exposure_df


@clears_scratch
def span_penetration_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    staged: bool = False,
    weeks: int = 52,
    weeks_ago: int = 0,
) -> DataFrame:
    """Publish exact brand penetration (buyers / exposed households) for a span of weeks.

    Overwrites ``span_penetration``. The span is ``weeks`` long and ends ``weeks_ago`` weeks before
    the end of the calendar. If ``staged`` is set, reads the bucketed tables from
    ``repeat_rate_job`` instead of the purchase lines.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix)
    span_weeks = get_latest_weeks(inputs.calendar(), weeks_ago + weeks)[weeks_ago:]
    shopping_data = steps.load_shopping_data(
        inputs, warehouse if staged else None, span_weeks
    )
    with cost_based_planning(spark):
        penetration_df = exposure_spans.compute_span_penetration(
            shopping_data, span_weeks
        )
        return warehouse.replace("span_penetration", penetration_df)


@clears_scratch
def rolling_penetration_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    staged: bool = False,
    weeks: int = 13,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish exact brand penetration (buyers / exposed households) over weekly trailing windows.

    Overwrites ``rolling_penetration``. If ``quarters`` is given, overwrites only the windows ending
    in those quarters and reads only their lookback weeks. After a data correction, also include any
    later quarters whose windows overlap it. See ``span_penetration_job`` for ``staged``.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix)
    calendar = inputs.calendar()
    scope = Inputs(spark, input_dir, quarters=quarters).scope()
    lookback_weeks = get_lookback_weeks(calendar, quarters, weeks) if quarters else None
    shopping_data = steps.load_shopping_data(
        inputs, warehouse if staged else None, lookback_weeks
    )
    with cost_based_planning(spark):
        rolling_df = exposure_spans.compute_rolling_penetration(
            shopping_data, calendar, weeks
        )
        output_df = (
            rolling_df
            if scope is None
            else rolling_df.filter(rolling_df[QUARTER].isin(list(quarters)))
        )
        return warehouse.replace(
            "rolling_penetration", output_df, tables.BY_QUARTER, scope
        )


def brand_store_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the store-weeks in which each brand had sales."""
    return penetration.brand_store_weeks(Inputs(spark, input_dir).baskets())


def household_store_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the store-weeks in which each household made a purchase."""
    return penetration.household_store_weeks(Inputs(spark, input_dir).baskets())


@keeps_only_result
def adjusted_penetration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each brand's ratio of buyers to exposed households."""
    baskets_df = Inputs(spark, input_dir).baskets()
    purchases_df = materialize(baskets_df.select(*penetration.EXPOSURE_COLUMNS))
    return penetration.adjusted_penetration(
        repeat.count_brand_buyers(purchases_df), penetration.exposure(purchases_df)
    )


def buyer_rollup(
    spark: SparkSession, input_dir: str, *, bitmaps_path: str | None = None
) -> DataFrame:
    """Return buyers, spend and unadjusted penetration at brand, category and chain level.

    If ``bitmaps_path`` is given, reads the output of ``buyer_bitmaps_job`` from that path instead
    of the purchase lines.
    """
    inputs = Inputs(spark, input_dir)
    if bitmaps_path is None:
        return penetration.compute_buyer_rollup(inputs.baskets())
    return buyer_sets.buyer_rollup(inputs.buyer_bitmaps(bitmaps_path))


def weighted_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return store count, sales per store and turnover-weighted distribution per brand-quarter."""
    return penetration.compute_weighted_distribution(Inputs(spark, input_dir).baskets())
