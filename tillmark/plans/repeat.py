"""Repeat-rate publishing, refresh and export jobs, and repeat-purchase reports."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.columns import CATEGORY, ITEM_KEYS, LOAD_TIME, QUARTER, YEAR
from tillmark.operators.purchases import baskets, dynamics, repeat
from tillmark.operators.purchases.calendar import with_fiscal_year
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.plans.steps import publish_repeat_tables
from tillmark.sources.database import Database
from tillmark.sources.scratch import clears_scratch, materialize
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.deliveries import refresh_repeat_rates

LAST_FULL_LOAD = datetime(2023, 10, 29, tzinfo=timezone.utc)

_SELECT_TOTALS = """
    SELECT * FROM {totals}
    WHERE (:category IS NULL OR category = :category)
      AND (:quarter IS NULL OR fis_quarter_id = :quarter)
"""


@clears_scratch
def repeat_rate_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    column_statistics: bool = False,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish quarterly repeat rates and the supporting basket and store-week tables.

    Reads the purchase lines once. Overwrites ``baskets``, ``brand_store_weeks``,
    ``household_store_weeks``, ``brand_totals``, ``visit_counts`` and ``repeat_rate``, and collects
    their statistics.
    """
    warehouse = Warehouse(spark, output_dir, prefix, column_statistics)
    inputs = Inputs(spark, input_dir, quarters=quarters)
    return publish_repeat_tables(inputs, warehouse)[tables.REPEAT_RATE]


@clears_scratch
def late_lines_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    arrived_since: datetime = LAST_FULL_LOAD,
) -> DataFrame:
    """Refresh repeat rates for new and late-arriving lines, overwriting only the affected slices.

    ``refreshed_repeat_rate`` must cover all lines loaded before ``arrived_since``; if missing, it
    is first built from those lines. Returns a before/after comparison for every brand-quarter.
    The previous rows are snapshotted in ``repeat_rate_before_refresh`` so reruns are idempotent.
    """
    lines_df = Inputs(spark, input_dir).lines([*baskets.PURCHASE_COLUMNS, LOAD_TIME])
    warehouse = Warehouse(spark, output_dir, prefix)
    table = "refreshed_repeat_rate"
    is_before_cutoff = col(LOAD_TIME) < arrived_since
    if not warehouse.has(table):
        rates_df = repeat.repeat_rate(
            baskets.basket_rollup(lines_df.filter(is_before_cutoff))
        )
        warehouse.replace(table, rates_df, tables.BY_SLICE)
    version = str(arrived_since.timestamp())
    snapshot_df = warehouse.replace_once(
        "repeat_rate_before_refresh", version, lambda: warehouse.scan(table)
    )
    refreshed_df = refresh_repeat_rates(
        warehouse, table, lines_df, lines_df.filter(~is_before_cutoff)
    )
    return repeat.diff_repeat_rates(snapshot_df, refreshed_df)


@clears_scratch
def brand_totals_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    database: Database | None = None,
    category: str | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Export spend, units and buyers per brand and quarter, then query the exported table.

    Writes to ``database`` if given, otherwise to the catalog. ``category`` and ``quarter`` filter
    only the returned rows; the export is always complete.
    """
    totals_df = repeat.brand_totals(Inputs(spark, input_dir).baskets())
    if database is not None:
        filters = {CATEGORY: category, QUARTER: quarter}
        return database.replace(
            prefix + tables.BRAND_TOTALS, materialize(totals_df), **filters
        )
    stored_df = Warehouse(spark, output_dir, prefix).replace(
        tables.BRAND_TOTALS, totals_df
    )
    return spark.sql(
        _SELECT_TOTALS, {"category": category, "quarter": quarter}, totals=stored_df
    )


def basket_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate purchase lines into one net purchase per basket and brand."""
    return Inputs(spark, input_dir).baskets(baskets.by_basket)


def repeat_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count visits and buyers with a second or third visit, per brand and quarter."""
    return repeat.repeat_buyers(Inputs(spark, input_dir).baskets())


def yearly_repeat_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return visits, repeat buyers and the repeat rate per brand and fiscal year."""
    inputs = Inputs(spark, input_dir)
    baskets_df = with_fiscal_year(inputs.baskets(), inputs.calendar())
    counts_df = repeat.repeat_buyers(baskets_df, [*ITEM_KEYS, YEAR])
    return counts_df.withColumn("repeat_rate", repeat.repeat_rate_expr())


def repeat_rate_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return repeat rates with prior-quarter, prior-year and trailing-year comparisons."""
    inputs = Inputs(spark, input_dir)
    return repeat.compute_repeat_rate_trend(
        repeat.repeat_rate(inputs.baskets()), inputs.calendar()
    )


def buyer_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per brand and quarter."""
    inputs = Inputs(spark, input_dir)
    return dynamics.buyer_flow(inputs.baskets(), inputs.calendar())


def trial_repeat_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each brand's first-time buyer cohorts across subsequent quarters."""
    inputs = Inputs(spark, input_dir)
    return dynamics.compute_trial_repeat_cohorts(inputs.baskets(), inputs.calendar())


def repurchase_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute household repurchase intervals in days for each brand."""
    lines_df = Inputs(spark, input_dir).lines(baskets.VISIT_COLUMNS)
    return repeat.compute_repurchase_intervals(baskets.timed_visits(lines_df))
