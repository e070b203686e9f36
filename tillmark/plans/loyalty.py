"""Loyalty plans: the scorecard job and related reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import BRAND, HOUSEHOLD, ITEM_KEYS, SLICE_KEYS
from tillmark.operators.purchases import dynamics, loyalty
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import clears_scratch
from tillmark.sources.warehouse import Warehouse


@clears_scratch
def loyalty_scorecard_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    table: str = tables.LOYALTY_SCORECARD,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish each brand's quarterly loyalty metrics, indexed to its category's average."""
    inputs = Inputs(spark, input_dir, quarters=quarters)
    scorecard = loyalty.build_indexed_scorecard(inputs.loyalty_lines())
    warehouse = Warehouse(spark, output_dir, prefix)
    return warehouse.replace(table, scorecard, tables.BY_QUARTER, inputs.scope())


def household_brand_summary(
    spark: SparkSession,
    input_dir: str,
    *,
    min_category_visits: int = loyalty.MIN_CATEGORY_VISITS,
) -> DataFrame:
    """Aggregate repeat category buyers' spend, units and visits by household, brand and quarter."""
    lines = Inputs(spark, input_dir).loyalty_lines()
    return loyalty.household_brand_summary(
        lines, min_category_visits=min_category_visits
    )


def household_brand_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each household's brands by their share of its spend, units and visits."""
    ranked = loyalty.rank_household_brands(Inputs(spark, input_dir).loyalty_lines())
    share_columns = ("pct_hh_sub_spend", "pct_hh_sub_units", "pct_hh_sub_visits")
    return ranked.select(
        *SLICE_KEYS, HOUSEHOLD, BRAND, *share_columns, "rank_summ", "product_rank"
    )


def brand_exclusivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each brand's quarterly buyers and those who buy no competing brand."""
    lines = Inputs(spark, input_dir).loyalty_lines()
    return loyalty.compute_brand_exclusivity(loyalty.summarize_returning_buyers(lines))


def favorite_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each brand's quarterly spend from households that rank it first."""
    lines = Inputs(spark, input_dir).loyalty_lines()
    return loyalty.compute_favorite_share(loyalty.rank_household_brands(lines))


def share_of_requirements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each brand's quarterly share of its own buyers' category spend and units."""
    lines = Inputs(spark, input_dir).loyalty_lines()
    return loyalty.compute_share_of_requirements(
        loyalty.summarize_returning_buyers(lines)
    )


def loyalty_whole_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each brand's loyalty metrics and buyer counts over the full purchase history."""
    lines = Inputs(spark, input_dir).loyalty_lines(period=None)
    metric_columns = ("exclusive_share", "fav_share_ratio", "sor_revenue", "sor_units")
    scorecard = loyalty.build_loyalty_scorecard(lines, period=None)
    return scorecard.select(*ITEM_KEYS, "total_hhs", "exclusive_hhs", *metric_columns)


def favorite_switching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count households that keep or switch their favorite brand between consecutive quarters."""
    inputs = Inputs(spark, input_dir)
    ranked = loyalty.rank_household_brands(inputs.loyalty_lines())
    return dynamics.compute_favorite_switching(ranked, inputs.calendar())


def brand_share_projection(
    spark: SparkSession, input_dir: str, *, quarters: int = 8
) -> DataFrame:
    """Project each brand's share of favorites ``quarters`` ahead at observed switching rates."""
    return dynamics.project_brand_shares(favorite_switching(spark, input_dir), quarters)
