"""Sketch-based approximations of metrics that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import HOUSEHOLD, QUARTER
from tillmark.operators.purchases import estimates
from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import keeps_only_result
from tillmark.sources.warehouse import Warehouse


def approx_exposed_households(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of households that shopped in the store-weeks where each brand sold."""
    return estimates.estimate_exposed_households(Inputs(spark, input_dir).baskets())


def approx_rolling_buyers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    weeks: int = 13,
) -> DataFrame:
    """Publish ``weekly_buyer_sketches`` and estimate each brand's buyers over rolling windows."""
    inputs = Inputs(spark, input_dir)
    sketches = estimates.weekly_buyer_sketches(inputs.baskets())
    calendar = inputs.calendar()
    published = Warehouse(spark, output_dir, prefix).replace(
        "weekly_buyer_sketches", sketches
    )
    return estimates.estimate_rolling_buyers(published, calendar, weeks)


@keeps_only_result
def approx_buyer_overlap(
    spark: SparkSession, input_dir: str, *, min_buyers: int = 5
) -> DataFrame:
    """Find brand pairs with high estimated buyer overlap, within or across categories."""
    return estimates.estimate_buyer_overlap(
        Inputs(spark, input_dir).baskets(), min_buyers
    )


def approx_buyer_spend_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the spend quantiles that separate each brand's light, medium and heavy buyers."""
    return estimates.estimate_buyer_spend_quantiles(Inputs(spark, input_dir).baskets())


def approx_heavy_households(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find each quarter's heavy hitters: shared or courtesy cards that skew household metrics."""
    lines = Inputs(spark, input_dir).lines([HOUSEHOLD, QUARTER])
    return estimates.find_heavy_hitter_households(lines, min_share)
