"""Household plans: identity resolution, sampling, segmentation and purchase prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.columns import CONVERTED_HOUSEHOLD, HOUSEHOLD, ITEM_KEYS, QUARTER
from tillmark.models import propensity, segments
from tillmark.models.growth import with_probability
from tillmark.models.recommendations import recommend_brands
from tillmark.operators.purchases import baskets, households
from tillmark.operators.purchases.loyalty import summarize_returning_buyers
from tillmark.operators.purchases.repeat import repeat_rate
from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import clears_scratch, materialize
from tillmark.sources.warehouse import Warehouse


def household_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group household IDs linked by card conversions so that a family counts as one buyer."""
    lines = Inputs(spark, input_dir).lines([HOUSEHOLD, CONVERTED_HOUSEHOLD])
    return households.resolve_identity_groups(lines)


def family_repeat_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quarterly repeat rates, counting all of a family's cards as one buyer."""
    identity_groups = household_identity_groups(spark, input_dir)
    return repeat_rate(
        households.merge_households(Inputs(spark, input_dir).baskets(), identity_groups)
    )


@clears_scratch
def household_panel_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample a weighted household panel with full purchase histories, for quick estimates.

    Overwrites ``panel_households`` and ``panel_lines``, and returns ``panel_households``.
    """
    lines = Inputs(spark, input_dir).lines()
    warehouse = Warehouse(spark, output_dir, prefix)
    panel = warehouse.replace(
        "panel_households", households.sample_household_panel(lines, one_in, seed)
    )
    warehouse.replace("panel_lines", households.panel_lines(lines, panel))
    return panel


def household_loyalty_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster households into loyalty segments and publish ``segment_centers``."""
    features = segments.compute_loyalty_features(
        summarize_returning_buyers(Inputs(spark, input_dir).loyalty_lines())
    )
    segmented = segments.segment_households(features, count, seed)
    centers = segments.segment_centers(segmented)
    Warehouse(spark, output_dir, prefix).replace("segment_centers", centers)
    return segmented


def repeat_propensity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Predict repeat purchases for buyers in the second-to-last quarter and save ``repeat_model``.

    The model is trained on earlier quarters only, so ``bought_again`` is a true holdout label.
    """
    inputs = Inputs(spark, input_dir)
    later_quarters = col("later_quarters")
    samples = propensity.build_repeat_samples(inputs.baskets(), inputs.calendar())
    samples = materialize(samples.filter(later_quarters > 0))
    model = propensity.fit_repeat_model(samples.filter(later_quarters > 1))
    if model is not None:
        Warehouse(spark, output_dir, prefix).save_model("repeat_model", model)
    scored = with_probability(samples.filter(later_quarters == 1), model, "probability")
    return scored.select(
        HOUSEHOLD, *ITEM_KEYS, "visits", propensity.LABEL, "probability"
    )


def next_brand_recommendations(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = 10,
    hold_out: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Recommend brands that each household has not yet bought, using collaborative filtering.

    If ``hold_out`` is set, the latest quarter is excluded from training for use in evaluation.
    """
    lines = Inputs(spark, input_dir).lines(baskets.PURCHASE_COLUMNS)
    if hold_out:
        lines = lines.filter(col(QUARTER) < baskets.latest_quarter(lines))
    return recommend_brands(baskets.basket_rollup(lines), count, seed)
