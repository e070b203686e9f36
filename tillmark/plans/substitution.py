"""Substitution staging and scoring jobs, plus brand pair and network reports.

Reports that accept ``scores_path`` read the table written there by ``substitution_scores_job``.
If it is omitted, they compute the scores from the transaction lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillmark.columns import SLICE_KEYS
from tillmark.operators.substitution import (
    counts,
    network,
    positioning,
    resampling,
    scores,
)
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.sources.catalog import cost_based_planning
from tillmark.sources.scratch import clears_scratch
from tillmark.sources.warehouse import Warehouse


@clears_scratch
def substitution_input_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    staged: bool = False,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Stage the distinct household, basket and brand rows for in-scope brands.

    Overwrites ``substitution_input``, then drops the ``baskets`` table written by
    ``repeat_rate_job``, which no downstream job needs. If ``staged`` is true, reads from
    ``baskets`` instead of the transaction lines.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    warehouse = Warehouse(spark, output_dir, prefix)
    scope = inputs.scope()
    if staged:
        baskets = warehouse.scan(tables.BASKETS, scope)
        purchases = counts.universe_purchases(baskets, inputs.table("brand_universe"))
    else:
        purchases = (
            inputs.purchases_in_scope()
            .select(*counts.SUBSTITUTION_INPUT_COLUMNS)
            .distinct()
        )
    layout = tables.BY_QUARTER_IN_PLACE
    published_df = warehouse.replace(
        tables.SUBSTITUTION_INPUT, purchases, layout, scope
    )
    warehouse.drop(tables.BASKETS)
    return published_df


@clears_scratch
def substitution_scores_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    min_xy: int = 1,
    staged: bool = False,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Publish brand substitution scores for all requested slices.

    A pair needs more than ``min_xy`` shared buyers. A slice without pairs gets one placeholder row
    in ``substitution_scores`` and is listed in ``substitution_empty_slices``. If ``staged`` is
    true, reads the output of ``substitution_input_job`` instead of the transaction lines.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    warehouse = Warehouse(spark, output_dir, prefix)
    grid = inputs.grid()
    scope = inputs.scope()
    with cost_based_planning(spark):
        if staged:
            purchases = warehouse.scan(tables.SUBSTITUTION_INPUT, grid)
            scores_df = scores.substitution_scores(purchases, min_xy)
        else:
            scores_df = inputs.scored_pairs(min_xy)
        filled_df = scores.with_empty_slices(scores_df, grid)
        published_df = warehouse.replace(
            tables.SUBSTITUTION_SCORES, filled_df, tables.BY_QUARTER, scope
        )
    empty_slices = warehouse.scan(tables.SUBSTITUTION_SCORES, scope).filter(
        isnull("brand_x")
    )
    warehouse.report_gaps(
        "substitution_empty_slices", empty_slices.select(*SLICE_KEYS), scope
    )
    return published_df


def slice_grid_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report in-scope brands and their buyers for every requested slice, including empty ones."""
    inputs = Inputs(spark, input_dir)
    return counts.compute_slice_coverage(
        inputs.baskets(),
        inputs.table("brand_universe"),
        inputs.table("category_universe"),
    )


def buyer_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the buyers of each in-scope brand and of any in-scope brand in its slice."""
    return counts.count_buyers(Inputs(spark, input_dir).purchases_in_scope())


def cross_purchase_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count households that bought both brands, per slice and ordered pair."""
    return counts.count_cross_purchase_pairs(
        Inputs(spark, input_dir).purchases_in_scope()
    )


def same_basket_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count households that bought both brands in the same basket, per slice and ordered pair."""
    return counts.count_same_basket_pairs(Inputs(spark, input_dir).purchases_in_scope())


def pair_expectations(
    spark: SparkSession, input_dir: str, *, min_xy: int = 1
) -> DataFrame:
    """Compute observed and expected household counts per brand pair, before score filtering."""
    return scores.compute_pair_expectations(
        Inputs(spark, input_dir).purchases_in_scope(), min_xy
    )


def complement_scores(
    spark: SparkSession, input_dir: str, *, min_xy: int = 1
) -> DataFrame:
    """Score brand pairs that co-occur in baskets more than expected, including substitutes."""
    return scores.compute_complement_scores(
        pair_expectations(spark, input_dir, min_xy=min_xy), min_xy
    )


def top_substitutes(
    spark: SparkSession,
    input_dir: str,
    *,
    scores_path: str | None = None,
    count: int = 3,
) -> DataFrame:
    """Return the top ``count`` substitutes for each brand and slice."""
    return scores.top_substitutes(
        Inputs(spark, input_dir).substitutes(scores_path), count
    )


def substitution_groups(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Cluster the brands in each slice into groups of mutual top substitutes."""
    return network.find_substitution_groups(
        top_substitutes(spark, input_dir, scores_path=scores_path)
    )


def substitution_centrality(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Compute each brand's centrality in its slice's substitution network."""
    return network.compute_substitution_centrality(
        Inputs(spark, input_dir).substitutes(scores_path)
    )


def substitution_path_distances(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Compute shortest-path distances between brands in each slice's substitution network."""
    return network.compute_shortest_paths(
        Inputs(spark, input_dir).substitutes(scores_path)
    )


def substitution_tree(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Build each slice's shopper decision tree, merging brands by substitution strength."""
    return network.build_substitution_tree(
        Inputs(spark, input_dir).substitutes(scores_path)
    )


def brand_positioning_map(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Embed each category's brands in two dimensions, with close substitutes near each other."""
    return positioning.build_positioning_map(
        Inputs(spark, input_dir).substitutes(scores_path)
    )


def substitution_confidence_intervals(
    spark: SparkSession,
    input_dir: str,
    *,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for substitution shares to assess pair stability."""
    inputs = Inputs(spark, input_dir)
    purchases = inputs.purchases_in_scope(inputs.grid())
    return resampling.bootstrap_share_intervals(
        purchases, resamples=resamples, confidence=confidence, seed=seed
    )
