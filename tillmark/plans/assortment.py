"""Range review reports: which brands to keep, drop or promote together.

Reports that accept ``scores_path`` read the table written there by ``substitution_scores_job``.
If it is omitted, they compute the scores from the transaction lines.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import ITEM_KEYS
from tillmark.operators.purchases import repertoires, volume
from tillmark.operators.purchases.baskets import PURCHASE_COLUMNS, basket_rollup
from tillmark.operators.purchases.calendar import filter_to_grid
from tillmark.operators.purchases.loyalty import summarize_returning_buyers
from tillmark.operators.substitution import backtest, range_review
from tillmark.operators.substitution.counts import filter_to_universe
from tillmark.operators.substitution.scores import substitution_scores
from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import keeps_only_result, materialize


def delisting_impact(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Split brand spend by whether its buyers buy a substitute, another brand or nothing else."""
    inputs = Inputs(spark, input_dir)
    summary = summarize_returning_buyers(inputs.loyalty_lines())
    return range_review.compute_delisting_impact(
        summary, inputs.substitutes(scores_path)
    )


def private_label_pressure(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Report the share of each manufacturer brand's substitution that goes to private labels."""
    inputs = Inputs(spark, input_dir)
    features = inputs.table("brand_features", [*ITEM_KEYS, "is_private_label"])
    return range_review.compute_private_label_pressure(
        inputs.substitutes(scores_path), features
    )


@keeps_only_result
def assortment_optimization(
    spark: SparkSession,
    input_dir: str,
    *,
    drop_share: float = 0.2,
    transfer_rate: float = 0.8
) -> DataFrame:
    """Find the brands each store can drop with the least lost spend after substitution."""
    inputs = Inputs(spark, input_dir)
    lines = filter_to_grid(inputs.lines(PURCHASE_COLUMNS), inputs.grid())
    universe = inputs.table("brand_universe")
    purchases = materialize(basket_rollup(lines))
    scores = substitution_scores(filter_to_universe(purchases, universe))
    return range_review.optimize_assortment(
        purchases, scores, drop_share, transfer_rate
    )


@keeps_only_result
def distribution_gaps(
    spark: SparkSession, input_dir: str, *, count: int = 5
) -> DataFrame:
    """Recommend brands that a store does not sell but its shoppers buy in other stores."""
    return volume.find_distribution_gaps(Inputs(spark, input_dir).baskets(), count)


def source_of_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose brand spend changes into switching, buyers won or lost, and changed spending."""
    inputs = Inputs(spark, input_dir)
    return volume.compute_source_of_volume(
        volume.compute_spend_changes(inputs.baskets(), inputs.calendar())
    )


@keeps_only_result
def substitution_backtest(
    spark: SparkSession, input_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Measure how much spend from a brand's lapsed buyers moves to its scored substitutes."""
    inputs = Inputs(spark, input_dir)
    calendar = inputs.calendar()
    spend_changes = volume.compute_spend_changes(inputs.baskets(), calendar)
    return backtest.backtest_substitution(
        inputs.substitutes(scores_path), spend_changes, calendar
    )


def assortment_reach(
    spark: SparkSession, input_dir: str, *, picks: int = 10
) -> DataFrame:
    """Greedily select the brands with the highest incremental buyer reach in each slice."""
    return repertoires.compute_assortment_reach(
        Inputs(spark, input_dir).baskets(), picks
    )


def frequent_brand_sets(
    spark: SparkSession,
    input_dir: str,
    *,
    min_households: int = 3,
    min_percent: float = 1.0
) -> DataFrame:
    """Find frequent itemsets of two to four brands bought by households within a slice."""
    purchases = Inputs(spark, input_dir).purchases_in_scope()
    return repertoires.find_frequent_brand_sets(
        purchases, min_households=min_households, min_percent=min_percent
    )


@keeps_only_result
def cross_category_complements(
    spark: SparkSession, input_dir: str, *, min_baskets: int = 2
) -> DataFrame:
    """Find brands from different categories bought in the same basket, with their lift."""
    return repertoires.find_cross_category_complements(
        Inputs(spark, input_dir).baskets(), min_baskets
    )
