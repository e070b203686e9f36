"""Build tables from purchase data in stages so that an interrupted run can resume."""

import logging
from collections.abc import Callable
from functools import cached_property, partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.columns import BRAND, BRAND_QUARTER_KEYS, CONVERTED_HOUSEHOLD, SLICE_KEYS
from tillmark.functions.numeric import zero_if_null
from tillmark.operators.core.partitioning import estimate_task_count
from tillmark.operators.purchases import baskets, penetration, repeat
from tillmark.operators.purchases.baskets import PURCHASE_COLUMNS, SHOPPER_KEY
from tillmark.operators.purchases.loyalty import build_indexed_scorecard
from tillmark.operators.substitution.counts import (
    filter_to_universe,
    universe_purchases,
)
from tillmark.operators.substitution.scores import (
    substitution_scores,
    with_empty_slices,
)
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.plans.tables import BY_QUARTER
from tillmark.sources.catalog import Layout
from tillmark.sources.database import Database
from tillmark.sources.fingerprints import compute_fingerprint
from tillmark.sources.scratch import materialize_buckets
from tillmark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BRAND_MEASURES = (
    *(
        "brand_hhs",
        repeat.REPEAT_RATE,
        "sor_revenue",
        "fav_share_ratio",
        "exclusive_share",
    ),
    *("tot_hhs", "penetration", "substitutes"),
)
METRIC_TABLES = (
    *(tables.LOYALTY_SCORECARD, tables.REPEAT_RATE, tables.EXPOSED_HOUSEHOLDS),
    *(tables.SUBSTITUTION_SCORES, tables.BRAND_METRICS),
)


class Stages:
    """Publish tables with a version stamp, skipping those whose stamp already matches.

    The stamp is based on ``run_id`` if given, otherwise on the fingerprint of the input files,
    catalog tables or queries. Database inputs have no fingerprint, so without a ``run_id`` all
    their tables are rebuilt. The columns of every input are validated first.

    Purchase lines are shuffled once, bucketed by shopper. Loyalty, netting, repeat counts and each
    household's brands are all computed within those buckets.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse, run_id: str | None = None):
        self._inputs = inputs
        self._warehouse = warehouse
        lines_df = inputs.lines(PURCHASE_COLUMNS)
        self._universe = inputs.table("brand_universe")
        self._grid = inputs.grid()
        input_dfs = (lines_df, self._universe, inputs.table("category_universe"))
        if (version := run_id or compute_fingerprint(*input_dfs)) is None:
            logger.info(
                "these inputs may change unseen; give a run id to be able to resume"
            )
        self._stamp = repr((version or uuid4().hex, sorted(inputs.quarters)))
        self._lines = baskets.filter_valid_lines(lines_df)
        self._buckets = estimate_task_count(lines_df)

    def brand_metrics(self) -> DataFrame:
        """Publish the four metric tables and return them joined by brand and quarter."""
        scorecard_df = self._stage(tables.LOYALTY_SCORECARD, self._scorecard)
        rates_df = self._derive(
            tables.REPEAT_RATE, repeat.repeat_rate, tables.SORTED_BY_BRAND
        )
        exposure_df = self._derive(tables.EXPOSED_HOUSEHOLDS, self._exposure)
        pairs_df = self._derive(tables.SUBSTITUTION_SCORES, self._scored_pairs)
        return self._stage(
            tables.BRAND_METRICS,
            lambda: _join_brand_metrics(rates_df, scorecard_df, exposure_df, pairs_df),
        )

    def brand_totals(self) -> DataFrame:
        """Publish and return spend, units and buyers per brand and quarter."""
        return self._derive(tables.BRAND_TOTALS, repeat.brand_totals)

    def stage_slice_inputs(self) -> None:
        """Publish the staging tables for exposure and substitution.

        The store-week tables are aggregated within their output buckets, and the substitution
        input is written without repartitioning.
        """
        layout = tables.build_store_week_layout(self._grid, self._buckets)

        def stage_bucketed(
            name: str, transform: Callable[[DataFrame], DataFrame]
        ) -> None:
            num_buckets = layout.buckets
            bucket_cols = layout.bucket_by
            self._derive(
                name,
                lambda df: transform(df.repartition(num_buckets, *bucket_cols)),
                layout,
            )

        stage_bucketed(tables.BRAND_STORE_WEEKS, penetration.brand_store_weeks)
        stage_bucketed(tables.HOUSEHOLD_STORE_WEEKS, penetration.household_store_weeks)
        filter_purchases = partial(universe_purchases, brand_universe=self._universe)
        self._derive(
            tables.SUBSTITUTION_INPUT, filter_purchases, tables.BY_QUARTER_IN_PLACE
        )

    def export(self, name: str, database: Database, target_table: str) -> None:
        """Export a published table to a database unless this version was already exported there.

        The empty marker table ``<name>_receipt`` records the version stamp of the last export.
        """
        warehouse = self._warehouse
        marker_table = f"{name}_receipt"
        if not database.has(warehouse.spark, target_table):
            warehouse.drop(marker_table)
        version = sha256((self._stamp + database.url).encode()).hexdigest()
        df = warehouse.read(name)
        warehouse.replace_once(
            marker_table, version, lambda: database.replace(target_table, df).limit(0)
        )

    def _scorecard(self) -> DataFrame:
        self._lines = materialize_buckets(self._lines, SHOPPER_KEY, self._buckets)
        return build_indexed_scorecard(self._lines)

    def _exposure(self, purchases_df: DataFrame) -> DataFrame:
        return penetration.exposure(purchases_df, self._grid)

    def _scored_pairs(self, purchases_df: DataFrame) -> DataFrame:
        scores_df = substitution_scores(
            filter_to_universe(purchases_df, self._universe), grid=self._grid
        )
        return with_empty_slices(scores_df, self._grid)

    @cached_property
    def _purchases(self) -> DataFrame:
        """Net purchases with the columns the stages need, materialized once on first access."""
        # Spark skips this shuffle if the scorecard stage has already bucketed the lines.
        lines_df = self._lines.repartition(self._buckets, *SHOPPER_KEY)
        purchases_df = baskets.basket_rollup(lines_df, partitioned=True).drop(
            CONVERTED_HOUSEHOLD
        )
        return materialize_buckets(purchases_df, SHOPPER_KEY, self._buckets)

    def _derive(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        layout: Layout = BY_QUARTER,
    ) -> DataFrame:
        return self._stage(name, lambda: transform(self._purchases), layout)

    def _stage(
        self, name: str, build: Callable[[], DataFrame], layout: Layout = BY_QUARTER
    ) -> DataFrame:
        return self._warehouse.replace_once(
            name, self._stamp, build, layout, self._inputs.scope()
        )


def _join_brand_metrics(
    rates_df: DataFrame,
    scorecard_df: DataFrame,
    exposure_df: DataFrame,
    pairs_df: DataFrame,
) -> DataFrame:
    substitute_counts_df = pairs_df.groupBy(
        *SLICE_KEYS, col("brand_x").alias(BRAND)
    ).count()
    return (
        penetration.adjusted_penetration(rates_df, exposure_df, how="left")
        .join(scorecard_df, list(BRAND_QUARTER_KEYS), "left")
        .join(substitute_counts_df, list(BRAND_QUARTER_KEYS), "left")
        .withColumn("substitutes", zero_if_null("count"))
        .select(*BRAND_QUARTER_KEYS, *BRAND_MEASURES)
    )
