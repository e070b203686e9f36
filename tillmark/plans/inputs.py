"""Access to a job's input tables and the derived DataFrames shared across plans."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillmark.columns import QUARTER
from tillmark.functions.predicates import all_not_null
from tillmark.operators.growth.eligibility import (
    DEFAULT_RULES,
    GrowthRules,
    filter_distributed_brands,
    eligible_brands,
)
from tillmark.operators.growth.market import MARKET_COLUMNS, market_totals
from tillmark.operators.growth.ranking import (
    RANKED_COLUMNS,
    backtest_with_category_ranks,
    growth_ranking,
)
from tillmark.operators.purchases import buyer_sets, visit_sets
from tillmark.operators.purchases.baskets import (
    PURCHASE_COLUMNS,
    basket_rollup,
    by_shopper,
)
from tillmark.operators.purchases.calendar import build_slice_grid, filter_to_grid
from tillmark.operators.purchases.loyalty import get_loyalty_columns
from tillmark.operators.purchases.penetration import materialize_store_weeks
from tillmark.operators.substitution import counts
from tillmark.operators.substitution.scores import substitution_scores
from tillmark.sources.csv_files import read_csv
from tillmark.sources.files import Folder
from tillmark.sources.readers import Sources, read_table
from tillmark.sources.scratch import materialize
from tillmark.sources.warehouse import read_published


@dataclass(frozen=True)
class Inputs:
    """A job's inputs. ``market_csv``, a CSV with a header row, overrides the market sales table.

    If ``quarters`` is given, purchase lines and reported slices are filtered to those quarters.
    """

    spark: SparkSession
    input_dir: str | Sources
    rules: GrowthRules = DEFAULT_RULES
    market_csv: str | None = None
    quarters: Sequence[str] = ()

    def table(
        self, name: str, columns: Iterable[str] | None = None, **options: object
    ) -> DataFrame:
        """Read an input table, raising if a required column is missing. See ``read_table``."""
        return read_table(self.spark, self.input_dir, name, columns, **options)

    def scope(self) -> DataFrame | None:
        """Return the ``quarters`` to overwrite as a DataFrame, or ``None`` for a full overwrite."""
        if not self.quarters:
            return None
        return self.spark.range(1).select(
            explode(lit(list(self.quarters))).alias(QUARTER)
        )

    def lines(
        self,
        columns: Iterable[str] | None = None,
        scope: DataFrame | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Read purchase lines, pushing the quarters or slices in ``scope`` down to a database."""
        scope = self.scope() if scope is None else scope
        return self._in_scope(
            self.table("purchase_lines", columns, strict=strict, needed=scope)
        )

    def loyalty_lines(self, period: str | None = QUARTER) -> DataFrame:
        """Read purchase lines with the columns required for loyalty metrics.

        Quarterly loyalty partitions them with ``by_shopper`` so household steps share one shuffle.
        """
        lines = self.lines(get_loyalty_columns(period))
        return by_shopper(lines) if period == QUARTER else lines

    def calendar(self) -> DataFrame:
        """Read the fiscal week calendar."""
        return self.table("fiscal_weeks")

    def grid(self) -> DataFrame:
        """Return the category-quarter slices to report."""
        return self._in_scope(build_slice_grid(self.table("category_universe")))

    def baskets(
        self, partitioner: Callable[[DataFrame], DataFrame] = by_shopper
    ) -> DataFrame:
        """Partition lines with ``partitioner`` and aggregate net purchases per basket and brand."""
        return basket_rollup(
            partitioner(self.lines(PURCHASE_COLUMNS)), partitioned=True
        )

    def store_weeks(self, grid: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the brand and household store-weeks needed to compute exposure for ``grid``."""
        return materialize_store_weeks(
            self.lines(PURCHASE_COLUMNS, grid.select(QUARTER))
        )

    def buyer_bitmaps(self, bitmaps_path: str | None = None) -> DataFrame:
        """Build weekly buyer bitmaps per item, or read them from ``bitmaps_path`` if given."""
        if bitmaps_path is not None:
            return read_published(Folder(self.spark, bitmaps_path))
        purchases = materialize(buyer_sets.weekly_purchases(self.baskets()))
        return buyer_sets.build_weekly_bitmaps(
            purchases, buyer_sets.index_households(purchases)
        )

    def visit_bitmaps(self, bitmaps_path: str | None = None) -> DataFrame:
        """Build layered weekly visit bitmaps per item, or read ``bitmaps_path`` if given."""
        if bitmaps_path is not None:
            return read_published(Folder(self.spark, bitmaps_path))
        visits = materialize(visit_sets.aggregate_weekly_visits(self.baskets()))
        return visit_sets.visit_bitmaps(visits, buyer_sets.index_households(visits))

    def purchases_in_scope(self, grid: DataFrame | None = None) -> DataFrame:
        """Return purchases of brands in scope for substitution, filtering before the shuffle."""
        lines = self.lines(PURCHASE_COLUMNS, grid)
        return counts.rollup_by_basket(
            counts.filter_to_universe(lines, self._universe(grid))
        )

    def scored_pairs(self, min_xy: int = 1) -> DataFrame:
        """Score substitute pairs for the requested slices. Brands are shuffled as integer IDs."""
        grid = self.grid()
        brand_ids = counts.assign_brand_ids(self._universe(grid))
        lines = counts.with_brand_ids(self.lines(PURCHASE_COLUMNS, grid), brand_ids)
        scored = substitution_scores(counts.rollup_by_basket(lines), min_xy)
        return counts.with_brand_names(scored, brand_ids)

    def substitutes(self, scores_path: str | None = None) -> DataFrame:
        """Score substitute pairs for the requested slices, or read ``scores_path`` if given."""
        if scores_path is not None:
            return read_published(Folder(self.spark, scores_path)).filter(
                all_not_null("brand_x")
            )
        return self.scored_pairs()

    def market_totals(self) -> DataFrame:
        """Compute total market sales per brand."""
        if self.market_csv is None:
            return market_totals(self.table("market_sales", MARKET_COLUMNS))
        return market_totals(
            read_csv(self.spark, self.market_csv, "market_sales", MARKET_COLUMNS)
        )

    def eligible(self) -> DataFrame:
        """Return the brands eligible for the growth ranking."""
        return eligible_brands(
            self.table("brand_features"), self.market_totals(), self.rules
        )

    def ranking(self, also: Iterable[str] = ()) -> DataFrame:
        """Rank the eligible brands by actual growth.

        Before sorting, columns are pruned to those used by reports plus any listed in ``also``.
        """
        columns = dict.fromkeys([*RANKED_COLUMNS, "numstores", *also])
        return growth_ranking(self.eligible().select(*columns), self.rules)

    def backtest(self, predictions: DataFrame) -> DataFrame:
        """Compute all actual and predicted ranks for the eligible brands that have a prediction."""
        brands = self.eligible().select(*RANKED_COLUMNS, "numstores")
        return backtest_with_category_ranks(brands, predictions, self.rules)

    def training_brands(self) -> DataFrame:
        """Return the earlier cohort's brands for training. The market data does not cover them."""
        return filter_distributed_brands(self.table("brand_history"), self.rules)

    def _universe(self, grid: DataFrame | None) -> DataFrame:
        return filter_to_grid(self.table("brand_universe", needed=grid), grid)

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(col(QUARTER).isin(list(self.quarters))) if self.quarters else df
        )
