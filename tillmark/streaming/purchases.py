"""Purchase metrics maintained incrementally from a stream of transaction lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from tillmark.columns import (
    BASKET,
    BRAND,
    BRAND_PAIR_KEYS,
    BRAND_QUARTER_KEYS,
    CATEGORY,
    HOUSEHOLD,
    ITEM_KEYS,
    QUANTITY,
    QUARTER,
    SLICE_KEYS,
    STORE,
    STORE_WEEK_KEYS,
    TRANSACTION_TIME,
    WEEK,
)
from tillmark.functions.numeric import to_money
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.ordering import top_n_per_group
from tillmark.operators.purchases import loyalty
from tillmark.operators.purchases.baskets import (
    PURCHASE_KEY,
    aggregate_net_baskets,
    timed_visits,
    filter_valid_lines,
    weekly_sales,
)
from tillmark.operators.purchases.penetration import exposed_households
from tillmark.operators.purchases.repeat import (
    BUYER_COUNT_COLUMNS,
    compute_rate_from_counts,
    repeat_buyers,
)
from tillmark.operators.substitution.counts import (
    SUBSTITUTION_INPUT_COLUMNS,
    filter_to_universe,
    count_pairs,
)
from tillmark.sources.catalog import CatalogTable, get_partitions
from tillmark.sources.files import Folder
from tillmark.sources.scratch import materialize, run_concurrently
from tillmark.streaming.live_table import BATCH, BUCKET, LiveTable, LiveTotals

_ITEM_SCHEMA = "category string, brand string"
_SLICE_SCHEMA = "category string, fis_quarter_id string"
# Including the category spreads a courtesy card's rows across buckets, which limits skew.
_HOUSEHOLD_CATEGORY_KEY = (HOUSEHOLD, CATEGORY)
_STORE_WEEK_KEY = (WEEK, STORE)


class LiveBaskets(LiveTable):
    """Net purchases per basket and item. A row is deleted when a later line cancels it."""

    columns = (
        "hshd_id bigint, transaction_fid bigint, store_id bigint, fis_week_id bigint, "
        f"fis_quarter_id string, {_ITEM_SCHEMA}, converted_hshd_id bigint, "
        "spend decimal(38,4), units bigint"
    )
    unit = (BASKET,)
    bulky = True

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_net_baskets(batch_df)

    def derive(self, facts_df: DataFrame) -> DataFrame:
        return _purchases(facts_df)


class LiveWeeklySales(LiveTable):
    """Sales and returns per item and transaction week. Late lines update their original week.

    Running totals are held in Spark's state store. ``line_count`` increases with every update, so
    the highest count identifies the latest version.
    """

    columns = (
        f"week_start date, {_ITEM_SCHEMA}, line_count bigint, spend decimal(38,4), units bigint, "
        "returned_units bigint"
    )
    divide_by = ()
    unit = ("week_start",)

    def track(self, stream_df: DataFrame) -> DataFrame:
        return weekly_sales(stream_df)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def derive(self, facts_df: DataFrame) -> DataFrame:
        latest = F.max(struct("line_count", "spend", "units", "returned_units")).alias(
            "latest"
        )
        return (
            facts_df.groupBy(*self.unit, *ITEM_KEYS)
            .agg(latest)
            .select(*self.unit, *ITEM_KEYS, "latest.*")
        )


class LiveRepeatRates(LiveTotals):
    """Quarter-to-date repeat rates. Each batch recomputes buyer counts for the affected buckets only."""

    columns = (
        f"{_ITEM_SCHEMA}, fis_quarter_id string, brand_hhs bigint, brand_repeats bigint, "
        "brand_repeaters bigint, brand_repeatrate_adj double"
    )
    unit = _HOUSEHOLD_CATEGORY_KEY
    bulky = True

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_net_baskets(batch_df)

    def derive(self, facts_df: DataFrame) -> DataFrame:
        return repeat_buyers(_purchases(facts_df), [*BRAND_QUARTER_KEYS, BUCKET])

    def total(self, partials_df: DataFrame) -> DataFrame:
        return compute_rate_from_counts(
            _sum_counts_by_key(partials_df, BRAND_QUARTER_KEYS, *BUYER_COUNT_COLUMNS)
        )


class LiveExposure(LiveTotals):
    """Exposed household counts per brand. Voids and returns do not reduce the counts.

    A sale marks its brand as stocked and its household as a visitor in that store-week. The shelves
    table is bucketed by store-week and records the stocked brands and the visitors' bucket IDs. Each
    batch recomputes only the buckets with a new visit, or with a visit to a store-week that gained a brand.
    """

    columns = f"{_ITEM_SCHEMA}, fis_quarter_id string, tot_hhs bigint"
    _shelves: CatalogTable

    def track(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_lines(stream_df)
            .filter(all_not_null(*STORE_WEEK_KEYS))
            .filter(col(QUANTITY) > 0)
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*STORE_WEEK_KEYS, HOUSEHOLD).distinct()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stack_expr = expr(f"stack(2, {CATEGORY}, {BRAND}, NULL, NULL, NULL, visitors)")
        bucketed_df = batch_df.withColumn("visitors", self._bucket(self.unit))
        shelves_df = bucketed_df.select(
            *STORE_WEEK_KEYS, stack_expr.alias(*ITEM_KEYS, "visitors")
        ).distinct()
        (visits_table, visit_partitions), (self._shelves, shelf_partitions) = (
            run_concurrently(
                partial(
                    self._record, "facts", self.condense(batch_df), batch_id, self.unit
                ),
                partial(self._record, "shelves", shelves_df, batch_id, _STORE_WEEK_KEY),
            )
        )
        if visit_partitions:
            visitor_buckets_df = _get_affected_visitor_buckets(
                self._shelves.scan(shelf_partitions), batch_id
            )
            affected_partitions = [
                *visit_partitions,
                *get_partitions(visitor_buckets_df, (QUARTER, BUCKET)),
            ]
            self._store(
                self.derive(visits_table.scan(affected_partitions)), affected_partitions
            )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        partitions = get_partitions(
            facts_df.withColumn(BUCKET, self._bucket(_STORE_WEEK_KEY)),
            (QUARTER, BUCKET),
        )
        shelves_df = self._shelves.scan(partitions).filter(all_not_null(BRAND))
        return exposed_households(shelves_df, facts_df, by=[BUCKET])

    def total(self, partials_df: DataFrame) -> DataFrame:
        return _sum_counts_by_key(partials_df, BRAND_QUARTER_KEYS, "tot_hhs")


class LiveMilestones(LiveTable):
    """Timestamps of each household's first, second and third purchase of each item.

    Each batch stores only its three earliest visits per household and item. This is sufficient because
    each of the three earliest overall is among the three earliest in the batch containing its first line.
    """

    milestones = ("trial_ts", "repeat_ts", "third_ts")
    columns = ", ".join(
        ["hshd_id bigint", _ITEM_SCHEMA, *(f"{name} timestamp" for name in milestones)]
    )
    divide_by = ()
    unit = _HOUSEHOLD_CATEGORY_KEY
    bulky = True

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return self._earliest(timed_visits(batch_df)).drop("visit_no")

    def derive(self, facts_df: DataFrame) -> DataFrame:
        visits_df = facts_df.groupBy(HOUSEHOLD, *ITEM_KEYS, BASKET).agg(
            F.min(TRANSACTION_TIME).alias(TRANSACTION_TIME)
        )
        milestone_exprs = [
            F.max(when(col("visit_no") == visit_no, col(TRANSACTION_TIME))).alias(name)
            for visit_no, name in enumerate(self.milestones, 1)
        ]
        return (
            self._earliest(visits_df)
            .groupBy(HOUSEHOLD, *ITEM_KEYS)
            .agg(*milestone_exprs)
        )

    def _earliest(self, visits_df: DataFrame) -> DataFrame:
        max_visits = len(self.milestones)
        return top_n_per_group(
            visits_df,
            max_visits,
            [TRANSACTION_TIME, BASKET],
            [HOUSEHOLD, *ITEM_KEYS],
            "visit_no",
        )


class LivePairCounts(LiveTotals):
    """Shared-buyer and same-basket counts per brand pair. Voids and returns do not reduce the counts."""

    columns = f"{_SLICE_SCHEMA}, brand_x string, brand_y string, hshd_xy bigint, hshd_same bigint"
    unit = _HOUSEHOLD_CATEGORY_KEY
    bulky = True

    def __init__(self, folder: Folder, brand_universe: DataFrame, **options: object):
        super().__init__(folder, **options)
        self.brand_universe = brand_universe

    def track(self, stream_df: DataFrame) -> DataFrame:
        sales_df = filter_valid_lines(stream_df).filter(col(QUANTITY) > 0)
        return filter_to_universe(sales_df, materialize(self.brand_universe))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*SUBSTITUTION_INPUT_COLUMNS).distinct()

    def derive(self, facts_df: DataFrame) -> DataFrame:
        return count_pairs(facts_df, [*SLICE_KEYS, BUCKET])

    def total(self, partials_df: DataFrame) -> DataFrame:
        return _sum_counts_by_key(
            partials_df, [*SLICE_KEYS, *BRAND_PAIR_KEYS], "hshd_xy", "hshd_same"
        )


class LiveFavorites(LiveTable):
    """Each household's favorite brands per category and quarter."""

    columns = f"{_SLICE_SCHEMA}, hshd_id bigint, brand string, hh_upc_spend decimal(38,4), rank_summ double"
    unit = _HOUSEHOLD_CATEGORY_KEY
    bulky = True

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return loyalty.aggregate_brand_baskets(batch_df)

    def derive(self, facts_df: DataFrame) -> DataFrame:
        is_visit = bool_or("is_visit").alias("is_visit")
        baskets_df = facts_df.groupBy(HOUSEHOLD, *BRAND_QUARTER_KEYS, BASKET).agg(
            *_build_net_sum_exprs(), is_visit
        )
        engagement_df = loyalty.add_engagement_score(
            loyalty.summarize_baskets(baskets_df)
        )
        return loyalty.add_household_brand_rank(engagement_df).filter(
            col("product_rank") == 1
        )


def _build_net_sum_exprs() -> list[Column]:
    return [to_money(F.sum("spend")).alias("spend"), F.sum("units").alias("units")]


def _purchases(facts_df: DataFrame) -> DataFrame:
    """Aggregate facts into purchases with positive net units.

    Facts are stored regardless of sign because a void may arrive before its purchase.
    """
    return (
        facts_df.groupBy(*PURCHASE_KEY, BUCKET)
        .agg(*_build_net_sum_exprs())
        .filter(col("units") > 0)
    )


def _sum_counts_by_key(
    partials_df: DataFrame, key_cols: Sequence[str], *count_cols: str
) -> DataFrame:
    return partials_df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _get_affected_visitor_buckets(shelves_df: DataFrame, batch_id: int) -> DataFrame:
    grouped_items = shelves_df.filter(all_not_null(BRAND)).groupBy(
        *STORE_WEEK_KEYS, *ITEM_KEYS
    )
    new_items_df = grouped_items.agg(F.min(BATCH).alias(BATCH)).filter(
        col(BATCH) == batch_id
    )
    visits_df = shelves_df.filter(all_not_null("visitors")).join(
        new_items_df, list(STORE_WEEK_KEYS), "left_semi"
    )
    return visits_df.select(QUARTER, col("visitors").alias(BUCKET))
