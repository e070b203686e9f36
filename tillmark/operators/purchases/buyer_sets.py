"""Exact buyer sets stored as bitmaps that can be merged across weeks, brands and categories.

Distinct counts are not additive, so each new period or level would otherwise rescan the baskets.
Households get a dense index, and each block of 32,768 indexes has one bitmap per item and week.
Counts are computed by ORing the bitmaps within each block and summing across blocks, so even a
chain-wide count can run in as many tasks as there are blocks.

A bitmap takes 4 KB in memory regardless of cardinality, but only about a dozen bytes in a file or
shuffle. Spark sizes tasks by the serialized size, so this module sizes them by bitmap count instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    desc,
    explode,
    lag,
    struct,
    when,
)

from tillmark.columns import (
    BRAND,
    BRAND_QUARTER_KEYS,
    CATEGORY,
    HOUSEHOLD,
    ITEM_KEYS,
    QUARTER,
    STORE,
    WEEK,
)
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.numeric import to_money, safe_divide
from tillmark.operators.core.grouping import join_group_values
from tillmark.operators.core.ordering import with_position
from tillmark.operators.core.partitioning import task_count_from_rows, get_task_count
from tillmark.operators.purchases.penetration import (
    explode_rollup_keys,
    with_chain_penetration,
)
from tillmark.sources.scratch import materialize

BITMAPS_PER_TASK = 16_384

_BLOCK = "block"
_BUYERS = "buyers"
_NUMBER = "household_no"


def index_households(
    baskets: DataFrame, existing_index: DataFrame | None = None
) -> DataFrame:
    """Assign each household a contiguous, 1-based ``household_no``, regardless of its id type.

    Households in ``existing_index`` keep their numbers, so stored bitmaps stay valid. New households
    are appended in order of minimum store id, which clusters a local brand's buyers in few blocks.
    """
    household_stores = baskets.groupBy(HOUSEHOLD).agg(F.min(STORE).alias(STORE))
    if existing_index is None:
        return with_position(
            household_stores, [STORE, HOUSEHOLD], position=_NUMBER
        ).select(HOUSEHOLD, _NUMBER)
    new_index = index_households(
        household_stores.join(existing_index, HOUSEHOLD, "left_anti")
    )
    return existing_index.unionByName(
        new_index.withColumn(_NUMBER, col(_NUMBER) + existing_index.count())
    )


def weekly_purchases(baskets: DataFrame) -> DataFrame:
    """Aggregate the bitmap inputs: spend, units and minimum store id per household, item and week."""
    return baskets.groupBy(*BRAND_QUARTER_KEYS, WEEK, HOUSEHOLD).agg(
        F.min(STORE).alias(STORE), *_sales_aggregates()
    )


def build_weekly_bitmaps(baskets: DataFrame, household_index: DataFrame) -> DataFrame:
    """Build a ``buyers`` bitmap with total spend and units per item, quarter, week and ``block``."""
    return build_household_bitmaps(
        baskets, household_index, [*BRAND_QUARTER_KEYS, WEEK], *_sales_aggregates()
    )


def build_household_bitmaps(
    df: DataFrame, household_index: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Build a ``buyers`` bitmap of households, plus any aggregates, per group and ``block``.

    Rows are shuffled before the bitmaps are built. The result is materialized, so it is cheap to count.
    """
    num_partitions = task_count_from_rows(df)
    block = bitmap_bucket_number(_NUMBER)
    indexed = _join_household_index(df, household_index, num_partitions).withColumn(
        _BLOCK, block
    )
    partitioned = indexed.repartition(num_partitions, *by, _BLOCK)
    buyers = bitmap_construct_agg(bitmap_bit_position(_NUMBER)).alias(_BUYERS)
    return materialize(partitioned.groupBy(*by, _BLOCK).agg(buyers, *aggregates))


def repartition_bitmaps(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hash-partition on ``by`` and block, with about ``BITMAPS_PER_TASK`` bitmaps per partition."""
    return bitmaps.repartition(_bitmap_task_count(bitmaps), *by, _BLOCK)


def repartition_by_quarter(bitmaps: DataFrame) -> DataFrame:
    """Range-partition so each task writes about ``BITMAPS_PER_TASK`` bitmaps to as few quarters as possible."""
    return bitmaps.repartitionByRange(
        _bitmap_task_count(bitmaps), QUARTER, *ITEM_KEYS, _BLOCK
    )


def merge_bitmaps(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge bitmaps to a coarser grain. The result can be stored and merged again."""
    return _merge_sorted_bitmaps(
        repartition_bitmaps(bitmaps, [c for c in ITEM_KEYS if c in bitmaps.columns]), by
    )


def count_buyers(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact distinct ``households`` count, spend and units for each group of bitmaps."""
    households = F.sum(bitmap_count(_BUYERS)).alias("households")
    return merge_bitmaps(bitmaps, by).groupBy(*by).agg(households, *_sales_aggregates())


def buyer_rollup(bitmaps: DataFrame) -> DataFrame:
    """Compute the equivalent of ``penetration.compute_buyer_rollup`` from bitmaps instead of baskets."""
    quarterly = materialize(merge_bitmaps(bitmaps, BRAND_QUARTER_KEYS))
    rollup_levels = quarterly.select(
        _BLOCK, _BUYERS, "spend", "units", explode_rollup_keys()
    )
    return with_chain_penetration(count_buyers(rollup_levels, BRAND_QUARTER_KEYS))


def rolling_buyers(
    bitmaps: DataFrame, calendar: DataFrame, window_weeks: int = 13
) -> DataFrame:
    """Count rolling, cumulative and new buyers per item for each calendar week since its first sale.

    ``window_buyers`` covers the trailing ``window_weeks`` weeks, ``buyers_to_date`` is cumulative,
    and ``new_buyers`` counts that week's first-time buyers. Each window partition holds the bitmaps
    of one item and block, so its size is bounded by the calendar.
    """
    weekly = bitmaps.join(calendar.select(WEEK), WEEK, "left_semi")
    first_weeks = weekly.groupBy(*ITEM_KEYS, _BLOCK).agg(
        F.min(WEEK).alias("first_week")
    )
    with_weeks = join_group_values(
        first_weeks, calendar.agg(collect_sorted_set(WEEK).alias("weeks"))
    )
    weeks_from_first = explode(
        F.filter("weeks", lambda week: week >= col("first_week"))
    ).alias(WEEK)
    gap_filled = with_weeks.select(*ITEM_KEYS, _BLOCK, weeks_from_first).unionByName(
        weekly, allowMissingColumns=True
    )
    merged = _merge_sorted_bitmaps(
        repartition_bitmaps(gap_filled, ITEM_KEYS), ITEM_KEYS, [WEEK]
    )

    item_window = Window.partitionBy(*ITEM_KEYS, _BLOCK).orderBy(WEEK)
    counts = {
        "window_buyers": _count_buyers_over(
            item_window.rowsBetween(1 - window_weeks, 0)
        ),
        "buyers_to_date": _count_buyers_over(
            item_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    new_buyers = col("buyers_to_date") - lag("buyers_to_date", 1, 0).over(item_window)
    block_counts = merged.withColumns(counts).withColumn("new_buyers", new_buyers)
    return block_counts.groupBy(*ITEM_KEYS, WEEK).agg(
        *(F.sum(c).alias(c) for c in [*counts, "new_buyers"])
    )


def compare_period_buyers(
    bitmaps: DataFrame, weeks: Sequence[int], prior_weeks: Sequence[int]
) -> DataFrame:
    """Compare buyers in two sets of weeks per brand, category and chain; a null key means "all".

    Buyers in both periods are ``retained``, those only in ``weeks`` are ``gained``, and those only in
    ``prior_weeks`` are ``lost``. All three are derived from the counts of each period and their union.
    """
    periods = {
        "buyers": weeks,
        "prior_buyers": prior_weeks,
        "either": [*weeks, *prior_weeks],
    }
    period_aggs = [
        bitmap_or_agg(when(col(WEEK).isin(list(period_weeks)), col(_BUYERS))).alias(
            name
        )
        for name, period_weeks in periods.items()
    ]
    filtered = repartition_bitmaps(
        bitmaps.filter(col(WEEK).isin(periods["either"])), ITEM_KEYS
    )
    items = filtered.groupBy(*ITEM_KEYS, _BLOCK).agg(*period_aggs)
    block_counts = items.groupingSets(
        [[*ITEM_KEYS, _BLOCK], [CATEGORY, _BLOCK], [_BLOCK]], *ITEM_KEYS, _BLOCK
    ).agg(*(bitmap_count(bitmap_or_agg(name)).alias(name) for name in periods))
    buyers, prior_buyers, union_buyers = map(col, periods)
    counts = block_counts.groupBy(*ITEM_KEYS).agg(
        *(F.sum(name).alias(name) for name in periods)
    )
    return counts.select(
        *ITEM_KEYS,
        buyers,
        prior_buyers,
        (buyers + prior_buyers - union_buyers).alias("retained"),
        (union_buyers - prior_buyers).alias("gained"),
        (union_buyers - buyers).alias("lost"),
        safe_divide(buyers + prior_buyers - union_buyers, prior_buyers).alias(
            "retention"
        ),
    )


def count_exclusive_buyers(bitmaps: DataFrame) -> DataFrame:
    """Count each item's buyers and those who bought no other brand in its category.

    Exclusive buyers are category buyers minus buyers of competing brands. To avoid a self-join,
    prefix and suffix unions over a block's brands together cover every brand but the current one.
    """
    category_window = Window.partitionBy(CATEGORY, _BLOCK)
    ordered_windows = (category_window.orderBy(order(BRAND)) for order in (asc, desc))
    competitor_bitmaps = (
        bitmap_or_agg(_BUYERS).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for window in ordered_windows
    )
    counts = {
        "own": bitmap_count(_BUYERS),
        "anybody": _count_buyers_over(category_window),
    }
    items = _merge_sorted_bitmaps(
        repartition_bitmaps(bitmaps, [CATEGORY]), [CATEGORY], [BRAND]
    )
    with_competitors = items.withColumns(
        counts | {"rivals": array(*competitor_bitmaps)}
    )
    grouped = with_competitors.withColumn("rivals", explode("rivals")).groupBy(
        *ITEM_KEYS, _BLOCK, *counts
    )
    block_counts = grouped.agg(bitmap_count(bitmap_or_agg("rivals")).alias("rivals"))
    exclusive_buyers = F.sum(col("anybody") - col("rivals")).alias("sole_buyers")
    totals = block_counts.groupBy(*ITEM_KEYS).agg(
        F.sum("own").alias("buyers"), exclusive_buyers
    )
    return totals.withColumn("sole_share", safe_divide("sole_buyers", "buyers"))


def _join_household_index(
    df: DataFrame, household_index: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``household_no`` with a shuffle hash join; each task holds only the index entries it needs.

    Keying on household and quarter reduces skew from courtesy cards, and the join avoids sorting ``df``.
    """
    join_key = struct(HOUSEHOLD, QUARTER).alias("_shopper")
    indexed_keys = join_group_values(
        df.select(HOUSEHOLD, QUARTER).distinct(), household_index, [HOUSEHOLD]
    )
    lookup = (
        indexed_keys.select(join_key, _NUMBER)
        .repartition(num_partitions, "_shopper")
        .hint("shuffle_hash")
    )
    probe_side = df.select("*", join_key).repartition(num_partitions, "_shopper")
    return probe_side.join(lookup, "_shopper").drop("_shopper")


def _bitmap_task_count(bitmaps: DataFrame) -> int:
    return get_task_count(bitmaps, bitmaps.count() / BITMAPS_PER_TASK)


def _merge_sorted_bitmaps(
    bitmaps: DataFrame, by: Sequence[str], sort_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge bitmaps, leaving each block ordered by ``sort_keys`` so a later window needs no extra sort."""
    buyers = bitmap_or_agg(_BUYERS).alias(_BUYERS)
    return bitmaps.groupBy(*by, _BLOCK, *sort_keys).agg(buyers, *_sales_aggregates())


def _count_buyers_over(window: WindowSpec) -> Column:
    return bitmap_count(bitmap_or_agg(_BUYERS).over(window))


def _sales_aggregates() -> list[Column]:
    return [to_money(F.sum("spend")).alias("spend"), F.sum("units").alias("units")]
