"""Co-purchase analysis: brand repertoires, assortment reach and basket co-occurrence."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    arrays_overlap,
    col,
    count,
    explode,
    get,
    inline,
    min_by,
    posexplode,
    struct,
)

from tillmark.columns import BASKET, BRAND, HOUSEHOLD, ITEM_KEYS, SLICE_KEYS
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.numeric import safe_divide
from tillmark.operators.core.cooccurrence import count_co_occurrences
from tillmark.operators.core.grouping import join_group_values, join_replicated
from tillmark.operators.core.ordering import with_sorted_id
from tillmark.sources.scratch import materialize

ITEM_PAIR = ("category_a", "brand_a", "category_b", "brand_b")


def build_repertoires(
    purchases: DataFrame, by: Sequence[str] = SLICE_KEYS
) -> DataFrame:
    """Collect the sorted, distinct ``brands`` per slice and household, bounded by the category size."""
    return purchases.groupBy(HOUSEHOLD, *by).agg(
        collect_sorted_set(BRAND).alias("brands")
    )


def compute_assortment_reach(purchases: DataFrame, max_brands: int = 10) -> DataFrame:
    """Greedily select the brands with the highest incremental household reach in each slice.

    Each iteration selects one brand for every slice. It scans the distinct repertoires and shuffles
    only partial sums per brand, so a slice's households never have to fit in one task.
    """
    repertoire_counts = materialize(_count_households_by_repertoire(purchases))
    empty_selection = array().cast("array<struct<added_hhs: bigint, brand: string>>")
    totals = _count_households_by_slice(repertoire_counts)
    selected = totals.select(*SLICE_KEYS, empty_selection.alias("picks"))
    iteration_results = []
    for _ in range(max_brands):
        selected = materialize(_select_next_brand(repertoire_counts, selected))
        iteration_results.append(selected)
    cumulative_window = Window.partitionBy(*SLICE_KEYS).orderBy("pick_order")
    return (
        reduce(DataFrame.unionByName, iteration_results)
        .select(
            *SLICE_KEYS,
            F.size("picks").alias("pick_order"),
            inline(F.slice("picks", -1, 1)),
        )
        .withColumn("reached_hhs", F.sum("added_hhs").over(cumulative_window))
        .join(totals, list(SLICE_KEYS))
        .withColumn("reach", safe_divide("reached_hhs", "slice_households"))
        .select(*SLICE_KEYS, "pick_order", BRAND, "added_hhs", "reached_hhs", "reach")
    )


def find_frequent_brand_sets(
    purchases: DataFrame,
    max_size: int = 4,
    min_households: int = 3,
    min_percent: float = 1,
) -> DataFrame:
    """Find sets of 2 to ``max_size`` brands that meet the minimum household support in each slice.

    Each iteration extends the sets by one brand. A row holds a frequent ``prefix`` and the remaining
    brands of one repertoire, pruned to those that are frequent with that prefix. A household that
    buys every brand therefore produces roughly one row per frequent set rather than one per subset.
    """
    candidates = materialize(_count_households_by_repertoire(purchases))
    totals = _count_households_by_slice(candidates)
    candidates = candidates.withColumn("prefix", array().cast("array<string>"))
    support_count = col("households")
    is_frequent = (support_count >= min_households) & (
        support_count * 100 >= col("slice_households") * min_percent
    )
    levels = []
    for size in range(1, max_size + 1):
        frequent_sets = materialize(
            candidates.select(
                *SLICE_KEYS, "prefix", explode("brands").alias(BRAND), support_count
            )
            .groupBy(*SLICE_KEYS, "prefix", BRAND)
            .agg(F.sum(support_count).alias("households"))
            .join(totals, list(SLICE_KEYS))
            .filter(is_frequent)
        )
        levels.append(frequent_sets)
        if size < max_size:
            candidates = materialize(_extend_prefixes(candidates, frequent_sets))
    brand_set = array_append("prefix", col(BRAND))
    return reduce(DataFrame.unionByName, levels[1:]).select(
        *SLICE_KEYS,
        *(
            get(brand_set, index).alias(f"brand_{index + 1}")
            for index in range(max_size)
        ),
        support_count,
        safe_divide(support_count, "slice_households").alias("support"),
    )


def find_cross_category_complements(
    baskets: DataFrame, min_baskets: int = 2
) -> DataFrame:
    """Find cross-category item pairs that co-occur in baskets and compute their lift.

    Items are paired by integer ID, so names are shuffled only for the reported pairs. Items with
    fewer than ``min_baskets`` purchases get no ID and are excluded from pairing.
    """
    purchases = materialize(baskets.select(HOUSEHOLD, BASKET, *ITEM_KEYS))
    frequent_items = (
        purchases.groupBy(*ITEM_KEYS)
        .count()
        .filter(col("count") >= min_baskets)
        .select(*ITEM_KEYS)
    )
    item_ids = with_sorted_id(frequent_items, ITEM_KEYS, "item")
    basket_items = materialize(
        purchases.join(item_ids, list(ITEM_KEYS), "left")
        .groupBy(BASKET, HOUSEHOLD)
        .agg(collect_sorted_set("item").alias("items"))
        .select("items")
    )
    item_counts = (
        basket_items.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("baskets"))
        .join(item_ids, "item")
    )
    pair_counts = (
        count_co_occurrences(basket_items, "items", (), ("item_a", "item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("sets").alias("baskets_ab"))
        .filter(col("baskets_ab") >= min_baskets)
    )
    pairs = add_item_pair_attributes(pair_counts, item_counts).filter(
        col("category_a") != col("category_b")
    )
    lift = safe_divide("baskets_ab", "baskets_a") / safe_divide(
        "baskets_b", "all_baskets"
    )
    return join_group_values(
        pairs, basket_items.agg(count("*").alias("all_baskets"))
    ).select(*ITEM_PAIR, "baskets_ab", "baskets_a", "baskets_b", lift.alias("lift"))


def add_item_pair_attributes(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add the columns of ``items`` for ``item_a`` and ``item_b``, suffixed ``_a`` and ``_b``."""
    for side in ("a", "b"):
        attributes = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = pairs.join(attributes, f"item_{side}")
    return pairs


def _count_households_by_repertoire(purchases: DataFrame) -> DataFrame:
    return (
        build_repertoires(purchases)
        .groupBy(*SLICE_KEYS, "brands")
        .agg(count("*").alias("households"))
    )


def _count_households_by_slice(repertoire_counts: DataFrame) -> DataFrame:
    return repertoire_counts.groupBy(*SLICE_KEYS).agg(
        F.sum("households").alias("slice_households")
    )


def _select_next_brand(repertoire_counts: DataFrame, selected: DataFrame) -> DataFrame:
    """Append the brand with the highest incremental reach to ``picks``; drop fully reached slices."""
    best_brand = min_by(struct("added_hhs", BRAND), struct(-col("added_hhs"), BRAND))
    return (
        join_replicated(repertoire_counts, selected, SLICE_KEYS, ["brands"])
        .filter(~arrays_overlap("brands", f"picks.{BRAND}"))
        .select(*SLICE_KEYS, explode("brands").alias(BRAND), "households")
        .groupBy(*SLICE_KEYS, BRAND)
        .agg(F.sum("households").alias("added_hhs"))
        .groupBy(*SLICE_KEYS)
        .agg(best_brand.alias("best"))
        .join(selected, list(SLICE_KEYS))
        .select(*SLICE_KEYS, array_append("picks", col("best")).alias("picks"))
    )


def _extend_prefixes(candidates: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Extend the prefix with each frequent brand, keeping the frequent brands that sort after it."""
    extensions = frequent_sets.groupBy(*SLICE_KEYS, "prefix").agg(
        collect_sorted_set(BRAND).alias("frequent")
    )
    suffix = F.slice("brands", col("index") + 2, F.size("brands"))
    return (
        join_replicated(candidates, extensions, [*SLICE_KEYS, "prefix"], ["brands"])
        .withColumn("brands", array_intersect("brands", "frequent"))
        .select("*", posexplode("brands").alias("index", BRAND))
        .filter(col("index") < F.size("brands") - 1)
        .groupBy(
            *SLICE_KEYS,
            array_append("prefix", col(BRAND)).alias("prefix"),
            suffix.alias("brands"),
        )
        .agg(F.sum("households").alias("households"))
    )
