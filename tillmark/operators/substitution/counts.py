"""Household counts used to compute substitution scores.

All counts are additive over disjoint sets of households, so ``by`` can extend the slice keys with
any column that partitions the households. Resampling and streaming reuse these operators this way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from tillmark.columns import (
    BASKET,
    BRAND,
    BRAND_PAIR_KEYS,
    BRAND_QUARTER_KEYS,
    HOUSEHOLD,
    SLICE_KEYS,
)
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.numeric import zero_if_null
from tillmark.operators.core.cooccurrence import count_co_occurrences
from tillmark.operators.purchases.baskets import basket_rollup
from tillmark.operators.purchases.calendar import build_slice_grid
from tillmark.operators.purchases.repertoires import build_repertoires
from tillmark.sources.schemas import require_columns
from tillmark.sources.scratch import materialize

SUBSTITUTION_INPUT_COLUMNS = (*SLICE_KEYS, BRAND, HOUSEHOLD, BASKET)


def filter_to_universe(df: DataFrame, brand_universe: DataFrame) -> DataFrame:
    """Filter lines or purchases to the brands that are in scope for their slice."""
    require_columns(brand_universe, BRAND_QUARTER_KEYS, "brand universe")
    return df.join(brand_universe, list(BRAND_QUARTER_KEYS), "left_semi")


def rollup_by_basket(lines: DataFrame) -> DataFrame:
    """Run ``basket_rollup``, partitioned so that collecting a basket's brands needs no extra shuffle."""
    return basket_rollup(
        lines.repartition(BASKET, HOUSEHOLD, *SLICE_KEYS), partitioned=True
    )


def assign_brand_ids(brand_universe: DataFrame) -> DataFrame:
    """Deduplicate the brand universe and assign a unique integer ``brand_id`` per slice and brand."""
    require_columns(brand_universe, BRAND_QUARTER_KEYS, "brand universe")
    brands = brand_universe.select(*BRAND_QUARTER_KEYS).distinct()
    return materialize(brands.withColumn("brand_id", monotonically_increasing_id()))


def with_brand_ids(df: DataFrame, brand_ids: DataFrame) -> DataFrame:
    """Replace brand names with IDs, dropping rows with no match in ``brand_ids``."""
    joined = df.join(brand_ids, list(BRAND_QUARTER_KEYS))
    return joined.withColumn(BRAND, col("brand_id")).drop("brand_id")


def with_brand_names(pairs: DataFrame, brand_ids: DataFrame) -> DataFrame:
    """Map the IDs from ``with_brand_ids`` back to brand names on both sides of each pair."""
    decoded = pairs
    for side in BRAND_PAIR_KEYS:
        name_lookup = brand_ids.select(
            col("brand_id").alias("_id"), col(BRAND).alias(side)
        )
        decoded = (
            decoded.withColumnRenamed(side, "_id").join(name_lookup, "_id").drop("_id")
        )
    return decoded.select(pairs.columns)


def universe_purchases(baskets: DataFrame, brand_universe: DataFrame) -> DataFrame:
    """Return one row per household, basket and in-scope brand.

    The counts below ignore duplicates, so they also accept the output of ``filter_to_universe``.
    """
    return (
        filter_to_universe(baskets, brand_universe)
        .select(*SUBSTITUTION_INPUT_COLUMNS)
        .distinct()
    )


def count_buyers(purchases: DataFrame, by: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Count the buyers of each brand (``hshd_n``) and of any brand in its slice (``hshd_cat``).

    Each household has exactly one first brand in sort order, so summing the first-brand counts
    gives the slice's distinct buyers.
    """
    slice_buyers = F.sum("first_buyers").over(Window.partitionBy(*by))
    return (
        build_repertoires(purchases, by)
        .select(*by, posexplode("brands").alias("index", BRAND))
        .groupBy(*by, BRAND)
        .agg(
            count("*").alias("hshd_n"),
            count_if(col("index") == 0).alias("first_buyers"),
        )
        .select(*by, BRAND, "hshd_n", slice_buyers.alias("hshd_cat"))
    )


def count_pairs(purchases: DataFrame, by: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Count households that bought both brands (``hshd_xy``) and both in one basket (``hshd_same``).

    Returns one row per pair with a shared buyer, with ``brand_x`` sorting before ``brand_y``.
    """
    partial_counts = _count_shared_buyers(purchases, by).unionByName(
        _count_same_basket_buyers(purchases, by), allowMissingColumns=True
    )
    return _sum_partial_counts(partial_counts, by, "hshd_xy", "hshd_same")


def count_pairs_and_buyers(
    purchases: DataFrame, by: Sequence[str] = SLICE_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Return ``count_pairs`` and ``count_buyers`` results, materialized together to share one pass."""
    pairs = count_pairs(purchases, by)
    buyers = count_buyers(purchases, by)
    combined = materialize(pairs.unionByName(buyers, allowMissingColumns=True))
    is_pair = isnull(BRAND)
    return combined.filter(is_pair).select(pairs.columns), combined.filter(
        ~is_pair
    ).select(buyers.columns)


def count_cross_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Count households that bought both brands, per ordered brand pair."""
    return symmetrize_pairs(
        _sum_partial_counts(
            _count_shared_buyers(purchases, SLICE_KEYS), SLICE_KEYS, "hshd_xy"
        )
    )


def count_same_basket_pairs(purchases: DataFrame) -> DataFrame:
    """Count households that bought both brands in one basket at least once, per ordered brand pair."""
    return symmetrize_pairs(
        _sum_partial_counts(
            _count_same_basket_buyers(purchases, SLICE_KEYS), SLICE_KEYS, "hshd_same"
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row plus a copy with all ``*_x`` and ``*_y`` columns swapped."""
    prefixes = [name[:-2] for name in pairs.columns if name.endswith("_x")]
    swapped_columns = {
        f"{prefix}_{side}": when(
            col("mirrored"), col(f"{prefix}_{other_side}")
        ).otherwise(col(f"{prefix}_{side}"))
        for prefix in prefixes
        for side, other_side in (("x", "y"), ("y", "x"))
    }
    duplicated = pairs.withColumn("mirrored", explode(lit([False, True])))
    return duplicated.withColumns(swapped_columns).drop("mirrored")


def compute_slice_coverage(
    baskets: DataFrame, brand_universe: DataFrame, category_universe: DataFrame
) -> DataFrame:
    """Count brands sold, in-scope brands and buyers of in-scope brands for every requested slice."""
    in_scope_brands = (
        brand_universe.select(*BRAND_QUARTER_KEYS)
        .distinct()
        .withColumn("in_scope", lit(True))
    )
    counts = (
        baskets.join(in_scope_brands, list(BRAND_QUARTER_KEYS), "left")
        .groupBy(*SLICE_KEYS, "in_scope")
        .agg(
            size(collect_set(BRAND)).alias("brands"),
            count_distinct(HOUSEHOLD).alias("hhs"),
        )
        .groupBy(*SLICE_KEYS)
        .agg(
            F.sum("brands").alias("brands_sold"),
            F.sum(when(col("in_scope"), col("brands"))).alias("brands_in_scope"),
            F.sum(when(col("in_scope"), col("hhs"))).alias("hshd_cat"),
        )
    )
    listed_slices = (
        category_universe.select(*SLICE_KEYS).distinct().withColumn("listed", lit(1))
    )
    grid = build_slice_grid(category_universe).join(
        listed_slices, list(SLICE_KEYS), "left"
    )
    return grid.join(counts, list(SLICE_KEYS), "left").fillna(0)


def _count_shared_buyers(purchases: DataFrame, by: Sequence[str]) -> DataFrame:
    pairs = count_co_occurrences(
        build_repertoires(purchases, by), "brands", by, BRAND_PAIR_KEYS
    )
    return pairs.withColumnRenamed("sets", "hshd_xy")


def _count_same_basket_buyers(purchases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit a partial count of 1 per household and brand pair bought in the same basket.

    A basket has few brands per category, so pairs are generated without repartitioning.
    """
    basket_brands = purchases.groupBy(BASKET, HOUSEHOLD, *by).agg(
        collect_sorted_set(BRAND).alias("brands")
    )
    remaining_brands = F.slice("brands", col("index") + 2, size("brands"))
    pairs = (
        basket_brands.filter(size("brands") > 1)
        .select("*", posexplode("brands").alias("index", "brand_x"))
        .select(*by, HOUSEHOLD, "brand_x", explode(remaining_brands).alias("brand_y"))
        .distinct()
    )
    return pairs.select(*by, *BRAND_PAIR_KEYS, lit(1).alias("hshd_same"))


def _sum_partial_counts(
    partial_counts: DataFrame, by: Sequence[str], *count_columns: str
) -> DataFrame:
    sums = [zero_if_null(F.sum(name)).alias(name) for name in count_columns]
    return partial_counts.groupBy(*by, *BRAND_PAIR_KEYS).agg(*sums)
