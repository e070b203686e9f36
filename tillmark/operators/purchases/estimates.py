"""Approximate buyer metrics from mergeable sketches, whose size does not grow with the household count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillmark.columns import (
    BRAND_QUARTER_KEYS,
    HOUSEHOLD,
    ITEM_KEYS,
    QUARTER,
    STORE,
    STORE_WEEK_KEYS,
    WEEK,
)
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.numeric import to_money, zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.cooccurrence import count_co_occurrences_from_rows
from tillmark.operators.core.ordering import with_sorted_id
from tillmark.operators.purchases.calendar import trailing_windows
from tillmark.operators.purchases.repertoires import ITEM_PAIR, add_item_pair_attributes
from tillmark.sources.scratch import materialize

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 1.2%.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# MinHash LSH with two hashes per band. Items with similarity s collide in a band with probability s^2,
# so 99.8% of pairs at s = 0.2 and 3% of pairs at s = 0.05 match in at least three bands.
_BAND_GROUPS = 16
_BANDS_PER_GROUP = 16
_MIN_AGREEING_BANDS = 3

# Number of counters in the frequent-items sketch, and its maximum overcount as a fraction of all rows.
_TRACKED_HOUSEHOLDS = 3000
_HEAVY_TOLERANCE = 0.001
_SKETCHES_PER_MERGE = 1000


def estimate_exposed_households(baskets: DataFrame) -> DataFrame:
    """Estimate, per brand and quarter, how many households shopped a store-week in which it sold.

    Brands are joined to the sketches by store, so a store's weeks are merged before the next shuffle.
    """
    valid_baskets = baskets.filter(all_not_null(*STORE_WEEK_KEYS))
    shopper_sketches = valid_baskets.groupBy(STORE, QUARTER, WEEK).agg(
        hll_sketch_agg(HOUSEHOLD, HLL_PRECISION).alias("shoppers")
    )
    return (
        valid_baskets.groupBy(STORE, *BRAND_QUARTER_KEYS)
        .agg(collect_sorted_set(WEEK).alias("weeks"))
        .join(shopper_sketches, [STORE, QUARTER])
        .filter(array_contains("weeks", col(WEEK)))
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(
            count("*").alias("store_weeks"),
            hll_sketch_estimate(hll_union_agg("shoppers")).alias("est_tot_hhs"),
        )
    )


def weekly_buyer_sketches(baskets: DataFrame) -> DataFrame:
    """Aggregate units and an HLL sketch of ``buyers`` per item and week, mergeable over any weeks."""
    return (
        baskets.filter(all_not_null(WEEK))
        .groupBy(*ITEM_KEYS, WEEK)
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_agg(HOUSEHOLD, HLL_PRECISION).alias("buyers"),
        )
    )


def merge_buyer_sketches(
    sketches: DataFrame, by: Sequence[str] = ITEM_KEYS
) -> DataFrame:
    """Merge weekly sketches into exact units and estimated distinct buyers per group."""
    return sketches.groupBy(*by).agg(
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("est_buyers"),
    )


def estimate_rolling_buyers(
    sketches: DataFrame, calendar: DataFrame, window_weeks: int = 13
) -> DataFrame:
    """Return units and estimated buyers per item and calendar week over the trailing ``window_weeks`` weeks."""
    windows = sketches.join(trailing_windows(calendar, window_weeks), WEEK)
    merged = merge_buyer_sketches(windows, [*ITEM_KEYS, "window_end"])
    return merged.withColumnRenamed("window_end", WEEK)


def estimate_buyer_spend_quantiles(
    baskets: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate spend percentiles per brand and quarter, to segment light, medium and heavy buyers."""
    quantiles = percentile_approx(
        "spend", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        baskets.groupBy(*BRAND_QUARTER_KEYS, HOUSEHOLD)
        .agg(to_money(zero_if_null(F.sum("spend"))).alias("spend"))
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(
            count("*").alias("buyers"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_households(
    lines: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find households with at least ``min_share`` of a quarter's lines and estimate their line counts.

    Estimates never undercount, so there are no false negatives; households below the threshold by up
    to 0.1% of the lines may be false positives. Only sketches are shuffled, one per task and quarter,
    and they are merged in two stages.
    """
    if min_share < _HEAVY_TOLERANCE:
        raise ValueError(
            f"min_share must be at least {_HEAVY_TOLERANCE}, the sketch's tolerance"
        )
    sketch_expr = f"approx_top_k_accumulate({HOUSEHOLD}, {_TRACKED_HOUSEHOLDS})"
    merge_expr = f"approx_top_k_combine(sketch, {_TRACKED_HOUSEHOLDS})"
    top_k_expr = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    return (
        lines.filter(all_not_null(HOUSEHOLD, QUARTER))
        .withColumn("task_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(QUARTER, "task_group")
        .agg(count("*").alias("lines"), expr(sketch_expr).alias("sketch"))
        .groupBy(QUARTER)
        .agg(F.sum("lines").alias("quarter_lines"), expr(merge_expr).alias("sketch"))
        .select("*", inline(expr(top_k_expr)).alias(HOUSEHOLD, "est_lines"))
        .filter(safe_divide("est_lines", "quarter_lines") >= min_share)
        .select(QUARTER, HOUSEHOLD, "quarter_lines", "est_lines")
    )


def estimate_buyer_overlap(
    baskets: DataFrame, min_buyers: int = 5, min_similarity: float = 0.15
) -> DataFrame:
    """Find item pairs with overlapping buyers across all categories, by estimated Jaccard similarity.

    MinHash LSH generates candidate pairs without an all-pairs comparison, and finds nearly all pairs
    with similarity of 0.2 or more. Each candidate is then scored using theta sketches of its buyers.
    """
    item_buyers = materialize(baskets.select(*ITEM_KEYS, HOUSEHOLD).distinct())
    item_sketches = item_buyers.groupBy(*ITEM_KEYS).agg(
        count("*").alias("buyers"), theta_sketch_agg(HOUSEHOLD).alias("sketch")
    )
    items = with_sorted_id(
        item_sketches.filter(col("buyers") >= min_buyers), ITEM_KEYS, "item"
    )
    buckets = _compute_minhash_buckets(
        item_buyers.join(items.select(*ITEM_KEYS, "item"), list(ITEM_KEYS))
    )
    candidate_pairs = (
        count_co_occurrences_from_rows(buckets, "bucket", "item", ("item_a", "item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("sets").alias("bands"))
        .filter(col("bands") >= _MIN_AGREEING_BANDS)
    )
    similarity = safe_divide(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")),
        theta_sketch_estimate(theta_union("sketch_a", "sketch_b")),
    )
    return (
        add_item_pair_attributes(candidate_pairs, items)
        .withColumn("est_similarity", least(similarity, lit(1.0)))
        .filter(col("est_similarity") >= min_similarity)
        .select(*ITEM_PAIR, "buyers_a", "buyers_b", "est_similarity")
    )


def _compute_minhash_buckets(item_buyers: DataFrame) -> DataFrame:
    """Assign each ``item`` an LSH ``bucket`` per band; items that match in a band share a bucket.

    Bands are computed in groups to keep the aggregate narrow enough for code generation.
    """
    band_exprs = ", ".join(
        f"xxhash64(min(xxhash64(salted, {2 * band})), min(xxhash64(salted, {2 * band + 1})))"
        for band in range(_BANDS_PER_GROUP)
    )
    return (
        item_buyers.withColumn(
            "band_group", explode(sequence(lit(1), lit(_BAND_GROUPS)))
        )
        .withColumn("salted", xxhash64("band_group", HOUSEHOLD))
        .groupBy("item", "band_group")
        .agg(expr(f"array({band_exprs})").alias("buckets"))
        .select("item", explode(array_distinct("buckets")).alias("bucket"))
    )
