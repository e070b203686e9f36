"""Quarter-over-quarter source-of-volume analysis and store-level distribution gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from tillmark.columns import (
    BRAND,
    BRAND_QUARTER_KEYS,
    CATEGORY,
    HOUSEHOLD,
    ITEM_KEYS,
    QUARTER,
    SLICE_KEYS,
    STORE,
)
from tillmark.functions.aggregates import collect_sorted_set, sum_where
from tillmark.functions.numeric import to_money, zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.ordering import top_n_per_group, with_position
from tillmark.operators.core.partitioning import repartition_by_hash, get_task_count
from tillmark.operators.purchases.calendar import (
    QUARTER_NO,
    index_quarters,
    with_quarter_no,
)
from tillmark.sources.scratch import materialize

# Identifies a household in a category and quarter. Each key has at most one row per brand.
SHOPPER_KEY = (HOUSEHOLD, CATEGORY, QUARTER_NO)

_STORES_PER_TILE = 32
_PAIRS_PER_TASK = 1_000_000
_BRAND_BITS = 32


def compute_spend_changes(baskets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``prior_spend`` and ``spend`` per household and item for each quarter after the first.

    Negative totals are treated as zero. ``rise`` and ``fall`` are the increase and decrease in spend,
    and ``all_rises`` and ``all_falls`` sum them over the household's brands in the category.
    ``switched_in`` and ``switched_out`` are the portion of the change offset by its other brands.
    """
    totals = baskets.groupBy(HOUSEHOLD, *BRAND_QUARTER_KEYS).agg(
        F.sum("spend").alias("amount")
    )
    quarterly_spend = with_quarter_no(totals.filter(col("amount") > 0), calendar)
    change = (col("spend") - col("prior_spend")).cast("double")
    lag = col("lag")
    shopper_window = Window.partitionBy(*SHOPPER_KEY)
    switched_spend = least("all_rises", "all_falls")
    quarters_with_prior = (
        index_quarters(calendar).filter(col(QUARTER_NO) > 0).select(QUARTER_NO, QUARTER)
    )
    return (
        quarterly_spend.withColumn("lag", explode(lit([0, 1])))
        .select(
            HOUSEHOLD,
            *ITEM_KEYS,
            (col(QUARTER_NO) + lag).alias(QUARTER_NO),
            lag,
            "amount",
        )
        # The aggregation and the windows share this shuffle.
        .repartition(*SHOPPER_KEY)
        .groupBy(*SHOPPER_KEY, BRAND)
        .agg(
            sum_where(lag == 1, "amount").alias("prior_spend"),
            sum_where(lag == 0, "amount").alias("spend"),
        )
        .join(quarters_with_prior, QUARTER_NO)
        .withColumn("rise", greatest(change, lit(0.0)))
        .withColumn("fall", col("rise") - change)
        .withColumns(
            {
                f"all_{name}s": F.sum(name).over(shopper_window)
                for name in ("rise", "fall")
            }
        )
        .withColumn(
            "switched_in",
            zero_if_null(col("rise") * safe_divide(switched_spend, "all_rises")),
        )
        .withColumn(
            "switched_out",
            zero_if_null(col("fall") * safe_divide(switched_spend, "all_falls")),
        )
    )


def compute_source_of_volume(spend_changes: DataFrame) -> DataFrame:
    """Decompose brand spend changes into switching, new and lost buyers, expansion and contraction.

    Non-switching changes are attributed to a new buyer if the household had no category spend in
    the previous quarter, and to a lost buyer if it has none in the current quarter.
    """

    def has_no_category_spend(spend_column: str) -> Column:
        return F.sum(spend_column).over(Window.partitionBy(*SHOPPER_KEY)) == 0

    gained = col("rise") - col("switched_in")
    lost = col("fall") - col("switched_out")
    is_new = col("is_new")
    is_lost = col("is_lost")
    return (
        spend_changes.withColumns(
            {
                "is_new": has_no_category_spend("prior_spend"),
                "is_lost": has_no_category_spend("spend"),
            }
        )
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(
            *(to_money(F.sum(name)).alias(name) for name in ("prior_spend", "spend")),
            *(F.sum(name).alias(name) for name in ("switched_in", "switched_out")),
            sum_where(is_new, gained).alias("new_buyer_spend"),
            sum_where(is_lost, lost).alias("lost_buyer_spend"),
            sum_where(~is_new, gained).alias("expansion"),
            sum_where(~is_lost, lost).alias("contraction"),
        )
    )


def find_distribution_gaps(baskets: DataFrame, count: int = 5) -> DataFrame:
    """Find the top brands per store and slice that its shoppers buy elsewhere but it did not sell.

    Each store's partition receives one purchase array per shopper, plus an array of the items the
    store sold, with null spend. The arrays are exploded, aggregated and ranked within the partition,
    which avoids shuffling individual store-item rows. Array size is bounded by the assortment. To
    limit skew from cards used in every store, replication is spread across tasks by tile of stores.
    """
    purchases = materialize(
        baskets.filter(all_not_null(STORE))
        .groupBy(HOUSEHOLD, *BRAND_QUARTER_KEYS)
        .agg(
            zero_if_null(F.sum("spend")).alias("spend"),
            collect_set(STORE).alias("stores"),
        )
    )
    item_codes = _encode_items(purchases)
    encoded_purchases = purchases.join(item_codes, list(ITEM_KEYS))
    sales = encoded_purchases.withColumn(STORE, explode("stores"))
    purchase_arrays = materialize(
        encoded_purchases.groupBy(HOUSEHOLD, QUARTER)
        .agg(sort_array(collect_list(struct("item", "spend"))).alias("list"))
        .select(HOUSEHOLD, QUARTER, "list.item", "list.spend")
        .hint("merge")
        .join(_collect_visited_stores(purchases), [HOUSEHOLD, QUARTER])
    )
    assortments = sales.groupBy(STORE, QUARTER).agg(
        collect_sorted_set("item").alias("item")
    )
    pair_count = (
        purchase_arrays.agg(F.sum(size("item").cast("long") * size("stores"))).first()[
            0
        ]
        or 0
    )
    gaps = (
        _explode_by_store(purchase_arrays)
        .unionByName(assortments, allowMissingColumns=True)
        .repartition(
            get_task_count(purchase_arrays, pair_count / _PAIRS_PER_TASK),
            STORE,
            QUARTER,
        )
        .select(
            STORE,
            QUARTER,
            inline(arrays_zip("item", _coalesce_to_empty_array("spend"))),
        )
        .groupBy(STORE, QUARTER, "item")
        .agg(
            F.count("*").alias("elsewhere_hhs"),
            to_money(F.sum("spend")).alias("elsewhere_spend"),
            bool_or(isnull("spend")).alias("is_sold"),
        )
        .filter(~col("is_sold"))
        .withColumn("category_code", shiftright("item", _BRAND_BITS))
    )
    shopper_counts = (
        purchase_arrays.select(QUARTER, explode("stores").alias(STORE))
        .groupBy(STORE, QUARTER)
        .agg(F.count("*").alias("store_hhs"))
    )
    sort_order = [desc("elsewhere_hhs"), desc("elsewhere_spend"), "item"]
    top_gaps = top_n_per_group(
        gaps, count, sort_order, [STORE, QUARTER, "category_code"], "gap_rank"
    )
    top_gaps = top_gaps.join(shopper_counts, [STORE, QUARTER]).join(item_codes, "item")
    return top_gaps.select(
        *(
            STORE,
            *SLICE_KEYS,
            "gap_rank",
            BRAND,
            "store_hhs",
            "elsewhere_hhs",
            "elsewhere_spend",
        ),
        safe_divide("elsewhere_hhs", "store_hhs").alias("gap_share"),
    )


def _encode_items(purchases: DataFrame) -> DataFrame:
    """Encode each ``item`` as an integer: category in the high bits, brand name rank in the low bits."""
    indexed_items = with_position(purchases.select(*ITEM_KEYS).distinct(), ITEM_KEYS)
    category_start = F.min("position").over(Window.partitionBy(CATEGORY))
    item_code = (
        shiftleft(category_start, _BRAND_BITS) + col("position") - category_start
    )
    return materialize(indexed_items.select(*ITEM_KEYS, item_code.alias("item")))


def _collect_visited_stores(purchases: DataFrame) -> DataFrame:
    visits = purchases.select(HOUSEHOLD, QUARTER, explode("stores").alias(STORE))
    return visits.groupBy(HOUSEHOLD, QUARTER).agg(
        collect_sorted_set(STORE).alias("stores")
    )


def _explode_by_store(purchase_arrays: DataFrame) -> DataFrame:
    starts = sequence(lit(1), size("stores"), lit(_STORES_PER_TILE))
    tiles = transform(starts, lambda start: F.slice("stores", start, _STORES_PER_TILE))
    repartitioned = repartition_by_hash(
        purchase_arrays.withColumn("stores", explode(tiles)),
        [HOUSEHOLD, QUARTER, "stores"],
    )
    return repartitioned.select(
        explode("stores").alias(STORE), QUARTER, "item", "spend"
    )


def _coalesce_to_empty_array(name: str) -> Column:
    return coalesce(name, array()).alias(name)
