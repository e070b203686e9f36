"""Brand penetration: buyers as a share of households that shopped where and when the brand sold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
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
    STORE_WEEK_KEYS,
    WEEK,
)
from tillmark.functions.numeric import to_money, zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.partitioning import (
    repartition_by_hash,
    estimate_task_count,
)
from tillmark.operators.purchases.baskets import basket_rollup
from tillmark.operators.purchases.calendar import filter_to_grid
from tillmark.operators.purchases.shelves import (
    count_bits_by_position,
    union_bitsets,
    build_store_week_bitsets,
)
from tillmark.sources.scratch import materialize

EXPOSURE_COLUMNS = (*BRAND_QUARTER_KEYS, WEEK, STORE, HOUSEHOLD)


def brand_store_weeks(baskets: DataFrame) -> DataFrame:
    """Return units sold per brand and store-week, used as the record of brand availability."""
    return baskets.groupBy(*BRAND_QUARTER_KEYS, WEEK, STORE).agg(
        F.sum("units").alias("units")
    )


def household_store_weeks(baskets: DataFrame) -> DataFrame:
    """Return the distinct store-weeks in which each household made a purchase."""
    return baskets.select(*STORE_WEEK_KEYS, HOUSEHOLD).distinct()


def exposed_households(
    brand_weeks: DataFrame,
    household_weeks: DataFrame,
    grid: DataFrame | None = None,
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return the exact number of exposed households per brand and quarter.

    A household is exposed if it shopped in a store-week where the brand sold. Purchases in any
    category count, so ``grid`` filters only the brands. Duplicates in either input have no effect,
    and null stores and weeks never match. ``by`` lists household segment columns to group by.

    A direct join would produce brands x households rows per store-week. Instead, each store-week's
    assortment is encoded as a bitset, the bitsets are ORed per household, and the bits are summed
    across households. Each visit then needs one row per 512 items in the assortment, regardless of
    store traffic. Visits bucketed by store-week are joined without a shuffle.

    If a store-week's brands are spread across partitions, nearly every row would be shuffled as a
    separate bitset. Set ``tasks`` to first co-locate the raw bit positions in that many partitions.
    """
    availability = filter_to_grid(
        brand_weeks.filter(all_not_null(*STORE_WEEK_KEYS)), grid
    )
    bit_positions = materialize(_assign_bit_positions(availability))
    indexed = availability.join(bit_positions, list(BRAND_QUARTER_KEYS))
    store_bitsets = build_store_week_bitsets(
        indexed.repartition(tasks, *STORE_WEEK_KEYS) if tasks else indexed
    )
    visit_bitsets = household_weeks.join(store_bitsets, list(STORE_WEEK_KEYS))
    counts = count_bits_by_position(
        union_bitsets(visit_bitsets, [QUARTER, *by, HOUSEHOLD]), [QUARTER, *by]
    )
    return counts.join(bit_positions, [QUARTER, "slot"]).select(
        *BRAND_QUARTER_KEYS, *by, "tot_hhs"
    )


def exposure(baskets: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Compute ``exposed_households`` directly from purchases.

    ``baskets`` is scanned three times, so it should be materialized. Assortments and visits are
    each shuffled once into matching partitions, so the join needs no further shuffle.
    """
    tasks = estimate_task_count(baskets)
    visits = household_store_weeks(baskets.repartition(tasks, *STORE_WEEK_KEYS))
    return exposed_households(baskets, visits, grid, tasks=tasks)


def materialize_store_weeks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize both inputs of ``exposed_households`` in a single pass over ``lines``.

    The basket rollup and the deduplication share one shuffle by store-week.
    """
    partitioned_lines = repartition_by_hash(
        lines.filter(all_not_null(*STORE_WEEK_KEYS)), STORE_WEEK_KEYS
    )
    baskets = basket_rollup(partitioned_lines, partitioned=True)
    stack_expr = expr(f"stack(2, {CATEGORY}, {BRAND}, NULL, NULL, NULL, {HOUSEHOLD})")
    stacked = baskets.select(*STORE_WEEK_KEYS, stack_expr.alias(*ITEM_KEYS, HOUSEHOLD))
    store_weeks = materialize(stacked.distinct())
    is_brand = isnull(HOUSEHOLD)
    return store_weeks.filter(is_brand).drop(HOUSEHOLD), store_weeks.filter(
        ~is_brand
    ).drop(*ITEM_KEYS)


def adjusted_penetration(
    totals: DataFrame, exposure_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add exposed households (``tot_hhs``) and ``penetration`` (``brand_hhs / tot_hhs``).

    With ``how="left"``, brands with no exposed households are kept with null values.
    """
    joined = totals.join(exposure_counts, list(BRAND_QUARTER_KEYS), how)
    return joined.withColumn("penetration", safe_divide("brand_hhs", "tot_hhs"))


def compute_buyer_rollup(baskets: DataFrame) -> DataFrame:
    """Compute buyers, spend, units and unadjusted penetration at brand, category and chain level.

    Each level is reported per quarter and for all time; a null key means "all". Rows are first
    aggregated to one per household, item and quarter, then partitioned by household. This keeps the
    distinct counts at all six levels partition-local, whereas grouping sets would shuffle six copies.
    """
    sums = [to_money(F.sum("spend")).alias("spend"), F.sum("units").alias("units")]
    totals = (
        repartition_by_hash(
            baskets.groupBy(*BRAND_QUARTER_KEYS, HOUSEHOLD).agg(*sums), [HOUSEHOLD]
        )
        .select(HOUSEHOLD, "spend", "units", explode_rollup_keys())
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(count_distinct(HOUSEHOLD).alias("households"), *sums)
    )
    return with_chain_penetration(totals)


def explode_rollup_keys() -> Column:
    """Return an expression that explodes a brand-quarter into six rollup keys; null means "all"."""
    levels = [
        struct(
            *(
                when(lit(key in grouping_set), col(key)).alias(key)
                for key in BRAND_QUARTER_KEYS
            )
        )
        for product_keys in (ITEM_KEYS, [CATEGORY], [])
        for grouping_set in ([*product_keys, QUARTER], product_keys)
    ]
    return inline(array(*levels))


def with_chain_penetration(totals: DataFrame) -> DataFrame:
    """Add ``penetration``: ``households`` divided by the chain total, which is the period's maximum."""
    chain_households = F.max("households").over(Window.partitionBy(QUARTER))
    return totals.withColumn("penetration", safe_divide("households", chain_households))


def compute_weighted_distribution(baskets: DataFrame) -> DataFrame:
    """Compute store count, rate of sale and turnover-weighted distribution per brand and quarter."""
    totals = (
        baskets.filter(all_not_null(*STORE_WEEK_KEYS))
        .groupBy(*BRAND_QUARTER_KEYS, WEEK, STORE)
        .agg(zero_if_null(F.sum("spend")).alias("spend"), F.sum("units").alias("units"))
        # The window and the distinct store count share this shuffle.
        .repartition(STORE, QUARTER)
        .withColumn(
            "turnover", F.sum("spend").over(Window.partitionBy(STORE, WEEK, QUARTER))
        )
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(
            count_distinct(STORE).alias("numstores"),
            count("*").alias("store_weeks"),
            *(F.sum(name).alias(name) for name in ("spend", "units", "turnover")),
        )
    )
    quarter_turnover = F.sum("spend").over(Window.partitionBy(QUARTER))
    return totals.select(
        *BRAND_QUARTER_KEYS,
        "numstores",
        "store_weeks",
        safe_divide("spend", "numstores").alias("sales_per_store"),
        safe_divide("units", "store_weeks").alias("units_per_store_week"),
        safe_divide("turnover", quarter_turnover).alias("distribution_share"),
    )


def _assign_bit_positions(availability: DataFrame) -> DataFrame:
    """Assign a bit position per item and quarter, most frequent first so most bitsets need few blocks."""
    frequency_window = Window.partitionBy(QUARTER).orderBy(
        desc("count"), CATEGORY, BRAND
    )
    bit_position = row_number().over(frequency_window) - 1
    return (
        availability.groupBy(*BRAND_QUARTER_KEYS)
        .count()
        .select(*BRAND_QUARTER_KEYS, bit_position.alias("slot"))
    )
