"""Exact penetration over spans of weeks that need not align with quarters.

Buyer and exposed household counts are not additive over time, so they cannot come from quarterly tables.
Only purchases with a non-null store and week are included, so every buyer is also an exposed household.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    stack,
    struct,
)

from tillmark.columns import HOUSEHOLD, ITEM_KEYS, QUARTER, STORE_WEEK_KEYS, WEEK
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.numeric import zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.ordering import with_position
from tillmark.operators.purchases.calendar import WEEK_NO, index_weeks, with_week_no
from tillmark.operators.purchases.shelves import (
    WORDS,
    count_bits_by_position,
    union_bitsets,
    build_store_week_bitsets,
)

_COUNT_COLUMNS = ("brand_hhs", "tot_hhs")


class Shopping(NamedTuple):
    """Baskets and the two store-week tables derived from them. Each may contain duplicate rows."""

    baskets: DataFrame
    brand_weeks: DataFrame
    household_weeks: DataFrame

    def located(self, weeks: Sequence[int] | None = None) -> "Shopping":
        """Filter each table to rows with a non-null store and week, optionally limited to ``weeks``."""
        in_span = lit(True) if weeks is None else col(WEEK).isin(list(weeks))
        return Shopping(
            *(table.filter(all_not_null(*STORE_WEEK_KEYS) & in_span) for table in self)
        )


def compute_span_penetration(shopping: Shopping, weeks: Sequence[int]) -> DataFrame:
    """Compute buyers, exposed households and their ratio for each item sold in the given weeks."""
    span = shopping.located(weeks)
    bit_positions = _assign_bit_positions(span.brand_weeks)
    store_bitsets = build_store_week_bitsets(
        span.brand_weeks.join(bit_positions, list(ITEM_KEYS))
    )
    exposures = union_bitsets(
        span.household_weeks.join(store_bitsets, list(STORE_WEEK_KEYS)), [HOUSEHOLD]
    )
    buyers = span.baskets.groupBy(*ITEM_KEYS).agg(
        count_distinct(HOUSEHOLD).alias("brand_hhs")
    )
    counts = (
        count_bits_by_position(exposures, [])
        .join(bit_positions, "slot")
        .join(buyers, list(ITEM_KEYS))
    )
    return counts.select(
        *ITEM_KEYS, *_COUNT_COLUMNS, safe_divide(*_COUNT_COLUMNS).alias("penetration")
    )


def compute_rolling_penetration(
    shopping: Shopping, calendar: DataFrame, window_weeks: int = 13
) -> DataFrame:
    """Return ``compute_span_penetration`` metrics per calendar week over the trailing ``window_weeks`` weeks.

    Rows are not replicated per window. Each household emits +1 when it enters an item's window and
    -1 when it leaves, and a running sum of these deltas gives the weekly counts. Each window
    partition holds one household's or one item's rows, with at most one row per week.
    """
    if window_weeks < 1:
        raise ValueError(f"a window needs at least one week, not {window_weeks}")
    baskets, brand_weeks, household_weeks = shopping.located()
    buyer_deltas = _compute_buyer_deltas(with_week_no(baskets, calendar), window_weeks)
    exposure_deltas = _compute_exposure_deltas(
        with_week_no(brand_weeks, calendar), household_weeks, window_weeks
    )
    grouped_deltas = buyer_deltas.unionByName(
        exposure_deltas, allowMissingColumns=True
    ).groupBy(*ITEM_KEYS, WEEK_NO)
    net_deltas = grouped_deltas.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )

    item_window = Window.partitionBy(*ITEM_KEYS).orderBy(WEEK_NO)
    running_totals = {name: F.sum(name).over(item_window) for name in _COUNT_COLUMNS}
    intervals = net_deltas.withColumns(
        running_totals | {"until": lead(WEEK_NO).over(item_window) - 1}
    )
    interval_weeks = explode(sequence(WEEK_NO, "until"))
    weekly = intervals.filter(col("tot_hhs") > 0).withColumn(WEEK_NO, interval_weeks)
    result = weekly.join(index_weeks(calendar), WEEK_NO)
    return result.select(
        *ITEM_KEYS,
        QUARTER,
        WEEK,
        *_COUNT_COLUMNS,
        safe_divide(*_COUNT_COLUMNS).alias("penetration"),
    )


def _assign_bit_positions(brand_weeks: DataFrame) -> DataFrame:
    """Assign each item one bit position across all quarters, in descending order of frequency."""
    ranked = with_position(
        brand_weeks.groupBy(*ITEM_KEYS).count(), [desc("count"), *ITEM_KEYS]
    )
    return ranked.select(*ITEM_KEYS, (col("position") - 1).cast("int").alias("slot"))


def _compute_buyer_deltas(baskets: DataFrame, window_weeks: int) -> DataFrame:
    """Emit +1 per purchase week and -1 at the next purchase week or window expiry, whichever is first."""
    purchase_weeks = baskets.groupBy(*ITEM_KEYS, HOUSEHOLD).agg(
        collect_sorted_set(WEEK_NO).alias("weeks")
    )
    exploded = purchase_weeks.select(
        *ITEM_KEYS, "weeks", posexplode("weeks").alias("index", "start")
    )
    end_week = least(get("weeks", col("index") + 1), col("start") + window_weeks)
    deltas = stack(lit(2), "start", lit(1), end_week, lit(-1))
    return exploded.select(*ITEM_KEYS, deltas.alias(WEEK_NO, "brand_hhs"))


def _compute_exposure_deltas(
    brand_weeks: DataFrame, visits: DataFrame, window_weeks: int
) -> DataFrame:
    """Emit +1 for an exposure with none in the prior ``window_weeks`` weeks, and -1 if it expires unrenewed."""
    bit_positions = _assign_bit_positions(brand_weeks)
    store_bitsets = build_store_week_bitsets(
        brand_weeks.join(bit_positions, list(ITEM_KEYS)), also=[WEEK_NO]
    )
    exposures = union_bitsets(
        visits.join(store_bitsets, list(STORE_WEEK_KEYS)), [HOUSEHOLD, WEEK_NO]
    )
    household_window = Window.partitionBy(HOUSEHOLD, "block").orderBy(WEEK_NO)

    def build_delta(
        sign: int, week_offset: int, frame_start: int, frame_end: int
    ) -> Column:
        words = (
            _bitset_difference(
                household_window.rangeBetween(frame_start, frame_end), word
            )
            for word in WORDS
        )
        return struct(
            lit(sign).alias("sign"), (col(WEEK_NO) + week_offset).alias(WEEK_NO), *words
        )

    entry_and_exit = array(
        build_delta(1, 0, -window_weeks, -1),
        build_delta(-1, window_weeks, 1, window_weeks),
    )
    deltas = exposures.select("block", entry_and_exit.alias("moves")).select(
        "block", inline("moves")
    )
    counts = count_bits_by_position(deltas, [WEEK_NO, "sign"]).join(
        bit_positions, "slot"
    )
    return counts.select(
        *ITEM_KEYS, WEEK_NO, (col("sign") * col("tot_hhs")).alias("tot_hhs")
    )


def _bitset_difference(window: WindowSpec, word: str) -> Column:
    window_bits = zero_if_null(bit_or(word).over(window))
    return col(word).bitwiseAND(bitwise_not(window_bits)).alias(word)
