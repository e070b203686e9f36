"""Exact repeat purchase counts over arbitrary sets of weeks, computed from visit bitmaps.

Like buyer counts, repeat counts are not additive: a household that buys once in each of two weeks
is a repeat buyer overall but in neither week. Each item-week is therefore stored as bitmap layers,
where layer ``n`` holds the households with at least ``n`` visits. Each layer containing a household
represents one visit, so a household in more than one layer is a repeat buyer. Three layers per week
are enough to identify households with at least one, two or three visits in any set of weeks.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, least, lit, sequence

from tillmark.columns import (
    BASKET,
    BRAND_QUARTER_KEYS,
    HOUSEHOLD,
    ITEM_KEYS,
    QUARTER,
    STORE,
    WEEK,
)
from tillmark.functions.numeric import safe_divide
from tillmark.operators.purchases.buyer_sets import (
    build_household_bitmaps,
    repartition_bitmaps,
)
from tillmark.operators.purchases.repeat import REPEAT_RATE

# Counts of households with at least one, two and three visits, in that order.
_BUYER_COUNT_COLUMNS = ("brand_hhs", "brand_repeats", "brand_repeaters")


def aggregate_weekly_visits(baskets: DataFrame) -> DataFrame:
    """Return the ``visits`` count and minimum store ID per household, item and week.

    A visit is a distinct basket within a quarter. Baskets spanning several weeks count in the earliest.
    """
    min_store = F.min(STORE).alias(STORE)
    return (
        baskets.groupBy(*BRAND_QUARTER_KEYS, HOUSEHOLD, BASKET)
        .agg(min_store, F.min(WEEK).alias(WEEK))
        .groupBy(*BRAND_QUARTER_KEYS, WEEK, HOUSEHOLD)
        .agg(min_store, count("*").alias("visits"))
    )


def visit_bitmaps(visits: DataFrame, household_index: DataFrame) -> DataFrame:
    """Build bitmaps of ``buyers`` with at least ``layer`` visits per item, quarter, week and ``block``."""
    layers = sequence(
        lit(1), least("visits", lit(len(_BUYER_COUNT_COLUMNS))).cast("int")
    )
    layered_visits = visits.withColumn("layer", explode(layers))
    return build_household_bitmaps(
        layered_visits, household_index, [*BRAND_QUARTER_KEYS, WEEK, "layer"]
    )


def compute_repeat_counts(
    layers: DataFrame, period_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the repeat rate and the number of buyers with at least 1, 2 and 3 visits per item.

    Visits are counted across all input layers, or separately per period if ``period_columns`` is set.
    """
    return _with_repeat_rate(
        _sum_incremental_counts(
            _compute_incremental_counts(layers, period_columns),
            [*ITEM_KEYS, *period_columns],
        )
    )


def compute_cumulative_repeat_counts(
    layers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute running repeat counts from the calendar's start through each week in which an item sold."""
    calendar_layers = layers.join(calendar.select(WEEK), WEEK, "left_semi")
    weekly = _sum_incremental_counts(
        _compute_incremental_counts(calendar_layers, ()), [*ITEM_KEYS, WEEK]
    )
    cumulative_window = Window.partitionBy(*ITEM_KEYS).orderBy(WEEK)
    return _with_repeat_rate(
        weekly.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _BUYER_COUNT_COLUMNS}
        )
    )


def _compute_incremental_counts(
    layers: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Count the households that first reach each visit threshold in each layer.

    These counts are additive. Each task sorts its layers once and streams through them, keeping one
    bitmap per threshold for the current item and block. State size is therefore independent of the
    number of weeks and households.
    """
    group_keys = [*ITEM_KEYS, *period_columns, "block"]

    def count_increments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, seen = None, {}
        for batch in batches:
            counts = {count_column: [] for count_column in _BUYER_COUNT_COLUMNS}
            keys = zip(*(batch[column].to_pylist() for column in group_keys))
            for key, bitmap in zip(keys, batch["buyers"]):
                if key != current_key:
                    current_key = key
                    seen = dict.fromkeys(_BUYER_COUNT_COLUMNS, 0)
                buyers = int.from_bytes(bitmap.as_py(), "little")
                for count_column in _BUYER_COUNT_COLUMNS:
                    repeat_buyers = buyers & seen[count_column]
                    counts[count_column].append((buyers ^ repeat_buyers).bit_count())
                    seen[count_column] |= buyers
                    buyers = repeat_buyers
            output_batch = batch.drop_columns("buyers")
            for count_column in _BUYER_COUNT_COLUMNS:
                output_batch = output_batch.append_column(
                    count_column, pa.array(counts[count_column], pa.int64())
                )
            yield output_batch

    sort_keys = dict.fromkeys([*group_keys, WEEK, QUARTER, "layer"])
    sorted_layers = repartition_bitmaps(
        layers, [*ITEM_KEYS, *period_columns]
    ).sortWithinPartitions(*sort_keys)
    count_placeholders = dict.fromkeys(_BUYER_COUNT_COLUMNS, lit(None).cast("long"))
    return sorted_layers.mapInArrow(
        count_increments, layers.drop("buyers").withColumns(count_placeholders).schema
    )


def _sum_incremental_counts(increments: DataFrame, by: Sequence[str]) -> DataFrame:
    return increments.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in _BUYER_COUNT_COLUMNS)
    )


def _with_repeat_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(REPEAT_RATE, safe_divide("brand_repeats", "brand_hhs"))
