"""Update stored tables incrementally, one batch at a time, without a streaming query."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from tillmark.columns import LOAD_TIME, MODEL, QUARTER, ROW_ID, SLICE_KEYS
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.instants import utc_epoch_day, utc_day_start
from tillmark.operators.growth.predictions import get_latest_predictions
from tillmark.operators.purchases.baskets import basket_rollup, filter_valid_lines
from tillmark.operators.purchases.calendar import filter_to_grid
from tillmark.operators.purchases.repeat import repeat_rate
from tillmark.sources.catalog import Layout
from tillmark.sources.scratch import materialize, scratch_scope
from tillmark.sources.warehouse import Warehouse

_BUCKET, _PREDICTION_BUCKETS = "bucket", 8
_BY_BUCKET = Layout((MODEL, _BUCKET))


def iter_daily_batches(log_df: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per UTC load date, oldest first.

    An empty log yields a single empty batch.
    """
    days = log_df.agg(collect_sorted_set(utc_epoch_day(LOAD_TIME))).first()[0]
    if not days:
        yield log_df
    for day in days:
        start = utc_day_start(day)
        end = utc_day_start(day + 1)
        yield log_df.filter((col(LOAD_TIME) >= start) & (col(LOAD_TIME) < end))


@scratch_scope()
def merge_predictions(
    warehouse: Warehouse, name: str, delivery: DataFrame
) -> DataFrame:
    """Upsert a batch of scoring runs into the current predictions table and return the table.

    An older score never replaces a newer one. The table is partitioned by model and a hash bucket
    of the row ID, and only the partitions affected by the batch are read and overwritten.
    """
    bucket = pmod(xxhash64(ROW_ID), lit(_PREDICTION_BUCKETS))
    updates_df = materialize(
        get_latest_predictions(delivery).withColumn(_BUCKET, bucket)
    )
    partitions_df = updates_df.select(*_BY_BUCKET.divide_by)
    runs_df = (
        updates_df.unionByName(warehouse.scan(name, partitions_df))
        if warehouse.has(name)
        else updates_df
    )
    merged_df = get_latest_predictions(runs_df, (MODEL, ROW_ID, _BUCKET))
    return warehouse.replace(name, merged_df, _BY_BUCKET, partitions_df).drop(_BUCKET)


def refresh_repeat_rates(
    warehouse: Warehouse, name: str, lines_df: DataFrame, new_lines_df: DataFrame
) -> DataFrame:
    """Recompute repeat rates for only the slices affected by ``new_lines_df``.

    ``lines_df`` must hold all purchase lines, including the new ones. Filtering on the affected
    quarters first lets the scan skip the rest of the history.
    """
    slices_df = materialize(
        filter_valid_lines(new_lines_df).select(*SLICE_KEYS).distinct()
    )
    quarters = slices_df.agg(collect_set(QUARTER)).first()[0]
    affected_lines_df = filter_to_grid(
        lines_df.filter(col(QUARTER).isin(quarters)), slices_df
    )
    rates_df = repeat_rate(basket_rollup(affected_lines_df))
    return warehouse.replace(name, rates_df, warehouse.stored(name).layout, slices_df)
