"""Streaming jobs that replay an input table in micro-batches and return the updated output table.

The input is a directory or a catalog table, and the output is a ``live_...`` catalog table.
Rerunning a job with the same ``output_dir`` resumes from its checkpoint and ingests any new files.
To ingest continuously, start the same live table on a source from ``streaming.feeds``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.inputs import Inputs
from tillmark.sources.scratch import scratch_scope
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import purchases
from tillmark.streaming.feeds import MAX_BATCH_BYTES, ResumableSource
from tillmark.streaming.live_table import MIN_BUCKETS, LiveTable
from tillmark.streaming.predictions import LiveLeaders

DEFAULT_NUM_BATCHES = 3
# Input bytes per additional bucket when creating a table.
BUCKET_BYTES = 32 << 30


def stream_basket_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update net basket purchases from new, voided and late-arriving lines."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    return replay("live_baskets", purchases.LiveBaskets)


def stream_repeat_rate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update quarter-to-date buyer counts and repeat rates per brand."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    return replay("live_repeat_rate", purchases.LiveRepeatRates)


def stream_weekly_brand_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update weekly brand sales and returns, correcting past weeks for late-arriving lines."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    return replay("live_weekly_sales", purchases.LiveWeeklySales)


def stream_exposed_households(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update exposed households per brand, regardless of the arrival order of sales and visits."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    return replay("live_exposure", purchases.LiveExposure)


def stream_repeat_milestones(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update the first, second and third purchase timestamps per household and brand."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    return replay("live_milestones", purchases.LiveMilestones)


def stream_cross_purchase_pairs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update the shared-buyer and same-basket counts used for substitution scores."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    universe_df = Inputs(spark, input_dir).table("brand_universe")
    return replay(
        "live_pair_counts",
        partial(purchases.LivePairCounts, brand_universe=universe_df),
    )


def stream_household_favorites(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each household's favorite brands per category and quarter."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    return replay("live_favorites", purchases.LiveFavorites)


def stream_prediction_leaders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    batches: int = DEFAULT_NUM_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update the top ten brands per model and category as prediction scores are revised."""
    replay = _make_replayer(
        spark, input_dir, output_dir, prefix, batches, max_batch_bytes
    )
    eligible_df = Inputs(spark, input_dir).eligible()
    return replay(
        "live_leaders", partial(LiveLeaders, eligible=eligible_df), "prediction_runs"
    )


def _make_replayer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    prefix: str,
    batches: int,
    max_batch_bytes: int,
) -> Callable[..., DataFrame]:
    warehouse = Warehouse(spark, output_dir, prefix)

    @scratch_scope(warehouse.root)
    def replay(
        name: str,
        table_factory: Callable[..., LiveTable],
        source_table: str = "purchase_lines",
    ):
        table_dir = warehouse.folder(name)
        source = ResumableSource(input_dir, source_table, table_dir / "feed")
        num_buckets = MIN_BUCKETS + source.size // BUCKET_BYTES
        live_table = table_factory(
            table_dir, name=warehouse.table_name(name), buckets=num_buckets
        )
        return live_table.catch_up(source.stream(batches, max_batch_bytes))

    return replay
