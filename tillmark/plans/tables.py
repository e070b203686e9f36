"""Names and layouts of the published tables shared by multiple jobs."""

from pyspark.sql import DataFrame

from tillmark.columns import BRAND_QUARTER_KEYS, CATEGORY, QUARTER, STORE_WEEK_KEYS
from tillmark.operators.core.grouping import get_shuffle_partitions
from tillmark.sources.catalog import Layout

ACCEPTED_LINES = "accepted_lines"
LOYALTY_SCORECARD = "loyalty_scorecard"
BASKETS = "baskets"
BRAND_STORE_WEEKS = "brand_store_weeks"
HOUSEHOLD_STORE_WEEKS = "household_store_weeks"
BRAND_TOTALS = "brand_totals"
REPEAT_RATE = "repeat_rate"
EXPOSED_HOUSEHOLDS = "exposed_households"
SUBSTITUTION_INPUT = "substitution_input"
SUBSTITUTION_SCORES = "substitution_scores"
BRAND_METRICS = "brand_metrics"
BUYER_BITMAPS = "buyer_bitmaps"

BY_QUARTER = Layout(divide_by=(QUARTER,))
# For purchase-level tables, which are too large to justify an extra shuffle before writing.
BY_QUARTER_IN_PLACE = Layout(divide_by=(QUARTER,), gathered=False)
BY_SLICE = Layout(divide_by=(QUARTER, CATEGORY))
SORTED_BY_BRAND = Layout(order_by=BRAND_QUARTER_KEYS)


def build_store_week_layout(df: DataFrame, min_buckets: int = 1) -> Layout:
    """Return a layout partitioned by quarter and bucketed by the exposure join key.

    Uses one bucket per shuffle partition, with a minimum of ``min_buckets``.
    """
    return Layout(
        (QUARTER,), STORE_WEEK_KEYS, max(get_shuffle_partitions(df), min_buckets)
    )
