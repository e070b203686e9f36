"""Ingestion jobs that validate raw data, load valid records and quarantine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.inputs import Inputs
from tillmark.plans.steps import load_lines, load_market_feed
from tillmark.sources.scratch import clears_scratch
from tillmark.sources.warehouse import Warehouse


@clears_scratch
def purchase_lines_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Load valid purchase lines by quarter, quarantine the rest, and reconcile the totals.

    Overwrites ``accepted_lines``, ``quarantined_lines`` and ``load_totals``, which summarizes both
    by quarter and status. Unlike the metric jobs, it strictly enforces the declared column types.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    return load_lines(inputs, Warehouse(spark, output_dir, prefix))


@clears_scratch
def market_feed_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Load the supplier's CSV lines into a typed table and quarantine invalid lines.

    Overwrites ``market_sales`` and ``quarantined_market_lines``, and returns each line's status.
    """
    warehouse = Warehouse(spark, output_dir, prefix)
    return load_market_feed(Inputs(spark, input_dir), warehouse, "market_sales")
