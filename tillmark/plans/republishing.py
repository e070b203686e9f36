"""Recompute and overwrite selected category-quarter slices of the published tables."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.columns import BRAND, BRAND_PAIR_KEYS, LOAD_TIME, QUARTER, SLICE_KEYS
from tillmark.functions.numeric import zero_if_null
from tillmark.operators.purchases import penetration
from tillmark.operators.purchases.baskets import PURCHASE_COLUMNS
from tillmark.operators.purchases.calendar import find_empty_slices, filter_to_grid
from tillmark.operators.substitution.scores import (
    substitution_scores,
    with_empty_slices,
)
from tillmark.plans import steps, tables
from tillmark.plans.exports import get_metric_exports
from tillmark.plans.inputs import Inputs
from tillmark.plans.stages import Stages
from tillmark.sources.catalog import cost_based_planning
from tillmark.sources.database import Database
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import get_declared_schema
from tillmark.sources.scratch import clears_scratch, materialize, run_concurrently
from tillmark.sources.warehouse import Warehouse

LAST_FULL_RUN = datetime(2023, 12, 10, tzinfo=timezone.utc)

_MEASURES = ("tot_hhs", "hshd_xy", "chi_sq", "chi_sq_pct")


@clears_scratch
def slice_republish_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    slices: Sequence[tuple[str, str]] | None = None,
    first_quarter: str = "2023Q3",
    last_full_run: datetime = LAST_FULL_RUN,
    database: Database | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Recompute exposure and substitution for selected slices without rewriting other partitions.

    ``slices`` lists ``(category, quarter)`` pairs and defaults to those in ``category_universe``
    from ``first_quarter`` onward. If ``exposed_households`` or ``substitution_scores`` is missing,
    it is first built from the lines loaded before ``last_full_run``. A table partitioned by quarter
    is migrated once to partitioning by slice.

    Stages all lines as the two store-week tables and ``substitution_input``, and exports those to
    ``database`` if given, skipping up-to-date tables. Only the required slices are read back.
    Records the requested slices in ``republished_slices`` and the empty ones in
    ``republished_empty_slices``. Returns the union of both stored tables with a ``republished``
    flag. Also overwrites the same slices in any existing ``warehouse_export_job`` exports.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix)
    lines_df = inputs.lines([*PURCHASE_COLUMNS, LOAD_TIME])
    runner = Stages(inputs, warehouse.with_column_statistics(), run_id)
    requested_df = warehouse.replace(
        "republished_slices", _get_requested_slices(inputs, slices, first_quarter)
    )
    baseline_df = lines_df.filter(col(LOAD_TIME) < last_full_run)
    baseline_inputs = Inputs(
        spark, Sources.of(input_dir).replacing(purchase_lines=baseline_df)
    )
    publish_baseline = partial(
        steps.publish_missing_scores, baseline_inputs, warehouse, tables.BY_SLICE
    )
    run_concurrently(publish_baseline, runner.stage_slice_inputs)

    def fetch_slices(name: str, slices_df: DataFrame) -> DataFrame:
        if database is None:
            return warehouse.scan(name, slices_df)
        runner.export(name, database, prefix + name)
        return materialize(database.read_slices(prefix + name, slices_df))

    def republish_exposure() -> DataFrame:
        # Read whole quarters because a purchase in any category counts toward exposure.
        visits_df = fetch_slices(tables.HOUSEHOLD_STORE_WEEKS, grid.select(QUARTER))
        counts_df = penetration.exposed_households(
            fetch_slices(tables.BRAND_STORE_WEEKS, grid), visits_df
        )
        return warehouse.replace(
            tables.EXPOSED_HOUSEHOLDS, counts_df, tables.BY_SLICE, requested_df
        )

    def republish_substitution() -> DataFrame:
        purchases_df = fetch_slices(tables.SUBSTITUTION_INPUT, grid)
        scores_df = with_empty_slices(substitution_scores(purchases_df), grid)
        return warehouse.replace(
            tables.SUBSTITUTION_SCORES, scores_df, tables.BY_SLICE, requested_df
        )

    grid = materialize(filter_to_grid(requested_df, inputs.grid()))
    with cost_based_planning(spark):
        exposure_df, pairs_df = run_concurrently(
            republish_exposure, republish_substitution
        )
    for export in get_metric_exports(warehouse, database, prefix):
        if export.exists():
            export.send(requested_df)
    results = {
        "penetration": exposure_df.withColumnRenamed(BRAND, "brand_x"),
        "substitution": pairs_df,
    }
    empty_slices = {
        name: find_empty_slices(requested_df, df.dropna(subset="brand_x"))
        for name, df in results.items()
    }
    warehouse.report_gaps("republished_empty_slices", _union_tables(empty_slices))
    flagged_df = _union_tables(results).join(
        requested_df.withColumn("republished", lit(1)), list(SLICE_KEYS), "left"
    )
    republished_flag = zero_if_null("republished").alias("republished")
    return flagged_df.select(
        "table_name", *SLICE_KEYS, *BRAND_PAIR_KEYS, *_MEASURES, republished_flag
    )


def _get_requested_slices(
    inputs: Inputs, slices: Sequence[tuple] | None, first_quarter: str
) -> DataFrame:
    if slices is None:
        slices_df = inputs.table("category_universe").filter(
            col(QUARTER) >= first_quarter
        )
    else:
        slices_df = inputs.spark.createDataFrame(
            slices, get_declared_schema("category_universe")
        )
    return slices_df.dropna().distinct()


def _union_tables(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    first_df, second_df = (
        df.withColumn("table_name", lit(name)) for name, df in dfs_by_table.items()
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)
