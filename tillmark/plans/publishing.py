"""Warehouse jobs that load data, compute metrics from catalog tables and export the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.columns import BRAND, BRAND_PAIR_KEYS, QUARTER, SLICE_KEYS
from tillmark.operators.growth import ranking, validation
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.purchases.penetration import exposed_households
from tillmark.plans import steps, tables
from tillmark.plans.exports import get_metric_exports
from tillmark.plans.inputs import Inputs
from tillmark.plans.stages import Stages
from tillmark.sources.catalog import cost_based_planning
from tillmark.sources.changes import UNCHANGED
from tillmark.sources.csv_files import write_csv_report
from tillmark.sources.database import Database
from tillmark.sources.readers import Sources
from tillmark.sources.scratch import clears_scratch, materialize, run_concurrently
from tillmark.sources.warehouse import Warehouse

_STATISTICS_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "distinct_count bigint, min_value double, max_value double"
)
_EXPORTED_SCORE_COLUMNS = ("hshd_xy", "chi_sq", "chi_sq_pct", "chi_dist", "comp_chi_sq")


@clears_scratch
def warehouse_export_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    database: Database | None = None,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Load purchase lines, compute all metrics from them, and export penetration and substitution.

    Writes ``penetration_export`` and ``substitution_export`` to ``database`` if given, otherwise to
    the catalog. Reads both back and returns the brand pairs joined with each brand's exposure.
    If ``quarters`` is given, only those are loaded, computed and updated in an existing export.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    warehouse = Warehouse(spark, output_dir, prefix)
    scope = inputs.scope()
    steps.load_lines(inputs, warehouse)
    accepted_df = warehouse.scan(tables.ACCEPTED_LINES, scope)
    loaded_sources = Sources.of(input_dir).replacing(purchase_lines=accepted_df)
    Stages(Inputs(spark, loaded_sources, quarters=quarters), warehouse).brand_metrics()

    exports = get_metric_exports(warehouse, database, prefix)
    for export in exports:
        export.send(scope)
    exposure_df, pairs_df = (export.read() for export in exports)
    joined_df = pairs_df.join(
        exposure_df.withColumnRenamed(BRAND, "brand_x"),
        [*SLICE_KEYS, "brand_x"],
        "full",
    )
    return joined_df.select(
        *SLICE_KEYS, *BRAND_PAIR_KEYS, "tot_hhs", *_EXPORTED_SCORE_COLUMNS
    )


@clears_scratch
def export_sync_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    database: Database | None = None,
) -> DataFrame:
    """Re-export the quarters in which the exports differ from the published tables.

    Compares both sides by content, so it repairs interrupted, manually edited or restored exports
    as well as stale ones. Covers the exports from ``warehouse_export_job``, building any
    unpublished source table first. Writes the differences to ``export_differences`` and returns
    them. Exported rows with a null quarter are not compared.
    """
    warehouse = Warehouse(spark, output_dir, prefix)
    steps.publish_missing_scores(Inputs(spark, input_dir), warehouse, tables.BY_QUARTER)
    exports = get_metric_exports(warehouse, database, prefix)
    exposure_diff_df, pairs_diff_df = (export.differences() for export in exports)
    diff_df = warehouse.replace(
        "export_differences", exposure_diff_df.unionByName(pairs_diff_df)
    )
    for export in exports:
        stale_df = diff_df.filter(
            (diff_df["table_name"] == export.name) & (diff_df["change"] != UNCHANGED)
        )
        if not (stale_df.isEmpty() and export.exists()):
            export.send(stale_df.select(QUARTER))
    return diff_df


@clears_scratch
def table_statistics_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Publish the repeat-rate and penetration tables and return their column statistics.

    Returns one row of catalog statistics per table and column. Distinct counts are approximate.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix, column_statistics=True)
    grid = inputs.grid()
    table_names = [
        *steps.publish_repeat_tables(inputs, warehouse),
        tables.EXPOSED_HOUSEHOLDS,
    ]
    store_week_dfs = map(
        warehouse.scan, (tables.BRAND_STORE_WEEKS, tables.HOUSEHOLD_STORE_WEEKS)
    )
    with cost_based_planning(spark):
        exposure_df = exposed_households(*store_week_dfs, grid)
        warehouse.replace(tables.EXPOSED_HOUSEHOLDS, exposure_df, tables.BY_QUARTER)
    report_rows = []
    for name in table_names:
        table = warehouse.stored(name)
        row_count = warehouse.row_count(name)
        for column in table.schema.names:
            stats = table.column_figures(column)
            counts = (int(stats[key]) for key in ("num_nulls", "distinct_count"))
            bounds = (stats[key] and float(stats[key]) for key in ("min", "max"))
            report_rows.append((name, column, row_count, *counts, *bounds))
    return spark.createDataFrame(report_rows, _STATISTICS_SCHEMA)


@clears_scratch
def market_delivery_backtest_job(
    spark: SparkSession,
    input_dir: str | Sources,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    rules: GrowthRules = DEFAULT_RULES,
) -> DataFrame:
    """Load and backtest a market data delivery, reporting added, removed and reclassified brands.

    Overwrites ``delivered_market_sales``, ``quarantined_market_lines``, ``backtest_changes`` and
    the ``delivery_confusion_report`` CSV. The existing market sales are not modified.
    """
    baseline_inputs = Inputs(spark, input_dir, rules)
    warehouse = Warehouse(spark, output_dir, prefix)
    predictions_df = baseline_inputs.table("brand_predictions")
    steps.load_market_feed(baseline_inputs, warehouse, "delivered_market_sales")
    new_sales_df = warehouse.scan("delivered_market_sales")
    new_inputs = Inputs(
        spark, Sources.of(input_dir).replacing(market_sales=new_sales_df), rules
    )

    def run_backtest(inputs: Inputs) -> DataFrame:
        actual_df = ranking.with_actual_winners(
            inputs.eligible().select(*ranking.RANKED_COLUMNS), rules
        )
        return materialize(ranking.with_predicted_winners(actual_df, predictions_df))

    before_df, after_df = run_concurrently(
        lambda: run_backtest(baseline_inputs), lambda: run_backtest(new_inputs)
    )
    report_df = validation.confusion_report(after_df)
    write_csv_report(report_df, warehouse.folder("delivery_confusion_report"))
    return warehouse.replace(
        "backtest_changes", validation.compare_backtests(before_df, after_df)
    )
