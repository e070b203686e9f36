"""Tests for job outputs and behavior on invalid input, reruns and interruptions."""

import csv
import logging
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    rows,
    run_reference_sql,
)
from tests.samples import (
    START,
    feature,
    make_purchase_line,
    generate_messy_lines,
    generate_messy_tables,
    make_soda_lines,
    table,
    write_tables,
)
from tillmark.operators.growth.eligibility import GrowthRules
from tillmark.plans import (
    brand_metrics,
    growth,
    loading,
    loyalty,
    modeling,
    penetration,
    publishing,
    repeat,
    stages,
    steps,
    substitution,
    validation,
)
from tillmark.plans.inputs import Inputs
from tillmark.sources.catalog import CatalogTable
from tillmark.sources.database import Database
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SchemaError
from tillmark.sources.scratch import get_shared_folder
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.deliveries import iter_daily_batches, merge_predictions


def list_table_dirs(output_dir: str) -> set[str]:
    return {
        file.relative_to(output_dir).parts[0] for file in list_data_files(output_dir)
    }


@pytest.mark.parametrize(
    "job",
    [
        loading.purchase_lines_load,
        loyalty.loyalty_scorecard_job,
        repeat.repeat_rate_job,
        brand_metrics.brand_metrics_run,
    ],
)
def test_missing_column_raises_schema_error_before_writing(
    spark, tmp_path, output_dir, job
):
    lines_df = table(spark, "purchase_lines", make_soda_lines()).drop("item_qty")
    lines_df.write.parquet(f"{tmp_path}/purchase_lines.parquet")
    with pytest.raises(SchemaError, match="purchase_lines lacks .* item_qty"):
        job(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


def test_accepted_and_quarantined_lines_match_input_after_rerun(
    spark, messy_dir, output_dir
):
    for _ in range(2):
        loading.purchase_lines_load(spark, messy_dir, output_dir)
    input_df = Inputs(spark, messy_dir).lines()
    warehouse = Warehouse(spark, output_dir)
    accepted_df, quarantined_df = map(
        warehouse.read, ["accepted_lines", "quarantined_lines"]
    )
    assert_results_equal(
        accepted_df.select(input_df.columns).union(quarantined_df.drop("status")),
        input_df,
    )
    partition_dir = f"{output_dir}/accepted_lines/copy-b/fis_quarter_id_folder=_2023Q1"
    assert len(list_data_files(partition_dir)) == 1


def test_load_fails_reconciliation_when_rows_are_lost(spark, messy_dir, monkeypatch):
    original_rewrite = CatalogTable.rewrite
    monkeypatch.setattr(
        CatalogTable, "rewrite", lambda self, df: original_rewrite(self, df.distinct())
    )
    with pytest.raises(steps.ReconciliationError, match="delivered .* but stored"):
        loading.purchase_lines_load(spark, messy_dir)


def test_malformed_feed_lines_are_quarantined_with_source_location(
    spark, messy_dir, output_dir
):
    loading.market_feed_load(spark, messy_dir, output_dir)
    quarantined_df = Warehouse(spark, output_dir).read("quarantined_market_lines")
    quarantined_rows = rows(
        quarantined_df, "file_name", "line_no", "raw_line", "status"
    )
    assert ("feed.csv", 7, '"open,club,1', "malformed") in quarantined_rows


def test_scorecard_job_overwrites_target_table(spark, messy_dir, tmp_path, output_dir):
    for input_dir in (
        messy_dir,
        write_tables(tmp_path, purchase_lines=make_soda_lines()),
    ):
        loyalty.loyalty_scorecard_job(
            spark, input_dir, output_dir, table="shelf_loyalty"
        )
    assert rows(spark.table("shelf_loyalty"), "brand") == [("A",), ("B",)]
    assert list_table_dirs(output_dir) == {"shelf_loyalty"}


def test_repeat_job_publishes_compressed_tables_with_statistics(
    spark, messy_dir, output_dir
):
    repeat.repeat_rate_job(spark, messy_dir, output_dir, prefix="q_")
    reference_by_table = {
        "q_baskets": "basket_rollup",
        "q_brand_totals": "brand_totals_export",
        "q_visit_counts": "repeat_buyers",
        "q_brand_store_weeks": "brand_store_weeks",
        "q_household_store_weeks": "household_store_weeks",
        "q_repeat_rate": "repeat_rate_job",
    }
    for name, reference_name in reference_by_table.items():
        expected = run_reference_sql(messy_dir, reference_name)
        expected = (
            expected.drop_columns("brand_hhs") if name == "q_visit_counts" else expected
        )
        assert_results_equal(spark.table(name), expected)
        stored_name = Warehouse(spark, output_dir).stored(name).name
        metadata = dict(
            rows(spark.sql(f"DESCRIBE EXTENDED {stored_name}"), "col_name", "data_type")
        )
        assert f"{expected.num_rows} rows" in metadata["Statistics"]
    assert all(".zstd." in file.name for file in list_data_files(output_dir))
    files = sorted(list_data_files(f"{output_dir}/q_repeat_rate"))
    keys = [
        row[:3] for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert keys == sorted(keys)


def test_downstream_jobs_read_staged_tables_and_drop_baskets_table(
    spark, messy_dir, tmp_path, output_dir
):
    repeat.repeat_rate_job(spark, messy_dir, output_dir, prefix="s_")
    no_lines_dir = write_tables(
        tmp_path, **generate_messy_tables() | {"purchase_lines": []}
    )
    for job in (
        penetration.exposed_households_job,
        substitution.substitution_input_job,
        substitution.substitution_scores_job,
    ):
        result_df = job(spark, no_lines_dir, output_dir, prefix="s_", staged=True)
        assert_results_equal(result_df, run_reference_sql(messy_dir, job.__name__))
    scores_path = f"{output_dir}/s_substitution_scores"
    top_substitutes_df = substitution.top_substitutes(
        spark, no_lines_dir, scores_path=scores_path
    )
    assert_results_equal(
        top_substitutes_df, run_reference_sql(messy_dir, "top_substitutes")
    )
    assert not spark.catalog.tableExists("s_baskets")
    with pytest.raises(FileNotFoundError):
        substitution.substitution_input_job(
            spark, messy_dir, output_dir, prefix="s_", staged=True
        )
    assert not Inputs(spark, messy_dir).lines().isEmpty()


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (penetration.exposed_households_job, "exposure_empty_slices"),
        (substitution.substitution_scores_job, "substitution_empty_slices"),
    ],
)
def test_empty_slices_are_reported(spark, messy_dir, output_dir, caplog, job, report):
    with caplog.at_level(logging.WARNING):
        job(spark, messy_dir, output_dir)
    empty_slices = rows(Warehouse(spark, output_dir).read(report))
    assert ("unsold", "2023Q2") in empty_slices and ("soda", "2030Q1") in empty_slices
    assert ("soda", "2023Q2") not in empty_slices
    assert f"{len(empty_slices)} requested slices are empty" in caplog.text


def test_interrupted_run_resumes_and_changed_input_triggers_full_rerun(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = write_tables(tmp_path / "input", **generate_messy_tables())
    scratch_before = list_data_files(get_shared_folder(spark).path)
    failing_col = raise_error(lit("executor lost")).cast("long").alias("tot_hhs")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(
            stages.penetration, "exposure", lambda df, grid: df.select("*", failing_col)
        )
        brand_metrics.brand_metrics_run(spark, input_dir, output_dir, prefix="r_")
    completed_files = list_data_files(output_dir)
    assert list_table_dirs(output_dir) == {"r_loyalty_scorecard", "r_repeat_rate"}

    spark.sql("DROP TABLE r_repeat_rate")
    metrics_df = brand_metrics.brand_metrics_run(
        spark, input_dir, output_dir, prefix="r_"
    )
    assert_results_equal(metrics_df, run_reference_sql(input_dir, "brand_metrics_run"))
    assert completed_files < list_data_files(output_dir) and spark.catalog.tableExists(
        "r_repeat_rate"
    )

    write_tables(tmp_path / "input", purchase_lines=make_soda_lines())
    metrics_df = brand_metrics.brand_metrics_run(
        spark, input_dir, output_dir, prefix="r_"
    )
    assert_results_equal(metrics_df, run_reference_sql(input_dir, "brand_metrics_run"))
    assert list_data_files(get_shared_folder(spark).path) == scratch_before


def test_refresh_rewrites_only_affected_slices_and_is_idempotent(
    spark, tmp_path, output_dir
):
    next_day = START + timedelta(days=1)
    late_arrival = {"loaded_ts": next_day}
    lines = [
        make_purchase_line(1, 1, "A"),
        make_purchase_line(1, 1, "Z", category="chips"),
        make_purchase_line(1, 1, "T", category="tea"),
    ]
    lines += [
        make_purchase_line(1, 2, "A", **late_arrival),
        make_purchase_line(1, 2, "B", **late_arrival),
    ]
    lines += [make_purchase_line(1, 1, "Z", category="chips", qty=-1, **late_arrival)]
    input_dir = write_tables(tmp_path, purchase_lines=lines)

    def run_refresh():
        return repeat.late_lines_refresh(
            spark, input_dir, output_dir, arrived_since=next_day
        )

    first_result = run_refresh().toArrow()
    changes = dict(
        zip(first_result["brand"].to_pylist(), first_result["change_type"].to_pylist())
    )
    assert changes == {
        "A": "updated",
        "B": "inserted",
        "T": "unchanged",
        "Z": "deleted",
    }
    files_before = list_data_files(f"{output_dir}/refreshed_repeat_rate")
    assert_results_equal(run_refresh(), first_result)
    rewritten_files = files_before - list_data_files(
        f"{output_dir}/refreshed_repeat_rate"
    )
    assert {file.parent.name for file in rewritten_files} == {"category_folder=_soda"}
    assert_results_equal(
        spark.table("refreshed_repeat_rate"),
        run_reference_sql(input_dir, "repeat_rate_job"),
    )


def test_upsert_handles_replayed_and_out_of_order_batches(
    spark, messy_dir, tmp_path, output_dir
):
    latest_runs_dir = write_tables(
        tmp_path, prediction_runs=generate_messy_tables()["prediction_runs"][-300:]
    )
    modeling.prediction_runs_upsert(spark, latest_runs_dir, output_dir)
    merged_df = modeling.prediction_runs_upsert(spark, messy_dir, output_dir)
    assert_results_equal(
        merged_df, run_reference_sql(messy_dir, "prediction_runs_upsert")
    )


def test_merge_rewrites_only_affected_partitions_and_none_on_failure(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    runs_df = spark.range(40).selectExpr(
        "id AS row_id",
        "'m' AS model_name",
        "1D AS prediction",
        "timestamp_seconds(0) AS scored_ts",
    )
    merge_predictions(warehouse, "scores", runs_df)
    files_before = list_data_files(output_dir)
    with pytest.raises(Exception, match="disk full"):
        failing_df = runs_df.filter("row_id < 39 OR raise_error('disk full') IS NULL")
        merge_predictions(warehouse, "scores", failing_df)
    assert list_data_files(output_dir) == files_before
    updates_df = runs_df.filter("row_id = 7").withColumn("prediction", lit(2.0))
    merged_df = merge_predictions(warehouse, "scores", updates_df)
    assert rows(merged_df, "row_id", "prediction") == [
        (n, 2 if n == 7 else 1) for n in range(40)
    ]
    assert len(files_before - list_data_files(output_dir)) == 1 < len(files_before)


def test_iter_daily_batches_yields_one_batch_per_day(spark):
    runs_df = table(
        spark,
        "prediction_runs",
        [{"loaded_ts": START + timedelta(days=n)} for n in range(40)],
    )
    batches = list(iter_daily_batches(runs_df))
    assert len(batches) == 40 and batches[-1].count() == 1


def test_metrics_accept_query_over_loaded_table_with_string_ids(
    spark, messy_dir, output_dir
):
    loading.purchase_lines_load(spark, messy_dir, output_dir, prefix="l_")
    query = """
        SELECT 'h' || hshd_id AS hshd_id, string(transaction_fid) AS transaction_fid,
               string(store_id) AS store_id, double(net_spend_amt) AS net_spend_amt,
               * EXCEPT (hshd_id, transaction_fid, store_id, net_spend_amt)
        FROM l_accepted_lines
    """
    metrics_df = brand_metrics.brand_metrics_run(
        spark, Sources(messy_dir, {"purchase_lines": query})
    )
    assert_results_equal(metrics_df, run_reference_sql(messy_dir, "brand_metrics_run"))


def test_export_job_reads_from_and_writes_to_database(spark, messy_dir, tmp_path):
    database = Database("jdbc:derby:memory:warehouse;create=true", connections=2)
    for name in ("brand_universe", "category_universe"):
        database.replace(name, Inputs(spark, messy_dir).table(name))
    database.replace("penetration_export", spark.range(1))
    source_overrides = {
        "brand_universe": "brand_universe",
        "category_universe": "SELECT * FROM category_universe",
    }
    sources = Sources(
        write_tables(tmp_path, purchase_lines=generate_messy_lines()),
        source_overrides,
        database,
    )
    exported_df = publishing.warehouse_export_job(spark, sources, database=database)
    assert_results_equal(
        exported_df, run_reference_sql(messy_dir, "warehouse_export_job")
    )


def test_statistics_reflect_latest_tables(spark, messy_dir, tmp_path, output_dir):
    lines = [
        *make_soda_lines(),
        make_purchase_line(7, 701, "A", store=None, spend=None),
    ]
    changed_dir = write_tables(tmp_path, purchase_lines=lines, category_universe=[])
    for input_dir in (messy_dir, changed_dir):
        report_df = publishing.table_statistics_job(
            spark, input_dir, output_dir, prefix="t_"
        )
    column_stats = {row[:2]: row[2:] for row in rows(report_df)}
    assert len(column_stats) == 43
    assert column_stats["baskets", "spend"] == (12, 1, 8, 2, 12)
    assert column_stats["baskets", "fis_quarter_id"] == (12, 0, 1, None, None)
    assert column_stats["visit_counts", "visits"] == (3, 0, 3, 1, 7)
    assert column_stats["exposed_households", "tot_hhs"] == (0, 0, 0, None, None)


def test_market_delivery_adds_removes_and_reclassifies_brands(
    spark, tmp_path, output_dir
):
    feed_lines = [
        "brand,channel,amount",
        "b1,club,5",
        *["b2,club,60000000"] * 2,
        "b3,club,5",
    ]
    feed_lines += ["b4,club,5", "b5,club,plenty"]
    input_dir = write_tables(
        tmp_path,
        brand_features=map(feature, range(1, 6)),
        market_sales=map(feature, (1, 2, 3)),
        market_feed=[
            {"line_id": n, "file_name": "feed.csv", "line_no": n, "raw_line": text}
            for n, text in enumerate(feed_lines, 1)
        ],
        brand_predictions=[
            dict(row_id=n, prediction=p) for n, p in enumerate([2, 3, 9, 1, 5], 1)
        ],
    )
    assert rows(
        publishing.market_delivery_backtest_job(spark, input_dir, output_dir)
    ) == [
        (1, "soda", "b1", "reclassified", 3, 3, "TN", 3, 2, "FP"),
        (2, "soda", "b2", "left", 2, 2, "TP", None, None, None),
        (3, "soda", "b3", "same_class", 1, 1, "TP", 2, 1, "TP"),
        (4, "soda", "b4", "entered", None, None, None, 1, 3, "FN"),
    ]
    [report_file] = list_data_files(f"{output_dir}/delivery_confusion_report")
    assert report_file.read_text().splitlines()[1].startswith("TP,1,3,")
    assert spark.table("delivered_market_sales").count() == 5


def test_query_parameters_prevent_sql_injection(spark, messy_dir):
    totals_df = repeat.brand_totals_export(
        spark, messy_dir, category="KIDS' CEREAL", quarter="2023Q1"
    )
    assert set(rows(totals_df, "category", "fis_quarter_id")) == {
        ("KIDS' CEREAL", "2023Q1")
    }
    assert repeat.brand_totals_export(
        spark, messy_dir, category="' OR '1' = '1"
    ).isEmpty()


def test_brand_totals_round_trip_through_database(spark, messy_dir):
    # The database is in-process, and the password is a dummy value for this test.
    database = Database("jdbc:derby:memory:export;create=true", {"password": "made-up"})
    exported_df = repeat.brand_totals_export(spark, messy_dir, database=database)
    assert_results_equal(
        exported_df, run_reference_sql(messy_dir, "brand_totals_export")
    )
    reexported_df = repeat.brand_totals_export(
        spark, messy_dir, database=database, category="soda "
    )
    assert set(rows(reexported_df, "category")) == {("soda ",)}
    assert "made-up" not in repr(database) and "derby" not in repr(database)


def test_report_reads_stored_backtest_built_with_custom_rules(
    spark, messy_dir, tmp_path, output_dir
):
    market_csv = tmp_path / "market.csv"
    with market_csv.open("w", newline="", encoding="utf-8") as file:
        sales_rows = [(n, "club", f"b{n}") for n in range(100)] + [(1, "", 'D "Gold"')]
        csv.writer(file).writerows([("TOTAL_US_SALES", "outlet", "Brand"), *sales_rows])
    rules = GrowthRules(min_stores=40, max_market_sales=80, winner_quantile=1)
    backtest_df = growth.growth_backtest_job(
        spark, messy_dir, output_dir, rules=rules, market_csv=str(market_csv)
    )
    brands = {brand for (brand,) in rows(backtest_df, "brand")}
    assert 'D "Gold"' in brands and brands <= {
        'D "Gold"',
        *(f"b{n}" for n in range(81)),
    }
    assert spark.table("growth_backtest").agg(F.min("numstores")).first()[0] > 40

    validation.confusion_report_job(spark, messy_dir, output_dir)
    backtest_path = f"{output_dir}/growth_backtest"
    report_path = f"{output_dir}/confusion_report"
    validation.confusion_report_job(
        spark, messy_dir, path=report_path, backtest_path=backtest_path
    )
    [report_file] = list_data_files(report_path)
    header, first_row, *other_rows = report_file.read_text().splitlines()
    assert header == "classification,value,total,percentage" and len(other_rows) == 13
    assert first_row == f"TP,{backtest_df.count()},{backtest_df.count()},1.0"
