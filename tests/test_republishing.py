"""Tests for reprocessing selected quarters or slices, and for jobs that read staged tables."""

import logging
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    physical_plan,
    rows,
    run_reference_sql,
)
from tests.samples import (
    START,
    make_purchase_line,
    generate_messy_tables,
    records,
    make_basket_lines,
    table,
    write_tables,
)
from tillmark.plans import (
    brand_metrics,
    loading,
    loyalty,
    penetration,
    repeat,
    republishing,
    substitution,
)
from tillmark.plans.inputs import Inputs
from tillmark.plans.republishing import LAST_FULL_RUN, slice_republish_job
from tillmark.plans.stages import Stages
from tillmark.sources.database import Database
from tillmark.sources.readers import Sources
from tillmark.sources.warehouse import Warehouse

METRIC_COLUMNS = ("tot_hhs", "hshd_xy", "chi_sq", "chi_sq_pct")


def get_expected_rows(input_dir: str) -> list[tuple]:
    """Return the exposure and substitution rows produced by the reference SQL."""
    jobs = {
        "penetration": "exposed_households_job",
        "substitution": "substitution_scores_job",
    }
    return [
        (
            name,
            row["category"],
            row["fis_quarter_id"],
            row.get("brand_x", row.get("brand")),
        )
        + tuple(map(row.get, ("brand_y", *METRIC_COLUMNS)))
        for name, job in jobs.items()
        for row in run_reference_sql(input_dir, job).to_pylist()
    ]


@pytest.mark.parametrize(
    "job",
    [
        loading.purchase_lines_load,
        loyalty.loyalty_scorecard_job,
        repeat.repeat_rate_job,
        penetration.exposed_households_job,
        substitution.substitution_input_job,
        substitution.substitution_scores_job,
        brand_metrics.brand_metrics_run,
    ],
)
def test_partial_rerun_preserves_files_of_other_quarters(
    spark, messy_dir, tmp_path, output_dir, job
):
    tables = generate_messy_tables()
    rerun_quarters = ["2023Q1", "2030Q1"]
    stale_lines = [
        line
        for line in tables["purchase_lines"]
        if line["fis_quarter_id"] not in rerun_quarters
    ]
    stale_lines += [
        line
        for quarter in rerun_quarters
        for line in make_basket_lines("A B", "A B", quarter=quarter)
    ]
    job(
        spark,
        write_tables(tmp_path, **tables | {"purchase_lines": stale_lines}),
        output_dir,
    )
    untouched_files = {
        file
        for file in list_data_files(output_dir)
        if re.search("=_202[24]", str(file))
    }
    result = job(spark, messy_dir, output_dir, quarters=rerun_quarters)
    assert_results_equal(result, run_reference_sql(messy_dir, job.__name__))
    assert untouched_files and untouched_files < list_data_files(output_dir)


def test_republish_refreshes_only_requested_slices(spark, messy_dir, tmp_path):
    tables = generate_messy_tables()
    early_lines = [
        line for line in tables["purchase_lines"] if line["loaded_ts"] < LAST_FULL_RUN
    ]
    early_dir = write_tables(tmp_path, **tables | {"purchase_lines": early_lines})
    old_rows = get_expected_rows(early_dir)
    new_rows = get_expected_rows(messy_dir)
    requested_slices = [("soda", quarter) for quarter in ("2024Q3", "2024Q4", "2030Q1")]
    expected = [(*row, 0) for row in old_rows if row[1:3] not in requested_slices]
    expected += [(*row, 1) for row in new_rows if row[1:3] in requested_slices]
    assert {row[:-1] for row in expected} not in (set(old_rows), set(new_rows))
    result_df = slice_republish_job(spark, messy_dir)
    assert_results_equal(result_df, spark.createDataFrame(expected, result_df.schema))


@pytest.mark.parametrize(
    "url", [None, "jdbc:derby:memory:staged;create=true"], ids=range(2)
)
def test_republish_handles_failures_retries_and_empty_slices(
    spark, tmp_path, output_dir, monkeypatch, caplog, url
):
    cereal = "KIDS' CEREAL"
    next_day = START + timedelta(days=1)
    lines = [
        make_purchase_line(1, 1, "A", category=name)
        for name in ("soda", "soda ", cereal)
    ]
    lines += [make_purchase_line(1, 1, "A", qty=-1, loaded_ts=next_day)]
    lines += [make_purchase_line(9, 9, "Z", category="unlisted", loaded_ts=next_day)]
    lines += make_basket_lines("A B", "A B", "C", category=cereal, loaded_ts=next_day)
    universe_slices = [(name, "2023Q1") for name in ("soda", "soda ", cereal)]
    input_dir = write_tables(
        tmp_path,
        purchase_lines=lines,
        brand_universe=lines,
        category_universe=records("category_universe", *universe_slices),
    )

    def republish(*slices):
        options = {
            "slices": slices,
            "last_full_run": next_day,
            "database": url and Database(url),
        }
        result_df = slice_republish_job(spark, input_dir, output_dir, **options)
        return rows(result_df.drop("fis_quarter_id", "chi_sq", "chi_sq_pct"))

    def inject_executor_failure(scored, grid):
        return scored.withColumn(
            "chi_sq", raise_error(lit("executor lost")).cast("double")
        )

    request = [
        universe_slices[0],
        universe_slices[2],
        universe_slices[2],
        (None, "2023Q1"),
        ("' OR '1' = '1", "2023Q1"),
    ]
    assert [row[4] for row in republish()] == [1, 1, 1, None, None, None]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(republishing, "with_empty_slices", inject_executor_failure)
        republish(*request)
    assert rows(spark.table("substitution_scores"), "hshd_xy") == [(0,)] * 3
    untouched_files = {
        file
        for file in list_data_files(output_dir)
        if re.search("=_soda /|_weeks/", str(file))
    }

    with caplog.at_level(logging.WARNING):
        actual = republish(*request)
    assert actual == [
        *(("penetration", cereal, brand, None, 4, None, 1) for brand in "ABC"),
        ("penetration", "soda ", "A", None, 1, None, 0),
        ("substitution", cereal, "A", "B", None, 2, 1),
        ("substitution", cereal, "B", "A", None, 2, 1),
        ("substitution", "soda", None, None, None, 0, 1),
        ("substitution", "soda ", None, None, None, 0, 0),
    ]
    assert "4 requested slices are empty" in caplog.text
    assert republish(*request) == actual and untouched_files < list_data_files(
        output_dir
    )


def test_staged_visits_join_avoids_shuffle_and_uses_table_statistics(
    spark, messy_dir, output_dir, configure, on_write
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    repeat.repeat_rate_job(
        spark, messy_dir, output_dir, prefix="b_", column_statistics=True
    )
    plans = on_write(
        lambda df: (physical_plan(df), df._jdf.queryExecution().stringWithStats())
    )
    options = {"prefix": "b_", "staged": True}
    exposed_df = penetration.exposed_households_job(
        spark, messy_dir, output_dir, **options
    )
    assert_results_equal(
        exposed_df, run_reference_sql(messy_dir, "exposed_households_job")
    )

    [(plan, plan_with_stats)] = [
        pair for pair in plans if "b_household_store_weeks" in pair[0]
    ]
    above_scan = plan[: plan.index("b_household_store_weeks")]
    assert "Exchange" not in above_scan[above_scan.rindex("SortMergeJoin") :]
    for name in ("b_household_store_weeks", "b_brand_store_weeks"):
        above_relation = plan_with_stats[: plan_with_stats.index(name)]
        _, join_input, *_ = above_relation[
            above_relation.rindex("Join ") :
        ].splitlines()
        assert "rowCount=" in join_input


def test_run_reuses_stages_until_catalog_table_changes(
    spark, messy_dir, tmp_path, output_dir
):
    lines_df = Inputs(spark, messy_dir).lines().filter("fis_quarter_id = '2023Q1'")
    lines_df.write.saveAsTable("till_lines", path=str(tmp_path / "lines"))
    sources = Sources(
        messy_dir, {"purchase_lines": "SELECT * FROM till_lines WHERE store_id = 1"}
    )

    def run_and_list_files():
        brand_metrics.brand_metrics_run(spark, sources, output_dir, prefix="c_")
        return list_data_files(output_dir)

    initial_files = run_and_list_files()
    assert run_and_list_files() == initial_files
    lines_df.limit(1).write.insertInto("till_lines")
    assert run_and_list_files() > initial_files


def test_stage_reuse_falls_back_to_run_id_without_input_fingerprint(
    spark, messy_dir, output_dir
):
    def run_brand_totals(lines, run_id):
        in_memory_df = table(spark, "purchase_lines", lines)
        inputs = Inputs(spark, Sources(messy_dir, {"purchase_lines": in_memory_df}))
        return rows(
            Stages(inputs, Warehouse(spark, output_dir), run_id).brand_totals(), "brand"
        )

    runs = [("A", None), ("B", None), ("C", "monday"), ("D", "monday")]
    assert [
        run_brand_totals(make_basket_lines(brand), run_id) for brand, run_id in runs
    ] == [[(x,)] for x in "ABCC"]
