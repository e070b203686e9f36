"""Tests for the command-line interface."""

from datetime import datetime, timezone

import pytest

from tests.comparison import rows
from tests.samples import feature, make_soda_lines, table, write_tables
from tillmark import cli
from tillmark.plans.catalog import discover_plans
from tillmark.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_plan():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_plans())


def test_option_types_are_inferred_from_defaults():
    def parse(*args):
        return cli.build_parser().parse_args([*args, "--input", "in"])

    since = parse("late_lines_refresh", "--arrived-since", "2024-01-02").arrived_since
    assert since == datetime(2024, 1, 2, tzinfo=timezone.utc)
    assert parse("sales_weighted_ranking", "--weights", "0.9", "0.1").weights == [
        0.9,
        0.1,
    ]
    assert parse("next_brand_recommendations", "--no-hold-out").hold_out is False
    assert parse("repeat_rate_job", "--quarters", "Q1", "Q2").quarters == ["Q1", "Q2"]
    slices = parse(
        "slice_republish_job", "--slices", "it's", "Q1", "--slices", "b", "Q2"
    ).slices
    assert slices == [["it's", "Q1"], ["b", "Q2"]]


def test_job_publishes_table_with_prefix(spark, tmp_path, output_dir, capsys):
    input_dir = write_tables(tmp_path, purchase_lines=make_soda_lines())
    path_args = ["--input", input_dir, "--output", output_dir]
    assert cli.main(["loyalty_scorecard_job", *path_args, "--prefix", "cli_"]) == 0
    assert spark.table("cli_loyalty_scorecard").count() == 2
    assert "ind_exclusive_share" in capsys.readouterr().out


def test_report_applies_rule_options_and_is_saved_under_plan_name(
    spark, tmp_path, output_dir
):
    brands = [feature(1, numstores=5), feature(2, numstores=6)]
    input_dir = write_tables(tmp_path, brand_features=brands, market_sales=brands)
    cli.main(
        [
            "eligible_brands",
            "--input",
            input_dir,
            "--output",
            output_dir,
            "--min-stores",
            "5",
        ]
    )
    assert rows(Warehouse(spark, output_dir).read("eligible_brands"), "row_id") == [
        (2,)
    ]


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    table(spark, "market_sales", []).drop("brand").write.parquet(
        f"{tmp_path}/market_sales.parquet"
    )
    assert cli.main(["market_totals", "--input", str(tmp_path)]) == 1
    assert "market_sales lacks required column(s): brand" in capsys.readouterr().err
