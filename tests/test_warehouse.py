"""Tests for publishing full tables and overwriting individual partitions."""

import os
import re
from pathlib import Path

import pytest

from tests.comparison import list_data_files, rows
from tillmark.sources.catalog import DEFAULT_LAYOUT, Layout, cost_based_planning
from tillmark.sources.files import Folder
from tillmark.sources.readers import read_query
from tillmark.sources.warehouse import Warehouse, read_published

BY_QUARTER = Layout(["quarter"])
BY_SLICE = Layout(["quarter", "kind"])
BUCKETED_LAYOUT = Layout(["quarter"], ["amount"], 2)


def make_amounts_df(spark, *values: str):
    """Build a (quarter, kind, amount) DataFrame from rows written as SQL literals."""
    return spark.sql(
        f"FROM VALUES ({'), ('.join(values)}) AS given(quarter, kind, amount)"
    )


def test_published_tables_can_be_queried_analyzed_and_dropped(spark, output_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS sales")
    warehouse = Warehouse(spark, output_dir, "sales.weekly_", column_statistics=True)
    warehouse.replace(
        "names", spark.sql("SELECT explode(array('it\\'s', 'other')) AS Name")
    )
    result_df = read_query(
        spark, "SELECT * FROM sales.weekly_names WHERE name = :name", name="it's"
    )
    assert result_df.columns == ["name"] and rows(result_df) == [("it's",)]
    assert ("distinct_count", "2") in rows(
        spark.sql("DESCRIBE EXTENDED sales.weekly_names Name")
    )
    for _ in range(2):
        warehouse.drop("names")
    assert not spark.catalog.tableExists("sales.weekly_names")
    with pytest.raises(FileNotFoundError):
        warehouse.read("names")
    warehouse.replace("names", spark.range(3))
    assert warehouse.read("names").count() == 3


def test_failed_replace_preserves_published_table(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    for row_count in (1, 2, 3):
        warehouse.replace("survivor", spark.range(row_count))
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace(
                "survivor",
                spark.range(9).filter("id < 8 OR raise_error('disk full') IS NULL"),
            )
        assert (
            warehouse.read("survivor").count()
            == spark.table("survivor").count()
            == row_count
        )


def test_arbitrary_partition_values_round_trip_and_support_pruning(spark, output_dir):
    values = [
        "2023_Q1",
        "2023_Q2",
        "2023 Q3",
        "007",
        "",
        " ",
        None,
        "a/b=%20:",
        "é",
        "L" * 300,
    ]
    values.append("__HIVE_DEFAULT_PARTITION__")
    input_df = spark.createDataFrame(
        [(value, 1) for value in values], "quarter string, amount int"
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("divided", input_df)
    published_df = warehouse.replace("divided", input_df, BY_QUARTER)
    assert len(list(Path(output_dir).glob("divided/*/quarter_folder=*"))) == len(values)
    for df in (published_df, spark.table("divided")):
        assert rows(df) == rows(input_df)
        filtered_df = df.filter("quarter IN ('2023 Q3', '')")
        assert rows(filtered_df) == [("", 1), ("2023 Q3", 1)]
        plan = spark._jvm.PythonSQLUtils.explainString(
            filtered_df._jdf.queryExecution(), "formatted"
        )
        assert re.search(r"PartitionFilters: .*2023 Q3", plan)
    warehouse.drop("divided")
    assert not any(map(spark.catalog.tableExists, ("divided", "divided_copy_b")))


@pytest.mark.parametrize("name", ["", "..", "../input", "a b", "x;y"])
def test_replace_rejects_unsafe_table_names(spark, output_dir, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        Warehouse(spark, output_dir).replace(name, spark.range(1))


def test_relative_output_dir_resolves_against_working_directory(spark, tmp_path):
    Warehouse(spark, os.path.relpath(tmp_path / "out")).replace("ids", spark.range(2))
    assert read_published(Folder(spark, tmp_path / "out/ids")).count() == 2


def test_warehouse_drops_only_its_own_tables(spark, tmp_path):
    warehouse, other_warehouse = (
        Warehouse(spark, tmp_path / name) for name in ("my output", "elsewhere")
    )
    warehouse.replace("namesake", spark.range(2))
    other_warehouse.drop("namesake")
    assert spark.catalog.tableExists("namesake")
    warehouse.drop("namesake")
    assert not spark.catalog.tableExists("namesake")


def test_read_rejects_partially_written_table(spark, output_dir):
    Path(output_dir, "rates").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, output_dir).read("rates")


@pytest.mark.parametrize(
    "layout", [BY_QUARTER, BY_SLICE, BUCKETED_LAYOUT], ids=range(3)
)
def test_partition_overwrite_preserves_files_of_other_quarters(
    spark, output_dir, layout
):
    warehouse = Warehouse(spark, output_dir)
    old_df = make_amounts_df(
        spark, "'Q1', 'a', 1", "'Q2', 'a', 2", "'Q2', 'b', 3", "'it\\'s', 'a', 4"
    )
    warehouse.replace_once("partly", "stamp", lambda: old_df, layout)
    untouched_files = {
        file for file in list_data_files(output_dir) if "=_Q1" in str(file)
    }
    quarters_df = spark.sql(
        "SELECT explode(array('Q2', 'it\\'s', 'é', 'absent')) AS quarter"
    )
    new_df = make_amounts_df(
        spark, "'Q2', 'a', 5", "'é', 'a', 6", "'Q1', 'not asked for', 7"
    )

    with pytest.raises(Exception, match="disk full"):
        failing_df = new_df.repartition(2).filter(
            "amount < 6 OR raise_error('disk full') IS NULL"
        )
        warehouse.replace("partly", failing_df, layout, quarters_df)
    assert rows(spark.table("partly")) == rows(old_df)
    for _ in range(2):
        published_df = warehouse.replace("partly", new_df, layout, quarters_df)
        expected = [("Q1", "a", 1), ("Q2", "a", 5), ("é", "a", 6)]
        assert rows(published_df) == rows(spark.table("partly")) == expected
    assert (
        untouched_files
        and untouched_files <= list_data_files(output_dir)
        and warehouse.row_count("partly") == 3
    )
    assert rows(
        warehouse.replace_once("partly", "stamp", lambda: old_df, layout)
    ) == rows(old_df)


def test_table_is_repartitioned_on_first_finer_grained_overwrite(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(
        "finer", make_amounts_df(spark, "'Q1', 'a', 1", "'Q1', NULL, 2"), BY_QUARTER
    )
    for amount in (3, 4):
        files_before = list_data_files(output_dir)
        new_df = make_amounts_df(spark, f"'Q1', 'a', {amount}")
        warehouse.replace("finer", new_df, BY_SLICE, new_df.drop("amount"))
        assert rows(spark.table("finer")) == [("Q1", None, 2), ("Q1", "a", amount)]
    assert len(list_data_files(output_dir) ^ files_before) == 2


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, BUCKETED_LAYOUT], ids=range(2))
def test_replace_keeps_table_registered_and_leaves_no_stale_rows(
    spark, output_dir, monkeypatch, layout
):
    warehouse = Warehouse(spark, output_dir)
    original_sql = spark.sql
    warehouse.replace("steady", make_amounts_df(spark, "'Q0', 'a', 0"), layout)

    def run_sql_with_existence_check(*args, **values):
        assert spark.catalog.tableExists("steady")
        return original_sql(*args, **values)

    monkeypatch.setattr(spark, "sql", run_sql_with_existence_check)
    for quarter in (1, 2):
        warehouse.replace(
            "steady", make_amounts_df(spark, f"'Q{quarter}', 'a', 0"), layout
        )
        assert rows(spark.table("steady")) == [(f"Q{quarter}", "a", 0)]


def test_scan_reregisters_missing_table_and_prunes_partitions(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    input_df = make_amounts_df(spark, "'Q1', 'a', 1", "'Q1', 'b', 2", "'Q2', 'a', 3")
    warehouse.replace("forgotten", input_df, BUCKETED_LAYOUT)
    spark.sql("DROP VIEW forgotten")
    spark.sql("DROP TABLE forgotten_copy_a")
    filtered_df = warehouse.scan(
        "forgotten", input_df.filter("amount = 1").drop("amount")
    )
    assert rows(filtered_df) == [("Q1", "a", 1)] and all(
        "=_Q1" in file for file in filtered_df.inputFiles()
    )
    assert warehouse.stored("forgotten").details()["bucket_columns"] == ["amount"]


def test_cost_based_planning_respects_explicit_session_settings(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.cbo.enabled")
    session.conf.set("spark.sql.cbo.joinReorder.enabled", False)
    with cost_based_planning(session):
        assert session.conf.get("spark.sql.cbo.enabled") == "true"
        assert session.conf.get("spark.sql.cbo.joinReorder.enabled") == "false"
    assert session.conf.get("spark.sql.cbo.enabled") == "false"
