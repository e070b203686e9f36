"""Tests for readers, CSV files, fingerprints and scratch storage."""

import csv
import math
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparison import list_data_files, rows
from tests.samples import BRANDS, records, table
from tillmark.sources import scratch
from tillmark.sources.csv_files import (
    read_csv,
    write_csv,
    write_csv_report,
    write_csv_reports,
)
from tillmark.sources.files import Folder
from tillmark.sources.fingerprints import compute_fingerprint
from tillmark.sources.schemas import SchemaError, adapt, conform, get_declared_schema
from tillmark.sources.scratch import materialize, scratch_scope, get_shared_folder

SPEND_AND_QUANTITY_SCHEMA = get_declared_schema(
    "purchase_lines", ["net_spend_amt", "item_qty"]
)


def test_conform_widens_types_and_ignores_column_case(spark):
    conformed_df = conform(
        spark.sql("SELECT 2 AS ITEM_QTY, 1.25 AS Net_Spend_Amt"),
        SPEND_AND_QUANTITY_SCHEMA,
        "t",
    )
    assert conformed_df.dtypes == [
        ("net_spend_amt", "decimal(18,4)"),
        ("item_qty", "bigint"),
    ]


def test_schema_error_lists_columns_with_type_mismatches(spark):
    with pytest.raises(
        SchemaError, match="net_spend_amt is double.*item_qty is string"
    ):
        conform(
            spark.sql("SELECT 1D AS net_spend_amt, '2' AS item_qty"),
            SPEND_AND_QUANTITY_SCHEMA,
            "t",
        )


def test_adapt_accepts_string_ids_and_double_amounts(spark):
    input_df = spark.sql(
        "SELECT 'h1' AS HSHD_ID, 20231 AS fis_quarter_id, 2BD AS item_qty, "
        "explode(array(0.30000000000000004D, double('nan'))) AS net_spend_amt"
    )
    adapted_df = adapt(
        input_df,
        get_declared_schema("purchase_lines", map(str.lower, input_df.columns)),
        "t",
    )
    assert rows(adapted_df) == [
        ("h1", "20231", 2, None),
        ("h1", "20231", 2, Decimal("0.3")),
    ]


def test_read_csv_rejects_missing_columns_and_malformed_values(spark, tmp_path):
    path = tmp_path / "market.csv"
    path.write_text("brand,total_us_sales\nA,plenty\n")
    with pytest.raises(SchemaError, match="channel"):
        read_csv(spark, str(path), "market_sales")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(
            spark, str(path), "market_sales", ["brand", "total_us_sales"]
        ).collect()


@pytest.mark.parametrize("writer", ["spark", "\n", "\r\n"])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, writer):
    strings = [*BRANDS, None, " a ", "\t", "#", "\\", '\\"', '"', '""', ","]
    strings += ["a\nb", "\r", "c\r\n\nd\n"]
    amounts = [1e-300, -0.1, None, math.inf, -math.inf, 1e8]
    brands = (
        [text and text.rstrip("\r\0") for text in strings]
        if writer == "\r\n"
        else strings
    )
    sales = [*zip(brands, strings, amounts * 9), *[(None, None, None)] * 2]
    input_df = table(spark, "market_sales", records("market_sales", *sales))
    if writer == "spark":
        write_csv(input_df, Folder(spark, tmp_path))
    else:
        with (tmp_path / "market.csv").open("w", newline="", encoding="utf-8") as file:
            csv_writer = csv.writer(
                file, quoting=csv.QUOTE_NOTNULL, lineterminator=writer
            )
            csv_writer.writerows(row[::-1] for row in [input_df.columns, *sales])
    assert rows(read_csv(spark, str(tmp_path), "market_sales")) == rows(input_df)


def test_per_group_reports_replace_all_previous_reports(spark, tmp_path):
    for names in (["old", "a/b"], ["a/b", "é", ""]):
        reports_df = spark.createDataFrame(
            [(x, n) for x in names for n in (1, 2)], ["name", "n"]
        )
        write_csv_reports(reports_df, Folder(spark, tmp_path), "name")
    actual = [
        sorted(csv.reader(file.read_text().splitlines()))
        for file in list_data_files(tmp_path)
    ]
    assert sorted(actual) == sorted(
        sorted([["name", "n"], [x, "1"], [x, "2"]]) for x in names
    )


def test_fingerprint_tracks_underlying_files_and_query(spark, tmp_path):
    source_df = spark.range(4).selectExpr("id", "'a/b}' AS kind")
    source_df.write.saveAsTable(
        "stamped", partitionBy="kind", path=f"{tmp_path}/odd folder 100%"
    )

    def fingerprint_view(condition):
        spark.sql(
            f"CREATE OR REPLACE VIEW stamped_view AS SELECT * FROM stamped WHERE {condition}"
        )
        return compute_fingerprint(spark.table("stamped_view"))

    baseline = fingerprint_view("kind != '#1'")
    assert baseline == compute_fingerprint(spark.newSession().table("stamped_view"))
    other_fingerprints = [
        fingerprint_view("kind != '#2'"),
        fingerprint_view("id < (SELECT max(id) FROM stamped)"),
    ]
    assert baseline == fingerprint_view("kind != '#1'")
    spark.sql("INSERT INTO stamped VALUES (9, 'c')")
    assert (
        len({baseline, *other_fingerprints, fingerprint_view("kind != '#1'")} - {None})
        == 4
    )
    assert fingerprint_view("rand() < 0.5") is None
    assert fingerprint_view("id < (SELECT max(id) FROM range(3))") is None


def test_csv_report_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_csv_report(spark.range(1), Folder(spark, tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def list_scratch_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*/*"))

    outer_df = materialize(spark.range(3))
    tables_before = list_scratch_tables()
    with pytest.raises(ZeroDivisionError), scratch_scope():
        materialize(spark.range(3))
        assert len(list_scratch_tables() - tables_before) == 1
        raise ZeroDivisionError
    assert list_scratch_tables() == tables_before and outer_df.count() == 3


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = scratch.RollingCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    first_files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    second_df = checkpoint.advance(first_df.selectExpr("id + 1 AS id"))
    assert rows(second_df) == [(1,), (2,), (3,)] and not any(
        map(Path.exists, first_files)
    )


@pytest.fixture
def no_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.checkpoint.dir.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


def test_cluster_requires_checkpoint_dir(spark, no_shared_folder):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_scratch_storage_falls_back_to_output_dir(spark, output_dir, no_shared_folder):
    @scratch.clears_scratch
    def job(spark, input_dir, output_dir):
        return materialize(spark.range(1)).inputFiles()

    assert all(
        f"{output_dir}/scratch-" in file for file in job(spark, "unused", output_dir)
    )
    assert not list(Path(output_dir).iterdir())
