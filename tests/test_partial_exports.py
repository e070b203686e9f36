"""Tests for overwriting selected slices of an export, using an in-process database."""

from pathlib import Path
from uuid import uuid4

import pytest

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    rows,
    run_reference_sql,
)
from tests.samples import make_basket_lines, write_tables
from tillmark.plans.publishing import export_sync_job, warehouse_export_job
from tillmark.plans.republishing import slice_republish_job
from tillmark.sources.database import Database, ExportError
from tillmark.sources.jdbc import Connection

SALES = "Kind string, quarter string, units int"
SLICES = "kind string, quarter string"
EDGE_CASE_STRINGS = ["a", "a ", "a  ", "A", "it's", "' OR '1' = '1", "back\\", ""]
EXISTING_ROWS = [
    (kind, quarter, 1) for kind in EDGE_CASE_STRINGS for quarter in ("Q1", "Q1", "Q2")
]


@pytest.fixture
def database() -> Database:
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3)


@pytest.fixture
def sent(monkeypatch) -> list[list[dict]]:
    """Capture the rows of each database write."""
    writes, original_write = [], Database._write

    def record_write(database, df, *args):
        writes.append(df.toArrow().to_pylist())
        original_write(database, df, *args)

    monkeypatch.setattr(Database, "_write", record_write)
    return writes


def overwrite_and_read(
    spark, database: Database, new_rows: list[tuple], slices: list[tuple]
) -> list[tuple]:
    dfs = spark.createDataFrame(new_rows, SALES), spark.createDataFrame(slices, SLICES)
    database.replace_slices("sales", *dfs)
    return rows(database.read(spark, "sales"))


def write_input_batch(input_dir: Path, *households: str) -> str:
    """Write input tables with fixed Q1 data and the given households' baskets in Q2."""
    lines = make_basket_lines("A B", "A B A", "C C") + make_basket_lines(
        *households, quarter="2023Q2"
    )
    tables = dict.fromkeys(
        ["purchase_lines", "brand_universe", "category_universe"], lines
    )
    return write_tables(input_dir, **tables)


def test_overwrites_only_requested_slices_regardless_of_collation(
    spark, database, sent
):
    database.replace("sales", spark.createDataFrame(EXISTING_ROWS, SALES))
    slices = [
        ("a", "Q1"),
        ("a", "Q1"),
        ("a ", "Q1"),
        ("' OR '1' = '1", "Q2"),
        ("new", "Q3"),
    ]
    new_rows = [("a", "Q1", 5), ("a", "Q1", 5), ("new", "Q3", 6)]
    actual = overwrite_and_read(
        spark, database, [*new_rows, ("A", "Q1", 7)], [*slices, (None, "Q2")]
    )
    assert actual == sorted(
        new_rows + [row for row in EXISTING_ROWS if row[:2] not in slices]
    )
    assert sorted(row["Kind"] for row in sent[-1]) == ["a", "a", "a  ", "a  ", "new"]
    assert overwrite_and_read(spark, database, new_rows, []) == actual


@pytest.mark.parametrize("kind", ["back\\", "a name longer than the column"])
@pytest.mark.parametrize(
    "nulls", [[], [(None, "Q1", 1)]], ids=["varchar", "large object"]
)
def test_overwrite_handles_non_comparable_or_oversized_strings(
    spark, database, kind, nulls
):
    database.replace("sales", spark.createDataFrame(EXISTING_ROWS + nulls, SALES))
    unchanged_rows = [row for row in EXISTING_ROWS if row[:2] != (kind, "Q1")]
    actual = overwrite_and_read(spark, database, [(kind, "Q1", 2)], [(kind, "Q1")])
    assert actual == nulls + sorted([(kind, "Q1", 2), *unchanged_rows])


def test_failed_insert_rolls_back_deletes(spark, database, monkeypatch):
    def raise_export_error(*_):
        raise ExportError("connection lost")

    initial_rows = overwrite_and_read(spark, database, EXISTING_ROWS, [("a", "Q1")])
    assert initial_rows == [("a", "Q1", 1)] * 2
    monkeypatch.setattr(Connection, "copy_rows", raise_export_error)
    with pytest.raises(ExportError, match="connection lost"):
        overwrite_and_read(spark, database, [("a", "Q1", 2)], [("a", "Q1")])
    slices_df = spark.createDataFrame([("a", "Q1")], SLICES)
    with pytest.raises(ExportError, match="has the columns"):
        database.replace_slices("sales", slices_df, slices_df)
    assert rows(database.read(spark, "sales")) == initial_rows
    tables_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    assert rows(database.read(spark, tables_query)) == [("SALES",)]


@pytest.mark.parametrize("to_database", [True, False], ids=["database", "catalog"])
def test_export_job_writes_only_requested_quarters(
    spark, database, sent, tmp_path, output_dir, to_database
):
    def export_and_verify(batch_name, households, **options):
        input_dir = write_input_batch(tmp_path / batch_name, *households)
        options |= {"prefix": "part_", "database": database if to_database else None}
        exported_df = warehouse_export_job(spark, input_dir, output_dir, **options)
        assert_results_equal(
            exported_df, run_reference_sql(input_dir, "warehouse_export_job")
        )

    export_and_verify("first", ["A B", "C"])
    q1_files = {file for file in list_data_files(output_dir) if "2023Q1" in str(file)}
    sent.clear()
    export_and_verify("second", ["A B", "A", "B D"], quarters=["2023Q2"])
    written_quarters = {row["fis_quarter_id"] for write in sent for row in write}
    assert written_quarters == ({"2023Q2"} if to_database else set())
    assert q1_files == {
        file for file in list_data_files(output_dir) if "2023Q1" in str(file)
    }


def test_sync_rewrites_only_changed_quarters(
    spark, database, sent, tmp_path, output_dir
):
    def sync_and_get_changes():
        sent.clear()
        report_df = export_sync_job(
            spark, input_dir, output_dir, prefix="sync_", database=database
        )
        return rows(report_df.filter("change != 'unchanged'").drop("table_name"))

    input_dir = write_input_batch(tmp_path / "in", "A B", "C")
    table_name = "sync_penetration_export"
    assert [change for *_, change in sync_and_get_changes()] == ["added"] * 4
    modified_export = (
        database.read(spark, table_name).replace("2023Q2", "1999Q1").toArrow()
    )
    database.replace(table_name, spark.createDataFrame(modified_export))
    assert sync_and_get_changes() == [
        ("1999Q1", 3, 0, "removed"),
        ("2023Q2", 0, 3, "added"),
    ]
    assert [[row["fis_quarter_id"] for row in write] for write in sent] == [
        ["2023Q2"] * 3
    ]
    assert_results_equal(
        database.read(spark, table_name),
        run_reference_sql(input_dir, "exposed_households_job"),
    )
    assert sync_and_get_changes() == [] and sent == []


def test_republished_slices_propagate_to_exports(
    spark, database, sent, tmp_path, output_dir
):
    options = {"prefix": "sliced_", "database": database}
    export_sync_job(
        spark, write_input_batch(tmp_path / "old", "C"), output_dir, **options
    )
    new_input_dir = write_input_batch(tmp_path / "new", "A B", "A B", "D")
    slice_republish_job(
        spark, new_input_dir, output_dir, slices=[("soda", "2023Q2")], **options
    )
    assert {row["fis_quarter_id"] for write in sent[-2:] for row in write} == {"2023Q2"}
    jobs = {
        "penetration": "exposed_households_job",
        "substitution": "substitution_scores_job",
    }
    for name, job in jobs.items():
        assert_results_equal(
            database.read(spark, f"sliced_{name}_export"),
            run_reference_sql(new_input_dir, job),
        )
