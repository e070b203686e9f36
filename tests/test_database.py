"""Tests for JDBC reads and exports, using an embedded in-memory Derby database."""

import pytest

from tests.comparison import (
    assert_results_equal,
    physical_plan,
    rows,
    run_reference_sql,
)
from tests.samples import generate_messy_tables, write_tables
from tillmark.plans import substitution
from tillmark.plans.inputs import Inputs
from tillmark.sources.database import Database, ExportError
from tillmark.sources.jdbc import Connection
from tillmark.sources.readers import Sources

EDGE_CASE_STRINGS = ["a", "a ", "A", "it's", "' OR '1' = '1", "back\\", "", "é"]


@pytest.fixture
def database(request) -> Database:
    return Database(
        f"jdbc:derby:memory:test{abs(hash(request.node.name))};create=true", {}, 3
    )


@pytest.fixture
def predicates(spark, monkeypatch) -> dict[str, list[str]]:
    """Capture the predicates used in the most recent JDBC read of each table."""
    captured = {}
    original_jdbc = type(spark.read).jdbc

    def jdbc_spy(reader, url, table, **options):
        captured[table] = options["predicates"]
        return original_jdbc(reader, url, table, **options)

    monkeypatch.setattr(type(spark.read), "jdbc", jdbc_spy)
    return captured


def list_tables(spark, database: Database) -> list[tuple]:
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    return rows(database.read(spark, subquery))


def test_partitioned_read_pushes_down_filters_and_keeps_exact_comparison(spark):
    database = Database("jdbc:derby:memory:reads;create=true", connections=3)
    names = spark.sql(
        "SELECT id, element_at(array('a', 'a ', 'b'), int(id % 3 + 1)) name FROM range(9)"
    )
    actual = database.replace("names", names, name="a")
    plan = physical_plan(actual)
    assert "LessThanOrEqual(name,a)" in plan and "numPartitions=3" in plan
    assert rows(actual, "id") == [(0,), (3,), (6,)]
    assert database.read(spark, "names").filter("name != 'a'").count() == 6


def test_read_partitions_on_id_column_instead_of_measure(spark, database):
    df = spark.range(90).selectExpr(
        "IF(id = 0, 999, 1) AS qty", "1 AS store_id", "id AS row_id"
    )
    partitions = (
        database.replace("sales", df)
        .selectExpr("spark_partition_id() AS n")
        .groupBy("n")
    )
    assert [size > 20 for _, size in rows(partitions.count())] == [True] * 3


@pytest.mark.parametrize("with_null", [False, True], ids=["varchar", "large object"])
def test_reads_only_requested_slices_without_duplicates(
    spark, database, predicates, with_null
):
    stored = [
        (kind, quarter)
        for kind in EDGE_CASE_STRINGS + [None] * with_null
        for quarter in (1, 2, 3)
    ]
    database.replace("sales", spark.createDataFrame(stored, "Kind string, quarter int"))
    requested = [(kind, "1") for kind in EDGE_CASE_STRINGS]
    requested += [("a", "2"), ("a", "2"), (None, "3"), ("A", "3 OR 1=1")]
    slices = spark.createDataFrame(requested, "kind string, quarter string")
    actual = database.read_slices("sales", slices)
    assert rows(actual) == sorted(
        [(kind, 1) for kind in EDGE_CASE_STRINGS] + [("a", 2)]
    )
    assert len(predicates["sales"]) == 3
    pushdown_query = (
        f"(SELECT * FROM sales WHERE {' OR '.join(predicates['sales'])}) sent"
    )
    assert database.read(spark, pushdown_query).count() == (18 if with_null else 10)
    assert database.read_slices("sales", slices.limit(0)).isEmpty()


def test_job_pushes_down_slice_predicates(spark, database, predicates, tmp_path):
    tables = generate_messy_tables()
    tables["purchase_lines"] = [
        x for x in tables["purchase_lines"] if None not in x.values()
    ]
    tables["category_universe"] = [
        {"category": "KIDS' CEREAL", "fis_quarter_id": "2023Q1"}
    ]
    input_dir = write_tables(tmp_path, **tables)
    database.replace("lines", Inputs(spark, input_dir).lines())
    sources = Sources(input_dir, {"purchase_lines": "lines"}, database)
    pairs = substitution.substitution_scores_job(spark, sources)
    assert_results_equal(pairs, run_reference_sql(input_dir, "substitution_scores_job"))
    [predicate] = predicates["lines"]
    assert (
        predicate
        == """(("category" = 'KIDS'' CEREAL' AND "fis_quarter_id" = '2023Q1'))"""
    )


@pytest.mark.parametrize("fault", ["task", "repeated task", "rename"])
def test_failed_export_preserves_existing_table(spark, database, monkeypatch, fault):
    database.replace("app.totals", spark.range(3))
    new_df = spark.range(9)
    original_write = Database._write
    original_rename = Connection._rename

    def failing_rename(connection, source, target):
        if "_new_" in source:
            raise ExportError("connection lost")
        original_rename(connection, source, target)

    if fault == "task":
        new_df = new_df.selectExpr(
            "IF(id < 8, id, raise_error('connection lost')) AS id"
        )
    elif fault == "repeated task":
        monkeypatch.setattr(
            Database,
            "_write",
            lambda db, df, *args: original_write(db, df.union(df), *args),
        )
    else:
        monkeypatch.setattr(Connection, "_rename", failing_rename)
    with pytest.raises(
        Exception, match="connection lost|sent 9 rows .* but 18 arrived"
    ):
        database.replace("app.totals", new_df)
    assert rows(database.read(spark, "totals")) == [(0,), (1,), (2,)]
    assert list_tables(spark, database) == [("TOTALS",)]
    monkeypatch.undo()
    assert database.replace("app.totals", spark.range(5)).count() == 5
    assert list_tables(spark, database) == [("TOTALS",)]
