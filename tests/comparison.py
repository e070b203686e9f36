"""Helpers for comparing results regardless of row order and running reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.plans.sql import build_sql_query
from tillmark.sources.schemas import TABLE_SCHEMAS


def run_reference_sql(input_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(build_sql_query(query_name)).to_arrow_table()


def run_reference_sql_as_pandas(input_dir: str, query_name: str) -> pd.DataFrame:
    """Return the result of ``run_reference_sql`` as a pandas DataFrame."""
    return _arrow_to_pandas(run_reference_sql(input_dir, query_name))


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return _arrow_to_pandas(df.toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the Spark part files under a directory. File names are unique to each write."""
    return set(Path(directory).rglob("part-*"))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    n_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    left = _to_sorted_table(actual)
    right = _to_sorted_table(expected)
    assert _get_column_types(left) == _get_column_types(right)
    assert left.num_rows == right.num_rows
    for name, actual_col, expected_col in zip(
        left.column_names, left.columns, right.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name


def _arrow_to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert with Arrow-backed strings, as pandas truncates its own at a NUL when grouping."""
    return table.to_pandas(types_mapper={pa.string(): pd.StringDtype("pyarrow")}.get)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
