"""Read and write CSV files with headers. Arbitrary string values round-trip unchanged."""

import re
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField

from tillmark.functions.text import encode_partition_value
from tillmark.sources.files import Folder
from tillmark.sources.schemas import get_declared_schema, require_columns

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_REPORT_COLUMN = "report"
_OUTPUT_FILE_PATTERN = re.compile(
    rf"part-.*\.csv|{_REPORT_COLUMN}=.*|_SUCCESS|_temporary"
)


def read_csv(
    spark: SparkSession, path: str, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read CSV files with identical headers using a table's declared schema.

    Columns are matched by name, ignoring order and case. An empty field is null, and a quoted empty
    field is an empty string. A value that cannot be cast fails the read instead of becoming null.
    Line breaks in quoted fields are preserved, so files are not splittable; supply multiple files
    for parallelism. With CRLF line endings only, a trailing CR or NUL in the last field is lost.
    """
    schema = get_declared_schema(table, columns)
    # Spark only distinguishes empty strings from null if nullValue is a sentinel no field contains.
    # It would also convert a quoted CRLF to LF if it treated CRLF as the line separator.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid4().hex, lineSep="\n", multiLine=True
    )
    raw_df = reader.csv(path, mode="FAILFAST", enforceSchema=False)
    header = spark.read.text(path, lineSep="\n").first()
    if header and header.value.endswith("\r"):
        raw_df = raw_df.toDF(*(name.removesuffix("\r") for name in raw_df.columns))
        last_col = raw_df[len(raw_df.columns) - 1]
        stripped_col = when(last_col != "\r", regexp_replace(last_col, r"\r\z", ""))
        raw_df = raw_df.withColumn(raw_df.columns[-1], stripped_col)
    require_columns(raw_df, schema.names, table)
    return raw_df.select(
        *(_cast_or_raise(col(field.name), field).alias(field.name) for field in schema)
    )


def write_csv(df: DataFrame, folder: Folder) -> str:
    """Overwrite ``folder`` with one CSV file per DataFrame partition and return its path."""
    _write(df, folder)
    return folder.path


def write_csv_report(report: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite a small, fixed-size report as a single CSV file and read it back."""
    _write(report.repartition(1), folder)
    return folder.spark.read.options(**_CSV_OPTIONS).csv(folder.path, report.schema)


def write_csv_reports(reports: DataFrame, folder: Folder, partition_col: str) -> None:
    """Overwrite ``folder`` with one CSV file per ``partition_col`` value, in ``report=<value>``.

    All existing reports are deleted, including those for values that are no longer present.
    """
    _write(
        reports.withColumn(
            _REPORT_COLUMN, encode_partition_value(partition_col)
        ).repartition(_REPORT_COLUMN),
        folder,
        _REPORT_COLUMN,
    )


def _write(df: DataFrame, folder: Folder, *partition_cols: str) -> None:
    """Overwrite ``folder`` with CSV, raising if it has unrelated files that Spark would delete."""
    if not all(map(_OUTPUT_FILE_PATTERN.fullmatch, folder.children())):
        raise FileExistsError(f"{folder.path} holds files that are not a report")
    writer = df.write.options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    ).partitionBy(partition_cols)
    writer.csv(folder.path, mode="overwrite")


def _cast_or_raise(raw_col: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return raw_col
    error_prefix = (
        f"MALFORMED_RECORD: {field.name} must be {field.dataType.simpleString()}, not "
    )
    cast_error = raise_error(concat(lit(error_prefix), raw_col))
    return when(raw_col != "", coalesce(raw_col.try_cast(field.dataType), cast_error))
