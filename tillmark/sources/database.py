"""Read and write tables in an external database over JDBC."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DecimalType, IntegralType

from tillmark.sources.jdbc import Connection, Dialect
from tillmark.sources.schemas import require_columns
from tillmark.sources.scratch import materialize, scratch_scope

# Maximum decimal precision all common databases support. Above it, some silently reduce the scale.
_PORTABLE_PRECISION = 31
# Maximum string size they can all compare. Longer strings are stored as large objects.
_PORTABLE_TEXT_BYTES = 4000
# Databases limit the length and nesting depth of a predicate.
_SLICES_PER_STATEMENT = 100
_ID_COLUMN_PATTERN = re.compile(r"(.*_f?)?id", re.IGNORECASE)


class ExportError(RuntimeError):
    """Raised when the target table's row count or columns do not match the exported data."""


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings. The URL and properties are omitted from ``repr``.

    Many databases ignore case or trailing spaces in string comparisons. Database predicates are
    therefore only a prefilter: Spark reapplies them, and later string filters are not pushed down.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists in the database."""
        with Dialect(spark, self.url).connect(self.url, self.properties) as connection:
            return connection.has(table)

    def replace(self, table: str, df: DataFrame, **filters: str | None) -> DataFrame:
        """Overwrite a table with ``df`` and ``read`` it back.

        ``df`` is evaluated twice, so it should be materialized. Rows are written to a staging table
        that is swapped in only once complete, so a failed export leaves the existing table intact.
        The same holds if a task is retried after committing, which raises ``ExportError``.
        """
        count, widths = _get_row_count_and_widths(df)
        with self._staged(table, df, count, widths) as (connection, staging_table):
            connection.swap_in(
                staging_table, table, retired=f"{table}_old_{uuid4().hex[:8]}"
            )
        pushdown_filters = {
            name: value for name, value in filters.items() if name in widths
        }
        stored_df = _filter_by_values(
            self.read(df.sparkSession, table, **pushdown_filters), filters
        )
        return stored_df.select(*(col(name).cast(dtype) for name, dtype in df.dtypes))

    @scratch_scope()
    def replace_slices(self, table: str, df: DataFrame, slices: DataFrame) -> None:
        """Overwrite the given slices of a table, clearing any that have no rows in ``df``.

        See ``read_slices`` for the format of ``slices``. New rows are staged, then the delete and
        insert run in one transaction, so a failed export changes nothing. Rows that match a slice
        only under the database's collation, such as by ignoring a trailing space, are fetched first
        and reinserted. The table is rebuilt, preserving its other rows, only if a new string
        exceeds its column width. A missing table is created. Concurrent writers are not supported.
        """
        spark, keys = df.sparkSession, slices.columns
        new_df = df.join(slices, keys, "left_semi").select(*df.columns)
        if not self.has(spark, table):
            self.replace(table, materialize(new_df))
            return
        columns = self._column_names(table, df)
        predicates = [
            f"({' OR '.join(batch)})" for batch in self._statements(table, slices)
        ]

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            typed_df = existing_df.select(
                *(col(name).cast(dtype) for name, dtype in df.dtypes)
            )
            return materialize(
                new_df.unionByName(typed_df.join(slices, keys, "left_anti"))
            )

        merged_df = merge_with_existing(self._read_any(spark, table, predicates, keys))
        count, required_widths = _get_row_count_and_widths(merged_df)
        with Dialect(spark, self.url).connect(self.url, self.properties) as connection:
            declared_widths = connection.text_widths(table)
        widths = {
            name: declared_widths[name.lower()]
            for name in df.columns
            if name.lower() in declared_widths
        }
        if any(
            required_widths.get(name, math.inf) > width
            for name, width in widths.items()
        ):
            self.replace(table, merge_with_existing(self.read(spark, table)))
            return
        with self._staged(table, merged_df, count, widths) as (
            connection,
            staging_table,
        ):
            with connection.transaction():
                for predicate in predicates:
                    connection.delete(table, predicate)
                connection.copy_rows(staging_table, table, columns)

    def read(self, spark: SparkSession, table: str, **filters: str | None) -> DataFrame:
        """Read a table or a parenthesized, aliased subquery, lowercasing its column names.

        The read is partitioned across connections on the integer ID column with the widest range.
        ``filters`` are equality filters on string columns; a value of None disables that filter.
        """
        reader = self._reader(spark).options(**self._id_ranges(spark, table))
        return _filter_by_values(
            _normalize_and_block_pushdown(
                _filter_by_values(reader.load(dbtable=table), filters)
            ),
            filters,
        )

    def read_slices(self, table: str, slices: DataFrame) -> DataFrame:
        """Like ``read``, but fetch only rows that match a row of ``slices`` on all its columns.

        ``slices`` is a dimension of string columns, such as the category-quarters to report. Its
        rows become predicates, with quotes escaped, that are distributed across the connections.
        Duplicate slices and slices containing a null are ignored.
        """
        spark = slices.sparkSession
        batches = self._statements(table, slices)
        predicates = [f"({' OR '.join(batch)})" for batch in batches] or ["1 = 0"]
        jdbc_options = {"predicates": predicates, "properties": dict(self.properties)}
        df = _normalize_and_block_pushdown(
            spark.read.jdbc(self.url, table, **jdbc_options)
        )
        # Several statements may return the same row. Keep it only from the one for its exact slice.
        assignments = [
            (index, *values)
            for index, batch in enumerate(batches)
            for values in chain(*batch.values())
        ]
        assignments_df = spark.createDataFrame(
            assignments, f"_statement int, {slices.schema.toDDL()}"
        )
        tagged_df = df.withColumn("_statement", spark_partition_id())
        join_conditions = [
            tagged_df[name].cast(dtype) == assignments_df[name]
            for name, dtype in assignments_df.dtypes
        ]
        matched_df = tagged_df.join(
            broadcast(assignments_df), join_conditions, "left_semi"
        ).select(*df.columns)
        return matched_df.coalesce(self.connections)

    def _read_any(
        self, spark: SparkSession, table: str, predicates: list[str], keys: list[str]
    ) -> DataFrame:
        """Read rows matching any predicate on ``keys``, once each even if predicates overlap."""
        jdbc_options = {
            "predicates": predicates or ["1 = 0"],
            "properties": dict(self.properties),
        }
        df = _normalize_and_block_pushdown(
            spark.read.jdbc(self.url, table, **jdbc_options)
        )
        tagged_df = df.withColumn("_statement", spark_partition_id())
        fetched_df = materialize(tagged_df.coalesce(self.connections))
        keyed_df = fetched_df.withColumn("_slice", struct(*keys))
        first_statement_df = keyed_df.groupBy("_slice").agg(
            F.min("_statement").alias("_statement")
        )
        return keyed_df.join(
            first_statement_df, first_statement_df.columns, "left_semi"
        ).select(*df.columns)

    def _column_names(self, table: str, df: DataFrame) -> list[str]:
        """Return the table's quoted column names in ``df`` order. The column sets must match."""
        spark = df.sparkSession
        table_cols = {
            name.lower(): name
            for name in self._reader(spark).load(dbtable=table).columns
        }
        if sorted(table_cols) != sorted(map(str.lower, df.columns)):
            raise ExportError(
                f"{table} has the columns {[*table_cols]}, not {df.columns}"
            )
        return [
            Dialect(spark, self.url).name(table_cols[name.lower()])
            for name in df.columns
        ]

    @contextmanager
    def _staged(
        self, table: str, df: DataFrame, count: int, widths: Mapping[str, int]
    ) -> Iterator[tuple[Connection, str]]:
        """Stage ``df``, verify its row count, and yield a connection and the staging table name.

        The staging table is dropped on exit.
        """
        dialect = Dialect(df.sparkSession, self.url)
        staging_table = f"{table}_new_{uuid4().hex[:8]}"
        try:
            self._write(df, staging_table, widths)
            with dialect.connect(self.url, self.properties) as connection:
                if (actual_count := connection.count(staging_table)) != count:
                    raise ExportError(
                        f"sent {count} rows for {table}, but {actual_count} arrived"
                    )
                yield connection, staging_table
        finally:
            with dialect.connect(self.url, self.properties) as connection:
                connection.drop(staging_table)

    def _statements(self, table: str, slices: DataFrame) -> list[dict[str, list]]:
        """Return one batch per SQL statement, mapping each predicate to the slices it covers."""
        spark, keys = slices.sparkSession, slices.columns
        table_df = self._reader(spark).load(dbtable=table)
        require_columns(table_df, keys, table)
        dialect = Dialect(spark, self.url)
        columns = {c.name.lower(): c for c in table_df.schema}
        slices_by_predicate = defaultdict(list)
        for values in sorted(slices.dropna().distinct().collect()):
            comparisons = (
                dialect.may_equal(columns[key], value)
                for key, value in zip(keys, values)
            )
            slices_by_predicate[f"({' AND '.join(comparisons)})"].append(values)
        predicates = list(slices_by_predicate.items())
        num_batches = max(
            self.connections, math.ceil(len(predicates) / _SLICES_PER_STATEMENT)
        )
        return [
            dict(predicates[offset::num_batches])
            for offset in range(min(num_batches, len(predicates)))
        ]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _id_ranges(self, spark: SparkSession, table: str) -> dict[str, object]:
        """Return JDBC partitioning options for the integer ID column with the widest range.

        Partitioning on a measure column would cause skew, as most rows share a few values.
        """
        reader = self._reader(spark)
        dialect = Dialect(spark, self.url)
        id_cols = [
            dialect.name(column.name)
            for column in reader.load(dbtable=table).schema
            if isinstance(column.dataType, IntegralType)
            and _ID_COLUMN_PATTERN.fullmatch(column.name)
        ]
        if not id_cols:
            return {}
        bounds_sql = ", ".join(
            f"MIN({c}) AS low_{n}, MAX({c}) AS high_{n}" for n, c in enumerate(id_cols)
        )
        [bounds_row] = (
            reader.load(dbtable=f"(SELECT {bounds_sql} FROM {table}) spans")
            .fillna(0)
            .collect()
        )
        partition_col, low, high = max(
            zip(id_cols, bounds_row[::2], bounds_row[1::2]),
            key=lambda id_range: id_range[2] - id_range[1],
        )
        bounds = {
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return {"partitionColumn": partition_col, **bounds}

    def _write(self, df: DataFrame, table: str, widths: Mapping[str, int]) -> None:
        decimal_casts = {
            column.name: col(column.name).cast(
                DecimalType(_PORTABLE_PRECISION, dtype.scale)
            )
            for column in df.schema
            if isinstance(dtype := column.dataType, DecimalType)
            and dtype.precision > _PORTABLE_PRECISION
        }
        writer = df.withColumns(decimal_casts).write.option(
            "numPartitions", self.connections
        )
        if widths:
            column_types = ", ".join(
                f"`{name}` VARCHAR({width})" for name, width in widths.items()
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, properties=dict(self.properties))


def _normalize_and_block_pushdown(df: DataFrame) -> DataFrame:
    """Lowercase column names and wrap string columns in a no-op to block predicate pushdown."""
    return df.select(
        *(
            (concat(name, lit("")) if dtype == "string" else col(name)).alias(
                name.lower()
            )
            for name, dtype in df.dtypes
        )
    )


def _filter_by_values(df: DataFrame, filters: Mapping[str, str | None]) -> DataFrame:
    """Keep rows whose columns equal the given values, ignoring filters set to None.

    Uses ``between`` because Spark would optimize away a repeated equality check as redundant.
    """
    for name, value in filters.items():
        df = df if value is None else df.filter(col(name).between(value, value))
    return df


def _get_row_count_and_widths(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the byte widths of string columns that can be ``VARCHAR``.

    Columns containing nulls are excluded, as some databases reject Spark's nulls for that type.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    sizes = (
        coalesce(octet_length(name), lit(_PORTABLE_TEXT_BYTES + 1))
        for name in string_cols
    )
    count, *max_sizes = df.agg(F.count("*"), *map(F.max, sizes)).first()
    widths = {name: size or 1 for name, size in zip(string_cols, max_sizes)}
    return count, {
        name: width for name, width in widths.items() if width <= _PORTABLE_TEXT_BYTES
    }
