"""Parquet tables in the session catalog, which Spark partitions, buckets, prunes and commits."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.functions.text import LITERAL_PARTITION_PREFIX, encode_partition_value
from tillmark.sources.files import Folder

COMPRESSION = "zstd"
COST_BASED_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}

# Full or partial partition specs, each mapping partition columns to their encoded values.
Partitions = Sequence[Mapping[str, str]]


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table: partitioning, bucketing and sort order.

    The table is partitioned by the ``divide_by`` columns. Within each partition, rows may be hashed
    into ``buckets`` files so that downstream joins and aggregations on ``bucket_by`` avoid a
    shuffle. Otherwise, rows are rebalanced by partition into well-sized files, unless ``gathered``
    is false, in which case each task writes its own files. An unpartitioned table may be sorted by
    ``order_by``.
    """

    divide_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    order_by: Sequence[str] = ()
    gathered: bool = True


DEFAULT_LAYOUT = Layout()


class CatalogTable:
    """An external table with the given schema and location.

    Not every value is a valid directory name, so each ``divide_by`` column stays in the data files
    and the table is partitioned by a derived column, ``<name>_folder``.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        layout: Layout = DEFAULT_LAYOUT,
    ):
        self.spark = folder.spark
        self.name = name
        self.folder = folder
        self.layout = layout
        self.schema = StructType(
            [StructField(f.name, f.dataType) for f in schema.toNullable()]
        )
        self._folders = {
            _partition_column_name(c): encode_partition_value(_cast_to_string(c))
            for c in layout.divide_by
        }
        partition_fields = (StructField(name, StringType()) for name in self._folders)
        self._stored_schema = StructType([*self.schema, *partition_fields])

    def is_registered(self) -> bool:
        """Return whether the table is registered in the catalog at this location."""
        exists = self.spark.catalog.tableExists(self.name)
        return exists and self.details().get("location") == self.folder.path

    def register(self) -> None:
        """Register the table at this location.

        An unpartitioned external table with the same schema is altered in place, so it stays
        available.
        """
        if not self._folders and self._can_move():
            self._run(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path",
                path=self.folder.path,
            )
            return
        unregister(self.spark, self.name)
        clauses = (
            f"PARTITIONED BY ({_format_column_list(self._folders)})"
            if self._folders
            else ""
        )
        if self.layout.bucket_by:
            bucket_cols = _format_column_list(self.layout.bucket_by)
            num_buckets = self.layout.buckets
            clauses += f" CLUSTERED BY ({bucket_cols}) INTO {num_buckets:d} BUCKETS"
        self._run(
            f"CREATE TABLE IDENTIFIER(:table) ({self._stored_schema.toDDL()}) USING parquet "
            f"OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic') "
            f"{clauses} LOCATION :path",
            path=self.folder.path,
        )
        if self._folders and self.folder.exists():
            self._run("ALTER TABLE IDENTIFIER(:table) RECOVER PARTITIONS")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite all table data with ``df``. A partitioned table is also registered."""
        if not self._folders:
            sorted_df = (
                df.orderBy(*self.layout.order_by) if self.layout.order_by else df
            )
            sorted_df.write.parquet(
                self.folder.path, "overwrite", compression=COMPRESSION
            )
            return
        if self.folder.exists():
            writer = self._no_rows().withColumns(self._folders).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "static").partitionBy(
                *self._folders
            )
            writer.parquet(self.folder.path)
        self.register()
        self.overwrite(df)

    def overwrite(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

        If ``partitions`` is given, exactly those are overwritten, and any that receive no rows are
        truncated. Spark stages the new files and commits them at the end, so a failed write leaves
        the table unchanged.
        """
        output_df = df.select(*self.schema.names).withColumns(self._folders)
        old_files = set()
        if partitions is not None:
            output_df = output_df.filter(_partition_predicate(partitions))
            old_files = self._file_names(partitions)
        if self.layout.bucket_by:
            output_df = output_df.repartition(
                self.layout.buckets, *self.layout.bucket_by
            )
        elif self.layout.gathered:
            output_df = output_df.hint("rebalance", *self._folders)
        output_df.write.insertInto(self.name, overwrite=True)
        # File names are unique per write, so a partition that still has an old file got no rows.
        if old_files and (stale_files := old_files & self._file_names(partitions)):
            stale_df = self._pruned(partitions).filter(
                col("_metadata.file_name").isin(stale_files)
            )
            for partition in get_partitions(stale_df, self.layout.divide_by):
                self._empty(partition)

    def scan(self, partitions: Partitions | None = None) -> DataFrame:
        """Read all or selected partitions via the catalog, using its bucketing and statistics."""
        return self._pruned(partitions).select(*self.schema.names)

    def read_files(self) -> DataFrame:
        """Read the files independently of the catalog entry. Filters still prune partitions."""
        stored_df = self.spark.read.schema(self._stored_schema).parquet(
            self.folder.path
        )
        if not self._folders:
            return stored_df
        return self.spark.sql(self.pruning_query("{stored}"), stored=stored_df)

    def pruning_query(self, relation: str) -> str:
        """Build SQL that derives string columns from literal partition values to enable pruning."""
        string_cols = [
            c for c in self.layout.divide_by if self.schema[c].dataType == StringType()
        ]
        partition_cols = {
            column: f"`{_partition_column_name(column)}`" for column in string_cols
        }
        select_list = ", ".join(
            (
                f"substr({partition_cols[name]}, 2) AS `{name}`"
                if name in string_cols
                else f"`{name}`"
            )
            for name in self.schema.names
        )
        predicates = [
            f"startswith({column}, '{LITERAL_PARTITION_PREFIX}')"
            for column in partition_cols.values()
        ]
        is_literal = " AND ".join(["true", *predicates])
        return (
            f"SELECT {select_list} FROM {relation} WHERE {is_literal} UNION ALL "
            f"SELECT {_format_column_list(self.schema.names)} FROM {relation} WHERE NOT ({is_literal})"
        )

    def analyze(self, columns: bool = False) -> None:
        """Store the table size, row count and, optionally, column statistics in the catalog."""
        columns_clause = " FOR ALL COLUMNS" if columns else ""
        self._run(
            f"ANALYZE TABLE IDENTIFIER(:table) COMPUTE STATISTICS{columns_clause}"
        )

    def details(self) -> dict:
        """Return the table's catalog metadata, such as ``location`` and ``statistics``."""
        return _describe_table(self.spark, self.name)

    def column_figures(self, column: str) -> dict[str, str | None]:
        """Return a column's catalog statistics, such as ``min`` and ``distinct_count``."""
        stats_df = self._run(f"DESCRIBE EXTENDED IDENTIFIER(:table) `{column}`")
        return {
            stat: None if value == "NULL" else value
            for stat, value in stats_df.collect()
        }

    def _can_move(self) -> bool:
        is_external = _get_table_type(self.spark, self.name) == "EXTERNAL"
        return is_external and self.spark.table(self.name).schema == self.schema

    def _pruned(self, partitions: Partitions | None) -> DataFrame:
        # Streaming queries write through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        table = self.spark.table(self.name)
        return (
            table
            if partitions is None
            else table.filter(_partition_predicate(partitions))
        )

    def _file_names(self, partitions: Partitions) -> set[str]:
        return {
            path.rpartition("/")[2] for path in self._pruned(partitions).inputFiles()
        }

    def _empty(self, partition: Mapping[str, str]) -> None:
        values = {
            f"value_{index}": value for index, value in enumerate(partition.values())
        }
        spec = ", ".join(
            f"`{_partition_column_name(c)}` = :{name}"
            for c, name in zip(partition, values)
        )
        statement = (
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({spec}) TABLE {{nothing}}"
        )
        self.spark.sql(
            statement, {"table": self.name, **values}, nothing=self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_cols)

    def _run(self, statement: str, **values: str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.name, **values})


def get_partitions(df: DataFrame, columns: Sequence[str]) -> Partitions:
    """Collect one partition spec for each distinct combination of ``columns`` in ``df``."""
    encoded_cols = [
        encode_partition_value(_cast_to_string(column)).alias(column)
        for column in columns
    ]
    return [
        row.asDict()
        for row in df.select(*columns).distinct().select(encoded_cols).collect()
    ]


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Register a query as a view. An existing view is altered in place, so it stays available."""
    if _get_table_type(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        unregister(spark, name)
        spark.sql(f"CREATE VIEW {name} AS {query}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog if it exists."""
    if table_type := _get_table_type(spark, name):
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER(:name)",
            {"name": name},
        )


def cost_based_planning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable cost-based optimization without overriding explicit session settings."""
    return _with_default_conf(spark, COST_BASED_SETTINGS)


def unsorted_writes(
    spark: SparkSession, max_writers: int = 32
) -> AbstractContextManager[None]:
    """Temporarily allow ``max_writers`` concurrent file writers per task before it has to sort."""
    return _with_default_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _partition_predicate(partitions: Partitions) -> Column:
    """Build a predicate that matches exactly the given partitions.

    Per-column filters can be pushed down to the metastore; the full-path filter then excludes
    combinations that were not requested.
    """
    if not partitions:
        return lit(False)
    columns = list(partitions[0])
    column_filters = [
        col(_partition_column_name(c)).isin({spec[c] for spec in partitions})
        for c in columns
    ]
    paths = {"\n".join(spec[c] for c in columns) for spec in partitions}
    return reduce(
        and_,
        column_filters,
        concat_ws("\n", *map(_partition_column_name, columns)).isin(paths),
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        _describe_table(spark, name)["type"]
        if spark.catalog.tableExists(name)
        else None
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    metadata_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    return json.loads(metadata_df.collect()[0][0])


def _partition_column_name(column: str) -> str:
    return f"{column}_folder"


def _cast_to_string(column: str) -> Column:
    return col(column).cast("string")


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
