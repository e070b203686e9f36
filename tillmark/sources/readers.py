"""Read input tables and validate them against their declared schemas before processing."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources.database import Database
from tillmark.sources.schemas import adapt, conform, get_declared_schema

_QUERY_PATTERN = re.compile(r"\s*(SELECT|WITH)\s", re.IGNORECASE)


@dataclass(frozen=True)
class Sources:
    """Input locations for a job whose inputs are not all files in one folder.

    ``tables`` maps an input to a table name, a query or a DataFrame. Names and queries resolve
    against ``database`` if set, otherwise the catalog. Other inputs are read from ``folder``.
    """

    folder: str | None = None
    tables: Mapping[str, str | DataFrame] = field(default_factory=dict)
    database: Database | None = None

    @classmethod
    def of(cls, input_dir: "str | Sources") -> "Sources":
        """Wrap an input folder path in ``Sources``, or return an existing instance unchanged."""
        return input_dir if isinstance(input_dir, Sources) else cls(input_dir)

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        return replace(self, tables={**self.tables, **tables})

    def catalog_name(self, table: str) -> str | None:
        """Return an input's catalog table name, or ``None`` if it is not a catalog table."""
        source = self.tables.get(table)
        is_table_name = isinstance(source, str) and not _QUERY_PATTERN.match(source)
        return source if is_table_name and self.database is None else None

    def load(
        self, spark: SparkSession, table: str, needed: DataFrame | None = None
    ) -> DataFrame:
        """Load an input without validating or casting it.

        ``needed`` lists the quarters or slices that the caller will keep. It only restricts
        database reads; for other sources, Spark pushes down the caller's own filters.
        """
        source = self.tables.get(table)
        if source is None:
            return spark.read.parquet(get_table_path(self, table))
        if isinstance(source, DataFrame):
            return source
        if self.database is None:
            return (
                read_query(spark, source)
                if _QUERY_PATTERN.match(source)
                else spark.table(source)
            )
        relation = f"({source}) given" if _QUERY_PATTERN.match(source) else source
        if needed is None:
            return self.database.read(spark, relation)
        return self.database.read_slices(relation, needed)


def get_table_path(input_dir: str | Sources, table: str) -> str:
    """Return the path of the Parquet file or folder named after the table."""
    sources = Sources.of(input_dir)
    if sources.folder is None or table in sources.tables:
        raise ValueError(f"an input folder that holds {table} is needed")
    return f"{str(sources.folder).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession,
    input_dir: str | Sources,
    table: str,
    columns: Iterable[str] | None = None,
    strict: bool = False,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Read and validate the given columns (default: all declared) of a table via ``Sources``.

    Unless ``strict``, the types that other warehouses use for IDs and amounts are also accepted.
    """
    raw_df = Sources.of(input_dir).load(spark, table, needed)
    return (conform if strict else adapt)(
        raw_df, get_declared_schema(table, columns), table
    )


def read_query(spark: SparkSession, query: str, **parameters: object) -> DataFrame:
    """Run a SQL query on catalog tables and lowercase the result's column names.

    ``:name`` markers are bound to ``parameters`` as literals, so quotes in them need no escaping.
    """
    result = spark.sql(query, args=parameters)
    return result.toDF(*(name.lower() for name in result.columns))
