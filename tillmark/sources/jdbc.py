"""JDBC helpers that Spark's reader and writer lack: predicate building and atomic table changes.

SQL is generated by Spark's JDBC dialect for the URL.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import NumericType, StringType, StructField

_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,18}")
# Some databases treat a backslash as an escape, and some terminate a statement at a NUL.
_UNSAFE_CHAR_PATTERN = re.compile(r"[\\\x00]")


class Dialect:
    """Database-specific SQL syntax for identifiers, literals and table renames."""

    def __init__(self, spark: SparkSession, url: str):
        self._spark = spark
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def name(self, column: str) -> str:
        """Return the column name as a quoted identifier."""
        return self._dialect.quoteIdentifier(column)

    def may_equal(self, column: StructField, value: str) -> str:
        """Build a predicate matching at least the rows whose column, as a string, is ``value``."""
        name = self.name(column.name)
        if isinstance(column.dataType, NumericType):
            return f"{name} = {value}" if _INTEGER_PATTERN.fullmatch(value) else "1 = 0"
        is_large_object = "LOB" in column.metadata.get("jdbcClientType", "").upper()
        if (
            column.dataType != StringType()
            or is_large_object
            or _UNSAFE_CHAR_PATTERN.search(value)
        ):
            return "1 = 1"
        return f"{name} = {self._dialect.compileValue(value)}"

    @contextmanager
    def connect(
        self, url: str, properties: Mapping[str, str]
    ) -> Iterator["Connection"]:
        """Open a connection on the driver with the connection factory that Spark tasks use."""
        jvm = self._spark._jvm
        options = jvm.PythonUtils.toScalaMap(dict(properties))
        package = jvm.org.apache.spark.sql.execution.datasources.jdbc
        factory = self._dialect.createConnectionFactory(
            package.JDBCOptions(url, "none", options)
        )
        with closing(factory.apply(-1)) as connection:
            yield Connection(self._spark, self._dialect, connection)


class Connection:
    """Table operations over a JDBC connection. Table names are given as they appear in SQL."""

    def __init__(
        self, spark: SparkSession, dialect: JavaObject, connection: JavaObject
    ):
        self._spark = spark
        self._dialect = dialect
        self._connection = connection

    def has(self, table: str) -> bool:
        """Return whether a table exists and is readable."""
        try:
            self._execute(self._dialect.getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def text_widths(self, table: str) -> dict[str, int]:
        """Return the declared length of each ``VARCHAR`` column, keyed by lowercase name."""
        varchar = self._spark._jvm.java.sql.Types.VARCHAR
        with closing(self._connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                self._dialect.getSchemaQuery(table)
            ).getMetaData()
            return {
                metadata.getColumnName(index).lower(): metadata.getPrecision(index)
                for index in range(1, metadata.getColumnCount() + 1)
                if metadata.getColumnType(index) == varchar
            }

    def delete(self, table: str, condition: str) -> None:
        """Delete the rows that match a condition."""
        self._execute(f"DELETE FROM {table} WHERE {condition}")

    def copy_rows(self, source: str, table: str, columns: Sequence[str]) -> None:
        """Insert all rows of ``source`` into ``table``, mapped by position to quoted ``columns``."""
        self._execute(
            f"INSERT INTO {table} ({', '.join(columns)}) SELECT * FROM {source}"
        )

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""
        if self.has(table):
            self._execute(self._dialect.dropTable(table))

    def swap_in(self, staging_table: str, table: str, retired: str) -> None:
        """Replace ``table`` with a staging table. The old one is renamed ``retired``, then dropped.

        Both renames run in one transaction. On databases that auto-commit DDL, the old table is
        restored if the second rename fails.
        """
        renames = [(table, retired)] * self.has(table) + [(staging_table, table)]
        try:
            with self.transaction():
                for old, new in renames:
                    self._rename(old, new)
        finally:
            if not self.has(table) and self.has(retired):
                self._rename(retired, table)
        self.drop(retired)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run a block in a transaction: commit on success, roll back if it raises."""
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def _rename(self, old: str, new: str) -> None:
        self._execute(
            self._dialect.renameTable(self._identifier(old), self._identifier(new))
        )

    def _identifier(self, table: str) -> JavaObject:
        """Build an identifier in the case the database stores, as the dialect quotes each part."""
        metadata = self._connection.getMetaData()
        jvm = self._spark._jvm
        if metadata.storesUpperCaseIdentifiers():
            table = table.upper()
        elif metadata.storesLowerCaseIdentifiers():
            table = table.lower()
        *qualifiers, name = table.split(".")
        namespace = self._spark.sparkContext._gateway.new_array(
            jvm.String, len(qualifiers)
        )
        for index, qualifier in enumerate(qualifiers):
            namespace[index] = qualifier
        return jvm.org.apache.spark.sql.connector.catalog.Identifier.of(namespace, name)

    def _execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)
