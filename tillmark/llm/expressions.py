"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillmark.operators.core.grouping import get_shuffle_partitions

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD = rf"[^{WHITESPACE_CHARS}]+"


def sanitize_text(column: str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark would otherwise re-evaluate it for every array element whose lambda references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return struct(
        coalesce(col(id_column).cast("long"), lit(2**63 - 1)).alias("id"),
        xxhash64(id_column, *content_columns).alias("content"),
    )


def compute_salt(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` to a salt below the shuffle partition count, to spread a hot key's rows."""
    return pmod(xxhash64(*columns), lit(get_shuffle_partitions(df)))


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Replicate each group once per value in ``salts``, so ``salt`` can be part of the join key."""
    return groups_df.withColumn("salt", explode("salts")).drop("salts")
