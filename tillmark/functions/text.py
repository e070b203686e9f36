"""String expressions for supplier feeds, name matching and partition directory names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    trim,
    when,
)

from tillmark.functions.numeric import as_column

# Matches one CSV field: fully quoted with inner quotes doubled, or without quotes and commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_PARTITION_SAFE_PATTERN = r"\A[ -~]{0,64}\z"

LITERAL_PARTITION_PREFIX = "_"


def split_csv_line(line: Column | str, num_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes.

    Returns null unless the line has exactly ``num_fields`` well-formed fields.
    """
    column = as_column(line)
    record_pattern = r"\A" + ",".join([_CSV_FIELD] * num_fields) + r"\z"
    fields = regexp_extract_all(concat(column, lit(",")), lit(_CSV_FIELD + ","))
    return when(column.rlike(record_pattern), fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field, returning null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def is_plain_number(text: Column | str) -> Column:
    """Check that the text is ASCII digits with an optional minus sign and fractional part."""
    return as_column(text).rlike(_PLAIN_NUMBER)


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, for detecting case and whitespace mismatches."""
    return lower(trim(name))


def encode_partition_value(value: Column | str) -> Column:
    """Encode a value as a unique partition directory name.

    Short printable ASCII values get ``LITERAL_PARTITION_PREFIX``, which distinguishes an empty
    string from null. Other values are hashed because some file systems reject long or non-ASCII
    names, so the original value is also kept in the data files.
    """
    column = as_column(value)
    prefixed = when(
        column.rlike(_PARTITION_SAFE_PATTERN),
        concat(lit(LITERAL_PARTITION_PREFIX), column),
    )
    return coalesce(prefixed, sha2(column, 256), lit("none"))
