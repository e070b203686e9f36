"""Filter expressions that support predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, map(isnotnull, columns))
