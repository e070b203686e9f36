"""Change detection for input partitions, based on content digests.

A fingerprint only shows that an input's files changed. A digest identifies which partitions have
different rows, whether the source is files, a table or a database, and also detects in-place
updates and deletes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, xxhash64

from tillmark.functions.numeric import zero_if_null
from tillmark.functions.predicates import all_not_null

INPUT = "input_name"
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNFINISHED, UNCHANGED = "unfinished", "unchanged"


def compute_content_digests(
    inputs: Mapping[str, DataFrame], partition_cols: Sequence[str]
) -> DataFrame:
    """Return ``(*partition_cols, input_name, row_count, digest)`` per input and partition.

    Rows with null keys are excluded. The digest is the sum of the 64-bit row hashes, so it is
    order-independent and sensitive to duplicates. It is partially aggregated within each task,
    which avoids shuffling input rows.
    """

    def compute_input_digests(name: str, df: DataFrame) -> DataFrame:
        columns = sorted(df.columns)
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
        grouped = df.filter(all_not_null(*partition_cols)).groupBy(
            *partition_cols, lit(name).alias(INPUT)
        )
        return grouped.agg(
            count("*").alias("row_count"), F.sum(row_hash).alias("digest")
        )

    return reduce(
        DataFrame.unionByName, (compute_input_digests(*item) for item in inputs.items())
    )


def compare_digests(
    current_df: DataFrame, previous_df: DataFrame | None, partition_cols: Sequence[str]
) -> DataFrame:
    """Compare current and previous digests for every partition present in either.

    Returns ``(*partition_cols, input_name, known_rows, current_rows, change)``.
    """
    join_keys = [*partition_cols, INPUT]
    state = struct("row_count", "digest")
    old, new = col("old"), col("new")
    previous_df = current_df.limit(0) if previous_df is None else previous_df
    joined_df = previous_df.select(*join_keys, state.alias("old")).join(
        current_df.select(*join_keys, state.alias("new")), join_keys, "full"
    )
    change_type = (
        when(old.isNull(), ADDED)
        .when(old.digest.isNull(), UNFINISHED)
        .when(new.isNull(), REMOVED)
        .when(old != new, CHANGED)
        .otherwise(UNCHANGED)
    )
    return joined_df.select(
        *join_keys,
        zero_if_null(old.row_count).alias("known_rows"),
        zero_if_null(new.row_count).alias("current_rows"),
        change_type.alias("change"),
    )


def invalidate_changed_digests(
    current_df: DataFrame, changes_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the digests to store during a rebuild, set to null for changed partitions.

    A null digest never matches, so an interrupted rebuild is retried even if the input has since
    been reverted.
    """
    digest = when(col("change") == UNCHANGED, col("digest")).alias("digest")
    joined_df = changes_df.join(current_df, [*partition_cols, INPUT], "left")
    return joined_df.select(
        *partition_cols, INPUT, col("known_rows").alias("row_count"), digest
    )
