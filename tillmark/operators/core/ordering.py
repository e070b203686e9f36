"""Exact row numbers and ranks within groups of any size, using one distributed sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dense_rank,
    desc,
    from_json,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillmark.operators.core.grouping import join_group_values
from tillmark.sources.scratch import materialize

_RANGE, _SEQUENCE = "_range", "_sequence"


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    position: str = "position",
    size_col: str = "group_size",
) -> DataFrame:
    """Add each row's 1-based position within its ``by`` group, and the size of that group.

    ``row_number`` would sort each group in a single task. Instead, rows are range-partitioned and
    sorted, and a row's position is its position within the partition plus its group's row count in
    earlier partitions. ``order`` should end in a unique column so that ties can span partitions.
    The sorted rows are materialized, so task retries cannot renumber them.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order])
    counts = sorted_df.groupBy(_RANGE, *by).agg(
        F.count("*").alias("_rows"), F.max(_SEQUENCE).alias("_last")
    )
    if by:
        window = Window.partitionBy(*by)
        offset = (F.sum("_rows").over(window.orderBy(_RANGE)) - col("_last")).alias(
            "_offset"
        )
        offsets = counts.select(
            _RANGE, *by, offset, F.sum("_rows").over(window).alias(size_col)
        )
        offset_df = join_group_values(sorted_df, materialize(offsets), [_RANGE, *by])
    else:
        offsets, total = _range_offsets(counts)
        offset_df = sorted_df.withColumns(
            {"_offset": offsets[col(_RANGE)], size_col: total}
        )
    return offset_df.select(
        *df.columns, (col(_SEQUENCE) + col("_offset")).alias(position), size_col
    )


def with_dense_rank(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    rank_col: str,
    unique: Sequence[str] = (),
) -> DataFrame:
    """Add the descending dense rank of ``value`` within each ``by`` group.

    One sort range-partitions the rows, and the ``unique`` columns let ties span partitions. A row's
    rank is its partition-local rank plus the number of distinct values that end in earlier
    partitions.
    """
    descending = desc("_value")
    window = Window.partitionBy(*by).orderBy(_RANGE)
    sorted_df = _range_partition_and_sort(
        df.withColumn("_value", value), [*by, descending, *unique]
    )
    partition_stats = sorted_df.groupBy(_RANGE, *by).agg(
        count_distinct(struct("_value")).alias("_levels"),
        min_by("_value", _SEQUENCE).alias("_first"),
        max_by("_value", _SEQUENCE).alias("_final"),
    )
    tie_spans_boundary = lead("_first").over(window).eqNullSafe(col("_final"))
    completed_ranks = col("_levels") - tie_spans_boundary.cast("int")
    offset = (F.sum("_finished").over(window) - col("_finished")).alias("_offset")
    offsets = partition_stats.withColumn("_finished", completed_ranks).select(
        _RANGE, *by, offset
    )
    local_rank = dense_rank().over(Window.partitionBy(_RANGE, *by).orderBy(descending))
    offset_df = join_group_values(
        sorted_df.withColumn("_within", local_rank), offsets, [_RANGE, *by]
    )
    return offset_df.select(
        *df.columns, (col("_within") + col("_offset")).alias(rank_col)
    )


def with_sorted_id(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """Add unique, stable IDs that increase with ``order`` but are not necessarily consecutive."""
    return materialize(
        df.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    )


def top_n_per_group(
    df: DataFrame,
    count: int,
    order: Sequence[Column | str],
    by: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so even large groups shuffle only a few rows.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= count)


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    metadata_cols = {
        _RANGE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(metadata_cols))


def _range_offsets(counts: DataFrame) -> tuple[Column, Column]:
    """Return the offsets (one per shuffle partition) and the total row count as literals."""
    partition_stats = sorted(counts.collect())
    offsets = [0] * (partition_stats[-1][_RANGE] + 1 if partition_stats else 1)
    total = 0
    for partition_id, row_count, last_id in partition_stats:
        total += row_count
        offsets[partition_id] = total - last_id
    return from_json(lit(str(offsets)), "array<long>"), lit(total).cast("long")
