"""Repartitioning that scales the task count with data volume to keep partition sizes bounded.

Spark aggregates both before and after a shuffle. When grouping keys are nearly unique, the partial
aggregation saves nothing and holds a whole input split in memory, and each further aggregation
reshuffles all the rows. Repartitioning once up front, by a key shared by all steps, avoids both.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.operators.core.grouping import get_shuffle_partitions

ROWS_PER_TASK = 400_000

# Approximate size of a transaction line in a well-compressed Parquet file.
_STORED_ROW_BYTES = 10
_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_range(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition on ``by``, targeting about ``ROWS_PER_TASK`` rows per partition.

    Aggregations and windows whose keys include ``by`` then need no shuffle. Range partitioning
    co-locates similar rows, which improves compression and limits the table partitions each task
    writes. Sampling the boundaries costs an extra scan, so sources of unknown size, such as
    databases, fall back to hash partitioning.
    """
    if estimate_row_count(df) is None:
        return repartition_by_hash(df, by)
    return df.repartitionByRange(estimate_task_count(df), *by)


def repartition_by_hash(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``repartition_by_range``, but hash-based, for inputs too expensive to compute twice."""
    return df.repartition(estimate_task_count(df), *by)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated source row count is known and at most ``ROWS_PER_TASK``."""
    row_count = estimate_row_count(df)
    return row_count is not None and row_count <= ROWS_PER_TASK


def get_task_count(df: DataFrame, min_tasks: float) -> int:
    """Return ``min_tasks`` rounded up, or the session's available parallelism if that is higher."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(min_tasks), min(cores, get_shuffle_partitions(df)))


def estimate_row_count(df: DataFrame) -> int | None:
    """Estimate the source tables' row count from plan statistics; return ``None`` if unknown."""
    if df.isStreaming:
        return None
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for i in range(leaves.size()):
        stats = leaves.apply(i).stats()
        if stats.rowCount().isDefined():
            total += stats.rowCount().get()
        elif stats.sizeInBytes() < _UNKNOWN_SIZE:
            total += stats.sizeInBytes() // _STORED_ROW_BYTES
        else:
            return None
    return total


def estimate_task_count(df: DataFrame) -> int:
    """Estimate one task per ``ROWS_PER_TASK`` source rows, or use the shuffle partition count."""
    row_count = estimate_row_count(df)
    return (
        get_shuffle_partitions(df)
        if row_count is None
        else get_task_count(df, row_count / ROWS_PER_TASK)
    )


def task_count_from_rows(df: DataFrame) -> int:
    """Like ``estimate_task_count``, but based on an exact row count.

    Use this for rows that are cheap to count and much smaller than a transaction line.
    """
    return get_task_count(df, df.count() / ROWS_PER_TASK)
