"""Single-pass computation of the vector mean and the R factor of the centered data (TSQR).

Each block of rows is centered on its own mean. Two R factors are merged by another QR
decomposition, with an extra row for the difference between their means. Each task merges its blocks
this way, and a tree reduction combines the task results. Callers can also merge statistics from
different days without rescanning the source tables.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tillmark.llm.vectors import as_matrix, as_vectors, filter_valid_vectors
from tillmark.sources.scratch import materialize, scratch_scope

FAN_IN = 32

_BLOCK_ROWS = 1024
# Statistics are serialized as the rows of the R factor (with count 0) plus one row for the mean.
_SCATTER_STATS_SCHEMA = "node long, count long, vector array<double>"


class ScatterStats(NamedTuple):
    """The mean and scatter of ``count`` rows, with scatter matrix ``triangle.T @ triangle``.

    ``mean_error`` is the rounding residual of ``mean``. It preserves precision when subtracting
    two means, even for data far from the origin.
    """

    count: int
    mean: np.ndarray
    mean_error: np.ndarray
    triangle: np.ndarray


def compute_scatter_stats(embeddings: DataFrame, fan_in: int = FAN_IN) -> ScatterStats:
    """Compute scatter statistics over finite ``embedding`` vectors of the most common length.

    Duplicate rows are counted, and other columns are ignored. The width is 0 if no row is valid.
    """
    vector = col("embedding").cast("array<double>").alias("vector")
    return reduce_vectors(
        *filter_valid_vectors(embeddings.select(vector), "vector"), fan_in
    )


def merge_spreads(first: ScatterStats, second: ScatterStats) -> ScatterStats:
    """Merge two sets of scatter statistics. Those of an empty table merge with any width."""
    widths = len(first.mean), len(second.mean)
    if not all(widths):
        return first if widths[0] else second
    if widths[0] != widths[1]:
        raise ValueError(
            f"vectors of width {widths[0]} and {widths[1]} cannot be merged"
        )
    large, small = (first, second) if first.count >= second.count else (second, first)
    count = large.count + small.count
    weight = small.count / max(count, 1)
    delta = (small.mean - large.mean) + (small.mean_error - large.mean_error)
    mean_update = large.mean_error + weight * delta
    mean = large.mean + mean_update
    stacked = np.vstack(
        [large.triangle, small.triangle, np.sqrt(large.count * weight) * delta]
    )
    return ScatterStats(
        count, mean, mean_update - (mean - large.mean), np.linalg.qr(stacked, "r")
    )


def reduce_vectors(
    vectors: DataFrame, width: int, fan_in: int = FAN_IN
) -> ScatterStats:
    """Tree-reduce the ``vector`` column to scatter statistics.

    Nulls are skipped. All other vectors must be finite and of length ``width``.
    """
    if not width:
        return _merge_all_stats([], 0)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = _merge_all_stats(_blocks(batches, width), width)
        yield from _serialize_stats(TaskContext.get().partitionId(), stats)

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _serialize_stats(
            key[0].as_py(), _merge_all_stats(_deserialize_stats(batches, width), width)
        )

    with scratch_scope():
        level_df = materialize(
            vectors.mapInArrow(reduce_partition, _SCATTER_STATS_SCHEMA)
        )
        max_node = level_df.agg(F.max("node")).first()[0]
        while max_node:
            parents = level_df.withColumn("node", floor(col("node") / fan_in)).groupBy(
                "node"
            )
            level_df, max_node = (
                parents.applyInArrow(merge_group, _SCATTER_STATS_SCHEMA),
                max_node // fan_in,
            )
        return _merge_all_stats(
            _deserialize_stats(level_df.toArrow().to_batches(), width), width
        )


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[ScatterStats]:
    """Yield blocks of mean-centered rows, which are reduced to R factors when merged."""
    block_size = max(_BLOCK_ROWS, 2 * width)
    for batch in batches:
        matrix = as_matrix(batch["vector"].drop_null(), width)
        for start in range(0, len(matrix), block_size):
            block = matrix[start : start + block_size]
            mean = block.mean(axis=0)
            mean_error = (block - mean).mean(axis=0)
            yield ScatterStats(len(block), mean, mean_error, block - mean - mean_error)


def _merge_all_stats(partial_stats: Iterable[ScatterStats], width: int) -> ScatterStats:
    return reduce(
        merge_spreads, partial_stats, _stats_from_triangle(np.zeros((0, width)))
    )


def _stats_from_triangle(r_factor: np.ndarray) -> ScatterStats:
    return ScatterStats(0, *np.zeros((2, r_factor.shape[1])), r_factor)


def _serialize_stats(node: int, stats: ScatterStats) -> Iterator[pa.RecordBatch]:
    mean_row = np.concatenate([stats.mean, stats.mean_error])[None]
    for count, rows in (
        ((0, stats.triangle), (stats.count, mean_row)) if stats.count else ()
    ):
        metadata = {
            "node": np.full(len(rows), node),
            "count": np.full(len(rows), count),
        }
        yield pa.record_batch(metadata | {"vector": as_vectors(rows)})


def _deserialize_stats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[ScatterStats]:
    """Yield R factor rows and means as separate partial statistics, so row order is irrelevant."""
    for batch in batches:
        counts = batch["count"].to_numpy()
        vectors = batch["vector"]
        yield _stats_from_triangle(as_matrix(vectors.filter(counts == 0), width))
        mean_rows = as_matrix(vectors.filter(counts > 0), 2 * width)
        for count, mean_row in zip(counts[counts > 0].tolist(), mean_rows):
            yield ScatterStats(
                count, mean_row[:width], mean_row[width:], np.zeros((0, width))
            )
