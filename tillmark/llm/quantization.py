"""Product quantization of embeddings, by exact integer k-means with adaptive distance bounds.

Each iteration is one pass over a stored table of the vectors and their ``adaptive_bounds``. A task
writes the next bounds and, beside them, its sums per codebook entry. Only those sums are shuffled,
and only the codebooks, whose size the settings fix, are collected and sent out again.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    col,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillmark.llm import adaptive_bounds
from tillmark.llm.adaptive_bounds import Bounds
from tillmark.llm.buffers import to_binary_array, get_data_and_offsets
from tillmark.llm.vectors import (
    as_matrix,
    as_vectors,
    to_fixed_point,
    filter_valid_vectors,
)
from tillmark.sources.scratch import RollingCheckpoint

# Up to this squared length, all squared distances between vectors fit 64-bit integers.
_MAX_SQUARED_LENGTH = 2.0**60
_STATE_SCHEMA = (
    "points binary, bounds binary, code binary, error long, totals array<long>"
)


class QuantizationResult(NamedTuple):
    """The compressed rows, and the integer ``codebooks`` by part, entry and place in the part."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def restored(self) -> Column:
        """The vector that a row's ``code`` stands for, with any padding, on the original scale."""
        centers = (self.codebooks + 0.5) / self.scale

        def look_up(compressed: pa.Array) -> pa.Array:
            chosen = _unpack_values(compressed, np.uint8, len(centers))[:, :, 0]
            return as_vectors(
                centers[np.arange(len(centers)), chosen].reshape(len(chosen), -1)
            )

        return arrow_udf(look_up, "array<double>")("code")


def quantize_vectors(
    embeddings: DataFrame,
    parts: int = 8,
    entries: int = 16,
    iterations: int = 6,
    scale: int = 4096,
    keep: Sequence[str] = (),
) -> QuantizationResult:
    """Compress every ``(vec_id, embedding)`` row to ``(vec_id, *keep, code, error)``.

    Components become ``floor(scale * x)``, and vectors are cut into ``parts`` equal runs, padded
    with zeros where the width does not divide. Each part's codebook starts from the rows with the
    ``entries`` least ids. An iteration gives each part its nearest entry, the lower of tied ones,
    and moves each entry to the floor of its parts' mean; an unused one stays. ``code`` has a byte
    for each part's final entry, and ``error`` sums the squared distances from those.

    A vector is left out if it is null or empty, has a null or non-finite component, is too large
    for its squared distances to fit 64 bits, or lacks the commonest length. Fewer rows than
    ``entries`` give a smaller codebook, and none an empty one. Repeated rows each count and get a
    row. Equal ids are ordered by their vectors, and null ids last. Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    state = RollingCheckpoint()
    vectors, width = filter_valid_vectors(
        state.advance(_scale_to_integers(embeddings, scale, keep)), "vector"
    )
    first = (
        vectors.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .select("vector")
        .take(entries)
    )
    if not first:
        nothing = vectors.selectExpr(
            "row.*", "binary(NULL) AS code", "bigint(NULL) AS error"
        )
        return QuantizationResult(nothing, np.zeros((parts, 0, 0), np.int64), scale)

    longest = isqrt(int(vectors.agg(F.max("squared_length")).first()[0])) + width
    step = _AssignmentStep(
        codebooks=_split_subvectors(
            np.array([row.vector for row in first]), parts
        ).swapaxes(0, 1),
        rivals=adaptive_bounds.initial_bound_count(len(first)),
        width=width,
        stored_as=np.min_scalar_type(-2 * longest - entries - 4),
    )
    schema = StructType([vectors.schema["row"], *StructType.fromDDL(_STATE_SCHEMA)])
    rows = vectors.select("row", "vector")
    listed = None
    for _ in range(iterations):
        stored = state.advance(rows.mapInArrow(step.run, schema).drop("code", "error"))
        rows = stored.filter(isnotnull("points")).drop("totals")
        codebooks, depth_counts = _update_codebooks(stored, step.codebooks)
        rivals = step.rivals
        if listed is not None:
            rivals = adaptive_bounds.adapt_bound_count(
                depth_counts[: listed + 2], len(first)
            )
        listed = step.rivals
        step = replace(
            step, codebooks=codebooks, previous=step.codebooks, rivals=rivals
        )
    final = rows.mapInArrow(step.run, schema).filter(isnotnull("code"))
    return QuantizationResult(
        state.advance(final.select("row.*", "code", "error")), step.codebooks, scale
    )


def encode_vectors(
    embeddings: DataFrame,
    codebooks: np.ndarray,
    scale: int = 4096,
    keep: Sequence[str] = (),
    width: int | None = None,
) -> QuantizationResult:
    """Compress further rows with fitted ``codebooks``, in one pass and without a shuffle.

    The fitted rows would come out as from ``quantize_vectors``, and odd rows are treated alike.
    Only vectors of ``width`` count: by default that of the codebooks, padding included.
    """
    parts, entries, part_width = codebooks.shape
    width = width or parts * part_width
    if entries and -(-width // parts) != part_width:
        raise ValueError(f"{parts} parts of {part_width} do not fit a width of {width}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _split_subvectors(
                as_matrix(batch["vector"], width), parts
            ).swapaxes(0, 1)
            found = (
                adaptive_bounds.compute_exact_bounds(*part, rivals=0)
                for part in zip(points, codebooks)
            )
            chosen = [bounds.entries[:, 0] for bounds in found]
            error = sum(map(adaptive_bounds.squared_errors, points, codebooks, chosen))
            code = _serialize_rows(np.column_stack(chosen), np.uint8)
            yield pa.record_batch({"row": batch["row"], "code": code, "error": error})

    fitting = embeddings.filter((size("embedding") == width) & lit(entries > 0))
    vectors = (
        _scale_to_integers(fitting, scale, keep)
        .select("row", "vector")
        .dropna(subset="vector")
    )
    schema = (
        StructType([vectors.schema["row"]]).add("code", "binary").add("error", "long")
    )
    rows = vectors.mapInArrow(encode, schema).select("row.*", "code", "error")
    return QuantizationResult(rows, codebooks, scale)


@dataclass(frozen=True)
class _AssignmentStep:
    """One pass: the codebooks, and the ``previous`` ones for which the stored bounds hold.

    Points and bounds are stored as the narrowest integers that hold any distance between them.
    """

    codebooks: np.ndarray
    rivals: int
    width: int
    stored_as: np.dtype
    previous: np.ndarray | None = None

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of state per vector, and last a row with just the task's ``totals``."""
        parts, entries, part_width = self.codebooks.shape
        sums = np.zeros((parts, entries, part_width + 1), np.int64)
        depth_counts = np.zeros(entries + 2, np.int64)
        state = None
        for batch in batches:
            points = self._points(batch)
            bounds = []
            errors = 0
            for part, (found, depths) in enumerate(self._assign(batch, points)):
                own, chosen = points[:, part], found.entries[:, 0]
                np.add.at(
                    sums[part], chosen, np.column_stack([own, np.ones_like(chosen)])
                )
                depth_counts += np.bincount(depths, minlength=len(depth_counts))
                errors += adaptive_bounds.squared_errors(
                    own, self.codebooks[part], chosen
                )
                bounds.append(np.column_stack(found))
            bounds = np.stack(bounds, axis=1)
            state = pa.record_batch(
                {
                    "row": batch["row"],
                    "points": _serialize_rows(points, self.stored_as),
                    "bounds": _serialize_rows(bounds, self.stored_as),
                    "code": _serialize_rows(bounds[:, :, 0], np.uint8),
                    "error": errors,
                    "totals": pa.nulls(len(batch), pa.list_(pa.int64())),
                }
            )
            yield state
        if state is not None:
            totals = {
                "totals": np.append(sums, depth_counts),
                "row": state["row"][0].as_py(),
            }
            yield pa.RecordBatch.from_pylist([totals], state.schema)

    def _points(self, batch: pa.RecordBatch) -> np.ndarray:
        if self.previous is None:
            return _split_subvectors(
                as_matrix(batch["vector"], self.width), len(self.codebooks)
            )
        return _unpack_values(batch["points"], self.stored_as, len(self.codebooks))

    def _assign(self, batch: pa.RecordBatch, points: np.ndarray) -> Iterator[tuple]:
        """Each part's new bounds, and the depths to which the old ones failed."""
        if self.previous is None:
            for own, codebook in zip(points.swapaxes(0, 1), self.codebooks):
                yield adaptive_bounds.compute_exact_bounds(
                    own, codebook, self.rivals
                ), np.zeros(0, int)
            return
        stored = _unpack_values(batch["bounds"], self.stored_as, len(self.codebooks))
        listed = stored.shape[2] // 2
        for part, move in enumerate(zip(self.previous, self.codebooks)):
            own = stored[:, part]
            known = Bounds(own[:, :listed], own[:, listed], own[:, listed + 1 :])
            yield adaptive_bounds.update_bounds(
                points[:, part], known, *move, self.rivals
            )


def _scale_to_integers(
    embeddings: DataFrame, scale: int, keep: Sequence[str]
) -> DataFrame:
    """``(row, vector, squared_length)`` for the vectors that integers can hold."""
    rows = embeddings.select(
        struct(col("vec_id").cast("long").alias("vec_id"), *keep).alias("row"),
        to_fixed_point(col("embedding"), scale).alias("vector"),
    )
    squared = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    measured = rows.withColumn("squared_length", squared)
    fits = col("squared_length") <= _MAX_SQUARED_LENGTH
    return measured.withColumn("vector", when(fits, col("vector")))


def _update_codebooks(
    stored: DataFrame, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The floored means of the entries' parts, and how many parts had each depth."""
    figures = stored.select(posexplode("totals").alias("place", "value")).groupBy(
        "place"
    )
    added = sorted(figures.agg(F.sum(col("value").cast("decimal(28,0)"))).collect())
    totals = np.array([int(total) for _, total in added], object)
    parts, entries, _ = codebooks.shape
    sums, depth_counts = np.split(totals, [-entries - 2])
    sums, counts = np.split(sums.reshape(parts, entries, -1), [-1], axis=2)
    moved = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return moved.astype(np.int64), depth_counts.astype(np.int64)


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
    return padded.reshape(len(vectors), parts, -1)


def _serialize_rows(values: np.ndarray, kind: np.dtype) -> pa.Array:
    offsets = np.arange(len(values) + 1) * values[0].size
    return to_binary_array(values.astype(kind).ravel(), offsets).cast(pa.binary())


def _unpack_values(values: pa.Array, kind: np.dtype, parts: int) -> np.ndarray:
    return (
        get_data_and_offsets(values)[0]
        .view(kind)
        .astype(np.int64)
        .reshape(len(values), parts, -1)
    )
