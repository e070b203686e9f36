"""The upper levels of cover trees that are too large for one task, built and traversed by Spark.

A ball larger than a block is split. A sample of it is covered by balls of half its radius, and each
vector is assigned to the nearest well-populated one that covers it, or else to the nearest of a few
fallback centers. The sample only proposes centers: radii are measured on all vectors.
"""

from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tillmark.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    cosine_to_distance,
    assign_to_balls,
    to_unit_vectors,
)
from tillmark.llm.expressions import explode_salts, compute_salt
from tillmark.llm.vectors import as_matrix, as_vectors
from tillmark.sources.scratch import materialize

SPACE_KEYS = ("label", "dims")
# A ball's id is its path from the root, so sorting by id keeps each subtree together.
BALL_KEYS = (*SPACE_KEYS, "ball")

_PAIR_KEYS = (*SPACE_KEYS, "left", "right")
_SAMPLE_SIZE = 2048
_MAX_HALVED, _MAX_OTHERS = 256, 64
# Minimum estimated size, as a fraction of a block, for a ball to get its own node.
_MIN_FILL = 1 / 16
_CENTERS_SCHEMA = "label string, dims int, ball string, shards long, center array<double>, reach double"


class CoverLevels(NamedTuple):
    """The vectors, each tagged with its leaf ``ball``, and the balls of each level, roots first.

    A level has every ball's ``parent``, ``center`` and ``radius``. Leaves are carried into deeper
    levels as their own children.
    """

    points: DataFrame
    levels: list[DataFrame]


def build_levels(
    points_df: DataFrame, block_vectors: int, max_distance: float
) -> CoverLevels:
    """Partition each space's materialized ``(point, content, vector)`` rows into bounded leaves.

    A leaf holds at most ``block_vectors`` rows. A ball whose vectors all lie within
    ``max_distance`` of each other is split at random.
    """
    placeholders = {"center": lit(None).cast("array<double>"), "distance": lit(0.0)}
    df = points_df.withColumns({"parent": lit(""), "ball": lit(""), **placeholders})
    schema = df.schema.toNullable()
    levels = []
    leaf_dfs = []
    salt = compute_salt(points_df, "point")
    is_leaf = col("size") <= block_vectors
    while True:
        level_df = df.groupBy(*BALL_KEYS, "parent").agg(
            first("center", ignorenulls=True).alias("center"),
            F.max("distance").alias("radius"),
            count("*").alias("size"),
            collect_set(salt).alias("salts"),
        )
        if levels:
            level_df = level_df.union(
                levels[-1].filter(is_leaf).withColumn("parent", col("ball"))
            )
        levels.append(materialize(level_df))
        df = df.select(*points_df.columns, "ball")
        has_leaves, has_oversized = (
            levels[-1].agg(bool_or(is_leaf), bool_or(~is_leaf)).first()
        )
        if not has_oversized:
            return CoverLevels(reduce(DataFrame.union, leaf_dfs, df), levels)
        oversized_df = explode_salts(
            levels[-1].filter(~is_leaf).select(*BALL_KEYS, "size", "salts")
        )
        joined_df = df.withColumn("salt", salt).join(
            oversized_df, [*BALL_KEYS, "salt"], "left"
        )
        if has_leaves:
            leaf_dfs.append(joined_df.filter(isnull("size")).select(*df.columns))
        split_df = _split_oversized_balls(
            joined_df.filter(isnotnull("size")), schema, block_vectors, max_distance
        )
        df = materialize(split_df)


def find_candidate_leaf_pairs(
    levels: list[DataFrame], max_distance: float
) -> DataFrame:
    """Return ``(label, dims, left, right)`` once per leaf pair possibly within ``max_distance``."""
    roots_df, *lower_levels = levels
    pairs_df = roots_df.select(*BALL_KEYS, "ball").toDF(*_PAIR_KEYS)
    for level_df in lower_levels:
        for side in ("left", "right"):
            child = struct("ball", "center", "radius").alias(f"{side}_child")
            children_df = level_df.select(*SPACE_KEYS, col("parent").alias(side), child)
            pairs_df = pairs_df.join(children_df, [*SPACE_KEYS, side])
        left = col("left_child")
        right = col("right_child")
        lower_bound = (
            _euclidean_distance(left.center, right.center) - left.radius - right.radius
        )
        is_mirrored = (col("left") == col("right")) & (left.ball > right.ball)
        candidates_df = pairs_df.filter(
            ~is_mirrored
            & (
                (left.ball == right.ball)
                | (lower_bound <= max_distance + DISTANCE_TOLERANCE)
            )
        )
        pairs_df = materialize(
            candidates_df.select(*SPACE_KEYS, left.ball, right.ball).toDF(*_PAIR_KEYS)
        )
    return pairs_df


def _split_oversized_balls(
    df: DataFrame, schema: StructType, block_vectors: int, max_distance: float
) -> DataFrame:
    """Reassign the vectors of oversized balls to child balls, in shards of about one block."""
    bucket = pmod(xxhash64("content", "ball"), "size")
    bucketed_df = df.withColumns(
        {"lot": bucket, "shards": F.ceil(1.25 * col("size") / block_vectors)}
    )
    samples = bucketed_df.filter(col("lot") < _SAMPLE_SIZE).groupBy(*BALL_KEYS)
    centers_df = materialize(
        samples.applyInArrow(
            lambda sample: _propose_centers(sample, block_vectors, max_distance),
            _CENTERS_SCHEMA,
        )
    )
    shards = bucketed_df.withColumn("shard", col("lot") % col("shards")).groupBy(
        *BALL_KEYS, "shard"
    )
    shard_ids = explode(sequence(lit(0), col("shards") - 1))
    cogrouped = shards.cogroup(
        centers_df.withColumn("shard", shard_ids).groupBy(*BALL_KEYS, "shard")
    )
    return cogrouped.applyInArrow(
        lambda members, candidates: _assign(members, candidates, schema.names), schema
    )


def _propose_centers(
    sample: pa.Table, block_vectors: int, max_distance: float
) -> pa.Table:
    """Choose a ball's child centers from a sample of its vectors.

    ``reach`` is half the sample's radius for half-radius balls and infinite for fallback centers.
    A ball with a sufficiently small radius gets a single center.
    """
    vectors = to_unit_vectors(sample.flatten().sort_by("content.a")["vector"])
    samples_per_block = block_vectors * len(sample) / sample["size"][0].as_py()
    radius = float(cosine_to_distance((vectors @ vectors[0]).min()))
    center_indices, n_half_radius = [0], 0
    if radius > max(max_distance / 2, DISTANCE_TOLERANCE):
        assignments = assign_to_balls(vectors, radius / 2)
        _, first_indices, sizes = np.unique(
            assignments, return_index=True, return_counts=True
        )
        dense = np.argsort(-sizes, kind="stable")[:_MAX_HALVED]
        dense = dense[sizes[dense] >= max(2, _MIN_FILL * samples_per_block)]
        remaining = np.setdiff1d(np.arange(len(sizes)), dense)
        n_fallback = min(
            ceil(1.5 * sizes[remaining].sum() / samples_per_block), _MAX_OTHERS
        )
        center_indices = [
            *first_indices[dense],
            *(first_indices[remaining[:n_fallback]] if n_fallback else [0]),
        ]
        n_half_radius = len(dense)
    radii = np.where(np.arange(len(center_indices)) < n_half_radius, radius / 2, np.inf)
    keys = sample.select([*BALL_KEYS, "shards"]).take(
        np.zeros(len(center_indices), int)
    )
    centers = keys.append_column("center", as_vectors(vectors[center_indices]))
    return centers.append_column("reach", [radii])


def _assign(members: pa.Table, candidates: pa.Table, columns: list[str]) -> pa.Table:
    """Assign each vector to a child ball and record its distance from the center.

    Only the first row assigned to each center stores ``center``; it is null on the others.
    """
    if not len(members):
        return pa.table({})
    vectors = to_unit_vectors(members["vector"])
    radii = candidates["reach"].to_numpy()
    centers = as_matrix(candidates["center"].combine_chunks(), vectors.shape[1])
    order = np.lexsort([*centers.T, radii])
    centers, radii = centers[order], radii[order]
    distances = cosine_to_distance(vectors @ centers.T)
    # Distances are at most 2, so adding 3 ranks fallbacks after any covering half-radius ball.
    costs = np.where(distances <= radii, distances + 3 * np.isinf(radii), np.inf)
    nearest = costs.argmin(axis=1)
    parent = members["ball"][0].as_py()
    child_ids = nearest if len(centers) > 1 else members["shard"].to_numpy()
    is_repeat = np.ones(len(nearest), bool)
    is_repeat[np.unique(nearest, return_index=True)[1]] = False
    updates = {
        "parent": members["ball"],
        "ball": [f"{parent}/{child_id}" for child_id in child_ids.tolist()],
        "center": as_vectors(centers).take(pa.array(nearest, mask=is_repeat)),
        "distance": distances[np.arange(len(nearest)), nearest],
    }
    return pa.table(
        {name: updates[name] if name in updates else members[name] for name in columns}
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
