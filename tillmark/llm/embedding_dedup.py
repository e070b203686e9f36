"""Exact grouping of near-duplicate embeddings by dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Spark builds the upper levels of each label's tree, down
to blocks of bounded size, and a task builds the subtree inside each block. Spark then descends from
the root pair with joins, pruning ball pairs by their radii, and tasks traverse the remaining block
pairs one square tile at a time. The cost depends on the data distribution: where vectors are spread
evenly over many dimensions, pruning is ineffective and the cost is quadratic in the number of
distinct vectors per label.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillmark.llm.cover_levels import (
    BALL_KEYS,
    SPACE_KEYS,
    build_levels,
    find_candidate_leaf_pairs,
)
from tillmark.llm.cover_tree import (
    NODE_DTYPE,
    CoverTree,
    build_tree,
    cosine_to_distance,
    find_similar_pairs,
    to_unit_vectors,
)
from tillmark.llm.vectors import is_finite
from tillmark.operators.core.components import (
    connected_components,
    find_local_components,
)
from tillmark.operators.core.grouping import join_salted, get_shuffle_partitions
from tillmark.operators.core.ordering import with_position
from tillmark.sources.scratch import materialize

_TILE_KEYS = (*SPACE_KEYS, "left_tile", "right_tile")
_TREES_SCHEMA = (
    "label string, dims int, ball string, "
    "tree struct<points:binary,nodes:binary,ids:binary,copies:binary>"
)


class _Block(NamedTuple):
    """A block's cover tree, with the id and occurrence count of each point."""

    tree: CoverTree
    ids: np.ndarray
    copies: np.ndarray


def group_similar_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    block_vectors: int = 2048,
    tile_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked when they share a non-null label and their cosine similarity, in double
    precision, is at least ``min_cosine``. ``n_links`` counts a row's direct links, ``component_id``
    is the minimum ``vec_id`` in its connected component, and ``kept`` marks rows with that id. No
    link is missed, though a dense group's pairs are never fully materialized. A task holds
    ``tile_bytes`` of vectors at a time, or two blocks of ``block_vectors`` if that is more; neither
    setting changes the result.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors
    of different dimensions are never linked. Duplicate rows are linked to each other. A row with a
    null ``vec_id`` is kept only if its group has no other id. Other columns are ignored.
    """
    # Single-precision vectors are shuffled as they are, and widened inside the tasks.
    is_float32 = embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
    df = embeddings_df.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_valid = (
        col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    ).eqNullSafe(True)
    content_hash = struct(
        *(xxhash64(lit(seed), "label", "vector").alias(seed) for seed in "ab")
    )
    valid_df = df.filter(is_valid).withColumn("content", content_hash)

    points_df = materialize(_deduplicate_vectors(valid_df))
    max_distance = float(cosine_to_distance(min_cosine))
    assigned_df, levels = build_levels(points_df, block_vectors, max_distance)
    trees_df = materialize(
        assigned_df.groupBy(*BALL_KEYS).applyInArrow(_build_block_tree, _TREES_SCHEMA)
    )
    pairs_df = _assign_tiles(
        find_candidate_leaf_pairs(levels, max_distance),
        levels[-1],
        block_vectors,
        tile_bytes,
    )
    matches_df = materialize(_traverse(trees_df, pairs_df, min_cosine))
    components_df = materialize(_assign_components(points_df, matches_df))
    joined_df = join_salted(
        valid_df.select("vec_id", "content"), components_df, ["content"], ["vec_id"]
    )
    invalid_df = df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    result_df = joined_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_finite_nonzero(vector: Column) -> Column:
    return is_finite(vector) & exists(vector, lambda x: x != 0)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return each label's distinct vectors with an id, occurrence count and minimum ``vec_id``."""
    distinct_df = rows.groupBy("label", "content").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    )
    key_columns = {"dims": size("vector"), "point": monotonically_increasing_id()}
    return distinct_df.withColumns(key_columns)


def _build_block_tree(block: pa.Table) -> pa.Table:
    tree, order = build_tree(to_unit_vectors(block["vector"]))
    serialized = {
        "points": tree.points.tobytes(),
        "nodes": tree.nodes.tobytes(),
        "ids": block["point"].to_numpy()[order].tobytes(),
        "copies": block["copies"].to_numpy()[order].tobytes(),
    }
    tree_array = pa.array(
        [serialized], pa.struct(dict.fromkeys(serialized, pa.binary()))
    )
    return pa.table(
        {name: block[name][:1] for name in BALL_KEYS} | {"tree": tree_array}
    )


def _assign_tiles(
    pairs: DataFrame, leaves_df: DataFrame, block_vectors: int, tile_bytes: int
) -> DataFrame:
    """Add ``left_tile`` and ``right_tile``, each a block range sized to half of ``tile_bytes``."""
    block_bytes = 8.0 * block_vectors * col("dims")
    blocks_per_side = greatest(floor(tile_bytes / 2 / block_bytes), lit(1))
    ordered_df = with_position(leaves_df.select(*BALL_KEYS), BALL_KEYS)
    tiles_df = ordered_df.select(
        *BALL_KEYS, floor((col("position") - 1) / blocks_per_side)
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles_df.toDF(*SPACE_KEYS, side, f"{side}_tile"), [*SPACE_KEYS, side]
        )
    return pairs


def _traverse(trees: DataFrame, pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Compare each block pair and return ``(point, links, root)`` for its matched points.

    ``links`` counts a point's linked rows and ``root`` identifies its component within that pair.
    A block is shuffled to a tile once, however many pairs it belongs to there.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        blocks = {row["ball"]: _deserialize_block(row["tree"]) for row in rows}
        for row in rows:
            for candidate in row["partners"]:
                yield _compare_blocks(
                    blocks[row["ball"]], blocks[candidate], min_cosine
                )

    endpoints_df = pairs.select(
        "*", posexplode(array("left", "right")).alias("side", "ball")
    )
    candidates = collect_list(when(col("side") == 0, col("right"))).alias("partners")
    tile_blocks_df = endpoints_df.groupBy(*_TILE_KEYS, "ball").agg(candidates)
    tile_trees_df = tile_blocks_df.join(trees, list(BALL_KEYS))
    tiles = tile_trees_df.repartition(
        get_shuffle_partitions(trees), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(process_tile, "point long, links long, root long")


def _compare_blocks(left: _Block, right: _Block, min_cosine: float) -> pa.RecordBatch:
    adjacency = find_similar_pairs(left.tree, right.tree, min_cosine)
    if left is right:
        adjacency = np.triu(adjacency, 1)
    left_mask = adjacency.any(axis=1)
    right_mask = adjacency.any(axis=0)
    adjacency = adjacency[left_mask][:, right_mask]
    ids = np.concatenate([left.ids[left_mask], right.ids[right_mask]])
    link_counts = np.concatenate(
        [adjacency @ right.copies[right_mask], left.copies[left_mask] @ adjacency]
    )
    left_indices, right_indices = np.nonzero(adjacency)
    roots = ids[
        find_local_components(len(ids), left_indices, right_indices + len(adjacency))
    ]
    return pa.record_batch({"point": ids, "links": link_counts, "root": roots})


def _deserialize_block(serialized: dict) -> _Block:
    ids, copies = (
        np.frombuffer(serialized[name], np.int64) for name in ("ids", "copies")
    )
    points = np.frombuffer(serialized["points"], np.float64).reshape(len(ids), -1)
    return _Block(
        CoverTree(points, np.frombuffer(serialized["nodes"], NODE_DTYPE)), ids, copies
    )


def _assign_components(points: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``(content, n_links, component_id)`` for each distinct vector."""
    link_counts_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
    roots_df = connected_components(matches_df, "point", "root").withColumnRenamed(
        "node", "point"
    )
    members_df = materialize(
        points.join(link_counts_df, "point", "left")
        .join(roots_df, "point", "left")
        .select(
            "content",
            "least",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "point").alias("root"),
        )
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("least").alias("component_id")
    )
    return join_salted(members_df, component_ids_df, ["root"], ["content"]).drop(
        "least", "root"
    )
