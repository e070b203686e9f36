"""All-pairs shortest paths for multiple graphs of any size, using blocked Floyd-Warshall.

Nodes are hashed into blocks, which splits each distance matrix into tiles of bounded size. Each
iteration allows paths through one more pivot block, and every tile is updated by its own task. A
graph needs one iteration per block, regardless of diameter, and is excluded from later iterations.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillmark.operators.core.grouping import (
    apply_per_group,
    join_replicated,
    factorize_names,
)
from tillmark.sources.scratch import materialize

BLOCK_NODES = 400


def shortest_paths(
    edges: DataFrame,
    by: Sequence[str],
    values: Sequence[str],
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Compute shortest distances per ``by`` graph, separately for each weight column in ``values``.

    Paths have at least one edge. ``edges`` and the result have one row per pair of string
    ``source`` and ``target``. The result also includes the graph's node count in ``nodes``.
    """
    edges = materialize(edges.select(*by, "source", "target", *values))
    endpoints = edges.select(*by, explode(array("source", "target")).alias("node"))
    node_counts = materialize(
        endpoints.groupBy(*by).agg(count_distinct("node").alias("nodes"))
    )
    num_blocks = ceil(col("nodes") / block_nodes)
    num_iterations = node_counts.agg(F.max(num_blocks)).first()[0] or 1

    tile_keys = [*by, "nodes", "tile_row", "tile_column"]
    output_ddl = ", ".join(
        ["source string", "target string", *(f"{name} double" for name in values)]
    )
    paths = join_replicated(edges, node_counts, by, ["source", "target"])
    completed_paths = []
    for pivot in range(num_iterations):
        paths_with_blocks = paths.withColumns(
            {
                f"{endpoint}_block": pmod(xxhash64(endpoint), num_blocks)
                for endpoint in ("source", "target")
            }
        )
        tile_inputs = paths_with_blocks.withColumn(
            "tile_row", _explode_dependent_blocks("source_block", pivot, num_blocks)
        )
        tile_inputs = tile_inputs.withColumn(
            "tile_column", _explode_dependent_blocks("target_block", pivot, num_blocks)
        )
        update_tile = partial(_update_tile, pivot=pivot, values=list(values))
        paths = apply_per_group(tile_inputs, tile_keys, update_tile, output_ddl).drop(
            "tile_row", "tile_column"
        )
        paths = materialize(paths) if pivot + 1 < num_iterations else paths
        completed_paths.append(paths.where(num_blocks == pivot + 1))
        paths = paths.where(num_blocks > pivot + 1)
    return reduce(DataFrame.unionByName, completed_paths)


def _explode_dependent_blocks(block_col: str, pivot: int, num_blocks: Column) -> Column:
    all_blocks = sequence(lit(0).cast("long"), num_blocks - 1)
    return explode(
        when(col(block_col) == pivot, all_blocks).otherwise(array(block_col))
    )


def _update_tile(entries: pd.DataFrame, pivot: int, values: list[str]) -> pd.DataFrame:
    """Relax the tile's source-to-target distances using paths through the pivot block."""
    names, source, target = factorize_names(entries["source"], entries["target"])
    node_blocks = np.empty(len(names), int)
    node_blocks[source], node_blocks[target] = (
        entries["source_block"],
        entries["target_block"],
    )
    distances = np.full((len(values), len(names), len(names)), np.inf)
    distances[:, source, target] = entries[values].to_numpy().T
    rows, pivots, columns = (
        np.flatnonzero(node_blocks == block_id)
        for block_id in (
            entries["tile_row"].iloc[0],
            pivot,
            entries["tile_column"].iloc[0],
        )
    )

    def get_submatrix(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return distances[:, sources[:, None], targets]

    dist_to_pivot = _min_plus_product(
        get_submatrix(rows, pivots), _min_plus_closure(get_submatrix(pivots, pivots))
    )
    tile = np.minimum(
        get_submatrix(rows, columns),
        _min_plus_product(dist_to_pivot, get_submatrix(pivots, columns)),
    )
    i, j = np.nonzero(tile[0] != np.inf)
    path_costs = dict(zip(values, tile[:, i, j]))
    return pd.DataFrame(
        {"source": names[rows[i]], "target": names[columns[j]], **path_costs}
    )


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.full((*left.shape[:2], right.shape[2]), np.inf)
    for k in range(left.shape[2]):
        np.minimum(product, left[:, :, k, None] + right[:, None, k, :], out=product)
    return product


def _min_plus_closure(weights: np.ndarray) -> np.ndarray:
    distances = np.where(np.eye(weights.shape[1], dtype=bool), 0, weights)
    for k in range(weights.shape[1]):
        np.minimum(
            distances,
            distances[:, :, k, None] + distances[:, None, k, :],
            out=distances,
        )
    return distances
