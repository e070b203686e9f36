"""Connected components of a graph of any size, diameter or degree.

Each iteration connects every node's larger neighbors (large-star), then its smaller neighbors
(small-star), to the minimum node in its neighborhood, until every component is a star. Between
iterations, each task contracts its partition's edges locally, which eliminates most iterations.
Both joins are salted to distribute a high-degree node's edges across tasks. Neither is broadcast:
edges take far more driver memory than the file sizes behind Spark's estimates suggest.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillmark.operators.core.grouping import join_salted
from tillmark.sources.scratch import materialize

# Arrow batches (10,000 rows by default) contracted at a time; bounds per-task memory.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, root)`` for every integer node connected to a smaller node by some path.

    ``root`` is the component's minimum node ID. Roots and isolated nodes are omitted.
    """
    links = edges.filter(col(left) != col(right)).select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    links = _contract_edges(links)
    while not _is_star_forest(links):
        links = _contract_edges(_small_star(materialize(_large_star(links))))
    return links


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes ``0..num_nodes-1`` of an in-memory graph with their component's minimum ID."""
    root = np.arange(num_nodes)
    while not np.array_equal(left_roots := root[left], right_roots := root[right]):
        np.minimum.at(
            root,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _contract_edges(links: DataFrame) -> DataFrame:
    return materialize(links.distinct().mapInArrow(_contract_edge_chunks, links.schema))


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_local_components(len(nodes), *np.split(indices, 2))]
        is_non_root = nodes != roots
        yield pa.record_batch(
            [nodes[is_non_root], roots[is_non_root]], schema=links.schema
        )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node to the minimum neighbor of each of its smaller neighbors."""
    min_neighbors = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = join_salted(links, min_neighbors, ["root"], ["node"], merge=True)
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbors to the minimum among them."""
    min_neighbors = links.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_salted(links, min_neighbors, ["node"], ["root"], merge=True)
    return joined_df.select(child_node.alias("node"), col("least").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = links.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
