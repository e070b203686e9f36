"""Graph algorithms over substitution scores, with one brand graph per slice.

Graphs are processed as edge lists or split into tiles or shards of bounded size, so no single task
holds all pairs of a large graph.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, pmod, xxhash64

from tillmark.columns import BRAND, BRAND_PAIR_KEYS, SLICE_KEYS
from tillmark.operators.core.closure import BLOCK_NODES, shortest_paths
from tillmark.operators.core.components import connected_components
from tillmark.operators.core.flow import solve_steady_state_flow
from tillmark.operators.core.grouping import (
    apply_per_group,
    join_replicated,
    factorize_names,
)
from tillmark.operators.core.ordering import with_sorted_id
from tillmark.operators.substitution.scores import PAIR_KEY, strength_sort_key
from tillmark.sources.scratch import materialize

DAMPING = 0.85
LINKS_PER_SHARD = 200_000

_SHARDS_PER_MERGE = 8
_EDGE_COLUMN_MAPPING = {"brand_x": "source", "brand_y": "target"}


def find_substitution_groups(top_substitutes: DataFrame) -> DataFrame:
    """Group brands into connected components of mutual top substitutes.

    Takes the output of ``top_substitutes`` and returns a row for every ``brand_x``.
    """
    brands, links = _build_graph(top_substitutes.select(*PAIR_KEY))
    mutual_links = links.join(
        links.toDF("target", "source"), links.columns, "left_semi"
    )
    components = brands.join(
        connected_components(mutual_links, "source", "target"), "node", "left"
    )
    members = components.withColumn("root", coalesce("root", "node"))
    groups = members.groupBy("root").agg(
        F.min(BRAND).alias("group_brand"), count("*").alias("group_size")
    )
    return members.join(groups, "root").select(
        *SLICE_KEYS, BRAND, "group_brand", "group_size"
    )


def compute_substitution_centrality(
    scores: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each brand's PageRank, using substitution shares as transition probabilities.

    Every pair is scored in both directions, so each brand has incoming links and there are no
    dangling nodes.
    """
    brands, links = _build_graph(
        scores.select(*PAIR_KEY, col("chi_sq_pct").alias("share"))
    )
    inflows = brands.groupBy(*SLICE_KEYS).agg(
        ((1 - damping) / count("*")).alias("inflow")
    )
    nodes = join_replicated(brands, inflows, SLICE_KEYS, ["node"])
    flows = solve_steady_state_flow(links, nodes, damping, tolerance)
    return brands.join(flows, "node").select(
        *SLICE_KEYS, BRAND, col("value").alias("centrality")
    )


def compute_shortest_paths(
    scores: DataFrame, brands_per_block: int = BLOCK_NODES
) -> DataFrame:
    """Return the minimum total ``chi_dist`` and minimum hop count for each connected brand pair."""
    links = scores.withColumnsRenamed(_EDGE_COLUMN_MAPPING).withColumn(
        "steps", lit(1.0)
    )
    paths = shortest_paths(links, SLICE_KEYS, ["chi_dist", "steps"], brands_per_block)
    non_self_paths = paths.where(col("source") != col("target"))
    result = non_self_paths.select(
        *SLICE_KEYS, "source", "target", "chi_dist", col("steps").cast("int")
    )
    return result.toDF(*PAIR_KEY, "path_dist", "min_steps")


def build_substitution_tree(
    scores: DataFrame, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Run single-linkage clustering per slice, merging the strongest substitutes first.

    A link that closes a cycle within a shard also closes one in the full graph, so each shard only
    emits its spanning forest, which has fewer links than brands. Forests are merged eight at a
    time until one remains per slice.
    """
    pairs = scores.where(col("brand_x") < col("brand_y"))
    links = materialize(
        pairs.select(*PAIR_KEY, "chi_sq", strength_sort_key().alias("strength"))
    )
    num_shards = ceil(count("*") / links_per_shard).alias("shards")
    shard_counts = materialize(links.groupBy(*SLICE_KEYS).agg(num_shards))
    max_shard_id = shard_counts.agg(F.max("shards") - 1).first()[0]
    sharded = join_replicated(links, shard_counts, SLICE_KEYS, BRAND_PAIR_KEYS)
    sharded = sharded.withColumn("shard", pmod(xxhash64(*BRAND_PAIR_KEYS), "shards"))
    value_schema = (
        "merge_step int, brand_x string, brand_y string, chi_sq double, cluster_size bigint, "
        "strength double"
    )
    while True:
        forests = apply_per_group(
            sharded, [*SLICE_KEYS, "shard"], _find_spanning_forest, value_schema
        )
        if not max_shard_id:
            return forests.drop("shard", "strength")
        sharded = forests.withColumn("shard", floor(col("shard") / _SHARDS_PER_MERGE))
        max_shard_id //= _SHARDS_PER_MERGE


def _build_graph(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``brand_x`` with its ``node`` ID, and a ``source``/``target`` edge list.

    Node IDs are unique across slices, so all slices can be processed as one graph.
    """
    links = materialize(pairs)
    distinct_brands = links.select(*SLICE_KEYS, col("brand_x").alias(BRAND)).distinct()
    brands = with_sorted_id(distinct_brands, [*SLICE_KEYS, BRAND], "node")
    for brand_col, node_col in _EDGE_COLUMN_MAPPING.items():
        links = links.join(
            brands.toDF(*SLICE_KEYS, brand_col, node_col), [*SLICE_KEYS, brand_col]
        )
    return brands, links.drop(*PAIR_KEY)


def _find_spanning_forest(links: pd.DataFrame) -> pd.DataFrame:
    """Return the maximum spanning forest by link strength, using Kruskal's algorithm."""
    brands, source, target = factorize_names(links["brand_x"], links["brand_y"])
    clusters = [[brand] for brand in range(len(brands))]
    forest_rows, cluster_sizes = [], []
    order = np.lexsort((target, source, -links["strength"]))
    for row, x, y in zip(order, source[order], target[order]):
        if clusters[x] is not clusters[y]:
            smaller, larger = sorted((clusters[x], clusters[y]), key=len)
            larger += smaller
            for brand in smaller:
                clusters[brand] = larger
            forest_rows.append(row)
            cluster_sizes.append(len(larger))
    return links.iloc[forest_rows].assign(
        merge_step=np.arange(1, len(forest_rows) + 1), cluster_size=cluster_sizes
    )
