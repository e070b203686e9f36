"""Recommend brands that a household has not yet purchased, using collaborative filtering."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tillmark.columns import HOUSEHOLD, ITEM_KEYS
from tillmark.operators.core.grouping import (
    apply_per_cogroup,
    join_group_values,
    join_replicated,
)
from tillmark.operators.core.ordering import top_n_per_group, with_position
from tillmark.sources.scratch import materialize

# Maximum number of household or item factor vectors in a scoring task, about 4 MB per side.
BLOCK_SIZE = 20_000

_BLOCKS = ("users", "items")
_NUM_FACTORS = 24
_PURCHASES_PER_TASK = 2_000_000
# Number of household-item pairs that a task scores per batch.
_CELLS_PER_STEP = 4_000_000


def recommend_brands(
    baskets: DataFrame, count: int = 10, seed: int = 0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``count`` unpurchased items by score for each household.

    Scores come from a single implicit-feedback ALS model over all households, where more purchases
    mean higher confidence. Training and scoring both operate on household and item blocks whose
    number scales with the data. Factors are never collected or broadcast.

    Items are assigned to blocks by descending factor norm. Each household is scored against the
    first block, then only against blocks that could beat its lowest-scoring candidate from it.
    """
    purchases = materialize(
        baskets.groupBy(HOUSEHOLD, *ITEM_KEYS).agg(log1p(F.count("*")).alias("rating"))
    )
    households = _index_keys(purchases, [HOUSEHOLD], "user")
    items = _index_keys(purchases, ITEM_KEYS, "item")
    ratings = materialize(
        purchases.join(households, HOUSEHOLD)
        .join(items, list(ITEM_KEYS))
        .select("user", "item", "rating")
    )
    if num_ratings := ratings.count():
        als = ALS(
            implicitPrefs=True,
            rank=_NUM_FACTORS,
            regParam=0.3,
            alpha=3.0,
            maxIter=6,
            seed=seed,
        )
        model = als.setNumBlocks(8 + num_ratings // _PURCHASES_PER_TASK).fit(ratings)
        candidates = _generate_candidates(model, ratings, count, block_size)
    else:
        candidates = ratings.withColumnRenamed("rating", "score")
    top_candidates = top_n_per_group(
        candidates, count, [desc("score"), "item"], ["user"], "offer_rank"
    )
    recommendations = top_candidates.join(households, "user").join(items, "item")
    return recommendations.select(HOUSEHOLD, "offer_rank", *ITEM_KEYS, "score")


def _index_keys(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Assign distinct keys zero-based integer IDs for ALS, in deterministic hash order."""
    positions = with_position(df.select(*keys).distinct(), [xxhash64(*keys), *keys])
    return positions.select(*keys, (col("position") - 1).cast("int").alias(output_col))


def _generate_candidates(
    model: ALSModel, ratings: DataFrame, count: int, block_size: int
) -> DataFrame:
    """Return each household's top unpurchased items per scored block. Tasks emit only these rows."""
    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    items_with_norms = model.itemFactors.withColumn("length", norm)
    ranked_items = with_position(items_with_norms, [desc("length"), "id"])
    items = ranked_items.withColumn(
        "items", floor((col("position") - 1) / block_size).cast("int")
    )
    purchased_items = ratings.groupBy(col("user").alias("id")).agg(
        collect_list("item").alias("bought")
    )
    user_factors = model.userFactors.withColumn("users", floor(col("id") / block_size))
    users = materialize(user_factors.join(purchased_items, "id"))

    def score_blocks(block_users: DataFrame) -> DataFrame:
        block_items = _replicate_items(
            items.select("items", "id", "features"), block_users.select(*_BLOCKS)
        )
        score_fn = partial(_top_unpurchased_items, count=count)
        result_schema = "user int, item int, score double"
        return apply_per_cogroup(
            block_users, block_items, _BLOCKS, score_fn, result_schema
        ).drop(*_BLOCKS)

    initial_candidates = materialize(score_blocks(users.withColumn("items", lit(0))))
    score_threshold = when(F.count("*") >= count, F.min("score")).alias("last_offer")
    thresholds = initial_candidates.groupBy(col("user").alias("id")).agg(
        score_threshold
    )
    # By Cauchy-Schwarz, a score cannot exceed the product of the user and item norms.
    min_item_norm = coalesce(
        try_divide("last_offer", norm * (1 + 1e-9)), lit(-math.inf)
    )
    block_max_norms = items.groupBy("items").agg(F.max("length").alias("length"))
    norm_bounds = block_max_norms.agg(
        sort_array(collect_list("length"), asc=False).alias("ceilings")
    )
    users_with_bounds = join_group_values(
        users.join(thresholds, "id", "left").withColumn("needed", min_item_norm),
        norm_bounds,
    )
    candidate_blocks = posexplode(
        F.filter("ceilings", lambda max_norm: max_norm >= col("needed"))
    )
    user_block_pairs = users_with_bounds.select(
        *users.columns, candidate_blocks.alias("items", "ceiling")
    )
    return initial_candidates.unionByName(
        score_blocks(materialize(user_block_pairs.where(col("items") > 0)))
    )


def _replicate_items(items: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Replicate each item once per household block that is paired with its item block."""
    user_blocks = block_pairs.groupBy("items").agg(collect_set("users").alias("users"))
    return join_replicated(items, user_blocks, ["items"], ["id"]).withColumn(
        "users", explode("users")
    )


def _top_unpurchased_items(
    users: pd.DataFrame, items: pd.DataFrame, count: int
) -> pd.DataFrame:
    item_ids = pd.Index(items["id"])
    item_factors = np.stack(items["features"]).astype(float)
    top_k = min(count, len(items))
    batch_size = max(1, _CELLS_PER_STEP // len(items))
    batch_results = []
    for start in range(0, len(users), batch_size):
        batch = users[start : start + batch_size]
        scores = np.stack(batch["features"]) @ item_factors.T
        row_indices = np.repeat(np.arange(len(batch)), batch["bought"].map(len))
        col_indices = item_ids.get_indexer(np.concatenate(batch["bought"].to_numpy()))
        scores[row_indices[col_indices >= 0], col_indices[col_indices >= 0]] = -np.inf
        top_indices = np.argpartition(-scores, top_k - 1, axis=1)[:, :top_k]
        batch_candidates = {
            "user": batch["id"].to_numpy().repeat(top_k),
            "item": item_ids[top_indices.ravel()],
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
        batch_results.append(pd.DataFrame(batch_candidates))
    candidates = pd.concat(batch_results)
    return candidates[np.isfinite(candidates["score"])]
