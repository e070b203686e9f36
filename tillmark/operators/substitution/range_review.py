"""Range review metrics: delisting impact, private label pressure and assortment optimization."""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillmark.columns import (
    BRAND,
    BRAND_PAIR_KEYS,
    BRAND_QUARTER_KEYS,
    CATEGORY,
    HOUSEHOLD,
    SLICE_KEYS,
    STORE,
)
from tillmark.functions.aggregates import collect_sorted_set, sum_where
from tillmark.functions.numeric import to_money, zero_if_null
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.grouping import (
    apply_per_cogroup,
    join_replicated,
    factorize_names,
)
from tillmark.operators.substitution.scores import PAIR_KEY
from tillmark.sources.scratch import materialize

# A slice's stores are optimized in blocks of roughly this many shelf and transfer rows.
ROWS_PER_BLOCK = 200_000


def compute_delisting_impact(summary: DataFrame, scores: DataFrame) -> DataFrame:
    """Break down each brand's spend by delisting risk, ranking the safest brand to delist first.

    Spend is at risk if the household buys no other brand in the category, covered if it buys one of
    the brand's substitutes, and uncertain otherwise. Households with the same brand set are
    aggregated before the join to limit skew: a popular brand has a row per set, not per buyer.
    """
    household_brands = collect_list(BRAND).over(
        Window.partitionBy(HOUSEHOLD, *SLICE_KEYS)
    )
    substitutes = scores.groupBy(*SLICE_KEYS, col("brand_x").alias(BRAND)).agg(
        collect_sorted_set("brand_y").alias("substitutes")
    )
    risk_class = (
        when(size("brands") == 1, "at_risk")
        .when(arrays_overlap("brands", "substitutes"), "covered")
        .otherwise("uncertain")
    )
    spend_by_risk = [
        to_money(sum_where(col("outlook") == name, "spend")).alias(f"{name}_spend")
        for name in ("at_risk", "covered", "uncertain")
    ]
    exposed_spend = col("at_risk_spend") + col("uncertain_spend")
    rank_window = Window.partitionBy(*SLICE_KEYS).orderBy(exposed_spend, BRAND)
    return (
        summary.withColumn("brands", sort_array(household_brands))
        .groupBy(*BRAND_QUARTER_KEYS, "brands")
        .agg(F.sum("hh_upc_spend").alias("spend"))
        .join(substitutes, list(BRAND_QUARTER_KEYS), "left")
        .withColumn("outlook", risk_class)
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(to_money(F.sum("spend")).alias("brand_spend"), *spend_by_risk)
        .withColumn("delist_rank", row_number().over(rank_window))
    )


def compute_private_label_pressure(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the share of each manufacturer brand's substitution that goes to private labels."""
    private_labels = (
        features.where(col("is_private_label") == 1).select(CATEGORY, BRAND).distinct()
    )
    private_labels_y = private_labels.withColumnRenamed(BRAND, "brand_y").withColumn(
        "is_private", lit(True)
    )
    return (
        scores.join(
            private_labels.withColumnRenamed(BRAND, "brand_x"),
            [CATEGORY, "brand_x"],
            "left_anti",
        )
        .join(private_labels_y, [CATEGORY, "brand_y"], "left")
        .groupBy(*SLICE_KEYS, "brand_x")
        .agg(
            count("*").alias("substitutes"),
            count("is_private").alias("private_substitutes"),
            sum_where(col("is_private"), "chi_sq_pct").alias("private_label_share"),
        )
    )


def optimize_assortment(
    baskets: DataFrame,
    scores: DataFrame,
    drop_share: float = 0.2,
    transfer_rate: float = 0.8,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Select the ``drop_share`` of brands to drop per store and slice with the least lost spend.

    ``transfer_rate`` of a dropped brand's spend is redistributed by its substitution shares. Spend
    transferred to a brand the store keeps is retained, and the rest is lost. Brands are dropped
    greedily by marginal loss, which includes spend already transferred to them.

    Returns one row per brand sold in the store, with ``drop_order`` (null if retained),
    ``lost_spend`` for dropped brands and ``gained_spend`` for retained brands.
    """
    if not (0 <= drop_share <= 1 and 0 <= transfer_rate <= 1):
        raise ValueError("drop_share and transfer_rate must lie between 0 and 1")
    shelves = materialize(
        baskets.where(all_not_null(STORE))
        .groupBy(*SLICE_KEYS, STORE, BRAND)
        .agg(zero_if_null(F.sum("spend")).cast("double").alias("brand_spend"))
    )
    transfers = materialize(_compute_store_transfers(shelves, scores, transfer_rate))
    all_rows = shelves.select(*SLICE_KEYS).union(transfers.select(*SLICE_KEYS))
    num_blocks = ceil(count("*") / rows_per_block).alias("blocks")
    block_counts = materialize(all_rows.groupBy(*SLICE_KEYS).agg(num_blocks))

    def with_block(df: DataFrame) -> DataFrame:
        block = pmod(xxhash64(STORE), "blocks")
        return join_replicated(df, block_counts, SLICE_KEYS, [STORE]).withColumn(
            "block", block
        )

    value_schema = (
        f"{shelves.select(STORE).schema.toDDL()}, brand string, brand_spend double, "
        "drop_order int, lost_spend double, gained_spend double"
    )
    optimize_block = partial(_optimize_store_block, drop_share=drop_share)
    group_keys = [*SLICE_KEYS, "block"]
    result = apply_per_cogroup(
        with_block(shelves),
        with_block(transfers),
        group_keys,
        optimize_block,
        value_schema,
    )
    return result.drop("block")


def _compute_store_transfers(
    shelves: DataFrame, scores: DataFrame, transfer_rate: float
) -> DataFrame:
    """Return the transfer share of each substitute pair in every store that sells both brands."""
    shares = scores.select(
        *PAIR_KEY, (transfer_rate * col("chi_sq_pct")).alias("share")
    )
    stocked_x, stocked_y = (
        shelves.select(*SLICE_KEYS, STORE, col(BRAND).alias(b)) for b in BRAND_PAIR_KEYS
    )
    candidates = stocked_x.join(shares, [*SLICE_KEYS, "brand_x"])
    return candidates.join(stocked_y, [*SLICE_KEYS, STORE, "brand_y"], "left_semi")


def _optimize_store_block(
    shelves: pd.DataFrame, transfers: pd.DataFrame, drop_share: float
) -> pd.DataFrame:
    """Optimize each store in a block independently, using only that store's transfers."""
    _, brand_ids, *endpoints = factorize_names(
        shelves[BRAND], transfers["brand_x"], transfers["brand_y"]
    )
    # Sort by brand so that tie-breaking does not depend on row order.
    shelves, brand_ids = shelves.iloc[brand_ids.argsort()], np.sort(brand_ids)
    spend = shelves["brand_spend"].to_numpy()
    share = transfers["share"].to_numpy()
    transfer_rows_by_store = transfers.groupby(STORE).indices
    results = np.empty((3, len(shelves)))
    for store, rows in shelves.groupby(STORE).indices.items():
        transfer_rows = transfer_rows_by_store.get(store, [])
        source, target = (
            np.searchsorted(brand_ids[rows], ids[transfer_rows]) for ids in endpoints
        )
        num_drops = math.floor(round(len(rows) * drop_share, 9))
        results[:, rows] = _optimize_store_assortment(
            spend[rows], source, target, share[transfer_rows], num_drops
        )
    return shelves.assign(
        drop_order=results[0], lost_spend=results[1], gained_spend=results[2]
    )


def _optimize_store_assortment(
    spend: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    share: np.ndarray,
    num_drops: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return drop order (NaN if retained), lost spend and gained spend per brand in one store."""
    transferable = spend[source] * share
    marginal_loss = spend - np.bincount(source, transferable, len(spend))
    drop_order = np.full(len(spend), np.nan)
    for step in range(1, num_drops + 1):
        brand = marginal_loss.round(6).argmin()
        drop_order[brand], marginal_loss[brand] = step, np.inf
        # Transfers between this brand and another are now lost if the other is also dropped.
        marginal_loss[target[source == brand]] += transferable[source == brand]
        marginal_loss[source[target == brand]] += transferable[target == brand]
    is_retained = np.isnan(drop_order)
    transferred = transferable * (~is_retained[source] & is_retained[target])
    lost_spend = np.where(
        is_retained, 0, spend - np.bincount(source, transferred, len(spend))
    )
    return drop_order, lost_spend, np.bincount(target, transferred, len(spend))
