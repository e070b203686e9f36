"""Bootstrap confidence intervals for substitution shares.

Each resample gives every household a Poisson weight derived from a hash of its ID. Purchases are
paired only once, and each count becomes a vector of summed weights with one entry per resample.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tillmark.columns import BRAND_PAIR_KEYS, HOUSEHOLD, SLICE_KEYS
from tillmark.functions.numeric import SCORE_DECIMALS, zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.grouping import (
    apply_per_group,
    apply_per_cogroup,
    join_replicated,
)
from tillmark.operators.purchases.repertoires import build_repertoires
from tillmark.operators.substitution.counts import symmetrize_pairs, count_pairs
from tillmark.operators.substitution.scores import PAIR_KEY
from tillmark.sources.scratch import materialize

# Slices are sharded by ``brand_x`` into roughly this many pairs to bound array sizes per task.
PAIRS_PER_SHARD = 20_000

_SHARD_KEY = (*SLICE_KEYS, "shard")
_NUM_SALTS = 8
# CDF of the Poisson(1) distribution at 0, 1, ... 11, scaled by 2**32.
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(k) for k in range(12)]
).astype("u4")


def bootstrap_share_intervals(
    purchases: DataFrame,
    min_xy: int = 1,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
    pairs_per_shard: int = PAIRS_PER_SHARD,
) -> DataFrame:
    """Compute a percentile interval (``pct_low``, ``pct_high``) for each substitute pair's share.

    Each resample is fully rescored, including the slice means. ``selection_rate`` is the fraction
    of resamples in which the pair is still a substitute; in the others its share is 0.
    ``is_stable`` means the interval excludes 0. The ``min_xy`` threshold on shared buyers is
    applied before resampling, because a household sampled twice is still one household.
    """
    counts = materialize(_compute_resampled_counts(purchases, resamples, seed))
    pairs = counts.where(all_not_null("brand_y"))
    buyers = counts.where(isnull("brand_y"))
    shard_counts = buyers.groupBy(*SLICE_KEYS).agg(
        ceil(count("*") ** 2 / pairs_per_shard).alias("shards")
    )
    pairs = join_replicated(
        pairs, materialize(shard_counts), SLICE_KEYS, BRAND_PAIR_KEYS
    )

    shard_ids = explode(sequence(lit(0), col("shards") - 1))
    buyers_with_rates = buyers.join(
        _compute_separate_basket_rates(pairs), list(SLICE_KEYS)
    )
    tails = [(1 - confidence) / 2, (1 + confidence) / 2]
    intervals = apply_per_cogroup(
        _with_shard(symmetrize_pairs(pairs.where(col("buyers")[0] > min_xy))),
        buyers_with_rates.withColumn("shard", shard_ids),
        _SHARD_KEY,
        partial(_compute_shard_intervals, tails=tails),
        "brand_x string, brand_y string, hshd_xy bigint, chi_sq_pct double, "
        "pct_low double, pct_high double, selection_rate double",
    )
    return intervals.drop("shard").withColumn("is_stable", col("pct_low") > 0)


def household_seed(seed: int) -> Column:
    """Return the per-household seed used to generate its resample weights."""
    return xxhash64(lit(seed), HOUSEHOLD)


def generate_resample_weights(
    household_seeds: np.ndarray, resamples: int
) -> np.ndarray:
    """Generate a household-by-resample weight matrix. Column 0 is the observed sample."""
    offsets = np.arange(resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = household_seeds.view(np.uint64)[:, None] + offsets
    # The mixing steps of the SplitMix64 generator.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> shift) * np.uint64(factor)
    draws = (bits >> 32).astype(np.uint32)
    weights = np.zeros(bits.shape, np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS:
        weights += draws >= threshold
    weights[:, 0] = 1
    return weights


def _compute_resampled_counts(
    purchases: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Count ``buyers`` in every resample at the pair, brand and slice levels.

    Brand rows have a null ``brand_y``, and slice rows have both brands null. ``apart`` counts the
    buyers of a pair who never bought both brands in the same basket.
    """
    pairs = count_pairs(purchases, [*SLICE_KEYS, HOUSEHOLD]).drop("hshd_xy")
    brand_or_null = explode(array_append("brands", lit(None).cast("string"))).alias(
        "brand_x"
    )
    brands = build_repertoires(purchases).select(*SLICE_KEYS, HOUSEHOLD, brand_or_null)
    facts = pairs.unionByName(brands, allowMissingColumns=True).select(
        struct(*PAIR_KEY).alias("key"),
        household_seed(seed).alias("lot"),
        col("hshd_same").eqNullSafe(0).alias("is_apart"),
    )

    def compute_weights(batch: pa.RecordBatch) -> list[np.ndarray]:
        weights = generate_resample_weights(batch["lot"].to_numpy(), resamples)
        return [weights, weights * batch["is_apart"].to_numpy(False)[:, None]]

    def unpack_sums(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("buyers", "apart")
        ]

    partial_sums = _sum_by_key(facts, compute_weights, [pmod("lot", lit(_NUM_SALTS))])
    return _sum_by_key(partial_sums, unpack_sums).select("key.*", "buyers", "apart")


def _sum_by_key(
    df: DataFrame,
    get_vectors: Callable[[pa.RecordBatch], list[np.ndarray]],
    salts: Sequence[Column] = (),
) -> DataFrame:
    """Sum the two vectors from ``get_vectors`` per partition and ``key``, one batch at a time."""

    def to_record_batch(keys: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * sums.shape[2]
        buyers, apart = (
            pa.ListArray.from_arrays(offsets, matrix.ravel()) for matrix in sums
        )
        return pa.record_batch({"key": keys, "buyers": buyers, "apart": apart})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_digest = None
        pending_key = None
        pending_sums = None
        for batch in filter(len, batches):
            digests = batch["digest"].to_numpy(False)
            group_starts = np.flatnonzero(np.append(True, digests[1:] != digests[:-1]))
            sums = np.stack(
                [
                    np.add.reduceat(matrix, group_starts, dtype=np.int64)
                    for matrix in get_vectors(batch)
                ]
            )
            if digests[0] == pending_digest:
                sums[:, :1] += pending_sums
            elif pending_digest is not None:
                yield to_record_batch(pending_key, pending_sums)
            keys = batch["key"].take(group_starts)
            yield to_record_batch(keys[:-1], sums[:, :-1])
            pending_digest = digests[-1]
            pending_key = keys[-1:]
            pending_sums = sums[:, -1:]
        if pending_digest is not None:
            yield to_record_batch(pending_key, pending_sums)

    hashed_df = df.withColumn("digest", md5(to_json("key")))
    key_type = df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, buyers array<long>, apart array<long>"
    sorted_df = hashed_df.repartition("digest", *salts).sortWithinPartitions("digest")
    return sorted_df.mapInArrow(aggregate_partition, schema)


def _with_shard(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("shard", pmod(xxhash64("brand_x"), "shards"))


def _compute_separate_basket_rates(pairs: DataFrame) -> DataFrame:
    """Average the share of separate-basket buyers across pairs, per slice and resample."""

    def compute_partial_sums(shard: pd.DataFrame) -> pd.DataFrame:
        hshd_xy = _stack_vectors(shard["buyers"])
        hshd_diff = _stack_vectors(shard["apart"])
        sums = {
            "rates": _safe_divide(hshd_diff, hshd_xy).sum(0),
            "pairs": np.count_nonzero(hshd_xy, axis=0),
        }
        return pd.DataFrame({"resample": np.arange(hshd_xy.shape[1]), **sums})

    value_schema = "resample int, rates double, pairs bigint"
    rates_by_resample = sort_array(collect_list(struct("resample", "rate")))
    return (
        apply_per_group(
            _with_shard(pairs),
            [*_SHARD_KEY, "shards"],
            compute_partial_sums,
            value_schema,
        )
        .groupBy(*SLICE_KEYS, "shards", "resample")
        .agg(zero_if_null(safe_divide(F.sum("rates"), F.sum("pairs"))).alias("rate"))
        .groupBy(*SLICE_KEYS, "shards")
        .agg(rates_by_resample["rate"].alias("diff_rates"))
    )


def _compute_shard_intervals(
    pairs: pd.DataFrame, buyers: pd.DataFrame, tails: list[float]
) -> pd.DataFrame:
    """Compute share intervals for one shard's pairs, given the ``buyers`` rows of its slice."""
    hshd_xy = _stack_vectors(pairs["buyers"])
    hshd_diff = _stack_vectors(pairs["apart"])
    is_brand = buyers["brand_x"].notna()
    brand_buyers, slice_buyers = (
        _stack_vectors(buyers["buyers"][mask]) for mask in (is_brand, ~is_brand)
    )

    x, y = (
        pd.Index(buyers["brand_x"][is_brand]).get_indexer(pairs[brand_col])
        for brand_col in BRAND_PAIR_KEYS
    )
    expected = (
        _safe_divide(brand_buyers[x] * brand_buyers[y], slice_buyers)
        * buyers["diff_rates"][0]
    )
    is_substitute = _safe_divide(hshd_diff, expected).round(SCORE_DECIMALS) > 1
    chi_sq = is_substitute * _safe_divide((hshd_diff - expected) ** 2, expected)
    totals = np.zeros_like(brand_buyers)
    np.add.at(totals, x, chi_sq)

    is_observed_substitute = is_substitute[:, 0]
    shares = _safe_divide(chi_sq, totals[x])[is_observed_substitute]
    low, high = np.quantile(shares[:, 1:], tails, axis=1)
    return pairs[is_observed_substitute].assign(
        hshd_xy=hshd_xy[is_observed_substitute, 0].astype("int64"),
        chi_sq_pct=shares[:, 0],
        pct_low=low,
        pct_high=high,
        selection_rate=is_substitute[is_observed_substitute, 1:].mean(1),
    )


def _stack_vectors(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
