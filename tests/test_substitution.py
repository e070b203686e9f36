"""Test substitution scores against hand-computed values, and the bootstrap against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import (
    assert_results_equal,
    spark_to_pandas,
    rows,
    run_reference_sql,
)
from tests.samples import make_basket_lines, table
from tillmark.operators.substitution import resampling, scores
from tillmark.plans.inputs import Inputs
from tillmark.plans.substitution import substitution_confidence_intervals

TWELVE_HOUSEHOLDS = (
    "A B",
    "A B",
    "AB",
    "A C",
    "A C",
    "BC",
    "BC",
    "D",
    "D",
    "D",
    "D",
    "D",
)


@pytest.fixture
def purchases(spark):
    return lambda records: table(spark, "purchase_lines", records)


def test_scores_match_hand_computed_values(purchases):
    scores_df = scores.substitution_scores(
        purchases(make_basket_lines(*TWELVE_HOUSEHOLDS))
    )
    metric_columns = (
        "partial",
        "chi_sq",
        "comp_chi_sq",
        "chi_sq_pct",
        "comp_chi_sq_pct",
    )
    expected = [
        ("A", "B", 3, 1, 1.728, 0.613407, 0.005926, 0.329907, 0.007937),
        ("A", "C", 2, 0, 2.16, 1.245926, 0.740741, 0.670093, 0.992063),
        ("B", "A", 3, 1, 1.728, 0.613407, 0.005926, 1, 1),
        ("C", "A", 2, 0, 2.16, 1.245926, 0.740741, 1, 1),
    ]
    actual = rows(
        scores_df, "brand_x", "brand_y", "hshd_xy", "hshd_same", *metric_columns
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_pairs_at_min_xy_count_toward_means_but_are_not_scored(purchases):
    scores_df = scores.substitution_scores(
        purchases(make_basket_lines(*TWELVE_HOUSEHOLDS)), min_xy=2
    )
    assert rows(scores_df, "brand_x", "partial") == [
        (x, pytest.approx(1.728)) for x in "AB"
    ]


def test_pairs_below_min_xy_are_excluded_from_means(purchases):
    pairs_df = scores.compute_pair_expectations(
        purchases(make_basket_lines(*TWELVE_HOUSEHOLDS)), min_xy=3
    )
    assert rows(pairs_df, "e_diff") == [(pytest.approx(25 / 12 * 2 / 3),)] * 2


def test_complement_scores_are_null_without_shared_baskets(purchases):
    scores_df = scores.substitution_scores(
        purchases(make_basket_lines("A B", "A B", "C"))
    )
    assert (
        rows(scores_df, "comp_chi_sq", "comp_chi_sq_tot", "comp_chi_dist")
        == [(None, 0, None)] * 2
    )


def test_slices_are_scored_independently(purchases):
    soda_lines = make_basket_lines(*TWELVE_HOUSEHOLDS)
    combined_df = scores.substitution_scores(
        purchases(soda_lines + make_basket_lines("ABC", "A D", category="chips"))
    )
    assert_results_equal(
        combined_df.where("category = 'soda'"),
        scores.substitution_scores(purchases(soda_lines)),
    )


def test_intervals_report_published_shares_with_valid_bounds(spark, messy_dir):
    intervals = substitution_confidence_intervals(
        spark, messy_dir, resamples=50
    ).toArrow()
    columns = [*scores.PAIR_KEY, "hshd_xy", "chi_sq_pct"]
    assert_results_equal(
        intervals.select(columns),
        run_reference_sql(messy_dir, "substitutes").select(columns),
    )
    assert intervals.to_pandas().eval("0 <= pct_low <= pct_high <= 1 + 1e-12").all()


def reference_weighted_shares(
    purchases_pdf: pd.DataFrame, weights: pd.Series
) -> pd.Series:
    """Compute substitution shares in pandas, applying a frequency weight to each household."""
    purchases_pdf = purchases_pdf.assign(weight=weights)
    buyer_counts = (
        purchases_pdf.drop_duplicates(["hshd_id", "brand"])
        .groupby("brand")["weight"]
        .sum()
    )
    pairs = purchases_pdf.merge(purchases_pdf, on=["hshd_id", "weight"]).query(
        "brand_x != brand_y"
    )
    pairs = pairs.assign(
        apart=pairs.eval("weight * (transaction_fid_x != transaction_fid_y)")
    )
    household_pairs = pairs.groupby(["brand_x", "brand_y", "hshd_id"])[
        ["weight", "apart"]
    ].min()
    pair_counts = household_pairs.assign(shared=1).groupby(["brand_x", "brand_y"]).sum()
    buyers_x, buyers_y = (
        buyer_counts[pair_counts.index.get_level_values(level)].to_numpy()
        for level in (0, 1)
    )
    total_households = purchases_pdf.drop_duplicates("hshd_id")["weight"].sum()
    expected = (
        buyers_x
        * buyers_y
        / total_households
        * (pair_counts["apart"] / pair_counts["weight"]).mean()
    )
    is_selected = ((pair_counts["apart"] / expected).round(12) > 1) & (
        pair_counts["shared"] > 1
    )
    chi_sq = ((pair_counts["apart"] - expected) ** 2 / expected).where(is_selected, 0)
    return (chi_sq / chi_sq.groupby("brand_x").transform("sum")).fillna(0)


def test_households_get_independent_poisson_weights():
    weights = resampling.generate_resample_weights(np.arange(5000), resamples=40)[:, 1:]
    stats = (weights.mean(), weights.var(), (weights == 0).mean())
    assert stats == pytest.approx((1, 1, 0.368), abs=0.01)
    assert np.abs(np.corrcoef(weights.T) - np.eye(40)).max() < 0.07


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_sharded_intervals_match_brute_force_bootstrap(spark, messy_dir, small_batches):
    slice_filter = "category = 'soda' AND fis_quarter_id = '2023Q1'"
    purchases_df = Inputs(spark, messy_dir).purchases_in_scope().where(slice_filter)
    actual = spark_to_pandas(
        resampling.bootstrap_share_intervals(
            purchases_df, resamples=20, seed=5, pairs_per_shard=40
        )
    )
    actual = actual.set_index(["brand_x", "brand_y"])

    purchases_pdf = spark_to_pandas(
        purchases_df.withColumn("lot", resampling.household_seed(seed=5))
    )
    resample_weights = (
        resampling.generate_resample_weights(
            purchases_pdf["lot"].to_numpy(), resamples=20
        )
        .T[1:]
        .astype(int)
    )
    shares = pd.concat(
        [
            reference_weighted_shares(purchases_pdf, weights)
            for weights in resample_weights
        ],
        axis=1,
    )
    shares = shares.loc[actual.index]
    assert len(actual) > 10
    np.testing.assert_allclose(
        actual["pct_low"], shares.quantile(0.025, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["pct_high"], shares.quantile(0.975, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(actual["selection_rate"], (shares > 0).mean(axis=1))


def test_only_well_supported_pairs_are_stable(purchases):
    households = ["A B"] * 60 + ["C D"] * 2 + ["E"] * 200
    intervals_df = resampling.bootstrap_share_intervals(
        purchases(make_basket_lines(*households))
    )
    assert rows(
        intervals_df.where(col("brand_x") < col("brand_y")), "brand_x", "is_stable"
    ) == [
        ("A", True),
        ("C", False),
    ]
