"""Tests that compare approximate aggregations with exact results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.comparison import spark_to_pandas, rows, run_reference_sql_as_pandas
from tillmark.operators.core.cooccurrence import count_co_occurrences_from_rows
from tillmark.operators.growth.ranking import estimate_quintiles
from tillmark.operators.purchases import estimates as sketches
from tillmark.plans import estimates
from tillmark.plans.growth import approx_growth_quintiles
from tillmark.sources.warehouse import Warehouse

ITEM_KEYS = ["category", "brand"]
BRAND_QUARTER_KEYS = [*ITEM_KEYS, "fis_quarter_id"]


@pytest.fixture(scope="module")
def baskets(messy_dir) -> pd.DataFrame:
    return run_reference_sql_as_pandas(messy_dir, "basket_rollup")


def assert_close(estimated: pd.Series, exact: pd.Series) -> None:
    assert sorted(estimated.index) == sorted(exact.index)
    assert ((estimated - exact).abs() / np.maximum(2, 0.05 * exact) <= 1).all()


def make_high_cardinality_purchases(spark, buyers_by_brand: dict[str, range]):
    """Build purchases for one store-week with enough households to force sketch approximation."""
    id_ranges = [
        (brand, ids.start, ids.stop - 1) for brand, ids in buyers_by_brand.items()
    ]
    return spark.sql(
        f"SELECT * FROM VALUES {str(id_ranges)[1:-1]} AS (brand, low, high)"
    ).selectExpr(
        *(
            "'soda' AS category",
            "brand",
            "explode(sequence(bigint(low), high)) AS hshd_id",
        ),
        *("'Q' AS fis_quarter_id", "1 AS fis_week_id", "1 AS store_id", "1 AS units"),
        "CAST(hshd_id AS DECIMAL(38, 4)) AS spend",
    )


def test_exposed_households(spark, messy_dir, baskets):
    result = spark_to_pandas(
        estimates.approx_exposed_households(spark, messy_dir)
    ).set_index(BRAND_QUARTER_KEYS)
    exact = run_reference_sql_as_pandas(messy_dir, "exposed_households").set_index(
        BRAND_QUARTER_KEYS
    )
    assert_close(result["est_tot_hhs"], exact["tot_hhs"])
    store_weeks = (
        baskets[[*BRAND_QUARTER_KEYS, "store_id", "fis_week_id"]]
        .dropna()
        .drop_duplicates()
    )
    assert (
        result["store_weeks"].to_dict()
        == store_weeks.groupby(BRAND_QUARTER_KEYS).size().to_dict()
    )


def test_exposed_households_at_high_cardinality(spark):
    result = sketches.estimate_exposed_households(
        make_high_cardinality_purchases(spark, {"A": range(200_000), "B": range(1)})
    )
    assert rows(result, "est_tot_hhs") == [(pytest.approx(200_000, rel=0.05),)] * 2


def test_rolling_buyers_and_merged_sketches_approximate_exact_counts(
    spark, messy_dir, output_dir, baskets
):
    result = spark_to_pandas(
        estimates.approx_rolling_buyers(spark, messy_dir, output_dir, weeks=3)
    )
    result = result.set_index([*ITEM_KEYS, "fis_week_id"])
    windows = pd.concat(
        baskets[baskets["fis_week_id"].between(end - 2, end)].assign(fis_week_id=end)
        for end in range(12)
    ).groupby([*ITEM_KEYS, "fis_week_id"])
    assert_close(result["est_buyers"], windows["hshd_id"].nunique())
    assert result["units"].to_dict() == windows["units"].sum().to_dict()

    weekly_sketches = Warehouse(spark, output_dir).read("weekly_buyer_sketches")
    merged = spark_to_pandas(
        sketches.merge_buyer_sketches(weekly_sketches.where("fis_week_id < 8"))
    ).set_index(ITEM_KEYS)
    exact = baskets.query("fis_week_id < 8").groupby(ITEM_KEYS)["hshd_id"].nunique()
    assert_close(merged["est_buyers"], exact)


def test_spend_quantiles_are_observed_values_within_rank_error(
    spark, messy_dir, baskets
):
    result = spark_to_pandas(
        estimates.approx_buyer_spend_quantiles(spark, messy_dir)
    ).set_index(BRAND_QUARTER_KEYS)
    buyer_spends = (
        baskets.groupby([*BRAND_QUARTER_KEYS, "hshd_id"])["spend"]
        .sum()
        .groupby(BRAND_QUARTER_KEYS)
    )
    assert len(result) == buyer_spends.ngroups
    for key, spends in buyer_spends:
        row, n = result.loc[key], len(spends)
        assert row["buyers"] == n
        for percentile in (25, 50, 75, 95):
            within_rank_error = (
                abs(np.arange(1, n + 1) - percentile * n / 100) <= 1 + n / 100
            )
            assert row[f"p{percentile}"] in np.sort(spends)[within_rank_error]


def test_spend_quantiles_at_high_cardinality(spark):
    result = sketches.estimate_buyer_spend_quantiles(
        make_high_cardinality_purchases(spark, {"A": range(100_000)})
    ).first()
    quantiles = [float(result[name]) for name in ("p25", "p50", "p75", "p95")]
    assert quantiles == pytest.approx([25_000, 50_000, 75_000, 95_000], abs=1000)


def test_heavy_hitters_match_exact_counts_on_messy_data(spark, messy_dir):
    lines = pd.read_parquet(
        f"{messy_dir}/purchase_lines.parquet", dtype_backend="pyarrow"
    )
    counts = lines.groupby(["fis_quarter_id", "hshd_id"]).size()
    totals = counts.groupby("fis_quarter_id").transform("sum")
    expected = [
        (*key, totals[key], n) for key, n in counts.items() if n / totals[key] >= 0.005
    ]
    assert rows(estimates.approx_heavy_households(spark, messy_dir)) == sorted(expected)


def test_heavy_hitters_when_households_exceed_sketch_capacity(spark):
    household_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id % 50021 END AS hshd_id"
    lines = spark.range(400_000).selectExpr(household_expr, "'Q' AS fis_quarter_id")
    result = sketches.find_heavy_hitter_households(lines)
    assert rows(result) == [("Q", -1, 400_000, pytest.approx(2000, abs=400))]


def test_buyer_overlap_finds_similar_items(spark, messy_dir, baskets):
    buyers = baskets.groupby(ITEM_KEYS)["hshd_id"].agg(set)
    buyers = {
        item: households for item, households in buyers.items() if len(households) >= 5
    }
    jaccard = {
        (*a, *b): len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b])
        for a in buyers
        for b in buyers
        if a < b
    }
    result = {
        row[:4]: row[4:]
        for row in rows(estimates.approx_buyer_overlap(spark, messy_dir))
    }
    similar_pairs = {pair for pair, value in jaccard.items() if value >= 0.2}
    assert len(similar_pairs & result.keys()) >= 0.95 * len(similar_pairs) > 0
    for pair, estimated in result.items():
        exact = (len(buyers[pair[:2]]), len(buyers[pair[2:]]), jaccard[pair])
        assert jaccard[pair] >= 0.1 and estimated == pytest.approx(exact, abs=0.1)


def test_buyer_overlap_at_high_cardinality(spark):
    buyers = {
        "A": range(30_000),
        "B": range(18_000, 48_000),
        "C": range(44_000, 74_000),
    }
    result = sketches.estimate_buyer_overlap(
        make_high_cardinality_purchases(spark, buyers)
    )
    assert rows(result, "brand_a", "brand_b", "est_similarity") == [
        ("A", "B", pytest.approx(0.25, abs=0.03))
    ]


def test_bucket_spanning_multiple_tiles_counts_each_pair_once(spark):
    buckets = [
        range(100),
        range(90, 122),
        range(89, 122),
        range(5, 7),
        range(5, 7),
        range(1),
    ]
    members = [(bucket, item) for bucket, items in enumerate(buckets) for item in items]
    result = count_co_occurrences_from_rows(
        spark.createDataFrame(members, "b int, i int"), "b", "i", ("x", "y")
    )
    expected = Counter(pair for items in buckets for pair in combinations(items, 2))
    assert {
        row[:2]: row[2] for row in rows(result.groupBy("x", "y").sum("sets"))
    } == expected


def test_estimated_quintiles_are_exact_for_small_input(spark, messy_dir):
    joined = spark_to_pandas(approx_growth_quintiles(spark, messy_dir)).merge(
        run_reference_sql_as_pandas(messy_dir, "growth_ranking"),
        on="row_id",
        how="outer",
    )
    expected_winner = joined.groupby(joined["actual_score_y"].round(12))[
        "actual_winner"
    ].transform("max")
    assert (joined["est_quintile"] == joined["actual_quintile"]).all()
    assert (joined["est_winner"] == expected_winner).all()


def test_estimated_quintile_boundaries_are_within_tolerance_for_large_input(spark):
    estimated = estimate_quintiles(
        spark.range(200_000).selectExpr("double(id) AS actual_score")
    )
    lower_bounds = estimated.groupBy("est_quintile", "est_winner").min("actual_score")
    expected = [
        (1, 1, 160),
        (2, 0, 120),
        (2, 1, 150),
        (3, 0, 80),
        (4, 0, 40),
        (5, 0, 0),
    ]
    assert rows(lower_bounds) == [
        (q, w, pytest.approx(1000 * k, abs=200)) for q, w, k in expected
    ]
