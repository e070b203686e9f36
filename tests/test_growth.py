"""Tests for growth eligibility, ranking and validation with hand-computed expected values."""

import math

import pandas as pd
import pytest

from tests.comparison import (
    assert_results_equal,
    spark_to_pandas,
    rows,
    run_reference_sql,
)
from tests.samples import feature, generate_messy_lines, table, write_tables
from tillmark.columns import ITEM_KEYS
from tillmark.operators.growth import ranking, validation
from tillmark.operators.growth.eligibility import GrowthRules, eligible_brands
from tillmark.operators.growth.market import market_totals
from tillmark.plans.growth import shopper_growth_features
from tillmark.sources.scratch import materialize

# Target sales, growth rate and prediction. The fourth brand's growth is exactly the mean.
SEVEN_BRANDS = [
    (170, 1.75, 0.9),
    (150, 1.5, 0.8),
    (130, 1.25, 0.1),
    (160, 1.0, 0.5),
    (140, 0.75, 0.2),
    (120, 0.5, -0.4),
    (110, 0.25, -0.7),
]


@pytest.fixture(scope="module")
def eligible(spark):
    brands = [
        feature(n, target_sales=sales, target_cagr_sales=growth)
        for n, (sales, growth, _) in enumerate(SEVEN_BRANDS, 1)
    ]
    return table(spark, "brand_features", brands)


@pytest.fixture(scope="module")
def actual(eligible):
    return ranking.growth_ranking(eligible)


@pytest.fixture(scope="module")
def scored(spark, eligible):
    predictions = [
        {"row_id": n, "prediction": row[2]} for n, row in enumerate(SEVEN_BRANDS, 1)
    ]
    predictions = table(spark, "brand_predictions", predictions)
    return materialize(ranking.backtest_with_category_ranks(eligible, predictions))


def test_scores_ranks_quintiles_and_cutoff(scored):
    columns = (
        "row_id",
        "actual_score",
        "actual_rank",
        "actual_quintile",
        "pred_rank",
        "cutoff",
    )
    expected = [
        (1, 1.5, 1, 1, 1, 2),
        (2, 0.75, 3, 2, 2, 2),
        (3, 0, 4, 3, 5, 2),
        (4, 1, 2, 1, 3, 2),
        (5, -0.25, 5, 4, 4, 2),
        (6, -1, 6, 5, 6, 2),
        (7, -1.5, 7, 5, 7, 2),
    ]
    assert rows(scored, *columns) == [pytest.approx(row) for row in expected]


def test_confusion_report_is_union_of_component_reports(scored):
    expected_by_report = {
        validation.confusion_cells: [
            ("FN", 1, 7),
            ("FP", 1, 7),
            ("TN", 4, 7),
            ("TP", 1, 7),
        ],
        validation.class_rates: [
            ("FNR", 1, 2),
            ("FPR", 1, 5),
            ("TNR", 4, 5),
            ("TPR", 1, 2),
        ],
        validation.predictive_values: [
            ("Failure-Bad", 1, 2),
            ("Failure-Good", 1, 5),
            ("Precision-Bad", 4, 5),
            ("Precision-Good", 1, 2),
        ],
        validation.accuracy: [
            ("Overall Accuracy Rate", 5, 7),
            ("Overall Error Rate", 2, 7),
        ],
    }
    for report, expected in expected_by_report.items():
        assert rows(report(scored)) == [(*row, row[1] / row[2]) for row in expected]
    full_report = validation.confusion_report(scored).drop("percentage")
    assert rows(full_report) == sorted(
        row for report_rows in expected_by_report.values() for row in report_rows
    )


def test_correlations(scored):
    correlations = {
        row[:2]: row[2] for row in rows(validation.score_correlations(scored))
    }
    assert correlations["predicted_score", "actual_score"] == pytest.approx(
        0.967302, abs=1e-6
    )
    assert correlations["pred_rank", "actual_rank"] == pytest.approx(0.928571, abs=1e-6)


def test_fixed_size_reports_return_all_rows_for_empty_input(scored):
    empty_df = scored.where("row_id < 0")
    assert (
        rows(validation.confusion_report(empty_df), "value", "percentage")
        == [(0, None)] * 14
    )
    assert (
        rows(validation.quintile_crosstab(empty_df), "brand_count", "share")
        == [(0, None)] * 25
    )
    assert rows(validation.score_correlations(empty_df), "correlation") == [(None,)] * 9
    assert validation.cutoff_sweep(empty_df).isEmpty()


def test_perfect_predictions_have_no_misclassifications(actual):
    backtest = ranking.backtest(
        actual, actual.selectExpr("row_id", "actual_score AS prediction")
    )
    assert rows(validation.confusion_counts(backtest), "tp", "fp", "fn", "tn") == [
        (2, 0, 0, 5)
    ]


def test_eligibility_boundary_values(spark):
    brands = [feature(1, numstores=25), feature(2), feature(3), feature(4)]
    brands += [
        feature(5, preperiod_sps=math.nan),
        feature(6, promo_share=math.inf, category=None),
    ]
    amounts = {"b1": 1.0, "b2": 1e8, "b3": 1e8 + 0.01, "b5": 1.0, "b6": None}
    sales = [
        {"brand": brand, "total_us_sales": amount} for brand, amount in amounts.items()
    ]
    features = table(spark, "brand_features", brands)
    totals = market_totals(table(spark, "market_sales", sales))
    eligible_rows = rows(
        eligible_brands(features, totals), "row_id", "category", "promo_share"
    )
    assert eligible_rows == [(2, "soda", 1), (6, None, 0)]
    custom_rules = GrowthRules(min_stores=24, max_market_sales=10)
    assert rows(eligible_brands(features, totals, custom_rules), "row_id") == [
        (1,),
        (6,),
    ]


def test_ranking_is_empty_for_constant_growth_rate(spark):
    constant_growth_brands = [feature(n, target_cagr_sales=0.1) for n in range(7)]
    assert ranking.growth_ranking(
        table(spark, "brand_features", constant_growth_brands)
    ).isEmpty()


def test_tied_scores_share_quintile_and_category_rank_but_not_global_rank(spark):
    tied_brands = [
        feature(9) | {"row_id": n, "brand": brand} for n, brand in [(2, "b"), (3, "B")]
    ]
    ranked = ranking.growth_ranking(
        table(spark, "brand_features", [feature(1), *tied_brands])
    )
    ranked = ranking.category_rank(ranked, "actual_score", "category_rank")
    assert rows(
        ranked, "row_id", "actual_rank", "actual_quintile", "category_rank"
    ) == [
        (1, 3, 5, 2),
        (2, 2, 3, 1),
        (3, 1, 3, 1),
    ]


@pytest.mark.parametrize("buckets", [4, 5])
def test_quantile_buckets_match_pandas_qcut_across_group_sizes(spark, buckets):
    brands = [
        feature(100 * size + n, department=str(size))
        for size in range(2, 40)
        for n in range(size)
    ]
    partition_cols = ["department"]
    ranked = ranking.with_global_rank(
        table(spark, "brand_features", brands), "target_sales", "rank", partition_cols
    )
    result = spark_to_pandas(
        ranking.with_quantile_bucket(
            ranked, "target_sales", "rank", "bucket", buckets, partition_cols
        )
    )
    for _, group in result.groupby("department"):
        expected = buckets - pd.qcut(group["target_sales"], buckets, labels=False)
        assert group["bucket"].tolist() == expected.tolist()


def test_shopper_features_match_first_year_metrics(spark, messy_dir, tmp_path):
    first_year_lines = [
        row for row in generate_messy_lines() if row["fis_week_id"] in range(4)
    ]
    single_period_lines = [row | {"fis_quarter_id": "all"} for row in first_year_lines]
    first_year_dir = write_tables(tmp_path, purchase_lines=single_period_lines)
    metrics = {
        "repeat_rate_job": ["brand_hhs", "brand_repeatrate_adj"],
        "adjusted_penetration": ["penetration"],
        "loyalty_whole_history": [
            "exclusive_share",
            "fav_share_ratio",
            "sor_revenue",
            "sor_units",
        ],
    }
    expected = run_reference_sql(messy_dir, "same_weeks_growth")
    for name, columns in metrics.items():
        expected = expected.join(
            run_reference_sql(first_year_dir, name).select([*ITEM_KEYS, *columns]),
            ITEM_KEYS,
        )
    assert_results_equal(shopper_growth_features(spark, messy_dir), expected)
