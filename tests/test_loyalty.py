"""Tests for loyalty metrics against hand-calculated results."""

import pytest

from tests.comparison import rows
from tests.samples import make_purchase_line, make_basket_lines, make_soda_lines, table
from tillmark.operators.purchases import loyalty


@pytest.fixture
def lines(spark):
    return lambda records: table(spark, "purchase_lines", records)


@pytest.mark.parametrize("period", ["fis_quarter_id", None])
def test_scorecard_metrics(lines, period):
    scorecard_df = loyalty.build_indexed_scorecard(lines(make_soda_lines()), period)
    metric_cols = ("exclusive_share", "fav_share_ratio", "sor_revenue", "sor_units")
    assert rows(scorecard_df, "brand", *metric_cols, "ind_exclusive_share") == [
        ("A", 2 / 4, 34 / 38, 38 / 56, 9 / 14, 2),
        ("B", 0, 1, 18 / 28, 5 / 8, 0),
    ]


def test_voided_purchase_counts_as_category_visit(lines):
    records = [
        make_purchase_line(1, 1, "A"),
        make_purchase_line(1, 2, "B"),
        make_purchase_line(1, 2, "B", qty=-1, spend=-1),
    ]
    summary_df = loyalty.household_brand_summary(lines(records))
    assert rows(summary_df, "brand", "hh_comm_visits", "hh_upc_visits") == [("A", 2, 1)]
    assert rows(loyalty.summarize_returning_buyers(lines(records)), "brand") == [("A",)]


def test_two_brand_basket_counts_as_one_category_visit_and_two_brand_visits(lines):
    summary_df = loyalty.household_brand_summary(lines(make_basket_lines("AB A", "AB")))
    scored_df = loyalty.add_engagement_score(summary_df)
    assert rows(
        scored_df, "hshd_id", "brand", "hh_comm_visits", "pct_hh_sub_visits"
    ) == [
        (1, "A", 2, 2 / 3),
        (1, "B", 2, 1 / 3),
    ]


def test_min_category_visits_is_configurable(lines):
    lines_df = lines(make_basket_lines("A A", "A A B"))
    summary_df = loyalty.household_brand_summary(lines_df, min_category_visits=3)
    assert rows(summary_df, "hshd_id", "brand") == [(2, "A"), (2, "B")]


def test_visits_are_combined_across_quarters_only_when_period_is_none(lines):
    cross_quarter_df = lines(
        [make_purchase_line(1, 1, "A"), make_purchase_line(1, 2, "A", quarter=None)]
    )
    assert loyalty.build_loyalty_scorecard(cross_quarter_df).isEmpty()
    assert rows(
        loyalty.build_loyalty_scorecard(cross_quarter_df, period=None), "total_hhs"
    ) == [(1,)]


def test_index_is_null_when_mean_is_zero(lines):
    scorecard_df = loyalty.build_indexed_scorecard(lines(make_basket_lines("A B")))
    assert (
        rows(scorecard_df, "avg_exclusive_share", "ind_exclusive_share")
        == [(0, None)] * 2
    )


def test_brands_tie_when_engagement_differs_only_by_rounding_error(lines):
    brand_totals = [("A", 1, 2, 3), ("B", 3, 2, 1), ("C", 6, 6, 6)]
    records = []
    for i, (brand, spend, units, visits) in enumerate(brand_totals):
        records += [
            make_purchase_line(1, 10 * i + visit, brand, spend=0)
            for visit in range(visits)
        ]
        records += [
            make_purchase_line(1, 10 * i, brand, spend=spend, qty=units - visits)
        ]
    ranked_df = loyalty.rank_household_brands(lines(records))
    assert len(set(rows(ranked_df, "rank_summ"))) == 3
    assert rows(ranked_df, "brand", "product_rank") == [("A", 2), ("B", 2), ("C", 1)]
