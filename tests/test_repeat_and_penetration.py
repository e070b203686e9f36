"""Tests for basket netting, repeat rates and exposure against hand-calculated results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import count_distinct

from tests.comparison import assert_results_equal, rows
from tests.samples import (
    START,
    make_purchase_line,
    generate_messy_lines,
    make_soda_lines,
    table,
)
from tillmark.columns import BRAND_QUARTER_KEYS, STORE_WEEK_KEYS
from tillmark.operators.purchases import penetration, repeat
from tillmark.operators.purchases.baskets import (
    basket_rollup,
    latest_quarter,
    timed_visits,
)
from tillmark.operators.purchases.calendar import build_slice_grid


@pytest.fixture
def baskets(spark):
    return lambda records: basket_rollup(table(spark, "purchase_lines", records))


def test_repeat_rates_and_penetration(baskets):
    baskets_df = baskets(make_soda_lines())
    metrics_df = penetration.adjusted_penetration(
        repeat.repeat_rate(baskets_df), penetration.exposure(baskets_df)
    )
    assert rows(metrics_df.drop("category", "fis_quarter_id")) == [
        ("A", 4, 1, 1, 0.25, 5, 0.8),
        ("B", 4, 0, 0, 0, 4, 1),
        ("Z", 1, 0, 0, 0, 2, 0.5),
    ]


def test_return_offsets_purchase_only_within_same_basket(baskets):
    lines = [
        make_purchase_line(1, 1, "A"),
        make_purchase_line(1, 1, "A", qty=-1),
        make_purchase_line(1, 2, "B", spend=None),
    ]
    baskets_df = baskets([*lines, make_purchase_line(1, 3, "B", qty=-1)])
    assert rows(baskets_df, "brand", "spend", "units") == [("B", None, 1)]


def test_latest_quarter_ignores_voided_purchases(spark):
    voided_lines = [
        make_purchase_line(1, 2, "A", quarter="2023Q2", qty=qty) for qty in (1, -1)
    ]
    latest_quarter_col = latest_quarter(
        table(spark, "purchase_lines", [make_purchase_line(1, 1, "A"), *voided_lines])
    )
    assert spark.range(1).select(latest_quarter_col).first()[0] == "2023Q1"


def test_slice_grid_filters_brands_but_not_exposed_households(spark, baskets):
    category_rows = [{"category": "soda"}, {"fis_quarter_id": "2023Q1"}]
    grid = build_slice_grid(table(spark, "category_universe", category_rows))
    exposure_df = penetration.exposure(baskets(make_soda_lines()), grid)
    assert rows(exposure_df, "brand", "tot_hhs") == [("A", 5), ("B", 4)]


def test_exposure_matches_naive_join_across_multiple_brand_blocks(baskets):
    rng = random.Random(3)
    baskets_df = baskets(
        make_purchase_line(
            rng.randrange(300), n, f"b{n % 1300}", store=rng.randrange(40), week=n % 5
        )
        for n in range(3000)
    )
    brand_weeks_df = penetration.brand_store_weeks(baskets_df)
    household_weeks_df = penetration.household_store_weeks(baskets_df)
    expected_df = (
        brand_weeks_df.join(household_weeks_df, list(STORE_WEEK_KEYS))
        .groupBy(*BRAND_QUARTER_KEYS)
        .agg(count_distinct("hshd_id").alias("tot_hhs"))
    )
    assert_results_equal(
        penetration.exposed_households(brand_weeks_df, household_weeks_df), expected_df
    )


def test_repeater_repeat_buyer_and_exposure_counts_are_non_decreasing(baskets):
    baskets_df = baskets(generate_messy_lines(baskets=300)).dropna(
        subset=list(STORE_WEEK_KEYS)
    )
    metrics_df = penetration.adjusted_penetration(
        repeat.repeat_rate(baskets_df), penetration.exposure(baskets_df)
    )
    counts = rows(
        metrics_df, "brand_repeaters", "brand_repeats", "brand_hhs", "tot_hhs"
    )
    assert counts and all(list(row) == sorted(row) for row in counts)


def test_repurchase_intervals_within_and_across_days(spark):
    timestamps = [START + timedelta(hours=hours) for hours in (0, 0, 6, 24, 30, 120)]
    lines = [
        make_purchase_line(1, basket_id, "A", transaction_ts=ts)
        for basket_id, ts in enumerate(timestamps)
    ]
    intervals_df = repeat.compute_repurchase_intervals(
        timed_visits(table(spark, "purchase_lines", lines))
    )
    assert rows(intervals_df) == [("soda", "A", 5, 1, 1, 0.25, pytest.approx(2.55))]
