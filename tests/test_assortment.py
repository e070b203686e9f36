"""Tests for assortment analysis against brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from tests.comparison import (
    assert_results_equal,
    spark_to_pandas,
    rows,
    run_reference_sql_as_pandas,
)
from tests.samples import make_purchase_line, make_basket_lines, table
from tillmark.operators.purchases.calendar import filter_to_grid
from tillmark.operators.purchases.repertoires import find_frequent_brand_sets
from tillmark.operators.substitution.range_review import optimize_assortment
from tillmark.plans import assortment
from tillmark.plans.inputs import Inputs

SLICE_KEYS = ["category", "fis_quarter_id"]


def get_brand_sets_by_slice(purchases: pd.DataFrame) -> dict[tuple, list[set]]:
    return {
        key: list(group.groupby("hshd_id")["brand"].agg(set))
        for key, group in purchases.groupby(SLICE_KEYS)
    }


def test_reach_matches_greedy_selection(spark, messy_dir):
    expected = []
    for key, households in get_brand_sets_by_slice(
        run_reference_sql_as_pandas(messy_dir, "basket_rollup")
    ).items():
        unreached = households
        for rank in range(1, 11):
            buyers = Counter(brand for brands in unreached for brand in brands)
            if buyers:
                top_brand = min(buyers, key=lambda brand: (-buyers[brand], brand))
                unreached = [brands for brands in unreached if top_brand not in brands]
                reached_count = len(households) - len(unreached)
                reach = reached_count / len(households)
                expected.append(
                    (*key, rank, top_brand, buyers[top_brand], reached_count, reach)
                )
    assert rows(assortment.assortment_reach(spark, messy_dir)) == sorted(expected)


@pytest.mark.parametrize("min_percent", [1, 10])
def test_frequent_sets_match_brute_force_subset_counts(spark, messy_dir, min_percent):
    expected = set()
    purchases = run_reference_sql_as_pandas(messy_dir, "substitution_input_job")
    for key, households in get_brand_sets_by_slice(purchases).items():
        subsets = Counter(
            subset + (None,) * (4 - size)
            for brands in households
            for size in (2, 3, 4)
            for subset in combinations(sorted(brands), size)
        )
        min_support = max(3, len(households) * min_percent / 100)
        expected |= {
            (*key, *s, n, n / len(households))
            for s, n in subsets.items()
            if n >= min_support
        }
    actual = rows(
        assortment.frequent_brand_sets(spark, messy_dir, min_percent=min_percent)
    )
    assert expected and len(actual) == len(expected) and set(actual) == expected


def test_household_buying_every_brand_does_not_inflate_frequent_sets(spark):
    outlier_lines = [
        make_purchase_line(99, 1, brand)
        for brand in [*"ABCD", *(f"b{n}" for n in range(2000))]
    ]
    purchases = table(
        spark, "purchase_lines", make_basket_lines("ABCD", "AB CD") + outlier_lines
    )
    assert rows(find_frequent_brand_sets(purchases), "households") == [(3,)] * 11


def lost_spend(spend: dict, transfers: dict, dropped: set) -> float:
    retained = spend.keys() - dropped
    return sum(
        spend[x] * (1 - sum(transfers.get((x, y), 0) for y in retained))
        for x in dropped
    )


def test_each_dropped_brand_minimizes_lost_spend(spark, messy_dir):
    plans = spark_to_pandas(
        assortment.assortment_optimization(spark, messy_dir, drop_share=0.4)
    )
    pairs = run_reference_sql_as_pandas(messy_dir, "substitutes").set_index(
        ["brand_x", "brand_y"]
    )
    transfers = {
        key: (0.8 * group["chi_sq_pct"]).to_dict()
        for key, group in pairs.groupby(SLICE_KEYS)
    }
    assert plans["gained_spend"].sum() > 0
    for (*key, _), store_plan in plans.groupby([*SLICE_KEYS, "store_id"]):
        spend = dict(zip(store_plan["brand"], store_plan["brand_spend"]))
        slice_transfers, dropped = transfers.get(tuple(key), {}), set()
        for brand in store_plan.dropna(subset="drop_order").sort_values("drop_order")[
            "brand"
        ]:
            losses = {
                b: lost_spend(spend, slice_transfers, dropped | {b})
                for b in spend.keys() - dropped
            }
            assert losses[brand] <= min(losses.values()) + 1e-5
            dropped.add(brand)
        lost = store_plan["lost_spend"].sum()
        gained = store_plan["gained_spend"].sum()
        assert len(dropped) == math.floor(0.4 * len(store_plan))
        assert lost == pytest.approx(lost_spend(spend, slice_transfers, dropped))
        assert lost + gained == pytest.approx(sum(spend[brand] for brand in dropped))


def test_optimization_covers_all_assortments_regardless_of_block_size(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    baskets = filter_to_grid(inputs.baskets(), inputs.grid())
    scores = inputs.substitutes()
    small_block_df = optimize_assortment(baskets, scores, rows_per_block=10)
    key_cols = [*SLICE_KEYS, "store_id", "brand"]
    assert_results_equal(small_block_df, optimize_assortment(baskets, scores))
    assert_results_equal(
        small_block_df.select(key_cols), baskets.select(key_cols).dropna().distinct()
    )
