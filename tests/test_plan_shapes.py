"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.comparison import physical_plan
from tillmark.plans.catalog import discover_plans

PLANS = discover_plans()


@pytest.fixture
def explain(spark, messy_dir, configure, on_write):
    """Return a function that captures the physical plans of a result and its intermediate writes."""

    def capture_plans(name: str) -> str:
        plans = on_write(physical_plan)
        result_df = PLANS[name](spark, messy_dir)
        return "\n".join([*plans, physical_plan(result_df)])

    configure("spark.sql.maxMetadataStringLength", 10_000)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    ["brand_metrics_run", "growth_backtest_job", "winner_cutoff_sweep", "buyer_flow"],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition_sort(explain, name):
    plan = explain(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_scorecard_uses_single_pruned_scan_without_joins(explain):
    plan = explain("loyalty_scorecard_job")
    [scan] = [node for node in plan.splitlines() if "purchase_lines.parquet" in node]
    assert (
        "IsNotNull(hshd_id)" in scan and "store_id" not in scan and "Join" not in plan
    )


def test_household_summary_uses_single_scan_without_joins(explain):
    plan = explain("household_brand_summary")
    assert plan.count("purchase_lines.parquet") == 1 and "Join" not in plan


def test_substitution_input_uses_single_shuffle(explain):
    assert explain("substitution_input_job").count("Exchange hashpartitioning") == 1


def test_exposure_shuffles_purchase_lines_once(spark, messy_dir, on_write):
    plans = on_write(physical_plan)
    PLANS["exposed_households_job"](spark, messy_dir)
    assert [plan.count("Exchange") for plan in plans if "item_qty" in plan] == [1]


def test_substitution_pairs_integer_ids_and_shuffles_baskets_only_for_netting(explain):
    plan = explain("substitution_scores_job")
    basket_shuffles = re.findall(
        r"Exchange hashpartitioning\(.*transaction_fid.*", plan
    )
    assert basket_shuffles and all(
        "REPARTITION_BY_COL" in node for node in basket_shuffles
    )
    assert set(re.findall(r"collect_set\(brand#\d+(L?)", plan)) == {"L"}


def test_repeat_counts_do_not_read_spend(explain):
    assert "net_spend_amt" not in explain("repeat_buyers")


def test_shortlist_pushes_down_latest_quarter_filter(explain):
    assert "EqualTo(fis_quarter_id,2024Q4)" in explain("growth_shortlist")
