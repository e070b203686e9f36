"""Check that every plan with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_results_equal, run_reference_sql
from tillmark.plans.catalog import discover_plans
from tillmark.plans.sql import has_sql_definition

PLANS = discover_plans()
MAIN_JOBS = [
    "loyalty_scorecard_job",
    "repeat_rate_job",
    "exposed_households_job",
    "substitution_scores_job",
    "growth_backtest_job",
]
CASES = [(name, "messy") for name in PLANS if has_sql_definition(name)]
CASES += [(name, "sf0.01") for name in MAIN_JOBS]


@pytest.fixture(scope="module")
def input_dirs(messy_dir, sample_dir) -> dict[str, str]:
    return {"messy": messy_dir, "sf0.01": sample_dir("sf0.01")}


@pytest.fixture(scope="module")
def runs(request, spark, input_dirs):
    """Run the selected cases concurrently, since Spark overhead dominates on small data."""

    def run_plan(name, tables):
        return PLANS[name](spark, input_dirs[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_plan_matches_reference_sql(runs, input_dirs, name, tables):
    expected = run_reference_sql(input_dirs[tables], name)
    assert expected.num_rows > 0
    assert_results_equal(runs[name, tables].result(), expected)
