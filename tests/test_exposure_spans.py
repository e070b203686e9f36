"""Tests for span and rolling-window penetration against a set-based reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    physical_plan,
    rows,
    run_reference_sql,
)
from tests.samples import make_purchase_line, records, table, write_tables
from tillmark.operators.purchases.exposure_spans import (
    Shopping,
    compute_rolling_penetration,
    compute_span_penetration,
)
from tillmark.plans import steps
from tillmark.plans.inputs import Inputs
from tillmark.plans.penetration import rolling_penetration_job, span_penetration_job
from tillmark.plans.repeat import repeat_rate_job
from tillmark.sources.warehouse import Warehouse

WEEKS = [1, 2, 3, 10, 11, 12, 13, 40, 41]
PURCHASES_SCHEMA = (
    "hshd_id long, brand string, store_id long, fis_week_id long, fis_quarter_id string, "
    "category string"
)


@pytest.fixture(scope="module")
def purchases() -> list[tuple]:
    """Generate skewed purchases with more brands than fit in one block.

    One household has a third of the rows, and some rows have a null store or week.
    """
    rng = random.Random(0)
    return [
        (
            rng.randrange(60) if i % 3 else 0,
            f"brand {rng.randrange(rng.choice([5, 900, 900]))}",
            rng.choice([None, *range(12)]),
            rng.choice([None, 99, *WEEKS]),
            rng.choice(["Q1", "Q1", "Q2"]),
            "soda",
        )
        for i in range(3000)
    ]


def reference_exposure_counts(purchases: list[tuple], weeks: list[int]) -> list[tuple]:
    shoppers = defaultdict(set)
    buyers = defaultdict(set)
    exposed = defaultdict(set)
    valid_rows = [row for row in purchases if row[2] is not None and row[3] in weeks]
    for row in valid_rows:
        shoppers[row[2:]].add(row[0])
    for row in valid_rows:
        buyers[row[1]].add(row[0])
        exposed[row[1]] |= shoppers[row[2:]]
    return sorted((brand, len(buyers[brand]), len(exposed[brand])) for brand in buyers)


def test_span_penetration_matches_reference_for_arbitrary_weeks(spark, purchases):
    shopping = Shopping(*[spark.createDataFrame(purchases, PURCHASES_SCHEMA)] * 3)
    weeks = [1, 3, 10, 12, 13, 41, 99]
    result = rows(
        compute_span_penetration(shopping, weeks), "brand", "brand_hhs", "tot_hhs"
    )
    assert len(result) > 512 and result == reference_exposure_counts(purchases, weeks)


@pytest.mark.parametrize("length", [1, 3, 50])
def test_rolling_penetration_matches_reference_for_every_window(
    spark, purchases, length
):
    shopping = Shopping(*[spark.createDataFrame(purchases, PURCHASES_SCHEMA)] * 3)
    calendar = table(
        spark, "fiscal_weeks", records("fiscal_weeks", *((w, "Q1") for w in WEEKS))
    )
    result = compute_rolling_penetration(shopping, calendar, length)
    assert rows(result, "fis_week_id", "brand", "brand_hhs", "tot_hhs") == [
        (week, *counts)
        for end, week in enumerate(WEEKS, 1)
        for counts in reference_exposure_counts(purchases, WEEKS[:end][-length:])
    ]
    with pytest.raises(ValueError, match="at least one week"):
        compute_rolling_penetration(shopping, calendar, 0)


def test_single_quarter_rerun_reads_lookback_and_preserves_other_partitions(
    spark, tmp_path, output_dir
):
    weeks = records(
        "fiscal_weeks", (1, "2023Q1"), (2, "2023Q1"), (3, "2023Q2"), (4, "2023Q2")
    )
    q1_lines = [
        make_purchase_line(1, 1, "A", week=1),
        make_purchase_line(2, 2, "A", week=2),
        make_purchase_line(3, 3, "B", week=2),
    ]
    q2_lines = [make_purchase_line(4, 4, "A", week=3, quarter="2023Q2")]
    initial_dir = write_tables(
        tmp_path / "first", purchase_lines=q1_lines, fiscal_weeks=weeks
    )
    rerun_dir = write_tables(
        tmp_path / "second", purchase_lines=q1_lines + q2_lines, fiscal_weeks=weeks
    )
    rolling_penetration_job(spark, initial_dir, output_dir, weeks=2)
    q1_files = {file for file in list_data_files(output_dir) if "2023Q1" in str(file)}
    result = rolling_penetration_job(
        spark, rerun_dir, output_dir, weeks=2, quarters=["2023Q2"]
    )
    assert rows(
        result, "brand", "fis_week_id", "brand_hhs", "tot_hhs", "penetration"
    ) == [
        ("A", 1, 1, 1, 1.0),
        ("A", 2, 2, 3, 2 / 3),
        ("A", 3, 2, 3, 2 / 3),
        ("A", 4, 1, 1, 1.0),
        ("B", 2, 1, 2, 0.5),
        ("B", 3, 1, 2, 0.5),
    ]
    assert q1_files and q1_files < list_data_files(output_dir)


def test_staged_jobs_skip_purchase_lines_and_use_bucketed_join_for_visits(
    spark, messy_dir, tmp_path, output_dir, configure
):
    repeat_rate_job(spark, messy_dir, output_dir, prefix="spans_")
    inputs = Inputs(spark, messy_dir)
    weeks = inputs.calendar().toArrow().to_pylist()
    calendar_only_dir = write_tables(tmp_path / "calendar", fiscal_weeks=weeks)
    for job in (span_penetration_job, rolling_penetration_job):
        result = job(spark, calendar_only_dir, output_dir, prefix="spans_", staged=True)
        assert_results_equal(result, run_reference_sql(messy_dir, job.__name__))

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    staged = steps.load_shopping_data(
        inputs, Warehouse(spark, output_dir, "spans_"), [4, 5]
    )
    plan = physical_plan(
        compute_rolling_penetration(staged, inputs.calendar())
    ).splitlines()
    [scan_index] = [i for i, node in enumerate(plan) if "household_store_weeks" in node]
    join_index = max(i for i, node in enumerate(plan[:scan_index]) if "Join" in node)
    assert "Bucketed: true" in plan[scan_index] and "In(fis_week_id" in plan[scan_index]
    assert not any("Exchange" in node for node in plan[join_index:scan_index])
