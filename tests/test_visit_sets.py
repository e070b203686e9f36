"""Test repeat purchase metrics from layered bitmaps against per-household visit counts."""

from pyspark.sql.functions import col, count_if

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    physical_plan,
    rows,
    run_reference_sql,
)
from tests.samples import make_purchase_line, records, write_tables
from tillmark.operators.purchases import buyer_sets, visit_sets
from tillmark.plans import buyers
from tillmark.sources.scratch import materialize


def test_visits_from_separate_runs_merge_across_quarters(spark, tmp_path, output_dir):
    # Household 3 has a basket spanning two weeks; household 4 has more visits than bitmap layers.
    q1_visits = [
        (1, 10, 1),
        (2, 20, 1),
        (2, 21, 2),
        (3, 30, 1),
        (3, 30, 2),
        (5, 50, None),
    ]
    q2_visits = [
        (1, 11, 5),
        (2, 22, 5),
        (0, 1, 5),
        (5, 51, 99),
        *((4, 40 + n, 5) for n in range(5)),
    ]
    q1_lines = [
        make_purchase_line(buyer, basket, "A", week=week)
        for buyer, basket, week in q1_visits
    ]
    q2_lines = [
        make_purchase_line(buyer, basket, "A", week=week, quarter="2023Q2")
        for buyer, basket, week in q2_visits
    ]
    input_dir = write_tables(tmp_path / "new", purchase_lines=q1_lines + q2_lines)
    bitmaps_path = f"{output_dir}/visit_bitmaps"
    q1_dir = write_tables(tmp_path / "old", purchase_lines=q1_lines)
    buyers.visit_bitmaps_job(spark, q1_dir, output_dir)
    q1_files = list_data_files(bitmaps_path)
    counts_df = buyers.visit_bitmaps_job(
        spark, input_dir, output_dir, quarters=["2023Q2"]
    )
    assert_results_equal(counts_df, run_reference_sql(input_dir, "visit_bitmaps_job"))
    assert q1_files < list_data_files(bitmaps_path)

    weeks = records("fiscal_weeks", (1,), (2,), (5,), (7,))
    calendar_only_dir = write_tables(tmp_path / "calendar", fiscal_weeks=weeks)
    cumulative_df = buyers.repeat_buildup(
        spark, calendar_only_dir, bitmaps_path=bitmaps_path
    )
    assert rows(cumulative_df.drop("category", "brand")) == [
        (1, 3, 0, 0, 0.0),
        (2, 3, 1, 0, 1 / 3),
        (5, 5, 3, 2, 0.6),
    ]
    repeat_rate_df = buyers.span_repeat_rate(
        spark, calendar_only_dir, bitmaps_path=bitmaps_path, weeks=2, weeks_ago=1
    )
    assert rows(repeat_rate_df) == [("soda", "A", 4, 2, 1, 0.5)]


def test_repeat_counts_are_exact_across_blocks_with_one_bitmap_shuffle(spark):
    baskets_df = spark.range(150_000).selectExpr(
        "'card ' || IF(id % 3 = 0, 0, pmod(hash(id), 50000)) AS hshd_id",
        "id AS transaction_fid",
        "'soda' AS category",
        "'A' AS brand",
        "'2023Q' || (1 + id % 2) AS fis_quarter_id",
        "id % 5 AS fis_week_id",
        "id % 7 AS store_id",
    )
    visits_df = materialize(visit_sets.aggregate_weekly_visits(baskets_df))
    bitmaps_df = materialize(
        visit_sets.visit_bitmaps(visits_df, buyer_sets.index_households(visits_df))
    )
    week_filter = col("fis_week_id").isin(0, 2, 3)
    repeat_counts_df = visit_sets.compute_repeat_counts(bitmaps_df.filter(week_filter))
    assert physical_plan(repeat_counts_df).count("Exchange") == 2
    visit_counts_df = baskets_df.filter(week_filter).groupBy("hshd_id").count()
    expected = visit_counts_df.agg(
        *(count_if(col("count") >= n) for n in (1, 2, 3))
    ).first()
    assert rows(repeat_counts_df, "brand_hhs", "brand_repeats", "brand_repeaters") == [
        tuple(expected)
    ]
    assert rows(bitmaps_df.select("block").distinct()) == [(1,), (2,)]
