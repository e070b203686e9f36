"""Tests for exact buyer counts from stored bitmaps against distinct household counts."""

import pytest
from pyspark.sql.functions import col, collect_set, count, count_if, explode, size

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    rows,
    run_reference_sql,
)
from tests.samples import (
    make_purchase_line,
    generate_messy_tables,
    records,
    write_tables,
)
from tillmark.operators.purchases import buyer_sets
from tillmark.plans import buyers, penetration


@pytest.fixture(scope="module")
def four_weeks(tmp_path_factory) -> str:
    """Write sales for households 1-3 over non-contiguous week IDs, plus one off-calendar sale."""
    purchases = [
        (1, "A", 1),
        (2, "A", 1),
        (1, "A", 2),
        (3, "B", 2),
        (2, "B", 7),
        (3, "A", 7),
    ]
    purchases += [(1, "A", 7), (4, "A", 99)]
    return write_tables(
        tmp_path_factory.mktemp("weeks"),
        purchase_lines=[
            make_purchase_line(buyer, week, brand, week=week)
            for buyer, brand, week in purchases
        ],
        fiscal_weeks=records("fiscal_weeks", (1,), (2,), (5,), (7,)),
    )


def test_rolling_buyers_match_hand_computed_values(spark, four_weeks):
    actual = buyers.rolling_buyers(spark, four_weeks, weeks=2).drop("category")
    assert rows(actual) == [
        *[("A", 1, 2, 2, 2), ("A", 2, 2, 2, 0), ("A", 5, 1, 2, 0), ("A", 7, 2, 3, 1)],
        *[("B", 2, 1, 1, 1), ("B", 5, 1, 1, 0), ("B", 7, 1, 2, 1)],
    ]


def test_period_buyers_match_hand_computed_values(spark, four_weeks):
    assert rows(buyers.span_buyers(spark, four_weeks, weeks=2)) == [
        (None, None, 3, 3, 3, 0, 0, 1.0),
        ("soda", None, 3, 3, 3, 0, 0, 1.0),
        ("soda", "A", 2, 2, 1, 1, 1, 0.5),
        ("soda", "B", 1, 1, 0, 1, 1, 0.0),
    ]


def test_exclusive_buyers_match_hand_computed_values(spark, four_weeks):
    actual = buyers.span_sole_buyers(spark, four_weeks)
    assert rows(actual) == [("soda", "A", 3, 1, 1 / 3), ("soda", "B", 2, 0, 0.0)]
    actual = buyers.span_sole_buyers(spark, four_weeks, weeks=2, weeks_ago=2)
    assert rows(actual) == [("soda", "A", 2, 2, 1.0), ("soda", "B", 1, 1, 1.0)]


def test_exclusive_buyer_counts_are_exact_across_blocks(spark):
    baskets = spark.range(120_000).selectExpr(
        "IF(id % 3 = 0, 0, pmod(hash(id), 60000)) AS hshd_id",
        "string(id % 2) AS category",
        "string(id % 5) AS brand",
        *(
            "'Q' AS fis_quarter_id",
            "1 AS fis_week_id",
            "1 AS store_id",
            "1 AS spend",
            "1 AS units",
        ),
    )
    bitmaps = buyer_sets.build_weekly_bitmaps(
        baskets, buyer_sets.index_households(baskets)
    )
    brand_sets = baskets.groupBy("category", "hshd_id").agg(
        collect_set("brand").alias("brands")
    )
    by_brand = brand_sets.withColumn("brand", explode("brands")).groupBy(
        "category", "brand"
    )
    expected = by_brand.agg(count("*"), count_if(size("brands") == 1))
    assert rows(
        buyer_sets.count_exclusive_buyers(bitmaps).drop("sole_share")
    ) == sorted(expected.collect())


def test_counts_are_exact_across_blocks_for_string_ids(spark):
    baskets = spark.range(150_000).selectExpr(
        "'card ' || id % 70001 AS hshd_id",
        "'soda' AS category",
        "string(id % 3) AS brand",
        "'2023Q1' AS fis_quarter_id",
        "id % 5 AS fis_week_id",
        "id % 7 AS store_id",
        "1BD AS spend",
        "1L AS units",
    )
    bitmaps = buyer_sets.build_weekly_bitmaps(
        baskets, buyer_sets.index_households(baskets)
    )
    week_filter = col("fis_week_id").isin(0, 2, 3)
    actual = buyer_sets.count_buyers(bitmaps.filter(week_filter), ["category"]).first()
    assert (
        actual.households
        == baskets.filter(week_filter).select("hshd_id").distinct().count()
    )
    assert rows(bitmaps.select("block").distinct()) == [(1,), (2,), (3,)]


def test_bitmaps_merge_across_runs_and_reports_do_not_read_purchase_lines(
    spark, tmp_path, output_dir
):
    tables = generate_messy_tables()
    stale_lines = [
        sale for sale in tables["purchase_lines"] if sale["fis_quarter_id"] != "2023Q2"
    ]
    stale_lines.append(make_purchase_line(-99, 1, "A", quarter="2023Q2"))
    stale_dir = write_tables(tmp_path / "old", purchase_lines=stale_lines)
    tables["purchase_lines"].append(make_purchase_line(-77, 1, "A", quarter="2023Q2"))
    input_dir = write_tables(tmp_path / "new", **tables)
    buyers.buyer_bitmaps_job(spark, stale_dir, output_dir)
    path = f"{output_dir}/buyer_bitmaps"
    other_partition_files = {
        file for file in list_data_files(path) if "2023Q2" not in str(file)
    }
    counts = buyers.buyer_bitmaps_job(spark, input_dir, output_dir, quarters=["2023Q2"])
    assert_results_equal(counts, run_reference_sql(input_dir, "buyer_bitmaps_job"))
    assert other_partition_files < list_data_files(path)

    calendar_only_dir = write_tables(
        tmp_path / "calendar", fiscal_weeks=tables["fiscal_weeks"]
    )
    for report in (penetration.buyer_rollup, buyers.rolling_buyers, buyers.span_buyers):
        actual = report(spark, calendar_only_dir, bitmaps_path=path)
        assert_results_equal(actual, run_reference_sql(input_dir, report.__name__))
