"""Tests for input change detection and incremental refresh by quarter."""

import pytest

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    rows,
    run_reference_sql,
)
from tests.samples import make_purchase_line, records, make_basket_lines, write_tables
from tillmark.plans import stages
from tillmark.plans.brand_metrics import brand_metrics_refresh, changed_quarters
from tillmark.sources.changes import compare_digests, compute_content_digests


def test_digests_detect_row_changes_and_ignore_row_order(spark):
    cases = {
        "reordered": ([(1, 2), (3, 4)], [(3, 4), (1, 2)], "unchanged"),
        "corrected": ([(1, 2)], [(1, 3)], "changed"),
        "values swapped": ([(1, 2), (3, 4)], [(1, 4), (3, 2)], "changed"),
        "null moved": ([(1, None)], [(None, 1)], "changed"),
        "other twins": ([(1, 2)] * 2, [(3, 4)] * 2, "changed"),
        "new": ([], [(1, 2)], "added"),
        "gone": ([(1, 2)], [], "removed"),
    }

    def compute_digests(version):
        values = [(part, *row) for part, case in cases.items() for row in case[version]]
        df = spark.createDataFrame(
            [*values, (None, version, 0)], "part string, a long, b long"
        )
        return compute_content_digests({"pairs": df}, ["part"])

    assert rows(
        compare_digests(compute_digests(1), compute_digests(0), ["part"])
    ) == sorted(
        (part, "pairs", len(old), len(new), change)
        for part, (old, new, change) in cases.items()
    )


def test_refresh_rebuilds_changed_and_unfinished_quarters(
    spark, tmp_path, output_dir, monkeypatch
):
    def write_input_batch(batch_name, lines):
        category_rows = records(
            "category_universe", *(("soda", f"2023Q{n}") for n in (1, 2, 3))
        )
        tables = {
            "purchase_lines": lines,
            "brand_universe": lines,
            "category_universe": category_rows,
        }
        return write_tables(tmp_path / batch_name, **tables)

    def refresh_and_verify(input_dir):
        result = brand_metrics_refresh(
            spark, input_dir, output_dir, prefix="r_"
        ).toArrow()
        assert_results_equal(
            result.drop("refreshed"), run_reference_sql(input_dir, "brand_metrics_run")
        )
        return {row["fis_quarter_id"] for row in result.to_pylist() if row["refreshed"]}

    def list_partition_files(quarter):
        return {
            file for file in list_data_files(output_dir) if f"=_{quarter}" in str(file)
        }

    def fail_stage(*_):
        raise RuntimeError("application lost")

    q1, q2, q3 = (
        make_basket_lines("A B", "A B A", "C C", quarter=f"2023Q{n}") for n in (1, 2, 3)
    )
    first_dir = write_input_batch("first", q1 + q2 + q3)
    assert refresh_and_verify(first_dir) == {"2023Q1", "2023Q2", "2023Q3"}
    q1_files = list_partition_files("2023Q1")

    corrected_q2 = [q2[0] | {"item_qty": 9}, *q2[1:]]
    second_dir = write_input_batch(
        "second", [*corrected_q2, *reversed(q1), make_purchase_line(None, 1, "A")]
    )
    assert refresh_and_verify(second_dir) == {"2023Q2"}
    files_before = list_partition_files("2023")
    assert (
        refresh_and_verify(second_dir) == set()
        and list_partition_files("2023") == files_before
    )

    # By the time it fails, this refresh has already reverted two tables to the first batch.
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="application lost"
    ):
        patch.setattr(stages.Stages, "_exposure", fail_stage)
        refresh_and_verify(first_dir)
    pending_df = changed_quarters(
        spark, second_dir, digests_path=f"{output_dir}/r_input_digests"
    )
    assert rows(
        pending_df.filter("input_name = 'purchase_lines'"), "fis_quarter_id", "change"
    ) == [
        ("2023Q1", "unchanged"),
        ("2023Q2", "unfinished"),
        ("2023Q3", "unfinished"),
    ]
    assert refresh_and_verify(second_dir) == {"2023Q2"}
    assert_results_equal(
        spark.table("r_loyalty_scorecard"),
        run_reference_sql(second_dir, "loyalty_scorecard_job"),
    )
    assert_results_equal(
        spark.table("r_repeat_rate"), run_reference_sql(second_dir, "repeat_rate_job")
    )
    assert q1_files and list_partition_files("2023Q1") == q1_files
