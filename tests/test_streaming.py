"""Test live tables with late data, restarts and crashes, and check final results against SQL."""

import random
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    rows,
    run_reference_sql,
)
from tests.samples import (
    START,
    make_arrow_table,
    feature,
    make_purchase_line,
    generate_messy_tables,
    table,
    write_tables,
)
from tillmark.plans import streams
from tillmark.sources.catalog import CatalogTable
from tillmark.sources.files import Folder
from tillmark.sources.readers import Sources
from tillmark.streaming import purchases
from tillmark.streaming.feeds import read_file_stream
from tillmark.streaming.predictions import LiveLeaders

COMMITS_DIR = "live_weekly_sales/checkpoint/commits"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands one file, restarts the stream and returns the updated table."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(table_cls, records, *args, source="purchase_lines"):
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_arrow_table(source, records), landing_dir / f"{file_index}.parquet"
        )
        live_table = table_cls(Folder(spark, tmp_path / "live"), *args)
        return live_table.catch_up(read_file_stream(spark, str(landing_dir), source))

    return ingest_file


def test_void_cancels_purchase_regardless_of_arrival_order(deliver):
    first_df = deliver(
        purchases.LiveBaskets,
        [make_purchase_line(1, 1, "A"), make_purchase_line(1, 1, "B", qty=-1)],
    )
    assert rows(first_df, "brand", "units") == [("A", 1)]
    second_df = deliver(
        purchases.LiveBaskets,
        [make_purchase_line(1, 1, "A", qty=-1), make_purchase_line(1, 1, "B", qty=3)],
    )
    assert rows(second_df, "brand", "units") == [("B", 2)]


def test_late_void_retracts_visit_and_brand(deliver):
    sales = [
        make_purchase_line(1, 1, "A"),
        make_purchase_line(1, 2, "A", store=None),
        make_purchase_line(2, 3, "A"),
        make_purchase_line(2, 3, "B"),
    ]
    columns = ("brand", "brand_hhs", "brand_repeats")
    assert rows(deliver(purchases.LiveRepeatRates, sales), *columns) == [
        ("A", 2, 1),
        ("B", 1, 0),
    ]
    late_lines = [
        make_purchase_line(1, 2, "A", store=None, qty=-1),
        make_purchase_line(2, 3, "A"),
        make_purchase_line(2, 3, "B", qty=-1),
    ]
    assert rows(deliver(purchases.LiveRepeatRates, late_lines), *columns) == [
        ("A", 2, 0)
    ]
    invalid_lines = [make_purchase_line(None, 4, "A")]
    assert rows(deliver(purchases.LiveRepeatRates, invalid_lines), *columns) == [
        ("A", 2, 0)
    ]


def test_new_sale_marks_previously_seen_households_as_exposed(deliver):
    deliver(
        purchases.LiveExposure,
        [
            make_purchase_line(1, 1, "A"),
            make_purchase_line(3, 3, "A", quarter="2023Q2"),
        ],
    )
    exposed_df = deliver(purchases.LiveExposure, [make_purchase_line(2, 2, "B")])
    assert rows(exposed_df, "fis_quarter_id", "brand", "tot_hhs") == [
        ("2023Q1", "A", 2),
        ("2023Q1", "B", 2),
        ("2023Q2", "A", 1),
    ]


def test_earlier_line_restores_evicted_visit_to_milestones(deliver):
    def make_visit(basket, day):
        return make_purchase_line(
            1, basket, "A", transaction_ts=START + timedelta(days=day)
        )

    deliver(
        purchases.LiveMilestones,
        [make_visit(basket, day=basket) for basket in (1, 2, 3, 4)],
    )
    updated_df = deliver(
        purchases.LiveMilestones, [make_visit(4, day=0), make_visit(1, day=1)]
    )
    [milestones] = updated_df.toArrow().to_pylist()
    days = [
        (milestones[name] - START).days for name in purchases.LiveMilestones.milestones
    ]
    assert days == [0, 1, 2]


def test_pair_counts_handle_basket_split_across_batches(spark, deliver):
    universe_df = table(
        spark, "brand_universe", [make_purchase_line(0, 0, brand) for brand in "AB"]
    )
    first_df = deliver(
        purchases.LivePairCounts,
        [make_purchase_line(1, 1, "A"), make_purchase_line(1, 2, "B")],
        universe_df,
    )
    assert rows(first_df, "hshd_xy", "hshd_same") == [(1, 0)]
    second_df = deliver(
        purchases.LivePairCounts,
        [make_purchase_line(1, 1, "B"), make_purchase_line(1, 1, "C")],
        universe_df,
    )
    assert rows(second_df, "hshd_xy", "hshd_same") == [(1, 1)]


def test_outdated_favorites_are_retracted(deliver):
    sales = [
        make_purchase_line(1, 1, "A"),
        make_purchase_line(1, 2, "B"),
        make_purchase_line(2, 3, "A"),
        make_purchase_line(2, 4, "A"),
    ]
    favorites_df = deliver(purchases.LiveFavorites, sales)
    assert rows(favorites_df, "hshd_id", "brand") == [(1, "A"), (1, "B"), (2, "A")]
    favorites_df = deliver(
        purchases.LiveFavorites,
        [make_purchase_line(1, 5, "B"), make_purchase_line(2, 6, "A", qty=-2)],
    )
    assert rows(favorites_df, "hshd_id", "brand") == [(1, "B")]


def test_runner_up_is_promoted_when_top_brand_is_rescored_lower(spark, deliver):
    eligible_df = table(spark, "brand_features", [feature(1), feature(2)])
    days = [START + timedelta(days=day) for day in range(3)]

    def ingest_and_get_top_brand(*scores):
        predictions = [
            {
                "row_id": row_id,
                "model_name": "m",
                "prediction": score,
                "scored_ts": days[day],
            }
            for row_id, score, day in scores
        ]
        return rows(
            deliver(LiveLeaders, predictions, eligible_df, 1, source="prediction_runs"),
            "row_id",
        )

    assert ingest_and_get_top_brand((1, 0.9, 1), (2, 0.5, 1)) == [(1,)]
    assert ingest_and_get_top_brand((1, 0.1, 2)) == [(2,)]
    assert ingest_and_get_top_brand((1, 5.0, 0)) == [(2,)]


@pytest.mark.parametrize("crash_after_write", [False, True])
@pytest.mark.parametrize(
    "job", [streams.stream_repeat_rate, streams.stream_cross_purchase_pairs]
)
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    spark, tmp_path, output_dir, monkeypatch, job, crash_after_write
):
    tables = generate_messy_tables()
    random.Random(0).shuffle(tables["purchase_lines"])
    input_dir = write_tables(tmp_path / "input", **tables)
    original_overwrite = CatalogTable.overwrite
    result_write_counter = count()

    def failing_overwrite(catalog_table, *args):
        should_fail = (
            catalog_table.folder.path.endswith("/table")
            and next(result_write_counter) == 1
        )
        if crash_after_write or not should_fail:
            original_overwrite(catalog_table, *args)
        if should_fail:
            raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(CatalogTable, "overwrite", failing_overwrite)
        job(spark, input_dir, output_dir)
    assert_results_equal(
        job(spark, input_dir, output_dir), run_reference_sql(input_dir, job.__name__)
    )


@pytest.mark.parametrize("first_files", [1, 2, 5])
def test_replay_ingests_new_files_regardless_of_initial_file_count(
    spark, tmp_path, output_dir, first_files
):
    source_dir = tmp_path / "purchase_lines.parquet"
    source_dir.mkdir()
    for new_file_ids in (range(first_files), [first_files], []):
        for n in new_file_ids:
            pq.write_table(
                make_arrow_table("purchase_lines", [make_purchase_line(n, n, "A")]),
                source_dir / f"{n}.parquet",
            )
        weekly_df = streams.stream_weekly_brand_sales(
            spark, str(tmp_path), output_dir, batches=2
        )
        assert rows(weekly_df, "line_count") == [(len(list(source_dir.iterdir())),)]


@pytest.mark.parametrize(
    ("limit", "batches"), [({}, 2), ({"max_batch_bytes": 8000}, 4)]
)
def test_single_file_is_split_into_size_limited_batches(
    spark, tmp_path, output_dir, limit, batches
):
    input_dir = write_tables(
        tmp_path, purchase_lines=[make_purchase_line(n, n, "A") for n in range(8)]
    )
    weekly_df = streams.stream_weekly_brand_sales(
        spark, input_dir, output_dir, batches=2, **limit
    )
    assert rows(weekly_df, "line_count") == [(8,)]
    assert len(Folder(spark, f"{output_dir}/{COMMITS_DIR}").children()) == batches


def test_files_within_batch_size_are_read_in_place(spark, tmp_path, output_dir):
    source_dir = tmp_path / "purchase_lines.parquet"
    source_dir.mkdir()
    for n in range(4):
        pq.write_table(
            make_arrow_table("purchase_lines", [make_purchase_line(n, n, "A")]),
            source_dir / f"{n}.parquet",
        )
    weekly_df = streams.stream_weekly_brand_sales(
        spark, str(tmp_path), output_dir, batches=2
    )
    assert rows(weekly_df, "line_count") == [(4,)]
    assert len(Folder(spark, f"{output_dir}/{COMMITS_DIR}").children()) == 2
    copied_files = (
        file
        for file in list_data_files(output_dir)
        if file.parent.name.startswith("over-")
    )
    assert not sum(pq.read_metadata(file).num_rows for file in copied_files)


def test_catalog_table_stream_reads_appends_and_rejects_overwrites(
    spark, tmp_path, output_dir
):
    def write_and_get_buyer_counts(mode, *lines):
        writer = table(spark, "purchase_lines", lines).write.partitionBy(
            "fis_quarter_id"
        )
        writer.saveAsTable("landed_lines", mode=mode, path=str(tmp_path / "landed"))
        sources = Sources(tables={"purchase_lines": "landed_lines"})
        streams.stream_repeat_rate(
            spark, sources, output_dir, prefix="followed_", batches=1
        )
        return rows(
            spark.table("followed_live_repeat_rate"), "fis_quarter_id", "brand_hhs"
        )

    assert write_and_get_buyer_counts("append", make_purchase_line(1, 1, "A")) == [
        ("2023Q1", 1)
    ]
    late_lines = [
        make_purchase_line(2, 2, "A"),
        make_purchase_line(2, 3, "A", quarter="2023Q2"),
    ]
    assert write_and_get_buyer_counts("append", *late_lines) == [
        ("2023Q1", 2),
        ("2023Q2", 1),
    ]
    with pytest.raises(RuntimeError, match="changed since its replay began"):
        write_and_get_buyer_counts("overwrite", *late_lines)


@pytest.mark.parametrize(
    "live_table", [purchases.LiveRepeatRates, purchases.LiveExposure]
)
def test_batch_reads_only_affected_quarters_and_buckets(
    spark, deliver, tmp_path, live_table
):
    deliver(
        live_table,
        [
            *(make_purchase_line(n, n, "A") for n in range(20)),
            make_purchase_line(2, 2, "A", quarter="2023Q2"),
        ],
    )
    data_files = list_data_files(tmp_path / "live")

    def is_unrelated(file):
        household_ids = pq.read_table(file).to_pydict().get("hshd_id", [3])
        return "2023Q2" in str(file) or 3 not in household_ids

    unrelated_files = {
        file: file.read_bytes() for file in filter(is_unrelated, data_files)
    }
    for file in unrelated_files:
        file.write_bytes(b"deliberately corrupted for the test")
    deliver(
        live_table,
        [
            make_purchase_line(3, 99, "A", qty=-1),
            make_purchase_line(3, 98, "B", store=2),
        ],
    )
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    updated_df = live_table(Folder(spark, tmp_path / "live")).read()
    expected = [("A", "2023Q1", 20), ("A", "2023Q2", 1), ("B", "2023Q1", 1)]
    assert [row[1:4] for row in rows(updated_df)] == expected
    assert any("2023Q1" in str(file) for file in unrelated_files)


def test_replay_rejects_rewritten_source_table(spark, tmp_path, output_dir):
    input_dir = write_tables(tmp_path, purchase_lines=[make_purchase_line(1, 1, "A")])
    streams.stream_weekly_brand_sales(spark, input_dir, output_dir)
    write_tables(tmp_path, purchase_lines=[make_purchase_line(1, 1, "B")])
    with pytest.raises(RuntimeError, match="changed since its replay began"):
        streams.stream_weekly_brand_sales(spark, input_dir, output_dir)
