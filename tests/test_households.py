"""Tests for household panels, segments, repeat propensity and recommendations."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.comparison import (
    assert_results_equal,
    spark_to_pandas,
    compute_roc_auc,
    rows,
    run_reference_sql_as_pandas,
)
from tests.samples import (
    QUARTERS,
    make_purchase_line,
    generate_messy_tables,
    make_basket_lines,
    table,
    write_tables,
)
from tillmark.models import recommendations
from tillmark.models.recommendations import recommend_brands
from tillmark.models.segments import LOYALTY_FEATURES
from tillmark.operators.purchases.households import sample_household_panel
from tillmark.plans import households
from tillmark.plans.inputs import Inputs
from tillmark.sources.warehouse import Warehouse

BUYER_KEYS = ["hshd_id", "category", "brand"]


@pytest.fixture
def other_ending_dir(tmp_path) -> str:
    """Write the messy tables with different last-quarter purchases and return the directory."""
    tables = generate_messy_tables()
    earlier_lines = [
        row for row in tables["purchase_lines"] if row["fis_quarter_id"] != QUARTERS[-1]
    ]
    tables["purchase_lines"] = earlier_lines + make_basket_lines(
        "AB", "N", quarter=QUARTERS[-1]
    )
    return write_tables(tmp_path / "other", **tables)


def test_panel_samples_ten_percent_per_stratum_and_keeps_all_household_lines(
    spark, messy_dir, output_dir
):
    panel = spark_to_pandas(
        households.household_panel_sample(spark, messy_dir, output_dir)
    )
    lines = pd.read_parquet(
        f"{messy_dir}/purchase_lines.parquet", dtype_backend="pyarrow"
    )
    household_stats = lines.groupby("hshd_id")["fis_quarter_id"].agg(
        ["nunique", "size"]
    )
    stratum_sizes = household_stats["nunique"].value_counts()
    sampled_stats = household_stats.loc[panel["hshd_id"]].to_numpy().tolist()
    assert panel[["stratum", "line_count"]].to_numpy().tolist() == sampled_stats
    assert (
        panel["stratum"].value_counts().to_dict()
        == np.ceil(stratum_sizes / 10).to_dict()
    )
    assert panel.groupby("stratum")["weight"].sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    written_counts = (
        Warehouse(spark, output_dir)
        .read("panel_lines")
        .groupBy("hshd_id", "weight")
        .count()
    )
    assert rows(written_counts) == sorted(
        zip(panel["hshd_id"], panel["weight"], panel["line_count"])
    )


def test_sampling_depends_on_seed_not_row_order_or_id_magnitude(spark):
    lines = spark.range(10_000).selectExpr(
        "id AS hshd_id", "string(NULL) AS fis_quarter_id"
    )
    panel = rows(sample_household_panel(lines, seed=1), "hshd_id", "stratum")
    assert panel == rows(
        sample_household_panel(lines.repartition(5), seed=1), "hshd_id", "stratum"
    )
    assert (
        len(
            set(panel)
            & set(rows(sample_household_panel(lines, seed=2), "hshd_id", "stratum"))
        )
        < 200
    )
    assert len(panel) == 1000 and 450 < sum(row < (5000, 0) for row in panel) < 550


def test_households_are_assigned_to_nearest_centroid(spark, messy_dir, output_dir):
    result = spark_to_pandas(
        households.household_loyalty_segments(spark, messy_dir, output_dir)
    )
    result = result.set_index("hshd_id").sort_index()
    summary = run_reference_sql_as_pandas(messy_dir, "household_brand_summary").astype(
        {"hh_upc_spend": float}
    )
    grouped_spend = summary.groupby(["hshd_id", "category", "fis_quarter_id"])[
        "hh_upc_spend"
    ]
    expected_features = [
        (grouped_spend.size() == 1).groupby("hshd_id").mean(),
        grouped_spend.max().groupby("hshd_id").sum()
        / grouped_spend.sum().groupby("hshd_id").sum(),
        (summary["hh_upc_visits"] >= 2).groupby(summary["hshd_id"]).mean(),
    ]
    features = result[list(LOYALTY_FEATURES)].to_numpy()
    np.testing.assert_allclose(features, np.column_stack(expected_features))

    centers = spark_to_pandas(
        Warehouse(spark, output_dir).read("segment_centers")
    ).sort_values("segment")
    centroids = centers[list(LOYALTY_FEATURES)].to_numpy()
    assert (
        centers["segment"].tolist() == [0, 1, 2, 3, 4]
        and (np.diff(centroids.sum(1)) < 0).all()
    )
    assert centers["households"].tolist() == result.groupby("segment").size().tolist()
    nearest_segment = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1)
    assert (nearest_segment == result["segment"]).mean() >= 0.98


@pytest.mark.parametrize(
    ("buyers", "segments"),
    [([], []), (["A A"], [0]), (["A A", "B B", "A B"], [0, 0, 1])],
)
def test_small_input_produces_fewer_segments(spark, tmp_path, buyers, segments):
    input_dir = write_tables(tmp_path, purchase_lines=make_basket_lines(*buyers))
    result = rows(
        households.household_loyalty_segments(spark, input_dir), "hshd_id", "segment"
    )
    assert [segment for _, segment in result] == segments


def test_last_quarter_determines_propensity_labels_without_leaking_into_predictions(
    spark, messy_dir, other_ending_dir
):
    result = households.repeat_propensity(spark, messy_dir).toArrow()
    baskets = run_reference_sql_as_pandas(messy_dir, "basket_rollup")
    visits = baskets.groupby(["fis_quarter_id", *BUYER_KEYS])[
        "transaction_fid"
    ].nunique()
    scoring_visits = visits[QUARTERS[-2]]
    holdout_visits = visits[QUARTERS[-1]]
    expected = [
        (*buyer, count, int(buyer in holdout_visits))
        for buyer, count in scoring_visits.items()
    ]
    assert sorted(tuple(row.values())[:-1] for row in result.to_pylist()) == sorted(
        expected
    )
    alternate_result = households.repeat_propensity(spark, other_ending_dir)
    assert_results_equal(
        alternate_result.drop("bought_again"), result.drop_columns("bought_again")
    )


def test_propensity_outperforms_visit_count_and_constant_baselines(
    spark, sample_dir, output_dir
):
    scored = spark_to_pandas(
        households.repeat_propensity(spark, sample_dir("sf0.1"), output_dir)
    )
    probabilities = scored["probability"]
    labels = scored["bought_again"]
    assert (
        compute_roc_auc(probabilities, labels)
        > compute_roc_auc(scored["visits"], labels) + 0.02
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)
    assert PipelineModel.load(f"{output_dir}/repeat_model").stages


def test_recommendations_are_top_ten_unpurchased_items_and_ignore_last_quarter(
    spark, messy_dir, other_ending_dir
):
    offers = spark_to_pandas(households.next_brand_recommendations(spark, messy_dir))
    offers = offers.sort_values(["hshd_id", "offer_rank"], ignore_index=True)
    train_df = run_reference_sql_as_pandas(messy_dir, "basket_rollup").query(
        f"fis_quarter_id < '{QUARTERS[-1]}'"
    )
    items = set(zip(train_df["category"], train_df["brand"]))
    for household, purchases in train_df.groupby("hshd_id"):
        household_offers = offers[offers["hshd_id"] == household]
        unpurchased = items - set(zip(purchases["category"], purchases["brand"]))
        assert len(
            unpurchased
            & set(zip(household_offers["category"], household_offers["brand"]))
        ) == min(10, len(unpurchased))
        assert household_offers["offer_rank"].tolist() == list(
            range(1, min(10, len(unpurchased)) + 1)
        )
        assert household_offers["score"].is_monotonic_decreasing
    alternate_offers = spark_to_pandas(
        households.next_brand_recommendations(spark, other_ending_dir)
    )
    alternate_offers = alternate_offers.sort_values(
        ["hshd_id", "offer_rank"], ignore_index=True
    )
    pd.testing.assert_frame_equal(alternate_offers, offers, atol=1e-5)


def test_recommendations_reflect_similar_households_regardless_of_block_size(spark):
    rng = random.Random(6)
    brand_groups = ["ABCDEF", "UVWXYZ"]
    lines = [
        make_purchase_line(n, n, brand)
        for n in range(240)
        for brand in rng.sample(brand_groups[n % 2], 4)
    ]
    purchases = table(spark, "purchase_lines", lines)
    offers = recommend_brands(purchases, count=2, block_size=7)
    assert_results_equal(offers, recommend_brands(purchases, count=2))
    offers = rows(offers, "hshd_id", "brand")
    assert len(offers) == 480 and all(
        brand in brand_groups[n % 2] for n, brand in offers
    )


def test_candidate_generation_prunes_item_blocks_that_cannot_reach_top_k(spark):
    def make_factors(*vectors):
        return spark.createDataFrame(
            enumerate(vectors), "id int, features array<float>"
        )

    model = SimpleNamespace(
        userFactors=make_factors([1.0, 0.0], [0.0, 1.0]),
        itemFactors=make_factors(
            [9.0, 0.0], [8.0, 2.0], [0.0, 4.0], [3.0, 0.0], [1.0, 0.0], [0.0, 1.0]
        ),
    )
    purchases = spark.createDataFrame([(0, 0), (1, 0)], "user int, item int")
    candidates = recommendations._generate_candidates(
        model, purchases, count=1, block_size=2
    )
    assert rows(candidates) == [(0, 1, 8), (1, 1, 2), (1, 2, 4)]


def test_recommends_all_unpurchased_items_for_small_catalog(spark):
    purchases = table(spark, "purchase_lines", make_basket_lines("A", "BC"))
    offers = recommend_brands(purchases, block_size=1)
    assert rows(offers, "hshd_id", "brand") == [(1, "B"), (1, "C"), (2, "A")]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    input_dir = sample_dir("sf0.1")
    baskets = spark_to_pandas(
        Inputs(spark, input_dir).baskets().select(*BUYER_KEYS, "fis_quarter_id")
    )
    is_held_out = baskets["fis_quarter_id"] == baskets["fis_quarter_id"].max()
    train_df = baskets[~is_held_out][BUYER_KEYS].drop_duplicates()
    popularity = (
        train_df.groupby(BUYER_KEYS[1:])
        .size()
        .sort_values(ascending=False, kind="stable")
    )
    purchased = set(train_df.itertuples(index=False, name=None))
    baseline = []
    for household in train_df["hshd_id"].unique():
        unpurchased = (
            candidate
            for item in popularity.index
            if (candidate := (household, *item)) not in purchased
        )
        baseline += [offer for _, offer in zip(range(10), unpurchased)]

    def count_households_with_hits(offers: pd.DataFrame) -> int:
        return offers.merge(baskets[is_held_out], on=BUYER_KEYS)["hshd_id"].nunique()

    offers = spark_to_pandas(households.next_brand_recommendations(spark, input_dir))
    assert count_households_with_hits(offers) > 1.05 * count_households_with_hits(
        pd.DataFrame(baseline, columns=BUYER_KEYS)
    )
