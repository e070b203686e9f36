"""Tests that evaluate growth models on held-out brands."""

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
from tests.samples import generate_cohort, feature, table, write_tables
from tillmark.columns import MODEL_INPUTS
from tillmark.operators.growth.predictions import predict_scores
from tillmark.plans import modeling
from tillmark.plans.growth import growth_backtest_job
from tillmark.plans.inputs import Inputs

INPUTS = list(MODEL_INPUTS)


def write_cohorts(directory, history, features) -> str:
    market_sales = [{"brand": row["brand"], "total_us_sales": 1.0} for row in features]
    return write_tables(
        directory,
        brand_history=history,
        brand_features=features,
        market_sales=market_sales,
    )


def make_scoring_cohort() -> list[dict]:
    brands = generate_cohort(500, seed=8)
    return [
        *brands,
        brands[1] | {"row_id": 999, "category": "unseen", "department": None},
    ]


@pytest.fixture(scope="module")
def cohorts_dir(tmp_path_factory) -> str:
    return write_cohorts(
        tmp_path_factory.mktemp("cohorts"),
        generate_cohort(2000, seed=7),
        make_scoring_cohort(),
    )


def load_training_rows(input_dir: str) -> pd.DataFrame:
    history = pd.read_parquet(f"{input_dir}/brand_history.parquet")
    history = history.replace([np.inf, -np.inf], np.nan)
    history = history.query(
        "preperiod_sps > 0 and numstores > 25 and is_private_label == 0"
    )
    return history.fillna(dict.fromkeys(history.select_dtypes("number"), 0))


def standardize(values):
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0)


def join_actuals(predictions: pd.DataFrame, input_dir: str) -> pd.DataFrame:
    actuals = run_reference_sql_as_pandas(input_dir, "growth_ranking")[
        ["row_id", "actual_score", "actual_winner"]
    ]
    eligible = run_reference_sql_as_pandas(input_dir, "eligible_brands")[
        ["row_id", *INPUTS]
    ]
    assert sorted(predictions["row_id"]) == sorted(eligible["row_id"])
    return predictions.merge(actuals).merge(eligible)


@pytest.fixture(params=["built", "sample"])
def input_dir(request, cohorts_dir, sample_dir) -> str:
    return cohorts_dir if request.param == "built" else sample_dir("sf0.1")


def test_growth_model_is_comparable_to_least_squares_baseline(spark, input_dir):
    scored = join_actuals(
        spark_to_pandas(modeling.growth_model_out_of_time(spark, input_dir)), input_dir
    )
    history = load_training_rows(input_dir)
    sales_gain = history["target_sales"] - history["preperiod_sales"]
    label = standardize(sales_gain) + standardize(history["target_cagr_sales"])
    weights = np.linalg.lstsq(history[INPUTS].assign(intercept=1), label)[0]
    baseline_corr = (scored[INPUTS] @ weights[:-1]).corr(scored["actual_score"])
    assert np.isfinite(scored["predicted_score"]).all()
    assert (
        scored["predicted_score"].corr(scored["actual_score"])
        >= baseline_corr - 0.02
        > 0.3
    )


def test_classifier_outperforms_prior_growth_and_base_rate(
    spark, input_dir, output_dir
):
    predictions = spark_to_pandas(
        modeling.winner_classifier(spark, input_dir, output_dir)
    )
    scored = join_actuals(predictions, input_dir)
    probabilities = scored["winner_probability"]
    labels = scored["actual_winner"]
    assert probabilities.between(0, 1).all()
    assert compute_roc_auc(probabilities, labels) > compute_roc_auc(
        scored["prior_growth"], labels
    )
    assert ((probabilities - labels) ** 2).mean() < ((0.25 - labels) ** 2).mean()
    assert PipelineModel.load(f"{output_dir}/winner_model").stages


def test_predictions_have_no_target_leakage(spark, cohorts_dir, tmp_path):
    masked_cohort = [
        row | {"target_sales": None, "target_cagr_sales": 7.0}
        for row in make_scoring_cohort()
    ]
    masked_dir = write_cohorts(tmp_path, generate_cohort(2000, seed=7), masked_cohort)
    assert_results_equal(
        modeling.growth_model_out_of_time(spark, masked_dir),
        modeling.growth_model_out_of_time(spark, cohorts_dir),
    )


@pytest.mark.parametrize(
    "plan",
    [
        modeling.growth_model_out_of_time,
        modeling.winner_classifier,
        modeling.growth_model_search,
        modeling.growth_prediction_reasons,
    ],
)
def test_output_is_empty_when_label_is_undefined(spark, tmp_path, plan):
    constant_growth_brands = [feature(n, target_cagr_sales=0.1) for n in range(9)]
    assert plan(
        spark,
        write_cohorts(tmp_path, constant_growth_brands, generate_cohort(20, seed=1)),
    ).isEmpty()


def test_feature_contributions_sum_to_centered_predictions(
    spark, cohorts_dir, output_dir
):
    scored = spark_to_pandas(
        modeling.growth_model_out_of_time(spark, cohorts_dir, output_dir)
    )
    scores = scored.set_index("row_id")["predicted_score"]
    model_path = f"{output_dir}/growth_model"
    reasons = spark_to_pandas(
        modeling.growth_prediction_reasons(spark, cohorts_dir, model_path=model_path)
    )
    overall_reasons = reasons.query("scope == 'overall'").sort_values("reason_rank")
    contribution_sums = (
        reasons.query("scope == 'winner'").groupby("row_id")["contribution"].sum()
    )
    assert (
        overall_reasons["input"].tolist()[0] == "prior_growth"
        and len(overall_reasons) == 10
    )
    assert len(contribution_sums) == round(1 + (len(scores) - 1) / 4)
    assert (
        scores[contribution_sums.index].min()
        >= scores.drop(contribution_sums.index).max() - 1e-9
    )
    np.testing.assert_allclose(
        contribution_sums, scores[contribution_sums.index] - scores.mean(), atol=1e-9
    )


def test_saved_model_can_be_backtested(spark, cohorts_dir, output_dir):
    scored = modeling.growth_model_out_of_time(spark, cohorts_dir, output_dir)
    backtest = growth_backtest_job(
        spark, cohorts_dir, model_path=f"{output_dir}/growth_model"
    )
    assert_results_equal(backtest.select(scored.columns), scored)
    assert (
        spark_to_pandas(backtest).query("predicted_winner == 1")["actual_winner"].mean()
        > 0.7
    )


def test_model_search_ranks_families_and_saves_blended_model(
    spark, cohorts_dir, output_dir
):
    leaderboard = spark_to_pandas(
        modeling.growth_model_search(spark, cohorts_dir, output_dir)
    )
    leaderboard = leaderboard.sort_values("model_rank").set_index("model_name")
    assert (
        leaderboard["cv_rmse"].is_monotonic_increasing
        and (leaderboard["later_correlation"] > 0.6).all()
    )
    assert len(leaderboard) == 5 and leaderboard["blend_weight"].sum() == pytest.approx(
        1
    )
    assert leaderboard.loc["blend", "cv_rmse"] == pytest.approx(
        leaderboard["cv_rmse"].min()
    )

    blended_model = PipelineModel.load(f"{output_dir}/blended_model")
    predictions = predict_scores(Inputs(spark, cohorts_dir).eligible(), blended_model)
    scored = join_actuals(
        spark_to_pandas(predictions.select("row_id", "prediction")), cohorts_dir
    )
    rmse = np.sqrt(((scored["prediction"] - scored["actual_score"]) ** 2).mean())
    assert rmse == pytest.approx(leaderboard.loc["blend", "later_rmse"])


def test_coefficients_match_reference_ridge_regression(spark, messy_dir):
    expected = []
    for category, brands in load_training_rows(messy_dir).groupby("category"):
        growth = brands["target_cagr_sales"]
        design_matrix = np.vstack(
            [standardize(brands[INPUTS]), np.sqrt(0.1 * len(brands)) * np.eye(9)]
        )
        weights = np.linalg.lstsq(
            design_matrix, np.append(growth - growth.mean(), np.zeros(9))
        )[0]
        expected += [
            (category, name, w, len(brands)) for name, w in zip(INPUTS, weights)
        ]
    result = rows(modeling.growth_driver_coefficients(spark, messy_dir))
    assert result == [pytest.approx(row, abs=1e-10) for row in sorted(expected)]


def test_predict_scores_accepts_custom_batch_predictor(spark):
    def load_model():
        return lambda matrix: matrix @ np.array([1.0, 10.0])

    brands = table(
        spark, "brand_features", [feature(1), feature(2, promo_share=float("nan"))]
    )
    scored = predict_scores(brands, load_model, ["numstores", "promo_share"])
    assert rows(scored, "row_id", "prediction") == [(1, 40), (2, 30)]
