"""Tests for model file and walk-forward backtests. All models are synthetic."""

import csv
import json
import pickle
from decimal import Decimal
from functools import partial

import numpy as np
import pytest

from tests.comparison import (
    assert_results_equal,
    list_data_files,
    spark_to_pandas,
    rows,
    run_reference_sql_as_pandas,
    run_reference_sql,
)
from tests.samples import (
    feature,
    make_purchase_line,
    generate_messy_tables,
    records,
    write_tables,
)
from tillmark.columns import MODEL_INPUTS
from tillmark.models.portable import load_predictor
from tillmark.plans.backtesting import model_file_backtest_job, walk_forward_growth_job
from tillmark.plans.growth import growth_backtest_job
from tillmark.plans.stages import BRAND_MEASURES

KEY = ["category", "brand", "fis_quarter_id"]


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message. Only supports small integers and short strings or bytes."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                bytes([field_number << 3 | 2, len(data) & 127 | 128, len(data) >> 7])
                + data
            )
    return encoded


def make_onnx_model(operator: str, *inputs: str) -> bytes:
    """Build an ONNX model applying one operator to float64 matrices; reductions are row-wise."""

    def encode_value_info(name: str) -> bytes:
        shape = encode_protobuf((1, b""), (1, b""))
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, 11), (2, shape)))))
        )

    axes = [
        (5, encode_protobuf((1, "axes"), (8, 1)) + b"\xa0\x01\x07")
    ] * operator.startswith("Reduce")
    node = encode_protobuf(
        *((1, name) for name in inputs), (2, "score"), (4, operator), *axes
    )
    graph = encode_protobuf(
        (1, node),
        (2, "g"),
        *((11, encode_value_info(x)) for x in inputs),
        (12, encode_value_info("score")),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def read_csv_reports(directory: str) -> dict[str, list[list[str]]]:
    """Validate each CSV report's header and return its data rows, keyed by group."""
    reports = [
        list(csv.reader(file.read_text().splitlines()))
        for file in list_data_files(directory)
    ]
    headers = {",".join(report[0][1:]) for report in reports}
    assert headers == {"classification,value,total,percentage"}
    return {report[1][0]: [line[1:] for line in report[1:]] for report in reports}


@pytest.fixture
def five_brands(tmp_path) -> str:
    """Write five brands, a market CSV and model files, and return the input directory.

    Growth and ``item_count`` increase with ``row_id``, while ``age_quarters`` decreases.
    """
    brands = [
        feature(n, item_count=n, age_quarters=7 - n, price_index=200.0 * n)
        for n in range(1, 6)
    ]
    brands[0]["brand"] = 'two\r\n"lines", one name '
    with (tmp_path / "market.csv").open("w", newline="") as file:
        sales = [(row["brand"], 1) for row in brands]
        csv.writer(file).writerows([("brand", "total_us_sales"), *sales])
    model_dir = tmp_path / "my models"
    model_dir.mkdir()
    (model_dir / "product.onnx").write_bytes(
        make_onnx_model("Mul", "item_count", "age_quarters")
    )
    (model_dir / "largest.onnx").write_bytes(make_onnx_model("ReduceMax", "inputs"))
    (model_dir / "least%2Fv2.pkl").write_bytes(pickle.dumps(partial(np.min, axis=1)))
    overflow_terms = [{"feature": "numstores", "base": 0, "slope": 1e308}]
    (model_dir / "broken.json").write_text(json.dumps({"terms": overflow_terms}))
    (model_dir / "notes.txt").touch()
    return write_tables(tmp_path, brand_features=brands)


def test_backtests_multiple_model_formats_in_one_run(spark, five_brands, output_dir):
    options = {
        "model_dir": f"{five_brands}/my models",
        "market_csv": f"{five_brands}/market.csv",
    }
    scored = model_file_backtest_job(spark, five_brands, output_dir, **options)
    expected = {
        "largest": ([200, 400, 600, 800, 1000], "TN TN TN TP TP"),
        "least/v2": ([1] * 5, "TN FP FP FN FN"),
        "product": ([6, 10, 12, 12, 10], "TN TN FP TP FN"),
    }
    assert rows(
        scored, "model_name", "row_id", "predicted_score", "classification"
    ) == [
        (name, *row)
        for name, (scores, classes) in expected.items()
        for row in zip(range(1, 6), scores, classes.split())
    ]
    reports = read_csv_reports(f"{output_dir}/model_confusion_reports")
    assert {name: (len(lines), *lines[0]) for name, lines in reports.items()} == {
        "broken": (14, "TP", "0", "0", ""),
        "largest": (14, "TP", "2", "5", "0.4"),
        "least/v2": (14, "TP", "0", "5", "0.0"),
        "product": (14, "TP", "1", "5", "0.2"),
    }


def test_backtest_reloads_overwritten_model_file(spark, five_brands, tmp_path):
    options = {
        "model_path": f"{tmp_path}/model.onnx",
        "market_csv": f"{tmp_path}/market.csv",
    }
    for operator, scores in (("Mul", [6, 10, 12, 12, 10]), ("Min", [1, 2, 3, 3, 2])):
        (tmp_path / "model.onnx").write_bytes(
            make_onnx_model(operator, "item_count", "age_quarters")
        )
        scored = growth_backtest_job(spark, five_brands, **options)
        assert rows(scored, "row_id", "predicted_score") == list(enumerate(scores, 1))


def test_each_saved_model_matches_its_reference_backtest(
    spark, messy_dir, tmp_path, output_dir
):
    scored = model_file_backtest_job(spark, messy_dir, output_dir)
    reports = read_csv_reports(f"{output_dir}/model_confusion_reports")
    predictions = run_reference_sql(messy_dir, "model_batch_scoring").to_pylist()
    assert sorted(reports) == ["banded", "broken"]
    for name, report in reports.items():
        model_predictions = [row for row in predictions if row["model_name"] == name]
        input_dir = write_tables(
            tmp_path / name,
            **generate_messy_tables() | {"brand_predictions": model_predictions},
        )
        actual = scored.where(scored.model_name == name).drop(
            "model_name", "classification"
        )
        assert_results_equal(
            actual,
            run_reference_sql(input_dir, "growth_backtest_job").select(actual.columns),
        )
        counts = (
            run_reference_sql_as_pandas(input_dir, "confusion_report_job")
            .iloc[:, :3]
            .astype(str)
        )
        assert sorted(line[:3] for line in report) == sorted(counts.to_numpy().tolist())
    predict = load_predictor(f"{output_dir}/model_files/banded.json")
    assert predict(np.full((1, len(MODEL_INPUTS)), 30.0)) == pytest.approx(
        [0.5 + 2 * 8 + 90.25]
    )


def test_walk_forward_growth_matches_hand_computed_values(spark, tmp_path):
    spend_by_quarter = {
        "Q1": [4, 4, 4],
        "Q2": [2, 2, 2],
        "Q3": [6, None, 3],
        "Q9": [5, 5, 5],
    }
    lines = [
        make_purchase_line(1, 1, brand, quarter=quarter, spend=spend)
        for quarter, amounts in spend_by_quarter.items()
        for brand, spend in zip("ABC", amounts)
    ]
    input_dir = write_tables(
        tmp_path,
        purchase_lines=[
            *lines,
            make_purchase_line(1, 1, "free", quarter="Q2", spend=0),
        ],
        fiscal_weeks=records("fiscal_weeks", (1, "Q1"), (2, "Q2"), (3, "Q3")),
        brand_universe=[],
        category_universe=[],
    )
    # All brands have equal growth in Q1, so the predictions tie and brand name breaks the tie.
    scores = [pytest.approx(gain / 6**0.5) for gain in (3, -3, 0)]
    assert rows(walk_forward_growth_job(spark, input_dir).drop("category")) == [
        ("A", "Q2", Decimal(2), Decimal(4), 2.0, scores[0], 0.0, 1, 1),
        ("B", "Q2", Decimal(2), Decimal(-2), -1.0, scores[1], 0.0, 0, 1),
        ("C", "Q2", Decimal(2), Decimal(1), 0.5, scores[2], 0.0, 1, 0),
    ]


def test_walk_forward_predictions_match_ridge_fit_on_prior_quarters(
    spark, messy_dir, output_dir
):
    actual = spark_to_pandas(
        walk_forward_growth_job(spark, messy_dir, output_dir, prefix="w_")
    )
    assert_results_equal(
        spark.table("w_growth_cases"), run_reference_sql(messy_dir, "growth_cases")
    )
    samples = run_reference_sql_as_pandas(messy_dir, "growth_cases").sort_values(KEY)
    features = samples[["spend", *BRAND_MEASURES]].astype(float).fillna(0)
    reports = read_csv_reports(f"{output_dir}/w_walk_forward_reports")
    assert sorted(reports) == sorted(set(samples["fis_quarter_id"]))[1:]
    for quarter, fold in actual.sort_values(KEY).groupby("fis_quarter_id"):
        train = samples["fis_quarter_id"] < quarter
        test = samples["fis_quarter_id"] == quarter
        std = features[train].std(ddof=0).replace(0, np.inf)
        z = ((features - features[train].mean()) / std).to_numpy()
        ridge_matrix = z[train].T @ z[train] / train.sum() + 0.1 * np.eye(9)
        weights = np.linalg.solve(
            ridge_matrix, z[train].T @ samples["actual_score"][train] / train.sum()
        )
        np.testing.assert_allclose(
            fold["predicted_score"], z[test] @ weights, atol=1e-9
        )
        for prefix in ("actual", "predicted"):
            ranks = (
                fold[f"{prefix}_score"].round(12).rank(method="first", ascending=False)
            )
            assert list(fold[f"{prefix}_winner"]) == list(
                ranks <= round(1 + (len(ranks) - 1) / 4)
            )
        true_positives = fold["actual_winner"] @ fold["predicted_winner"]
        assert reports[quarter][0][:3] == ["TP", str(true_positives), str(len(fold))]
