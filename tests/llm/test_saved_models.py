"""Test that saved models reproduce the results of fitted models. All URLs are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import physical_plan, rows
from tillmark.llm import saved_models
from tillmark.llm.boosting import BoostingSettings
from tillmark.llm.quantization import encode_vectors, quantize_vectors
from tillmark.llm.url_filter import fit_url_model, classify_urls
from tillmark.llm.whitening import fit_whitening

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
VECTORS = np.random.default_rng(0).normal(size=(40, 5)).tolist()
INVALID_VECTORS = [None, [], [1.0], [None] * 5, [math.nan] * 5, [1e300] * 5]


@pytest.mark.parametrize("count", [0, 1, 40])
def test_whitening_model_round_trips_exactly(spark, output_dir, count):
    model = fit_whitening(
        spark.createDataFrame(list(enumerate(VECTORS[:count])), EMBEDDINGS_SCHEMA), 3
    )
    saved_models.save_whitening(spark, model, output_dir)
    for loaded, fitted in zip(saved_models.load_whitening(spark, output_dir), model):
        np.testing.assert_array_equal(loaded, fitted, strict=True)


def test_saved_codebooks_reproduce_training_codes(spark, output_dir):
    df = spark.createDataFrame(
        [*enumerate(VECTORS + INVALID_VECTORS), *[(None, VECTORS[0])] * 2],
        EMBEDDINGS_SCHEMA,
    ).withColumns(dict.fromkeys(["row", "vector", "code"], lit("extra")))
    fitted = quantize_vectors(df, parts=2, entries=4, iterations=2, scale=8)
    saved_models.save_codebooks(spark, fitted.codebooks, fitted.scale, output_dir)
    encoded_df = encode_vectors(
        df, *saved_models.load_codebooks(spark, output_dir), width=5
    ).rows
    assert "Exchange" not in physical_plan(encoded_df)
    assert rows(encoded_df) == rows(fitted.rows) and fitted.rows.count() == 42


def test_encoding_selects_nearest_centroid_and_breaks_ties_by_lowest_index(spark):
    codebooks = np.array([[[0], [4]], [[10], [2]]])
    df = spark.createDataFrame([(1, [2.0, 6.0]), (2, [3.5, -1.0])], EMBEDDINGS_SCHEMA)
    assert rows(encode_vectors(df, codebooks, 1).rows) == [
        (1, b"\0\0", 20),
        (2, b"\1\1", 10),
    ]
    assert encode_vectors(df.limit(0), codebooks).rows.collect() == []
    assert (
        encode_vectors(df, np.zeros((2, 0, 0), np.int64), width=2).rows.collect() == []
    )
    with pytest.raises(ValueError, match="width of 3"):
        encode_vectors(df, codebooks, width=3)


def test_saved_url_model_reproduces_scores_and_rejects_overwrite(spark, output_dir):
    sites = [("http://a.org/news/", "allow"), ("http://b.top/1/2.exe", "block")] * 12
    df = spark.createDataFrame(
        [(n, *site) for n, site in enumerate(sites)],
        "page_id long, url string, verdict string",
    )
    model = fit_url_model(df, BoostingSettings(trees=2, depth=1))
    saved_models.save_url_model(spark, model, output_dir)
    loaded = saved_models.load_url_model(spark, output_dir)
    assert loaded.trees == model.trees and len(model.trees.trees) == 2
    assert rows(classify_urls(df, loaded)) == rows(classify_urls(df, model))
    with pytest.raises(FileExistsError):
        saved_models.save_url_model(spark, model, output_dir)
    with pytest.raises(FileNotFoundError, match="no whitening"):
        saved_models.load_whitening(spark, output_dir)
