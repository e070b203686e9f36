"""Test URL feature contributions against a hand-computed tree and the model score."""

import math

import pytest

from tillmark.llm.boosting import BoostedTrees, BoostingSettings, Tree
from tillmark.llm.url_filter import explain_urls, fit_url_model

SCHEMA = "page_id long, url string, verdict string, reasons int"


def test_node_value_change_is_attributed_to_split_feature(spark):
    tree = Tree({1: ("a", 0.5), 3: ("b", 0.5)}, {2: -1.0, 3: 2.0, 6: 0.5, 7: 5.0})
    contributions = BoostedTrees(0.0, (tree, tree)).contributions()
    points = spark.createDataFrame([(0, 1), (1, 0), (1, 1)], "a int, b int")
    assert points.select(contributions["a"], contributions["b"]).collect() == [
        (-2, 0),
        (4, -3),
        (4, 6),
    ]


def test_contributions_reconstruct_score_and_identify_top_feature(spark):
    # These synthetic URLs differ only in whether the query string has two parameters.
    url_by_verdict = {
        "allow": "http://a.example/?k=v,m=w",
        "block": "http://a.example/?k=v&m=w",
    }
    labeled_rows = [
        (n, url, verdict, 0)
        for verdict, url in url_by_verdict.items()
        for n in range(20)
    ]
    edge_case_rows = [
        (None, url, None, None)
        for url in (None, "", "http://a.example/" + "x" * 50_000)
    ]
    pages = spark.createDataFrame(labeled_rows + edge_case_rows, SCHEMA)
    model = fit_url_model(pages, BoostingSettings(trees=2, depth=2))
    explanations = explain_urls(pages, model).collect()
    assert len(explanations) == 43
    for _, url, score, reasons in explanations:
        log_odds = model.trees.bias + sum(reason.log_odds for reason in reasons)
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
        assert reasons[0].feature == "parameters"
        assert (reasons[0].log_odds > 0) == (url == url_by_verdict["block"])

    assert explain_urls(pages.limit(0), model).isEmpty()
    assert explain_urls(pages, model._replace(trees=BoostedTrees(0.0))).first()[2:] == (
        0.5,
        [],
    )
