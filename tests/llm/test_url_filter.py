"""Test URL rules and boosted trees against reference implementations. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tillmark.llm.boosting import BoostingSettings, fit_boosted_trees
from tillmark.llm.queries import URL_RULES, url_verdicts
from tillmark.llm.url_filter import (
    UrlRule,
    apply_url_rules,
    character_entropy,
    fit_url_model,
    classify_urls,
)

PAGES = "page_id long, url string"
LABELED = "page_id long, url string, verdict string"
URL_RULE_CASES = [
    (
        "http://A.Example.COM/en/X?q=/a#b",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("://net/es/\n#://b/c", "net", "/es/\n", "net/es/", "block"),
    ("?to=http://É.net/fr/a://b", "É.net", "/fr/a://b", "net/fr/", "block"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("http://planet/es/", "planet", "/es/", None, None),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://a.org/" + "x.y/" * 100_000, "a.org", "/" + "x.y/" * 100_000, None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_url(rng: random.Random) -> tuple[str, str]:
    """Return a URL and its label: "allow" if benign, "block" if it has one suspicious feature."""

    def random_word() -> str:
        return "".join(rng.choices(["ba", "ne", "to", "ra", "se"], k=rng.randint(2, 6)))

    host = f"{random_word()}.example.org"
    path = f"/{random_word()}/{random_word()}.html"
    query = f"?{random_word()}={random_word()}"
    match variant := rng.randrange(10):
        case 0:
            host = f"{random_word()}.example.top"
        case 1:
            host = f"{rng.randrange(10**7, 10**8)}.example.org"
        case 2:
            path = "/ba/ne/to/ra/se/ne/ba.html"
        case 3:
            query = "?a=b&e=n&o=t&s=r"
        case 4:
            path = path.replace(".html", ".exe")
    return f"https://{host}{path}{query}", "block" if variant < 5 else "allow"


def reference_boosting(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return fitted probabilities using an exhaustive split search over the raw rows."""

    def score_node(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + settings.penalty)

    def grow_tree(mask: np.ndarray, depth: int) -> None:
        splits = [x <= value for x in features.T for value in np.unique(x[mask])[:-1]]
        gains = [
            score_node(mask & split) + score_node(mask & ~split) - score_node(mask)
            for split in splits
        ]
        if depth and max(gains, default=0) > 0:
            grow_tree(mask & splits[np.argmax(gains)], depth - 1)
            grow_tree(mask & ~splits[np.argmax(gains)], depth - 1)
        else:
            step = gradient[mask].sum() / (hessian[mask].sum() + settings.penalty)
            log_odds[mask] -= settings.learning_rate * step

    log_odds = np.full(
        len(labels), math.log((labels.sum() + 1) / ((~labels).sum() + 1))
    )
    for _ in range(settings.trees):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = probability - labels, probability * (1 - probability)
        grow_tree(np.ones(len(labels), bool), settings.depth)
    return 1 / (1 + np.exp(-log_odds))


def test_longest_matching_rule_takes_precedence(spark):
    pages = documents(spark, enumerate(case[0] for case in URL_RULE_CASES), PAGES)
    assert rows(apply_url_rules(pages, URL_RULES)) == [
        (n, *case) for n, case in enumerate(URL_RULE_CASES)
    ]


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    pages = documents(spark, [(1, "http://a.org/b/c")], PAGES)
    rules = [UrlRule("block", "org", "/b/"), UrlRule("allow", "a.org")]
    assert rows(apply_url_rules(pages, rules), "rule", "verdict") == [
        ("a.org/", "allow")
    ]
    rules.append(UrlRule("block", "a.org"))
    assert rows(apply_url_rules(pages, rules), "rule", "verdict") == [
        ("a.org/", "block")
    ]


def test_character_entropy_matches_reference(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["aaaa", "ab" * 5000]
    df = documents(spark, enumerate(texts)).withColumn(
        "bits", character_entropy(col("text"))
    )
    distributions = (
        [count / len(text) for count in Counter(text).values()] for text in texts
    )
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert [bits for _, bits in rows(df, "doc_id", "bits")] == pytest.approx(expected)


def test_histogram_boosting_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (900, 3))
    labels = ((features[:, 0] > 1) ^ (features[:, 1] > 3)) ^ (rng.random(900) < 0.2)
    df = spark.createDataFrame(
        zip(range(900), *features.T.tolist(), labels.tolist()),
        ["id", "a", "b", "c", "label"],
    )
    settings = BoostingSettings(trees=3, depth=3)
    model = fit_boosted_trees(df, ["a", "b", "c"], "label", settings)
    probabilities = [
        p for _, p in rows(df.select("id", model.probability().alias("p")))
    ]
    np.testing.assert_allclose(
        probabilities, reference_boosting(features, labels, settings), atol=1e-5
    )
    assert (
        fit_boosted_trees(df.repartition(5), ["a", "b", "c"], "label", settings)
        == model
    )


def test_classifies_unseen_urls_by_lexical_features_without_udfs_or_shuffle(
    spark, tmp_path
):
    rng = random.Random(1)
    examples = [(n, *generate_url(rng)) for n in range(2500)]
    spark.createDataFrame(examples, LABELED).write.parquet(f"{tmp_path}/urls")
    df = spark.read.parquet(f"{tmp_path}/urls")
    model = fit_url_model(df.filter("page_id < 2000"))
    classified_df = classify_urls(df.filter("page_id >= 2000"), model)
    verdicts = rows(classified_df, "page_id", "verdict")
    assert len(verdicts) == 500
    assert sum(verdict == examples[n][2] for n, verdict in verdicts) >= 490
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "RDD", "hashpartitioning")
    )


def test_scores_are_unchanged_when_affixes_exceed_broadcast_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sites = [
        (f"http://{name}.org/", "block" if name in "bdf" else "allow")
        for name in "abcdef"
    ]
    examples = [(n, *site) for n, site in enumerate(sites * 12 + sites[:1] * 60)]
    df = spark.createDataFrame([*examples, *[(None, None, None)] * 2], LABELED)
    broadcast_model, shuffle_model = (
        fit_url_model(df, BoostingSettings(2, 1, 1.0), limit) for limit in (100, 2)
    )
    assert shuffle_model.trees == broadcast_model.trees
    classified_df = classify_urls(df.withColumn("salt", lit("extra")), shuffle_model)
    assert "Broadcast" not in physical_plan(classified_df)
    actual = rows(classified_df)
    assert actual == rows(classify_urls(df, broadcast_model))
    assert [(n, url, verdict) for n, url, *_, verdict, _ in actual[2:]] == examples


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [
        ([], "allow"),
        ([None, "unsure", "block"], "block"),
        (["allow", "block"], "allow"),
    ],
)
def test_uninformative_training_data_yields_constant_verdict(spark, labels, verdict):
    labeled_df = spark.createDataFrame([(0, None, label) for label in labels], LABELED)
    model = fit_url_model(
        labeled_df.withColumns(dict.fromkeys(["host", "blocked"], lit("extra")))
    )
    pages = documents(spark, [*[(None, "http://a.org/")] * 2, (1, None)], PAGES)
    assert rows(classify_urls(pages, model), "page_id", "verdict") == [
        (page_id, verdict) for page_id in (None, None, 1)
    ]


def test_query_falls_back_to_model_when_no_rule_matches(spark, tmp_path):
    urls = [case[0] for case in URL_RULE_CASES]
    urls += [
        f"http://site.{suffix}/{n}"
        for n in range(30)
        for suffix in ("com/de", "net/es")
    ]
    urls += ["http://site.org/es/7", "http://site.net/it/7"]
    documents(spark, enumerate(urls), PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    results = rows(url_verdicts(spark, str(tmp_path)))
    assert len(results) == len(urls)
    for (_, *actual, verdict, score), (_, *expected, rule_verdict) in zip(
        results, URL_RULE_CASES
    ):
        assert actual == expected and verdict == (
            rule_verdict or ("block" if score > 0.5 else "allow")
        )
    assert all(
        (score > 0.5) == (verdict == "block")
        for *_, verdict, score in results[len(URL_RULE_CASES) :]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert url_verdicts(spark, str(tmp_path)).collect() == []
