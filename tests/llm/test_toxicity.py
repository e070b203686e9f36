"""Test the GRU toxicity scorer. Synthetic nonsense words stand in for insults."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import spark_to_pandas, compute_roc_auc, rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tillmark.llm import queries, toxicity
from tillmark.llm.gru import ForwardPass, init_weights
from tillmark.llm.toxicity import fit_toxicity, score_toxicity
from tillmark.llm.word_inputs import build_sliding_windows, split_words

INSULTS = ["zqxblarg", "zqxblort", "zqxblump", "yyxkrimp"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insert_insults(text: str, seed: int, insults: list[str] = INSULTS) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def reference_score(model, text: str) -> float:
    """Return the maximum window score, processing one window, direction and word at a time."""
    weights, settings = model.weights, model.settings
    word_to_index, ngram_to_index = (
        {term: index for index, term in enumerate(vocabulary.to_pylist(), 1)}
        for vocabulary in (model.words, model.grams)
    )

    def embed(word: bytes) -> np.ndarray:
        ngrams = [
            (b" " + word)[i : i + size] for i in range(len(word) + 1) for size in (4, 8)
        ]
        ngram_indices = [
            ngram_to_index.get(int.from_bytes(ngram, "little"), 0) for ngram in ngrams
        ]
        char_embedding = np.tanh(model.gram_table[:, ngram_indices].sum(axis=1))
        return np.concatenate(
            [model.word_table[:, word_to_index.get(word, 0)], char_embedding]
        )

    def run_gru(inputs: list[np.ndarray], direction: int) -> list[np.ndarray]:
        states = [np.zeros(settings.hidden_size)]
        for x in inputs:
            input_proj = (
                weights["input"][direction] @ x + weights["gate_bias"][direction, :, 0]
            ).reshape(3, -1)
            hidden_proj = (weights["recurrent"][direction] @ states[-1]).reshape(3, -1)
            reset_gate, update_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            states.append(
                update_gate * states[-1]
                + (1 - update_gate)
                * np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
            )
        return states[1:]

    inputs = list(map(embed, re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())))
    last_start = max(len(inputs) - settings.window_words, 0)
    scores = []
    for start in [*range(0, last_start, settings.stride), last_start]:
        window = inputs[start : start + settings.window_words]
        padded = window + [0 * window[0]] * (settings.window_words - len(window))
        hidden_states = np.hstack([run_gru(padded, 0), run_gru(padded[::-1], 1)[::-1]])[
            : len(window)
        ]
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        scores.append(
            1 / (1 + np.exp(-pooled @ weights["output"] - weights["output_bias"][0]))
        )
    return max(scores)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            (
                generate_text(100, n)
                if n % 5
                else insert_insults(generate_text(100, n), n)
            ),
        )
        for n in range(200)
    ]
    labels = [*((n, int(n % 5 == 0)) for n in range(210)), (0, 0), (None, 1), (1, None)]
    training_df = documents(spark, [*texts, texts[0], (200, None), (201, "")])
    return fit_toxicity(training_df, documents(spark, labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 4, rng).items()
    }
    x = rng.normal(size=(5, 3, 2))
    d_logits = rng.normal(size=2)
    is_word = np.arange(5)[:, None] < [5, 3]
    d_weights, d_x = ForwardPass(weights, x, is_word, for_training=True).gradients(
        d_logits
    )
    for values, gradient in [
        (x, d_x),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        baseline = ForwardPass(weights, x, is_word).logits @ d_logits
        values += perturbation
        delta = ForwardPass(weights, x, is_word).logits @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_cover_all_words_without_crossing_document_boundaries():
    words = split_words(pa.array(["Ab,É1", "", "ab", "!", "a b c d e f g h"]))
    assert words.distinct.take(words.indices[:3]).to_pylist() == [
        b"ab",
        "é1".encode(),
        b"ab",
    ]
    windows, _ = build_sliding_windows(words.offsets, width=4, stride=3)
    assert list(zip(*windows)) == [
        (0, 0, 2),
        (2, 2, 1),
        (4, 3, 4),
        (4, 6, 4),
        (4, 7, 4),
    ]


def test_detects_toxicity_in_long_texts_and_unseen_spellings(spark, model):
    filler = generate_text(20_000, 999)
    passage = insert_insults(generate_text(60, 998), 0)
    respelled = insert_insults(generate_text(100, 997), 0, ["ZQXBLARGS", "zqxblorty"])
    texts = [filler, f"{filler} {passage}", f"{filler} {passage} {filler}", respelled]
    scores = rows(score_toxicity(documents(spark, enumerate(texts)), model))
    assert [score >= 0.5 for _, score in scores] == [False, True, True, True]


def test_scores_match_per_window_reference(spark, model):
    texts = [
        "One",
        "ZQXBLARG, é",
        generate_text(128),
        generate_text(129),
        insert_insults(generate_text(700, 1), 1),
    ]
    scores = [
        score
        for _, score in rows(score_toxicity(documents(spark, enumerate(texts)), model))
    ]
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-3
    )


def test_scores_edge_case_rows(spark, model):
    scores = rows(score_toxicity(documents(spark, make_edge_case_rows()), model))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert scores[1:4] == [(-3, 0), (-2, 0), (-1, 0)]
    assert rows(score_toxicity(documents(spark, [(1, None)]), model)) == [(1, 0)]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 3), ([(1, 0)], 1 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, [(1, generate_text(20))])
    untrained_model = fit_toxicity(docs, documents(spark, labels, LABELS_SCHEMA))
    assert rows(score_toxicity(docs, untrained_model)) == [(1, pytest.approx(share))]


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train_model", lambda texts, is_toxic, *_: is_toxic.tolist()
    )
    docs = documents(spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(100)])
    labels = documents(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    assert sorted(fit_toxicity(docs, labels, 12, 850)) == [False] * 12 + [True] * 8


def test_held_out_accuracy(spark, sample_dir, monkeypatch):
    input_dir, training_ids = sample_dir("sf0.01"), []

    def fit_toxicity_spy(docs, labels):
        training_ids.extend(doc_id for (doc_id,) in rows(labels, "doc_id"))
        return fit_toxicity(docs, labels)

    monkeypatch.setattr(queries, "fit_toxicity", fit_toxicity_spy)
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out = spark_to_pandas(
        queries.toxicity_scores(spark, input_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert training_ids and not held_out["doc_id"].isin(training_ids).any()
    assert compute_roc_auc(held_out["score"], held_out["toxic"]) > 0.9
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.92
