"""Tests for quality metrics against brute force, and for line rules on hand-computed cases."""

import random
from collections import Counter

from tests.comparison import spark_to_pandas, rows
from tests.llm.corpus import (
    WORD,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tillmark.llm.quality import QualityRules, assess_quality, clean_documents
from tillmark.llm.queries import document_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_indices),
        failed,
    )


def test_base_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n"], k=size)) for size in range(60)
    ]
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    input_rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*repetitive_texts, boundary_text, boundary_text.replace(" 7 ", " ")], 100
        ),
    ]
    expected = sort_rows(reference_base_metrics(*row) for row in input_rows)
    assert rows(assess_quality(documents(spark, input_rows)), *BASE_COLUMNS) == expected
    assert [row[-1] for row in expected[-2:]] == [False, True]


def test_removes_failing_lines_and_preserves_valid_lines(spark):
    valid_lines = [
        generate_text(150),
        "",
        '  He said "stop."',
        "A sentence. Then a tail",
        "你好。",
    ]
    failed_rule_by_line = {
        "Home | News | Contact.": "navigation",
        "This site uses Cookies.": "boilerplate",
        "win### big$$$ now.": "symbols",
        "Read more": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
    }
    text = "\n".join(
        line for pair in zip(failed_rule_by_line, valid_lines) for line in pair
    )
    [result] = assess_quality(documents(spark, [(1, text)])).collect()
    assert (result.clean_text, result.failed_rules) == (
        "\n".join(valid_lines),
        list(failed_rule_by_line.values()),
    )
    assert result.kept and result.lost_chars == sum(
        len(line.replace(" ", "")) for line in failed_rule_by_line
    )


def test_rejects_documents_exceeding_max_lost_share(spark):
    body = "a b c d e f g h i j k."
    docs = documents(
        spark, [(1, f"{body}\nmenuitem"), (2, f"{body}\nmenuitems"), (3, "Too short.")]
    )
    assert rows(assess_quality(docs), "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    lenient_rules = QualityRules(
        max_lost_share=0.5, min_words=2, boilerplate_phrases=()
    )
    assert rows(assess_quality(docs, lenient_rules), "kept") == [(True,)] * 3


def test_cleaning_preserves_extra_columns_and_duplicate_rows(spark):
    docs = documents(
        spark, [(1, None), (2, ""), *[(None, generate_text(30) + "\nRead more")] * 2]
    )
    cleaned = clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    assert (
        rows(cleaned, "doc_id", "text", "verdict")
        == [(None, generate_text(30), "extra")] * 2
    )
    assert (
        clean_documents(docs.limit(0)).count()
        == assess_quality(docs.limit(0)).count()
        == 0
    )


def test_filter_results_match_quality_labels(spark, sample_dir):
    input_dir = sample_dir("sf0.01")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    results = spark_to_pandas(document_quality(spark, input_dir).join(labels, "doc_id"))
    pass_rate = results[~results["base_failed"]].groupby("quality")["kept"].mean()
    assert pass_rate[1] == 1 and pass_rate[0] < 0.15
