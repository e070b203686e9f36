"""Line-level quality filtering: drop failing lines, then reject documents that lose too much text.

All rules are row-level built-in expressions, so they need no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmark.llm.expressions import let, sanitize_text, words

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
# Sentence-ending punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_SENTENCE_END = r"[.!?…؟।][\"'”’»)\]]*(\s|$)|[。！？]"
_MARK_RUN = r"[!?]{2,}"
_MENU_SEPARATOR = r"(?<!\S)[|>»›·•](?!\S)"

# Common website boilerplate phrases, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line fails as ``navigation`` if its menu separators per word exceed ``max_separator_share``,
    as ``boilerplate`` if it is short and contains a boilerplate phrase, as ``symbols`` if its
    symbols per word character exceed ``max_symbol_share``, and as ``punctuation`` if it has no
    sentence-ending punctuation or more than ``max_mark_run_share`` runs like ``!!`` per word.
    """

    max_separator_share: float = 0.15
    max_symbol_share: float = 0.1
    max_mark_run_share: float = 0.3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


DEFAULT_RULES = QualityRules()


def assess_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``doc_id``, quality metrics, filter result and cleaned text for each input row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with words that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram) are computed on the
    full text. ``base_failed`` flags too few words or too much repetition. ``clean_text`` omits
    failing lines, and ``failed_rules`` lists the rule each one failed, in order. Lines without
    words are retained. ``kept`` is false if ``base_failed`` is true or more than ``max_lost_share``
    of the word characters were removed.

    Null text is treated as empty and therefore rejected. Duplicate rows are assessed independently,
    a null ``doc_id`` is preserved, and other columns are ignored. Each text, regardless of length,
    is processed by a single task, which holds its words and n-grams in memory and sorts the latter.
    """
    return documents.select(
        "doc_id", inline(array(_assess_text(sanitize_text("text"), rules)))
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return passing documents with all their columns, removing failing lines from ``text``."""
    assessment = explode(array(_assess_text(sanitize_text("text"), rules)))
    assessed_df = documents.select(
        struct("*").alias("row"), assessment.alias("verdict")
    )
    passed_df = assessed_df.filter("verdict.kept")
    cleaned_row = col("row").withField("text", col("verdict.clean_text"))
    return passed_df.select(cleaned_row.alias("row")).select("row.*")


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def compute_line_metrics(line: Column) -> Column:
        return let(words(line), lambda found: _measure_line(line, found))

    def apply_line_rules(line: Column) -> Column:
        return line.withField("failure", _first_failed_rule(line, rules))

    lines = transform(
        transform(split(text, "\n"), compute_line_metrics), apply_line_rules
    )
    return let(
        let(lines, _measure_document),
        lambda metrics: _build_quality_result(metrics, rules),
    )


def _measure_line(line: Column, found: Column) -> Column:
    return struct(
        line.alias("text"),
        found.alias("words"),
        length(concat_ws("", found)).alias("word_chars"),
        regexp_count(line, lit(_SYMBOL)).alias("symbols"),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    text = line["text"]
    word_count = size(line["words"])
    phrases = array(*map(lit, rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        F.lower(text), lambda lower: exists(phrases, lambda p: lower.contains(p))
    )

    def exceeds_word_ratio(pattern: str, max_ratio: float) -> Column:
        return regexp_count(text, lit(pattern)) > max_ratio * word_count

    return (
        when(word_count == 0, lit(None))
        .when(
            exceeds_word_ratio(_MENU_SEPARATOR, rules.max_separator_share), "navigation"
        )
        .when((word_count <= rules.max_boilerplate_words) & has_phrase, "boilerplate")
        .when(line["symbols"] > rules.max_symbol_share * line["word_chars"], "symbols")
        .when(~text.rlike(_SENTENCE_END), "punctuation")
        .when(exceeds_word_ratio(_MARK_RUN, rules.max_mark_run_share), "punctuation")
    )


def _measure_document(lines: Column) -> Column:
    failed_lines = F.filter(lines, lambda line: line["failure"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["failure"].isNull())
    lines_with_words = F.filter(lines, lambda line: line["word_chars"] > 0)["text"]
    return struct(
        _sum_by(lines, lambda line: size(line["words"])).alias("n_words"),
        _sum_by(lines, lambda line: line["word_chars"]).alias("word_chars"),
        _sum_by(lines, lambda line: line["symbols"]).alias("n_symbols"),
        let(lines_with_words, _count_duplicates).cast("long").alias("n_dup_lines"),
        let(flatten(lines["words"]), _count_repeated_words).alias("n_repeat_words"),
        _sum_by(failed_lines, lambda line: line["word_chars"]).alias("lost_chars"),
        failed_lines["failure"].alias("failed_rules"),
        array_join(passed_lines["text"], "\n").alias("clean_text"),
    )


def _build_quality_result(metrics: Column, rules: QualityRules) -> Column:
    word_count = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | is_repetitive
    within_loss_limit = (
        metrics["lost_chars"] <= rules.max_lost_share * metrics["word_chars"]
    )
    base_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return struct(
        *(metrics[name].alias(name) for name in base_fields),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        *(
            metrics[name].alias(name)
            for name in ("lost_chars", "failed_rules", "clean_text")
        ),
    )


def _count_repeated_words(found: Column) -> Column:
    """Count words covered by repeated n-grams, short-circuiting if all hashes are distinct."""
    starts = sequence(lit(0), size(found) - _REPEAT_WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [found[start + offset] for offset in range(_REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    repeated = let(
        sort_array(transform(starts, to_ngram_struct)), _find_repeated_window_starts
    )
    return (
        when(size(found) <= _REPEAT_WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(let(repeated, _count_covered_words))
        .cast("long")
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start offsets of duplicate n-grams. ``windows`` must be sorted by text."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["text"] == previous["text"]) | (
            window["text"] == following["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(_REPEAT_WINDOW))

    return _sum_by(transform(starts, count_newly_covered), lambda count: count)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _sum_by(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + value_fn(item))
