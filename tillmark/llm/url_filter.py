"""Allow or block URLs using explicit rules, falling back to a classifier on lexical features.

Boosted trees are trained on labeled URLs' length, depth, digits, entropy, parameters and suffixes.
Parsing, training and classification all use DataFrame functions. Classification needs no shuffle
when the affix statistics are small enough to broadcast, and uses salted joins otherwise.
"""

from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    rint,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tillmark.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from tillmark.llm.expressions import let, sanitize_text
from tillmark.operators.core.grouping import get_shuffle_partitions
from tillmark.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
DEFAULT_SETTINGS = BoostingSettings()

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# URL components that are count- and target-encoded as features: the host's last label, its last
# two labels, and the path's file extension and first segment.
_AFFIX_EXTRACTORS = {
    "top_domain": lambda host, path: substring_index(host, ".", -1),
    "domain": lambda host, path: substring_index(host, ".", -2),
    "extension": lambda host, path: regexp_extract(path, r"\.([^./]*+)\z", 1),
    "section": lambda host, path: regexp_extract(path, r"\A/([^/]*+)/", 1),
}
# Pseudocount for smoothing an affix's block rate toward the global rate. Affixes with fewer
# occurrences are dropped to avoid leaking individual URLs' labels into the features.
_PRIOR_URL_COUNT = 10
# Features are quantized to integers: ratios in this many steps, log2 counts and entropy in 1/8 bits.
_SHARE_STEPS, _STEPS_PER_BIT = 64, 8
_REASON_SCHEMA = "struct<log_odds:double,feature:string>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class AffixStats(NamedTuple):
    """Per-affix counts (``records``) and the global block rate used for unknown affixes."""

    records: DataFrame
    blocked_share: float
    can_broadcast: bool


class UrlModel(NamedTuple):
    """Boosted trees and the affix statistics used to compute their features."""

    trees: BoostedTrees
    affixes: AffixStats


def apply_url_rules(pages: DataFrame, rules: Iterable[UrlRule] = ()) -> DataFrame:
    """Match URLs against rules and return ``(page_id, url, host, path, rule, verdict)`` per row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The
    longest matching rule wins, with ties broken by longer host and then in favor of blocking.
    ``rule`` and ``verdict`` are null if no rule matches.
    """

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith("." + rule.host)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), result)

    ranked = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    no_match = lit(None).cast("struct<rule:string,verdict:string>")
    best_match = coalesce(*map(match_rule, reversed(ranked)), no_match).alias("ruling")
    parsed_df = _with_host_and_path(pages.select("page_id", "url"))
    return parsed_df.select("*", best_match).select(*parsed_df.columns, "ruling.*")


def fit_url_model(
    labeled_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    max_broadcast: int = 100_000,
) -> UrlModel:
    """Train a model on all ``(url, verdict)`` rows whose verdict is ``allow`` or ``block``.

    Duplicate and conflicting rows all count, null URLs are treated as empty, and other rows and
    columns are ignored. With a single class the model always predicts that class, and with no data
    it always allows. Statistics are stored by hash for every affix found in at least ten URLs. They
    are broadcast if there are at most ``max_broadcast`` rows (three integers each); this threshold
    affects only the query plan, never the scores.
    """
    verdict = col("verdict")
    valid_df = labeled_df.filter(verdict.isin(ALLOW, BLOCK))
    urls_df = _with_host_and_path(
        valid_df.select("url", (verdict == BLOCK).alias("blocked"))
    )
    count_exprs = (F.count("*").alias("urls"), count_if("blocked").alias("blocks"))
    url_count, block_count = urls_df.agg(*count_exprs).first()
    block_rate = (block_count + 1) / (url_count + 2)
    counts_df = (
        urls_df.select(_explode_affixes(), "blocked").groupBy("affix").agg(*count_exprs)
    )
    stats_df = materialize(counts_df.filter(col("urls") >= _PRIOR_URL_COUNT))
    affixes = AffixStats(stats_df, block_rate, stats_df.count() <= max_broadcast)
    features_df = _with_features(urls_df, affixes)
    feature_cols = [name for name in features_df.columns if name not in urls_df.columns]
    return UrlModel(
        fit_boosted_trees(features_df, feature_cols, "blocked", settings), affixes
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Run ``apply_url_rules``, add the model's ``block_score`` (0 to 1) and fill missing verdicts.

    URLs that match no rule are blocked if they score above 0.5. Rows are classified independently,
    so duplicate rows and null IDs are preserved. Other columns are ignored. URLs are processed in
    full regardless of length, at the cost of sorting their characters.
    """
    verdicts_df = apply_url_rules(pages, rules)
    features_df = _with_features(verdicts_df, model.affixes)
    scored_df = features_df.select(
        *verdicts_df.columns, model.trees.probability().alias("block_score")
    )
    prediction = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", prediction))


def explain_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``(page_id, url, block_score, reasons)`` explaining the model's score for each URL.

    ``reasons`` lists each ``feature`` used by the trees with its ``log_odds`` contribution, in
    descending order. It is empty if the model has no trees. Edge cases are handled as in
    ``classify_urls``.
    """
    features_df = _with_features(
        _with_host_and_path(pages.select("page_id", "url")), model.affixes
    )
    contributions = (
        struct(log_odds, lit(name))
        for name, log_odds in model.trees.contributions().items()
    )
    reason_array = array(
        *(reason.cast(_REASON_SCHEMA) for reason in contributions)
    ).cast(f"array<{_REASON_SCHEMA}>")
    score = model.trees.probability()
    reasons = sort_array(reason_array, asc=False)
    return features_df.select(
        "page_id", "url", score.alias("block_score"), reasons.alias("reasons")
    )


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text in bits per character, or 0 if it is empty."""

    def entropy_from_sorted(characters: Column) -> Column:
        def get_run_end(character: Column, i: Column) -> Column:
            return when(~character.eqNullSafe(get(characters, i + 1)), i + 1)

        return let(
            array_compact(transform(characters, get_run_end)), entropy_from_run_ends
        )

    def entropy_from_run_ends(ends: Column) -> Column:
        def get_probability(end: Column, i: Column) -> Column:
            return (end - coalesce(get(ends, i - 1), lit(0))) / element_at(ends, -1)

        return aggregate(
            transform(ends, get_probability), lit(0.0), lambda acc, p: acc - p * log2(p)
        )

    return let(sort_array(split(text, "")), entropy_from_sorted)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path})


def _with_features(urls_df: DataFrame, affixes: AffixStats) -> DataFrame:
    """Add the lexical features and each affix's URL count and smoothed block rate."""
    if affixes.can_broadcast:
        stats_df, join_keys = broadcast(affixes.records), ["affix"]
    else:
        (urls_df, stats_df), join_keys = _salt_join_inputs(urls_df, affixes.records), [
            "affix",
            "salt",
        ]

    def with_affix_features(df: DataFrame, kind: str) -> DataFrame:
        url_count, block_count = (coalesce(name, lit(0)) for name in ("urls", "blocks"))
        risk = (block_count + _PRIOR_URL_COUNT * affixes.blocked_share) / (
            url_count + _PRIOR_URL_COUNT
        )
        features = (
            _quantize_count(url_count).alias(f"{kind}_urls"),
            _quantize_share(risk).alias(f"{kind}_risk"),
        )
        joined_df = df.withColumn("affix", _hash_affix(kind)).join(
            stats_df, join_keys, "left"
        )
        return joined_df.select(*df.columns, *features)

    return (
        reduce(with_affix_features, _AFFIX_EXTRACTORS, urls_df)
        .drop("salt")
        .withColumns(_lexical_features())
    )


def _salt_join_inputs(
    urls_df: DataFrame, stats_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to the URLs and replicate each affix's statistics for the salts that use it.

    Salts are assigned round-robin so that even duplicate URLs spread across partitions, and are
    materialized so that task retries see the same values.
    """
    salt = monotonically_increasing_id() % get_shuffle_partitions(urls_df)
    salted_df = materialize(urls_df.withColumn("salt", salt))
    join_keys_df = salted_df.select(_explode_affixes(), "salt").distinct()
    return salted_df, materialize(join_keys_df.join(stats_df, "affix"))


def _lexical_features() -> dict[str, Column]:
    url = sanitize_text("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    counts = {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "numeric_parameters": regexp_count(query, lit(r"=[0-9]++(?![^&;])")),
    }
    ratios = {"digit_ratio": _digit_ratio(url), "host_digit_ratio": _digit_ratio(host)}
    return {
        **{name: _quantize_count(count) for name, count in counts.items()},
        **{name: _quantize_share(ratio) for name, ratio in ratios.items()},
        "entropy": rint(_STEPS_PER_BIT * character_entropy(url)).cast("int"),
    }


def _hash_affix(kind: str) -> Column:
    return xxhash64(lit(kind), _AFFIX_EXTRACTORS[kind](col("host"), col("path")))


def _explode_affixes() -> Column:
    return explode(array(*map(_hash_affix, _AFFIX_EXTRACTORS))).alias("affix")


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _quantize_count(count: Column) -> Column:
    return rint(_STEPS_PER_BIT * log2(count + 1)).cast("int")


def _quantize_share(ratio: Column) -> Column:
    return rint(_SHARE_STEPS * ratio).cast("int")
