"""Helpers for building small test corpora. All text, including the junk, is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "kept",
        "ids",
        "score",
        "start",
        "copies",
        "verdict",
        "fingerprint",
    ),
    *("position", "lines", "content", "root", "_salt", "with.dot"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "a b c\u0085d e\x1cf   g",
    "ÉCOLE école ΟΔΟΣ İ \U0001f34e 你好。 é ́x \0",
    "it's  a   test ,\n\n\n  indented\t\ttabs \r\nend.  ",
    "the zoo, a Zoo. kazoo zoo\nzoo <|endoftext|> x<|endoftext|>.",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö".split()


def generate_text(word_count: int, seed: int = 0) -> str:
    """Generate sentences of random pseudo-words, with a few dozen words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1], k=word_count)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" ,.\n")
        + "."
    )


def make_edge_case_rows() -> list[tuple]:
    """Build ``(doc_id, text)`` rows: edge-case and long texts, duplicate rows and IDs, a null ID."""
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(40_000), "x" * 30_000], start=-3)
    ]
    return [
        *rows,
        *[(50, generate_text(30))] * 2,
        (51, generate_text(20, 1)),
        (51, generate_text(25, 2)),
        (None, generate_text(15, 3)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame with up to three partitions and extra columns with conflicting names."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.comparison.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_component_ids(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
