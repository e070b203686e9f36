"""Tests for source mixing: hand-computed targets and dependent rounding guarantees."""

import random
from collections import defaultdict
from itertools import count

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import spark_to_pandas, rows
from tests.llm.corpus import WORD, documents, sort_rows, make_edge_case_rows
from tillmark.llm.mixing import apply_mix, plan_mix, add_source_targets

SCHEMA = "doc_id long, text string, source string"


def spark_hash(*values: str | int) -> int:
    """Compute Spark's ``xxhash64`` of string and long values as an unsigned integer."""
    hashed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
        hashed = xxh64_intdigest(data, hashed)
    return hashed


def reference_rounding(
    source: str, sizes: dict[int, int], fraction: float, fan_in: int
) -> set[int]:
    """Return the IDs in one source that get an extra copy, using sequential pairwise rounding."""
    masses = {doc: fraction * size for doc, size in sizes.items()}
    rounded_up = set()
    n_nodes = len(sizes)
    for level in count():
        if n_nodes == 1:
            return rounded_up | {
                doc for doc, mass in masses.items() if 2 * mass >= sizes[doc]
            }
        n_nodes = -(-n_nodes // fan_in)
        salt = str((0, level))
        docs_by_node = defaultdict(list)
        for doc in sorted(masses, key=lambda doc: (sizes[doc], doc), reverse=True):
            docs_by_node[
                ((spark_hash(salt, "node", doc) ^ 2**63) - 2**63) % n_nodes
            ].append(doc)
        for pivot, *candidates in docs_by_node.values():
            for candidate in candidates:
                gain = min(sizes[pivot] - masses[pivot], masses[candidate])
                loss = min(sizes[candidate] - masses[candidate], masses[pivot])
                random_draw = (
                    spark_hash(salt, "duel", source, candidate) >> 11
                ) / 2**53
                pivot, other = (pivot, candidate)[
                    :: 1 if random_draw * (gain + loss) < loss else -1
                ]
                mass = masses.pop(pivot) + masses.pop(other)
                if mass >= sizes[pivot]:
                    rounded_up.add(pivot)
                    pivot, mass = other, mass - sizes[pivot]
                masses[pivot] = mass


def test_tree_rounding_matches_sequential_reference(spark):
    rng = random.Random(0)
    sizes_by_source = {
        source: {n: rng.randint(1, 30) for n in range(150)} for source in "ab"
    }
    input_rows = [
        (n, "w " * size, source)
        for source, sizes in sizes_by_source.items()
        for n, size in sizes.items()
    ]
    plan = plan_mix(documents(spark, input_rows, SCHEMA), weights=(5, 2), fan_in=8)
    total_size = sum(sum(sizes.values()) for sizes in sizes_by_source.values())
    expected = []
    for (source, sizes), weight in zip(sizes_by_source.items(), (5, 2)):
        base_copies, fraction = divmod(total_size / 7 * weight / sum(sizes.values()), 1)
        rounded_up = reference_rounding(source, sizes, fraction, fan_in=8)
        expected += [(source, n, base_copies + (n in rounded_up)) for n in sizes]
    assert rows(plan, "source", "doc_id", "copies") == expected


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = [("Z", 10), ("a", 100), ("é", 890), ("\U0001f34e", 0), (None, 1000)]
    sources = spark.createDataFrame(sizes, "source string, source_size long")
    # Weights are 5, 2, 1, 5, 2. Three sources are capped at 30, 300 and 0; the rest is split 1:2.
    expected = {"Z": 30, "a": 300, "é": 1670 / 3, "\U0001f34e": 0, None: 3340 / 3}
    round_robin_targets = dict(
        rows(add_source_targets(sources, (5, 2, 1)), "source", "target")
    )
    assert round_robin_targets == pytest.approx(expected)
    named_targets = dict(
        rows(add_source_targets(sources, {"Z": 1, "a": 1}), "source", "target")
    )
    assert named_targets == dict.fromkeys(expected, 0) | {"Z": 30, "a": 300}


def test_plan_is_deterministic_and_within_half_a_document_of_targets(spark):
    rng = random.Random(3)
    sources = rng.choices(["hot", "a", "b", "c", None], [10, 3, 3, 3, 3], k=3000)
    docs = documents(
        spark,
        [(n, "w " * rng.randint(1, 40), s) for n, s in enumerate(sources)],
        SCHEMA,
    )
    plan = spark_to_pandas(plan_mix(docs, fan_in=16).orderBy("doc_id"))
    assert spark_to_pandas(
        plan_mix(docs.repartition(5), fan_in=16).orderBy("doc_id")
    ).equals(plan)

    totals = plan.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert ((totals["taken"] - totals["target"]).abs() <= 20).all()
    assert totals["target"].sum() == pytest.approx(plan["size"].sum())
    rounding_error = plan["copies"] - plan["target"] / plan["source_size"]
    assert (rounding_error.abs() < 1).all() and plan["copies"].max() == 3
    # Sampling probability does not depend on document length.
    assert (rounding_error.groupby(plan["size"] > 20).mean().abs() < 0.04).all()


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    input_rows = [(doc_id, text, "big") for doc_id, text in make_edge_case_rows()]
    input_rows += [*[(60, "a b", None)] * 2, (60, "", None), (None, "c", None)]
    docs = documents(spark, input_rows, SCHEMA)
    plan = plan_mix(docs)
    expected = sort_rows(
        (doc_id, len(WORD.findall(text or ""))) for doc_id, text, _ in input_rows
    )
    assert rows(plan, "doc_id", "size") == expected
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    assert rows(mixed.where("source IS NULL"), "doc_id", "text", "copies") == [
        *[(None, "c", "extra")] * 3,
        *[(60, "a b", "extra")] * 6,
    ]
    assert mixed.count() == sum(copies for (copies,) in rows(plan, "copies"))


@pytest.mark.parametrize("texts", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, texts):
    plan = plan_mix(documents(spark, texts, SCHEMA))
    assert rows(plan, "size", "source_size", "target", "taken") == [(0, 0, 0, 0)] * len(
        texts
    )
