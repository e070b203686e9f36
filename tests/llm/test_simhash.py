"""Test SimHash fingerprints and groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.comparison import physical_plan, rows
from tests.llm.corpus import (
    WORD,
    documents,
    sort_rows,
    reference_component_ids,
    make_edge_case_rows,
    generate_text,
)
from tillmark.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_simhash_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    variants = [generate_text(600, n % 3) + " tail" * (n // 3) for n in range(24)]
    texts = [
        *make_edge_case_rows(),
        *enumerate([*variants, variants[0].upper(), *[generate_text(9)] * 30], 100),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    ids = [doc_id for doc_id, _ in texts]
    components = reference_component_ids(
        ids, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = sort_rows(
        zip(ids, (f"{value:016x}" for value in fingerprints), components)
    )
    assert rows(find_simhash_groups(documents(spark, texts))) == expected
    assert len(set(components)) < len(set(fingerprints)) - 3


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 4), (1, 1024), (4, 1024)])
def test_clustering_matches_reference_for_skewed_segments_and_chains(
    spark, distance, tile_size
):
    rng, unsigned_values = random.Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            unsigned_values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    unsigned_values |= {rng.getrandbits(18) << 46 for _ in range(150)} | {
        0,
        2**63,
        2**64 - 1,
    }
    fingerprints = [value - 2**64 * (value >= 2**63) for value in unsigned_values]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = sorted(
        zip(
            fingerprints,
            reference_component_ids(
                fingerprints, find_near_duplicate_pairs(fingerprints, distance)
            ),
        )
    )
    assert rows(cluster_fingerprints(df, distance, tile_size)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        (5, generate_text(50)),
        *[(4, generate_text(50))] * 2,
        (4, generate_text(50, 1)),
        (None, generate_text(50, 2)),
    ]
    docs = documents(spark, [*texts, (None, generate_text(50)), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows([*texts[2:], (8, None)])


def test_empty_input_returns_no_groups(spark):
    assert find_simhash_groups(documents(spark, [])).collect() == []


def test_deduplication_does_not_broadcast(spark, tmp_path, on_write):
    documents(spark, [(n, generate_text(20, n % 3)) for n in range(6)]).write.parquet(
        f"{tmp_path}/docs"
    )
    plans = on_write(physical_plan)
    deduplicated_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2]
    assert "Broadcast" not in "".join([*plans, physical_plan(deduplicated_df)])


def test_grouping_duplicates_does_not_broadcast(spark, on_write):
    plans = on_write(physical_plan)
    groups = find_simhash_groups(
        documents(spark, [(n, generate_text(20, n % 2)) for n in range(4)])
    )
    assert rows(groups, "doc_id", "component_id") == [(0, 0), (1, 1), (2, 0), (3, 1)]
    assert "Broadcast" not in "".join([*plans, physical_plan(groups)])


def test_transitive_clustering_does_not_broadcast(spark, on_write):
    fingerprints = [(1 << bits) - 1 for bits in range(0, 63, 3)]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    plans = on_write(physical_plan)
    assert rows(cluster_fingerprints(df)) == [(value, 0) for value in fingerprints]
    assert any("min(root" in plan for plan in plans)
    assert "Broadcast" not in "".join(plans)
