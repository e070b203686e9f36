"""SimHash near-duplicate detection using deletion-variant signatures.

When two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs by at most one bit. Each segment value is indexed once per bit, with that bit as
a wildcard, and an equi-join on these variants finds values one bit apart. The index holds distinct
values rather than documents, so each join key has at most two rows. Fingerprints in the same or
neighboring buckets are then compared in bounded-size tiles, so no match is missed and no group is
too large to process.

Every table here grows with the corpus, so sort-merge joins are used throughout. Spark would
otherwise estimate their sizes from the Parquet files, which are hundreds of times smaller than the
exploded variants, and collect them on the driver for a broadcast join.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmark.llm.buffers import iter_chunk_bounds, slice_batches, concat_ranges
from tillmark.llm.expressions import row_key, sanitize_text
from tillmark.operators.core.components import (
    connected_components,
    find_local_components,
)
from tillmark.operators.core.grouping import join_salted, get_shuffle_partitions
from tillmark.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 19


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row.

    Fingerprints (16 hex digits, see ``compute_simhash``) match at a Hamming distance of at most
    ``max_distance``, and ``component_id`` is the minimum ``doc_id`` in the connected component.
    Null texts and texts without words have fingerprint zero and are matched normally. Duplicate
    rows are preserved, ``component_id`` is null only if every ``doc_id`` in the component is null,
    and other columns are ignored. Each text, regardless of length, is processed by a single task,
    which holds its words and eight bytes per shingle in memory.
    """
    clustered_df = _with_component_ids(
        documents, shingle_words, max_distance, tile_size
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clustered_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep the lowest-id row of each ``find_simhash_groups`` component, with all its columns."""
    clustered_df = _with_component_ids(
        documents, shingle_words, max_distance, tile_size
    )
    canonical_keys = clustered_df.groupBy("root").agg(F.min("key").alias("key"))
    # Match the join key types so that deduplication can reuse the join's partitioning.
    join_key = row_key("doc_id", "text").cast(canonical_keys.schema["key"].dataType)
    keyed_df = documents.select(struct("*").alias("row"), join_key.alias("key"))
    canonical_df = keyed_df.join(canonical_keys.hint("merge"), "key", "left_semi")
    return canonical_df.dropDuplicates(["key"]).select("row.*")


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. Duplicate shingles are
    counted, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8", shingle_count
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count).tobytes(), "big")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Map distinct 64-bit fingerprints to their connected component, as ``(fingerprint, root)``."""
    masks = _segment_masks(max_distance // 2 + 1)
    segments = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    members = fingerprints.select(
        "fingerprint", posexplode(segments).alias("segment", "value")
    )
    buckets = materialize(
        members.groupBy("segment", "value").agg(count("*").alias("size"))
    )
    tiles = materialize(_build_tiles(members, buckets, tile_size))
    candidates = _build_tile_pairs(tiles, _find_neighbor_buckets(buckets, masks))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidate_pairs(
                batch["left"], batch["right"], max_distance
            )

    edges = candidates.mapInArrow(verify_candidates, "left long, right long")
    roots = connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    joined_df = fingerprints.select("fingerprint").join(
        roots.hint("merge"), "fingerprint", "left"
    )
    return joined_df.select(
        "fingerprint", coalesce("root", "fingerprint").alias("root")
    )


def _with_component_ids(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes = [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            signed_hashes = pa.array(np.array(hashes, np.uint64).view(np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", signed_hashes)

    texts = documents.select(
        col("doc_id").cast("long"),
        row_key("doc_id", "text").alias("key"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    schema = texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    hashed_df = materialize(texts.mapInArrow(compute_fingerprints, schema))
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    roots = cluster_fingerprints(distinct_df, max_distance, tile_size)
    clustered_df = materialize(distinct_df.join(roots.hint("merge"), "fingerprint"))
    component_ids = clustered_df.groupBy("root").agg(
        F.min("least").alias("component_id")
    )
    labeled_df = join_salted(
        clustered_df.drop("least"), component_ids, ["root"], ["fingerprint"], merge=True
    )
    return join_salted(hashed_df, labeled_df, ["fingerprint"], ["doc_id"], merge=True)


def _segment_masks(num_segments: int) -> list[int]:
    """Return signed 64-bit masks for contiguous segments of nearly equal width."""
    boundaries = [64 * index // num_segments for index in range(num_segments + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_neighbor_buckets(buckets: DataFrame, masks: list[int]) -> DataFrame:
    """Return ``(segment, left_value, right_value)`` for buckets whose values differ by one bit.

    Buckets with more than one fingerprint are also paired with themselves.
    """
    bits = array(
        *(lit([bit for bit in range(64) if mask >> bit & 1]) for mask in masks)
    )
    wildcard_mask = expr("shiftleft(1L, wildcard)")
    variants = buckets.select(
        "segment", "value", explode(bits[col("segment")]).alias("wildcard")
    ).select(
        "segment",
        "wildcard",
        col("value").bitwiseAND(bitwise_not(wildcard_mask)).alias("rest"),
        (col("value").bitwiseAND(wildcard_mask) != 0).alias("is_set"),
    )
    join_keys = ["segment", "wildcard", "rest"]
    bit_set_df = variants.filter("is_set").hint("merge")
    matched_df = variants.filter("NOT is_set").join(bit_set_df, join_keys[::-1])
    neighbors = matched_df.select(
        "segment",
        col("rest").alias("left_value"),
        col("rest").bitwiseOR(wildcard_mask).alias("right_value"),
    )
    return neighbors.union(
        buckets.filter("size > 1").select("segment", "value", "value")
    )


def _build_tiles(members: DataFrame, buckets: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket's fingerprints into arrays of up to roughly ``tile_size`` elements."""
    hot_buckets = buckets.filter(col("size") > tile_size)
    sized_df = join_salted(
        members, hot_buckets, ["segment", "value"], ["fingerprint"], merge=True
    )
    tile_count = coalesce(ceil(col("size") / tile_size), lit(1))
    tile_id = pmod(xxhash64("fingerprint", "value"), tile_count).alias("tile")
    fingerprints = collect_list("fingerprint").alias("members")
    return sized_df.groupBy("segment", "value", tile_id).agg(fingerprints)


def _build_tile_pairs(tiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    left, right = (
        tiles.toDF("segment", f"{side}_value", f"{side}_tile", side).hint("merge")
        for side in ("left", "right")
    )
    pairs = neighbors.join(left, ["segment", "left_value"]).join(
        right, ["segment", "right_value"]
    )
    unique_pairs = pairs.filter("left_value != right_value OR left_tile <= right_tile")
    keys = ("left_value", "left_tile", "right_value", "right_tile")
    return unique_pairs.repartition(get_shuffle_partitions(tiles), *keys).select(
        "left", "right"
    )


def _verify_candidate_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare paired tiles exhaustively and yield a spanning forest of each chunk's matches."""
    left_values = left.values.to_numpy()
    left_offsets = left.offsets.to_numpy().astype(np.int64)
    right_values = right.values.to_numpy()
    right_offsets = right.offsets.to_numpy().astype(np.int64)
    left_sizes = np.diff(left_offsets)
    right_sizes = np.diff(right_offsets)
    for start, stop in iter_chunk_bounds(
        left_sizes * right_sizes, _COMPARISONS_PER_BATCH
    ):
        pair_id = np.repeat(np.arange(start, stop), left_sizes[start:stop])
        lhs = np.repeat(
            left_values[left_offsets[start] : left_offsets[stop]], right_sizes[pair_id]
        )
        rhs = right_values[concat_ranges(right_offsets[pair_id], right_sizes[pair_id])]
        is_match = np.bitwise_count((lhs ^ rhs).view(np.uint64)) <= max_distance
        nodes, endpoints = np.unique(
            np.concatenate([lhs[is_match], rhs[is_match]]), return_inverse=True
        )
        roots = nodes[find_local_components(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
        )
