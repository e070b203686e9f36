"""Best-fit packing of tokenized documents into training sequences of a fixed capacity."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillmark.llm.buffers import (
    to_binary_array,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from tillmark.llm.expressions import sanitize_text
from tillmark.llm.tokenizing import Encoder, broadcast_tokenizer
from tillmark.operators.core.grouping import get_shuffle_partitions
from tillmark.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` pieces that fit a sequence.

    ``end_id`` is appended to every document, so null or empty text yields a single one-token piece.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder and all
    others are full. ``ids`` holds little-endian unsigned 32-bit integers. Every row gets its own
    pieces, including duplicates and rows with a null ``doc_id``. Other columns are ignored. Each
    text, however long, is held in memory with its token ids, but is tokenized in chunks.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or Encoder(tokenizer.value, end_id)
            ids, doc_lengths = encoder.encode(batch["text"])
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(ids, lengths_to_offsets(end - start)).cast(
                        pa.binary()
                    ),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 1024,
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced and other columns pass through. Pieces are
    hashed into shards of about ``shard_pieces``, regardless of source, and each shard streams
    through one ``BestFitPacker``. A shard is processed in waves of about two pieces per open bin,
    each sorted longest first, which leaves about 0.1% of the space unused versus 1.5% for arbitrary
    order. Ties are broken by ``doc_id`` and ``piece``, so the result does not depend on
    partitioning. Duplicate rows are each packed separately.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    n_pieces = materialized.count()
    n_shards = max(1, ceil(n_pieces / shard_pieces))
    n_waves = max(1, round(n_pieces / n_shards / (2 * open_bins)))
    bucket = pmod(xxhash64("doc_id", "piece"), lit(n_shards * n_waves))
    sorted_pieces = (
        materialized.select(
            struct("*").alias("row"),
            (bucket % n_shards).alias("shard"),
            floor(bucket / n_shards).alias("wave"),
        )
        .repartitionById(
            min(n_shards, get_shuffle_partitions(materialized)),
            col("shard").cast("int"),
        )
        .sortWithinPartitions(
            "shard", "wave", desc("row.length"), "row.doc_id", "row.piece"
        )
        .select("row", "shard", col("row.length").alias("length"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins, first_bin=shard << 32)
                placements.append(packer.place(length))
            sequence_id, offset = np.array(placements, np.int64).reshape(-1, 2).T
            yield pa.record_batch([batch["row"], sequence_id, offset], schema.names)

    schema = (
        StructType([sorted_pieces.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, doc_ids, lengths, ids)`` sequences."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
            "ids"
        ),
    )


class BestFitPacker:
    """Online best-fit bin packer with at most ``open_bins`` open bins; evicts the fullest bin.

    A bitset tracks free space: bit ``n`` is set if some open bin has ``n`` free slots. The best fit
    for an item is the lowest set bit at or above its length, and the fullest bin is the lowest set
    bit overall.
    """

    def __init__(self, capacity: int, open_bins: int, first_bin: int = 0):
        self._capacity = capacity
        self._vacancies = open_bins
        self._next_bin = first_bin
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin and return ``(bin_id, offset)``."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not fit {self._capacity} places"
            )
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._free_spaces))
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space.setdefault(free_space, []).append(bin_id)
        self._free_spaces |= 1 << free_space
        self._vacancies -= 1


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
