"""Read and write a tokenized corpus as patched frame-of-reference (PFOR) files in ``doc_id`` order.

Each file holds the token IDs of a contiguous range of documents, followed by two indexes and a
trailer, all little-endian::

    blocks                      see ``pfor``
    block index                 i64 start offset per block, then the end offset of the last block
    document index              per document: doc_id i64 | has_id u8 | n_tokens i64
    trailer                     blocks i64 | documents i64 | "PFORIDS1"

The indexes let a reader decode any range of token IDs without reading the other blocks.
"""

from collections.abc import Iterator
from itertools import chain
from math import ceil
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, shiftright, xxhash64

from tillmark.llm.buffers import iter_chunk_bounds, slice_batches, lengths_to_offsets
from tillmark.llm.expressions import sanitize_text
from tillmark.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from tillmark.llm.storage import (
    commit_files,
    create_file,
    map_files,
    open_file,
    read_manifest,
)
from tillmark.llm.tokenizing import ID_TYPE, Encoder, broadcast_tokenizer
from tillmark.sources.files import Folder

_MAGIC = b"PFORIDS1"
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_IDS_PER_BATCH = 1 << 18


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    text_bytes_per_file: int = 48 << 20,
) -> DataFrame:
    """Write each document's token IDs and ``end_id`` to a new folder, and return its manifest.

    Documents are range-partitioned and sorted by ``doc_id``, and each task streams its partition to
    one file. Null or empty text encodes to just ``end_id``, and null document IDs sort first. Rows
    with a duplicate ``doc_id`` are all written, ordered by text hash. Empty input produces no token
    files. Other columns are ignored. Each text and its token IDs are held fully in memory
    regardless of length, but are encoded and packed in chunks.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    location = target.path

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "text")
        if (first_batch := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encoder = Encoder(tokenizer.value, end_id)
        name, stream = create_file(location, f"ids-{shard:07d}", ".pfor")
        with stream:
            writer = TokenFileWriter(stream)
            for batch in chain([first_batch], slices):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
            counts = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": name, "shard": shard, **counts}])

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text") + _DOCUMENT_DTYPE.itemsize)).first()[0]
        or 1
    )
    sorted_df = (
        texts_df.withColumn("content", xxhash64("text"))
        .repartitionByRange(
            ceil(total_bytes / text_bytes_per_file), "doc_id", "content"
        )
        .sortWithinPartitions("doc_id", "content")
    )
    manifest_df = sorted_df.mapInArrow(
        write_shard, "file string, shard long, documents long, tokens long"
    )
    return commit_files(manifest_df, target)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder's token files into one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers.
    """
    location = Folder(spark, folder).path

    def read_shard(file: str, base: int) -> Iterator[dict]:
        with open_file(f"{location}/{file}") as stream:
            for doc_id, start, ids in TokenFile(stream).documents():
                yield dict(
                    doc_id=doc_id,
                    start=base + start,
                    n_tokens=len(ids),
                    ids=ids.tobytes(),
                )

    files_df = _compute_base_offsets(read_manifest(spark, folder))
    return map_files(
        files_df, read_shard, "doc_id long, start long, n_tokens long, ids binary"
    )


def _compute_base_offsets(manifest_df: DataFrame) -> DataFrame:
    """Return ``(file, base)`` token offsets via a two-level prefix sum over 4,096-shard groups."""
    files_df = manifest_df.withColumn("run", shiftright("shard", 12))
    group_totals_df = files_df.groupBy("run").agg(F.sum("tokens").alias("tokens"))
    group_offset = F.sum("tokens").over(
        Window.partitionBy(lit(0)).orderBy("run")
    ) - col("tokens")
    local_offset = F.sum("tokens").over(
        Window.partitionBy("run").orderBy("shard")
    ) - col("tokens")
    joined_df = files_df.join(
        group_totals_df.select("run", group_offset.alias("before")), "run"
    )
    return joined_df.select("file", (col("before") + local_offset).alias("base"))


class TokenFileWriter:
    """Streaming token file writer that buffers only the indexes and one partial block."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = np.zeros(0, ID_TYPE)
        self._block_starts: list[np.ndarray] = []
        self._documents = [np.zeros(0, _DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents, given their concatenated token IDs and per-document token counts."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(False),
            counts,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Write the last block, indexes and trailer, and return the document and token counts."""
        self._write_blocks(self._pending)
        starts = np.concatenate([*self._block_starts, [self._stream.tell()]]).astype(
            "<i8"
        )
        documents = np.concatenate(self._documents)
        self._stream.write(starts.tobytes())
        self._stream.write(documents.tobytes())
        self._stream.write(
            np.array(
                (len(starts) - 1, len(documents), _MAGIC), _TRAILER_DTYPE
            ).tobytes()
        )
        return {"documents": len(documents), "tokens": int(documents["n_tokens"].sum())}

    def _write_blocks(self, ids: np.ndarray) -> None:
        for offset in range(0, len(ids), _IDS_PER_BATCH):
            data, starts = encode_blocks(ids[offset : offset + _IDS_PER_BATCH])
            self._block_starts.append(self._stream.tell() + starts)
            self._stream.write(data.tobytes())


class TokenFile:
    """Random-access reader for a single token file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        end = stream.seek(0, 2) - _TRAILER_DTYPE.itemsize
        if end < 0 or not (
            trailer := self._read(end, _TRAILER_DTYPE.itemsize)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = np.frombuffer(trailer, _TRAILER_DTYPE).item()
        index_bytes = 8 * (n_blocks + 1)
        document_bytes = _DOCUMENT_DTYPE.itemsize * n_documents
        indexes = self._read(
            end - index_bytes - document_bytes, index_bytes + document_bytes
        )
        self._block_starts = np.frombuffer(indexes, "<i8", n_blocks + 1)
        self._documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, n_documents, index_bytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``. Requires ``stop > start``."""
        first_block = start // BLOCK_SIZE
        bounds = self._block_starts[first_block : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(self._read(bounds[0], bounds[-1] - bounds[0]), np.uint8)
        offset_batches = np.array_split(
            bounds[:-1] - bounds[0], ceil((stop - start) / _IDS_PER_BATCH)
        )
        values = np.concatenate(
            [decode_blocks(data, offsets) for offsets in offset_batches]
        )
        return values[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's ``doc_id``, token offset within the file, and token IDs."""
        offsets = lengths_to_offsets(self._documents["n_tokens"]).tolist()
        for first, last in iter_chunk_bounds(
            self._documents["n_tokens"], _IDS_PER_BATCH
        ):
            ids = self.ids(offsets[first], offsets[last])
            entries = self._documents[first:last].tolist()
            for (doc_id, has_id, count), start in zip(entries, offsets[first:last]):
                local_offset = start - offsets[first]
                yield doc_id if has_id else None, start, ids[
                    local_offset : local_offset + count
                ]

    def _read(self, position: int, size: int) -> bytes:
        self._stream.seek(position)
        return self._stream.read(size)
