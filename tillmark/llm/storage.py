"""Helpers for reading and writing files on shared storage from Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.operators.core.grouping import get_shuffle_partitions
from tillmark.sources.files import Folder
from tillmark.sources.warehouse import read_published

_MANIFEST = "manifest"
# Estimated per-row overhead in bytes, on top of the row's string and binary values.
_ROW_BYTES = 1024


def create_file(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file with a name unique across task attempts; return the name and output stream."""
    name = f"{stem}-{uuid4().hex[:12]}{suffix}"
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    return name, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def commit_files(manifest_df: DataFrame, folder: Folder) -> DataFrame:
    """Run the file-writing tasks and save their output rows as the folder's manifest.

    Spark commits only one attempt per task, so the manifest never lists a file orphaned by a lost
    executor. Fails if the folder already has a manifest.
    """
    manifest_df.write.parquet((folder / _MANIFEST).path)
    return read_manifest(folder.spark, folder.path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file in a folder, with its name in the ``file`` column."""
    return read_published(Folder(spark, folder) / _MANIFEST)


def map_files(
    files_df: DataFrame,
    func: Callable[..., Iterable[dict]],
    ddl: str,
    batch_bytes: int = 2 << 20,
) -> DataFrame:
    """Call ``func`` on each row of ``files_df``, passing the columns as keyword arguments.

    ``func`` must yield rows matching the schema ``ddl``. The input rows are few and small but
    expensive to process, so they are spread across all shuffle partitions. Each task emits a batch
    whenever its buffered output reaches ``batch_bytes``.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in func(**file)
        )
        for batch_rows in batch_by_size(rows, batch_bytes):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return files_df.repartition(get_shuffle_partitions(files_df)).mapInArrow(
        map_partition, ddl
    )


def batch_by_size(rows: Iterable[dict], batch_bytes: int) -> Iterator[list[dict]]:
    """Group rows into batches, yielding each once its estimated size reaches ``batch_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_BYTES + sum(
            len(x) for x in row.values() if isinstance(x, (str, bytes))
        )
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, handling Hadoop's unescaped local URIs like ``file:/a b``."""
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
