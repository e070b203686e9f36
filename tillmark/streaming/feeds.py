"""Read input tables as Parquet file streams, from a folder or through the catalog."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmark.sources.files import Folder
from tillmark.sources.fingerprints import list_input_files
from tillmark.sources.readers import Sources, get_table_path
from tillmark.sources.schemas import conform, get_declared_schema

MAX_BATCH_BYTES = 64 << 30

_MAX_FILE_ROWS = 4_000_000
_MIN_FILES_PER_BATCH = 4
# Half a file of headroom prevents uneven file sizes from causing an extra micro-batch.
_BATCH_SIZE_HEADROOM = 1 + 0.5 / _MIN_FILES_PER_BATCH


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, using ``table``'s declared schema."""
    reader = spark.readStream.schema(get_declared_schema(table))
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def read_table_stream(
    spark: SparkSession, name: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a catalog table's existing and appended rows, in ``table``'s declared schema."""
    stream = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes).table(name)
    return conform(stream, get_declared_schema(table), table)


class ResumableSource:
    """A streaming source over a folder or catalog table that can be stopped and resumed.

    Previously seen files are tracked in ``state_dir``. Raises if any of them has since been
    rewritten or deleted, for example by an overwrite, or if a declared column is missing.
    """

    def __init__(self, input_dir: str | Sources, table: str, state_dir: Folder):
        self._sources = Sources.of(input_dir)
        self._table = table
        self._intake = state_dir
        self._stored = self._sources.load(state_dir.spark, table)
        self._files = list_input_files(
            conform(self._stored, get_declared_schema(table), table)
        )
        self.size = self._files.agg(F.sum("length")).first()[0] or 0
        self._refuse_rewritten(state_dir / "listing")

    def stream(
        self, num_batches: int, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Stream the input in about ``num_batches`` micro-batches, or more to fit the size limit.

        Files are read in place. However, Spark never splits a file across micro-batches, so any
        file larger than the first run's batch size is first split into smaller files, exactly once.
        """
        batch_bytes = min(
            math.ceil(self.size / num_batches * _BATCH_SIZE_HEADROOM)
            or max_batch_bytes,
            max_batch_bytes,
        )
        [name, *_] = self._intake.children("over-*") or [f"over-{batch_bytes}"]
        split_dir = self._intake / name
        size_limit = int(name.removeprefix("over-"))
        is_large = col("_metadata.file_size") > size_limit

        large_file_bytes = (
            self._files.filter(col("length") > size_limit)
            .agg(F.sum("length"))
            .first()[0]
            or 1
        )
        large_file_batches = max(
            large_file_bytes * _BATCH_SIZE_HEADROOM / batch_bytes, 1
        )
        num_splits = round(large_file_batches * _MIN_FILES_PER_BATCH)
        rows_per_split = self._stored.filter(is_large).count() / num_splits
        writer = (
            self._follow(max_batch_bytes)
            .filter(is_large)
            .writeStream.options(
                maxRecordsPerFile=min(math.ceil(rows_per_split), _MAX_FILE_ROWS),
                checkpointLocation=(self._intake / "checkpoint").path,
            )
        )
        writer.trigger(availableNow=True).start(
            split_dir.path, "parquet"
        ).awaitTermination()

        # Small files compress less well, so recompute the batch size from the split files.
        split_batch_bytes = min(
            int(split_dir.size() / large_file_batches * _BATCH_SIZE_HEADROOM) + 1,
            max_batch_bytes,
        )
        split_stream = read_file_stream(
            split_dir.spark, split_dir.path, self._table, split_batch_bytes
        )
        return self._follow(batch_bytes).filter(~is_large).unionByName(split_stream)

    def _follow(self, batch_bytes: int) -> DataFrame:
        spark = self._intake.spark
        if name := self._sources.catalog_name(self._table):
            return read_table_stream(spark, name, self._table, batch_bytes)
        # Use a glob pattern so that the path can be either a single file or a folder.
        path = get_table_path(self._sources, self._table)
        return read_file_stream(
            spark, f"{path[:-1]}[{path[-1]}]", self._table, batch_bytes
        )

    def _refuse_rewritten(self, manifest: Folder) -> None:
        files_df = self._files
        if manifest.exists():
            seen_files_df = manifest.spark.read.schema(files_df.schema).parquet(
                manifest.path
            )
            if not seen_files_df.subtract(files_df).isEmpty():
                hint = "use a new output folder"
                raise RuntimeError(
                    f"{self._table} changed since its replay began; {hint}"
                )
            files_df = files_df.subtract(seen_files_df)
        files_df.write.parquet(manifest.path, "append")
