"""Base classes for tables maintained incrementally from a stream.

Data is stored in plain catalog tables, partitioned by quarter or model and by a hash bucket. Each
micro-batch writes its pre-aggregated facts to its own partitions, and the result is recomputed for
the affected buckets only. Both writes are dynamic partition overwrites, and the second depends only
on stored facts, so replaying a batch after a restart is idempotent.

There is no watermark, so late-arriving rows are never dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark.columns import HOUSEHOLD, QUARTER
from tillmark.functions.text import LITERAL_PARTITION_PREFIX
from tillmark.operators.core.partitioning import fits_one_task, repartition_by_range
from tillmark.sources.catalog import CatalogTable, Layout, Partitions, get_partitions
from tillmark.sources.files import Folder
from tillmark.sources.scratch import scratch_scope

BUCKET, BATCH = "bucket", "batch"
MIN_BUCKETS = 4


class LiveTable(ABC):
    """A result table, hash-bucketed by the ``unit`` columns, and the query that maintains it.

    The table is registered in the catalog as ``name``. A batch reads every bucket containing one of
    its keys, so ``buckets`` should be sized to the data volume. It is fixed on the first run.

    Set ``bulky`` when there are about as many facts as input rows. Updates and stored facts are then
    each range-partitioned once by ``divide_by`` and ``unit``, with no further shuffle before the write.
    """

    columns: str
    divide_by: Sequence[str] = (QUARTER,)
    unit: Sequence[str] = (HOUSEHOLD,)
    bulky = False

    def __init__(
        self, folder: Folder, name: str | None = None, buckets: int = MIN_BUCKETS
    ):
        self.folder = folder
        self.name = name or f"live_{sha256(folder.path.encode()).hexdigest()[:16]}"
        [tables_dir, *_] = folder.children("buckets-*") or [f"buckets-{buckets}"]
        self.buckets = int(tables_dir.removeprefix("buckets-"))
        self._tables = folder / tables_dir

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before per-batch processing. Returns it unchanged by default."""
        return stream_df

    @abstractmethod
    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the minimal fact rows needed to compute the result."""

    @abstractmethod
    def derive(self, facts_df: DataFrame) -> DataFrame:
        """Compute the result rows for a set of buckets from all of their stored facts."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's facts and recompute the affected result partitions."""
        batch_facts_df = self.condense(self._by_unit(batch_df))
        if self.bulky and fits_one_task(batch_df):
            # Facts are never compacted, so a small batch must write only one file per bucket.
            batch_facts_df = batch_facts_df.coalesce(1)
        facts_table, affected_partitions = self._record(
            "facts", batch_facts_df, batch_id, self.unit
        )
        if affected_partitions:
            self._store(
                self.derive(self._by_unit(facts_table.scan(affected_partitions))),
                affected_partitions,
            )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.track(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(scratch_scope(self.folder)(self.apply))
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result table as of the last completed batch."""
        return self._result().scan().drop(BUCKET)

    def _by_unit(self, df: DataFrame) -> DataFrame:
        return (
            repartition_by_range(df, [*self.divide_by, *self.unit])
            if self.bulky
            else df
        )

    def _result(self) -> CatalogTable:
        schema = StructType.fromDDL(f"{self.columns}, {BUCKET} int")
        return self._table("", schema, (*self.divide_by, BUCKET), in_place=self.bulky)

    def _store(self, derived_df: DataFrame, affected_partitions: Partitions) -> None:
        self._result().overwrite(
            derived_df.withColumn(BUCKET, self._bucket(self.unit)), affected_partitions
        )

    def _record(
        self,
        suffix: str,
        facts_df: DataFrame,
        batch_id: int,
        bucket_cols: Sequence[str],
    ) -> tuple[CatalogTable, Partitions]:
        """Write a batch's facts and return the fact table and the affected bucket partitions."""
        bucketed_df = facts_df.withColumns(
            {BUCKET: self._bucket(bucket_cols), BATCH: lit(batch_id).cast("long")}
        )
        partition_cols = (*self.divide_by, BUCKET, BATCH)
        table = self._table(
            suffix, bucketed_df.schema, partition_cols, in_place=self.bulky
        )
        table.overwrite(bucketed_df)
        written_df = table.scan([{BATCH: f"{LITERAL_PARTITION_PREFIX}{batch_id}"}])
        return table, get_partitions(written_df, (*self.divide_by, BUCKET))

    def _table(
        self,
        suffix: str,
        schema: StructType,
        partition_cols: Sequence[str],
        in_place: bool = False,
    ) -> CatalogTable:
        name = f"{self.name}_{suffix}" if suffix else self.name
        layout = Layout(partition_cols, gathered=not in_place)
        table = CatalogTable(name, self._tables / (suffix or "table"), schema, layout)
        if not table.is_registered():
            table.register()
        return table

    def _bucket(self, bucket_cols: Sequence[str]) -> Column:
        return pmod(xxhash64(*bucket_cols), lit(self.buckets)).cast("int")


class LiveTotals(LiveTable):
    """A result aggregated across buckets. ``derive`` computes partial aggregates; ``total`` merges them."""

    @abstractmethod
    def total(self, partials_df: DataFrame) -> DataFrame:
        """Merge all buckets' partial aggregates into the result for a set of quarters or models."""

    def _result(self) -> CatalogTable:
        return self._table("", StructType.fromDDL(self.columns), self.divide_by)

    def _store(self, derived_df: DataFrame, affected_partitions: Partitions) -> None:
        partials_table = self._table(
            "shares", derived_df.schema, (*self.divide_by, BUCKET)
        )
        partials_table.overwrite(derived_df, affected_partitions)
        result_partitions = [
            {name: partition[name] for name in self.divide_by}
            for partition in affected_partitions
        ]
        self._result().overwrite(
            self.total(partials_table.scan(result_partitions)), result_partitions
        )
