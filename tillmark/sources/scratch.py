"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from functools import wraps
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_Result = TypeVar("_Result")


class _ScratchFolder(Folder):
    """A new, uniquely named temporary folder. This library never deletes any other folders."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/scratch-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


@dataclass
class _ScratchScope:
    """The scratch folders created in a scope, keyed by parent path, and the job's output folder."""

    folders: dict[str, _ScratchFolder] = field(default_factory=dict)
    output: Folder | None = None
    lock: Lock = field(default_factory=Lock)


_application_scope = _ScratchScope()
_current_scope: ContextVar[_ScratchScope] = ContextVar(
    "scratch_scope", default=_application_scope
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder for intermediate data, shared by all executors.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory, then the running job's
    output folder, then the session's warehouse directory. Raises if the warehouse fallback is on
    local disk while running on a cluster.
    """
    context = spark.sparkContext
    if path := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return Folder(spark, path)
    if output := _current_scope.get().output:
        return output
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.path.startswith("file:") and not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return warehouse


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder.

    Data written there is deleted when the enclosing ``scratch_scope`` exits or, outside a scope,
    when the application ends.
    """
    scope = _current_scope.get()
    shared_folder = get_shared_folder(spark)
    with scope.lock:
        if shared_folder.path not in scope.folders:
            scope.folders[shared_folder.path] = _ScratchFolder(shared_folder)
    return f"{scope.folders[shared_folder.path].path}/{uuid4().hex}"


def create_temp_output_folder(spark: SparkSession) -> Folder:
    """Create a folder for outputs with no configured location, deleted on application exit."""
    return _ScratchFolder(get_shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet to a ``new_scratch_path`` and reload it to truncate its lineage.

    Downstream reads benefit from column pruning, and Spark knows the actual size: it broadcasts
    the table in a join only if it is under the broadcast threshold, and shuffles otherwise.
    """
    return _store(df, new_scratch_path(df.sparkSession))


def materialize_buckets(df: DataFrame, by: Sequence[str], buckets: int) -> DataFrame:
    """Like ``materialize``, but bucketed so that grouping on the ``by`` columns needs no shuffle.

    Spark only gets bucket metadata from the catalog, so the table is registered until it is loaded.
    Hash partitioning separates similar rows, which hurts Snappy compression, so Zstandard is used.
    """
    spark = df.sparkSession
    name = f"scratch_{uuid4().hex}"
    writer = df.repartition(buckets, *by).write.bucketBy(buckets, *by)
    writer.saveAsTable(
        name, "parquet", path=new_scratch_path(spark), compression="zstd"
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


class RollingCheckpoint:
    """Checkpoint iterative state like ``materialize``, keeping only the latest table on disk."""

    def __init__(self):
        self._latest: _ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Write the next checkpoint and delete the previous one, which can no longer be read."""
        spark = df.sparkSession
        folder = _ScratchFolder(Folder(spark, new_scratch_path(spark)))
        checkpointed_df = _store(df, (folder / "rows").path)
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder
        return checkpointed_df


@contextmanager
def scratch_scope(output: Folder | None = None) -> Iterator[None]:
    """Delete everything materialized in a block or decorated function when it exits.

    Use only when the result is stored outside the scope, such as in a published table. Scratch
    tables are written under ``output`` if the session has no checkpoint directory.
    """
    scope = _ScratchScope(output=output or _current_scope.get().output)
    token = _current_scope.set(scope)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in scope.folders.values():
            folder.remove()


def clears_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own ``scratch_scope``, configured with its output folder."""

    @wraps(job)
    def wrapper(
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        **options: object,
    ):
        with scratch_scope(None if output_dir is None else Folder(spark, output_dir)):
            return job(spark, input_dir, output_dir, **options)

    return wrapper


def keeps_only_result(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its larger intermediate tables.

    The function must take a ``SparkSession`` as its first argument.
    """

    @wraps(report)
    def wrapper(spark: SparkSession, *inputs: object, **options: object):
        path = new_scratch_path(spark)
        with scratch_scope():
            return _store(report(spark, *inputs, **options), path)

    return wrapper


def run_concurrently(*steps: Callable[[], _Result]) -> list[_Result]:
    """Run independent writes concurrently to keep the cluster busy while stragglers finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
