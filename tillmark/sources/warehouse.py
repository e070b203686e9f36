"""Publish job outputs as compressed Parquet tables registered in the session's catalog.

A table's folder holds up to two copies. A full replacement overwrites the older copy and then
points the table name at it. A partial replacement overwrites only the partitions for the given
quarters or slices in the current copy. Either way, a failed job leaves the published table intact.
"""

import json
import logging
import re
from collections.abc import Callable
from copy import copy as shallow_copy
from dataclasses import asdict
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from tillmark.sources.catalog import (
    DEFAULT_LAYOUT,
    CatalogTable,
    Layout,
    get_partitions,
    create_or_alter_view,
    unregister,
)
from tillmark.sources.files import Folder
from tillmark.sources.scratch import create_temp_output_folder

logger = logging.getLogger(__name__)

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)
_COPY_FOLDERS = ("copy-a", "copy-b")
_EDITION = "_edition-"
_SCHEMA = "_schema.json"
_STAMP = "_stamp"
_DROPPED = "_dropped"


class Warehouse:
    """An output folder whose tables share a name prefix, such as ``weekly_`` or ``sales.weekly_``.

    Without a folder, the run gets a new one that lasts as long as the application, and a prefix of
    its own, so a trial run never replaces anybody's tables. ``column_statistics`` adds those of the
    columns to the statistics gathered after each write, at the cost of one more scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        prefix: str = "",
        column_statistics: bool = False,
    ):
        self.spark = spark
        self.column_statistics = column_statistics
        if output_dir is None:
            self.root = create_temp_output_folder(spark)
            self.prefix = f"{prefix}run_{uuid4().hex[:12]}_"
        else:
            self.root = Folder(spark, output_dir)
            self.prefix = prefix

    def with_column_statistics(self) -> "Warehouse":
        """Return a copy that computes column statistics, to help optimize downstream joins."""
        warehouse = shallow_copy(self)
        warehouse.column_statistics = True
        return warehouse

    def table_name(self, name: str) -> str:
        """Validate and return the table's prefixed catalog name."""
        full_name = self.prefix + name
        if not _TABLE_NAME_PATTERN.fullmatch(full_name):
            raise ValueError(f"not a valid table name: {full_name!r}")
        return full_name

    def folder(self, name: str) -> Folder:
        """Return the folder for a table, model or report."""
        return self.root / self.table_name(name)

    def has(self, name: str) -> bool:
        """Return whether a table is published, by this session or an earlier one."""
        return _get_current_copy(self.folder(name)) is not None

    def read(self, name: str) -> DataFrame:
        """Read a published table directly from its files, bypassing the catalog."""
        return read_published(self.folder(name))

    def stored(self, name: str) -> CatalogTable:
        """Return the catalog table backing a published table, registering it if necessary.

        A partitioned table is named after its copy and exposed through a partition-pruning view.
        """
        if (copy_dir := _get_current_copy(self.folder(name))) is None:
            raise FileNotFoundError(f"no complete table at {self.folder(name).path}")
        table = _build_catalog_table(
            copy_dir, self.table_name(name), *_read_table_metadata(copy_dir)
        )
        if not (
            table.is_registered()
            and self.spark.catalog.tableExists(self.table_name(name))
        ):
            table.register()
            self._announce(name, table)
        return table

    def scan(self, name: str, within: DataFrame | None = None) -> DataFrame:
        """Read a table through the catalog, so that Spark can use its bucketing and statistics.

        ``within`` filters to the given keys, such as slices, and reads only their partitions.
        """
        table = self.stored(name)
        if within is None:
            return table.scan()
        partition_columns = [
            column for column in table.layout.divide_by if column in within.columns
        ]
        df = table.scan(
            get_partitions(within, partition_columns) if partition_columns else None
        )
        if len(partition_columns) == len(within.columns):
            return df
        # These filters are pushed down to the Parquet reader, which skips non-matching row groups.
        for column in set(within.columns) - set(partition_columns):
            df = df.filter(col(column).isin(within.agg(collect_set(column)).first()[0]))
        return df.join(within, within.columns, "left_semi").select(*df.columns)

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Replace a table, compute its statistics and return the full stored table.

        With ``within``, only rows matching its keys, such as quarters or slices, are replaced by
        ``df``. If the table is partitioned by those columns, only those partitions are overwritten.
        Otherwise the whole table is rewritten in ``layout``, preserving the other rows.
        """
        if within is not None and self.has(name):
            table = self.stored(name)
            if set(within.columns) <= set(table.layout.divide_by):
                (table.folder / _STAMP).write_text("")
                table.overwrite(df, get_partitions(within, within.columns))
                table.analyze(self.column_statistics)
                logger.info("replaced partitions of table %s", self.table_name(name))
                return table.read_files()
            df = df.unionByName(
                table.read_files().join(within, within.columns, "left_anti")
            )
        version = _find_latest_copy(self.folder(name))[0] + 1
        copy_dir = self.folder(name) / _COPY_FOLDERS[version % 2]
        table = _build_catalog_table(copy_dir, self.table_name(name), df.schema, layout)
        table.rewrite(df)
        (copy_dir / _SCHEMA).write_text(
            json.dumps([table.schema.jsonValue(), asdict(layout)])
        )
        (copy_dir / f"{_EDITION}{version}").touch()
        if not layout.divide_by:
            table.register()
        self._announce(name, table)
        logger.info("replaced table %s at %s", self.table_name(name), copy_dir.path)
        return table.read_files()

    def replace_once(
        self,
        name: str,
        idempotency_key: str,
        build: Callable[[], DataFrame],
        layout: Layout = DEFAULT_LAYOUT,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``replace``, but skip the write if it already completed with this idempotency key.

        The key is written last and inside the table's copy, so a partially written table never has
        one and replacing the table clears it.
        """
        copy_dir = _get_current_copy(self.folder(name))
        if (
            copy_dir
            and (copy_dir / _STAMP).exists()
            and (copy_dir / _STAMP).read_text() == idempotency_key
        ):
            logger.info("table %s is up to date", self.table_name(name))
            return self.stored(name).read_files()
        published_df = self.replace(name, build(), layout, within)
        (_get_current_copy(self.folder(name)) / _STAMP).write_text(idempotency_key)
        return published_df

    def report_gaps(
        self, name: str, gaps_df: DataFrame, within: DataFrame | None = None
    ) -> None:
        """Replace a table of requested slices that have no data, and warn if there are any."""
        self.replace(name, gaps_df, within=within)
        if count := self.row_count(name):
            logger.warning(
                "%d requested slices are empty; see %s", count, self.table_name(name)
            )

    def save_model(self, name: str, model: PipelineModel) -> str:
        """Save a model, overwriting any existing one, and return its path."""
        path = self.folder(name).path
        model.write().overwrite().save(path)
        logger.info("saved model at %s", path)
        return path

    def row_count(self, name: str) -> int:
        """Return a table's row count from its catalog statistics."""
        return self.stored(name).details()["statistics"]["num_rows"]

    def drop(self, name: str) -> None:
        """Drop a table from this warehouse if it exists, so that no session can read it.

        Its files are left to storage retention. A same-named table stored elsewhere is unaffected.
        """
        if copy_dir := _find_latest_copy(self.folder(name))[1]:
            (copy_dir / _DROPPED).touch()
            table = _build_catalog_table(
                copy_dir, self.table_name(name), *_read_table_metadata(copy_dir)
            )
            if table.is_registered():
                unregister(self.spark, self.table_name(name))
                unregister(self.spark, table.name)

    def _announce(self, name: str, table: CatalogTable) -> None:
        """Point the name at a registered copy, unregister stale copies and compute statistics."""
        full_name = self.table_name(name)
        if table.layout.divide_by:
            create_or_alter_view(self.spark, full_name, table.pruning_query(table.name))
        for stale_name in {
            _get_copy_table_name(full_name, copy_dir) for copy_dir in _COPY_FOLDERS
        } - {table.name}:
            unregister(self.spark, stale_name)
        table.analyze(self.column_statistics)


def read_published(folder: Folder) -> DataFrame:
    """Read a published or plain Parquet table, raising if it is missing, incomplete or dropped."""
    if copy_dir := _get_current_copy(folder):
        return _build_catalog_table(
            copy_dir, "unnamed", *_read_table_metadata(copy_dir)
        ).read_files()
    if folder.is_complete():
        return folder.spark.read.parquet(folder.path)
    raise FileNotFoundError(f"no complete table at {folder.path}")


def _find_latest_copy(folder: Folder) -> tuple[int, Folder | None]:
    versions = [
        (int(name.removeprefix(_EDITION)), copy_dir)
        for copy_dir in (folder / name for name in _COPY_FOLDERS)
        for name in copy_dir.children(f"{_EDITION}*")
    ]
    return max(versions, default=(-1, None))


def _get_current_copy(folder: Folder) -> Folder | None:
    _, copy_dir = _find_latest_copy(folder)
    return None if copy_dir is None or (copy_dir / _DROPPED).exists() else copy_dir


def _read_table_metadata(copy_dir: Folder) -> tuple[StructType, Layout]:
    schema, layout = json.loads((copy_dir / _SCHEMA).read_text())
    return StructType.fromJson(schema), Layout(**layout)


def _build_catalog_table(
    copy_dir: Folder, name: str, schema: StructType, layout: Layout
) -> CatalogTable:
    catalog_name = (
        _get_copy_table_name(name, copy_dir.path) if layout.divide_by else name
    )
    return CatalogTable(catalog_name, copy_dir, schema, layout)


def _get_copy_table_name(name: str, copy_dir: str) -> str:
    return f"{name}_copy_{copy_dir[-1]}"
