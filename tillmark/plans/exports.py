"""Exports of published tables to a database or the catalog, for downstream teams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillmark.columns import CATEGORY, QUARTER
from tillmark.plans import tables
from tillmark.sources.changes import compare_digests, compute_content_digests
from tillmark.sources.database import Database
from tillmark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Export:
    """An export of the published ``table`` to ``name``, or to ``prefix + name`` in a database."""

    table: str
    name: str
    warehouse: Warehouse
    database: Database | None = None
    prefix: str = ""

    def exists(self) -> bool:
        """Return whether the target table exists."""
        if self.database is None:
            return self.warehouse.has(self.name)
        return self.database.has(self.warehouse.spark, self.prefix + self.name)

    def read(self) -> DataFrame:
        """Read the target table with the published table's schema."""
        if self.database is None:
            return self.warehouse.read(self.name)
        exported = self.database.read(self.warehouse.spark, self.prefix + self.name)
        return exported.to(self.warehouse.read(self.table).schema)

    def send(self, scope: DataFrame | None = None) -> None:
        """Overwrite the target table, or only the quarters or slices in ``scope`` if it exists."""
        if not self.exists():
            scope = None
        df = self.warehouse.scan(self.table, scope)
        if self.database is None:
            is_sliced = scope is not None and CATEGORY in scope.columns
            layout = tables.BY_SLICE if is_sliced else tables.BY_QUARTER
            self.warehouse.replace(self.name, df, layout, scope)
        elif scope is None:
            self.database.replace(self.prefix + self.name, df)
        else:
            self.database.replace_slices(self.prefix + self.name, df, scope)

    def differences(self) -> DataFrame:
        """Return exported and published row counts per quarter, with any unsynced ``change``."""

        def compute_digests(df: DataFrame) -> DataFrame:
            return compute_content_digests({self.name: df}, [QUARTER])

        exported_digests = compute_digests(self.read()) if self.exists() else None
        diff = compare_digests(
            compute_digests(self.warehouse.read(self.table)),
            exported_digests,
            [QUARTER],
        )
        return diff.toDF(
            QUARTER, "table_name", "exported_rows", "published_rows", "change"
        )


def get_metric_exports(
    warehouse: Warehouse, database: Database | None, prefix: str
) -> list[Export]:
    """Return the exports for the exposed households and substitution scores tables."""
    export_names = {
        tables.EXPOSED_HOUSEHOLDS: "penetration_export",
        tables.SUBSTITUTION_SCORES: "substitution_export",
    }
    return [
        Export(table, name, warehouse, database, prefix)
        for table, name in export_names.items()
    ]
