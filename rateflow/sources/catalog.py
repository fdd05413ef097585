"""Catalog for looking up source tables by name and reading them with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rateflow.sources import schemas
from rateflow.sources.stored import StoredTable
from rateflow.sources.workspace import new_folder

# Default run time for the built-in queries, fixed so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 7, 16)

# For each source table that jobs modify, the column used to partition its stored copy by month.
_MONTH_PARTITION_COLUMNS = {
    "ct_extracted_dates": "extract_date",
    "ct_request_info": "ts_requested",
    "cv_exchange_rates": "date_val",
    "fx_raw": "last_modified",
}


@dataclass(frozen=True)
class Catalog:
    """Resolves the table ``name`` to ``<folder>/<name>.parquet``, unless ``locations`` overrides its path.

    A path can point to a Parquet file, a Parquet directory, or a stored table maintained by another job. ``folder``
    can itself be a catalog, so every query that accepts a source table directory also accepts a catalog.
    """

    spark: SparkSession
    folder: str | Catalog
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        if name in self.locations:
            return self.locations[name]
        return (
            self.folder.path(name)
            if isinstance(self.folder, Catalog)
            else f"{self.folder}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        table = StoredTable(self.spark, self.path(name))
        if table.exists():
            return table.read()
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self.path(name)
        )

    def kept_in(self, target: str) -> Catalog:
        """Return a copy of this catalog in which tables stored under ``target`` override their source tables."""
        target_paths = {name: f"{target}/{name}" for name in _MONTH_PARTITION_COLUMNS}
        existing_paths = {
            name: path
            for name, path in target_paths.items()
            if StoredTable(self.spark, path).exists()
        }
        return replace(self, locations={**self.locations, **existing_paths})

    def stored_copy(self, name: str, target: str) -> StoredTable:
        """Return the stored table ``<target>/<name>``, seeded from the source table of the same name."""
        return StoredTable(
            self.spark,
            f"{target}/{name}",
            _MONTH_PARTITION_COLUMNS[name],
            initial=self[name],
        )


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a query's output directory: ``target`` if given, otherwise a new one in the cluster's shared directory."""
    return str(target) if target else new_folder(spark, "output")


def output_table(
    spark: SparkSession, target: str | None, name: str, monthly_by: str | None = None
) -> StoredTable:
    """Return the stored table ``name`` in a query's output directory."""
    return StoredTable(spark, f"{output_folder(spark, target)}/{name}", monthly_by)
