"""Entry points for running the change log jobs on a folder of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rateflow.plans.history import current, revisions
from rateflow.sources.catalog import Catalog, output_folder, output_table

DEFAULT_KNOWN_AT = datetime(2025, 6, 1)


def current_rates_upsert(
    spark: SparkSession, folder: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change log into the current rates table in batches, and return that table."""
    table = current.current_rates_table(
        spark, f"{output_folder(spark, target)}/current_rates"
    )
    current.merge_change_log(table, Catalog(spark, folder)["rate_history"], batches)
    return table.read()


def rate_revision_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each daily rate, with a validity interval per version."""
    table = output_table(spark, target, "rate_revision_history")
    return table.replace(
        revisions.build_rate_versions(Catalog(spark, folder)["rate_history"])
    )


def rates_as_known_at(
    spark: SparkSession, folder: str, known_at: datetime = DEFAULT_KNOWN_AT
) -> DataFrame:
    """Reconstruct the rates as of ``known_at`` and flag those restated since."""
    return revisions.get_rates_as_of(Catalog(spark, folder)["rate_history"], known_at)


def watermark_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find the late-arriving rows that an incremental load using a high-water mark would miss."""
    return revisions.find_late_arrivals(Catalog(spark, folder)["rate_history"])


def late_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly closing and maximum rates that changed after their week was reported."""
    return revisions.find_restated_weeks(Catalog(spark, folder)["rate_history"])
