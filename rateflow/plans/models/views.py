"""Views that persist across Spark sessions without a metastore.

A published view is a small definition file under the target folder that contains the URI of the underlying table.
It stores no data: opening the view reads the latest committed version of that table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rateflow.plans.models import staging, weekly
from rateflow.sources.catalog import Catalog
from rateflow.sources.locations import Location
from rateflow.sources.stored import StoredTable

STAGING_VIEW = "staged_rates"
WEEKLY_VIEW = "week_over_week"
FACT_VIEW = "weekly_change_fact"


class _ViewDefinition(NamedTuple):
    read: Callable[[SparkSession, str], DataFrame]
    order: Sequence[str]


def _read_staged_rates(spark: SparkSession, table: str) -> DataFrame:
    return staging.stage(
        Catalog(spark, "", {"cv_exchange_rates": table})["cv_exchange_rates"]
    )


def _read_model(spark: SparkSession, table: str) -> DataFrame:
    return StoredTable(spark, table).read()


WEEK_ORDER = ("feed_id", "prev_first_week_day")
VIEWS = {
    STAGING_VIEW: _ViewDefinition(_read_staged_rates, ("feed_id", "date_val")),
    WEEKLY_VIEW: _ViewDefinition(_read_model, WEEK_ORDER),
    FACT_VIEW: _ViewDefinition(
        lambda spark, table: weekly.weekly_fact(_read_model(spark, table)), WEEK_ORDER
    ),
}


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_views(
    spark: SparkSession, target: str, wide_path: str, weekly_path: str
) -> None:
    """Publish the staging view over the wide table, and the weekly and fact views over the weekly model table.

    Views that already point to the given table are skipped.
    """
    for name, path in (
        (STAGING_VIEW, wide_path),
        (WEEKLY_VIEW, weekly_path),
        (FACT_VIEW, weekly_path),
    ):
        uri = Location(spark, path).uri()
        definitions = _list_definition_files(spark, target, name)
        if not definitions or definitions[-1].read_text() != uri:
            Location(spark, f"{target}/views/{name}/{len(definitions):06d}.txt").create(
                uri
            )


def open_view(
    spark: SparkSession, target: str, name: str, in_order: bool = False
) -> DataFrame:
    """Register a view published under ``target`` as a temp view and return it, optionally sorted by feed and date."""
    definitions = _list_definition_files(spark, target, name)
    if not definitions:
        raise FileNotFoundError(f"No view {name} has been published below {target}.")
    df = register_temp_view(VIEWS[name].read(spark, definitions[-1].read_text()), name)
    return df.orderBy(*VIEWS[name].order) if in_order else df


def _list_definition_files(
    spark: SparkSession, target: str, name: str
) -> list[Location]:
    folder = f"{target}/views/{name}"
    files = sorted(
        file for file in Location(spark, folder).names() if file.endswith(".txt")
    )
    return [Location(spark, f"{folder}/{file}") for file in files]
