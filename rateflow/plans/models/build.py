"""Build all models in dependency order and run their data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rateflow.functions.dates import timestamp_lit
from rateflow.operators.merge import union_all
from rateflow.plans.models import daily, incremental, staging, weekly
from rateflow.plans.models.views import (
    FACT_VIEW,
    STAGING_VIEW,
    register_temp_view,
    publish_views,
)
from rateflow.plans.quality import checks
from rateflow.session import run_concurrently
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import StoredTable

DAILY_TABLE = "day_over_day"
WEEKLY_TABLE = "week_over_week"


def run_audit_columns(run_time: datetime) -> dict[str, Column]:
    """Return the audit column that records which run wrote each row of the weekly model table."""
    return {"run_timestamp": timestamp_lit(run_time)}


def build_weekly(
    wide: DataFrame, target: str, run_time: datetime, full_refresh: bool = False
) -> DataFrame:
    """Fully refresh the weekly model table or upsert the weeks that may have changed, and return its contents."""
    table = incremental.model_table(wide.sparkSession, f"{target}/{WEEKLY_TABLE}")
    if full_refresh:
        return table.replace(
            weekly.week_over_week(wide).withColumns(run_audit_columns(run_time))
        )
    incremental.merge_changed_weeks(table, wide, stamps=run_audit_columns(run_time))
    return table.read()


def build_models(
    source: DataFrame, target: str, run_time: datetime, full_refresh: bool = False
) -> DataFrame:
    """Build the staging, daily, weekly and fact models under ``target`` and return row and failure counts per feed.

    Check results are stored, and failures are reported without stopping the build. Each table is updated in a
    single commit and every step is idempotent, so an interrupted build can be rerun.
    """
    spark = source.sparkSession
    staged = register_temp_view(staging.stage(source), STAGING_VIEW)

    def get_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{target}/{name}")

    def build_and_check_weekly() -> tuple[DataFrame, DataFrame]:
        model = build_weekly(staged, target, run_time, full_refresh)
        return (
            model,
            checks.store_check_results(
                checks.check_weekly_keys(model), get_table("weekly_key_checks")
            ).results,
        )

    daily_model, (weekly_model, weekly_check_results), source_report = run_concurrently(
        spark,
        lambda: get_table(DAILY_TABLE).replace(daily.day_over_day(staged)),
        build_and_check_weekly,
        lambda: checks.store_check_results(
            checks.check_source_keys(source), get_table("source_key_checks")
        ),
    )
    fact = register_temp_view(weekly.weekly_fact(weekly_model), FACT_VIEW)

    one, failures = lit(1), col("failures")
    metrics = {
        "staging_rows": (staged, one),
        "daily_rows": (daily_model, one),
        "weekly_rows": (weekly_model, one),
        "fact_rows": (fact, one),
        "source_failures": (source_report.results, failures),
        "weekly_failures": (weekly_check_results, failures),
    }
    metric_dfs = (
        df.select("feed_id", value.alias(name)) for name, (df, value) in metrics.items()
    )
    return (
        union_all(metric_dfs)
        .groupBy("feed_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0, list(metrics))
        .withColumn(
            "passed", (col("source_failures") == 0) & (col("weekly_failures") == 0)
        )
    )


def build_and_publish(
    catalog: Catalog, target: str, run_time: datetime, full_refresh: bool = False
) -> DataFrame:
    """Run ``build_models`` on the catalog's wide table and publish the views for later sessions."""
    report = build_models(catalog["cv_exchange_rates"], target, run_time, full_refresh)
    publish_views(
        catalog.spark,
        target,
        catalog.path("cv_exchange_rates"),
        f"{target}/{WEEKLY_TABLE}",
    )
    return report
