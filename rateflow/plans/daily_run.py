"""The end-to-end daily pipeline: extract, load, wide table, weekly model and fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rateflow.functions.documents import parse_filename_date
from rateflow.operators.merge import filter_new_keys
from rateflow.plans.extract.run import ExtractRun, iter_unapplied_runs
from rateflow.plans.landing import load, payloads
from rateflow.plans.models import build, incremental, views, weekly
from rateflow.plans.quality import checks
from rateflow.plans.quality.health import check_health
from rateflow.session import run_with_ordered_commits
from rateflow.sources.catalog import DEFAULT_RUN_TIME, Catalog, output_folder
from rateflow.sources.service import RateService
from rateflow.sources.stored import Batch, StoredTable
from rateflow.sources.workspace import temporary_steps


def run_daily(
    catalog: Catalog,
    target: str,
    run_time: datetime,
    landing_folder: str | None = None,
    service: RateService | None = None,
) -> DataFrame:
    """Run every stage, storing all tables and files under ``target``, and return the published weekly fact.

    The first run builds the wide table and the model from the full raw table; later runs merge only newly loaded
    files. Files landed by extract runs are discovered from their journals, so the landing folder is listed only
    when passed explicitly, as it may then contain files from other writers. Every stage is either checkpointed or
    idempotent, so to recover from an interruption at any point, rerun the pipeline with the same run time.
    """
    spark = catalog.spark
    extract = ExtractRun(
        catalog, target, run_time, landing_folder=landing_folder, service=service
    )
    decisions = extract.decide()
    fetched_files = load.to_raw_schema(decisions.payloads())
    raw = catalog.stored_copy("fx_raw", target)
    wide = payloads.wide_table(spark, f"{target}/cv_exchange_rates")
    model = incremental.model_table(spark, f"{target}/{build.WEEKLY_TABLE}")
    key_checks = StoredTable(spark, f"{target}/source_key_checks")

    def load_journals() -> None:
        for run_batch, run_decisions in iter_unapplied_runs(raw, target):
            raw.append(
                filter_new_keys(
                    load.to_raw_schema(run_decisions.payloads()),
                    [raw],
                    load.FILE_VERSION,
                ),
                run_batch,
            )

    with temporary_steps(spark):
        run_with_ordered_commits(
            spark, lambda: extract.carry_out(decisions), load_journals
        )
        if landing_folder:
            load.load_new_files(
                extract.landing,
                raw,
                load.raw_table(spark, f"{target}/fx_raw_quarantine"),
            )
        raw_batch = Batch(payloads.RAW_VERSION, raw.version())

        if not wide.has(raw_batch):
            payloads.upsert_wide(
                wide,
                raw.written_since(wide.last_batch(raw_batch.writer)),
                raw_batch,
                fetched_files,
            )
        rates = wide.read().select("id", "feed_id", "date_val", "usdmxn", "updated_at")

        files = raw.written_since(model.last_batch(raw_batch.writer)).unionByName(
            fetched_files
        )
        changes = files.withColumn("date_val", parse_filename_date("filename"))
        run_with_ordered_commits(
            spark,
            lambda: checks.store_check_results(
                checks.check_source_keys(rates), key_checks
            ).require(),
            lambda: incremental.merge_changed_weeks(
                model, rates, changes, build.run_audit_columns(run_time), raw_batch
            ),
        )

    views.publish_views(spark, target, wide.path, model.path)
    return views.open_view(spark, target, views.FACT_VIEW)


def daily_run_end_to_end(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the full pipeline, starting from pending requests, and return the closing values of the weekly fact."""
    fact = run_daily(Catalog(spark, folder), output_folder(spark, target), run_time)
    return fact.select(*incremental.MODEL_KEY, *weekly.CLOSING_VALUES, "slope")


def daily_run_health_check(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline, validate its tables, and return a health summary for each feed."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    run_daily(catalog, target, run_time)
    health = check_health(catalog, target, run_time)
    if strict:
        health.require()
    return health.summary
