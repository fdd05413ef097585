"""Entry points that run the streaming jobs on a folder of source tables, replaying each table in micro-batches.

When rerun with the same ``target``, a job resumes from its checkpoint and processes only new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rateflow.plans.landing.load import is_payload_file
from rateflow.sources.catalog import Catalog, output_folder
from rateflow.sources.folders import FeedFolders
from rateflow.streaming.completion import RequestCompletion
from rateflow.streaming.landing import FILES_PER_BATCH, LandingLoad
from rateflow.streaming.quotes import DailyMoveAlerts, LatestRates, QuoteIntake
from rateflow.streaming.responses import DateLedger, FailureWindows, Outages
from rateflow.streaming.runner import StreamJob, replay
from rateflow.streaming.weekly import WeekOverWeek

BATCHES = 3


def _run_job_on_replay(
    kind: type[StreamJob],
    spark: SparkSession,
    folder: str,
    target: str | None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    catalog = Catalog(spark, folder)
    job = kind.for_catalog(catalog, output_folder(spark, target))
    return job.catch_up(
        *(
            replay(catalog, table_name, f"{job.folder}/input", BATCHES, columns)
            for table_name in job.reads
        )
    )


def stream_landing_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load each arriving payload file exactly once into the raw or quarantine table."""
    snapshot_df = Catalog(spark, folder)["landing_files"]
    target = output_folder(spark, target)
    landing = FeedFolders(spark, f"{target}/{LandingLoad.name}/input").restore(
        snapshot_df
    )
    files_per_batch = min(
        snapshot_df.where(is_payload_file()).count() // BATCHES + 1, FILES_PER_BATCH
    )
    job = LandingLoad(spark, target, landing, files_per_batch)
    return job.catch_up(job.stream())


def stream_quote_intake(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the quote stream, dropping duplicates and quarantining invalid rows."""
    return _run_job_on_replay(QuoteIntake, spark, folder, target)


def stream_latest_rates(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of the latest positive rate for each feed and pair."""
    return _run_job_on_replay(LatestRates, spark, folder, target)


def stream_daily_move_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain alerts for daily moves of 2% or more, updating them when rates are corrected."""
    return _run_job_on_replay(DailyMoveAlerts, spark, folder, target)


def stream_week_over_week(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the weekly USD/MXN model from the stream of wide rows."""
    return _run_job_on_replay(
        WeekOverWeek,
        spark,
        folder,
        target,
        ["feed_id", "date_val", "usdmxn", "updated_at"],
    )


def stream_date_ledger(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain a ledger of fetched dates from the response stream."""
    return _run_job_on_replay(DateLedger, spark, folder, target)


def stream_fetch_failure_windows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track each process's API failure rate over sliding one-day windows."""
    return _run_job_on_replay(FailureWindows, spark, folder, target)


def stream_fetch_outages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally group each process's failed API calls into outages."""
    return _run_job_on_replay(Outages, spark, folder, target)


def stream_request_completion(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Match requests with responses to determine which were fully served within seven days."""
    return _run_job_on_replay(RequestCompletion, spark, folder, target)
