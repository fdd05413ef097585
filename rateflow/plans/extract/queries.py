"""Entry points for running the extract jobs and reports on a folder of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract import catch_up, ledger, planning, repair, reports, requests
from rateflow.plans.extract.run import COUNTED, ExtractRun
from rateflow.sources.catalog import (
    DEFAULT_RUN_TIME,
    Catalog,
    output_folder,
    output_table,
)
from rateflow.sources.workspace import materialize


def _load_open_requests(catalog: Catalog) -> DataFrame:
    return requests.get_open_requests(catalog["ct_request_info"], catalog["rate_feeds"])


def extract_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the daily extract job and return the updated request table."""
    run = ExtractRun(Catalog(spark, folder), output_folder(spark, target), run_time)
    run.run()
    return run.requests.read()


def extract_ledger_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the outcomes of an extract run into the date ledger and return the updated ledger."""
    run = ExtractRun(Catalog(spark, folder), output_folder(spark, target), run_time)
    run.update_ledger(run.decide())
    return run.ledger.read()


def extract_land_responses(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the payload and error files of an extract run and list them."""
    run = ExtractRun(Catalog(spark, folder), output_folder(spark, target), run_time)
    decisions = run.decide()
    run.land_files(decisions)
    return decisions.files.select(
        "feed_id", "rate_date", "outcome", col("path").alias("filename"), "content"
    )


def extract_run_counted(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the stricter extract job, which counts failed dates in the final status, and report on each request."""
    decisions = ExtractRun(
        Catalog(spark, folder), output_folder(spark, target), run_time, COUNTED
    ).run()
    is_rejected = col("problem").isNotNull().alias("rejected")
    return decisions.verdicts.select(
        "id",
        is_rejected,
        "status",
        "skipped_dates",
        "fetched_dates",
        "failed_dates",
        "ts_completed",
    )


def request_intake_runs(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    days: int = 3,
) -> DataFrame:
    """Replay the last ``days`` daily extract runs, and report each request's run count and first run time."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    request_runs = catch_up.replay_extract_runs(
        catalog,
        target,
        [run_time - timedelta(offset) for offset in reversed(range(days))],
    )
    run_stats = request_runs.groupBy("id").agg(
        count("*").alias("runs"), F.min("run_time").alias("first_run_at")
    )
    updated_requests = catalog.kept_in(target)["ct_request_info"].drop(
        "additional_info"
    )
    return updated_requests.join(run_stats, "id", "left").fillna({"runs": 0})


def repair_date_ledger(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Close ledger dates whose data exists, reopen those whose data is missing, and return the ledger."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    repaired_ledger = repair.repair_control_tables(catalog, target, run_time).drop(
        "record_count", "ts_requested"
    )
    statuses = (
        catalog.kept_in(target)["ct_request_info"]
        .select("id", "status")
        .toDF("request_id", "request_status")
    )
    return skew_aware_lookup(repaired_ledger, statuses, ["request_id"])


def pending_requests(
    spark: SparkSession,
    folder: str,
    statuses: Sequence[str] = requests.OPEN_STATUSES,
    processes: Sequence[str] | None = None,
) -> DataFrame:
    """List the requests that still need processing, each with its parsed dates or parse error."""
    catalog = Catalog(spark, folder)
    selected_requests = requests.select_requests(
        catalog["ct_request_info"], catalog["rate_feeds"], statuses, processes
    )
    requests_with_feed = requests.join_feed_columns(
        selected_requests, catalog["rate_feeds"], "feed_id"
    )
    return requests_with_feed.select(
        "id", "feed_id", "status", "ts_requested", "dates", "problem"
    )


def requested_date_status(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every date of every open request in the ledger."""
    catalog = Catalog(spark, folder)
    return ledger.get_date_statuses(
        _load_open_requests(catalog), catalog["ct_extracted_dates"]
    )


def request_status_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per open request with its dates grouped by ledger status."""
    catalog = Catalog(spark, folder)
    return ledger.build_status_buckets(
        _load_open_requests(catalog), catalog["ct_extracted_dates"]
    )


def request_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the status records of the open requests into one work item per date and status."""
    catalog = Catalog(spark, folder)
    return ledger.explode_work_items(
        ledger.build_status_maps(
            _load_open_requests(catalog), catalog["ct_extracted_dates"]
        )
    )


def fetch_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build the queue of rate service calls, oldest request first."""
    catalog = Catalog(spark, folder)
    return planning.build_work_queue(
        _load_open_requests(catalog), catalog["ct_extracted_dates"]
    )


def finalize_requests_from_ledger(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Finalize the statuses of open requests from the ledger alone, e.g. after a run was interrupted before that step."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    request_table = catalog.stored_copy("ct_request_info", target)
    ledger_table = catalog.stored_copy("ct_extracted_dates", target)
    open_requests = requests.get_open_requests(
        request_table.read(), catalog["rate_feeds"]
    )
    resolved_statuses = materialize(
        ledger.resolve_request_statuses(open_requests, ledger_table.read(), run_time)
    )
    requests.update_request_statuses(request_table, resolved_statuses)
    return resolved_statuses.select(
        "id",
        "status",
        "ts_completed",
        "completed_dates",
        "failed_dates",
        "untracked_dates",
    )


def stuck_ledger_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find requested dates that are refetched indefinitely because no run will complete their ledger rows."""
    catalog = Catalog(spark, folder)
    return ledger.find_stuck_dates(
        _load_open_requests(catalog), catalog["ct_extracted_dates"]
    )


def compact_date_ledger(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the ledger deduplicated by process and date, flagging dates with conflicting statuses."""
    table = output_table(spark, target, "compact_date_ledger")
    return table.replace(
        ledger.deduplicate_ledger(Catalog(spark, folder)["ct_extracted_dates"])
    )


def backfill_requests(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Submit backfill requests for days missing from the wide table and not covered by an open request."""
    catalog = Catalog(spark, folder)
    table = catalog.stored_copy("ct_request_info", output_folder(spark, target))
    return planning.create_backfill_requests(
        table, catalog["cv_exchange_rates"], catalog["rate_feeds"], run_time
    )


def extract_retry_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many extract runs and calls each open request needs, or that no retry can complete it."""
    catalog = Catalog(spark, folder)
    return planning.count_required_runs(
        _load_open_requests(catalog),
        catalog["ct_extracted_dates"],
        catalog["api_responses"],
    )


def overlapping_request_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group open requests that share dates, so that groups can be fetched concurrently without race conditions."""
    return planning.group_overlapping_requests(
        _load_open_requests(Catalog(spark, folder))
    )


def request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Report request outcomes and turnaround times per process and week."""
    return reports.turnaround_by_week(Catalog(spark, folder)["ct_request_info"])


def response_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outcomes of all calls per provider and day."""
    catalog = Catalog(spark, folder)
    return reports.outcomes_by_provider(catalog["api_responses"], catalog["rate_feeds"])


def service_call_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the call quota spent on failures and already fetched dates, per provider and month."""
    catalog = Catalog(spark, folder)
    return reports.call_usage(catalog["api_responses"], catalog["rate_feeds"])
