"""Reconciliation of the control tables with the stored data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from rateflow.functions.dates import timestamp_lit
from rateflow.operators.merge import union_all
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract.requests import COMPLETED, FAILED, update_request_statuses
from rateflow.plans.landing.load import to_raw_schema
from rateflow.plans.landing.payloads import FEED_DATE, filter_usable_payloads
from rateflow.sources.catalog import Catalog
from rateflow.sources.workspace import materialize


def get_available_dates(catalog: Catalog) -> DataFrame:
    """Return each ``process_name, extract_date`` where every feed of the process has a wide row or usable payload."""
    files = union_all([catalog["fx_raw"], to_raw_schema(catalog["landing_files"])])
    feed_dates = union_all(
        df.select(*FEED_DATE)
        for df in (catalog["cv_exchange_rates"], filter_usable_payloads(files))
    )
    feeds = catalog["rate_feeds"].select("feed_id", "process_name")
    feed_counts = (
        skew_aware_lookup(feed_dates.distinct(), feeds, ["feed_id"], "inner")
        .groupBy("process_name", "date_val")
        .count()
    )
    available_dates = feed_counts.join(
        feeds.groupBy("process_name").count(), ["process_name", "count"], "left_semi"
    )
    return available_dates.select("process_name", col("date_val").alias("extract_date"))


def compute_ledger_repairs(
    ledger: DataFrame, available_dates: DataFrame, feeds: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the repaired ledger rows, each with the ``action`` applied to it.

    Unfinished rows for available dates are ``closed`` to prevent refetching, and Completed rows for unavailable
    dates are ``reopened``. All other rows are ``kept``, as are the rows of processes that have no feed.
    """
    processes = feeds.select("process_name", lit(True).alias("is_known")).distinct()
    flagged_ledger = skew_aware_lookup(
        ledger,
        available_dates.withColumn("is_held", lit(True)),
        available_dates.columns,
    )
    is_completed = col("status") == COMPLETED
    should_close = col("is_held") & ~is_completed
    should_reopen = col("is_known") & isnull("is_held") & is_completed
    updates = {
        "status": when(should_close, COMPLETED)
        .when(should_reopen, FAILED)
        .otherwise(col("status")),
        "ts_completed": when(should_close, timestamp_lit(run_time)).otherwise(
            col("ts_completed")
        ),
        "action": when(should_close, "closed")
        .when(should_reopen, "reopened")
        .otherwise("kept"),
    }
    return (
        skew_aware_lookup(flagged_ledger, processes, ["process_name"])
        .withColumns(updates)
        .select(*ledger.columns, "action")
    )


def repair_control_tables(
    catalog: Catalog, target: str, run_time: datetime
) -> DataFrame:
    """Repair the control tables stored under ``target``, and return the ledger with each row's ``action``.

    A Completed request with a reopened row is marked Failed so that the next extract run retries it. Requests are
    written first because a restarted repair can only identify the affected requests from the unrepaired ledger.
    """
    ledger, requests = (
        catalog.stored_copy(name, target)
        for name in ("ct_extracted_dates", "ct_request_info")
    )
    available_dates = materialize(get_available_dates(catalog.kept_in(target)))
    feeds = catalog["rate_feeds"]
    repaired_ledger = compute_ledger_repairs(
        ledger.read(), available_dates, feeds, run_time
    )
    changed_rows = materialize(repaired_ledger.where("action != 'kept'"))
    reopened_ids = (
        changed_rows.where("action = 'reopened'")
        .select(col("request_id").alias("id"))
        .distinct()
    )
    requests_to_retry = (
        requests.read()
        .where(col("status") == COMPLETED)
        .join(reopened_ids, "id", "left_semi")
    )
    update_request_statuses(
        requests,
        requests_to_retry.withColumns({"status": lit(FAILED), "changed": lit(True)}),
    )
    if not (ledger.exists() and changed_rows.isEmpty()):
        changed_keys = changed_rows.select("request_id", "extract_date")
        ledger.amend(
            changed_keys,
            lambda df: compute_ledger_repairs(
                df, available_dates, feeds, run_time
            ).drop("action"),
        )
    return repaired_ledger
