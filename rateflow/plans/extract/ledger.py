"""The date ledger, which records each fetched date and the outcome of the fetch.

The ledger has no primary key. Lookups match on process and date, regardless of which request wrote the row, while
updates match on request and date. Several requests can therefore track the same date with conflicting statuses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    when,
)

from rateflow.functions.columns import or_default
from rateflow.functions.dates import EPOCH, timestamp_lit
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract.requests import (
    COMPLETED,
    FAILED,
    PENDING_STATUSES,
    PROCESS_DATE,
    UNTRACKED,
    explode_request_dates,
    count_dates,
    with_verdict,
)


def _rename_to_rate_date(ledger: DataFrame) -> DataFrame:
    return ledger.withColumnRenamed("extract_date", "rate_date")


def with_ledger_state(dates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add non-null ledger status flags for each row's process and ``rate_date``.

    ``any_completed``, ``any_failed`` and ``any_other`` indicate which statuses occur. A date is ``tracked`` if
    it has at least one ledger row, and ``done`` if it is tracked and all its rows are Completed.
    """
    status = col("status")
    conditions = {
        "any_completed": status == COMPLETED,
        "any_failed": status == FAILED,
        "any_other": ~status.isin(COMPLETED, FAILED),
    }
    states = (
        _rename_to_rate_date(ledger)
        .groupBy(*PROCESS_DATE)
        .agg(*(bool_or(cond).alias(name) for name, cond in conditions.items()))
    )
    has_unfinished = col("any_failed") | col("any_other")
    return (
        skew_aware_lookup(dates, states, PROCESS_DATE)
        .fillna(False, list(conditions))
        .withColumns(
            {
                "tracked": col("any_completed") | has_unfinished,
                "done": col("any_completed") & ~has_unfinished,
            }
        )
    )


def get_date_statuses(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per request, requested date and ledger status, using Untracked for dates not in the ledger.

    ``ledger_rows`` counts the rows with that status, and ``own_rows`` those written by the request itself.
    The ledger is aggregated before the join to avoid fan-out on dates with many rows.
    """
    counts_by_request = (
        _rename_to_rate_date(ledger)
        .groupBy(*PROCESS_DATE, "status", col("request_id").alias("id"))
        .agg(count("*").alias("own_rows"))
    )
    counts_by_status = (
        _rename_to_rate_date(ledger)
        .groupBy(*PROCESS_DATE, "status")
        .agg(count("*").alias("ledger_rows"))
    )
    date_statuses = skew_aware_lookup(
        explode_request_dates(requests), counts_by_status, PROCESS_DATE
    )
    return date_statuses.join(
        counts_by_request, [*PROCESS_DATE, "status", "id"], "left"
    ).select(
        col("id").alias("request_id"),
        col("rate_date").alias("requested_date"),
        or_default("status", UNTRACKED).alias("initial_status"),
        or_default("ledger_rows", 0).alias("ledger_rows"),
        or_default("own_rows", 0).alias("own_rows"),
    )


def build_status_buckets(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group each request's dates into four sorted arrays by status; a date with conflicting statuses is in several."""

    def collect_dates(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("rate_date"))))

    bucket_conditions = {
        f"{status}_dates": col(f"any_{status}")
        for status in ("completed", "failed", "other")
    }
    bucket_conditions["untracked_dates"] = ~col("tracked")
    return (
        with_ledger_state(explode_request_dates(requests, keep_empty=True), ledger)
        .groupBy(col("id").alias("request_id"))
        .agg(
            *(
                collect_dates(condition).alias(name)
                for name, condition in bucket_conditions.items()
            )
        )
    )


def build_status_maps(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build ``dates_by_status``, a map from raw ledger status to dates, for each request that has dates."""
    grouped_dates = get_date_statuses(requests, ledger).groupBy(
        "request_id", "initial_status"
    )
    return (
        grouped_dates.agg(sort_array(collect_list("requested_date")).alias("dates"))
        .groupBy("request_id")
        .agg(
            map_from_entries(collect_list(struct("initial_status", "dates"))).alias(
                "dates_by_status"
            )
        )
    )


def explode_work_items(status_maps: DataFrame) -> DataFrame:
    """Explode the output of ``build_status_maps`` into one work item per request, date and ``initial_status``."""
    date_lists = status_maps.select(
        "request_id", explode("dates_by_status").alias("initial_status", "dates")
    )
    return date_lists.select(
        "request_id", explode("dates").alias("requested_date"), "initial_status"
    )


def upsert_outcomes(
    ledger: DataFrame, outcomes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the ledger with a run's outcomes upserted.

    ``outcomes`` has one row per request and date, with ``tracked`` and ``succeeded`` flags. An untracked date is
    inserted with ``ts_completed`` set to the run time, even if the fetch failed. For a tracked date, only the
    request's own rows are updated, and ``ts_completed`` changes only on success.
    """
    run_timestamp = timestamp_lit(run_time)
    outcome_rows = outcomes.withColumnsRenamed(
        {"id": "request_id", "rate_date": "extract_date"}
    )
    new_status = when(col("succeeded"), COMPLETED).when(~col("succeeded"), FAILED)
    inserted_rows = outcome_rows.where(~col("tracked")).withColumns(
        {
            "status": new_status,
            "record_count": lit(1).cast("bigint"),
            "ts_completed": run_timestamp,
        }
    )
    join_keys = ["request_id", "extract_date"]
    updated_ledger = ledger.join(
        outcome_rows.where("tracked").select(*join_keys, "succeeded"), join_keys, "left"
    ).withColumns(
        {
            "status": coalesce(new_status, "status"),
            "ts_completed": when(col("succeeded"), run_timestamp).otherwise(
                col("ts_completed")
            ),
        }
    )
    return updated_ledger.select(*ledger.columns).unionByName(
        inserted_rows.select(*ledger.columns)
    )


def resolve_request_statuses(
    requests: DataFrame, ledger: DataFrame, run_time: datetime
) -> DataFrame:
    """Derive request statuses from the ledger alone, leaving requests with untracked dates unchanged."""
    counts = (
        with_ledger_state(
            explode_request_dates(
                requests, "status", "ts_requested", "ts_completed", keep_empty=True
            ),
            ledger,
        )
        .groupBy("id", "status", "ts_requested", "ts_completed")
        .agg(
            count_dates(col("done")).alias("completed_dates"),
            count_dates(col("tracked") & ~col("done")).alias("failed_dates"),
            count_dates(~col("tracked")).alias("untracked_dates"),
        )
    )
    return with_verdict(counts, col("untracked_dates") == 0, run_time, counted=True)


def find_stuck_dates(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the requested dates that no run of these requests can ever mark as done.

    A run updates only the rows of the requests it accepts: pending requests for the daily job, and requests with no
    unknown ledger status for the counted job. An unfinished row of any other request is never updated, so its date
    is refetched every time it is requested. ``blocking_rows`` counts these rows.
    """
    dates = explode_request_dates(requests)
    non_pending_dates = explode_request_dates(
        requests.where(~col("status").isin(*PENDING_STATUSES))
    )
    rejected_ids = (
        with_ledger_state(non_pending_dates, ledger).where("any_other").select("id")
    )
    updatable_dates = dates.join(rejected_ids, "id", "left_anti").withColumnRenamed(
        "id", "request_id"
    )
    waiting_counts = dates.groupBy(*PROCESS_DATE).agg(
        count("*").alias("waiting_requests")
    )
    return (
        _rename_to_rate_date(ledger)
        .where(col("status") != COMPLETED)
        .join(updatable_dates, ["request_id", "rate_date"], "left_anti")
        .groupBy(*PROCESS_DATE)
        .agg(
            count("*").alias("blocking_rows"),
            F.min("request_id").alias("first_blocking_request"),
        )
        .join(waiting_counts, list(PROCESS_DATE))
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Keep one row per process and date, preferring latest completion, then highest request id, then lowest status."""
    # Invert the timestamp and request id so that min_by picks the preferred row on every field of the sort key.
    sort_key = struct(
        isnull("ts_completed"),
        timestamp_lit(EPOCH) - col("ts_completed"),
        bitwise_not("request_id"),
        "status",
    )
    return (
        ledger.groupBy("process_name", "extract_date")
        .agg(
            min_by(struct("request_id", "status", "ts_completed"), sort_key).alias(
                "survivor"
            ),
            count("*").alias("ledger_rows"),
            count_distinct("request_id").alias("requests"),
            (F.min("status") != F.max("status")).alias("conflicting"),
        )
        .select(
            "process_name",
            "extract_date",
            "survivor.*",
            "ledger_rows",
            "requests",
            "conflicting",
        )
    )
