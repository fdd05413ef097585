"""Extract planning: work queues, retries and backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from rateflow.functions.columns import or_default
from rateflow.functions.dates import date_sequence, month_start
from rateflow.functions.documents import response_succeeded
from rateflow.operators.components import connected_components
from rateflow.operators.series import series_window
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract.ledger import with_ledger_state
from rateflow.plans.extract.requests import (
    ATTEMPT_ORDER,
    COMPLETED,
    FAILED,
    PROCESS_DATE,
    explode_request_dates,
    count_dates,
    submit_requests,
    get_open_requests,
)
from rateflow.sources.stored import StoredTable
from rateflow.sources.workspace import materialize


def build_work_queue(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a per-process queue of the distinct dates that need fetching, ordered by oldest request."""
    requested_dates = (
        explode_request_dates(requests, "ts_requested")
        .groupBy(*PROCESS_DATE)
        .agg(
            count("*").alias("waiting_requests"),
            F.min("ts_requested").alias("oldest_request_at"),
        )
    )
    queue_window = Window.partitionBy("process_name").orderBy(
        asc_nulls_last("oldest_request_at"), "rate_date"
    )
    return (
        with_ledger_state(requested_dates, ledger)
        .where(~col("done"))
        .select(
            *PROCESS_DATE,
            col("tracked").alias("is_retry"),
            "waiting_requests",
            "oldest_request_at",
            row_number().over(queue_window).cast("bigint").alias("queue_position"),
        )
    )


def with_first_success(responses: DataFrame) -> DataFrame:
    """Add ``first_success``: time and id of the first successful response for the row's process and date, if any."""
    first_success = F.min(struct(*ATTEMPT_ORDER)).alias("first_success")
    return skew_aware_lookup(
        responses,
        responses.where(response_succeeded()).groupBy(*PROCESS_DATE).agg(first_success),
        PROCESS_DATE,
    )


def count_calls_until_success(responses: DataFrame) -> DataFrame:
    """Count ``calls`` per process and date through the first success or last attempt, with a ``succeeds`` flag."""
    first_success = col("first_success")
    has_success = first_success.isNotNull()
    attempts = with_first_success(responses).where(
        ~has_success | (struct(*ATTEMPT_ORDER) <= first_success)
    )
    return attempts.groupBy(*PROCESS_DATE, has_success.alias("succeeds")).agg(
        count("*").alias("calls")
    )


def count_required_runs(
    requests: DataFrame, ledger: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the extract runs each request needs, assuming every run retries each unfinished date once.

    Dates are independent, so no iteration is needed: a date whose first success is its nth response
    completes in the nth run.
    """
    dates = with_ledger_state(explode_request_dates(requests, keep_empty=True), ledger)
    required_calls = when(~col("done"), col("calls"))
    is_completed = col("failed_dates") == 0
    return (
        skew_aware_lookup(dates, count_calls_until_success(responses), PROCESS_DATE)
        .groupBy("id")
        .agg(
            greatest(F.max(required_calls), lit(1)).alias("last_run"),
            count_dates(~col("done") & ~or_default("succeeds", False)).alias(
                "failed_dates"
            ),
            or_default(F.sum(required_calls), 0).alias("calls"),
        )
        .select(
            "id",
            when(is_completed, COMPLETED).otherwise(FAILED).alias("status"),
            when(is_completed, col("last_run")).alias("runs_needed"),
            "failed_dates",
            "calls",
        )
    )


def group_overlapping_requests(requests: DataFrame) -> DataFrame:
    """Group the requests of a process that share dates, directly or transitively.

    To avoid pairwise comparisons, each request contributes edges between its own dates. This yields one graph per
    process with at most one node per calendar day, and a request belongs to the connected component of its dates.
    """
    requests = materialize(
        requests.select("id", "process_name", "dates", array_min("dates").alias("node"))
    )
    non_empty_requests = requests.where(col("node").isNotNull()).withColumnRenamed(
        "process_name", "graph"
    )
    components = connected_components(
        non_empty_requests.select("graph", "node", explode("dates").alias("other"))
    )
    node_stats = non_empty_requests.groupBy("graph", "node").agg(
        F.min("id").alias("least_id"), count("*").alias("requests")
    )
    component_window = Window.partitionBy("graph", "component")
    groups = components.join(node_stats, ["graph", "node"], "left").select(
        "graph",
        "node",
        F.min("least_id").over(component_window).alias("group_id"),
        F.sum("requests").over(component_window).alias("group_requests"),
        count("*").over(component_window).alias("group_dates"),
    )
    grouped_requests = skew_aware_lookup(
        non_empty_requests, groups, ["graph", "node"], "inner"
    )
    empty_requests = requests.where(col("node").isNull()).select(
        "id",
        col("id").alias("group_id"),
        lit(1).alias("group_requests"),
        lit(0).alias("group_dates"),
    )
    return grouped_requests.select(*empty_requests.columns).unionByName(empty_requests)


def find_missing_days(wide: DataFrame) -> DataFrame:
    """Return ``feed_id, rate_date`` for each missing day between a feed's first and last day."""
    feed_dates = (
        wide.where(col("date_val").isNotNull()).select("feed_id", "date_val").distinct()
    )
    gap_dates = date_sequence(date_add("date_val", 1), date_sub("next_day", 1))
    return (
        feed_dates.withColumn(
            "next_day", lead("date_val").over(series_window(["feed_id"]))
        )
        .where(datediff("next_day", "date_val") > 1)
        .select("feed_id", explode(gap_dates).alias("rate_date"))
    )


def create_backfill_requests(
    table: StoredTable, wide: DataFrame, feeds: DataFrame, run_time: datetime
) -> DataFrame:
    """Append and return one request per process and month for missing days not covered by an open request.

    This is idempotent: the new requests are themselves open, so a second call appends nothing.
    """
    requested_dates = (
        explode_request_dates(get_open_requests(table.read(), feeds))
        .select(*PROCESS_DATE)
        .distinct()
    )
    missing_by_month = (
        find_missing_days(wide)
        .join(feeds.select("feed_id", "process_name").hint("merge"), "feed_id")
        .join(requested_dates, list(PROCESS_DATE), "left_anti")
        .groupBy("process_name", month_start("rate_date").alias("month_start"))
        .agg(sort_array(collect_set("rate_date")).alias("dates"))
    )
    return submit_requests(table, missing_by_month, run_time)
