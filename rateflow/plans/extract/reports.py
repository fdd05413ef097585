"""Extract metrics: request turnaround times and rate service failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from rateflow.functions.dates import (
    SECONDS_PER_DAY,
    month_start,
    week_start,
    whole_seconds_between,
)
from rateflow.functions.documents import classify_response
from rateflow.operators.ordered import OrderedGroups
from rateflow.plans.extract.planning import with_first_success
from rateflow.plans.extract.requests import (
    ATTEMPT_ORDER,
    COMPLETED,
    FAILED,
    REQUESTED,
    join_feed_columns,
)


def turnaround_by_week(requests: DataFrame) -> DataFrame:
    """Compute request counts by status and the exact median and maximum turnaround per process and request week."""
    keys = ["process_name", "week_start"]
    status = col("status")
    seconds = col("seconds")
    has_valid_completion = (status == COMPLETED) & (
        col("ts_completed") >= col("ts_requested")
    )
    with_durations = requests.dropna(
        subset=["process_name", "ts_requested"]
    ).withColumns(
        {
            "week_start": week_start("ts_requested"),
            "seconds": when(
                has_valid_completion,
                whole_seconds_between("ts_requested", "ts_completed"),
            ),
        }
    )
    totals = with_durations.groupBy(*keys).agg(
        count("*").alias("requests"),
        count_if(status == COMPLETED).alias("completed"),
        count_if(status == REQUESTED).alias("waiting"),
        count_if(status.startswith(FAILED)).alias("failed"),
        F.max(seconds).alias("max_seconds"),
        count_if(seconds <= SECONDS_PER_DAY).alias("within_one_day"),
    )
    turnarounds = OrderedGroups.of(
        with_durations.where(has_valid_completion),
        keys,
        ["seconds"],
        lambda df: df.groupBy(*keys, "seconds").count(),
    )
    medians = (
        turnarounds.median("median_seconds", "seconds")
        .rows()
        .where(seconds == col("median_seconds"))
    )
    return totals.join(medians, keys, "left").select(
        *keys,
        "requests",
        "completed",
        "waiting",
        "failed",
        "median_seconds",
        "max_seconds",
        "within_one_day",
    )


def outcomes_by_provider(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count responses and processes per provider, day and outcome, with each outcome's share of daily responses."""
    per_process = responses.groupBy(
        "process_name",
        col("fetched_at").cast("date").alias("fetch_date"),
        classify_response().alias("outcome"),
    ).count()
    daily_total = F.sum("responses").over(Window.partitionBy("provider", "fetch_date"))
    return (
        join_feed_columns(per_process, feeds, "provider")
        .groupBy("provider", "fetch_date", "outcome")
        .agg(F.sum("count").alias("responses"), count("*").alias("processes"))
        .withColumn("share", col("responses") / daily_total)
    )


def call_usage(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count the calls per provider and month that fetched a new date, failed, or requested an already fetched date."""
    attempt = struct(*ATTEMPT_ORDER)
    first_success = col("first_success")
    categories = {
        "useful_calls": attempt == first_success,
        "failed_calls": first_success.isNull() | (attempt < first_success),
        "needless_calls": attempt > first_success,
    }
    per_process = (
        with_first_success(responses)
        .groupBy("process_name", month_start("fetched_at").alias("month_start"))
        .agg(
            count("*").alias("calls"),
            *(
                count_if(condition).alias(name)
                for name, condition in categories.items()
            ),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("calls", *categories))
    return (
        join_feed_columns(per_process, feeds, "provider")
        .groupBy("provider", "month_start")
        .agg(*totals)
    )
