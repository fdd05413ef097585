"""Streaming jobs that process responses from the exchange rate APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    when,
    window,
)

from rateflow.functions.columns import or_default
from rateflow.functions.documents import response_succeeded
from rateflow.plans.extract.requests import COMPLETED, FAILED, PROCESS_DATE
from rateflow.sources import schemas
from rateflow.sources.stored import Batch, empty_dataframe
from rateflow.streaming.runner import StreamJob

# Maximum gap between consecutive failures in the same outage.
OUTAGE_GAP = "30 minutes"


class DateLedger(StreamJob):
    """Tracks fetch attempts in one row per process and date. A date stays Completed after its first success."""

    name = "date_ledger"
    reads = ("api_responses",)

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        empty_attempts = self._attempts(empty_dataframe(spark, schemas.RESPONSES))
        self.ledger = self.folded("ledger", empty_attempts, self._add_up, "rate_date")

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.ledger.add(self._attempts(df), batch)

    def result(self) -> DataFrame:
        return self.ledger.read()

    @staticmethod
    def _attempts(responses: DataFrame) -> DataFrame:
        return responses.withColumn("succeeded", response_succeeded()).select(
            *PROCESS_DATE,
            lit(1).alias("attempts"),
            (~col("succeeded")).cast("int").alias("failures"),
            when(col("succeeded"), col("fetched_at")).alias("ts_completed"),
            col("fetched_at").alias("last_attempt_at"),
        )

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*PROCESS_DATE).agg(
            when(F.min("ts_completed").isNull(), FAILED)
            .otherwise(COMPLETED)
            .alias("status"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            F.min("ts_completed").alias("ts_completed"),
            F.max("last_attempt_at").alias("last_attempt_at"),
        )


class FailureWindows(StreamJob):
    """Tracks the API failure rate per process over 24-hour windows that slide every 6 hours."""

    name = "failure_windows"
    reads = ("api_responses",)

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        empty_counts = self._counts(empty_dataframe(spark, schemas.RESPONSES))
        self.windows = self.folded(
            "windows", empty_counts, self._add_up, "window_start"
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.windows.add(self._counts(df), batch)

    def result(self) -> DataFrame:
        return self.windows.read()

    @staticmethod
    def _counts(responses: DataFrame) -> DataFrame:
        # Pre-aggregate into 6-hour buckets so each response body is parsed once and only the counts are
        # replicated across the four overlapping windows.
        buckets = responses.groupBy(
            "process_name", window("fetched_at", "6 hours").start.alias("slot")
        ).agg(
            count("*").alias("responses"),
            F.sum((~response_succeeded()).cast("int")).alias("failures"),
        )
        windows = buckets.withColumn("window", window("slot", "24 hours", "6 hours"))
        return windows.withColumns(
            {f"window_{key}": col("window")[key] for key in ("start", "end")}
        ).drop("window")

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        return (
            partial_aggregates.groupBy("process_name", "window_start", "window_end")
            .agg(
                F.sum("responses").alias("responses"),
                F.sum("failures").alias("failures"),
            )
            .withColumn("failure_share", col("failures") / col("responses"))
        )


def aggregate_failure_spans(responses: DataFrame) -> DataFrame:
    """Aggregate failed calls into one span per process and tumbling window.

    Each window is ``OUTAGE_GAP`` long, so its failures always belong to the same outage.
    """
    return (
        responses.where(~response_succeeded())
        .groupBy("process_name", window("fetched_at", OUTAGE_GAP))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
            collect_set("rate_date").alias("dates"),
        )
        .drop("window")
    )


def join_outages(spans: DataFrame) -> DataFrame:
    """Merge failure spans that overlap or are within ``OUTAGE_GAP`` of each other.

    ``spans`` has the columns ``process_name, started_at, ended_at, failures`` and ``dates`` (distinct rate dates).
    """
    window_spec = Window.partitionBy("process_name").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_outage = or_default(
        col("started_at") > prev_max_end + expr(f"INTERVAL {OUTAGE_GAP}"), True
    )
    return (
        spans.withColumn("starts_anew", is_new_outage)
        .withColumn("outage", count_if("starts_anew").over(window_spec))
        .select("*", posexplode("dates").alias("position", "rate_date"))
        .groupBy("process_name", "outage")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum(when(col("position") == 0, col("failures"))).alias("failures"),
            collect_set("rate_date").alias("dates"),
        )
        .drop("outage")
    )


class Outages(StreamJob):
    """Sessionizes each process's failed calls into outages. A late-arriving failure can merge two outages.

    Failures are pre-aggregated into spans, so the window that merges them holds only a few rows per hour,
    regardless of call volume.
    """

    name = "outages"
    reads = ("api_responses",)

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        empty_spans = aggregate_failure_spans(empty_dataframe(spark, schemas.RESPONSES))
        self.outages = self.folded("outages", empty_spans, join_outages, "ended_at")

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.outages.add(aggregate_failure_spans(df), batch)

    def result(self) -> DataFrame:
        return (
            self.outages.read()
            .withColumn("rate_dates", size("dates").cast("bigint"))
            .drop("dates")
        )
