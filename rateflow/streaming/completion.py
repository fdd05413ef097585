"""Match the request and response streams to determine which requests were served before their deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, when

from rateflow.functions.dates import EPOCH, timestamp_lit, seconds_between
from rateflow.functions.documents import response_succeeded
from rateflow.operators.ordered import OrderedGroups
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract.requests import (
    PROCESS_DATE,
    explode_request_dates,
    with_parsed_dates,
)
from rateflow.sources import schemas
from rateflow.sources.stored import Batch, collect_distinct_months, empty_dataframe
from rateflow.sources.workspace import materialize
from rateflow.streaming.runner import StreamJob

# Maximum delay between a request and a response that counts as serving it.
DEADLINE = "INTERVAL 7 DAYS"


def union_requests_and_responses(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Union both streams into events with columns ``id, process_name, rate_date, at``.

    A valid request produces one row per date, or one row with a null date if its date list is empty. A successful
    response produces a row with a null id.
    """
    valid_df = with_parsed_dates(
        requests_df.dropna(subset=["process_name", "ts_requested"])
    ).where(col("problem").isNull())
    request_dates_df = explode_request_dates(
        valid_df, "ts_requested", keep_empty=True
    ).withColumnRenamed("ts_requested", "at")
    successes_df = responses_df.where(response_succeeded()).select(
        *PROCESS_DATE, col("fetched_at").alias("at")
    )
    return request_dates_df.unionByName(successes_df, allowMissingColumns=True)


def with_next_success(events_df: DataFrame) -> DataFrame:
    """Add ``next_success`` to each requested date: the time of its first successful response at or after the request.

    Instead of joining requests to responses, this orders the events of each process and date by descending
    time and computes a running minimum of the success timestamps.
    """
    timeline_df = materialize(
        events_df.withColumn("backwards", seconds_between("at", timestamp_lit(EPOCH)))
    )
    # Null ids sort first, so a success with the same timestamp as a request counts toward that request.
    return (
        OrderedGroups.of(
            timeline_df, PROCESS_DATE, ["backwards", "id"], DataFrame.distinct
        )
        .least_before("next_success", when(col("id").isNull(), col("at")))
        .rows()
        .where(col("id").isNotNull())
    )


def compute_completion(request_dates_df: DataFrame) -> DataFrame:
    """Count each request's dates served by the deadline and, if all were served, compute its completion time."""
    served_at = when(
        col("next_success") <= col("at") + expr(DEADLINE), col("next_success")
    )
    all_served = count("rate_date") == count(served_at)
    return request_dates_df.groupBy("id", "at").agg(
        count("rate_date").alias("dates"),
        count(served_at).alias("served_dates"),
        all_served.alias("served"),
        when(all_served, coalesce(F.max(served_at), "at")).alias("served_at"),
    )


class RequestCompletion(StreamJob):
    """Maintains each request's completion status, whether the request or its responses arrive first.

    Only events within ``DEADLINE`` of each other can match, so each batch reads only nearby month partitions.
    """

    name = "request_completion"
    reads = ("ct_request_info", "api_responses")

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        events_df = union_requests_and_responses(
            empty_dataframe(spark, schemas.REQUESTS),
            empty_dataframe(spark, schemas.RESPONSES),
        )
        self.events = self.table("events", events_df, "at")
        self.requests = self.table(
            "requests",
            compute_completion(events_df.withColumn("next_success", col("at"))),
            "at",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_requests_and_responses(*streams)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        new_events_df = materialize(batch_df.distinct())
        self.events.append(new_events_df, batch)
        requests_df = materialize(self._affected_requests(new_events_df))
        responses_df = self.events.read(
            collect_distinct_months(requests_df, "at", col("at") + expr(DEADLINE))
        ).where(isnull("id"))
        responses_df = skew_aware_lookup(
            responses_df,
            requests_df.select(*PROCESS_DATE).distinct(),
            PROCESS_DATE,
            "left_semi",
        )
        completion_df = compute_completion(
            with_next_success(requests_df.unionByName(responses_df))
        )
        self.requests.amend(
            requests_df.select("id", "at"), lambda _: completion_df, batch
        )

    def result(self) -> DataFrame:
        return self.requests.read().drop("at")

    def _affected_requests(self, new_events_df: DataFrame) -> DataFrame:
        """Return all date rows of the requests that are new or that a new response may serve."""
        requests_df = self.events.read(
            collect_distinct_months(new_events_df, col("at") - expr(DEADLINE), "at")
        ).where(isnotnull("id"))
        response_keys_df = (
            new_events_df.where(isnull("id")).select(*PROCESS_DATE).distinct()
        )
        affected_df = skew_aware_lookup(
            requests_df, response_keys_df, PROCESS_DATE, "left_semi"
        ).unionByName(new_events_df.where(isnotnull("id")))
        return requests_df.join(affected_df, "id", "left_semi")
