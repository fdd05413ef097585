"""Operations on the request table. Each request lists the dates an extract process should fetch rates for."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from rateflow.functions.columns import is_distinct_from
from rateflow.functions.dates import timestamp_lit
from rateflow.functions.documents import parse_request_dates
from rateflow.operators.keyed import with_sequential_ids
from rateflow.operators.skew import skew_aware_lookup
from rateflow.sources.stored import Batch, StoredTable
from rateflow.sources.workspace import materialize, temporary_steps

logger = logging.getLogger(__name__)

REQUESTED = "Requested"
COMPLETED = "Completed"
FAILED = "Failed"
UNTRACKED = "Untracked"

# Statuses as LIKE patterns. The daily job uses PENDING_STATUSES; OPEN_STATUSES also matches 'Failed: n'.
PENDING_STATUSES = (REQUESTED, FAILED)
OPEN_STATUSES = (REQUESTED, f"{FAILED}%")

PROCESS_DATE = ("process_name", "rate_date")
# Sort key that orders the responses for a process and date chronologically.
ATTEMPT_ORDER = ("fetched_at", "response_id")


def join_feed_columns(df: DataFrame, feeds: DataFrame, *columns: str) -> DataFrame:
    """Inner join feed columns on ``process_name``, using the lowest ``feed_id`` if several feeds share a process."""
    first_feed = min_by(struct(*columns), "feed_id").alias("feed")
    feed_lookup = (
        feeds.groupBy("process_name").agg(first_feed).select("process_name", "feed.*")
    )
    return skew_aware_lookup(df, feed_lookup, ["process_name"], "inner")


def with_parsed_dates(requests: DataFrame) -> DataFrame:
    """Add the parsed ``dates`` and a ``problem`` column holding the parse error, if any."""
    # Use a generator expression so that downstream filters don't parse the JSON again.
    return requests.select("*", inline(array(parse_request_dates("additional_info"))))


def select_requests(
    requests: DataFrame,
    feeds: DataFrame,
    statuses: Sequence[str] = OPEN_STATUSES,
    processes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the requests matching any LIKE pattern in ``statuses``, with their parsed ``dates`` or ``problem``.

    Only processes present in ``feeds`` are included; ``processes`` filters them further.
    """
    predicate = lit(False)
    for pattern in statuses:
        predicate |= col("status").like(pattern)
    if processes is not None:
        predicate &= col("process_name").isin(list(processes))
    return with_parsed_dates(
        requests.where(predicate).join(feeds, "process_name", "left_semi")
    )


def get_open_requests(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the parseable requests whose status is Requested or starts with Failed."""
    return select_requests(requests, feeds).where(col("problem").isNull())


def explode_request_dates(
    requests: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per request and distinct ``rate_date``. With ``keep_empty``, an empty list yields a null date."""
    explode = explode_outer if keep_empty else F.explode
    return requests.select(
        "id",
        "process_name",
        *columns,
        explode(array_distinct("dates")).alias("rate_date"),
    )


def count_dates(condition: Column) -> Column:
    """Count the dates matching ``condition`` when aggregating the output of ``explode_request_dates``."""
    return count(when(condition, col("rate_date")))


def with_verdict(
    requests: DataFrame, should_update: Column, run_time: datetime, counted: bool
) -> DataFrame:
    """Derive ``status`` and ``ts_completed`` from ``failed_dates`` for the requests matching ``should_update``.

    A request with no failed dates is marked Completed at ``run_time``. Otherwise it is marked Failed ('Failed: n' if
    ``counted``) and keeps its completion time. The ``changed`` column flags rows where either value changed.
    """
    failed_status = (
        concat(lit(f"{FAILED}: "), col("failed_dates").cast("string"))
        if counted
        else lit(FAILED)
    )
    is_completed = should_update & (col("failed_dates") == 0)
    status = (
        when(is_completed, COMPLETED)
        .when(should_update, failed_status)
        .otherwise(col("status"))
    )
    ts_completed = when(is_completed, timestamp_lit(run_time)).otherwise(
        col("ts_completed")
    )
    has_changed = is_distinct_from(status, "status") | is_distinct_from(
        ts_completed, "ts_completed"
    )
    return requests.withColumns(
        {"status": status, "ts_completed": ts_completed, "changed": has_changed}
    )


def submit_requests(
    table: StoredTable, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Append each ``process_name, dates`` row with a new id and Requested status, and return the new requests."""
    new_requests = with_sequential_ids(requests, table.read()).select(
        "id",
        *requests.columns,
        lit(REQUESTED).alias("status"),
        timestamp_lit(run_time).alias("ts_requested"),
    )
    if not new_requests.isEmpty():
        dates_json = to_json(struct(col("dates").cast("array<string>").alias("dates")))
        table.append(
            new_requests.select(
                "id",
                "process_name",
                "status",
                dates_json.alias("additional_info"),
                "ts_requested",
            )
        )
    return new_requests


def ingest_new_requests(table: StoredTable, source: DataFrame) -> None:
    """Append the source requests whose ids are not yet in the table, leaving existing rows unchanged.

    Logs a warning if the source reuses an existing id for a different request, since that request is never processed.
    """
    if not table.exists():
        return
    content_hash = xxhash64("process_name", "additional_info")
    stored = table.read().select("id", content_hash.alias("stored_content"))
    with temporary_steps(table.spark):
        changes = materialize(
            source.join(stored.hint("merge"), "id", "left").where(
                is_distinct_from("stored_content", content_hash)
            )
        )
        change_count, conflict_count = changes.agg(
            count("*"), count("stored_content")
        ).first()
        if conflict_count:
            logger.warning(
                "%d requests in the source have the ids of other requests in %s.",
                conflict_count,
                table.path,
            )
        if change_count > conflict_count:
            table.append(changes.where(isnull("stored_content")).drop("stored_content"))


def update_request_statuses(
    table: StoredTable, verdicts: DataFrame, batch: Batch | None = None
) -> None:
    """Update ``status`` and ``ts_completed`` for the changed requests, preserving all other rows and columns.

    ``verdicts`` has one row per request. It is read twice, so it should be materialized.
    """
    columns = ("status", "ts_completed")
    updates = verdicts.where("changed")

    def apply_updates(requests: DataFrame) -> DataFrame:
        joined = requests.join(
            updates.select("id", struct(*columns).alias("verdict")), "id", "left"
        )
        merged_values = coalesce("verdict", struct(*columns))
        return joined.withColumns(
            {name: merged_values[name] for name in columns}
        ).select(*requests.columns)

    if batch or not table.exists() or not updates.isEmpty():
        table.amend(updates.select("id", "ts_requested"), apply_updates, batch)
