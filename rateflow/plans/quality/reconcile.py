"""Reconciliation between pipeline stages: requests to ledger, ledger to raw table, and raw table to wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    struct,
    when,
)

from rateflow.functions.columns import is_distinct_from
from rateflow.functions.documents import parse_quotes
from rateflow.operators.merge import union_all
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract.requests import (
    COMPLETED,
    PROCESS_DATE,
    explode_request_dates,
    with_parsed_dates,
)
from rateflow.plans.landing.load import to_raw_schema
from rateflow.plans.landing.payloads import (
    FEED_DATE,
    get_latest_payloads,
    filter_usable_payloads,
)
from rateflow.plans.models.staging import non_null_rates, pair_is_in
from rateflow.sources.schemas import DECLARED_PAIRS


def reconcile_requests_with_ledger(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the count and range of dates that don't match the ledger, per request and finding type.

    ``completed_too_early``: the request is Completed, but the date has no Completed ledger row for that process.
    ``unlisted_date``: a ledger row references the request with a date that the request doesn't list.
    ``unknown_request``: ledger rows reference a request that doesn't exist. Unparseable requests are skipped.
    """
    requests = with_parsed_dates(requests)
    ledger = ledger.withColumnsRenamed(
        {"request_id": "id", "extract_date": "rate_date"}
    )
    is_completed = col("status") == COMPLETED
    completed_dates = ledger.where(is_completed).select(*PROCESS_DATE).distinct()
    missing_dates = skew_aware_lookup(
        explode_request_dates(requests.where(is_completed)),
        completed_dates,
        PROCESS_DATE,
        "left_anti",
    )
    is_unlisted = ~array_contains("dates", col("rate_date"))
    unrequested_dates = (
        ledger.select("id", "rate_date")
        .distinct()
        .join(requests.select("id", "dates", lit(True).alias("exists")), "id", "left")
        .withColumn(
            "finding",
            when(isnull("exists"), "unknown_request").when(
                is_unlisted, "unlisted_date"
            ),
        )
        .where(isnotnull("finding"))
    )
    return (
        union_all(
            [
                missing_dates.withColumn("finding", lit("completed_too_early")),
                unrequested_dates,
            ]
        )
        .groupBy(col("id").alias("request_id"), "finding")
        .agg(
            count("*").alias("dates"),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
        )
    )


def reconcile_ledger_with_raw(
    ledger: DataFrame, raw: DataFrame, landing_files: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return dates that are completed but not loaded (``awaiting_load`` or ``lost``), or loaded but not completed."""
    completed = (
        ledger.where(col("status") == COMPLETED)
        .select("process_name", col("extract_date").alias("date_val"))
        .distinct()
        .join(feeds, "process_name")
    )
    stages = {
        "completed": completed,
        "loaded": filter_usable_payloads(raw),
        "landed": filter_usable_payloads(to_raw_schema(landing_files)),
    }
    stage_keys = (
        df.select(*FEED_DATE, lit(name).alias("stage")) for name, df in stages.items()
    )
    finding = (
        when(col("loaded"), "not_in_ledger")
        .when(col("landed"), "awaiting_load")
        .otherwise("lost")
    )
    return (
        union_all(stage_keys)
        .groupBy(*FEED_DATE)
        .agg(*(bool_or(col("stage") == name).alias(name) for name in stages))
        .where(col("completed") != col("loaded"))
        .join(feeds.select("feed_id"), "feed_id")
        .withColumn("finding", finding)
    )


def reconcile_raw_with_wide(raw: DataFrame, wide: DataFrame) -> DataFrame:
    """Return rates of declared pairs that differ between a wide row and the latest payload for its feed and date.

    Wide rows are reduced to their non-null rates before the join, and only mismatches are exploded. The left join
    prevents Spark from broadcasting the wide table. Rows without a payload produce no findings.
    """
    quotes = coalesce(parse_quotes("data"), create_map())
    payloads = get_latest_payloads(raw).select(*FEED_DATE, quotes.alias("quotes"))
    wide_rates = wide.select(
        "id",
        *FEED_DATE,
        map_from_entries(non_null_rates(DECLARED_PAIRS)).alias("cells"),
    )
    zipped_rates = map_zip_with(
        "quotes",
        "cells",
        lambda _, raw_rate, wide_rate: struct(
            raw_rate.alias("raw_rate"), wide_rate.alias("wide_rate")
        ),
    )
    mismatches = map_filter(
        zipped_rates,
        lambda _, rates: is_distinct_from(rates["raw_rate"], rates["wide_rate"]),
    )
    finding = (
        when(isnull("wide_rate"), "only_raw")
        .when(isnull("raw_rate"), "only_wide")
        .otherwise("different")
    )
    return (
        skew_aware_lookup(wide_rates, payloads, FEED_DATE)
        .select("id", *FEED_DATE, explode(mismatches).alias("pair", "rates"))
        .where(pair_is_in(DECLARED_PAIRS))
        .select("id", *FEED_DATE, "pair", "rates.*")
        .withColumn("finding", finding)
    )
