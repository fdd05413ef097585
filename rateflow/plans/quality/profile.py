"""Data profiles that reveal schema drift and declining coverage before a check fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    map_filter,
    map_keys,
    size,
    split,
    struct,
    transform,
    when,
)

from rateflow.functions.columns import is_distinct_from
from rateflow.functions.documents import parse_json_fields, parse_quotes, variant_date
from rateflow.plans.landing.payloads import FEED_DATE, filter_usable_payloads
from rateflow.plans.models.staging import get_rate_pairs, to_long, with_known_pair_flag


def detect_payload_drift(raw: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Return the payload count, feed count and date range for each finding type and affected key.

    Finding types are ``unknown_pair``, ``bad_value`` (not a positive number), ``no_quotes`` and ``wrong_date``.
    """

    def build_finding(name: str, subject: Column) -> Column:
        return struct(lit(name).alias("finding"), subject.alias("subject"))

    def get_pairs(quotes: Column) -> Column:
        return coalesce(map_keys(quotes), array())

    payloads = (
        filter_usable_payloads(raw)
        .distinct()
        .select(
            *FEED_DATE,
            parse_quotes("data", "double").alias("quotes"),
            variant_date(parse_json_fields("data", "date")["date"]).alias(
                "stated_date"
            ),
        )
    )
    quoted_pairs = get_pairs(col("quotes"))
    invalid_rate_pairs = get_pairs(
        map_filter("quotes", lambda _, rate: rate.isNull() | (rate <= 0))
    )
    # Flag every quoted pair as unknown for now; known pairs are filtered out after aggregation.
    candidates = concat(
        transform(quoted_pairs, lambda pair: build_finding("unknown_pair", pair)),
        transform(invalid_rate_pairs, lambda pair: build_finding("bad_value", pair)),
        array_compact(
            array(
                when(
                    size(quoted_pairs) == 0, build_finding("no_quotes", lit("quotes"))
                ),
                when(
                    is_distinct_from("stated_date", "date_val"),
                    build_finding("wrong_date", lit("date")),
                ),
            )
        ),
    )
    feed_stats = (
        payloads.select(*FEED_DATE, inline(candidates))
        .groupBy("finding", "subject", "feed_id")
        .agg(
            count("*").alias("files"),
            F.min("date_val").alias("first_date"),
            F.max("date_val").alias("last_date"),
        )
    )
    totals = feed_stats.groupBy("finding", "subject").agg(
        F.sum("files").alias("files"),
        count("*").alias("feeds"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    flagged = with_known_pair_flag(
        totals.withColumn("pair", col("subject")), currency_pairs
    )
    return flagged.where((col("finding") != "unknown_pair") | ~col("known")).select(
        *totals.columns
    )


def subscription_coverage(feeds: DataFrame, wide: DataFrame) -> DataFrame:
    """Count dated rows without a valid rate and compute the lag in days for each feed and subscribed pair."""
    pairs = get_rate_pairs(wide)
    dated_rows = wide.where(col("date_val").isNotNull())
    is_positive = col("rate") > 0
    feed_stats = dated_rows.groupBy("feed_id").agg(
        count("*").alias("feed_rows"), F.max("date_val").alias("last_day")
    )
    pair_stats = (
        to_long(dated_rows, pairs)
        .groupBy("feed_id", "pair")
        .agg(
            count("*").alias("filled_rows"),
            count_if(~is_positive).alias("nonpositive_rows"),
            F.min(when(is_positive, col("rate"))).alias("min_rate"),
            F.max(when(is_positive, col("rate"))).alias("max_rate"),
            F.max(when(is_positive, col("date_val"))).alias("last_quoted"),
        )
    )
    subscribed_pairs = array_intersect("pairs", split(lit(" ".join(pairs)), " "))
    return (
        feeds.join(feed_stats, "feed_id", "left")
        .select(
            "feed_id", explode(subscribed_pairs).alias("pair"), "feed_rows", "last_day"
        )
        .join(pair_stats.hint("merge"), ["feed_id", "pair"], "left")
        .fillna(0, ["feed_rows", "filled_rows", "nonpositive_rows"])
        .select(
            "feed_id",
            "pair",
            "feed_rows",
            (col("feed_rows") - col("filled_rows")).alias("null_rows"),
            "nonpositive_rows",
            "min_rate",
            "max_rate",
            "last_quoted",
            datediff("last_day", "last_quoted").alias("days_behind"),
        )
    )
