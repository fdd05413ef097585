"""Approximate quantiles and distinct counts using mergeable sketches whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    xxhash64,
)

from rateflow.functions.change import percent_change
from rateflow.functions.dates import month_start, whole_seconds_between
from rateflow.operators.series import filter_consecutive
from rateflow.plans.history.current import SERIES

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
HLL_BITS = 14


def _approx_quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def change_quantiles(daily_df: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily percent changes for each pair, across all feeds."""
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        filter_consecutive(daily_df, SERIES, ["rate"])
        .select("pair", percent_change("prev.rate", "rate").alias("change"))
        .groupBy("pair")
        .agg(count("*").alias("changes"), *_approx_quantiles(col("change"), quantiles))
    )


def delay_quantiles(history_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Estimate quote delay quantiles per provider and month, in seconds since the start of the rate date."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    delay = whole_seconds_between(col("date_val").cast("timestamp_ntz"), "updated_at")
    return (
        history_df.select(
            "quote_id",
            "feed_id",
            month_start("date_val").alias("month_start"),
            delay.alias("delay"),
        )
        .distinct()
        .join(feeds_df.select("feed_id", "provider"), "feed_id")
        .groupBy("provider", "month_start")
        .agg(
            count("*").alias("quotes"),
            F.max("delay").alias("max_seconds"),
            *_approx_quantiles(col("delay"), quantiles),
        )
    )


def coverage_estimates(history_df: DataFrame) -> DataFrame:
    """Estimate distinct feeds and feed-days for each pair by month, by year and over ``all`` time.

    The history is scanned once to build monthly sketches. Longer periods merge the feed sketches and sum the
    feed-day counts, since feed-days are disjoint across months.
    """
    month = col("month").cast("string")
    periods = array(
        substring_index(month, "-", 2), substring_index(month, "-", 1), lit("all")
    )
    feed_days_sketch = hll_sketch_agg(xxhash64("feed_id", "date_val"), HLL_BITS)
    return (
        history_df.where(col("rate") > 0)
        .groupBy("pair", month_start("date_val").alias("month"))
        .agg(
            F.min("date_val").alias("first_date"),
            F.max("date_val").alias("last_date"),
            hll_sketch_agg("feed_id", HLL_BITS).alias("feeds"),
            hll_sketch_estimate(feed_days_sketch).alias("feed_days"),
        )
        .withColumn("period", explode(periods))
        .groupBy("pair", "period")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            hll_sketch_estimate(hll_union_agg("feeds")).alias("feeds"),
            F.sum("feed_days").alias("feed_days"),
        )
    )
