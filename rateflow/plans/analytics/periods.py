"""Weekly, monthly, quarterly and yearly aggregations of rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from rateflow.functions.change import (
    mean_rate,
    percent_change,
    rounded_percent_change,
    slope,
)
from rateflow.functions.dates import month_start, week_start
from rateflow.operators.series import filter_consecutive, with_run_id
from rateflow.plans.history.current import SERIES
from rateflow.plans.models.weekly import WEEK

GRAINS = ("week", "month", "quarter", "year")


def summarise_periods(daily_df: DataFrame) -> DataFrame:
    """Compute OHLC and average rates per series and period, plus the change from the immediately preceding period.

    Days are pre-aggregated into buckets that never cross a week or month boundary, then rolled up to each grain.
    """
    bucket_start = greatest(week_start("date_val"), month_start("date_val"))
    buckets_df = daily_df.groupBy(*SERIES, bucket_start.alias("piece")).agg(
        count("*").alias("days"),
        min_by("rate", "date_val").alias("open_rate"),
        max_by("rate", "date_val").alias("close_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.sum("rate").alias("rate_sum"),
    )
    periods = (
        struct(
            lit(grain).alias("grain"),
            trunc("piece", grain).alias("period_start"),
            trunc(date_sub(trunc("piece", grain), 1), grain).alias("period_before"),
        )
        for grain in GRAINS
    )
    window = Window.partitionBy(*SERIES, "grain").orderBy("period_start")
    is_consecutive = lag("period_start").over(window) == col("period_before")
    return (
        buckets_df.select("*", inline(array(*periods)))
        .groupBy(*SERIES, "grain", "period_start", "period_before")
        .agg(
            F.sum("days").cast("int").alias("days"),
            min_by("open_rate", "piece").alias("open_rate"),
            max_by("close_rate", "piece").alias("close_rate"),
            F.min("min_rate").alias("min_rate"),
            F.max("max_rate").alias("max_rate"),
            mean_rate(F.sum("rate_sum"), F.sum("days")).alias("avg_rate"),
        )
        .withColumn("prev_close", when(is_consecutive, lag("close_rate").over(window)))
        .withColumn("prc_change", percent_change("prev_close", "close_rate"))
        .drop("period_before", "prev_close")
    )


def compute_weekly_closes(daily_df: DataFrame) -> DataFrame:
    """Return ``close_rate`` and ``prev_close`` per series and week, where the previous week also has a close."""
    grouped_by_week = daily_df.groupBy(*SERIES, week_start("date_val").alias(WEEK))
    closes_df = grouped_by_week.agg(max_by("rate", "date_val").alias("close_rate"))
    return filter_consecutive(
        closes_df, SERIES, ["close_rate"], day=WEEK, step=7
    ).select(*SERIES, WEEK, col("prev.close_rate").alias("prev_close"), "close_rate")


def find_top_movers(daily_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` pairs per feed and week by absolute percent change in close, breaking ties by name."""
    rank_window = Window.partitionBy("feed_id", WEEK).orderBy(
        F.abs("prc_change").desc(), "pair"
    )
    return (
        compute_weekly_closes(daily_df)
        .withColumn("prc_change", rounded_percent_change("prev_close", "close_rate"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "feed_id",
            WEEK,
            "position",
            "pair",
            "prev_close",
            "close_rate",
            "prc_change",
        )
    )


def find_weekly_streaks(daily_df: DataFrame) -> DataFrame:
    """Find runs of consecutive weeks with the same slope, reporting each run's preceding close and final close."""
    weekly_df = compute_weekly_closes(daily_df).withColumn(
        "slope", slope("prev_close", "close_rate")
    )
    return (
        with_run_id(weekly_df, SERIES, "slope", day=WEEK, step=7)
        .groupBy(*SERIES, "slope", "run")
        .agg(
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            count("*").cast("int").alias("weeks"),
            min_by("prev_close", WEEK).alias("start_rate"),
            max_by("close_rate", WEEK).alias("end_rate"),
        )
        .select(
            *SERIES,
            "first_week",
            "last_week",
            "slope",
            "weeks",
            "start_rate",
            "end_rate",
        )
    )
