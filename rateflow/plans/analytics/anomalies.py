"""Anomaly detection for rate series: spikes, large daily moves and stale rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    shiftright,
    size,
    sort_array,
)

from rateflow.functions.change import (
    change_over_threshold,
    percent_change,
    rounded_percent_change,
)
from rateflow.operators.series import filter_consecutive, day_range_window, with_run_id
from rateflow.plans.history.current import SERIES, SERIES_DAY


def detect_spikes(
    daily_df: DataFrame,
    threshold_pct: int = 10,
    lookback_days: int = 7,
    min_days: int = 3,
) -> DataFrame:
    """Return days more than ``threshold_pct`` from the trailing median, requiring ``min_days`` prior observations."""
    trailing_rates = collect_list("rate").over(
        day_range_window(SERIES, -lookback_days, -1)
    )
    baseline_days = size("earlier")
    median = get("earlier", shiftright(baseline_days - 1, 1))
    return (
        daily_df.withColumn("earlier", sort_array(trailing_rates))
        .where(baseline_days >= min_days)
        .select(
            *SERIES_DAY,
            "rate",
            median.alias("baseline"),
            baseline_days.alias("baseline_days"),
        )
        .where(change_over_threshold("baseline", "rate", threshold_pct) > 0)
        .withColumn("deviation_pct", percent_change("baseline", "rate"))
    )


def detect_large_daily_moves(daily_df: DataFrame, threshold_pct: int = 2) -> DataFrame:
    """Return days whose rate changed by at least ``threshold_pct`` from the previous calendar day."""
    return (
        filter_consecutive(daily_df, SERIES, ["rate"])
        .select(*SERIES_DAY, col("prev.rate").alias("prev_rate"), "rate")
        .where(change_over_threshold("prev_rate", "rate", threshold_pct) >= 0)
        .withColumn("prc_change", rounded_percent_change("prev_rate", "rate"))
    )


def detect_constant_rate_runs(daily_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days at a constant rate. ``usual`` flags a rate seen on most days, such as a peg."""
    days_at_rate = F.sum("run_days").over(Window.partitionBy(*SERIES, "rate"))
    total_days = F.sum("run_days").over(Window.partitionBy(*SERIES))
    return (
        with_run_id(daily_df, SERIES, "rate")
        .groupBy(*SERIES, "rate", "run")
        .agg(
            F.min("date_val").alias("run_start"),
            F.max("date_val").alias("run_end"),
            count("*").cast("int").alias("run_days"),
        )
        .select(
            *SERIES,
            "run_start",
            "run_end",
            "run_days",
            "rate",
            (2 * days_at_rate > total_days).alias("usual"),
        )
        .where(col("run_days") >= min_days)
    )
