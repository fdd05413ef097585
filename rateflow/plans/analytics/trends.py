"""Rolling statistics, exponential smoothing and maximum drawdown for each rate series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from rateflow.functions.change import diff, percent_change, rounded_percent
from rateflow.functions.columns import is_distinct_from, or_default
from rateflow.operators.series import series_window, day_range_window, with_previous
from rateflow.plans.history.current import SERIES, SERIES_DAY

# Maximum growth factor of the smoothing weights within one date segment, well below the overflow limit of a double.
_MAX_WEIGHT_GROWTH = 1e100


def compute_rolling_statistics(
    daily_rates: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the min, max and mean rate and the standard deviation of daily changes over trailing calendar days."""
    window = day_range_window(SERIES, 1 - window_days, 0)
    return (
        with_previous(daily_rates, SERIES, ["rate"])
        .withColumns(
            {
                "level": col("rate").cast("double"),
                "change": percent_change("prev.rate", "rate"),
            }
        )
        .select(
            *SERIES_DAY,
            "rate",
            count("*").over(window).cast("int").alias("window_days"),
            F.min("rate").over(window).alias("min_rate"),
            F.max("rate").over(window).alias("max_rate"),
            avg("level").over(window).alias("mean_rate"),
            stddev_samp("change").over(window).alias("volatility"),
        )
    )


def apply_exponential_smoothing(
    daily_rates: DataFrame, decay: float = 0.9
) -> DataFrame:
    """Exponentially smooth each series, discounting past values by ``decay`` per calendar day, including gaps.

    The recurrence expands to a sum of ``share * rate * decay ** age`` over all days up to the current one. This
    becomes a running sum once the terms are scaled to a common anchor day. The scale factor would overflow over
    decades, so each multi-year segment has its own anchor, and the totals of all prior segments are added back.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie strictly between 0 and 1.")
    segment_days = max(1, int(math.log(_MAX_WEIGHT_GROWTH) / -math.log(decay)))
    day = col("day")
    anchor = col("anchor")
    level = col("level")
    total = col("total")
    window = series_window(SERIES)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    segment_window = series_window([*SERIES, "anchor"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    smoothing_factor = or_default(1 - F.pow(decay, day - lag(day).over(window)), 1.0)
    is_segment_end = is_distinct_from(lead(anchor).over(window), anchor)
    prior_segments = collect_list(
        when(col("ends_stretch"), struct(anchor, total))
    ).over(window.rowsBetween(Window.unboundedPreceding, -1))
    smoothed_rate = aggregate(
        "earlier",
        total * F.pow(decay, day - anchor),
        lambda acc, segment: acc
        + segment["total"] * F.pow(decay, day - segment["anchor"]),
    )
    # Clamp to the running min and max so rounding errors cannot push the result outside the observed range.
    bounds = {
        "low": F.min(level).over(running_window),
        "high": F.max(level).over(running_window),
    }
    return (
        daily_rates.withColumns(
            {"day": unix_date("date_val"), "level": col("rate").cast("double")}
        )
        .withColumn("anchor", day - pmod(day, lit(segment_days)))
        .withColumns(
            {"share": smoothing_factor, "ends_stretch": is_segment_end, **bounds}
        )
        .withColumn(
            "total",
            F.sum(col("share") * level * F.pow(decay, anchor - day)).over(
                segment_window
            ),
        )
        .withColumn("earlier", prior_segments)
        .select(
            *SERIES_DAY,
            "rate",
            least(greatest(smoothed_rate, "low"), "high").alias("smoothed_rate"),
        )
    )


def compute_max_drawdown(daily_rates: DataFrame) -> DataFrame:
    """Compute the maximum drawdown and its recovery date per series, breaking ties by earliest date."""
    # Negate the day so that max() over a struct breaks ties in favor of the earliest date.
    tiebreaker = (-unix_date("date_val")).alias("earliness")
    peak = F.max(struct("rate", tiebreaker, "date_val")).over(
        series_window(SERIES).rowsBetween(Window.unboundedPreceding, 0)
    )
    drawdown = struct(
        rounded_percent(diff("peak.rate", "rate"), "peak.rate", digits=4).alias(
            "drawdown_pct"
        ),
        tiebreaker,
        col("peak.date_val").alias("peak_date"),
        col("peak.rate").alias("peak_rate"),
        col("date_val").alias("trough_date"),
        col("rate").alias("trough_rate"),
    )
    output_columns = (
        "peak_date",
        "peak_rate",
        "trough_date",
        "trough_rate",
        "drawdown_pct",
    )
    is_recovered = (col("date_val") > col("worst.trough_date")) & (
        col("rate") >= col("worst.peak_rate")
    )
    return (
        daily_rates.withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy(*SERIES)))
        .where(is_recovered | (col("date_val") == col("worst.trough_date")))
        .groupBy(
            *SERIES, *(col(f"worst.{name}").alias(name) for name in output_columns)
        )
        .agg(F.min(when(is_recovered, col("date_val"))).alias("recovery_date"))
    )
