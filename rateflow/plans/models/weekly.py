"""Weekly model: week-over-week comparison of the last, maximum and average rate. Weeks start on Monday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from rateflow.functions.change import (
    diff,
    mean_rate,
    percent_diff,
    rounded_percent,
    slope,
)
from rateflow.functions.dates import period_label, week_start
from rateflow.operators.series import filter_consecutive
from rateflow.operators.skew import skew_aware_lookup
from rateflow.sources.workspace import materialize

FEED_KEY = ("feed_id",)
WEEK = "first_week_day"
MEASURES = ("last_val", "max_val", "avg_val")
CLOSING_VALUES = (
    "curr_last_val",
    "prev_last_val",
    "diff_last_val",
    "percentage_diff_last_val",
)


def weekly_totals(
    df: DataFrame, keys: Sequence[str] = FEED_KEY, rate_col: str = "usdmxn"
) -> DataFrame:
    """Compute partial aggregates per key and week, which ``add_up_weeks`` can merge with later ones.

    ``closing`` holds the row with the latest date. Ties are broken by latest ``updated_at``, then highest rate.
    """
    partial_aggs = df.where(col("date_val").isNotNull()).select(
        *keys,
        week_start("date_val").alias(WEEK),
        struct("date_val", "updated_at", col(rate_col).alias("rate")).alias("closing"),
        col(rate_col).alias("max_val"),
        col(rate_col).alias("rate_sum"),
        isnotnull(rate_col).cast("bigint").alias("rate_count"),
        col("updated_at").alias("last_updated_run"),
    )
    return add_up_weeks(partial_aggs, keys)


def add_up_weeks(totals: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Merge partial aggregates into one row per key and week."""
    return totals.groupBy(*keys, WEEK).agg(
        *(
            F.max(name).alias(name)
            for name in ("closing", "max_val", "last_updated_run")
        ),
        *(F.sum(name).alias(name) for name in ("rate_sum", "rate_count")),
    )


def weekly_values(totals: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Return each week's last, maximum and average rate. The last rate may be null; the other two ignore nulls."""
    average = mean_rate("rate_sum", "rate_count").alias("avg_val")
    return totals.select(
        *keys,
        WEEK,
        col("closing.rate").alias("last_val"),
        "max_val",
        average,
        "last_updated_run",
    )


def compare_weeks(totals: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Compare consecutive calendar weeks, omitting weeks after a gap. Differences are previous minus current."""

    def build_comparison_columns(measure: str) -> list[Column]:
        current = col(measure)
        previous = col(f"prev.{measure}")
        return [
            current.alias(f"curr_{measure}"),
            previous.alias(f"prev_{measure}"),
            diff(previous, current).alias(f"diff_{measure}"),
            percent_diff(previous, current).alias(f"percentage_diff_{measure}"),
        ]

    return filter_consecutive(
        weekly_values(totals, keys), keys, [WEEK, *MEASURES], day=WEEK, step=7
    ).select(
        *keys,
        period_label(f"prev.{WEEK}", WEEK).alias("week_comparison_text"),
        col(f"prev.{WEEK}").alias(f"prev_{WEEK}"),
        col(WEEK).alias(f"curr_{WEEK}"),
        *(
            column
            for measure in MEASURES
            for column in build_comparison_columns(measure)
        ),
        slope("prev.last_val", "last_val").alias("slope"),
        "last_updated_run",
    )


def week_over_week(
    df: DataFrame, keys: Sequence[str] = FEED_KEY, rate_col: str = "usdmxn"
) -> DataFrame:
    """Build the weekly model from daily rows with ``date_val``, ``updated_at`` and a rate column."""
    return compare_weeks(weekly_totals(df, keys, rate_col), keys)


def weekly_fact(model: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Build the weekly fact model for dashboards, rounding each measure from its exact value to two decimals.

    ``slope`` is based on the unrounded values, so it can show a direction when the difference rounds to 0.00.
    """

    def build_rounded_columns(measure: str) -> list[Column]:
        value_cols = [f"{prefix}_{measure}" for prefix in ("curr", "prev", "diff")]
        return [
            *(
                F.round(name, 2).cast("decimal(38,2)").alias(name)
                for name in value_cols
            ),
            rounded_percent(f"diff_{measure}", f"prev_{measure}").alias(
                f"percentage_diff_{measure}"
            ),
        ]

    measures = (
        column for measure in MEASURES for column in build_rounded_columns(measure)
    )
    return model.select(
        *keys,
        "week_comparison_text",
        f"prev_{WEEK}",
        f"curr_{WEEK}",
        *measures,
        "slope",
    )


def with_week_close(wide: DataFrame, rate_col: str = "usdmxn") -> DataFrame:
    """Add the feed's weekly closing rate, and the difference from it, to each row with a non-null date.

    Uses an aggregation and join instead of a window function because the row count per week is unbounded.
    Materializing the closing rates lets Spark use their actual size to decide whether to broadcast them.
    """
    closes = weekly_totals(wide, FEED_KEY, rate_col).select(
        *FEED_KEY, WEEK, col("closing.rate").alias("last_weekly_value")
    )
    daily_rates = wide.where(col("date_val").isNotNull()).select(
        "id", *FEED_KEY, "date_val", rate_col, week_start("date_val").alias(WEEK)
    )
    return skew_aware_lookup(
        daily_rates, materialize(closes), [*FEED_KEY, WEEK]
    ).select(
        *daily_rates.columns,
        "last_weekly_value",
        diff(rate_col, "last_weekly_value").alias("diff_to_last"),
    )
