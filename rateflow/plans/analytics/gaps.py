"""Gap detection and forward filling for rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    struct,
)

from rateflow.functions.dates import date_sequence, week_start
from rateflow.operators.series import series_window
from rateflow.plans.history.current import SERIES


def forward_fill(daily_df: DataFrame) -> DataFrame:
    """Forward-fill rates to cover every calendar day from the first to the last valid day of each series."""
    fill_end_date = date_sub(lead("date_val").over(series_window(SERIES)), 1)
    return (
        daily_df.select(
            *SERIES,
            "rate",
            col("date_val").alias("source_date"),
            fill_end_date.alias("until"),
        )
        .withColumn(
            "date_val",
            explode(date_sequence("source_date", coalesce("until", "source_date"))),
        )
        .select(
            *SERIES,
            "date_val",
            "rate",
            "source_date",
            datediff("date_val", "source_date").alias("days_old"),
        )
    )


def find_gap_ranges(daily_df: DataFrame) -> DataFrame:
    """Return one row per gap between valid days, with the number of full Monday-to-Sunday weeks it spans."""
    weeks_apart = (
        datediff(week_start("next.date_val"), week_start("date_val")) / 7
    ).cast("int")
    return (
        daily_df.withColumn(
            "next", lead(struct("date_val", "rate")).over(series_window(SERIES))
        )
        .select(
            *SERIES,
            date_add("date_val", 1).alias("gap_start"),
            date_sub("next.date_val", 1).alias("gap_end"),
            (datediff("next.date_val", "date_val") - 1).alias("missing_days"),
            greatest(weeks_apart - 1, lit(0)).alias("whole_weeks"),
            col("rate").alias("rate_before"),
            col("next.rate").alias("rate_after"),
        )
        .where(col("missing_days") > 0)
    )
