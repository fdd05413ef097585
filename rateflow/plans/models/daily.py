"""Daily model: percent change from the previous calendar day. Rates are never compared across date gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from rateflow.functions.change import rounded_percent_change
from rateflow.operators.series import filter_consecutive
from rateflow.operators.skew import join_many_to_many


def day_over_day(wide: DataFrame, rate_col: str = "usdmxn") -> DataFrame:
    """Compute the day-over-day percent change for one rate column of the wide table.

    The wide table's keys are tested but not enforced, and this model does not deduplicate: if a feed has
    duplicate dates, each duplicate produces its own output rows.
    """
    prev_rate_col = f"prev_{rate_col}"
    prev_day = wide.select(
        "feed_id",
        col("date_val").alias("prev_date"),
        date_add("date_val", 1).alias("date_val"),
        col(rate_col).alias(prev_rate_col),
    )
    change = rounded_percent_change(prev_rate_col, rate_col).alias("prc_change")
    joined = join_many_to_many(
        wide.select("feed_id", "date_val", rate_col), prev_day, ["feed_id", "date_val"]
    )
    return joined.select(
        "feed_id", "prev_date", "date_val", prev_rate_col, rate_col, change
    )


def day_over_day_by_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the day-over-day percent change in ``rate`` for each series. Expects one row per series and date."""
    return filter_consecutive(series, keys, ["date_val", "rate"]).select(
        *keys,
        col("prev.date_val").alias("prev_date"),
        "date_val",
        col("prev.rate").alias("prev_rate"),
        "rate",
        rounded_percent_change("prev.rate", "rate").alias("prc_change"),
    )
