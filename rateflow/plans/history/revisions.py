"""Rate revision history and the impact of restatements on published reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    struct,
    when,
)

from rateflow.functions.change import diff
from rateflow.functions.columns import is_distinct_from
from rateflow.functions.dates import timestamp_lit, week_start, whole_seconds_between
from rateflow.operators.ordered import OrderedGroups
from rateflow.operators.skew import aggregate_in_groups
from rateflow.plans.history.current import SERIES, SERIES_DAY, QUOTE_ORDER
from rateflow.plans.models.incremental import INITIAL_HIGH_WATER_MARK


def _latest_quote(condition: Column | None = None) -> Column:
    quote = struct(*QUOTE_ORDER, "rate")
    return F.max(quote if condition is None else when(condition, quote))


def build_rate_versions(log: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each daily rate, with their validity interval and change from the previous one.

    Consecutive quotes with the same rate share a version. The first version's change is measured from zero.
    """
    is_first = col("before").isNull()
    version_starts = (
        OrderedGroups.of(log, SERIES_DAY, QUOTE_ORDER, DataFrame.distinct)
        .previous("before", "rate")
        .where(is_first | is_distinct_from("rate", "before.rate"))
        .sum_before("earlier_versions", lit(1))
        .following("successor", "updated_at")
    )
    return version_starts.rows().select(
        *SERIES_DAY,
        (col("earlier_versions") + 1).cast("int").alias("version"),
        "rate",
        col("updated_at").alias("valid_from"),
        col("successor.updated_at").alias("valid_to"),
        when(is_first, diff("rate"))
        .otherwise(diff("rate", "before.rate"))
        .alias("diff"),
    )


def get_rates_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest rates known strictly before ``as_of``, alongside the current rates."""
    return (
        log.groupBy(*SERIES_DAY)
        .agg(
            _latest_quote(col("updated_at") < timestamp_lit(as_of)).alias("known"),
            _latest_quote().alias("latest"),
        )
        .where(col("known").isNotNull())
        .select(
            *SERIES_DAY,
            col("known.rate").alias("known_rate"),
            col("known.updated_at").alias("known_since"),
            col("latest.rate").alias("current_rate"),
            is_distinct_from("known.rate", "latest.rate").alias("restated"),
        )
    )


def find_late_arrivals(log: DataFrame) -> DataFrame:
    """Return the rows whose ``updated_at`` was earlier than their feed's high-water mark on arrival."""
    arrivals = log.select("quote_id", *SERIES_DAY, "updated_at")
    return (
        OrderedGroups.of(arrivals, ["feed_id"], ["quote_id"], DataFrame.distinct)
        .greatest_before("watermark", "updated_at")
        .rows()
        .withColumn(
            "watermark", coalesce("watermark", timestamp_lit(INITIAL_HIGH_WATER_MARK))
        )
        .where(col("updated_at") < col("watermark"))
        .withColumn("seconds_late", whole_seconds_between("updated_at", "watermark"))
    )


def find_restated_weeks(log: DataFrame) -> DataFrame:
    """Return the weeks whose closing or maximum rate differs from the value known at the end of the week."""
    return aggregate_in_groups(log, SERIES, _changed_weeks)


def _changed_weeks(log: DataFrame) -> DataFrame:
    is_late = col("updated_at") >= date_add(week_start("date_val"), 7).cast(
        "timestamp_ntz"
    )

    def get_closing_rate(snapshot: str) -> Column:
        daily_rate = when(
            col(snapshot).isNotNull(),
            struct("date_val", col(f"{snapshot}.rate").alias("rate")),
        )
        return F.max(daily_rate)["rate"].alias(f"{snapshot}_last_val")

    snapshots = ("reported", "final")
    return (
        log.groupBy(*SERIES_DAY)
        .agg(
            _latest_quote(~is_late).alias("reported"),
            _latest_quote().alias("final"),
            count_distinct(when(is_late, col("quote_id"))).alias("late_rows"),
        )
        .groupBy(*SERIES, week_start("date_val").alias("first_week_day"))
        .agg(
            *map(get_closing_rate, snapshots),
            *(
                F.max(f"{snapshot}.rate").alias(f"{snapshot}_max_val")
                for snapshot in snapshots
            ),
            F.sum("late_rows").alias("late_rows"),
            count("reported").alias("reported_days"),
        )
        .where(col("reported_days") > 0)
        .where(
            is_distinct_from("reported_last_val", "final_last_val")
            | is_distinct_from("reported_max_val", "final_max_val")
        )
        .drop("reported_days")
    )
