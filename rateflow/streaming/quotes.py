"""Streaming jobs that consume exchange rate quotes."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    expr,
    isnotnull,
    lit,
    unix_date,
    when,
)

from rateflow.operators.keyed import max_row_per_key
from rateflow.operators.merge import filter_new_keys
from rateflow.operators.skew import estimate_row_count, repartition_by_keys
from rateflow.plans.analytics.anomalies import detect_large_daily_moves
from rateflow.plans.history.current import (
    SERIES,
    SERIES_DAY,
    QUOTE_ORDER,
    current_rates_table,
)
from rateflow.plans.models.staging import with_known_pair_flag
from rateflow.session import run_concurrently
from rateflow.sources import schemas
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import (
    Batch,
    include_previous_months,
    month_number,
    collect_distinct_months,
    empty_dataframe,
)
from rateflow.sources.workspace import materialize
from rateflow.streaming.runner import StreamJob

# Date spans for up to this many series take a few megabytes. Broadcasting them avoids shuffling unaffected series.
_MAX_BROADCAST_SERIES = 100_000
_SPAN = ("first_due", "last_due")


class QuoteIntake(StreamJob):
    """Drops duplicate quotes, however late they arrive, and routes invalid ones to a quarantine table."""

    name = "quote_intake"
    reads = ("rate_history",)

    def __init__(
        self, spark: SparkSession, target: str, currency_pairs: DataFrame
    ) -> None:
        super().__init__(spark, target)
        self._currency_pairs = currency_pairs
        empty_df = self._with_verdict(empty_dataframe(spark, schemas.HISTORY))
        # Duplicates are identical in every column, so they always fall in the same updated_at month partition.
        self.accepted = self.table("accepted", empty_df, "updated_at")
        self.quarantine = self.table("quarantine", empty_df, "updated_at")

    @classmethod
    def for_catalog(cls, catalog: Catalog, target: str) -> Self:
        return cls(catalog.spark, target, catalog["currency_pairs"])

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        deduplicated_df = filter_new_keys(
            batch_df, [self.accepted, self.quarantine], ["quote_id"], stored_once=True
        )
        validated_df = self._with_verdict(deduplicated_df.select(*batch_df.columns))
        new_quotes_df = materialize(
            validated_df.withColumn("is_ok", col("verdict") == "ok"), split_by="is_ok"
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                new_quotes_df.where("is_ok").drop("is_ok"), batch
            ),
            lambda: self.quarantine.append(
                new_quotes_df.where("NOT is_ok").drop("is_ok"), batch
            ),
        )

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        validation_status = (
            when(~col("known"), "unknown_pair")
            .when(col("rate").isNull(), "null_rate")
            .when(col("rate") <= 0, "nonpositive_rate")
            .otherwise("ok")
        )
        return with_known_pair_flag(df, self._currency_pairs).select(
            *df.columns, validation_status.alias("verdict")
        )


class LatestRates(StreamJob):
    """Maintains the latest positive rate for each series. A late row for an earlier date never overwrites it."""

    name = "latest_rates"
    reads = ("rate_history",)

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.board = self.folded(
            "board", empty_dataframe(spark, schemas.HISTORY), self._newest
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.board.add(batch_df.where(col("rate") > 0), batch)

    def result(self) -> DataFrame:
        return self.board.read()

    @staticmethod
    def _newest(quotes_df: DataFrame) -> DataFrame:
        rates_df = quotes_df.select(*SERIES_DAY, "rate", *QUOTE_ORDER)
        return max_row_per_key(rates_df, SERIES, ["date_val", *QUOTE_ORDER])


class DailyMoveAlerts(StreamJob):
    """Maintains an alert for each daily move of 2% or more, updating or deleting it when a rate is corrected."""

    name = "daily_move_alerts"
    reads = ("rate_history",)

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.rates = current_rates_table(spark, f"{self.folder}/current_rates")
        self.alerts = self.table(
            "alerts",
            detect_large_daily_moves(empty_dataframe(spark, schemas.HISTORY)),
            "date_val",
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        def filter_affected_rows(df: DataFrame, days_before: int = 0) -> DataFrame:
            """Filter to the date ranges and series spans, with a ``days_before`` lookback, and repartition by series."""
            filtered_df = df.where(self._in_stretches(date_ranges, days_before))
            estimated_rows = estimate_row_count(df)
            if can_broadcast:
                filtered_df = repartition_by_keys(
                    filtered_df.join(broadcast(series_spans_df), list(SERIES)),
                    SERIES,
                    estimated_rows,
                )
            else:
                filtered_df = repartition_by_keys(
                    filtered_df, SERIES, estimated_rows
                ).join(
                    repartition_by_keys(series_spans_df, SERIES, estimated_rows).hint(
                        "shuffle_hash"
                    ),
                    list(SERIES),
                )
            in_span = day.between(date_sub("first_due", days_before), col("last_due"))
            return filtered_df.where(in_span).select(*df.columns)

        # A changed rate affects the alerts for its own day and the next. Both the per-series and the per-month date
        # spans cover all those days, and grouping sets compute them in a single pass over the batch.
        day = col("date_val")
        next_day = date_add("date_val", 1)
        grouped = batch_df.withColumn("month", month_number(day)).groupingSets(
            [SERIES, ["month"]], *SERIES, "month"
        )
        spans_df = grouped.agg(
            F.min(day).alias("first_due"), F.max(next_day).alias("last_due")
        )
        _, spans_df = run_concurrently(
            self.spark,
            lambda: self.rates.add(batch_df, batch),
            lambda: materialize(spans_df, self.spark),
        )
        series_spans_df = self._spans_by(spans_df, *SERIES)
        month_spans_df = self._spans_by(spans_df, "month")
        months = collect_distinct_months(month_spans_df, *_SPAN)
        date_ranges = self._stretches(month_spans_df)
        can_broadcast = series_spans_df.count() <= _MAX_BROADCAST_SERIES
        # Each alert also needs the previous day's rate. Stored parts have one row per series and day, so there is no skew.
        rates_df = self.rates.combine(
            filter_affected_rows(
                self.rates.parts.read(include_previous_months(months)), days_before=1
            )
        )
        new_alerts_df = detect_large_daily_moves(rates_df.where(col("rate") > 0))
        changes_df = materialize(
            self._differences(
                filter_affected_rows(self.alerts.read(months)), new_alerts_df
            )
        )
        stale_keys_df = changes_df.where("NOT is_new").select(*SERIES_DAY)
        self.alerts.amend(
            stale_keys_df, lambda _: changes_df.where("is_new").drop("is_new"), batch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _spans_by(spans_df: DataFrame, *keys: str) -> DataFrame:
        """Select the date spans of the grouping set identified by ``keys``."""
        columns = [*keys, *_SPAN]
        return spans_df.select(columns).where(reduce(and_, map(isnotnull, columns)))

    @staticmethod
    def _stretches(month_spans_df: DataFrame) -> list[tuple[int, int]]:
        """Merge adjacent spans into inclusive ranges of epoch days. Only one row per month reaches the driver.

        One-day gaps are merged too: the gap day and the day before it are read anyway, so its alert is recomputed.
        """
        date_ranges = []
        for start, end in sorted(
            month_spans_df.select(*map(unix_date, _SPAN)).collect()
        ):
            if date_ranges and start - date_ranges[-1][1] <= 2:
                start, _ = date_ranges.pop()
            date_ranges.append((start, end))
        return date_ranges

    @staticmethod
    def _in_stretches(date_ranges: list[tuple[int, int]], days_before: int) -> Column:
        """Build a filter of literal date ranges so predicate pushdown can skip other days in date-sorted files."""
        predicate_template = (
            "date_val BETWEEN date_from_unix_date({}) AND date_from_unix_date({})"
        )
        return expr(
            " OR ".join(
                predicate_template.format(start - days_before, end)
                for start, end in date_ranges
            )
            or "false"
        )

    @staticmethod
    def _differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the symmetric difference of the alerts, with ``is_new`` marking rows from ``new_df``."""
        combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
            new_df.withColumn("is_new", lit(True))
        )
        counts_df = combined_df.groupBy(*new_df.columns).agg(
            F.max("is_new").alias("is_new"), count("*").alias("sides")
        )
        return counts_df.where("sides = 1").drop("sides")
