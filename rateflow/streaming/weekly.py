"""Streaming job that maintains the week-over-week model from wide-format exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from rateflow.plans.models.incremental import (
    MODEL_WEEK,
    get_affected_model_rows,
    shift_weeks,
)
from rateflow.plans.models.weekly import (
    WEEK,
    add_up_weeks,
    compare_weeks,
    weekly_totals,
)
from rateflow.session import run_concurrently
from rateflow.sources import schemas
from rateflow.sources.stored import (
    Batch,
    include_previous_months,
    collect_distinct_months,
    empty_dataframe,
)
from rateflow.sources.workspace import materialize
from rateflow.streaming.runner import StreamJob


class WeekOverWeek(StreamJob):
    """Adds each batch to the stored weekly totals, then upserts model rows for each changed week and the week after."""

    name = "weekly_model"
    reads = ("cv_exchange_rates",)

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        empty_totals = weekly_totals(empty_dataframe(spark, schemas.WIDE))
        self.totals = self.folded("weekly_totals", empty_totals, add_up_weeks, WEEK)
        self.model = self.table(
            "week_over_week", compare_weeks(empty_totals), MODEL_WEEK
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        deltas = materialize(weekly_totals(df))
        _, months = run_concurrently(
            self.spark,
            lambda: self.totals.add(deltas, batch),
            lambda: include_previous_months(
                collect_distinct_months(deltas, WEEK, date_add(WEEK, 7))
            ),
        )
        updates = get_affected_model_rows(
            compare_weeks(self.totals.read(months, shift_weeks(deltas, -1, 0, 1))),
            deltas,
        )
        self.model.amend(
            shift_weeks(deltas, 0, 1).withColumnRenamed(WEEK, MODEL_WEEK),
            lambda _: updates,
            batch,
        )

    def result(self) -> DataFrame:
        return self.model.read()
