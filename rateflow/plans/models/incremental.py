"""Incremental updates for the stored weekly tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from rateflow.functions.columns import is_distinct_from
from rateflow.functions.dates import timestamp_lit, week_start
from rateflow.operators.merge import merge_into
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.models.weekly import FEED_KEY, MEASURES, WEEK, week_over_week
from rateflow.sources.stored import Batch, StoredTable
from rateflow.sources.workspace import materialize, temporary_steps

MODEL_WEEK = f"curr_{WEEK}"
MODEL_KEY = (*FEED_KEY, MODEL_WEEK)
FEED_WEEK = (*FEED_KEY, WEEK)

# Default high-water mark for feeds with no rows in the stored table.
INITIAL_HIGH_WATER_MARK = datetime(1990, 1, 1)


def model_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the weekly model table at ``path``."""
    return StoredTable(spark, path, monthly_by=MODEL_WEEK)


def filter_written_before(wide: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows written before ``cutoff``. Rows with a null ``updated_at`` are always included."""
    return wide.where(
        col("updated_at").isNull() | (col("updated_at") < timestamp_lit(cutoff))
    )


def written_since(wide: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows written at or after ``cutoff``."""
    return wide.where(col("updated_at") >= timestamp_lit(cutoff))


def filter_past_high_water_mark(wide: DataFrame, model: DataFrame) -> DataFrame:
    """Return the rows updated at or after their feed's latest ``last_updated_run`` in the model."""
    high_water_marks = model.groupBy(*FEED_KEY).agg(
        F.max("last_updated_run").alias("mark")
    )
    joined = skew_aware_lookup(wide, high_water_marks, FEED_KEY)
    return joined.where(
        col("updated_at") >= coalesce("mark", timestamp_lit(INITIAL_HIGH_WATER_MARK))
    ).drop("mark")


def _get_change_candidates(wide: DataFrame, model: DataFrame) -> DataFrame:
    """Return rows at or past the high-water marks, plus rows with a null ``updated_at`` (arrival time unknown)."""
    return filter_past_high_water_mark(wide, model).unionByName(
        wide.where(isnull("updated_at"))
    )


def get_distinct_weeks(df: DataFrame) -> DataFrame:
    """Return the distinct (feed, week) keys, ignoring rows with a null date."""
    dated = df.where(col("date_val").isNotNull())
    return dated.select(*FEED_KEY, week_start("date_val").alias(WEEK)).distinct()


def shift_weeks(weeks: DataFrame, *offsets: int) -> DataFrame:
    """Shift the (feed, week) keys by each offset, in weeks, and deduplicate the result."""
    week_starts = array(*(date_add(WEEK, 7 * offset) for offset in offsets))
    return weeks.select(*FEED_KEY, explode(week_starts).alias(WEEK)).distinct()


def filter_to_weeks(wide: DataFrame, weeks: DataFrame) -> DataFrame:
    """Filter the wide table to the given (feed, week) keys.

    A predicate on the derived week can't be pushed down to the scan, so a plain date range filter covering
    the weeks is added to enable predicate pushdown.
    """
    start_date, end_date = weeks.agg(F.min(WEEK), date_add(F.max(WEEK), 6)).first()
    in_range = wide.where(col("date_val").between(lit(start_date), lit(end_date)))
    return skew_aware_lookup(
        in_range.withColumn(WEEK, week_start("date_val")), weeks, FEED_WEEK, "left_semi"
    ).drop(WEEK)


def get_affected_model_rows(model: DataFrame, changed_weeks: DataFrame) -> DataFrame:
    """Return the model rows whose current or previous week has changed."""
    affected_weeks = shift_weeks(changed_weeks, 0, 1).withColumnRenamed(
        WEEK, MODEL_WEEK
    )
    return model.join(affected_weeks, list(MODEL_KEY), "left_semi").select(
        *model.columns
    )


def merge_past_high_water_mark(
    table: StoredTable, wide: DataFrame, batch: Batch | None = None
) -> None:
    """Compute the model from only the rows at or past each feed's high-water mark, and upsert the result.

    This is cheap, but it aggregates partial weeks and often misses the previous week, so the table drifts from
    a full refresh. Use it for compatibility with tables maintained this way; otherwise use
    ``merge_changed_weeks``. Each run advances the high-water marks, so pass a ``batch`` to make retries idempotent.
    """
    source = filter_past_high_water_mark(wide, table.read()) if table.exists() else wide
    merge_into(table, week_over_week(source), MODEL_KEY, batch)


def merge_changed_weeks(
    table: StoredTable,
    wide: DataFrame,
    changed_rows: DataFrame | None = None,
    stamps: Mapping[str, Column] | None = None,
    batch: Batch | None = None,
) -> None:
    """Run an exact incremental update: fully recompute and upsert each changed week and the week after it.

    ``changed_rows`` defaults to the rows at or past the high-water marks or with a null ``updated_at``. The first
    run builds the whole table. ``stamps`` are audit columns added to the rows written by this run.
    """
    if table.has(batch):
        return
    with temporary_steps(table.spark):
        if table.exists():
            changed = (
                _get_change_candidates(wide, table.read())
                if changed_rows is None
                else changed_rows
            )
            weeks = materialize(get_distinct_weeks(changed))
            model = get_affected_model_rows(
                week_over_week(filter_to_weeks(wide, shift_weeks(weeks, -1, 0, 1))),
                weeks,
            )
        else:
            model = week_over_week(wide)
        merge_into(table, model.withColumns(dict(stamps or {})), MODEL_KEY, batch)


def merge_weekly_measures(
    table: StoredTable,
    wide: DataFrame,
    measures: Mapping[str, Column],
    changed_rows: DataFrame | None = None,
    batch: Batch | None = None,
) -> None:
    """Upsert ``measures`` aggregated by feed and week, for the weeks in ``changed_rows`` (all weeks by default).

    Supports schema evolution between runs: new measures become new columns, and dropped ones keep their values.
    """
    source = (
        wide
        if changed_rows is None
        else filter_to_weeks(wide, materialize(get_distinct_weeks(changed_rows)))
    )
    aggregates = (
        source.where(col("date_val").isNotNull())
        .groupBy(*FEED_KEY, week_start("date_val").alias(WEEK))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    merge_into(table, aggregates, FEED_WEEK, batch)


def detect_drift(stored: DataFrame, wide: DataFrame) -> DataFrame:
    """Return the weeks where the stored weekly model differs from a full refresh, with the main values from both.

    ``finding`` is ``missing`` (only in the refresh), ``surplus`` (only stored) or ``stale`` (a measure differs).
    """
    measures = struct(
        *(f"{prefix}_{measure}" for prefix in ("curr", "prev") for measure in MEASURES),
        "slope",
    )
    versions = {"stored": stored, "refreshed": week_over_week(wide)}
    actual, expected = (
        model.select(*MODEL_KEY, measures.alias(name))
        for name, model in versions.items()
    )
    drift_type = (
        when(isnull("stored"), "missing")
        .when(isnull("refreshed"), "surplus")
        .otherwise("stale")
    )
    report_cols = {
        "last_val": "curr_last_val",
        "avg_val": "curr_avg_val",
        "slope": "slope",
    }
    values = (
        col(side)[column].alias(f"{side}_{name}")
        for name, column in report_cols.items()
        for side in versions
    )
    return (
        actual.join(expected, list(MODEL_KEY), "full")
        .where(is_distinct_from("stored", "refreshed"))
        .select(*MODEL_KEY, drift_type.alias("finding"), *values)
    )
