"""Entry points that run the models on a folder of source tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number

from rateflow.plans.history.current import SERIES, current_rates, current_rates_by_day
from rateflow.plans.models import build, daily, incremental, staging, views, weekly
from rateflow.plans.quality import checks
from rateflow.sources.catalog import (
    DEFAULT_RUN_TIME,
    Catalog,
    output_folder,
    output_table,
)
from rateflow.sources.stored import Batch

# The incremental queries build their table as of this time and then bring it up to date in a second run.
DEFAULT_FIRST_RUN = datetime(2025, 7, 3)

_PESO_COLUMNS = ("id", "feed_id", "date_val", "usdmxn", "updated_at")
_FIRST = Batch("incremental run", 1)
_SECOND = Batch("incremental run", 2)


def _read_staged_rates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage(Catalog(spark, folder)["cv_exchange_rates"])


def _read_usdmxn_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder)["cv_exchange_rates"].select(*_PESO_COLUMNS)


def staged_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Register the staging view, which selects only the declared columns of the wide table."""
    return views.register_temp_view(
        _read_staged_rates(spark, folder), views.STAGING_VIEW
    )


def wide_to_long_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide table into one row per rate."""
    return staging.to_long(_read_staged_rates(spark, folder))


def long_to_wide_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the corrected rates from the change log to wide format."""
    declared_rates = Catalog(spark, folder)["rate_history"].where(staging.pair_is_in())
    return staging.to_wide(current_rates_by_day(declared_rates))


def day_over_day_change(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the daily USD/MXN model."""
    return output_table(spark, target, build.DAILY_TABLE).replace(
        daily.day_over_day(_read_usdmxn_rates(spark, folder))
    )


def day_over_day_all_pairs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the daily model for every feed and currency pair, using corrected rates."""
    model = daily.day_over_day_by_series(
        current_rates(Catalog(spark, folder)["rate_history"]), SERIES
    )
    return output_table(spark, target, "day_over_day_all_pairs").replace(model)


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last, maximum and average USD/MXN rate for every week, including weeks that follow a gap."""
    return weekly.weekly_values(weekly.weekly_totals(_read_usdmxn_rates(spark, folder)))


def week_last_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily row with its week's closing USD/MXN rate and the difference from that rate."""
    return weekly.with_week_close(_read_usdmxn_rates(spark, folder))


def week_over_week_change(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Fully refresh the weekly USD/MXN model and validate its key. ``run_time`` defaults to the current time."""
    target = output_folder(spark, target)
    model = build.build_weekly(
        _read_usdmxn_rates(spark, folder),
        target,
        run_time or datetime.now(UTC),
        full_refresh=True,
    )
    checks.store_check_results(
        checks.check_weekly_keys(model),
        output_table(spark, target, "weekly_key_checks"),
    ).require()
    return model


def week_over_week_all_pairs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the weekly model for every feed and currency pair, using corrected rates."""
    rates = current_rates(Catalog(spark, folder)["rate_history"])
    table = output_table(spark, target, "week_over_week_all_pairs")
    return table.replace(weekly.week_over_week(rates, SERIES, "rate"))


def weekly_change_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Register the weekly USD/MXN fact view over the weekly model."""
    fact = weekly.weekly_fact(weekly.week_over_week(_read_usdmxn_rates(spark, folder)))
    return views.register_temp_view(fact, views.FACT_VIEW)


def week_over_week_incremental(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """Build the weekly model as of ``first_run``, then merge only the rows at or past its high-water marks."""
    wide = _read_usdmxn_rates(spark, folder)
    table = incremental.model_table(
        spark, f"{output_folder(spark, target)}/week_over_week_incremental"
    )
    incremental.merge_past_high_water_mark(
        table, incremental.filter_written_before(wide, first_run), _FIRST
    )
    incremental.merge_past_high_water_mark(table, wide, _SECOND)
    return table.read()


def week_over_week_incremental_exact(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """Build the weekly model as of ``first_run``, then recompute only the weeks affected by later rows."""
    wide = _read_usdmxn_rates(spark, folder)
    initial = incremental.filter_written_before(wide, first_run)
    updates = incremental.written_since(wide, first_run)
    table = incremental.model_table(
        spark, f"{output_folder(spark, target)}/week_over_week_incremental_exact"
    )
    incremental.merge_changed_weeks(
        table, initial, stamps={"written_in_run": lit(1)}, batch=_FIRST
    )
    incremental.merge_changed_weeks(
        table, wide, updates, stamps={"written_in_run": lit(2)}, batch=_SECOND
    )
    return table.read()


def incremental_model_drift(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """List the weeks that the high-water mark merge leaves missing or stale compared with a full refresh."""
    return incremental.detect_drift(
        week_over_week_incremental(spark, folder, target, first_run),
        _read_usdmxn_rates(spark, folder),
    )


def weekly_merge_new_columns(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """Merge into a weekly table with schema evolution: the second run adds one measure and drops another."""
    wide = _read_usdmxn_rates(spark, folder)
    initial = incremental.filter_written_before(wide, first_run)
    updates = incremental.written_since(wide, first_run)
    table = output_table(spark, target, "weekly_measures", monthly_by=weekly.WEEK)
    old_measures = {"max_val": F.max("usdmxn"), "day_rows": count("*")}
    new_measures = {"max_val": F.max("usdmxn"), "min_val": F.min("usdmxn")}
    incremental.merge_weekly_measures(table, initial, old_measures, batch=_FIRST)
    incremental.merge_weekly_measures(table, wide, new_measures, updates, batch=_SECOND)
    return table.read()


def model_build_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all models, run their checks, and report row and failure counts per feed."""
    return build.build_and_publish(
        Catalog(spark, folder), output_folder(spark, target), run_time, full_refresh
    )


def publish_model_views(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """Build, publish the views and build again, snapshotting the fact view from a new session after each build."""
    wide, target = Catalog(spark, folder)["cv_exchange_rates"], output_folder(
        spark, target
    )
    source, snapshots = (
        output_table(spark, target, name)
        for name in ("source/cv_exchange_rates", "fact_readings")
    )
    position = (
        row_number()
        .over(Window.partitionBy("feed_id").orderBy(*views.WEEK_ORDER))
        .cast("bigint")
    )
    output_cols = [
        "prev_first_week_day",
        "curr_first_week_day",
        *weekly.CLOSING_VALUES,
        "slope",
    ]
    for batch, build_time, new_rows in (
        (_FIRST, first_run, incremental.filter_written_before(wide, first_run)),
        (_SECOND, run_time, incremental.written_since(wide, first_run)),
    ):
        if snapshots.has(batch):
            continue
        source.append(new_rows, batch)
        build.build_weekly(source.read().select(*_PESO_COLUMNS), target, build_time)
        if batch == _FIRST:
            views.publish_views(
                spark, target, source.path, f"{target}/{build.WEEKLY_TABLE}"
            )
        fact = views.open_view(spark.newSession(), target, views.FACT_VIEW)
        build_no = lit(batch.id).alias("build_no")
        snapshots.append(
            fact.select(build_no, "feed_id", position.alias("position"), *output_cols),
            batch,
        )
    return snapshots.read()
