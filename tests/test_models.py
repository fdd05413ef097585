"""Tests for the daily and weekly models, both weekly incremental merge strategies, and the model build."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rateflow.operators.skew import MIN_HOT_ROWS_SETTING
from rateflow.plans.models import (
    build,
    daily,
    incremental,
    queries,
    sql,
    staging,
    views,
    weekly,
)
from rateflow.session import changed_settings
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import StoredTable
from tests.support import (
    assert_tables_equal,
    days_from,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    stopped_before_commit,
)


def wide(spark, rows):
    schema = (
        "feed_id bigint, date_val date, usdmxn decimal(28,10), updated_at timestamp_ntz"
    )
    return make_dataframe(spark, schema, [(1, *row) for row in rows])


def test_day_over_day_reports_rate_drop_as_negative_and_skips_gaps(spark):
    rates_df = wide(
        spark,
        [("2024-01-01", 10, None), ("2024-01-02", 8, None), ("2024-01-04", 9, None)],
    )
    assert collect_sorted_rows(daily.day_over_day(rates_df)) == [
        (1, "2024-01-01", "2024-01-02", 10, 8, -20)
    ]


def test_week_over_week_labels_rate_drop_as_increase_and_skips_gaps(spark):
    daily_rates = [
        ("2024-12-23", 14),
        ("2024-12-29", 10),
        ("2024-12-30", 7),
        ("2025-01-05", 8),
        ("2025-01-13", 1),
    ]
    weekly_df = weekly.week_over_week(
        wide(spark, [(*row, None) for row in daily_rates])
    )
    assert collect_sorted_rows(weekly_df, "week_comparison_text slope") == [
        ("2024-12-23/2024-12-30", "INCREASE")
    ]
    assert collect_sorted_rows(
        weekly_df, "diff_last_val diff_max_val diff_avg_val"
    ) == [(2, 6, 4.5)]
    assert collect_sorted_rows(
        weekly.weekly_fact(weekly_df),
        "percentage_diff_last_val percentage_diff_max_val",
    ) == [(20, 42.86)]


def test_weekly_close_is_null_when_last_rate_is_null(spark):
    rates_df = wide(
        spark,
        [("2024-01-01", 10, None), ("2024-01-08", 8, None), ("2024-01-09", None, None)],
    )
    assert collect_sorted_rows(
        weekly.week_over_week(rates_df), "curr_last_val curr_avg_val slope"
    ) == [(None, 8, "SAME")]


def test_weekly_fact_preserves_slope_when_difference_rounds_to_zero(spark):
    weekly_df = weekly.week_over_week(
        wide(spark, [("2024-01-01", "1.005", None), ("2024-01-08", "1.004", None)])
    )
    actual = collect_sorted_rows(
        weekly.weekly_fact(weekly_df), "prev_last_val curr_last_val diff_last_val slope"
    )
    assert actual == [(1.01, 1, 0, "INCREASE")]


@pytest.mark.parametrize(
    ("merge", "last_week", "findings"),
    [
        (
            incremental.merge_past_high_water_mark,
            (18.8, 18.85),
            [("2024-01-15", "stale")],
        ),
        (incremental.merge_changed_weeks, (18.6, 18.75), []),
    ],
)
def test_only_exact_merge_keeps_partial_week_up_to_date(
    spark, target, merge, last_week, findings
):
    batches = [
        [
            (day, (170 + index) / 10, "2024-01-20")
            for index, day in enumerate(days_from("2024-01-01", 14))
        ],
        [("2024-01-15", 18.9, "2024-01-21"), ("2024-01-16", 18.8, "2024-01-21")],
        [("2024-01-17", 18.7, "2024-01-22")],
        [("2024-01-18", 18.6, "2024-01-23")],
    ]
    table = incremental.model_table(spark, target)
    rows = []
    for batch in batches:
        rows += batch
        merge(table, wide(spark, rows))
    assert collect_sorted_rows(
        table.read(), "curr_first_week_day curr_last_val curr_avg_val"
    )[-1] == ("2024-01-15", *last_week)
    assert (
        collect_sorted_rows(
            incremental.detect_drift(table.read(), wide(spark, rows)),
            "curr_first_week_day finding",
        )
        == findings
    )


def test_late_correction_rewrites_only_affected_and_following_week(spark, target):
    rows = [(day, 10, day) for day in days_from("2024-01-01", 56)]
    correction = [("2024-01-31", 20, "2024-03-01")]
    table = incremental.model_table(spark, target)
    incremental.merge_changed_weeks(table, wide(spark, rows))
    incremental.merge_changed_weeks(
        table, wide(spark, rows + correction), wide(spark, correction), {"run": lit(2)}
    )
    rewritten = collect_sorted_rows(
        table.read().where("run = 2"), "curr_first_week_day prev_max_val curr_max_val"
    )
    assert rewritten == [("2024-01-29", 10, 20), ("2024-02-05", 20, 10)]
    assert_tables_equal(
        table.read().drop("run"), weekly.week_over_week(wide(spark, rows + correction))
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.week_over_week_incremental, sql.WEEK_OVER_WEEK_INCREMENTAL),
        (
            queries.week_over_week_incremental_exact,
            sql.WEEK_OVER_WEEK_INCREMENTAL_EXACT,
        ),
    ],
    ids=["by mark", "exact"],
)
def test_interrupted_incremental_run_can_be_retried(
    spark, odd, target, query, expected
):
    with stopped_before_commit(query.__name__, version=2):
        query(spark, odd, target)
    assert not StoredTable(spark, f"{target}/{query.__name__}").read().isEmpty()
    assert_tables_equal(query(spark, odd, target), run_sql(expected, odd))


def test_incremental_builds_match_full_refresh_after_interruption(spark, odd, target):
    source_df = Catalog(spark, odd)["cv_exchange_rates"]
    run_time = datetime(2025, 7, 16)
    build.build_models(
        incremental.filter_written_before(source_df, datetime(2025, 6, 10)),
        target,
        run_time,
    )
    with stopped_before_commit(build.WEEKLY_TABLE, version=2):
        build.build_models(source_df, target, run_time)
    assert_tables_equal(
        build.build_models(source_df, target, run_time),
        run_sql(sql.MODEL_BUILD_RUN, odd),
    )
    assert_tables_equal(
        spark.sql(f"SELECT * FROM {views.FACT_VIEW}"),
        run_sql(sql.WEEKLY_CHANGE_FACT, odd),
    )
    assert "usdxcg" not in spark.table(views.STAGING_VIEW).columns


def test_rebuild_includes_null_timestamp_rows_in_published_views(spark, tables, target):
    def read_column(view_name, column):
        return [
            row[column]
            for row in views.open_view(
                spark.newSession(), target, view_name, in_order=True
            ).collect()
        ]

    columns = "id feed_id date_val usdmxn updated_at"
    rows = [
        (1, 1, "2024-02-05", 3, "2024-02-05"),
        (2, 1, "2024-01-29", 2, "2024-01-29"),
    ]
    tables.put("cv_exchange_rates", rows, columns)
    queries.model_build_run(spark, tables.folder, target)
    assert read_column(views.FACT_VIEW, "prev_last_val") == [2]
    definition_files = sorted(Path(target).glob("views/*/*.txt"))
    tables.put("cv_exchange_rates", [*rows, (3, 1, "2024-01-22", 1, None)], columns)
    assert collect_sorted_rows(
        queries.model_build_run(spark, tables.folder, target), "weekly_rows fact_rows"
    ) == [(2, 2)]
    assert (
        read_column(views.FACT_VIEW, "prev_last_val")
        == read_column(views.WEEKLY_VIEW, "prev_last_val")
        == [1, 2]
    )
    assert read_column(views.STAGING_VIEW, "usdmxn") == [1, 2, 3]
    assert sorted(Path(target).glob("views/*/*.txt")) == definition_files


def test_day_over_day_distributes_skewed_dates_across_partitions(spark):
    rows = [
        (day, rate, None)
        for day in days_from("2024-01-01", 2)
        for rate in [*range(1, 31), *[7] * 30]
    ]
    with changed_settings(spark, {MIN_HOT_ROWS_SETTING: 25}):
        pairs_df = daily.day_over_day(wide(spark, [*rows, ("2024-01-03", 5, None)]))
        rows_per_partition = [
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 60 * 60 + 60
    assert pairs_df.distinct().count() == 30 * 30 + 30
    assert max(rows_per_partition) < sum(rows_per_partition) / 2


def test_full_refresh_drops_rows_deleted_from_source(spark, target):
    rows = [(day, 10, day) for day in days_from("2024-01-01", 21)]
    build.build_weekly(wide(spark, rows), target, datetime(2024, 2, 1))
    weekly_df = build.build_weekly(
        wide(spark, rows[7:]), target, datetime(2024, 2, 2), full_refresh=True
    )
    assert collect_sorted_rows(weekly_df, "curr_first_week_day run_timestamp") == [
        ("2024-01-15", "2024-02-02")
    ]


def test_unpivot_and_pivot_round_trip(spark, tables):
    rows = [
        (1, "2024-01-01", 3.67, None, 0, "2024-01-02"),
        (2, "2024-01-01", None, "0.0000000001", -1, None),
    ]
    tables.put(
        "cv_exchange_rates", rows, "feed_id date_val usdaed usdbtc usdzwl updated_at"
    )
    staged_df = staging.stage(tables.catalog["cv_exchange_rates"])
    assert_tables_equal(
        staging.to_wide(staging.to_long(staged_df)), staged_df.drop("id")
    )
