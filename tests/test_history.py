"""Tests for change log processing: current rates, rate versions and late-arriving rows."""

from pathlib import Path

import pytest

from rateflow.operators.skew import MIN_HOT_ROWS_SETTING, TASK_ROWS_SETTING
from rateflow.plans.history import current, queries, revisions, sql
from rateflow.session import changed_settings
from rateflow.sources import schemas, stored
from rateflow.sources.catalog import Catalog
from tests.support import (
    assert_tables_equal,
    counted_rows,
    make_reverse_order_log,
    make_dataframe,
    make_change_log,
    collect_sorted_rows,
    run_sql,
    stopped_before_commit,
    partition_sizes,
)


def make_single_day_log(spark, quotes):
    rows = [
        (quote_id, 1, "USDMXN", "2024-01-01", rate, timestamp)
        for quote_id, rate, timestamp in quotes
    ]
    return make_dataframe(spark, schemas.HISTORY, rows)


def test_upsert_resumes_after_last_committed_batch_and_ignores_stale_rows(
    spark, odd, target
):
    with stopped_before_commit("current_rates", version=3):
        queries.current_rates_upsert(spark, odd, target, batches=5)
    queries.current_rates_upsert(spark, odd, target, batches=1)
    table = current.current_rates_table(spark, f"{target}/current_rates")
    assert table.parts.version() == 3
    table.add(Catalog(spark, odd)["rate_history"].where("quote_id < 900"))
    assert_tables_equal(table.read(), run_sql(sql.CURRENT_RATES_UPSERT, odd))


def test_batch_is_shuffled_once_and_only_fragmented_months_are_reshuffled(
    spark, tables, target
):
    tables.put("rate_history", make_change_log({"USDMXN": [17] * 300}))
    with counted_rows(spark) as row_counts:
        assert (
            len(queries.current_rates_upsert(spark, tables.folder, target).collect())
            == 300
        )
    # Batch boundaries fall in April and July.
    month_count, fragmented_month_days = 10, 30 + 31
    assert (
        300 <= row_counts["shuffled"] <= 300 + fragmented_month_days + 2 * month_count
    )
    assert len(list(Path(target).rglob("*.parquet"))) == month_count + 2


def test_hot_key_is_preaggregated_before_shuffle_and_large_month_is_split(
    spark, tables, target
):
    hot_key_rows = [
        (i, 1, "USDEUR", "2024-01-15", i, "2024-02-01") for i in range(2000)
    ]
    tables.put("rate_history", hot_key_rows + make_change_log({"USDMXN": [17] * 31}))
    with changed_settings(
        spark, {TASK_ROWS_SETTING: 1000, MIN_HOT_ROWS_SETTING: 100}
    ), counted_rows(spark) as row_counts:
        rates_df = queries.current_rates_upsert(spark, tables.folder, target, batches=1)
    assert_tables_equal(rates_df, run_sql(sql.CURRENT_RATES_UPSERT, tables.folder))
    assert row_counts["shuffled"] < 100
    assert len(list(Path(target).rglob("*.parquet"))) > 1


@pytest.mark.parametrize("max_pieces", [1, 64], ids=["joined up", "in pieces"])
def test_upsert_merges_null_keys_and_drops_rows_with_null_quote_id(
    spark, tables, monkeypatch, max_pieces
):
    monkeypatch.setattr(stored, "MAX_PIECES", max_pieces)
    assert queries.current_rates_upsert(spark, tables.folder).isEmpty()
    log_rows = [
        (1, None, None, None, 1, "2024-01-03"),
        (2, 1, "USDMXN", "2024-01-01", 2, None),
        (5, 1, "USDMXN", "2024-02-01", 0, "2024-02-01"),
        (8, 1, "USDMXN", "2024-01-01", None, "2024-01-02"),
        (9, None, None, None, 9, "2024-01-02"),
        (None, 1, "USDMXN", "2024-03-01", 3, "2024-03-01"),
    ]
    tables.put("rate_history", log_rows + log_rows)
    assert collect_sorted_rows(
        queries.current_rates_upsert(spark, tables.folder), "quote_id rate"
    ) == [(1, 1), (5, 0), (8, None)]


def test_new_version_is_created_only_when_rate_changes(spark):
    log_df = make_single_day_log(
        spark,
        [
            (4, 5, "2024-01-02"),
            (1, 5, "2024-01-03"),
            (2, 7, "2024-01-04"),
            (3, None, "2024-01-04"),
        ],
    )
    assert collect_sorted_rows(
        revisions.build_rate_versions(log_df), "version rate valid_from valid_to diff"
    ) == [
        (1, 5, "2024-01-02", "2024-01-04", 5),
        (2, 7, "2024-01-04", "2024-01-04", 2),
        (3, None, "2024-01-04", None, None),
    ]


def test_row_at_watermark_is_not_late(spark):
    log_df = make_single_day_log(
        spark,
        [
            (1, 5, "2024-01-03"),
            (2, 5, "2024-01-03"),
            (3, 5, "2024-01-02"),
            (3, 5, "2024-01-02"),
        ],
    )
    late_df = revisions.find_late_arrivals(log_df)
    assert collect_sorted_rows(late_df, "quote_id watermark seconds_late") == [
        (3, "2024-01-03", 86_400)
    ]


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_late_arrival_partition_sizes_stay_bounded_as_log_grows(spark, size):
    with changed_settings(spark, {TASK_ROWS_SETTING: 1000, MIN_HOT_ROWS_SETTING: 100}):
        sizes = partition_sizes(
            revisions.find_late_arrivals(make_reverse_order_log(spark, size))
        )
    assert sum(sizes) == size * 9 // 10
    assert max(sizes) < 1500
