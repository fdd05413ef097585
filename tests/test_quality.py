"""Tests for the data quality checks: failure detection, persisted results, and error reporting."""

import pytest

from rateflow.plans.quality import checks, queries
from rateflow.sources.stored import StoredTable
from tests.support import collect_sorted_rows


def test_uniqueness_checks_ignore_nulls_and_compare_ids_across_feeds(
    spark, tables, target
):
    rows = [
        (1, 1, "2024-01-01"),
        (2, 1, "2024-01-02"),
        (2, 2, "2024-01-02"),
        (None, 1, None),
        (None, 1, None),
    ]
    tables.put("cv_exchange_rates", rows, "id feed_id date_val")
    with pytest.raises(checks.CheckFailedError):
        queries.source_key_checks(spark, tables.folder, target, strict=True)
    stored_df = StoredTable(spark, f"{target}/source_key_checks").read()
    assert collect_sorted_rows(
        stored_df.where("status = 'fail'"), "feed_id check_name failures"
    ) == [
        (1, "date_val_not_null", 2),
        (1, "id_not_null", 2),
        (1, "id_unique", 1),
        (2, "id_unique", 1),
    ]
    tables.put("cv_exchange_rates", rows[:2], "id feed_id date_val")
    assert (
        collect_sorted_rows(
            queries.source_key_checks(spark, tables.folder, target, strict=True),
            "status",
        )
        == [("pass",)] * 4
    )


def test_freshness_status_changes_only_when_feed_threshold_is_exceeded(spark, tables):
    feeds = [(1, 3, 7), (2, 3, 7), (3, 3, 7), (4, None, None), (5, 3, 7)]
    tables.put("rate_feeds", feeds, "feed_id warn_after_days error_after_days")
    latest_updates = [
        (1, "2025-07-13"),
        (2, "2025-07-12 23:59:59.9"),
        (3, "2025-07-08 23:59:59"),
        (4, "2025-07-08"),
    ]
    tables.put("cv_exchange_rates", latest_updates, "feed_id updated_at")
    statuses = dict(
        collect_sorted_rows(
            queries.source_freshness(spark, tables.folder), "feed_id status"
        )
    )
    assert statuses == {1: "pass", 2: "warn", 3: "error", 4: "warn", 5: "error"}


def test_rows_with_unknown_status_are_quarantined(spark, tables, target):
    tables.put(
        "ct_request_info", [(1, "Failed: 12"), (2, "Failed: "), (3, None)], "id status"
    )
    tables.put(
        "ct_extracted_dates", [(4, "Requested"), (5, "Completed")], "request_id status"
    )
    with pytest.raises(checks.CheckFailedError):
        queries.status_vocabulary_check(spark, tables.folder, target, strict=True)
    quarantined_df = StoredTable(spark, f"{target}/status_quarantine").read()
    assert collect_sorted_rows(quarantined_df, "id request_id") == [
        (None, 4),
        (2, None),
        (3, None),
    ]


def test_clean_table_keeps_all_columns_and_passes_revalidation(spark, odd, target):
    verdicts_df = queries.validate_and_quarantine_rates(spark, odd, target)
    clean_df, quarantined_df = (
        StoredTable(spark, f"{target}/{name}").read()
        for name in ("clean_rates", "quarantined_rates")
    )
    assert len(clean_df.columns) == 174
    assert quarantined_df.columns == [*clean_df.columns, "verdict"]
    assert clean_df.count() + quarantined_df.count() == verdicts_df.count()
    assert collect_sorted_rows(
        checks.with_row_verdict(clean_df).select("verdict").distinct()
    ) == [("ok",)]


def test_validation_accepts_one_exact_duplicate_across_partitions(tables):
    rows = [(1, 1, "2024-01-01", 17)] * 40 + [
        (2, 1, "2024-01-02", 17),
        (3, 1, None, 17),
        (4, 1, "2024-01-03", 0),
    ]
    tables.put("cv_exchange_rates", rows, "id feed_id date_val usdmxn")
    verdict_counts_df = (
        checks.with_row_verdict(tables.catalog["cv_exchange_rates"].repartition(5))
        .groupBy("verdict")
        .count()
    )
    assert dict(collect_sorted_rows(verdict_counts_df)) == {
        "ok": 2,
        "superseded": 39,
        "null_date": 1,
        "bad_rate": 1,
    }
