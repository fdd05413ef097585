"""Tests for incremental micro-batch processing and mid-batch recovery in the streaming jobs."""

import time
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from rateflow.session import changed_settings
from rateflow.sources import schemas
from rateflow.sources.folders import FeedFolders
from rateflow.sources.stored import StoredTable
from rateflow.streaming import queries, quotes, sql
from rateflow.streaming.completion import RequestCompletion
from rateflow.streaming.landing import LandingLoad
from rateflow.streaming.quotes import DailyMoveAlerts, LatestRates, QuoteIntake
from rateflow.streaming.responses import Outages
from rateflow.streaming.runner import read_stream
from rateflow.streaming.weekly import WeekOverWeek
from tests.support import (
    arrow_table,
    assert_tables_equal,
    counted_rows,
    read_folder_contents,
    make_dataframe,
    make_change_log,
    make_payload,
    write_file,
    collect_sorted_rows,
    run_sql,
    stopped_before_commit,
    make_request_info,
)


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a function that appends source rows, runs a job from its checkpoint, and returns the result."""

    def run_job(job_class, columns=None, **rows_by_table):
        for name in job_class.reads:
            (tmp_path / name).mkdir(exist_ok=True)
        for name, rows in rows_by_table.items():
            pq.write_table(
                arrow_table(schemas.SCHEMAS_BY_TABLE[name], rows, columns),
                tmp_path / name / uuid4().hex,
            )
        streams = (
            read_stream(spark, str(tmp_path / name), schemas.SCHEMAS_BY_TABLE[name])
            for name in job_class.reads
        )
        return job_class(spark, target).catch_up(*streams)

    return run_job


@pytest.fixture
def take_in(spark, tmp_path, tables, target):
    """Return a function that ingests a batch of quotes with a given broadcast join threshold and returns the job."""
    tables.put("currency_pairs", [("USDMXN",)], "pair")
    source_dir = tmp_path / "arriving"
    source_dir.mkdir()

    def ingest_batch(rows, broadcast_limit):
        pq.write_table(arrow_table(schemas.HISTORY, rows), source_dir / uuid4().hex)
        job = QuoteIntake.for_catalog(tables.catalog, target)
        with changed_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            job.catch_up(read_stream(spark, str(source_dir), schemas.HISTORY))
        return job

    return ingest_batch


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_landing_load", "quarantine"),
        ("stream_quote_intake", "quarantine"),
        ("stream_latest_rates", "board"),
        ("stream_daily_move_alerts", "alerts"),
        ("stream_week_over_week", "week_over_week"),
        ("stream_date_ledger", "ledger"),
        ("stream_fetch_failure_windows", "windows"),
        ("stream_fetch_outages", "outages"),
        ("stream_request_completion", "requests"),
    ],
)
def test_job_interrupted_in_second_batch_recovers_with_same_result(
    spark, odd, target, name, last_table
):
    query = getattr(queries, name)
    with stopped_before_commit(last_table, version=2):
        query(spark, odd, target)
    assert_tables_equal(
        query(spark, odd, target), run_sql(getattr(sql, name.upper()), odd)
    )


def test_intake_scans_large_batch_twice_and_new_rows_once(spark, take_in):
    log = [
        (quote_id, 1, "USDMXN", "2024-01-01", quote_id % 4, "2024-01-02")
        for quote_id in range(1200)
    ]
    stored_rows = log[:400]
    new_rows = log[400:]
    batch = log[200:]
    take_in(stored_rows, "-1")
    with counted_rows(spark) as row_counts:
        job = take_in(batch, "-1")
    assert (job.accepted.read().count(), job.quarantine.read().count()) == (900, 300)
    known_pair_count = 1
    assert (
        len(batch)
        < row_counts["read"]
        <= 2 * len(batch) + len(new_rows) + len(stored_rows) + known_pair_count
    )


def test_intake_does_not_shuffle_stored_keys_for_small_batch(spark, take_in):
    log = [
        (quote_id, 1, "USDMXN", "2024-01-01", 17, "2024-01-02")
        for quote_id in range(1000)
    ]
    take_in(log, "10m")
    with counted_rows(spark) as row_counts:
        job = take_in([log[0], log[-1]], "10m")
    assert job.result().count() == len(log)
    assert 0 < row_counts["shuffled"] < 20


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "10m"], ids=["large batches", "small batches"]
)
def test_intake_deduplicates_and_keeps_one_null_id_row_per_batch(
    take_in, broadcast_limit
):
    quote_values = [
        (1, "USDMXN", 17),
        (2, None, 17),
        (3, "USDMXN", None),
        (None, "USDMXN", 0),
    ]
    log = [
        (quote_id, 1, pair, "2024-01-01", rate, "2024-01-02")
        for quote_id, pair, rate in quote_values
    ]
    null_date_rows = [(4, None, "USDMXN", None, 17, None)]
    for batch in (log + log + null_date_rows, [], null_date_rows + log):
        job = take_in(batch, broadcast_limit)
    assert collect_sorted_rows(job.accepted.read(), "quote_id verdict") == [
        (1, "ok"),
        (4, "ok"),
    ]
    rejected = [
        (None, "nonpositive_rate"),
        (None, "nonpositive_rate"),
        (2, "unknown_pair"),
        (3, "null_rate"),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "quote_id verdict") == rejected


def test_corrections_update_and_delete_alerts_across_month_boundary(deliver):
    def ingest_quote(quote_id, day, rate):
        alerts_df = deliver(
            DailyMoveAlerts,
            rate_history=[(quote_id, 1, "USDMXN", day, rate, "2025-01-05")],
        )
        return collect_sorted_rows(alerts_df, "date_val prc_change")

    assert ingest_quote(1, "2025-01-01", 102) == []
    assert ingest_quote(2, "2024-12-31", 100) == [("2025-01-01", 2)]
    assert ingest_quote(3, "2025-01-01", 90) == [("2025-01-01", -10)]
    assert ingest_quote(4, "2024-12-31", None) == []


@pytest.mark.parametrize(
    "broadcast_series", [0, 100], ids=["many series", "few series"]
)
def test_batch_writes_only_changed_alerts(
    spark, deliver, target, monkeypatch, broadcast_series
):
    monkeypatch.setattr(quotes, "_MAX_BROADCAST_SERIES", broadcast_series)
    log = make_change_log({"USDMXN": [100, 110] * 60, "USDEUR": [1, 2] * 60})
    columns = "pair date_val prc_change"
    expected = {
        (pair, day): change
        for pair, day, change in collect_sorted_rows(
            deliver(DailyMoveAlerts, rate_history=log), columns
        )
    }
    assert len(expected) == 2 * 119

    # The batch has no rows for March, which falls between the two corrections.
    corrections = [
        (1, 1, "USDMXN", "2024-01-31", 55, "2024-06-01"),
        (2, 1, "USDMXN", "2024-04-01", None, "2024-06-01"),
    ]
    alerts_df = deliver(DailyMoveAlerts, rate_history=corrections + log[-20:])
    updated = {("USDMXN", "2024-01-31"): -50, ("USDMXN", "2024-02-01"): 100}
    del expected["USDMXN", "2024-04-01"], expected["USDMXN", "2024-04-02"]
    assert collect_sorted_rows(alerts_df, columns) == [
        (*key, change) for key, change in (expected | updated).items()
    ]
    written_df = DailyMoveAlerts(spark, target).alerts.written_since(1)
    assert collect_sorted_rows(written_df, columns) == [
        (*key, change) for key, change in updated.items()
    ]


@pytest.mark.parametrize(
    "broadcast_series", [0, 100], ids=["many series", "few series"]
)
def test_alerts_job_scans_batch_twice_and_stored_rates_once(
    spark, deliver, monkeypatch, broadcast_series
):
    monkeypatch.setattr(quotes, "_MAX_BROADCAST_SERIES", broadcast_series)
    series = {f"USD{index:03}": [100] * 59 + [110] for index in range(20)}
    stored_rows = make_change_log(series, feed_id=1)
    batch = make_change_log(series, feed_id=2)
    deliver(DailyMoveAlerts, rate_history=stored_rows)
    with counted_rows(spark) as row_counts:
        alerts_df = deliver(DailyMoveAlerts, rate_history=batch)
    assert alerts_df.count() == 2 * len(series)
    span_and_alert_reads = 15 * len(series)
    assert (
        len(batch)
        < row_counts["read"]
        <= 2 * len(batch) + len(stored_rows + batch) + span_and_alert_reads
    )


@pytest.mark.parametrize(
    "broadcast_series", [0, 100], ids=["many series", "few series"]
)
def test_alerts_ignore_duplicates_empty_batches_and_null_keys(
    deliver, monkeypatch, broadcast_series
):
    monkeypatch.setattr(quotes, "_MAX_BROADCAST_SERIES", broadcast_series)
    log = make_change_log({"USDMXN": [100, 110], None: [1, 2]}, first_day="2024-01-31")
    null_key_rows = [
        (1, None, "USDMXN", "2024-01-31", 1, "2024-03-01"),
        (2, None, "USDMXN", "2024-02-01", 2, "2024-03-01"),
        (3, 1, "USDMXN", None, 3, "2024-03-01"),
    ]
    for batch in (log + log + null_key_rows, [], null_key_rows):
        alerts_df = deliver(DailyMoveAlerts, rate_history=batch)
        assert collect_sorted_rows(alerts_df) == [
            (1, "USDMXN", "2024-02-01", 100, 110, 10)
        ]


def test_alerts_between_corrected_dates_are_unchanged(deliver):
    log = make_change_log({"USDMXN": [100, 110] * 20}, first_day="2024-01-28")
    expected = collect_sorted_rows(deliver(DailyMoveAlerts, rate_history=log))
    replayed_rows = [
        row
        for row in log
        if row[3] in ("2024-01-30", "2024-02-02", "2024-02-27", "2024-03-02")
    ]
    assert (
        collect_sorted_rows(deliver(DailyMoveAlerts, rate_history=replayed_rows))
        == expected
    )


def test_correction_scans_only_nearby_stored_dates(spark, deliver):
    january_rows = make_change_log(
        {f"USD{index:03}": [100] * 31 for index in range(20)}
    )
    deliver(
        DailyMoveAlerts,
        rate_history=january_rows + [(1, 1, "USD000", "2024-02-10", 100, "2024-02-10")],
    )
    with counted_rows(spark) as row_counts:
        alerts_df = deliver(
            DailyMoveAlerts,
            rate_history=[(2, 1, "USD000", "2024-02-11", 110, "2024-02-11")],
        )
    assert collect_sorted_rows(alerts_df, "date_val prc_change") == [("2024-02-11", 10)]
    assert 0 < row_counts["read"] < len(january_rows) / 10


def test_late_arriving_week_is_compared_with_adjacent_weeks(deliver):
    columns = "feed_id date_val usdmxn"
    assert deliver(
        WeekOverWeek,
        columns,
        cv_exchange_rates=[(1, "2024-01-22", 1), (1, "2024-02-05", 3)],
    ).isEmpty()
    weekly_df = deliver(WeekOverWeek, columns, cv_exchange_rates=[(1, "2024-02-01", 2)])
    assert collect_sorted_rows(weekly_df, "prev_last_val curr_last_val") == [
        (1, 2),
        (2, 3),
    ]


def test_late_arriving_failure_merges_outages_across_month_boundary(deliver):
    def ingest_failures(*timestamps):
        outages_df = deliver(
            Outages,
            api_responses=[(0, "usd", ts[:10], ts, 503, None) for ts in timestamps],
        )
        return collect_sorted_rows(
            outages_df, "started_at ended_at failures rate_dates"
        )

    assert len(ingest_failures("2025-06-30 23:40", "2025-07-01 00:40")) == 2
    assert ingest_failures("2025-07-01 00:10") == [
        ("2025-06-30 23:40:00", "2025-07-01 00:40:00", 3, 2)
    ]


def test_request_is_completed_by_responses_arriving_before_or_after_it(deliver):
    def make_response_batch(day, timestamp):
        return [(0, "usd", day, timestamp, 200, make_payload())]

    assert deliver(
        RequestCompletion, api_responses=make_response_batch("2025-06-01", "2025-07-05")
    ).isEmpty()
    request = (
        1,
        "usd",
        None,
        make_request_info("2025-06-01", "2025-06-02"),
        "2025-06-28",
        None,
    )
    past_deadline_batch = make_response_batch("2025-06-02", "2025-07-05 00:00:01")
    pending_df = deliver(
        RequestCompletion, ct_request_info=[request], api_responses=past_deadline_batch
    )
    assert collect_sorted_rows(pending_df) == [(1, 2, 1, False, None)]
    completed_df = deliver(
        RequestCompletion, api_responses=make_response_batch("2025-06-02", "2025-06-28")
    )
    assert collect_sorted_rows(completed_df) == [(1, 2, 2, True, "2025-07-05")]
    # This response is far too early to match the request and must not cause the July response to be dropped.
    unchanged_df = deliver(
        RequestCompletion, api_responses=make_response_batch("2025-06-02", "2025-06-10")
    )
    assert collect_sorted_rows(unchanged_df) == collect_sorted_rows(completed_df)


def test_landing_files_load_once_even_if_empty_old_or_overwritten(
    spark, tmp_path, target
):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = LandingLoad(spark, target, FeedFolders(spark, str(landing)))
    assert job.catch_up(job.stream()).isEmpty()
    write_file(landing / "1/a.json", make_payload(False))
    write_file(landing / "1/empty.json", "")
    write_file(landing / "1/backup/b.json", make_payload())
    job.catch_up(job.stream())
    write_file(landing / "1/a.json", make_payload(), modified="2025-07-11 12:00")
    write_file(landing / "2/old.json", make_payload(), modified="2001-01-01 12:00")
    assert collect_sorted_rows(job.catch_up(job.stream()), "filename destination") == [
        ("a.json", "quarantine"),
        ("a.json", "raw"),
        ("empty.json", "quarantine"),
        ("old.json", "raw"),
    ]
    assert read_folder_contents(f"{job.folder}/archive") == {
        "1/a.json": make_payload(),
        "1/empty.json": "",
        "2/old.json": make_payload(),
    }


def test_running_query_loads_empty_overwritten_and_unusually_named_files(
    spark, tmp_path, target
):
    def wait_for(expected):
        deadline = time.monotonic() + 120
        while (
            actual := collect_sorted_rows(job.result(), "filename destination")
        ) != expected and time.monotonic() < deadline:
            query.awaitTermination(1)
        assert actual == expected

    def write_atomically(name, *write_args):
        write_file(landing / "1/draft", *write_args)
        (landing / "1/draft").replace(landing / "1" / name)

    landing = tmp_path / "landing"
    write_atomically("a.json", make_payload(False))
    job = LandingLoad(spark, target, FeedFolders(spark, str(landing)))
    query = job.start(job.stream(), every="1 second")
    try:
        wait_for([("a.json", "quarantine")])
        write_atomically("a.json", make_payload(), "2025-07-11 12:00")
        write_atomically("empty.json", "")
        write_atomically("2025-07-01T10:00.json", make_payload())
        overwritten = [("a.json", "quarantine"), ("a.json", "raw")]
        wait_for(
            [
                ("2025-07-01T10:00.json", "raw"),
                *overwritten,
                ("empty.json", "quarantine"),
            ]
        )
    finally:
        query.stop()
    assert not any(
        b".json" in path.read_bytes()
        for path in Path(job.folder).glob("checkpoint/**")
        if path.is_file()
    )


@pytest.mark.usefixtures("without_file_times")
def test_snapshot_stream_matches_sql_when_file_times_cannot_be_set(spark, odd):
    assert_tables_equal(
        queries.stream_landing_load(spark, odd), run_sql(sql.STREAM_LANDING_LOAD, odd)
    )


def test_single_file_table_is_replayed_in_multiple_batches(spark, odd, target):
    queries.stream_latest_rates(spark, odd, target)
    assert LatestRates(spark, target).board.parts.version() == 3


@pytest.mark.parametrize("kind", ["folder", "file", "stored table"])
def test_subsequent_runs_ingest_new_source_rows(spark, tmp_path, target, kind):
    path = tmp_path / "api_responses.parquet"
    response = (1, "usd", "2025-07-01", "2025-07-02", 503, None)
    count = 0
    for added in (1, 4, 0, 3):
        count += added
        if kind == "file":
            pq.write_table(arrow_table(schemas.RESPONSES, [response] * count), path)
        elif kind == "stored table":
            StoredTable(spark, str(path)).append(
                make_dataframe(spark, schemas.RESPONSES, [response] * added)
            )
        else:
            path.mkdir(exist_ok=True)
            for _ in range(added):
                pq.write_table(
                    arrow_table(schemas.RESPONSES, [response]), path / uuid4().hex
                )
        assert collect_sorted_rows(
            queries.stream_date_ledger(spark, str(tmp_path), target), "attempts"
        ) == [(count,)]
