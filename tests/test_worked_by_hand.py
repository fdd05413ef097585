"""Edge-case tests for each report, with expected results calculated by hand rather than with SQL."""

from statistics import stdev

import pytest

from rateflow.registry import QUERIES
from tests.support import (
    make_change_log,
    make_payload,
    collect_sorted_rows,
    make_request_info,
)

ONE, TWO, THREE, FOUR, FIVE = (f"2025-07-0{day}" for day in range(1, 6))
GOOD = make_payload(USDMXN=18)
REFUSAL = make_payload(False)
PAIRS = [("USDMXN", "MXN", "fiat"), ("USDEUR", "EUR", "fiat")]


@pytest.fixture
def run(spark, tables):
    """Return a function that populates the given tables, runs a query, and returns its sorted rows."""

    def run_query(name, columns=None, **rows_by_table):
        for table, rows in rows_by_table.items():
            tables.put(table, rows)
        return collect_sorted_rows(QUERIES[name](spark, tables.folder), columns)

    tables.put("rate_feeds", [(1, "usd", "acme")], "feed_id process_name provider")
    tables.put("currency_pairs", PAIRS)
    return run_query


def make_request(request_id, *dates, status="Requested", at=None, done=None):
    return request_id, "usd", status, make_request_info(*dates), at, done


def make_ledger_entry(request_id, day, status, done=None, process="usd"):
    return request_id, process, day, status, 1, None, done


def make_responses(*calls):
    """Build response rows from ``(date, timestamp, body)`` (status 200) or ``(date, timestamp, status)`` (no body)."""
    return [
        (
            index,
            "usd",
            day,
            timestamp,
            *((200, response) if isinstance(response, str) else (response, None)),
        )
        for index, (day, timestamp, response) in enumerate(calls)
    ]


def make_series_log(*rows):
    """Build the change log for a single series from ``(quote_id, date, rate, timestamp)`` tuples."""
    return [(quote_id, 1, "USDMXN", *rest) for quote_id, *rest in rows]


@pytest.fixture
def disputed(tables):
    """Seed requests and four ledger dates: completed, conflicting, two unrecognized statuses, other process only."""
    requests = [
        make_request(1, FOUR, THREE, TWO, ONE, ONE),
        make_request(2, FOUR, status="Failed: 1", at=ONE),
        make_request(3),
    ]
    tables.put(
        "ct_request_info",
        [
            *requests,
            make_request(4, FIVE, status="requested"),
            make_request(5, FIVE, "2025-02-30"),
        ],
    )
    ledger = [
        make_ledger_entry(1, ONE, "Completed"),
        make_ledger_entry(1, TWO, "Failed"),
        make_ledger_entry(1, TWO, "Failed"),
        make_ledger_entry(9, TWO, "Completed"),
    ]
    ledger += [
        make_ledger_entry(9, THREE, "Running"),
        make_ledger_entry(9, THREE, "completed"),
        make_ledger_entry(1, FOUR, "Completed", process="USD"),
    ]
    tables.put("ct_extracted_dates", ledger)


@pytest.mark.usefixtures("disputed")
def test_all_ledger_statuses_per_date_are_reported_verbatim(run):
    expected = [
        (1, ONE, "Completed", 1, 1),
        (1, TWO, "Completed", 1, 0),
        (1, TWO, "Failed", 2, 2),
        (1, THREE, "Running", 1, 0),
        (1, THREE, "completed", 1, 0),
        (1, FOUR, "Untracked", 0, 0),
        (2, FOUR, "Untracked", 0, 0),
    ]
    assert run("requested_date_status") == expected
    assert run("request_work_items") == [row[:3] for row in expected]


@pytest.mark.usefixtures("disputed")
def test_date_with_conflicting_statuses_appears_in_multiple_buckets(run):
    expected = [
        (1, [ONE, TWO], [TWO], [THREE], [FOUR]),
        (2, [], [], [], [FOUR]),
        (3, [], [], [], []),
    ]
    assert run("request_status_buckets") == expected


@pytest.mark.usefixtures("disputed")
def test_dates_with_null_request_time_are_queued_last(run):
    expected = [
        ("usd", TWO, True, 1, None, 2),
        ("usd", THREE, True, 1, None, 3),
        ("usd", FOUR, False, 2, ONE, 1),
    ]
    assert run("fetch_work_list") == expected


def test_compaction_breaks_ties_by_request_and_then_by_status(run):
    ledger = [
        make_ledger_entry(9, ONE, "Failed"),
        make_ledger_entry(1, ONE, "Completed", TWO),
        make_ledger_entry(2, ONE, "completed", TWO),
    ]
    ledger += [
        make_ledger_entry(2, ONE, "Running", TWO),
        make_ledger_entry(3, TWO, "Failed"),
        make_ledger_entry(3, TWO, "Failed"),
    ]
    expected = [
        ("usd", ONE, 2, "Running", TWO, 4, 3, True),
        ("usd", TWO, 3, "Failed", None, 2, 1, False),
    ]
    assert run("compact_date_ledger", ct_extracted_dates=ledger) == expected


def test_retries_stop_at_first_success_and_later_calls_are_redundant(run):
    responses = make_responses(
        (ONE, THREE, GOOD),
        (ONE, ONE, 503),
        (ONE, TWO, REFUSAL),
        (ONE, FOUR, 500),
        (TWO, TWO, None),
    )
    requests = [
        make_request(1, ONE, THREE, ONE),
        make_request(2, ONE, TWO, FOUR),
        make_request(3, THREE),
        make_request(4),
    ]
    tables = {
        "ct_request_info": requests,
        "api_responses": responses,
        "ct_extracted_dates": [make_ledger_entry(9, THREE, "Completed")],
    }
    assert run("extract_retry_rounds", **tables) == [
        (1, "Completed", 3, 0, 3),
        (2, "Failed", None, 2, 4),
        (3, "Completed", 1, 0, 0),
        (4, "Completed", 1, 0, 0),
    ]
    assert run("service_call_usage") == [("acme", ONE, 5, 1, 3, 1)]


def test_requests_are_grouped_transitively_by_shared_not_adjacent_dates(run):
    requests = [
        make_request(5, ONE, TWO),
        make_request(3, TWO, THREE),
        make_request(4, THREE),
        make_request(1, FOUR, FOUR),
        make_request(2),
    ]
    expected = [(1, 1, 1, 1), (2, 2, 1, 0), (3, 3, 3, 3), (4, 3, 3, 3), (5, 3, 3, 3)]
    assert run("overlapping_request_groups", ct_request_info=requests) == expected


def test_turnaround_uses_lower_median_and_inclusive_one_day_threshold(run):
    end_times = [
        f"{TWO} 00:00:10.9",
        f"{TWO} 00:01",
        f"{THREE} 00:00:00.5",
        f"{THREE} 00:00:01",
        ONE,
        None,
    ]
    requests = [
        make_request(request_id, status="Completed", at=TWO, done=end)
        for request_id, end in enumerate(end_times)
    ]
    requests += [
        make_request(7, status="Failed: 2", at="2025-07-06", done="2025-07-09"),
        make_request(8, at="2025-07-07"),
    ]
    assert run("request_turnaround", ct_request_info=[*requests, make_request(9)]) == [
        ("usd", "2025-06-30", 7, 6, 0, 1, 60, 86_401, 3),
        ("usd", "2025-07-07", 1, 0, 1, 0, None, None, 0),
    ]


def test_responses_are_classified_by_first_matching_outcome(run):
    statuses_and_bodies = [
        None,
        206,
        "[]",
        GOOD[:-1],
        '{"success": "true"}',
        GOOD,
        GOOD,
        GOOD,
    ]
    responses = [
        *make_responses(*((ONE, TWO, value) for value in statuses_and_bodies)),
        (99, "fuel", ONE, TWO, 200, GOOD),
    ]
    assert run(
        "response_failure_report",
        "outcome responses processes share",
        api_responses=responses,
    ) == [
        ("bad_json", 2, 1, 0.25),
        ("http_error", 1, 1, 0.125),
        ("no_response", 1, 1, 0.125),
        ("not_successful", 1, 1, 0.125),
        ("success", 3, 1, 0.375),
    ]


def test_quotes_use_only_latest_valid_file_version(run):
    latest_payload = '{"quotes": {"USDMXN": 1, "USDEUR": "n/a", "usdx": -5e-11, "BIG": 1e19, "USDMXN": 2}, "success": true}'
    files = [
        (ONE, ONE, make_payload(USDJPY=150)),
        (ONE, TWO, latest_payload),
        (ONE, TWO, latest_payload),
        (ONE, THREE, REFUSAL),
    ]
    files += [(TWO, ONE, GOOD), (TWO, TWO, '{"quotes": [1], "success": true}')]
    files += [(THREE, ONE, GOOD), (THREE, TWO, '{"quotes": "none", "success": true}')]
    raw = [(1, f"{day}.json", modified, text) for day, modified, text in files]
    assert run(
        "raw_quotes_long", "date_val pair rate updated_at known", fx_raw=raw
    ) == [
        (ONE, "BIG", None, TWO, False),
        (ONE, "USDEUR", None, TWO, True),
        (ONE, "USDMXN", 2, TWO, True),
        (ONE, "usdx", -1e-10, TWO, False),
    ]


def test_weekly_close_is_last_updated_row_of_latest_date(run, tables):
    rows = [
        (1, ONE, 10, FIVE),
        (2, TWO, 30, None),
        (3, TWO, 12, TWO),
        (4, TWO, 11, TWO),
        (5, None, 1, None),
    ]
    rows += [(6, "2025-07-07", 9, None), (7, "2025-07-13", None, None)]
    tables.put(
        "cv_exchange_rates",
        [(1, *row) for row in rows],
        "feed_id id date_val usdmxn updated_at",
    )
    expected = [
        (1, 12, -2),
        (2, 12, 18),
        (3, 12, 0),
        (4, 12, -1),
        (6, None, None),
        (7, None, None),
    ]
    assert run("week_last_value", "id last_weekly_value diff_to_last") == expected


def test_daily_changes_round_half_away_from_zero_and_keep_rows_without_baseline(run):
    log = make_change_log({"USDMXN": [200, 199.99, 0, 5, None, ..., -4, -5]})
    changes = [
        change
        for _, change in run(
            "day_over_day_all_pairs", "date_val prc_change", rate_history=log
        )
    ]
    assert changes == [-0.01, -100, None, None, 25]


def test_week_over_week_all_pairs_uses_corrected_rates(run):
    log = make_series_log(
        (1, ONE, 10, ONE),
        (2, TWO, 99, TWO),
        (3, TWO, 20, TWO),
        (4, "2025-07-07", 30, "2025-07-09"),
    )
    log += make_series_log(
        (5, "2025-07-08", None, "2025-07-08"), (6, "2025-07-21", 1, "2025-07-21")
    )
    columns = "week_comparison_text diff_last_val percentage_diff_max_val diff_avg_val slope last_updated_run"
    rows = run("week_over_week_all_pairs", columns, rate_history=log)
    assert rows == [("2025-06-30/2025-07-07", None, -50, -15, "SAME", "2025-07-09")]


def test_point_in_time_rates_exclude_quotes_recorded_at_cutoff(run):
    before_cutoff = "2025-05-31 23:59:59"
    cutoff = "2025-06-01"
    log = make_series_log(
        (1, "2025-05-01", 5, before_cutoff),
        (2, "2025-05-01", None, cutoff),
        (3, "2025-05-02", 7, cutoff),
    )
    log += make_series_log(
        (4, "2025-05-03", None, before_cutoff), (5, "2025-05-03", None, ONE)
    )
    expected = [
        ("2025-05-01", 5, before_cutoff, None, True),
        ("2025-05-03", None, before_cutoff, None, False),
    ]
    assert (
        run(
            "rates_as_known_at",
            "date_val known_rate known_since current_rate restated",
            rate_history=log,
        )
        == expected
    )


def test_correction_is_late_from_start_of_monday_and_counts_only_if_week_changes(run):
    log = make_series_log(
        (1, ONE, 10, ONE),
        (2, TWO, 8, "2025-07-06 23:59:59"),
        *[(3, ONE, 7, "2025-07-07")] * 2,
    )
    log += make_series_log(
        (4, "2025-07-08", 5, "2025-07-08"), (5, "2025-07-07", 4, "2025-07-15")
    )
    assert run("late_correction_impact", rate_history=log) == [
        (1, "USDMXN", "2025-06-30", 8, 8, 10, 8, 1)
    ]


def test_request_ledger_reconciliation_reports_three_mismatch_types(run):
    requests = [
        make_request(1, ONE, TWO, THREE, status="Completed"),
        make_request(2, "no date", status="Completed"),
    ]
    ledger = [
        make_ledger_entry(9, ONE, "Completed"),
        make_ledger_entry(1, TWO, "Failed"),
        make_ledger_entry(1, FIVE, "Failed"),
        make_ledger_entry(2, FIVE, "Failed"),
    ]
    assert run(
        "request_ledger_reconciliation",
        ct_request_info=requests,
        ct_extracted_dates=ledger,
    ) == [
        (1, "completed_too_early", 2, TWO, THREE),
        (1, "unlisted_date", 1, FIVE, FIVE),
        (9, "unknown_request", 1, ONE, ONE),
    ]


def test_only_valid_files_count_as_loaded_or_landed(run):
    ledger = [
        *(make_ledger_entry(1, day, "Completed") for day in (ONE, TWO, THREE)),
        make_ledger_entry(1, FOUR, "completed"),
    ]
    raw = [
        (1, f"{ONE}.json", ONE, GOOD),
        (1, f"{TWO}.json", ONE, REFUSAL),
        (1, f"{FOUR}.json", ONE, GOOD),
    ]
    landing_files = [
        (1, f"{TWO}.json", ONE, GOOD),
        (1, f"backup/{THREE}.json", ONE, GOOD),
    ]
    tables = {
        "ct_extracted_dates": ledger,
        "fx_raw": raw,
        "landing_files": landing_files,
    }
    expected = [(TWO, "awaiting_load"), (THREE, "lost"), (FOUR, "not_in_ledger")]
    assert run("ledger_raw_reconciliation", "date_val finding", **tables) == expected


def test_rates_are_reconciled_to_ten_decimals_on_shared_dates(run, tables):
    columns = "id feed_id date_val usdmxn usdeur usdjpy usdgbp usdxcg"
    tables.put(
        "cv_exchange_rates",
        [(7, 1, ONE, 18, 1, None, 3, 9), (8, 1, TWO, 1, 1, 1, 1, 1)],
        columns,
    )
    raw = [
        (
            1,
            f"{ONE}.json",
            ONE,
            make_payload(
                USDMXN=18.00000000004, USDEUR=1.00000000005, USDJPY=150, USDGBP="3"
            ),
        )
    ]
    assert run(
        "raw_wide_reconciliation", "id pair raw_rate wide_rate finding", fx_raw=raw
    ) == [
        (7, "USDEUR", 1.0000000001, 1, "different"),
        (7, "USDGBP", None, 3, "only_wide"),
        (7, "USDJPY", 150, None, "only_raw"),
    ]


def test_drift_counts_each_payload_version_once(run):
    drifted_payload = (
        f'{{"success": true, "date": "{ONE}", "quotes": {{"USDMXN": 0, "usdeur": 1}}}}'
    )
    raw = [(1, f"{ONE}.json", ONE, drifted_payload)] * 2 + [
        (2, f"{TWO}.json", ONE, drifted_payload)
    ]
    raw += [(2, f"{TWO}.json", TWO, make_payload()), (2, f"{THREE}.json", ONE, REFUSAL)]
    assert run("payload_drift", fx_raw=raw) == [
        ("bad_value", "USDMXN", 2, 2, ONE, TWO),
        ("no_quotes", "quotes", 1, 1, TWO, TWO),
        ("unknown_pair", "usdeur", 2, 2, ONE, TWO),
        ("wrong_date", "date", 2, 1, TWO, TWO),
    ]


def test_coverage_is_reported_for_subscribed_pairs_with_a_column(run, tables):
    tables.put(
        "rate_feeds",
        [(1, ["USDMXN", "USDMXN", "USDXCG", "usdeur"]), (2, ["USDEUR"])],
        "feed_id pairs",
    )
    rows = [(ONE, 5), (TWO, 3), (THREE, 0), (FIVE, None), (None, 9)]
    tables.put(
        "cv_exchange_rates", [(1, *row) for row in rows], "feed_id date_val usdmxn"
    )
    assert run("pair_coverage_profile") == [
        (1, "USDMXN", 4, 1, 1, 3, 5, TWO, 3),
        (1, "USDXCG", 4, 4, 0, None, None, None, None),
        (2, "USDEUR", 0, 0, 0, None, None, None, None),
    ]


def test_rates_are_forward_filled_only_between_valid_rates(run):
    log = make_change_log({"USDMXN": [None, 5, 0, ..., 7, -1], "USDEUR": [0]})
    expected = [
        ("2024-01-02", 5, 0),
        ("2024-01-03", 5, 1),
        ("2024-01-04", 5, 2),
        ("2024-01-05", 7, 0),
    ]
    assert (
        run("daily_rates_forward_filled", "date_val rate days_old", rate_history=log)
        == expected
    )


def test_gaps_count_only_full_monday_to_sunday_weeks(run):
    log = make_change_log({"USDMXN": [1, *[...] * 12, 2, *[None] * 7, 3, 0]})
    assert run("missing_date_ranges", rate_history=log) == [
        (1, "USDMXN", "2024-01-02", "2024-01-13", 12, 0, 1, 2),
        (1, "USDMXN", "2024-01-15", "2024-01-21", 7, 1, 2, 3),
    ]


def test_spike_requires_more_than_ten_percent_deviation_from_lower_median(run):
    baseline = [100, 100, 105, 105]
    series = {
        "AT": [*baseline, 110],
        "PAST": [*baseline, 110.5],
        "SHORT": [1, 1, 9],
        "STALE": [1, 1, 1, *[...] * 5, 9],
    }
    alerts = run(
        "rate_spike_alerts",
        "pair baseline baseline_days deviation_pct",
        rate_history=make_change_log(series),
    )
    assert alerts == [("PAST", 100, 4, 10.5)]


def test_frozen_run_requires_five_days_and_is_usual_only_if_most_days_are_frozen(run):
    series = {"HALF": [1] * 5 + [2] * 4 + [..., 2], "PEG": [1] * 5 + [2] * 4}
    expected = [("HALF", "2024-01-05", 5, False), ("PEG", "2024-01-05", 5, True)]
    assert (
        run(
            "frozen_rate_runs",
            "pair run_end run_days usual",
            rate_history=make_change_log(series),
        )
        == expected
    )


def test_period_is_compared_only_with_immediately_preceding_period(run):
    rates_by_date = {"2024-12-31": 4, "2025-01-01": 5, "2025-03-31": 2}
    log = make_series_log(
        *(
            (quote_id, day, rate, day)
            for quote_id, (day, rate) in enumerate(rates_by_date.items())
        )
    )
    columns = "grain period_start days open_rate close_rate avg_rate prc_change"
    assert run("period_rate_summaries", columns, rate_history=log) == [
        ("month", "2024-12-01", 1, 4, 4, 4, None),
        ("month", "2025-01-01", 1, 5, 5, 5, 25),
        ("month", "2025-03-01", 1, 2, 2, 2, None),
        ("quarter", "2024-10-01", 1, 4, 4, 4, None),
        ("quarter", "2025-01-01", 2, 5, 2, 3.5, -50),
        ("week", "2024-12-30", 2, 4, 5, 4.5, None),
        ("week", "2025-03-31", 1, 2, 2, 2, None),
        ("year", "2024-01-01", 1, 4, 4, 4, None),
        ("year", "2025-01-01", 2, 5, 2, 3.5, -50),
    ]


def test_movers_that_tie_after_rounding_are_ordered_by_name(run):
    closes = {"D": 101.004, "B": 99, "C": 101, "A": 100, "E": 50}
    log = make_change_log(
        {pair: [100, *[...] * 6, close, 0] for pair, close in closes.items()}
    )
    expected = [(1, "E", -50), (2, "B", -1), (3, "C", 1)]
    assert (
        run("top_weekly_movers", "position pair prc_change", rate_history=log)
        == expected
    )


def test_week_without_slope_ends_streak(run):
    log = make_change_log(
        {
            "USDMXN": [
                rate
                for close in (9, 8, 7, ..., 6, 5, 5)
                for rate in (close, *[...] * 6)
            ]
        }
    )
    assert run(
        "slope_streaks", "first_week slope weeks start_rate end_rate", rate_history=log
    ) == [
        ("2024-01-08", "INCREASE", 2, 9, 7),
        ("2024-02-05", "INCREASE", 1, 6, 5),
        ("2024-02-12", "SAME", 1, 5, 5),
    ]


def test_rolling_window_includes_29_preceding_days(run):
    log = make_change_log({"USDMXN": [100, 110, 99, *[...] * 26, 51, 51]})
    rows = run(
        "rolling_rate_statistics",
        "date_val window_days max_rate mean_rate volatility",
        rate_history=log,
    )
    assert [row[1:4] for row in rows] == [
        (1, 100, 100),
        (2, 110, 105),
        (3, 110, 103),
        (4, 110, 90),
        (4, 110, 77.75),
    ]
    assert [row[4] for row in rows] == pytest.approx(
        [None, None, *[stdev([10, -10])] * 2, stdev([10, -10, 0])]
    )


def test_max_drawdown_breaks_ties_by_earliest_date_and_recovers_at_peak_rate(run):
    log = make_change_log(
        {"FALLS": [10, 10, 5, 10, 20, 10], "RISES": [1, 2], "STAYS_DOWN": [3, 2]}
    )
    assert run(
        "max_drawdown",
        "pair peak_date trough_date drawdown_pct recovery_date",
        rate_history=log,
    ) == [
        ("FALLS", "2024-01-01", "2024-01-03", 50, "2024-01-04"),
        ("RISES", "2024-01-01", "2024-01-01", 0, "2024-01-02"),
        ("STAYS_DOWN", "2024-01-01", "2024-01-02", 33.3333, None),
    ]


def test_consensus_is_lower_median_and_events_use_rate_from_earlier_date(run):
    rates = [99, 100, 101, 101.01, 0]
    log = [
        row
        for feed_id, rate in enumerate(rates)
        for row in make_change_log({"USDMXN": [rate]}, TWO, feed_id)
    ]
    assert run("feed_consensus_rates", rate_history=log) == [
        ("USDMXN", TWO, 4, 100, 99, 101.01, 1)
    ]
    events = [
        (1, f"{TWO} 23:59", 2.0),
        (2, THREE, 2.5),
        (3, "2030-01-01", None),
        (4, None, 1.0),
    ]
    expected = [
        (1, None, None, None),
        (2, TWO, 100, 250),
        (3, TWO, 100, None),
        (4, None, None, None),
    ]
    assert (
        run("convert_event_amounts", "event_id rate_date rate mxn_value", events=events)
        == expected
    )


def test_cross_rates_require_both_rates_from_same_feed_and_date(run):
    log = make_change_log(
        {"USDMXN": [20, 0, 20], "USDEUR": [0.8, 0.8, ...], "USDXXX": [1]}
    ) + make_change_log({"USDEUR": [1]}, feed_id=2)
    assert run("cross_rates_in_mxn", rate_history=log) == [
        (1, "2024-01-01", "USDEUR", "EUR", 25, 0.04)
    ]


def test_linked_currencies_require_at_least_thirty_overlapping_daily_changes(run):
    rates = [100 + day * 7 % 11 for day in range(31)]
    series = {
        "A": rates,
        "B": [2 * rate for rate in rates],
        "SHORT": rates[:30],
        "PEG": [1] * 31,
    }
    series["OPPOSITE"] = [10_000 / rate for rate in rates]
    pairs = [(pair, pair, "fiat") for pair in [*series, "UNQUOTED"]]
    assert run(
        "linked_currency_groups",
        rate_history=make_change_log(series),
        currency_pairs=pairs,
    ) == [
        ("A", "A", 2, 1),
        ("B", "A", 2, 1),
        *((pair, pair, 1, 0) for pair in ("OPPOSITE", "PEG", "SHORT", "UNQUOTED")),
    ]


def test_rate_streams_deduplicate_and_older_dates_do_not_overwrite_latest_rate(run):
    log = make_series_log(
        (1, TWO, 5, TWO),
        (2, TWO, 6, THREE),
        (3, ONE, 7, FIVE),
        (4, FOUR, 0, FOUR),
        (5, FOUR, None, FOUR),
    )
    log += [(6, 1, "usdmxn", ONE, None, ONE), log[0]]
    verdicts = [
        verdict
        for _, verdict in run(
            "stream_quote_intake", "quote_id verdict", rate_history=log
        )
    ]
    assert verdicts == [
        "ok",
        "ok",
        "ok",
        "nonpositive_rate",
        "null_rate",
        "unknown_pair",
    ]
    assert run("stream_latest_rates") == [(1, "USDMXN", TWO, 6, THREE, 2)]


def test_response_streams_preserve_completed_status_and_use_end_exclusive_windows(run):
    responses = make_responses(
        (ONE, f"{TWO} 05:59:59", GOOD),
        (ONE, f"{TWO} 06:00", 503),
        (TWO, f"{TWO} 06:00", REFUSAL),
    )
    assert run("stream_date_ledger", api_responses=responses) == [
        ("usd", ONE, "Completed", 2, 1, f"{TWO} 05:59:59", f"{TWO} 06:00:00"),
        ("usd", TWO, "Failed", 1, 1, None, f"{TWO} 06:00:00"),
    ]
    assert run(
        "stream_fetch_failure_windows", "window_start responses failures failure_share"
    ) == [
        (f"{ONE} 06:00:00", 1, 0, 0),
        *(
            (start, 3, 2, 2 / 3)
            for start in (f"{ONE} 12:00:00", f"{ONE} 18:00:00", TWO)
        ),
        (f"{TWO} 06:00:00", 2, 2, 1),
    ]
