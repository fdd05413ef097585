"""End-to-end tests of consecutive daily runs on one target, with interruptions at every stage."""

from datetime import datetime
from pathlib import Path

from rateflow.plans.daily_run import run_daily
from rateflow.plans.extract.run import COUNTED, ExtractRun
from rateflow.plans.quality.health import check_health
from rateflow.sources.stored import StoredTable
from tests.support import (
    read_folder_contents,
    make_payload,
    collect_sorted_rows,
    stopped_before_commit,
    make_request_info,
)

CLOSING_COLUMNS = "curr_first_week_day prev_last_val curr_last_val slope"


def test_consecutive_daily_runs_build_fact_table_from_requests(spark, tables, target):
    tables.put("rate_feeds", [(1, "usd")], "feed_id process_name")
    tables.put(
        "ct_request_info",
        [
            (
                1,
                "usd",
                "Requested",
                make_request_info("2025-07-04", "2025-07-11"),
                "2025-07-12",
                None,
            )
        ],
    )
    # The second file's modification time is after both runs, but the payload fetched for its date takes precedence.
    files = [
        ("2025-06-27.json", "2025-06-28", 20),
        ("2025-07-04.json", "2030-01-01", 99),
    ]
    tables.put(
        "fx_raw",
        [
            (1, name, modified, make_payload(USDMXN=rate))
            for name, modified, rate in files
        ],
    )
    responses = [(1, "usd", "2025-07-04", "2025-07-15", 200, make_payload(USDMXN=19))]
    tables.put("api_responses", responses)
    fact_df = run_daily(tables.catalog, target, datetime(2025, 7, 16))
    assert collect_sorted_rows(fact_df, CLOSING_COLUMNS) == [
        ("2025-06-30", 20, 19, "INCREASE")
    ]
    assert read_folder_contents(f"{target}/errors") == {"1/2025-07-11.err": ""}

    wide_table = StoredTable(spark, f"{target}/cv_exchange_rates")
    june_files = wide_table.read([202506]).inputFiles()
    tables.put(
        "api_responses",
        [
            *responses,
            (2, "usd", "2025-07-11", "2025-07-16", 200, make_payload(USDMXN=21)),
        ],
    )
    for table in (
        "ct_extracted_dates",
        "fx_raw",
        "cv_exchange_rates",
        "source_key_checks",
        "week_over_week",
    ):
        with stopped_before_commit(table, version=2):
            run_daily(tables.catalog, target, datetime(2025, 7, 17))
    fact_df = run_daily(tables.catalog, target, datetime(2025, 7, 17))
    assert collect_sorted_rows(fact_df, CLOSING_COLUMNS) == [
        ("2025-06-30", 20, 19, "INCREASE"),
        ("2025-07-07", 19, 21, "DECREASE"),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{target}/ct_request_info").read(), "status"
    ) == [("Completed",)]
    assert StoredTable(spark, f"{target}/fx_raw").read().count() == 4
    assert collect_sorted_rows(wide_table.read(), "id") == [(1,), (2,), (3,)]
    assert wide_table.read([202506]).inputFiles() == june_files


def test_later_run_ingests_new_request_and_upserts_regardless_of_stored_timestamp(
    spark, tables, target
):
    tables.put("rate_feeds", [(1, "usd")], "feed_id process_name")
    files = [
        ("2025-07-04.json", "2025-07-05", 20),
        ("2025-07-11.json", "2025-07-17 09:00", 99),
    ]
    tables.put(
        "fx_raw",
        [
            (1, name, modified, make_payload(USDMXN=rate))
            for name, modified, rate in files
        ],
    )
    first_request = (1, "usd", "Requested", make_request_info(), "2025-07-12", None)
    tables.put("ct_request_info", [first_request])
    assert collect_sorted_rows(
        run_daily(tables.catalog, target, datetime(2025, 7, 16)), "curr_last_val"
    ) == [(99,)]

    tables.put(
        "ct_request_info",
        [
            first_request,
            (2, "usd", "Requested", make_request_info("2025-07-11"), None, None),
        ],
    )
    tables.put(
        "api_responses",
        [(1, "usd", "2025-07-11", "2025-07-16", 200, make_payload(USDMXN=19))],
    )
    assert collect_sorted_rows(
        run_daily(tables.catalog, target, datetime(2025, 7, 17)), "curr_last_val"
    ) == [(19,)]
    requests = collect_sorted_rows(
        tables.catalog.kept_in(target)["ct_request_info"], "id status ts_completed"
    )
    assert requests == [(1, "Completed", "2025-07-16"), (2, "Completed", "2025-07-17")]

    commits = sorted(Path(target).glob("*/commits/*.json"))
    health = check_health(tables.catalog, target, datetime(2025, 7, 24, 0, 0, 1))
    assert collect_sorted_rows(health.summary) == [(1, 2, "2025-07-17", 0, "warn")]
    assert health.failed == ["freshness", "ledger_raw"]
    assert collect_sorted_rows(
        health.reports["ledger_raw"].results, "date_val finding"
    ) == [("2025-07-04", "not_in_ledger")]
    assert sorted(Path(target).glob("*/commits/*.json")) == commits


def test_daily_run_loads_files_landed_by_separate_extract_run(spark, tables, target):
    tables.put("rate_feeds", [(1, "usd")], "feed_id process_name")
    tables.put(
        "ct_request_info",
        [(1, "usd", "Failed: 1", make_request_info("2025-07-04"), None, None)],
    )
    tables.put(
        "api_responses",
        [(1, "usd", "2025-07-04", "2025-07-05", 200, make_payload(USDMXN=19))],
    )
    ExtractRun(tables.catalog, target, datetime(2025, 7, 15), COUNTED).run()
    run_daily(tables.catalog, target, datetime(2025, 7, 16))
    assert collect_sorted_rows(
        tables.catalog.kept_in(target)["cv_exchange_rates"], "usdmxn updated_at"
    ) == [(19, "2025-07-15")]
