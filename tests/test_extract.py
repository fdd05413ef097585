"""Tests for the extract job and related jobs, using a small scenario with hand-computed expected results."""

import json
from datetime import datetime
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from rateflow.plans.extract import queries
from rateflow.plans.extract.requests import ingest_new_requests
from rateflow.plans.extract.run import COUNTED, ExtractRun
from rateflow.sources.service import RateService
from rateflow.sources.stored import StoredTable
from tests.support import (
    read_folder_contents,
    make_payload,
    write_file,
    collect_sorted_rows,
    stopped_before_commit,
    make_request_info,
)

NOW = "2025-07-16"
ASKED = "2025-07-10"
EARLIER = "2025-07-11"
RUN_TIME = datetime.fromisoformat(NOW)
DONE, RECOVERS, KEEPS_FAILING, NEW, UNANSWERED, RUNNING = (
    f"2025-07-0{day}" for day in range(1, 7)
)
GOOD = make_payload(USDMXN=18.5)
REFUSAL = make_payload(False)
REQUEST_COLUMNS = "id process_name status additional_info"

EXPECTED_FILES = {
    "landing": {f"1/{day}.json": GOOD for day in (RECOVERS, NEW, RUNNING)},
    "errors": {f"1/{KEEPS_FAILING}.err": REFUSAL, f"1/{UNANSWERED}.err": ""},
}
EXPECTED_LEDGER = [
    (1, DONE, "Completed", NOW),
    (1, RECOVERS, "Completed", NOW),
    (1, NEW, "Completed", NOW),
    (2, KEEPS_FAILING, "Failed", EARLIER),
    (2, UNANSWERED, "Failed", NOW),
    (8, RUNNING, "Running", EARLIER),
    (9, NEW, "Completed", EARLIER),
]
EXPECTED_REQUESTS = [
    (1, "Completed", NOW),
    (2, "Failed", None),
    (3, "Completed", NOW),
    (4, "Requested", None),
    (5, "Failed: 1", None),
    (6, "Completed", NOW),
    (7, "Requested", None),
]


@pytest.fixture
def story(tables):
    tables.put("rate_feeds", [(1, "usd")], "feed_id process_name")
    requests = [
        (1, "usd", "Failed", make_request_info(DONE, RECOVERS, NEW, NEW)),
        (2, "usd", "Requested", make_request_info(KEEPS_FAILING, UNANSWERED)),
        (3, "usd", "Requested", make_request_info()),
        (4, "usd", "Requested", make_request_info(NEW, "2025-02-30")),
        (5, "usd", "Failed: 1", make_request_info(NEW)),
        (6, "usd", "Requested", make_request_info(RUNNING)),
        (7, "fuel", "Requested", make_request_info(NEW)),
    ]
    tables.put("ct_request_info", [(*request, ASKED, None) for request in requests])
    ledger_rows = [
        (1, "usd", DONE, "Completed"),
        (1, "usd", RECOVERS, "Failed"),
        (2, "usd", KEEPS_FAILING, "Failed"),
        (8, "usd", RUNNING, "Running"),
        (9, "fuel", NEW, "Completed"),
    ]
    tables.put("ct_extracted_dates", [(*row, 1, ASKED, EARLIER) for row in ledger_rows])
    responses = [
        (DONE, GOOD),
        (RECOVERS, REFUSAL),
        (RECOVERS, GOOD),
        (KEEPS_FAILING, GOOD),
        (KEEPS_FAILING, REFUSAL),
    ]
    responses += [(NEW, GOOD), (RUNNING, GOOD)]
    tables.put(
        "api_responses",
        [
            (response_id, "usd", day, NOW, 200, body)
            for response_id, (day, body) in enumerate(responses)
        ],
    )
    return tables


def assert_finished(run, target):
    assert {
        name: read_folder_contents(f"{target}/{name}") for name in EXPECTED_FILES
    } == EXPECTED_FILES
    assert (
        collect_sorted_rows(
            run.ledger.read(), "request_id extract_date status ts_completed"
        )
        == EXPECTED_LEDGER
    )
    assert (
        collect_sorted_rows(run.requests.read(), "id status ts_completed")
        == EXPECTED_REQUESTS
    )
    assert collect_sorted_rows(run.set_aside.read(), "id problem") == [(4, "bad_date")]


def test_run_lands_files_and_updates_ledger_and_requests_idempotently(story, target):
    for _ in range(2):
        run = ExtractRun(story.catalog, target, RUN_TIME)
        run.run()
        assert_finished(run, target)
        assert run.ledger.version() == run.requests.version() == 1
    with pytest.raises(ValueError, match="already holds a run"):
        ExtractRun(story.catalog, target, datetime(2025, 7, 15)).run()


def test_run_recovers_from_interruption_at_every_step(story, target):
    for table in (
        "files",
        "verdicts",
        "set_aside",
        "ct_extracted_dates",
        "ct_request_info",
    ):
        run = ExtractRun(story.catalog, target, RUN_TIME)
        with stopped_before_commit(table):
            run.run()
        assert not run.requests.exists()
        assert run.ledger.exists() == (table == "ct_request_info")
    ExtractRun(story.catalog, target, RUN_TIME).run()
    assert_finished(run, target)


def test_next_run_retries_only_failures(story, target):
    ExtractRun(story.catalog, target, RUN_TIME).run()
    story.put(
        "api_responses",
        [
            (1, "usd", KEEPS_FAILING, NOW, 200, GOOD),
            (2, "usd", UNANSWERED, NOW, 200, GOOD),
        ],
    )
    run = ExtractRun(story.catalog, target, datetime(2025, 7, 17))
    request_results = collect_sorted_rows(
        run.run().verdicts, "id status ts_completed problem"
    )
    assert request_results == [
        (2, "Completed", "2025-07-17", None),
        (4, "Requested", None, "bad_date"),
    ]
    assert (
        collect_sorted_rows(run.ledger.read().where("request_id = 2"), "status")
        == [("Completed",)] * 2
    )
    assert run.ledger.read().count() == len(EXPECTED_LEDGER)
    assert run.requests.read().count() == len(EXPECTED_REQUESTS)


def test_nothing_is_written_when_no_request_is_pending(story, target):
    story.put(
        "ct_request_info", [(1, "usd", "Completed", make_request_info(NEW), ASKED, NOW)]
    )
    assert ExtractRun(story.catalog, target, RUN_TIME).run().nothing_pending
    assert not Path(target).exists()


def test_only_successful_responses_overwrite_landed_payloads(story, target, tmp_path):
    for day in (DONE, KEEPS_FAILING, NEW):
        write_file(tmp_path / f"in/1/{day}.json", "old")
    run = ExtractRun(
        story.catalog,
        target,
        RUN_TIME,
        landing_folder=f"{tmp_path}/in",
        error_folder=f"{tmp_path}/err",
    )
    run.land_files(run.decide())
    unchanged_files = {f"1/{day}.json": "old" for day in (DONE, KEEPS_FAILING)}
    assert (
        read_folder_contents(tmp_path / "in")
        == EXPECTED_FILES["landing"] | unchanged_files
    )
    assert read_folder_contents(tmp_path / "err") == EXPECTED_FILES["errors"]


def test_live_service_is_called_once_per_pending_date_across_restart(
    story, target, tmp_path
):
    call_log = tmp_path / "calls"
    success_body = GOOD.encode()
    error_body = REFUSAL.encode()

    # Stub the rate service to avoid network calls.
    def open_url(url, timeout):
        day = url.removeprefix("https://rates.example/usd?day=")
        with call_log.open("a") as log_file:
            log_file.write(f"{day}\n")
        if day == UNANSWERED:
            raise TimeoutError(timeout)
        if day == KEEPS_FAILING:
            raise HTTPError(url, 429, "Too Many Requests", {}, BytesIO(error_body))
        return addinfourl(BytesIO(success_body), {}, url, 200)

    story.put("api_responses", [])
    service = RateService(
        "https://rates.example/{process}?day={date}", connections=2, open_url=open_url
    )
    run = ExtractRun(story.catalog, target, RUN_TIME, service=service)
    with stopped_before_commit("ct_extracted_dates"):
        run.run()
    assert collect_sorted_rows(
        run.run().files.where("outcome <> 'landed'"), "outcome"
    ) == [("http_error",), ("no_response",)]
    assert_finished(run, target)
    assert sorted(call_log.read_text().split()) == [
        RECOVERS,
        KEEPS_FAILING,
        NEW,
        UNANSWERED,
        RUNNING,
    ]


def test_counted_run_rejects_unknown_statuses_and_does_not_update_skipped_dates(
    story, target
):
    run = ExtractRun(story.catalog, target, RUN_TIME, COUNTED)
    run.run()
    statuses = dict(collect_sorted_rows(run.requests.read(), "id status"))
    assert [statuses[request_id] for request_id in (1, 2, 5, 6)] == [
        "Completed",
        "Failed: 2",
        "Completed",
        "Requested",
    ]
    assert collect_sorted_rows(run.set_aside.read(), "id problem") == [
        (4, "bad_date"),
        (6, "unknown_ledger_status"),
    ]
    assert (DONE, EARLIER) in collect_sorted_rows(
        run.ledger.read(), "extract_date ts_completed"
    )
    assert read_folder_contents(f"{target}/landing").keys() == {
        f"1/{RECOVERS}.json",
        f"1/{NEW}.json",
    }
    assert read_folder_contents(f"{target}/errors") == {}


def test_finalizes_requests_from_ledger_after_interrupted_run(spark, story, target):
    run = ExtractRun(story.catalog, target, RUN_TIME)
    with stopped_before_commit("ct_request_info"):
        run.run()
    for _ in range(2):
        queries.finalize_requests_from_ledger(spark, story.folder, target)
        statuses = dict(collect_sorted_rows(run.requests.read(), "id status"))
        assert [statuses[request_id] for request_id in (1, 2, 4, 7)] == [
            "Completed",
            "Failed: 2",
            "Requested",
            "Requested",
        ]
        assert run.requests.version() == 1


def test_pending_requests_filters_by_status_and_process(spark, story):
    assert collect_sorted_rows(
        queries.pending_requests(spark, story.folder, statuses=["Failed%"]), "id"
    ) == [(1,), (5,)]
    assert queries.pending_requests(spark, story.folder, processes=["fuel"]).isEmpty()


def test_orphaned_incomplete_ledger_row_blocks_its_date(spark, story):
    assert collect_sorted_rows(queries.stuck_ledger_dates(spark, story.folder)) == [
        ("usd", RUNNING, 1, 8, 1)
    ]


def test_request_ineligible_for_both_jobs_blocks_all_its_dates(spark, story):
    requests = [
        (1, "usd", "Failed: 1", make_request_info(RUNNING, NEW)),
        (2, "usd", "Failed: 1", make_request_info(DONE)),
    ]
    story.put(
        "ct_request_info",
        [*requests, (3, "usd", "Failed", make_request_info(RECOVERS))],
        REQUEST_COLUMNS,
    )
    ledger_rows = [
        (1, RUNNING, "Running"),
        (1, NEW, "Failed"),
        (2, DONE, "Failed"),
        (3, RECOVERS, "Running"),
    ]
    story.put(
        "ct_extracted_dates",
        [(i, "usd", day, status, 1, None, None) for i, day, status in ledger_rows],
    )
    assert collect_sorted_rows(
        queries.stuck_ledger_dates(spark, story.folder), "rate_date"
    ) == [(NEW,), (RUNNING,)]


def test_source_request_with_conflicting_id_is_logged_and_ignored(
    story, target, caplog
):
    ExtractRun(story.catalog, target, RUN_TIME).run()
    story.put(
        "ct_request_info",
        [(1, "usd", "Requested", make_request_info(UNANSWERED))],
        REQUEST_COLUMNS,
    )
    requests_table = story.catalog.stored_copy("ct_request_info", target)
    ingest_new_requests(requests_table, story.catalog["ct_request_info"])
    assert "1 requests in the source have the ids of other requests" in caplog.text
    assert (
        collect_sorted_rows(requests_table.read(), "id status ts_completed")
        == EXPECTED_REQUESTS
    )


def test_daily_runs_process_requests_and_responses_incrementally_across_restart(
    spark, story, target
):
    requests_by_id = {
        1: ("2025-07-14", NEW),
        2: ("2025-07-14 12:00", DONE),
        3: ("2030-01-01", UNANSWERED),
    }
    story.put(
        "ct_request_info",
        [
            (i, "usd", "Requested", make_request_info(day), requested_at, None)
            for i, (requested_at, day) in requests_by_id.items()
        ],
    )
    story.put("api_responses", [(1, "usd", NEW, "2025-07-15", 200, GOOD)])
    with stopped_before_commit("ct_extracted_dates", version=2):
        queries.request_intake_runs(spark, story.folder, target)
    result_df = queries.request_intake_runs(spark, story.folder, target)
    assert collect_sorted_rows(
        result_df, "id status ts_completed runs first_run_at"
    ) == [
        (1, "Completed", NOW, 2, "2025-07-15"),
        (2, "Completed", "2025-07-15", 1, "2025-07-15"),
        (3, "Failed", None, 1, NOW),
    ]


def test_repair_closes_loaded_dates_and_reopens_missing_dates_idempotently_across_restart(
    spark, story, target
):
    story.put("rate_feeds", [(1, "usd"), (2, "usd")], "feed_id process_name")
    story.put(
        "ct_request_info",
        [(1, "usd", "Completed", None), (2, "usd", "Requested", None)],
        REQUEST_COLUMNS,
    )
    story.put(
        "cv_exchange_rates",
        [(1, DONE), (1, RECOVERS), (1, KEEPS_FAILING), (1, RUNNING)],
        "feed_id date_val",
    )
    story.put(
        "fx_raw",
        [
            (2, f"{RECOVERS}.json", NOW, GOOD),
            (2, f"{KEEPS_FAILING}.json", NOW, REFUSAL),
        ],
    )
    story.put(
        "landing_files",
        [(2, f"{RUNNING}.json", NOW, GOOD), (2, f"backup/{DONE}.json", NOW, GOOD)],
    )
    with stopped_before_commit("ct_extracted_dates"):
        queries.repair_date_ledger(spark, story.folder, target)
    expected = [
        (1, "usd", DONE, "Failed", EARLIER, "reopened", "Failed"),
        (1, "usd", RECOVERS, "Completed", NOW, "closed", "Failed"),
        (2, "usd", KEEPS_FAILING, "Failed", EARLIER, "kept", "Requested"),
        (8, "usd", RUNNING, "Completed", NOW, "closed", None),
        (9, "fuel", NEW, "Completed", EARLIER, "kept", None),
    ]
    assert (
        collect_sorted_rows(queries.repair_date_ledger(spark, story.folder, target))
        == expected
    )
    rerun_df = queries.repair_date_ledger(
        spark, story.folder, target, datetime(2025, 7, 17)
    )
    assert collect_sorted_rows(rerun_df) == [
        (*row[:5], "kept", row[6]) for row in expected
    ]
    assert StoredTable(spark, f"{target}/ct_extracted_dates").version() == 1


def test_backfill_creates_one_request_per_month_idempotently(spark, story, target):
    days = ("2025-06-28", "2025-07-08", None)
    story.put("cv_exchange_rates", [(1, day) for day in days], "feed_id date_val")
    assert collect_sorted_rows(
        queries.backfill_requests(spark, story.folder, target), "id"
    ) == [(8,), (9,)]
    assert queries.backfill_requests(spark, story.folder, target).isEmpty()
    requests_df = StoredTable(spark, f"{target}/ct_request_info").read()
    assert requests_df.count() == 9
    requested_dates = [
        json.loads(info)["dates"]
        for (info,) in collect_sorted_rows(
            requests_df.where("id > 7"), "additional_info"
        )
    ]
    assert requested_dates == [["2025-06-29", "2025-06-30"], ["2025-07-07"]]
