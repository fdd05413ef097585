"""DuckDB SQL reference implementations of the extract queries."""

from rateflow.functions.sql import (
    RESPONSE_SUCCEEDED,
    RUN_TIME,
    try_parse_json,
    is_json_object,
    parse_iso_date,
    lower_median,
    week_start,
    reports_success,
    whole_seconds_between,
)
from rateflow.plans.landing.sql import file_date_sql

PARSED_REQUESTS = f"""
listed AS (
    SELECT *, list_transform(json_extract_string({try_parse_json("additional_info")}, '$.dates[*]'),
                             lambda item: {parse_iso_date("item")}) AS dates
    FROM ct_request_info
),
parsed AS (
    SELECT *, CASE WHEN NOT {is_json_object("additional_info")} THEN 'bad_json'
                   WHEN json_type(additional_info, '$.dates') IS DISTINCT FROM 'ARRAY' THEN 'no_dates'
                   WHEN list_count(dates) < len(dates) THEN 'bad_date' END AS problem
    FROM listed
)"""

_OUTCOME = f"""
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT {is_json_object("body")} THEN 'bad_json'
         WHEN NOT {reports_success("body")} THEN 'not_successful'
         ELSE 'success' END"""


def _requested_dates_ctes(statuses: str) -> str:
    return f"""{PARSED_REQUESTS},
pulled AS (
    SELECT * FROM parsed WHERE ({statuses}) AND process_name IN (SELECT process_name FROM rate_feeds)
),
taken AS (SELECT * FROM pulled WHERE problem IS NULL),
states AS (
    SELECT process_name, extract_date AS rate_date, bool_and(status = 'Completed') AS all_completed,
           bool_or(status NOT IN ('Completed', 'Failed')) AS any_unknown
    FROM ct_extracted_dates GROUP BY ALL
),
latest AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY process_name, rate_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
asked AS (
    SELECT id, process_name, ts_requested, rate_date, body, any_unknown, {_OUTCOME} AS outcome,
           all_completed IS NOT NULL AS tracked, coalesce(all_completed, false) AS done,
           done OR outcome = 'success' AS succeeded
    FROM (SELECT DISTINCT id, process_name, ts_requested, unnest(dates) AS rate_date FROM taken)
    LEFT JOIN states USING (process_name, rate_date)
    LEFT JOIN latest USING (process_name, rate_date)
)"""


PENDING_DATES = _requested_dates_ctes("status IN ('Requested', 'Failed')")
_OPEN_DATES = _requested_dates_ctes("status = 'Requested' OR status LIKE 'Failed%'")

EXTRACT_RUN = f"""
WITH {PENDING_DATES},
verdicts AS (SELECT id, id NOT IN (SELECT id FROM asked WHERE NOT succeeded) AS completed FROM taken)
SELECT id, process_name,
       CASE WHEN completed THEN 'Completed' WHEN NOT completed THEN 'Failed' ELSE status END AS status,
       additional_info, ts_requested, if(completed, {RUN_TIME}, ts_completed) AS ts_completed
FROM ct_request_info LEFT JOIN verdicts USING (id)
"""

EXTRACT_LEDGER_UPSERT = f"""
WITH {PENDING_DATES}
SELECT request_id, l.process_name, extract_date,
       CASE WHEN succeeded THEN 'Completed' WHEN NOT succeeded THEN 'Failed' ELSE status END AS status,
       record_count, l.ts_requested, if(succeeded, {RUN_TIME}, ts_completed) AS ts_completed
FROM ct_extracted_dates l LEFT JOIN asked ON id = request_id AND rate_date = extract_date AND tracked
UNION ALL
SELECT id, process_name, rate_date, if(succeeded, 'Completed', 'Failed'), 1, ts_requested, {RUN_TIME}
FROM asked WHERE NOT tracked
"""

EXTRACT_LAND_RESPONSES = f"""
WITH {PENDING_DATES}
SELECT DISTINCT feed_id, rate_date, if(succeeded, 'landed', outcome) AS outcome,
       rate_date::VARCHAR || if(succeeded, '.json', '.err') AS filename, body AS content
FROM asked JOIN rate_feeds USING (process_name) WHERE NOT done
"""

EXTRACT_RUN_COUNTED = f"""
WITH {_OPEN_DATES},
counts AS (
    SELECT id, count(*) FILTER (done) AS skipped_dates, count(*) FILTER (succeeded AND NOT done) AS fetched_dates,
           count(*) FILTER (NOT succeeded) AS failed_dates
    FROM taken LEFT JOIN asked USING (id) GROUP BY id HAVING count(*) FILTER (any_unknown) = 0
)
SELECT id, failed_dates IS NULL AS rejected,
       CASE WHEN failed_dates = 0 THEN 'Completed' WHEN failed_dates > 0 THEN 'Failed: ' || failed_dates
            ELSE status END AS status,
       skipped_dates, fetched_dates, failed_dates, if(failed_dates = 0, {RUN_TIME}, ts_completed) AS ts_completed
FROM pulled LEFT JOIN counts USING (id)
"""


def _daily_run_ctes(number: int, run_time: str, ignore_cutoff: bool = False) -> str:
    """Build the ``requests_<number>`` and ``ledger_<number>`` CTEs by applying one run to the previous state."""
    cutoff = "'infinity'" if ignore_cutoff else run_time
    requests = f"requests_{number - 1}"
    ledger = f"ledger_{number - 1}"
    return f"""
taken_{number} AS MATERIALIZED (
    FROM {requests} WHERE status IN ('Requested', 'Failed') AND problem IS NULL
        AND process_name IN (SELECT process_name FROM rate_feeds) AND coalesce(ts_requested < {cutoff}, true)
),
dates_{number} AS MATERIALIZED (
    SELECT id, process_name, rate_date, done IS NOT NULL AS tracked, if(done OR ok, 'Completed', 'Failed') AS outcome
    FROM (SELECT DISTINCT id, process_name, unnest(dates) AS rate_date FROM taken_{number})
    LEFT JOIN (
        SELECT process_name, rate_date, bool_and(status = 'Completed') AS done FROM {ledger} GROUP BY ALL
    ) USING (process_name, rate_date)
    LEFT JOIN (
        SELECT process_name, rate_date, last({RESPONSE_SUCCEEDED} ORDER BY fetched_at, response_id) AS ok
        FROM api_responses WHERE fetched_at < {cutoff} GROUP BY ALL
    ) USING (process_name, rate_date)
),
ledger_{number} AS MATERIALIZED (
    SELECT id, l.process_name, rate_date, coalesce(outcome, status) AS status
    FROM {ledger} l LEFT JOIN (FROM dates_{number} WHERE tracked) USING (id, rate_date)
    UNION ALL SELECT id, process_name, rate_date, outcome FROM dates_{number} WHERE NOT tracked
),
requests_{number} AS MATERIALIZED (
    SELECT r.* REPLACE (
        coalesce(verdict, status) AS status, if(verdict = 'Completed', {run_time}, ts_completed) AS ts_completed,
        runs + (verdict IS NOT NULL)::INT AS runs,
        coalesce(first_run_at, if(verdict IS NULL, NULL, {run_time})) AS first_run_at)
    FROM {requests} r LEFT JOIN (
        SELECT id, coalesce(max(outcome), 'Completed') AS verdict
        FROM taken_{number} LEFT JOIN dates_{number} USING (id) GROUP BY id
    ) USING (id)
)"""


REQUEST_INTAKE_RUNS = f"""
WITH {PARSED_REQUESTS},
requests_0 AS (SELECT *, 0::BIGINT AS runs, NULL::TIMESTAMP AS first_run_at FROM parsed),
ledger_0 AS (SELECT request_id AS id, process_name, extract_date AS rate_date, status FROM ct_extracted_dates),
{_daily_run_ctes(1, "TIMESTAMP '2025-07-14'")}, {_daily_run_ctes(2, "TIMESTAMP '2025-07-15'")}, {_daily_run_ctes(3, RUN_TIME, True)}
SELECT id, process_name, status, ts_requested, ts_completed, runs, first_run_at FROM requests_3
"""

REPAIR_DATE_LEDGER = f"""
WITH holdings(feed_id, extract_date) AS (
    SELECT feed_id, date_val FROM cv_exchange_rates
    UNION SELECT feed_id, {file_date_sql("filename")} FROM fx_raw WHERE {reports_success("data")}
    UNION SELECT feed_id, {file_date_sql("path")} FROM landing_files WHERE {reports_success("content")}
),
judged AS (
    SELECT l.*, CASE WHEN holders = feeds AND status <> 'Completed' THEN 'closed'
                     WHEN coalesce(holders, 0) < feeds AND status = 'Completed' THEN 'reopened'
                     ELSE 'kept' END AS action
    FROM ct_extracted_dates l
    LEFT JOIN (SELECT process_name, count(*) AS feeds FROM rate_feeds GROUP BY ALL) USING (process_name)
    LEFT JOIN (
        SELECT process_name, extract_date, count(*) AS holders
        FROM holdings JOIN rate_feeds USING (feed_id) GROUP BY ALL
    ) USING (process_name, extract_date)
)
SELECT request_id, j.process_name, extract_date,
       CASE action WHEN 'closed' THEN 'Completed' WHEN 'reopened' THEN 'Failed' ELSE j.status END AS status,
       if(action = 'closed', {RUN_TIME}, j.ts_completed) AS ts_completed, action,
       if(r.status = 'Completed' AND id IN (SELECT request_id FROM judged WHERE action = 'reopened'),
          'Failed', r.status) AS request_status
FROM judged j LEFT JOIN ct_request_info r ON id = request_id
"""

PENDING_REQUESTS = f"""
WITH {_OPEN_DATES}
SELECT id, (SELECT min(feed_id) FROM rate_feeds f WHERE f.process_name = pulled.process_name) AS feed_id,
       status, ts_requested, CASE WHEN problem IS NULL THEN dates END AS dates, problem
FROM pulled
"""

_LEDGER_MATCHES = f"""{_OPEN_DATES},
matches AS (
    SELECT id, rate_date, status, request_id AS written_by
    FROM asked a LEFT JOIN ct_extracted_dates l ON l.process_name = a.process_name AND extract_date = rate_date
)"""

REQUESTED_DATE_STATUS = f"""
WITH {_LEDGER_MATCHES}
SELECT id AS request_id, rate_date AS requested_date, coalesce(status, 'Untracked') AS initial_status,
       count(status) AS ledger_rows, count(*) FILTER (written_by = id) AS own_rows
FROM matches GROUP BY ALL
"""


def _dates_where(condition: str) -> str:
    return (
        f"coalesce(list_sort(list_distinct(list(rate_date) FILTER ({condition}))), [])"
    )


REQUEST_STATUS_BUCKETS = f"""
WITH {_LEDGER_MATCHES}
SELECT id AS request_id,
       {_dates_where("m.status = 'Completed'")} AS completed_dates,
       {_dates_where("m.status = 'Failed'")} AS failed_dates,
       {_dates_where("m.status NOT IN ('Completed', 'Failed')")} AS other_dates,
       {_dates_where("m.status IS NULL")} AS untracked_dates
FROM taken LEFT JOIN matches m USING (id) GROUP BY id
"""

REQUEST_WORK_ITEMS = f"""
WITH {_LEDGER_MATCHES}
SELECT DISTINCT id AS request_id, rate_date AS requested_date, coalesce(status, 'Untracked') AS initial_status
FROM matches
"""

FETCH_WORK_LIST = f"""
WITH {_OPEN_DATES}
SELECT process_name, rate_date, tracked AS is_retry, count(*) AS waiting_requests,
       min(ts_requested) AS oldest_request_at,
       row_number() OVER (PARTITION BY process_name ORDER BY min(ts_requested) NULLS LAST, rate_date)
           AS queue_position
FROM asked WHERE NOT done GROUP BY process_name, rate_date, tracked
"""

FINALIZE_REQUESTS_FROM_LEDGER = f"""
WITH {_OPEN_DATES},
counts AS (
    SELECT id, count(*) FILTER (done) AS completed_dates, count(*) FILTER (tracked AND NOT done) AS failed_dates,
           count(*) FILTER (NOT tracked) AS untracked_dates
    FROM taken LEFT JOIN asked USING (id) GROUP BY id
)
SELECT id,
       CASE WHEN untracked_dates > 0 THEN status WHEN failed_dates > 0 THEN 'Failed: ' || failed_dates
            ELSE 'Completed' END AS status,
       if(untracked_dates + failed_dates = 0, {RUN_TIME}, ts_completed) AS ts_completed,
       completed_dates, failed_dates, untracked_dates
FROM taken JOIN counts USING (id)
"""

STUCK_LEDGER_DATES = f"""
WITH {_OPEN_DATES},
waiting AS (SELECT process_name, rate_date AS extract_date, count(*) AS waiting_requests FROM asked GROUP BY ALL),
refused AS (SELECT id FROM asked JOIN taken USING (id) WHERE any_unknown AND status NOT IN ('Requested', 'Failed')),
updated AS (FROM asked ANTI JOIN refused USING (id))
SELECT process_name, extract_date AS rate_date, count(*) AS blocking_rows, min(request_id) AS first_blocking_request,
       waiting_requests
FROM ct_extracted_dates l JOIN waiting USING (process_name, extract_date)
WHERE status <> 'Completed' AND NOT EXISTS (FROM updated a WHERE a.id = l.request_id AND a.rate_date = l.extract_date)
GROUP BY ALL
"""

COMPACT_DATE_LEDGER = """
SELECT process_name, extract_date, request_id, status, ts_completed, count(*) OVER day AS ledger_rows,
       count(DISTINCT request_id) OVER day AS requests, count(DISTINCT status) OVER day > 1 AS conflicting
FROM ct_extracted_dates
WINDOW day AS (PARTITION BY process_name, extract_date)
QUALIFY row_number() OVER (day ORDER BY ts_completed DESC NULLS LAST, request_id DESC, status) = 1
"""

# The ids assigned to new requests are arbitrary, so they are omitted.
BACKFILL_REQUESTS_WITHOUT_IDS = f"""
WITH {_OPEN_DATES},
calendar AS (
    SELECT feed_id, unnest(generate_series(min(date_val), max(date_val), INTERVAL 1 DAY))::DATE AS date_val
    FROM cv_exchange_rates GROUP BY feed_id
),
wanted AS (
    SELECT process_name, date_val
    FROM (FROM calendar EXCEPT SELECT feed_id, date_val FROM cv_exchange_rates) JOIN rate_feeds USING (feed_id)
    EXCEPT SELECT process_name, rate_date FROM asked
)
SELECT process_name, date_trunc('month', date_val)::DATE AS month_start, list(date_val ORDER BY date_val) AS dates,
       'Requested' AS status, {RUN_TIME} AS ts_requested
FROM wanted GROUP BY 1, 2
"""

EXTRACT_RETRY_ROUNDS = f"""
WITH {_OPEN_DATES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY process_name, rate_date ORDER BY fetched_at, response_id) AS run
    FROM api_responses
),
tries AS (
    SELECT process_name, rate_date, min(run) FILTER ({RESPONSE_SUCCEEDED}) AS first_success, count(*) AS answers
    FROM numbered GROUP BY ALL
),
per_date AS (
    SELECT id, first_success, coalesce(first_success, answers) AS used, first_success IS NULL AS never
    FROM asked LEFT JOIN tries USING (process_name, rate_date) WHERE NOT done
)
SELECT id, if(count(*) FILTER (never) = 0, 'Completed', 'Failed') AS status,
       CASE WHEN count(*) FILTER (never) = 0 THEN coalesce(max(first_success), 1) END AS runs_needed,
       count(*) FILTER (never) AS failed_dates, coalesce(sum(used), 0)::BIGINT AS calls
FROM taken LEFT JOIN per_date USING (id) GROUP BY id
"""

OVERLAPPING_REQUEST_GROUPS = f"""
WITH RECURSIVE {_OPEN_DATES},
links AS (SELECT DISTINCT a.id, b.id AS other FROM asked a JOIN asked b USING (process_name, rate_date)),
reach(id, other) AS (
    SELECT id, id FROM taken
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
members AS (SELECT id, min(other) AS group_id, count(*) AS group_requests FROM reach GROUP BY id),
spans AS (
    SELECT group_id, count(DISTINCT rate_date) AS group_dates FROM members LEFT JOIN asked USING (id) GROUP BY 1
)
SELECT id, group_id, group_requests, group_dates FROM members JOIN spans USING (group_id)
"""

REQUEST_TURNAROUND = f"""
WITH timed AS (
    SELECT *, CASE WHEN status = 'Completed' AND ts_completed >= ts_requested
                   THEN {whole_seconds_between("ts_requested", "ts_completed")} END AS took
    FROM ct_request_info WHERE process_name IS NOT NULL AND ts_requested IS NOT NULL
)
SELECT process_name, {week_start("ts_requested")} AS week_start, count(*) AS requests,
       count(*) FILTER (status = 'Completed') AS completed, count(*) FILTER (status = 'Requested') AS waiting,
       count(*) FILTER (status LIKE 'Failed%') AS failed, {lower_median("took")} AS median_seconds,
       max(took) AS max_seconds, count(*) FILTER (took <= 86400) AS within_one_day
FROM timed GROUP BY 1, 2
"""

RESPONSE_FAILURE_REPORT = f"""
WITH counts AS (
    SELECT provider, fetched_at::DATE AS fetch_date, {_OUTCOME} AS outcome, count(*) AS responses,
           count(DISTINCT process_name) AS processes
    FROM api_responses JOIN rate_feeds USING (process_name) GROUP BY ALL
)
SELECT *, responses / sum(responses) OVER (PARTITION BY provider, fetch_date) AS share FROM counts
"""

SERVICE_CALL_USAGE = f"""
WITH judged AS (
    SELECT *, count(*) FILTER (ok) OVER earlier > 0 AS fetched_before
    FROM (SELECT *, {RESPONSE_SUCCEEDED} AS ok FROM api_responses)
    WINDOW earlier AS (PARTITION BY process_name, rate_date ORDER BY fetched_at, response_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT provider, date_trunc('month', fetched_at)::DATE AS month_start, count(*) AS calls,
       count(*) FILTER (ok AND NOT fetched_before) AS useful_calls,
       count(*) FILTER (NOT ok AND NOT fetched_before) AS failed_calls,
       count(*) FILTER (fetched_before) AS needless_calls
FROM judged JOIN rate_feeds USING (process_name) GROUP BY 1, 2
"""
