"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from rateflow.functions.sql import RESPONSE_SUCCEEDED, reports_success, rounded_percent
from rateflow.plans.analytics.sql import DAILY_MOVES
from rateflow.plans.extract.sql import PARSED_REQUESTS
from rateflow.plans.landing.sql import IS_PAYLOAD_FILE
from rateflow.plans.models.sql import WEEK_OVER_WEEK

_CALLS = f"calls AS (SELECT process_name, rate_date, fetched_at, {RESPONSE_SUCCEEDED} AS ok FROM api_responses)"

STREAM_LANDING_LOAD = f"""
SELECT feed_id, path AS filename, last_modified, content AS data,
       if({reports_success("content")}, 'raw', 'quarantine') AS destination
FROM landing_files WHERE {IS_PAYLOAD_FILE}
"""

STREAM_QUOTE_INTAKE = """
SELECT DISTINCT *,
       CASE WHEN pair NOT IN (SELECT pair FROM currency_pairs) THEN 'unknown_pair'
            WHEN rate IS NULL THEN 'null_rate' WHEN rate <= 0 THEN 'nonpositive_rate' ELSE 'ok' END AS verdict
FROM rate_history
"""

STREAM_LATEST_RATES = """
SELECT feed_id, pair, date_val, rate, updated_at, quote_id FROM rate_history WHERE rate > 0
QUALIFY row_number() OVER (PARTITION BY feed_id, pair ORDER BY date_val DESC, updated_at DESC, quote_id DESC) = 1
"""

STREAM_DAILY_MOVE_ALERTS = f"""
WITH {DAILY_MOVES}
SELECT * EXCLUDE (change), {rounded_percent("rate - prev_rate", "prev_rate")} AS prc_change
FROM moves WHERE abs(rate - prev_rate) * 50 >= prev_rate
"""

STREAM_WEEK_OVER_WEEK = WEEK_OVER_WEEK

STREAM_DATE_LEDGER = f"""
WITH {_CALLS}
SELECT process_name, rate_date, if(bool_or(ok), 'Completed', 'Failed') AS status, count(*) AS attempts,
       count(*) FILTER (NOT ok) AS failures, min(fetched_at) FILTER (ok) AS ts_completed,
       max(fetched_at) AS last_attempt_at
FROM calls GROUP BY process_name, rate_date
"""

STREAM_FETCH_FAILURE_WINDOWS = f"""
WITH {_CALLS},
spread AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM calls
)
SELECT process_name, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS responses,
       count(*) FILTER (NOT ok) AS failures, failures / responses AS failure_share
FROM spread GROUP BY process_name, window_start
"""

STREAM_FETCH_OUTAGES = f"""
WITH {_CALLS},
marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY process_name ORDER BY fetched_at)
                           + INTERVAL 30 MINUTES AS starts
    FROM calls WHERE NOT ok
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY process_name ORDER BY fetched_at) AS outage FROM marked
)
SELECT process_name, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(DISTINCT rate_date) AS rate_dates
FROM numbered GROUP BY process_name, outage
"""

STREAM_REQUEST_COMPLETION = f"""
WITH {_CALLS}, {PARSED_REQUESTS},
taken AS (FROM parsed WHERE problem IS NULL AND process_name IS NOT NULL AND ts_requested IS NOT NULL),
per_date AS (
    SELECT id, d.rate_date, min(fetched_at) AS first_served
    FROM (SELECT id, process_name, ts_requested, unnest(dates) AS rate_date FROM taken) d
    LEFT JOIN calls c ON ok AND c.process_name = d.process_name AND c.rate_date = d.rate_date
                     AND fetched_at BETWEEN ts_requested AND ts_requested + INTERVAL 7 DAYS
    GROUP BY 1, 2
)
SELECT id, count(rate_date) AS dates, count(first_served) AS served_dates,
       count(rate_date) = count(first_served) AS served,
       CASE WHEN served THEN coalesce(max(first_served), ts_requested) END AS served_at
FROM taken LEFT JOIN per_date USING (id) GROUP BY id, ts_requested
"""
