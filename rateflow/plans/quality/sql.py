"""DuckDB reference SQL for the data quality checks and profiles."""

from rateflow.functions.sql import RUN_TIME, reports_success, whole_seconds_between
from rateflow.plans.extract.sql import PARSED_REQUESTS
from rateflow.plans.landing.sql import (
    PAYLOADS,
    file_date_sql,
    number,
    unnest_quotes_sql,
)

_CELLS = """
cells AS (
    SELECT id, feed_id, date_val, upper(name) AS pair, rate
    FROM cv_exchange_rates UNPIVOT INCLUDE NULLS (rate FOR name IN (COLUMNS('^usd')))
)"""

SOURCE_KEY_CHECKS = """
WITH counted AS (
    SELECT feed_id, id, date_val, count(id) OVER (PARTITION BY id) > 1 AS id_repeats,
           count(date_val) OVER (PARTITION BY feed_id, date_val) > 1 AS date_repeats
    FROM cv_exchange_rates
),
results(feed_id, check_name, failures, failing_rows) AS (
    SELECT feed_id, 'id_not_null', count(*) - count(id), count(*) - count(id) FROM counted GROUP BY 1
    UNION ALL
    SELECT feed_id, 'date_val_not_null', count(*) - count(date_val), count(*) - count(date_val)
    FROM counted GROUP BY 1
    UNION ALL
    SELECT feed_id, 'id_unique', count(DISTINCT id) FILTER (id_repeats), count(*) FILTER (id_repeats)
    FROM counted GROUP BY 1
    UNION ALL
    SELECT feed_id, 'date_val_unique', count(DISTINCT date_val) FILTER (date_repeats),
           count(*) FILTER (date_repeats)
    FROM counted GROUP BY 1
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
"""

SOURCE_FRESHNESS = f"""
WITH newest AS (
    SELECT feed_id, max(updated_at) AS max_updated_at, coalesce(warn_after_days, 7) AS warn_days,
           coalesce(error_after_days, 30) AS error_days
    FROM rate_feeds LEFT JOIN cv_exchange_rates USING (feed_id) GROUP BY ALL
)
SELECT feed_id, max_updated_at, {whole_seconds_between("max_updated_at", RUN_TIME)} AS age_seconds,
       warn_days AS warn_after_days, error_days AS error_after_days,
       CASE WHEN max_updated_at IS NULL OR max_updated_at + to_days(error_days) < {RUN_TIME} THEN 'error'
            WHEN max_updated_at + to_days(warn_days) < {RUN_TIME} THEN 'warn' ELSE 'pass' END AS status
FROM newest
"""

STATUS_VOCABULARY_CHECK = """
SELECT 'ct_request_info' AS table_name, status, count(*) AS bad_rows, count(DISTINCT process_name) AS processes
FROM ct_request_info
WHERE status IS NULL OR NOT regexp_full_match(status, 'Requested|Completed|Failed(: [0-9]+)?') GROUP BY status
UNION ALL
SELECT 'ct_extracted_dates', status, count(*), count(DISTINCT process_name)
FROM ct_extracted_dates WHERE status IS NULL OR status NOT IN ('Completed', 'Failed') GROUP BY status
"""

VALIDATE_AND_QUARANTINE_RATES = """
WITH screened AS (
    SELECT id, feed_id, date_val, usdmxn, updated_at,
           CASE WHEN id IS NULL THEN 'null_id' WHEN date_val IS NULL THEN 'null_date'
                WHEN coalesce(usdmxn, 0) <= 0 THEN 'bad_rate' END AS defect
    FROM cv_exchange_rates
)
SELECT * EXCLUDE (defect), coalesce(defect, if(row_number() OVER best = 1, 'ok', 'superseded')) AS verdict
FROM screened
WINDOW best AS (PARTITION BY feed_id, date_val, defect ORDER BY updated_at DESC NULLS LAST, id DESC, usdmxn DESC)
"""

REQUEST_LEDGER_RECONCILIATION = f"""
WITH {PARSED_REQUESTS},
findings(request_id, finding, day) AS (
    SELECT id, 'completed_too_early', extract_date
    FROM (SELECT *, unnest(dates) AS extract_date FROM parsed WHERE status = 'Completed' AND problem IS NULL)
    ANTI JOIN (FROM ct_extracted_dates WHERE status = 'Completed') USING (process_name, extract_date)
    UNION
    SELECT request_id, 'unlisted_date', extract_date FROM ct_extracted_dates JOIN parsed ON id = request_id
    WHERE problem IS NULL AND NOT list_contains(dates, extract_date)
    UNION
    SELECT request_id, 'unknown_request', extract_date FROM ct_extracted_dates ANTI JOIN parsed ON id = request_id
)
SELECT request_id, finding, count(*) AS dates, min(day) AS first_date, max(day) AS last_date FROM findings GROUP BY ALL
"""

LEDGER_RAW_RECONCILIATION = f"""
WITH {PAYLOADS},
finished AS (
    SELECT DISTINCT feed_id, extract_date AS date_val, true AS seen
    FROM ct_extracted_dates JOIN rate_feeds USING (process_name) WHERE status = 'Completed'
),
in_raw AS (SELECT DISTINCT feed_id, date_val, true AS seen FROM usable JOIN rate_feeds USING (feed_id)),
waiting AS (
    SELECT feed_id, {file_date_sql("path")} AS date_val, true AS seen
    FROM landing_files WHERE {reports_success("content")}
)
SELECT feed_id, date_val, finished.seen IS NOT NULL AS completed, in_raw.seen IS NOT NULL AS loaded,
       waiting.seen IS NOT NULL AS landed,
       CASE WHEN NOT completed THEN 'not_in_ledger' WHEN landed THEN 'awaiting_load' ELSE 'lost' END AS finding
FROM finished FULL JOIN in_raw USING (feed_id, date_val) LEFT JOIN waiting USING (feed_id, date_val)
WHERE completed <> loaded
"""

RAW_WIDE_RECONCILIATION = f"""
WITH {PAYLOADS}, {_CELLS},
quoted AS (SELECT feed_id, date_val, pair, {number("value")} AS raw_rate FROM {unnest_quotes_sql("newest")})
SELECT id, feed_id, date_val, pair, raw_rate, rate AS wide_rate,
       CASE WHEN rate IS NULL THEN 'only_raw' WHEN raw_rate IS NULL THEN 'only_wide' ELSE 'different' END AS finding
FROM cells SEMI JOIN newest USING (feed_id, date_val) LEFT JOIN quoted USING (feed_id, date_val, pair)
WHERE pair <> 'USDXCG' AND raw_rate IS DISTINCT FROM rate
"""

PAYLOAD_DRIFT = f"""
WITH {PAYLOADS},
quoted AS {unnest_quotes_sql("usable")},
findings(feed_id, date_val, finding, subject) AS (
    SELECT feed_id, date_val, 'unknown_pair', pair FROM quoted ANTI JOIN currency_pairs USING (pair)
    UNION ALL
    SELECT feed_id, date_val, 'bad_value', pair FROM quoted WHERE coalesce({number("value", "DOUBLE")}, 0) <= 0
    UNION ALL
    SELECT feed_id, date_val, 'no_quotes', 'quotes' FROM usable
    WHERE coalesce(len(json_keys(data, '$.quotes')), 0) = 0
    UNION ALL
    SELECT feed_id, date_val, 'wrong_date', 'date' FROM usable
    WHERE json_extract_string(data, '$.date') IS DISTINCT FROM date_val::VARCHAR
)
SELECT finding, subject, count(*) AS files, count(DISTINCT feed_id) AS feeds, min(date_val) AS first_date,
       max(date_val) AS last_date
FROM findings GROUP BY ALL
"""

PAIR_COVERAGE_PROFILE = f"""
WITH {_CELLS},
subscribed AS (
    SELECT DISTINCT * FROM (SELECT feed_id, unnest(pairs) AS pair FROM rate_feeds)
    WHERE pair IN (SELECT upper(column_name) FROM (DESCRIBE cv_exchange_rates) WHERE column_name LIKE 'usd%')
)
SELECT feed_id, pair, count(date_val) AS feed_rows, count(date_val) - count(rate) AS null_rows,
       count(*) FILTER (rate <= 0) AS nonpositive_rows, min(rate) FILTER (rate > 0) AS min_rate,
       max(rate) FILTER (rate > 0) AS max_rate, max(date_val) FILTER (rate > 0) AS last_quoted,
       (max(date_val) - last_quoted)::INT AS days_behind
FROM subscribed LEFT JOIN (FROM cells WHERE date_val IS NOT NULL) USING (feed_id, pair) GROUP BY feed_id, pair
"""
