"""DuckDB reference SQL for the daily pipeline."""

from rateflow.functions.sql import RUN_TIME
from rateflow.plans.extract.sql import PENDING_DATES
from rateflow.plans.landing.sql import PAYLOADS, quote_rate_sql
from rateflow.plans.models.sql import weekly_fact, weekly_model

DAILY_RUN_END_TO_END = f"""
WITH {PENDING_DATES}, {PAYLOADS},
landed AS (
    SELECT DISTINCT feed_id, rate_date AS date_val, body AS data
    FROM asked JOIN rate_feeds USING (process_name) WHERE succeeded AND NOT done
),
days AS (
    SELECT feed_id, date_val, {quote_rate_sql("USDMXN")} AS rate, NULL::TIMESTAMP AS updated_at
    FROM (FROM landed UNION ALL SELECT feed_id, date_val, data FROM newest ANTI JOIN landed USING (feed_id, date_val))
)
SELECT feed_id, curr_first_week_day, curr_last_val, prev_last_val, diff_last_val, percentage_diff_last_val, slope
FROM {weekly_fact(weekly_model("days"))}
"""

DAILY_RUN_HEALTH_CHECK = f"""
WITH {PENDING_DATES}, {PAYLOADS},
landed AS (
    SELECT DISTINCT feed_id, rate_date AS date_val, {RUN_TIME} AS updated_at
    FROM asked JOIN rate_feeds USING (process_name) WHERE succeeded AND NOT done
),
wide AS (
    FROM landed UNION ALL SELECT feed_id, date_val, last_modified FROM newest ANTI JOIN landed USING (feed_id, date_val)
),
still_open AS (
    FROM ct_request_info WHERE (status = 'Requested' OR status LIKE 'Failed%')
        AND id NOT IN (SELECT id FROM taken EXCEPT SELECT id FROM asked WHERE NOT succeeded)
)
SELECT feed_id, count(date_val) AS wide_rows, max(updated_at) AS max_updated_at,
       (SELECT count(*) FROM still_open o WHERE o.process_name = f.process_name) AS open_requests,
       CASE WHEN wide_rows = 0 OR max_updated_at + to_days(coalesce(error_after_days, 30)) < {RUN_TIME} THEN 'error'
            WHEN max_updated_at + to_days(coalesce(warn_after_days, 7)) < {RUN_TIME} THEN 'warn'
            ELSE 'pass' END AS freshness
FROM rate_feeds f LEFT JOIN wide USING (feed_id) GROUP BY feed_id, process_name, warn_after_days, error_after_days
"""
