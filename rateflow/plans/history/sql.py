"""DuckDB SQL equivalents of the change log queries."""

from rateflow.functions.sql import week_start, whole_seconds_between


def latest_quotes_sql(condition: str = "true") -> str:
    """Build a subquery for the latest change log row matching ``condition`` per series and day."""
    return f"""(
    SELECT * FROM rate_history WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY feed_id, pair, date_val ORDER BY updated_at DESC, quote_id DESC) = 1
)"""


GOOD_DAYS = f"good AS (SELECT feed_id, pair, date_val, rate FROM {latest_quotes_sql()} WHERE rate > 0)"

CURRENT_RATES_UPSERT = f"SELECT feed_id, pair, date_val, rate, updated_at, quote_id FROM {latest_quotes_sql()}"

RATE_REVISION_HISTORY = """
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM rate_history)
    WINDOW day AS (PARTITION BY feed_id, pair, date_val ORDER BY updated_at, quote_id)
    QUALIFY row_number() OVER day = 1 OR rate IS DISTINCT FROM lag(rate) OVER day
)
SELECT feed_id, pair, date_val, (row_number() OVER day)::INT AS version, rate, updated_at AS valid_from,
       lead(updated_at) OVER day AS valid_to, rate - lag(rate, 1, 0) OVER day AS diff
FROM starts
WINDOW day AS (PARTITION BY feed_id, pair, date_val ORDER BY updated_at, quote_id)
"""

RATES_AS_KNOWN_AT = f"""
SELECT feed_id, pair, date_val, known.rate AS known_rate, known.updated_at AS known_since,
       latest.rate AS current_rate, known.rate IS DISTINCT FROM latest.rate AS restated
FROM {latest_quotes_sql("updated_at < TIMESTAMP '2025-06-01'")} known
JOIN {latest_quotes_sql()} latest USING (feed_id, pair, date_val)
"""

WATERMARK_MISSED_ROWS = f"""
WITH marked AS (
    SELECT * EXCLUDE (rate), coalesce(max(updated_at) OVER earlier, TIMESTAMP '1990-01-01') AS watermark
    FROM (SELECT DISTINCT * FROM rate_history)
    WINDOW earlier AS (PARTITION BY feed_id ORDER BY quote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, {whole_seconds_between("updated_at", "watermark")} AS seconds_late FROM marked WHERE updated_at < watermark
"""

_IN_TIME = f"updated_at < {week_start('date_val')} + 7"


def _weekly_rollup_sql(condition: str) -> str:
    return f"""(
    SELECT feed_id, pair, {week_start("date_val")} AS first_week_day, last(rate ORDER BY date_val) AS last_val,
           max(rate) AS max_val
    FROM {latest_quotes_sql(condition)} GROUP BY ALL
)"""


LATE_CORRECTION_IMPACT = f"""
WITH late AS (
    SELECT feed_id, pair, {week_start("date_val")} AS first_week_day, count(DISTINCT quote_id) AS late_rows
    FROM rate_history WHERE NOT {_IN_TIME} GROUP BY ALL
)
SELECT feed_id, pair, first_week_day, r.last_val AS reported_last_val, f.last_val AS final_last_val,
       r.max_val AS reported_max_val, f.max_val AS final_max_val, late_rows
FROM {_weekly_rollup_sql(_IN_TIME)} r
JOIN {_weekly_rollup_sql("true")} f USING (feed_id, pair, first_week_day)
JOIN late USING (feed_id, pair, first_week_day)
WHERE r.last_val IS DISTINCT FROM f.last_val OR r.max_val IS DISTINCT FROM f.max_val
"""
