"""DuckDB reference SQL that defines the expected results of the model queries."""

from rateflow.functions.sql import mean, week_start, percent, rounded_percent, slope
from rateflow.plans.history.sql import latest_quotes_sql
from rateflow.plans.quality.sql import SOURCE_KEY_CHECKS
from rateflow.sources.schemas import DECLARED_PAIRS

_MEASURES = ("last_val", "max_val", "avg_val")
_CLOSING_ORDER = "date_val, updated_at NULLS FIRST, rate NULLS FIRST"
_IN_FIRST_RUN = "(updated_at IS NULL OR updated_at < TIMESTAMP '2025-07-03')"


def _usdmxn_rates_sql(condition: str = "true") -> str:
    return f"(SELECT feed_id, date_val, usdmxn AS rate, updated_at FROM cv_exchange_rates w WHERE {condition})"


def _weekly_rollup_sql(source_sql: str, keys: str = "feed_id") -> str:
    return f"""(
    SELECT {keys}, {week_start("date_val")} AS first_week_day, last(rate ORDER BY {_CLOSING_ORDER}) AS last_val,
           max(rate) AS max_val, {mean("rate")} AS avg_val, max(updated_at) AS last_updated_run
    FROM {source_sql} WHERE date_val IS NOT NULL GROUP BY ALL
)"""


def weekly_model(source_sql: str, keys: str = "feed_id") -> str:
    """Return the weekly model SQL for a relation with the key columns, ``date_val``, ``rate`` and ``updated_at``."""
    measures = ", ".join(
        f"c.{name} AS curr_{name}, p.{name} AS prev_{name}, p.{name} - c.{name} AS diff_{name}, "
        f"{percent(f'p.{name} - c.{name}', f'p.{name}')} AS percentage_diff_{name}"
        for name in _MEASURES
    )
    return f"""(
    WITH weeks AS {_weekly_rollup_sql(source_sql, keys)}
    SELECT {keys}, p.first_week_day || '/' || c.first_week_day AS week_comparison_text,
           p.first_week_day AS prev_first_week_day, c.first_week_day AS curr_first_week_day, {measures},
           {slope("p.last_val", "c.last_val")} AS slope, c.last_updated_run
    FROM (SELECT *, first_week_day AS link FROM weeks) c
    JOIN (SELECT *, first_week_day + 7 AS link FROM weeks) p USING ({keys}, link)
)"""


def weekly_fact(model_sql: str) -> str:
    """Return the SQL for the fact view over a weekly model."""
    measures = ", ".join(
        ", ".join(
            f"round({prefix}_{name}, 2)::DECIMAL(38,2) AS {prefix}_{name}"
            for prefix in ("curr", "prev", "diff")
        )
        + f", {rounded_percent(f'm.diff_{name}', f'm.prev_{name}')} AS percentage_diff_{name}"
        for name in _MEASURES
    )
    return f"""(
    SELECT feed_id, week_comparison_text, prev_first_week_day, curr_first_week_day, {measures}, slope
    FROM {model_sql} m
)"""


STAGED_RATES = "SELECT * EXCLUDE (usdxcg) FROM cv_exchange_rates"

WIDE_TO_LONG_RATES = f"""
SELECT id, feed_id, date_val, upper(name) AS pair, rate, updated_at
FROM (UNPIVOT ({STAGED_RATES}) ON COLUMNS('^usd') INTO NAME name VALUE rate)
"""

LONG_TO_WIDE_RATES = f"""
SELECT feed_id, date_val,
       {", ".join(f"max(CASE pair WHEN '{pair}' THEN rate END) AS {pair.lower()}" for pair in DECLARED_PAIRS)},
       max(updated_at) AS updated_at
FROM {latest_quotes_sql()} WHERE pair IN {DECLARED_PAIRS} GROUP BY feed_id, date_val
"""

DAY_OVER_DAY_CHANGE = f"""
SELECT c.feed_id, p.date_val AS prev_date, c.date_val, p.usdmxn AS prev_usdmxn, c.usdmxn,
       {rounded_percent("c.usdmxn - p.usdmxn", "p.usdmxn")} AS prc_change
FROM cv_exchange_rates c JOIN cv_exchange_rates p ON p.feed_id = c.feed_id AND p.date_val = c.date_val - 1
"""

DAY_OVER_DAY_ALL_PAIRS = f"""
WITH rates AS {latest_quotes_sql()}
SELECT c.feed_id, c.pair, p.date_val AS prev_date, c.date_val, p.rate AS prev_rate, c.rate,
       {rounded_percent("c.rate - p.rate", "p.rate")} AS prc_change
FROM rates c JOIN rates p ON p.feed_id = c.feed_id AND p.pair = c.pair AND p.date_val = c.date_val - 1
"""

WEEKLY_ROLLUP = f"SELECT * FROM {_weekly_rollup_sql(_usdmxn_rates_sql())}"

WEEK_LAST_VALUE = f"""
SELECT id, feed_id, date_val, usdmxn, first_week_day, last_value(rate) OVER week AS last_weekly_value,
       usdmxn - last_weekly_value AS diff_to_last
FROM (SELECT *, usdmxn AS rate, {week_start("date_val")} AS first_week_day FROM cv_exchange_rates)
WHERE date_val IS NOT NULL
WINDOW week AS (PARTITION BY feed_id, first_week_day ORDER BY {_CLOSING_ORDER}
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

# The fully refreshed table also has a run timestamp, which the reference SQL cannot reproduce.
WEEK_OVER_WEEK = f"SELECT * FROM {weekly_model(_usdmxn_rates_sql())}"

WEEK_OVER_WEEK_ALL_PAIRS = (
    f"SELECT * FROM {weekly_model(latest_quotes_sql(), 'feed_id, pair')}"
)

WEEKLY_CHANGE_FACT = f"SELECT * FROM {weekly_fact(weekly_model(_usdmxn_rates_sql()))}"

_PAST_MARK = """updated_at >= coalesce(
    (SELECT max(last_updated_run) FROM first_run WHERE first_run.feed_id = w.feed_id), TIMESTAMP '1990-01-01')"""

WEEK_OVER_WEEK_INCREMENTAL = f"""
WITH first_run AS {weekly_model(_usdmxn_rates_sql(_IN_FIRST_RUN))},
second_run AS {weekly_model(_usdmxn_rates_sql(_PAST_MARK))}
SELECT * FROM first_run ANTI JOIN second_run USING (feed_id, curr_first_week_day)
UNION ALL
SELECT * FROM second_run
"""

WEEK_OVER_WEEK_INCREMENTAL_EXACT = f"""
WITH added AS (SELECT DISTINCT feed_id, {week_start("date_val")} AS week FROM {_usdmxn_rates_sql(f"NOT {_IN_FIRST_RUN}")})
SELECT *, CASE WHEN EXISTS (FROM added WHERE added.feed_id = m.feed_id
                                         AND week IN (prev_first_week_day, curr_first_week_day))
               THEN 2 ELSE 1 END AS written_in_run
FROM {weekly_model(_usdmxn_rates_sql())} m
"""

_ANY_MEASURE_DIFFERS = " OR ".join(
    f"s.{prefix}_{name} IS DISTINCT FROM r.{prefix}_{name}"
    for prefix in ("curr", "prev")
    for name in _MEASURES
)

INCREMENTAL_MODEL_DRIFT = f"""
SELECT feed_id, curr_first_week_day,
       CASE WHEN s.slope IS NULL THEN 'missing' WHEN r.slope IS NULL THEN 'surplus' ELSE 'stale' END AS finding,
       s.curr_last_val AS stored_last_val, r.curr_last_val AS refreshed_last_val,
       s.curr_avg_val AS stored_avg_val, r.curr_avg_val AS refreshed_avg_val,
       s.slope AS stored_slope, r.slope AS refreshed_slope
FROM ({WEEK_OVER_WEEK_INCREMENTAL}) s FULL JOIN ({WEEK_OVER_WEEK}) r USING (feed_id, curr_first_week_day)
WHERE s.slope IS DISTINCT FROM r.slope OR {_ANY_MEASURE_DIFFERS}
"""

WEEKLY_MERGE_NEW_COLUMNS = f"""
SELECT feed_id, {week_start("date_val")} AS first_week_day, max(usdmxn) AS max_val,
       nullif(count(*) FILTER ({_IN_FIRST_RUN}), 0) AS day_rows,
       CASE WHEN bool_or(NOT {_IN_FIRST_RUN}) THEN min(usdmxn) END AS min_val
FROM cv_exchange_rates WHERE date_val IS NOT NULL GROUP BY 1, 2
"""

MODEL_BUILD_RUN = f"""
WITH staged AS (SELECT feed_id, count(*) AS staging_rows FROM cv_exchange_rates GROUP BY 1),
daily AS (SELECT feed_id, count(*) AS days FROM ({DAY_OVER_DAY_CHANGE}) GROUP BY 1),
weekly AS (SELECT feed_id, count(*) AS weeks FROM ({WEEK_OVER_WEEK}) GROUP BY 1),
checked AS (SELECT feed_id, sum(failures)::BIGINT AS source_failures FROM ({SOURCE_KEY_CHECKS}) GROUP BY 1)
SELECT feed_id, staging_rows, coalesce(days, 0) AS daily_rows, coalesce(weeks, 0) AS weekly_rows,
       coalesce(weeks, 0) AS fact_rows, source_failures, 0::BIGINT AS weekly_failures,
       source_failures = 0 AS passed
FROM staged JOIN checked USING (feed_id) LEFT JOIN daily USING (feed_id) LEFT JOIN weekly USING (feed_id)
"""

PUBLISH_MODEL_VIEWS = f"""
SELECT build_no, feed_id, row_number() OVER (PARTITION BY build_no, feed_id ORDER BY prev_first_week_day) AS position,
       prev_first_week_day, curr_first_week_day, curr_last_val, prev_last_val, diff_last_val,
       percentage_diff_last_val, slope
FROM (
    SELECT 1 AS build_no, * FROM {weekly_fact(weekly_model(_usdmxn_rates_sql(_IN_FIRST_RUN)))}
    UNION ALL SELECT 2, * FROM {weekly_fact(weekly_model(_usdmxn_rates_sql()))}
)
"""
