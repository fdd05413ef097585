"""DuckDB SQL reference queries for the analyses that have an exact result."""

from rateflow.functions.sql import (
    lower_median,
    mean,
    week_start,
    percent,
    rounded_percent,
    slope,
)
from rateflow.plans.history.sql import GOOD_DAYS

_SERIES = "series AS (PARTITION BY feed_id, pair ORDER BY date_val)"

DAILY_MOVES = f"""{GOOD_DAYS},
moves AS (
    SELECT feed_id, pair, date_val, prev_rate, rate, {percent("rate - prev_rate", "prev_rate")} AS change
    FROM good
    JOIN (SELECT feed_id, pair, date_val + 1 AS date_val, rate AS prev_rate FROM good) USING (feed_id, pair, date_val)
)"""

_WEEKLY_CLOSES = f"""{GOOD_DAYS},
weeks AS (
    SELECT feed_id, pair, {week_start("date_val")} AS week, arg_max(rate, date_val) AS close_rate FROM good GROUP BY ALL
),
closes AS (
    FROM weeks
    JOIN (SELECT feed_id, pair, week + 7 AS week, close_rate AS prev_close FROM weeks) USING (feed_id, pair, week)
)"""

_MARKET = f"""{GOOD_DAYS},
market AS (SELECT pair, date_val, {lower_median("rate")} AS market_rate FROM good GROUP BY pair, date_val)"""

DAILY_RATES_FORWARD_FILLED = f"""
WITH {GOOD_DAYS},
calendar AS (
    SELECT feed_id, pair, unnest(generate_series(min(date_val), max(date_val), INTERVAL 1 DAY))::DATE AS date_val
    FROM good GROUP BY feed_id, pair
)
SELECT c.feed_id, c.pair, c.date_val, rate, g.date_val AS source_date, (c.date_val - g.date_val)::INT AS days_old
FROM calendar c ASOF JOIN good g ON g.feed_id = c.feed_id AND g.pair = c.pair AND g.date_val <= c.date_val
"""

MISSING_DATE_RANGES = f"""
WITH {GOOD_DAYS},
gaps AS (
    SELECT feed_id, pair, date_val + 1 AS gap_start, lead(date_val) OVER series - 1 AS gap_end,
           rate AS rate_before, lead(rate) OVER series AS rate_after
    FROM good WINDOW {_SERIES}
)
SELECT feed_id, pair, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
       len(list_filter(generate_series(gap_start, gap_end - 6, INTERVAL 1 DAY), lambda day: isodow(day) = 1))::INT
           AS whole_weeks,
       rate_before, rate_after
FROM gaps WHERE gap_end >= gap_start
"""

RATE_SPIKE_ALERTS = f"""
WITH {GOOD_DAYS},
judged AS (
    SELECT d.feed_id, d.pair, d.date_val, d.rate, {lower_median("e.rate")} AS baseline, count(*)::INT AS baseline_days
    FROM good d JOIN good e
      ON e.feed_id = d.feed_id AND e.pair = d.pair AND e.date_val BETWEEN d.date_val - 7 AND d.date_val - 1
    GROUP BY 1, 2, 3, 4
)
SELECT *, {percent("rate - baseline", "baseline")} AS deviation_pct
FROM judged WHERE baseline_days >= 3 AND abs(rate - baseline) * 10 > baseline
"""

FROZEN_RATE_RUNS = f"""
WITH {GOOD_DAYS},
marked AS (
    SELECT *, NOT coalesce(lag(date_val) OVER series = date_val - 1 AND lag(rate) OVER series = rate, false) AS starts,
           2 * count(*) OVER (PARTITION BY feed_id, pair, rate) > count(*) OVER (PARTITION BY feed_id, pair) AS usual
    FROM good WINDOW {_SERIES}
),
numbered AS (SELECT *, sum(starts::INT) OVER series AS run FROM marked WINDOW {_SERIES})
SELECT feed_id, pair, min(date_val) AS run_start, max(date_val) AS run_end, count(*)::INT AS run_days, rate, usual
FROM numbered GROUP BY feed_id, pair, run, rate, usual HAVING count(*) >= 5
"""

PERIOD_RATE_SUMMARIES = f"""
WITH {GOOD_DAYS},
periods AS (
    SELECT feed_id, pair, grain, date_trunc(grain, date_val)::DATE AS period_start, count(*)::INT AS days,
           arg_min(rate, date_val) AS open_rate, arg_max(rate, date_val) AS close_rate, min(rate) AS min_rate,
           max(rate) AS max_rate, {mean("rate")} AS avg_rate
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM good) GROUP BY 1, 2, 3, 4
),
earlier AS (
    SELECT feed_id, pair, grain, (period_start + ('1 ' || grain)::INTERVAL)::DATE AS period_start,
           close_rate AS prev_close
    FROM periods
)
SELECT periods.*, {percent("close_rate - prev_close", "prev_close")} AS prc_change
FROM periods LEFT JOIN earlier USING (feed_id, pair, grain, period_start)
"""

TOP_WEEKLY_MOVERS = f"""
WITH {_WEEKLY_CLOSES},
changes AS (SELECT *, {rounded_percent("close_rate - prev_close", "prev_close")} AS prc_change FROM closes)
SELECT feed_id, week AS first_week_day,
       (row_number() OVER (PARTITION BY feed_id, week ORDER BY abs(prc_change) DESC, pair))::INT AS position,
       pair, prev_close, close_rate, prc_change
FROM changes QUALIFY position <= 3
"""

SLOPE_STREAKS = f"""
WITH {_WEEKLY_CLOSES},
marked AS (
    SELECT *, NOT coalesce(lag(week) OVER series = week - 7 AND lag(slope) OVER series = slope, false) AS starts
    FROM (SELECT *, week AS date_val, {slope("prev_close", "close_rate")} AS slope FROM closes) WINDOW {_SERIES}
),
numbered AS (SELECT *, sum(starts::INT) OVER series AS run FROM marked WINDOW {_SERIES})
SELECT feed_id, pair, min(week) AS first_week, max(week) AS last_week, slope, count(*)::INT AS weeks,
       arg_min(prev_close, week) AS start_rate, arg_max(close_rate, week) AS end_rate
FROM numbered GROUP BY feed_id, pair, run, slope
"""

ROLLING_RATE_STATISTICS = f"""
WITH {DAILY_MOVES}
SELECT feed_id, pair, date_val, rate, (count(*) OVER month)::INT AS window_days, min(rate) OVER month AS min_rate,
       max(rate) OVER month AS max_rate, avg(rate) OVER month AS mean_rate,
       stddev_samp(change) OVER month AS volatility
FROM good LEFT JOIN moves USING (feed_id, pair, date_val, rate)
WINDOW month AS (PARTITION BY feed_id, pair ORDER BY date_val RANGE INTERVAL 29 DAYS PRECEDING)
"""

SMOOTHED_RATES = f"""
WITH RECURSIVE {GOOD_DAYS},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER series AS step, pow(0.9, date_val - lag(date_val) OVER series) AS weight
    FROM good WINDOW {_SERIES}
),
walk AS (
    SELECT feed_id, pair, date_val, rate, rate::DOUBLE AS smoothed_rate, step FROM steps WHERE step = 1
    UNION ALL
    SELECT s.feed_id, s.pair, s.date_val, s.rate, weight * smoothed_rate + (1 - weight) * s.rate, s.step
    FROM walk w JOIN steps s ON s.feed_id = w.feed_id AND s.pair = w.pair AND s.step = w.step + 1
)
SELECT * EXCLUDE (step) FROM walk
"""

MAX_DRAWDOWN = f"""
WITH {GOOD_DAYS},
falls AS (
    SELECT *, {rounded_percent("peak_rate - rate", "peak_rate", 4)} AS drawdown_pct
    FROM (SELECT *, max(rate) OVER series AS peak_rate FROM good WINDOW {_SERIES})
),
worst AS (
    SELECT feed_id, pair, peak_rate, date_val AS trough_date, rate AS trough_rate, drawdown_pct FROM falls
    QUALIFY row_number() OVER (PARTITION BY feed_id, pair ORDER BY drawdown_pct DESC, date_val) = 1
)
SELECT feed_id, pair, min(date_val) FILTER (rate = peak_rate) AS peak_date, peak_rate, trough_date, trough_rate,
       drawdown_pct, min(date_val) FILTER (date_val > trough_date AND rate >= peak_rate) AS recovery_date
FROM worst JOIN good USING (feed_id, pair) GROUP BY ALL
"""

FEED_CONSENSUS_RATES = f"""
WITH {_MARKET}
SELECT pair, date_val, count(*) AS feeds, market_rate AS consensus_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       count(*) FILTER (abs(rate - market_rate) * 100 > market_rate) AS straying_feeds
FROM good JOIN market USING (pair, date_val) GROUP BY ALL
"""

CROSS_RATES_IN_MXN = f"""
WITH {GOOD_DAYS}
SELECT feed_id, date_val, pair, quote_currency, pesos / rate AS mxn_per_unit, rate / pesos AS units_per_mxn
FROM good JOIN currency_pairs USING (pair)
JOIN (SELECT feed_id, date_val, rate AS pesos FROM good WHERE pair = 'USDMXN') USING (feed_id, date_val)
WHERE pair <> 'USDMXN'
"""

CONVERT_EVENT_AMOUNTS = f"""
WITH {_MARKET}
SELECT event_id, ts, value, date_val AS rate_date, market_rate AS rate, value * market_rate AS mxn_value
FROM events ASOF LEFT JOIN (FROM market WHERE pair = 'USDMXN') ON date_val < ts::DATE
"""

_CORRELATIONS = f"""{_MARKET},
changes AS (
    SELECT pair, date_val, {percent("market_rate - prev_rate", "prev_rate")} AS change
    FROM market SEMI JOIN currency_pairs USING (pair)
    JOIN (SELECT pair, date_val + 1 AS date_val, market_rate AS prev_rate FROM market) USING (pair, date_val)
    WHERE abs(market_rate - prev_rate) * 5 <= prev_rate
),
correlations AS (
    SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS common_days,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                THEN corr(a.change, b.change) END AS correlation
    FROM changes a JOIN changes b ON a.date_val = b.date_val AND a.pair < b.pair
    GROUP BY 1, 2 HAVING count(*) >= 30
)"""

PAIR_CORRELATION = f"WITH {_CORRELATIONS} SELECT * FROM correlations"

LINKED_CURRENCY_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS},
ties(pair, other) AS MATERIALIZED (
    SELECT unnest([pair_a, pair_b]), unnest([pair_b, pair_a]) FROM correlations WHERE correlation >= 0.9
),
reach(pair, other) AS (
    SELECT pair, pair FROM currency_pairs
    UNION SELECT reach.pair, ties.other FROM reach JOIN ties ON ties.pair = reach.other
)
SELECT pair, min(other) AS group_pair, count(*) AS group_size,
       (SELECT count(*) FROM ties WHERE ties.pair = reach.pair) AS links
FROM reach GROUP BY pair
"""
