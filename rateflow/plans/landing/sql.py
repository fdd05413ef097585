"""DuckDB SQL equivalents of the load and housekeeping queries."""

from rateflow.functions.sql import (
    RUN_TIME,
    try_parse_json,
    is_json_object,
    parse_iso_date,
    reports_success,
    whole_seconds_between,
)

IS_PAYLOAD_FILE = "path NOT LIKE '%/%' AND path LIKE '%.json'"


def file_date_sql(name: str) -> str:
    """Build SQL that parses the date from a filename of exactly ``yyyy-MM-dd.json``, or yields null."""
    return (
        f"(CASE WHEN {name}[11:] = '.json' THEN {parse_iso_date(f'{name}[:10]')} END)"
    )


def number(value: str, number_type: str = "DECIMAL(28,10)") -> str:
    """Build SQL that casts a JSON value to ``number_type``, or yields null if it is not numeric."""
    is_number = f"json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"(CASE WHEN {is_number} THEN try_cast(({value})::VARCHAR AS {number_type}) END)"


def quote_rate_sql(pair: str) -> str:
    """Build SQL that extracts the rate for ``pair`` from the payload in ``data``."""
    return number(f"json_extract(data, '$.quotes.{pair}')")


PAYLOADS = f"""
usable AS (
    SELECT DISTINCT feed_id, {file_date_sql("filename")} AS date_val, last_modified, {try_parse_json("data")} AS data
    FROM fx_raw WHERE date_val IS NOT NULL AND {reports_success("fx_raw.data")}
),
newest AS (
    SELECT * FROM usable QUALIFY last_modified = max(last_modified) OVER (PARTITION BY feed_id, date_val)
)"""


def unnest_quotes_sql(payloads: str) -> str:
    """Build a subquery that unnests each payload's quotes into one row per ``pair`` and JSON ``value``."""
    return f"""(
    SELECT *, json_extract(data, '$.quotes."' || pair || '"') AS value
    FROM (SELECT *, unnest(json_keys(data, '$.quotes')) AS pair FROM {payloads})
)"""


LOAD_LANDING_FILES = f"""
SELECT feed_id, path AS filename, last_modified, content AS data
FROM landing_files l
WHERE {IS_PAYLOAD_FILE} AND json_type({try_parse_json("content")}) IN ('OBJECT', 'ARRAY')
  AND NOT EXISTS (FROM fx_raw r WHERE (r.feed_id, r.filename, r.last_modified) = (l.feed_id, path, l.last_modified))
"""

PURGE_FAILED_PAYLOADS = f"""
SELECT feed_id, path,
       CASE WHEN NOT {is_json_object("content")} THEN 'bad_json'
            WHEN json_type(content, '$.success') IS DISTINCT FROM 'BOOLEAN' THEN 'no_flag'
            WHEN {reports_success("content")} THEN 'ok' ELSE 'failed' END AS verdict,
       verdict = 'ok' AS kept
FROM landing_files WHERE {IS_PAYLOAD_FILE}
"""

ARCHIVE_LANDING_FILES = """
WITH moving AS (
    SELECT feed_id, 'backup/' || path AS path, last_modified, content FROM landing_files WHERE path NOT LIKE '%/%'
)
SELECT *, true AS moved FROM moving
UNION ALL
SELECT *, false FROM landing_files ANTI JOIN moving USING (feed_id, path) WHERE path LIKE '%/%'
"""

EXPIRE_BACKUP_FILES = f"""
WITH backups AS (
    SELECT *, floor({whole_seconds_between("last_modified", RUN_TIME)} / 86400) > 14 AS expired, strlen(content) AS size
    FROM landing_files WHERE starts_with(path, 'backup/')
)
SELECT feed_id, count(*) FILTER (expired) AS expired_files, sum(if(expired, size, 0))::BIGINT AS expired_bytes,
       count(*) FILTER (NOT expired) AS kept_files, sum(if(expired, 0, size))::BIGINT AS kept_bytes,
       min(last_modified) FILTER (NOT expired) AS oldest_kept
FROM backups GROUP BY feed_id
"""

NIGHTLY_LANDING_CYCLE = f"""
WITH files AS (
    SELECT *, CASE WHEN path NOT LIKE '%/%' THEN if(last_modified < '2025-07-15', 1, 2) END AS handled_in,
           {IS_PAYLOAD_FILE} AND NOT {reports_success("content")} AS purged,
           {IS_PAYLOAD_FILE} AND NOT purged AS passed,
           CASE WHEN path LIKE '%/%' AND NOT starts_with(path, 'backup/') THEN NULL
                WHEN last_modified <= '2025-06-30' THEN 1 WHEN last_modified <= '2025-07-01' THEN 2 END AS expired_in
    FROM landing_files
),
successors AS (
    SELECT feed_id, 'backup/' || path AS path, handled_in AS replaced_in FROM files WHERE handled_in > 0 AND NOT purged
),
known AS (SELECT DISTINCT feed_id, filename AS path, last_modified, true AS in_raw FROM fx_raw)
SELECT feed_id, path, passed AND in_raw IS NULL AS loaded,
       CASE WHEN purged THEN 'purged' WHEN replaced_in <= coalesce(expired_in, 2) THEN 'replaced'
            WHEN expired_in > 0 THEN 'expired' WHEN handled_in > 0 THEN 'archived' ELSE 'untouched' END AS fate,
       CASE fate WHEN 'replaced' THEN replaced_in WHEN 'expired' THEN expired_in ELSE handled_in END AS cycle
FROM files LEFT JOIN successors USING (feed_id, path) LEFT JOIN known USING (feed_id, path, last_modified)
"""

RAW_QUOTES_LONG = f"""
WITH {PAYLOADS}
SELECT feed_id, date_val, pair, {number("value")} AS rate, last_modified AS updated_at,
       pair IN (SELECT pair FROM currency_pairs) AS known
FROM {unnest_quotes_sql("newest")}
"""

WIDE_RATES_UPSERT = f"""
WITH {PAYLOADS},
matched AS (
    SELECT *, CASE WHEN w.feed_id IS NULL THEN 'inserted'
                   WHEN coalesce(updated_at, '-infinity') < last_modified THEN 'updated' ELSE 'kept' END AS action
    FROM cv_exchange_rates w FULL JOIN newest USING (feed_id, date_val)
)
SELECT id AS old_id, feed_id, date_val, if(action = 'kept', usdmxn, {quote_rate_sql("USDMXN")}) AS usdmxn,
       if(action = 'kept', usdeur, {quote_rate_sql("USDEUR")}) AS usdeur,
       if(action = 'kept', updated_at, last_modified) AS updated_at, action
FROM matched
"""
