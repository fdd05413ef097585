"""DuckDB SQL fragments for the reference queries in the ``sql`` modules.

The reference SQL is a separate, deliberately simple implementation of each query with its default arguments,
over views named after the source tables. Tests compare the Spark results against it; no job runs it.
"""

RUN_TIME = "TIMESTAMP '2025-07-16 00:00:00'"


def try_parse_json(text: str) -> str:
    """Build SQL that returns the text if it is valid JSON, and null otherwise."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)"


def is_json_object(text: str) -> str:
    """Build SQL that checks whether the text is one complete JSON object."""
    return f"coalesce(json_type({try_parse_json(text)}) = 'OBJECT', false)"


def reports_success(text: str) -> str:
    """Build SQL that checks whether the text is a JSON object whose ``success`` is true."""
    return f"coalesce(json_extract({try_parse_json(text)}, '$.success')::VARCHAR = 'true', false)"


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd string as a date, returning null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({text}, '\\d\\d\\d\\d-\\d\\d-\\d\\d') THEN try_cast({text} AS DATE) END)"


def week_start(day: str) -> str:
    """Build SQL for the Monday on or before a date."""
    return f"date_trunc('week', {day})::DATE"


def whole_seconds_between(start: str, end: str) -> str:
    """Build SQL for the number of seconds from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def _to_scaled_integer(rate: str) -> str:
    return f"(({rate}) * 10000000000)::HUGEINT"


def _rounded_quotient(numerator: str, denominator: str) -> str:
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs(nullif({denominator}, 0)))"
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(27,0)"


def percent(part: str, base: str) -> str:
    """Build SQL for ``100 * part / base`` as a double, or null if ``base`` is zero."""
    return f"(100 * ({part})::DOUBLE / nullif({base}, 0)::DOUBLE)"


def rounded_percent(part: str, base: str, digits: int = 2) -> str:
    """Build SQL for ``100 * part / base``, rounded half away from zero using integer arithmetic."""
    scaled = _rounded_quotient(
        f"{_to_scaled_integer(part)} * {10 ** (digits + 2)}", _to_scaled_integer(base)
    )
    return f"({scaled} * {10**-digits:.{digits}f})::DECIMAL(38,{digits})"


def mean(rate: str) -> str:
    """Build SQL for a group's average rate, rounded half away from zero to ten decimal places."""
    return f"({_rounded_quotient(_to_scaled_integer(f'sum({rate})'), f'count({rate})')} * 0.0000000001)::DECIMAL(28,10)"


def lower_median(value: str) -> str:
    """Build SQL for the median of a group's non-null values, using the lower middle value for an even count."""
    return f"list({value} ORDER BY {value} NULLS LAST)[(count({value}) + 1) // 2]"


def slope(previous: str, current: str) -> str:
    """Build SQL for the weekly trend label."""
    return f"CASE sign({previous} - {current}) WHEN 1 THEN 'INCREASE' WHEN -1 THEN 'DECREASE' ELSE 'SAME' END"


RESPONSE_SUCCEEDED = (
    f"(http_status IS NOT DISTINCT FROM 200 AND {reports_success('body')})"
)
