"""Strict JSON parsing for rate service responses and extract requests.

Spark's JSON parser stops after the first value and ignores trailing content. To require exactly one complete
document, the input is wrapped in an array whose second element is a sentinel containing the input's hash.
The sentinel is parsed as the second and final element only if the input is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
    xxhash64,
)

from rateflow.functions.change import RATE_TYPE
from rateflow.functions.columns import ColumnOrName, as_column, let
from rateflow.functions.dates import parse_iso_date

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _hash_sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode file content to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(as_column(content).cast("string"))


def parse_json_fields(text: ColumnOrName, *field_names: str) -> Column:
    """Parse the named top-level fields into a struct of variants; null unless the text is one complete JSON object."""
    text = as_column(text)
    fields_ddl = ", ".join(f"`{name}` variant" for name in field_names)
    wrapped_json = concat(
        lit("["), text, lit(',{"_marker":"'), _hash_sentinel(text), lit('"}]')
    )
    return let(
        from_json(
            wrapped_json,
            f"array<struct<{fields_ddl}, _marker string>>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            (size(parsed) == 2) & (get(parsed, 1)["_marker"] == _hash_sentinel(text)),
            parsed[0],
        ),
    )


def is_object_or_array(text: ColumnOrName) -> Column:
    """Check whether the text is one complete JSON object or array. Never returns null."""
    text = as_column(text)
    wrapped_json = concat(lit("["), text, lit(',"'), _hash_sentinel(text), lit('"]'))
    trailing_items = F.slice(
        from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return coalesce(
        text.rlike(r"\A\s*[\[{]") & (trailing_items == array(_hash_sentinel(text))),
        lit(False),
    )


def payload_verdict(text: ColumnOrName) -> Column:
    """Classify a payload as ``bad_json``, ``no_flag`` (no boolean ``success`` field), ``failed`` or ``ok``."""

    def classify(document: Column) -> Column:
        success_flag = to_json(document["success"])
        return (
            when(document.isNull(), "bad_json")
            .when(success_flag == "true", "ok")
            .when(success_flag == "false", "failed")
            .otherwise("no_flag")
        )

    return let(parse_json_fields(text, "success"), classify)


def reports_success(text: ColumnOrName) -> Column:
    """Check whether the text is one complete JSON object whose ``success`` is JSON true. Never returns null."""
    return to_json(parse_json_fields(text, "success")["success"]).eqNullSafe("true")


def classify_response(
    http_status: ColumnOrName = "http_status", body: ColumnOrName = "body"
) -> Column:
    """Return the first match among ``no_response``, ``http_error``, ``bad_json``, ``not_successful``, ``success``."""
    http_status = as_column(http_status)
    body_status = let(
        payload_verdict(body),
        lambda status: when(status == "ok", "success")
        .when(status == "bad_json", "bad_json")
        .otherwise("not_successful"),
    )
    return (
        when(http_status.isNull(), "no_response")
        .when(http_status != 200, "http_error")
        .otherwise(body_status)
    )


def response_succeeded(
    http_status: ColumnOrName = "http_status", body: ColumnOrName = "body"
) -> Column:
    """Check whether a response has status 200 and a body that reports success. Never returns null."""
    return as_column(http_status).eqNullSafe(200) & reports_success(body)


def variant_date(value: Column) -> Column:
    """Parse a variant holding a strict yyyy-MM-dd string as a date, returning null for any other value."""
    return parse_iso_date(value.try_cast("string"))


def parse_filename_date(filename: ColumnOrName) -> Column:
    """Extract the date from a filename of the exact form ``yyyy-MM-dd.json``, returning null otherwise."""
    return parse_iso_date(regexp_extract(filename, r"\A(.{10})\.json\z", 1))


def _deduplicate_map_keys(entries: Column) -> Column:
    keys = map_keys(entries)
    deduped = F.filter(
        map_entries(entries),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        map_from_entries(deduped)
    )


def parse_quotes(
    payload: ColumnOrName, numeric_type: str = RATE_TYPE, field: str = "quotes"
) -> Column:
    """Parse a well-formed payload's quotes into a map from currency pair to number; null if missing or not an object.

    A value is null unless it is a JSON number that fits ``numeric_type``. Duplicate keys keep the last value.
    """
    quotes = from_json(
        payload, f"`{field}` map<string, variant>", _STRICT_JSON_OPTIONS
    )[field]
    return transform_values(
        let(quotes, _deduplicate_map_keys),
        lambda _, value: to_json(value).try_cast(numeric_type),
    )


def parse_request_dates(additional_info: ColumnOrName) -> Column:
    """Parse a request's date list into ``struct<dates, problem>``, where exactly one field is null.

    ``problem`` is ``bad_json``, ``no_dates`` (``dates`` is missing or not an array) or ``bad_date``.
    """

    def validate_dates(document: Column, dates: Column) -> Column:
        error_code = (
            when(document.isNull(), "bad_json")
            .when(dates.isNull(), "no_dates")
            .when(exists(dates, isnull), "bad_date")
        )
        return struct(
            when(error_code.isNull(), dates).alias("dates"), error_code.alias("problem")
        )

    def parse_dates(document: Column) -> Column:
        dates = transform(document["dates"].try_cast("array<variant>"), variant_date)
        return let(dates, lambda parsed: validate_dates(document, parsed))

    return let(parse_json_fields(additional_info, "dates"), parse_dates)
