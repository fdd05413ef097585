"""Tests comparing column expressions with plain Python references: exact fractions, json and date arithmetic."""

import json
import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import struct

from rateflow.functions import change, dates, documents
from tests.odd_rows import MALFORMED_JSON_BODIES, NON_OBJECT_BODIES, UNSUCCESSFUL_BODIES
from tests.support import make_dataframe, make_request_info


def evaluate(spark, ddl, rows, expression):
    return (
        make_dataframe(spark, ddl, rows)
        .select(expression.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def reference_round(value, digits):
    units = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**digits)


@pytest.mark.parametrize("digits", [2, 4])
def test_percentages_round_exactly_at_and_near_ties(spark, digits):
    rng, epsilon = Random(1), Decimal("1e-10")
    cases = [
        (Decimal("999999999999999999.9999999999"), epsilon),
        (Decimal(0), Decimal(3)),
    ]
    for _ in range(400):
        base = Decimal(rng.choice([-1, 1]) * rng.randint(1, 10**9)).scaleb(-3)
        tie = base * (rng.randint(-(10**5), 10**5) + Decimal("0.5")).scaleb(-digits - 2)
        cases += [
            (tie + step * epsilon, base) for step in (-1, 0, 1, rng.randint(2, 10**12))
        ]
    expression = change.rounded_percent("part", "base", digits)
    actual = evaluate(
        spark, f"part {change.RATE_TYPE}, base {change.RATE_TYPE}", cases, expression
    )
    assert actual == [
        reference_round(100 * Fraction(part) / Fraction(base), digits)
        for part, base in cases
    ]


def test_mean_is_rounded_once(spark):
    # The first case's mean is 0.499995 units in the last place, which double rounding would round up to 1.
    cases = [
        ("0.0000099999", 200_000),
        ("0.0000000001", 2),
        ("-0.0000000001", 2),
        (None, 0),
    ]
    actual = evaluate(
        spark,
        f"total {change.RATE_TYPE}, count bigint",
        cases,
        change.mean_rate("total", "count"),
    )
    assert actual == [0, Decimal("1e-10"), Decimal("-1e-10"), None]


def test_daily_and_weekly_changes_have_opposite_signs_and_are_null_for_zero_base(spark):
    measures = (change.rounded_percent_change, change.percent_diff, change.slope)
    expression = struct(*(measure("old", "new") for measure in measures))
    actual = evaluate(
        spark,
        f"old {change.RATE_TYPE}, new {change.RATE_TYPE}",
        [(10, 8), (0, 8), (8, 8), (8, None)],
        expression,
    )
    assert [tuple(row.values()) for row in actual] == [
        (-20, 20, "INCREASE"),
        (None, None, "DECREASE"),
        (0, 0, "SAME"),
        (None, None, "SAME"),
    ]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_json_validation_matches_strict_parser(spark):
    # Fuzz a synthetic payload by truncating it at every length and corrupting it at random positions.
    valid_json = '{"quotes": {"USDMXN": 1.5e1, "é": [null, -0.5]}, "success": true, "note": "a \\" }"}'
    rng, texts = Random(2), [
        *NON_OBJECT_BODIES,
        *MALFORMED_JSON_BODIES,
        *UNSUCCESSFUL_BODIES,
    ]
    texts += [valid_json[:length] for length in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in ("\n", ",", "]", ",{}", ',{"_marker":"1"}]', "//")
    ]
    texts += [
        '{"success": true, "rate": NaN}',
        '{"success": true,}',
        '{"succ\\u0065ss": true}',
    ]
    for _ in range(1500):
        position = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:position]
            + rng.choice('{}[],:"\\ 0t\n')
            + valid_json[position + rng.randint(0, 1) :]
        )

    def classify_payload(document):
        if not isinstance(document, dict):
            return "bad_json"
        flag = document.get("success")
        return "ok" if flag is True else "failed" if flag is False else "no_flag"

    validators = (
        documents.payload_verdict,
        documents.reports_success,
        documents.is_object_or_array,
    )
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in texts],
        struct(*(validator("text") for validator in validators)),
    )
    for text, row in zip(texts, actual):
        document = parse_strict_json(text)
        expected = (
            classify_payload(document),
            classify_payload(document) == "ok",
            isinstance(document, dict | list),
        )
        assert tuple(row.values()) == expected, text


def test_parse_quotes_keeps_only_numeric_values_and_last_value_of_duplicate_key(spark):
    text = '{"quotes": {"A": 1, "B": 2.61e-05, "C": "3", "D": 1e19, "E": -0.00000000005, "F": true, "A": 7}}'
    (quotes,) = evaluate(
        spark, "text string", [(text,)], documents.parse_quotes("text")
    )
    assert len(quotes) == 6
    assert dict(quotes) == {
        "A": 7,
        "B": Decimal("2.61e-5"),
        "C": None,
        "D": None,
        "E": Decimal("-1e-10"),
        "F": None,
    }


def test_parse_request_dates_reports_first_validation_error(spark):
    expected_errors = {
        make_request_info("2024-02-29", "2024-01-01", "2024-02-29"): None,
        make_request_info(): None,
        None: "bad_json",
        '["2024-01-01"]': "bad_json",
        '{"Dates": []}': "no_dates",
        '{"dates": "[]"}': "no_dates",
        make_request_info("2023-02-29"): "bad_date",
        make_request_info("2024-01-01T00:00"): "bad_date",
        make_request_info("2024-01-01\n"): "bad_date",
        make_request_info(["2024-01-01"]): "bad_date",
    }
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in expected_errors],
        documents.parse_request_dates("text"),
    )
    assert [row["problem"] for row in actual] == list(expected_errors.values())
    assert [str(day) for day in actual[0]["dates"]] == [
        "2024-02-29",
        "2024-01-01",
        "2024-02-29",
    ]
    assert [row["dates"] for row in actual[1:]] == [[]] + [None] * 8


def test_elapsed_seconds_round_down_and_ignore_daylight_saving(spark):
    intervals = [
        ("2024-03-10", "2024-03-11"),
        ("2024-01-01 00:00:00.5", "2024-01-01"),
        ("2024-01-01", None),
    ]
    expression = dates.whole_seconds_between("earlier", "later")
    assert evaluate(
        spark, "earlier timestamp_ntz, later timestamp_ntz", intervals, expression
    ) == [86_400, -1, None]
