"""Tests for tool call validation, linking and chat formatting. All chats are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, parse_json

from rateflow.llm.json_schema import parse_strict_json, find_schema_violations
from rateflow.llm.tool_calls import TOOL_CALLS_SCHEMA, format_chats, link_tool_calls
from tests.llm.corpora import documents, generate_text
from tests.support import make_dataframe

BASE_MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = (
    f"{BASE_MESSAGES_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
TOOLS = {"weather": {"type": "object", "properties": {"city": {"type": "string"}}}}
ORDER_JSON_SCHEMA = {
    "type": "object",
    "required": ["lines"],
    "additionalProperties": False,
    "properties": {
        "note": {"type": ["string", "null"], "maxLength": 3, "pattern": "^[a-z]*$"},
        "speed": {"enum": ["slow", 2, None]},
        "tags": {"additionalProperties": {"type": "boolean"}},
        "lines": {
            "type": "array",
            "minItems": 1,
            "items": {"properties": {"n": {"type": "integer", "minimum": 1}}},
        },
    },
}


def call(call_id, depends_on=None, name="weather", arguments="{}"):
    return {"id": call_id, "name": name, "arguments": arguments, "after": depends_on}


def make_tool_call_message(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_validates_schema_keywords_at_any_depth(spark):
    expected = {
        '{"lines": [{"n": 2.0}, 7], "note": null, "speed": 2.0, "tags": {"a": true}}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$: required lines", "$: additionalProperties"],
        '{"lines": [], "speed": "2"}': ["$.speed: enum", "$.lines: minItems"],
        '{"lines": [{"n": 0}, {"n": "1"}, {"n": 1.5}]}': [
            "$.lines[*].n: minimum",
            "$.lines[*].n: type",
        ],
        '{"lines": null, "note": "Long"}': [
            "$.note: pattern",
            "$.note: maxLength",
            "$.lines: type",
        ],
        '{"lines": [1], "note": 12345, "tags": {"a": 1}}': [
            "$.note: type",
            "$.tags.*: type",
        ],
    }
    df = make_dataframe(
        spark, "text string", [(text,) for text in expected]
    ).withColumn("value", parse_json("text"))
    assert (
        dict(
            df.select(
                "text", find_schema_violations(col("value"), ORDER_JSON_SCHEMA)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("value"), {"items": {"oneOf": []}})


def test_parse_strict_json_returns_null_for_invalid_input(spark):
    texts = [
        '{"a": 1} more',
        "1, 2",
        '{"a": 1}]',
        '{"a": 1, "a": 2}',
        '{"a":',
        "",
        None,
    ]
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    assert df.where(parse_strict_json(col("text")).isNotNull()).count() == 0


def test_orders_calls_by_dependency_and_results_after_their_calls(spark):
    nested_args = '{ "z": {"b": 1, "a": [true, null]},\n "city": "K\\u00f6ln" }'
    rows = [
        (1, 9, "assistant", "Take a coat.", None, None),
        make_tool_result_message(1, 2, "c"),
        make_tool_result_message(1, 10, "a", "late"),
        make_tool_result_message(1, 3, "b"),
        make_tool_call_message(
            1,
            1,
            call("c", ["b", "a"]),
            call("b", ["a"]),
            call("a", arguments=nested_args),
            text="I'll look.",
        ),
        (1, 0, "user", 'Is it "cold"?\n', None, None),
    ]
    (chat,) = format_chats(documents(spark, rows * 2, MESSAGES_SCHEMA), TOOLS).collect()
    tool_events = [
        {"id": call_id, "name": "weather"} | event
        for call_id, arguments, content in (
            ("a", json.loads(nested_args), "late"),
            ("b", {}, "done"),
            ("c", {}, "done"),
        )
        for event in (
            {"type": "call", "arguments": arguments},
            {"type": "result", "content": content},
        )
    ]
    first, second, last = (
        {"type": "message", "role": rows[i][2], "content": rows[i][3]}
        for i in (5, 4, 0)
    )
    assert chat == (
        1,
        0,
        9,
        3,
        3,
        True,
        [],
        to_canonical_json([first, second, *tool_events, last]),
    )
    events = (
        link_tool_calls(documents(spark, rows * 2, MESSAGES_SCHEMA), TOOLS)
        .orderBy("place")
        .collect()
    )
    assert [json.loads(event.json) for event in events] == json.loads(chat.json)


def test_reports_validation_errors_without_dropping_events(spark):
    chats = {
        1: ([make_tool_call_message(1, 0, call("a"))], ["no result"]),
        2: ([make_tool_result_message(2, 0, "a")], ["result without call"]),
        3: (
            [
                make_tool_call_message(3, 0, call("a", name=None)),
                make_tool_result_message(3, 1, "a"),
            ],
            ["unknown tool"],
        ),
        4: (
            [
                make_tool_call_message(4, 0, call("a", arguments='{"city"')),
                make_tool_result_message(4, 1, "a"),
            ],
            ["unreadable arguments"],
        ),
        5: (
            [
                make_tool_call_message(5, 0, call("a", arguments='{"city": 5}')),
                make_tool_result_message(5, 1, "a"),
            ],
            ["weather.city: type"],
        ),
        6: (
            [
                make_tool_call_message(6, 0, call("a", ["a"]), None),
                make_tool_result_message(6, 1, "a"),
            ],
            ["cycle"],
        ),
        7: (
            [
                make_tool_call_message(7, 0, call("a", ["b"])),
                make_tool_call_message(7, 1, call("b")),
            ],
            ["no result", "unmet need"],
        ),
        8: (
            [
                make_tool_call_message(8, 0, call("a")),
                make_tool_call_message(8, 1, call("a")),
                make_tool_result_message(8, 2, "a"),
            ],
            ["repeated id"],
        ),
        9: (
            [
                make_tool_call_message(9, 0, call("a")),
                make_tool_result_message(9, 1, "a"),
                make_tool_result_message(9, 1, "a", None),
            ],
            ["several results"],
        ),
        10: (
            [
                make_tool_call_message(10, 0, call(None)),
                make_tool_result_message(10, 1, None),
            ],
            ["missing id", "no result", "result without call"],
        ),
        11: (
            [
                make_tool_call_message(11, 0, call("a")),
                make_tool_result_message(11, 1, "a"),
                make_tool_call_message(11, 2, call("b", ["a"])),
                make_tool_result_message(11, 3, "b"),
            ],
            [],
        ),
        None: (
            [
                (None,) * 6,
                make_tool_call_message(None, None, call("a")),
                make_tool_result_message(None, None, "a"),
            ],
            ["unknown role"],
        ),
    }
    result_df = format_chats(
        documents(
            spark, [row for rows, _ in chats.values() for row in rows], MESSAGES_SCHEMA
        ),
        TOOLS,
    )
    actual = {
        row.conv_id: (len(json.loads(row.json)), row.problems, row.valid)
        for row in result_df.collect()
    }
    assert actual == {
        conv_id: (len(rows), problems, not problems)
        for conv_id, (rows, problems) in chats.items()
    }


def test_splits_large_conversation_without_tool_columns_into_parts(spark):
    texts = [generate_text(turn, 60_000 if turn == 7 else 20) for turn in range(300)]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] * 2 + [
        (2, 0, "user", "Hello.")
    ]
    *parts, small_chat = sorted(
        format_chats(
            documents(spark, rows, BASE_MESSAGES_SCHEMA), {}, part_bytes=5000
        ).collect()
    )
    assert len(parts) > 5 and small_chat[:3] == (2, 0, 1)
    assert [
        event["content"] for part in parts for event in json.loads(part.json)
    ] == texts


def test_empty_input_returns_no_rows(spark):
    assert format_chats(documents(spark, [], MESSAGES_SCHEMA), TOOLS).count() == 0
