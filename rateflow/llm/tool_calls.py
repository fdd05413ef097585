"""Format chats with tool calls as canonical JSON, using only built-in expressions.

The messages table has ``conv_id, turn, role, text`` and an optional ``tool_calls`` array of
``id, name, arguments, after``. ``arguments`` is a JSON string, and ``after`` lists the ids of the calls that this
call depends on. A message with the role ``tool`` holds the result of the call referenced by its ``tool_call_id``.

Logs store results in arrival order. This module hash-joins calls and results on id and sorts all events
topologically: turns are sequential, each call comes after its message and the results it depends on, and each
result immediately follows its call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rateflow.functions.columns import or_default
from rateflow.llm.frames import broadcast_if_small, settle
from rateflow.llm.json_schema import parse_strict_json, find_schema_violations
from rateflow.llm.ordering import with_exclusive_prefix_sums

TOOL_CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, after array<string>>>"
)

# Approximate per-event overhead, excluding text and arguments.
_EVENT_BYTES = 64
_ROLES = ("system", "user", "assistant")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one event per message, call and result: ``conv_id``, the sort key ``place``, ``kind, json, problems``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Invalid events are kept, and their validation
    errors are listed in ``problems``:

    - Messages: ``unknown role``, which includes a null role.
    - Calls: ``unknown tool``, ``unreadable arguments``, schema violations, ``missing id``, ``repeated id``,
      ``no result``, ``several results``, ``cycle`` (part of or blocked by a dependency cycle) and ``unmet need``
      (depends on a call that is missing or in a later message).
    - Results: ``result without call``. Such orphaned results stay at their own turn.

    Results for a duplicate id are matched to its first call. Null text is treated as empty, null turns sort first,
    and ties on turn are broken by a hash of the message. Rows are deduplicated, those with a null ``conv_id`` form
    one conversation, and other columns are ignored.
    """
    return _build_events(_normalise_messages(messages), tools).distinct()


def format_chats(
    messages: DataFrame, tools: Mapping[str, Mapping], part_bytes: int = 1 << 22
) -> DataFrame:
    """Return ``conv_id, part, n_events, n_calls, n_results, valid, problems, json`` for each conversation.

    ``json`` is the ordered array of events from ``link_tool_calls``, with recursively sorted keys and no
    whitespace. To bound row size, a conversation whose messages exceed ``part_bytes`` is range-sorted and split
    at event boundaries into parts of roughly that size; the other columns then describe each part.
    Empty input returns no rows.
    """
    messages = _normalise_messages(messages)
    chat_key = struct("conv_id")
    size = octet_length("text") + octet_length(to_json("tool_calls")) + _EVENT_BYTES
    oversized_df = settle(
        messages.groupBy(chat_key.alias("chat"))
        .agg(F.sum(size).alias("size"))
        .where(col("size") > part_bytes)
    )
    events_df = _build_events(messages, tools).withColumns(
        {"chat": chat_key, "part": lit(0).cast("long")}
    )
    if not oversized_df.isEmpty():
        single_part_df, multipart_df = (
            events_df.join(broadcast_if_small(oversized_df), "chat", how)
            for how in ("left_anti", "left_semi")
        )
        sized_df = settle(
            multipart_df.distinct().withColumn("size", octet_length("json"))
        )
        offsets_df = with_exclusive_prefix_sums(
            sized_df, ["conv_id"], ["place"], offset="size"
        )
        events_df = single_part_df.union(
            offsets_df.withColumn("part", floor(col("offset") / part_bytes)).select(
                single_part_df.columns
            )
        )
    sorted_events = sort_array(
        collect_set(struct("place", "kind", "json", "problems"))
    ).alias("events")
    errors = sort_array(array_distinct(flatten("events.problems")))

    def count_events(*kinds: str) -> Column:
        return F.size(F.filter("events.kind", lambda kind: kind.isin(*kinds))).cast(
            "long"
        )

    return (
        events_df.groupBy("conv_id", "part")
        .agg(sorted_events)
        .select(
            "conv_id",
            "part",
            count_events("message", "call", "result").alias("n_events"),
            count_events("call").alias("n_calls"),
            count_events("result").alias("n_results"),
            (F.size(errors) == 0).alias("valid"),
            errors.alias("problems"),
            concat(lit("["), array_join("events.json", ","), lit("]")).alias("json"),
        )
    )


def _build_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Build message, call and result events. Duplicate messages can still produce duplicate events."""
    is_result = col("role").eqNullSafe("tool")
    calls_df = settle(_explode_tool_calls(messages, tools))
    results_df = messages.where(is_result).withColumn(
        "link", _call_join_key("tool_call_id")
    )
    links_df = settle(_match_calls_to_results(calls_df, results_df)).hint(
        "shuffle_hash"
    )

    message_events_df = messages.where(
        ~is_result & ((col("text") != "") | (F.size("tool_calls") == 0))
    ).select(
        *_event_columns(
            "message",
            _place(col("message"), lit(-1)),
            content=col("text"),
            role=col("role"),
        ),
        _collect_failed_checks(
            {"unknown role": ~or_default(col("role").isin(*_ROLES), False)}
        ).alias("problems"),
    )
    link_checks = {
        "missing id": col("id").isNull(),
        "repeated id": col("n_calls") > 1,
        "no result": col("has_several_results").isNull(),
        "several results": col("has_several_results"),
        "unmet need": col("has_unmet_need"),
    }
    call_events_df = calls_df.join(links_df, "link", "left").select(
        *_event_columns(
            "call",
            _place(col("message"), col("step")),
            **{n: col(n) for n in ("arguments", "id", "name")},
        ),
        concat("problems", _collect_failed_checks(link_checks)).alias("problems"),
    )
    result_sort_key = _place(
        coalesce("call.message", "message"), or_default("call.step", -1), col("message")
    )
    result_events_df = results_df.join(links_df, "link", "left").select(
        *_event_columns(
            "result",
            result_sort_key,
            content=col("text"),
            id=col("tool_call_id"),
            name=col("call.name"),
        ),
        _collect_failed_checks({"result without call": col("call").isNull()}).alias(
            "problems"
        ),
    )
    return message_events_df.unionByName(call_events_df).unionByName(result_events_df)


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Normalise the schema and add ``message``, a key that identifies and orders messages within a conversation."""

    def col_or_null(name: str, kind: str) -> Column:
        return (col(name) if name in messages.columns else lit(None)).cast(kind)

    normalised_df = messages.select(
        "conv_id",
        "turn",
        "role",
        or_default("text", "").alias("text"),
        array_compact(
            or_default(col_or_null("tool_calls", TOOL_CALLS_SCHEMA), [])
        ).alias("tool_calls"),
        col_or_null("tool_call_id", "string").alias("tool_call_id"),
    )
    content_hash = xxhash64(
        "text", to_json(struct("role", "tool_calls", "tool_call_id"))
    )
    return normalised_df.withColumn(
        "message", struct("turn", content_hash.alias("content"))
    )


def _explode_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call, with its ``step`` within the message and the ``problems`` detectable without a join."""
    with_calls_df = (
        messages.where(F.size("tool_calls") > 0)
        .select("conv_id", "message", "tool_calls")
        .distinct()
    )
    exploded_df = with_calls_df.select(
        "conv_id",
        "message",
        posexplode(_topological_sort(col("tool_calls"))).alias("step", "call"),
    )
    calls_df = exploded_df.select("*", "call.*").withColumn(
        "parsed", parse_strict_json(col("arguments"))
    )
    violations = array(lit("unknown tool"))
    for name, schema in tools.items():
        violations = when(
            col("name") == name, find_schema_violations(col("parsed"), schema, name)
        ).otherwise(violations)
    call_errors = _collect_failed_checks(
        {"unreadable arguments": col("parsed").isNull(), "cycle": col("is_blocked")}
    )
    return calls_df.select(
        *("conv_id", "message", "step", "id", "name", "after"),
        _call_join_key("id").alias("link"),
        coalesce("parsed", col("arguments").cast("variant")).alias("arguments"),
        concat(call_errors, violations).alias("problems"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm. Calls blocked by a cycle are flagged and placed last."""

    def build_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return struct(sorted_calls.alias("placed"), pending_calls.alias("waiting"))

    def append_ready_calls(acc: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return or_default(
                arrays_overlap(call["after"], acc["waiting"]["id"]), False
            )

        ready_calls = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        return build_state(
            concat(acc["placed"], ready_calls), F.filter(acc["waiting"], is_blocked)
        )

    def with_blocked_flag(call_array: Column, is_blocked: bool) -> Column:
        return transform(
            call_array, lambda call: call.withField("is_blocked", lit(is_blocked))
        )

    return aggregate(
        calls,
        build_state(F.slice(calls, 1, 0), calls),
        lambda acc, _: append_ready_calls(acc),
        lambda acc: concat(
            with_blocked_flag(acc["placed"], False),
            with_blocked_flag(acc["waiting"], True),
        ),
    )


def _match_calls_to_results(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return one row per conversation and call id, with its first ``call``, ``n_calls`` and two flags.

    ``has_several_results`` is null if the id has no results. ``has_unmet_need`` is either true or null.
    """
    first_call = F.min(struct("message", "step", "name")).alias("call")
    call_ids_df = (
        calls_df.where(col("id").isNotNull())
        .groupBy("link")
        .agg(first_call, count("*").alias("n_calls"))
    )
    deps_df = calls_df.select(
        col("link").alias("needy"),
        "conv_id",
        "message",
        explode("after").alias("needed"),
    )
    unmet_deps_df = (
        deps_df.withColumn("link", _call_join_key("needed"))
        .join(call_ids_df.hint("shuffle_hash"), "link", "left")
        .where(or_default(col("call.message") > col("message"), True))
        .select(col("needy").alias("link"), lit(True).alias("has_unmet_need"))
        .distinct()
    )
    result_flags_df = results_df.groupBy("link").agg(
        (F.min("message") != F.max("message")).alias("has_several_results")
    )
    return call_ids_df.join(result_flags_df, "link", "left").join(
        unmet_deps_df, "link", "left"
    )


def _call_join_key(call_id_col: str) -> Column:
    return struct("conv_id", col(call_id_col).alias("id"))


def _place(message: Column, step: Column, result: Column | None = None) -> Column:
    return struct(
        message.alias("message"), step.alias("step"), lit(result).alias("result")
    )


def _event_columns(kind: str, place: Column, **fields: Column) -> list[Column]:
    sorted_fields = (
        value.alias(name)
        for name, value in sorted({**fields, "type": lit(kind)}.items())
    )
    event_json = to_json(struct(*sorted_fields), {"ignoreNullFields": "false"})
    return [
        col("conv_id"),
        place.alias("place"),
        lit(kind).alias("kind"),
        event_json.alias("json"),
    ]


def _collect_failed_checks(checks: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(has_failed, name) for name, has_failed in checks.items()))
    )
