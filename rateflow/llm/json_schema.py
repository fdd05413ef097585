"""JSON Schema validation using built-in Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    concat,
    flatten,
    get,
    left,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from rateflow.functions.columns import let, or_default

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples"}
_SUPPORTED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "items",
        "minItems",
        "maxItems",
    ),
}
# Possible first characters of a serialised value of each JSON type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def parse_strict_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value without duplicate keys.

    Spark ignores trailing content after the first value, so a sentinel is appended and the parser must reach it.
    Variants store their keys sorted, so calling ``to_json`` on the result gives canonical output.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel, lit("]"))
    ).try_cast("array<variant>")
    return let(
        parsed,
        lambda items: when(
            (size(items) == 2) & (to_json(get(items, 1)) == sentinel), items[0]
        ),
    )


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as ``<path>: <keyword>`` strings. A missing value has no violations.

    Unsupported keywords raise ``ValueError`` rather than silently accepting invalid values.
    """
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"{path} uses {', '.join(sorted(unsupported))}, which can't be checked."
        )
    messages = [
        when(is_violated, f"{path}: {keyword}")
        for keyword, is_violated in _iter_keyword_checks(value, schema)
    ]
    violations = array_compact(array(*messages).cast("array<string>"))
    return array_distinct(
        concat(
            violations,
            *(
                or_default(nested, [])
                for nested in _iter_nested_violations(value, schema, path)
            ),
        )
    )


def _iter_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    if types := schema.get("type"):
        type_matches = array(
            *(
                _is_json_type(value, name)
                for name in ([types] if isinstance(types, str) else types)
            )
        )
        yield "type", ~array_contains(type_matches, True)
    if "enum" in schema:
        yield "enum", ~to_json(value).isin(
            [to_json(parse_json(lit(json.dumps(x)))) for x in schema["enum"]]
        )
    if "pattern" in schema:
        yield "pattern", ~_cast_if_json_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    for min_keyword, max_keyword, measure in (
        ("minimum", "maximum", lambda: _cast_if_json_type(value, "number", "double")),
        (
            "minLength",
            "maxLength",
            lambda: length(_cast_if_json_type(value, "string", "string")),
        ),
        (
            "minItems",
            "maxItems",
            lambda: array_size(_cast_if_json_type(value, "array", "array<variant>")),
        ),
    ):
        if min_keyword in schema:
            yield min_keyword, measure() < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, measure() > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f"required {name}", ~map_contains_key(_object_properties(value), name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", array_size(
            _additional_property_values(value, schema)
        ) > 0


def _iter_nested_violations(
    value: Column, schema: Mapping, path: str
) -> Iterator[Column]:
    def validate_elements(elements: Column, subschema: Mapping, subpath: str) -> Column:
        return flatten(
            transform(
                elements,
                lambda element: find_schema_violations(element, subschema, subpath),
            )
        )

    for name, subschema in schema.get("properties", {}).items():
        yield validate_elements(
            array(_object_properties(value)[name]), subschema, f"{path}.{name}"
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_elements(
            _additional_property_values(value, schema),
            schema["additionalProperties"],
            f"{path}.*",
        )
    if "items" in schema:
        yield validate_elements(
            _cast_if_json_type(value, "array", "array<variant>"),
            schema["items"],
            f"{path}[*]",
        )


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return left(to_json(value), lit(1)).isin(*_FIRST_CHARS_BY_TYPE[json_type])


def _cast_if_json_type(value: Column, json_type: str, sql_type: str) -> Column:
    """Cast the value if it has the given JSON type, else return null, so type-specific keywords skip other types."""
    return when(_is_json_type(value, json_type), value.try_cast(sql_type))


def _object_properties(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _additional_property_values(value: Column, schema: Mapping) -> Column:
    return map_values(
        map_filter(
            _object_properties(value),
            lambda name, _: ~name.isin(*schema.get("properties", ())),
        )
    )
