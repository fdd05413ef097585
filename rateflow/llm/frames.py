"""DataFrame helpers and column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from rateflow.functions.columns import ColumnOrName, let, or_default
from rateflow.session import changed_settings
from rateflow.sources.workspace import materialize, temporary_steps

# Broadcast threshold for narrow rows of a few numeric columns: about 50 MB in memory.
MAX_BROADCAST_ROWS = 500_000

_WHILE_SETTLING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage, truncating their lineage and cleaning up upstream shuffle files."""
    with changed_settings(rows.sparkSession, _WHILE_SETTLING):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build``, then delete the intermediate results it materialized."""
    outer_context = copy_context()
    with temporary_steps(spark):
        return outer_context.run(settle, build())


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to materialized, fixed-width rows within the threshold; leave larger inputs to a shuffle.

    If the rows contain arrays, pass the total number of array elements as ``count``.
    """
    return (
        broadcast(rows)
        if (rows.count() if count is None else count) <= MAX_BROADCAST_ROWS
        else rows
    )


def encode_utf8(text: ColumnOrName = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return or_default(text, "").cast("binary")


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null join key that distinguishes documents by content hash even if ids are null or duplicated."""
    return struct("doc_id", xxhash64("text", *extra_cols).alias("content"))


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside the given columns, avoiding name collisions with input columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame, *added: str) -> DataFrame:
    """Select the fields of ``row`` followed by the ``added`` columns, which replace fields of the same name."""
    replaced_names = {name.lower() for name in added}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return rows.select(*(col("row")[name].alias(name) for name in fields), *added)


def typed_lit(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal column with the given schema."""
    return from_json(lit(json.dumps(value)), schema)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``start, stop`` spans into a sorted array of disjoint spans.

    Starts and stops are sorted independently; a merged span ends wherever ``starts[i + 1] > stops[i]``.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: or_default(start > get(stops, i - 1), True)
        )
        merged_stops = F.filter(
            stops, lambda stop, i: or_default(stop < get(starts, i + 1), True)
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["stop"]).alias("stops"),
        ),
        merge_sorted_bounds,
    )


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
