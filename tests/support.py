"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import product
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateflow.sources import schemas
from rateflow.sources.catalog import Catalog
from rateflow.sources.locations import Location


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(data_type)
        else value
    )


def arrow_table(ddl: str, rows: list[tuple], columns: str | None = None) -> pa.Table:
    """Build an Arrow table from rows of ``columns`` (default: all), leaving other columns null.

    Dates, timestamps and decimals may be passed as strings.
    """
    schema = _arrow_schema(ddl)
    names = columns.split() if columns else schema.names
    records = [
        {
            name: _coerce_value(value, schema.field(name).type)
            for name, value in zip(names, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, ddl: str, rows: list[tuple], columns: str | None = None
) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as ``arrow_table``."""
    return spark.createDataFrame(arrow_table(ddl, rows, columns), ddl)


class Tables:
    """A directory of Parquet source tables, each empty until populated with ``put``."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.folder = str(folder)
        self.catalog = Catalog(spark, self.folder)
        for name in schemas.SCHEMAS_BY_TABLE:
            self.put(name, [])

    def put(self, name: str, rows: list[tuple], columns: str | None = None) -> None:
        pq.write_table(
            arrow_table(schemas.SCHEMAS_BY_TABLE[name], rows, columns),
            self.catalog.path(name),
        )


def make_payload(success: object = True, **quotes: object) -> str:
    """Build a mock JSON response from an exchange rate API."""
    return json.dumps({"success": success, "quotes": quotes})


def make_request_info(*dates: object) -> str:
    """Build the ``additional_info`` JSON of a request for the given dates."""
    return json.dumps({"dates": dates})


def days_from(first_day: str, count: int) -> list[str]:
    """Return ``count`` consecutive ISO dates starting at ``first_day``."""
    return [
        str(date.fromisoformat(first_day) + timedelta(offset))
        for offset in range(count)
    ]


def make_change_log(
    series: Mapping[str, Sequence[object]],
    first_day: str = "2024-01-01",
    feed_id: int = 1,
) -> list[tuple]:
    """Build change log rows with each pair's rates on consecutive days, timestamped 20:00. ``...`` skips a day."""
    quotes = (
        (
            feed_id,
            pair,
            day,
            round(rate, 8) if isinstance(rate, float) else rate,
            f"{day} 20:00",
        )
        for pair, rates in series.items()
        for day, rate in zip(days_from(first_day, len(rates)), rates)
        if rate is not ...
    )
    return [(feed_id * 1_000_000 + index, *quote) for index, quote in enumerate(quotes)]


def make_reverse_order_log(spark: SparkSession, num_rows: int) -> DataFrame:
    """Build a change log in which each feed quotes a constant rate on ten consecutive days, latest day first."""
    feed_days = enumerate(
        product(range(num_rows // 10), reversed(days_from("2024-01-01", 10)))
    )
    return make_dataframe(
        spark,
        schemas.HISTORY,
        [
            (quote_id, feed_id, "USDMXN", day, 17, day)
            for quote_id, (feed_id, day) in feed_days
        ],
    )


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from files and ``shuffled`` by tasks in the block. The counter is populated on exit."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
                row_counts["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, date):
        return str(value).removesuffix(" 00:00:00")
    return float(value) if isinstance(value, Decimal) else value


def collect_sorted_rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect rows in ascending order, nulls first, with dates and timestamps as strings and decimals as floats."""
    selected_df = df.select(*columns.split()) if columns else df
    normalized_rows = (
        tuple(map(_normalize_value, row)) for row in selected_df.collect()
    )
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def write_file(
    path: Path, content: str | bytes, modified: str = "2025-07-10 12:00"
) -> None:
    """Write a file with a modification time in UTC."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = datetime.fromisoformat(f"{modified}Z").timestamp()
    os.utime(path, (mtime, mtime))


def read_folder_contents(folder: str | Path) -> dict[str, str]:
    """Recursively read every file under ``folder`` into a dict keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_text() for path in files}


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in a folder."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Serialize list columns to strings and sort by all columns, with floating-point columns last."""
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            table = table.set_column(
                index,
                field.name,
                pc.binary_join(table[index].cast(pa.list_(pa.string())), ","),
            )
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    def values_match(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_doubles
            else left == right
        )

    assert get_column_types(actual) == get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert values_match(
                    *values
                ), f"{actual.take([index]).to_pylist()} should be {expected.take([index]).to_pylist()}"


@contextmanager
def stopped_before_commit(table: str, version: int = 1) -> Iterator[None]:
    """Inject a failure between writing and committing the given table version, and expect the block to raise it."""
    original_create = Location.create

    def create_or_fail(location: Location, text: str) -> None:
        if location.uri().endswith(f"/{table}/commits/{version:012d}.json"):
            raise RuntimeError("stopped by the test")
        original_create(location, text)

    with patch.object(Location, "create", create_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
