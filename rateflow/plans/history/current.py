"""Deduplicate the change log, which can hold many quotes for the same day, to one rate per series and day."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rateflow.operators.keyed import max_row_per_key_in_groups, max_row_per_key
from rateflow.operators.merge import IncrementalAggregateTable
from rateflow.operators.skew import (
    GroupSizes,
    repartition_per_value,
    estimate_group_sizes,
    split_hot_groups,
)
from rateflow.sources import schemas
from rateflow.sources.stored import (
    MONTH,
    Batch,
    StoredTable,
    month_number,
    empty_dataframe,
)

SERIES = ("feed_id", "pair")
SERIES_DAY = (*SERIES, "date_val")
# Sort key for quotes of the same series and day; the highest value takes precedence.
QUOTE_ORDER = ("updated_at", "quote_id")

_LOG_WRITER = "change log"


def _select_quote_columns(log: DataFrame) -> DataFrame:
    return log.select(*SERIES_DAY, "rate", *QUOTE_ORDER)


def latest_statements(log: DataFrame) -> DataFrame:
    """Return the latest quote per feed, pair and date, even if its rate is null, zero or negative."""
    return max_row_per_key(_select_quote_columns(log), SERIES_DAY, QUOTE_ORDER)


def current_rates(log: DataFrame) -> DataFrame:
    """Return the latest quotes, partitioned by series and sorted by date so per-series operations avoid a shuffle."""
    return max_row_per_key_in_groups(
        _select_quote_columns(log), SERIES, "date_val", QUOTE_ORDER
    )


def current_rates_by_day(log: DataFrame) -> DataFrame:
    """Return the latest quotes, partitioned by feed and date. ``log`` must already be filtered to a list of pairs."""
    return max_row_per_key_in_groups(
        _select_quote_columns(log), ["feed_id", "date_val"], "pair", QUOTE_ORDER
    )


def get_valid_daily_rates(log: DataFrame) -> DataFrame:
    """Return ``feed_id, pair, date_val, rate`` for the days whose current rate is positive."""
    return current_rates(log).where(col("rate") > 0).select(*SERIES_DAY, "rate")


def current_rates_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    """Return the current rates table for change log upserts. Stale or duplicate rows never overwrite newer ones."""
    storage = StoredTable(
        spark, path, "date_val", empty_dataframe(spark, schemas.HISTORY)
    )
    return IncrementalAggregateTable(storage, latest_statements, within_a_month=True)


def _latest_by_month(
    log: DataFrame, month_sizes: Mapping[int, int], day_sizes: GroupSizes
) -> DataFrame:
    """Compute ``latest_statements`` with one month per task, so that the write needs no second shuffle."""
    regular_rows, skewed_rows = split_hot_groups(
        _select_quote_columns(log), SERIES_DAY, day_sizes
    )
    candidates = (
        regular_rows
        if skewed_rows is None
        else regular_rows.unionByName(latest_statements(skewed_rows))
    )
    with_month = candidates.withColumn(MONTH, month_number("date_val"))
    repartitioned = repartition_per_value(
        with_month, MONTH, month_sizes, SERIES_DAY, task="_task"
    )
    # This key order makes the aggregation output match the table's sort order.
    return max_row_per_key(
        repartitioned, [MONTH, "date_val", *SERIES, "_task"], QUOTE_ORDER
    ).drop("_task")


def merge_change_log(
    table: IncrementalAggregateTable, log: DataFrame, num_batches: int = 3
) -> None:
    """Merge unprocessed change log rows into the table in ``num_batches`` batches of consecutive quote ids.

    Each commit checkpoints the last quote id it covers, so a restart resumes from the unfinished batch.
    """
    quote_id = col("quote_id")

    def get_unprocessed_rows() -> DataFrame:
        last_applied_id = table.parts.last_batch(_LOG_WRITER)
        return log if last_applied_id is None else log.where(quote_id > last_applied_id)

    pending = get_unprocessed_rows().where(quote_id.isNotNull())
    summary = (
        pending.groupBy(month_number("date_val"))
        .agg(count("*"), F.min(quote_id), F.max(quote_id))
        .collect()
    )
    if not summary:
        return
    months, counts, min_ids, max_ids = zip(*summary)
    min_id, max_id = min(min_ids), max(max_ids)
    month_sizes = dict(zip(months, counts))
    day_sizes = estimate_group_sizes(pending, SERIES_DAY)
    combine = partial(_latest_by_month, month_sizes=month_sizes, day_sizes=day_sizes)
    for upper_bound in sorted(
        {
            min_id + (max_id - min_id) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    ):
        table.add(
            get_unprocessed_rows().where(quote_id <= upper_bound),
            Batch(_LOG_WRITER, upper_bound),
            combine,
        )
