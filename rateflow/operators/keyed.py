"""Deduplication by key and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from rateflow.functions.columns import is_distinct_from
from rateflow.operators.skew import (
    repartition_by_keys,
    estimate_group_sizes,
    split_hot_groups,
)
from rateflow.session import run_concurrently
from rateflow.sources.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for hot keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def max_row_per_key_in_groups(
    df: DataFrame, group_by: Sequence[str], key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per group and non-null ``key``, partitioned by group and sorted by key.

    Downstream windows and aggregations over the groups need no further shuffle. Hot groups are deduplicated
    by key before repartitioning, so the key must come from a bounded set, such as calendar days.
    """
    sizes = estimate_group_sizes(df, group_by)
    ordinary, hot = split_hot_groups(df, group_by, sizes)
    candidates = (
        ordinary
        if hot is None
        else ordinary.unionByName(max_row_per_key(hot, [*group_by, key], order_by))
    )
    candidates = repartition_by_keys(candidates, group_by, sizes.total)
    next_key = lead(key).over(Window.partitionBy(*group_by).orderBy(key, *order_by))
    return (
        candidates.withColumn("_next_key", next_key)
        .where(is_distinct_from("_next_key", key))
        .drop("_next_key")
    )


def with_sequential_ids(
    df: DataFrame, existing_df: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Assign consecutive ids starting after the maximum id in ``existing_df``, without sorting.

    The rows are materialized so the ids stay stable if an executor is lost. One count per partition is
    collected to the driver.
    """
    max_id, indexed_df = run_concurrently(
        df.sparkSession,
        lambda: existing_df.agg(F.max(id_col)).first()[0] or 0,
        lambda: materialize(df.withColumn("_place", monotonically_increasing_id())),
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=max_id + 1,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return indexed_df.withColumn(
        id_col, offset + col("_place").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_place")
