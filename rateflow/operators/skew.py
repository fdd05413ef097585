"""Utilities for aggregating, joining and repartitioning DataFrames with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from rateflow.sources.workspace import materialize

# Session config key and default for the row count below which a group is never considered hot.
MIN_HOT_ROWS_SETTING = "spark.rateflow.minHotGroupRows"
MIN_HOT_ROWS = 100_000
# Session config key and default for the target number of rows per task when repartitioning by key.
TASK_ROWS_SETTING = "spark.rateflow.rowsPerTask"
TASK_ROWS = 400_000

# Hash partitioning balances the load only if each task receives several of the largest groups.
_SLOTS_PER_TASK = 4
# Sizes are estimated from a sample in which the smallest hot group has about this many rows.
_SAMPLED_ROWS = 100
_NOOP_COALESCE_PARTITIONS = 10_000_000
# Overprovision each value's partitions by this factor to leave room for groups just below the hot threshold.
_HEADROOM_FACTOR = 2
# Approximate Parquet bytes per row for one column of distinct IDs. Full rows are larger, so counts are overestimated.
_MIN_ROW_BYTES = 4


class GroupSizes(NamedTuple):
    """Estimated row counts for a whole table and for each hot group, indexed by key hash."""

    total: float
    hot: dict[int, float]


def slot_count(spark: SparkSession, row_count: float = 0) -> int:
    """Return the number of equal-sized slots needed to balance ``row_count`` rows across shuffle tasks."""
    return _SLOTS_PER_TASK * max(
        _shuffle_partitions(spark), _required_task_count(spark, row_count)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on the source files, without scanning any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_row_count(parquet_df: DataFrame) -> float:
    """Return a deliberately high Parquet row count estimate for ``repartition_by_keys``, without scanning any data."""
    return estimate_size_bytes(parquet_df) / _MIN_ROW_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Estimate the row counts of the table and its hot groups from a sample.

    A group is hot if it exceeds both the configured minimum and the total row count divided by ``slot_count``.
    There are always fewer hot groups than slots, so only a few values per task are collected to the driver.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    fraction = _SAMPLED_ROWS / max(min_rows, _SAMPLED_ROWS)
    sample_df = (
        df.select(*keys).sample(fraction, seed=0).select(xxhash64(*keys).alias("group"))
    )
    sizes_df = (
        sample_df.rollup("group")
        .agg((F.count("*") / fraction).alias("size"))
        .orderBy(desc("size"))
    )
    top_sizes = dict(sizes_df.take(slot_count(spark) + 1))
    total = top_sizes.get(None, 0)
    num_slots = slot_count(spark, total)
    threshold = max(total / num_slots, min_rows)
    if num_slots > slot_count(spark) and min(top_sizes.values()) > threshold:
        top_sizes = dict(sizes_df.take(num_slots + 1))
    return GroupSizes(
        total,
        {
            key: size
            for key, size in top_sizes.items()
            if key is not None and size > threshold
        },
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], sizes: GroupSizes | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot groups. The second result is ``None`` if no group is hot.

    ``sizes`` is estimated if not provided and only affects routing: every row appears in exactly one
    of the two results, together with the rest of its group.
    """
    hot_key_hashes = list((sizes or estimate_group_sizes(df, keys)).hot)
    if not hot_key_hashes:
        return df, None
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    return df.where(~is_hot), df.where(is_hot)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, scaling the number of partitions with the estimated ``row_count``."""
    spark = df.sparkSession
    num_partitions = _required_task_count(spark, row_count)
    if num_partitions <= min(
        _shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    # Without an explicit count, AQE coalesces partitions by compressed size, a fraction of the memory a sort needs.
    return df.repartition(num_partitions, *keys)


def repartition_per_value(
    df: DataFrame,
    value_col: str,
    sizes: Mapping[int, int],
    keys: Sequence[str],
    task: str,
) -> DataFrame:
    """Allocate dedicated partitions to each ``value_col`` value by size, and hash-partition by ``keys`` within them.

    ``sizes`` maps every value to its row count. The partition ID is added as the column named by ``task``;
    an aggregation that includes it in its grouping keys needs no further shuffle.
    """
    partition_counts = [
        _required_task_count(df.sparkSession, _HEADROOM_FACTOR * size)
        for size in sizes.values()
    ]
    *offsets, num_partitions = accumulate(partition_counts, initial=0)
    position = array_position(lit(list(sizes)), col(value_col)).cast("int")
    offset, count = (
        element_at(lit(values), position) for values in (offsets, partition_counts)
    )
    assigned_df = df.withColumn(task, offset + pmod(F.hash(*keys), count))
    return assigned_df.repartitionById(num_partitions, task)


def aggregate_in_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a chain of aggregations with a single shuffle. Each aggregation must group by at least ``keys``.

    Hot groups skip the repartition and instead rely on partial aggregation before each shuffle in the chain.
    """
    sizes = estimate_group_sizes(df, keys)
    regular_df, hot_df = split_hot_groups(df, keys, sizes)
    result_df = aggregate(repartition_by_keys(regular_df, keys, sizes.total))
    return result_df if hot_df is None else result_df.unionByName(aggregate(hot_df))


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, allowing AQE skew join optimization.

    AQE splits a skewed partition only if the join introduces its own shuffles on both sides and the next
    operator doesn't rely on its output partitioning. Spark decides whether to broadcast the lookup table.
    """
    return _reset_output_partitioning(
        df.join(_reset_output_partitioning(lookup_df), list(keys), how)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys and broadcasting neither side.

    Spark detects skew from input size, which can be small even when a key's join output is huge.
    If any key repeats often enough for that, its left rows are salted by their position in the
    input, and its right rows are replicated for every salt value.
    """
    spark, keys = left.sparkSession, list(keys)
    rows_per_salt = math.isqrt(
        int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    )
    num_salts_agg = least(
        ceil(F.count("*") / rows_per_salt), lit(slot_count(spark))
    ).alias("_shares")
    hot_keys_df = left.groupBy(*keys).agg(num_salts_agg).dropna().where("_shares > 1")
    if hot_keys_df.isEmpty():
        return left.join(right.hint("merge"), keys)
    hot_keys_df = materialize(hot_keys_df)
    num_salts = coalesce("_shares", lit(1))
    indexed_df = materialize(left.withColumn("_share", monotonically_increasing_id()))
    salted_df = skew_aware_lookup(indexed_df, hot_keys_df, keys).withColumn(
        "_share", pmod(xxhash64("_share"), num_salts)
    )
    replicated_df = skew_aware_lookup(right, hot_keys_df, keys).withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    )
    # An explicit partition count prevents AQE from coalescing the small salted partitions.
    salted_df, replicated_df = (
        df.drop("_shares").repartition(slot_count(spark), *keys, "_share")
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_share"]).drop("_share")


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _required_task_count(spark: SparkSession, row_count: float) -> int:
    return math.ceil(row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))


def _reset_output_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more partitions than exist moves no data; it only hides the output partitioning from the planner.
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)
