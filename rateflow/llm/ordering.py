"""Row numbers and running totals within groups of any size.

Rows are range-partitioned into sorted blocks and materialized. Each block then needs only the totals of the
preceding blocks, so even a heavily skewed group is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rateflow.functions.columns import or_default
from rateflow.llm.frames import broadcast_if_small, settle

_BLOCK_GROUP_KEYS = ["_block", "_group"]


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. With few groups, rows are shuffled only once."""
    blocks = _sort_into_blocks(df, group_by, order_by)
    sizes = blocks.groupBy(*_BLOCK_GROUP_KEYS).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = or_default(F.sum("_rows").over(_before(["_group"], "_block")), 0) - col(
        "_first"
    )
    offsets = broadcast_if_small(
        settle(sizes.select(*_BLOCK_GROUP_KEYS, offset.alias("_shift")))
    )
    return blocks.join(offsets, _BLOCK_GROUP_KEYS).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_exclusive_prefix_sums(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **sums: str
) -> DataFrame:
    """For each ``name=column``, add the sum of that column over the preceding rows of the same group."""
    blocks = _sort_into_blocks(df, group_by, order_by)
    totals = blocks.groupBy(*_BLOCK_GROUP_KEYS).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    preceding_blocks = _before(["_group"], "_block")
    preceding_rows = _before(_BLOCK_GROUP_KEYS, "_serial")
    offsets = totals.select(
        *_BLOCK_GROUP_KEYS,
        struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in sums)
        ).alias("_carried"),
        (count("*").over(preceding_blocks) > 0).alias("_continues"),
    )
    local_sums = blocks.withColumns(
        {name: F.sum(column).over(preceding_rows) for name, column in sums.items()}
    )
    # Safe to broadcast: only a block's first group can continue from the previous block, so at most one row per block.
    return local_sums.join(
        broadcast(offsets.where("_continues")), _BLOCK_GROUP_KEYS, "left"
    ).select(
        *df.columns,
        *(
            (or_default(name, 0) + or_default(f"_carried.{name}", 0)).alias(name)
            for name in sums
        ),
    )


def _before(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sort_into_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Break ties on the input partition id, so that rows with equal keys can be split across blocks.
    sort_keys = [*group_by, *order_by, "_origin"]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return settle(
        sorted_df.select(
            *df.columns,
            (struct(*group_by) if group_by else lit(0)).alias("_group"),
            spark_partition_id().alias("_block"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
