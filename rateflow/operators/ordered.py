"""Skew-tolerant window functions over groups of any size.

A Spark window sorts each group in a single task, which fails when one feed or one day holds a third of a table.
Here, only groups of ordinary size use plain windows. Hot groups are range-partitioned into consecutive blocks.
Each block is windowed separately, and the result is combined with a second window over one summary row per
block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from rateflow.functions.columns import ColumnOrName, as_column, or_default
from rateflow.operators.skew import (
    repartition_by_keys,
    estimate_group_sizes,
    slot_count,
    split_hot_groups,
)
from rateflow.sources.workspace import materialize

_BLOCK_COLUMN = "_block"


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` within each group.

    Distinct rows in a group must not tie on ``order``. Each window method adds one column; ``rows`` ends the chain::

        OrderedGroups.of(log, ["feed_id"], ["quote_id"]).greatest_before("mark", "updated_at").rows()

    Every step reads the hot blocks twice, once for the rows and once for the summaries, so keep chains short.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> OrderedGroups:
        """Detect hot groups and split them into blocks. ``df`` is read more than once and should be cheap to compute.

        ``pre_aggregate`` is a within-group aggregation applied first, such as ``DataFrame.distinct``. For
        ordinary groups it reuses the window shuffle.
        """
        sizes = estimate_group_sizes(df, keys)
        ordinary, hot = split_hot_groups(df, keys, sizes)
        if hot is not None:
            hot_size = sum(sizes.hot.values())
            blocks = pre_aggregate(hot).repartitionByRange(
                slot_count(df.sparkSession, hot_size), *keys, *order_by
            )
            # Range bounds are sampled, so materialize the blocks to keep them stable across task retries.
            hot = materialize(blocks.withColumn(_BLOCK_COLUMN, spark_partition_id()))
            hot = repartition_by_keys(hot, [*keys, _BLOCK_COLUMN], hot_size)
        return cls(
            keys,
            order_by,
            pre_aggregate(repartition_by_keys(ordinary, keys, sizes.total)),
            hot,
        )

    def previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the previous row's ``columns`` (lag); null for the first row of a group."""
        return self._add(
            name,
            struct(*columns),
            scan=lambda value, window: lag(value).over(window),
            summarize=lambda value: max_by(value, struct(*self.order)),
            combine=coalesce,
        )

    def following(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the next row's ``columns`` (lead); null for the last row of a group."""
        return self._add(
            name,
            struct(*columns),
            scan=lambda value, window: lead(value).over(window),
            summarize=lambda value: min_by(value, struct(*self.order)),
            combine=coalesce,
        )

    def greatest_before(self, name: str, column: ColumnOrName) -> OrderedGroups:
        """Add the running maximum over the preceding rows, ignoring nulls."""
        return self._add(
            name,
            as_column(column),
            scan=lambda value, window: F.max(value).over(_before(window)),
            summarize=F.max,
            combine=greatest,
        )

    def least_before(self, name: str, column: ColumnOrName) -> OrderedGroups:
        """Add the running minimum over the preceding rows, ignoring nulls."""
        return self._add(
            name,
            as_column(column),
            scan=lambda value, window: F.min(value).over(_before(window)),
            summarize=F.min,
            combine=least,
        )

    def sum_before(self, name: str, column: ColumnOrName) -> OrderedGroups:
        """Add the running sum over the preceding rows; zero for the first row of a group."""
        return self._add(
            name,
            as_column(column),
            scan=lambda value, window: or_default(
                F.sum(value).over(_before(window)), 0
            ),
            summarize=F.sum,
            combine=lambda within_block, across_blocks: within_block + across_blocks,
        )

    def overall(
        self, name: str, aggregate: Callable[[Column], Column], column: Column
    ) -> OrderedGroups:
        """Add an aggregate (``F.sum``, ``F.min`` or ``F.max``) over the whole group."""
        return self._add(
            name,
            column,
            scan=lambda value, window: aggregate(value).over(_whole(window)),
            summarize=aggregate,
            combine=lambda _, across_blocks: across_blocks,
        )

    def median(
        self, name: str, value_col: str, count_col: str = "count"
    ) -> OrderedGroups:
        """Add the exact median weighted by ``count_col``, using the lower middle value if the total count is even.

        ``value_col`` must be non-null and ascending in the group's sort order.
        """
        ranked = self.sum_before("_below", count_col).overall(
            "_all", F.sum, col(count_col)
        )
        groups = ranked.overall(
            name, F.max, when(2 * col("_below") < col("_all"), col(value_col))
        )
        return groups._each(lambda df: df.drop("_below", "_all"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent steps see only those matching ``condition``."""
        return self._each(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_BLOCK_COLUMN))
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        return replace(
            self,
            ordinary=transform(self.ordinary),
            hot=None if self.hot is None else transform(self.hot),
        )

    def _add(
        self,
        name: str,
        value: Column,
        scan: Callable[[Column, WindowSpec], Column],
        summarize: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Run ``scan`` within each block and across the block summaries, then ``combine`` the two results."""
        window = Window.partitionBy(*self.keys)
        ordinary = self.ordinary.withColumn(
            name, scan(value, window.orderBy(*self.order))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        # Wrap the join key in a struct to make the join null-safe.
        block_key = struct(*self.keys, _BLOCK_COLUMN)
        summaries = (
            self.hot.groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(summarize(value).alias("_summary"))
            .select(
                block_key.alias("_key"),
                scan(col("_summary"), window.orderBy(_BLOCK_COLUMN)).alias("_across"),
            )
        )
        within_block = scan(
            value, Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)
        )
        # Safe to broadcast: hot groups and range boundaries each number fewer than the task slots, so there are
        # fewer than two summary rows per slot.
        hot = self.hot.withColumn("_key", block_key).join(broadcast(summaries), "_key")
        hot = hot.select(
            *self.hot.columns, combine(within_block, col("_across")).alias(name)
        )
        return replace(self, ordinary=ordinary, hot=hot)
