"""Incremental upserts into stored tables. Each writes only the changes and reads only the affected months."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from rateflow.operators.skew import fits_broadcast
from rateflow.session import run_with_ordered_commits
from rateflow.sources.stored import Batch, StoredTable
from rateflow.sources.workspace import materialize, temporary_steps


class DuplicateKeyError(ValueError):
    """Raised when a batch contains a duplicate merge key, making the upsert ambiguous."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted by key. Null keys never match.

    Columns are never dropped. Columns only in ``changes`` are appended and are null in unchanged rows;
    columns only in ``target`` keep their values in updated rows.
    """
    if not target.columns:
        return changes
    keys = list(keys)
    target_only_cols = [name for name in target.columns if name not in changes.columns]
    unchanged_df = target.join(changes.select(*keys), keys, "left_anti").select(
        *target.columns
    )
    if target_only_cols:
        changes = changes.join(target.select(*keys, *target_only_cols), keys, "left")
    return union_all([unchanged_df, changes])


def merge_into(
    table: StoredTable,
    changes: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
) -> None:
    """Upsert into ``table`` as in ``upsert_rows``, raising ``DuplicateKeyError`` if the batch has duplicate keys.

    ``keys`` must include the table's partition column.
    """

    def merge(existing_df: DataFrame) -> DataFrame:
        overwrites_all_cols = table.exists() and set(existing_df.columns) <= set(
            changes.columns
        )
        return (
            changes if overwrites_all_cols else upsert_rows(existing_df, changes, keys)
        )

    def check_unique_keys() -> None:
        if (
            duplicate := changes.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .where("_rows > 1")
            .first()
        ):
            raise DuplicateKeyError(
                f"({', '.join(keys)}) = {duplicate[:-1]} occurs more than once in the batch."
            )

    if table.has(batch):
        return
    with temporary_steps(table.spark):
        changes = materialize(changes)
        run_with_ordered_commits(
            table.spark,
            check_unique_keys,
            lambda: table.amend(changes.select(*keys).dropna(), merge, batch),
        )


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """Per-batch partial aggregates, stored in ``parts`` and reduced to one row per key by ``combine``.

    Adding a batch does not read or rewrite existing data, except to compact fragmented months. Set
    ``within_a_month`` if no key spans months: a month with a single fragment is then read without re-aggregation.
    """

    parts: StoredTable
    combine: Callable[[DataFrame], DataFrame]
    within_a_month: bool = False

    def add(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        combine_new: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Aggregate and store new rows. Counts and sums require a ``batch`` to make repeated calls idempotent.

        ``combine_new`` is a variant of ``combine`` sized for ``df``. It is used when no months need compaction.
        """
        fragmented_months = self.parts.scattered_months()
        combine = combine_new if combine_new and not fragmented_months else self.combine
        self.parts.rewrite(
            fragmented_months,
            lambda existing_df: combine(union_all([existing_df, df])),
            batch,
        )

    def read(
        self, months: Collection[int] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the aggregates, optionally filtered to the given ``months`` and distinct ``keys``."""
        if self.within_a_month and keys is None:
            compacted_df, fragmented_df = self.parts.read_by_pieces(months)
            return self.combine(fragmented_df).unionByName(compacted_df)
        partials_df = self.parts.read(months)
        return self.combine(
            partials_df
            if keys is None
            else partials_df.join(keys, keys.columns, "left_semi")
        )


def filter_new_keys(
    df: DataFrame,
    tables: Sequence[StoredTable],
    keys: Sequence[str],
    stored_once: bool = False,
) -> DataFrame:
    """Deduplicate ``df`` by key and drop keys that exist in any of the tables. The first key must be numeric.

    Only key columns are read, pruned to the months in ``df`` and its range of the first key. Stored keys are not
    shuffled if ``df`` is small. Rows with the same key must be identical, and the tables must share a partition column.
    Set ``stored_once`` if the stored keys are unique and therefore not skewed. This saves one pass over large inputs.
    """
    keys = list(keys)
    if any(table.exists() for table in tables):
        month = tables[0].month()
        months, min_key, max_key = df.agg(
            collect_set(month), F.min(keys[0]), F.max(keys[0])
        ).first()
        stored_keys = union_all(table.read(months).select(*keys) for table in tables)
        keys_in_range = stored_keys.where(
            col(keys[0]).between(lit(min_key), lit(max_key))
        )
        incoming_keys = df.select(*keys).distinct()
        if stored_once and not fits_broadcast(incoming_keys):
            # The stored keys are shuffled either way, so reuse the deduplication shuffle for the anti join.
            return df.dropDuplicates(keys).join(
                keys_in_range.hint("merge"), keys, "left_anti"
            )
        existing_keys = keys_in_range.join(incoming_keys, keys, "left_semi")
    else:
        existing_keys = union_all(table.read().select(*keys) for table in tables)
    return df.dropDuplicates(keys).join(existing_keys.distinct(), keys, "left_anti")
