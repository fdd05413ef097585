"""Parquet tables with atomic commits.

Plain Parquet has no transactions, so each write goes to a new folder and a small commit file then lists the
folders that make up the table. Readers never see a partial write, and an interrupted job leaves the previous
version intact. A table can be partitioned by the month of one column, so jobs can prune the partitions they
don't need. Updates are merge-on-read: they write only the new rows and tombstones for the replaced keys, and a
partition is compacted only once it becomes fragmented. Each table must have a single writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructField, StructType

from rateflow.functions.columns import ColumnOrName, as_column, or_default
from rateflow.session import run_concurrently, wait_for_previous_steps
from rateflow.sources.locations import Location

# Sentinel partition value for rows with a null date and for all rows of an unpartitioned table.
NO_MONTH = 0
# Number of data and tombstone folders at which a month partition is compacted.
MAX_PIECES = 64
# Partition column for writes. Input that already has this column is written without rebalancing.
MONTH = "_month"

# Internal column holding the version of the commit that added the row.
_VERSION = "_version"


class Batch(NamedTuple):
    """Idempotency key for a write: a table accepts each writer's batches only in increasing id order."""

    writer: str
    id: int


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    monthly_by: str | None = None
    folders: list[tuple[int, str]] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    replaced: list[tuple[int, str]] = field(default_factory=list)


def month_number(day: ColumnOrName) -> Column:
    """Return the month of a date or timestamp as yyyymm, or ``NO_MONTH`` for null."""
    day = as_column(day).cast("date")
    return or_default(F.year(day) * 100 + F.month(day), NO_MONTH)


def collect_distinct_months(df: DataFrame, *days: ColumnOrName) -> set[int]:
    """Collect the distinct months of the given columns. Only one row per month reaches the driver."""
    months_df = df.select(explode(array(*map(month_number, days)))).distinct()
    return {month for (month,) in months_df.collect()}


def include_previous_months(months: Collection[int]) -> set[int]:
    """Return the given months plus the month preceding each."""
    year_months = [divmod(month, 100) for month in months if month != NO_MONTH]
    return {
        *months,
        *(
            (year - 1) * 100 + 12 if month == 1 else year * 100 + month - 1
            for year, month in year_months
        ),
    }


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


class StoredTable:
    """A table at ``path``, optionally partitioned by the month of ``monthly_by`` and sorted by that column.

    Reads return ``initial`` until the first commit. This gives a copy-on-write clone of a source table:
    the source is never modified, and the copy is written together with the first change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        monthly_by: str | None = None,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.monthly_by = monthly_by
        self._initial = initial
        self._last_seen = _Commit()

    def version(self) -> int:
        """Return the latest commit version. Versions are consecutive, so an exponential search finds it."""
        version, step = self._last_seen.number, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._last_seen.number > 0 or (
            Location(self.spark, self.path).is_folder() and self.version() > 0
        )

    def months(self) -> set[int]:
        """Return the month partitions in the latest commit."""
        return {month for month, _ in self._latest().folders}

    def month(self) -> Column:
        """Return the expression for a row's month partition."""
        return month_number(self.monthly_by) if self.monthly_by else lit(NO_MONTH)

    def months_for(self, df: DataFrame) -> set[int]:
        """Return the month partitions affected by ``df``, or an empty set before the first commit."""
        if not self.exists():
            return set()
        return (
            collect_distinct_months(df, self.monthly_by)
            if self.monthly_by
            else {NO_MONTH}
        )

    def last_batch(self, writer: str) -> int | None:
        """Return the id of the last batch committed by ``writer``, if any."""
        return self._latest().batches.get(writer)

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        last_batch_id = self.last_batch(batch.writer) if batch else None
        return last_batch_id is not None and last_batch_id >= batch.id

    def scattered_months(self) -> list[int]:
        """Return the fragmented month partitions that the next write should compact."""
        latest = self._latest()
        folder_counts = Counter(
            month for month, _ in [*latest.folders, *latest.replaced]
        )
        return [month for month, count in folder_counts.items() if count >= MAX_PIECES]

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot covering at least the given months (all by default). Later writes don't affect it."""
        return self._read(self._latest(), months).drop(_VERSION)

    def read_by_pieces(
        self, months: Collection[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read one snapshot as two DataFrames: the partitions produced by a single write, and all others."""
        latest = self._latest()
        folder_counts = Counter(
            month for month, _ in latest.folders if months is None or month in months
        )
        single_write_months = {
            month for month, count in folder_counts.items() if count == 1
        }
        remaining_df = self._read(
            latest, folder_counts.keys() - single_write_months
        ).drop(_VERSION)
        return (
            self._read(latest, single_write_months).drop(_VERSION)
            if single_write_months
            else remaining_df.limit(0)
        ), remaining_df

    def written_since(self, version: int | None) -> DataFrame:
        """Return the rows inserted or updated after ``version``, or all rows if no version is given."""
        if not version:
            return self.read()
        latest = self._latest()
        previous_folders = self._commit_at(version).folders
        incremental = replace(
            latest,
            folders=[
                entry for entry in latest.folders if entry not in previous_folders
            ],
        )
        return (
            self._read(incremental, None).where(col(_VERSION) > version).drop(_VERSION)
        )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        if not self.has(batch):
            self._commit(replace(self._latest(), folders=[], replaced=[]), df, batch)
        return self.read()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` with schema evolution: new columns read as null for existing rows."""
        if not self.has(batch):
            base, fragmented_df = self._take_out(self.scattered_months())
            self._commit(
                base, fragmented_df.unionByName(df, allowMissingColumns=True), batch
            )

    def amend(
        self,
        keys: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Apply ``change`` to the rows matching ``keys`` and replace them with the result. No existing file is modified.

        ``keys`` must have the same columns on every call, including the partitioning column. Before the first commit,
        ``change`` receives all initial rows, so it must pass unaffected rows through.
        """
        if not self.exists():
            self.rewrite((), change, batch)
        elif not self.has(batch):
            base, fragmented_df = self._take_out(self.scattered_months())
            if base.replaced and base.key != keys.columns:
                raise ValueError(
                    f"{self.path} is amended by {base.key}, not by {keys.columns}."
                )
            existing_df = self.read(self.months_for(keys))
            distinct_keys_df = keys.distinct()
            matched_df = existing_df.join(
                distinct_keys_df,
                [
                    existing_df[name].eqNullSafe(distinct_keys_df[name])
                    for name in keys.columns
                ],
                "left_semi",
            )
            output_df = fragmented_df.unionByName(
                change(matched_df), allowMissingColumns=True
            )
            data_folders, tombstone_folders = run_concurrently(
                self.spark,
                lambda: self._write(output_df, base.number + 1),
                lambda: self._write(
                    matched_df.select(*keys.columns).distinct(), base.number + 1
                ),
            )
            base = replace(
                base, key=keys.columns, replaced=[*base.replaced, *tombstone_folders]
            )
            self._publish(base, output_df.schema, data_folders, batch)

    def rewrite(
        self,
        months: Collection[int],
        change: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Apply ``change`` to the given month partitions and overwrite them. Other partitions are left untouched.

        ``change`` may add columns, which read as null in other partitions, but must not drop any. If the
        table has neither commits nor initial rows, it receives a DataFrame with no rows or columns.
        """
        if not self.has(batch):
            base, existing_df = self._take_out(months)
            self._commit(base, change(existing_df.drop(_VERSION)), batch)

    def unused_folders(self) -> list[str]:
        """List data folders the latest commit doesn't reference. Delete them only while no job is using the table."""
        data_path = f"{self.path}/data"
        latest = self._latest()
        referenced = {folder for _, folder in [*latest.folders, *latest.replaced]}
        active_write_ids = {folder.partition("/")[0] for folder in referenced}
        unreferenced = set(Location(self.spark, data_path).names()) - active_write_ids
        for write_id in active_write_ids:
            unreferenced |= {
                folder for _, folder in self._month_folders(write_id)
            } - referenced
        return sorted(f"{data_path}/{folder}" for folder in unreferenced)

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:012d}.json")

    def _commit_at(self, version: int) -> _Commit:
        return (
            _Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else _Commit()
        )

    def _latest(self) -> _Commit:
        if (version := self.version()) > self._last_seen.number:
            self._last_seen = self._commit_at(version)
        return self._last_seen

    def _take_out(self, months: Collection[int]) -> tuple[_Commit, DataFrame]:
        """Return the latest commit minus ``months``, and their rows (all initial rows before the first commit)."""
        latest = self._latest()
        if latest.number and latest.monthly_by != self.monthly_by:
            raise ValueError(
                f"{self.path} is split by {latest.monthly_by}, not by {self.monthly_by}."
            )
        if not latest.number and self._initial is None:
            return latest, self.spark.range(0).select().limit(0)
        data_folders = [
            (month, folder) for month, folder in latest.folders if month not in months
        ]
        tombstone_folders = [
            (month, folder) for month, folder in latest.replaced if month not in months
        ]
        return replace(
            latest, folders=data_folders, replaced=tombstone_folders
        ), self._read(latest, months)

    def _read(self, commit: _Commit, months: Collection[int] | None) -> DataFrame:
        if not commit.number:
            if self._initial is None:
                raise FileNotFoundError(f"No table has been written at {self.path}.")
            return self._initial
        schema = StructType.fromJson(commit.schema)
        selected_months = {
            month for month, _ in commit.folders if months is None or month in months
        }
        tombstone_months = selected_months & {month for month, _ in commit.replaced}
        unmodified_df = self._scan(
            schema, commit.folders, selected_months - tombstone_months
        )
        if not tombstone_months:
            return unmodified_df
        data_df = self._scan(schema, commit.folders, tombstone_months)
        tombstones_df = self._scan(
            (schema[name] for name in commit.key), commit.replaced, tombstone_months
        )
        is_older = or_default(data_df[_VERSION], 0) < tombstones_df[_VERSION]
        key_conditions = [
            data_df[name].eqNullSafe(tombstones_df[name]) for name in commit.key
        ]
        return unmodified_df.union(
            data_df.join(tombstones_df, [*key_conditions, is_older], "left_anti")
        )

    def _scan(
        self,
        fields: Iterable[StructField],
        folders: list[tuple[int, str]],
        months: set[int],
    ) -> DataFrame:
        schema = StructType([*fields]).add(_VERSION, "long")
        paths = [
            f"{self.path}/data/{folder}" for month, folder in folders if month in months
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _write(self, df: DataFrame, version: int) -> list[tuple[int, str]]:
        write_id = uuid4().hex
        path = f"{self.path}/data/{write_id}"
        row_version = (
            or_default(_VERSION, version)
            if _VERSION in df.columns
            else lit(version).cast("long")
        )
        if self.monthly_by is None:
            df.withColumn(_VERSION, row_version).write.parquet(path)
            return [(NO_MONTH, write_id)]
        if MONTH in df.columns:
            partitioned_df = df.withColumn(_VERSION, row_version)
        else:
            # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
            partitioned_df = df.withColumns(
                {_VERSION: row_version, MONTH: self.month()}
            ).hint("rebalance", MONTH)
        partitioned_df.sortWithinPartitions(MONTH, self.monthly_by).write.partitionBy(
            MONTH
        ).parquet(path)
        return self._month_folders(write_id)

    def _month_folders(self, name: str) -> list[tuple[int, str]]:
        entries = Location(self.spark, f"{self.path}/data/{name}").names()
        prefix = f"{MONTH}="
        return [
            (int(entry.removeprefix(prefix)), f"{name}/{entry}")
            for entry in entries
            if entry.startswith(prefix)
        ]

    def _commit(self, base: _Commit, df: DataFrame, batch: Batch | None) -> None:
        self._publish(base, df.schema, self._write(df, base.number + 1), batch)

    def _publish(
        self,
        base: _Commit,
        schema: StructType,
        new_folders: list[tuple[int, str]],
        batch: Batch | None,
    ) -> None:
        commit = replace(
            base,
            number=base.number + 1,
            schema=StructType(
                [column for column in schema if column.name not in (_VERSION, MONTH)]
            )
            .toNullable()
            .jsonValue(),
            monthly_by=self.monthly_by,
            folders=[*base.folders, *new_folders],
            batches={**base.batches, **({batch.writer: batch.id} if batch else {})},
        )
        wait_for_previous_steps()
        self._commit_file(commit.number).create(json.dumps(asdict(commit)))
