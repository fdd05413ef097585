"""Tidying the landing folders: purge failed payloads, archive processed files, expire old backups.

No job here deletes or moves a file that it was given. They work on a copy of their own, which consists of two
tables: one takes in each version of a file once, and the other records what has befallen it since. Moving or
dropping a file is therefore one short row, every step is one commit, and no file is opened twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    when,
)

from rateflow.functions.columns import or_default
from rateflow.functions.dates import to_epoch_micros, timestamp_lit
from rateflow.functions.documents import decode_utf8, payload_verdict
from rateflow.operators.keyed import max_row_per_key
from rateflow.operators.merge import (
    IncrementalAggregateTable,
    filter_new_keys,
    union_all,
)
from rateflow.plans.landing.load import FILE_VERSION, is_payload_file, is_top_level
from rateflow.sources.folders import FeedFolders
from rateflow.sources.stored import (
    Batch,
    StoredTable,
    month_number,
    collect_distinct_months,
    empty_dataframe,
)
from rateflow.sources.workspace import materialize, temporary_steps

BACKUP = "backup/"
RETENTION_DAYS = 14

_VERSION_SCHEMA = "feed_id bigint, filename string, last_modified timestamp_ntz"
_CONTENTS_SCHEMA = (
    f"{_VERSION_SCHEMA}, arrival int, size bigint, verdict string, content binary"
)
_DISPOSITIONS_SCHEMA = (
    f"{_VERSION_SCHEMA}, step int, fate string, fate_time timestamp_ntz"
)


class LandingCopy:
    """The jobs' own copy of the landing folders, kept in ``folder``. Every step may be repeated after a stop."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(
            name: str, schema: str, monthly_by: str | None = None
        ) -> StoredTable:
            return StoredTable(
                spark, f"{folder}/{name}", monthly_by, empty_dataframe(spark, schema)
            )

        self.spark = spark
        self.contents = open_table("contents", _CONTENTS_SCHEMA, "last_modified")
        self.fates = IncrementalAggregateTable(
            open_table("fates", _DISPOSITIONS_SCHEMA),
            lambda df: max_row_per_key(df, FILE_VERSION, ["step"]),
        )
        self.loads = open_table("loads", _VERSION_SCHEMA)

    def history(self) -> DataFrame:
        """Return every version read so far, with its original ``filename``, latest ``fate`` and current ``path``.

        ``fate`` is the disposition: untouched, purged, archived, replaced or expired. Removed files have a null path.
        """
        disposition = or_default("fate", "untouched")
        backup_path = concat(lit(BACKUP), "filename")
        path = when(disposition == "untouched", col("filename")).when(
            disposition == "archived", backup_path
        )
        ingested = self.contents.read().where(isnotnull("size"))
        return ingested.join(self.fates.read(), list(FILE_VERSION), "left").withColumns(
            {"fate": disposition, "path": path}
        )

    def files(self) -> DataFrame:
        """Return the ``history`` rows of files that still exist. ``FeedFolders.fill`` writes them out as files."""
        return self.history().where(isnotnull("path"))

    def quarantine(self) -> DataFrame:
        """Return the purged and unreadable files with their ``verdict`` and ``content``, if any."""
        history = self.history()
        unreadable = (
            self.contents.read()
            .where(isnull("size"))
            .join(history, list(FILE_VERSION), "left_anti")
        )
        return union_all([history.where("fate = 'purged'"), unreadable]).select(
            *FILE_VERSION, "verdict", "content"
        )

    def take_in(self, landing: FeedFolders | DataFrame, run_time: datetime) -> None:
        """Ingest new file versions from the folders or a snapshot of them. Ingested versions are never reread.

        A new version replaces the file at its path. An unreadable version is recorded once and retried on the next run.
        """
        version_keys = ["feed_id", "path", "last_modified"]
        is_initial_load = not self.contents.exists()
        existing = self.contents.read().withColumnRenamed("filename", "path")
        ingested = existing.where(isnotnull("size"))
        unreadable = existing.where(isnull("size"))
        if isinstance(landing, FeedFolders):
            new_files = landing.read(
                landing.listing().join(ingested, version_keys, "left_anti")
            )
        else:
            new_files = landing.join(ingested, version_keys, "left_anti")
        content = col("content").cast("binary")
        verdict = when(content.isNull(), "unreadable").when(
            is_payload_file(), payload_verdict(decode_utf8(content))
        )
        arrival = lit(self.contents.version() + 1)
        size = octet_length(content).cast("bigint")
        enriched = new_files.withColumns(
            {"arrival": arrival, "size": size, "verdict": verdict, "content": content}
        )
        to_append = enriched.join(unreadable, [*version_keys, "verdict"], "left_anti")
        self.contents.append(to_append.withColumnRenamed("path", "filename"))
        if not is_initial_load:
            files = self.files()
            latest = files.groupBy("feed_id", "path").agg(
                F.max("arrival").alias("arrival")
            )
            self._record(
                run_time, replaced=files.join(latest, latest.columns, "left_anti")
            )

    def purge(self, run_time: datetime) -> DataFrame:
        """Quarantine top-level payloads that don't report success, and return each payload's latest ``verdict``."""
        self._record(
            run_time,
            purged=self.files().where(is_top_level() & (col("verdict") != "ok")),
        )
        by_file = (
            self.contents.read()
            .where(isnotnull("verdict"))
            .groupBy("feed_id", col("filename").alias("path"))
        )
        return by_file.agg(max_by("verdict", "arrival").alias("verdict")).withColumn(
            "kept", col("verdict") == "ok"
        )

    def load(self, raw: StoredTable) -> None:
        """Append successful top-level payloads to the raw table, skipping those already loaded."""
        payloads = self.files().where(is_top_level() & (col("verdict") == "ok"))
        with temporary_steps(self.spark):
            candidates = materialize(payloads.select(*FILE_VERSION))
            new_versions = materialize(filter_new_keys(candidates, [raw], FILE_VERSION))
            # Record the load first: once a file is in the raw table, a restart would no longer detect it as new.
            self.loads.append(new_versions)
            stored = self.contents.read(self.contents.months_for(new_versions)).where(
                isnotnull("size")
            )
            decoded = stored.select(*FILE_VERSION, decode_utf8("content").alias("data"))
            raw.append(decoded.join(new_versions, list(FILE_VERSION), "left_semi"))

    def archive(self, run_time: datetime) -> DataFrame:
        """Move top-level files into ``backup/``, overwriting same-named backups, and return all resulting files."""
        files = self.files()
        to_archive = files.where(is_top_level())
        backup_paths = to_archive.select(
            "feed_id", concat(lit(BACKUP), "path").alias("path")
        )
        step = self._record(
            run_time,
            archived=to_archive,
            replaced=files.join(backup_paths, backup_paths.columns, "left_semi"),
        )
        moved = col("step").eqNullSafe(step).alias("moved")
        return self.files().select("feed_id", "path", "last_modified", "content", moved)

    def expire(
        self, run_time: datetime, retention_days: int = RETENTION_DAYS
    ) -> DataFrame:
        """Expire backups older than ``retention_days`` whole days, and return expired and retained totals per feed.

        Once a whole month is past retention, it is rewritten without the content of its expired and replaced files.
        """
        cutoff = timestamp_lit(run_time - timedelta(days=retention_days + 1))
        is_backup = col("path").startswith(BACKUP)
        self._record(
            run_time,
            expired=self.files().where(is_backup & (col("last_modified") <= cutoff)),
        )
        has_expired = (col("fate") == "expired") & (
            col("fate_time") == timestamp_lit(run_time)
        )
        backups = self.history().where(is_backup | has_expired)
        self._free(
            backups.where(has_expired & (self.contents.month() < month_number(cutoff)))
        )
        return backups.groupBy("feed_id").agg(
            *_file_count_and_size_aggs("expired", has_expired),
            *_file_count_and_size_aggs("kept", ~has_expired),
            F.min(when(~has_expired, col("last_modified"))).alias("oldest_kept"),
        )

    def account(self) -> DataFrame:
        """Return the ``history`` without file contents, flagging the versions ``loaded`` from this copy."""
        loaded = self.loads.read().distinct().withColumn("loaded", lit(True))
        joined = self.history().join(loaded, list(FILE_VERSION), "left")
        return joined.select(
            *FILE_VERSION,
            or_default("loaded", False).alias("loaded"),
            "fate",
            "fate_time",
            "path",
        )

    def _record(self, run_time: datetime, **files_by_disposition: DataFrame) -> int:
        step = self.fates.parts.version() + 1
        updates = (
            files.select(*FILE_VERSION, lit(disposition).alias("fate"))
            for disposition, files in files_by_disposition.items()
        )
        self.fates.add(
            union_all(updates).withColumns(
                {"step": lit(step), "fate_time": timestamp_lit(run_time)}
            )
        )
        return step

    def _free(self, expired: DataFrame) -> None:
        removal_flags = self.fates.read().select(
            *FILE_VERSION, col("fate").isin("expired", "replaced").alias("is_gone")
        )

        def clear_removed_content(df: DataFrame) -> DataFrame:
            content = when(~or_default("is_gone", False), col("content"))
            return (
                df.join(removal_flags, list(FILE_VERSION), "left")
                .withColumn("content", content)
                .select(*df.columns)
            )

        if months := collect_distinct_months(expired, "last_modified"):
            self.contents.rewrite(months, clear_removed_content)


def _file_count_and_size_aggs(prefix: str, condition: Column) -> tuple[Column, Column]:
    size = when(condition, col("size")).otherwise(0)
    return count_if(condition).alias(f"{prefix}_files"), F.sum(size).alias(
        f"{prefix}_bytes"
    )


def run_cycle(
    landing: FeedFolders | DataFrame,
    landing_copy: LandingCopy,
    raw: StoredTable,
    run_time: datetime,
) -> None:
    """Run one nightly cycle: ingest, purge, load, archive and expire. A completed cycle is skipped."""
    cycle_batch = Batch("landing cycle", to_epoch_micros(run_time))
    if not landing_copy.loads.has(cycle_batch):
        landing_copy.take_in(landing, run_time)
        landing_copy.purge(run_time)
        landing_copy.load(raw)
        landing_copy.archive(run_time)
        landing_copy.expire(run_time)
        landing_copy.loads.append(
            empty_dataframe(landing_copy.spark, _VERSION_SCHEMA), cycle_batch
        )
