"""Distributed I/O for small files stored in one directory per feed: ``<root>/<feed_id>/<path>``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from rateflow.session import task_count
from rateflow.sources import file_tasks, schemas
from rateflow.sources.locations import Location
from rateflow.sources.stored import StoredTable


class FeedFolders:
    """Lists, reads and writes feed files on the executors.

    Spark's built-in file sources are unsuitable here: they hold the full listing on the driver, skip empty
    files, and can't control output file names. Listing is separate from reading so that a job opens only
    new files. A directory listing can't be split, so one task lists the feeds and each feed's files are listed
    by a single task, which emits the names in batches. Reads and writes are partitioned by file.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).uri()
        self._stated_times = StoredTable(spark, f"{self.root}/restored_times")

    @property
    def keeps_times(self) -> bool:
        """Whether the filesystem supports setting modification times. Object stores use the upload time."""
        return file_tasks.is_mounted(self.root)

    def listing(self, subfolders: bool = True) -> DataFrame:
        """Return ``feed_id, path, last_modified`` for every file. The result is empty if the root doesn't exist."""
        return self._listed(self.spark.range(1, numPartitions=1), subfolders)

    def watch(self) -> DataFrame:
        """Return a stream in which each micro-batch is the current ``listing`` of the top-level files."""
        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return self._listed(trigger_df.select("value"), subfolders=False)

    def read(self, listing: DataFrame | None = None) -> DataFrame:
        """Read the listed files (all by default) into a binary ``content`` column, which is null for unreadable files."""
        files = (
            self.listing()
            if listing is None
            else listing.select("feed_id", "path", "last_modified")
        )
        return self._spread(files, "feed_id", "path").mapInArrow(
            partial(file_tasks.read_files, self.root),
            f"{schemas.FILE_LISTING}, content binary",
        )

    def write(self, files: DataFrame) -> None:
        """Write ``feed_id, path, last_modified, content`` rows as files.

        Each file is written atomically and overwrites any existing file at the same path.
        """
        binary_files = files.select(
            "feed_id", "path", "last_modified", files["content"].cast("binary")
        )
        file_counts = self._spread(binary_files, "feed_id", "path").mapInArrow(
            partial(file_tasks.write_files, self.root), "files bigint"
        )
        file_counts.write.format("noop").mode("append").save()

    def fill(self, files: DataFrame) -> None:
        """Populate the feed directories with exactly these files. Safe to retry after a partial write.

        Nothing is deleted: raises ``FileExistsError`` if the directories contain any other file.
        """
        if Location(self.spark, self.root).exists():
            unexpected_files = self.listing().join(
                files, ["feed_id", "path"], "left_anti"
            )
            if example := unexpected_files.first():
                raise FileExistsError(
                    f"{self.root} holds other files, such as {example.feed_id}/{example.path}."
                )
        self.write(files)

    def restore(self, snapshot: DataFrame) -> FeedFolders:
        """Restore files from a snapshot table so that listings report the snapshot's modification times.

        If modification times can't be set, a sidecar table records them. Each entry applies until its file is rewritten.
        """
        self.write(snapshot)
        if not self.keeps_times:
            uploaded_files = self._found(
                self.spark.range(1, numPartitions=1), subfolders=True
            )
            snapshot_times = snapshot.select(
                "feed_id", "path", col("last_modified").alias("stated_time")
            )
            self._stated_times.replace(
                uploaded_files.join(snapshot_times, ["feed_id", "path"])
            )
        return self

    def _found(self, trigger_df: DataFrame, subfolders: bool) -> DataFrame:
        feeds = trigger_df.mapInArrow(
            partial(file_tasks.list_feeds, self.root), "feed_id bigint"
        )
        return self._spread(feeds, "feed_id").mapInArrow(
            partial(file_tasks.list_files, self.root, subfolders), schemas.FILE_LISTING
        )

    def _listed(self, trigger_df: DataFrame, subfolders: bool) -> DataFrame:
        files = self._found(trigger_df, subfolders)
        if not self._stated_times.exists():
            return files
        last_modified = coalesce("stated_time", "last_modified").alias("last_modified")
        return files.join(self._stated_times.read(), files.columns, "left").select(
            "feed_id", "path", last_modified
        )

    def _spread(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        # File I/O dominates the cost, not row size, so fix the partition count to prevent AQE coalescing.
        return df.repartition(task_count(self.spark), *partition_columns)
