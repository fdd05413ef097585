"""Streaming ingestion of payload files from the landing folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rateflow.functions.documents import reports_success
from rateflow.plans.landing.load import (
    FILE_VERSION,
    find_new_payload_files,
    raw_table,
    read_as_raw,
)
from rateflow.session import run_concurrently
from rateflow.sources.folders import FeedFolders
from rateflow.sources.stored import Batch
from rateflow.sources.workspace import materialize, temporary_steps
from rateflow.streaming.runner import StreamJob

FILES_PER_BATCH = 10_000_000


class LandingLoad(StreamJob):
    """Archives each payload file and loads it once: into the raw table if it reports success, otherwise into quarantine.

    On every trigger the executors list the landing folder, and the listing is checked against both tables to find new
    file versions. Empty and overwritten files therefore need no special handling, and no filenames are held in memory.
    A backlog is committed in batches of about ``files_per_batch``.

    The archive is a separate folder owned by the job and is never scanned by the stream. The landing folder
    belongs to the upstream producer and is never modified.
    """

    name = "landing_load"
    reads = ("landing_files",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        landing: FeedFolders,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        super().__init__(spark, target)
        self.landing = landing
        self.files_per_batch = files_per_batch
        self.archive = FeedFolders(spark, f"{self.folder}/archive")
        self.raw = raw_table(spark, f"{self.folder}/raw")
        self.quarantine = raw_table(spark, f"{self.folder}/quarantine")

    def stream(self) -> DataFrame:
        """The files at the top of the feeds' landing folders, as a stream of listings."""
        return self.landing.watch()

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        new_files_df = materialize(
            find_new_payload_files(batch_df, self.raw, self.quarantine)
        )
        num_buckets = math.ceil(new_files_df.count() / self.files_per_batch)
        for bucket in range(num_buckets):
            with temporary_steps(self.spark):
                self._route(
                    new_files_df.where(
                        pmod(xxhash64(*FILE_VERSION), lit(num_buckets)) == bucket
                    )
                )

    def result(self) -> DataFrame:
        raw_df = self.raw.read().withColumn("destination", lit("raw"))
        return raw_df.unionByName(
            self.quarantine.read().withColumn("destination", lit("quarantine"))
        )

    def _route(self, file_versions_df: DataFrame) -> None:
        payloads_df = materialize(
            read_as_raw(self.landing, file_versions_df).withColumn(
                "success", reports_success("data")
            )
        )
        # Archive first: a retry skips files already committed to a table, so it would never archive them.
        self.archive.write(
            payloads_df.dropna(subset="data").withColumnsRenamed(
                {"filename": "path", "data": "content"}
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.raw.append(payloads_df.where("success").drop("success")),
            lambda: self.quarantine.append(
                payloads_df.where(~col("success")).drop("success")
            ),
        )
