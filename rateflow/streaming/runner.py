"""File stream readers and the base class for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rateflow.operators.merge import IncrementalAggregateTable
from rateflow.sources import schemas
from rateflow.sources.catalog import Catalog
from rateflow.sources.locations import Location
from rateflow.sources.stored import Batch, StoredTable, empty_dataframe
from rateflow.sources.workspace import materialize, temporary_steps

# By default, Spark ignores files more than a week older than the newest file it has seen.
_ANY_FILE_AGE = "100000d"
# Maximum input size per micro-batch, unless a single file is larger. Remaining files are deferred to the next batch.
MAX_BATCH_BYTES = 256 << 30


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    options = {"maxFileAge": _ANY_FILE_AGE, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    catalog: Catalog,
    name: str,
    mirror_dir: str,
    num_batches: int,
    cols: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream a source table in roughly ``num_batches`` micro-batches. Later calls pick up newly added rows.

    A Parquet directory is streamed directly, regardless of its file count. A single file or a stored table is
    modified in place, which the file source can't track, so it is mirrored under ``mirror_dir`` instead. Each call
    diffs the source against the mirror and appends the missing rows, which also recovers from an interrupted call.
    """
    spark = catalog.spark
    path = catalog.path(name)
    schema = schemas.SCHEMAS_BY_TABLE[name]
    mirror_path = f"{mirror_dir}/{name}"
    is_plain_dir = (
        Location(spark, path).is_folder() and not StoredTable(spark, path).exists()
    )
    if not is_plain_dir or Location(spark, mirror_path).exists():
        source_df = catalog[name].select(*cols)
        _append_missing(source_df, mirror_path, num_batches)
        path, schema = mirror_path, source_df.schema
    max_batch_bytes = min(
        Location(spark, path).size() // num_batches + 1, MAX_BATCH_BYTES
    )
    return read_stream(spark, path, schema, max_batch_bytes).select(*cols)


def _append_missing(df: DataFrame, path: str, num_files: int) -> None:
    spark = df.sparkSession
    is_initial_load = not Location(spark, path).exists()
    with temporary_steps(spark):
        missing_df = (
            df
            if is_initial_load
            else materialize(df.exceptAll(spark.read.schema(df.schema).parquet(path)))
        )
        if (count := missing_df.count()) or is_initial_load:
            missing_df.write.option(
                "maxRecordsPerFile", math.ceil(count / num_files)
            ).parquet(path, mode="append")


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables in ``<target>/<name>`` and resume from there.

    A job takes one input stream per source table in ``reads``, each with the columns of that table.
    """

    name: str
    reads: tuple[str, ...]

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.folder = f"{target}/{self.name}"

    @classmethod
    def for_catalog(cls, catalog: Catalog, target: str) -> Self:
        """Create the job, loading any lookup tables it needs from the catalog."""
        return cls(catalog.spark, target)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream to process in micro-batches."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch: Batch) -> None:
        """Apply a micro-batch to the job's tables. The last batch may be redelivered after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(
        self, name: str, template: DataFrame, date_col: str | None = None
    ) -> StoredTable:
        """Return a table owned by this job, initially empty with the schema of ``template``."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            date_col,
            empty_dataframe(self.spark, template.schema),
        )

    def folded(
        self,
        name: str,
        template: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        date_col: str | None = None,
    ) -> IncrementalAggregateTable:
        """Return an aggregate table owned by this job. Each batch adds rows with the schema of ``template``."""
        return IncrementalAggregateTable(self.table(name, template, date_col), combine)

    def _handle(self, df: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.spark):
            self.process(df, Batch("stream", batch_id))
