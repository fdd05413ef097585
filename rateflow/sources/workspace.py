"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rateflow.session import changed_settings
from rateflow.sources.locations import Location

# Paths written by ``materialize`` in the current ``temporary_steps`` block.
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary steps", default=None
)
# Allowing more open writers than a boolean has values lets Spark skip sorting by the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}


@cache
def _local_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="rateflow-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder for the life of the process. On a cluster that
    would be a different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(_local_folder().name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{shared_folder(spark)}/rateflow/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics, so it broadcasts a small result
    and shuffles a large one. The table is read with ``spark``, which defaults to the session of ``df``.
    ``split_by`` names a boolean column, which must come last, to partition by so that filters on it prune files.
    """
    spark = spark or df.sparkSession
    path = new_folder(spark, "step")
    if split_by is None:
        df.write.parquet(path)
    else:
        with changed_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.write.partitionBy(split_by).parquet(path)
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by ``materialize`` inside the block. They can't be read afterwards."""
    temp_paths: list[str] = []
    token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in temp_paths:
            Location(spark, path).delete()
