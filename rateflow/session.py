"""Spark session builders, default job configuration, and helpers for config overrides and concurrency."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch generates more classes than the default cache size of 100, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Within ``run_with_ordered_commits``, holds the completion future of the preceding step.
_previous_step: ContextVar[Future | None] = ContextVar("step before", default=None)


def build_session(
    app_name: str = "rateflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """The session of a job. Master, sizing and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for tables of up to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return build_session(settings={**local_settings, **(settings or {})})


def task_count(spark: SparkSession) -> int:
    """Return a task count high enough to use the whole cluster, even while executors are still registering."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If a step fails, the others run to completion before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def run_with_ordered_commits(
    spark: SparkSession, *steps: Callable[[], Any]
) -> list[Any]:
    """Run steps concurrently, blocking each step's commits until all earlier steps have succeeded.

    Readers and restarted jobs see the stored tables as if the steps had run sequentially. After a failure, no
    later step commits. A step must not read data committed by an earlier step.
    """

    def run_step(
        step: Callable[[], Any], previous_future: Future | None, future: Future
    ) -> Any:
        _previous_step.set(previous_future)
        try:
            result = step()
            wait_for_previous_steps()
            future.set_result(result)
        except BaseException as error:
            future.set_exception(error)
        return future.result()

    futures = [Future() for _ in steps]
    return run_concurrently(
        spark,
        *(
            partial(run_step, *args)
            for args in zip(steps, [_previous_step.get(), *futures], futures)
        ),
    )


def wait_for_previous_steps() -> None:
    """Within ``run_with_ordered_commits``, wait for all earlier steps to finish and propagate any failure."""
    if previous_future := _previous_step.get():
        previous_future.result()
