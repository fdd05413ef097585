"""Shared test fixtures. The TEST_DATA_DIR environment variable points to the sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rateflow.functions.dates import timestamp_lit
from rateflow.session import local_session
from rateflow.sources.folders import FeedFolders
from tests.odd_rows import populate_edge_case_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # On tiny inputs, whole-stage codegen takes longer than running the stages.
        "spark.sql.codegen.wholeStage": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(8, conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_dir: str) -> str:
    """Return the directory of the medium-sized sample tables."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case source tables with nulls, duplicates, ties and malformed documents."""
    return populate_edge_case_tables(
        Tables(spark, tmp_path_factory.mktemp("odd") / "source")
    ).folder


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Tables:
    """Return empty source tables for the test to populate."""
    return Tables(spark, tmp_path / "source")


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return the path of a job output directory that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def without_file_times(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate an object store, where a file's modification time is its upload time, not the requested time."""
    original_write = FeedFolders.write
    overrides = {"last_modified": timestamp_lit(datetime(2030, 1, 1))}
    monkeypatch.setattr(FeedFolders, "keeps_times", False)
    monkeypatch.setattr(
        FeedFolders,
        "write",
        lambda folders, df: original_write(folders, df.withColumns(overrides)),
    )
