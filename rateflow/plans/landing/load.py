"""Load job: append each landed payload file to the raw table exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rateflow.functions.documents import decode_utf8, is_object_or_array
from rateflow.operators.merge import filter_new_keys
from rateflow.session import run_concurrently
from rateflow.sources import schemas
from rateflow.sources.folders import FeedFolders
from rateflow.sources.stored import StoredTable, empty_dataframe
from rateflow.sources.workspace import materialize

# Key columns of a file version. A rewritten file has a new modification time, so it is loaded again.
FILE_VERSION = ("feed_id", "filename", "last_modified")


def is_top_level(path_col: str = "path") -> Column:
    """Check whether a file is directly under its feed's folder."""
    return ~col(path_col).contains("/")


def is_payload_file(path_col: str = "path") -> Column:
    """Check whether a file is a payload: a top-level file ending in ``.json``."""
    return is_top_level(path_col) & col(path_col).endswith(".json")


def to_raw_schema(files: DataFrame) -> DataFrame:
    """Rename the columns of file rows or a file listing to match the raw table."""
    return files.withColumnsRenamed({"path": "filename", "content": "data"})


def raw_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a stored table with the raw schema, initially empty."""
    return StoredTable(
        spark, path, "last_modified", initial=empty_dataframe(spark, schemas.RAW)
    )


def find_new_payload_files(listing: DataFrame, *tables: StoredTable) -> DataFrame:
    """Return the listed payload file versions that are not in any of ``tables``."""
    return filter_new_keys(
        materialize(to_raw_schema(listing.where(is_payload_file()))),
        tables,
        FILE_VERSION,
    )


def read_as_raw(landing: FeedFolders, versions: DataFrame) -> DataFrame:
    """Read the given file versions as raw table rows, without opening any other file."""
    return to_raw_schema(
        landing.read(versions.withColumnRenamed("filename", "path"))
    ).withColumn("data", decode_utf8("data"))


def append_files(
    files: DataFrame, raw: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Append files that parse as a single JSON object or array to the raw table, and return them.

    Invalid files are appended to the quarantine table unless already present. Each table is written in a single
    commit, which is skipped if there is nothing to append.
    """
    validated = materialize(files.withColumn("parses", is_object_or_array("data")))
    valid_files, invalid_files = (
        validated.where(col("parses") == is_valid).drop("parses")
        for is_valid in (True, False)
    )

    def append_if_not_empty(table: StoredTable, df: DataFrame) -> None:
        if not df.isEmpty():
            table.append(df)

    run_concurrently(
        raw.spark,
        lambda: append_if_not_empty(raw, valid_files),
        lambda: append_if_not_empty(
            quarantine, filter_new_keys(invalid_files, [quarantine], FILE_VERSION)
        ),
    )
    return valid_files


def load_new_files(
    landing: FeedFolders, raw: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Load payload files that are not yet in the raw table, and return the appended rows.

    The raw table doubles as the load history, so reruns and restarts neither lose nor duplicate files.
    Malformed or unreadable files are quarantined once and retried by later loads.
    """
    new_versions = find_new_payload_files(landing.listing(subfolders=False), raw)
    return append_files(read_as_raw(landing, new_versions), raw, quarantine)
