"""Entry points for running the load and housekeeping jobs on a folder of source tables.

The ``landing_files`` table is a snapshot of the landing folders; the jobs operate on a working copy of them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from rateflow.functions.dates import timestamp_lit
from rateflow.functions.documents import decode_utf8
from rateflow.plans.landing import load, payloads
from rateflow.plans.landing.housekeeping import LandingCopy, run_cycle
from rateflow.sources.catalog import (
    DEFAULT_RUN_TIME,
    Catalog,
    output_folder,
    output_table,
)
from rateflow.sources.folders import FeedFolders


def load_landing_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load each new or rewritten payload file into the raw table, and return the appended rows."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    landing = FeedFolders(spark, f"{target}/landing").restore(catalog["landing_files"])
    raw = catalog.stored_copy("fx_raw", target)
    quarantine = load.raw_table(spark, f"{target}/fx_raw_quarantine")
    return load.load_new_files(landing, raw, quarantine)


def _prepare_landing_copy(
    spark: SparkSession, folder: str, target: str | None, name: str, run_time: datetime
) -> LandingCopy:
    landing_copy = LandingCopy(spark, f"{output_folder(spark, target)}/{name}")
    landing_copy.take_in(Catalog(spark, folder)["landing_files"], run_time)
    return landing_copy


def purge_failed_payloads(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Clear the landing folders of payloads that report no success, and return each payload's verdict."""
    return _prepare_landing_copy(
        spark, folder, target, "landing_purged", run_time
    ).purge(run_time)


def archive_landing_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Move everything at the top of each landing folder into its backup folder, and list the result."""
    files = _prepare_landing_copy(
        spark, folder, target, "landing_archived", run_time
    ).archive(run_time)
    return files.withColumn("content", decode_utf8("content"))


def expire_backup_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the 14-day retention policy to the backup folders, and return expired and retained totals per feed."""
    return _prepare_landing_copy(
        spark, folder, target, "landing_retained", run_time
    ).expire(run_time)


def nightly_landing_cycle(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the last two nightly cycles (purge, load, archive, expire), and return each file's disposition."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    landing_copy = LandingCopy(spark, f"{target}/landing_copy")
    raw = catalog.stored_copy("fx_raw", target)
    files = catalog["landing_files"]
    prev_run_time = run_time - timedelta(days=1)
    landed_since_prev_run = load.is_top_level() & (
        col("last_modified") >= timestamp_lit(prev_run_time)
    )
    run_cycle(files.where(~landed_since_prev_run), landing_copy, raw, prev_run_time)
    run_cycle(files, landing_copy, raw, run_time)
    cycle = when(col("fate_time") < timestamp_lit(run_time), 1).when(
        isnotnull("fate_time"), 2
    )
    return landing_copy.account().select(
        "feed_id", col("filename").alias("path"), "loaded", "fate", cycle.alias("cycle")
    )


def raw_quotes_long(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the raw payloads in long format, with one row per feed, date and quoted pair."""
    catalog = Catalog(spark, folder)
    quotes = payloads.explode_quotes(catalog["fx_raw"], catalog["currency_pairs"])
    return output_table(spark, target, "raw_quotes_long").replace(quotes)


def wide_rates_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the loaded payloads into the wide table, and return each row with this run's ``action``."""
    catalog = Catalog(spark, folder)
    table = catalog.stored_copy("cv_exchange_rates", output_folder(spark, target))
    before = table.read().select(
        "id", "feed_id", "date_val", "usdmxn", "usdeur", "updated_at"
    )
    after = payloads.upsert_wide(table, catalog["fx_raw"]).applied_to(before)
    return after.withColumn(
        "id", when(col("action") != "inserted", col("id"))
    ).withColumnRenamed("id", "old_id")
