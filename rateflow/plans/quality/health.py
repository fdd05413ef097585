"""Health checks on the latest committed version of the tables that jobs write under a target directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rateflow.plans.extract.requests import select_requests
from rateflow.plans.quality import checks, reconcile
from rateflow.session import run_concurrently
from rateflow.sources import schemas
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import StoredTable, empty_dataframe
from rateflow.sources.workspace import temporary_steps


@dataclass(frozen=True)
class HealthReport:
    """Persisted check ``reports`` keyed by check name, and a ``summary`` with one row per feed."""

    reports: Mapping[str, checks.CheckReport]
    summary: DataFrame

    @property
    def failed(self) -> list[str]:
        """The names of the checks that did not pass."""
        return [name for name, report in self.reports.items() if not report.passed]

    def require(self) -> None:
        """Raise ``CheckFailedError`` if any check did not pass."""
        if self.failed:
            raise checks.CheckFailedError(
                f"These checks did not pass: {', '.join(self.failed)}."
            )


def check_health(catalog: Catalog, target: str, check_time: datetime) -> HealthReport:
    """Check freshness, keys and statuses, and reconcile the ledger with the request and raw tables.

    The catalog supplies the feeds and any table that no job has written yet. Writes only to ``<target>/health``.
    """
    spark = catalog.spark
    target_catalog = catalog.kept_in(target)
    feeds = target_catalog["rate_feeds"]
    raw = target_catalog["fx_raw"]
    wide = target_catalog["cv_exchange_rates"]
    control_tables = {name: target_catalog[name] for name in checks.ACCEPTED_STATUSES}
    requests = control_tables["ct_request_info"]
    ledger = control_tables["ct_extracted_dates"]
    # The pipeline lands and loads files in the same run, so assume that no files are awaiting load.
    raw_mismatches = reconcile.reconcile_ledger_with_raw(
        ledger, raw, empty_dataframe(spark, schemas.FILES), feeds
    )
    request_mismatches = reconcile.reconcile_requests_with_ledger(requests, ledger)

    def get_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{target}/health/{name}")

    steps = {
        "freshness": lambda: checks.store_check_results(
            checks.check_freshness(feeds, wide, check_time), get_table("freshness")
        ),
        "keys": lambda: checks.store_check_results(
            checks.check_source_keys(wide), get_table("keys")
        ),
        "statuses": lambda: checks.check_accepted_statuses(
            control_tables, get_table("status_quarantine"), get_table("statuses")
        ),
        "ledger_requests": lambda: checks.store_check_results(
            request_mismatches, get_table("ledger_requests"), only_findings=True
        ),
        "ledger_raw": lambda: checks.store_check_results(
            raw_mismatches, get_table("ledger_raw"), only_findings=True
        ),
    }
    with temporary_steps(spark):
        reports = dict(zip(steps, run_concurrently(spark, *steps.values())))
    open_request_counts = (
        select_requests(requests, feeds)
        .groupBy("process_name")
        .agg(count("*").alias("open_requests"))
    )
    summary = (
        feeds.join(reports["freshness"].results, "feed_id")
        .join(
            wide.groupBy("feed_id").agg(count("*").alias("wide_rows")),
            "feed_id",
            "left",
        )
        .join(open_request_counts, "process_name", "left")
        .select(
            "feed_id",
            "wide_rows",
            "max_updated_at",
            "open_requests",
            col("status").alias("freshness"),
        )
        .fillna(0, ["wide_rows", "open_requests"])
    )
    return HealthReport(reports, summary)
