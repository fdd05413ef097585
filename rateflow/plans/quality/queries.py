"""Entry points for running data quality checks and profiles on a directory of source tables.

Checks persist their results and log a warning if any did not pass. With ``strict``, they raise instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rateflow.plans.quality import checks, profile, reconcile
from rateflow.sources.catalog import (
    DEFAULT_RUN_TIME,
    Catalog,
    output_folder,
    output_table,
)


def _get_check_results(report: checks.CheckReport, strict: bool) -> DataFrame:
    if strict:
        report.require()
    return report.results


def source_key_checks(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Check that the wide table's IDs and dates are unique and not null, reporting results per feed."""
    results = checks.check_source_keys(Catalog(spark, folder)["cv_exchange_rates"])
    return _get_check_results(
        checks.store_check_results(
            results, output_table(spark, target, "source_key_checks")
        ),
        strict,
    )


def source_freshness(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Check each feed's latest row in the wide table against its freshness thresholds as of ``run_time``."""
    catalog = Catalog(spark, folder)
    results = checks.check_freshness(
        catalog["rate_feeds"], catalog["cv_exchange_rates"], run_time
    )
    return _get_check_results(
        checks.store_check_results(
            results, output_table(spark, target, "source_freshness")
        ),
        strict,
    )


def status_vocabulary_check(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Find and quarantine control table rows whose status is not an accepted value."""
    catalog = Catalog(spark, folder)
    target = output_folder(spark, target)
    report = checks.check_accepted_statuses(
        {name: catalog[name] for name in checks.ACCEPTED_STATUSES},
        quarantine=output_table(spark, target, "status_quarantine"),
        results=output_table(spark, target, "status_vocabulary_check"),
    )
    return _get_check_results(report, strict)


def validate_and_quarantine_rates(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Split the wide table into clean and quarantine tables, and return each row's validation result."""
    target = output_folder(spark, target)
    validated = checks.split_by_verdict(
        Catalog(spark, folder)["cv_exchange_rates"],
        clean=output_table(spark, target, "clean_rates"),
        quarantine=output_table(spark, target, "quarantined_rates"),
    )
    return validated.select(
        "id", "feed_id", "date_val", "usdmxn", "updated_at", "verdict"
    )


def request_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests with mismatches between the request table and the ledger."""
    catalog = Catalog(spark, folder)
    return reconcile.reconcile_requests_with_ledger(
        catalog["ct_request_info"], catalog["ct_extracted_dates"]
    )


def ledger_raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates with mismatches between the ledger and the raw table."""
    catalog = Catalog(spark, folder)
    return reconcile.reconcile_ledger_with_raw(
        catalog["ct_extracted_dates"],
        catalog["fx_raw"],
        catalog["landing_files"],
        catalog["rate_feeds"],
    )


def raw_wide_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return rates that differ between the wide table and its source payloads."""
    catalog = Catalog(spark, folder)
    return reconcile.reconcile_raw_with_wide(
        catalog["fx_raw"], catalog["cv_exchange_rates"]
    )


def payload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count unknown pairs, invalid values, missing quotes and mismatched dates in the raw payloads."""
    catalog = Catalog(spark, folder)
    return profile.detect_payload_drift(catalog["fx_raw"], catalog["currency_pairs"])


def pair_coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and freshness of each subscribed pair in the wide table."""
    catalog = Catalog(spark, folder)
    return profile.subscription_coverage(
        catalog["rate_feeds"], catalog["cv_exchange_rates"]
    )
