"""Data quality checks for key constraints, freshness and accepted status values, plus row-level validation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    when,
)

from rateflow.functions.columns import or_default
from rateflow.functions.dates import SECONDS_PER_DAY, timestamp_lit, seconds_between
from rateflow.operators.merge import union_all
from rateflow.operators.skew import skew_aware_lookup
from rateflow.session import run_concurrently
from rateflow.sources.stored import StoredTable
from rateflow.sources.workspace import materialize, temporary_steps

logger = logging.getLogger(__name__)

PASS = "pass"

# Default source freshness thresholds for feeds that don't configure their own.
WARN_AFTER_DAYS = 7
ERROR_AFTER_DAYS = 30

# Accepted status values for each control table, as regexes that must match the entire value.
ACCEPTED_STATUSES = {
    "ct_request_info": "Requested|Completed|Failed|Failed: [0-9]+",
    "ct_extracted_dates": "Completed|Failed",
}


class CheckFailedError(RuntimeError):
    """Raised when a required data quality check fails."""


@dataclass(frozen=True)
class CheckReport:
    """Stored check results and the number that did not pass."""

    results: DataFrame
    findings: int
    path: str

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.findings == 0

    def require(self) -> None:
        """Raise ``CheckFailedError`` unless every check passed."""
        if not self.passed:
            raise CheckFailedError(
                f"{self.findings} check results in {self.path} did not pass."
            )


def store_check_results(
    results: DataFrame, table: StoredTable, only_findings: bool = False
) -> CheckReport:
    """Write the check results, log a warning if any did not pass, and return a report.

    A result passes if its ``status`` is ``pass``. With ``only_findings``, every row counts as a failure.
    """
    stored = table.replace(results)
    failures = stored if only_findings else stored.where(col("status") != PASS)
    report = CheckReport(stored, failures.count(), table.path)
    if not report.passed:
        logger.warning(
            "%d check results in %s did not pass.", report.findings, report.path
        )
    return report


def check_keys(
    df: DataFrame,
    unique_within: Mapping[str, Sequence[str]],
    group_col: str = "feed_id",
) -> DataFrame:
    """Run the ``<column>_not_null`` and ``<column>_unique`` checks, reporting results per ``group_col`` value.

    ``unique_within`` maps each column to its uniqueness scope: ``[group_col]``, or empty for the whole table.
    ``failures`` counts nulls or duplicated values, and ``failing_rows`` counts the rows that contain them.
    Nulls never count as duplicates.
    """

    def check_column(column: str, scope: Sequence[str]) -> DataFrame:
        value, count = col(column), col("count")
        counts = df.groupBy(group_col, column).count()
        if group_col in scope:
            is_duplicate = value.isNotNull() & (count > 1)
        else:
            totals = df.groupBy(column).agg(F.count(value).alias("total"))
            counts = skew_aware_lookup(
                counts, materialize(totals.where(col("total") > 1)), [column]
            )
            is_duplicate = col("total").isNotNull()
        failure_counts = counts.groupBy(group_col).agg(
            F.sum(when(value.isNull(), count).otherwise(0)).alias("nulls"),
            count_if(is_duplicate).alias("repeats"),
            F.sum(when(is_duplicate, count).otherwise(0)).alias("repeat_rows"),
        )
        unpivoted_checks = stack(
            lit(2),
            lit(f"{column}_not_null"),
            "nulls",
            "nulls",
            lit(f"{column}_unique"),
            "repeats",
            "repeat_rows",
        )
        return failure_counts.select(
            group_col, unpivoted_checks.alias("check_name", "failures", "failing_rows")
        )

    results = union_all(
        check_column(column, scope) for column, scope in unique_within.items()
    )
    return results.withColumn(
        "status", when(col("failures") == 0, PASS).otherwise("fail")
    )


def check_source_keys(wide: DataFrame) -> DataFrame:
    """Check that ``id`` is unique across the wide table, ``date_val`` is unique per feed, and neither is null."""
    return check_keys(wide, {"id": [], "date_val": ["feed_id"]})


def check_weekly_keys(model: DataFrame) -> DataFrame:
    """Check that the weekly model's ``week_comparison_text`` is non-null and unique per feed."""
    return check_keys(model, {"week_comparison_text": ["feed_id"]})


def check_freshness(
    feeds: DataFrame,
    df: DataFrame,
    check_time: datetime,
    loaded_at_col: str = "updated_at",
) -> DataFrame:
    """Return ``pass``, ``warn`` or ``error`` per feed based on its latest row's age. An empty feed is an error."""
    latest_updates = df.groupBy("feed_id").agg(
        F.max(loaded_at_col).alias("max_updated_at")
    )
    age = seconds_between("max_updated_at", timestamp_lit(check_time))
    warn_days = or_default("warn_after_days", WARN_AFTER_DAYS)
    error_days = or_default("error_after_days", ERROR_AFTER_DAYS)
    status = (
        when(
            age.isNull() | (age > error_days.cast("bigint") * SECONDS_PER_DAY), "error"
        )
        .when(age > warn_days.cast("bigint") * SECONDS_PER_DAY, "warn")
        .otherwise(PASS)
    )
    return feeds.join(latest_updates, "feed_id", "left").select(
        "feed_id",
        "max_updated_at",
        floor(age).cast("bigint").alias("age_seconds"),
        warn_days.alias("warn_after_days"),
        error_days.alias("error_after_days"),
        status.alias("status"),
    )


def find_invalid_values(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows where ``column`` is null or does not fully match the regex ``pattern``."""
    return df.where(~or_default(col(column).rlike(rf"\A(?:{pattern})\z"), False))


def check_accepted_statuses(
    tables: Mapping[str, DataFrame], quarantine: StoredTable, results: StoredTable
) -> CheckReport:
    """Quarantine control table rows with an invalid status, and count them by table and status."""
    invalid_dfs = (
        find_invalid_values(df, "status", ACCEPTED_STATUSES[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )
    counts = (
        quarantine.replace(union_all(invalid_dfs))
        .groupBy("table_name", "status")
        .agg(
            F.count("*").alias("bad_rows"),
            count_distinct("process_name").alias("processes"),
        )
    )
    return store_check_results(counts, results, only_findings=True)


def with_row_verdict(wide: DataFrame, rate_col: str = "usdmxn") -> DataFrame:
    """Add a ``verdict`` column: ``null_id``, ``null_date``, ``bad_rate``, ``superseded`` or ``ok``.

    Only the latest valid row per (feed, date) key is ``ok``. Most keys have a single valid row and skip
    deduplication. The remaining rows get a materialized row ID, since nothing else distinguishes exact
    duplicates. The latest rows are joined back on that ID, which avoids skew when one key has many rows.
    """
    key_cols = ["feed_id", "date_val"]
    reject_reason = (
        when(col("id").isNull(), "null_id")
        .when(col("date_val").isNull(), "null_date")
        .when(col(rate_col).isNull() | (col(rate_col) <= 0), "bad_rate")
    )
    key_flags = wide.groupBy(*key_cols).agg(
        ((F.count("*") > 1) | (F.count(reject_reason) > 0)).alias("doubtful")
    )
    df = wide.alias("rows")
    flagged_keys = materialize(key_flags.where("doubtful")).alias("dates")
    join_cond = expr(
        "rows.feed_id = dates.feed_id AND rows.date_val <=> dates.date_val"
    )
    valid_rows = df.join(flagged_keys, join_cond, "anti").withColumn(
        "verdict", lit("ok")
    )

    flagged = materialize(
        df.join(flagged_keys, join_cond, "semi").withColumn(
            "_row", monotonically_increasing_id()
        )
    )
    latest_id = F.max(struct("updated_at", "id", rate_col, "_row"))["_row"]
    latest = (
        flagged.where(reject_reason.isNull())
        .groupBy(*key_cols)
        .agg(latest_id.alias("_winner"))
        .select("_winner")
    )
    joined = flagged.join(latest.hint("merge"), col("_row") == col("_winner"), "left")
    verdict = reject_reason.when(isnull("_winner"), "superseded").otherwise("ok")
    return valid_rows.unionByName(
        joined.withColumn("verdict", verdict).drop("_row", "_winner")
    )


def split_by_verdict(
    wide: DataFrame, clean: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Write valid rows to ``clean`` and rejected rows, with their verdict, to ``quarantine``; return their union."""
    with temporary_steps(wide.sparkSession):
        validated = with_row_verdict(wide)
        valid_rows, rejected_rows = run_concurrently(
            wide.sparkSession,
            lambda: clean.replace(
                validated.where(col("verdict") == "ok").drop("verdict")
            ),
            lambda: quarantine.replace(validated.where(col("verdict") != "ok")),
        )
    return valid_rows.withColumn("verdict", lit("ok")).unionByName(rejected_rows)
