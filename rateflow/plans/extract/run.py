"""The extract job: fetch the outstanding dates of pending requests, land the files and update the control tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    inline,
    sort_array,
    struct,
    when,
)

from rateflow.functions.dates import to_epoch_micros, timestamp_lit, to_naive_utc
from rateflow.functions.documents import classify_response
from rateflow.operators.keyed import max_row_per_key
from rateflow.operators.skew import skew_aware_lookup
from rateflow.plans.extract.ledger import upsert_outcomes, with_ledger_state
from rateflow.plans.extract.requests import (
    ATTEMPT_ORDER,
    OPEN_STATUSES,
    PENDING_STATUSES,
    PROCESS_DATE,
    explode_request_dates,
    count_dates,
    select_requests,
    update_request_statuses,
    ingest_new_requests,
    with_verdict,
)
from rateflow.session import run_with_ordered_commits, run_concurrently
from rateflow.sources.catalog import Catalog
from rateflow.sources.folders import FeedFolders
from rateflow.sources.locations import Location
from rateflow.sources.service import RateService
from rateflow.sources.stored import Batch, StoredTable, empty_dataframe
from rateflow.sources.workspace import materialize, temporary_steps

LANDED = "landed"

_JOURNAL_TIME = "%Y%m%dT%H%M%S.%f"
_REQUEST_COLUMNS = ("status", "ts_requested", "ts_completed", "problem")


@dataclass(frozen=True)
class ExtractRules:
    """Configuration for a variant of the extract job."""

    name: str
    statuses: Sequence[str]
    refuse_unknown_ledger_status: bool
    count_failures_in_status: bool
    write_error_files: bool
    record_skipped_dates: bool


DAILY = ExtractRules(
    name="daily",
    statuses=PENDING_STATUSES,
    refuse_unknown_ledger_status=False,
    count_failures_in_status=False,
    write_error_files=True,
    record_skipped_dates=True,
)
COUNTED = ExtractRules(
    name="counted",
    statuses=OPEN_STATUSES,
    refuse_unknown_ledger_status=True,
    count_failures_in_status=True,
    write_error_files=False,
    record_skipped_dates=False,
)


@dataclass(frozen=True)
class Decisions:
    """The file writes and status updates planned by a run.

    ``files`` has one row per feed and fetched date. ``verdicts`` has one row per selected request, with its
    per-date outcomes or the ``problem`` that caused it to be rejected.
    """

    files: DataFrame
    verdicts: DataFrame
    nothing_pending: bool = False

    def payloads(self) -> DataFrame:
        """Return ``feed_id, path, last_modified, content`` for the successfully fetched files."""
        return self.files.where(col("outcome") == LANDED).select(
            "feed_id", "path", "last_modified", "content"
        )


@dataclass(frozen=True)
class RecordedService:
    """A rate service stub that replays a table of recorded ``responses``."""

    responses: DataFrame

    def call(self, fetch_keys: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body`` from the latest response per process and date, or nulls if none exists."""
        matched = skew_aware_lookup(
            self.responses, fetch_keys, PROCESS_DATE, "left_semi"
        )
        return fetch_keys.join(
            max_row_per_key(matched, PROCESS_DATE, ATTEMPT_ORDER),
            list(PROCESS_DATE),
            "left",
        )


def build_response_files(
    responses: DataFrame, feeds: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a file row with an ``outcome`` per feed and response: ``<date>.json`` on success, else ``<date>.err``."""
    classified = responses.withColumn("outcome", classify_response()).replace(
        "success", LANDED, "outcome"
    )
    suffix = when(col("outcome") == LANDED, ".json").otherwise(".err")
    return classified.join(feeds, "process_name").select(
        "feed_id",
        *PROCESS_DATE,
        "outcome",
        concat(col("rate_date").cast("string"), suffix).alias("path"),
        timestamp_lit(run_time).alias("last_modified"),
        col("body").alias("content"),
    )


def compute_request_verdicts(
    dates: DataFrame, files: DataFrame, run_time: datetime, count_failures: bool
) -> DataFrame:
    """Aggregate per-date fetch outcomes and ledger state into one status row per request."""
    is_valid = col("problem").isNull()
    done = col("done")
    succeeded = col("succeeded")
    categories = {
        "skipped_dates": done,
        "fetched_dates": succeeded & ~done,
        "failed_dates": ~succeeded,
    }
    outcome = when(
        is_valid & col("rate_date").isNotNull(),
        struct("rate_date", "tracked", done, succeeded),
    )
    requests = (
        skew_aware_lookup(
            dates, files.select(*PROCESS_DATE, "outcome").distinct(), PROCESS_DATE
        )
        .withColumn("succeeded", done | col("outcome").eqNullSafe(LANDED))
        .groupBy("id", "process_name", *_REQUEST_COLUMNS)
        .agg(
            *(
                when(is_valid, count_dates(condition)).alias(name)
                for name, condition in categories.items()
            ),
            sort_array(collect_list(outcome)).alias("outcomes"),
        )
    )
    return with_verdict(requests, is_valid, run_time, count_failures)


def iter_unapplied_runs(
    table: StoredTable, target: str
) -> Iterator[tuple[Batch, Decisions]]:
    """Yield the batch and decisions of each run journaled under ``target`` but not yet committed to ``table``."""
    for name in sorted(Location(table.spark, f"{target}/runs").names()):
        writer, _, timestamp = name.rpartition("-")
        batch = Batch(
            writer, to_epoch_micros(datetime.strptime(timestamp, _JOURNAL_TIME))
        )
        files, verdicts = (
            StoredTable(table.spark, f"{target}/runs/{name}/{subdir}")
            for subdir in ("files", "verdicts")
        )
        if not table.has(batch) and verdicts.exists():
            yield batch, Decisions(files.read(), verdicts.read())


class ExtractRun:
    """A single run of the extract job. Replays recorded responses if no ``service`` is given.

    The control tables are stored under ``target`` and seeded from the catalog. Each run ingests any requests newly
    added to the catalog, plans its changes from the current table state and writes them to a journal keyed by run
    time. It then lands the files, updates the ledger and finally updates the request statuses. Restarts are
    idempotent: a run with the same run time resumes from the journal, skips the committed steps and produces the
    same result as an uninterrupted run.
    """

    def __init__(
        self,
        catalog: Catalog,
        target: str,
        run_time: datetime,
        rules: ExtractRules = DAILY,
        landing_folder: str | None = None,
        error_folder: str | None = None,
        service: RateService | RecordedService | None = None,
    ) -> None:
        self.spark = spark = catalog.spark
        self.catalog = catalog
        self.run_time = run_time
        self.rules = rules
        self.service = service
        self.batch = Batch(f"extract-{rules.name}", to_epoch_micros(run_time))
        self.journal = f"{target}/runs/{self.batch.writer}-{to_naive_utc(run_time):{_JOURNAL_TIME}}"
        self.requests = catalog.stored_copy("ct_request_info", target)
        self.ledger = catalog.stored_copy("ct_extracted_dates", target)
        self.landing = FeedFolders(spark, landing_folder or f"{target}/landing")
        self.errors = FeedFolders(spark, error_folder or f"{target}/errors")
        self.set_aside = StoredTable(spark, f"{self.journal}/set_aside")
        self._files = StoredTable(spark, f"{self.journal}/files")
        self._verdicts = StoredTable(spark, f"{self.journal}/verdicts")

    def run(self) -> Decisions:
        """Run all remaining steps. If no request is pending, nothing is written."""
        return self.carry_out(self.decide())

    def carry_out(self, decisions: Decisions) -> Decisions:
        """Run the planned writes concurrently, committing the ledger after the files and the request statuses last."""
        steps = (
            self.land_files,
            self.report_rejected,
            self.update_ledger,
            self.update_requests,
        )
        run_with_ordered_commits(
            self.spark, *(partial(step, decisions) for step in steps)
        )
        return decisions

    def is_overtaken(self) -> bool:
        """Return whether this run is superseded: it has no journaled decisions and a later run updated the ledger."""
        return self.ledger.has(self.batch) and not self._verdicts.exists()

    def decide(self) -> Decisions:
        """Plan the file writes and status updates, or recover them from the journal of an interrupted run."""
        if self._verdicts.exists():
            return Decisions(self._files.read(), self._verdicts.read())
        if self.is_overtaken():
            raise ValueError(
                f"{self.ledger.path} already holds a run at or after {self.run_time}."
            )
        ingest_new_requests(self.requests, self.catalog["ct_request_info"])
        with temporary_steps(self.spark):
            dates = materialize(self._requested_dates())
            if dates.isEmpty():
                dates = empty_dataframe(self.spark, dates.schema)
                files = self._fetch_files(dates)
                return Decisions(
                    files, self._verdicts_for(dates, files), nothing_pending=True
                )
            files = self._files.replace(self._fetch_files(dates))
            return Decisions(
                files, self._verdicts.replace(self._verdicts_for(dates, files))
            )

    def land_files(self, decisions: Decisions) -> None:
        """Write payloads to the landing folder and error texts to their own, where they can replace no payload."""
        if decisions.nothing_pending or self.ledger.has(self.batch):
            return
        writes = [partial(self.landing.write, decisions.payloads())]
        if self.rules.write_error_files:
            failures = decisions.files.where(col("outcome") != LANDED).fillna(
                {"content": ""}
            )
            writes.append(partial(self.errors.write, failures))
        run_concurrently(self.spark, *writes)

    def report_rejected(self, decisions: Decisions) -> None:
        """Quarantine rejected requests, each with its ``problem``, in the ``set_aside`` table."""
        if not decisions.nothing_pending:
            rejected = decisions.verdicts.where(col("problem").isNotNull())
            self.set_aside.replace(
                rejected.select("id", "process_name", *_REQUEST_COLUMNS), self.batch
            )

    def update_ledger(self, decisions: Decisions) -> None:
        """Upsert this run's ledger rows in a single commit."""
        if decisions.nothing_pending:
            return
        outcomes = decisions.verdicts.select(
            "id", "process_name", "ts_requested", inline("outcomes")
        )
        if not self.rules.record_skipped_dates:
            outcomes = outcomes.where(~col("done"))
        upsert_keys = outcomes.select(
            col("id").alias("request_id"), col("rate_date").alias("extract_date")
        )
        self.ledger.amend(
            upsert_keys,
            lambda df: upsert_outcomes(df, outcomes, self.run_time),
            self.batch,
        )

    def update_requests(self, decisions: Decisions) -> None:
        """Update the request statuses in a single commit."""
        if not decisions.nothing_pending:
            update_request_statuses(self.requests, decisions.verdicts, self.batch)

    def _requested_dates(self) -> DataFrame:
        pending_requests = select_requests(
            self.requests.read(), self.catalog["rate_feeds"], self.rules.statuses
        )
        dates = materialize(
            explode_request_dates(pending_requests, *_REQUEST_COLUMNS, keep_empty=True)
        )
        keys = dates.select(
            "process_name", col("rate_date").alias("extract_date")
        ).distinct()
        ledger = skew_aware_lookup(
            self.ledger.read(self.ledger.months_for(keys)),
            keys,
            keys.columns,
            "left_semi",
        )
        dates = with_ledger_state(dates, ledger)
        if self.rules.refuse_unknown_ledger_status:
            has_unknown_status = bool_or("any_other").over(Window.partitionBy("id"))
            dates = dates.withColumn(
                "problem",
                when(has_unknown_status, "unknown_ledger_status").otherwise(
                    col("problem")
                ),
            )
        return dates.select("id", *PROCESS_DATE, *_REQUEST_COLUMNS, "tracked", "done")

    def _fetch_files(self, dates: DataFrame) -> DataFrame:
        needs_fetch = (
            col("problem").isNull() & col("rate_date").isNotNull() & ~col("done")
        )
        fetch_keys = dates.where(needs_fetch).select(*PROCESS_DATE).distinct()
        responses = (
            self.service or RecordedService(self.catalog["api_responses"])
        ).call(fetch_keys)
        return build_response_files(
            responses, self.catalog["rate_feeds"], self.run_time
        )

    def _verdicts_for(self, dates: DataFrame, files: DataFrame) -> DataFrame:
        return compute_request_verdicts(
            dates, files, self.run_time, self.rules.count_failures_in_status
        )
