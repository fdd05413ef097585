"""Parse rates from the raw table and upsert them into the wide table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, expr, isnull, lit

from rateflow.functions.documents import (
    parse_filename_date,
    parse_quotes,
    reports_success,
)
from rateflow.operators.keyed import max_row_per_key, with_sequential_ids
from rateflow.operators.merge import union_all
from rateflow.plans.models.staging import (
    get_rate_pairs,
    rate_columns,
    with_known_pair_flag,
)
from rateflow.sources import schemas
from rateflow.sources.stored import Batch, StoredTable, empty_dataframe
from rateflow.sources.workspace import materialize

FEED_DATE = ("feed_id", "date_val")
# Batch writer name under which downstream tables checkpoint the last raw table version they processed.
RAW_VERSION = "raw table"


def wide_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a stored table with the wide schema, initially empty."""
    return StoredTable(
        spark, path, "date_val", initial=empty_dataframe(spark, schemas.WIDE)
    )


def _filter_dated_files(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date_val", parse_filename_date("filename")).where(
        col("date_val").isNotNull()
    )


def filter_usable_payloads(raw: DataFrame) -> DataFrame:
    """Return successful payloads whose filename is a date, with that date as ``date_val``."""
    return (
        _filter_dated_files(raw)
        .where(reports_success("data"))
        .select(*FEED_DATE, "last_modified", "data")
    )


def get_latest_payloads(raw: DataFrame, fetched: DataFrame | None = None) -> DataFrame:
    """Return the most recently modified usable payload per feed and date.

    Payloads in ``fetched`` were just retrieved from the service, so they take precedence regardless of
    modification time and are flagged with ``is_fetched``.
    """
    sources = {False: raw} if fetched is None else {False: raw, True: fetched}
    usable = union_all(
        filter_usable_payloads(df).withColumn("is_fetched", lit(is_fetched))
        for is_fetched, df in sources.items()
    )
    return max_row_per_key(usable, FEED_DATE, ["is_fetched", "last_modified"])


def explode_quotes(raw: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Explode the latest payloads into one row per feed, date and quoted pair, including unknown pairs."""
    quotes = get_latest_payloads(raw).select(
        *FEED_DATE,
        explode(parse_quotes("data")).alias("pair", "rate"),
        col("last_modified").alias("updated_at"),
    )
    return with_known_pair_flag(quotes, currency_pairs)


@dataclass(frozen=True)
class WideChanges:
    """Wide table change set derived from ``get_latest_payloads``: ``inserts`` (with new IDs) and ``updates``."""

    inserts: DataFrame
    updates: DataFrame

    def applied_to(self, wide: DataFrame) -> DataFrame:
        """Apply the changes to ``wide`` and tag each row with its ``action``: inserted, updated or kept.

        An update overwrites all rates in every row with the same feed and date and an older or null ``updated_at``.
        A freshly fetched update overwrites matching rows regardless of their timestamp.
        """
        is_stale = expr(
            "is_fetched OR coalesce(updated_at < last_modified, last_modified IS NOT NULL)"
        )
        keys_match = expr("old.feed_id = new.feed_id AND old.date_val = new.date_val")
        unchanged = wide.alias("old").join(
            self.updates.alias("new"), keys_match & is_stale, "left_anti"
        )
        # A left join lets Spark broadcast only the updates, however small it estimates the pruned wide table to be.
        matched = wide.join(self.updates, list(FEED_DATE), "left")
        updated = matched.where(is_stale).select(
            "id", *self.updates.columns, lit("updated").alias("action")
        )
        upserted = updated.unionByName(
            self.inserts.withColumn("action", lit("inserted"))
        ).select(
            "id",
            *FEED_DATE,
            rate_columns(col("quotes"), get_rate_pairs(wide)),
            col("last_modified").alias("updated_at"),
            "action",
        )
        return union_all([unchanged.withColumn("action", lit("kept")), upserted])


def upsert_wide(
    table: StoredTable,
    raw: DataFrame,
    batch: Batch | None = None,
    fetched: DataFrame | None = None,
) -> WideChanges:
    """Upsert the result of ``get_latest_payloads`` into the stored wide table by feed and date, in a single commit.

    Parsing quotes costs far more than checking the success flag, so it is done only for inserts and updates.
    Only rows for the affected dates are written, so upserting the same files again is a no-op.
    """
    incoming = raw if fetched is None else union_all([raw, fetched])
    existing = (
        table.read(table.months_for(_filter_dated_files(incoming)))
        .groupBy(*FEED_DATE)
        .agg(
            F.min("updated_at").alias("oldest"),
            bool_or(isnull("updated_at")).alias("undated"),
        )
    )
    to_upsert = materialize(
        get_latest_payloads(raw, fetched)
        .join(existing.hint("merge"), list(FEED_DATE), "left")
        .withColumn("is_new", isnull("undated"))
        .where("is_new OR is_fetched OR undated OR oldest < last_modified")
        .select(
            *FEED_DATE,
            "last_modified",
            "is_fetched",
            "is_new",
            parse_quotes("data").alias("quotes"),
        )
    )
    changes = WideChanges(
        with_sequential_ids(to_upsert.where("is_new"), table.read()),
        to_upsert.where("NOT is_new"),
    )
    if batch or not table.exists() or not to_upsert.isEmpty():
        table.amend(
            to_upsert.select(*FEED_DATE),
            lambda df: changes.applied_to(df).drop("action"),
            batch,
        )
    return changes
