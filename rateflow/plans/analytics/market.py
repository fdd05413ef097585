"""Cross-feed market analytics: consensus rates, currency correlations and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    when,
)

from rateflow.functions.change import change_over_threshold, percent_change
from rateflow.functions.dates import date_sequence
from rateflow.operators.components import connected_components
from rateflow.operators.correlation import pairwise_correlation
from rateflow.operators.ordered import OrderedGroups
from rateflow.operators.series import filter_consecutive, series_window
from rateflow.plans.history.current import current_rates_by_day, latest_statements
from rateflow.sources.workspace import materialize

PAIR_DAY_KEYS = ("pair", "date_val")
PESO_PAIR = "USDMXN"

# A rate calendar with at most this many days takes only a few megabytes, so it is broadcast.
_MAX_BROADCAST_DAYS = 100_000


def filter_listed_pairs(history_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the rows whose currency pair appears in ``pairs_df``."""
    return history_df.join(pairs_df, "pair", "left_semi")


def _rate_counts_with_median(history_df: DataFrame) -> DataFrame:
    """Return the feed ``count`` per pair, day and positive rate, with the daily median as ``consensus_rate``."""

    def count_feeds_by_rate(quotes_df: DataFrame) -> DataFrame:
        counts_df = (
            latest_statements(quotes_df)
            .where(col("rate") > 0)
            .groupBy(*PAIR_DAY_KEYS, "rate")
            .count()
        )
        # Sorting by the double value first avoids nearly all of the slow decimal comparisons.
        return counts_df.withColumn("level", col("rate").cast("double"))

    return (
        OrderedGroups.of(
            history_df, PAIR_DAY_KEYS, ["level", "rate"], count_feeds_by_rate
        )
        .median("consensus_rate", "rate")
        .rows()
    )


def compute_consensus(
    history_df: DataFrame, outlier_threshold_pct: int = 1
) -> DataFrame:
    """Compute the exact median, range and outlier count across feeds for each pair and day.

    Each feed contributes only its current rate, and only if that rate is positive.
    """
    is_outlier = (
        change_over_threshold("consensus_rate", "rate", outlier_threshold_pct) > 0
    )
    return (
        _rate_counts_with_median(history_df)
        .groupBy(*PAIR_DAY_KEYS, "consensus_rate")
        .agg(
            F.sum("count").alias("feeds"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.sum(when(is_outlier, col("count")).otherwise(0)).alias("straying_feeds"),
        )
        .select(
            *PAIR_DAY_KEYS,
            "feeds",
            "consensus_rate",
            "min_rate",
            "max_rate",
            "straying_feeds",
        )
    )


def compute_market_rates(history_df: DataFrame) -> DataFrame:
    """Return the consensus rates as a time series with columns ``pair, date_val, rate``."""
    return (
        _rate_counts_with_median(history_df)
        .where(col("rate") == col("consensus_rate"))
        .select(*PAIR_DAY_KEYS, "rate")
    )


def compute_correlations(
    history_df: DataFrame, min_common_days: int = 30, max_change_pct: int = 20
) -> DataFrame:
    """Compute pairwise correlations of daily market rate changes, excluding jumps that would dominate the result."""
    changes_df = (
        filter_consecutive(compute_market_rates(history_df), ["pair"], ["rate"])
        .where(change_over_threshold("prev.rate", "rate", max_change_pct) <= 0)
        .select(*PAIR_DAY_KEYS, percent_change("prev.rate", "rate").alias("change"))
    )
    return (
        pairwise_correlation(changes_df, "pair", "date_val", "change")
        .withColumnsRenamed(
            {"name_a": "pair_a", "name_b": "pair_b", "days": "common_days"}
        )
        .where(col("common_days") >= min_common_days)
    )


def find_currency_blocs(
    correlations_df: DataFrame, pairs_df: DataFrame, min_correlation: float = 0.9
) -> DataFrame:
    """Assign each listed pair to its connected component in the graph of highly correlated pairs."""
    links_df = correlations_df.where(col("correlation") >= min_correlation).select(
        "pair_a", "pair_b"
    )
    self_loops_df = pairs_df.select("pair", "pair")
    edges_df = materialize(
        links_df.union(self_loops_df)
        .toDF("node", "other")
        .withColumn("graph", lit("currencies"))
    )
    is_link = (col("node") != col("other")).alias("is_link")
    endpoints_df = edges_df.select(
        explode(array("node", "other")).alias("node"), is_link
    )
    degrees_df = endpoints_df.groupBy("node").agg(count_if("is_link").alias("links"))
    return (
        connected_components(edges_df)
        .join(degrees_df, "node")
        .select(
            col("node").alias("pair"),
            col("component").alias("group_pair"),
            count("*").over(Window.partitionBy("component")).alias("group_size"),
            "links",
        )
    )


def compute_cross_rates(history_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute the MXN cross rate of every other listed currency from two USD rates of the same feed and day.

    Rows are first filtered to listed pairs and USDMXN, so the pair list bounds the window partition size.
    """
    is_peso = col("pair") == PESO_PAIR
    currencies_df = pairs_df.select("pair", "quote_currency")
    filtered_df = history_df.join(currencies_df, "pair", "left").where(
        is_peso | col("quote_currency").isNotNull()
    )
    rate = col("rate").cast("double")
    peso_rate = col("pesos")
    return (
        current_rates_by_day(filtered_df)
        .where(col("rate") > 0)
        .withColumn(
            "pesos",
            F.max(when(is_peso, rate)).over(Window.partitionBy("feed_id", "date_val")),
        )
        .where(~is_peso & peso_rate.isNotNull())
        .join(currencies_df, "pair")
        .select(
            "feed_id",
            "date_val",
            "pair",
            "quote_currency",
            (peso_rate / rate).alias("mxn_per_unit"),
            (rate / peso_rate).alias("units_per_mxn"),
        )
    )


def convert_to_pesos(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Convert each event's USD ``value`` to MXN at the latest market rate before the event date.

    Adds ``rate_date, rate, mxn_value``. The as-of join is implemented as an equi-join: each rate is exploded
    over its effective date range, and event dates past the end of that calendar are clamped to its last day.
    """
    rates_df = materialize(
        compute_market_rates(history_df.where(col("pair") == PESO_PAIR))
    )
    valid_from = date_add("date_val", 1)
    last_day, span_days = rates_df.agg(
        F.max(valid_from), datediff(F.max("date_val"), F.min("date_val"))
    ).first()
    calendar_df = rates_df.withColumn(
        "last_use", coalesce(lead("date_val").over(series_window(["pair"])), valid_from)
    ).select(
        explode(date_sequence(valid_from, "last_use")).alias("day"),
        col("date_val").alias("rate_date"),
        "rate",
    )
    if (span_days or 0) <= _MAX_BROADCAST_DAYS:
        calendar_df = broadcast(calendar_df)
    event_date = col("ts").cast("date")
    return (
        events_df.withColumn(
            "day", when(event_date > lit(last_day), lit(last_day)).otherwise(event_date)
        )
        .join(calendar_df, "day", "left")
        .select(
            *events_df.columns,
            "rate_date",
            "rate",
            (col("value") * col("rate")).alias("mxn_value"),
        )
    )
