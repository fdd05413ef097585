"""Staging model and conversions between wide format (one column per pair) and long format (one row per pair)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    to_json,
)

from rateflow.functions.change import RATE_TYPE
from rateflow.sources.schemas import DECLARED_PAIRS


def stage(wide: DataFrame) -> DataFrame:
    """Select only the wide table's declared columns, so new source columns don't leak into downstream models."""
    return wide.selectExpr(
        "id",
        "feed_id",
        "date_val",
        *(pair.lower() for pair in DECLARED_PAIRS),
        "updated_at",
    )


def get_rate_pairs(wide: DataFrame) -> list[str]:
    """Return the currency pairs that have a rate column in the wide table."""
    return [name.upper() for name in wide.columns if re.fullmatch("usd[a-z]{3}", name)]


def pair_is_in(pairs: Sequence[str] = DECLARED_PAIRS) -> Column:
    """Return a predicate that checks whether a long-format row's ``pair`` is in ``pairs``."""
    return expr(f"pair IN ({', '.join(repr(pair) for pair in pairs)})")


def with_known_pair_flag(df: DataFrame, currency_pairs: DataFrame) -> DataFrame:
    """Add a ``known`` flag indicating whether the row's pair exists in ``currency_pairs``."""
    known_pairs = currency_pairs.select("pair", lit(True).alias("known"))
    return df.join(known_pairs, "pair", "left").select(
        *df.columns, isnotnull("known").alias("known")
    )


def non_null_rates(pairs: Sequence[str]) -> Column:
    """Return a wide row's non-null rates as an array of ``struct<pair, rate>``."""
    # Use one SQL expression per array: building 170 columns from Column objects takes seconds.
    names = expr(f"array({', '.join(repr(pair) for pair in pairs)})")
    rates = expr(f"array({', '.join(pair.lower() for pair in pairs)})")
    return F.filter(
        arrays_zip(names.alias("pair"), rates.alias("rate")),
        lambda entry: entry["rate"].isNotNull(),
    )


def rate_columns(rate_map: Column, pairs: Sequence[str]) -> Column:
    """Expand a pair-to-rate map into one column per pair, with null for missing keys.

    The JSON round trip processes each key once, whereas key lookups would scan the map once per column.
    """
    schema = ", ".join(f"{pair} {RATE_TYPE}" for pair in pairs)
    return inline(array(from_json(to_json(rate_map), schema))).alias(
        *(pair.lower() for pair in pairs)
    )


def to_long(wide: DataFrame, pairs: Sequence[str] = DECLARED_PAIRS) -> DataFrame:
    """Unpivot to one row per non-null rate. The wide table is sparse, so nulls are dropped before exploding."""
    return wide.select(
        "id", "feed_id", "date_val", inline(non_null_rates(pairs)), "updated_at"
    )


def to_wide(rates: DataFrame, pairs: Sequence[str] = DECLARED_PAIRS) -> DataFrame:
    """Pivot from one row per feed, pair and date to one row per feed and date, with a column for each pair."""
    rate_map = map_from_entries(collect_list(struct("pair", "rate")))
    return (
        rates.where(pair_is_in(pairs))
        .groupBy("feed_id", "date_val")
        .agg(rate_map.alias("quotes"), F.max("updated_at").alias("updated_at"))
        .select("feed_id", "date_val", rate_columns(col("quotes"), pairs), "updated_at")
    )
