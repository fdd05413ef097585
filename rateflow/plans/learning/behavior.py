"""Cluster currencies by the frequency and magnitude of their rate changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from rateflow.functions.change import change_over_threshold
from rateflow.operators.clustering import with_clusters
from rateflow.operators.series import filter_consecutive
from rateflow.plans.history.current import SERIES

MOVING_PERCENT = Decimal("0.25")
JUMP_PERCENT = 1


def compute_movement_shares(daily_rates: DataFrame, min_changes: int = 30) -> DataFrame:
    """Compute each pair's share of daily changes that are zero or exceed each threshold, across all feeds."""
    conditions = {
        "flat_share": col("prev.rate") == col("rate"),
        "moving_share": change_over_threshold("prev.rate", "rate", MOVING_PERCENT) > 0,
        "jump_share": change_over_threshold("prev.rate", "rate", JUMP_PERCENT) > 0,
    }
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    )
    return (
        filter_consecutive(daily_rates, SERIES, ["rate"])
        .groupBy("pair")
        .agg(count("*").alias("changes"), *shares)
        .where(col("changes") >= min_changes)
    )


def cluster_pairs_by_behavior(
    daily_rates: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return each listed pair's movement shares and ``cluster``, numbered from 0 (pegged) to the most volatile."""
    return with_clusters(
        compute_movement_shares(daily_rates),
        "pair",
        ["moving_share", "jump_share", "flat_share"],
        num_clusters,
    )
