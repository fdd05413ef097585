"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from rateflow.llm.frames import settle
from rateflow.operators.skew import skew_aware_lookup


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given ``node, other`` edges, return ``node, root`` for every node except each component's minimum (its root).

    Every step is an aggregation or a join, so no task has to hold all neighbours of a node. The number of
    iterations is logarithmic in the length of the longest path.
    """
    endpoints = greatest("node", "other").alias("high"), least("node", "other").alias(
        "low"
    )
    edges = settle(
        input_edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = (
        struct(F.col(col).alias("node"), lit(col == "high").alias("is_high"))
        for col in ("high", "low")
    )
    by_node = edges.select(inline(array(*endpoints))).groupBy("node")
    return (
        by_node.agg((F.max("is_high") & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
