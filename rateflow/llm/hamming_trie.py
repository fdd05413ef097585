"""Hamming distance self-join of 64-bit keys using a binary trie.

The trie is traversed in pairs of nodes. Each level at which their bits differ adds one to the distance, and a pair
is pruned as soon as it exceeds the distance budget. Keys within distance k differ by at most k // 2 bits in one of
their halves, so the traversal runs twice, once with each half as the high bits, using that smaller budget for the
upper 32 levels. Each node then has about as many candidate pairs as its depth.

Spark traverses the upper levels as a DataFrame of node pairs. Once both subtries of a pair are small enough, a task
receives their keys and finishes the traversal locally. Skewed branches are expanded further in Spark first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    when,
)

from rateflow.llm.frames import settle
from rateflow.operators.forest import build_star_forest
from rateflow.session import task_count

_BITS, _HALF = 64, 32
_LEVELS_PER_JOIN = 4
_MAX_FRONTIER = 1 << 16


def find_hamming_edges(
    keys: DataFrame, max_distance: int, subtrie_keys: int = 1 << 16
) -> DataFrame:
    """Return ``node, other`` edges with the same connected components as all ``key`` pairs within ``max_distance``.

    Keys must be distinct. Each task reduces its pairs to a spanning forest, so there are about as many edges as
    connected keys. No task holds more than twice ``subtrie_keys`` keys at a time; the components don't depend on it.
    """
    spark, key = keys.sparkSession, col("key")
    tries = keys.select(posexplode(array(key, _swap_halves(key))).alias("trie", "key"))
    root = lit(0).cast("long")
    frontier = spark.range(2, numPartitions=1).select(
        col("id").cast("int").alias("trie"),
        root.alias("left"),
        root.alias("right"),
        lit(0).alias("errors"),
    )
    subtrie_pair_dfs = []
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        members = tries.withColumn("node", shiftrightunsigned(key, _BITS - depth))
        pairs = settle(
            _expand_child_pairs(
                frontier,
                members.groupBy("trie", "node").count(),
                _distance_budget(depth, max_distance),
            )
        )
        fits_in_task = greatest("left_size", "right_size") <= subtrie_keys
        subtrie_pair_dfs.append(
            _join_member_keys(pairs.where(fits_in_task), members).withColumn(
                "depth", lit(depth)
            )
        )
        frontier = pairs.where(~fits_in_task)
        if frontier.isEmpty():
            break

    def traverse_subtries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, depth, prefix_distance, left, right in zip(*batch.columns):
                left = left.values.to_numpy().view(np.uint64)
                right = right.values.to_numpy().view(np.uint64)
                nodes, roots = build_star_forest(
                    iter_close_pairs(
                        left,
                        right,
                        depth.as_py(),
                        prefix_distance.as_py(),
                        max_distance,
                    )
                )
                columns = [
                    np.full(len(nodes), trie.as_py() == 1),
                    nodes.astype(np.int64),
                    roots.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["swapped", "node", "other"])

    subtrie_pairs = reduce(DataFrame.unionByName, subtrie_pair_dfs).repartition(
        task_count(spark), "trie", "left", "right"
    )
    edges = subtrie_pairs.select(
        "trie", "depth", "errors", "left_keys", "right_keys"
    ).mapInArrow(traverse_subtries, "swapped boolean, node long, other long")
    endpoints = (
        when(edges["swapped"], _swap_halves(endpoint)).otherwise(endpoint)
        for endpoint in (edges["node"], edges["other"])
    )
    return edges.select(*endpoints).toDF("node", "other")


def _swap_halves(key: Column) -> Column:
    return shiftleft(key, _HALF).bitwiseOR(shiftrightunsigned(key, _HALF))


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF else max_distance


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Expand pairs into pairs of child ``nodes`` within the distance budget, emitting each unordered pair once."""
    pairs = pairs.select(
        "trie",
        col("left").alias("left_parent"),
        col("right").alias("right_parent"),
        "errors",
    )
    for side in ("left", "right"):
        parent = shiftrightunsigned("node", _LEVELS_PER_JOIN).alias(f"{side}_parent")
        children = nodes.select(
            "trie", parent, col("node").alias(side), col("count").alias(f"{side}_size")
        )
        pairs = pairs.join(children, ["trie", f"{side}_parent"])
    left, right = col("left"), col("right")
    prefix_distance = col("errors") + bit_count(
        left.bitwiseXOR(right).bitwiseAND((1 << _LEVELS_PER_JOIN) - 1)
    )
    return pairs.where(
        (prefix_distance <= budget) & ((col("errors") > 0) | (left <= right))
    ).select(
        "trie",
        "left",
        "right",
        "left_size",
        "right_size",
        prefix_distance.alias("errors"),
    )


def _join_member_keys(pairs: DataFrame, members: DataFrame) -> DataFrame:
    paired_nodes = pairs.select("trie", explode(array("left", "right")).alias("node"))
    subtries = (
        members.join(paired_nodes, ["trie", "node"], "left_semi")
        .groupBy("trie", "node")
        .agg(sort_array(collect_list("key")))
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            subtries.toDF("trie", side, f"{side}_keys").hint("merge"), ["trie", side]
        )
    return pairs


def iter_close_pairs(
    left_keys: np.ndarray,
    right_keys: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two subtries at ``depth``, given as sorted keys, and yield batches of key pairs within ``max_distance``.

    Each node is a range of the sorted keys. The frontier has one column per pair: both ranges and the prefix distance.
    """
    is_same_node = left_keys[0] == right_keys[0]
    keys = left_keys if is_same_node else np.concatenate((left_keys, right_keys))
    zero_prefix_counts: dict[int, np.ndarray] = {}
    stack = [
        (
            depth,
            np.array(
                [
                    [0],
                    [len(left_keys)],
                    [len(keys) - len(right_keys)],
                    [len(keys)],
                    [prefix_distance],
                ],
                np.int32,
            ),
        )
    ]
    while stack:
        depth, frontier = stack.pop()
        # When both nodes hold a single key there is no further branching, so compare the keys directly.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        left_leaves = keys[frontier[0].compress(is_leaf_pair)]
        right_leaves = keys[frontier[2].compress(is_leaf_pair)]
        is_close = (np.bitwise_count(left_leaves ^ right_leaves) <= max_distance) & (
            left_leaves != right_leaves
        )
        yield left_leaves[is_close], right_leaves[is_close]
        if is_leaf_pair.all():
            continue
        if depth not in zero_prefix_counts:
            is_zero = (keys >> (_BITS - 1 - depth)) & 1 == 0
            zero_prefix_counts[depth] = np.concatenate(
                ([0], is_zero.cumsum()), dtype=np.int32
            )
        child_pairs = _expand_frontier(
            frontier.compress(~is_leaf_pair, axis=1),
            zero_prefix_counts[depth],
            _distance_budget(depth + 1, max_distance),
        )
        stack += [
            (depth + 1, child_pairs[:, i : i + _MAX_FRONTIER])
            for i in range(0, child_pairs.shape[1], _MAX_FRONTIER)
        ]


def _expand_frontier(
    frontier: np.ndarray, zero_prefix_counts: np.ndarray, budget: int
) -> np.ndarray:
    def split_range(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = start + zero_prefix_counts[stop] - zero_prefix_counts[start]
        return [(start, split_index), (split_index, stop)]

    left_children = split_range(*frontier[:2])
    right_children = split_range(*frontier[2:4])
    distances = frontier[4]
    valid_pairs = []
    for left_bit, right_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
        pairs = np.array(
            (
                *left_children[left_bit],
                *right_children[right_bit],
                distances + (left_bit ^ right_bit),
            )
        )
        is_valid = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)
        if left_bit > right_bit:
            # At distance 0 both nodes are the same, so the (1, 0) pair duplicates the (0, 1) pair.
            is_valid &= distances > 0
        valid_pairs.append(pairs.compress(is_valid, axis=1))
    return np.concatenate(valid_pairs, axis=1)
