"""Reduce the edges within one task to a forest with the same connected components."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_COMPACTION = 1 << 20


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``num_nodes - 1``, return the smallest node reachable via the undirected ``(src, dst)`` edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def build_star_forest(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return every node in one or more edge batches, and the smallest node reachable from each.

    Memory usage scales with the number of nodes, not edges.
    """
    pending, num_edges = [], 0
    for batch in batches:
        pending.append(batch)
        num_edges += len(batch[0])
        if num_edges > _EDGES_PER_COMPACTION:
            pending, num_edges = [_compact_edges(pending)], 0
    return _compact_edges(pending)


def _compact_edges(
    batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    src, dst = zip(*batches)
    nodes, node_ids = np.unique(np.concatenate([*src, *dst]), return_inverse=True)
    return nodes, nodes[min_reachable_nodes(len(nodes), *np.split(node_ids, 2))]
