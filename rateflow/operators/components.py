"""Connected components of many small graphs, each of which may have any number of edges.

Uses the filtering method (Lattanzi, Moseley, Suri and Vassilvitskii, 2011): each task reduces its partition of
the edges to a spanning forest, and a second pass merges the forests of each graph. Two passes are enough
regardless of graph diameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit, pmod, xxhash64

from rateflow.operators.forest import min_reachable_nodes

# Number of hash buckets for each graph's edges. It also bounds the rows per node in the second pass.
_EDGE_BUCKETS = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Map ``graph, node, other`` edges to ``graph, node, component``, the smallest node reachable from each node.

    A task keeps the nodes of one graph in memory at a time, so they must come from a bounded set such as
    calendar days or currencies. Use a self-loop to include an isolated node.
    """
    edges = edges.select("graph", "node", "other").distinct()
    forests = _sparsify_edges(
        edges.repartition("graph", pmod(xxhash64("node", "other"), lit(_EDGE_BUCKETS)))
    )
    return _sparsify_edges(forests.repartition("graph")).withColumnRenamed(
        "other", "component"
    )


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce each partition to one edge per node, pointing to the smallest node reachable in that partition."""

    def to_star_forest(table: pa.Table) -> pa.Table:
        endpoints = pa.concat_tables(
            [table.select([0, i]).rename_columns(["graph", "node"]) for i in (1, 2)]
        )
        graphs, nodes = (
            pc.rank(column, tiebreaker="dense").to_numpy()
            for column in endpoints.columns
        )
        _, first_idx, node_ids = np.unique(
            graphs * (len(endpoints) + 1) + nodes,
            return_index=True,
            return_inverse=True,
        )
        roots = first_idx[min_reachable_nodes(len(first_idx), *np.split(node_ids, 2))]
        return pa.table(
            [*endpoints.take(first_idx).columns, endpoints["node"].take(roots)],
            schema=table.schema,
        )

    def sparsify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            forest = to_star_forest(pa.Table.from_batches([*pending, batch]))
            # Carry over the last graph, since its edges may continue in the next batch.
            ranks = pc.rank(forest["graph"], tiebreaker="dense").to_numpy()
            last_graph_start = int(np.searchsorted(ranks, ranks[-1]))
            yield from forest.slice(0, last_graph_start).to_batches()
            pending = forest.slice(last_graph_start).to_batches()
        yield from pending

    return edges.sortWithinPartitions(asc_nulls_last("graph")).mapInArrow(
        sparsify_partition, edges.schema
    )
