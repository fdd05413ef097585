"""Assign documents to shards using a weighted hierarchy of regions, racks and shards.

Placement uses weighted rendezvous hashing at each level, as in CRUSH (Weil et al., 2006). Each child's score is an
exponential variate derived from a hash of the document key and the child's name, divided by the child's weight.
The lowest score wins, so selection probability is proportional to weight. Scores are independent of siblings, so
reweighting only moves documents into or out of subtrees whose weight changed. Uses only built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from rateflow.functions.columns import ColumnOrName, as_column, let
from rateflow.llm.frames import typed_lit, pack_rows, unpack_rows
from rateflow.llm.ordering import with_row_numbers

_TREE_LEVELS = ("region", "rack", "shard")
_SHARDS_SCHEMA = "array<struct<name int, weight double>>"
_RACKS_SCHEMA = f"array<struct<name int, weight double, children {_SHARDS_SCHEMA}>>"
_REGIONS_SCHEMA = f"array<struct<name int, weight double, children {_RACKS_SCHEMA}>>"


class Leaf(NamedTuple):
    """A shard's location in the tree and its weight relative to the other shards."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. The weight of a rack or region is the sum of its shard weights."""

    leaves: tuple[Leaf, ...]

    def __post_init__(self) -> None:
        weights = [leaf.weight for leaf in self.leaves]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive."
            )
        if len({leaf.shard for leaf in self.leaves}) < len(self.leaves):
            raise ValueError("Each shard can stand in only one place.")

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        shards = range(regions * racks_per_region * shards_per_rack)
        return cls(
            tuple(
                Leaf(*divmod(shard // shards_per_rack, racks_per_region), shard)
                for shard in shards
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a tree with an extra shard in a new region, so that documents move only to the new shard.

        Adding it to an existing rack would raise that rack's weight and also move documents to its other shards.
        """
        region, shard = (
            max(getattr(leaf, level) for leaf in self.leaves) + 1
            for level in ("region", "shard")
        )
        return ShardTree((*self.leaves, Leaf(region, 0, shard, weight)))

    def place(self, key: Column, seed: int = 0) -> Column:
        """Return the ``region, rack, shard`` struct for a key. Costs one hash per child of each node on its path."""

        def descend(children: Column, path: tuple[Column, ...]) -> Column:
            def score_child(child: Column) -> Column:
                hash_value = xxhash64(lit(seed), key, *path, child["name"])
                return (
                    -log((shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52)
                    / child["weight"]
                )

            def visit_child(selected: Column) -> Column:
                child_path = (*path, selected["name"])
                if len(child_path) < len(_TREE_LEVELS):
                    return descend(selected["children"], child_path)
                return struct(
                    *(
                        name.alias(level)
                        for name, level in zip(child_path, _TREE_LEVELS)
                    )
                )

            scores = transform(
                children,
                lambda child, index: struct(score_child(child), index.alias("index")),
            )
            return let(children[array_min(scores)["index"]], visit_child)

        return descend(
            typed_lit(
                _build_tree_nodes(
                    sorted(leaf for leaf in self.leaves if leaf.weight), _TREE_LEVELS
                ),
                _REGIONS_SCHEMA,
            ),
            (),
        )


def _build_tree_nodes(leaves: Sequence[Leaf], levels: Sequence[str]) -> list[dict]:
    if not levels:
        return []
    subtrees = {
        name: list(group) for name, group in groupby(leaves, attrgetter(levels[0]))
    }
    return [
        {
            "name": name,
            "weight": math.fsum(leaf.weight for leaf in group),
            "children": _build_tree_nodes(group, levels[1:]),
        }
        for name, group in subtrees.items()
    ]


def assign_shards(
    docs: DataFrame, tree: ShardTree, order: Sequence[ColumnOrName] = (), seed: int = 0
) -> DataFrame:
    """Add ``region, rack, shard``, keyed on ``doc_id`` only, and ``slot``, the 0-based row number within the shard.

    Slots are ordered by ``order`` and then ``doc_id``, nulls first; ties get consecutive slots. Rows with the same
    id, including null, go to the same shard but get distinct slots. Text is not inspected. All input columns pass
    through, except those overwritten by the four added columns. Empty input returns no rows.
    """
    sort_key = struct(
        *(
            as_column(column).alias(f"by_{i}")
            for i, column in enumerate([*order, "doc_id"])
        )
    )
    assigned_df = pack_rows(
        docs, rank=sort_key, place=tree.place(col("doc_id").cast("long"), seed)
    )
    numbered_df = with_row_numbers(
        assigned_df.select("row", "rank", "place.*"), ["shard"], ["rank"], "slot"
    )
    return unpack_rows(numbered_df, *_TREE_LEVELS, "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by ``region, rack, shard``, each file sorted by slot."""
    sharded_df.sortWithinPartitions(*_TREE_LEVELS, "slot").write.partitionBy(
        *_TREE_LEVELS
    ).parquet(path)
