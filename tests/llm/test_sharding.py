import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rateflow.llm import queries
from rateflow.llm.sharding import Leaf, ShardTree, assign_shards, write_shards
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows

TREE = ShardTree.regular(regions=3, racks_per_region=2, shards_per_rack=2)
KEY_COUNT = 40_000


def collect_placements(spark, *trees):
    return (
        spark.range(KEY_COUNT)
        .select(*(tree.place(col("id")) for tree in trees))
        .collect()
    )


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return slots


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        (
            Leaf(0, 0, 0, 4),
            Leaf(0, 0, 1, 1),
            Leaf(0, 1, 2, 2),
            Leaf(1, 0, 3, 3),
            Leaf(2, 0, 4, 0),
        )
    )
    fractions = {
        placement: count / KEY_COUNT
        for (placement,), count in to_multiset(collect_placements(spark, tree)).items()
    }
    assert fractions == pytest.approx(
        {leaf[:3]: leaf.weight / 10 for leaf in tree.leaves[:4]}, abs=0.01
    )


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    rows = collect_placements(spark, TREE, TREE.grown(), TREE.grown().grown())
    for step, new_shard in enumerate((12, 13)):
        moves = Counter(
            row[step + 1].shard for row in rows if row[step] != row[step + 1]
        )
        assert moves == {
            new_shard: pytest.approx(KEY_COUNT / (new_shard + 1), rel=0.07)
        }


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    reweighted_tree = ShardTree((Leaf(0, 0, 0, 3), *TREE.leaves[1:]))
    moves = [
        (before, after)
        for before, after in collect_placements(spark, TREE, reweighted_tree)
        if before != after
    ]
    assert moves
    assert all(
        next(new for old, new in zip(before, after) if old != new) == 0
        for before, after in moves
    )


def test_edge_case_rows_preserve_columns_and_get_contiguous_slots_in_sort_order(
    spark, target
):
    rows = (
        make_edge_case_rows()
        + [(9, "hot")] * 60
        + [(doc_id, str(-doc_id)) for doc_id in range(100, 200)]
    )
    sharded_df = assign_shards(documents(spark, rows), TREE, order=[-col("doc_id")])
    result = sorted(
        sharded_df.collect(),
        key=lambda row: (row.doc_id is not None, -(row.doc_id or 0), row.slot),
    )
    assert to_multiset(
        (row.doc_id, row.text, row.rank, row["dotted.name"]) for row in result
    ) == to_multiset((*row, "extra", "extra") for row in rows)
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard(result).values()
    )
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {doc_id for doc_id, _ in rows}
    )
    write_shards(sharded_df, target)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in Path(target).glob("region=*/rack=*/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(rows)
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), TREE).count() == 0


@pytest.mark.parametrize(
    "leaves", [(), (Leaf(0, 0, 0, -1),), (Leaf(0, 0, 0), Leaf(1, 0, 0))]
)
def test_invalid_tree_raises(leaves):
    with pytest.raises(ValueError):
        ShardTree(leaves)


def test_shard_assignment_query_populates_24_shards(spark, sample):
    result = queries.shard_assignment(spark, sample).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, sample, "documents").collect()
    }
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (i, len(text) + 8, zlib.crc32(text)) for i, text in texts.items()
    )
    slots = slots_by_shard(result)
    assert sorted(slots) == list(range(24))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {24}
