import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import to_multiset, make_edge_case_rows, generate_text
from tests.support import arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, position string, key string"
)


def run(spark, base_dir, documents, labels, benchmark):
    """Run the pipeline on the given inputs and return the output rows of each stage."""
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", "doc_id long, quality int", labels),
        ("benchmark", "item_id long, text string", benchmark),
    ):
        pq.write_table(arrow_table(schema, rows), base_dir / f"{name}.parquet")
    corpus_pipeline.run(spark, str(base_dir), str(base_dir / "out"))
    return [
        pq.read_table(base_dir / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def ids(rows):
    return to_multiset([row["doc_id"]] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(i, generate_text(i, 150)) for i in range(100, 220)]
    # Synthetic, deliberately corrupted texts.
    corrupted = [
        (i, generate_text(i, 80).replace(" ", "$$$ ")) for i in range(300, 360)
    ]
    item = generate_text(400, 14)
    duplicates = [(401, clean[0][1]), (402, clean[1][1].replace(" k", "\nK")), clean[2]]
    injected = [*duplicates, (403, f"{generate_text(403, 150)} {item}")]
    texts = [*clean, *corrupted, *injected, *make_edge_case_rows(3000)]
    documents = [
        (i, text, ("a", "b", "c", None)[len(text or "") % 4], "extra", None)
        for i, text in texts
    ]
    labels = (
        [(i, 1) for i, _ in clean[20:]]
        + [(i, 0) for i, _ in corrupted[20:]]
        + [(None, None)]
    )
    filtered, deduped, decontaminated, mixed, sharded = run(
        spark, tmp_path, documents, labels, [(1, item), (None, None)]
    )

    clean_ids = to_multiset([i] for i, _ in clean)
    assert ids(filtered) >= clean_ids + to_multiset([i] for i, _ in injected)
    assert not ids(filtered) & to_multiset([i] for i, _ in corrupted)
    assert {
        key: n for key, n in ids(deduped).items() if key[0] in range(100, 500)
    } == clean_ids + to_multiset([[403]])
    assert ids(deduped) - ids(decontaminated) == to_multiset([[403]])
    assert ids(mixed).keys() <= ids(decontaminated).keys() and 2 in ids(mixed).values()
    word_counts = [
        sum(len((row["text"] or "").split()) for row in rows)
        for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.06)
    assert all(
        list(rows[0]) == list(filtered[0]) and rows[0]["position"] == "extra"
        for rows in (deduped, decontaminated, mixed)
    )
    shard_by_id = {row["doc_id"]: row["shard"] for row in sharded}
    actual_order = sorted(sharded, key=lambda row: (row["shard"], row["slot"]))
    expected_order = sorted(mixed, key=lambda row: shard_by_id[row["doc_id"]])
    assert [row["text"] for row in actual_order] == [
        row["text"] for row in expected_order
    ]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []) == [[]] * 5
