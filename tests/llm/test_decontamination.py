import math
import random
import re

import duckdb
import pytest

from rateflow.llm import frames, queries
from rateflow.llm.decontamination import Decontaminator
from rateflow.llm.sql import BENCHMARK_OVERLAP
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import assert_tables_equal

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_report(rows, items, window_size=10, shingle_size=5, min_match_ratio=1.0):
    """Compute the expected report by brute force, checking every benchmark window at every document offset."""

    def is_fuzzy_match(window, candidate):
        width = min(shingle_size, len(window))
        matches = [
            window[i : i + width] == candidate[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return sum(matches) >= math.ceil(min_match_ratio * len(matches))

    tokenized = [
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ]
    windows = [
        (item_id, tokens[i : i + window_size])
        for item_id, tokens in tokenized
        for i in range(max(len(tokens) - window_size + 1, 1))
    ]
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                if candidate == window or (
                    min_match_ratio < 1 and is_fuzzy_match(window, candidate)
                ):
                    matched_positions |= set(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), *sorted(
            matched_item_ids - {None}
        )


def report(decontaminator, docs):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_hit, *row["items"])
        for row in decontaminator.report(docs).collect()
    )


@pytest.mark.parametrize("max_broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_edge_cases_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    question = "which of the 12 ships was first to sail round the stormy cape".split()
    items = [
        (10, " ".join(question)),
        (10, " ".join(question)),
        (9, " ".join(question[2:])),
        (None, "two words"),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (4, "É la"),
        (5, " ".join(generate_text(4, 20_000).split()[-11:])),
    ]
    rows = [
        *make_edge_case_rows(20_000),
        *[
            (20, "So: " + ",_".join(question).upper()),
            (21, " ".join(question[:9])),
            (22, " ".join(question[3:])),
        ],
        *[
            (23, " ".join(question[5:] + question[:5])),
            (24, "é la"),
            (25, "É LA one, one"),
            (25, "É LA one, one"),
        ],
    ]
    docs = documents(spark, rows)
    expected = list(reference_report(rows, items))
    decontaminator = Decontaminator(documents(spark, items, ITEMS_SCHEMA))
    assert report(decontaminator, docs) == to_multiset(expected)
    assert {doc_id for doc_id, _, n_hit, *_ in expected if n_hit} == {
        3,
        4,
        8,
        20,
        22,
        25,
    }
    clean_df = decontaminator.drop_contaminated(docs)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row, result in zip(rows, expected) if not result[2]
    )


@pytest.mark.parametrize("share", [1.0, 0.6])
def test_prefix_filter_has_no_false_negatives_when_all_shingles_are_frequent(
    spark, share
):
    rng = random.Random(0)
    rows, items = (
        [
            (i, " ".join(rng.choices("abc", k=rng.randint(4, max_words))))
            for i in range(20)
        ]
        for max_words in (90, 9)
    )
    decontaminator = Decontaminator(documents(spark, items, ITEMS_SCHEMA), 6, 2, share)
    assert report(decontaminator, documents(spark, rows)) == to_multiset(
        reference_report(rows, items, 6, 2, share)
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "an item")]), ([(1, "a text")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    decontaminator = Decontaminator(documents(spark, items, ITEMS_SCHEMA))
    assert report(decontaminator, documents(spark, rows)) == to_multiset(
        reference_report(rows, items)
    )


def test_benchmark_overlap_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.sql(BENCHMARK_OVERLAP).to_arrow_table()
    assert_tables_equal(queries.benchmark_overlap(spark, sample), expected)
    assert any(expected["contaminated"].to_pylist())
