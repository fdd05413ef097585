import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateflow.llm import queries
from rateflow.llm.chunks import CHUNK_BYTES
from rateflow.llm.repeats import remove_repeated_passages
from rateflow.llm.suffix_array import SuffixShard, build_lcp_array, build_suffix_array
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text


def reference_removals(rows, min_length):
    """Yield the expected ``doc_id, spans, kept`` rows by brute-force counting of every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_removals(result_df):
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 11]), min_size=1
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


def test_merge_marks_repeats_in_both_shards_without_crossing_passage_boundaries():
    earlier = SuffixShard([b"xxabcdey", b"zzzw"], [1, 1], 4)
    later = SuffixShard([b"qabcde", b"eyzz"], [1, 1], 4)
    later.merge(2, earlier)
    assert np.array(earlier.repeated_spans()).T.tolist() == [[0, 2, 7]]
    assert np.array(later.repeated_spans()).T.tolist() == [[0, 1, 6]]


def test_edge_case_rows_and_min_length_boundaries_match_brute_force(spark):
    ascii_text = generate_text(20, 60_000).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[-200:]
    too_short = ascii_text[-500:-301]
    split_passage = ascii_text[-900:-600]
    rows = [
        *make_edge_case_rows(),
        *[
            (10, f"<{at_threshold}>"),
            (11, f"[{at_threshold}]"),
            (12, f"<{too_short}>"),
            (13, f"[{too_short}]"),
        ],
        *[(14, split_passage[:150]), (15, split_passage[150:]), (16, split_passage)],
        *[(17, "b" * 200), (18, "c" * 201), (19, "de " * 2000)],
        *[
            (20, ascii_text[: 2 * CHUNK_BYTES]),
            (21, ascii_text[CHUNK_BYTES - 100 : CHUNK_BYTES + 100]),
        ],
        *[(22, "é" + at_threshold[::-1]), (23, "ĩ" + at_threshold[::-1])],
    ]
    docs_df = documents(spark, rows)
    expected = list(reference_removals(rows, 200))
    result_df = remove_repeated_passages(docs_df)
    assert collect_removals(result_df) == to_multiset(expected)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    spans_by_doc = {doc_id: spans for doc_id, spans, _ in expected}
    assert [spans_by_doc[i] for i in (10, 12, 16, 17, 18, 22)] == [
        ((1, 201),),
        (),
        (),
        (),
        ((0, 201),),
        ((1, 202),),
    ]


def test_small_shards_with_line_repeated_in_every_document_match_brute_force(spark):
    line = generate_text(0, 5)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 70 + 1, 9)} {line} {generate_text(doc_id % 90 + 200, 9)}",
        )
        for doc_id in range(120)
    ]
    assert collect_removals(
        remove_repeated_passages(documents(spark, rows), 40, shard_bytes=150)
    ) == to_multiset(reference_removals(rows, 40))


def test_empty_input_returns_no_rows_and_invalid_min_length_raises(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_length=0)


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, f"{data_dir}/sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert to_multiset(
        queries.repeated_passages(spark, f"{data_dir}/sf0.001")
    ) == to_multiset(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in reference_removals(rows, 200)
    )
