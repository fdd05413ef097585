from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from rateflow.llm.prefix_hashes import (
    longest_common_extensions,
    compare_texts,
    fingerprint,
    make_prefix_hasher,
)
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows
from tests.support import make_dataframe

TEXTS = st.lists(
    st.sampled_from(["a", "b", "\0", "\U0010ffff" * 700, "ab" * 500]), max_size=8
).map("".join)


def reference_similarity(left, right):
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1.0
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS, TEXTS, st.data())
def test_prefix_hashes_match_direct_string_comparison(left, right, data):
    hasher = make_prefix_hasher()
    left_hashes = hasher(left)
    right_hashes = hasher(right)
    i, j = (data.draw(st.integers(0, len(text))) for text in (left, right))
    length = data.draw(st.integers(0, min(len(left) - i, len(right) - j)))
    assert left_hashes.spans_equal(i, right_hashes, j, length) == (
        left[i:][:length] == right[j:][:length]
    )
    assert left_hashes.common_extension(i, right_hashes, j) == len(
        commonprefix([left[i:], right[j:]])
    )
    assert left_hashes.likeness(right_hashes) == reference_similarity(left, right)
    assert (left_hashes.fingerprint() == right_hashes.fingerprint()) == (left == right)


def test_compares_full_text_of_edge_case_rows(spark):
    rows = [
        (i, text, (text or "")[:-40] + "!" + (text or "")[-30:])
        for i, text in make_edge_case_rows()
    ] + [(9, "", None)]
    docs = documents(spark, rows, "doc_id long, text string, edited string")
    result = compare_texts(
        docs.withColumn("alone", fingerprint()), "text", "edited"
    ).collect()
    assert to_multiset(
        (row.doc_id, row.near_edited, row.key) for row in result
    ) == to_multiset(
        (i, reference_similarity(text or "", edited or ""), "extra")
        for i, text, edited in rows
    )
    assert all(row.fingerprint == row.alone for row in result)
    assert len({row.fingerprint for row in result}) == len(
        {text or "" for _, text, _ in rows}
    )


def test_computes_longest_common_extensions_from_referenced_documents(spark):
    docs = documents(
        spark, [(1, "a🙂banana"), (2, "bandana"), (3, None), (None, "ban")]
    )
    expected = [
        (1, 2, 2, 0, 3),
        (1, 3, 1, 5, 3),
        (1, 0, 3, 0, 0),
        (1, 9, 2, 0, None),
        (2, None, 2, 0, None),
    ]
    probes = [row[:4] for row in expected * 2] + [(None, 0, 1, 0), (1, 0, 99, 0)]
    probes_df = make_dataframe(
        spark, "doc_id long, start long, other_id long, other_start long", probes
    )
    assert to_multiset(longest_common_extensions(docs, probes_df)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert compare_texts(documents(spark, []), "text").count() == 0
