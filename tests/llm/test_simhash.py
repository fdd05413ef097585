import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rateflow.llm import queries
from rateflow.llm.components import find_component_roots
from rateflow.llm.hamming_trie import iter_close_pairs, find_hamming_edges
from rateflow.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import make_dataframe


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(keys, max_distance=3):
    """Map each key to its connected component by comparing the Hamming distance of all pairs."""
    groups = {key: {key} for key in keys}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_groups(key for _, key in fingerprints)
    member_ids = {
        key: [i for i, doc_key in fingerprints if doc_key in group and i is not None]
        for key, group in groups.items()
    }
    return [
        (doc_id, f"{key:016x}", min(member_ids[key], default=None))
        for doc_id, key in fingerprints
    ]


def make_clustered_keys():
    """Generate random keys, chains with steps on either side of the distance threshold, and one dense cluster."""
    rng = random.Random(0)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(700):
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(
        {
            *keys,
            *(
                keys[5] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
                for _ in range(300)
            ),
        }
    )


def signed(key):
    return key - (key >> 63 << 64)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_trie_search_finds_pairs_within_mismatch_budget_once_and_respects_max_distance(
    max_distance,
):
    keys = make_clustered_keys()
    trie = np.array(keys, np.uint64)
    actual = [
        sorted(pair)
        for batch in iter_close_pairs(trie, trie, 0, 0, max_distance)
        for pair in np.array(batch).T.tolist()
    ]
    close_pairs = [
        (a, b)
        for a in keys
        for b in keys
        if a < b and (a ^ b).bit_count() <= max_distance
    ]
    required_pairs = [
        (a, b)
        for a, b in close_pairs
        if ((a ^ b) >> 32).bit_count() <= max_distance // 2
    ]
    assert (
        to_multiset(required_pairs) <= to_multiset(actual) <= to_multiset(close_pairs)
    )


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    keys = make_clustered_keys()
    edges_df = find_hamming_edges(
        make_dataframe(spark, "key long", [(signed(key),) for key in keys]),
        3,
        subtrie_keys=170,
    )
    roots = {
        signed(key): min(map(signed, group))
        for key, group in reference_groups(keys).items()
    }
    assert to_multiset(find_component_roots(edges_df)) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(100), 100)
    roots_df = find_component_roots(
        make_dataframe(
            spark, "node long, other long", [*zip(chain, chain[1:]), (500, 500)]
        )
    )
    assert to_multiset(roots_df) == to_multiset((node, 0) for node in range(1, 100))


def test_edge_case_rows_match_brute_force_and_deduplicate_to_one_row_per_group(spark):
    near_duplicates = [
        (20 + i, f"{generate_text(9, 3000)} ending {i}") for i in range(5)
    ]
    rows = [
        *make_edge_case_rows(long_words=200_000),
        *near_duplicates,
        (None, generate_text(10, 30)),
    ]
    docs_df = documents(spark, rows)
    expected = expected_groups(rows)
    assert to_multiset(group_near_duplicates(docs_df)) == to_multiset(expected)
    assert {
        component for doc_id, _, component in expected if doc_id in range(20, 25)
    } == {20}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [i] for i, _ in {(i, key) for i, key, min_id in expected if i == min_id}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


def test_simhash_groups_query_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(queries.simhash_groups(spark, sample)) == to_multiset(
        expected_groups(rows)
    )
