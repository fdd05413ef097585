import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rateflow.llm import queries
from rateflow.llm.token_store import Shard, default_tokenizer, write_tokens
from rateflow.llm.tokenizing import TextEncoder
from rateflow.llm.wavelet import WaveletMatrix
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import make_dataframe

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u2003\u3000aZé漢🙂19.,'<",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(default_tokenizer()).read_text("utf-8"))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    assert [ids.tolist() for ids in encoded] == [encode(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Mixed CASE,  it's\nhere."
    (ids,) = TextEncoder(path.read_text("utf-8")).encode(pa.array([text.encode()]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "length, alphabet", [(1, 1), (511, 2), (512, 7), (1024, 300), (3000, 70_000)]
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    ids = np.random.default_rng(length).integers(0, alphabet, length).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:20].tolist(), 0, alphabet, 2**20, -1]:
        expected = [
            position
            for position, stored_token in enumerate(ids.tolist())
            if stored_token == token
        ]
        assert (matrix.positions(token).tolist(), matrix.count(token)) == (
            expected,
            len(expected),
        )


def test_edge_case_rows_round_trip_in_order_and_support_count_search_and_random_access(
    spark, tmp_path, encode
):
    rows = make_edge_case_rows() + [(100 + i, generate_text(i, 40)) for i in range(40)]
    store_dir = tmp_path / "a folder with 100% odd #name"
    store = write_tokens(documents(spark, rows), str(store_dir), shard_tokens=300)
    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    assert to_multiset(
        (row.doc_id, *doc_tokens) for row, doc_tokens in zip(stored, ids)
    ) == to_multiset((i, *encode(text), 0) for i, text in rows)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert store.manifest().count() == len(list(store_dir.glob("*.wm"))) > 10

    stream = [
        (row.doc_id, offset, token)
        for row, doc_tokens in zip(stored, ids)
        for offset, token in enumerate(doc_tokens)
    ]
    token = ids[-1][3]
    occurrences = [
        (position, i, offset)
        for position, (i, offset, stored_token) in enumerate(stream)
        if stored_token == token
    ]
    assert to_multiset(store.occurrences(token)) == to_multiset(occurrences)
    assert dict(store.counts([token, 50_000]).collect()) == {
        token: len(occurrences),
        50_000: 0,
    }
    valid_positions = [0, 1, 299, 300, 4000, len(stream) - 1]
    positions_df = make_dataframe(
        spark,
        "position long",
        [(position,) for position in [*valid_positions, 0, None, -1, len(stream)]],
    )
    assert to_multiset(store.tokens_at(positions_df)) == to_multiset(
        (position, stream[position][2]) for position in valid_positions
    )


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, target):
    assert write_tokens(documents(spark, []), target).documents().count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [(1, "text")]), target)


def test_corrupt_shard_raises():
    content = bytearray(
        Shard(
            np.array([[1, 0, 900]]), WaveletMatrix.of(np.arange(900, dtype=np.uint16))
        ).to_bytes()
    )
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_token_shards_query_checksums_match_reference_tokenizer(spark, sample, encode):
    expected, start = [], 0
    for doc_id, text in sorted(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.token_shards(spark, sample)) == to_multiset(expected)
