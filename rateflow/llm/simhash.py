"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance between fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from rateflow.functions.columns import ColumnOrName
from rateflow.llm.components import find_component_roots
from rateflow.llm.frames import (
    document_key,
    pack_rows,
    settle,
    unpack_rows,
    encode_utf8,
)
from rateflow.llm.hamming_trie import find_hamming_edges
from rateflow.operators.skew import skew_aware_lookup

_SEED = 42
# Matches up to 1 MB of text, extended to the next whitespace so that words are not split.
_SEGMENT_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def simhash(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint from the XXH64 hashes of a text's word shingles.

    A bit is set if it is set in more than half of the hashes, counting duplicates. Words are split on ASCII
    whitespace, and only A-Z are lowercased. Text with fewer than ``shingle_words`` words forms a single shingle.
    Returns 0 for null text or text with no words.
    """

    @arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhashes(encode_utf8(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield one batch of shingles per text segment to limit memory use on very long texts."""
    words, is_short = [], True
    for segment in _SEGMENT_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + segment[0].lower().split()
        )
        is_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if is_short and words:
        yield iter([b" ".join(words)])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row, with the fingerprint as 16 hex digits.

    ``component_id`` is the minimum id in the document's connected component. Null ids are skipped, so it is null
    only if every id in the component is null. Null, empty and blank texts have fingerprint 0 and are matched like
    any other text. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    min_ids_df = members_df.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    hex_digits = lpad(lower(F.hex("fingerprint")), 16, "0")
    return skew_aware_lookup(members_df, min_ids_df, ["root"]).select(
        "key.doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each ``group_near_duplicates`` component, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, and then arbitrarily.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys_df = members_df.groupBy("root").agg(min_key.alias("key"))
    # Cast to the exact type of the materialised keys so that the join can reuse the dropDuplicates shuffle.
    packed_df = pack_rows(
        docs, key=document_key().cast(canonical_keys_df.schema["key"].dataType)
    )
    return unpack_rows(
        packed_df.dropDuplicates(["key"]).join(canonical_keys_df, "key", "left_semi")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key, fingerprint, root`` for each row. Fingerprints are deduplicated before the similarity join."""
    hashed_df = settle(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    fingerprints_df = settle(
        hashed_df.select(col("fingerprint").alias("key")).distinct()
    )
    roots_df = find_component_roots(
        find_hamming_edges(fingerprints_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return skew_aware_lookup(hashed_df, roots_df, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
