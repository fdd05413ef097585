"""Document fingerprinting with polynomial prefix hashes (Karp and Rabin, 1987).

The hash of a span is derived from two prefix hashes, so any two spans can be compared in constant time, and binary
search finds the longest common extension from any two offsets. Offsets are zero-based and measured in code points.
Hashes are computed modulo three 31-bit primes, which protects against accidental but not adversarial collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rateflow.functions.columns import ColumnOrName, or_default
from rateflow.llm.frames import pack_rows, unpack_rows
from rateflow.llm.ordering import with_row_numbers

_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
_BASES = (1_583_458_089, 1_132_489_760, 1_936_030_515)
# Number of (code point * power) terms that can safely be summed without overflowing int64.
_SEGMENT_LENGTH = 2048
_PROBES_PER_ROW = 100_000


class PrefixHashes:
    """Prefix hashes of a text: for each i, the sum of ``code[j] * base**j`` over ``j < i``, modulo each prime."""

    def __init__(self, text: str, powers: np.ndarray) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        primes = np.array(_PRIMES)[:, None]
        sums = np.zeros((len(_PRIMES), len(code_points) + 1), np.int32)
        for start in range(0, len(code_points), _SEGMENT_LENGTH):
            stop = min(start + _SEGMENT_LENGTH, len(code_points))
            terms = np.multiply(
                code_points[start:stop], powers[:, start:stop], dtype=np.int64
            )
            terms[:, 0] += sums[:, start]
            sums[:, start + 1 : stop + 1] = terms.cumsum(axis=1) % primes
        self.length = len(code_points)
        self._sums = [*map(memoryview, sums)]
        self._powers = [*map(memoryview, powers)]

    def fingerprint(self) -> str:
        """Return the length and hashes of the full text as 32 hexadecimal digits."""
        return "".join(
            f"{value:08x}"
            for value in (self.length, *(sums[-1] for sums in self._sums))
        )

    def spans_equal(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Return whether two in-bounds spans are equal, comparing their hashes scaled to a common offset."""
        for prime, sums, powers, other_sums, other_powers in zip(
            _PRIMES, self._sums, self._powers, other._sums, other._powers
        ):
            span_hash = sums[start + length] - sums[start]
            other_hash = other_sums[other_start + length] - other_sums[other_start]
            if (
                span_hash * other_powers[other_start] - other_hash * powers[start]
            ) % prime:
                return False
        return True

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        """Return the length, in code points, of the longest common extension from the two offsets."""
        max_length = min(self.length - start, other.length - other_start)
        return _longest_match_length(
            max_length,
            lambda length: self.spans_equal(start, other, other_start, length),
        )

    def likeness(self, other: PrefixHashes) -> float:
        """Return similarity as the fraction of the longer text covered by the common prefix and suffix."""
        prefix_length = self.common_extension(0, other, 0)
        max_length = min(self.length, other.length) - prefix_length
        suffix_length = _longest_match_length(
            max_length,
            lambda n: self.spans_equal(self.length - n, other, other.length - n, n),
        )
        return (
            (prefix_length + suffix_length) / longer_length
            if (longer_length := max(self.length, other.length))
            else 1.0
        )


def _longest_match_length(high: int, matches: Callable[[int], bool]) -> int:
    low = 0
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if matches(mid) else (low, mid - 1)
    return low


def make_prefix_hasher(remember: int = 0) -> Callable[[str], PrefixHashes]:
    """Return a prefix hash function with a shared power table and an LRU cache of ``remember`` texts."""
    powers, primes = np.ones((len(_PRIMES), 1), np.int32), np.array(_PRIMES)[:, None]

    @lru_cache(remember)
    def hash_prefixes(text: str) -> PrefixHashes:
        nonlocal powers
        while (num_powers := powers.shape[1]) <= len(text):
            multipliers = np.array(
                [[pow(base, num_powers, prime)] for base, prime in zip(_BASES, _PRIMES)]
            )
            powers = np.hstack((powers, powers * multipliers % primes), dtype=np.int32)
        return PrefixHashes(text, powers)

    return hash_prefixes


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Return a deterministic fingerprint of the full text, without truncation. Null is treated as empty."""

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hasher = make_prefix_hasher()
        return pa.array(
            [hasher(text.as_py()).fingerprint() for text in texts], pa.string()
        )

    return compute_fingerprints(or_default(text, ""))


def compare_texts(df: DataFrame, text: str, *other_cols: str) -> DataFrame:
    """Add ``fingerprint`` for ``text``, plus ``<other>_fingerprint`` and ``near_<other>`` for each of ``other_cols``.

    ``near_<other>`` is the similarity of ``text`` to that column, from 0 to 1: exact for one contiguous edit, and a
    lower bound for several. Null is treated as empty, and two empty texts have similarity 1. Rows are processed
    independently, so duplicates get identical results and no shuffle is needed. Existing columns are preserved unless
    an added column has the same name.
    """
    result_schema = StructType().add("fingerprint", "string")
    for other_col in other_cols:
        result_schema.add(f"{other_col}_fingerprint", "string").add(
            f"near_{other_col}", "double"
        )
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def compare_batch(*columns: pa.Array) -> pa.Array:
        hasher = make_prefix_hasher(remember=len(columns))

        def compare_row(first: pa.Scalar, *rest: pa.Scalar) -> Iterator[str | float]:
            hashes = hasher(first.as_py() or "")
            yield hashes.fingerprint()
            for other_hashes in (hasher(value.as_py() or "") for value in rest):
                yield from (other_hashes.fingerprint(), hashes.likeness(other_hashes))

        return pa.array(
            [tuple(compare_row(*texts)) for texts in zip(*columns)], arrow_type
        )

    return unpack_rows(
        pack_rows(df, added=compare_batch(text, *other_cols)).select("row", "added.*"),
        *result_schema.names,
    )


def longest_common_extensions(docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute the longest common ``extension`` for each ``doc_id, start, other_id, other_start`` probe.

    The extension is the maximum length for which the spans at the two offsets are equal. A null or out-of-bounds
    offset gives null. Each distinct probe produces one row per pair of document rows matching its ids, so probes with
    a null or unknown id are dropped. Null texts are treated as empty, and other columns are ignored. Probes for the
    same document pair are grouped into bounded batches, so that the texts are shuffled and hashed once per batch.
    """
    id_cols = ["doc_id", "other_id"]
    offset_cols = ["start", "other_start"]
    probe_batches = (
        with_row_numbers(
            probes.select(*id_cols, *offset_cols).distinct(),
            id_cols,
            offset_cols,
            "number",
        )
        .groupBy(*id_cols, floor(col("number") / _PROBES_PER_ROW))
        .agg(collect_list(struct(*offset_cols)).alias("places"))
        .join(docs.select("doc_id", "text"), "doc_id")
        .join(
            docs.select(col("doc_id").alias("other_id"), col("text").alias("other")),
            "other_id",
        )
    )

    @arrow_udf("array<long>")
    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, starts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        hasher = make_prefix_hasher(remember=2)

        def iter_extensions(
            text: str, other_text: str, *offsets: list
        ) -> Iterator[int | None]:
            hashes = hasher(text or "")
            other_hashes = hasher(other_text or "")
            for start, other_start in zip(*offsets):
                in_bounds = (
                    None not in (start, other_start)
                    and 0 <= start <= hashes.length
                    and 0 <= other_start <= other_hashes.length
                )
                yield (
                    hashes.common_extension(start, other_hashes, other_start)
                    if in_bounds
                    else None
                )

        rows = zip(texts, other_texts, starts, other_starts)
        return pa.array(
            [[*iter_extensions(*(value.as_py() for value in row))] for row in rows],
            pa.list_(pa.int64()),
        )

    extensions = compute_extensions(
        "text", "other", "places.start", "places.other_start"
    ).alias("extension")
    results = probe_batches.select(
        "doc_id", "other_id", inline(arrays_zip("places", extensions))
    )
    return results.select(
        "doc_id", "places.start", "other_id", "places.other_start", "extension"
    )
