"""Executor-side helpers for splitting texts into size-bounded byte arrays and hashing spans within them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Small enough that arrays using eight bytes per input byte fit in the CPU cache.
CHUNK_BITS = 17
CHUNK_BYTES = 1 << CHUNK_BITS

_HASH_BASE = 0x9E3779B97F4A7C15


class Chunk(NamedTuple):
    """Concatenated text segments. Segment i is ``data[bounds[i]:bounds[i + 1]]``, at ``offsets[i]`` in ``rows[i]``."""

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def iter_chunks(texts: pa.Array, overlap: int = 0) -> Iterator[Chunk]:
    """Pack short texts and split long ones so that every span of ``overlap + 1`` bytes is in exactly one segment."""
    segments: list[tuple[bytes, int, int]] = []
    buffered_bytes = 0
    for row, value in enumerate(texts):
        text = value.as_py()
        for offset in range(0, len(text) - overlap, CHUNK_BYTES - overlap):
            segment = text[offset : offset + CHUNK_BYTES]
            if buffered_bytes + len(segment) > CHUNK_BYTES:
                yield _build_chunk(segments)
                segments, buffered_bytes = [], 0
            segments.append((segment, row, offset))
            buffered_bytes += len(segment)
    if segments:
        yield _build_chunk(segments)


def _build_chunk(segments: list[tuple[bytes, int, int]]) -> Chunk:
    texts, rows, offsets = zip(*segments)
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Chunk(
        data, np.cumsum([0, *map(len, texts)]), np.array(rows), np.array(offsets)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any column differs from its previous value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


class SpanHasher:
    """Hashes any number of spans of a chunk in one pass. Equal spans hash equally; the high bits are best mixed."""

    def __init__(self) -> None:
        self._powers = np.cumprod(np.full(CHUNK_BYTES + 1, _HASH_BASE, np.uint64))[1:]
        self._inverses = np.cumprod(
            np.full(CHUNK_BYTES, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[starts]
