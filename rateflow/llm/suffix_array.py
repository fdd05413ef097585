"""Build suffix arrays over shards of passages and find duplicate windows within and across shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rateflow.llm.chunks import run_start_mask

# Two ranks and a position are packed into a single 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_PREFIX_BYTES = 5


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same h-byte prefix form a group. Sorting a group by the ranks of the suffixes h bytes ahead
    doubles h. Singleton groups are skipped in later iterations.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard can hold {MAX_SHARD_BYTES} bytes at most.")
    symbols = np.zeros(size + _INITIAL_PREFIX_BYTES, np.int64)
    keys = np.zeros(size, np.int64)
    np.add(data, 1, out=symbols[:size], dtype=np.int64)
    for shift in range(_INITIAL_PREFIX_BYTES):
        keys *= 257
        keys += symbols[shift : shift + size]
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    indices = starts = np.arange(size)
    prefix_length = _INITIAL_PREFIX_BYTES
    while len(indices):
        keys <<= _POSITION_BITS
        keys |= starts
        keys.sort()
        suffix_array[indices] = starts = keys & MAX_SHARD_BYTES
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        ranks[starts] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        starts = starts[unsorted]
        keys = group_ranks[unsorted] << _POSITION_BITS | ranks.take(
            starts + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor (Kasai et al., 2001).

    In text order, when a suffix and its predecessor both advance past a matching byte, the LCP decreases by one.
    Bytes are compared only at the remaining (irreducible) positions, eight at a time and vectorised across positions.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.concatenate(([size], suffix_array[:-1]))[:size]
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        data[:-1] == padded[predecessors[:-1]]
    )
    pending = np.flatnonzero(~is_reducible)
    words = np.ndarray(size + 8, "<u8", padded, strides=1)
    match_ends = np.zeros(size, np.int64)
    pos, pred_pos = pending, predecessors[pending]
    while len(pending):
        diff_bits = words[pos] ^ words[pred_pos]
        equal_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(pos, pred_pos),
        )
        match_ends[pending] = pos + equal_bytes
        still_matching = np.flatnonzero(equal_bytes == 8)
        pending = pending[still_matching]
        pos = pos[still_matching] + 8
        pred_pos = pred_pos[still_matching] + 8
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


class SuffixShard:
    """A suffix array index over concatenated passages that tracks duplicate windows."""

    def __init__(
        self, passages: Sequence[bytes], passage_counts: Sequence[int], window_size: int
    ) -> None:
        """Build the index. ``passage_counts`` is the number of occurrences of each passage in the corpus."""
        data = np.frombuffer(b"".join(passages), np.uint8)
        lengths = np.array([*map(len, passages)])
        self._window = window_size
        self._bounds = np.cumsum([0, *lengths])
        self._windows = np.ndarray(
            len(data) - window_size + 1, f"S{window_size}", data, strides=1
        )
        self._is_window = np.repeat(
            self._bounds[1:] - window_size, lengths
        ) >= np.arange(len(data))
        self._is_repeated = self._is_window & np.repeat(
            np.array(passage_counts) > 1, lengths
        )
        suffix_array = build_suffix_array(data)
        window_indices = np.flatnonzero(self._is_window[suffix_array])
        self._sorted = suffix_array[window_indices]
        group_ids = np.cumsum(
            build_lcp_array(data, suffix_array) < window_size, dtype=np.int32
        )[window_indices]
        self._is_first = run_start_mask(group_ids)
        duplicates = np.flatnonzero(~self._is_first)
        self._is_repeated[self._sorted[duplicates]] = self._is_repeated[
            self._sorted[duplicates - 1]
        ] = True

    def merge(self, n_passages: int, other: SuffixShard) -> None:
        """Binary-search ``other`` for the windows of the first ``n_passages`` and mark matches in both shards."""
        starts = np.flatnonzero(self._is_window[: self._bounds[n_passages]])
        for batch in np.array_split(
            starts, len(starts) * self._window // MAX_SHARD_BYTES + 1
        ):
            queries = self._windows[batch]
            indices = np.zeros(len(batch), np.int64)
            for bit in reversed(range(len(other._sorted).bit_length())):
                probes = np.minimum(indices + (1 << bit), len(other._sorted) - 1)
                indices = np.where(
                    other._windows[other._sorted[probes]] <= queries, probes, indices
                )
            candidates = other._sorted[indices]
            is_match = other._windows[candidates] == queries
            self._is_repeated[batch[is_match]] = other._is_repeated[
                candidates[is_match]
            ] = True

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index and passage-relative start and end byte offsets of each run of duplicate windows."""
        return self._spans(self._is_repeated)

    def distinct_spans(
        self, passage_mask: Sequence[bool]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pick one occurrence of each distinct window and return the spans of those selected by ``passage_mask``."""
        is_representative = np.zeros_like(self._is_window)
        is_representative[self._sorted[self._is_first]] = True
        return self._spans(
            is_representative & np.repeat(passage_mask, np.diff(self._bounds))
        )

    def _spans(
        self, window_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
        passages = np.searchsorted(self._bounds, edges[::2], side="right") - 1
        return (
            passages,
            edges[::2] - self._bounds[passages],
            edges[1::2] + self._window - 1 - self._bounds[passages],
        )
