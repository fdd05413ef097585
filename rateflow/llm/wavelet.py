"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard.

Plane 0 stores the most significant bit of every id. Each subsequent plane stores the next bit, after a stable
sort of the ids by the previous bit. The planes use no more space than the ids, and rank and select queries can
access, count and locate tokens without decoding the whole sequence.
"""

from __future__ import annotations

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """Bit vector stored in 512-bit blocks, with cumulative counts of the zeros and ones before each block."""

    def __init__(self, packed_bits: np.ndarray) -> None:
        self._blocks = packed_bits.view("<u8").reshape(-1, _BLOCK_WORDS)
        ones = np.concatenate(
            ([0], np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum())
        )
        self._before = (np.arange(len(ones)) * _BLOCK_BITS - ones, ones)

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offsets = np.divmod(positions, _BLOCK_BITS)
        widths = np.clip(offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        words = self._blocks[block]
        ones = (np.bitwise_count(words) - np.bitwise_count(words >> widths)).sum(
            axis=1, dtype=np.int64
        )
        ones += self._before[1][block]
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block = np.searchsorted(self._before[bit], ranks, side="right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        remaining = (ranks - self._before[bit][block])[:, None]
        counts = np.bitwise_count(words)
        is_skipped = counts.cumsum(axis=1, dtype=np.int16) <= remaining
        word_idx = is_skipped.sum(axis=1)
        remaining -= (counts * is_skipped).sum(axis=1, keepdims=True, dtype=np.int64)
        bits = np.unpackbits(
            np.take_along_axis(words, word_idx[:, None], 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return (
            block * _BLOCK_BITS
            + word_idx * 64
            + (bits.cumsum(axis=1, dtype=np.int8) <= remaining).sum(axis=1)
        )


class WaveletMatrix:
    """A sequence of ``length`` ids, encoded as one row of packed bits per plane."""

    def __init__(self, packed_bits: np.ndarray, length: int) -> None:
        self.packed_bits = packed_bits
        self.length = length
        # Per level: the bit shift, the bit plane, and the zero count (the offset of the ones in the next level).
        self._levels = [
            (
                len(packed_bits) - 1 - level,
                plane,
                int(plane.rank(0, np.array([length]))[0]),
            )
            for level, plane in enumerate(map(BitPlane, packed_bits))
        ]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        depth = max(1, int(ids.max(initial=0)).bit_length())
        packed_bits = np.zeros(
            (depth, (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
        )
        for row, shift in zip(packed_bits, reversed(range(depth))):
            bits = (ids & (1 << shift)) != 0
            row[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))
        return cls(packed_bits, len(ids))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for row, (shift, plane, num_zeros) in zip(self.packed_bits, self._levels):
            bits = (row[positions >> 3] >> (positions & 7)) & 1
            ids |= bits << shift
            positions = plane.rank(bits, positions) + bits * num_zeros
        return ids

    def count(self, token: int) -> int:
        """Count the occurrences of a token id."""
        start, stop = self._sorted_range(token)
        return int(stop - start)

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        positions = np.arange(*self._sorted_range(token))
        for shift, plane, num_zeros in reversed(self._levels):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * num_zeros)
        return positions

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the sort at each level."""
        decoded = np.zeros(
            self.length, np.min_scalar_type((1 << len(self._levels)) - 1)
        )
        for shift, row in enumerate(self.packed_bits[::-1]):
            bits = np.unpackbits(row, count=self.length, bitorder="little").view(bool)
            zero_positions = np.flatnonzero(~bits)
            reordered = np.empty_like(decoded)
            reordered[zero_positions] = decoded[: len(zero_positions)]
            reordered[np.flatnonzero(bits)] = decoded[len(zero_positions) :] | (
                1 << shift
            )
            decoded = reordered
        return decoded

    def _sorted_range(self, token: int) -> np.ndarray:
        """Return the ``[start, stop)`` range that a token id occupies after the last level's sort."""
        bounds = np.array([0, 0 if token >> len(self._levels) else self.length])
        for shift, plane, num_zeros in self._levels:
            bit = token >> shift & 1
            bounds = plane.rank(bit, bounds) + bit * num_zeros
        return bounds
