"""Anchors: short substrings that identical text windows are guaranteed to share.

A window's anchor is its fixed-length substring with the smallest hash, known as a minimizer (Roberts et
al., 2004). It depends only on the window's content, and many consecutive windows share the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rateflow.llm.chunks import (
    CHUNK_BITS,
    CHUNK_BYTES,
    Chunk,
    SpanHasher,
    iter_chunks,
    run_start_mask,
)

MAX_RUN_WINDOWS = 1 << 11


def split_into_anchor_runs(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split each ``key, text`` row into runs of windows sharing an anchor: ``key, anchor, start, stop, places``.

    ``start`` and ``stop`` give the byte range covered by a run's windows. ``places`` is the number of positions
    at which the anchor was selected, which exceeds one only in repetitive text.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for chunk in iter_chunks(batch["text"], overlap=window_bytes - 1):
                rows, *columns = _find_anchor_runs(
                    chunk, hasher, window_bytes, anchor_bytes
                )
                yield pa.record_batch(
                    [batch["key"].take(rows), *columns],
                    ["key", "anchor", "start", "stop", "places"],
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        split_batches,
        f"key {key_type}, anchor long, start long, stop long, places long",
    )


def _find_anchor_runs(
    chunk: Chunk, hasher: SpanHasher, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    hashes = hasher(
        chunk.data, slice(len(chunk.data) - anchor_bytes + 1), slice(anchor_bytes, None)
    )
    # Pack the position into the low bits so each minimum encodes its offset and ties resolve to the leftmost.
    packed_hashes = hashes >> CHUNK_BITS << CHUNK_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(
        packed_hashes.view(np.int64), window_bytes - anchor_bytes + 1
    )
    window_stops = chunk.bounds[1:] - window_bytes + 1
    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[chunk.bounds[:-1]] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = np.searchsorted(chunk.bounds, boundaries[:-1], side="right") - 1
    valid = np.flatnonzero(boundaries[:-1] < window_stops[segments])
    anchors = hashes[minimizers[boundaries[valid]] & (CHUNK_BYTES - 1)].view(np.int64)
    segments = segments[valid]
    shifts = chunk.offsets[segments] - chunk.bounds[segments]
    starts = boundaries[valid] + shifts
    stops = boundaries[valid + 1] + shifts + window_bytes - 1
    run_bounds = np.flatnonzero(
        np.append(run_start_mask(anchors, segments, starts // MAX_RUN_WINDOWS), True)
    )
    first_idx = run_bounds[:-1]
    return (
        chunk.rows[segments[first_idx]],
        anchors[first_idx],
        starts[first_idx],
        stops[run_bounds[1:] - 1],
        np.diff(run_bounds),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
