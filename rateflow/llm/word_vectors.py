"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), with per-document pooling.

Every word has a fixed sparse index vector with a few random +1 and -1 entries. Its context vector is the sum of
its neighbours' index vectors over the whole corpus. Words are runs of letters, digits, symbols or line breaks.
They are hashed into a fixed number of buckets, so the table size is independent of the corpus size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.chunks import Chunk, SpanHasher, iter_chunks, run_start_mask
from rateflow.llm.frames import encode_utf8

_SIGNS = (1, -1, 1, -1)
_BLANK, _LETTER, _DIGIT, _SYMBOL, _BREAK = range(5)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[[*string.ascii_letters.encode(), *range(128, 256)]] = _LETTER
_BYTE_CLASSES[[*string.digits.encode()]] = _DIGIT
_BYTE_CLASSES[[*string.whitespace.encode()]] = _BLANK
_BYTE_CLASSES[ord("\n")] = _BREAK


def learn_word_vectors(
    docs: DataFrame,
    num_buckets: int = 1 << 15,
    dimensions: int = 64,
    window_size: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Learn a ``num_buckets`` x ``dimensions`` table of unit vectors, using ``window_size`` neighbours per side.

    Each task computes partial sums, which Spark then aggregates. The sums are integers, so the result does not
    depend on row order.
    """
    sum_cols = [*(f"d{dimension}" for dimension in range(dimensions)), "neighbours"]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_vectors = np.random.default_rng(seed).integers(
            0, dimensions, (len(_SIGNS), num_buckets)
        )
        hasher = SpanHasher()
        sums = np.zeros((num_buckets, len(sum_cols)), np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words, segment_ids = _hash_words(chunk, hasher, num_buckets)
            for gap in range(1, window_size + 1):
                left = np.flatnonzero(segment_ids[gap:] == segment_ids[:-gap])
                for word, neighbour in (
                    (words[left], words[left + gap]),
                    (words[left + gap], words[left]),
                ):
                    row_offsets = word * len(sum_cols)
                    np.add.at(sums.ravel(), row_offsets + dimensions, 1)
                    for dim_indices, sign in zip(index_vectors, _SIGNS):
                        np.add.at(
                            sums.ravel(), row_offsets + dim_indices[neighbour], sign
                        )
        seen_words = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            [seen_words, *np.ascontiguousarray(sums[seen_words].T)], ["word", *sum_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["word", *sum_cols])
    partial_sums_df = docs.select(encode_utf8().alias("text")).mapInArrow(
        sum_contexts, schema
    )
    totals = (
        partial_sums_df.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    sums = np.zeros((num_buckets, len(sum_cols)))
    sums[totals["word"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in sum_cols]
    )
    # Subtract the mean context to keep only the component that distinguishes each word.
    contexts = sums[:, :-1]
    neighbour_counts = sums[:, -1:]
    contexts = contexts - neighbour_counts * contexts.sum(axis=0) / max(
        neighbour_counts.sum(), 1
    )
    return _l2_normalise(contexts).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors of each text into one feature row.

    The features are the L2-normalised mean and standard deviation, the norm of the mean, cosine similarity
    statistics for words one and two positions apart, and an uncertainty term, ``1 / sqrt(word count)``.
    """
    hasher = SpanHasher()
    sums, sum_squares = np.zeros((2, len(texts), vectors.shape[1]))
    counts = np.zeros((len(texts), 1))
    similarity = np.zeros((len(texts), 4))
    for chunk in iter_chunks(texts):
        words, segment_ids = _hash_words(chunk, hasher, len(vectors))
        for row, ids in zip(
            chunk.rows,
            np.split(
                words, np.searchsorted(segment_ids, np.arange(1, len(chunk.rows)))
            ),
        ):
            embeddings = vectors.take(ids, axis=0)
            counts[row] += len(ids)
            sums[row] += np.einsum("wd->d", embeddings)
            sum_squares[row] += np.einsum("wd,wd->d", embeddings, embeddings)
            # The fourth power of the cosine suppresses all but near-identical vectors, as found in repetitive text.
            cosines = (
                np.einsum("wd,wd->w", embeddings[gap:], embeddings[:-gap])
                for gap in (1, 2)
            )
            similarity[row] += [
                total
                for cos in cosines
                for total in (cos.sum(), np.square(cos) @ np.square(cos))
            ]
    counts = np.maximum(counts, 1)
    means = sums / counts
    stddevs = np.sqrt(np.maximum(sum_squares / counts - means**2, 1e-6))
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    features = (
        _l2_normalise(means),
        _l2_normalise(stddevs),
        norms,
        similarity / counts,
        counts**-0.5,
    )
    return np.hstack(features, dtype=np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _hash_words(
    chunk: Chunk, hasher: SpanHasher, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and chunk segment index of each word. Numbers of equal length hash as the same word."""
    byte_classes = _BYTE_CLASSES.take(chunk.data)
    is_start = run_start_mask(byte_classes)
    is_start[chunk.bounds[:-1]] = True
    run_bounds = np.append(np.flatnonzero(is_start), len(byte_classes))
    word_runs = np.flatnonzero(byte_classes[run_bounds[:-1]] != _BLANK)
    starts = run_bounds[word_runs]
    hashes = hasher(
        np.where(byte_classes == _DIGIT, np.uint8(ord("0")), chunk.data),
        starts,
        run_bounds[word_runs + 1],
    )
    segment_ids = np.repeat(
        np.arange(len(chunk.rows)), np.diff(np.searchsorted(starts, chunk.bounds))
    )
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int64), segment_ids
