"""Exact substring deduplication with suffix arrays (Lee et al., 2022): removes every long repeated passage.

Sharding by document would require merging every pair of shards. Instead, shards are built so that identical
windows are co-located:

1. Assign each window an anchor. A window whose anchor occurs nowhere else is unique and can be skipped.
2. Extract the remaining windows as passages, count identical passages, and sort them by anchor.
3. Split the sorted passages into shards. Build a suffix array per shard and find repeated windows by common prefix.
4. When an anchor's passages span several shards, merge those shards by binary search.

A skewed anchor with too many passages for one task, such as a common line, is salted across several tasks. Each of
its shards then emits its distinct windows, which go through a second pass with the whole window as the anchor.
Hashes only determine partitioning; duplicates are detected by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha1,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from rateflow.functions.columns import or_default
from rateflow.llm.anchors import split_into_anchor_runs
from rateflow.llm.frames import (
    broadcast_if_small,
    document_key,
    merge_spans,
    pack_rows,
    settle,
    materialize_with_cleanup,
    unpack_rows,
    encode_utf8,
)
from rateflow.llm.suffix_array import SuffixShard
from rateflow.operators.skew import skew_aware_lookup
from rateflow.session import task_count

_MAX_LENGTH = 1 << 15
_MAX_SHARDS_PER_ANCHOR = 4


class _Passage(NamedTuple):
    anchor: int
    digest: bytes
    text: bytes
    copies: int
    is_split: bool


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Add ``spans``, the merged ``start, stop`` ranges of removed bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it is in a ``min_length``-byte substring that also occurs at another offset,
    in the same or another document. Every occurrence is removed, and ``kept`` is binary because a span may end inside
    a character. Null is treated as empty, shorter texts are unchanged, and long texts are searched in full. Rows are
    compared regardless of id, so duplicate rows count as repeats of each other. Other columns are preserved, and
    empty input produces empty output. The result doesn't depend on ``shard_bytes``.
    """
    if not 2 <= min_length <= _MAX_LENGTH:
        raise ValueError(f"min_length must be from 2 to {_MAX_LENGTH}.")

    def find_spans() -> DataFrame:
        texts = docs.select(document_key().alias("key"), encode_utf8().alias("text"))
        repeated_spans = _find_repeated_spans(
            texts, min_length, max(min_length // 5, 1), shard_bytes
        )
        by_document = repeated_spans.groupBy("key").agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
        return by_document.withColumn("spans", merge_spans(col("spans")))

    spans = materialize_with_cleanup(docs.sparkSession, find_spans)
    with_spans = (
        pack_rows(docs, key=document_key())
        .join(spans, "key", "left")
        .withColumn("spans", or_default("spans", []))
    )
    return unpack_rows(
        with_spans.withColumn(
            "kept", _remove_spans(encode_utf8("row.text"), col("spans"))
        ),
        "spans",
        "kept",
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf("binary")
    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        def remove_from_text(text: bytes, starts: list[int], stops: list[int]) -> bytes:
            return b"".join(
                text[start:stop] for start, stop in zip([0, *stops], [*starts, None])
            )

        return pa.array(
            (
                remove_from_text(*(value.as_py() for value in row))
                for row in zip(texts, starts, stops)
            ),
            pa.binary(),
        )

    return remove_from_batch(text, spans["start"], spans["stop"])


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``key, start, stop`` spans, possibly overlapping, covering exactly the repeated windows in ``key, text``."""
    occurrences = _passages_with_shared_anchors(texts, window_bytes, anchor_bytes)
    distinct_passages = occurrences.groupBy("anchor", "digest", "text").agg(
        count("*").alias("copies")
    )
    lengths = occurrences.select("anchor", "digest", "length").distinct()
    num_salts = ceil(F.sum("length") / (_MAX_SHARDS_PER_ANCHOR * shard_bytes)).alias(
        "shares"
    )
    skewed_anchors = lengths.groupBy("anchor").agg(num_salts).where("shares > 1")
    # A full-length anchor identifies a single window, so it has few distinct passages and needs no salting.
    if (
        anchor_bytes == window_bytes
        or (skewed_anchors := settle(skewed_anchors)).isEmpty()
    ):
        spans = _search_shards(
            distinct_passages.withColumn("is_split", lit(False)),
            window_bytes,
            shard_bytes,
        )
    else:
        salted_anchor = xxhash64("anchor", pmod(xxhash64("digest"), "shares"))
        salted = distinct_passages.join(
            broadcast_if_small(skewed_anchors), "anchor", "left"
        )
        salted = salted.withColumns(
            {"anchor": salted_anchor, "is_split": isnotnull("shares")}
        )
        spans = _merge_shard_results(
            settle(_search_shards(salted, window_bytes, shard_bytes)),
            window_bytes,
            shard_bytes,
        )
    joined = skew_aware_lookup(
        occurrences.select("key", "offset", "digest"), spans, ["digest"], "inner"
    )
    return joined.select(
        "key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _merge_shard_results(
    shard_results: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Combine the spans from ``_search_shards`` with those repeated across shards of a salted anchor."""
    candidates = shard_results.where(isnotnull("text")).select(
        struct("digest", "start").alias("key"), "text"
    )
    spans = _find_repeated_spans(candidates, window_bytes, window_bytes, shard_bytes)
    cross_shard_spans = spans.select(
        "key.digest",
        *((col("key.start") + col(bound)).alias(bound) for bound in ("start", "stop")),
    )
    return (
        shard_results.where(isnull("text")).drop("text").unionByName(cross_shard_spans)
    )


def _passages_with_shared_anchors(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    runs = settle(split_into_anchor_runs(texts, window_bytes, anchor_bytes))
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .where(col("places") > 1)
        .select("anchor")
    )
    spans = skew_aware_lookup(runs, shared_anchors, ["anchor"], "left_semi").groupBy(
        "key"
    )
    spans = settle(
        spans.agg(
            sort_array(collect_set(struct("start", "stop", "anchor"))).alias("cuts")
        )
    )
    length = col("stop") - col("start")
    passages = (
        texts.join(spans.hint("shuffle_hash"), "key")
        .select("key", "text", inline("cuts"))
        .select(
            "key",
            "anchor",
            col("start").alias("offset"),
            length.alias("length"),
            "text",
        )
        .withColumn(
            "text",
            substring(
                "text", (col("offset") + 1).cast("int"), col("length").cast("int")
            ),
        )
    )
    return settle(passages.withColumn("digest", unhex(sha1("text"))))


def _search_shards(
    passages: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``digest, start, stop`` rows with a null ``text`` for the repeated windows in distinct passages.

    Passages with a salted anchor (``is_split``) also produce rows with a non-null ``text``, which together contain
    each distinct window of a shard once.
    """

    def emit_results(
        shard_passages: list[_Passage], shard: SuffixShard
    ) -> Iterator[pa.RecordBatch]:
        names = ["digest", "start", "stop", "text"]
        digests = pa.array([passage.digest for passage in shard_passages])
        passage_indices, *bounds = shard.repeated_spans()
        yield pa.record_batch(
            [
                digests.take(passage_indices),
                *bounds,
                pa.nulls(len(passage_indices), pa.binary()),
            ],
            names,
        )
        if any(is_split := [passage.is_split for passage in shard_passages]):
            passage_indices, *bounds = shard.distinct_spans(is_split)
            texts = [
                shard_passages[index].text[start:stop]
                for index, start, stop in zip(passage_indices, *bounds)
            ]
            yield pa.record_batch(
                [digests.take(passage_indices), *bounds, pa.array(texts, pa.binary())],
                names,
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Passage(*row)
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch))
        )
        pending: list[tuple[list[_Passage], SuffixShard]] = []
        for shard_passages in _pack_shards(rows, shard_bytes):
            anchors, _, texts, copies, _ = zip(*shard_passages)
            while pending and pending[0][0][-1].anchor != anchors[0]:
                yield from emit_results(*pending.pop(0))
            shard = SuffixShard(texts, copies, window_bytes)
            for _, previous_shard in pending:
                shard.merge(anchors.count(anchors[0]), previous_shard)
            pending.append((shard_passages, shard))
        for shard_passages, shard in pending:
            yield from emit_results(shard_passages, shard)

    by_anchor = passages.repartition(
        task_count(passages.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return by_anchor.select(*_Passage._fields).mapInArrow(
        search_partition, "digest binary, start long, stop long, text binary"
    )


def _pack_shards(
    passages: Iterable[_Passage], shard_bytes: int
) -> Iterator[list[_Passage]]:
    shard_passages, num_bytes = [], 0
    for passage in passages:
        shard_passages.append(passage)
        num_bytes += len(passage.text)
        if num_bytes >= shard_bytes:
            yield shard_passages
            shard_passages, num_bytes = [], 0
    if shard_passages:
        yield shard_passages
