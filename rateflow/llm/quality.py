"""Document quality scoring with pooled random-indexing word vectors and a calibrated two-layer network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, xxhash64

from rateflow.functions.columns import ColumnOrName
from rateflow.llm.frames import broadcast_if_small, encode_utf8
from rateflow.llm.network import Network, train_network
from rateflow.llm.word_vectors import learn_word_vectors, pool_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size word vector table and a network that classifies the pooled vectors."""

    vectors: Broadcast
    network: Network

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality. It depends only on the text and needs no shuffle.

        Texts are never truncated. Null, empty and blank texts all get the same score.
        """
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            # Round away floating-point differences that depend on the batch size.
            return pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value)).round(9)
            )

        return quality_score(encode_utf8(text))

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, preserving all columns and duplicates."""
        return docs.where(self.score() >= min_score)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all of ``docs`` and train the network on the labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Up to ``max_examples`` labelled documents,
    sampled by id hash, are collected to the driver for training. Other label values, null ids, unmatched ids and ids
    with conflicting labels are ignored; duplicate labels count once. Without labels or documents the model scores
    every text 0.5. Other columns of both tables are ignored.
    """
    vector_table = learn_word_vectors(docs, seed=seed)
    vectors = docs.sparkSession.sparkContext.broadcast(vector_table)

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_word_vectors(texts, vectors.value)],
            pa.binary(),
        )

    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
        .join(
            docs.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"
        )
        .orderBy(sample_hash)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
        .select(
            sample_hash.alias("lot"),
            extract_features(encode_utf8()).alias("features"),
            "label",
        )
        .orderBy("lot", "features")
        .take(max_examples)
    )
    num_features = pool_word_vectors(pa.array([b""]), vector_table).shape[1]
    features = np.frombuffer(
        b"".join(row.features for row in examples), np.float32
    ).reshape(-1, num_features)
    return QualityModel(
        vectors,
        train_network(features, np.array([row.label for row in examples]), seed=seed),
    )
