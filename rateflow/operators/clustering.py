"""Deterministic k-means with multiple restarts for a bounded number of points, such as one per currency."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, min_by, sequence, struct


def with_clusters(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    num_clusters: int,
    num_searches: int = 8,
    num_inits: int = 16,
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 0 in lexicographic order of the centroids.

    Each search is a task that receives all points, runs Lloyd's algorithm to convergence from several k-means++
    initializations, and keeps the lowest-cost result. The best result across searches is returned. Every point
    is assigned to its nearest centroid, and no cluster is empty if there are enough distinct points.
    """

    def squared_distances(values: np.ndarray, centers: np.ndarray) -> np.ndarray:
        return ((values[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans(
        values: np.ndarray, k: int, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        centers = values[[rng.integers(len(values))]]
        cost = np.inf
        while True:
            # k-means++ sampling both initializes the centers and reseeds empty clusters.
            while len(centers) < k:
                min_distances = squared_distances(values, centers).min(axis=1)
                centers = np.vstack(
                    [centers, rng.choice(values, p=min_distances / min_distances.sum())]
                )
            centers = np.unique(centers, axis=0)
            distances = squared_distances(values, centers)
            labels, new_cost = distances.argmin(axis=1), distances.min(axis=1).sum()
            if new_cost >= cost:
                return new_cost, labels
            centers = np.array(
                [values[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            cost = new_cost

    def run_search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        values = pdf[list(features)].to_numpy(dtype=float)
        k = min(num_clusters, len(np.unique(values, axis=0)))
        rng = np.random.default_rng(pdf["search"].iloc[0])
        cost, labels = min(
            (run_kmeans(values, k, rng) for _ in range(num_inits)),
            key=lambda result: result[0],
        )
        return pdf.assign(cost=cost, cluster=labels)

    replicated_df = points.withColumn(
        "search", explode(sequence(lit(1), lit(num_searches)))
    )
    return (
        replicated_df.groupBy("search")
        .applyInPandas(
            run_search, f"{replicated_df.schema.toDDL()}, cost double, cluster int"
        )
        .groupBy(*points.columns)
        .agg(min_by("cluster", struct("cost", "search")).alias("cluster"))
    )
