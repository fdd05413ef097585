"""Logistic regression on a few categorical features, fitted on aggregated counts instead of individual rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, lit

from rateflow.sources.workspace import materialize

_NUM_HASHED_FEATURES = 1 << 12
_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Classifier:
    """A fitted model that predicts the ``label`` column. ``shares`` holds the training frequencies of ``classes``."""

    model: PipelineModel
    label: str
    classes: Sequence[object]
    shares: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        classes: Sequence[object],
    ) -> Classifier:
        """Fit the model in one pass over the training data, regardless of the number of solver iterations.

        Examples with the same string features and label are aggregated into one weighted row. The result is
        small and sorted, so the fit does not depend on input partitioning. Each class is smoothed with one
        featureless example, so no class has zero probability and empty input gives a uniform distribution.
        """
        spark = train_df.sparkSession
        index = (array_position(lit(list(classes)), col(label)) - 1).alias("class")
        priors = spark.range(len(classes), numPartitions=1).select(
            col("id").alias("class"), lit(1).alias("count")
        )
        counts = materialize(
            train_df.groupBy(*features, index)
            .count()
            .unionByName(priors, allowMissingColumns=True)
        )
        class_totals = sorted(
            counts.groupBy("class").agg(F.sum("count") - 1, F.count("*")).collect()
        )
        num_examples = sum(count for _, count, _ in class_totals)
        frequencies = [
            count / num_examples if num_examples else 1 / len(classes)
            for _, count, _ in class_totals
        ]
        num_partitions = (
            1 + sum(num_rows for _, _, num_rows in class_totals) // _CELLS_PER_TASK
        )
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        # The L2 penalty is equivalent to a standard normal prior on each weight, so it weakens as the data grows.
        regression = LogisticRegression(
            labelCol="class",
            weightCol="count",
            regParam=1 / (num_examples + 1),
            standardization=False,
            tol=1e-4,
        )
        sorted_df = counts.repartition(num_partitions, *features).sortWithinPartitions(
            *features, "class", "count"
        )
        return cls(
            PipelineModel([hasher, regression.fit(hasher.transform(sorted_df))]),
            label,
            classes,
            frequencies,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column, in the same order as ``classes``."""
        return self.model.transform(df).select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )

    def test_errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the row count and the mean squared errors of the model and a class-frequency baseline."""

        def mean_squared_error(probabilities: Column) -> Column:
            targets = (
                (col(self.label) == value).cast("double") for value in self.classes
            )
            squared_errors = [
                (probabilities[index] - target) ** 2
                for index, target in enumerate(targets)
            ]
            return avg(sum(squared_errors) / len(squared_errors))

        return predictions.agg(
            F.count("*").alias("test_rows"),
            mean_squared_error(col("probabilities")).alias("model_error"),
            mean_squared_error(lit(list(self.shares))).alias("baseline_error"),
        )
