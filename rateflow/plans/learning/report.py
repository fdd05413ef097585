"""Save fitted models together with their evaluation metrics."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rateflow.operators.classifier import Classifier
from rateflow.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def report_errors(metrics: DataFrame, model_path: str, folder: str) -> None:
    """Store ``test_rows, model_error, baseline_error`` and the model's place as ``<folder>/test_errors``."""
    table = StoredTable(metrics.sparkSession, f"{folder}/test_errors")
    stored = table.replace(metrics.withColumn("model_path", lit(model_path)))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "On %d test rows the error is %s, against %s for the baseline (%s).",
            *stored.first(),
        )


def store_classifier(
    classifier: Classifier, predictions: DataFrame, folder: str
) -> None:
    """Save a classifier as a Spark ML pipeline without overwriting earlier runs, and report its test error."""
    model_path = f"{folder}/model-{uuid4().hex}"
    classifier.model.save(model_path)
    report_errors(classifier.test_errors(predictions), model_path, folder)
