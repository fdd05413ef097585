"""Predict whether a rate API call will fail, using only features available before the call."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, hour

from rateflow.functions.columns import or_default
from rateflow.functions.dates import timestamp_lit
from rateflow.functions.documents import response_succeeded
from rateflow.operators.classifier import Classifier
from rateflow.operators.ordered import OrderedGroups
from rateflow.plans.extract.requests import (
    ATTEMPT_ORDER,
    PROCESS_DATE,
    join_feed_columns,
)
from rateflow.plans.learning.report import store_classifier
from rateflow.sources.workspace import materialize

FEATURES = ("provider", "time_of_day", "last_attempt_failed")
HOURS_PER_SLOT = 4


def build_examples(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Label each call to a known feed with ``failed`` and add its provider, time slot and previous attempt's outcome."""
    calls = responses.select(
        *PROCESS_DATE, *ATTEMPT_ORDER, (~response_succeeded()).alias("failed")
    )
    attempts = OrderedGroups.of(
        materialize(join_feed_columns(calls, feeds, "provider")),
        PROCESS_DATE,
        ATTEMPT_ORDER,
    )
    return (
        attempts.previous("before", "failed")
        .rows()
        .select(
            *ATTEMPT_ORDER,
            "failed",
            "provider",
            floor(hour("fetched_at") / HOURS_PER_SLOT)
            .cast("string")
            .alias("time_of_day"),
            or_default(col("before.failed").cast("string"), "first attempt").alias(
                "last_attempt_failed"
            ),
        )
    )


def train_and_test(
    responses: DataFrame, feeds: DataFrame, test_from: datetime, folder: str
) -> DataFrame:
    """Train on calls before ``test_from``, save the model and its test errors, and score the held-out calls."""
    examples = materialize(build_examples(responses, feeds))
    is_test = col("fetched_at") >= timestamp_lit(test_from)
    classifier = Classifier.fit(
        examples.where(~is_test), FEATURES, "failed", (False, True)
    )
    predictions = classifier.predict(examples.where(is_test))
    store_classifier(classifier, predictions, folder)
    return predictions.select(
        "response_id", "failed", col("probabilities")[1].alias("p_failure")
    )
