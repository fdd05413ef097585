"""Predict a series' weekly direction from the previous week's features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, log, max_by, rint, try_divide, when

from rateflow.functions.change import SLOPES, slope
from rateflow.functions.columns import or_default
from rateflow.functions.dates import week_start
from rateflow.operators.classifier import Classifier
from rateflow.operators.series import filter_consecutive, series_window
from rateflow.plans.history.current import SERIES
from rateflow.plans.learning.report import store_classifier
from rateflow.plans.models.weekly import WEEK
from rateflow.sources.workspace import materialize

FEATURES = ("last_slope", "last_activity", "last_momentum")


def build_examples(daily_rates: DataFrame) -> DataFrame:
    """Build one example, labeled with its ``slope``, per week whose two preceding weeks have a closing rate.

    Features describe the prior week: its slope, whether its rate changed, and its last daily return relative to its largest.
    """
    log_return = col("level") - lag("level").over(series_window(SERIES))
    scaled_last_return = try_divide(max_by("move", "date_val"), F.max(F.abs("move")))
    weekly_stats = (
        daily_rates.withColumn("level", log("rate"))
        .withColumn("move", log_return)
        .groupBy(*SERIES, week_start("date_val").alias(WEEK))
        .agg(
            max_by("rate", "date_val").alias("close"),
            when(F.min("level") == F.max("level"), "flat")
            .otherwise("moving")
            .alias("activity"),
            or_default(
                rint(2 * scaled_last_return).cast("int").cast("string"), "none"
            ).alias("momentum"),
        )
    )
    labeled_weeks = filter_consecutive(
        weekly_stats, SERIES, ["close"], day=WEEK, step=7
    ).withColumn("slope", slope("prev.close", "close"))
    lag_cols = [feature.removeprefix("last_") for feature in FEATURES]
    return filter_consecutive(labeled_weeks, SERIES, lag_cols, day=WEEK, step=7).select(
        *SERIES,
        WEEK,
        "slope",
        *(
            col(f"prev.{name}").alias(feature)
            for name, feature in zip(lag_cols, FEATURES)
        ),
    )


def train_and_test(daily_rates: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Train on weeks before ``test_from``, save the model and its test errors, and score the held-out weeks."""
    examples = materialize(build_examples(daily_rates))
    classifier = Classifier.fit(
        examples.where(col(WEEK) < test_from), FEATURES, "slope", SLOPES
    )
    predictions = classifier.predict(examples.where(col(WEEK) >= test_from))
    store_classifier(classifier, predictions, folder)
    probabilities = (
        col("probabilities")[index].alias(f"p_{name.lower()}")
        for index, name in enumerate(SLOPES)
    )
    return predictions.select(*SERIES, WEEK, "slope", *probabilities)
