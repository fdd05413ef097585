"""Forecast a series' next-day rate from its last three days.

The predicted log return is ``weight * signal``, with one fitted weight per regime (the ``situation`` column):

* ``outlier``: the previous rate is far from the three-day median; the signal is its log distance from that median.
* ``jump``: the previous return was large but produced no outlier, as after a devaluation or a corrected data error.
* ``quiet`` and ``usual``: a small or typical return, which tends to show some momentum.

In every regime except ``outlier``, the signal is the previous day's log return.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    rint,
    when,
)

from rateflow.operators.series import series_window
from rateflow.plans.history.current import SERIES, SERIES_DAY
from rateflow.plans.learning.report import report_errors
from rateflow.sources.stored import StoredTable
from rateflow.sources.workspace import materialize

# Lower bounds of the regimes, as absolute log ratios.
OUTLIER, JUMP, USUAL = 1.0, 0.1, 0.0005
# Weights are quantized to a grid from -1 to 1 with this many steps on each side of zero.
_WEIGHT_STEPS = 100


def build_examples(daily_rates: DataFrame) -> DataFrame:
    """Return days directly preceded by two valid days, with ``situation`` and ``signal`` from earlier days only."""
    window = series_window(SERIES)
    lag1, lag2, lag3 = (lag("level", offset).over(window) for offset in (1, 2, 3))
    median = when(
        lag3.isNotNull(), greatest(least(lag1, lag2), least(greatest(lag1, lag2), lag3))
    )
    distance = col("distance")
    prev_return = col("move")
    is_outlier = F.abs(distance) >= OUTLIER
    regime = (
        when(is_outlier, "outlier")
        .when(F.abs(prev_return) >= JUMP, "jump")
        .when(F.abs(prev_return) >= USUAL, "usual")
        .otherwise("quiet")
    )
    return (
        daily_rates.withColumn("level", log("rate"))
        .select(
            *SERIES_DAY,
            lag("rate").over(window).alias("prev_rate"),
            col("rate").alias("actual_rate"),
            (col("level") - lag1).alias("actual_move"),
            (lag1 - lag2).alias("move"),
            (lag1 - median).alias("distance"),
            datediff("date_val", lag("date_val", 2).over(window)).alias("span"),
        )
        .where(col("span") == 2)
        .withColumns(
            {
                "situation": regime,
                "signal": when(is_outlier, distance).otherwise(prev_return),
            }
        )
        .drop("move", "distance", "span")
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit one ``weight`` per ``situation``, minimizing absolute error for robustness to bad values.

    The solution is the weighted median of ``actual_move / signal``, with each example weighted by ``abs(signal)``.
    It is computed from a fixed-size histogram whose decimal sums are independent of row order.
    """
    clipped_ratio = greatest(
        least(col("actual_move") / col("signal"), lit(1.0)), lit(-1.0)
    )
    regime_window = Window.partitionBy("situation")
    reaches_median = 2 * F.sum("mass").over(regime_window.orderBy("step")) >= F.sum(
        "mass"
    ).over(regime_window)
    return (
        examples.where(col("signal") != 0)
        .groupBy(
            "situation", rint(clipped_ratio * _WEIGHT_STEPS).cast("int").alias("step")
        )
        .agg(F.sum(F.abs("signal").cast("decimal(14,10)")).alias("mass"))
        .withColumn("past_half", reaches_median)
        .where("past_half")
        .groupBy("situation")
        .agg((F.min("step") / _WEIGHT_STEPS).alias("weight"))
    )


def predict(examples: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add ``predicted_rate``, falling back to the previous rate for regimes without a weight."""
    prev_rate = col("prev_rate").cast("double")
    cases = (
        when(col("situation") == regime, weight) for regime, weight in weights.items()
    )
    weight = coalesce(*cases, lit(0.0))
    return examples.withColumn(
        "predicted_rate", prev_rate * exp(weight * col("signal"))
    )


def train_and_test(daily_rates: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Train on days before ``test_from``, save the model and its test errors, and forecast the held-out days.

    The error metric is the mean absolute log ratio of predicted to actual rate; the baseline predicts no change.
    """
    examples = materialize(build_examples(daily_rates))
    model_table = StoredTable(daily_rates.sparkSession, f"{folder}/model")
    weights = dict(
        model_table.replace(fit(examples.where(col("date_val") < test_from))).collect()
    )
    forecasts = predict(examples.where(col("date_val") >= test_from), weights)
    metrics = forecasts.agg(
        count("*").alias("test_rows"),
        avg(F.abs(log(col("predicted_rate") / col("actual_rate")))).alias(
            "model_error"
        ),
        avg(F.abs("actual_move")).alias("baseline_error"),
    )
    report_errors(metrics, model_table.path, folder)
    return forecasts.select(*SERIES_DAY, "prev_rate", "actual_rate", "predicted_rate")
