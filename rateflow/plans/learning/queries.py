"""Entry points for running the machine learning models on a folder of source tables.

The three predictors save the fitted model and a ``test_errors`` table in a folder named after the query.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rateflow.plans.analytics.market import filter_listed_pairs
from rateflow.plans.history.current import get_valid_daily_rates
from rateflow.plans.learning import behavior, failures, forecast, slopes
from rateflow.sources.catalog import Catalog, output_folder


def next_day_rate_forecast(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    test_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Train a model to forecast each series one day ahead, and forecast the held-out days."""
    daily_rates = get_valid_daily_rates(Catalog(spark, folder)["rate_history"])
    return forecast.train_and_test(
        daily_rates, test_from, f"{output_folder(spark, target)}/next_day_rate_forecast"
    )


def weekly_slope_classifier(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    test_from: date = date(2025, 6, 2),
) -> DataFrame:
    """Train a classifier for a series' next weekly slope, and return class probabilities for the held-out weeks."""
    daily_rates = get_valid_daily_rates(Catalog(spark, folder)["rate_history"])
    return slopes.train_and_test(
        daily_rates,
        test_from,
        f"{output_folder(spark, target)}/weekly_slope_classifier",
    )


def fetch_failure_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    test_from: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Train a model to predict the failure probability of a rate API call, and score the held-out calls."""
    catalog = Catalog(spark, folder)
    model_folder = f"{output_folder(spark, target)}/fetch_failure_model"
    return failures.train_and_test(
        catalog["api_responses"], catalog["rate_feeds"], test_from, model_folder
    )


def currency_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the listed currencies into four clusters, from pegged to volatile."""
    catalog = Catalog(spark, folder)
    return behavior.cluster_pairs_by_behavior(
        get_valid_daily_rates(
            filter_listed_pairs(catalog["rate_history"], catalog["currency_pairs"])
        )
    )
