"""Tests for the ML models: holdout accuracy, data leakage, reproducibility, and persisted outputs."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from rateflow.plans.analytics.sql import DAILY_MOVES
from rateflow.plans.learning import queries
from rateflow.session import changed_settings
from rateflow.sources.stored import StoredTable
from tests.support import (
    assert_tables_equal,
    make_change_log,
    collect_sorted_rows,
    run_sql,
)

OTHER_PARTITIONING = {"spark.sql.shuffle.partitions": 7}
SHARE_COLUMNS = ["flat_share", "moving_share", "jump_share"]


def read_test_errors(spark, target, model_name):
    return StoredTable(spark, f"{target}/{model_name}/test_errors").read().first()


def put_modified_sample(tables, sample, table_name, replace_expr):
    """Write a copy of a sample table with one column replaced by a SQL expression."""
    pq.write_table(
        run_sql(f"SELECT * REPLACE ({replace_expr}) FROM {table_name}", sample),
        tables.catalog.path(table_name),
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, sample, tables, target):
    forecasts_df = queries.next_day_rate_forecast(spark, sample, target)
    previous, actual, predicted = np.log(
        collect_sorted_rows(forecasts_df, "prev_rate actual_rate predicted_rate")
    ).T
    errors = read_test_errors(spark, target, "next_day_rate_forecast")
    assert errors.model_error == pytest.approx(np.abs(predicted - actual).mean())
    assert errors.baseline_error == pytest.approx(np.abs(previous - actual).mean())
    assert errors.model_error < errors.baseline_error
    assert not StoredTable(spark, errors.model_path).read().isEmpty()
    expected_sql = f"""
        WITH {DAILY_MOVES}
        SELECT feed_id, pair, date_val, prev_rate, rate AS actual_rate FROM moves
        SEMI JOIN (SELECT feed_id, pair, date_val + 1 AS date_val FROM moves) USING (feed_id, pair, date_val)
        WHERE date_val >= '2025-06-01'
    """
    assert_tables_equal(
        forecasts_df.drop("predicted_rate"), run_sql(expected_sql, sample)
    )

    tripled_rate_expr = (
        "if(date_val >= '2025-06-20', 3 * rate, rate)::DECIMAL(28,10) AS rate"
    )
    put_modified_sample(tables, sample, "rate_history", tripled_rate_expr)
    with changed_settings(spark, OTHER_PARTITIONING):
        rerun_df = queries.next_day_rate_forecast(spark, tables.folder)
    before_df, after_df = (
        df.where("date_val <= '2025-06-20'").drop("actual_rate")
        for df in (forecasts_df, rerun_df)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_forecast_falls_back_to_previous_rate_without_training_data(spark, tables):
    tables.put(
        "rate_history",
        make_change_log({"USDMXN": [1, 2, 4, 8]}, first_day="2025-06-01"),
    )
    assert collect_sorted_rows(
        queries.next_day_rate_forecast(spark, tables.folder), "prev_rate predicted_rate"
    ) == [(2, 2), (4, 4)]


def test_slope_classifier_beats_class_prior_baseline_without_leakage(
    spark, sample, tables, target
):
    predictions_df = queries.weekly_slope_classifier(spark, sample, target)
    predictions_pdf = predictions_df.toPandas()
    probabilities = predictions_pdf[["p_increase", "p_decrease", "p_same"]].to_numpy()
    one_hot_labels = predictions_pdf[["slope"]].to_numpy() == [
        "INCREASE",
        "DECREASE",
        "SAME",
    ]
    errors = read_test_errors(spark, target, "weekly_slope_classifier")
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert errors.model_error == pytest.approx(
        ((probabilities - one_hot_labels) ** 2).mean()
    )
    assert errors.model_error <= 0.9 * errors.baseline_error
    assert PipelineModel.load(errors.model_path).stages[-1].numClasses == 3

    put_modified_sample(
        tables,
        sample,
        "rate_history",
        "if(date_val >= '2025-06-16' AND rate > 0, 1, rate) AS rate",
    )
    with changed_settings(spark, OTHER_PARTITIONING):
        rerun_df = queries.weekly_slope_classifier(spark, tables.folder)
    before_df, after_df = (
        df.where("first_week_day <= '2025-06-16'").drop("slope")
        for df in (predictions_df, rerun_df)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_failure_model_beats_base_rate_without_target_leakage(
    spark, sample, tables, target
):
    predictions_df = queries.fetch_failure_model(spark, sample, target)
    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df, "failed p_failure")
    ).T
    errors = read_test_errors(spark, target, "fetch_failure_model")
    assert errors.model_error == pytest.approx(((probabilities - labels) ** 2).mean())
    assert errors.model_error <= 0.95 * errors.baseline_error

    is_latest = "row_number() OVER (PARTITION BY process_name, rate_date ORDER BY fetched_at DESC, response_id DESC) = 1"
    put_modified_sample(
        tables,
        sample,
        "api_responses",
        f"if({is_latest} AND fetched_at >= '2025-07-01', '', body) AS body",
    )
    put_modified_sample(tables, sample, "rate_feeds", "provider AS provider")
    with changed_settings(spark, OTHER_PARTITIONING):
        rerun_df = queries.fetch_failure_model(spark, tables.folder)
    assert collect_sorted_rows(
        rerun_df, "response_id p_failure"
    ) == collect_sorted_rows(predictions_df, "response_id p_failure")


def test_failure_probability_defaults_to_half_without_training_data(spark, tables):
    tables.put("rate_feeds", [(1, "usd", "north")], "feed_id process_name provider")
    tables.put("api_responses", [(1, "usd", "2025-07-01", "2025-07-01", None, None)])
    assert collect_sorted_rows(queries.fetch_failure_model(spark, tables.folder)) == [
        (1, True, 0.5)
    ]


def test_clusters_are_compact_and_assign_pairs_to_nearest_centroid(spark, sample):
    clusters = queries.currency_behavior_clusters(spark, sample).toArrow()
    expected_sql = f"""
        WITH {DAILY_MOVES}
        SELECT pair, count(*) AS changes, avg((rate = prev_rate)::INT) AS flat_share,
               avg((abs(rate - prev_rate) * 400 > prev_rate)::INT) AS moving_share,
               avg((abs(rate - prev_rate) * 100 > prev_rate)::INT) AS jump_share
        FROM moves SEMI JOIN currency_pairs USING (pair) GROUP BY pair HAVING changes >= 30
    """
    assert_tables_equal(clusters.drop_columns("cluster"), run_sql(expected_sql, sample))
    points = clusters.to_pandas()[SHARE_COLUMNS].to_numpy()
    labels = clusters["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, tables):
    series = {
        "USDPAB": [1] * 31,
        "USDBMD": [2] * 31,
        "USDMXN": [17, 18] * 16,
        "USDEUR": [1, 2] * 15,
    }
    tables.put("currency_pairs", [(pair,) for pair in series], "pair")
    tables.put("rate_history", make_change_log(series))
    actual = collect_sorted_rows(
        queries.currency_behavior_clusters(spark, tables.folder), "pair cluster"
    )
    assert actual == [("USDBMD", 0), ("USDMXN", 1), ("USDPAB", 0)]
