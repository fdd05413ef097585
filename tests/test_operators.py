"""Tests comparing the operators with brute-force results, including the separate code paths for hot keys."""

from itertools import combinations
from random import Random
from statistics import correlation, median_low

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from rateflow.operators.components import connected_components
from rateflow.operators.correlation import pairwise_correlation
from rateflow.operators.keyed import max_row_per_key_in_groups, with_sequential_ids
from rateflow.operators.ordered import OrderedGroups
from rateflow.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    skew_aware_lookup,
    split_hot_groups,
)
from rateflow.session import changed_settings, run_concurrently
from tests.support import (
    days_from,
    make_dataframe,
    collect_sorted_rows,
    partition_sizes,
)

GROUP_KEYS = ["hot"] * 300 + [None] * 201 + ["a", "b", "b", "c", "c", "c"]


def make_skewed_dataframe(spark, num_rows=600_000):
    """Build a DataFrame where key 0 has a third of the rows and the other keys have a few dozen each."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10_007 + 1)
    return spark.range(num_rows, numPartitions=8).withColumns(
        {"key": key, "day": col("id") % 50}
    )


def test_split_hot_groups_keeps_groups_intact(spark):
    ordinary_df, hot_df = split_hot_groups(make_skewed_dataframe(spark), ["key"])
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [(0, 200_000)]
    assert ordinary_df.count() == 400_000
    assert split_hot_groups(ordinary_df, ["key"])[1] is None


def test_all_groups_too_large_for_one_task_are_split(spark):
    df = spark.range(24_000).withColumn("key", col("id") % 24)
    with changed_settings(spark, {TASK_ROWS_SETTING: 2000, MIN_HOT_ROWS_SETTING: 100}):
        groups = OrderedGroups.of(df, ["key"], ["id"]).greatest_before("before", "id")
        assert groups.ordinary.isEmpty()
        sizes = partition_sizes(groups.rows().where("before = id - 24"))
    assert sum(sizes) == 24_000 - 24
    assert len(sizes) > 8


def test_max_row_per_key_matches_group_by_on_skewed_data(spark):
    df = make_skewed_dataframe(spark)
    actual_df = max_row_per_key_in_groups(df, ["key"], "day", ["id"]).select(
        "key", "day", "id"
    )
    expected_df = df.groupBy("key", "day").agg(F.max("id"))
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )


def test_lookup_allows_aqe_skew_join_between_aggregations(spark):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with changed_settings(spark, skew_join_settings):
        df = make_skewed_dataframe(spark)
        joined_df = skew_aware_lookup(
            df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        result_df = joined_df.groupBy("key").agg(count_if(col("id") < col("last")))
        assert dict(result_df.collect())[0] == 199_999
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(params=[10, 10**6], ids=["hot", "ordinary"])
def cut(request, spark):
    """Return an OrderedGroups factory for ``key, place, value`` rows, parametrized with and without skew handling."""

    def make_groups(rows, order_by, pre_aggregate):
        with changed_settings(spark, {MIN_HOT_ROWS_SETTING: request.param}):
            groups = OrderedGroups.of(
                make_dataframe(spark, "key string, place int, value int", rows),
                ["key"],
                order_by,
                pre_aggregate,
            )
        assert (groups.hot is not None) == (request.param == 10)
        return groups

    return make_groups


def test_lag_lead_and_running_aggregates_match_brute_force(cut):
    rng = Random(3)
    rows = [
        (key, position, rng.choice([None, rng.randrange(99)]))
        for position, key in enumerate(GROUP_KEYS)
    ]
    expected_neighbors, expected_aggregates = [], []
    for key in dict.fromkeys(GROUP_KEYS):
        _, positions, values = zip(*(row for row in rows if row[0] == key))
        expected_neighbors += zip(positions, [None, *positions], [*positions[1:], None])
        for index, position in enumerate(positions):
            preceding = [value for value in values[:index] if value is not None]
            expected_aggregates.append(
                (
                    position,
                    max(preceding, default=None),
                    min(preceding, default=None),
                    sum(preceding),
                )
            )

    groups = cut(rows + rows[::3], ["place"], DataFrame.distinct)
    with_neighbors = groups.previous("before", "place").following("after", "place")
    assert (
        collect_sorted_rows(with_neighbors.rows(), "place before.place after.place")
        == expected_neighbors
    )
    with_aggregates = (
        groups.greatest_before("high", "value")
        .least_before("low", "value")
        .sum_before("total", "value")
    )
    assert (
        collect_sorted_rows(with_aggregates.rows(), "place high low total")
        == expected_aggregates
    )


def test_median_returns_lower_middle_value(cut):
    rng = Random(3)
    rows = [
        (key, position, rng.randrange(99)) for position, key in enumerate(GROUP_KEYS)
    ]
    groups = cut(rows, ["value"], lambda df: df.groupBy("key", "value").count())
    expected = {
        (key, median_low(value for row_key, _, value in rows if row_key == key))
        for key in GROUP_KEYS
    }
    assert (
        set(collect_sorted_rows(groups.median("middle", "value").rows(), "key middle"))
        == expected
    )


def test_connected_components_handles_long_chains_and_separate_graphs(spark):
    nodes = Random(4).sample(range(500), 500)
    edges = [("chain", *edge) for edge in zip(nodes, nodes[1:])] + [
        ("few", 1, 2),
        ("few", 2, 1),
        ("few", 7, 7),
    ]
    actual_df = connected_components(
        make_dataframe(spark, "graph string, node int, other int", edges)
    )
    expected_chain = [("chain", node, 0) for node in range(500)]
    assert collect_sorted_rows(actual_df) == [
        *expected_chain,
        ("few", 1, 1),
        ("few", 2, 1),
        ("few", 7, 7),
    ]


def test_pairwise_correlation_uses_overlapping_dates(spark):
    rng, days = Random(5), days_from("2023-12-01", 70)
    series = {
        name: {day: rng.gauss(1e3, 1) for day in rng.sample(days, 50)} for name in "abc"
    }
    series["flat"] = dict.fromkeys(days, 0.1)
    points = [
        (name, day, value)
        for name, values in series.items()
        for day, value in values.items()
    ]
    actual_df = pairwise_correlation(
        make_dataframe(spark, "pair string, day date, move double", points),
        "pair",
        "day",
        "move",
    )
    expected = []
    for first, second in combinations(series, 2):
        common_days = series[first].keys() & series[second].keys()
        aligned_values = (
            [series[name][day] for day in common_days] for name in (first, second)
        )
        expected.append(
            (
                first,
                second,
                len(common_days),
                (
                    None
                    if second == "flat"
                    else pytest.approx(correlation(*aligned_values))
                ),
            )
        )
    assert collect_sorted_rows(actual_df) == expected


def test_sequential_ids_continue_from_max_id_without_gaps(spark):
    df = (
        spark.range(1000, numPartitions=7)
        .toDF("value")
        .where("value < 20 OR value > 700")
    )
    numbered_df = with_sequential_ids(
        df, make_dataframe(spark, "id bigint", [(None,), (41,), (3,)])
    )
    assert collect_sorted_rows(numbered_df, "id") == [
        (row_id,) for row_id in range(42, 42 + 319)
    ]


def test_concurrent_steps_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
