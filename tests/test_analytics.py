"""Tests for analytics with no SQL equivalent.

Estimates are checked against exact values, and regime detection against injected change points.
"""

import math
from datetime import date
from itertools import accumulate
from random import Random

import pytest

from rateflow.functions.sql import whole_seconds_between
from rateflow.operators.skew import MIN_HOT_ROWS_SETTING, TASK_ROWS_SETTING
from rateflow.plans.analytics import anomalies, queries, sql
from rateflow.plans.history.current import get_valid_daily_rates
from rateflow.session import changed_settings
from tests.support import (
    make_reverse_order_log,
    make_change_log,
    collect_sorted_rows,
    run_sql,
    partition_sizes,
)


def assert_within_ranks(estimates, probabilities, sorted_values, slack):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(1, math.floor((probability - slack) * len(sorted_values)))
        max_rank = min(
            len(sorted_values), math.ceil((probability + slack) * len(sorted_values))
        )
        assert (
            sorted_values[min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-9
        )


@pytest.fixture(params=["large", "odd"])
def folder(request, data_dir, odd):
    """Provide the largest sample as well as the edge-case dataset, since sketches are exact on small inputs."""
    return odd if request.param == "odd" else f"{data_dir}/sf0.1"


def test_change_quantiles_are_within_rank_tolerance(spark, folder):
    exact_table = run_sql(
        f"WITH {sql.DAILY_MOVES} SELECT pair, list(change ORDER BY change) FROM moves GROUP BY 1",
        folder,
    )
    changes = dict(zip(*exact_table.to_pydict().values()))
    actual = collect_sorted_rows(queries.daily_change_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (pair, len(values)) for pair, values in changes.items()
    )
    for pair, _, *estimates in actual:
        assert_within_ranks(
            estimates, (0.01, 0.05, 0.5, 0.95, 0.99), changes[pair], slack=0.002
        )


def test_delay_quantiles_are_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT provider, strftime(date_val, '%Y-%m-01'),
               list_sort(list({whole_seconds_between("date_val::TIMESTAMP", "updated_at")}))
        FROM (SELECT DISTINCT * FROM rate_history) JOIN rate_feeds USING (feed_id) GROUP BY 1, 2
    """
    delays = {
        tuple(key): values
        for *key, values in zip(*run_sql(exact_sql, folder).to_pydict().values())
    }
    actual = collect_sorted_rows(queries.load_delay_quantiles(spark, folder))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(values), values[-1]) for key, values in delays.items()
    )
    for row in actual:
        assert_within_ranks(row[4:], (0.5, 0.9, 0.99), delays[row[:2]], slack=0.005)


def test_coverage_estimates_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT pair, period, min(date_val)::VARCHAR, max(date_val)::VARCHAR, count(DISTINCT feed_id),
               count(DISTINCT (feed_id, date_val))
        FROM (SELECT *, unnest([strftime(date_val, '%Y-%m'), strftime(date_val, '%Y'), 'all']) AS period
              FROM rate_history WHERE rate > 0)
        GROUP BY 1, 2
    """
    expected = [
        (*row[:4], *(pytest.approx(count, rel=0.05, abs=2) for count in row[4:]))
        for row in sorted(zip(*run_sql(exact_sql, folder).to_pydict().values()))
    ]
    assert (
        collect_sorted_rows(queries.pair_coverage_estimates(spark, folder)) == expected
    )


def test_exponential_smoothing_matches_recurrence_over_100_years(spark, tables):
    rng = Random(6)
    rates = [rng.randint(1, 1000) if rng.random() < 0.1 else ... for _ in range(36_500)]
    rates[9_000:20_000] = [...] * 11_000
    tables.put(
        "rate_history", make_change_log({"USDGBP": rates}, first_day="1925-01-01")
    )
    expected, last_day = [], None
    for day, rate in enumerate(rates):
        if rate is not ...:
            decay = 0.9 ** (day - last_day) if expected else 0
            expected.append(
                decay * (expected[-1] if expected else 0) + (1 - decay) * rate
            )
            last_day = day
    actual = collect_sorted_rows(
        queries.smoothed_rates(spark, tables.folder), "date_val smoothed_rate"
    )
    assert [value for _, value in actual] == pytest.approx(expected, rel=1e-10)


def test_detects_regime_changes_and_ignores_transient_changes(spark, tables):
    rng, change_day = Random(7), 100

    def sample_returns(volatility, days=100):
        return [rng.gauss(0, volatility) for _ in range(days)]

    def to_rates(log_returns):
        return [
            20 * math.exp(cumulative_return)
            for cumulative_return in accumulate(log_returns)
        ]

    regime_change_series = {
        "devaluation": to_rates([*sample_returns(0.003), 0.3, *sample_returns(0.003)]),
        "revaluation": to_rates([*sample_returns(0), -0.1, *sample_returns(0)]),
        "peg_broken": to_rates(sample_returns(0) + sample_returns(0.004)),
        "peg_started": to_rates(sample_returns(0.004) + sample_returns(0)),
        "volatility_rose": to_rates(sample_returns(0.001) + sample_returns(0.008)),
        "volatility_fell": to_rates(sample_returns(0.008) + sample_returns(0.001)),
    }
    control_series = {
        "steady": to_rates(sample_returns(0.005, 300)),
        "pegged": to_rates(sample_returns(0, 200)),
        "slipped point": to_rates(
            [
                *sample_returns(0.003),
                math.log(10),
                -math.log(10),
                *sample_returns(0.003),
            ]
        ),
        "bad for three days": to_rates(
            [*sample_returns(0.003), 0.4, 0, 0, -0.4, *sample_returns(0.003)]
        ),
        "stuck for a while": to_rates(
            sample_returns(0.003) + sample_returns(0, 12) + sample_returns(0.003)
        ),
        "catching up": to_rates(
            [*sample_returns(0.01), *sample_returns(0, 20), 0.12, *sample_returns(0.01)]
        ),
        "turbulent month": to_rates(
            sample_returns(0.002) + sample_returns(0.012, 35) + sample_returns(0.002)
        ),
        "outage": [
            ... if 90 < day < 120 else rate
            for day, rate in enumerate(to_rates(sample_returns(0.005, 200)))
        ],
    }
    tables.put(
        "rate_history",
        make_change_log(regime_change_series | control_series, first_day="2024-01-01"),
    )
    actual = queries.rate_regime_changes(spark, tables.folder).collect()
    assert sorted((row.pair, row.kind) for row in actual) == sorted(
        (kind, kind) for kind in regime_change_series
    )
    for row in actual:
        tolerance_days = 5 if row.kind.startswith("volatility") else 0
        assert (
            abs((row.change_date - date(2024, 1, 1)).days - change_day)
            <= tolerance_days
        )


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_constant_rate_run_partition_sizes_stay_bounded_as_series_count_grows(
    spark, size
):
    with changed_settings(spark, {TASK_ROWS_SETTING: 1000, MIN_HOT_ROWS_SETTING: 100}):
        sizes = partition_sizes(
            anomalies.detect_constant_rate_runs(
                get_valid_daily_rates(make_reverse_order_log(spark, size))
            ).where("usual AND run_days = 10")
        )
    assert sum(sizes) == size // 10
    assert max(sizes) < 150
