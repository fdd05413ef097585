"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from rateflow.plans.models import daily, incremental, weekly
from rateflow.registry import QUERIES
from rateflow.sources.catalog import Catalog
from tests.support import make_dataframe

PER_SERIES_QUERIES = """
    daily_rates_forward_filled missing_date_ranges rate_spike_alerts frozen_rate_runs rate_regime_changes
    period_rate_summaries slope_streaks rolling_rate_statistics smoothed_rates max_drawdown late_correction_impact
""".split()


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        *PER_SERIES_QUERIES,
        "feed_consensus_rates",
        "cross_rates_in_mxn",
        "watermark_missed_rows",
    ],
)
def test_change_log_is_shuffled_once(spark, odd, plan, name):
    assert len(re.findall(r"\d\) Exchange", plan(QUERIES[name](spark, odd)))) == 1


def test_joins_do_not_auto_broadcast_wide_table(spark, odd, capsys):
    wide_df = Catalog(spark, odd)["cv_exchange_rates"]
    reconciliation_df = QUERIES["raw_wide_reconciliation"](spark, odd)
    for df in (
        daily.day_over_day(wide_df),
        weekly.with_week_close(wide_df),
        reconciliation_df,
    ):
        df.explain()
        plan_text = capsys.readouterr().out
        assert "BuildLeft" not in plan_text
        assert "usdmxn" not in plan_text.partition("BroadcastExchange")[2]


def test_weekly_fact_prunes_wide_table_to_four_columns(spark, odd, plan):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan(QUERIES["weekly_change_fact"](spark, odd))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "feed_id",
        "date_val",
        "usdmxn",
        "updated_at",
    ]


def test_status_and_week_range_filters_are_pushed_down(spark, odd, plan):
    assert "StringStartsWith(status,Failed)" in plan(
        QUERIES["pending_requests"](spark, odd)
    )
    weeks_df = make_dataframe(
        spark,
        "feed_id bigint, first_week_day date",
        [(1, "2025-06-02"), (2, "2025-06-09")],
    )
    plan_text = plan(
        incremental.filter_to_weeks(Catalog(spark, odd)["cv_exchange_rates"], weeks_df)
    )
    assert (
        "GreaterThanOrEqual(date_val,2025-06-02), LessThanOrEqual(date_val,2025-06-15)"
        in plan_text
    )
