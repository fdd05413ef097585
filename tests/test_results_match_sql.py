"""Tests comparing each query that has an exact result with its reference SQL on sample, edge-case and empty data.

The edge-case ("odd") dataset simulates a large table: broadcast joins are disabled and even small groups are treated
as hot. The physical plans of those runs are also checked, including the plans of every DataFrame they write.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from rateflow.operators.skew import MIN_HOT_ROWS_SETTING
from rateflow.plans import sql as chain
from rateflow.plans.analytics import sql as analytics
from rateflow.plans.extract import sql as extract
from rateflow.plans.history import sql as history
from rateflow.plans.landing import sql as landing
from rateflow.plans.models import sql as models
from rateflow.plans.quality import sql as quality
from rateflow.registry import QUERIES
from rateflow.streaming import sql as streaming
from tests.support import Tables, assert_tables_equal, run_sql

SQL = {
    name: getattr(module, name.upper())
    for module in (
        chain,
        extract,
        landing,
        models,
        quality,
        history,
        analytics,
        streaming,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "backfill_requests": extract.BACKFILL_REQUESTS_WITHOUT_IDS,
    "week_over_week_change": models.WEEK_OVER_WEEK,
}

# When a session sets this key to a query name, its physical plans are recorded under that name.
PLANS_OF_CONF_KEY = "spark.rateflow.test.plansOf"

SCORED_MODELS = (
    "next_day_rate_forecast",
    "weekly_slope_classifier",
    "fetch_failure_model",
)
NONDETERMINISTIC_COLUMNS = {
    "backfill_requests": ["id"],
    "week_over_week_change": ["run_timestamp"],
}

SETTINGS = {
    "sample": {"spark.sql.codegen.wholeStage": "true"},
    "odd": {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HOT_ROWS_SETTING: "5"},
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(spark, sample, odd, tmp_path_factory):
    return {
        "sample": sample,
        "odd": odd,
        "empty": Tables(spark, tmp_path_factory.mktemp("empty") / "source").folder,
    }


@pytest.fixture(scope="module")
def plans(spark):
    """Yield physical plans keyed by query name, recorded whenever ``DataFrame.write`` is accessed."""
    plans_by_query = defaultdict(list)
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def recording_write(df):
        if query_name := df.sparkSession.conf.get(PLANS_OF_CONF_KEY, None):
            plans_by_query[query_name].append(physical_plan(df))
        return original_write(df)

    with patch.object(dataframe_cls, "write", property(recording_write)):
        yield plans_by_query


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def results(spark, folders, plans, request):
    """Yield query result futures for the selected tests.

    Small queries spend most of their time waiting, so they run concurrently, each in its own session.
    """

    def run_query(name, data):
        session = spark.newSession()
        for setting, value in SETTINGS[data].items():
            session.conf.set(setting, value)
        if data == "odd":
            session.conf.set(PLANS_OF_CONF_KEY, name)
        result_df = QUERIES[name](session, folders[data])
        plans[name].append(physical_plan(result_df))
        return result_df.drop(*NONDETERMINISTIC_COLUMNS.get(name, [])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_result_matches_reference_sql(results, folders, name, data):
    expected = run_sql(SQL[name], folders[data])
    assert_tables_equal(results[name, data].result(), expected)
    assert expected.num_rows > 0 or data == "empty"


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
@pytest.mark.parametrize("data", ["odd", "empty"])
def test_query_without_reference_sql_returns_no_nulls(results, name, data):
    result = results[name, data].result()
    assert all(column.null_count == 0 for column in result.columns)
    assert result.num_rows == 0 or data != "empty"


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["odd"])
def test_plans_avoid_cross_joins_single_partitions_and_row_wise_python_udfs(
    results, plans, name, data
):
    results[name, data].result()
    plan_text = "\n".join(plans[name])
    if name in SCORED_MODELS:
        # Allow the single-partition shuffle for the one-row test error: each task sends only partial aggregates.
        plan_text = re.sub(
            r"SinglePartition.*\n.*HashAggregate\(keys=\[\], functions=\[partial_",
            "",
            plan_text,
        )
    assert not re.findall(
        ".*(?:Cartesian|NestedLoop|SinglePartition|BatchEvalPython).*", plan_text
    )
