"""Point-in-time replay of missed extract runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from rateflow.functions.columns import or_default
from rateflow.functions.dates import to_epoch_micros, timestamp_lit
from rateflow.operators.merge import union_all
from rateflow.plans.extract.run import ExtractRun, RecordedService
from rateflow.sources import schemas
from rateflow.sources.catalog import Catalog
from rateflow.sources.stored import Batch, StoredTable, empty_dataframe


def replay_extract_runs(
    catalog: Catalog, target: str, run_times: Sequence[datetime]
) -> DataFrame:
    """Run the extract job at each of the ascending ``run_times``; return ``id, run_time`` of the accepted requests.

    Requests are appended to a copy of the source as they become due, and each run reads that copy and the responses
    available as of its run time. The last run has no cutoff. Finished runs are not repeated on restart.
    """
    spark = catalog.spark
    requests = catalog["ct_request_info"]
    staging_table = StoredTable(
        spark,
        f"{target}/source/ct_request_info",
        initial=empty_dataframe(spark, schemas.REQUESTS),
    )
    replay_catalog = replace(
        catalog, locations={**catalog.locations, "ct_request_info": staging_table.path}
    )

    def is_visible(column: str, run_time: datetime) -> Column:
        return (
            lit(True)
            if run_time == run_times[-1]
            else or_default(col(column) < timestamp_lit(run_time), True)
        )

    accepted_per_run = [empty_dataframe(spark, "id bigint, run_time timestamp_ntz")]
    for run_time in run_times:
        new_requests = requests.where(is_visible("ts_requested", run_time)).join(
            staging_table.read(), "id", "left_anti"
        )
        staging_table.append(new_requests, Batch("release", to_epoch_micros(run_time)))
        service = RecordedService(
            catalog["api_responses"].where(is_visible("fetched_at", run_time))
        )
        run = ExtractRun(replay_catalog, target, run_time, service=service)
        if not run.is_overtaken():
            accepted_requests = run.run().verdicts.where(isnull("problem"))
            accepted_per_run.append(
                accepted_requests.select(
                    "id", timestamp_lit(run_time).alias("run_time")
                )
            )
    return union_all(accepted_per_run)
