"""Disable automatic broadcast joins and partition coalescing so small tables execute like large ones."""

import pytest

from rateflow.session import changed_settings


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, conf):
        yield
