"""The ready-made queries and the streaming jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rateflow.plans.analytics import queries as analytics
from rateflow.plans.daily_run import daily_run_end_to_end, daily_run_health_check
from rateflow.plans.extract import queries as extract
from rateflow.plans.history import queries as history
from rateflow.plans.landing import queries as landing
from rateflow.plans.learning import queries as learning
from rateflow.plans.models import queries as models
from rateflow.plans.quality import queries as quality
from rateflow.streaming import queries as streaming
from rateflow.streaming.completion import RequestCompletion
from rateflow.streaming.quotes import DailyMoveAlerts, LatestRates, QuoteIntake
from rateflow.streaming.responses import DateLedger, FailureWindows, Outages
from rateflow.streaming.runner import StreamJob
from rateflow.streaming.weekly import WeekOverWeek

# Each query takes a session and the folder of the source tables, and any other argument has a default.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    daily_run_end_to_end.__name__: daily_run_end_to_end,
    daily_run_health_check.__name__: daily_run_health_check,
    **{
        name: function
        for module in (
            extract,
            landing,
            models,
            quality,
            history,
            analytics,
            learning,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    },
}

# The jobs that run on streams of source tables. The landing load, which reads folders of files, is not one of them.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        QuoteIntake,
        LatestRates,
        DailyMoveAlerts,
        WeekOverWeek,
        DateLedger,
        FailureWindows,
        Outages,
        RequestCompletion,
    )
}
