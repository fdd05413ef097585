"""Command-line interface: one subcommand per scheduled job, and ``query`` for everything else."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rateflow.functions.dates import timestamp_lit
from rateflow.plans import daily_run
from rateflow.plans.extract.requests import submit_requests
from rateflow.plans.extract.run import COUNTED, DAILY, ExtractRun
from rateflow.plans.landing import load, payloads
from rateflow.plans.landing.housekeeping import LandingCopy, run_cycle
from rateflow.plans.models import build, views
from rateflow.plans.quality.checks import CheckFailedError
from rateflow.plans.quality.health import check_health
from rateflow.registry import QUERIES, STREAM_JOBS
from rateflow.session import build_session
from rateflow.sources import schemas
from rateflow.sources.catalog import Catalog
from rateflow.sources.folders import FeedFolders
from rateflow.sources.service import RateService
from rateflow.sources.stored import Batch, StoredTable
from rateflow.sources.workspace import temporary_steps
from rateflow.streaming.landing import LandingLoad
from rateflow.streaming.runner import MAX_BATCH_BYTES, read_stream

logger = logging.getLogger(__name__)


def _cmd_request(spark: SparkSession, args: Namespace) -> DataFrame:
    """Submit a request for the given dates, to be fetched by the process's next extract run."""
    requests_df = spark.createDataFrame(
        [(args.process, args.dates)], "process_name string, dates array<date>"
    )
    return submit_requests(
        _create_catalog(spark, args).stored_copy("ct_request_info", args.target),
        requests_df,
        datetime.now(UTC),
    )


def _cmd_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process pending requests: write their files to the landing folders and update the control tables."""
    rules = COUNTED if args.counted else DAILY
    service = _create_rate_service(args)
    job = ExtractRun(
        _create_catalog(spark, args),
        args.target,
        args.run_time,
        rules,
        args.landing,
        args.errors,
        service,
    )
    return job.run().verdicts.groupBy("status", "problem").count()


def _cmd_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append each new payload file of the landing folders to the raw table."""
    raw_table = load.raw_table(spark, args.raw)
    quarantine_table = load.raw_table(spark, args.quarantine)
    return load.load_new_files(
        FeedFolders(spark, args.landing), raw_table, quarantine_table
    ).drop("data")


def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the payloads loaded since the last upsert into the wide table."""
    raw_table = load.raw_table(spark, args.raw)
    wide_table = payloads.wide_table(spark, args.wide)
    batch = Batch(payloads.RAW_VERSION, raw_table.version())
    payloads.upsert_wide(
        wide_table, raw_table.written_since(wide_table.last_batch(batch.writer)), batch
    )


def _cmd_build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the staging, daily, weekly and fact models and run their checks."""
    return build.build_and_publish(
        _create_catalog(spark, args), args.target, args.run_time, args.full_refresh
    )


def _cmd_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the extract, load and model steps in sequence."""
    return daily_run.run_daily(
        _create_catalog(spark, args),
        args.target,
        args.run_time,
        args.landing,
        _create_rate_service(args),
    )


def _cmd_health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run health checks on the job tables in the target folder. The run time defaults to the current time."""
    health = check_health(
        _create_catalog(spark, args), args.target, _resolve_run_time(args)
    )
    if args.strict:
        health.require()
    return health.summary


def _cmd_view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a published view in sorted order, or export it as plain Parquet."""
    return views.open_view(spark, args.target, args.view, in_order=True)


def _cmd_cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run purge, load, archive and expire in sequence, and report the file outcomes for this run."""
    landing_copy = LandingCopy(spark, args.copy)
    run_cycle(
        FeedFolders(spark, args.landing),
        landing_copy,
        load.raw_table(spark, args.raw),
        args.run_time,
    )
    return landing_copy.account().where(
        col("fate_time") == timestamp_lit(args.run_time)
    )


def _cmd_purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """In the copy of the landing folders, quarantine the payloads that report no success."""
    return _open_landing_copy(spark, args).purge(_resolve_run_time(args))


def _cmd_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """In the copy of the landing folders, move every top-level file into backup/."""
    return (
        _open_landing_copy(spark, args).archive(_resolve_run_time(args)).drop("content")
    )


def _cmd_expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """In the copy of the landing folders, drop the backups that are past their retention."""
    return _open_landing_copy(spark, args).expire(_resolve_run_time(args))


def _cmd_quarantined(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the files that the copy of the landing folders has purged or can't read."""
    return LandingCopy(spark, args.copy).quarantine()


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Write what the copy of the landing folders holds now as files, in a new folder."""
    FeedFolders(spark, args.to).fill(LandingCopy(spark, args.copy).files())


def _cmd_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on Parquet files arriving in its source table folders."""
    catalog = _create_catalog(spark, args)
    job = STREAM_JOBS[args.job].for_catalog(catalog, args.target)
    streams = (
        read_stream(
            spark, catalog.path(name), schemas.SCHEMAS_BY_TABLE[name], args.batch_bytes
        )
        for name in job.reads
    )
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def _cmd_watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the payload files of the landing folders as a stream."""
    job = LandingLoad(spark, args.target, FeedFolders(spark, args.landing))
    job.start(job.stream(), every=args.every).awaitTermination()
    return job.result().drop("data")


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query. The run time defaults to the current time."""
    query = QUERIES[args.name]
    accepted_params = inspect.signature(query).parameters.keys()
    kwargs = {
        name: value
        for name in ("target", "run_time", "full_refresh", "strict")
        if (value := vars(args)[name])
    }
    if unsupported_params := sorted(kwargs.keys() - accepted_params):
        raise SystemExit(f"{args.name} takes no {' and no '.join(unsupported_params)}.")
    if "run_time" in accepted_params:
        kwargs.setdefault("run_time", datetime.now(UTC))
    catalog = _create_catalog(spark, args)
    return query(spark, catalog.kept_in(args.kept) if args.kept else catalog, **kwargs)


def _cmd_show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored table, or export it as plain Parquet."""
    return StoredTable(spark, args.path).read()


def _cmd_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders that a stored table no longer needs."""
    for folder in StoredTable(spark, args.path).unused_folders():
        print(folder)


def _create_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    return Catalog(spark, args.source, dict(args.table or ()))


def _resolve_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


def _open_landing_copy(spark: SparkSession, args: Namespace) -> LandingCopy:
    landing_copy = LandingCopy(spark, args.copy)
    landing_copy.take_in(FeedFolders(spark, args.landing), _resolve_run_time(args))
    return landing_copy


def _create_rate_service(args: Namespace) -> RateService | None:
    return (
        RateService(args.service, args.connections, args.pause)
        if args.service
        else None
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in schemas.SCHEMAS_BY_TABLE or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH with one of the names {', '.join(schemas.SCHEMAS_BY_TABLE)}"
        )
    return name, path


_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a query from 'rateflow list'",
    },
    "job": {"choices": STREAM_JOBS},
    "view": {"choices": views.VIEWS},
    "process": {"help": "the process name of a feed"},
    "dates": {"type": date.fromisoformat, "nargs": "+", "metavar": "DATE"},
    "path": {"help": "the stored table"},
    "--source": {"help": "the folder that holds each source table as <name>.parquet"},
    "--table": {
        "type": _parse_table_location,
        "action": "append",
        "metavar": "NAME=PATH",
        "help": "a table kept elsewhere",
    },
    "--target": {
        "help": "the folder for the job's own tables; give the same one on every run"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run; repeat it to finish a stopped run",
    },
    "--landing": {"help": "the folder that holds one landing folder per feed id"},
    "--errors": {"help": "the folder for the texts of failed fetches"},
    "--service": {
        "metavar": "URL",
        "help": "call this address, with {date} in it, instead of reading api_responses",
    },
    "--connections": {
        "type": int,
        "default": RateService.connections,
        "help": "how many calls may run at once",
    },
    "--pause": {
        "type": float,
        "default": RateService.pause_seconds,
        "help": "seconds to wait after each call",
    },
    "--raw": {"help": "the stored table of loaded files"},
    "--wide": {"help": "the stored wide table"},
    "--quarantine": {"help": "the stored table for files that are set aside"},
    "--copy": {
        "help": "the folder for the jobs' own copy of the landing folders; give the same one on every run"
    },
    "--to": {"help": "the new folder"},
    "--kept": {
        "metavar": "TARGET",
        "help": "read the tables that jobs keep there instead of their sources",
    },
    "--batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "how much of a source one batch takes at most",
    },
    "--every": {
        "help": "keep running at this interval, such as '15 minutes', instead of stopping when caught up"
    },
    "--counted": {
        "action": "store_true",
        "help": "retry all failed requests and count failed dates in the verdict",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the weekly model instead of merging into it",
    },
    "--strict": {
        "action": "store_true",
        "help": "exit with status 1 if a check doesn't pass",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}

_EXTRACT_OPTIONS = "--table --landing --service --connections --pause --output"

# Maps each subcommand to (handler, required arguments, optional arguments).
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str, str]
] = {
    "daily": (_cmd_daily, "--source --target --run-time", _EXTRACT_OPTIONS),
    "request": (_cmd_request, "process dates --source --target", "--table --output"),
    "extract": (
        _cmd_extract,
        "--source --target --run-time",
        f"{_EXTRACT_OPTIONS} --errors --counted",
    ),
    "load": (_cmd_load, "--landing --raw --quarantine", "--output"),
    "upsert": (_cmd_upsert, "--raw --wide", ""),
    "build": (
        _cmd_build,
        "--source --target --run-time",
        "--table --full-refresh --output",
    ),
    "health": (
        _cmd_health,
        "--source --target",
        "--table --run-time --strict --output",
    ),
    "view": (_cmd_view, "view --target", "--output"),
    "cycle": (_cmd_cycle, "--landing --copy --raw --run-time", "--output"),
    "purge": (_cmd_purge, "--landing --copy", "--run-time --output"),
    "archive": (_cmd_archive, "--landing --copy", "--run-time --output"),
    "expire": (_cmd_expire, "--landing --copy", "--run-time --output"),
    "quarantined": (_cmd_quarantined, "--copy", "--output"),
    "export": (_cmd_export, "--copy --to", ""),
    "stream": (
        _cmd_stream,
        "job --source --target",
        "--table --every --batch-bytes --output",
    ),
    "watch": (_cmd_watch, "--landing --target", "--every --output"),
    "query": (
        _cmd_query,
        "name --source",
        "--table --kept --target --run-time --full-refresh --strict --output",
    ),
    "show": (_cmd_show, "path", "--output"),
    "unused": (_cmd_unused, "path", ""),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rateflow",
        description="Extract, load, model and monitor daily exchange rates.",
        epilog="@FILE stands for the arguments in a file, one per line. Use it for an address with an access key.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="Name the ready-made queries and say what each does."
    )
    for name, (handler, required_args, optional_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in required_args.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in optional_args.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rateflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"rateflow {args.command}")
    try:
        with temporary_steps(spark):
            result = args.run(spark, args)
            if result is not None and args.output:
                result.write.parquet(args.output)
            elif result is not None:
                result.show(truncate=40)
    except CheckFailedError as exc:
        logger.error("%s", exc)
        return 1
    return 0
