"""Validate, load and analyse the button presses of exhibition kiosks."""

import argparse
import inspect
import logging
import os
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import SparkSession

from gallerypulse.catalog import JOBS
from gallerypulse.plans.upkeep import initialize_store
from gallerypulse.session import build_session
from gallerypulse.settings import Batching, Rules
from gallerypulse.sources.database import Database
from gallerypulse.sources.feed import Broker, Feed, FolderFeed, KafkaFeed
from gallerypulse.sources.starter import SeedTables
from gallerypulse.sources.tables import DataFolder
from gallerypulse.sources.warehouse import FactStore, Warehouse
from gallerypulse.streaming.etl import StreamEtl
from gallerypulse.streaming.job import FeedJob
from gallerypulse.streaming.monitors import (
    KioskStatus,
    QualityCounters,
    ReleasedBatches,
    SiteCoverage,
)
from gallerypulse.streaming.press_log import PressArchive
from gallerypulse.streaming.ratings import HourlyRatings, KioskVisits
from gallerypulse.streaming.requests import EmergencyAlerts, Escalations, RequestSurges

LIVE_TABLES: dict[str, type[FeedJob]] = {
    "presses": PressArchive,
    "quality": QualityCounters,
    "status": KioskStatus,
    "coverage": SiteCoverage,
    "batches": ReleasedBatches,
    "ratings": HourlyRatings,
    "visits": KioskVisits,
    "alerts": EmergencyAlerts,
    "surges": RequestSurges,
    "escalations": Escalations,
}

_CREDENTIAL_ENV_VARS = {
    "user": "GALLERYPULSE_DB_USER",
    "password": "GALLERYPULSE_DB_PASSWORD",
}


def _build_store(spark: SparkSession, options: argparse.Namespace) -> FactStore:
    if options.warehouse:
        return Warehouse(spark, options.warehouse, _build_rules(options))
    if not options.jdbc_url:
        raise SystemExit("this needs --warehouse or --jdbc-url")
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(
        spark, options.jdbc_url, credentials, renamed=dict(options.table_name)
    )


def _build_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    if options.topic:
        return KafkaFeed(spark, Broker.from_environment(), options.topic)
    return FolderFeed(spark, options.feed_folder)


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(now=options.now, highest_site=options.highest_site)


def _run_until_stopped(job: FeedJob, options: argparse.Namespace) -> None:
    if options.compact:
        job.compact()
    if options.drain:
        job.drain()
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    with job.running() as query:
        while query.isActive and not stop_event.is_set():
            stop_event.wait(1)


def setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recreate the seven tables and populate the dimensions."""
    source = DataFolder(spark, options.folder) if options.folder else SeedTables(spark)
    initialize_store(
        source, _build_store(spark, options), _build_rules(options), options.work_dir
    )


def reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Truncate both fact tables and restart their ids."""
    _build_store(spark, options).reset_facts()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the fact tables and list obsolete folders. Run only while no load is active."""
    for folder in _build_store(spark, options).compact_facts():
        print(folder)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the feed into the fact tables until interrupted."""
    job = StreamEtl(
        _build_feed(spark, options),
        options.work_dir,
        _build_rules(options),
        _build_store(spark, options),
        batching=Batching(options.batch_size, options.max_wait),
    )
    _run_until_stopped(job, options)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a live table up to date with the feed until interrupted, then show its first rows."""
    job_class = LIVE_TABLES[options.table]
    job_kwargs = (
        {"dimensions": _build_store(spark, options)}
        if _accepts_parameter(job_class, "dimensions")
        else {}
    )
    job = job_class(
        _build_feed(spark, options),
        options.work_dir,
        _build_rules(options),
        **job_kwargs,
    )
    _run_until_stopped(job, options)
    job.result().show(truncate=False)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job once, and show or save its result."""
    job = JOBS[options.job]
    if not options.folder and job.__annotations__["source"] is str:
        raise SystemExit(
            f"{options.job} streams the messages of a data folder; give it --folder"
        )
    job_kwargs = (
        {"rules": _build_rules(options)} if _accepts_parameter(job, "rules") else {}
    )
    if options.folder and options.jdbc_url and _accepts_parameter(job, "database"):
        job_kwargs["database"] = _build_store(spark, options)
    elif _accepts_parameter(job, "database"):
        raise SystemExit(
            f"{options.job} loads a --folder into a --jdbc-url; give it both"
        )
    elif bool(options.folder) == bool(options.warehouse or options.jdbc_url):
        raise SystemExit(
            f"{options.job} reads one of --folder, --warehouse and --jdbc-url"
        )
    for name in ("work_dir", "train_before"):
        if value := getattr(options, name):
            if not _accepts_parameter(job, name):
                raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
            job_kwargs[name] = value
    result_df = job(spark, options.folder or _build_store(spark, options), **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _at_least_one(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_store_options(command: argparse.ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="the database's own name for one of the seven tables",
    )
    add_argument = command.add_mutually_exclusive_group(required=required).add_argument
    add_argument("--warehouse", help="folder of the Parquet warehouse")
    add_argument(
        "--jdbc-url",
        help=f"database; logs in with {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    )


def _add_feed_options(command: argparse.ArgumentParser) -> None:
    feed_group = command.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--topic", help="Kafka topic; the broker comes from GALLERYPULSE_BROKER_*"
    )
    feed_group.add_argument(
        "--feed-folder", help="folder in which Parquet files of messages appear"
    )
    command.add_argument(
        "--work-dir", required=True, help="the job's position and own tables"
    )
    command.add_argument(
        "--drain", action="store_true", help="stop once the feed has been read"
    )
    command.add_argument(
        "--compact", action="store_true", help="first merge the job's small files"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--now", type=_moment, help="judge times by this moment, not the clock"
    )
    common.add_argument(
        "--highest-site", type=int, default=Rules.highest_site, metavar="N"
    )
    log_levels = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
    common.add_argument("--log-level", default="INFO", choices=log_levels)
    common.add_argument(
        "--log-file", help="append the log here instead of standard error"
    )
    parser = argparse.ArgumentParser(prog="gallerypulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(action: Callable, **parser_kwargs) -> argparse.ArgumentParser:
        help_kwargs = {"help": action.__doc__, "description": action.__doc__}
        command = subparsers.add_parser(
            action.__name__, parents=[common], **help_kwargs, **parser_kwargs
        )
        command.set_defaults(action=action)
        return command

    command = add_command(setup)
    _add_store_options(command)
    command.add_argument(
        "--folder", help="data folder with the lookups and exhibition_intake"
    )
    command.add_argument(
        "--work-dir", required=True, help="where refused entries are reported"
    )

    _add_store_options(add_command(reset))
    _add_store_options(add_command(compact))

    command = add_command(stream)
    _add_feed_options(command)
    _add_store_options(command)
    for option, default, help_text in (
        (
            "--batch-size",
            Batching.size,
            "waiting messages of a topic that release a batch",
        ),
        (
            "--max-wait",
            Batching.max_wait_seconds,
            "seconds after which a smaller one is released",
        ),
    ):
        command.add_argument(
            option, type=_at_least_one, default=default, help=help_text
        )

    command = add_command(watch)
    command.add_argument("table", choices=LIVE_TABLES)
    _add_feed_options(command)
    _add_store_options(command, required=False)

    jobs_help = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    command = add_command(
        run, epilog=jobs_help, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    command.add_argument("job", choices=JOBS, metavar="job")
    _add_store_options(command, required=False)
    command.add_argument(
        "--folder", help="data folder with one <table>.parquet per table"
    )
    command.add_argument(
        "--work-dir", help="where the job keeps the tables that it writes"
    )
    command.add_argument(
        "--train-before", type=_moment, help="end of a model's training data"
    )
    command.add_argument("--output", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger(__package__).setLevel(options.log_level)
    options.action(spark or build_session(), options)
