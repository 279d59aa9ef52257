"""The command line: ``feedwharf <job> <deployment file>`` and ``feedwharf query <name> <data folder>``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.deployment import Deployment
from feedwharf.errors import FeedwharfError
from feedwharf.jobs import Jobs
from feedwharf.queries.registry import discover_queries
from feedwharf.run import Run
from feedwharf.session import build_session

# Downstream steps locate upstream output by run id, so they require an explicit id instead of generating one.
DOWNSTREAM_STEPS = ("unpack", "headers", "casts", "load", "publish", "commit")
WRITE_JOBS = ("register", "unblock", "rewind", "migrate", "stream", "backfill")
REPORTS = ("backlog", "runs", "audit", "unusual", "freshness")

# Python itself exits with 1 on an unhandled exception and with 2 on invalid arguments.
SUCCEEDED, JOB_FAILED, FEEDS_FAILED = 0, 1, 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 if the job failed, and 3 if a daily run finished with failed feeds."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedwharf").setLevel(logging.INFO)
    try:
        result = _execute(args, spark or build_session())
    except FeedwharfError as error:
        print(f"feedwharf: {error}", file=sys.stderr)
        return JOB_FAILED

    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if (
        args.command in ("daily", "unblock")
        and not result.filter(F.col("status") == "failed").isEmpty()
    ):
        return FEEDS_FAILED
    return SUCCEEDED


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedwharf", description="Load zipped table extracts into Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        command_parser.add_argument(
            "--output", metavar="PATH", help="write the result to a new Parquet folder"
        )
        command_parser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="otherwise print this many rows",
        )
        return command_parser

    def add_job(name: str) -> argparse.ArgumentParser:
        job_parser = add_command(name, getattr(Jobs, name).__doc__)
        job_parser.add_argument("deployment", help="the deployment's JSON file")
        job_parser.add_argument(
            "--run-id",
            required=name in DOWNSTREAM_STEPS,
            help="give a stopped run's id to restart it",
        )
        job_parser.add_argument(
            "--clock",
            type=_parse_utc_datetime,
            help="the run's time, such as 2024-08-01T15:30; default: now",
        )
        job_parser.add_argument(
            "--test",
            action="store_true",
            help="write beside the live tables and move no mark",
        )
        return job_parser

    for name in ("daily", "list"):
        listing_parser = add_job(name)
        listing_parser.add_argument(
            "--skip-gaps",
            action="store_true",
            help="start day windows at the first new object",
        )
        listing_parser.add_argument(
            "--exclude",
            action="store_true",
            help="leave out the keys on the feeds' exclude lists",
        )
    for name in (*DOWNSTREAM_STEPS, *WRITE_JOBS, *REPORTS):
        add_job(name)
    set_parser = add_job("set")
    set_parser.add_argument("source", help="the feed")
    set_parser.add_argument(
        "changes",
        nargs="+",
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="such as active=false",
    )
    restore_parser = add_job("restore")
    restore_parser.add_argument("--table", required=True)
    restore_parser.add_argument(
        "--as-of",
        type=_parse_utc_datetime,
        required=True,
        help="the moment to go back to",
    )

    query_parser = add_command(
        "query", "Run a ready-made query over a folder of input tables."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", help="the folder with one <table>.parquet per input table"
    )
    return parser


def _execute(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    if args.command == "query":
        return discover_queries()[args.name](spark, args.data_dir)
    run_time = args.clock or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    run = Run(args.run_id or f"run-{run_time:%Y%m%d-%H%M%S}", run_time)
    jobs = Jobs(spark, Deployment.from_file(args.deployment), run, args.test)
    job = getattr(jobs, args.command)
    match args.command:
        case "daily" | "list":
            return job(args.skip_gaps, args.exclude)
        case "set":
            return job(args.source, dict(args.changes))
        case "restore":
            return job(args.table, args.as_of)
        case _:
            return job()


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_utc_datetime(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
