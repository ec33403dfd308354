"""Command-line interface. Run with ``python -m playtally <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from playtally.analytics import quality
from playtally.catalog import discover_queries
from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import START_DATE, Dataset
from playtally.plans import csv_export, erasure
from playtally.plans.nightly import NightlyRun
from playtally.runtime import build_session
from playtally.sources import archive, csv_files, expiry, files, json_input
from playtally.sources.shards import ShardStore
from playtally.streaming.ad_rewards import AdRewardMatch
from playtally.streaming.aggregates import ErrorAlerts, SessionSummary
from playtally.streaming.days import DailyActivity
from playtally.streaming.ingest import EventDedup, ShardIngest
from playtally.streaming.job import StreamJob
from playtally.streaming.milestones import PlayerMilestones

Command = Callable[[Dataset, argparse.Namespace], DataFrame | None]

_STREAM_JOBS: dict[str, Callable[[Dataset, argparse.Namespace], StreamJob]] = {
    "shards": lambda data, args: ShardIngest(data.spark, args.out, args.start_date),
    "unique-events": lambda data, args: EventDedup(data.spark, args.out),
    "days": lambda data, args: DailyActivity(data.spark, args.out, data.labels),
    "sessions": lambda data, args: SessionSummary(data.spark, args.out, data.rules),
    "alerts": lambda data, args: ErrorAlerts(data.spark, args.out),
    "milestones": lambda data, args: PlayerMilestones(data.spark, args.out),
    "ad-rewards": lambda data, args: AdRewardMatch(data.spark, args.out),
}
# Results with more columns than this are printed vertically.
_MAX_HORIZONTAL_COLUMNS = 8
_EXPIRY_SECONDS = 3600


def nightly(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Ingest new shards, enrich, build the summary tables and publish the report."""
    nightly_run = NightlyRun.under(
        data.spark, args.out, args.start_date, args.today, data.rules
    )
    return nightly_run.run(
        data.table("game_events"), data.table("export_shards"), data.labels
    )


def reload(data: Dataset, args: argparse.Namespace) -> None:
    """Re-ingest shards into the nightly store. The next nightly run reprocesses the sessions that changed."""
    ShardStore(data.spark, f"{args.out}/store").reload(
        data.table("game_events"), args.shards
    )


def withdraw(data: Dataset, args: argparse.Namespace) -> None:
    """Remove shards from the nightly store. The next nightly run removes their events from all tables."""
    ShardStore(data.spark, f"{args.out}/store").withdraw(args.shards)


def erase(data: Dataset, args: argparse.Namespace) -> None:
    """Erase departed players past the retention period from the nightly outputs, and print folders pending deletion."""
    nightly_run = NightlyRun.under(
        data.spark, args.out, args.start_date, args.today, data.rules
    )
    if remaining_folders := nightly_run.erase_departed(data.labels, args.days).left:
        print(*remaining_folders, sep="\n")
        raise SystemExit(
            f"The erasure is complete only once these {len(remaining_folders)} folders are removed. Then run it again."
        )


def expire(data: Dataset, args: argparse.Namespace) -> None:
    """Expire versions superseded longer ago than the grace period, and print the folders that are safe to delete."""
    for folder in expiry.expire(
        data.spark, args.out, args.now or datetime.now(UTC), args.grace_hours
    ).left:
        print(folder)


def export_csv(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Write the renamed edition's events and summary tables as CSV."""
    headers = args.mirror and csv_files.read_headers_from_folder(
        data.spark, args.mirror, csv_export.FILE_NAMES
    )
    rules = (
        data.edition_rules
        if files.exists(data.spark, data.path("vocabulary"))
        else data.rules
    )
    return csv_export.export_csv(
        files.with_file_row(data.table("play_events")), args.out, rules, headers
    )


def archive_events(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Archive the nested events as JSON Lines and Parquet."""
    archive.write_archive(data.table("game_events"), args.out)
    return archive.compute_control_totals(data.spark, args.out)


def load_lines(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Load the JSON Lines files in the data folder and quarantine invalid lines."""
    _, quarantine = json_input.load_lines(
        json_input.read_lines(data.spark, data.folder), args.out
    )
    return quarantine.groupBy("file_name", "status").count()


def validate(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the export and quarantine the events that fail."""
    return quality.validate(
        data.table("game_events"), args.out, args.start_date, data.rules
    )


def stream(data: Dataset, args: argparse.Namespace) -> None:
    """Stream export files from a landing folder into a table, expiring old table versions every hour."""
    streaming_query = _STREAM_JOBS[args.job](data, args).start(
        args.landing, args.every, args.files_per_batch
    )
    while not streaming_query.awaitTermination(_EXPIRY_SECONDS):
        expiry.expire(data.spark, args.out, datetime.now(UTC), expiry.GRACE_PERIOD)


def query(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Run a named query, and write its result if an output folder is given."""
    query_fn = discover_queries()[args.name]
    accepted_params = inspect.signature(query_fn).parameters
    cli_options = {
        "today": args.today,
        "start_date": args.start_date,
        "rules": args.rules and data.rules,
    }
    query_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported_flags := [
        f"--{name.replace('_', '-')}"
        for name in query_kwargs
        if name not in accepted_params
    ]:
        raise SystemExit(f"{args.name} doesn't take {', '.join(unsupported_flags)}.")
    if "today" in accepted_params:
        query_kwargs.setdefault("today", datetime.now(UTC).date())
    result = query_fn(data.spark, data.folder, **query_kwargs)
    return files.store(result, f"{args.out}/{args.name}") if args.out else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Analytics for mobile-game telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str,
        handler: Command,
        requires_output: bool = True,
        has_start_date: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data",
            required=handler not in (withdraw, expire),
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--out", required=requires_output, help="the folder under which to write"
        )
        subparser.add_argument(
            "--rules",
            type=Path,
            help="a JSON file of settings that differ from the defaults",
        )
        if has_start_date:
            subparser.add_argument(
                "--start-date",
                type=date.fromisoformat,
                default=START_DATE,
                metavar="YYYY-MM-DD",
            )
        return subparser

    nightly_parser = add_command("nightly", nightly, has_start_date=True)
    erase_parser = add_command("erase", erase, has_start_date=True)
    for subparser in (nightly_parser, erase_parser):
        subparser.add_argument(
            "--today",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            metavar="YYYY-MM-DD",
        )
    erase_parser.add_argument(
        "--days",
        type=int,
        default=erasure.RETENTION_DAYS,
        help="how long after leaving",
    )
    add_command("reload", reload).add_argument("shards", nargs="+", metavar="shard")
    add_command("withdraw", withdraw).add_argument("shards", nargs="+", metavar="shard")
    expire_parser = add_command("expire", expire)
    expire_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="an ISO time with its offset; by default now",
    )
    expire_parser.add_argument(
        "--grace-hours", type=_parse_hours, default=expiry.GRACE_PERIOD
    )
    add_command("export-csv", export_csv).add_argument(
        "--mirror", help="an earlier export, whose headers to keep"
    )
    add_command("archive", archive_events)
    add_command("load-lines", load_lines)
    add_command("validate", validate, has_start_date=True)

    query_parser = add_command("query", query, requires_output=False)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="by default the UTC date",
    )
    query_parser.add_argument(
        "--start-date", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    stream_parser = add_command("stream", stream, has_start_date=True)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder in which Parquet export files arrive",
    )
    stream_parser.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without one, catch up and stop",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    rules = (
        Rules.from_json(args.rules.read_text(encoding="utf-8"))
        if args.rules
        else DEFAULT_RULES
    )
    result = args.run(Dataset(build_session(), args.data, rules), args)
    if result is not None:
        result.show(
            truncate=False, vertical=len(result.columns) > _MAX_HORIZONTAL_COLUMNS
        )
