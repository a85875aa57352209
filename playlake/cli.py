"""Command-line interface. Each command runs one job; scheduling is left to your orchestrator."""

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from playlake.jobs import JOBS
from playlake.operators.joins import union_with_label
from playlake.plans.dimensions import DEFAULT_CALENDAR, Calendar
from playlake.plans.erasure import erase_from_all_layers
from playlake.plans.extract import extract_dashboard
from playlake.plans.restatement import restate
from playlake.plans.warehouse import Warehouse, refresh_warehouse
from playlake.schemas import LISTENS, LOGINS, PAGE_VIEWS, SONGS, STATE_CODES, TOPICS
from playlake.session import start_session
from playlake.sources.csv_lines import read_lines
from playlake.sources.dataset import Dataset
from playlake.sources.lake import Lake, TableLake
from playlake.sources.payloads import decode
from playlake.sources.table import Table
from playlake.sources.topics import TopicSource, open_topics
from playlake.staging.compaction import TARGET_FILE_BYTES, compact
from playlake.staging.database import Database, append_day
from playlake.staging.erasure import erase_closed_accounts
from playlake.staging.inspection import preview
from playlake.staging.lookups import load_state_codes, ingest_song_files
from playlake.staging.retention import expire_partitions
from playlake.staging.tables import Staging, load_previous_day, reload_stale_days
from playlake.streaming.activity import HourlyActivity, TrendingSongs
from playlake.streaming.ingest import ingest_topics
from playlake.streaming.listens import DistinctListens
from playlake.streaming.logins import FailedLoginAlerts, LoginToListen
from playlake.streaming.members import CurrentUsers, ListeningSessions
from playlake.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER_INTERVAL,
    supervise_streams,
)

PASSWORD_ENV_VAR = "PLAYLAKE_DATABASE_PASSWORD"

_MAX_DISPLAY_ROWS = 100

# Live table name -> (job class, topics consumed as raw messages, topics consumed as decoded events).
_LIVE_TABLES = {
    "distinct-listens": (DistinctListens, [LISTENS], []),
    "current-users": (CurrentUsers, [PAGE_VIEWS], []),
    "hourly-activity": (HourlyActivity, [], [PAGE_VIEWS]),
    "trending-songs": (TrendingSongs, [], [LISTENS]),
    "sittings": (ListeningSessions, [], [LISTENS]),
    "login-to-listen": (LoginToListen, [], [LOGINS, LISTENS]),
    "failed-logins": (FailedLoginAlerts, [], [LOGINS]),
}


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return (
        TableLake(spark, args.lake)
        if args.format == "table"
        else Lake(spark, args.lake, args.format)
    )


def _open_source(args: Namespace) -> TopicSource:
    return open_topics(args.kafka, args.archive, args.offsets, args.batch_limit)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topics into the lake."""
    ingest_topics(
        _open_source(args), _open_lake(spark, args), args.topics, args.interval
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from the topics into a live table."""
    job_class, raw_topics, decoded_topics = _LIVE_TABLES[args.name]
    job = job_class(spark, args.output)
    source = _open_source(args)
    streams = [source.subscribe(spark, topic) for topic in raw_topics]
    streams += [
        decode(source.subscribe(spark, topic), topic) for topic in decoded_topics
    ]
    supervise_streams([job.start(*streams, interval=args.interval)])
    job.read().show(_MAX_DISPLAY_ROWS, truncate=False)


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the schema, size and first rows of each topic in the lake."""
    preview(_open_lake(spark, args)).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_day(spark: SparkSession, args: Namespace) -> None:
    """Load the day before the run date into staging."""
    load_previous_day(
        _open_lake(spark, args),
        Staging(spark, args.staging, args.schema),
        args.run_date,
    )


def _load_late_events(spark: SparkSession, args: Namespace) -> None:
    """Reload staged days that have received late-arriving events since their last load."""
    lake = _open_lake(spark, args)
    staging = Staging(spark, args.staging, args.schema)
    staging.create()
    union_with_label(
        {topic: reload_stale_days(lake, staging, topic) for topic in TOPICS}, "topic"
    ).show(_MAX_DISPLAY_ROWS)


def _load_songs(spark: SparkSession, args: Namespace) -> None:
    """Overwrite or merge into the staged song catalogue from CSV files. Columns are matched by header."""
    staging = Staging(spark, args.staging)
    lines = read_lines(spark, args.csv)
    rejected = staging.lookup("rejected_songs")
    if not ingest_song_files(
        lines, staging.lookup(SONGS), rejected, header_optional=True, merge=args.merge
    ).is_loaded:
        raise SystemExit(
            f"The catalogue is unchanged: a header lacks a column or no line is good. See {rejected.path}"
        )


def _load_states(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staged state codes from a CSV file."""
    load_state_codes(
        read_lines(spark, args.csv),
        Staging(spark, args.staging).lookup(STATE_CODES),
        args.trim,
    )


def _export_day(spark: SparkSession, args: Namespace) -> None:
    """Append one day of lake data to a relational database."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        spark, args.url, {name: value for name, value in credentials.items() if value}
    )
    lake = _open_lake(spark, args)
    for topic in TOPICS:
        append_day(
            database, topic, lake.read_day(topic, args.day), args.day, args.rejects
        ).orderBy("hour").show(24)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the star schema."""
    refresh_warehouse(
        spark,
        args.staging,
        args.warehouse,
        args.schema,
        Calendar(args.first_hour, args.last_hour),
    )


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Apply the staged catalogue and state codes to the star schema, rebuilding only the affected days."""
    staging = Dataset(spark, args.staging)
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    changes = restate(warehouse, staging.listens, staging.songs, staging.state_codes)
    warehouse.publish()
    changes.orderBy("event_date").show(_MAX_DISPLAY_ROWS)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Export the wide view as CSV files with a manifest."""
    extract_dashboard(spark, args.warehouse, args.output).orderBy("play_date").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the staged events of closed accounts."""
    staging = Staging(spark, args.staging, args.schema)
    staging.create()
    erase_closed_accounts(staging, args.ledger).groupBy("topic").sum(
        "rows_removed", "rows_kept"
    ).show()


def _erase_all(spark: SparkSession, args: Namespace) -> None:
    """Erase closed accounts from staging, a table-format lake and the star schema, and list the folders to delete."""
    staging = Staging(spark, args.staging, args.staging_schema)
    staging.create()
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    erase_from_all_layers(
        TableLake(spark, args.table_lake),
        staging,
        warehouse,
        args.ledger,
        discard=print,
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up the expired partitions of a table-format lake into totals, and list the folders to delete."""
    folders = []
    expire_partitions(
        TableLake(spark, args.table_lake),
        args.run_date,
        args.keep_days,
        discard=folders.append,
    )
    for folder in sorted(folders):
        print(folder)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a partitioned table."""
    compact(Table(spark, args.table), args.target_bytes)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses."""
    for folder in Table(spark, args.table).superseded_folders():
        print(folder)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or any other named job on a dataset directory."""
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_stream_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS")
    source_group.add_argument("--archive", metavar="PATH")
    parser.add_argument(
        "--offsets",
        type=json.loads,
        default={},
        help='as JSON: {"topic": {"partition": offset}}',
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages (Kafka) or files (archive) in a batch",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument("--interval", default=DEFAULT_TRIGGER_INTERVAL)
    trigger_group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=AVAILABLE_NOW,
        help="stop when caught up",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("playlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if "lake" in path_options:
            subparser.add_argument(
                "--format",
                default="parquet",
                help="a file format, or 'table' for a compactable lake",
            )
        return subparser

    subparser = _add_stream_options(add_command("ingest", _ingest, "lake"))
    subparser.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)

    _add_stream_options(add_command("live", _live, "output")).add_argument(
        "name", choices=_LIVE_TABLES
    )
    add_command("inspect", _inspect, "lake")

    subparser = add_command("load-day", _load_day, "lake", "staging")
    subparser.add_argument("--run-date", type=date.fromisoformat, required=True)
    subparser.add_argument("--schema", default="staging")

    add_command("load-late", _load_late_events, "lake", "staging").add_argument(
        "--schema", default="staging"
    )
    add_command("load-songs", _load_songs, "csv", "staging").add_argument(
        "--merge", action="store_true"
    )
    add_command("load-states", _load_states, "csv", "staging").add_argument(
        "--trim", action="store_true"
    )

    subparser = add_command("export-day", _export_day, "lake", "rejects")
    subparser.add_argument("--day", type=date.fromisoformat, required=True)
    subparser.add_argument("--url", required=True, help="JDBC address")
    subparser.add_argument(
        "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )

    subparser = add_command("refresh", _refresh, "staging", "warehouse")
    subparser.add_argument("--schema", default="warehouse")
    subparser.add_argument(
        "--first-hour", type=datetime.fromisoformat, default=DEFAULT_CALENDAR.first_hour
    )
    subparser.add_argument(
        "--last-hour", type=datetime.fromisoformat, default=DEFAULT_CALENDAR.last_hour
    )

    add_command("restate", _restate, "staging", "warehouse").add_argument(
        "--schema", default="warehouse"
    )
    add_command("extract", _extract, "warehouse", "output")
    add_command("erase", _erase, "staging", "ledger").add_argument(
        "--schema", default="staging"
    )

    subparser = add_command(
        "erase-all", _erase_all, "table-lake", "staging", "warehouse", "ledger"
    )
    subparser.add_argument("--staging-schema", default="staging")
    subparser.add_argument("--schema", default="warehouse")

    subparser = add_command("expire", _expire, "table-lake")
    subparser.add_argument("--run-date", type=date.fromisoformat, required=True)
    subparser.add_argument("--keep-days", type=int, default=30)

    add_command("compact", _compact, "table").add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("superseded", _list_superseded, "table")

    subparser = add_command("run", _run_job, "tables")
    subparser.add_argument("job", choices=JOBS, metavar="job", help=", ".join(JOBS))
    subparser.add_argument(
        "--output", metavar="PATH", help="store the result as a table and show nothing"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    args.action(start_session(), args)
