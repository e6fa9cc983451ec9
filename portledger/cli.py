"""Cleans, merges and reconciles a carrier's network inventory feeds."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import SparkSession

from portledger.plans.backfill import run_backfill
from portledger.plans.cycle import JOBS, run_cycle, run_report
from portledger.plans.faults import SOURCE_SYSTEM
from portledger.plans.feeds import FEEDS
from portledger.plans.restore import RESTORED_CIRCUITS, restore_circuit_master
from portledger.queries.catalog import get_all_queries
from portledger.queries.common import read_feeds
from portledger.session import build_session
from portledger.sources.files import Folder
from portledger.sources.parquet import read_table, table_path
from portledger.sources.scratch import scratch_scope
from portledger.sources.text_files import malformed_table, ingest_text_feed
from portledger.sources.warehouse import Warehouse
from portledger.streaming.circuit_moves import CIRCUIT_MOVES, CIRCUIT_MOVES_JOB
from portledger.streaming.core_match import (
    CORE_MATCH_JOB,
    OPEN_MATCHES,
    SETTLED_MATCHES,
)
from portledger.streaming.core_quality import CORE_QUALITY, CORE_QUALITY_JOB
from portledger.streaming.early_cores import (
    EARLY_CORES_JOB,
    PENDING_CORES,
    RELEASED_CORES,
)
from portledger.streaming.loads import load_job
from portledger.streaming.open_dates import late_rows_table
from portledger.streaming.report_upkeep import (
    rebuild_live_report,
    incremental_report_job,
)
from portledger.tables import (
    ARCHIVES,
    ERROR_LOG,
    GEOGRAPHY,
    LIVE_REPORT,
    MASTERS,
    REPORT,
    REPORT_HISTORY,
)

CYCLE_TABLES = (*MASTERS, *ARCHIVES, REPORT, REPORT_HISTORY, ERROR_LOG)
STREAM_TABLES = (
    LIVE_REPORT,
    CIRCUIT_MOVES,
    CORE_QUALITY,
    PENDING_CORES,
    RELEASED_CORES,
    OPEN_MATCHES,
    SETTLED_MATCHES,
)
INTAKE_TABLES = [
    table
    for feed in FEEDS
    for table in (feed.table, malformed_table(feed.table), late_rows_table(feed))
]
STORED_TABLES = {
    table.name: table
    for table in (*CYCLE_TABLES, RESTORED_CIRCUITS, *STREAM_TABLES, *INTAKE_TABLES)
}
STREAMS = {
    "all_feeds": load_job(*FEEDS),
    **{feed.name: load_job(feed) for feed in FEEDS},
    **{
        job.name: job
        for job in (
            EARLY_CORES_JOB,
            CIRCUIT_MOVES_JOB,
            CORE_MATCH_JOB,
            CORE_QUALITY_JOB,
        )
    },
}


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from existing masters, archives and reports. Tables that it already holds stay."""
    warehouse = Warehouse(spark, options.warehouse)
    paths = {
        table: table_path(options.tables, table)
        for table in CYCLE_TABLES
        if not warehouse.holds(table)
    }
    warehouse.adopt(
        {table: path for table, path in paths.items() if Folder(spark, path).names()}
    )


def intake(spark: SparkSession, options: Namespace) -> None:
    """Parse a feed's comma-separated files into the warehouse, setting malformed records aside."""
    line_end = "\r\n" if options.crlf else "\n"
    ingest_text_feed(
        Warehouse(spark, options.warehouse),
        options.files,
        STORED_TABLES[options.name],
        line_end,
    )


def cycle(spark: SparkSession, options: Namespace) -> None:
    """Run the daily cycle, or some jobs and those that they depend on. Rows already consumed are left out."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    run_cycle(
        warehouse, options.tables, options.run_date, options.job or JOBS, options.source
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Publish the report from the masters as they are. Give a time of day to publish again on the same date."""
    geography = read_table(spark, options.tables, GEOGRAPHY)
    run_report(
        Warehouse(spark, options.warehouse), geography, options.run_date, options.source
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Catch up on every delivery date in the feeds that has no report yet."""
    raw = read_feeds(spark, options.tables, FEEDS)
    geography = read_table(spark, options.tables, GEOGRAPHY)
    for day in run_backfill(
        Warehouse(spark, options.warehouse), raw, geography, options.source
    ):
        print(day)


def restore(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the circuit master for a past moment from the archive, beside the current one."""
    restore_circuit_master(Warehouse(spark, options.warehouse), options.moment)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Consume deliveries from an inbox with one of the streaming jobs."""
    STREAMS[options.name].start(
        Warehouse(spark, options.warehouse), options.inbox, options.every
    ).awaitTermination()


def upkeep(spark: SparkSession, options: Namespace) -> None:
    """Keep the masters and the live report current from an inbox."""
    warehouse = Warehouse(spark, options.warehouse)
    geography = read_table(spark, options.tables, GEOGRAPHY)
    if options.rebuild or not warehouse.holds(LIVE_REPORT):
        rebuild_live_report(warehouse, geography)
    incremental_report_job(geography).start(
        warehouse, options.inbox, options.every
    ).awaitTermination()


def export(spark: SparkSession, options: Namespace) -> None:
    """Copy stored tables to a folder of tables, for other tools or for queries. Nothing there is replaced."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in (STORED_TABLES[name] for name in options.names):
        warehouse.read(table).write.parquet(table_path(options.tables, table))


def status(spark: SparkSession, options: Namespace) -> None:
    """Print the finished steps, each table's folders and the paths that may be cleaned up, as JSON."""
    warehouse = Warehouse(spark, options.warehouse)
    retired = warehouse.retired_folders() + warehouse.journal.superseded()
    print(
        json.dumps(asdict(warehouse.journal.latest()) | {"retired": retired}, indent=2)
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on a folder of tables, and show its first rows or write them all."""
    with scratch_scope():
        result = get_all_queries()[options.name](spark, options.tables)
        if options.out:
            result.write.parquet(options.out)
        else:
            result.show(truncate=False)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--tables": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--inbox": {
        "required": True,
        "help": "folder with one subfolder of deliveries per feed",
    },
    "--files": {"required": True, "help": "comma-separated file, or a folder of them"},
    "--crlf": {
        "action": "store_true",
        "help": "lines end in a carriage return and a line feed",
    },
    "--every": {
        "help": "keep running and look for deliveries at an interval such as '5 minutes'"
    },
    "--run-date": {
        "type": datetime.fromisoformat,
        "default": date.today(),
        "help": "yyyy-mm-dd[Thh:mm:ss] (today)",
    },
    "--buckets": {
        "type": int,
        "help": "store the masters in this many buckets from now on",
    },
    "--job": {
        "action": "append",
        "choices": JOBS,
        "help": "run only up to this job; may be repeated",
    },
    "--source": {
        "default": SOURCE_SYSTEM,
        "help": "the system that fault remarks blame",
    },
    "--moment": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "yyyy-mm-ddThh:mm:ss",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "first build the report whole, as after a change of geography",
    },
    "--out": {"help": "new folder for the result as Parquet"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting; may be repeated",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="portledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in (*options, "--conf"):
            command.add_argument(option, **_OPTIONS[option])
        return command

    add(adopt, "--warehouse", "--tables")
    add(intake, "--warehouse", "--files", "--crlf").add_argument(
        "name", choices=[feed.name for feed in FEEDS]
    )
    add(
        cycle, "--warehouse", "--tables", "--run-date", "--job", "--source", "--buckets"
    )
    add(report, "--warehouse", "--tables", "--run-date", "--source")
    add(backfill, "--warehouse", "--tables", "--source")
    add(restore, "--warehouse", "--moment")
    add(stream, "--warehouse", "--inbox", "--every").add_argument(
        "name", choices=STREAMS
    )
    add(upkeep, "--warehouse", "--inbox", "--tables", "--every", "--rebuild")
    add(export, "--warehouse", "--tables").add_argument(
        "names", nargs="+", choices=STORED_TABLES
    )
    add(status, "--warehouse")
    add(query, "--tables", "--out").add_argument(
        "name", choices=get_all_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.action(
        build_session(settings=dict(pair.split("=", 1) for pair in options.conf)),
        options,
    )
