"""Command-line interface. Run ``python -m reachmart <job> --help`` for details on each job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reachmart.defaults import EMAIL_CUTOFF
from reachmart.functions.dates import instant_argument
from reachmart.models import queries as model_queries
from reachmart.plans.email import queries as email_queries
from reachmart.plans.email.export import export_email, load_export, profile_loaded
from reachmart.plans.outreach import queries as outreach_queries
from reachmart.plans.overview import queries as overview_queries
from reachmart.plans.overview.audits import audit_stored_tables, find_stored_orphans
from reachmart.plans.overview.build import PLATFORMS, Build
from reachmart.plans.overview.dashboard import publish_dashboard, refresh_dashboard
from reachmart.plans.overview.publishing import publish_tables, reload_exports
from reachmart.plans.social import queries as social_queries
from reachmart.plans.video import queries as video_queries
from reachmart.plans.video.backfill import Backfill, progress
from reachmart.plans.video.reports import BULK, PER_VIDEO
from reachmart.plans.video.snapshot import (
    RECENT_UPLOADS,
    export_snapshot,
    stage_snapshot,
)
from reachmart.scratch import remove_scratch
from reachmart.session import build_session
from reachmart.sources.database import Database
from reachmart.sources.landing import ingest
from reachmart.sources.raw import RawTables
from reachmart.sources.schemas import RESPONSE_TABLES
from reachmart.streaming import queries as streaming_queries
from reachmart.streaming.email import EmailMonthly
from reachmart.streaming.job import Inbox, StreamJob
from reachmart.streaming.social import FollowerChange, PostWeekly
from reachmart.streaming.video import (
    BulkReports,
    DailyRefresh,
    PullHealth,
    VideoDocuments,
)
from reachmart.warehouse.store import Warehouse
from reachmart.warehouse.tables import STAR_SCHEMA

_QUERY_MODULES = (
    video_queries,
    email_queries,
    social_queries,
    outreach_queries,
    overview_queries,
    streaming_queries,
    model_queries,
)
_STREAM_JOBS: dict[str, Callable[[Namespace], StreamJob]] = {
    DailyRefresh.name: lambda given: DailyRefresh(
        given.raw, given.warehouse, given.as_of, given.mode
    ),
    BulkReports.name: lambda given: BulkReports(given.warehouse),
    VideoDocuments.name: lambda given: VideoDocuments(given.raw, given.warehouse),
    PullHealth.name: lambda given: PullHealth(given.warehouse),
    EmailMonthly.name: lambda given: EmailMonthly(
        given.raw, given.warehouse, given.cutoff
    ),
    PostWeekly.name: lambda given: PostWeekly(given.warehouse),
    FollowerChange.name: lambda given: FollowerChange(given.warehouse),
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(given: Namespace) -> DataFrame:
    """Ingest JSON Lines files from the landing folder into the raw tables."""
    return ingest(given.landing, given.raw, given.sources)


def _backfill(given: Namespace) -> DataFrame:
    """Load the video dimensions and backfill missing months in both video fact tables."""
    Backfill(
        given.raw, given.warehouse, given.as_of, given.mode, by_month=not given.unsplit
    ).run()
    return progress(given.warehouse)


def _stream(given: Namespace) -> None:
    """Process the files that have landed since the last run of a streaming job, then stop."""
    job = _STREAM_JOBS[given.job](given)
    job.run(
        Inbox(
            given.inbox or given.raw.path(job.source),
            given.format,
            given.files_per_batch,
        )
    )


def _snapshot(given: Namespace) -> None:
    """Export public statistics for each handle's channel and recent uploads as CSV."""
    export_snapshot(given.raw, given.export, given.uploads)


def _stage_snapshot(given: Namespace) -> None:
    """Overwrite the two snapshot staging tables with an export."""
    stage_snapshot(given.export, given.warehouse)


def _email_export(given: Namespace) -> DataFrame:
    """Export the seven email tables as CSV to a new run folder."""
    return export_email(given.raw, given.export, given.cutoff, given.clock).summary


def _email_load(given: Namespace) -> DataFrame:
    """Load an email export's run folder into the warehouse."""
    load_export(given.export, given.warehouse, wipe=not given.append)
    return profile_loaded(given.warehouse)


def _build(given: Namespace) -> DataFrame:
    """Build or update the star schema and report orphaned foreign keys."""
    raw = given.raw.split_at(given.since)[1] if given.since else given.raw
    return Build(raw, given.warehouse, given.as_of, given.cutoff).run(given.platforms)


def _dashboard(given: Namespace) -> None:
    """Build the dashboard tables from the star schema."""
    publish_dashboard(given.warehouse)


def _refresh_dashboard(given: Namespace) -> None:
    """Refresh the dashboard tables directly from the raw tables."""
    refresh_dashboard(given.raw, given.warehouse, given.as_of, given.cutoff)


def _audit(given: Namespace) -> DataFrame:
    """Report constraint violations in the warehouse tables."""
    return audit_stored_tables(
        given.warehouse, find_stored_orphans(given.warehouse)
    ).filter("violations > 0")


def _publish(given: Namespace) -> None:
    """Copy stored tables to the database named by the setting spark.reachmart.database.url."""
    selected_tables = [
        table
        for table in STAR_SCHEMA
        if {table.name, table.namespace} & set(given.tables)
    ]
    publish_tables(
        given.warehouse, Database.from_settings(given.spark), selected_tables
    )


def _reload(given: Namespace) -> None:
    """Load an email export's run folder and a snapshot export into the configured database."""
    reload_exports(
        given.export,
        given.snapshot,
        Database.from_settings(given.spark),
        wipe=not given.append,
    )


def _table(given: Namespace) -> DataFrame:
    """Read a warehouse table."""
    namespace, _, name = given.table.partition(".")
    return given.warehouse.read_named(namespace, name)


def _superseded(given: Namespace) -> None:
    """Print folders no longer referenced by any table, for your retention job to delete."""
    for path in given.warehouse.superseded():
        print(path)


def _query(given: Namespace) -> DataFrame:
    """Run a named query over the raw tables."""
    query = get_named_queries()[given.query]
    date_args = {name: getattr(given, name) for name in ("as_of", "cutoff", "clock")}
    params = inspect.signature(query).parameters
    return query(
        given.raw.spark,
        given.raw.folder,
        **{name: date_args[name] for name in date_args if name in params},
    )


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC)
    table_choices = {
        name for table in STAR_SCHEMA for name in (table.name, table.namespace)
    }
    options = {
        "--raw": {"required": True, "help": "folder of the raw tables"},
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--landing": {
            "required": True,
            "help": "folder with one folder of JSON lines per response table",
        },
        "--export": {"required": True, "help": "folder of the CSV export"},
        "--snapshot": {"required": True, "help": "folder of the snapshot export"},
        "--since": {
            "type": instant_argument,
            "help": "read only rows pulled from this time on (default: all)",
        },
        "--sources": {
            "nargs": "+",
            "choices": RESPONSE_TABLES,
            "default": list(RESPONSE_TABLES),
        },
        "--platforms": {"nargs": "+", "choices": PLATFORMS, "default": PLATFORMS},
        "--as-of": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "last day to load (default: today)",
        },
        "--cutoff": {
            "type": instant_argument,
            "default": EMAIL_CUTOFF,
            "help": "earliest send time of a campaign",
        },
        "--clock": {
            "type": instant_argument,
            "default": now,
            "help": "time of the run (default: now)",
        },
        "--mode": {
            "choices": (PER_VIDEO, BULK),
            "default": PER_VIDEO,
            "help": "which video reports to use",
        },
        "--unsplit": {
            "action": "store_true",
            "help": "also count days before a video's month of publication",
        },
        "--uploads": {
            "type": int,
            "default": RECENT_UPLOADS,
            "help": "recent uploads per channel",
        },
        "--append": {
            "action": "store_true",
            "help": "add to the stored rows instead of replacing them",
        },
        "--inbox": {
            "help": "folder in which files land (default: the job's raw table)"
        },
        "--format": {"choices": ("parquet", "json"), "default": Inbox.file_format},
        "--files-per-batch": {"type": int, "default": Inbox.files_per_batch},
        "job": {"choices": _STREAM_JOBS},
        "tables": {
            "nargs": "+",
            "choices": sorted(table_choices),
            "help": "tables, or namespaces for all of theirs",
        },
        "table": {"help": "namespace and name, such as video.video_daily"},
        "query": {"choices": get_named_queries()},
    }
    commands = {
        "ingest": (_ingest, "--landing --raw --sources"),
        "backfill": (_backfill, "--raw --warehouse --as-of --mode --unsplit"),
        "stream": (
            _stream,
            "job --raw --warehouse --inbox --format --files-per-batch --as-of --mode --cutoff",
        ),
        "snapshot": (_snapshot, "--raw --export --uploads"),
        "stage-snapshot": (_stage_snapshot, "--export --warehouse"),
        "email-export": (_email_export, "--raw --export --cutoff --clock"),
        "email-load": (_email_load, "--export --warehouse --append"),
        "build": (_build, "--raw --warehouse --platforms --since --as-of --cutoff"),
        "dashboard": (_dashboard, "--warehouse"),
        "refresh-dashboard": (_refresh_dashboard, "--raw --warehouse --as-of --cutoff"),
        "audit": (_audit, "--warehouse"),
        "publish": (_publish, "tables --warehouse"),
        "reload": (_reload, "--export --snapshot --append"),
        "table": (_table, "table --warehouse"),
        "superseded": (_superseded, "--warehouse"),
        "query": (_query, "query --raw --as-of --cutoff --clock"),
    }
    parser = ArgumentParser(
        prog="reachmart", description="Load and query a marketing warehouse on Spark."
    )
    parser.add_argument(
        "--name",
        default="mart",
        help="prefix of the warehouse's namespaces in the catalog",
    )
    parser.add_argument(
        "--output",
        help="write the job's report to this new Parquet folder instead of showing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **options[argument])
    return parser


def run(spark: SparkSession, given: Namespace) -> None:
    """Run a parsed command, and show or write its report if it has one."""
    given.spark = spark
    if "raw" in given:
        given.raw = RawTables(spark, given.raw)
    if "warehouse" in given:
        given.warehouse = Warehouse(spark, given.warehouse, given.name)
    report_df = given.action(given)
    if report_df is not None and given.output:
        report_df.write.parquet(given.output)
    elif report_df is not None:
        report_df.show(100, truncate=40)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    return _build_parser().parse_args(argv)


def main() -> None:
    args = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reachmart").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            remove_scratch(spark)
