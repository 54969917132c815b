"""Command-line interface: `python -m haulbook WAREHOUSE COMMAND ...`."""

from __future__ import annotations

import argparse
import getpass
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from haulbook.operators.edits import union_all
from haulbook.operators.quality import check_table
from haulbook.operators.reports import REPORT_DAYS, forecast_vs_actual
from haulbook.plans import (
    amendments,
    cleaning,
    closing,
    install,
    loading,
    logs,
    periods,
    recording,
)
from haulbook.session import build_session
from haulbook.sources import schemas
from haulbook.sources.snapshot import Snapshot, read_parquet_with_schema
from haulbook.sources.tables import Table
from haulbook.sources.warehouse import Warehouse
from haulbook.streaming import feeds, monitoring, production
from haulbook.streaming.runner import FILES_PER_BATCH, read_parquet_stream

Command = Callable[[Warehouse, argparse.Namespace], object]

# Batch jobs that consume a feed, with the feed's schema.
FEED_JOBS = {
    "record-extractions": (recording.record_extractions, schemas.EXTRACTION_REQUEST),
    "record-samples": (recording.record_samples_and_regrade, schemas.SAMPLE_DELIVERY),
    "reconcile-changes": (amendments.apply_changes_and_reconcile, schemas.EVENT_CHANGE),
    "version-history": (amendments.write_version_history, schemas.EVENT_CHANGE),
    "audit-statements": (logs.audit_statements, schemas.EVENT_CHANGE),
    "create-alerts": (logs.create_alerts, schemas.ALERT_REQUEST),
    "log-audit": (logs.log_audit, schemas.AUDIT_ENTRY),
}

# Streaming jobs, with the schema of each input stream.
STREAM_JOBS = {
    "stream-ingest": (feeds.stream_ingest, [schemas.EXTRACTION_REQUEST]),
    "stream-grades": (feeds.stream_grade_refresh, [schemas.SAMPLE_DELIVERY]),
    "stream-changes": (feeds.stream_event_changes, [schemas.EVENT_CHANGE]),
    "stream-alerts": (feeds.stream_alerts, [schemas.ALERT_REQUEST]),
    "stream-audit": (feeds.stream_audit_log, [schemas.AUDIT_ENTRY]),
    "stream-anomalies": (monitoring.stream_anomalies, [schemas.EXTRACTION_EVENT]),
    "stream-throughput": (
        monitoring.stream_site_throughput,
        [schemas.EXTRACTION_EVENT],
    ),
    "stream-report": (
        production.stream_daily_report,
        [schemas.EXTRACTION_EVENT, schemas.LAB_SAMPLE],
    ),
    "stream-forecast": (production.stream_forecast_refresh, [schemas.EXTRACTION_EVENT]),
}
# Streaming jobs whose state can be initialized from stored history.
SEEDED_STREAMS = ("stream-anomalies", "stream-report", "stream-forecast")

_DECLARED_TABLES = {
    table.name: table for table in (*schemas.RECORD_TABLES, *schemas.DERIVED_TABLES)
}


def _install(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the tables, load a snapshot, backfill, and publish the reports."""
    outputs = install.install(
        warehouse, Snapshot(warehouse.spark, args.snapshot), args.as_of
    )
    install.row_counts(warehouse.view(), outputs).show(len(outputs), truncate=False)


def _close_period(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest all feeds for the period starting at --as-of, restate the reports, and refresh the forecast."""
    periods.close_period(
        warehouse,
        Snapshot(warehouse.spark, args.inputs),
        args.as_of,
        args.closing_date,
        args.user,
    )


def _bulk_load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the lines of a mixed JSON file not yet loaded from its path, and correct the affected grades."""
    lines_df = read_parquet_with_schema(warehouse.spark, args.feed, schemas.LOAD_LINE)
    warehouse.run(
        loading.bulk_load, lines_df, args.feed, args.as_of, args.user
    ).outcomes.groupBy("outcome").count().show()


def _correct_events(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite quantities and materials from a feed's updates, with auditing but no validation."""
    updates_df = read_parquet_with_schema(
        warehouse.spark, args.feed, schemas.EVENT_CHANGE
    )
    warehouse.run(
        amendments.correct_events, updates_df, args.feed, args.as_of, args.user
    )


def _apply_changes(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply a feed of change statements and restate the affected reports."""
    changes_df = read_parquet_with_schema(
        warehouse.spark, args.feed, schemas.EVENT_CHANGE
    )
    warehouse.run(amendments.apply_changes_and_restate, changes_df, args.as_of)


def _merge_duplicate_events(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Deduplicate loads that were entered twice, keep their assays, and restate reports and forecasts."""
    print(
        warehouse.run(cleaning.merge_double_entries, args.as_of, args.user),
        "copies merged",
    )


def _daily_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the daily report for a date (default: yesterday)."""
    warehouse.run(closing.generate_daily_report, args.as_of, args.date)


def _forecast(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Forecast the next seven days."""
    warehouse.run(closing.generate_7day_forecast, args.as_of, args.sites)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the recent reports, then run the forecast."""
    closing.backfill(warehouse, args.as_of, args.days)


def _nightly_close(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Catch up on nightly close runs over a date range."""
    warehouse.run(closing.nightly_close, args.first_run, args.last_run)


def _detect_anomalies(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Check the given events (default: all) against today's baselines, then log and print the anomalies."""
    event_ids_df = args.events and warehouse.spark.createDataFrame(
        [(event_id,) for event_id in args.events], "event_id bigint"
    )
    warehouse.run(logs.detect_anomalies, args.as_of, event_ids_df).show(truncate=False)


def _forecast_vs_actual(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a site's stored forecasts alongside its reported tonnage."""
    view = warehouse.view()
    forecasts_df = view.read(schemas.FORECAST_7DAY)
    daily_df = view.read(schemas.PRODUCTION_DAILY)
    forecast_vs_actual(forecasts_df, daily_df, args.site).show(
        args.rows, truncate=False
    )


def _publish_load_facts(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Publish a new version of the load fact table used by dashboards, and print its directories."""
    table = warehouse.run(install.publish_load_facts)
    print(*warehouse.view().paths(table), sep="\n")


def _publish_reports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish a new version of the seven reports."""
    warehouse.run(install.publish_reports, args.as_of)


def _show_reports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the first rows of the seven reports."""
    for table, report_df in install.standing_reports(
        warehouse.view(), args.as_of
    ).items():
        print(table.name)
        report_df.show(args.rows, truncate=False)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the ten tables and print its first rows."""
    read_table = warehouse.view().read
    for name, table in _DECLARED_TABLES.items():
        read_table(table).createOrReplaceTempView(name)
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def _check_constraints(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Count constraint violations in the stored tables."""
    read_table = warehouse.view().read
    violations_df = union_all(
        check_table(table, read_table) for table in _DECLARED_TABLES.values()
    )
    violations_df.groupBy("table_name", "rule", "column_name").count().show(
        200, truncate=False
    )


def _print_table_paths(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the Parquet directories and files that contain exactly the rows of a table."""
    print(*warehouse.view().paths(_DECLARED_TABLES[args.table]), sep="\n")


def _run_feed_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    job, feed = FEED_JOBS[args.name]
    warehouse.run(job, read_parquet_with_schema(warehouse.spark, args.feed, feed))


def _run_stream_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    job, tables = STREAM_JOBS[args.name]
    streams = [
        read_parquet_stream(
            warehouse.spark, getattr(args, table.name), table, args.files_per_batch
        )
        for table in tables
    ]
    seed_kwargs = (
        {"from_stored": args.from_stored} if args.name in SEEDED_STREAMS else {}
    )
    job(warehouse, *streams, every=args.every, **seed_kwargs).wait()


def _stream_live(warehouse: Warehouse, args: argparse.Namespace) -> None:
    streams = [
        read_parquet_stream(warehouse.spark, getattr(args, table.name), table, None)
        for table in schemas.CALL_FEEDS
    ]
    feeds.stream_live_store(
        warehouse, *streams, every=args.every, first_event_id=args.first_event_id
    ).wait()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulbook", description="Mine production records, reports and forecasts."
    )
    parser.add_argument("warehouse", help="the folder that holds the tables")
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the clock of a batch job (default: now)",
    )
    parser.add_argument(
        "--user",
        default=getpass.getuser(),
        help="the name that bulk writes are audited under",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, help_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = ((help_source or command).__doc__ or "").partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    add_command("install", _install).add_argument(
        "snapshot", help="a folder with one <table>.parquet per table"
    )
    add_command("bulk-load", _bulk_load).add_argument(
        "feed", help="Parquet rows of load_line"
    )
    add_command("correct-events", _correct_events).add_argument(
        "feed", help="Parquet rows of event_change"
    )
    add_command("apply-changes", _apply_changes).add_argument(
        "feed", help="Parquet rows of event_change"
    )
    for name, (job, feed) in FEED_JOBS.items():
        add_command(name, _run_feed_job, job).add_argument(
            "feed", help=f"Parquet rows of {feed.name}"
        )

    add_command("merge-double-entries", _merge_duplicate_events)
    add_command("daily-report", _daily_report).add_argument(
        "--date", type=date.fromisoformat
    )
    add_command("forecast", _forecast).add_argument(
        "--sites", type=int, nargs="+", help="site ids (default: all)"
    )
    add_command("backfill", _backfill).add_argument(
        "--days", type=int, default=REPORT_DAYS
    )
    nightly_close = add_command("nightly-close", _nightly_close)
    nightly_close.add_argument("first_run", type=date.fromisoformat)
    nightly_close.add_argument("last_run", type=date.fromisoformat)
    close_period = add_command("close-period", _close_period)
    close_period.add_argument(
        "inputs", help="a folder with one <table>.parquet per table and feed"
    )
    close_period.add_argument("closing_date", type=date.fromisoformat)
    add_command("detect-anomalies", _detect_anomalies).add_argument(
        "--events", type=int, nargs="+", help="ids (default: all)"
    )
    comparison_parser = add_command("forecast-vs-actual", _forecast_vs_actual)
    comparison_parser.add_argument("site", type=int)
    comparison_parser.add_argument("--rows", type=int, default=400)
    add_command("publish-load-facts", _publish_load_facts)
    add_command("publish-reports", _publish_reports)
    add_command("show-reports", _show_reports).add_argument(
        "--rows", type=int, default=20
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--rows", type=int, default=20)
    add_command("check", _check_constraints)
    add_command("paths", _print_table_paths).add_argument(
        "table", choices=_DECLARED_TABLES
    )

    def add_stream_arguments(
        subparser: argparse.ArgumentParser, tables: Sequence[Table]
    ) -> argparse.ArgumentParser:
        for table in tables:
            subparser.add_argument(
                table.name, help="the folder in which its Parquet files land"
            )
        subparser.add_argument(
            "--every", help='keep running, with a batch this often, such as "1 minute"'
        )
        return subparser

    for name, (job, tables) in STREAM_JOBS.items():
        subparser = add_stream_arguments(
            add_command(name, _run_stream_job, job), tables
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="the most files in a batch",
        )
        if name in SEEDED_STREAMS:
            subparser.add_argument(
                "--from-stored",
                action="store_true",
                help="the inboxes carry on the stored history",
            )
    live_parser = add_stream_arguments(
        add_command("stream-live", _stream_live, feeds.stream_live_store),
        schemas.CALL_FEEDS,
    )
    live_parser.add_argument(
        "--first-event-id", type=int, help="the lowest id to give a request's event"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    args.command(Warehouse(build_session(), args.warehouse), args)
