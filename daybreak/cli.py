"""The command line: load deliveries into a store, run days, and publish reports from it."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybreak.errors import RefusedError
from daybreak.operators import quality, status
from daybreak.operators.deliveries import MASTERS_FOLDER, Inbox
from daybreak.plans import tables
from daybreak.plans.book import Book, IncrementalBook
from daybreak.plans.controls.jobs import run_controls
from daybreak.plans.intake import loading
from daybreak.plans.reporting import exports, outputs
from daybreak.plans.resolution import jobs as resolution
from daybreak.plans.runs import daily
from daybreak.plans.warehouse.catalog import Catalog
from daybreak.session import start_session
from daybreak.sources.chat_service import get_configured_assistant
from daybreak.sources.folders import read_drop_folder
from daybreak.sources.store import READ_OPTIONS, Store, StoreReader, Table
from daybreak.sources.tables import read_table
from daybreak.streaming import landing, positions, prices, trades, triage
from daybreak.streaming.inbox import DELIVERIES, watch_inbox
from daybreak.streaming.runner import Pace

MAX_DISPLAY_ROWS = 60

STREAMS = {
    "feed-landing": landing.stream_feed_landing,
    "last-good-price": prices.stream_last_good_price,
    "price-quality": prices.stream_price_quality,
    "position-recon": positions.stream_position_recon,
    "open-trades": trades.stream_open_trades,
    "triage-updates": triage.stream_triage_updates,
}

Command = Callable[[Store, argparse.Namespace], DataFrame | None]


def load(store: Store, options: argparse.Namespace) -> DataFrame:
    """judge the deliveries, quarantine faulty lines and load what is accepted"""
    daily.load(store, _load_inbox(store, options, options.date))
    return store.read(tables.FEED_VERDICTS, options.date and [options.date])


def run(store: Store, options: argparse.Namespace) -> DataFrame:
    """run one day, catching up earlier days that have no NAV"""
    if options.drop or options.lines:
        daily.load(store, _load_inbox(store, options, options.date))
    return outputs.read_status(
        store, daily.run_day(store, options.date, _build_phases(store, options))
    )


def run_all(store: Store, options: argparse.Namespace) -> DataFrame:
    """run every day, then refresh the BI export and the dashboard"""
    inbox = _load_inbox(store, options) if options.drop or options.lines else None
    return status.compute_run_totals(
        outputs.read_status(
            store, daily.run_all(store, inbox, _build_phases(store, options))
        )
    )


def resume(store: Store, options: argparse.Namespace) -> DataFrame:
    """run the days that a failure or a corrected delivery left unfinished"""
    return outputs.read_status(
        store, daily.resume(store, _build_phases(store, options))
    )


def apply(store: Store, options: argparse.Namespace) -> DataFrame:
    """load late or corrected deliveries, redo the days that they affect, and export those"""
    redone = daily.apply_deliveries(
        store, _load_inbox(store, options), _build_phases(store, options)
    )
    return outputs.read_status(store, redone or None)


def report(store: Store, options: argparse.Namespace) -> None:
    """rebuild a finished day's pack and status document from the stored results"""
    if options.date not in store.days(tables.STATUS):
        raise RefusedError(f"{options.date} is not finished; run it first")
    daily.report(IncrementalBook(store, [options.date]), store)
    _print_output_paths(
        store, [*outputs.PACK_TABLES.values(), tables.STATUS], [options.date]
    )


def rollup(store: Store, options: argparse.Namespace) -> DataFrame:
    """roll up a week or a month"""
    if options.week:
        return outputs.publish_weekly_rollup(
            store, outputs.read_status(store), options.week
        )
    return outputs.publish_monthly_rollup(
        store, outputs.read_status(store), options.month
    )


def export(store: Store, options: argparse.Namespace) -> None:
    """bring the CSV exports of the BI model up to date"""
    daily.export(store)
    _print_output_paths(store, [*exports.EXPORTS.values(), tables.EXPORT_LOG])


def audit(store: Store, options: argparse.Namespace) -> DataFrame:
    """list the exported days and dimensions whose files differ from the stored tables"""
    return (exports.repair(store) if options.repair else exports.audit(store)).filter(
        "state <> 'OK'"
    )


def dashboard(store: Store, options: argparse.Namespace) -> DataFrame:
    """refresh the data behind the dashboard"""
    daily.refresh_dashboard(store)
    return store.read(outputs.DASHBOARD_TABLES["headline"]).select("narrative")


def controls(store: Store, options: argparse.Namespace) -> DataFrame:
    """run the seven standing controls and keep their rows"""
    return run_controls(Book.loaded(store), store)


def run_log(store: Store, options: argparse.Namespace) -> DataFrame:
    """log the status documents, marking days that need attention or are missing"""
    return outputs.rebuild_run_log(store)


def escalations(store: Store, options: argparse.Namespace) -> DataFrame:
    """publish the escalations that the finished days call for"""
    owed = outputs.publish_and_read(
        store, tables.ESCALATIONS, status.build_escalations(outputs.read_status(store))
    )
    _print_output_paths(store, [tables.ESCALATIONS])
    return owed


def check_alerts(store: Store, options: argparse.Namespace) -> DataFrame:
    """publish the days on which a quality check of high severity failed"""
    alerts = outputs.publish_and_read(
        store,
        tables.CHECK_ALERTS,
        quality.build_high_severity_alerts(store.read(tables.QUALITY)),
    )
    _print_output_paths(store, [tables.CHECK_ALERTS])
    return alerts


def failed_steps(store: Store, options: argparse.Namespace) -> DataFrame:
    """publish an escalation for every failed step in the step log"""
    failures = outputs.escalate_failed_steps(store)
    _print_output_paths(store, [tables.FAILED_STEPS])
    return failures


def resolve(store: Store, options: argparse.Namespace) -> DataFrame:
    """record that breaks were resolved, and update the exports and the dashboard if the store has them"""
    if options.file:
        stated = store.spark.read.options(**READ_OPTIONS["csv"]).csv(options.file)
    else:
        rows = [
            (break_id, options.by, options.at.isoformat(), options.note)
            for break_id in options.breaks
        ]
        columns = "break_id STRING, resolved_by STRING, resolved_at STRING, note STRING"
        stated = store.spark.createDataFrame(rows, columns)
    outcomes = resolution.record_resolutions(store.spark, store.root, stated)
    if store.note(exports.EXPORTED_FROM):
        daily.export(store)
    if store.has(outputs.DASHBOARD_TABLES["headline"]):
        daily.refresh_dashboard(store)
    return outcomes


def resolutions(store: Store, options: argparse.Namespace) -> DataFrame:
    """list the recorded resolutions, with the ids that their breaks have now"""
    return resolution.resolution_history(store.spark, store.root)


def backlog(store: Store, options: argparse.Namespace) -> DataFrame:
    """show each team's unresolved breaks by day, and publish the HIGH ones that missed their deadline"""
    return resolution.break_backlog(store.spark, store.root)


def stream(store: Store, options: argparse.Namespace) -> DataFrame:
    """follow the tables of --data as they grow, keeping a live table in the store"""
    if not options.data:
        raise RefusedError("stream needs --data, the folder whose tables it follows")
    return STREAMS[options.name](
        store.spark, options.data, store.root, Pace(every=options.every)
    )


def watch(store: Store, options: argparse.Namespace) -> DataFrame:
    """land each delivery in a drop folder once its end marker shows that it is complete"""
    phases = _build_phases(store, options) if options.run else None
    watch_inbox(
        store.spark, options.drop, store.root, Pace(every=options.every), phases
    )
    return store.read(DELIVERIES).drop("path", "verdict")


def bucket_books(store: Store, options: argparse.Namespace) -> None:
    """keep both books in buckets, so that matching them needs no shuffle"""
    loading.bucket_books(store, options.buckets)


def sql(store: StoreReader, options: argparse.Namespace) -> None:
    """run SQL queries on the stored tables, by name; safe while another job writes"""
    queries = (
        options.file.read_text(encoding="utf-8") if options.file else options.queries
    )
    for rows in Catalog(store.spark, store.root).script(queries, dict(options.set)):
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def superseded(store: Store, options: argparse.Namespace) -> None:
    """list the folders in the store that no table uses any more"""
    print(*store.superseded_folders(), sep="\n")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit code is 2 if it was refused, as for a date that is no run day."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybreak").setLevel(logging.INFO)
    spark = spark or start_session()
    try:
        if options.command is sql:
            rows = sql(StoreReader(spark, options.store), options)
        else:
            rows = options.command(
                loading.open_store(spark, options.data, options.store), options
            )
    except RefusedError as refusal:
        print(f"daybreak: {refusal}", file=sys.stderr)
        return 2
    if rows is not None:
        rows.orderBy(rows.columns, ascending=False).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybreak", description=__doc__)
    parser.add_argument(
        "--store",
        required=True,
        help="the folder that keeps loaded feeds, results and reports",
    )
    parser.add_argument(
        "--data", help="a folder of TABLE.parquet tables for a new store to start from"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    running = (load, run, run_all, resume, apply, stream, watch, bucket_books)
    reporting = (
        report,
        rollup,
        export,
        audit,
        dashboard,
        controls,
        run_log,
        sql,
        superseded,
    )
    alerting = (escalations, check_alerts, failed_steps)
    resolving = (resolve, resolutions, backlog)
    of = {
        command: add(command) for command in running + reporting + alerting + resolving
    }
    for command in (load, run, run_all, apply):
        source = of[command].add_mutually_exclusive_group(
            required=command in (load, apply)
        )
        source.add_argument(
            "--drop",
            nargs="+",
            metavar="FOLDER",
            help="load the CSV files under these folders",
        )
        source.add_argument(
            "--lines",
            metavar="FOLDER",
            help="load the feed_lines table of this data folder",
        )
    for command in (load, run, report):
        of[command].add_argument(
            "--date",
            type=date.fromisoformat,
            required=command is not load,
            metavar="YYYY-MM-DD",
        )
    for command in (run, run_all, resume, apply, watch):
        of[command].add_argument(
            "--no-packs", action="store_true", help="publish status documents only"
        )
        of[command].add_argument(
            "--assistant",
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
            help="ask a language model to triage",
        )
    period = of[rollup].add_mutually_exclusive_group(required=True)
    period.add_argument(
        "--week",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the week's last day",
    )
    period.add_argument(
        "--month",
        type=lambda month: date.fromisoformat(f"{month}-01"),
        metavar="YYYY-MM",
    )
    of[stream].add_argument("name", choices=STREAMS)
    of[watch].add_argument(
        "--drop",
        required=True,
        metavar="FOLDER",
        help="the folder that deliveries arrive in",
    )
    of[watch].add_argument(
        "--run",
        action="store_true",
        help="also run and export the days that have landed",
    )
    of[audit].add_argument(
        "--repair",
        action="store_true",
        help="export the missing and altered ones again",
    )
    for command in (stream, watch):
        of[command].add_argument(
            "--every",
            metavar="'30 seconds'",
            help="keep running, and look this often for more",
        )
    of[bucket_books].add_argument(
        "buckets", type=int, help="how many; at least the cluster's cores"
    )
    resolved = of[resolve].add_mutually_exclusive_group(required=True)
    resolved.add_argument("--breaks", nargs="+", metavar="BREAK_ID")
    resolved.add_argument(
        "--file",
        help="a CSV file with the columns break_id, resolved_by, resolved_at and note",
    )
    of[resolve].add_argument("--by", metavar="NAME", help="who resolved the --breaks")
    of[resolve].add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="when; by default now",
    )
    of[resolve].add_argument("--note", help="what was done")
    script = of[sql].add_mutually_exclusive_group(required=True)
    script.add_argument(
        "queries", nargs="?", help="one query, or several separated by semicolons"
    )
    script.add_argument("--file", type=Path, help="read the queries from this file")
    of[sql].add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind a value to :NAME",
    )
    return parser


def _load_inbox(
    store: Store, options: argparse.Namespace, only_day: date | None = None
) -> Inbox:
    if options.drop:
        lines = read_drop_folder(store.spark, *options.drop)
    else:
        lines = read_table(store.spark, options.lines, "feed_lines")
    return Inbox(
        lines.filter(f"folder IN ('{MASTERS_FOLDER}', '{only_day:%Y%m%d}')")
        if only_day
        else lines
    )


def _build_phases(store: Store, options: argparse.Namespace) -> daily.Phases:
    assistant = options.assistant or get_configured_assistant(store.spark)
    return daily.daily_phases(packs=not options.no_packs, assistant=assistant)


def _print_output_paths(
    store: Store, written: Iterable[Table], days: list[date] | None = None
) -> None:
    for table in written:
        folders = (
            [store.fixed_path(table)]
            if table.fixed_path and not days
            else store.folders(table, days)
        )
        print(table.name, *folders)
