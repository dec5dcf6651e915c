"""Reporting outputs written to the store: status documents, daily packs, rollups and dashboard data."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from daybreak.errors import RefusedError
from daybreak.functions.dates import day_literal, is_in_days
from daybreak.operators import calendar, holdings, reports, status
from daybreak.plans import tables
from daybreak.plans.book import Book, Results
from daybreak.policy import BREAK_TYPES, SEVERITIES
from daybreak.session import run_in_parallel
from daybreak.sources.store import Change, Store, Table

# The seven sections of the daily pack. Pool-, holding- and trade-level sections are too large for CSV, so use Parquet.
PACK_TABLES = {
    name: Table(
        f"pack/{name}",
        day_column,
        "csv" if name in ("summary", "quality", "exceptions") else "parquet",
    )
    for name, day_column in {
        "summary": "run_date",
        "quality": "run_date",
        "exceptions": "run_date",
        "nav": "nav_date",
        "cash": "run_date",
        "holdings": "holding_date",
        "trades": "feed_date",
    }.items()
}

DASHBOARD_TABLES = {
    name: Table(f"dashboard/{name}")
    for name in (
        "headline",
        "breaks_by_severity",
        "breaks_by_type",
        "nav_trend",
        "quality_trend",
        "nav_by_pool",
        "holdings_by_client",
        "top_breaks",
    )
}


def publish_and_read(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df`` and read it back from the store."""
    store.publish(table.replace(df))
    return store.read(table)


def build_status_documents(metrics: DataFrame) -> DataFrame:
    """Build the status table rows: one JSON document per day, consumed by schedulers and alerting tools."""
    return status.select_daily_status(metrics).selectExpr("run_date AS date", "*")


def read_status(store: Store, days: Iterable[date] | None = None) -> DataFrame:
    """Read the published status documents using their fixed schema."""
    return store.read(tables.STATUS, days).selectExpr(
        "date AS run_date", "* EXCEPT (date, run_date)"
    )


def rebuild_run_log(store: Store) -> DataFrame:
    """Rebuild the run log from the status documents and return it."""
    return publish_and_read(
        store, tables.RUN_LOG, status.build_run_log(read_status(store))
    )


def escalate_failed_steps(store: Store) -> DataFrame:
    """Rebuild and return the failed-step escalations, using only the step log."""
    return publish_and_read(
        store,
        tables.FAILED_STEPS,
        status.build_failed_step_escalations(store.read(tables.STEP_LOG)),
    )


def publish_weekly_rollup(
    store: Store, metrics: DataFrame, week_end: date | None = None
) -> DataFrame:
    """Publish and return the rollup for the week ending on ``week_end``, or for all weeks if omitted."""
    weeks = week_end and [week_end]
    store.publish(
        tables.WEEKLY_ROLLUPS.replace(
            status.build_weekly_rollup(metrics, week_end), weeks
        )
    )
    return store.read(tables.WEEKLY_ROLLUPS, weeks)


def publish_monthly_rollup(
    store: Store, metrics: DataFrame, month: date | None = None
) -> DataFrame:
    """Publish and return the rollup for the month containing ``month``, or for all months if omitted."""
    months = month and [month.replace(day=1)]
    store.publish(
        tables.MONTHLY_ROLLUPS.replace(
            status.build_monthly_rollup(metrics, month), months
        )
    )
    return store.read(tables.MONTHLY_ROLLUPS, months)


def compute_headline_metrics(book: Book, results: Results) -> DataFrame:
    """Compute the headline metrics for each day in the book."""
    daily_trades = status.aggregate_trades_by_day(book.trades)
    return status.compute_daily_metrics(
        book.days, results.quality, results.exceptions, results.nav, daily_trades
    )


def write_daily_packs(
    book: Book, results: Results, metrics: DataFrame, days: list[date]
) -> list[Change]:
    """Return the store changes that write all seven pack sections for each of ``days``."""

    def filter_to_days(df: DataFrame, section: str) -> DataFrame:
        return df.filter(is_in_days(PACK_TABLES[section].day_column, days))

    nav = (
        results.nav
        if book.prior_nav is None
        else results.nav.unionByName(book.prior_nav)
    )
    holdings_df = filter_to_days(results.holdings, "holdings")
    builders = {
        "summary": lambda: reports.build_pack_summary(metrics),
        "quality": lambda: results.quality,
        "exceptions": lambda: reports.build_exception_report(
            filter_to_days(results.exceptions, "exceptions")
        ),
        "nav": lambda: reports.build_nav_report(nav, book.pools),
        "cash": lambda: reports.build_cash_report(book.cash_checks),
        "holdings": lambda: reports.build_holdings_report_with_names(
            holdings_df, book.client_master, book.pools
        ),
        "trades": lambda: reports.build_trade_blotter(
            filter_to_days(book.trades, "trades")
        ),
    }

    def build_section_change(name: str) -> Change:
        table = PACK_TABLES[name]
        df = filter_to_days(builders[name](), name)
        sort_columns = [
            column for column in ("line_no", "size_rank") if column in df.columns
        ]
        if sort_columns:
            return table.replace(
                df.sortWithinPartitions(table.day_column, *sort_columns),
                days,
                rebalance=False,
            )
        return table.replace(df, days)

    return run_in_parallel(
        book.spark, [partial(build_section_change, name) for name in PACK_TABLES]
    )


def write_dashboard(book: Book, results: Results) -> list[Change]:
    """Return the store changes that write each dashboard panel's data, as of the latest NAV date."""
    as_of = calendar.latest_day(results.nav, "nav_date")
    if as_of is None:
        raise RefusedError(
            "the dashboard needs at least one day with a NAV; run a day first"
        )
    latest_nav = results.nav.filter(f"nav_date = {day_literal(as_of)}").join(
        book.pools, "pool_id"
    )
    latest_holdings = results.holdings.filter(f"holding_date = {day_literal(as_of)}")
    open_breaks = results.exceptions.filter("status = 'OPEN'")
    top_breaks = reports.get_top_breaks_overall(results.exceptions)
    panels = {
        "headline": reports.build_headline(
            status.compute_daily_metrics(
                [as_of], results.quality, open_breaks, results.nav
            )
        ),
        "breaks_by_severity": reports.count_breaks_by(
            results.exceptions, "severity", SEVERITIES
        ),
        "breaks_by_type": reports.count_breaks_by(
            results.exceptions, "break_type", BREAK_TYPES
        ),
        "nav_trend": status.aggregate_nav_by_day(results.nav),
        "quality_trend": status.aggregate_quality_by_day(results.quality),
        "nav_by_pool": latest_nav.select("pool_id", "pool_name", "nav_cad"),
        "holdings_by_client": holdings.sum_holdings_by_client(
            latest_holdings, book.client_master
        ),
        "top_breaks": reports.build_top_breaks_report(
            top_breaks, book.securities_master
        ),
    }
    return [DASHBOARD_TABLES[name].replace(df) for name, df in panels.items()]
