"""Jobs that build reports from pipeline results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from daybreak.operators import calendar, holdings, measures, reports, status
from daybreak.operators.frames import cast_amounts_to_double
from daybreak.operators.triage import (
    TRIAGE_RESULT_COLUMNS,
    PROVENANCE_FIELDS,
    with_empty_triage,
)
from daybreak.plans import tables
from daybreak.plans.book import Book, BookPeriod
from daybreak.plans.reporting import exports, outputs
from daybreak.policy import BREAK_TYPES, SEVERITIES
from daybreak.sources.exports import read_csv_by_header
from daybreak.sources.schemas import MASTER_SCHEMAS
from daybreak.sources.scratch import checkpoint, checkpoint_with_count
from daybreak.sources.store import Store
from daybreak.sources.tables import read_table


def run_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each run day's status document: quality score, break counts and total NAV."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    store.publish(
        tables.STATUS.rebuild(
            outputs.build_status_documents(_compute_daily_metrics(book)), book.days
        )
    )
    return cast_amounts_to_double(outputs.read_status(store, book.days))


def run_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the status documents and rebuild the run log, flagging days that need attention or have no document."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    store.publish(
        tables.STATUS.rebuild(
            outputs.build_status_documents(_compute_daily_metrics(book)), book.days
        )
    )
    return cast_amounts_to_double(outputs.rebuild_run_log(store))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full period in one row: run day count, break count and mean quality score."""
    return status.compute_run_totals(
        _compute_daily_metrics(Book.open(spark, data_dir), with_nav=False)
    )


def escalations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish same-day escalations for high-severity breaks and poor data quality. No notifications are sent."""
    required_escalations = status.build_escalations(
        _compute_daily_metrics(Book.open(spark, data_dir), with_nav=False)
    )
    return outputs.publish_and_read(
        Store(spark, store_dir), tables.ESCALATIONS, required_escalations
    )


def rollup_weekly(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    week_end: date | None = None,
) -> DataFrame:
    """Publish the rollup for the week ending on ``week_end``, or for all weeks if omitted."""
    book, store = Book.open(spark, data_dir), Store(spark, store_dir)
    if week_end:
        book = BookPeriod(
            book, (day for day in book.days if 0 <= (week_end - day).days < 7), store
        )
    return cast_amounts_to_double(
        outputs.publish_weekly_rollup(store, _compute_daily_metrics(book), week_end)
    )


def rollup_monthly(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Publish the rollup for the month containing the date ``month``, or for all months if omitted."""
    book, store = Book.open(spark, data_dir), Store(spark, store_dir)
    if month:
        book = BookPeriod(
            book,
            (day for day in book.days if day.replace(day=1) == month.replace(day=1)),
            store,
        )
    return cast_amounts_to_double(
        outputs.publish_monthly_rollup(store, _compute_daily_metrics(book), month)
    )


def daily_ops_pack(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish the seven-section report pack for ``day`` (all run days if omitted) and return the summaries."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    if day:
        book = BookPeriod(book, [book.require_run_day(day)], store)
    results = book.results()
    store.publish(
        *outputs.write_daily_packs(
            book, results, outputs.compute_headline_metrics(book, results), book.days
        )
    )
    return cast_amounts_to_double(store.read(outputs.PACK_TABLES["summary"], book.days))


def exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily exceptions with their triage results, largest impact first."""
    book = Book.open(spark, data_dir)
    return cast_amounts_to_double(
        reports.build_exception_report(book.triage(book.exceptions))
    )


def nav_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily NAV per pool, with pool name, P&L and rank by size."""
    book = Book.open(spark, data_dir)
    return cast_amounts_to_double(reports.build_nav_report(book.nav, book.pools))


def client_holdings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily client holdings with client and pool names, largest first."""
    book = Book.open(spark, data_dir)
    allocations = holdings.with_client_and_pool_names(
        book.client_allocations, book.client_master, book.pools
    )
    return cast_amounts_to_double(
        reports.build_holdings_report(
            holdings.compute_client_holdings(allocations, book.nav, book.days)
        )
    )


def trade_blotter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trades ordered by ID, flagging failed and pending trades."""
    return reports.build_trade_blotter(read_table(spark, data_dir, "trades"))


def top_breaks_daily(
    spark: SparkSession, data_dir: str, count: int = reports.DAILY_TOP_BREAKS
) -> DataFrame:
    """Return each day's largest breaks, with root cause and owner team."""
    book = Book.open(spark, data_dir)
    triaged_breaks = book.triage(
        *checkpoint_with_count(reports.get_top_breaks_per_day(book.exceptions, count))
    )
    detail_columns = [
        "pool_id",
        "security_id",
        "break_type",
        "mv_impact_cad",
        "severity",
        "root_cause",
        "owner_team",
    ]
    return cast_amounts_to_double(
        triaged_breaks.selectExpr(
            "run_date", "impact_rank", "break_id", *detail_columns
        )
    )


def top_breaks(
    spark: SparkSession, data_dir: str, count: int = reports.PERIOD_TOP_BREAKS
) -> DataFrame:
    """Return the largest breaks of the full period, with security name, root cause and owner team."""
    full_book = Book.open(spark, data_dir)
    # IDs are date-prefixed, so the top breaks' dates can be found without them. Assign IDs only for those dates.
    largest_breaks = full_book.breaks.orderBy(desc("mv_impact_cad"), "run_date").limit(
        count
    )
    book = BookPeriod(full_book, calendar.distinct_days(largest_breaks, "run_date"))
    triaged_breaks = book.triage(
        *checkpoint_with_count(reports.get_top_breaks_overall(book.exceptions, count))
    )
    return cast_amounts_to_double(
        reports.build_top_breaks_report(triaged_breaks, book.securities_master)
    )


def break_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate all breaks by type and severity, with totals."""
    return reports.build_break_matrix(Book.open(spark, data_dir).breaks)


def breaks_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaks by severity, including severities with zero breaks."""
    return reports.count_breaks_by(
        Book.open(spark, data_dir).breaks, "severity", SEVERITIES
    )


def breaks_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaks by type, including types with zero breaks."""
    return reports.count_breaks_by(
        Book.open(spark, data_dir).quantity_breaks, "break_type", BREAK_TYPES
    )


def breaks_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's daily workload under the triage rules, by root cause and priority."""
    book = Book.open(spark, data_dir)
    # Counts do not need break IDs, so skip the sort that assigns them.
    breaks_without_ids = with_empty_triage(
        checkpoint(book.breaks).selectExpr("*", "'OPEN' AS status")
    )
    return cast_amounts_to_double(
        reports.build_team_workload(book.triage(breaks_without_ids))
    )


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total NAV across all pools for each run day."""
    return cast_amounts_to_double(
        status.aggregate_nav_by_day(Book.open(spark, data_dir).pool_values)
    )


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and failed record count for each run day."""
    return status.aggregate_quality_by_day(Book.open(spark, data_dir).quality)


def exception_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the exceptions as CSV, read the file back by header name, and count its breaks by type."""
    store = Store(spark, store_dir)
    store.publish(
        tables.EXCEPTION_EXPORT.replace(
            Book.open(spark, data_dir).exceptions.drop(
                *TRIAGE_RESULT_COLUMNS, *PROVENANCE_FIELDS
            )
        )
    )
    exported = read_csv_by_header(
        spark, store.folders(tables.EXCEPTION_EXPORT), ["break_type", "severity"]
    )
    return reports.build_exception_summary(exported)


def bi_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the BI model's nine tables as CSV, and return control totals read from the files."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    exports.export_whole(store, book, book.results())
    return exports.control_totals(store)


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BI model's seven measures for every calendar date."""
    book = Book.open(spark, data_dir)
    metrics = [
        *_compute_core_metrics(book),
        status.aggregate_trades_by_day(book.trades),
    ]
    dates = calendar.calendar_date_range(
        calendar.create_days_df(spark, book.days), "run_date"
    )
    return cast_amounts_to_double(
        measures.compute_measures_by_date(dates, book.days, *metrics)
    )


def bi_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BI model's daily measures by pool class, client type and security class."""
    book = Book.open(spark, data_dir)
    nav, breaks = book.compute(lambda: book.nav, lambda: book.breaks)
    masters = {name: book.table(name) for name in MASTER_SCHEMAS}
    return cast_amounts_to_double(
        measures.compute_measures_by_member(
            book.days, nav, book.holdings(nav), breaks, book.trades, masters
        )
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard tables and return the latest day's headline metrics."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    store.publish(*outputs.write_dashboard(book, book.results()))
    return cast_amounts_to_double(store.read(outputs.DASHBOARD_TABLES["headline"]))


def _compute_core_metrics(book: Book, with_nav: bool = True) -> list[DataFrame]:
    """Compute the daily quality, break and (optionally) NAV metrics in parallel."""
    builders = [
        lambda: status.aggregate_quality_by_day(book.quality),
        lambda: status.aggregate_breaks_by_day(book.breaks),
    ]
    if with_nav:
        builders.append(lambda: status.aggregate_nav_by_day(book.pool_values))
    return book.compute(*builders)


def _compute_daily_metrics(book: Book, with_nav: bool = True) -> DataFrame:
    """Combine the output of :func:`_compute_core_metrics` into one row per run day."""
    metrics = _compute_core_metrics(book, with_nav)
    return status.combine_daily_metrics(
        calendar.create_days_df(book.spark, book.days), *metrics
    )
