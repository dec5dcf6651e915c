"""Recurring control checks. They take no date argument: each derives its as-of date from the data."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daybreak.functions.dates import day_literal
from daybreak.functions.expressions import text
from daybreak.operators import controls, fx, holdings, prices, trades, valuation
from daybreak.operators.calendar import latest_day, filter_by_day
from daybreak.operators.frames import cast_amounts_to_double, union_all
from daybreak.plans import tables
from daybreak.plans.book import Book, BookPeriod
from daybreak.session import run_in_parallel
from daybreak.sources.store import Store, Table


class ControlResult(NamedTuple):
    """A control's output rows and their as-of date, if any."""

    as_of: date | None
    rows: DataFrame


def position_breaks_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's quantity breaks between internal and custodian positions, without valuation."""
    return _check_position_breaks(Book.open(spark, data_dir)).rows


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings that have no price row on the latest day."""
    return _check_price_gaps(Book.open(spark, data_dir)).rows


def duplicate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return securities with multiple prices for the same date in the latest price feed."""
    return _check_duplicate_prices(Book.open(spark, data_dir)).rows


def pool_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each pool's positions at the latest day's raw prices, as an independent check on its NAV."""
    return cast_amounts_to_double(
        _check_pool_market_value(Book.open(spark, data_dir)).rows
    )


def unsettled_trade_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades in the latest feed that are still pending after their settlement date."""
    return _check_unsettled_trades(Book.open(spark, data_dir)).rows


def client_concentration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each pool's clients by holding value on the latest day, using stored holdings when available."""
    return cast_amounts_to_double(
        _check_client_concentration(
            Book.open(spark, data_dir), Store(spark, store_dir)
        ).rows
    )


def break_severity_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute each stored exception's severity from its impact. Days missing from the store are reconciled first."""
    return cast_amounts_to_double(
        _check_break_severity(Book.open(spark, data_dir), Store(spark, store_dir)).rows
    )


def run_control_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run all seven controls, store their output as audit evidence, and return the row count per control."""
    return run_controls(Book.open(spark, data_dir), Store(spark, store_dir))


def pool_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily watchlist of pools with large breaks, cash breaks, or failed or overdue trades."""
    book = Book.open(spark, data_dir)
    return controls.build_watchlist(
        book.breaks, book.cash_checks, book.trades, book.pools
    )


def run_controls(book: Book, store: Store) -> DataFrame:
    """Overwrite all seven control tables in ``store`` in one commit and return their stored row counts."""
    checks = {name: partial(control, book) for name, control in FEED_CONTROLS.items()}
    checks |= {
        name: partial(control, book, store) for name, control in RESULT_CONTROLS.items()
    }
    results = dict(zip(checks, run_in_parallel(book.spark, list(checks.values()))))
    store.publish(
        *(
            get_control_table(name).replace(result.rows)
            for name, result in results.items()
        )
    )
    return union_all(
        store.read(get_control_table(name)).selectExpr(
            f"{text(name)} AS control_name",
            f"{day_literal(result.as_of)} AS as_of",
            "count(*) AS row_count",
        )
        for name, result in results.items()
    )


def get_control_table(name: str) -> Table:
    """Return the table that stores a control's latest output."""
    return Table(f"controls/{name}")


def _get_latest_day_feeds(book: Book, *feeds: str) -> tuple:
    day = max(book.days, default=None)
    return day, *(filter_by_day(book.feed(feed), day) for feed in feeds)


def _check_position_breaks(book: Book) -> ControlResult:
    day, internal, custodian = _get_latest_day_feeds(
        book, "internal_positions", "custodian_positions"
    )
    return ControlResult(
        day, controls.find_strict_breaks(internal, custodian).drop("feed_date")
    )


def _check_price_gaps(book: Book) -> ControlResult:
    day, internal, quotes = _get_latest_day_feeds(
        book, "internal_positions", "market_prices"
    )
    return ControlResult(
        day, controls.find_missing_prices(internal, quotes).drop("feed_date")
    )


def _check_duplicate_prices(book: Book) -> ControlResult:
    day = latest_day(book.market_prices)
    return ControlResult(
        day, controls.find_duplicate_prices(filter_by_day(book.market_prices, day))
    )


def _check_pool_market_value(book: Book) -> ControlResult:
    day, internal, quotes, fx_rates = _get_latest_day_feeds(
        book, "internal_positions", "market_prices", "fx_rates"
    )
    rates = fx.build_rate_table(fx_rates)
    market_values = valuation.compute_same_day_values(
        internal, prices.aggregate_daily_prices(quotes), book.securities_master, rates
    )
    return ControlResult(day, market_values.drop("feed_date"))


def _check_unsettled_trades(book: Book) -> ControlResult:
    day = latest_day(book.trades)
    return ControlResult(day, trades.filter_overdue(filter_by_day(book.trades, day)))


def _check_client_concentration(book: Book, store: Store) -> ControlResult:
    day = max(book.days, default=None)
    if day in store.days(tables.HOLDINGS):
        return ControlResult(
            day, holdings.rank_clients_by_holding(store.read(tables.HOLDINGS, [day]))
        )
    return ControlResult(
        day, holdings.rank_clients_by_holding(book.holdings(book.nav, book.days[-1:]))
    )


def _check_break_severity(book: Book, store: Store) -> ControlResult:
    if not store.has(tables.EXCEPTIONS):
        return ControlResult(None, controls.check_severity(book.exceptions))
    exceptions = store.read(tables.EXCEPTIONS)
    if missing_days := set(book.days) - store.days(tables.EXCEPTIONS):
        exceptions = exceptions.unionByName(BookPeriod(book, missing_days).exceptions)
    return ControlResult(None, controls.check_severity(exceptions))


FEED_CONTROLS = {
    "position_breaks_latest": _check_position_breaks,
    "price_gaps": _check_price_gaps,
    "duplicate_prices": _check_duplicate_prices,
    "pool_market_value": _check_pool_market_value,
    "unsettled_trade_aging": _check_unsettled_trades,
}
RESULT_CONTROLS = {
    "client_concentration": _check_client_concentration,
    "break_severity_check": _check_break_severity,
}
