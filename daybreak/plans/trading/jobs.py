"""Jobs that process trade reports and derive positions and cash from them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from daybreak.functions.dates import is_in_days
from daybreak.operators import cash, rollforward, trades
from daybreak.operators.calendar import distinct_days
from daybreak.operators.frames import cast_amounts_to_double
from daybreak.operators.joins import lookup_join
from daybreak.plans import tables
from daybreak.plans.book import Book
from daybreak.session import run_in_parallel
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store
from daybreak.sources.tables import read_table

_MERGED_DAYS_KEY = "merged_trade_days"


def position_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll opening positions forward through settled trades to get daily quantity and average cost."""
    book = Book.open(spark, data_dir)
    days, skewed_holdings = run_in_parallel(
        spark,
        [lambda: book.days, lambda: rollforward.find_skewed_holdings(book.trades)],
    )
    return rollforward.roll_forward_positions(
        book.internal_positions, book.trades, days, skewed_holdings
    )


def book_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that do not reconcile to the opening positions plus settled trades."""
    book = Book.open(spark, data_dir)
    positions = book.internal_positions
    return rollforward.find_unexplained_positions(
        positions,
        rollforward.roll_forward_quantities(positions, book.trades, book.days),
    )


def cash_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each pool's cash ledger from settled trades, client flows and daily fees."""
    book = Book.open(spark, data_dir)
    ledger = cash.roll_cash_forward(
        book.valued_positions,
        book.trade_proceeds,
        book.cash_ledger,
        book.pools,
        book.days,
    )
    return cast_amounts_to_double(
        ledger, also=set(ledger.columns) - {"cash_date", "pool_id"}
    )


def settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's reported settlement date with the expected date (T+2 business days)."""
    return trades.compare_settlement_dates(read_table(spark, data_dir, "trades"))


def trades_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trade reports by day and status."""
    return trades.count_by_status(read_table(spark, data_dir, "trades"))


def trade_status_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert earlier days with new or changed reports into the current trades table, then upsert the latest day.

    Changes are detected with an order-independent checksum of each day's reports. If a merged day has changed, trades
    first or last reported on it are rebuilt from their full history. Merged days missing from the input are retained.
    """
    reports = read_table(spark, data_dir, "trades")
    store = Store(spark, store_dir)
    # Spark's hash functions skip nulls, so serialize to JSON first to tie each value to its column.
    checksums = dict(
        reports.groupBy("feed_date")
        .agg(expr("bit_xor(xxhash64(to_json(struct(*))))"))
        .collect()
    )

    def upsert_days(days: list[date]) -> None:
        stored_checksums = store.note(_MERGED_DAYS_KEY, {})
        changed_days = [
            day
            for day in days
            if stored_checksums.get(day.isoformat(), checksums[day]) != checksums[day]
        ]
        updates = reports.filter(is_in_days("feed_date", days))
        stale_ids = None
        if changed_days:
            stale_ids = _get_affected_trade_ids(store, changed_days)
            updates = updates.unionByName(
                lookup_join(reports, stale_ids, ["trade_id"], "left_semi")
            )
        upsert_trades(
            store,
            updates,
            {
                _MERGED_DAYS_KEY: stored_checksums
                | {day.isoformat(): checksums[day] for day in days}
            },
            stale_ids,
        )

    days = sorted(checksums)
    previous_checksums = store.note(_MERGED_DAYS_KEY, {})
    if backfill_days := [
        day
        for day in days[:-1]
        if previous_checksums.get(day.isoformat()) != checksums[day]
    ]:
        upsert_days(backfill_days)
    upsert_days(days[-1:])
    return store.read(tables.CURRENT_TRADES).drop("last_feed_seq", "first_month")


def upsert_trades(
    store: Store,
    reports: DataFrame,
    notes: dict | None = None,
    stale_ids: DataFrame | None = None,
) -> None:
    """Insert new trades into the current trades table and update those that have a newer report.

    Records matching ``stale_ids`` are deleted first. The table is partitioned by the month of each trade's first
    report, and only the affected partitions are rewritten.
    """
    current_trades, months = None, []
    if store.has(tables.CURRENT_TRADES):
        affected_ids = (
            reports.select("trade_id")
            if stale_ids is None
            else reports.select("trade_id").union(stale_ids)
        )
        matched_trades = store.read(tables.CURRENT_TRADES).join(
            affected_ids.distinct(), "trade_id", "left_semi"
        )
        report_months = reports.selectExpr("trunc(feed_date, 'month')")
        months = distinct_days(
            matched_trades.select("first_month").union(report_months), "first_month"
        )
        current_trades = store.read(tables.CURRENT_TRADES, months).drop("first_month")
        if stale_ids is not None:
            current_trades = current_trades.join(stale_ids, "trade_id", "left_anti")
    merged = trades.merge_trade_reports(reports, current_trades).selectExpr(
        "*", "trunc(first_feed_date, 'month') AS first_month"
    )
    store.publish(
        tables.CURRENT_TRADES.replace(merged, months, rebalance=False), notes=notes
    )


def _get_affected_trade_ids(store: Store, days: Collection[date]) -> DataFrame:
    """Return the IDs of trades first or last reported on any of ``days``."""
    predicate = (
        f"{is_in_days('first_feed_date', days)} OR {is_in_days('last_feed_date', days)}"
    )
    return checkpoint(
        store.read(tables.CURRENT_TRADES).filter(predicate).select("trade_id")
    )
