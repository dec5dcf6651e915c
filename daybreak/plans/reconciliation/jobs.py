"""Jobs that reconcile internal against custodian positions, and the cash ledger internally and against trades."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.operators import breaks, cash, sketches
from daybreak.operators.calendar import distinct_days
from daybreak.operators.frames import cast_amounts_to_double
from daybreak.operators.triage import TRIAGE_RESULT_COLUMNS, PROVENANCE_FIELDS
from daybreak.plans import tables
from daybreak.plans.book import Book, IncrementalBook
from daybreak.plans.intake import loading
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store


def recon_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily breaks between internal and custodian positions, with type, impact and severity."""
    return cast_amounts_to_double(Book.open(spark, data_dir).breaks.drop("copy"))


def recon_bucketed_books(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Reconcile as in :func:`recon_positions`, using bucketed position tables to match without a shuffle.

    Unbucketed tables are bucketed first. Unless ``buckets`` is set, the count starts at the stored value or one per
    core, and doubles until the data fits, so the rows per task stay bounded as the tables grow.
    """
    store = loading.open_store(spark, data_dir, store_dir)
    num_buckets = (
        buckets
        or store.note(loading.BOOK_BUCKETS_KEY)
        or spark.sparkContext.defaultParallelism
    )
    min_buckets = buckets or loading.compute_bucket_count(store)
    while num_buckets < min_buckets:
        num_buckets *= 2
    if num_buckets != store.note(loading.BOOK_BUCKETS_KEY):
        loading.bucket_books(store, num_buckets)
    days = {
        day
        for feed in loading.POSITION_FEEDS
        for day in store.days_with_rows(tables.INPUTS[feed])
    }
    return cast_amounts_to_double(IncrementalBook(store, days).breaks.drop("copy"))


def recon_exceptions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store each break as an exception, open and untriaged unless resolved. Days with no remaining breaks are cleared."""
    store = Store(spark, store_dir)
    publish_exceptions(Book.open(spark, data_dir), store)
    return cast_amounts_to_double(
        store.read(tables.EXCEPTIONS).drop(*TRIAGE_RESULT_COLUMNS, *PROVENANCE_FIELDS)
    )


def publish_exceptions(book: Book, store: Store) -> None:
    """Overwrite the entire exceptions table with the breaks in ``book``, which must cover all days."""
    # ID assignment leaves the breaks sorted by day, unless they are then joined with resolutions.
    store.publish(
        tables.EXCEPTIONS.rebuild(
            book.exceptions_for(store), book.days, store.has(tables.RESOLUTIONS)
        )
    )


def recon_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three reconciliation differences for each cash ledger row, and whether the row is a break."""
    return Book.open(spark, data_dir).cash_checks


def cash_break_evidence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the failed checks for each cash break and count the suspect trades for the same pool and day.

    The related trades are published with their currencies and FX rates, overwriting the ledger dates' partitions.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    cash_breaks = checkpoint(
        cash.find_cash_breaks(book.cash_ledger, book.trade_proceeds)
    )
    days = distinct_days(book.cash_ledger)
    related_trades = cash.get_trades_for_breaks(
        cash_breaks, book.trades, book.securities_master, book.rates
    )
    store.publish(tables.CASH_BREAK_TRADES.replace(related_trades, days))
    return cash.build_break_evidence(
        cash_breaks, store.read(tables.CASH_BREAK_TRADES, days)
    )


def break_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of consecutive run days that each break stayed open."""
    book = Book.open(spark, data_dir)
    return cast_amounts_to_double(breaks.find_break_episodes(book.breaks, book.days))


def offsetting_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breaks that offset between two pools, e.g. when the custodian books a holding to the wrong pool."""
    return cast_amounts_to_double(
        breaks.find_offsetting_pairs(Book.open(spark, data_dir).exceptions)
    )


def approx_break_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of break impact per day and type."""
    return sketches.estimate_impact_quantiles(Book.open(spark, data_dir).breaks)


def approx_frequent_break_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which securities account for a significant share of all breaks."""
    return sketches.estimate_frequent_securities(
        Book.open(spark, data_dir).quantity_breaks
    )
