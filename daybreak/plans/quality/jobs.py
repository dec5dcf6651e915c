"""Jobs that measure the data quality of loaded feeds."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.operators import quality
from daybreak.plans import tables
from daybreak.plans.book import Book
from daybreak.sources.store import Store
from daybreak.sources.tables import read_table


def dq_results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the seven checks on every run day and store their counts and pass rates."""
    book = Book.open(spark, data_dir)
    store = Store(spark, store_dir)
    store.publish(tables.QUALITY.rebuild(book.quality, book.days))
    return store.read(tables.QUALITY, book.days)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run day's quality score (0 to 100) with a breakdown by check."""
    return quality.build_scorecard(Book.open(spark, data_dir).quality)


def high_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with a failed high-severity check, regardless of the overall quality score."""
    return quality.build_high_severity_alerts(Book.open(spark, data_dir).quality)


def dq_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for rows missing a required value, per feed and day."""
    return quality.schema_validation(Book.open(spark, data_dir).feeds())


def dq_price_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for held securities without a price row, per day."""
    book = Book.open(spark, data_dir)
    return quality.price_completeness(book.internal_positions, book.market_prices)


def dq_price_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for stale prices, per day."""
    return quality.check_price_staleness(read_table(spark, data_dir, "market_prices"))


def dq_price_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for non-positive prices and outlier price moves, per day."""
    return quality.check_price_outliers(read_table(spark, data_dir, "market_prices"))


def dq_price_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate price rows, per day."""
    return quality.check_price_duplicates(read_table(spark, data_dir, "market_prices"))


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for position rows that reference a security or pool missing from master data, per day."""
    book = Book.open(spark, data_dir)
    return quality.referential_integrity(
        book.feeds(quality.POSITION_FEEDS), book.securities_master, book.pools
    )


def dq_fx_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for held foreign currencies without an FX rate row, per day."""
    book = Book.open(spark, data_dir)
    return quality.check_fx_completeness(
        book.internal_positions, book.securities_master, book.fx_rates
    )


def dq_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that failed any of the five row-level checks."""
    book = Book.open(spark, data_dir)
    return quality.failed_records(book.feeds(), book.securities_master, book.pools)
