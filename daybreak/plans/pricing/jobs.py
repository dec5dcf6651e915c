"""Jobs that derive prices and FX rates from raw market data."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.functions.money import mean_as_double
from daybreak.operators import attribution, fx, prices, securities
from daybreak.operators.frames import cast_amounts_to_double
from daybreak.plans.book import Book
from daybreak.sources.tables import read_table


def daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the positive quotes for each security and day."""
    return Book.open(spark, data_dir).price_history.selectExpr(
        "feed_date",
        "security_id",
        f"{mean_as_double('price_total', 'valid_rows')} AS price",
        "valid_rows",
    )


def scrubbed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily price with the last good price, which is the fallback when the daily price is an outlier."""
    return prices.build_scrubbed_price_report(Book.open(spark, data_dir).price_history)


def frozen_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when scrubbing repeatedly rejects a price (e.g. after an unbooked split) and the value affected."""
    book = Book.open(spark, data_dir)
    episodes = attribution.find_frozen_prices(
        book.price_history, book.internal_positions, book.securities_master, book.rates
    )
    return cast_amounts_to_double(episodes)


def price_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge prices across sources, giving the vendor precedence over fallback sources."""
    return prices.overlay_prices(read_table(spark, data_dir, "market_prices"))


def effective_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective FX rate per currency and day, and whether it is quoted, carried forward or a default."""
    book = Book.open(spark, data_dir)
    return fx.get_effective_rates(
        book.fx_rates, book.internal_positions, book.securities_master
    )


def security_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive attributes from each security's ticker and home pool, and compare them with the security master."""
    return securities.enrich_securities(
        read_table(spark, data_dir, "securities_master"),
        read_table(spark, data_dir, "pools"),
    )
