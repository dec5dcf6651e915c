"""Jobs that validate and load delivered files and report on feed completeness."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.operators import calendar, sketches
from daybreak.operators.deliveries import MASTERS_FOLDER, Inbox, master_changes
from daybreak.operators.frames import union_all
from daybreak.plans import tables
from daybreak.plans.book import Book
from daybreak.plans.intake import loading
from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_SCHEMAS
from daybreak.sources.store import Store
from daybreak.sources.tables import read_table


def dated_deliveries(spark: SparkSession, data_dir: str) -> Inbox:
    """Read the delivered lines from the data directory, excluding master data."""
    return Inbox(
        read_table(spark, data_dir, "feed_lines").filter(
            f"folder <> '{MASTERS_FOLDER}'"
        )
    )


def feed_line_faults(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and return them with their failure reasons."""
    store = Store(spark, store_dir)
    loading.quarantine(store, Inbox(read_table(spark, data_dir, "feed_lines")))
    return store.read(tables.QUARANTINE)


def feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each day's delivery as a whole, without loading anything."""
    return dated_deliveries(spark, data_dir).feed_verdicts()


def load_reference_data(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the four master tables in one commit and report the changes to each."""
    store = loading.open_store(spark, data_dir, store_dir)
    previous_masters = {
        name: store.read(tables.INPUTS[name]) for name in MASTER_SCHEMAS
    }
    lines = read_table(spark, data_dir, "feed_lines").filter(
        f"folder = '{MASTERS_FOLDER}'"
    )
    delivery = loading.load_masters(store, Inbox(lines))
    changes = union_all(
        master_changes(name, previous_masters[name], store.read(tables.INPUTS[name]))
        for name in MASTER_SCHEMAS
    )
    delivery_literal = "NULL" if delivery is None else delivery
    return changes.selectExpr(
        "table_name",
        f"CAST({delivery_literal} AS INT) AS delivery",
        "* EXCEPT (table_name)",
    )


def load_feed_days(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load accepted deliveries into the six feed tables and return their control totals."""
    store = loading.open_store(spark, data_dir, store_dir)
    loading.load_feeds(store, dated_deliveries(spark, data_dir))
    return loading.compute_control_totals(store)


def load_receipts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load accepted deliveries and return row counts per feed and date, without rescanning the loaded data."""
    store = loading.open_store(spark, data_dir, store_dir)
    loading.load_feeds(store, dated_deliveries(spark, data_dir))
    return tables.read_or_empty(store, tables.LOAD_RECEIPTS)


def business_calendar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension."""
    store = Store(spark, store_dir)
    dates = calendar.build_date_dimension(
        read_table(spark, data_dir, "internal_positions")
    )
    store.publish(
        tables.DATE_DIMENSION.replace(dates), notes={loading.CALENDAR_SPAN_KEY: None}
    )
    return store.read(tables.DATE_DIMENSION)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business days with a missing feed, flagging those that have no NAV as a result."""
    return calendar.find_missing_days(Book.open(spark, data_dir).feeds())


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows per feed and day."""
    return calendar.count_feed_rows(Book.open(spark, data_dir).feeds())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct securities and holdings per feed and day to detect incomplete deliveries."""
    security_feeds = [
        feed for feed, columns in FEED_SCHEMAS.items() if "security_id" in columns
    ]
    return sketches.estimate_feed_coverage(
        Book.open(spark, data_dir).feeds(security_feeds)
    )
