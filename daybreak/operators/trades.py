"""Trade report operators: status counts, settlement date checks and the current state of each trade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from daybreak.functions.dates import add_business_days
from daybreak.functions.expressions import to_columns
from daybreak.policy import SETTLEMENT_LAG_DAYS

IS_OVERDUE = "status = 'PENDING' AND settlement_date < feed_date"

_TRADE_COLUMNS = (
    "trade_date",
    "pool_id",
    "security_id",
    "side",
    "quantity",
    "price",
    "settlement_date",
    "status",
)


def compare_settlement_dates(trades: DataFrame) -> DataFrame:
    """Compare each report's settlement date with the date expected from the standard settlement lag."""
    expected_date = add_business_days("trade_date", SETTLEMENT_LAG_DAYS)
    return trades.selectExpr(
        "feed_seq",
        "trade_id",
        "trade_date",
        "settlement_date",
        f"{expected_date} AS expected_settlement_date",
        f"datediff(settlement_date, {expected_date}) AS days_off",
    )


def count_by_status(trades: DataFrame) -> DataFrame:
    """Count reports and distinct trades per day and status."""
    return trades.groupBy("feed_date", "status").agg(
        *to_columns(
            "count(*) AS trade_rows", "count(DISTINCT trade_id) AS distinct_trades"
        )
    )


def filter_overdue(trades: DataFrame) -> DataFrame:
    """Return the reports of trades that are still pending after their settlement date."""
    return trades.filter(IS_OVERDUE).selectExpr(
        "feed_seq",
        "trade_id",
        *(column for column in _TRADE_COLUMNS if column != "price"),
        "datediff(feed_date, settlement_date) AS days_overdue",
    )


def merge_trade_reports(
    reports: DataFrame, current_state: DataFrame | None = None
) -> DataFrame:
    """Upsert ``reports`` into ``current_state``, if given, returning the latest record per trade.

    Each record keeps its source report's feed date and sequence, so the merge is order-independent and idempotent.
    """
    records = reports.filter("trade_id IS NOT NULL").selectExpr(
        "trade_id",
        "feed_date AS first_feed_date",
        "feed_date AS last_feed_date",
        "feed_seq AS last_feed_seq",
        *_TRADE_COLUMNS,
    )
    if current_state is not None:
        records = records.unionByName(current_state)
    latest = F.max(struct("last_feed_date", "last_feed_seq", *_TRADE_COLUMNS)).alias(
        "latest"
    )
    return (
        records.groupBy("trade_id")
        .agg(expr("min(first_feed_date) AS first_feed_date"), latest)
        .select("trade_id", "first_feed_date", "latest.*")
    )
