"""Tracking of pending trades from a stream of trade reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from daybreak.functions.dates import day_literal
from daybreak.operators.calendar import latest_day
from daybreak.sources.store import Store, Table
from daybreak.streaming.runner import Pace, BatchUpdate, run_stream, read_stream

PENDING_TRADES = Table("live/pending_trades")

_LATEST_TRADE_DAY_KEY = "live/latest_trade_day"


def stream_open_trades(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain the set of pending trades and return each with its number of days overdue.

    Spark's state store holds the latest report for every trade, so a late-arriving older report
    cannot reopen one. The table stays small because it contains only pending trades.
    """
    store = Store(spark, store_dir)
    report = struct(
        "feed_date",
        "feed_seq",
        "status",
        "pool_id",
        "security_id",
        "quantity",
        "settlement_date",
    )
    # Reports with a null trade_id form one group, which is only used to advance the as-of date.
    latest_reports = (
        read_stream(spark, data_dir, "trades", trigger)
        .groupBy("trade_id")
        .agg(F.max(report).alias("report"))
    )

    def get_as_of_date() -> date:
        return date.fromisoformat(
            store.note(_LATEST_TRADE_DAY_KEY, date.min.isoformat())
        )

    def upsert(updates: DataFrame) -> BatchUpdate:
        pending = updates.filter("trade_id IS NOT NULL AND status = 'PENDING'")
        if store.has(PENDING_TRADES):
            pending = (
                store.read(PENDING_TRADES)
                .join(updates, "trade_id", "left_anti")
                .unionByName(pending)
            )
        as_of_date = max(get_as_of_date(), latest_day(updates) or date.min)
        return BatchUpdate(
            [PENDING_TRADES.replace(pending)],
            {_LATEST_TRADE_DAY_KEY: as_of_date.isoformat()},
        )

    run_stream(
        latest_reports.select("trade_id", "report.*"),
        store,
        "open_trades",
        upsert,
        trigger,
        stateful=True,
    )
    return store.read(PENDING_TRADES).selectExpr(
        "trade_id",
        "pool_id",
        "security_id",
        "quantity",
        "settlement_date",
        "feed_date AS last_feed_date",
        f"datediff(greatest({day_literal(get_as_of_date())}, settlement_date), settlement_date) AS days_overdue",
    )
