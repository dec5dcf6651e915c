"""Streaming price validation and data quality metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybreak.functions.dates import day_literal
from daybreak.functions.expressions import to_columns
from daybreak.functions.money import mean_as_double
from daybreak.operators.calendar import distinct_days
from daybreak.operators.frames import union_all
from daybreak.operators.prices import (
    IS_STALE,
    aggregate_daily_prices,
    get_last_good_prices,
)
from daybreak.operators.quality import is_missing_required_value
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store, Table
from daybreak.streaming.runner import Pace, BatchUpdate, run_stream, gather, read_stream

PRICE_QUALITY = Table("live/price_quality")
LAST_GOOD_PRICES = Table("live/last_good_prices")
# Partial daily price aggregates from each batch, and the last good price state before the latest day.
PRICE_SHARES = Table("live/price_shares", "feed_date")
PRIOR_DAY_PRICE_STATE = Table("live/walk_to_eve")


def stream_last_good_price(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain the last good price for each security.

    The latest day may still receive quotes, so every batch recomputes it from the prior day's
    state. Only a late-arriving quote for an earlier day triggers a recompute of the full history.
    """
    store = Store(spark, store_dir)

    def update_prices(batch: DataFrame) -> BatchUpdate:
        batch_totals = checkpoint(aggregate_daily_prices(batch))
        batch_days = distinct_days(batch_totals)
        stored_days = store.days(PRICE_SHARES)
        in_order = bool(stored_days) and min(batch_days, default=date.max) >= max(
            stored_days
        )
        prior_state = store.read(PRIOR_DAY_PRICE_STATE) if in_order else None
        stored_totals = (
            [store.read(PRICE_SHARES, [max(stored_days)] if in_order else stored_days)]
            if stored_days
            else []
        )
        daily_totals = (
            union_all([*stored_totals, batch_totals])
            .groupBy("feed_date", "security_id")
            .agg(
                *to_columns(
                    "sum(price_total) AS price_total", "sum(valid_rows) AS valid_rows"
                )
            )
        )
        prior_totals = daily_totals.filter(
            f"feed_date < {day_literal(max([*batch_days, *stored_days], default=None))}"
        )
        return BatchUpdate(
            [
                *gather(store, PRICE_SHARES, batch_totals, batch_days),
                PRIOR_DAY_PRICE_STATE.replace(
                    get_last_good_prices(prior_totals, prior_state)
                ),
                LAST_GOOD_PRICES.replace(
                    get_last_good_prices(daily_totals, prior_state)
                ),
            ]
        )

    run_stream(
        read_stream(spark, data_dir, "market_prices", trigger),
        store,
        "last_good_price",
        update_prices,
        trigger,
    )
    return store.read(LAST_GOOD_PRICES).selectExpr(
        "security_id",
        f"{mean_as_double('price_total', 'valid_rows')} AS good_price",
        "feed_date AS good_date",
        "last_priced_date",
        "accepted_days",
        "rejected_days",
    )


def stream_price_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain running daily counts of incomplete, stale, non-positive and duplicate price rows.

    A single streaming aggregation tracks both the daily counters and the distinct quotes. Unlike
    ``dropDuplicates``, it partially aggregates before the shuffle, so heavy duplication does not cause skew.
    """
    store = Store(spark, store_dir)
    counters = {
        "records": "true",
        "incomplete": is_missing_required_value("market_prices"),
        "stale": IS_STALE,
        "non_positive": "price <= 0",
    }
    # Each row is counted in two groups: its quote, and its daily total (where quote is null).
    # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
    count_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in counters.items()
    ]
    aggregates = (
        read_stream(spark, data_dir, "market_prices", trigger)
        .selectExpr(
            "*", "explode(array(struct(security_id, price_date), NULL)) AS quote"
        )
        .selectExpr("*", "current_timestamp() AS seen")
        .groupBy("feed_date", "quote")
        .agg(*to_columns("min(seen) = max(seen) AS is_new", *count_exprs))
    )

    def merge_counts(updates: DataFrame) -> BatchUpdate:
        batch_counts = [
            updates.filter("quote IS NULL").select("feed_date", *counters),
            updates.filter("quote IS NOT NULL AND is_new").selectExpr(
                "feed_date", "1L AS quotes"
            ),
        ]
        stored_counts = [store.read(PRICE_QUALITY)] if store.has(PRICE_QUALITY) else []
        totals = to_columns(
            *(f"max({name}) AS {name}" for name in counters), "sum(quotes) AS quotes"
        )
        return BatchUpdate(
            [
                PRICE_QUALITY.replace(
                    union_all([*stored_counts, *batch_counts])
                    .groupBy("feed_date")
                    .agg(*totals)
                )
            ]
        )

    run_stream(aggregates, store, "price_quality", merge_counts, trigger, stateful=True)
    return store.read(PRICE_QUALITY).selectExpr(
        "feed_date", *counters, "records - quotes AS duplicates"
    )
