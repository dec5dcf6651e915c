"""Publish accepted deliveries to a store."""

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from daybreak.errors import RefusedError
from daybreak.functions.expressions import to_columns, text
from daybreak.operators.calendar import (
    build_date_dimension,
    create_days_df,
    distinct_days,
)
from daybreak.operators.deliveries import (
    MASTERS_FOLDER,
    Accepted,
    Inbox,
    judge_feeds,
    latest_accepted,
)
from daybreak.operators.frames import create_small_df, union_all
from daybreak.plans import tables
from daybreak.session import run_in_parallel
from daybreak.sources.buckets import BucketSpec
from daybreak.sources.schemas import (
    FEED_SCHEMAS,
    MASTER_SCHEMAS,
    TABLE_SCHEMAS,
    get_schema_ddl,
)
from daybreak.sources.scratch import checkpoint_with_count
from daybreak.sources.store import Change, Store, Table
from daybreak.sources.tables import table_path

log = logging.getLogger(__name__)

# The column summed for each feed to verify that a date was loaded completely.
CONTROL_TOTAL_COLUMNS = {
    "market_prices": "price",
    "fx_rates": "rate",
    "internal_positions": "quantity",
    "custodian_positions": "quantity",
    "trades": "quantity",
    "cash_ledger": "closing_cash",
}

# Store metadata keys: the loaded deliveries, the next available feed_seq, and each date's feed_seq range.
LOADED_DELIVERIES_KEY = "loaded_deliveries"
LOADED_MASTERS_KEY = "loaded_masters"
NEXT_FEED_SEQ_KEY = "next_feed_seq"
FEED_SEQ_RANGES_KEY = "feed_seq_ranges"
# Keys for each date's content hash, the position tables' bucket count, and the date dimension's range.
LOADED_DIGESTS_KEY = "loaded_digests"
BOOK_BUCKETS_KEY = "book_buckets"
CALENDAR_SPAN_KEY = "calendar_span"

FEED_COLUMNS = {tables.INPUTS[feed]: list(TABLE_SCHEMAS[feed]) for feed in FEED_SCHEMAS}
POSITION_FEEDS = ("internal_positions", "custodian_positions")
_HOLDING_KEYS = ("pool_id", "security_id")

# Each task reconciles one bucket of both position tables across all dates, keeping a per-holding summary in memory.
ROWS_PER_BUCKET = 2_000_000


class PendingLoad(NamedTuple):
    """An unpublished load: validation results, the delivery per date (key None for master data), and its changes."""

    verdicts: DataFrame
    loaded: dict[date | None, int]
    changes: list[Change]
    notes: dict


def open_store(
    spark: SparkSession, data_dir: str | None, store_dir: str | None = None
) -> Store:
    """Open the store, initializing missing input tables from the data directory, or otherwise as empty tables."""
    store = Store(spark, store_dir)
    store.adopt(
        {
            table: (data_dir and table_path(data_dir, name), get_schema_ddl(name))
            for name, table in tables.INPUTS.items()
        }
    )
    return store


def quarantine(store: Store, inbox: Inbox) -> None:
    """Overwrite the quarantine table with the lines of ``inbox`` that cannot be loaded."""
    store.publish(tables.QUARANTINE.replace(inbox.faulty_lines()))


def load_masters(store: Store, inbox: Inbox) -> int | None:
    """Overwrite all four master tables with the latest accepted delivery and return its number.

    The load is skipped if the store already has a higher-numbered delivery.
    """
    load = prepare_master_load(store, inbox)
    store.publish(*load.changes, notes=load.notes)
    return load.loaded.get(None)


def prepare_master_load(store: Store, inbox: Inbox) -> PendingLoad:
    """Prepare the changes for :func:`load_masters` without publishing them."""
    verdicts_df = materialize_verdicts(inbox.master_verdicts(), tables.MASTER_VERDICTS)
    changes = [tables.MASTER_VERDICTS.replace(verdicts_df)]
    delivery = (
        verdicts_df.filter("verdict = 'ACCEPTED'")
        .selectExpr("max(delivery)")
        .collect()[0][0]
    )
    if delivery is None or _is_older_delivery(
        delivery, store.note(LOADED_MASTERS_KEY), "the masters"
    ):
        return PendingLoad(verdicts_df, {}, changes, {})
    changes += (
        tables.INPUTS[name].replace(inbox.rows(name, {MASTERS_FOLDER: delivery}))
        for name in MASTER_SCHEMAS
    )
    return PendingLoad(
        verdicts_df, {None: delivery}, changes, {LOADED_MASTERS_KEY: delivery}
    )


def load_feeds(store: Store, inbox: Inbox, reload: bool = False) -> dict[date, int]:
    """Overwrite all six feeds for each date with an accepted delivery, and return the loaded deliveries by date.

    A delivery is skipped, and its verdict marked ``superseded``, if its date already has a higher-numbered one.
    Unless ``reload`` is set, a delivery identical to the loaded one is also skipped, preserving its results.
    """
    load = prepare_feed_load(store, inbox, reload)
    store.publish(*load.changes, notes=load.notes)
    return load.loaded


def prepare_feed_load(store: Store, inbox: Inbox, reload: bool = False) -> PendingLoad:
    """Prepare the changes for :func:`load_feeds`, so the caller can publish them together with its own."""
    verdicts_df, next_seq = run_in_parallel(
        store.spark,
        [
            lambda: materialize_verdicts(
                judge_feeds(inbox.tallies()), tables.FEED_VERDICTS
            ),
            lambda: _get_next_feed_seq(store),
        ],
    )
    stored_deliveries, digests, seq_ranges = (
        store.note(key, {})
        for key in (LOADED_DELIVERIES_KEY, LOADED_DIGESTS_KEY, FEED_SEQ_RANGES_KEY)
    )

    def should_load(day: str, delivery_info: Accepted) -> bool:
        already_loaded = day in seq_ranges and (
            stored_deliveries.get(day),
            digests.get(day),
        ) == (delivery_info.delivery, delivery_info.digest)
        return (reload or not already_loaded) and not _is_older_delivery(
            delivery_info.delivery, stored_deliveries.get(day), day
        )

    accepted = {
        day: delivery_info
        for day, delivery_info in latest_accepted(verdicts_df).items()
        if should_load(day.isoformat(), delivery_info)
    }
    metadata = {
        LOADED_DELIVERIES_KEY: stored_deliveries
        | {
            day.isoformat(): delivery_info.delivery
            for day, delivery_info in accepted.items()
        },
        LOADED_DIGESTS_KEY: digests
        | {
            day.isoformat(): delivery_info.digest
            for day, delivery_info in accepted.items()
        },
    }
    changes = [record_verdicts(store, verdicts_df, metadata[LOADED_DELIVERIES_KEY])]
    loaded = {day: delivery_info.delivery for day, delivery_info in accepted.items()}
    if loaded:
        metadata |= _reserve_feed_seqs(store, accepted, next_seq)
        feeds_df = _with_feed_seqs(
            inbox.rows_of_all(FEED_SCHEMAS, key_by_folder(loaded)),
            loaded,
            metadata[FEED_SEQ_RANGES_KEY],
        )
        changes += [
            *overwrite_feed_partitions(store, feeds_df, accepted, loaded),
            record_load_receipts(store, accepted, loaded),
        ]
        changes += invalidate_days_from(store, min(loaded))
    return PendingLoad(verdicts_df, loaded, changes, metadata)


def overwrite_feed_partitions(
    store: Store,
    rows: DataFrame,
    accepted: Mapping[date, Accepted],
    days: Collection[date],
) -> list[Change]:
    """Write the ``days`` partitions of all six feeds in one pass and validate row counts against ``accepted``."""
    num_buckets = store.note(BOOK_BUCKETS_KEY)
    changes, written_counts = store.write_together(
        rows, FEED_COLUMNS, days, num_buckets and BucketSpec(num_buckets, _HOLDING_KEYS)
    )
    expected_counts = [accepted[day].sizes for day in days if day in accepted]
    if written_counts != {
        feed: sum(day_counts[i] for day_counts in expected_counts)
        for i, feed in enumerate(FEED_SCHEMAS)
    }:
        raise RefusedError(
            "the delivered lines changed while they were being loaded; no day was replaced"
        )
    log.info(
        "landed rows: %s",
        ", ".join(f"{feed} {written_counts[feed]}" for feed in FEED_SCHEMAS),
    )
    return changes


def record_load_receipts(
    store: Store, accepted: Mapping[date, Accepted], days: Collection[date]
) -> Change:
    """Record each feed's row count for ``days``, reusing the counts from validation to avoid a scan."""
    rows = (
        (feed, day, delivery_info.delivery, row_count)
        for day, delivery_info in accepted.items()
        for feed, row_count in zip(FEED_SCHEMAS, delivery_info.sizes)
        if day in days
    )
    counts_df = create_small_df(store.spark, rows, tables.SCHEMAS[tables.LOAD_RECEIPTS])
    return tables.LOAD_RECEIPTS.replace(counts_df, days, rebalance=False)


def compute_bucket_count(store: Store) -> int:
    """Return the minimum number of buckets needed for both position tables at ``ROWS_PER_BUCKET`` rows each."""
    row_count = union_all(
        store.read(tables.INPUTS[feed]).select("feed_date") for feed in POSITION_FEEDS
    ).count()
    return math.ceil(row_count / ROWS_PER_BUCKET)


def bucket_books(store: Store, count: int) -> None:
    """Rewrite both position tables into ``count`` buckets by holding key, and bucket future loads the same way.

    A load has to shuffle its rows anyway. Shuffling by holding key lets every later reconciliation of those dates
    match the two tables without a shuffle, in ``count`` tasks.
    """
    positions_df = union_all(
        store.read(tables.INPUTS[feed]).withColumn("table_name", lit(feed))
        for feed in POSITION_FEEDS
    )
    columns = {
        tables.INPUTS[feed]: list(TABLE_SCHEMAS[feed]) for feed in POSITION_FEEDS
    }
    changes, _ = store.write_together(
        positions_df, columns, (), BucketSpec(count, _HOLDING_KEYS)
    )
    full_overwrites = (
        replace(change, whole=True, days=frozenset(store.days(change.table)))
        for change in changes
    )
    store.publish(*full_overwrites, notes={BOOK_BUCKETS_KEY: count})


def refresh_calendar(store: Store, run_days: list[date]) -> None:
    """Rebuild the date dimension to span ``run_days`` if the date range has changed."""
    bounds = run_days[:1] + run_days[-1:]
    if (span := [day.isoformat() for day in bounds]) != store.note(CALENDAR_SPAN_KEY):
        dates_df = build_date_dimension(
            create_days_df(store.spark, bounds, "feed_date")
        )
        store.publish(
            tables.DATE_DIMENSION.replace(dates_df), notes={CALENDAR_SPAN_KEY: span}
        )


def materialize_verdicts(verdicts_df: DataFrame, report: Table) -> DataFrame:
    """Checkpoint ``verdicts_df`` to avoid recomputation, and log a warning if any delivery was rejected."""
    verdicts_df, rejected_count = checkpoint_with_count(
        verdicts_df, "verdict <> 'ACCEPTED'"
    )
    if rejected_count:
        log.warning(
            "rejected deliveries: %d; the table %s says why",
            rejected_count,
            report.name,
        )
    return verdicts_df


def record_verdicts(
    store: Store, verdicts_df: DataFrame, held: Mapping[str, int | None]
) -> Change:
    """Upsert verdicts by date and delivery, flagging those superseded by a higher-numbered delivery in the store."""
    verdicts_df = verdicts_df.drop("contents")
    if store.has(tables.FEED_VERDICTS):
        existing_df = store.read(
            tables.FEED_VERDICTS, distinct_days(verdicts_df)
        ).select(*verdicts_df.columns)
        verdicts_df = verdicts_df.unionByName(
            existing_df.join(verdicts_df, ["feed_date", "delivery"], "left_anti")
        )
    return tables.FEED_VERDICTS.replace(
        verdicts_df.selectExpr("*", f"{is_superseded(held)} AS superseded"), days=()
    )


def is_superseded(held: Mapping[str, int | None]) -> str:
    """Return a SQL predicate for whether a row's ``delivery`` is older than the one loaded for its ``feed_date``."""
    return f"(delivery < {_lookup_by_date_expr('feed_date', held)}) IS TRUE"


def key_by_folder(deliveries: Mapping[date, int]) -> dict[str, int]:
    """Return the deliveries keyed by date folder name (YYYYMMDD)."""
    return {
        day.isoformat().replace("-", ""): delivery
        for day, delivery in deliveries.items()
    }


def invalidate_days_from(store: Store, day: date) -> list[Change]:
    """Invalidate status and valuation results from ``day`` onward, since prices, rates and fees carry forward."""
    result_tables = (tables.STATUS, tables.NAV, tables.HOLDINGS)
    return [
        *(_drop_partitions_from(store, table, day) for table in result_tables),
        *invalidate_carried_state(store, day),
    ]


def invalidate_carried_state(store: Store, day: date) -> list[Change]:
    """Drop the carried-forward prices and trades that depend on ``day``, whose feeds may have changed."""
    return [
        _drop_partitions_from(store, table, day)
        for table in (tables.CARRIED_PRICES, tables.CARRIED_TRADES)
    ]


def loaded_delivery_expr(store: Store, day: str) -> str:
    """Return a SQL expression for the delivery number loaded for ``day``, which is null if none was loaded."""
    return _lookup_by_date_expr(day, store.note(LOADED_DELIVERIES_KEY, {}))


def compute_control_totals(
    store: Store, days: Collection[date] | None = None
) -> DataFrame:
    """Return the row count, control total and source delivery for each stored feed and date."""
    amounts_df = union_all(
        store.read(tables.INPUTS[feed], days).selectExpr(
            f"{text(feed)} AS feed",
            "feed_date",
            f"CAST({column} AS DECIMAL(28,6)) AS amount",
        )
        for feed, column in CONTROL_TOTAL_COLUMNS.items()
    )
    return amounts_df.groupBy("feed", "feed_date").agg(
        *to_columns(
            f"{loaded_delivery_expr(store, 'feed_date')} AS delivery",
            "count(*) AS row_count",
            "coalesce(sum(amount), 0) AS control_total",
        )
    )


def _with_feed_seqs(
    rows: DataFrame, days: Collection[date], seq_ranges: Mapping[str, list[int]]
) -> DataFrame:
    offsets = {day.isoformat(): seq_ranges[day.isoformat()][-1] for day in days}
    return rows.withColumn(
        "feed_seq", expr(f"feed_seq + {_lookup_by_date_expr('feed_date', offsets)}")
    )


def _drop_partitions_from(store: Store, table: Table, start_date: date) -> Change:
    return table.withdraw(day for day in store.days(table) if day >= start_date)


def _lookup_by_date_expr(day: str, values_by_date: Mapping[str, int | None]) -> str:
    pairs = [
        f"DATE'{iso_date}', {value}"
        for iso_date, value in values_by_date.items()
        if value is not None
    ]
    return (
        f"try_element_at(map({', '.join(pairs)}), {day})"
        if pairs
        else "CAST(NULL AS INT)"
    )


def _is_older_delivery(delivery: int, held: int | None, label: str) -> bool:
    if is_older := held is not None and delivery < held:
        log.warning(
            "skipped delivery %d of %s: the store holds delivery %d",
            delivery,
            label,
            held,
        )
    return is_older


def _get_next_feed_seq(store: Store) -> int:
    """Return the first feed_seq above all used or reserved values. Scan the feeds only if it is not in the metadata."""
    if (next_seq := store.note(NEXT_FEED_SEQ_KEY)) is not None:
        return next_seq
    used_seqs_df = union_all(
        store.read(tables.INPUTS[feed]).select("feed_seq") for feed in FEED_SCHEMAS
    )
    reserved_range_ends = [
        last_id + offset
        for _, last_id, offset in store.note(FEED_SEQ_RANGES_KEY, {}).values()
    ]
    return (
        max(
            [
                used_seqs_df.selectExpr("coalesce(max(feed_seq), 0)").first()[0],
                *reserved_range_ends,
            ]
        )
        + 1
    )


def _reserve_feed_seqs(
    store: Store, accepted: Mapping[date, Accepted], next_seq: int
) -> dict:
    """Return metadata with a per-date offset that maps line IDs to non-overlapping sequence ranges.

    A date reuses its existing range as long as its line IDs fit, so reloading is idempotent.
    """
    seq_ranges = dict(store.note(FEED_SEQ_RANGES_KEY, {}))
    for day, delivery_info in accepted.items():
        first_id = delivery_info.first_id
        last_id = delivery_info.last_id
        existing_range = seq_ranges.get(day.isoformat())
        if not (
            existing_range
            and existing_range[0] <= first_id
            and last_id <= existing_range[1]
        ):
            seq_ranges[day.isoformat()] = [first_id, last_id, next_seq - first_id]
            next_seq += last_id - first_id + 1
    return {FEED_SEQ_RANGES_KEY: seq_ranges, NEXT_FEED_SEQ_KEY: next_seq}
