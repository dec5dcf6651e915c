"""Streaming ingestion of feed deliveries."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from daybreak.operators import deliveries
from daybreak.operators.calendar import distinct_days
from daybreak.operators.deliveries import FOLDER_DATE, PIECE, Inbox
from daybreak.operators.frames import union_all
from daybreak.operators.joins import lookup_join
from daybreak.plans import tables
from daybreak.plans.intake import loading
from daybreak.sources.schemas import FEED_SCHEMAS
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store, Table
from daybreak.streaming.runner import (
    Pace,
    BatchUpdate,
    plan_compaction,
    run_stream,
    gather,
    read_stream,
)

LINES_SEEN = Table("live/lines_seen", "folder_date")
FILE_PART_COUNTS = Table("live/piece_tallies", "feed_date")

# Maps each date to the delivery ingested by this stream and its data line count.
_LANDED_KEY = "live/landed"


def stream_feed_landing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Ingest the highest-numbered accepted delivery of the six feeds for each date and return the control totals.

    A delivery has no end marker and may span batches, so each batch updates running counts per file part.
    New rows are appended while a date's selected delivery is unchanged. If later lines invalidate it, the date
    reverts to an earlier accepted delivery, or is cleared if there is none. Line IDs are used as ``feed_seq``
    and must be unique across the stream. A higher-numbered delivery loaded by another job is not overwritten.
    """
    store = loading.open_store(spark, None, store_dir)
    lines = read_stream(spark, data_dir, "feed_lines", trigger).selectExpr(
        "*", f"{FOLDER_DATE} AS folder_date"
    )
    run_stream(
        lines.filter("folder_date IS NOT NULL"),
        store,
        "feed_landing",
        partial(_ingest_batch, store),
        trigger,
    )
    return loading.compute_control_totals(store)


def _ingest_batch(store: Store, batch: DataFrame) -> BatchUpdate:
    days = distinct_days(batch, "folder_date")
    inbox, part_counts, reprocessed_days = _count_batch_lines(store, batch, days)
    verdicts = loading.materialize_verdicts(
        deliveries.judge_feeds(part_counts), tables.FEED_VERDICTS
    )
    accepted = deliveries.latest_accepted(verdicts)
    accepted_state = {
        day: [verdict.delivery, verdict.data_lines] for day, verdict in accepted.items()
    }

    ingested_state, loaded_deliveries, seq_ranges = (
        dict(store.note(name, {}))
        for name in (
            _LANDED_KEY,
            loading.LOADED_DELIVERIES_KEY,
            loading.FEED_SEQ_RANGES_KEY,
        )
    )
    to_append, to_overwrite = {}, {}
    for day in days:
        key = day.isoformat()
        previous = ingested_state.get(key, [None, 0])
        current = accepted_state.get(day, [None, 0])
        # A date with its own feed_seq range was last loaded by another job, so this stream did not write its rows.
        is_superseded = key in seq_ranges and (
            current[0] is None or current[0] < loaded_deliveries[key]
        )
        if current != previous and not is_superseded:
            can_append = (
                seq_ranges.pop(key, None) is None
                and current[0] == previous[0]
                and day not in reprocessed_days
            )
            (to_append if can_append else to_overwrite)[day] = loaded_deliveries[
                key
            ] = current[0]
            ingested_state[key] = current

    changes = [
        FILE_PART_COUNTS.replace(part_counts, days),
        loading.record_verdicts(store, verdicts, loaded_deliveries),
    ]
    changes += gather(store, LINES_SEEN, batch, days)
    if to_append:
        rows = inbox.rows_of_all(FEED_SCHEMAS, loading.key_by_folder(to_append))
        for change in store.write_together(rows, loading.FEED_COLUMNS, to_append, None)[
            0
        ]:
            changes += [
                *plan_compaction(store, change.table, to_append),
                replace(change, appends=True),
            ]
    if to_overwrite:
        selected_deliveries = {
            day: delivery
            for day, delivery in to_overwrite.items()
            if delivery is not None
        }
        if stored_days := store.days(LINES_SEEN).intersection(selected_deliveries):
            inbox = Inbox(
                store.read(LINES_SEEN, stored_days)
                .unionByName(batch)
                .drop("folder_date")
            )
        changes += loading.overwrite_feed_partitions(
            store,
            inbox.rows_of_all(FEED_SCHEMAS, loading.key_by_folder(selected_deliveries)),
            accepted,
            to_overwrite,
        )
    if changed := to_append | to_overwrite:
        changes += [
            loading.record_load_receipts(store, accepted, changed),
            *loading.invalidate_days_from(store, min(changed)),
        ]
    metadata = {
        _LANDED_KEY: ingested_state,
        loading.LOADED_DELIVERIES_KEY: loaded_deliveries,
        loading.FEED_SEQ_RANGES_KEY: seq_ranges,
    }
    return BatchUpdate(changes, metadata | {loading.NEXT_FEED_SEQ_KEY: None})


def _count_batch_lines(
    store: Store, batch: DataFrame, days: list[date]
) -> tuple[Inbox, DataFrame, list[date]]:
    """Return the batch's lines with their headers, the updated counts for ``days``, and the reprocessed days.

    Stored lines are reprocessed only when a file part's actual header arrives after some of its other lines.
    """
    line_dfs = [batch]
    prior_counts = []
    reprocessed_days = []
    if not store.days(FILE_PART_COUNTS).isdisjoint(days):
        first_line_ids = (
            batch.filter("line_text <> ''")
            .groupBy(*PIECE)
            .agg(F.min("line_id").alias("first_id"))
        )
        stored_counts = store.read(FILE_PART_COUNTS, days).join(
            first_line_ids, PIECE, "left"
        )
        stored_counts = checkpoint(
            stored_counts.withColumn(
                "displaced", expr("(first_id < header_id) IS TRUE")
            )
        )
        prior_counts = [stored_counts.filter("NOT displaced")]
        line_dfs.append(deliveries.header_lines(*prior_counts))
        if reprocessed_days := distinct_days(stored_counts.filter("displaced")):
            line_dfs.append(
                lookup_join(
                    store.read(LINES_SEEN, reprocessed_days),
                    stored_counts.filter("displaced"),
                    PIECE,
                    "left_semi",
                )
            )
    inbox = Inbox(union_all(line_dfs).drop("folder_date"))
    return (
        inbox,
        checkpoint(deliveries.add_up_tallies(*prior_counts, inbox.tallies())),
        reprocessed_days,
    )
