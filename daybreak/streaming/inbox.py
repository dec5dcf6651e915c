"""Watch a drop folder and ingest each CSV delivery as soon as it is complete, never earlier.

The stream contains only the paths of new files. A delivery's files are read once, after its end marker and every
listed file have arrived, so senders can upload slowly and no lines are buffered in streaming state.
They are then validated and loaded exactly as in a batch load. See :mod:`~daybreak.sources.folders` for the layout.
"""

from collections import ChainMap
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from daybreak.functions.expressions import to_columns, text, string_literals
from daybreak.operators.calendar import distinct_days
from daybreak.operators.deliveries import FOLDER_DATE, MASTERS_FOLDER, Inbox
from daybreak.operators.frames import create_small_df, union_all
from daybreak.plans import tables
from daybreak.plans.intake import loading
from daybreak.plans.runs import daily
from daybreak.plans.runs.step_log import ingest_attempts
from daybreak.session import run_in_parallel
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.folders import (
    DELIVERY_FOLDER_PATTERN,
    END_MARKER,
    check_delivery_status,
    read_drop_folder,
)
from daybreak.sources.schemas import FEED_SCHEMAS, get_schema_ddl
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Store, Table
from daybreak.streaming.runner import Pace, BatchUpdate, stream_file_paths, run_stream

# One row per delivery seen so far, with its ``state`` as of the latest micro-batch. Master deliveries have a null date.
DELIVERIES = Table("live/deliveries")

_DELIVERY_KEY_COLUMNS = {"feed_date": "DATE", "delivery": "INT"}
_DELIVERY_DETAIL_COLUMNS = {
    "path": "STRING",
    "waiting_for": "STRING",
    "verdict": "STRING",
    "missing_files": "STRING",
    "data_lines": "BIGINT",
    "faulty_lines": "BIGINT",
}


def watch_inbox(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    trigger: Pace = Pace(),
    phases: daily.Phases | None = None,
) -> DataFrame:
    """Ingest complete master and feed deliveries under ``inbox_dir`` and return :func:`build_delivery_report`'s result.

    Each delivery is validated once. Files that arrive later, or that its marker does not list, are ignored; a
    correction needs a higher delivery number. A date never reverts to a lower number, whichever job loaded it.
    Each validation result is recorded in the step log, where a rejection is escalated as a failed step.
    If ``phases`` is given, each micro-batch also processes and exports the dates it has left pending.
    The stream can be stopped at any time and resumes when restarted on the same store.
    """
    store = loading.open_store(spark, None, store_dir)
    columns = {**_DELIVERY_KEY_COLUMNS, **_DELIVERY_DETAIL_COLUMNS, "state": "STRING"}
    store.adopt(
        {
            DELIVERIES: (
                None,
                ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
            )
        }
    )
    files_df = stream_file_paths(spark, inbox_dir, trigger)
    after_batch = partial(daily.catch_up, store, phases) if phases else None
    run_stream(
        _parse_delivery_paths(files_df),
        store,
        "inbox",
        partial(_process_arrivals, store),
        trigger,
        afterwards=after_batch,
    )
    return build_delivery_report(store)


def build_delivery_report(store: Store) -> DataFrame:
    """Return one row per dated delivery and feed, with its ``state`` and the date's current row count and control total.

    The state is WAITING, the rejection reason, SUPERSEDED (by a higher delivery number), or LANDED.
    """
    deliveries_df = store.read(DELIVERIES).filter("feed_date IS NOT NULL")
    totals_df = loading.compute_control_totals(
        store, distinct_days(deliveries_df)
    ).drop("delivery")
    states_df = deliveries_df.selectExpr(
        *_DELIVERY_KEY_COLUMNS,
        f"explode(array({string_literals(FEED_SCHEMAS)})) AS feed",
        _build_state_expr(store, {}),
    )
    return states_df.join(totals_df, ["feed", "feed_date"], "left").selectExpr(
        *states_df.columns,
        "coalesce(row_count, 0) AS row_count",
        "coalesce(control_total, 0) AS control_total",
    )


def _parse_delivery_paths(files_df: DataFrame) -> DataFrame:
    """Extract the delivery date, number and directory from each path, dropping files outside any delivery."""
    path_pattern = text(f"{DELIVERY_FOLDER_PATTERN}/[^/]+$")
    folder_expr, delivery_expr = (
        f"nullif(regexp_extract(path, {path_pattern}, {group}), '')" for group in (1, 2)
    )
    return (
        files_df.selectExpr(
            f"{folder_expr} AS folder",
            f"try_cast(coalesce({delivery_expr}, '1') AS INT) AS delivery",
            "path",
        )
        .filter(
            f"delivery IS NOT NULL AND (folder = {text(MASTERS_FOLDER)} OR {FOLDER_DATE} IS NOT NULL)"
        )
        .selectExpr(
            f"{FOLDER_DATE} AS feed_date",
            "delivery",
            "regexp_replace(path, '/[^/]+$', '') AS path",
        )
    )


def _process_arrivals(store: Store, batch_df: DataFrame) -> BatchUpdate:
    deliveries_df = checkpoint(_merge_reports(store.read(DELIVERIES), batch_df))
    statuses = {
        row: check_delivery_status(HadoopFileSystem(store.spark, row.path), row.path)
        for row in deliveries_df.filter("verdict IS NULL").collect()
    }
    waiting_rows = (
        (row.feed_date, row.delivery, ", ".join(status.awaited))
        for row, status in statuses.items()
        if status.awaited
    )
    waiting_df = create_small_df(
        store.spark, waiting_rows, "feed_date DATE, delivery INT, waiting_for STRING"
    )
    report_dfs = [deliveries_df.drop("waiting_for"), waiting_df]
    changes = []
    metadata = {}
    if complete_deliveries := {
        row: status.paths for row, status in statuses.items() if not status.awaited
    }:
        validation_df, _, changes, metadata = _load_deliveries(
            store, complete_deliveries
        )
        report_dfs.append(validation_df)
    return BatchUpdate(
        [
            *changes,
            DELIVERIES.replace(
                _merge_reports(*report_dfs).selectExpr(
                    "*", _build_state_expr(store, metadata)
                )
            ),
        ],
        metadata,
    )


def _load_deliveries(
    store: Store, complete_deliveries: Mapping[Row, list[str]]
) -> loading.PendingLoad:
    """Validate and stage complete deliveries, along with their quarantined lines and step log entries."""
    started_at = datetime.now(UTC)
    inbox = Inbox(_read_delivery_lines(store.spark, complete_deliveries))
    loaders = {
        loading.prepare_feed_load if row.feed_date else loading.prepare_master_load
        for row in complete_deliveries
    }
    validation_results, loaded, changes, metadata = zip(
        *run_in_parallel(
            store.spark, [partial(loader, store, inbox) for loader in loaders]
        )
    )
    # Ensure feed_date exists even if the batch contains only master deliveries.
    validation_results = union_all(
        [*validation_results, create_small_df(store.spark, [], "feed_date DATE")]
    )
    audit_changes = [
        tables.QUARANTINE.append(inbox.faulty_lines()),
        ingest_attempts(validation_results, started_at),
    ]
    return loading.PendingLoad(
        validation_results,
        dict(ChainMap(*loaded)),
        [*chain(*changes), *audit_changes],
        dict(ChainMap(*metadata)),
    )


def _read_delivery_lines(
    spark: SparkSession, complete_deliveries: Mapping[Row, list[str]]
) -> DataFrame:
    """Read the deliveries' lines, adding a blank line per end marker so that empty deliveries are still validated."""
    folders = (
        row.feed_date.isoformat().replace("-", "") if row.feed_date else MASTERS_FOLDER
        for row in complete_deliveries
    )
    marker_rows = (
        (0, folder, row.delivery, END_MARKER, 0, "")
        for folder, row in zip(folders, complete_deliveries)
    )
    markers_df = create_small_df(spark, marker_rows, get_schema_ddl("feed_lines"))
    paths = [
        path
        for delivery_paths in complete_deliveries.values()
        for path in delivery_paths
    ]
    return (
        read_drop_folder(spark, *paths).unionByName(markers_df) if paths else markers_df
    )


def _merge_reports(*report_dfs: DataFrame) -> DataFrame:
    """Merge ``report_dfs`` into one row per delivery, taking the maximum non-null value of each detail column."""
    return (
        union_all(report_dfs)
        .groupBy(*_DELIVERY_KEY_COLUMNS)
        .agg(
            *to_columns(
                *(f"max({name}) AS {name}" for name in _DELIVERY_DETAIL_COLUMNS)
            )
        )
    )


def _build_state_expr(store: Store, pending_metadata: Mapping) -> str:
    """Build the SQL expression for a delivery's state once ``pending_metadata`` is committed."""
    loaded_feeds = pending_metadata.get(
        loading.LOADED_DELIVERIES_KEY, store.note(loading.LOADED_DELIVERIES_KEY, {})
    )
    master_delivery = pending_metadata.get(
        loading.LOADED_MASTERS_KEY, store.note(loading.LOADED_MASTERS_KEY)
    )
    master_superseded_expr = (
        "false"
        if master_delivery is None
        else f"feed_date IS NULL AND delivery < {master_delivery}"
    )
    return f"""CASE WHEN verdict IS NULL THEN 'WAITING' WHEN verdict <> 'ACCEPTED' THEN verdict
                    WHEN {loading.is_superseded(loaded_feeds)} OR {master_superseded_expr} THEN 'SUPERSEDED'
                    ELSE 'LANDED' END AS state"""
