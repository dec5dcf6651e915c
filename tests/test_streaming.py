"""Streaming results match batch results regardless of micro-batch boundaries or where a stream is stopped."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from daybreak.plans import tables
from daybreak.plans.reconciliation.jobs import recon_exceptions
from daybreak.sources.store import Store
from daybreak.sources.tables import table_path
from daybreak.streaming import landing, positions, runner, trades, triage
from daybreak.streaming.runner import Pace
from tests.building import (
    MON,
    make_arrow_table,
    make_file_lines,
    make_position,
    make_complete_delivery,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class IncrementalSource:
    """A source directory whose tables are appended to one file at a time."""

    def __init__(self, folder: Path):
        self.folder, self._files = str(folder), 0

    def add(self, table: str, rows: list[dict]) -> None:
        self._files += 1
        path = Path(table_path(self.folder, table), f"{self._files:04d}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so write under a hidden name to keep a running stream from reading a partial file.
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(make_arrow_table(table, rows), temp_path)
        temp_path.rename(path)


@pytest.fixture
def arrivals(tmp_path):
    return IncrementalSource(tmp_path / "arrivals")


def split_into_thirds(rows: list[dict], sort_by_date: bool = False) -> list[list[dict]]:
    rows = (
        sorted(rows, key=lambda row: row["feed_date"])
        if sort_by_date
        else random.Random(1).sample(rows, len(rows))
    )
    return [rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)]


def inject_batch_failure(monkeypatch, after_publishing: bool) -> None:
    """Make the next micro-batch fail, either before or after it is published."""
    original_publish = Store.publish

    def failing_publish(store, *changes, notes=None):
        is_micro_batch = any(key.startswith("stream/") for key in notes or {})
        if after_publishing or not is_micro_batch:
            original_publish(store, *changes, notes=notes)
        if is_micro_batch:
            monkeypatch.undo()
            raise OSError("made-up crash")

    monkeypatch.setattr(Store, "publish", failing_publish)


def run_with_crashes(
    job,
    spark,
    arrivals,
    store,
    monkeypatch,
    inputs,
    streamed_tables,
    sort_by_date=False,
):
    for table in inputs.keys() - streamed_tables:
        arrivals.add(table, inputs[table])
    for index, chunks in enumerate(
        zip(
            *(
                split_into_thirds(inputs[table], sort_by_date)
                for table in streamed_tables
            )
        )
    ):
        for table, rows in zip(streamed_tables, chunks):
            arrivals.add(table, rows)
        if index:
            inject_batch_failure(monkeypatch, after_publishing=index == 1)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(spark, arrivals.folder, store.root, ONE_FILE_PER_BATCH)
        if index != 1:
            result = job(spark, arrivals.folder, store.root, ONE_FILE_PER_BATCH)
    return result


def test_delivery_is_retracted_when_late_lines_invalidate_it(spark, arrivals, store):
    def run_landing() -> list[tuple]:
        return [
            (row.delivery, row.control_total)
            for row in landing.stream_feed_landing(
                spark, arrivals.folder, store.root
            ).collect()
        ]

    arrivals.add(
        "feed_lines",
        [
            line
            for n in (1, 2)
            for line in make_complete_delivery(
                "20260105", n, trades=["quantity", f"{n}0"]
            )
        ],
    )
    assert run_landing() == [(2, 20)]
    for delivery, expected in ((2, [(1, 10)]), (1, [])):
        (invalid_line,) = make_file_lines(
            "20260105", delivery, "trades.csv", "not a number"
        )
        arrivals.add("feed_lines", [invalid_line | {"line_id": 100 + delivery}])
        assert run_landing() == expected


def test_one_sided_break_is_retracted_when_matching_position_arrives(
    spark, arrivals, store
):
    arrivals.add("internal_positions", [])
    for table, expected_breaks in (
        ("custodian_positions", ["MISSING_IN_INTERNAL"]),
        ("internal_positions", []),
    ):
        arrivals.add(table, [make_position(MON, "P", "S", 1)])
        breaks_df = positions.stream_position_recon(spark, arrivals.folder, store.root)
        assert [row.break_type for row in breaks_df.collect()] == expected_breaks


def test_same_day_micro_batches_reconcile_only_affected_holdings(
    spark, arrivals, store, monkeypatch
):
    original_traced_breaks = positions.traced_breaks
    input_row_counts = []

    def traced_breaks_spy(internal_df, custodian_df):
        input_row_counts.append(internal_df.union(custodian_df).count())
        return original_traced_breaks(internal_df, custodian_df)

    monkeypatch.setattr(positions, "traced_breaks", traced_breaks_spy)
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_DAY", 8)
    for batch in range(20):
        for table, security_id in (
            ("internal_positions", f"S{batch}"),
            ("custodian_positions", f"S{batch - 1}"),
        ):
            arrivals.add(
                table, [make_position(MON, None, security_id, 1) | {"feed_seq": batch}]
            )
    breaks_df = positions.stream_position_recon(
        spark, arrivals.folder, store.root, ONE_FILE_PER_BATCH
    )
    assert sorted(row.security_id for row in breaks_df.collect()) == ["S-1", "S19"]
    assert input_row_counts == [2] + [3] * 19
    assert len(store.folders(positions.POSITIONS_SEEN)) <= 8


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, arrivals, store
):
    def add_pending_trade(trade_id: str) -> None:
        arrivals.add(
            "trades", [{"feed_date": MON, "trade_id": trade_id, "status": "PENDING"}]
        )

    add_pending_trade("before the start")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            trades.stream_open_trades,
            spark,
            arrivals.folder,
            store.root,
            Pace(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                add_pending_trade("while running")
                query.processAllAvailable()
            finally:
                query.stop()
    assert {row.trade_id for row in future.result().collect()} == {
        "before the start",
        "while running",
    }
