"""Tests for the daily run's shuffle volume, output size and per-task load."""

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from daybreak.operators import holdings, joins, reports
from daybreak.plans import tables
from daybreak.plans.book import Book
from daybreak.plans.intake import loading
from daybreak.plans.reconciliation.jobs import recon_bucketed_books
from daybreak.plans.reporting import outputs
from tests.building import MON, THU, TUE, WED, make_pool, make_position, price
from tests.sessions import LARGE_DATA_SETTINGS, configured
from tests.test_plans import final_plan


@pytest.fixture
def kept(spark, monkeypatch):
    """Capture every DataFrame that is checkpointed or written."""
    captured, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    save = DataFrameWriter.save
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, path: captured.append(writer._df) or save(writer, path),
    )
    return captured


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_part_files(store, table) -> list[Path]:
    return [
        file
        for folder in store.folders(table)
        for file in Path(folder.removeprefix("file:")).glob("part-*")
    ]


def test_large_report_pack_section_is_stored_in_under_a_third_of_its_csv_size(
    spark, store
):
    lines_df = spark.range(20_000).selectExpr(
        f"DATE'{MON}' AS holding_date",
        "'Staff Retirement Plan ' || id % 500 AS client_name",
        "id AS line_no",
    )
    store.publish(outputs.PACK_TABLES["holdings"].replace(lines_df, [MON]))
    csv_size = lines_df.selectExpr(
        "sum(length(to_csv(struct(client_name, line_no))))"
    ).first()[0]
    assert (
        0
        < sum(
            file.stat().st_size
            for file in list_part_files(store, outputs.PACK_TABLES["holdings"])
        )
        < csv_size / 3
    )
    assert sorted(store.read(outputs.PACK_TABLES["holdings"]).collect()) == sorted(
        lines_df.collect()
    )


def test_bucket_count_scales_with_book_size_unless_specified(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "ROWS_PER_BUCKET", 4, raising=False)
    positions = [make_position(MON, "P", f"S{i}", 1) for i in range(60)]
    data_dir = data(internal_positions=positions, custodian_positions=positions[1:])
    for requested_buckets, expected_buckets in ((None, 32), (3, 3), (None, 48)):
        breaks_df = recon_bucketed_books(spark, data_dir, tmp_path, requested_buckets)
        assert [row.security_id for row in breaks_df.collect()] == ["S0"]
        assert (
            loading.open_store(spark, None, tmp_path).note(loading.BOOK_BUCKETS_KEY)
            == expected_buckets
        )


def test_triage_detects_pending_trades_without_collect_list(spark, data):
    def make_reports(day, security, *statuses) -> list[dict]:
        return [
            {"feed_date": day, "security_id": security, "status": status}
            for status in statuses
        ]

    trades = [
        *make_reports(MON, "SIXTH", "SETTLED", "PENDING", None, "FAILED"),
        *make_reports(TUE, "SIXTH", *["SETTLED"] * 3),
        *make_reports(MON, "SEVENTH", "PENDING", "SETTLED"),
        *make_reports(TUE, "SEVENTH", *["SETTLED"] * 5),
        *make_reports(WED, "TODAY", *["SETTLED"] * 7, "PENDING"),
        *make_reports(THU, "LATER", "PENDING"),
    ]
    positions = [
        make_position(WED, "P", security, 1)
        for security in ("SIXTH", "SEVENTH", "TODAY", "LATER", "UNTRADED")
    ]
    book = Book.open(spark, data(internal_positions=positions, trades=trades))
    triaged_df = book.triage(book.exceptions)
    assert "collect_list" not in final_plan(triaged_df)
    assert {
        row.security_id
        for row in triaged_df.collect()
        if row.root_cause == "UNSETTLED_TRADE"
    } == {"SIXTH", "TODAY"}


def test_stored_tables_use_zstd_compression(spark, store):
    store.publish(tables.RUN_LOG.replace(spark.range(10).coalesce(1)))
    (file,) = list_part_files(store, tables.RUN_LOG)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("copies", [1, 2])
def test_holdings_sort_excludes_names_unless_master_has_duplicate_keys(
    spark, frame, kept, copies
):
    holdings_df = spark.range(12).selectExpr(
        f"DATE'{MON}' AS holding_date",
        "'C' || id % 4 AS client_id",
        "'P' || id % 3 AS pool_id",
        "id AS units_held",
        "nullif(id % 5, 0) AS holding_value_cad",
    )
    client_names = {"C0": "Ash", "C1": None, "C2": "Elm"}
    clients_df = frame(
        "client_master",
        [{"client_id": key, "client_name": name} for key, name in client_names.items()]
        * copies,
    )
    pools_df = frame("pools", [make_pool("P0"), make_pool("P1")])
    report_rows = (
        reports.build_holdings_report_with_names(holdings_df, clients_df, pools_df)
        .orderBy("line_no")
        .collect()
    )
    assert ["client_name" in df.columns for df in kept] == [copies > 1]
    assert len(report_rows) == 9 * copies
    assert (
        report_rows
        == reports.build_holdings_report(
            holdings.with_client_and_pool_names(holdings_df, clients_df, pools_df)
        )
        .orderBy("line_no")
        .collect()
    )


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_book_costs_are_aggregated_only_for_unpriced_breaks(
    spark, data, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    costs = [
        ("P", "PRICED", 1),
        ("P", "AT_COST", 2),
        ("Q", "AT_COST", 5),
        ("P", "NEITHER", None),
    ]
    data_dir = data(
        internal_positions=[
            make_position(MON, pool, security, 2, cost)
            for pool, security, cost in costs
        ],
        market_prices=[price(MON, "PRICED", 10), price(MON, "AT_COST", 0)],
        securities_master=[
            {"security_id": security, "currency": "CAD"}
            for security in ("PRICED", "AT_COST")
        ],
    )
    breaks_df = Book.open(spark, data_dir).breaks
    assert bool(
        re.search(r"BroadcastHashJoin .*LeftSemi", final_plan(breaks_df))
    ) == bool(limit)
    impacts = {row.security_id: row.mv_impact_cad for row in breaks_df.collect()}
    assert impacts == {
        "PRICED": Decimal(20),
        "AT_COST": Decimal(7),
        "NEITHER": Decimal(0),
    }


def test_lookup_join_uses_three_byte_hash_and_handles_collisions(spark):
    facts_df = spark.range(50_000).selectExpr("id AS key")
    with configured(spark, LARGE_DATA_SETTINGS):
        joined_df = joins.lookup_join(
            facts_df, facts_df.selectExpr("key", "key AS value"), ["key"]
        )
        assert joined_df.filter("key_hash NOT BETWEEN 0 AND 16777215").count() == 0
        assert joined_df.selectExpr("count(*)", "count_if(key = value)").first() == (
            50_000,
            50_000,
        )
