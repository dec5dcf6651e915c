"""Tests for delivery validation and loading. The malformed lines are synthetic test data."""

import gzip
import random
from decimal import Decimal

import pytest
from daybreak.plans import tables
from daybreak.plans.intake import jobs
from daybreak.sources.folders import read_drop_folder
from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_SCHEMAS
from tests import line_by_line
from tests.building import (
    MON,
    TUE,
    make_file_lines,
    make_position,
    price,
    read_data,
    make_complete_delivery,
)
from tests.comparing import assert_same_rows, collect_rows, run_reference_query
from tests.sessions import configured

PRICE_LINES = {
    "S,1.5,2026-01-05,2026-01-05T16:00:41": None,
    '"a, ""b""","-0.25","",NaN': None,
    "S": None,
    "S,000999999.99990": None,
    "S,1000000": "BAD_VALUE",
    "S,1.00001": "BAD_VALUE",
    "S,1e3": "BAD_VALUE",
    'S,"1,000"': "BAD_VALUE",
    "S, 1": "BAD_VALUE",
    "S,1\n": "BAD_VALUE",
    "S,nan": "BAD_VALUE",
    "S,\u0661": "BAD_VALUE",
    "S,1,2026-02-30": "BAD_VALUE",
    "S,1,2026-1-5": "BAD_VALUE",
    "S,1,,2026-01-05 16:00:41": "BAD_VALUE",
    "S,1,,2026-01-05T24:00:00": "BAD_VALUE",
    "S,1,,2026-01-05T16:00:41Z": "BAD_VALUE",
    "S,x,,,": "BAD_FIELDS",
    '"S,1': "BAD_FIELDS",
    '"S"x,1': "BAD_FIELDS",
    'S"x,1': "BAD_FIELDS",
    '"' + 'long ""name"", ' * 20_000 + '",1': None,
}


def test_reference_queries_match_line_by_line_loader(data_dir):
    inputs = read_data(data_dir)
    loaded, used_deliveries = line_by_line.load_feeds(
        line_by_line.load_masters(inputs)[0]
    )
    assert_same_rows(
        run_reference_query(data_dir, "delivery_verdicts"),
        line_by_line.validate_deliveries(inputs["feed_lines"]),
    )
    assert_same_rows(
        run_reference_query(data_dir, "loaded_feed_totals"),
        line_by_line.compute_feed_totals(loaded, used_deliveries),
    )
    for table in (*FEED_SCHEMAS, *MASTER_SCHEMAS):
        results = run_reference_query(data_dir, f"loaded_{table}"), loaded[table]
        assert_same_rows(
            *([row | {"feed_seq": None} for row in rows] for rows in results)
        )


def test_line_faults_and_verdicts_match_line_by_line_loader(spark, data_dir):
    lines = read_data(data_dir)["feed_lines"]
    faults = [
        fault
        for delivery in line_by_line.parse_deliveries(lines).values()
        for fault in delivery.faults
    ]
    assert_same_rows(collect_rows(jobs.feed_line_faults(spark, data_dir)), faults)
    assert_same_rows(
        collect_rows(jobs.feed_gate(spark, data_dir)),
        line_by_line.validate_deliveries(lines),
    )


def test_header_only_file_is_present_and_blank_file_is_missing(spark, data):
    lines = make_complete_delivery("20260105", 1) + make_complete_delivery(
        "20260105", 2, trades=["", None]
    )
    lines += make_file_lines("20260106", 1, "note.txt", "nothing today")
    verdicts = {
        (row.feed_date, row.delivery): row
        for row in jobs.feed_gate(spark, data(feed_lines=lines)).collect()
    }
    assert verdicts[MON, 1][2:] == ("", 0, 0, "ACCEPTED")
    assert verdicts[MON, 2][2:] == ("trades.csv", 0, 0, "MISSING_FILE")
    assert verdicts[TUE, 1].missing_files.count(".csv") == 6


def test_feed_load_is_idempotent_and_matches_line_by_line_loader(
    spark, data_dir, store
):
    expected, used_deliveries = line_by_line.load_feeds(read_data(data_dir))
    assert used_deliveries
    for _ in range(2):
        totals_df = jobs.load_feed_days(spark, data_dir, store.root)
    assert_same_rows(
        collect_rows(totals_df),
        line_by_line.compute_feed_totals(expected, used_deliveries),
    )
    for feed in FEED_SCHEMAS:
        assert_same_rows(collect_rows(store.read(tables.INPUTS[feed])), expected[feed])
        assert len({row["feed_seq"] for row in expected[feed]}) == len(expected[feed])


def test_empty_file_clears_partition_and_rejected_delivery_is_skipped(
    spark, data, store
):
    lines = make_complete_delivery(
        "20260105", 1, internal_positions=["quantity", "2", "2"]
    )
    lines += make_complete_delivery(
        "20260105", 2, internal_positions=["quantity", "two"]
    )
    lines += make_complete_delivery("20260106", 1, trades=["colour"])
    folder = data(
        feed_lines=lines,
        market_prices=[price(MON, "S", 1), price(TUE, "S", 3)],
        internal_positions=[make_position(MON, "P", "S", 9)],
    )
    assert sorted(
        map(tuple, jobs.load_feed_days(spark, folder, store.root).collect())
    ) == [
        ("internal_positions", MON, 1, 2, Decimal(4)),
        ("market_prices", TUE, None, 1, Decimal(3)),
    ]
    assert store.read(tables.FEED_VERDICTS).filter("verdict = 'MALFORMED'").count() == 2


def test_master_load_reports_changes_and_is_idempotent(spark, data_dir, store):
    inputs = read_data(data_dir)
    loaded, used_delivery = line_by_line.load_masters(inputs)
    expected = []
    for table in MASTER_SCHEMAS:
        old, new = (
            {line_by_line.get_master_key(table, row): row for row in snapshot[table]}
            for snapshot in (inputs, loaded)
        )
        changed = sum(old[key] != new[key] for key in old.keys() & new.keys())
        counts = {
            "row_count": len(new),
            "added": len(new.keys() - old),
            "removed": len(old.keys() - new),
            "changed": changed,
        }
        expected.append({"table_name": table, "delivery": used_delivery, **counts})
    assert used_delivery
    assert_same_rows(
        collect_rows(jobs.load_reference_data(spark, data_dir, store.root)), expected
    )
    rerun_df = jobs.load_reference_data(spark, data_dir, store.root)
    assert {row[3:] for row in rerun_df.collect()} == {(0, 0, 0)}
    for table in MASTER_SCHEMAS:
        assert_same_rows(collect_rows(store.read(tables.INPUTS[table])), loaded[table])


@pytest.mark.parametrize("register", [["C,P", '"C",P'], ["C,"], ["NaN,P"]])
def test_duplicate_or_null_key_leaves_all_master_tables_unchanged(
    spark, data, register
):
    lines = make_complete_delivery(
        "reference",
        1,
        pools=["pool_id", "new"],
        client_allocations=["client_id,pool_id", *register],
    )
    result_df = jobs.load_reference_data(
        spark, data(feed_lines=lines, pools=[{"pool_id": "old"}])
    )
    assert tuple(result_df.filter("table_name = 'pools'").first()) == (
        "pools",
        None,
        1,
        0,
        0,
        0,
    )


def test_read_drop_folder_preserves_line_order_across_splits(spark, tmp_path):
    input_lines = ["trade_id", *(f"T{n}" for n in range(3000))]
    (tmp_path / "feeds/20260105/2").mkdir(parents=True)
    (tmp_path / "reference").mkdir()
    (tmp_path / "feeds/20260105/trades.csv").write_text(
        "\ufeff" + "\r\n".join(input_lines)
    )
    (tmp_path / "feeds/20260105/trades.csv.tmp").write_text("unfinished")
    (tmp_path / "feeds/20260105/2/trades.3.csv.gz").write_bytes(
        gzip.compress(b"trade_id\n")
    )
    (tmp_path / "feeds/20260105/2/trades.10.csv").write_text("trade_id\n")
    (tmp_path / "reference/clients.csv").write_text("client_id\n")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = sorted(
            (*row[1:5], row.line_id, row.line_text)
            for row in read_drop_folder(spark, str(tmp_path)).collect()
        )
    assert lines == [
        *(
            ("20260105", 1, "trades.csv", 0, line_id, text)
            for line_id, text in enumerate(input_lines, 1)
        ),
        ("20260105", 2, "trades.csv", 3, 1, "trade_id"),
        ("20260105", 2, "trades.csv", 10, 2, "trade_id"),
        ("reference", 1, "client_master.csv", 0, 1, "client_id"),
    ]
