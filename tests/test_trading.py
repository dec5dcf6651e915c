import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from daybreak.operators import rollforward
from daybreak.plans import tables
from daybreak.plans.trading import jobs
from tests.building import FRI, MON, THU, TUE, WED, make_position, make_trade
from tests.comparing import assert_matches_reference
from tests.sessions import configured


def test_buys_update_average_cost_and_sells_floor_quantity_at_zero(spark, data):
    data_dir = data(
        internal_positions=[
            make_position(day, "P", "S", 10, cost=1) for day in (MON, WED, THU, FRI)
        ],
        trades=[
            make_trade(MON, "P", "S", "BUY", 500, 9),
            make_trade(TUE, "P", "S", "BUY", 20, 2),
            make_trade(WED, "P", "S", "SELL", 5, 9),
            make_trade(WED, "P", "S", "BUY", 500, 9, status="FAILED"),
            make_trade(THU, "P", "S", None, 99, 9),
            make_trade(FRI, "P", "S", "BUY", 1, 7),
        ],
    )
    actual = sorted(
        (row.position_date, row.quantity, row.cost_basis_local)
        for row in jobs.position_rollforward(spark, data_dir).collect()
    )
    assert actual == [(MON, 10, 1), (WED, 25, Decimal("1.6667")), (FRI, 1, 7)]


@pytest.mark.parametrize(
    "block, sides",
    [(40, ["BUY", "SELL", "SELL"]), (370, ["BUY", "SELL"]), (370, ["BUY"])],
)
def test_blockwise_rollforward_matches_sequential_processing(
    spark, frame, monkeypatch, block, sides
):
    monkeypatch.setattr(rollforward, "TRADES_PER_BLOCK", block)
    rng = random.Random(1)
    days = [MON, TUE, THU, FRI]
    securities = ["A"] * 30 + [f"S{i}" for i in range(60)]
    holdings = {
        security: (rng.randint(-40, 40), Decimal(3)) for security in securities[::2]
    }
    opening_df = frame(
        "internal_positions",
        [
            make_position(MON, "P", security, *state)
            for security, state in holdings.items()
        ],
    )
    trades = [
        make_trade(
            day,
            "P",
            rng.choice(securities),
            rng.choice(sides),
            rng.randint(-5, 30),
            rng.randint(1, 9),
        )
        for day in rng.choices([TUE, WED, THU, FRI], k=3000)
    ]
    expected = []
    for day in (MON, TUE, WED, THU, FRI):
        for trade in (trade for trade in trades if trade["feed_date"] == day):
            (quantity, cost), trade_quantity = (
                holdings.get(trade["security_id"], (0, Decimal(0))),
                trade["quantity"],
            )
            new_quantity = (
                quantity + trade_quantity
                if trade["side"] == "BUY"
                else max(quantity - trade_quantity, 0)
            )
            if trade["side"] == "BUY":
                cost = (
                    (quantity * cost + trade_quantity * trade["price"]) / new_quantity
                    if new_quantity
                    else Decimal(0)
                )
            holdings[trade["security_id"]] = new_quantity, cost.quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
        expected += [
            (day, "P", security, *state)
            for security, state in sorted(holdings.items())
            if state[0] > 0 and day in days
        ]

    trades_df = frame("trades", trades)
    assert (
        sorted(
            rollforward.roll_forward_positions(opening_df, trades_df, days).collect()
        )
        == expected
    )
    assert sorted(
        rollforward.roll_forward_quantities(opening_df, trades_df, days).collect()
    ) == [row[:-1] for row in expected]


def test_skewed_holding_with_periodic_liquidations_is_processed_in_parallel_in_few_iterations(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(rollforward, "TRADES_PER_BLOCK", 10)
    opening_df = frame("internal_positions", [make_position(MON, "P", "hot", 5, 1)])
    trade_cycle = [
        *[make_trade(TUE, "P", "hot", "BUY", 1, 2)] * 29,
        make_trade(TUE, "P", "hot", "SELL", 99, 2),
    ]
    movements_df = rollforward._build_movements(
        opening_df, frame("trades", trade_cycle * 40), [MON, TUE]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks_df, num_iterations = rollforward._build_skewed_blocks(movements_df)
        block_sizes, partition_ids = zip(
            *blocks_df.selectExpr("size(moves)", "spark_partition_id()").collect()
        )
    assert sum(block_sizes) == 1201 and max(block_sizes) < 20
    assert num_iterations == 4 and len(set(partition_ids)) > 4


def test_cost_basis_is_exact_for_large_amounts_without_python_udfs(spark, frame):
    max_quantity = Decimal("999999999999999.9999")
    tick = Decimal("0.0001")
    opening_df = frame(
        "internal_positions",
        [
            make_position(MON, "P", security, max_quantity, 0)
            for security in ("tie", "below")
        ],
    )
    buys = {"tie": max_quantity, "below": max_quantity - tick}
    trades_df = frame(
        "trades",
        [
            make_trade(TUE, "P", security, "BUY", units, 10**6 - tick)
            for security, units in buys.items()
        ],
    )
    result_df = rollforward.roll_forward_positions(
        opening_df, trades_df, [MON, TUE]
    ).where(f"position_date = '{TUE}'")
    assert sorted(row[2:] for row in result_df.collect()) == [
        ("below", 2 * max_quantity - tick, 500_000 - tick),
        ("tie", 2 * max_quantity, 500_000),
    ]
    assert not re.search(
        "Python|Pandas|InArrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_upsert_after_in_place_correction_matches_full_rebuild(spark, data, store):
    def make_report(day, trade_id, status="SETTLED", pool="P", security=None) -> dict:
        return make_trade(day, pool, security, "BUY", 1, 5, status, trade_id=trade_id)

    unchanged = [
        make_report(MON, "falls back", "PENDING"),
        make_report(FRI, "starts later"),
        make_report(FRI, "other"),
    ]
    original = [
        make_report(TUE, "fails"),
        make_report(WED, "falls back"),
        make_report(WED, "starts later"),
        make_report(WED, "vanishes"),
    ]
    corrected = [
        make_report(TUE, "fails", "FAILED"),
        make_report(WED, "new"),
        make_report(WED, "new"),
        make_report(WED, None),
    ]
    for reports in (
        [*original, make_report(THU, "shifts")],
        [*corrected, make_report(THU, "shifts", pool=None, security="P")],
    ):
        data_dir = data(trades=unchanged + reports)
        assert_matches_reference(
            jobs.trade_status_upsert(spark, data_dir, store.root),
            data_dir,
            "trade_status_upsert",
        )


def test_upsert_processes_all_days_received_since_last_run(spark, data, store):
    def run_upsert(*days) -> list[str]:
        reports = [
            {"feed_date": day, "trade_id": f"T{i}"} for i, day in enumerate(days)
        ]
        merged_df = jobs.trade_status_upsert(spark, data(trades=reports), store.root)
        return sorted(row.trade_id for row in merged_df.collect())

    assert run_upsert() == []
    assert run_upsert(MON, TUE) == ["T0", "T1"]
    assert run_upsert(MON, TUE, WED, THU, MON) == ["T0", "T1", "T2", "T3", "T4"]


def test_upsert_is_idempotent_and_order_independent(store, frame):
    pending_df = frame(
        "trades",
        [make_trade(MON, "P", "S", "BUY", 1, 5, status="PENDING", trade_id="T")],
    )
    settled_df = frame(
        "trades",
        [
            make_trade(TUE, "P", "S", "BUY", 1, None, trade_id="T"),
            make_trade(TUE, "P", "S", "BUY", 1, 1),
        ],
    )
    for reports_df in (settled_df, pending_df, pending_df):
        jobs.upsert_trades(store, reports_df)
    (record,) = store.read(tables.CURRENT_TRADES).collect()
    assert (
        record.first_feed_date,
        record.last_feed_date,
        record.status,
        record.price,
    ) == (MON, TUE, "SETTLED", None)


def test_upsert_rewrites_only_affected_month_partitions(store, frame):
    def upsert(*reports: tuple) -> None:
        jobs.upsert_trades(
            store,
            frame(
                "trades",
                [{"feed_date": day, "trade_id": trade_id} for trade_id, day in reports],
            ),
        )

    october = date(2025, 10, 1)
    december = date(2025, 12, 1)
    upsert(("old", october), ("neighbour", december), ("T", MON))
    october_dirs = store.folders(tables.CURRENT_TRADES, [october])
    upsert(("T", december))
    records = (
        store.read(tables.CURRENT_TRADES)
        .select("trade_id", "first_feed_date", "last_feed_date")
        .collect()
    )
    assert sorted(records) == [
        ("T", december, MON),
        ("neighbour", december, december),
        ("old", october, october),
    ]
    assert store.folders(tables.CURRENT_TRADES, [october]) == october_dirs
