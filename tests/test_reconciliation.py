"""Tests for position and cash reconciliation, with hand-calculated expected values."""

from decimal import Decimal

from daybreak.plans import tables
from daybreak.plans.controls import jobs as controls
from daybreak.plans.reconciliation import jobs
from tests.building import (
    FRI,
    MON,
    NEXT_MON,
    THU,
    TUE,
    WED,
    make_cash_balance,
    make_position,
    price,
    rate,
    make_security,
    make_trade,
)


def test_break_impact_falls_back_from_price_to_mean_cost_to_zero(spark, data):
    folder = data(
        securities_master=[
            make_security("priced", "EUR"),
            make_security("at cost"),
            make_security("no currency", None),
        ],
        fx_rates=[
            rate(MON, "EUR", 9),
            rate(MON, "EUR", 1.5),
            rate(MON, "EUR", None),
            rate(MON, "EUR", 7, to="USD"),
        ],
        market_prices=[
            price(MON, name, amount)
            for name, amount in [
                ("priced", 10),
                ("priced", 20),
                ("priced", -90),
                ("unlisted", 1),
                ("no currency", 1),
            ]
        ],
        internal_positions=[
            make_position(MON, "P", "priced", 100, cost=1),
            make_position(MON, "P", "at cost", 10, cost=2),
            make_position(MON, "Q", "at cost", None, cost=4),
            make_position(MON, "P", None, 5, cost=4),
        ],
        custodian_positions=[
            make_position(MON, "P", "priced", 130),
            make_position(MON, "Q", "at cost", "0.01"),
            make_position(MON, "P", "unlisted", 100),
            make_position(MON, "P", "no currency", 100),
            make_position(MON, "P", "unknown", 100),
        ],
    )
    breaks = jobs.recon_positions(spark, folder).collect()
    assert {
        row.security_id: (row.break_type, row.qty_diff, row.mv_impact_cad)
        for row in breaks
    } == {
        "priced": ("QUANTITY_MISMATCH", -30, 30 * 15 * 1.5),
        "at cost": ("MISSING_IN_CUSTODIAN", 10, 10 * 3),
        None: ("MISSING_IN_CUSTODIAN", 5, 0),
        "unlisted": ("MISSING_IN_INTERNAL", -100, 135),
        "no currency": ("MISSING_IN_INTERNAL", -100, 100),
        "unknown": ("MISSING_IN_INTERNAL", -100, 0),
    }


def test_severity_uses_unrounded_impact(spark, data):
    folder = data(
        securities_master=[make_security("S")],
        internal_positions=[make_position(MON, "P", "S", "99999.9996", cost=10)],
    )
    (row,) = controls.break_severity_check(spark, folder).collect()
    assert (row.break_id, *row[4:]) == (
        "BRK202601050001",
        1_000_000,
        "HIGH",
        "MEDIUM",
        False,
    )


def test_null_join_keys_match_in_reconciliation_but_not_in_control(spark, data):
    rows = [make_position(MON, None, "S", 1)]
    folder = data(internal_positions=rows, custodian_positions=rows)
    assert jobs.recon_positions(spark, folder).count() == 0
    assert controls.position_breaks_latest(spark, folder).count() == 2


def test_rerun_clears_exceptions_for_reconciled_day(spark, data, store):
    positions = [make_position(MON, "P", "S", 1), make_position(TUE, "P", "S", 1)]
    jobs.recon_exceptions(spark, data(internal_positions=positions), store.root)
    assert (
        store.read(tables.EXCEPTIONS)
        .filter("root_cause IS NULL AND status = 'OPEN'")
        .count()
        == 2
    )
    rerun_df = jobs.recon_exceptions(
        spark,
        data(internal_positions=positions, custodian_positions=positions[:1]),
        store.root,
    )
    assert [row.break_id for row in rerun_df.collect()] == ["BRK202601060001"]


def test_episode_ends_only_on_run_day_without_break(spark, data):
    folder = data(
        internal_positions=[
            make_position(day, "P", "S", 1) for day in (MON, WED, THU, FRI, NEXT_MON)
        ],
        custodian_positions=[
            make_position(THU, "P", "S", 1),
            make_position(TUE, "P", "S", 1),
        ],
    )
    episodes = sorted(
        (row.first_date, row.last_date, row.days_open, row.still_open)
        for row in jobs.break_ageing(spark, folder).collect()
    )
    assert episodes == [(MON, WED, 2, False), (FRI, NEXT_MON, 2, True)]


def test_cash_tolerances_are_exclusive_and_nulls_are_breaks(spark, data):
    cases = {
        "adds up": ([make_cash_balance(TUE, "adds up", 10, "10.04")], "OK"),
        "five cents off": (
            [make_cash_balance(TUE, "five cents off", 10, "10.05")],
            "BREAK",
        ),
        "no fee figure": (
            [make_cash_balance(TUE, "no fee figure", 10, 10, fees=None)],
            "BREAK",
        ),
        "corrected": (
            [
                make_cash_balance(MON, "corrected", 1, 1),
                make_cash_balance(MON, "corrected", 2, 2),
                make_cash_balance(TUE, "corrected", 2, 2),
            ],
            "OK",
        ),
        "jumps": (
            [
                make_cash_balance(MON, "jumps", 1, 1),
                make_cash_balance(TUE, "jumps", 2, 2),
            ],
            "BREAK",
        ),
        "just settles": ([make_cash_balance(TUE, "just settles", 0, 0)], "OK"),
        "a dollar off": ([make_cash_balance(TUE, "a dollar off", 0, 0)], "BREAK"),
        "unpriced trade": ([make_cash_balance(TUE, "unpriced trade", 0, 0)], "BREAK"),
    }
    folder = data(
        securities_master=[make_security("S")],
        cash_ledger=[row for rows, _ in cases.values() for row in rows],
        trades=[
            make_trade(TUE, "just settles", "S", "SELL", "0.9999", "1.0001"),
            make_trade(TUE, "a dollar off", "S", "BUY", 1, 1),
            make_trade(TUE, "unpriced trade", "S", "BUY", 0, 1),
            make_trade(TUE, "unpriced trade", "S", "BUY", 1, None),
            make_trade(TUE, "adds up", "S", "BUY", 500, 1, status="PENDING"),
        ],
    )
    results = {
        row.pool_id: row
        for row in jobs.recon_cash(spark, folder).collect()
        if row.run_date == TUE
    }
    assert {name: row.status for name, row in results.items()} == {
        name: status for name, (_, status) in cases.items()
    }
    assert results["just settles"].settlement_diff == Decimal("-1.0000")
