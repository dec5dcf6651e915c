from decimal import Decimal

from daybreak.plans import tables
from daybreak.plans.reconciliation.jobs import cash_break_evidence
from tests.building import MON, TUE, make_cash_balance, rate, make_security, make_trade


def test_duplicate_trade_explains_cash_break(spark, data, store):
    inputs = {
        "securities_master": [
            make_security("home"),
            make_security("abroad", "USD"),
            make_security("unknown", None),
        ],
        "fx_rates": [rate(MON, "USD", 2)],
        "trades": [
            make_trade(TUE, "P", "abroad", "BUY", 10, 3, "PENDING", trade_id="T"),
            make_trade(TUE, "P", "abroad", "BUY", 10, 3, trade_id="T"),
            make_trade(TUE, "P", "abroad", "BUY", 10, 3, trade_id="T"),
            make_trade(TUE, "P", "home", "SELL", 1, 5),
            make_trade(TUE, "P", "home", "SELL", 1, 5),
            make_trade(TUE, "Q", "unknown", "SELL", 1, 7, trade_id="T"),
            make_trade(TUE, "Q", "home", "SELL", None, 7, trade_id="T"),
            make_trade(TUE, "sound", "home", "SELL", 1, 7),
            make_trade(TUE, None, "home", "SELL", 1, 7),
        ],
    }
    ledger = [
        make_cash_balance(MON, "P", 100, 100),
        make_cash_balance(TUE, "P", 100, 50, trade_settlement=-50),
        make_cash_balance(TUE, "Q", 0, 9, trade_settlement=7.5),
        make_cash_balance(TUE, "sound", 0, 7, trade_settlement=7),
        make_cash_balance(TUE, None, 0, None),
    ]
    assert sorted(
        cash_break_evidence(
            spark, data(**inputs, cash_ledger=ledger), store.root
        ).collect()
    ) == [
        (2, TUE, "P", ["SETTLEMENT"], 60, 4, 1, 0, 2, 1, 0),
        (3, TUE, "Q", ["IDENTITY", "SETTLEMENT"], None, 2, 0, 1, 1, 1, Decimal("0.5")),
        (5, TUE, None, ["IDENTITY"], 0, 0, 0, 0, 0, 0, 0),
    ]
    written = (
        store.read(tables.CASH_BREAK_TRADES)
        .select("feed_seq", "currency", "rate", "rate_basis")
        .collect()
    )
    assert len(written) == 7 and (3, "USD", 2, "CARRIED") in written

    assert (
        cash_break_evidence(
            spark, data(**inputs, cash_ledger=ledger[3:4]), store.root
        ).collect()
        == []
    )
    assert store.read(tables.CASH_BREAK_TRADES).collect() == []
