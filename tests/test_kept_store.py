"""A store updated incrementally across daily runs matches a full rebuild."""

import csv
import json
import random

import pytest
from daybreak.plans import tables
from daybreak.plans.controls import jobs as controls
from daybreak.plans.intake import loading
from daybreak.plans.reconciliation.jobs import recon_exceptions
from tests.building import (
    MON,
    TUE,
    make_pool,
    make_position,
    make_security,
    make_complete_delivery,
)

MASTERS = {
    "pools": [make_pool("P", fee_bps=36_500)],
    "securities_master": [make_security("S")],
    "client_allocations": [{"client_id": "C", "pool_id": "P", "units_held": 10}],
}


def make_delivery(
    day, delivery: int, quantity: int | None, market_price: int = 10
) -> list[dict]:
    """Build a delivery with one internal position, or none if `quantity` is None."""
    positions = [
        "pool_id,security_id,quantity",
        *[f"P,S,{quantity}"] * (quantity is not None),
    ]
    prices = ["security_id,price", f"S,{market_price}"]
    return make_complete_delivery(
        f"{day:%Y%m%d}", delivery, internal_positions=positions, market_prices=prices
    )


@pytest.fixture
def kept(spark, data, tmp_path):
    return loading.open_store(spark, data(**MASTERS), tmp_path / "store")


def test_custodian_only_break_is_cleared_when_source_rows_are_removed(
    spark, data, store
):
    assert (
        recon_exceptions(
            spark,
            data(custodian_positions=[make_position(TUE, "P", "S", 1)]),
            store.root,
        ).count()
        == 1
    )
    assert recon_exceptions(spark, data(), store.root).count() == 0


def test_severity_check_detects_tampered_row(spark, data, store):
    positions = [make_position(day, "P", "S", 1, cost=1) for day in (MON, TUE)]
    recon_exceptions(spark, data(internal_positions=positions[:1]), store.root)
    store.publish(
        tables.EXCEPTIONS.replace(store.read(tables.EXCEPTIONS).replace("LOW", "HIGH"))
    )
    result_df = controls.break_severity_check(
        spark, data(internal_positions=positions), store.root
    )
    assert [row.agrees for row in sorted(result_df.collect())] == [False, True]
