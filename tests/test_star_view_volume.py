"""Tests for shuffles in the store-backed star view."""

import re

from daybreak.operators import joins
from daybreak.plans.warehouse.jobs import stored_star_view
from tests.building import (
    MON,
    make_pool,
    make_position,
    price,
    make_security,
    make_trade,
)
from tests.sessions import LARGE_DATA_SETTINGS, configured
from tests.test_plans import final_plan


def test_facts_are_shuffled_by_id_only_when_dimension_exceeds_broadcast_limit(
    spark, data, tmp_path, monkeypatch
):
    folder = data(
        pools=[make_pool("P", asset_class="EQUITY")],
        client_master=[{"client_id": "C"}],
        client_allocations=[
            {"client_id": client_id, "pool_id": "P", "units_held": 1}
            for client_id in ("C", "UNLISTED")
        ],
        securities_master=[
            make_security(f"S{number}", asset_class="BOND") for number in range(20)
        ],
        internal_positions=[make_position(MON, "P", "S0", 2)],
        market_prices=[price(MON, "S0", 10)],
        trades=[
            make_trade(MON, pool_id, "S0", "BUY", 1, 10, "PENDING")
            for pool_id in ("P", None)
        ],
    )
    for broadcast_limit, expected_shuffle_keys in (
        (joins.MAX_BROADCAST_BYTES, set()),
        (1_000, {"security_id"}),
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
        with configured(spark, LARGE_DATA_SETTINGS):
            view_df = stored_star_view(spark, folder, tmp_path)
            assert (
                set(
                    re.findall(r"hashpartitioning\([^)]*?(\w*id)#", final_plan(view_df))
                )
                == expected_shuffle_keys
            )
            assert sorted(view_df.collect()) == [
                (MON, "client_type", "(blank)", None, 10, None, None, None),
                (MON, "pool_class", "EQUITY", 20, 20, 1, 20, 1),
                (MON, "security_class", "BOND", None, None, 1, 20, 2),
            ]
