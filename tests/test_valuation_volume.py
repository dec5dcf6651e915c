"""Tests for sorts and shuffles in the query plans for book valuation and break impact."""

import re
from datetime import date, timedelta

import pytest

from daybreak.operators import joins, prices
from daybreak.plans.book import Book
from tests.building import MON, TUE, make_pool, make_position, price, make_security
from tests.sessions import LARGE_DATA_SETTINGS, configured
from tests.test_plans import final_plan

COLLECT_LIST_SHUFFLE_PATTERN = r"Exchange .*\n.*partial_collect_list"


@pytest.mark.parametrize(
    ("broadcasts", "method"), [(40, "ShuffledHashJoin"), (41, "SortMergeJoin")]
)
def test_lookup_join_sorts_only_large_partitions_and_always_handles_skew(
    spark, broadcasts, method
):
    facts_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id AS value")
    with configured(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = joins.lookup_join(
            facts_df,
            lookup_df,
            ["key"],
            table_bytes=broadcasts * joins.MAX_BROADCAST_BYTES,
        )
        totals_df = joined_df.selectExpr(
            "count(*)", "count_if(key = value)", "max(payload)"
        )
        assert f"{method}(skew=true)" in final_plan(totals_df)
        assert totals_df.collect()[0][:2] == (300_000, 300_000)


def test_quote_series_is_built_without_join_or_collect_list_shuffle(frame):
    calendar = [date(1969, 11, 1) + timedelta(offset) for offset in range(150)]
    held_days = {*calendar[20:100], *calendar[::7]}
    priced_days = set(calendar[::3])
    positions = [
        make_position(day, pool, "S", 1) for day in held_days for pool in "PQ"
    ] + [make_position(MON, "P", None, 1)]
    daily_prices_df = prices.aggregate_daily_prices(
        frame("market_prices", [price(day, "S", 2) for day in priced_days])
    )
    series_df = prices.build_quote_series(
        daily_prices_df, frame("internal_positions", positions)
    )
    assert not re.search(f"Join|{COLLECT_LIST_SHUFFLE_PATTERN}", final_plan(series_df))
    expected_quotes = [
        (
            day,
            *((20_000, 1) if day in priced_days else (None, None)),
            day in held_days or None,
        )
        for day in sorted(held_days | priced_days)
    ]
    assert series_df.collect() == [
        ("S", expected_quotes, len(held_days), len(priced_days), max(priced_days))
    ]


def test_valuation_and_breaks_use_shuffled_hash_join_when_prices_exceed_broadcast_limit(
    spark, data, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", joins.NARROW_ROW_BYTES)
    data_dir = data(
        pools=[make_pool("P")],
        securities_master=[make_security("S")],
        internal_positions=[
            make_position(day, "P", "S", 2, cost=3) for day in (MON, TUE)
        ],
        market_prices=[price(MON, "S", 10)],
    )
    book = Book.open(spark, data_dir)
    for plan in map(final_plan, (book.pool_values, book.breaks)):
        assert re.findall(
            r"(\w+Join) \[key_hash\S* feed_date\S* security_id", plan
        ) == ["ShuffledHashJoin"]
        assert not re.search(COLLECT_LIST_SHUFFLE_PATTERN, plan)
    assert {row.nav_date: row.nav_cad for row in book.pool_values.collect()} == {
        MON: 20,
        TUE: 20,
    }
    assert {row.run_date: row.mv_impact_cad for row in book.breaks.collect()} == {
        MON: 20,
        TUE: 6,
    }
