"""Pricing and valuation tests with manually calculated expected values."""

import random
from datetime import timedelta

from daybreak.functions.dates import business_day_before
from daybreak.plans.pricing import jobs as pricing
from tests.building import (
    FRI,
    MON,
    THU,
    TUE,
    WED,
    make_position,
    price,
    rate,
    make_security,
)


def test_price_scrub_compares_against_last_accepted_price(spark, data):
    quotes = [100, 125, 250, 250, "93.75", 0, 70]
    data_dir = data(
        market_prices=[
            price(MON + timedelta(n), "S", amount) for n, amount in enumerate(quotes)
        ]
    )
    actual = [
        (row.accepted, row.good_price)
        for row in pricing.scrubbed_prices(spark, data_dir)
        .orderBy("feed_date")
        .collect()
    ]
    assert actual == [
        (True, 100),
        (True, 125),
        (False, 125),
        (False, 125),
        (True, 93.75),
        (False, 93.75),
    ]


def test_price_scrub_accepts_exact_25_percent_move_between_repeating_decimals(
    spark, data
):
    quotes = [price(MON, "S", amount) for amount in (1, 1, 2)] + [
        price(TUE, "S", amount) for amount in (1, 2, 2)
    ]
    assert all(
        row.accepted
        for row in pricing.scrubbed_prices(spark, data(market_prices=quotes)).collect()
    )


def test_only_usd_rate_is_forward_filled(spark, data):
    data_dir = data(
        securities_master=[make_security("S", "EUR")],
        fx_rates=[rate(TUE, "USD", 1.4), rate(TUE, "EUR", 1.5), rate(THU, "USD", 1.3)],
        internal_positions=[make_position(day, "P", "S", 1) for day in (MON, WED, FRI)],
    )
    rates = pricing.effective_fx(spark, data_dir).orderBy("feed_date").collect()
    assert [(float(row.rate), row.basis) for row in rates if row.currency == "USD"] == [
        (1.35, "DEFAULT"),
        (1.4, "SAME_DAY"),
        (1.4, "CARRIED"),
        (1.3, "SAME_DAY"),
        (1.3, "CARRIED"),
    ]
    assert [row.rate for row in rates if row.currency == "EUR"] == [1, 1.5, 1, 1, 1]
