"""Tests that compare scalar SQL expressions with exact Python arithmetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from daybreak.functions import dates, labels, money
from daybreak.functions.expressions import text
from tests.building import FRI, MON, NEXT_MON, SAT, SUN, THU, TUE


def round_half_up(value: Fraction, scale: int) -> Fraction:
    """Round to ``scale`` decimal places, with ties rounded away from zero."""
    magnitude = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(magnitude if value >= 0 else -magnitude, 10**scale)


def evaluate(spark, rows, schema, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def generate_amounts(
    seed: int, precision: int, scale: int, count: int = 400
) -> list[Decimal]:
    rng = random.Random(seed)
    magnitudes = [
        rng.randrange(1, 10 ** rng.randint(1, precision)) for _ in range(count)
    ]
    return [
        Decimal(f"{rng.choice('+-')}{magnitude}E-{scale}") for magnitude in magnitudes
    ]


def test_unit_price_avoids_double_rounding(spark):
    just_under_half = (Decimal("0.01"), Decimal("20000.0001"))
    pairs = [
        *zip(generate_amounts(1, 20, 2), generate_amounts(2, 19, 4)),
        (Decimal("0.01"), Decimal(20000)),
        just_under_half,
    ]
    actual = evaluate(
        spark,
        pairs,
        "nav DECIMAL(26,2), units DECIMAL(29,4)",
        money.divide_rounded("nav", "units", 6),
    )
    assert list(map(Fraction, actual)) == [
        round_half_up(Fraction(nav) / Fraction(units), 6) for nav, units in pairs
    ]
    assert actual[-2:] == [Decimal("0.000001"), 0]


def test_holding_value_avoids_double_rounding(spark):
    pairs = [
        *zip(generate_amounts(3, 19, 4), generate_amounts(4, 14, 6)),
        (Decimal("0.0001"), Decimal("49.999999")),
    ]
    actual = evaluate(
        spark,
        pairs,
        "units DECIMAL(19,4), price DECIMAL(34,6)",
        money.units_value("units", "price"),
    )
    assert list(map(Fraction, actual)) == [
        round_half_up(Fraction(units) * Fraction(price), 2) for units, price in pairs
    ]


def test_fee_rounds_half_cent_away_from_zero(spark):
    edge_cases = [
        (Decimal("182.50"), 100),
        (Decimal("-182.50"), 100),
        (Decimal("182.49"), 100),
        (Decimal(500), None),
    ]
    pairs = [*zip(generate_amounts(5, 20, 2), range(400)), *edge_cases]
    actual = evaluate(
        spark, pairs, "base DECIMAL(26,2), bps INT", money.daily_fee("base", "bps")
    )
    assert list(map(Fraction, actual)) == [
        round_half_up(Fraction(base) * (bps or 0) / 3_650_000, 2) for base, bps in pairs
    ]
    assert actual[-4:] == [Decimal("0.01"), Decimal("-0.01"), 0, 0]


def test_market_value_at_mean_price_is_exact_to_the_cent(spark):
    rng = random.Random(6)
    rows = [
        (quantity, rng.randrange(10**9), rng.randint(1, 7), abs(rate))
        for quantity, rate in zip(generate_amounts(7, 19, 4), generate_amounts(8, 7, 6))
    ]
    rows.append((Decimal(150), 1, 3, Decimal(1)))
    value_expr = money.market_value(
        "quantity",
        money.mean_price("total", "n"),
        money.mean_residue("total", "n"),
        "rate",
    )
    actual = evaluate(
        spark,
        rows,
        "quantity DECIMAL(19,4), total BIGINT, n BIGINT, rate DECIMAL(7,6)",
        money.round_to_cents(value_expr),
    )
    exact = [
        Fraction(quantity) * Fraction(total, n * 10_000) * Fraction(rate)
        for quantity, total, n, rate in rows
    ]
    assert list(map(Fraction, actual)) == [round_half_up(amount, 2) for amount in exact]
    assert actual[-1] == Decimal("0.01")


@pytest.mark.parametrize(
    "impact, severity",
    [
        ("0", "LOW"),
        ("99999.99", "LOW"),
        ("100000", "MEDIUM"),
        ("999999.99", "MEDIUM"),
        ("1000000", "HIGH"),
    ],
)
def test_severity_lower_bound_is_inclusive(spark, impact, severity):
    assert (
        spark.sql(f"SELECT {labels.classify_severity(impact)}").first()[0] == severity
    )


@pytest.mark.parametrize(
    "score, band",
    [("95.0", "Healthy"), ("94.9", "Watch"), ("90.0", "Watch"), ("89.9", "Poor")],
)
def test_score_band_lower_bound_is_inclusive(spark, score, band):
    assert spark.sql(f"SELECT {labels.score_band(score)}").first()[0] == band


def business_days_from(day: date, step: int) -> list[date]:
    return [
        candidate
        for n in range(1, 30)
        if (candidate := day + timedelta(n * step)).weekday() < 5
    ]


def test_business_day_arithmetic_matches_reference_implementation(spark):
    days = [date(2025, 12, 24) + timedelta(n) for n in range(14)]
    offset_exprs = ", ".join(
        dates.add_business_days("day", offset) for offset in range(1, 13)
    )
    rows = [(day,) for day in days]
    assert evaluate(spark, rows, "day DATE", f"array({offset_exprs})") == [
        business_days_from(day, 1)[:12] for day in days
    ]
    expected_prior_days = [business_days_from(day, -1)[0] for day in days]
    assert (
        evaluate(spark, rows, "day DATE", dates.prior_business_day("day"))
        == expected_prior_days
    )
    assert list(map(dates.business_day_before, days)) == expected_prior_days


def test_prior_value_skips_weekends_but_not_gaps(spark):
    rows = [("k", day, day.day) for day in (MON, TUE, THU, FRI, SAT, SUN, NEXT_MON)]
    actual = evaluate(
        spark,
        rows,
        "k STRING, day DATE, n INT",
        dates.prior_business_day_value("n", "day", "k"),
    )
    assert actual == [None, MON.day, None, THU.day, FRI.day, FRI.day, FRI.day]


def test_text_literal_escapes_quotes_and_backslashes(spark):
    value = 'it\'s a \\n, "not" a line break'
    assert spark.sql(f"SELECT {text(value)}").first()[0] == value
