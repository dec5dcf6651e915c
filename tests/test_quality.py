"""Tests for the data quality checks, with hand-calculated expected values."""

from decimal import Decimal

from daybreak.plans.quality import jobs
from tests.building import MON, THU, TUE, make_pool, make_position, price, make_security


def test_scorecard_passes_empty_checks_and_weights_checks_equally(spark, data):
    folder = data(
        pools=[make_pool("P")],
        securities_master=[make_security("S")],
        internal_positions=[
            make_position(MON, "P", "S", quantity) for quantity in (1, 1, 1, None)
        ],
    )
    scorecard = jobs.dq_scorecard(spark, folder).first()
    failed_checks = {
        check.check_name: check.pass_rate
        for check in scorecard.by_check
        if check.pass_rate < 1
    }
    assert failed_checks == {
        "schema_validation": Decimal("0.75"),
        "price_completeness": 0,
    }
    assert (
        len(scorecard.by_check),
        scorecard.overall_score,
        scorecard.failed_records,
    ) == (7, Decimal("82.1"), 2)
    details = {
        row.check_name: row.detail for row in jobs.dq_results(spark, folder).collect()
    }
    assert details["schema_validation"] == "1 incomplete in internal_positions"
    assert details["price_completeness"] == "1 held but unpriced, starting with S"


def test_price_outlier_baseline_is_last_row_of_prior_business_day(spark, data):
    monday = [
        ("corrected", 50),
        ("corrected", 100),
        ("withdrawn", 100),
        ("withdrawn", None),
        ("jumps", 100),
    ]
    tuesday = [
        ("corrected", 125),
        ("withdrawn", 900),
        ("jumps", "125.0001"),
        ("jumps", "125.0001"),
        ("jumps", 0),
        ("jumps", None),
    ]
    quotes = [price(MON, *quote) for quote in monday] + [
        price(TUE, *quote) for quote in tuesday
    ]
    quotes.append(price(THU, "corrected", 900))
    counts = sorted(
        map(tuple, jobs.dq_price_outlier(spark, data(market_prices=quotes)).collect())
    )
    assert counts == [(MON, 5, 0, 0, 0), (TUE, 6, 3, 1, 2), (THU, 1, 0, 0, 0)]


def test_price_completeness_lists_only_first_five_unpriced_securities(spark, data):
    positions = [
        make_position(day, "P", name, 1)
        for day in (MON, TUE)
        for name in [*"fedcbA", None]
    ]
    folder = data(internal_positions=positions, market_prices=[price(TUE, "c", None)])
    assert sorted(map(tuple, jobs.dq_price_completeness(spark, folder).collect())) == [
        (MON, 6, 6, "A, b, c, d, e..."),
        (TUE, 6, 5, "A, b, d, e, f"),
    ]
