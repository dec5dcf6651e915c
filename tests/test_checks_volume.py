"""Tests for the shuffle volume of data quality checks and triage evidence."""

import re
from datetime import timedelta

from daybreak.plans.book import Book
from tests.building import (
    FRI,
    MON,
    NEXT_MON,
    make_pool,
    make_position,
    price,
    make_security,
)
from tests.sessions import LARGE_DATA_SETTINGS, configured
from tests.test_plans import final_plan


def get_output_row_counts(node, description: str) -> list[int]:
    """Return the output row count of each executed plan node that matches ``description``."""
    node_counts = (
        [node.metrics().apply("numOutputRows").value()]
        if description in node.simpleString(100)
        else []
    )
    children = node.children()
    return node_counts + [
        count
        for i in range(children.size())
        for count in get_output_row_counts(children.apply(i), description)
    ]


def test_referential_integrity_check_does_not_shuffle_positions(spark, data):
    positions = [
        make_position(MON, pool_id, security_id, 1)
        for pool_id, security_id in (("P", "S"), ("Q", "S"), ("P", "T"), (None, None))
    ]
    data_dir = data(
        pools=[make_pool("P")],
        securities_master=[make_security("S")],
        internal_positions=positions,
        custodian_positions=positions[:2],
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        quality_df = Book.open(spark, data_dir).quality
        assert not re.search(
            r"hashpartitioning\(key_hash\S* (pool|security)_id", final_plan(quality_df)
        )
    (integrity,) = (
        row for row in quality_df.collect() if row.check_name == "referential_integrity"
    )
    assert (integrity.records_checked, integrity.records_failed) == (6, 3)
    assert integrity.detail == "unlisted security: 1, unlisted pool: 2"


def test_evidence_joins_only_prices_for_break_date_and_prior_business_day(spark, data):
    days = [MON + timedelta(offset) for offset in range(30)]
    quotes = [
        price(day, security_id, 10 if (day, security_id) == (FRI, "S") else 20)
        for day in days
        for security_id in "STU"
    ]
    data_dir = data(
        market_prices=quotes,
        internal_positions=[
            make_position(NEXT_MON, "P", security_id, 1) for security_id in "ST"
        ],
    )
    book = Book.open(spark, data_dir)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        evidence_df = book.with_evidence(book.exceptions)
        assert {
            row.security_id: row.price_outlier for row in evidence_df.collect()
        } == {"S": True, "T": False}
        assert get_output_row_counts(
            evidence_df._jdf.queryExecution().executedPlan(), "FullOuter"
        ) == [4]
