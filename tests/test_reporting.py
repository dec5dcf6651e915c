from datetime import date, timedelta
from decimal import Decimal

import pytest

from daybreak.errors import RefusedError
from daybreak.operators import reports, status
from daybreak.plans import tables
from daybreak.plans.reporting import jobs, outputs
from tests.building import (
    MON,
    NEXT_MON,
    NEXT_TUE,
    TUE,
    WED,
    make_pool,
    make_position,
    make_trade,
)


@pytest.fixture
def statuses(spark):
    def make_status_df(*rows):
        return spark.createDataFrame(
            rows, "run_date DATE, dq_score DECIMAL(4,1), breaks_high BIGINT"
        ).selectExpr("*", "breaks_high AS breaks", "0 AS total_nav")

    return make_status_df


def test_weekly_rollup_covers_trailing_five_business_days(statuses):
    status_df = statuses(*((MON + timedelta(n), Decimal(90 + n), 0) for n in range(10)))
    weekly_rows = status.build_weekly_rollup(status_df, NEXT_TUE).collect()
    assert sorted(row.run_date.day for row in weekly_rows) == [7, 8, 9, 12, 13]
    assert {
        (row.week_end, row.days_in_period, row.avg_dq_score) for row in weekly_rows
    } == {(NEXT_TUE, 5, Decimal("94.8"))}


def test_monthly_rollup_rerun_overwrites_only_target_month(store, statuses):
    december = date(2025, 12, 31)
    outputs.publish_monthly_rollup(
        store, statuses((december, Decimal(50), 0), (MON, Decimal(10), 0))
    )
    january_df = outputs.publish_monthly_rollup(
        store, statuses((MON, Decimal("90.0"), 0), (TUE, Decimal("90.1"), 0)), NEXT_MON
    )
    assert {row.avg_dq_score for row in january_df.collect()} == {Decimal("90.1")}
    assert sorted(
        row.run_date for row in store.read(tables.MONTHLY_ROLLUPS).collect()
    ) == [december, MON, TUE]


def test_dq_score_at_threshold_is_not_escalated(statuses):
    status_df = statuses(
        (MON, Decimal("90.0"), 0), (TUE, Decimal("89.9"), 2), (WED, Decimal(99), 0)
    )
    assert sorted(
        (row.run_date, row.rule_name, row.observed)
        for row in status.build_escalations(status_df).collect()
    ) == [
        (TUE, "HIGH_BREAK", 2),
        (TUE, "LOW_DQ_SCORE", Decimal("89.9")),
    ]


def test_exception_summary_normalizes_case_and_whitespace(spark):
    edited_df = spark.createDataFrame(
        [(" A", "high "), ("A", "Medium"), ("B", None)],
        "break_type STRING, severity STRING",
    )
    summary = sorted(map(tuple, reports.build_exception_summary(edited_df).collect()))
    assert summary == [("A", 2, 1, 1), ("B", 1, 0, 0), ("TOTAL", 3, 1, 1)]


def test_reports_include_zero_totals_without_breaks(spark, data):
    assert jobs.exception_summary(spark, data()).collect() == [("TOTAL", 0, 0, 0)]
    assert [row.total for row in jobs.break_matrix(spark, data()).collect()] == [0] * 4


def test_dashboard_refresh_raises_without_nav(spark, data):
    with pytest.raises(RefusedError, match="NAV"):
        jobs.dashboard_refresh(spark, data())


def test_ops_pack_rerun_overwrites_only_target_day(spark, data, store):
    inputs = {
        "pools": [make_pool("P")],
        "internal_positions": [make_position(day, "P", "S", 1) for day in (MON, TUE)],
    }
    jobs.daily_ops_pack(
        spark,
        data(
            **inputs,
            trades=[make_trade(day, "P", "S", "BUY", 1, 1) for day in (MON, TUE)]
        ),
        store.root,
    )
    summary_df = jobs.daily_ops_pack(spark, data(**inputs), store.root, day=TUE)
    assert [(row.run_date, row.trades_total) for row in summary_df.collect()] == [
        (TUE, 0)
    ]
    assert [
        row.feed_date for row in store.read(outputs.PACK_TABLES["trades"]).collect()
    ] == [MON]
