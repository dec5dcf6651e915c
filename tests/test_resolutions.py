"""Resolutions remain linked to their breaks across reruns. All people and notes are fictional."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from daybreak.operators import resolutions
from daybreak.plans.intake.loading import open_store
from daybreak.plans.reconciliation.jobs import recon_exceptions
from tests.building import FRI, MON, NEXT_MON, THU, TUE

EVENING = datetime(2026, 1, 5, 18)


def test_backlog_matches_brute_force_daily_counts(spark):
    rng = random.Random(2)
    days = [MON, TUE, THU, FRI, NEXT_MON]
    rows = []
    for _ in range(60):
        day = MON + timedelta(rng.randint(-1, 8))
        resolved_on = rng.choice(
            [
                None,
                *(day + timedelta(lag_days) for lag_days in (0, 0, 0, 1, 1, 2, 3, 9)),
            ]
        )
        group_key = rng.choice(["Custody", "Pricing", None]), rng.choice(
            ["HIGH", "LOW"]
        )
        rows.append((*group_key, day, resolved_on, Decimal(rng.randint(1, 999)) / 100))
    expected = {}
    for as_of in days:
        for group_key in {row[:2] for row in rows if row[2] <= as_of}:
            group_rows = [
                row[2:] for row in rows if row[:2] == group_key and row[2] <= as_of
            ]
            resolved_same_day = [
                end == day for day, end, _ in group_rows if day == as_of
            ]
            open_breaks = [
                (day, impact)
                for day, end, impact in group_rows
                if end is None or end > as_of
            ]
            metrics = (
                len(resolved_same_day),
                sum(resolved_same_day),
                len(open_breaks),
                sum(impact for _, impact in open_breaks),
            )
            max_age_days = (as_of - min(open_breaks)[0]).days if open_breaks else None
            expected[as_of, *group_key] = (
                *metrics,
                max_age_days,
                group_key[1] == "HIGH" and not all(resolved_same_day),
            )

    schema = "owner_team STRING, severity STRING, run_date DATE, resolved_on DATE, mv_impact_cad DECIMAL(26,2)"
    exceptions_df = spark.createDataFrame(rows, schema)
    assert {
        row[:3]: row[3:]
        for row in resolutions.compute_backlog(exceptions_df, days).collect()
    } == expected
    assert resolutions.compute_backlog(exceptions_df, []).collect() == []
