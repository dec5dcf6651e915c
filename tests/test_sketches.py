"""Approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from daybreak.operators import sketches
from daybreak.plans.intake.jobs import approx_feed_coverage
from daybreak.plans.reconciliation.jobs import (
    approx_break_impact_quantiles,
    approx_frequent_break_securities,
)
from tests.comparing import query_duckdb, run_reference_query


@pytest.fixture(params=["large", "awkward"])
def folder(request, sample_dir, data_dirs):
    return sample_dir("sf0.1") if request.param == "large" else data_dirs["awkward"]


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    impacts = defaultdict(list)
    for row in run_reference_query(folder, "recon_positions"):
        impacts[row["run_date"], row["break_type"]].append(row["mv_impact_cad"])
    estimates = approx_break_impact_quantiles(spark, folder).collect()
    assert {row[:2]: row.breaks for row in estimates} == {
        key: len(values) for key, values in impacts.items()
    }
    for row in estimates:
        values = sorted(impacts[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * row.breaks), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.breaks) + 1, row.breaks)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_coverage_is_within_five_percent(spark, folder):
    exact = {}
    for feed in (
        "market_prices",
        "internal_positions",
        "custodian_positions",
        "trades",
    ):
        holdings_sql = "count(DISTINCT (pool_id, security_id)) FILTER (pool_id IS NOT NULL AND security_id IS NOT NULL)"
        counts_sql = f"count(*), count(DISTINCT security_id), {'NULL' if feed == 'market_prices' else holdings_sql}"
        for row in query_duckdb(
            folder, f"SELECT feed_date, {counts_sql} FROM {feed} GROUP BY feed_date"
        ):
            day, *exact[feed, day] = row.values()
    estimates = {
        row[:2]: row[2:] for row in approx_feed_coverage(spark, folder).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in estimates.items():
        assert row_count == exact[key][0]
        assert distinct_counts == [
            None if count is None else pytest.approx(count, rel=0.05)
            for count in exact[key][1:]
        ]


def assert_heavy_hitters(estimates, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row.total_breaks for row in estimates} == {total}
    assert {row.security_id for row in estimates} >= {
        name for name, count in exact_counts.items() if count > 0.002 * total
    }
    for row in estimates:
        assert exact_counts[row.security_id] >= 0.001 * total
        assert abs(row.approx_breaks - exact_counts[row.security_id]) <= 0.001 * total


def test_frequent_securities_are_within_error_bounds(spark, folder):
    counts = Counter(
        row["security_id"]
        for row in run_reference_query(folder, "paired_breaks")
        if row["security_id"] is not None
    )
    assert_heavy_hitters(
        approx_frequent_break_securities(spark, folder).collect(), counts
    )


def test_frequent_securities_when_cardinality_exceeds_sketch_capacity(spark):
    breaks_df = spark.range(1_000_000).selectExpr(
        "CAST(IF(id % 3 = 0, -floor(sqrt(id % 30000)), id) AS STRING) AS security_id"
    )
    counts = Counter(breaks_df.toArrow()["security_id"].to_pylist())
    assert_heavy_hitters(
        sketches.estimate_frequent_securities(breaks_df).collect(), counts
    )


def test_frequent_securities_is_empty_without_breaks(spark, data):
    assert approx_frequent_break_securities(spark, data()).collect() == []
