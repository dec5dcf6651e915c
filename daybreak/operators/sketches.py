"""Single-pass approximate monitoring metrics, computed with mergeable, bounded-memory sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daybreak.functions.expressions import to_columns, text
from daybreak.operators.frames import union_all

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog distinct counts use 2**14 registers, for a standard error under 1%.
DISTINCT_PRECISION = 14
# Number of counters in the frequent-items sketch; the count error is under 0.03% of all rows.
MAX_TRACKED_SECURITIES = 12_000
NUM_MERGE_GROUPS = 256


def estimate_impact_quantiles(breaks: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 break impact per day and break type, for assessing the severity thresholds."""
    quantiles = f"percentile_approx(CAST(mv_impact_cad AS DOUBLE), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        breaks.groupBy("run_date", "break_type")
        .agg(*to_columns("count(*) AS breaks", f"{quantiles} AS found"))
        .selectExpr(
            "run_date",
            "break_type",
            "breaks",
            "found[0] AS p50_cad",
            "found[1] AS p90_cad",
            "found[2] AS p99_cad",
        )
    )


def estimate_feed_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct securities and holdings per feed and day, to detect incomplete deliveries."""

    def hash_keys(feed_name: str, df: DataFrame) -> DataFrame:
        columns = ["IF(security_id IS NULL, NULL, xxhash64(security_id)) AS security"]
        if "pool_id" in df.columns:
            holding_hash = "IF(pool_id IS NULL OR security_id IS NULL, NULL, xxhash64(pool_id, security_id))"
            columns += [f"{holding_hash} AS holding", "true AS has_pools"]
        return df.selectExpr(f"{text(feed_name)} AS feed", "feed_date", *columns)

    def approx_distinct_expr(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {DISTINCT_PRECISION}))"

    return (
        union_all(hash_keys(feed_name, df) for feed_name, df in feeds.items())
        .groupBy("feed", "feed_date")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                f"{approx_distinct_expr('security')} AS approx_securities",
                f"IF(any(has_pools), {approx_distinct_expr('holding')}, NULL) AS approx_holdings",
            )
        )
    )


def estimate_frequent_securities(
    breaks: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the securities whose estimated share of all breaks exceeds ``min_share``.

    Partial sketches are merged in two stages, so that no single task has to merge all of them.
    """
    merged_sketch = f"approx_top_k_combine(sketch, {MAX_TRACKED_SECURITIES})"
    return (
        breaks.filter("security_id IS NOT NULL")
        .selectExpr(
            "security_id", f"spark_partition_id() % {NUM_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *to_columns(
                f"approx_top_k_accumulate(security_id, {MAX_TRACKED_SECURITIES}) AS sketch",
                "count(*) AS breaks",
            )
        )
        # Without a grouping key, an empty partition would yield an empty sketch, which Spark cannot merge.
        .groupBy(lit("all"))
        .agg(
            *to_columns(
                f"approx_top_k_estimate({merged_sketch}, {int(1 / min_share) + 1}) AS top",
                "sum(breaks) AS total_breaks",
            )
        )
        .selectExpr("inline(top) AS (security_id, approx_breaks)", "total_breaks")
        .filter(f"approx_breaks > total_breaks * {min_share}")
    )
