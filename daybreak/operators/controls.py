"""Standalone control reports for supervisors to review alongside the main results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.functions.expressions import to_columns
from daybreak.functions.labels import classify_severity
from daybreak.operators.frames import union_all
from daybreak.operators.joins import lookup_join
from daybreak.operators.matching import HOLDING_DAY_KEYS, find_position_mismatches
from daybreak.operators.trades import IS_OVERDUE


def find_strict_breaks(internal: DataFrame, custodian: DataFrame) -> DataFrame:
    """Find breaks using SQL null semantics: null keys never match and null quantities never count as a mismatch."""

    def find_unmatched(
        left_df: DataFrame, right_df: DataFrame, quantity_col: str, break_type: str
    ) -> DataFrame:
        unmatched_df = lookup_join(
            left_df,
            right_df.select(*HOLDING_DAY_KEYS).distinct(),
            HOLDING_DAY_KEYS,
            "left_anti",
        )
        return unmatched_df.selectExpr(
            *HOLDING_DAY_KEYS,
            f"quantity AS {quantity_col}",
            f"'{break_type}' AS break_type",
        )

    not_null_filter = (
        "pool_id IS NOT NULL AND security_id IS NOT NULL AND quantity IS NOT NULL"
    )
    mismatched_df = (
        find_position_mismatches(
            internal.filter(not_null_filter), custodian.filter(not_null_filter)
        )
        .filter("internal_qty IS NOT NULL AND custodian_qty IS NOT NULL")
        .selectExpr("* EXCEPT (copy)", "'QUANTITY_MISMATCH' AS break_type")
    )
    return union_all(
        [
            mismatched_df,
            find_unmatched(internal, custodian, "internal_qty", "MISSING_IN_CUSTODIAN"),
            find_unmatched(custodian, internal, "custodian_qty", "MISSING_IN_INTERNAL"),
        ]
    )


def find_missing_prices(internal: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Return holdings whose security has no price row on the same feed date."""
    price_keys_df = market_prices.select("feed_date", "security_id").distinct()
    unpriced_df = lookup_join(
        internal, price_keys_df, ["feed_date", "security_id"], "left_anti"
    )
    return unpriced_df.select("feed_date", "security_id", "pool_id").distinct()


def find_duplicate_prices(market_prices: DataFrame) -> DataFrame:
    """Return securities with more than one price row for the same feed date and price date."""
    counts_df = market_prices.groupBy("feed_date", "security_id", "price_date").agg(
        expr("count(*) AS row_count")
    )
    return counts_df.filter("row_count > 1")


def check_severity(exceptions: DataFrame) -> DataFrame:
    """Compare each exception's severity with the severity recomputed from its stored, rounded impact."""
    severity_expr = classify_severity("mv_impact_cad")
    return exceptions.selectExpr(
        "break_id",
        "pool_id",
        "security_id",
        "break_type",
        "mv_impact_cad",
        f"{severity_expr} AS computed_severity",
        "severity AS stored_severity",
        f"severity = {severity_expr} AS agrees",
    )


def build_watchlist(
    breaks: DataFrame, cash_checks: DataFrame, trades: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return known pools, by date, with a high-severity break, a cash break, or a failed or overdue trade."""
    signals_df = union_all(
        [
            breaks.filter("severity = 'HIGH'").selectExpr(
                "run_date", "pool_id", "'high_breaks' AS signal"
            ),
            cash_checks.filter("status = 'BREAK'").selectExpr(
                "run_date", "pool_id", "'cash_breaks' AS signal"
            ),
            trades.filter(f"status = 'FAILED' OR {IS_OVERDUE}").selectExpr(
                "feed_date AS run_date",
                "pool_id",
                "IF(status = 'FAILED', 'failed_trades', 'overdue_trades') AS signal",
            ),
        ]
    )
    signal_names = ("high_breaks", "cash_breaks", "failed_trades", "overdue_trades")
    return (
        signals_df.groupBy("run_date", "pool_id")
        .agg(
            *to_columns(
                *(f"count_if(signal = '{name}') AS {name}" for name in signal_names)
            )
        )
        .join(pools, "pool_id")
        .select("run_date", "pool_id", "pool_name", *signal_names)
    )
