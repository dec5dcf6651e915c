"""Valuation of client unit holdings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from daybreak.functions.dates import date_array_literal, is_in_days
from daybreak.functions.expressions import to_columns
from daybreak.functions.money import units_value
from daybreak.operators.joins import lookup_join, disable_broadcast
from daybreak.operators.ranking import with_row_number
from daybreak.policy import HOLDINGS_TIE_OUT_SHARE


def compute_client_holdings(
    client_allocations: DataFrame, nav: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Value every allocation at its pool's unit price on each of ``days``; unknown pools are valued at 0.

    Allocations are joined once to each pool's price array, then rebalanced before being exploded
    by date, so that a pool with many clients does not create a skewed partition.
    ``nav`` must have a row for each of its pools on each of ``days``.
    """
    price_series_df = (
        nav.filter(is_in_days("nav_date", days))
        .groupBy("pool_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(nav_date, unit_price))).unit_price AS unit_prices"
            )
        )
    )
    explode_prices_expr = f"inline(arrays_zip({date_array_literal(days)}, coalesce(unit_prices, array()))) AS (holding_date, unit_price)"
    allocation_columns = [
        name for name in client_allocations.columns if name != "as_of_date"
    ]
    value_expr = units_value("units_held", "coalesce(unit_price, 0)")
    return (
        lookup_join(client_allocations, disable_broadcast(price_series_df), ["pool_id"])
        .hint("rebalance", "client_id", "pool_id")
        .selectExpr(*allocation_columns, explode_prices_expr)
        .selectExpr(
            "holding_date", *allocation_columns, f"{value_expr} AS holding_value_cad"
        )
    )


def reconcile_holdings_to_nav(nav: DataFrame, holdings: DataFrame) -> DataFrame:
    """Check whether client holdings sum to each pool's NAV within the rounding tolerance."""
    pool_totals_df = holdings.groupBy(expr("holding_date AS nav_date"), "pool_id").agg(
        *to_columns("count(*) AS holders", "sum(holding_value_cad) AS held")
    )
    abs_diff = "abs(coalesce(held, 0) - nav_cad)"
    return nav.join(
        disable_broadcast(pool_totals_df), ["nav_date", "pool_id"], "left"
    ).selectExpr(
        "nav_date",
        "pool_id",
        "nav_cad",
        "coalesce(holders, 0) AS holders",
        "coalesce(held, 0) AS holdings_cad",
        f"{abs_diff} = 0 OR {abs_diff} < abs(nav_cad) * {HOLDINGS_TIE_OUT_SHARE} AS ties_out",
    )


def with_client_and_pool_names(
    df: DataFrame, client_master: DataFrame, pools: DataFrame
) -> DataFrame:
    """Add client and pool names to allocations or holdings, dropping clients missing from ``client_master``."""
    matched_df = lookup_join(
        df, client_master.select("client_id", "client_name"), ["client_id"], "inner"
    )
    return lookup_join(matched_df, pools.select("pool_id", "pool_name"), ["pool_id"])


def sum_holdings_by_client(holdings: DataFrame, client_master: DataFrame) -> DataFrame:
    """Aggregate a single day's holdings by client name."""
    return (
        holdings.groupBy("client_id")
        .agg(*to_columns("count(*) AS holdings", "sum(holding_value_cad) AS value"))
        .join(client_master, "client_id")
        .groupBy("client_name")
        .agg(
            *to_columns(
                "count(*) AS client_count",
                "sum(holdings) AS holdings",
                "sum(value) AS total_value_cad",
            )
        )
    )


def rank_clients_by_holding(holdings: DataFrame) -> DataFrame:
    """Rank clients within each pool by holding value, given a single day's holdings."""
    values_df = holdings.select("pool_id", "client_id", "holding_value_cad")
    ranked_df = with_row_number(
        values_df,
        "pool_id",
        [desc_nulls_last("holding_value_cad"), "client_id"],
        "rank",
    )
    return ranked_df.selectExpr(*values_df.columns, "CAST(rank AS INT) AS rank_in_pool")
