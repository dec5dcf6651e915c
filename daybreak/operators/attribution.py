"""NAV change attribution and the valuation impact of frozen prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.dates import next_business_days_in, prior_business_day_value
from daybreak.functions.expressions import to_columns
from daybreak.functions.money import (
    round_to_cents,
    mean_as_double,
    mean_price,
    mean_residue,
    total_market_value,
)
from daybreak.operators import fx, valuation
from daybreak.operators.frames import union_all
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join, disable_broadcast
from daybreak.operators.prices import SECURITY_DAY_KEYS, scrub_prices
from daybreak.sources.scratch import checkpoint_with_count


def attribute_nav_changes(
    internal: DataFrame,
    daily_prices: DataFrame,
    securities_master: DataFrame,
    rates: fx.RateTable,
    cash_ledger: DataFrame,
    pools: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Break down each pool's NAV change since the prior business day, where that day has a NAV.

    Prior-day positions are revalued at the new prices and then at the new FX rates. The residual change in
    value is the position effect. Components are rounded independently, so they sum to within 3 cents of the total.
    """
    next_days = F.expr(f"explode({next_business_days_in('feed_date', days)})")
    held_keys = internal.select(*SECURITY_DAY_KEYS)
    quote_keys = held_keys.union(held_keys.withColumn("feed_date", next_days))
    marks = valuation.compute_marks(
        valuation.collect_quotes(quote_keys, daily_prices, securities_master)
    )
    valued = valuation.value_positions(internal, marks, rates)
    prior_columns = (
        f"{name} AS old_{name}" for name in ("quantity", "price", "residue", "rate")
    )
    prior_positions = valued.filter("price IS NOT NULL").selectExpr(
        *internal.columns, *prior_columns
    )
    revalued = valuation.value_positions(
        prior_positions.drop("quantity").withColumn("feed_date", next_days),
        marks,
        rates,
    )
    cash = cash_ledger.selectExpr(
        "feed_date",
        "pool_id",
        "feed_seq AS cash_seq",
        "closing_cash",
        "coalesce(subscriptions, 0) - coalesce(redemptions, 0) AS flows",
    )
    agg_exprs = {
        "as_it_was": total_market_value(
            "old_quantity", "old_price", "old_residue", "old_rate"
        ),
        "repriced": total_market_value("old_quantity", "price", "residue", "old_rate"),
        "reconverted": total_market_value("old_quantity", "price", "residue", "rate"),
        "as_it_is": valuation.POSITIONS_VALUE,
        "cash": "max_by(closing_cash, cash_seq)",
        "flows": "max_by(flows, cash_seq)",
    }
    pool_totals = union_all([valued, revalued, cash]).groupBy(
        "pool_id", F.expr("feed_date AS nav_date")
    )
    pool_totals = pool_totals.agg(
        *to_columns(*(f"{expr} AS {name}" for name, expr in agg_exprs.items()))
    )
    prior_expr = prior_business_day_value(
        "struct(nav_cad, liabilities_cad, cash)", "nav_date", "pool_id"
    )
    return (
        valuation.compute_nav(valued, cash_ledger, pools, days)
        .join(disable_broadcast(pool_totals), ["pool_id", "nav_date"], "left")
        .withColumns({name: F.expr(f"coalesce({name}, 0)") for name in agg_exprs})
        .selectExpr("*", f"{prior_expr} AS prior")
        .filter("prior IS NOT NULL")
        .selectExpr(
            "nav_date",
            "pool_id",
            "nav_cad - prior.nav_cad AS daily_pnl_cad",
            f"{_difference_in_cents('repriced', 'as_it_was')} AS price_effect_cad",
            f"{_difference_in_cents('reconverted', 'repriced')} AS fx_effect_cad",
            f"{_difference_in_cents('as_it_is', 'reconverted')} AS position_effect_cad",
            "flows AS net_flows_cad",
            "cash - prior.cash - flows AS other_cash_cad",
            "prior.liabilities_cad - liabilities_cad AS fee_effect_cad",
        )
    )


def find_frozen_prices(
    daily_prices: DataFrame,
    internal: DataFrame,
    securities_master: DataFrame,
    rates: fx.RateTable,
) -> DataFrame:
    """Return one row per run of consecutive rejected prices for a security, whether or not it is held.

    The daily gap is the positions' market value at the carried-forward price minus that at the rejected price.
    """
    scrubbed = scrub_prices(daily_prices).selectExpr(
        "*",
        "quote.day AS feed_date",
        "quote.day = max(quote.day) OVER (PARTITION BY security_id) AS is_latest",
    )
    rejected, rejected_count = checkpoint_with_count(
        scrubbed.filter("good.day <> quote.day")
    )
    affected_positions = lookup_join(
        internal,
        rejected,
        SECURITY_DAY_KEYS,
        "inner",
        table_bytes=rejected_count * NARROW_ROW_BYTES,
    )

    def market_value_at(quote_column: str) -> str:
        mean_args = f"{quote_column}.total", f"{quote_column}.count"
        return total_market_value(
            "quantity", mean_price(*mean_args), mean_residue(*mean_args), "rate"
        )

    gaps = (
        fx.with_security_rate(affected_positions, securities_master, rates)
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.expr(
                f"{_difference_in_cents(market_value_at('good'), market_value_at('quote'))} AS gap"
            )
        )
    )
    agg_exprs = to_columns(
        "min(feed_date) AS first_date",
        "max(feed_date) AS last_date",
        "CAST(count(*) AS INT) AS rejected_days",
        f"max({mean_as_double('good.total', 'good.count')}) AS good_price",
        "max(good.day) AS good_date",
        f"max_by({mean_as_double('quote.total', 'quote.count')}, feed_date) AS last_raw_price",
        "any(is_latest) AS still_frozen",
        "max_by(coalesce(gap, 0), feed_date) AS last_gap_cad",
        "max(abs(coalesce(gap, 0))) AS peak_gap_cad",
    )
    episodes = rejected.join(gaps, SECURITY_DAY_KEYS, "left").groupBy(
        "security_id", F.expr("good.day AS episode")
    )
    return episodes.agg(*agg_exprs).drop("episode")


def _difference_in_cents(value: str, base: str) -> str:
    """Return SQL for ``value - base`` rounded to cents. Narrowing both sums first preserves all 14 decimal places."""
    return round_to_cents(
        f"CAST({value} AS DECIMAL(37,14)) - CAST({base} AS DECIMAL(37,14))"
    )
