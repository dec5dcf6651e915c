"""Position and pool valuation."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.functions.dates import (
    next_business_days_in,
    is_in_days,
    prior_business_day_value,
    prior_business_day,
)
from daybreak.functions.expressions import to_columns, text
from daybreak.functions.money import (
    MONEY_TYPE,
    round_to_cents,
    daily_fee,
    divide_rounded,
    market_value,
    mean_price,
    mean_residue,
    total_market_value,
)
from daybreak.functions.series import entry_type, pad_series, scan_series
from daybreak.operators import fx
from daybreak.operators.frames import union_all
from daybreak.operators.joins import (
    NARROW_ROW_BYTES,
    gather,
    lookup_join,
    disable_broadcast,
)
from daybreak.operators.prices import (
    SECURITY_DAY_KEYS,
    build_quote_series,
    scrub_series,
)
from daybreak.policy import BASE_CURRENCY, DEFAULT_RATE
from daybreak.sources.schemas import RATE_TYPE
from daybreak.sources.scratch import checkpoint_with_metrics

POSITIONS_VALUE = total_market_value("quantity", "price", "residue", "rate")

# The independent valuation does not forward-fill prices or rates, and excludes unlisted securities.
_SAME_DAY_VALUE = total_market_value(
    "IF(listed, quantity, NULL)",
    "coalesce(raw_price, cost_basis_local)",
    "raw_residue",
    f"""CAST(CASE WHEN currency = {text(BASE_CURRENCY)} THEN 1
                  WHEN basis = 'SAME_DAY' THEN rate
                  ELSE {DEFAULT_RATE} END AS {RATE_TYPE})""",
)

_POOL_DAY_FIELDS = {"gross": MONEY_TYPE, "stored_base": MONEY_TYPE}


class Marks(NamedTuple):
    """Scrubbed prices, raw prices and listing data for ``count`` (security, day) pairs."""

    rows: DataFrame
    count: int


class Quotes(NamedTuple):
    """Price ``series`` and listing data per security; ``count`` is the number of held (security, day) pairs."""

    series: DataFrame
    count: int


def collect_quotes(
    positions: DataFrame, daily_prices: DataFrame, securities_master: DataFrame
) -> Quotes:
    """Build and checkpoint the price series as one row per security, which is cheaper than one row per day."""
    listings_agg = expr("collect_list(struct(currency, listed)) AS listings")
    listings = (
        fx.build_security_lookup(securities_master)
        .groupBy("security_id")
        .agg(listings_agg)
    )
    series = build_quote_series(daily_prices, positions).join(
        disable_broadcast(listings), "security_id", "left"
    )
    return Quotes(*checkpoint_with_metrics(series, "coalesce(sum(wanted_days), 0)"))


def compute_marks(quotes: Quotes) -> Marks:
    """Compute marks for the held (security, day) pairs only."""
    marks = scrub_series(quotes.series, "listings").selectExpr(
        "quote.day AS feed_date",
        "security_id",
        "good.day AS good_date",
        "good.total AS good_total",
        "good.count AS good_count",
        "quote.total AS raw_total",
        "quote.count AS raw_count",
        "inline_outer(listings)",
    )
    return Marks(marks, quotes.count)


def value_positions(
    positions: DataFrame, marks: Marks, rates: fx.RateTable
) -> DataFrame:
    """Add each position's scrubbed ``price`` (falling back to book cost) and FX ``rate``.

    A single join adds prices and currency, and needs no shuffle if the marks are small enough to broadcast.
    """
    joined = lookup_join(
        positions,
        marks.rows,
        SECURITY_DAY_KEYS,
        table_bytes=marks.count * NARROW_ROW_BYTES,
    )
    priced_positions = fx.resolve_currency(joined).selectExpr(
        "*",
        f"{mean_price('good_total', 'good_count')} AS good_price",
        f"{mean_residue('good_total', 'good_count')} AS residue",
        f"{mean_price('raw_total', 'raw_count')} AS raw_price",
        f"{mean_residue('raw_total', 'raw_count')} AS raw_residue",
    )
    return fx.with_rate(priced_positions, rates).selectExpr(
        "*",
        "coalesce(good_price, cost_basis_local) AS price",
        """CASE WHEN good_date IS NULL THEN 'COST'
                WHEN good_date = feed_date THEN 'MARKET'
                ELSE 'CARRIED' END AS price_basis""",
    )


def compute_position_values(valued_positions: DataFrame) -> DataFrame:
    """Compute the unrounded market value of each position."""
    return valued_positions.selectExpr(
        "feed_seq",
        "feed_date",
        "pool_id",
        "security_id",
        "quantity",
        "IF(residue IS NULL, CAST(price AS DOUBLE), CAST(price + residue AS DOUBLE)) AS price",
        "price_basis",
        "rate",
        f"{market_value('quantity', 'price', 'residue', 'rate')} AS market_value_cad",
    )


def compute_nav(
    valued_positions: DataFrame,
    cash_ledger: DataFrame,
    pools: DataFrame,
    days: Sequence[date],
    stored_nav: DataFrame | None = None,
) -> DataFrame:
    """Compute the gross value, fee accrual and NAV of every pool on each of ``days``.

    The fee accrues on the prior business day's NAV, falling back to the same day's gross value, so each
    pool's NAVs are computed sequentially. ``stored_nav`` supplies prior NAVs for dates outside ``days``.
    """
    input_dfs = [
        valued_positions.select(
            "feed_date", "pool_id", "quantity", "price", "residue", "rate"
        ),
        cash_ledger.filter(is_in_days("feed_date", days)).select(
            "feed_date", "pool_id", "closing_cash", "feed_seq"
        ),
    ]
    stored_base = f"CAST(NULL AS {MONEY_TYPE})"
    if stored_nav is not None:
        accrual_days = next_business_days_in("nav_date", days)
        input_dfs.append(
            stored_nav.selectExpr(
                f"explode({accrual_days}) AS feed_date", "pool_id", "nav_cad"
            )
        )
        stored_base = "max(nav_cad)"
    gross_value = round_to_cents(
        f"coalesce({POSITIONS_VALUE}, 0) + coalesce(max_by(closing_cash, feed_seq), 0)"
    )
    pool_days = (
        union_all(input_dfs)
        .groupBy("pool_id", "feed_date")
        .agg(*to_columns(f"{gross_value} AS gross", f"{stored_base} AS stored_base"))
        .repartition("pool_id")
    )
    series = gather(
        pool_days,
        "pool_id",
        expr("collect_list(struct(feed_date AS day, gross, stored_base)) AS days"),
    )
    return (
        pools.join(disable_broadcast(series), "pool_id", "left")
        .selectExpr(
            "pool_id",
            "mgmt_fee_bps",
            f"{pad_series('days', _POOL_DAY_FIELDS, days)} AS days",
        )
        .selectExpr(
            "pool_id",
            f"inline(arrays_zip(days, {_nav_series_expr('days')})) AS (entry, nav_cad)",
        )
        .selectExpr(
            "entry.day AS nav_date",
            "pool_id",
            "coalesce(entry.gross, 0) AS gross_asset_value_cad",
            f"{round_to_cents('coalesce(entry.gross, 0) - nav_cad')} AS liabilities_cad",
            "nav_cad",
        )
    )


def with_unit_prices(nav: DataFrame, client_allocations: DataFrame) -> DataFrame:
    """Add each pool's units outstanding and its NAV per unit; a pool without units is priced at 0."""
    units = client_allocations.groupBy("pool_id").agg(expr("sum(units_held) AS units"))
    return nav.join(units, "pool_id", "left").selectExpr(
        *nav.columns,
        "coalesce(units, 0) AS units_outstanding",
        f"CAST(IF(units <> 0, {divide_rounded('nav_cad', 'units', 6)}, 0) AS DECIMAL(34,6)) AS unit_price",
    )


def with_daily_pnl(nav: DataFrame) -> DataFrame:
    """Add the prior business day's NAV and the daily P&L, which is 0 if the prior NAV is missing."""
    prior_nav = prior_business_day_value("nav_cad", "nav_date", "pool_id")
    return nav.selectExpr("*", f"{prior_nav} AS prior_nav_cad").selectExpr(
        "*", "coalesce(nav_cad - prior_nav_cad, 0) AS daily_pnl_cad"
    )


def compute_pnl(nav: DataFrame, cash_ledger: DataFrame) -> DataFrame:
    """Compute each pool's daily change in NAV, both in total and net of client flows."""
    net_flows = cash_ledger.groupBy(expr("feed_date AS nav_date"), "pool_id").agg(
        expr(
            "max_by(coalesce(subscriptions, 0) - coalesce(redemptions, 0), feed_seq) AS flows"
        )
    )
    return (
        with_daily_pnl(nav)
        .join(net_flows, ["nav_date", "pool_id"], "left")
        .selectExpr(
            "nav_date",
            "pool_id",
            "nav_cad",
            "prior_nav_cad",
            "daily_pnl_cad",
            "coalesce(flows, 0) AS net_flows_cad",
            "IF(prior_nav_cad IS NULL, 0, daily_pnl_cad - coalesce(flows, 0)) AS pnl_net_of_flows_cad",
        )
    )


def compute_unit_price_trend(nav: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the ratio of each pool's unit price to the prior business day's, to highlight abrupt jumps."""
    return (
        nav.selectExpr(
            "*",
            f"{prior_business_day_value('unit_price', 'nav_date', 'pool_id')} AS prior_unit_price",
        )
        .join(pools.select("pool_id", "pool_name"), "pool_id", "left")
        .selectExpr(
            "nav_date",
            "pool_id",
            "pool_name",
            "unit_price",
            "prior_unit_price",
            "try_divide(CAST(unit_price AS DOUBLE), CAST(prior_unit_price AS DOUBLE)) AS price_ratio",
        )
    )


def compute_same_day_values(
    internal_positions: DataFrame,
    daily_prices: DataFrame,
    securities_master: DataFrame,
    rates: fx.RateTable,
) -> DataFrame:
    """Value each pool's listed positions at same-day raw prices, as an independent check on the NAV."""
    raw_prices = daily_prices.selectExpr(
        "feed_date",
        "security_id",
        f"{mean_price('price_total', 'valid_rows')} AS raw_price",
        f"{mean_residue('price_total', 'valid_rows')} AS raw_residue",
    )
    return (
        fx.with_security_rate(
            lookup_join(internal_positions, raw_prices, SECURITY_DAY_KEYS),
            securities_master,
            rates,
        )
        .filter("listed")
        .groupBy("feed_date", "pool_id")
        .agg(expr(f"{round_to_cents(_SAME_DAY_VALUE)} AS positions_value_cad"))
    )


def compare_valuations(valued_positions: DataFrame) -> DataFrame:
    """Compare the scrubbed and same-day valuations, and report the value based on forward-filled prices or cost."""
    fallback_value = total_market_value(
        "IF(price_basis <> 'MARKET', quantity, NULL)", "price", "residue", "rate"
    )
    return (
        valued_positions.filter("pool_id IS NOT NULL")
        .groupBy("feed_date", "pool_id")
        .agg(
            *to_columns(
                "count(*) AS positions",
                "count_if(price_basis = 'CARRIED') AS carried_positions",
                "count_if(price_basis = 'COST') AS cost_positions",
                f"coalesce({POSITIONS_VALUE}, 0) AS scrubbed_value_cad",
                f"coalesce({fallback_value}, 0) AS fallback_value_cad",
                f"coalesce({_SAME_DAY_VALUE}, 0) AS same_day_value_cad",
            )
        )
    )


def _nav_series_expr(series: str) -> str:
    """Build a SQL expression for the NAV of each entry in a pool's ``series``."""

    def accrue_fee(entry: str, previous: str) -> str:
        prior_day = prior_business_day(f"{entry}.day")
        # A weekend entry carries forward the NAV that its fee accrued on, which is also Monday's fee base.
        prior_nav = f"""CASE {prior_day} WHEN {previous}.day THEN {previous}.nav
                                         WHEN {previous}.prior_day THEN {previous}.base END"""
        gross_value = f"coalesce({entry}.gross, 0)"
        nav = round_to_cents(
            f"{gross_value} - "
            + daily_fee(
                f"coalesce({prior_nav}, {entry}.stored_base, {gross_value})",
                "mgmt_fee_bps",
            )
        )
        return f"named_struct('day', {entry}.day, 'nav', {nav}, 'prior_day', {prior_day}, 'base', {prior_nav})"

    return (
        scan_series(
            series,
            entry_type({"nav": MONEY_TYPE, "prior_day": "DATE", "base": MONEY_TYPE}),
            accrue_fee,
        )
        + ".nav"
    )
