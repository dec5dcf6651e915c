"""Enrich breaks with security, trade, price and FX evidence as of the break date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from daybreak.functions.dates import prior_business_day_value, prior_business_day
from daybreak.functions.expressions import to_columns, text
from daybreak.functions.money import mean_exceeds_move_limit, to_ticks
from daybreak.operators import fx
from daybreak.operators.frames import union_all
from daybreak.operators.joins import lookup_join, short_hash_expr
from daybreak.operators.prices import SECURITY_DAY_KEYS, IS_STALE
from daybreak.operators.ranking import top_n_per_group
from daybreak.policy import BASE_CURRENCY, RECENT_TRADES

TRADE_DETAIL_COLUMNS = (
    "trade_id",
    "trade_date",
    "side",
    "quantity",
    "status",
    "settlement_date",
)
FLAG_COLUMNS = (
    "has_pending_trade",
    "price_missing",
    "price_stale",
    "price_outlier",
    "price_bad",
    "fx_missing",
)

_SECURITY_HASH = f"{short_hash_expr('security_id')} AS security_hash"


def with_evidence(
    breaks: DataFrame,
    trades: DataFrame,
    market_prices: DataFrame,
    rates: fx.RateTable,
    securities_master: DataFrame,
    trade_columns: Sequence[str] = TRADE_DETAIL_COLUMNS,
) -> DataFrame:
    """Add the security name, currency, ``recent_trades`` and the warning flags in ``FLAG_COLUMNS``.

    Evidence is computed once per security and date, regardless of how many breaks share it.
    ``trade_columns`` selects the fields to include for each recent trade.
    """
    evidence_df = _build_security_day_evidence(
        breaks, trades, market_prices, trade_columns
    )
    evidence_df = evidence_df.join(
        fx.build_security_lookup(securities_master, "name"), "security_id", "left"
    )
    quoted_df = rates.rows.filter("mentioned").selectExpr(
        "rate_date AS run_date", "currency", "true AS quoted"
    )
    enriched_df = fx.resolve_currency(
        lookup_join(breaks, evidence_df, ["run_date", "security_id"])
    )
    return lookup_join(
        enriched_df, quoted_df, ["run_date", "currency"], table_bytes=rates.size_bytes
    ).selectExpr(
        *breaks.columns,
        "IF(listed, name, security_id) AS security_name",
        "currency",
        "pending IS TRUE AS has_pending_trade",
        "stale IS NULL AS price_missing",
        "stale IS TRUE AS price_stale",
        "outlier IS TRUE AS price_outlier",
        "(stale OR outlier OR non_positive) IS TRUE AS price_bad",
        f"NOT currency <=> {text(BASE_CURRENCY)} AND quoted IS NULL AS fx_missing",
        "coalesce(recent_trades, array()) AS recent_trades",
    )


def get_latest_trades(
    trades: DataFrame, group_keys: Sequence[str] = ("security_id",)
) -> DataFrame:
    """Return the latest ``RECENT_TRADES`` reports per group, the only history needed for evidence on later dates."""
    return _rank_latest_trades(trades, group_keys).drop("place")


def _rank_latest_trades(trades: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    latest_first = [desc("feed_date"), desc("feed_seq")]
    return top_n_per_group(
        trades.filter("security_id IS NOT NULL"),
        group_keys,
        latest_first,
        RECENT_TRADES,
        "place",
    )


def _build_security_day_evidence(
    breaks: DataFrame,
    trades: DataFrame,
    market_prices: DataFrame,
    trade_columns: Sequence[str],
) -> DataFrame:
    """Compute price flags and recent trades for each security and date with a break.

    Each date is first limited to its latest ``RECENT_TRADES`` trades, which bounds the input to the
    per-security window. The most recent trades all fall within that many trading days. Prices are
    filtered to break dates and their prior business days before the window is applied.

    The ``pending`` flag is derived from the number of reports since the last pending trade, so Spark
    never builds or shuffles the trade arrays when the caller selects only the flags.
    """
    keys = ["security_hash", "security_id", "feed_date"]
    partition_by = "security_hash, security_id"
    dates_expr = f"stack(2, run_date, true, {prior_business_day('run_date')}, false) AS (feed_date, has_break)"
    quotes_df = market_prices.selectExpr(
        *SECURITY_DAY_KEYS,
        f"{to_ticks('price')} AS price",
        f"({IS_STALE}) IS TRUE AS stale",
    )
    valid_price_filter = "FILTER (WHERE price > 0)"
    daily_prices_df = (
        union_all([breaks.selectExpr("security_id", dates_expr), quotes_df])
        .filter("security_id IS NOT NULL")
        .selectExpr("*", _SECURITY_HASH)
        .groupBy(*keys)
        .agg(
            *to_columns(
                "any(has_break) AS has_break",
                "any(stale) AS stale",
                "any(price <= 0) AS non_positive",
                f"min(price) {valid_price_filter} AS low",
                f"max(price) {valid_price_filter} AS high",
                f"struct(sum(price) {valid_price_filter} AS total, count(price) {valid_price_filter} AS count) AS mean",
            )
        )
        .filter("has_break IS NOT NULL")
    )
    trade_struct = f"struct(feed_seq, struct({', '.join(trade_columns)}) AS trade)"
    sorted_trades = expr(
        f"sort_array(collect_list({trade_struct}), false).trade AS trades"
    )
    counts = to_columns(
        "count(*) AS reports",
        "min(place - 1) FILTER (WHERE status = 'PENDING') AS after_pending",
    )
    daily_trades_df = (
        _rank_latest_trades(trades.selectExpr("*", _SECURITY_HASH), keys)
        .groupBy(*keys)
        .agg(sorted_trades, *counts)
    )
    daily_df = daily_prices_df.join(daily_trades_df, keys, "full").withColumnRenamed(
        "feed_date", "run_date"
    )
    lagged_trades = ", ".join(
        f"lag(trades, {n}) IGNORE NULLS OVER (PARTITION BY {partition_by} ORDER BY run_date)"
        for n in range(1, RECENT_TRADES + 1)
    )
    is_outlier = " OR ".join(
        mean_exceeds_move_limit(price, "1", "base.total", "base.count")
        for price in ("low", "high")
    )
    running_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY run_date ROWS UNBOUNDED PRECEDING)"
    )
    evidence_exprs = (
        "stale",
        "non_positive",
        f"{is_outlier} AS outlier",
        "pending",
        "recent_trades",
    )
    return (
        daily_df.selectExpr(
            "*",
            f"sum(reports) {running_window} AS seen",
            f"{prior_business_day_value('mean', 'run_date', partition_by)} AS base",
            f"slice(flatten(array_compact(array(trades, {lagged_trades}))), 1, {RECENT_TRADES}) AS recent_trades",
        )
        .filter("has_break OR after_pending IS NOT NULL")
        .selectExpr(
            "*",
            f"seen - max(seen - after_pending) {running_window} < {RECENT_TRADES} AS pending",
        )
        .filter("has_break")
        .selectExpr("security_id", "run_date", *evidence_exprs)
    )
