"""Cash ledger reconciliation and roll-forward."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak import policy
from daybreak.functions.dates import date_array_literal, prior_business_day
from daybreak.functions.expressions import to_columns, text
from daybreak.functions.money import round_to_cents, base_currency_value, daily_fee
from daybreak.operators.frames import union_all
from daybreak.operators.fx import RateTable, with_security_rate
from daybreak.operators.joins import lookup_join
from daybreak.operators.valuation import POSITIONS_VALUE

POOL_DAY_KEYS = ["feed_date", "pool_id"]

# The three checks applied to each ledger row, mapped to their pass conditions.
RECONCILIATION_CHECKS = {
    "IDENTITY": f"abs(identity_diff) < {policy.CASH_IDENTITY_LIMIT}",
    "SETTLEMENT": f"abs(settlement_diff) < {policy.CASH_SETTLEMENT_LIMIT}",
    "CONTINUITY": f"abs(continuity_diff) < {policy.CASH_CONTINUITY_LIMIT}",
}

_PROCEEDS_EXPR = base_currency_value(
    "IF(side = 'SELL', quantity, -quantity)", "price", "rate"
)
_EXACT_SUM_TYPE = "DECIMAL(37,14)"


def trade_proceeds(
    trades: DataFrame, securities_master: DataFrame, rates: RateTable
) -> DataFrame:
    """Compute each settled trade's proceeds in the base currency. Proceeds are negative except for sales."""
    settled = trades.filter("status = 'SETTLED' AND pool_id IS NOT NULL")
    return with_security_rate(settled, securities_master, rates).selectExpr(
        *POOL_DAY_KEYS, f"{_PROCEEDS_EXPR} AS proceeds"
    )


def reconcile_cash(cash_ledger: DataFrame, proceeds: DataFrame) -> DataFrame:
    """Check that each ledger row balances, matches the day's trades and opens at the prior day's closing balance.

    A difference that cannot be computed because an input is missing counts as a break.
    """
    return _compute_differences(cash_ledger, proceeds).selectExpr(
        "feed_seq",
        "feed_date AS run_date",
        "pool_id",
        "closing_cash",
        "CAST(identity_diff AS DECIMAL(22,2)) AS identity_diff",
        "CAST(settlement_diff AS DECIMAL(32,4)) AS settlement_diff",
        "CAST(continuity_diff AS DECIMAL(22,2)) AS continuity_diff",
        f"IF({' AND '.join(RECONCILIATION_CHECKS.values())}, 'OK', 'BREAK') AS status",
    )


def find_cash_breaks(cash_ledger: DataFrame, proceeds: DataFrame) -> DataFrame:
    """Return the ledger rows that :func:`reconcile_cash` flags as breaks, listing failed checks in ``failed_tests``."""
    failure_exprs = ", ".join(
        f"IF({condition}, NULL, '{name}')"
        for name, condition in RECONCILIATION_CHECKS.items()
    )
    failed_tests_expr = f"array_compact(array({failure_exprs})) AS failed_tests"
    breaks = _compute_differences(cash_ledger, proceeds).filter(
        f"({' AND '.join(RECONCILIATION_CHECKS.values())}) IS NOT TRUE"
    )
    return breaks.selectExpr(
        "feed_seq",
        *POOL_DAY_KEYS,
        failed_tests_expr,
        "trade_settlement",
        "settlement_diff",
    )


def get_trades_for_breaks(
    breaks: DataFrame, trades: DataFrame, securities_master: DataFrame, rates: RateTable
) -> DataFrame:
    """Return all trade reports for the pools and days from :func:`find_cash_breaks`, with currency and FX rate.

    A settled report has ``proceeds``, and is flagged ``repeated`` if it duplicates the trade id of an earlier
    settled report for the same pool and day.
    """
    related_trades = lookup_join(
        trades, breaks.select(*POOL_DAY_KEYS).distinct(), POOL_DAY_KEYS, "left_semi"
    )
    trade_keys = [*POOL_DAY_KEYS, "trade_id"]
    first_reports = (
        related_trades.filter("status = 'SETTLED'")
        .groupBy(*trade_keys)
        .agg(expr("min(feed_seq) AS first_seq"))
    )
    return with_security_rate(
        lookup_join(related_trades, first_reports, trade_keys), securities_master, rates
    ).selectExpr(
        *trades.columns,
        "currency",
        "rate",
        "basis AS rate_basis",
        f"IF(status = 'SETTLED', {_PROCEEDS_EXPR}, NULL) AS proceeds",
        "(status = 'SETTLED' AND feed_seq > first_seq) IS TRUE AS repeated",
    )


def build_break_evidence(breaks: DataFrame, related_trades: DataFrame) -> DataFrame:
    """Enrich each break from :func:`find_cash_breaks` with trade diagnostics from :func:`get_trades_for_breaks`.

    ``diff_without_repeats`` shows whether duplicate trade reports explain the settlement difference.
    """
    uses_fallback_rate = (
        f"NOT currency <=> {text(policy.BASE_CURRENCY)} AND rate_basis <> 'SAME_DAY'"
    )
    count_conditions = {
        "settled_trades": "settled",
        "other_trades": "NOT settled",
        "incomplete_trades": "settled AND proceeds IS NULL",
        "fallback_rate_trades": f"settled AND {uses_fallback_rate}",
        "repeated_trades": "repeated",
    }
    summaries = (
        related_trades.selectExpr("*", "status <=> 'SETTLED' AS settled")
        .groupBy(*POOL_DAY_KEYS)
        .agg(
            *to_columns(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            ),
            expr("any(settled AND NOT repeated AND proceeds IS NULL) AS unknown"),
            expr(
                f"CAST(sum(proceeds) FILTER (WHERE NOT repeated) AS {_EXACT_SUM_TYPE}) AS expected"
            ),
        )
    )
    return lookup_join(breaks, summaries, POOL_DAY_KEYS).selectExpr(
        "feed_seq",
        "feed_date AS run_date",
        "pool_id",
        "failed_tests",
        "CAST(settlement_diff AS DECIMAL(32,4)) AS settlement_diff",
        *(f"coalesce({name}, 0) AS {name}" for name in count_conditions),
        "CAST(trade_settlement - IF(unknown, NULL, coalesce(expected, 0)) AS DECIMAL(32,4)) AS diff_without_repeats",
    )


def roll_cash_forward(
    valued_positions: DataFrame,
    proceeds: DataFrame,
    cash_ledger: DataFrame,
    pools: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Rebuild the ledger from an opening cash buffer by applying settled trades, client flows and fees."""
    inputs = [
        pools.selectExpr(
            "pool_id",
            "mgmt_fee_bps",
            "true AS wanted",
            f"explode({date_array_literal(days)}) AS feed_date",
        ),
        valued_positions.select(
            "pool_id", "feed_date", "quantity", "price", "residue", "rate"
        ),
        proceeds,
        cash_ledger.select(
            "pool_id", "feed_date", "feed_seq", "subscriptions", "redemptions"
        ),
    ]
    movements = (
        union_all(inputs)
        .groupBy("pool_id", "feed_date")
        .agg(
            *to_columns(
                "any(wanted) AS wanted",
                "max(mgmt_fee_bps) AS mgmt_fee_bps",
                f"coalesce({POSITIONS_VALUE}, 0) AS gross",
                "coalesce(max_by(subscriptions, feed_seq), 0) AS subscriptions",
                "coalesce(max_by(redemptions, feed_seq), 0) AS redemptions",
                f"{round_to_cents('coalesce(sum(proceeds), 0)')} AS trade_settlement",
            )
        )
        .filter("wanted")
        .selectExpr(
            "*",
            f"{daily_fee('gross', 'mgmt_fee_bps')} AS fees",
            f"{round_to_cents(f'gross * {policy.OPENING_CASH_SHARE}')} AS buffer",
        )
        .selectExpr(
            "*", "subscriptions - redemptions + trade_settlement - fees AS movement"
        )
    )
    running_window = (
        "OVER (PARTITION BY pool_id ORDER BY feed_date ROWS UNBOUNDED PRECEDING)"
    )
    return movements.selectExpr(
        "*",
        f"first(buffer) {running_window} + sum(movement) {running_window} AS closing_cash",
    ).selectExpr(
        "feed_date AS cash_date",
        "pool_id",
        "closing_cash - movement AS opening_cash",
        "subscriptions",
        "redemptions",
        "trade_settlement",
        "fees",
        "closing_cash",
    )


def _compute_differences(cash_ledger: DataFrame, proceeds: DataFrame) -> DataFrame:
    """Add the unrounded difference for each of the ``RECONCILIATION_CHECKS`` to every ledger row."""
    expected_settlements = proceeds.groupBy(*POOL_DAY_KEYS).agg(
        *to_columns(
            "true AS traded",
            f"IF(count(proceeds) = count(*), CAST(sum(proceeds) AS {_EXACT_SUM_TYPE}), NULL) AS expected",
        )
    )
    prior_balances = cash_ledger.groupBy(
        expr("feed_date AS prior_date"), "pool_id"
    ).agg(
        *to_columns(
            "true AS continues", "max_by(closing_cash, feed_seq) AS prior_closing"
        )
    )
    ledger = cash_ledger.selectExpr(
        "*", f"{prior_business_day('feed_date')} AS prior_date"
    )
    return lookup_join(
        lookup_join(ledger, expected_settlements, POOL_DAY_KEYS),
        prior_balances,
        ["prior_date", "pool_id"],
    ).selectExpr(
        "*",
        "opening_cash + subscriptions - redemptions + trade_settlement - fees - closing_cash AS identity_diff",
        "trade_settlement - IF(traded, expected, 0) AS settlement_diff",
        "IF(continues, opening_cash - prior_closing, 0) AS continuity_diff",
    )
