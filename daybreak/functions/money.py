"""Exact money arithmetic.

Amounts stay decimal until they leave the library, so totals do not depend on task completion order
and half a cent always rounds away from zero. Spark silently reduces the scale once a result type
needs more than 38 digits; the casts here keep every step within that precision.

Values that are only summed or compared are represented as *ticks* (integer ten-thousandths), since
high-precision decimals are several times as expensive. A mean price such as 10/3 has no finite decimal
form, so it is represented as a four-decimal price plus a *residue*, which is null for nearly all rows.
"""

from daybreak import policy

MONEY_TYPE = "DECIMAL(26,2)"


def round_to_cents(amount: str) -> str:
    """Round ``amount`` to cents, with ties rounded away from zero."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def divide_rounded(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round once to ``scale`` decimal places, with ties rounded away from zero.

    Division itself rounds, so rounding its result could cause double rounding. Subtracting the remainder
    first makes the quotient terminate one decimal place beyond ``scale``.
    """
    step = f"({denominator}) * 0.{'0' * scale}1"
    return (
        f"round((({numerator}) - ({numerator}) % ({step})) / ({denominator}), {scale})"
    )


def to_ticks(amount: str) -> str:
    """Convert a four-decimal price or quantity to ticks."""
    return f"CAST({amount} * 10000 AS BIGINT)"


def from_ticks(ticks: str, decimal_type: str) -> str:
    """Convert ``ticks`` to a decimal of type ``decimal_type``."""
    return f"CAST(({ticks}) * 0.0001 AS {decimal_type})"


def mean_price(total: str, count: str) -> str:
    """Compute the mean of ``count`` prices that sum to ``total`` ticks, truncated to four decimal places."""
    return from_ticks(f"{total} DIV {count}", "DECIMAL(10,4)")


def mean_residue(total: str, count: str) -> str:
    """Compute the fraction truncated by :func:`mean_price`, or null if the mean is exact."""
    remainder = from_ticks(f"nullif({total} % {count}, 0)", "DECIMAL(38,28)")
    return f"CAST({remainder} / {count} AS DECIMAL(28,28))"


def mean_as_double(total: str, count: str) -> str:
    """Compute the unrounded mean as a double, for display."""
    return f"{total} / ({count} * 10000D)"


def base_currency_value(quantity: str, price: str, fx_rate: str) -> str:
    """Multiply a quantity by a four-decimal price and an exchange rate, preserving all 14 decimal places."""
    return f"({quantity} * CAST({price} * {fx_rate} AS DECIMAL(17,10)))"


def market_value(quantity: str, price: str, residue: str, fx_rate: str) -> str:
    """Compute :func:`base_currency_value` at a mean price, including its residue if it has one."""
    return _add_residue(
        base_currency_value(quantity, price, fx_rate),
        _residue_value(quantity, residue, fx_rate),
    )


def total_market_value(quantity: str, price: str, residue: str, fx_rate: str) -> str:
    """Sum :func:`market_value`. Residues are summed separately so that rounding errors do not accumulate."""
    return _add_residue(
        f"sum({base_currency_value(quantity, price, fx_rate)})",
        f"sum({_residue_value(quantity, residue, fx_rate)})",
    )


def daily_fee(fee_base: str, annual_bps: str) -> str:
    """Compute one day's management fee on ``fee_base``, rounded to cents. A null fee rate is treated as zero."""
    divisor = policy.BASIS_POINTS * policy.FEE_DAYS_PER_YEAR
    return round_to_cents(
        f"CAST({fee_base} * coalesce({annual_bps}, 0) AS DECIMAL(38,14)) / {divisor}"
    )


def units_value(units: str, unit_price: str) -> str:
    """Multiply four-decimal units by a six-decimal unit price and round to cents."""
    return round_to_cents(
        f"round(CAST({units} * 10000 AS DECIMAL(19,0)) * {unit_price}, -2) * 0.0001"
    )


def exceeds_move_limit(price: str, base_price: str) -> str:
    """Check whether the relative move from a positive ``base_price`` to ``price`` exceeds the policy limit."""
    numerator, denominator = policy.MAX_PRICE_MOVE.as_integer_ratio()
    return f"(abs({price} - {base_price}) * {denominator} > {base_price} * {numerator})"


def mean_exceeds_move_limit(
    total: str, count: str, base_total: str, base_count: str
) -> str:
    """Apply :func:`exceeds_move_limit` to two means, cross-multiplying to compare them exactly."""
    cross_multiplied = exceeds_move_limit(
        f"CAST({total} AS DECIMAL(19,0)) * {base_count}",
        f"CAST({base_total} AS DECIMAL(19,0)) * {count}",
    )
    return f"IF({count} = 1 AND {base_count} = 1, {exceeds_move_limit(total, base_total)}, {cross_multiplied})"


def _residue_value(quantity: str, residue: str, fx_rate: str) -> str:
    return f"IF({residue} IS NULL, NULL, {quantity} * {fx_rate} * {residue})"


def _add_residue(value: str, residue_value: str) -> str:
    return f"(CAST({value} AS DECIMAL(37,14)) + coalesce(CAST({residue_value} AS DECIMAL(37,14)), 0))"
