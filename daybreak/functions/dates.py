"""Business-day arithmetic. Business days are Monday to Friday; there is no holiday calendar."""

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, timedelta


def is_business_day(day: str) -> str:
    """Build a predicate that checks whether ``day`` falls on Monday to Friday."""
    return f"(weekday({day}) < 5)"


def prior_business_day(day: str) -> str:
    """Return the latest business day strictly before ``day``, whether or not it has data."""
    return (
        f"date_sub({day}, CASE weekday({day}) WHEN 0 THEN 3 WHEN 6 THEN 2 ELSE 1 END)"
    )


def add_business_days(day: str, count: int) -> str:
    """Add ``count`` business days to ``day``. A weekend date is treated as the preceding Friday."""
    if count < 1:
        raise ValueError("count must be at least 1")
    offset_from_monday = f"(least(weekday({day}), 4) + {count})"
    return f"date_add({day}, {offset_from_monday} + 2 * CAST({offset_from_monday} DIV 5 AS INT) - weekday({day}))"


def prior_business_day_value(value: str, day: str, key: str) -> str:
    """Return ``value`` for the same key on the prior business day, or null if there is no such row.

    A plain ``lag`` would pick an older row after a gap, or a weekend row. Requires at most one row
    per key and day, which also bounds the window size by the number of calendar days.
    """
    previous_row = (
        f"(last(IF({is_business_day(day)}, named_struct('day', {day}, 'value', {value}), NULL), true) "
        f"OVER (PARTITION BY {key} ORDER BY {day} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"
    )
    return f"IF({previous_row}.day = {prior_business_day(day)}, {previous_row}.value, NULL)"


def day_literal(day: date | None) -> str:
    """Build a SQL date literal, or a typed null for ``None``."""
    return "CAST(NULL AS DATE)" if day is None else f"DATE'{day.isoformat()}'"


def date_array_literal(days: Iterable[date]) -> str:
    """Build a sorted date array literal, encoded as one string so that it stays a single plan node."""
    dates_csv = ",".join(day.isoformat() for day in sorted(days))
    return (
        f"CAST(split('{dates_csv}', ',') AS ARRAY<DATE>)"
        if dates_csv
        else "CAST(array() AS ARRAY<DATE>)"
    )


def is_in_days(day: str, days: Iterable[date]) -> str:
    """Build a ``day IN (days)`` predicate that supports partition and row group pruning."""
    literals = ", ".join(map(day_literal, sorted(days)))
    return f"{day} IN ({literals})" if literals else "false"


def count_days_before(day: str, days: Iterable[date]) -> str:
    """Count the ``days`` before the non-null ``day``, using a precomputed lookup array instead of a search."""
    days = sorted(days)
    if not days:
        return "0"
    span = (days[-1] - days[0]).days + 1
    counts = ",".join(
        str(bisect_left(days, days[0] + timedelta(offset))) for offset in range(span)
    )
    offset = f"least(greatest(datediff({day}, {day_literal(days[0])}), 0), {span})"
    return f"get(CAST(split('{counts},{len(days)}', ',') AS ARRAY<INT>), {offset})"


def next_business_days_in(day: str, days: Iterable[date]) -> str:
    """Return an array of the dates in ``days`` whose prior business day is ``day``."""
    predicate = f"{prior_business_day('later')} = {day} AND {is_in_days('later', days)}"
    return f"filter(array(date_add({day}, 1), date_add({day}, 2), date_add({day}, 3)), later -> {predicate})"


def business_day_before(day: date) -> date:
    """Compute :func:`prior_business_day` for a Python date, to determine which dates a job must read."""
    return day - timedelta({0: 3, 6: 2}.get(day.weekday(), 1))
