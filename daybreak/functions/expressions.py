"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for APIs that do not accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of SQL string literals."""
    return ", ".join(map(text, values))


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression from a mapping of conditions to results, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def translate(
    value: str, labels: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that maps ``value`` to its label in ``labels``."""
    branches = {f"{value} = {text(key)}": text(label) for key, label in labels.items()}
    return case_when(branches, "NULL" if otherwise is None else text(otherwise))


def pushdown_barrier(expression: str) -> str:
    """Wrap ``expression`` to block predicate pushdown, so that downstream filters reuse its result.

    The optimizer inlines a projected expression into every predicate that references it, which
    multiplies the cost of parsing. It does not inline through a generator.
    """
    return f"explode(array({expression}))"
