"""Reference SQL that defines each job's expected output independently of the Spark code.

Each ``.sql`` file in the package is a single DuckDB query over the input tables. A ``-- uses: a, b``
line declares the other files it depends on, which it reads as views. For exact arithmetic, amounts
are computed in integer ticks (1/10,000 for prices and quantities, 1/1,000,000 for rates).

``NAME_on_loaded_feeds`` runs the query NAME against the loaded deliveries, substituting ``loaded_FEED`` for
each feed. ``NAME_on_loaded_tables`` also substitutes the delivered master tables.

Files ending in ``.spark.sql`` are not reference queries: Spark runs them against a store's tables.
"""

import re
from functools import cache
from pathlib import Path

from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_SCHEMAS

_LOADED_TABLES = {"feeds": [*FEED_SCHEMAS], "tables": [*FEED_SCHEMAS, *MASTER_SCHEMAS]}


def build_statement(name: str) -> str:
    """Build a self-contained statement for the query ``name``, including its dependencies."""
    return inline_views(f"-- uses: {name}\nSELECT * FROM {name}")


def inline_views(query: str) -> str:
    """Return ``query`` with its transitive ``-- uses:`` dependencies inlined as CTEs."""
    view_names = dict.fromkeys(
        view
        for dependency in _parse_dependencies(query)
        for view in _resolve_dependencies(dependency)
    )
    ctes = ",\n".join(f"{view} AS (\n{_load_sql(view)})" for view in view_names)
    return f"WITH {ctes}\nFROM (\n{query}\n)"


def _resolve_dependencies(name: str) -> list[str]:
    return [
        view
        for dependency in _parse_dependencies(_load_sql(name))
        for view in _resolve_dependencies(dependency)
    ] + [name]


def _parse_dependencies(query: str) -> list[str]:
    header = re.match(r"(--.*\n)*", query)[0]
    return re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.+)$", header, re.MULTILINE))
    )


@cache
def _load_sql(name: str) -> str:
    base_name, _, table_group = name.partition("_on_loaded_")
    if not table_group:
        return _files()[name].read_text(encoding="utf-8")
    dependencies = ", ".join(f"loaded_{table}" for table in _LOADED_TABLES[table_group])
    override_ctes = ", ".join(
        f"{table} AS (FROM loaded_{table})" for table in _LOADED_TABLES[table_group]
    )
    return f"-- uses: {dependencies}\nWITH {override_ctes} FROM ({build_statement(base_name)})"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
