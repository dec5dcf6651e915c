"""Registers a store's tables under fixed names in the Spark catalog so they can be queried with SQL.

Each table is a temporary view over the directories listed in the manifest, so no server or metastore is needed,
overwritten rows are never visible, and date filters prune partitions. Queries have snapshot isolation: each reads
all its tables from a single manifest, regardless of its duration or any concurrent writes.
"""

import re
import threading
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybreak.errors import RefusedError
from daybreak.plans import tables
from daybreak.sources.store import StoreReader, Writers

TABLES_BY_NAME = tables.BI_MODEL | {
    "fact_price": tables.INPUTS["market_prices"],
    "fact_fx": tables.INPUTS["fx_rates"],
    "fact_position_internal": tables.INPUTS["internal_positions"],
    "fact_position_custodian": tables.INPUTS["custodian_positions"],
    "fact_cash": tables.INPUTS["cash_ledger"],
    "client_allocation": tables.INPUTS["client_allocations"],
    "break_resolution": tables.RESOLUTIONS,
    "load_receipt": tables.LOAD_RECEIPTS,
}

# A semicolon terminates a query unless it is inside a comment, string literal or quoted identifier.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUERY_PATTERN = re.compile(
    rf"""(?:{_COMMENT_PATTERN}|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[^;])+""",
    re.DOTALL,
)
_EMPTY_QUERY_PATTERN = re.compile(rf"(?:{_COMMENT_PATTERN}|\s)*+", re.DOTALL)

_lock = threading.RLock()
# The catalog that currently owns each session's temporary views.
_active_catalogs: dict[SparkSession, "Catalog"] = {}


class Catalog:
    """Read-only catalog that exposes the store at ``store_dir`` as the temporary views in ``TABLES_BY_NAME``.

    The views are available to plain ``spark.sql`` and refresh whenever this application publishes. :meth:`sql` also
    picks up writes from other applications. A table that has not been written yet is empty but has its schema.
    If a session has catalogs for several stores, ``spark.sql`` sees the most recently used one.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._store = StoreReader(spark, store_dir)
        if not self._store.exists():
            raise RefusedError(f"there is no store at {self._store.root}")
        self._writers = Writers.of(self._store.root)
        self._stamps: dict[str, dict] = {}
        self._show()

    def sql(
        self, query: str, parameters: Mapping[str, Any] | Sequence[Any] | None = None
    ) -> DataFrame:
        """Run a query against the latest snapshot, binding ``parameters`` to its ``:name`` or ``?`` markers."""
        args = (
            dict(parameters)
            if isinstance(parameters, Mapping)
            else list(parameters or ())
        )
        with _lock:
            self._show()
            return self._store.spark.sql(query, args or None)

    def script(
        self, queries: str, parameters: Mapping[str, Any] | None = None
    ) -> list[DataFrame]:
        """Run semicolon-separated queries against the same snapshot and return one DataFrame per query."""
        statements = [
            query
            for query in _QUERY_PATTERN.findall(queries)
            if not _EMPTY_QUERY_PATTERN.fullmatch(query)
        ]
        with _lock:
            self._show()
            return [
                self._store.spark.sql(query, dict(parameters or {}))
                for query in statements
            ]

    def has_table(self, name: str) -> bool:
        """Return whether ``name`` is a table in the catalog (case-insensitive)."""
        return name.lower() in TABLES_BY_NAME

    def _show(self) -> None:
        """Make this the session's active catalog, replacing any other, and refresh its views."""
        with _lock:
            if (previous := _active_catalogs.get(self._store.spark)) is not self:
                if previous:
                    previous._writers.listeners.remove(previous._refresh)
                _active_catalogs[self._store.spark] = self
                self._writers.listeners.append(self._refresh)
                self._stamps.clear()
            self._refresh()

    def _refresh(self) -> None:
        """Recreate the views for tables that have changed."""
        with _lock:
            if _active_catalogs[self._store.spark] is not self:
                return
            self._store.catch_up()
            for name, table in TABLES_BY_NAME.items():
                if (version := self._store.stamp(table)) != self._stamps.get(name):
                    tables.read_or_empty(self._store, table).createOrReplaceTempView(
                        name
                    )
                    self._stamps[name] = version
