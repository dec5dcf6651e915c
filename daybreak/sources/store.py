"""File-based table store with atomic multi-table commits.

Plain file tables have two limitations for a daily run: an overwrite covers only one table, and
overwriting a date partition with no rows leaves the old rows in place. Each write therefore goes to a
new directory, ``TABLE/write=ID/DAY_COLUMN=DATE/``, and becomes visible only when a versioned manifest
referencing it is committed. A job that fails before committing changes nothing, a job can read the table
it overwrites, and data is never deleted. Only one application may write to a store at a time.

External tools do not read manifests, so tables exposed to them keep their data in ``TABLE/current``.
The data is moved there after the manifest is committed; see :mod:`~daybreak.sources.handover`.
"""

import copy
import json
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import date
from functools import cache, partial, reduce
from typing import Any, NamedTuple
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from daybreak.errors import RefusedError
from daybreak.functions.dates import is_in_days
from daybreak.functions.expressions import to_columns, text
from daybreak.session import run_in_parallel
from daybreak.sources.buckets import BucketSpec
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.handover import CURRENT_DIR, swap_folders
from daybreak.sources.scratch import create_scratch_dir

# CSV dialect for spreadsheets and BI tools: double embedded quotes, preserve surrounding whitespace and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}
# With a nullValue sentinel that never occurs in data, an empty field is null if unquoted and an empty string if quoted.
READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": "\ufdd0",
    },
}

_UNPARTITIONED_KEY = "all"
_ADOPTED = "adopted"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``day_column`` is set, the table is partitioned and can be overwritten by that date.

    With ``fixed_path``, the ``current`` directory holds exactly the table's current rows. Directories are swapped
    in and out, so a DataFrame read from such a table is valid only until the table's next change.
    Files are sorted by ``order`` to enable data skipping for filters on those columns.
    """

    name: str
    day_column: str | None = None
    format: str = "parquet"
    fixed_path: bool = False
    order: tuple[str, ...] = ()

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] | None = None,
        rebalance: bool = True,
    ) -> "Change":
        """Return a change that overwrites the table or, given ``days``, those partitions and any present in ``rows``.

        A partition in ``days`` with no new rows is emptied. If each Spark partition already holds only
        one or two dates, disable ``rebalance`` to avoid an extra shuffle.
        """
        return Change(self, rows, frozenset(days or ()), rebalance, whole=days is None)

    def rebuild(
        self, rows: DataFrame, days: Iterable[date], rebalance: bool = True
    ) -> "Change":
        """Return a change that overwrites ``days`` like :meth:`replace` and drops all other existing partitions."""
        return Change(self, rows, frozenset(days), rebalance, whole=True)

    def append(self, rows: DataFrame) -> "Change":
        """Return a change that appends ``rows`` to the table."""
        return Change(self, rows, appends=True)

    def withdraw(self, days: Iterable[date]) -> "Change":
        """Return a change that drops the partitions for ``days``, as if they had never been written."""
        return Change(self, None, frozenset(days))


class WriteResult(NamedTuple):
    """A newly written table directory and its bucket spec, if balanced enough for bucketed reads."""

    folder: str
    buckets: BucketSpec | None = None


@dataclass(frozen=True)
class Change:
    """A pending table change for :meth:`Store.publish`, created by :class:`Table` or :meth:`Store.write_together`."""

    table: Table
    rows: DataFrame | None
    days: frozenset[date] = frozenset()
    rebalance: bool = True
    appends: bool = False
    whole: bool = False
    written: Mapping[str, WriteResult] | None = None


class StoreReader:
    """Read-only snapshot of the tables under ``root`` at one manifest version, safe to use from any application."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(root))
        self.root = self._files.qualified(str(root))
        file_names = self._files.names(f"{self.root}/_manifests")
        self._version = max(
            (int(name[:-5]) for name in file_names if re.fullmatch(r"\d+\.json", name)),
            default=0,
        )
        self._manifest = (
            self._read_manifest() if self._version else {"tables": {}, "notes": {}}
        )
        self._adopted_days = cache(self._scan_adopted_days)

    def catch_up(self) -> None:
        """Refresh to the latest manifest version."""
        previous_version = self._version
        while self._files.exists(self._manifest_path(self._version + 1)):
            self._version += 1
        if self._version != previous_version:
            self._manifest = self._read_manifest()

    def exists(self) -> bool:
        """Return whether the store contains any tables."""
        return bool(self._current()["tables"])

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been written or registered with :meth:`Store.adopt`."""
        return table.name in self._current()["tables"]

    def days(self, table: Table) -> set[date]:
        """Return the partition dates written to ``table``, including empty partitions."""
        return set(map(date.fromisoformat, _get_partitions(self._current(), table)))

    def days_with_rows(self, table: Table) -> list[date]:
        """Return the dates of non-empty partitions, oldest first. Only adopted data is scanned, and only once."""
        entry = self._entry(table)
        days = {
            date.fromisoformat(partition)
            for partition, folders in entry["parts"].items()
            if folders
        }
        if entry.get(_ADOPTED):
            days |= self._adopted_days(entry[_ADOPTED], table.day_column) - self.days(
                table
            )
        return sorted(days)

    def note(self, key: str, default: Any = None) -> Any:
        """Return the commit metadata stored under ``key``, or ``default`` if absent."""
        return self._current()["notes"].get(key, default)

    def folders(self, table: Table, days: Collection[date] | None = None) -> list[str]:
        """Return the current data directories of ``table``, for tools that read the files directly."""
        partitions = self._entry(table)["parts"]
        selected = partitions if days is None else {day.isoformat() for day in days}
        return [
            f"{self.root}/{table.name}/{folder}"
            for partition in sorted(selected)
            for folder in partitions.get(partition, [])
        ]

    def fixed_path(self, table: Table) -> str:
        """Return the path where external tools read a fixed-path table."""
        return f"{self.root}/{table.name}/{CURRENT_DIR}"

    def publications(self, table: Table) -> dict[date, str]:
        """Map each non-empty partition's date to the ID of the :meth:`Store.publish` call that last wrote to it."""
        partitions = _get_partitions(self._current(), table)
        return {
            date.fromisoformat(partition): folders[-1].partition("-")[0]
            for partition, folders in partitions.items()
            if folders
        }

    def stamp(self, table: Table) -> dict:
        """Return a JSON-serializable fingerprint for detecting changes to a table without a fixed path."""
        entry = self._current()["tables"].get(table.name, {"parts": {}})
        latest_writes = {
            partition: folders and folders[-1].partition("/")[0]
            for partition, folders in entry["parts"].items()
        }
        return latest_writes | {_ADOPTED: entry.get(_ADOPTED)}

    def days_changed(
        self, table: Table, fingerprint: Mapping | None
    ) -> set[date] | None:
        """Return the dates written or dropped since :meth:`stamp` produced ``fingerprint``.

        Returns None if the entire table may have changed.
        """
        current = self.stamp(table)
        previous = fingerprint or {}
        changed_keys = {
            key
            for key in (*current, *previous)
            if current.get(key) != previous.get(key)
        }
        return (
            None
            if fingerprint is None or changed_keys & {_UNPARTITIONED_KEY, _ADOPTED}
            else set(map(date.fromisoformat, changed_keys))
        )

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of ``table``, optionally limited to ``days``.

        Later commits do not affect the result, unless the table has a fixed path.
        """
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        folders, dfs = self.folders(table, days), []
        if folders:
            storage_schema = (
                schema
                if table.fixed_path
                else StructType([*schema, StructField("write", StringType())])
            )
            options = {
                "basePath": f"{self.root}/{table.name}",
                **READ_OPTIONS[table.format],
            }
            dfs.append(
                self.spark.read.load(folders, table.format, storage_schema, **options)
            )
        if entry.get(_ADOPTED) and (
            days is None or not self.days(table).issuperset(days)
        ):
            dfs.append(
                self._adopted(table).filter(
                    "true" if days is None else is_in_days(table.day_column, days)
                )
            )
        dfs = dfs or [self.spark.read.schema(schema).parquet()]
        return reduce(DataFrame.union, (df.selectExpr(*schema.names) for df in dfs))

    def read_in_buckets(
        self, table: Table, days: Collection[date]
    ) -> AbstractContextManager[DataFrame]:
        """Like :meth:`read`, but scoped to a ``with`` block and bucketed if all ``days`` share a bucket spec."""
        entry = self._entry(table)
        folders = {
            day.isoformat(): folder
            for day in days
            for folder in self.folders(table, [day])
        }
        bucket_spec, *other_specs = [
            entry.get("buckets", {}).get(partition) for partition in folders
        ] or [None]
        needs_external_data = entry.get(_ADOPTED) and not self.days(table).issuperset(
            days
        )
        if (
            not bucket_spec
            or needs_external_data
            or any(spec != bucket_spec for spec in other_specs)
        ):
            return nullcontext(self.read(table, days))
        schema = StructType.fromJson(entry["schema"])
        return BucketSpec(*bucket_spec).table(
            self.spark, schema, table.day_column, f"{self.root}/{table.name}", folders
        )

    def _adopted(self, table: Table) -> DataFrame:
        """Read the table's adopted external data, excluding dates that have since been overwritten."""
        entry = self._entry(table)
        external_df = self.spark.read.schema(
            StructType.fromJson(entry["schema"])
        ).parquet(entry[_ADOPTED])
        return external_df.filter(
            f"NOT {is_in_days(table.day_column, self.days(table))}"
        )

    def _scan_adopted_days(self, path: str, day_column: str) -> set[date]:
        return {
            row[0]
            for row in self.spark.read.schema(f"{day_column} DATE")
            .parquet(path)
            .distinct()
            .collect()
        }

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise RefusedError(
                f"{self.root} has no table {table.name}; run the job that writes it first"
            )
        return self._manifest["tables"][table.name]

    def _current(self) -> dict:
        return self._manifest

    def _read_manifest(self) -> dict:
        return json.loads(self._files.read_text(self._manifest_path(self._version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:09d}.json"


@dataclass(eq=False)
class Writers:
    """The lock and commit listeners shared by all of an application's handles on one store."""

    lock: threading.RLock = field(default_factory=threading.RLock)
    listeners: list[Callable[[], None]] = field(default_factory=list)

    @staticmethod
    def of(root: str) -> "Writers":
        """Get or create the shared instance for the store at the qualified path ``root``."""
        with _writers_lock:
            return _writers.setdefault(root, Writers())


_writers: WeakValueDictionary[str, Writers] = WeakValueDictionary()
_writers_lock = threading.Lock()


class Store(StoreReader):
    """Read-write access to the latest tables under ``root``. Without a root, they are deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root or create_scratch_dir(spark))
        self._writers = Writers.of(self.root)
        self._handed_over = 0
        self._current()

    def superseded_folders(self) -> list[str]:
        """List unreferenced write directories, which a retention policy can delete while no job is running."""
        unreferenced = []
        for name, entry in self._current()["tables"].items():
            referenced = {
                folder.partition("/")[0]
                for folders in entry["parts"].values()
                for folder in folders
            }
            write_folders = (
                folder
                for folder in self._files.names(f"{self.root}/{name}")
                if folder.startswith("write=")
            )
            unreferenced += [
                f"{self.root}/{name}/{folder}"
                for folder in write_folders
                if folder not in referenced
            ]
        return sorted(unreferenced)

    def adopt(self, sources: Mapping[Table, tuple[str | None, str]]) -> None:
        """Register external Parquet data, given as (path, schema), as the initial contents of each unpopulated table.

        The data is referenced in place, not copied. If there is no data, the table starts empty.
        """

        def register_sources(manifest: dict) -> None:
            for table, (path, schema) in sources.items():
                if table.name not in manifest["tables"]:
                    manifest["tables"][table.name] = {
                        "schema": StructType.fromDDL(schema).jsonValue(),
                        "parts": {},
                    }
                entry = manifest["tables"][table.name]
                if path and not entry["parts"] and not entry.get(_ADOPTED):
                    entry[_ADOPTED] = self._qualified_if_present(path)

        self._commit(register_sources)

    def publish(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        """Write all ``changes``, then commit them atomically with the metadata in ``notes``."""
        commit_id = uuid.uuid4().hex
        write_tasks = [
            partial(self._write, change, f"write={commit_id}-{index}")
            for index, change in enumerate(changes)
        ]
        results_per_change = run_in_parallel(self.spark, write_tasks)

        def record_changes(manifest: dict) -> None:
            for change, write_results in zip(changes, results_per_change):
                _record_change(manifest["tables"], change, write_results)
            for table in {
                change.table for change in changes if change.table.fixed_path
            }:
                _plan_folder_swap(
                    manifest, table, _get_partitions(self._manifest, table)
                )
            manifest["notes"].update(notes or {})

        self._commit(record_changes)

    def write_together(
        self,
        rows: DataFrame,
        table_columns: Mapping[Table, Sequence[str]],
        days: Iterable[date],
        bucket_spec: BucketSpec | None,
    ) -> tuple[list[Change], dict[str, int]]:
        """Write the Parquet tables in ``table_columns`` in a single pass over ``rows``.

        ``rows`` must contain every table's columns plus ``table_name``. Returns the uncommitted changes that
        overwrite ``days`` in each table, and the row count per table as observed during the write.
        """
        first_table = next(iter(table_columns))
        folder = f"write={uuid.uuid4().hex}-0"
        staging_path = f"{self.root}/{first_table.name}/{folder}-all"
        partition_columns = ["table_name", first_table.day_column]
        count_exprs = (
            f"count_if(table_name = {text(t.name)}) AS `{t.name}`"
            for t in table_columns
        )
        observation = Observation()
        repartitioned_df = (
            bucket_spec.gather(rows, partition_columns)
            if bucket_spec
            else rows.hint("rebalance", *partition_columns)
        )
        observed_df = repartitioned_df.observe(observation, *to_columns(*count_exprs))
        if bucket_spec:
            bucket_spec.write(observed_df, partition_columns, staging_path)
        else:
            observed_df.write.format("parquet").partitionBy(*partition_columns).save(
                staging_path
            )

        changes, row_counts = [], observation.get
        for table, columns in table_columns.items():
            target_path, write_results = f"{self.root}/{table.name}/{folder}", {}
            if row_counts[table.name]:
                self._files.move(f"{staging_path}/table_name={table.name}", target_path)
                write_results = self._day_folders(table, folder)
            if (
                write_results
                and bucket_spec
                and set(bucket_spec.columns).issubset(columns)
            ):
                balanced_partitions = write_results.keys() - bucket_spec.skewed_days(
                    self.spark, target_path
                )
                write_results |= {
                    partition: WriteResult(write_results[partition].folder, bucket_spec)
                    for partition in balanced_partitions
                }
            changes.append(
                Change(
                    table, rows.select(*columns), frozenset(days), written=write_results
                )
            )
        return changes, row_counts

    def _write(self, change: Change, folder: str) -> Mapping[str, WriteResult]:
        """Write a change's rows to a new directory and return the result for each partition written."""
        table, df = change.table, change.rows
        if df is None or change.written is not None:
            return change.written or {}
        path = f"{self.root}/{table.name}/{folder}"
        if table.day_column and change.rebalance:
            # Split large partitions and coalesce small ones to produce reasonably sized files.
            df = df.hint("rebalance", table.day_column)
        if table.order:
            df = df.sortWithinPartitions(*table.order)
        writer = df.write.format(table.format).options(**WRITE_OPTIONS[table.format])
        if not table.day_column:
            writer.save(path)
            return {_UNPARTITIONED_KEY: WriteResult(folder)}
        writer.partitionBy(table.day_column).save(path)
        write_results = self._day_folders(table, folder)
        if table.fixed_path and table.format == "csv":
            # A header-only file lets external tools distinguish an empty partition from a missing one.
            header = ",".join(name for name in df.columns if name != table.day_column)
            for partition in {day.isoformat() for day in change.days}.difference(
                write_results
            ):
                write_results[partition] = WriteResult(
                    f"{folder}/{table.day_column}={partition}"
                )
                self._files.create_text(
                    f"{path}/{table.day_column}={partition}/header.csv", f"{header}\n"
                )
        return write_results

    def _day_folders(self, table: Table, folder: str) -> dict[str, WriteResult]:
        prefix = f"{table.day_column}="
        names = [
            name
            for name in self._files.names(f"{self.root}/{table.name}/{folder}")
            if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): WriteResult(f"{folder}/{name}") for name in names
        }

    def _qualified_if_present(self, path: str) -> str | None:
        fs = HadoopFileSystem(self.spark, path)
        return fs.qualified(path) if fs.exists(path) else None

    def _current(self) -> dict:
        """Return the latest manifest after completing any pending fixed-path moves."""
        with self._writers.lock:
            self.catch_up()
            if self._handed_over < self._version and "handover" in self._manifest:
                swap_folders(
                    self._files,
                    self.root,
                    self._manifest_path(self._version),
                    **self._manifest["handover"],
                )
            self._handed_over = self._version
            return self._manifest

    def _commit(self, update_manifest: Callable[[dict], None]) -> None:
        """Apply ``update_manifest`` to a copy of the latest manifest and commit it as a new version if it changed."""
        with self._writers.lock:
            base_manifest = {
                key: value
                for key, value in self._current().items()
                if key != "handover"
            }
            update_manifest(manifest := copy.deepcopy(base_manifest))
            if manifest == base_manifest:
                return
            manifest_json = json.dumps(manifest)
            self._files.create_text(
                self._manifest_path(self._version + 1), manifest_json
            )
            self._version, self._manifest = self._version + 1, json.loads(manifest_json)
            self._current()
        for listener in list(self._writers.listeners):
            listener()


def _get_partitions(manifest: dict, table: Table) -> dict[str, list[str]]:
    return manifest["tables"].get(table.name, {}).get("parts", {})


def _record_change(
    tables: dict, change: Change, write_results: Mapping[str, WriteResult]
) -> None:
    """Record a change and its output directories in a manifest's table entries."""
    name = change.table.name
    days = [day.isoformat() for day in change.days]
    if change.rows is None:
        for day in days:
            tables.get(name, {}).get("parts", {}).pop(day, None)
        return
    if change.whole:
        tables.pop(name, None)
    entry = tables.setdefault(name, {"parts": {}})
    entry["schema"] = change.rows.schema.jsonValue()
    if not change.appends:
        entry["parts"].update({partition: [] for partition in (*days, *write_results)})
    for partition, (folder, bucket_spec) in write_results.items():
        entry["parts"].setdefault(partition, []).append(folder)
        if bucket_spec or "buckets" in entry:
            entry.setdefault("buckets", {})[partition] = bucket_spec


def _plan_folder_swap(
    manifest: dict, table: Table, previous_partitions: Mapping[str, list[str]]
) -> None:
    """Point a table's new manifest entries at its fixed path and record the directory moves this requires."""
    partitions = _get_partitions(manifest, table)
    incoming = {}
    referenced = {folder for folders in partitions.values() for folder in folders}
    outgoing = [
        f"{table.name}/{path}"
        for paths in previous_partitions.values()
        for path in paths
        if path not in referenced
    ]
    for partition, folders in partitions.items():
        partitions[partition] = [
            re.sub("^[^/]+", CURRENT_DIR, folder) for folder in folders
        ]
        moves = (
            (source, target)
            for source, target in zip(folders, partitions[partition])
            if source != target
        )
        incoming |= {
            f"{table.name}/{source}": f"{table.name}/{target}"
            for source, target in moves
        }
    if outgoing or incoming:
        swap_plan = manifest.setdefault("handover", {"leaving": [], "arriving": {}})
        swap_plan["leaving"] += outgoing
        swap_plan["arriving"] |= incoming
