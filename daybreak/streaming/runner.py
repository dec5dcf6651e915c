"""Exactly-once micro-batch writes to a store."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybreak.sources import schemas
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.scratch import checkpoint
from daybreak.sources.store import Change, Store, Table
from daybreak.sources.tables import table_path

MAX_FOLDERS_PER_DAY = 32


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval. Uses ``availableNow`` if ``every`` is unset."""

    bytes_per_batch: int = 64 << 30
    files_per_batch: int | None = None
    every: str | None = None

    @property
    def limit(self) -> tuple[str, int]:
        """The name and value of the file source option that limits the batch size."""
        if self.files_per_batch:
            return "maxFilesPerTrigger", self.files_per_batch
        return "maxBytesPerTrigger", self.bytes_per_batch


@dataclass(frozen=True)
class BatchUpdate:
    """Table changes and metadata to commit for one micro-batch."""

    changes: Sequence[Change]
    notes: Mapping[str, object] = field(default_factory=dict)


def read_stream(
    spark: SparkSession, data_dir: str, table: str, trigger: Pace
) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    path = table_path(data_dir, table)
    if not HadoopFileSystem(spark, path).is_folder(path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schemas.get_schema_ddl(table))
        .option(*trigger.limit)
        .parquet(path)
    )


def stream_file_paths(spark: SparkSession, folder: str, trigger: Pace) -> DataFrame:
    """Stream the ``path`` of each file that appears under ``folder``, without opening the files."""
    # Moved files keep their modification time, and by default Spark ignores files a week older than the newest.
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        "ignoreMissingFiles": "true",
    }
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return (
        spark.readStream.option(*trigger.limit)
        .load(str(folder), "binaryFile", schema, **options)
        .select("path")
    )


def gather(
    store: Store, table: Table, rows: DataFrame, days: Iterable[date]
) -> list[Change]:
    """Return changes that compact ``days`` if needed (see :func:`plan_compaction`), then append ``rows``."""
    return [*plan_compaction(store, table, days), table.append(rows)]


def plan_compaction(store: Store, table: Table, days: Iterable[date]) -> list[Change]:
    """Return changes that compact the partitions in ``days`` with too many folders (each batch adds one)."""
    stored_days = store.days(table).intersection(days)
    days_to_compact = [
        day
        for day in stored_days
        if len(store.folders(table, [day])) >= MAX_FOLDERS_PER_DAY
    ]
    return (
        [table.replace(store.read(table, days_to_compact), days_to_compact)]
        if days_to_compact
        else []
    )


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], BatchUpdate],
    trigger: Pace,
    stateful: bool = False,
    afterwards: Callable[[], object] | None = None,
) -> None:
    """Commit the result of ``process_batch`` for each batch until the input is exhausted or the stream is stopped.

    The batch ID is committed together with its changes, so a batch replayed after a crash is
    detected and skipped. A ``stateful`` stream uses update mode, so its batches contain the changed groups.
    ``afterwards`` is called at least once after each batch, and is retried on restart if it failed.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if stateful:
            # Evaluating the batch updates Spark's state store, so materialize it once, even on a replay.
            batch = checkpoint(batch)
        if batch_id > store.note(progress_key, -1):
            update = process_batch(batch)
            store.publish(
                *update.changes, notes={**update.notes, progress_key: batch_id}
            )
        if afterwards:
            afterwards()

    query = (
        stream.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger.every}
                if trigger.every
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
