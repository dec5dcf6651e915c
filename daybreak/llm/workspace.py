"""Staging of intermediate tables in shared storage, so that they survive executor loss."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.scratch import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of active writes per session for which shuffle cleanup is temporarily enabled.
_session_ref_counts: Counter[SparkSession] = Counter()
_ref_counts_lock = threading.Lock()


class Workspace:
    """A new folder under ``spark.checkpoint.dir``. It goes when its ``with`` block or the application ends."""

    def __init__(self, spark: SparkSession):
        checkpoint_dir = get_checkpoint_dir(spark)
        self._spark = spark
        self._files = HadoopFileSystem(spark, checkpoint_dir)
        self._folder = self._files.temporary_folder(checkpoint_dir)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Delete the folder and all tables staged in it."""
        self._files.remove_temporary_folders()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a Parquet table and read it back.

        Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup for a write, as Spark otherwise keeps the unneeded files until garbage collection.

    The setting is session-wide, so it is reference counted across threads. If it was off, it stays enabled
    from the start of the first concurrent write until the end of the last.
    """
    with _ref_counts_lock:
        needs_override = (
            spark in _session_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if needs_override:
            _session_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _ref_counts_lock:
            if needs_override and _session_ref_counts[spark] > 1:
                _session_ref_counts[spark] -= 1
            elif needs_override:
                del _session_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
