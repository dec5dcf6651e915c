"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded slices of rows."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import daybreak
from daybreak.llm.columns import with_struct_fields
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.scratch import create_scratch_dir

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, and cap batches at ``BATCH_BYTES`` unless the session sets a limit.

    Spark's default limit is 64 MB, and every running task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(daybreak.__file__).parent
    # If imported from an archive, as with ``spark-submit --py-files``, the library is already on the executors.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        # Use a unique file name: Spark rejects duplicates, which two threads starting concurrently would add.
        path = f"{create_scratch_dir(spark)}/daybreak-{uuid.uuid4().hex}.zip"
        fs = HadoopFileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
    _shipped_contexts.add(spark.sparkContext)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield ``values`` in order, in slices of at most ``max_bytes``. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from iter_slices(values[:mid], max_bytes)
        yield from iter_slices(values[mid:], max_bytes)
    elif len(values):
        yield values


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate ``batches`` into larger ones, flushing whenever the buffer reaches ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``compute`` to each slice of ``input_col``.

    Only ``input_col`` is serialised to the Python workers, and no shuffle is required.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                results = zip(compute(chunk), arrow_fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
                # Otherwise Arrow's pool retains freed memory for the worker's lifetime, and NumPy cannot reuse it.
                pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it nondeterministic stops Spark from evaluating it twice under a filter.
    return with_struct_fields(
        df,
        arrow_udf(compute_batches, schema).asNondeterministic()(input_col),
        schema.names,
    )
