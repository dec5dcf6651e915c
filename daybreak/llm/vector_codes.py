"""Compress embeddings to a few bytes each using product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is quantised to an integer grid and split into equal-length subvectors (parts). Each is encoded as one
byte: the index of the nearest entry in its codebook, found by exact search with :mod:`~daybreak.llm.slice_masks`.
Codebooks are fitted on all vectors. Neither fitting nor compression shuffles the vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, size

from daybreak.llm import lloyd
from daybreak.llm.columns import column
from daybreak.llm.slice_masks import SliceMasks
from daybreak.llm.tasks import with_computed_columns

MAX_ENTRIES = 256

# For each component of an entry, the index stores two copies of the value and four 64-bit masks.
_INDEX_BYTES_PER_COMPONENT = 48


@dataclass(frozen=True)
class Quantiser:
    """Codebooks of shape (parts, entries, components per part), in units of ``1 / scale``."""

    codebooks: np.ndarray
    scale: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``components`` and ``scale`` of each ``part`` and ``entry``, for storage alongside the codes."""
        part_ids, entry_ids = np.indices(self.codebooks.shape[:2], np.int32).reshape(
            2, -1
        )
        components = pa.array(
            self.codebooks[part_ids, entry_ids].tolist(), pa.list_(pa.int64())
        )
        codebooks_df = spark.createDataFrame(
            pa.table({"part": part_ids, "entry": entry_ids, "components": components})
        )
        return codebooks_df.withColumn("scale", lit(self.scale))

    @classmethod
    def from_table(cls, codebooks_df: DataFrame) -> "Quantiser":
        """Load a quantiser from the output of :meth:`table`, which must not be empty."""
        columns = (
            codebooks_df.toArrow()
            .sort_by([("part", "ascending"), ("entry", "ascending")])
            .to_pydict()
        )
        shape = columns["part"][-1] + 1, columns["entry"][-1] + 1, -1
        return cls(np.array(columns["components"]).reshape(shape), columns["scale"][0])


def fit_quantiser(
    vectors_df: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Quantiser:
    """Initialise codebooks from the ``entries`` vectors with the smallest ids, then run ``rounds`` Lloyd iterations.

    Null vectors and vectors with null or non-finite components are ignored. Rows are not deduplicated; null ids
    sort last, and ties on id are broken by vector. Fewer vectors yield fewer entries, and empty input yields none.
    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
    Components large enough to overflow a 64-bit squared distance at this ``scale`` are rejected.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"a code byte can name 1 to {MAX_ENTRIES} entries, not {entries}"
        )
    projected_df = vectors_df.select(
        column(id_column).alias("id"), column(vector_column).alias("vector")
    )
    valid_df = projected_df.filter(lloyd.is_finite(col("vector")))
    part_dim = -(-(valid_df.agg(F.max(size("vector"))).first()[0] or 1) // parts)
    lloyd.require_broadcastable(
        parts * entries * part_dim * _INDEX_BYTES_PER_COMPONENT, "the codebooks"
    )
    seed_vectors = (
        valid_df.orderBy(asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    return Quantiser(
        lloyd.refine_codebooks(
            valid_df,
            lloyd.quantise_to_grid(seed_vectors, scale, parts, part_dim),
            scale,
            rounds,
            SliceMasks,
        ),
        scale,
    )


def compress_vectors(
    vectors_df: DataFrame, quantiser: Quantiser, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per part) and squared ``error`` on the grid. Ties go to the lowest index.

    Rows whose vector is null or has a null or non-finite component are dropped; equal vectors get equal codes.
    The job fails on a vector that exceeds the fitted dimension, or on any vector if the codebooks are empty.
    Empty input returns an empty result. Existing columns with these two names are overwritten.
    """
    (num_parts, num_entries, part_dim), scale = (
        quantiser.codebooks.shape,
        quantiser.scale,
    )
    indexes_bc = vectors_df.sparkSession.sparkContext.broadcast(
        [SliceMasks(codebook) for codebook in quantiser.codebooks if num_entries]
    )

    def encode(batch: pa.Array) -> list:
        if (
            not num_entries
            or batch.value_lengths().to_numpy().max() > num_parts * part_dim
        ):
            raise ValueError("the quantiser was fitted on no vector as long as these")
        results = [
            index.nearest(points)
            for index, points in zip(
                indexes_bc.value,
                lloyd.quantise_to_grid(batch, scale, num_parts, part_dim),
            )
        ]
        entry_ids, distances = np.stack(results, axis=2)
        return [list(map(bytes, entry_ids.astype(np.uint8))), distances.sum(axis=1)]

    vector = column(vector_column)
    return with_computed_columns(
        vectors_df.filter(lloyd.is_finite(vector)),
        vector,
        encode,
        "code binary, error long",
    )


def decompress_vectors(
    codes_df: DataFrame, quantiser: Quantiser, *, code_column: str = "code"
) -> DataFrame:
    """Add ``approximation``, the vector reconstructed from each code at its grid cell centre; null for a null code."""
    codebooks_bc = codes_df.sparkSession.sparkContext.broadcast(
        (quantiser.codebooks + 0.5) / quantiser.scale
    )
    num_parts, _, part_dim = quantiser.codebooks.shape

    def decode(batch: pa.Array) -> list:
        entry_ids = np.frombuffer(
            b"".join(batch.drop_null().to_pylist()), np.uint8
        ).reshape(-1, num_parts)
        offsets = np.append(0, np.cumsum(batch.is_valid())).astype(np.int32) * (
            num_parts * part_dim
        )
        return [
            pa.ListArray.from_arrays(
                offsets,
                codebooks_bc.value[np.arange(num_parts), entry_ids].ravel(),
                mask=batch.is_null(),
            )
        ]

    return with_computed_columns(
        codes_df, column(code_column), decode, "approximation array<double>"
    )
