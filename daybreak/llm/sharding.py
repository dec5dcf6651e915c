"""Uniform random permutation of rows into exactly sized shards, using a single shuffle.

In a uniform permutation, the row counts sent from each input partition to each contiguous output range
form a random matrix with fixed marginals and a multivariate hypergeometric distribution. Each partition
therefore permutes its rows and distributes them according to its row of that matrix, and each range permutes
the rows it receives (Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003).

A shard is far too large for one task, so it is split into many such ranges, called *segments*.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from daybreak.llm.columns import column
from daybreak.llm.tasks import with_computed_columns
from daybreak.llm.workspace import Workspace

SEGMENTS_PER_TASK = 16

# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id above them.
_ROW_INDEX_BITS = 33


def shuffle_into_shards(
    rows: DataFrame, shards: int, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (consecutive from 0 per shard). Shard sizes differ by at most one row.

    The result is deterministic for a given seed and input partitions. Every row gets a unique position
    regardless of its content, including nulls, duplicate rows and duplicate ids. With fewer rows than
    shards, the trailing shards are empty. Empty input returns an empty result. Existing columns with
    these two names are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    packed_df = rows.select(
        struct(*map(column, rows.columns)).alias("row"),
        xxhash64(lit(seed), column(id_column), monotonically_increasing_id()).alias(
            "draw"
        ),
    )
    # Materialise the permuted partitions so that task retries see the same sizes and row order.
    permuted_df = Workspace(spark).stage(
        packed_df.sortWithinPartitions("draw").select(
            "row", monotonically_increasing_id().alias("origin")
        )
    )
    partition_sizes = _count_partition_rows(permuted_df)
    num_tasks = max(
        len(partition_sizes), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    matrix = CommunicationMatrix.plan(
        partition_sizes, shards, math.ceil(SEGMENTS_PER_TASK * num_tasks / shards), seed
    )
    matrix_bc = spark.sparkContext.broadcast(matrix)
    assigned_df = with_computed_columns(
        permuted_df,
        col("origin"),
        lambda row_ids: matrix_bc.value.deal(row_ids),
        "segment int, shard int, first_slot long",
    )
    segment_window = Window.partitionBy("segment").orderBy(
        xxhash64(lit(seed), "origin"), "origin"
    )
    return assigned_df.repartition(num_tasks, "segment").select(
        *(
            col("row")[name].alias(name)
            for name in rows.columns
            if name.lower() not in ("shard", "slot")
        ),
        "shard",
        (col("first_slot") + row_number().over(segment_window) - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`shuffle_into_shards` to a new directory as Parquet, partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True, eq=False)
class CommunicationMatrix:
    """Row counts sent from each partition to each segment.

    Only the marginals are stored, a few numbers per task. Each task samples the matrix row it needs.
    """

    partition_sizes: np.ndarray
    segment_sizes: np.ndarray
    seed: int

    @classmethod
    def plan(
        cls, partition_sizes: np.ndarray, shards: int, segments: int, seed: int
    ) -> "CommunicationMatrix":
        """Build the matrix for ``shards`` evenly sized shards, each with ``segments`` evenly sized segments."""
        shard_sizes = _split_evenly(int(partition_sizes.sum()), shards)
        return cls(
            partition_sizes,
            np.stack([_split_evenly(size, segments) for size in shard_sizes]),
            seed,
        )

    def row(self, partition_id: int) -> np.ndarray:
        """Return the number of rows that the given partition sends to each segment.

        Repeatedly bisect the partition range, sampling how each segment's rows are split between the halves.
        Each sample is seeded by the range it splits, so all tasks get the same result without coordination.
        """
        low = 0
        high = len(self.partition_sizes)
        counts = self.segment_sizes.ravel()
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = sample_hypergeometric(
                rng, counts, int(self.partition_sizes[low:mid].sum())
            )
            low, high, counts = (
                (low, mid, left_counts)
                if partition_id < mid
                else (mid, high, counts - left_counts)
            )
        return counts

    def deal(self, row_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each row id (partition id and row index) to its segment, its shard and the segment's first slot."""
        partition_ids, row_indices = np.divmod(row_ids.to_numpy(), 1 << _ROW_INDEX_BITS)
        segments = np.empty(len(row_ids), np.int32)
        for partition_id in np.unique(partition_ids):
            mask = partition_ids == partition_id
            segments[mask] = np.searchsorted(
                _row_cumsum(self, int(partition_id)), row_indices[mask], side="right"
            )
        first_slots = self.segment_sizes.cumsum(axis=1) - self.segment_sizes
        return (
            segments,
            segments // self.segment_sizes.shape[1],
            first_slots.ravel()[segments],
        )


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, count: int
) -> np.ndarray:
    """Return the per-category counts of an exact multivariate hypergeometric sample of ``count`` items.

    NumPy's sampler is limited to a population of a billion. Here each item is selected with equal probability,
    giving a uniform sample of roughly the right size, which is then extended or subsampled in the same way.
    """
    sample = np.zeros_like(population)
    while count:
        selected = rng.binomial(population, count / population.sum())
        if selected.sum() > count:
            population = selected
        else:
            sample = sample + selected
            population = population - selected
            count = count - int(selected.sum())
    return sample


@lru_cache(maxsize=2)
def _row_cumsum(matrix: CommunicationMatrix, partition_id: int) -> np.ndarray:
    return matrix.row(partition_id).cumsum()


def _count_partition_rows(permuted_df: DataFrame) -> np.ndarray:
    counts = dict(
        permuted_df.groupBy(shiftright("origin", _ROW_INDEX_BITS)).count().collect()
    )
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ],
        np.int64,
    )


def _split_evenly(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)
