"""Lloyd's algorithm on an integer grid, shared by clustering and product quantisation.

Components are integers, so sums and distances are exact and results are independent of partitioning and
task completion order. Each vector is split into equal-length subvectors, with one codebook per subspace.
Codebooks are arrays of shape (subspaces, centroids, subspace dimension).
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, expr, lit

from daybreak.llm.tasks import prepare_workers, iter_slices
from daybreak.operators.joins import MAX_BROADCAST_BYTES

# Squared norms below this limit keep the squared distance between two subvectors under 2**63.
_MAX_SQUARED_NORM = 2.3e18


class CodebookIndex(Protocol):
    """A nearest-neighbour index over the centroids of one codebook."""

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance, breaking ties by lowest index."""


def is_finite(vector: Column) -> Column:
    """Return true for vectors without null, infinite or NaN components.

    ``array_contains`` returns null if there is no match and the array contains a null. Unlike ``forall``,
    it is compiled with the scan by whole-stage codegen.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, lit(value).cast("float"))
        for value in ("nan", "inf", "-inf")
    )
    return ~(has_nan | has_pos_inf | has_neg_inf)


def require_broadcastable(size_bytes: int, description: str) -> None:
    """Raise ``ValueError`` if a model exceeds the broadcast size limit."""
    if size_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{description} would take {size_bytes} bytes; at most {MAX_BROADCAST_BYTES} can be broadcast"
        )


def quantise_to_grid(
    vectors: pa.Array | pa.ChunkedArray,
    scale: int,
    num_subspaces: int,
    subspace_dim: int,
) -> np.ndarray:
    """Return ``floor(scale * x)`` with shape (num_subspaces, vectors, subspace_dim), zero-padding short vectors."""
    grid = np.zeros((len(vectors), num_subspaces * subspace_dim))
    has_value = (
        np.arange(num_subspaces * subspace_dim)
        < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    grid[has_value] = np.floor(
        pc.list_flatten(vectors).to_numpy().astype(np.float64) * scale
    )
    grid = grid.reshape(-1, num_subspaces, subspace_dim).swapaxes(0, 1)
    if np.square(grid).sum(axis=2).max(initial=0) >= _MAX_SQUARED_NORM:
        raise OverflowError(
            f"at scale {scale} squared distances do not fit 64 bits; choose a smaller scale"
        )
    return grid.astype(np.int64, order="C")


def refine_codebooks(
    vectors: DataFrame,
    codebooks: np.ndarray,
    scale: int,
    num_iterations: int,
    build_index: Callable[[np.ndarray], CodebookIndex],
) -> np.ndarray:
    """Run ``num_iterations`` Lloyd iterations over the ``vector`` column and return the updated codebooks.

    Each iteration builds and broadcasts an index per codebook, then moves each centroid to the floored mean
    of its assigned subvectors. Centroids with no assignments are unchanged. Tasks pre-aggregate their rows, so
    only one partial sum per task and component is shuffled, regardless of cluster size.
    """
    prepare_workers(vectors.sparkSession)
    for _ in range(num_iterations if codebooks.size else 0):
        broadcast_indexes = vectors.sparkSession.sparkContext.broadcast(
            [build_index(codebook) for codebook in codebooks]
        )
        means = _compute_floored_means(
            vectors,
            lambda indexes=broadcast_indexes: indexes.value,
            codebooks.shape,
            scale,
        )
        broadcast_indexes.destroy()
        codebooks = codebooks.copy()
        codebooks.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return codebooks


def _compute_floored_means(
    vectors: DataFrame,
    get_indexes: Callable[[], Sequence[CodebookIndex]],
    shape: tuple[int, int, int],
    scale: int,
) -> pa.Table:
    """Compute the new ``mean`` for each flat codebook index (``cell``) with at least one assigned vector."""
    num_subspaces, num_centroids, subspace_dim = shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        cluster_sizes = np.zeros((num_subspaces, num_centroids), np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["vector"]):
                for subspace, points in enumerate(
                    quantise_to_grid(chunk, scale, num_subspaces, subspace_dim)
                ):
                    nearest, _ = get_indexes()[subspace].nearest(points)
                    np.add.at(totals[subspace], nearest, points)
                    cluster_sizes[subspace] += np.bincount(
                        nearest, minlength=num_centroids
                    )
        counts = cluster_sizes.repeat(subspace_dim)
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells, "total": totals.ravel()[cells], "members": counts[cells]}
        )

    return (
        vectors.select("vector")
        .mapInArrow(aggregate_partition, "cell long, total long, members long")
        .groupBy("cell")
        .agg(
            expr("sum(CAST(total AS DECIMAL(28,0))) AS total"),
            expr("sum(members) AS members"),
        )
        .selectExpr("cell", "(total - pmod(total, members)) DIV members AS mean")
        .toArrow()
    )
