"""K-means clustering of embeddings, in exact integer arithmetic.

Each iteration rebuilds a :mod:`~daybreak.llm.vantage_tree` over the centroids and broadcasts it, and each task
queries it for the vectors in its partition. The vectors are read once per iteration and never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, sha2, size

from daybreak.llm import lloyd
from daybreak.llm.columns import column
from daybreak.llm.tasks import with_computed_columns
from daybreak.llm.vantage_tree import VantagePointTree

# Maximum tree overhead per centroid, in 64-bit values.
_TREE_VALUES_PER_CENTROID = 5


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model with one centroid per row, quantised in units of ``1 / scale``."""

    centroids: np.ndarray
    scale: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with each ``cluster``, its integer ``centroid`` and the ``scale``."""
        cluster_ids = np.arange(len(self.centroids), dtype=np.int32)
        centroids = pa.array(self.centroids.tolist(), pa.list_(pa.int64()))
        centroids_df = spark.createDataFrame(
            pa.table({"cluster": cluster_ids, "centroid": centroids})
        )
        return centroids_df.withColumn("scale", lit(self.scale))

    @classmethod
    def from_table(cls, centroids_df: DataFrame) -> "Clustering":
        """Restore a clustering from the output of :meth:`table`, which must not be empty."""
        columns = centroids_df.toArrow().sort_by("cluster").to_pydict()
        return cls(np.array(columns["centroid"]), columns["scale"][0])


def fit_clusters(
    vectors_df: DataFrame,
    clusters: int,
    dimensions: int,
    *,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run ``rounds`` k-means iterations, starting from the ``clusters`` vectors with the smallest SHA-256 of ``seed:id``.

    Only vectors with exactly ``dimensions`` finite, non-null components are used. Rows are not deduplicated;
    null ids sort last, and ties on id are broken by vector. Fewer than ``clusters`` vectors yield fewer centroids,
    and empty input yields none. The centroid of an empty cluster, such as the second of two identical centroids,
    is left unchanged. Components are rejected if a squared distance would overflow 64 bits at this ``scale``.
    """
    lloyd.require_broadcastable(
        8 * clusters * (dimensions + _TREE_VALUES_PER_CENTROID), "the centroids"
    )
    sample_key = sha2(concat(lit(f"{seed}:"), column(id_column).cast("string")), 256)
    keyed_df = vectors_df.select(
        sample_key.alias("draw"), column(vector_column).alias("vector")
    )
    valid_df = keyed_df.filter(_is_valid_vector(col("vector"), dimensions))
    initial_centroids = (
        valid_df.orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
        .toArrow()["vector"]
    )
    (centroids,) = lloyd.refine_codebooks(
        valid_df,
        lloyd.quantise_to_grid(initial_centroids, scale, 1, dimensions),
        scale,
        rounds,
        VantagePointTree,
    )
    return Clustering(centroids, scale)


def assign_clusters(
    vectors_df: DataFrame, clustering: Clustering, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add each vector's nearest ``cluster`` and squared ``distance`` in quantised units. Ties go to the lower cluster id.

    Rows are dropped if the vector is null, has a null or non-finite component, or differs in dimension from the
    centroids; identical vectors get identical results. If there are no centroids, any remaining row fails the job.
    Empty input produces empty output. Existing ``cluster`` and ``distance`` columns are replaced.
    """
    (num_clusters, dimensions), scale = clustering.centroids.shape, clustering.scale
    broadcast_tree = vectors_df.sparkSession.sparkContext.broadcast(
        VantagePointTree(clustering.centroids)
    )

    def assign_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not num_clusters:
            raise ValueError("the clustering was fitted on no vector")
        return broadcast_tree.value.nearest(
            lloyd.quantise_to_grid(batch, scale, 1, dimensions)[0]
        )

    vector = column(vector_column)
    return with_computed_columns(
        vectors_df.filter(_is_valid_vector(vector, dimensions)),
        vector,
        assign_batch,
        "cluster int, distance long",
    )


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    return (size(vector) == dimensions) & lloyd.is_finite(vector)
