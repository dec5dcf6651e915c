from collections import Counter

import numpy as np
import pytest

from daybreak.llm import jobs, vantage_tree
from daybreak.llm.clustering import Clustering, assign_clusters, fit_clusters
from daybreak.llm.vantage_tree import VantagePointTree
from tests.llm import plain_lloyd
from tests.llm.corpora import (
    write_data_dir,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.llm.plain_lloyd import make_embeddings_df


@pytest.mark.parametrize(
    "dimensions, spread", [(1, 9), (2, 3), (8, 2), (64, 20), (3, 10**8)]
)
@pytest.mark.parametrize("clusters", [1, 4, 5, 16, 101])
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    clusters, dimensions, spread
):
    rng = np.random.default_rng(clusters)
    centroids, points = (
        rng.integers(-spread, spread, (count, dimensions)) for count in (clusters, 1100)
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.array_equal(
        VantagePointTree(centroids).nearest(points),
        (distances.argmin(axis=1), distances.min(axis=1)),
    )


def test_large_tree_uses_larger_leaves_and_matches_brute_force():
    centroids, points = (
        np.random.default_rng(count).integers(-4, 4, (count, 6))
        for count in (6000, 300)
    )
    tree = VantagePointTree(centroids)
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert len(tree._leaves) < len(centroids) / vantage_tree.MIN_LEAF_SIZE
    assert np.array_equal(
        tree.nearest(points), (distances.argmin(axis=1), distances.min(axis=1))
    )


def test_tie_on_shell_boundary_is_not_pruned():
    # On a diagonal every bound is tight, and every distance is irrational.
    positions = np.random.default_rng(0).permutation(200)
    centroids = np.outer(2 * positions, [1, 1, 1])
    points = np.outer(2 * np.arange(199) + 1, [1, 1, 1])
    indices = positions.argsort()
    assert (
        VantagePointTree(centroids).nearest(points)[0].tolist()
        == np.minimum(indices[:-1], indices[1:]).tolist()
    )


def test_pruning_skips_most_distance_computations(monkeypatch):
    rng, computed = np.random.default_rng(0), []
    tree = VantagePointTree(rng.integers(-1000, 1000, (1024, 3)))
    original_squared = vantage_tree._squared
    monkeypatch.setattr(
        vantage_tree,
        "_squared",
        lambda *args: computed.append(original_squared(*args)) or computed[-1],
    )
    tree.nearest(rng.integers(-1000, 1000, (500, 3)))
    assert sum(distances.size for distances in computed) < 500 * 1024 / 20


def test_clustering_job_matches_reference(spark, tmp_path):
    rows = plain_lloyd.generate_edge_case_rows(300)
    quantized = plain_lloyd.quantize_vectors(rows, 64)
    initial_ids = sorted(
        quantized, key=lambda vec_id: plain_lloyd.digest(f"1:{vec_id}")
    )[:16]
    centroids = plain_lloyd.refine_centroids(
        list(quantized.values()), [quantized[vec_id] for vec_id in initial_ids], 3
    )
    assignments = {
        vec_id: plain_lloyd.nearest(point, centroids)
        for vec_id, point in quantized.items()
    }
    inertia = Counter()
    for distance, cluster in assignments.values():
        inertia[cluster] += distance

    wrong_dim_rows = [(-100, [], 1), (-101, [0.1] * 63, 1), (-102, [0.1] * 65, 1)]
    result_df = jobs.embedding_clusters(
        spark,
        write_data_dir(
            tmp_path, embeddings=make_embeddings_df(spark, rows + wrong_dim_rows)
        ),
    )
    assert sorted(result_df.collect()) == [
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            plain_lloyd.digest(*centroids[cluster]),
        )
        for vec_id, (distance, cluster) in sorted(assignments.items())
    ]


def test_handles_duplicates_and_fewer_vectors_than_clusters(spark):
    vectors = [(7, [1.0, -0.01], None)] * 2 + [
        (None, [-1.0, 0.5], None),
        (8, None, None),
    ]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, vectors).drop("label"), "cluster"
    )
    model = fit_clusters(embeddings_df, clusters=16, dimensions=2, rounds=1)
    assert model.centroids.tolist() == [[64, -1], [64, -1], [-64, 32]]
    assignments = assign_clusters(embeddings_df, model).orderBy("vec_id").collect()
    assert [(row.vec_id, row.cluster, row.distance) for row in assignments] == [
        (None, 2, 0),
        (7, 0, 0),
        (7, 0, 0),
    ]
    assert preserves_clashing_columns(assignments)


def test_rejects_centroids_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="broadcast"):
        fit_clusters(make_embeddings_df(spark, []), clusters=10**6, dimensions=1024)


def test_reloaded_model_assigns_new_vectors(spark, tmp_path):
    Clustering(np.array([[8, 0], [0, 8], [-8, -8]]), 8).table(spark).write.parquet(
        str(tmp_path / "model")
    )
    loaded_model = Clustering.from_table(spark.read.parquet(str(tmp_path / "model")))
    assert assign_clusters(
        make_embeddings_df(spark, [(1, [0.25, 1.0], None)]), loaded_model
    ).first()[-2:] == (1, 4)
