import math

import numpy as np
import pyarrow as pa
import pytest

from daybreak.llm import jobs, neighbours
from daybreak.llm.neighbours import (
    CODE_BITS,
    Codebook,
    SubstringTable,
    build_index,
    measure_recall,
    search,
)
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def nearest(points: np.ndarray, query_id: int) -> list[tuple[float, int]]:
    return sorted(
        (math.dist(point, points[query_id]), vec_id)
        for vec_id, point in enumerate(points)
        if vec_id != query_id
    )[:10]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 13, 26, 63, 64])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    query_code = rng.integers(2**64, dtype=np.uint64)
    flip_mask = rng.random((3000, CODE_BITS)) < rng.random((3000, 1)) ** 2
    codes = np.packbits(flip_mask, axis=1).view(np.uint64).ravel() ^ query_code
    matches = []
    for table_id, substrings in enumerate(codes.view(np.uint16).reshape(-1, 4).T):
        for shard in (
            np.flatnonzero(substrings >> 13 == prefix) for prefix in range(8)
        ):
            matches += shard[
                SubstringTable(codes[shard], table_id, prefix_bits=3).within(
                    query_code, radius
                )
            ].tolist()
    assert sorted(matches) == np.flatnonzero(flip_mask.sum(axis=1) <= radius).tolist()


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((20, 64))[
        rng.integers(20, size=1000)
    ] + 0.3 * rng.standard_normal((1000, 64))
    codebook = Codebook.fit(sample, 0)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64))).Q
    assert codebook.rotation.T @ codebook.rotation == pytest.approx(
        np.eye(64), abs=1e-9
    )
    centred = sample - codebook.centre
    assert (
        np.abs(centred @ codebook.rotation).mean()
        > 1.1 * np.abs(centred @ random_rotation).mean()
    )


def test_sharded_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_PARTITIONS", 4)
    points = np.random.default_rng(1).standard_normal((900, 24))
    points[600:] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, sample_size=300, shard_bytes=150_000)
    queries_df = vectors_df.filter("vec_id % 30 = 0")
    exact_results = (
        search(index, queries_df, radius=CODE_BITS)
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [
        pair for query_id in range(0, 900, 30) for pair in nearest(points, query_id)
    ]
    assert [
        (pytest.approx(row.distance), row.neighbour_id) for row in exact_results
    ] == expected
    assert index.radius < CODE_BITS / 2
    assert measure_recall(index, queries_df) >= 0.9


def test_search_is_exact_without_shuffling_all_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_PARTITIONS", 4)
    points = np.random.default_rng(3).standard_normal((3000, 8))
    points[100:] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist())).coalesce(2)
    original_routed = neighbours._routed
    index = build_index(vectors_df, sample_size=300, shard_bytes=300_000)
    shuffled_dfs = []
    monkeypatch.setattr(
        neighbours,
        "_routed",
        lambda *args: shuffled_dfs.append(original_routed(*args)) or shuffled_dfs[0],
    )
    results = sorted(
        search(index, vectors_df.filter("vec_id % 50 = 0"), radius=CODE_BITS).collect()
    )
    assert [row.neighbour_id for row in results] == [
        vec_id
        for query_id in range(0, 3000, 50)
        for _, vec_id in nearest(points, query_id)
    ]
    assert index.rows.count() == 3000 and shuffled_dfs[0].filter(
        "NOT asks"
    ).count() == 4 * (99 + 11)


def test_widens_radius_only_for_queries_with_too_few_candidates(spark):
    points = np.random.default_rng(2).standard_normal((60, 24))
    points[40:] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist())).coalesce(1)
    results = sorted(
        search(
            build_index(vectors_df), vectors_df.filter("vec_id < 2"), radius=16
        ).collect()
    )
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in (0, 1) for rank in range(1, 11)
    ]
    assert [row.neighbour_id for row in results[:10]] == list(range(40, 50))


def test_shuffle_size_scales_roughly_linearly_on_clustered_vectors(spark):
    def build_clustered_index(num_rows: int):
        rng = np.random.default_rng(num_rows)
        points = rng.standard_normal((num_rows // 25, 64)).repeat(
            25, axis=0
        ) + rng.normal(0, 0.1, (num_rows, 64))
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(num_rows), "embedding": list(points)})
        ).coalesce(2)
        return build_index(vectors_df, shard_bytes=50_000)

    # A very small radius skips some tables entirely, so search both indexes with a radius that probes all four.
    indexes = [build_clustered_index(1000), build_clustered_index(10_000)]
    radius = max(neighbours.SUBSTRINGS, *(index.radius for index in indexes))
    small_count, large_count = (
        neighbours._routed(index, index.rows.filter("id % 100 = 0"), radius).count()
        for index in indexes
    )
    assert large_count < min(12 * small_count, 4.5 * 10_000)


def test_skips_invalid_vectors_and_searches_each_dimensionality_separately(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [4.0, 4.0]),
    ]
    valid_rows += [(20, [1.0, 1.0, 1.0]), (4, [-1.0, 1.0, 1.0]), (21, [7.0])]
    vectors_df = with_clashing_columns(
        make_vectors_df(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        ),
        "rank",
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 5.0),
        (20, 1, 4, 2.0),
    ]


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir("sf0.1"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    points = np.array([row.embedding for row in rows])
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 100)
        for _, vec_id in nearest(points, query_id)
    }
    retrieved = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_embeddings(spark, sample_dir("sf0.1")).collect()
    }
    assert len(retrieved) == len(ground_truth)
    assert len(retrieved & ground_truth) / len(ground_truth) >= 0.9
