from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from daybreak.llm import jobs
from daybreak.llm.slice_masks import SliceMasks
from daybreak.llm.vector_codes import (
    Quantiser,
    compress_vectors,
    decompress_vectors,
    fit_quantiser,
)
from tests.llm import plain_lloyd
from tests.llm.corpora import write_data_dir, with_clashing_columns
from tests.llm.plain_lloyd import make_embeddings_df


@pytest.mark.parametrize(
    "entries, spread", [(1, 5), (2, 1), (64, 2), (65, 1000), (256, 3), (256, 10**8)]
)
def test_slice_masks_match_brute_force_hypercube_and_nearest_neighbour_search(
    entries, spread
):
    rng = np.random.default_rng(entries)
    codebook = rng.integers(-spread, spread, (entries, 5))
    points = rng.integers(-2 * spread, 2 * spread, (700, 5))
    deltas = points[:, None] - codebook
    radii = rng.integers(0, 3 * spread, 700)
    masks = SliceMasks(codebook)
    membership = np.unpackbits(
        masks.within(points, radii).view(np.uint8), axis=1, bitorder="little"
    )
    assert np.array_equal(
        membership.nonzero(), (np.abs(deltas).max(axis=2) <= radii[:, None]).nonzero()
    )
    distances = np.square(deltas).sum(axis=2)
    assert np.array_equal(
        masks.nearest(points), (distances.argmin(axis=1), distances.min(axis=1))
    )


def test_prunes_most_candidates_for_points_near_codebook():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-400, 400, (256, 16))
    distances = SliceMasks(codebook)._measure_candidates(
        codebook + rng.integers(-20, 20, codebook.shape)
    )
    assert (distances < np.iinfo(np.int64).max).mean() < 0.02


def test_embedding_codes_job_matches_reference_implementation(spark, tmp_path):
    rows = plain_lloyd.generate_edge_case_rows(330)
    grid_vectors = dict(sorted(plain_lloyd.quantize_vectors(rows, 1024).items()))
    subspaces = [
        [vector[start : start + 16] for vector in grid_vectors.values()]
        for start in range(0, 64, 16)
    ]
    codebooks = [
        plain_lloyd.refine_centroids(points, points[:256], 4) for points in subspaces
    ]
    assignments = zip(
        *(
            [plain_lloyd.nearest(point, codebook) for point in points]
            for points, codebook in zip(subspaces, codebooks)
        )
    )
    encoded = {
        vec_id: (bytes(n for _, n in matches).hex(), sum(d for d, _ in matches))
        for vec_id, matches in zip(grid_vectors, assignments)
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    label_errors = Counter()
    for vec_id, (_, error) in encoded.items():
        label_errors[labels[vec_id]] += error
    digest = plain_lloyd.digest(*np.ravel(codebooks))

    result_df = jobs.embedding_codes(
        spark, write_data_dir(tmp_path, embeddings=make_embeddings_df(spark, rows))
    )
    assert sorted(result_df.collect()) == [
        (i, *encoded[i], label_errors[labels[i]], digest) for i in grid_vectors
    ]


def test_short_vectors_and_duplicate_rows_round_trip_within_quantisation_step(spark):
    vectors = [
        (1, [0.5, -0.3, 0.1]),
        (1, [0.5, -0.3, 0.1]),
        (None, [0.9]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
    ]
    df = with_clashing_columns(
        make_embeddings_df(spark, [(*row, None) for row in vectors]).drop("label"),
        "error",
    )
    quantiser = fit_quantiser(df, parts=2, rounds=1)
    decompressed = (
        decompress_vectors(compress_vectors(df, quantiser), quantiser)
        .orderBy("vec_id")
        .collect()
    )
    assert [
        (row.vec_id, bytes(row.code), row.error, row["a.b"]) for row in decompressed
    ] == [
        (None, b"\3\2", 0, "a.b"),
        (1, b"\0\0", 0, "a.b"),
        (1, b"\0\0", 0, "a.b"),
        (2, b"\2\2", 0, "a.b"),
    ]
    for row in decompressed:
        assert row.approximation == pytest.approx(
            [*row.embedding, 0, 0, 0, 0][:4], abs=0.51 / 1024
        )
    assert (
        decompress_vectors(spark.sql("SELECT binary(NULL) AS code"), quantiser)
        .first()
        .approximation
        is None
    )
    with pytest.raises(PythonException, match="as long as these"):
        compress_vectors(
            make_embeddings_df(spark, [(1, [0.0] * 5, None)]), quantiser
        ).collect()


def test_rejects_vectors_that_overflow_exact_distances(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        fit_quantiser(make_embeddings_df(spark, [(1, [1e30] * 4, None)]))


def test_quantiser_round_trips_through_parquet(spark, tmp_path):
    codebooks = np.random.default_rng(0).integers(-999, 999, (3, 5, 2))
    Quantiser(codebooks, 512).table(spark).repartition(3).write.parquet(
        str(tmp_path / "model")
    )
    loaded = Quantiser.from_table(spark.read.parquet(str(tmp_path / "model")))
    assert (loaded.codebooks.tolist(), loaded.scale) == (codebooks.tolist(), 512)
