"""Pure-Python reference implementation of k-means (Lloyd's algorithm), with synthetic test embeddings."""

import hashlib
import math
import random

import numpy as np

INVALID_VECTORS = [
    None,
    [None] + [0.5] * 63,
    [0.5] * 63 + [math.nan],
    [math.inf] * 64,
    [-math.inf] + [0.0] * 63,
]


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>, label int"
    ).repartition(3)


def generate_edge_case_rows(count: int) -> list[tuple]:
    """Generate embeddings where a third are identical and many others lie on a coarse grid to force distance ties."""
    rng = random.Random(count)
    samplers = (
        lambda: -0.25,
        lambda: rng.choice([-1 / 64, 0.0, 1 / 64]),
        lambda: float(np.float32(rng.gauss(0, 0.2))),
    )
    vectors = [[samplers[index % 3]() for _ in range(64)] for index in range(count)]
    vectors += [[0.0] * 64, [30_000.0] * 64, *INVALID_VECTORS]
    ids = rng.sample(range(-50, 10 * count), len(vectors))
    return [
        (vec_id, vector, rng.choice([1, 2, None]))
        for vec_id, vector in zip(ids, vectors)
    ]


def quantize_vectors(rows: list[tuple], scale: int) -> dict[int, list[int]]:
    return {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector, _ in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def refine_centroids(
    points: list[list[int]], centroids: list[list[int]], num_iterations: int
) -> list[list[int]]:
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
            for centroid, cluster in zip(centroids, clusters)
        ]
    return centroids


def digest(*values) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
