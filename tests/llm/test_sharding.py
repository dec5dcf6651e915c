import math
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from daybreak.llm import sharding
from daybreak.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    make_documents_df,
    preserves_clashing_columns,
    seeded_hash,
    with_clashing_columns,
)


def reference_shuffle(
    partitions: list[list[int]], num_shards: int, num_segments: int, seed: int
) -> list[int]:
    """Permute each partition, route IDs by the matrix, then permute each segment. Return the IDs in shard order."""

    def signed_hash(*values: int) -> int:
        return (seeded_hash(seed, *values) ^ 2**63) - 2**63

    matrix = CommunicationMatrix.plan(
        np.array(list(map(len, partitions))), num_shards, num_segments, seed
    )
    segments = [[] for _ in range(num_shards * num_segments)]
    for partition_id, ids in enumerate(partitions):
        permuted = sorted(
            (signed_hash(doc_id, row_id), doc_id)
            for row_id, doc_id in enumerate(ids, partition_id << 33)
        )
        outgoing = (
            (signed_hash(row_id), doc_id)
            for row_id, (_, doc_id) in enumerate(permuted, partition_id << 33)
        )
        for segment, count in zip(segments, matrix.row(partition_id)):
            segment += islice(outgoing, count)
    return [doc_id for segment in segments for _, doc_id in sorted(segment)]


def test_shuffle_matches_reference_on_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SEGMENTS_PER_TASK", 3)
    df = (
        spark.range(0, 3000, 1, 6)
        .filter("pmod(hash(id), 3000) < id - 600")
        .selectExpr("id DIV 2 AS doc_id")
    )
    assignments = df.selectExpr("doc_id", "spark_partition_id()").collect()
    partitions = [
        [doc_id for doc_id, partition_id in assignments if partition_id == i]
        for i in range(6)
    ]
    expected = reference_shuffle(
        partitions, 3, int(spark.conf.get("spark.sql.shuffle.partitions")), seed=5
    )
    sharded = sorted(
        shuffle_into_shards(df, 3, seed=5).select("shard", "slot", "doc_id").collect()
    )
    assert [row.doc_id for row in sharded] == expected


def test_reference_shuffle_is_uniform_over_permutations():
    counts = Counter(
        tuple(reference_shuffle([[0], [1, 2, 3]], 2, 1, seed)) for seed in range(4800)
    )
    # 49.7 is the chi-squared critical value for 23 degrees of freedom at p = 0.001.
    assert (
        len(counts) == 24
        and sum((count - 200) ** 2 / 200 for count in counts.values()) < 49.7
    )


def test_samples_follow_hypergeometric_distribution():
    rng, trials = np.random.default_rng(0), 20_000
    counts = Counter(
        tuple(sample_hypergeometric(rng, np.array([3, 4, 2]), 4)) for _ in range(trials)
    )
    for (first, second, third), count in counts.items():
        probability = (
            math.comb(3, first)
            * math.comb(4, second)
            * math.comb(2, third)
            / math.comb(9, 4)
        )
        assert first + second + third == 4
        assert count / trials == pytest.approx(probability, abs=0.01)


def test_separately_sampled_matrix_rows_match_marginals_for_billions_of_records():
    sizes = np.array([0, 7, 30_000_000_000, 1, 0, 9_000_000_000, 12_345])
    matrix = CommunicationMatrix.plan(sizes, shards=8, segments=5, seed=-3)
    rows = np.stack([matrix.row(partition_id) for partition_id in range(len(sizes))])
    assert rows.min() >= 0
    assert rows.sum(axis=1).tolist() == sizes.tolist()
    assert rows.sum(axis=0).tolist() == matrix.segment_sizes.ravel().tolist()


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    df = spark.range(0, 4003, 1, 5).withColumnRenamed("id", "doc_id")

    def collect_assignments(seed):
        return [
            (row.shard, row.slot)
            for row in sorted(shuffle_into_shards(df, 8, seed=seed).collect())
        ]

    assignments = collect_assignments(1)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(8) for slot in range(500 + (shard < 3))
    ]
    for values in zip(*assignments):
        assert abs(np.corrcoef(values, range(4003))[0, 1]) < 0.06
        assert abs(np.corrcoef(values[1:], values[:-1])[0, 1]) < 0.06
    assert assignments == collect_assignments(1) != collect_assignments(2)


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [(None, None), (1, ""), (1, ""), (2, "long " * 200_000)]
    sharded_df = shuffle_into_shards(
        with_clashing_columns(make_documents_df(spark, rows), "slot"), 8
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row.shard, row.slot) for row in written) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assert preserves_clashing_columns(written)
