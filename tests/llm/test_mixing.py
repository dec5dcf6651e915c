import random
from collections import Counter
from fractions import Fraction

import pytest

from daybreak.llm import jobs
from daybreak.llm.mixing import mix_sources, repeat_rows
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    preserves_clashing_columns,
    seeded_hash,
    with_clashing_columns,
)


def make_documents_by_source(spark, sizes_by_source: dict):
    rows = [
        ("w " * size, None, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def weights(spark, source_weights: dict):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def reference_targets(sizes: Counter, source_weights: dict, max_epochs: int) -> dict:
    uncapped_weights = {
        source: source_weights[source] for source in sizes if source_weights.get(source)
    }
    capped_targets = {}
    while True:
        remaining = sizes.total() - sum(capped_targets.values())
        shares = {
            source: Fraction(remaining * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return dict.fromkeys(sizes, 0) | capped_targets | shares
        capped_targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        del uncapped_weights[over_cap[0]]


@pytest.mark.parametrize("seed, max_epochs", [(1, 3), (2, 2)])
def test_mix_matches_reference_on_random_corpus(spark, seed, max_epochs):
    rng = random.Random(seed)
    sources = [None, *"abcdefghijk"]
    sizes = Counter()
    source_weights = {source: rng.randint(1, 5) for source in sources} | {"c": 0}
    doc_sources = rng.choices(
        sources, [0.65**rank for rank in range(len(sources))], k=3000
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 60) or None, None, source)
        for doc_id, source in enumerate(doc_sources)
    ]
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes, source_weights, max_epochs)
    expected = {}
    assert (
        2 < sum(targets[source] == max_epochs * sizes[source] for source in sizes) < 10
    )

    remaining = {source: targets[source] % sizes[source] for source in sizes}
    for doc_id, text, _, source in sorted(
        rows, key=lambda row: seeded_hash(seed, *row[:2])
    ):
        size = len((text or "").split())
        copies = targets[source] // sizes[source] + (size <= 2 * remaining[source])
        remaining[source] -= size
        expected[doc_id] = (
            size,
            sizes[source],
            pytest.approx(float(targets[source])),
            size * copies,
        )

    mixed_rows = mix_sources(
        make_documents_df(spark, rows),
        weights(spark, source_weights),
        max_epochs=max_epochs,
        seed=seed,
    ).collect()
    assert {
        row.doc_id: (row.size, row.source_size, row.target, row.size * row.copies)
        for row in mixed_rows
    } == expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Equal shares would be 333 words. Capping "tiny" at 30 pushes "small" over its own cap of 420.
    docs_df = make_documents_by_source(
        spark, {"tiny": [10], "small": [10] * 14, "large": [10] * 85}
    )
    mixed_df = mix_sources(docs_df, weights(spark, {"tiny": 1, "small": 1, "large": 1}))
    rows = mixed_df.collect()
    assert {row.source: row.target for row in rows} == {
        "tiny": 30,
        "small": 420,
        "large": 550,
    }
    assert Counter((row.source, row.copies) for row in rows) == {
        ("tiny", 3): 1,
        ("small", 3): 14,
        ("large", 1): 55,
        ("large", 0): 30,
    }
    assert Counter(row.epoch for row in repeat_rows(mixed_df).collect()) == {
        0: 70,
        1: 15,
        2: 15,
    }


def test_sample_is_near_target_and_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_by_source(
        spark, {"hot": [1 + i % 40 for i in range(3000)], None: [7] * 2000}
    )

    def sample_and_check(df, seed):
        mixed_rows = mix_sources(
            df, weights(spark, {"hot": 2, None: 1}), seed=seed
        ).collect()
        for source, target in {row.source: row.target for row in mixed_rows}.items():
            assert (
                abs(
                    sum(
                        row.size * row.copies
                        for row in mixed_rows
                        if row.source == source
                    )
                    - target
                )
                <= 20
            )
        return {row.doc_id: row.copies for row in mixed_rows}

    assert (
        sample_and_check(docs_df, 1)
        == sample_and_check(docs_df.repartition(7), 1)
        != sample_and_check(docs_df, 2)
    )


def test_handles_edge_case_rows_and_budget_exceeding_caps(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "blank"),
        (None, "x " * 200_000, None, "unweighted"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows + [(3, "one word\ttwo", None, "a")] * 2),
        "size",
        "copies",
    )
    mixed_rows = mix_sources(
        docs_df, weights(spark, {"a": 1, "blank": 5, "absent": 1})
    ).collect()
    assert preserves_clashing_columns(mixed_rows)
    assert Counter(
        (row.doc_id, row.size, row.target, row.copies) for row in mixed_rows
    ) == {(1, 0, 12, 3): 1, (2, 0, 0, 0): 1, (None, 200_000, 0, 0): 1, (3, 2, 12, 3): 2}


def test_job_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    docs_df = make_documents_by_source(
        spark, {source: [7] * 10 for source in ("b", None, "é", "Z")}
    )
    rows = jobs.source_mix(spark, write_data_dir(tmp_path, documents=docs_df)).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"Z": 40, "b": 80, "é": 120, None: 40}
    )
    assert sum(row.taken for row in rows if row.source == "é") == 119
