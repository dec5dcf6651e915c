import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from daybreak.llm import jaccard_join
from daybreak.llm.components import connected_components
from daybreak.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    link_near_duplicates,
)
from daybreak.llm.parity_sketch import JaccardSimilarity
from daybreak.llm.workspace import Workspace
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates() -> list[str]:
    """Generate chains of lightly edited texts so that many pairs fall on either side of the similarity thresholds."""
    rng = random.Random(3)
    footer = generate_text(50, 1000)
    texts = [
        generate_text(num_words, num_words)
        for num_words in (1, 2, 4, 7, 12, 20, 33, 50, 80, 130, 400)
    ]
    texts += [
        f"{generate_text(num_words, -num_words)} {footer}" for num_words in range(1, 30)
    ]
    while len(texts) < 400:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    texts: list[str], width: int, threshold_pct: int
) -> dict[tuple[int, int], float]:
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(("width", "percent"), [(1, 50), (3, 90), (5, 80), (2, 100)])
def test_similar_sets_share_blocking_key_and_satisfy_hamming_bound(width, percent):
    similarity = JaccardSimilarity(width, Fraction(percent, 100))
    texts = generate_near_duplicates()[:150]
    for pair in brute_force_similar_pairs(texts, width, percent):
        small, large = sorted(
            (similarity.hashes(texts[doc_id].encode()) for doc_id in pair), key=len
        )
        band = similarity.bands(len(small))[0][0]
        bounds = [
            dict(similarity.bands(len(hashes)))[band] for hashes in (small, large)
        ]
        keys = [
            set(similarity.block_keys(hashes, band, bound))
            for hashes, bound in zip((small, large), bounds)
        ]
        sketches = [
            int.from_bytes(similarity.bits(hashes, band)) for hashes in (small, large)
        ]
        assert keys[0] & keys[1]
        assert (
            (sketches[0] ^ sketches[1]).bit_count()
            <= len(set(small) ^ set(large))
            <= min(bounds)
        )


@pytest.mark.parametrize(
    ("width", "percent", "tile_side", "proposals"), [(3, 90, 512, 4), (5, 80, 4, 1)]
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, tile_side, proposals
):
    monkeypatch.setattr(jaccard_join, "FIRST_PROPOSALS", proposals)
    texts = generate_near_duplicates()
    docs_df = make_documents_df(spark, enumerate(texts))
    rows_by_id = collect_by_id(
        group_near_duplicates(
            docs_df, shingle_words=width, threshold=percent / 100, tile_side=tile_side
        )
    )
    expected = reference_connected_components(
        len(texts), brute_force_similar_pairs(texts, width, percent)
    )
    assert [rows_by_id[doc_id].component_id for doc_id in range(len(texts))] == expected


def test_links_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates()
    edges_df, membership_df = link_near_duplicates(
        make_documents_df(spark, enumerate(texts)), tile_side=8
    )
    assert dict(membership_df.collect()) == {
        doc_id: texts.index(text) for doc_id, text in enumerate(texts)
    }
    assert sorted(map(tuple, edges_df.collect())) == [
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(texts, 5, 80).items()
        if all(texts.index(texts[doc_id]) == doc_id for doc_id in pair)
    ]


def test_large_near_duplicate_group_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    original_verify = jaccard_join._SimilarityJoin._verify
    pair_counts = []

    def verify_and_count(join, pairs_df):
        verified_df = original_verify(join, pairs_df)
        pair_counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_verify", verify_and_count)
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"{generate_text(100, 0)} reply {doc_id}") for doc_id in range(3000)],
    )
    assert {row.component_id for row in group_near_duplicates(docs_df).collect()} == {0}
    assert sum(pair_counts) < 2 * 3000


def test_grouping_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(12)]
    long_text = generate_text(200_000, 5)
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:11]).upper()),
        (3, " ".join(words[:10])),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "É b"),
        (8, "é b"),
        (9, "É  B"),
        (9, "É  B"),
        (None, "É b"),
    ]
    rows += [
        (20, long_text),
        (21, f"{long_text} end"),
        (22, long_text[: len(long_text) // 2]),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "n_shingles")
    groups = group_near_duplicates(docs_df, shingle_words=3, threshold=0.9).collect()
    assert Counter((row.doc_id, row.component_id) for row in groups) == Counter(
        [
            (1, 1),
            (2, 1),
            (3, 3),
            (4, 4),
            (5, 5),
            (6, 6),
            (7, 7),
            (8, 8),
            (9, 7),
            (9, 7),
            (None, 7),
            (20, 20),
            (21, 20),
            (22, 22),
        ]
    )
    assert {row.doc_id: row.n_shingles for row in groups}.items() >= {
        1: 10,
        2: 9,
        4: 0,
        6: 0,
        7: 1,
    }.items()


def test_keeps_one_row_per_group(spark):
    text = generate_text(100, 1)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (2, "other"),
        (7, None),
        (8, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        [(2, f"{text} more"), (2, "other"), (7, None), (8, None)]
    )
    assert preserves_clashing_columns(deduped_rows)


@pytest.mark.parametrize("bitmap_words", [1, 1 << 21])
def test_deduplication_is_independent_of_bitmap_size(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(jaccard_join, "_BITMAP_WORDS", bitmap_words)
    texts = generate_near_duplicates() + ["", "", " ", " ", "\n", "\n"]
    deduped_rows = drop_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    representative_ids = set(
        reference_connected_components(
            len(texts), brute_force_similar_pairs(texts, 5, 80)
        )
    )
    assert sorted(row.doc_id for row in deduped_rows) == sorted(representative_ids)


def test_connected_components_of_shuffled_path_graphs(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        sorted(pair, reverse=True)
        for path in (nodes[:45], nodes[45:])
        for pair in zip(path, path[1:])
    ]
    with Workspace(spark) as workspace:
        component_by_node = dict(
            connected_components(
                spark.createDataFrame(edges, "high long, low long"), workspace
            ).collect()
        )
    assert [
        component_by_node.get(node, node) for node in range(60)
    ] == reference_connected_components(60, edges)
