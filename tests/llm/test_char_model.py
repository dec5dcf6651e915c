import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybreak.llm import char_model
from daybreak.llm.char_model import ORDER
from tests.llm.corpora import generate_text

TEXTS = [generate_text(60, seed) for seed in range(5)] + [
    "",
    "42!",
    "Ünd so... WEITER",
    "x",
]


def ngrams(text: str) -> list[str]:
    padded = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def to_code_points(grams: list[str]) -> np.ndarray:
    return np.array(
        [[ord(character) for character in gram] for gram in grams], np.uint32
    )


def reference_probability(counts: Counter, gram: str) -> float:
    if not gram:
        return 1 / 65536
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[gram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def count(spark, examples: list[tuple[str, str]]):
    return char_model.count_ngrams(
        spark.createDataFrame(examples, "label string, text string")
    )


@pytest.fixture(scope="module")
def counts(spark):
    return count(spark, [("all", text) for text in TEXTS])


def test_counts_and_probabilities_match_reference(counts):
    expected = Counter(gram for text in TEXTS for gram in ngrams(text))
    assert {row.gram: row["count"] for row in counts.collect()} == expected
    grams = ngrams(generate_text(8, 99) + " weiter quiz 語")
    costs = (
        char_model.estimate_models(counts).load()["all"].costs(to_code_points(grams))
    )
    assert costs == pytest.approx(
        [-math.log(reference_probability(expected, gram)) for gram in grams]
    )


def test_probabilities_sum_to_one(counts):
    model = char_model.estimate_models(counts).load()["all"]
    for context in (" th", "ing", "zzz"):
        grams = np.column_stack(
            [
                np.tile(to_code_points([context]), (65536, 1)),
                np.arange(65536, dtype=np.uint32),
            ]
        )
        assert np.exp(-model.costs(grams)).sum() == pytest.approx(1)


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(char_model, "CHUNK_CHARACTERS", 50)
    actual = [[] for _ in TEXTS]
    for grams, gram_indices, offsets in char_model.iter_ngram_chunks(pa.array(TEXTS)):
        for doc_grams, start, end in zip(actual, offsets, offsets[1:]):
            doc_grams += [
                "".join(map(chr, gram)) for gram in grams[gram_indices[start:end]]
            ]
    assert actual == [ngrams(text) for text in TEXTS]
