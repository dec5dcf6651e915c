"""Tests for toxicity filtering. The insults and their obfuscated variants are synthetic test data."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from daybreak.llm import deobfuscation, jobs
from daybreak.llm.arrays import to_code_points
from daybreak.llm.toxicity import (
    STEM_LENGTHS,
    WINDOW_WORDS,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["idiot", "stupid", "loser", "moron"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "idiooooot": "idiot",
    "s.t.u.p.i.d": "stupid",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "l 0 s 3 r": "loser",
    "mmoorroonn": "moron",
    "mo-ron": "moron",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def example(number: int) -> str:
    insults = random.Random(number).choices(INSULTS, k=2 * (number % 5 == 0))
    return " ".join([generate_text(20, number), *insults, generate_text(20, -number)])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*enumerate(map(example, range(600))), (None, None)])
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(docs_df, make_labels_df(spark, labels), max_examples=400)


def test_deobfuscation_restores_words_and_only_lowercases_plain_text(model):
    plain_texts = [
        "",
        "Call 555 1234, then stop!",
        "a $ sign | and ***",
        "Thing erre.\nİ 語",
    ]
    texts = [f"He, {obfuscated}. Then" for obfuscated in OBFUSCATIONS] + plain_texts
    assert deobfuscation.deobfuscate(pa.array(texts), model.spelling).to_pylist() == [
        *(f"he, {expected}. then" for expected in OBFUSCATIONS.values()),
        *(text.lower() for text in plain_texts),
    ]


def generate_obfuscated_word(length: int, seed: int) -> str:
    return "t" + "".join(
        random.Random(seed).choices(
            ["e", "o", "r", "d", "1", "0", "3", "-n", "ü"], k=length
        )
    )


def build_lattice(word: str, model) -> tuple:
    """Return a word's candidate characters, their channel costs, and a path cost function."""
    codes, _ = to_code_points([word + "\n"])
    candidates, channel_costs = (
        part[:-1]
        for part in deobfuscation._build_lattice(
            codes, deobfuscation._find_obfuscated_spans(codes)[0]
        )
    )

    def path_cost(path):
        total = sum(
            channel_costs[i][candidates[i] == code].min() for i, code in enumerate(path)
        )
        history = np.array([[0, 0, 32]], np.uint32)
        for code in [*path, 32]:
            history, surprisal = deobfuscation._advance_histories(
                history, np.array([code], np.uint32), model.spelling
            )
            total += surprisal[0]
        return total

    return candidates, channel_costs, path_cost


@pytest.mark.parametrize(
    "word",
    [
        "1d1oot",
        "t h 3",
        "a*1b",
        "rrree",
        *(generate_obfuscated_word(6, seed) for seed in range(8)),
    ],
)
def test_viterbi_finds_minimum_cost_path(model, word):
    candidates, channel_costs, path_cost = build_lattice(word, model)
    paths = product(
        *(
            options[np.isfinite(costs)]
            for options, costs in zip(candidates, channel_costs)
        )
    )
    best_path = deobfuscation._viterbi(
        candidates, channel_costs, np.array([len(word)]), model.spelling
    )
    assert path_cost(best_path) == pytest.approx(min(map(path_cost, paths)))


@pytest.mark.parametrize("length", [1, 5, 300])
def test_single_and_batched_viterbi_have_equal_path_cost(model, length):
    candidates, channel_costs, path_cost = build_lattice(
        word := generate_obfuscated_word(length, length), model
    )
    batched_path = deobfuscation._viterbi(
        candidates, channel_costs, np.array([len(word)]), model.spelling
    )
    assert path_cost(
        deobfuscation._viterbi_single(candidates, channel_costs, model.spelling)
    ) == pytest.approx(path_cost(batched_path))


def test_deobfuscates_word_at_any_offset_in_long_span(model):
    spans = pa.array(
        [
            f"{'thing-' * num_words}{'x' * pad_length}-1d10t"
            for num_words in (7, 15, 21, 60)
            for pad_length in range(1, 3)
        ]
    )
    assert all(
        text.endswith("-idiot")
        for text in deobfuscation.deobfuscate(spans, model.spelling).to_pylist()
    )


def test_score_is_maximum_over_sliding_windows(model):
    rng = random.Random(0)
    weights = dict(zip(model.cues.to_pylist(), model.weights))
    vocabulary = [*generate_text(400, 1).split(), "idiots", "loser,moron", "(stupid)"]
    texts = [
        " ".join(rng.choices(vocabulary, k=length))
        for length in (0, 1, 200, 255, 300, 900, 2000, 2000)
    ]
    deobfuscated, scores = model.judge(pa.array(texts))
    for text, score in zip(deobfuscated.to_pylist(), scores):
        stem_sets = (
            {f"{word} ", *(word[:n] for n in STEM_LENGTHS)}
            for word in re.findall("[a-z]+", text)
        )
        word_weights = [
            sum(weights.get(stem, 0) for stem in stems) for stems in stem_sets
        ]
        max_window_sum = max(
            sum(word_weights[start : start + WINDOW_WORDS])
            for start in range(len(word_weights) + 1)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.bias - max_window_sum)), rel=1e-12, abs=1e-15
        )


def test_obfuscated_and_plain_insults_score_equally(spark, model):
    def score_words(words):
        texts = [
            f"{generate_text(20, 1000)} {word} {word} {generate_text(20, 1001)}"
            for word in words
        ]
        return [
            row.score
            for row in score_toxicity(
                make_documents_df(spark, enumerate(texts)), model
            ).collect()
        ]

    assert score_words(OBFUSCATIONS) == score_words(OBFUSCATIONS.values())
    assert min(score_words(INSULTS)) > 0.9 > 0.1 > max(score_words(["thing", "there"]))


def test_classifies_unseen_texts_correctly(spark, model):
    scored_df = score_toxicity(
        make_documents_df(
            spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1500)]
        ),
        model,
    )
    assert [row.doc_id for row in scored_df.filter("score >= 0.5").collect()] == list(
        range(1000, 1500, 5)
    )


def test_scores_and_filters_edge_case_texts(spark, model):
    trailing_insults = generate_text(100_000, 7) + " idiot moron"
    rows = [
        (0, None),
        (1, ""),
        (2, trailing_insults),
        (3, "a1" * 100_000),
        (None, "thing"),
        (None, "thing"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "score")
    scored = score_toxicity(docs_df, model).collect()
    assert scored[0].score == scored[1].score == min(row.score for row in scored) > 0
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (doc_id, "score") for doc_id in (0, 1, 3, None, None)
    ]
    assert preserves_clashing_columns(scored)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_drops_no_rows_when_training_labels_lack_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, "123"), (2, None)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_held_out_accuracy_on_sample_corpus_with_and_without_obfuscation(
    spark, sample_dir
):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, sample_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    model = jobs.fit_toxicity(spark, docs_df, sample_dir("sf0.1"))
    held_out_df = docs_df.filter(jobs.IS_HELD_OUT).fillna("")
    rows = held_out_df.join(labels_df, "doc_id").orderBy("doc_id").collect()
    clean, toxic = (
        [row.text for row in rows if row.toxic == label] for label in (0, 1)
    )

    def get_flagged(texts) -> list[str]:
        return [
            text
            for text, score in zip(texts, model.judge(pa.array(texts))[1])
            if score >= 0.5
        ]

    # Label noise caps recall: about 6% of the sample's toxic labels are on texts with no insult to detect.
    assert len(true_positives := get_flagged(toxic)) > 0.9 * len(toxic)
    assert len(get_flagged(clean)) < 0.005 * len(clean)
    padding = " ".join(" ".join(clean).split()[:20_000])
    perturbations = {
        "leetspeak": lambda text: text.translate(str.maketrans("oieas", "01345")),
        "hyphens": lambda text: text.replace(" ", "-"),
        "spaced out": lambda text: " ".join("".join(text.split())),
        "padded": lambda text: f"{text} {padding}",
    }
    detection_rates = {
        name: len(get_flagged(list(map(perturb, true_positives)))) / len(true_positives)
        for name, perturb in perturbations.items()
    }
    assert min(detection_rates.values()) > 0.93, detection_rates
