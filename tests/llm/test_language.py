import math
from collections import Counter

import pytest

from daybreak.llm import char_model, jobs
from daybreak.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_char_model import ngrams, reference_probability


def make_examples(languages, seeds):
    return [
        (seed, generate_text(10 + seed % 60, seed, language), language)
        for language in languages
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (0, "unlabelled", None), (0, "123", "digits")]
    return fit_language_model(
        with_clashing_columns(
            make_documents_df(
                spark, make_examples(["aa", "bb"], range(2000)) + invalid_rows
            )
        )
    )


def test_rejects_unknown_languages_with_false_rejection_rate_near_target(spark, model):
    held_out_df = make_documents_df(
        spark, make_examples(["aa", "bb", "cc"], range(5000, 5500))
    )
    predictions = identify_languages(held_out_df, model, reject_share=0.05).collect()
    known_rows = [row for row in predictions if row.lang != "cc"]
    assert all(row.nearest_language == row.lang for row in known_rows)
    assert (
        0.02 < sum(row.language == "und" for row in known_rows) / len(known_rows) < 0.09
    )
    assert {row.language for row in predictions if row.lang == "cc"} == {"und"}


def test_handles_edge_case_texts(spark, model):
    mostly_bb_text = (
        generate_text(2000, 1, "aa") + " " + generate_text(400_000, 1, "bb")
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + ́!"),
        (3, "語"),
        (4, mostly_bb_text),
        (None, "thing"),
        (None, "thing"),
    ]
    predictions = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows), "language"), model
    ).collect()
    assert [
        (row.nearest_language, row.language, row.confidence) for row in predictions[:3]
    ] == [("und", "und", 0)] * 3
    assert (
        predictions[3].nearest_language in ("aa", "bb")
        and predictions[3].language == "und"
    )
    assert predictions[4].nearest_language == "bb"
    assert predictions[5] == predictions[6]
    assert preserves_clashing_columns(predictions)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "same text", "y"), (2, "same text", "x")])
    prediction = identify_languages(docs_df, fit_language_model(docs_df)).first()
    assert (prediction.language, prediction.confidence) == ("x", 0.5)
    assert (
        identify_languages(docs_df, fit_language_model(docs_df.limit(0)))
        .first()
        .nearest_language
        == "und"
    )


@pytest.mark.parametrize("ngrams_per_task", [300, char_model.NGRAMS_PER_TASK])
def test_predictions_match_reference_whether_or_not_models_fit_in_one_task(
    spark, monkeypatch, ngrams_per_task
):
    monkeypatch.setattr(char_model, "NGRAMS_PER_TASK", ngrams_per_task)
    train_texts = {
        "large": generate_text(300, 0),
        "small": "ein kleiner text",
        "other": generate_text(40, 0, "cc"),
    }
    model = fit_language_model(
        make_documents_df(
            spark, [(0, text, language) for language, text in train_texts.items()]
        )
    )
    assert isinstance(model.models, dict) == (ngrams_per_task > 300)

    texts = [
        None,
        "12 + 3",
        "kein Text!",
        "kein Text!",
        generate_text(5, 1),
        generate_text(4, 1, "cc") + " 語",
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, enumerate(texts)), "key", "verdict", "characters"
    )
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert preserves_clashing_columns(predictions) and [
        row.nearest_language for row in predictions[:2]
    ] == ["und", "und"]
    counts_by_lang = {
        language: Counter(ngrams(text)) for language, text in train_texts.items()
    }
    for row, grams in zip(predictions[2:], map(ngrams, texts[2:]), strict=True):
        cost, language = min(
            (
                sum(-math.log(reference_probability(counts, gram)) for gram in grams),
                lang,
            )
            for lang, counts in counts_by_lang.items()
        )
        assert (row.nearest_language, row.characters) == (language, len(grams))
        assert row.cross_entropy == pytest.approx(cost / len(grams))


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    ground_truth = collect_by_id(jobs.read_corpus_table(spark, sample_dir("sf0.01")))
    held_out = (
        jobs.language_predictions(spark, sample_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.lang_pred == ground_truth[row.doc_id].lang for row in held_out)
        / len(held_out)
        > 0.95
    )
