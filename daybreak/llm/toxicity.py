"""Toxicity scores for texts whose disguises have been undone by :mod:`~daybreak.llm.deobfuscation`.

The score is a sparse logistic regression on *cues*: words and word beginnings that are much more frequent in
toxic texts. A text scores as its worst window of words, and cue weights are never negative, so no amount of
friendly wording around an insult can make up for it.

The character model behind the decoding is counted on the whole corpus. Insults are rare there, but they are what
people disguise, so the words among the cues are then added with as much weight as all of the corpus has.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from daybreak.llm import char_model
from daybreak.llm.arrays import lengths_to_offsets, concat_ranges
from daybreak.llm.char_model import CharModel
from daybreak.llm.columns import column, text_or_empty
from daybreak.llm.deobfuscation import deobfuscate, spelling_alphabet
from daybreak.llm.sampling import bounded_sample
from daybreak.llm.tasks import with_computed_columns, iter_slices
from daybreak.operators.frames import create_small_df, union_all
from daybreak.session import run_in_parallel
from daybreak.sources.scratch import checkpoint_with_metrics

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
STEM_LENGTHS = range(3, 9)
WINDOW_WORDS = 256

# A cue must be this many times as frequent in toxic texts as in clean ones, and its likelihood-ratio statistic
# must exceed the critical value for p = 0.001.
MIN_LIFT = 4
MIN_SIGNIFICANCE = 10.83

# Cap the bias so that a text with no cues scores below the threshold, regardless of class balance.
_MAX_BIAS = -0.1
# Weights are multiples of this step, so their cumulative sums are exact regardless of how texts are batched.
_WEIGHT_STEP = 2.0**-20
_L1_PENALTY = 0.05
_L2_PENALTY = 0.01
_STEPS = 1000
_REPEATS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating texts and a logistic regression for scoring them."""

    spelling: CharModel | None
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the deobfuscated texts and their toxicity scores."""
        restored = deobfuscate(texts, self.spelling)
        text_ids, cue_ids = _StemIndex(restored).in_worst_windows(
            self.cues, self.weights
        )
        return restored, _sigmoid(
            self.bias + np.bincount(text_ids, self.weights[cue_ids], len(texts))
        )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    label_column: str = "toxic",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the character model on all of ``docs_df``, and the classifier on documents labelled 1 or 0 in ``labels_df``.

    The regression is trained on a seeded sample of at most ``max_examples`` documents, up to half from each
    class, using every cue that is significant in the sample; its bias is corrected for the sampling rates.
    Null ids and labels are ignored. Rows are deduplicated by id, keeping the maximum label and maximum text.
    The model has no cues unless both classes are present. A text with no cues always scores below
    ``TOXICITY_THRESHOLD``.
    """
    texts_df = docs_df.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    counts_df = char_model.count_ngrams(
        texts_df.withColumn("label", lit("corpus")), spelling_alphabet
    )
    counts_df, num_chars = checkpoint_with_metrics(counts_df, "sum(count)")
    spelling_model = char_model.estimate_models(counts_df).load().get("corpus")

    targets_df = labels_df.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("toxic"),
    )
    sample_df, sampling_bias = _sample_classes(targets_df, max_examples // 2)
    spelling_bc = docs_df.sparkSession.sparkContext.broadcast(spelling_model)
    labelled_df = (
        texts_df.join(broadcast(sample_df), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    restored_df = with_computed_columns(
        labelled_df,
        col("text"),
        lambda batch: [deobfuscate(batch, spelling_bc.value)],
        "text string",
    )

    train_df, num_toxic, num_clean = checkpoint_with_metrics(
        restored_df, "count_if(toxic)", "count_if(NOT toxic)"
    )
    if not (num_toxic and num_clean):
        return ToxicityModel(
            spelling_model,
            pa.array([], pa.string()),
            np.zeros(0),
            -math.log(num_clean + 2),
        )
    cue_stats = _select_toxic_stems(train_df, num_toxic / (num_toxic + num_clean))
    cues = pa.array(cue_stats["stem"].to_pylist(), pa.string())
    log_lifts = _quantise_weights(cue_stats["log_lift"].to_numpy())
    fit_jobs = [
        partial(_fit_regression, train_df, cues, log_lifts),
        partial(_build_boosted_char_model, counts_df, num_chars, cue_stats),
    ]
    (weights, bias), spelling_model = run_in_parallel(docs_df.sparkSession, fit_jobs)
    is_active = weights > 0
    return ToxicityModel(
        spelling_model,
        cues.filter(is_active),
        weights[is_active],
        min(bias - sampling_bias, _MAX_BIAS),
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    *,
    with_restored: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text and, if ``with_restored``, its lowercase ``restored_text``.

    Results depend only on the text, so duplicate rows get identical results. Null or empty text is restored
    to an empty string and gets the model's minimum score. Empty input returns an empty result.
    Existing columns with these two names are overwritten.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    text = text_or_empty(text_column)
    if with_restored:
        return with_computed_columns(
            docs_df,
            text,
            lambda texts: model_bc.value.judge(texts),
            "restored_text string, score double",
        )
    return with_computed_columns(
        docs_df, text, lambda texts: model_bc.value.judge(texts)[1:], "score double"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, with all columns unchanged."""
    packed_df = docs_df.select(
        struct(*map(column, docs_df.columns)).alias("row"),
        column(text_column).alias("text"),
    )
    return (
        score_toxicity(packed_df, model, with_restored=False)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


class _StemIndex:
    """Index of the words and word prefixes in a batch of texts, computed once per distinct token."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        self._token_at = tokens.indices.to_numpy()
        self._text_at = pc.list_parent_indices(token_lists).to_numpy()

        parts = pc.split_pattern_regex(tokens.dictionary, r"[^\pL\pM]+")
        is_word = pc.not_equal(parts.flatten(), "")
        words = parts.flatten().filter(is_word)
        word_to_token = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        lengths = pc.utf8_length(words).to_numpy()
        self._words_in_token = np.bincount(
            word_to_token, minlength=len(tokens.dictionary)
        )
        # A trailing space distinguishes a whole word from a prefix of a longer word.
        stems = [pc.binary_join_element_wise(words, "", " ")]
        word_ids = [np.arange(len(words))]
        for length in STEM_LENGTHS:
            word_ids.append(np.flatnonzero(lengths >= length))
            stems.append(pc.utf8_slice_codeunits(words.take(word_ids[-1]), 0, length))
        self._stems = pa.concat_arrays(stems)
        self._word_of_stem = np.concatenate(word_ids)
        self._token_of_stem = word_to_token[self._word_of_stem]

    def frequencies(self) -> pa.RecordBatch:
        """Return each distinct ``stem`` with its document frequency in the ``texts`` column."""
        encoded_stems = self._stems.dictionary_encode()
        text_ids, _, stem_ids = self._occurrences(encoded_stems.indices.to_numpy())
        deduped_stem_ids = pc.unique(text_ids << 32 | stem_ids).to_numpy() & 0xFFFFFFFF
        return pa.record_batch(
            {"stem": encoded_stems.dictionary, "texts": np.bincount(deduped_stem_ids)}
        )

    def in_worst_windows(
        self, cues: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and cue indices of matches in each text's top-scoring window of ``WINDOW_WORDS`` words."""
        text_ids, positions, cue_ids = self._occurrences(
            pc.index_in(self._stems, cues).fill_null(-1).to_numpy()
        )
        positions += text_ids * WINDOW_WORDS
        ends = positions.searchsorted(positions + WINDOW_WORDS)
        prefix_sums = np.append(0, weights[cue_ids].cumsum())
        ranked_windows = np.lexsort((prefix_sums[:-1] - prefix_sums[ends], text_ids))
        starts = ranked_windows[np.unique(text_ids, return_index=True)[1]]
        match_indices = concat_ranges(starts, ends[starts] - starts)
        return text_ids[match_indices], cue_ids[match_indices]

    def _occurrences(
        self, stem_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and id of each stem occurrence in order, skipping negative ids."""
        hits = np.flatnonzero(stem_ids >= 0)
        hits = hits[np.argsort(self._word_of_stem[hits], kind="stable")]
        hits_per_token = np.bincount(
            self._token_of_stem[hits], minlength=len(self._words_in_token)
        )
        positions = np.flatnonzero(hits_per_token[self._token_at])
        tokens = self._token_at[positions]
        repeats = hits_per_token[tokens]
        matches = hits[
            concat_ranges(lengths_to_offsets(hits_per_token)[tokens], repeats)
        ]
        offsets = (
            lengths_to_offsets(self._words_in_token[self._token_at])[positions]
            - lengths_to_offsets(self._words_in_token)[tokens]
        )
        return (
            self._text_at[positions].repeat(repeats),
            offsets.repeat(repeats) + self._word_of_stem[matches],
            stem_ids[matches],
        )


def _sample_classes(
    labels_df: DataFrame, max_per_class: int
) -> tuple[DataFrame, float]:
    """Return a sample of at most ``max_per_class`` ids per class, and the resulting shift in the toxic log-odds."""
    labels_df = labels_df.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    labels_df, *class_sizes = checkpoint_with_metrics(
        labels_df, "count_if(NOT toxic)", "count_if(toxic)"
    )
    class_dfs = (labels_df.filter("NOT toxic"), labels_df.filter("toxic"))
    sample_df = union_all(
        bounded_sample(df, size, max_per_class, "id")
        for df, size in zip(class_dfs, class_sizes)
    )
    clean_rate, toxic_rate = (
        max_per_class / max(size, max_per_class) for size in class_sizes
    )
    return sample_df, math.log(toxic_rate / clean_rate)


def _select_toxic_stems(train_df: DataFrame, toxic_prior: float) -> pa.Table:
    """Return each ``stem`` significantly overrepresented in toxic texts, with its toxic text count and ``log_lift``.

    Using document frequency instead of term frequency stops one text that repeats a benign word from making it a cue.
    """

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                for chunk in iter_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                ):
                    doc_freqs = _StemIndex(chunk).frequencies()
                    yield doc_freqs.append_column(
                        "toxic", pa.repeat(is_toxic, len(doc_freqs))
                    )

    priors = {"in_toxic": toxic_prior, "in_clean": 1 - toxic_prior}
    terms = (
        f"nvl({n} * ln({n} / ((in_toxic + in_clean) * {prior}D)), 0)"
        for n, prior in priors.items()
    )
    toxic_rate, clean_rate = (f"{n} / {prior}D" for n, prior in priors.items())
    return (
        train_df.mapInArrow(count_stems, "stem string, texts long, toxic boolean")
        .groupBy("stem")
        .agg(
            expr("sum(IF(toxic, texts, 0)) AS in_toxic"),
            expr("sum(IF(toxic, 0, texts)) AS in_clean"),
        )
        .filter(
            f"{toxic_rate} > {MIN_LIFT} * {clean_rate} AND 2 * ({' + '.join(terms)}) > {MIN_SIGNIFICANCE}"
        )
        .selectExpr(
            "stem",
            "in_toxic",
            f"ln(({toxic_rate} + 1) / ({clean_rate} + 1)) AS log_lift",
        )
        .toArrow()
        .sort_by("stem")
    )


def _build_boosted_char_model(
    counts_df: DataFrame, characters: int | None, cues: pa.Table
) -> CharModel | None:
    """Fit a character model on the corpus n-gram counts plus an equal number of ``characters`` of toxic words."""
    # Repeat each word so that the model also learns the transition into it from the end of a word.
    phrases = {
        cue["stem"] * _REPEATS: cue["in_toxic"]
        for cue in cues.to_pylist()
        if cue["stem"].endswith(" ")
    }
    total_length = sum(len(phrase) * doc_freq for phrase, doc_freq in phrases.items())
    # Count each phrase once, storing its weight in the label so that the counts can be scaled afterwards.
    weighted_phrases = (
        (str(math.ceil(doc_freq * characters / total_length)), phrase)
        for phrase, doc_freq in phrases.items()
    )
    cue_counts_df = char_model.count_ngrams(
        create_small_df(
            counts_df.sparkSession, weighted_phrases, "label string, text string"
        ),
        spelling_alphabet,
    ).selectExpr("'corpus' AS label", "gram", "count * bigint(label) AS count")
    combined_df = (
        counts_df.union(cue_counts_df)
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
    )
    return char_model.estimate_models(combined_df).load().get("corpus")


def _fit_regression(
    train_df: DataFrame, cues: pa.Array, proxy_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by accelerated projected gradient; return weights and bias.

    Each example is represented by its highest-scoring window under ``proxy_weights``. The data collected to the
    driver is therefore bounded by the sample and window sizes, regardless of text length or the number of cues.
    """
    weighted_cues_bc = train_df.sparkSession.sparkContext.broadcast(
        (cues, proxy_weights)
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        text_ids, cue_ids = _StemIndex(texts).in_worst_windows(*weighted_cues_bc.value)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))).astype(
                    np.int32
                ),
                cue_ids,
            )
        ]

    train_table = (
        with_computed_columns(
            train_df, col("text"), extract_features, "cues array<int>"
        )
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    labels = train_table["toxic"].to_numpy()
    cue_lists = train_table["cues"].combine_chunks()
    packed_indices = (
        pc.list_parent_indices(cue_lists).to_numpy() << 32
        | cue_lists.flatten().to_numpy()
    )
    packed_indices, values = np.unique(packed_indices, return_counts=True)
    rows, columns = np.divmod(packed_indices, 1 << 32)

    # Model the bias as an extra column of ones with an unconstrained weight.
    rows = np.concatenate([rows, np.arange(len(labels))])
    columns = np.concatenate([columns, np.full(len(labels), len(cues))])
    values = np.concatenate([values, np.ones(len(labels))])
    is_cue = np.arange(len(cues) + 1) < len(cues)
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + _L2_PENALTY
    )
    weights = lookahead = np.zeros(len(is_cue))
    for step in range(_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = np.bincount(columns, values * errors[rows]) + is_cue * (
            _L1_PENALTY + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_cue, 0, -np.inf)
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return _quantise_weights(weights[:-1]), float(weights[-1])


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    return np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
