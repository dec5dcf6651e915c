"""Language identification by lowest per-character cross-entropy under character n-gram models.

Every text has a best-matching language, even if its true language is missing from the training data, so
rejection is calibrated on a holdout set. A tenth of the examples is scored by models trained on the rest, and
a text is rejected if it scores worse than nearly all of them. The final models are trained on all examples.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    least,
    lit,
    percentile_approx,
    pmod,
    sha2,
    sqrt,
    struct,
    when,
    xxhash64,
)

from daybreak.llm import char_model
from daybreak.llm.char_model import CharModel, ModelTable
from daybreak.llm.columns import (
    column,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from daybreak.llm.tasks import with_computed_columns
from daybreak.operators.joins import lookup_join
from daybreak.sources.scratch import checkpoint

UNDETERMINED = "und"
CALIBRATION_STRIDE = 10

# Cross-entropy variance falls with text length up to about this point; beyond it, topic and style dominate.
STABLE_SCORE_CHARACTERS = 1000

_NUM_QUANTILES = 1000
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "nearest_language string, characters long, cross_entropy double, confidence double, typicality double"


@dataclass(frozen=True)
class Calibration:
    """The supported ``languages`` and cross-entropy statistics from their holdout texts."""

    languages: tuple[str, ...]
    usual_entropy: dict[str, float] = field(default_factory=dict)
    excess_quantiles: tuple[float, ...] = ()
    calibration_texts: int = 0

    def judge(
        self, costs: np.ndarray, lengths: np.ndarray, has_letter: np.ndarray
    ) -> list:
        """Return nearest language, length, cross-entropy, confidence and typicality from text-by-language ``costs``."""
        nearest = np.array(self.languages or [UNDETERMINED], object)[
            costs.argmin(axis=1)
        ]
        min_costs = costs.min(axis=1)
        entropy = min_costs / np.maximum(lengths, 1)
        # Each character appears in ORDER overlapping n-grams, so unscaled likelihoods would be overconfident.
        confidence = 1 / np.exp((min_costs[:, None] - costs) / char_model.ORDER).sum(
            axis=1
        )
        is_scorable = has_letter & bool(self.languages)
        return [
            np.where(is_scorable, nearest, UNDETERMINED),
            lengths,
            pa.array(entropy, mask=~is_scorable),
            confidence * is_scorable,
            self._typicality(nearest, entropy, lengths) * is_scorable,
        ]

    def _typicality(
        self, nearest: np.ndarray, entropy: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute a conformal p-value: the fraction of calibration texts, plus this one, that fit no better."""
        median_entropy = np.array(
            [self.usual_entropy.get(language, np.inf) for language in nearest]
        )
        excess = (entropy - median_entropy) * np.sqrt(
            np.clip(lengths, 1, STABLE_SCORE_CHARACTERS)
        )
        tail_fraction = (
            1 - np.searchsorted(self.excess_quantiles, excess) / _NUM_QUANTILES
        )
        return (1 + tail_fraction * self.calibration_texts) / (
            1 + self.calibration_texts
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models, in memory or distributed in Spark, and their calibration."""

    models: dict[str, CharModel] | ModelTable
    calibration: Calibration


def fit_language_model(
    examples: DataFrame,
    *,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on all ``examples`` with a language label and at least one letter, including duplicate rows.

    N-grams are not pruned. Models with more than ``NGRAMS_PER_TASK`` n-grams stay distributed instead of being
    broadcast, which gives the same results but requires shuffling the texts' n-grams. If there are no usable
    examples, the model has no languages.
    """
    labelled_df = examples.select(
        column(language_column).alias("lang"), text_or_empty(text_column).alias("text")
    ).dropna()
    # Split on the text hash so duplicates cannot leak between the training and holdout sets.
    is_held_out = pmod(xxhash64("text"), CALIBRATION_STRIDE) == 0
    # The label prefix distinguishes the final model (F) from the trial model (T), which excludes the holdout set.
    label = concat(when(is_held_out, "F").otherwise("T"), "lang")
    counts = (
        char_model.count_ngrams(labelled_df.withColumn("label", label))
        .withColumn(
            "label",
            expr("explode(array_distinct(array(label, 'F' || substring(label, 2))))"),
        )
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
    )
    all_models = char_model.estimate_models(checkpoint(counts))

    def build_model(prefix: str, *calibration_stats) -> LanguageModel:
        table = all_models.with_prefix(prefix)
        models = (
            table
            if table.size > char_model.NGRAMS_PER_TASK and table.discounts
            else table.load()
        )
        return LanguageModel(
            models, Calibration(tuple(table.discounts), *calibration_stats)
        )

    holdout_scores = identify_languages(
        labelled_df.filter(is_held_out), build_model("T")
    )
    return build_model(
        "F",
        *_calibrate(
            holdout_scores.filter(
                "nearest_language = lang AND cross_entropy IS NOT NULL"
            )
        ),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    reject_share: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Predict each document's language by scoring its full text under every language's model.

    Adds ``nearest_language``, ``characters`` (number scored), ``cross_entropy`` (nats per character),
    ``confidence`` (relative to the other languages, 0 to 1), ``typicality`` (goodness of fit, 0 to 1) and
    ``language``, which is the nearest language, or ``und`` if typicality is at most ``reject_share``.
    The false rejection rate for supported languages is about ``reject_share``. Rejection requires at least
    ``1 / reject_share`` holdout texts.

    Null texts and texts without letters get ``und`` with confidence 0, as do all texts if the model has no
    languages. Ties go to the first language in code point order. Results depend only on the text, so duplicate
    rows get identical results. Empty input returns an empty result. Existing columns with these names are
    overwritten.
    """
    score_fn = (
        _score_with_sharded_model
        if isinstance(model.models, ModelTable)
        else _score_with_broadcast_model
    )
    scored_df = score_fn(docs, text_or_empty(text_column), model)
    accepted_language = when(col("typicality") > reject_share, col("nearest_language"))
    return scored_df.withColumn("language", accepted_language.otherwise(UNDETERMINED))


def _score_with_broadcast_model(
    docs: DataFrame, text: Column, model: LanguageModel
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list:
        models = broadcast_model.value.models.values()
        costs = np.zeros((len(texts), max(len(models), 1)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, ngram_indices, offsets in char_model.iter_ngram_chunks(texts):
            sizes = np.diff(offsets)
            lengths += sizes
            for i, lang_model in enumerate(models):
                costs[sizes > 0, i] += np.add.reduceat(
                    lang_model.costs(ngrams).take(ngram_indices),
                    offsets[:-1][sizes > 0],
                )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return broadcast_model.value.calibration.judge(costs, lengths, has_letter)

    return with_computed_columns(
        docs, text, predict_batch, _PREDICTION_SCHEMA, char_model.CHUNK_CHARACTERS
    )


def _score_with_sharded_model(
    docs: DataFrame, text: Column, model: LanguageModel
) -> DataFrame:
    """Score each distinct text once and join the predictions back on the text digest."""
    calibration = model.calibration
    join_key = unique_column_name(docs, "key")
    prediction_col = unique_column_name(docs, "verdict")

    def predict_batch(batch: pa.StructArray) -> list:
        costs = pc.list_flatten(batch.field("costs")).to_numpy().reshape(len(batch), -1)
        return calibration.judge(
            costs,
            *(np.asarray(batch.field(name)) for name in ("characters", "has_letter")),
        )

    texts = checkpoint(
        docs.select(sha2(text, 256).alias("key"), text.alias("text")).dropDuplicates(
            ["key"]
        )
    )
    costs_df = texts.join(
        model.models.text_costs(texts, char_model.NGRAMS_PER_TASK), "key", "left"
    ).select(
        col("key").alias(join_key),
        coalesce("costs", array_repeat(lit(0.0), len(calibration.languages))).alias(
            "costs"
        ),
        coalesce("characters", lit(0)).alias("characters"),
        col("text").rlike(_LETTER_PATTERN).alias("has_letter"),
    )
    field_names = _PREDICTION_SCHEMA.split()[::2]
    predictions = with_computed_columns(
        costs_df, struct("*"), predict_batch, _PREDICTION_SCHEMA
    ).select(join_key, struct(*field_names).alias(prediction_col))
    joined_df = lookup_join(
        docs.withColumn(join_key, sha2(text, 256)), predictions, [join_key]
    )
    return with_struct_fields(joined_df, col(prediction_col), field_names).drop(
        join_key, prediction_col
    )


def _calibrate(
    correct_predictions: DataFrame,
) -> tuple[dict[str, float], tuple[float, ...], int]:
    """Return the median cross-entropy per language, quantiles of the length-scaled excess, and the text count."""
    scores = checkpoint(
        correct_predictions.select("lang", "characters", "cross_entropy")
    )
    medians = dict(
        scores.groupBy("lang").agg(percentile_approx("cross_entropy", 0.5)).collect()
    )
    if not medians:
        return {}, (), 0
    lang_median = create_map(*(lit(item) for pair in medians.items() for item in pair))[
        col("lang")
    ]
    excess = (col("cross_entropy") - lang_median) * sqrt(
        least("characters", lit(STABLE_SCORE_CHARACTERS))
    )
    probabilities = expr(
        f"array({', '.join(f'{step / _NUM_QUANTILES}D' for step in range(1, _NUM_QUANTILES + 1))})"
    )
    quantiles, num_texts = scores.agg(
        percentile_approx(excess, probabilities).alias("quantiles"), count("*")
    ).first()
    return medians, tuple(quantiles), num_texts
