"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Text is lowercased, and each run of non-letters is collapsed to one space. Spark counts the n-grams of
all training texts and derives the continuation counts. N-grams are never pruned. Tasks hold a model as
sorted arrays of n-gram hashes. Small models are broadcast; larger ones are sharded across tasks, and
query n-grams are shuffled to the matching shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from daybreak.llm.arrays import (
    to_code_points,
    is_letter,
    lengths_to_offsets,
    shift_array,
)
from daybreak.llm.tasks import prepare_workers, iter_slices
from daybreak.operators.joins import lookup_join
from daybreak.sources.scratch import checkpoint

ORDER = 4
# Approximate maximum n-grams per task (about 70 MB). Affects the execution plan but not the results.
NGRAMS_PER_TASK = 2_000_000
CHUNK_CHARACTERS = 1 << 21
SPACE = ord(" ")

# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps code points to a model's alphabet, leaving spaces unchanged.
Alphabet = Callable[[np.ndarray], np.ndarray]


class NgramChunk(NamedTuple):
    """A chunk of dictionary-encoded n-grams: ``grams[stream[bounds[i]:bounds[i + 1]]]`` belong to text i."""

    grams: np.ndarray
    stream: np.ndarray
    bounds: np.ndarray


class SortedHashTable:
    """A lookup table from 64-bit hashes to numeric values, using binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each of ``hashes``, or ``default`` where it is missing."""
        if not len(self._hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


@dataclass(frozen=True)
class CharModel:
    """Discounted n-gram probabilities (``shares``) and per-context backoff weights (``leftovers``)."""

    shares: SortedHashTable
    leftovers: SortedHashTable

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability, in nats, of the last code point in each row of length ``ORDER``."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ORDER)):
            probs = self.interpolate(ngrams[:, start:], probs)
        return -np.log(probs)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each row's last code point, interpolated with the next lower order."""
        return (
            self.shares.get(hash_rows(ngrams), 0.0)
            + self.leftovers.get(hash_rows(ngrams[:, :-1]), 1.0) * lower_order_probs
        )


@dataclass(frozen=True)
class ModelTable:
    """Models stored in a DataFrame of ``size`` (label, gram, count) rows, with discounts by label and order."""

    ngrams: DataFrame
    size: int
    discounts: dict[str, dict[int, float]]

    def with_prefix(self, prefix: str) -> "ModelTable":
        """Select the models whose labels start with ``prefix`` and strip it. ``size`` is kept as an upper bound."""
        ngrams_df = self.ngrams.filter(col("label").startswith(prefix))
        discounts = {
            label.removeprefix(prefix): by_order
            for label, by_order in self.discounts.items()
            if label.startswith(prefix)
        }
        return ModelTable(
            ngrams_df.withColumn("label", expr(f"substring(label, {len(prefix) + 1})")),
            self.size,
            discounts,
        )

    def load(self) -> dict[str, CharModel]:
        """Collect the models to the driver, keyed by label in code point order. Use only when ``size`` is small."""
        return _build_models(self.ngrams.toArrow(), self.discounts)

    def text_costs(self, texts: DataFrame, ngrams_per_task: int) -> DataFrame:
        """Return the scored ``characters`` and per-label ``costs`` for each unique ``key`` whose ``text`` has letters.

        Equivalent to scoring with the loaded models, without collecting them to the driver or a single task.
        """
        query_df = checkpoint(
            count_ngrams(texts.withColumnRenamed("key", "label")).withColumnRenamed(
                "label", "key"
            )
        )
        cost_exprs = ", ".join(
            f"sum(-count * ln(probabilities[{index}]))"
            for index in range(len(self.discounts))
        )
        scored_df = lookup_join(
            query_df,
            self._probabilities(query_df, math.ceil(self.size / ngrams_per_task)),
            ["gram"],
        )
        return scored_df.groupBy("key").agg(
            F.sum("count").alias("characters"), expr(f"array({cost_exprs}) AS costs")
        )

    def _probabilities(self, query_df: DataFrame, shards: int) -> DataFrame:
        """Compute ``probabilities`` for each distinct ``gram``, one order at a time. No context spans shards."""
        discounts = self.discounts
        distinct_ngrams_df = checkpoint(query_df.select("gram").distinct())

        def interpolate_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            probs = (
                pc.list_flatten(queries["probabilities"])
                .to_numpy()
                .reshape(len(queries), len(discounts))
            )
            if len(queries):
                code_points = _codes(queries["gram"], len(queries["gram"][0].as_py()))
                models = _build_models(shard, discounts)
                probs = np.column_stack(
                    [
                        model.interpolate(code_points, p)
                        for model, p in zip(models.values(), probs.T)
                    ]
                )
            offsets = np.arange(len(queries) + 1, dtype=np.int32) * len(discounts)
            return pa.table(
                {
                    "gram": queries["gram"],
                    "probabilities": pa.ListArray.from_arrays(offsets, probs.ravel()),
                }
            )

        shard_expr = f"pmod(hash(left(gram, length(gram) - 1)), {shards}) AS shard"
        uniform_expr = (
            f"array_repeat({1 / _ALPHABET_SIZE}D, {len(discounts)}) AS probabilities"
        )
        probs_df = distinct_ngrams_df.sparkSession.sql(
            f"SELECT '' AS gram, {uniform_expr}"
        )
        for length in range(1, ORDER + 1):
            suffixes_df = distinct_ngrams_df.selectExpr(
                f"right(gram, {length}) AS gram",
                f"right(gram, {length - 1}) AS shorter",
            )
            query_ngrams = lookup_join(
                suffixes_df.distinct(),
                probs_df.withColumnRenamed("gram", "shorter"),
                ["shorter"],
            )
            model_ngrams = self.ngrams.filter(f"length(gram) = {length}")
            query_ngrams, model_ngrams = (
                df.selectExpr("*", shard_expr).groupBy("shard")
                for df in (query_ngrams, model_ngrams)
            )
            probs_df = query_ngrams.cogroup(model_ngrams).applyInArrow(
                interpolate_shard, "gram string, probabilities array<double>"
            )
        return probs_df


def hash_rows(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points. Rows of different lengths hash differently."""
    hashes = np.full(len(ngrams), _HASH_MULTIPLIER)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= _HASH_MULTIPLIER
    return hashes


def iter_ngram_chunks(
    texts: pa.Array, alphabet: Alphabet = np.asarray
) -> Iterator[NgramChunk]:
    """Yield bounded-size chunks with one n-gram for each letter and word end in ``texts``."""
    padding = ORDER - 1
    code_points, offsets = to_code_points(
        [f"{' ' * padding}{text.lower()} " for text in texts.to_pylist()]
    )
    letter_mask = is_letter(code_points)
    target_mask = letter_mask | shift_array(letter_mask, 1)
    bounds = lengths_to_offsets(
        np.add.reduceat(target_mask, offsets[:-1], dtype=np.int32)
    )
    keep_mask = target_mask.copy()
    keep_mask[offsets[:-1, None] + np.arange(padding)] = True
    windows = (
        sliding_window_view(
            alphabet(np.where(letter_mask, code_points, SPACE)[keep_mask]), ORDER
        )
        if bounds[-1]
        else None
    )
    positions = np.flatnonzero(target_mask[keep_mask][padding:])
    for start in range(0, len(positions), CHUNK_CHARACTERS):
        chunk_positions = positions[start : start + CHUNK_CHARACTERS]
        hashes = hash_rows(windows[chunk_positions[0] : chunk_positions[-1] + 1])[
            chunk_positions - chunk_positions[0]
        ]
        encoded = pc.dictionary_encode(hashes)
        ngram_ids = encoded.indices.to_numpy()
        position_by_id = np.empty(len(encoded.dictionary), np.int64)
        position_by_id[ngram_ids] = chunk_positions
        yield NgramChunk(
            windows[position_by_id],
            ngram_ids,
            np.clip(bounds - start, 0, len(chunk_positions)),
        )


def count_ngrams(examples_df: DataFrame, alphabet: Alphabet = np.asarray) -> DataFrame:
    """Count each highest-order ``gram`` per ``label``. Requires non-null string columns ``label`` and ``text``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for text_slice in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label)),
                    CHUNK_CHARACTERS,
                ):
                    for ngrams, ngram_ids, _ in iter_ngram_chunks(text_slice, alphabet):
                        ngram_strings = pa.array(
                            np.ascontiguousarray(ngrams).view(f"U{ORDER}").ravel()
                        )
                        columns = {
                            "label": pa.repeat(label, len(ngram_strings)),
                            "gram": ngram_strings,
                            "count": np.bincount(ngram_ids),
                        }
                        yield pa.record_batch(columns)

    prepare_workers(examples_df.sparkSession)
    partial_counts_df = examples_df.select("label", "text").mapInArrow(
        count_partition, "label string, gram string, count long"
    )
    return partial_counts_df.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts_df: DataFrame) -> ModelTable:
    """Estimate one model per label from the output of :func:`count_ngrams`."""
    continuations_df = (
        counts_df.selectExpr(
            "label",
            f"explode(transform(sequence(2, {ORDER}), n -> right(gram, n))) AS longer",
        )
        .distinct()
        .groupBy("label", expr("substring(longer, 2) AS gram"))
        .count()
    )
    ngrams_df = checkpoint(counts_df.unionByName(continuations_df))
    count_of_counts = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    stats = (
        ngrams_df.groupBy("label", F.length("gram"))
        .agg(count("*"), *count_of_counts)
        .collect()
    )
    size, discounts = 0, {}
    for label, length, num_ngrams, n1, n2 in sorted(stats):
        # Ney's discount estimate from the n-grams seen once (n1) and twice (n2), kept inside (0, 1) for tiny corpora.
        discounts.setdefault(label, {})[length] = n1 / (n1 + 2 * n2)
        size += num_ngrams
    return ModelTable(ngrams_df, size, discounts)


def _build_models(
    ngrams: pa.Table, discounts: dict[str, dict[int, float]]
) -> dict[str, CharModel]:
    ngrams = ngrams.sort_by("gram")
    return {
        label: _build_model(ngrams.filter(pc.equal(ngrams["label"], label)), by_order)
        for label, by_order in discounts.items()
    }


def _build_model(ngrams: pa.Table, discounts: dict[int, float]) -> CharModel:
    """Build a model from ``ngrams``, which must include every n-gram of each context it covers."""
    levels = []
    for length, discount in discounts.items():
        level = ngrams.filter(pc.equal(pc.utf8_length(ngrams["gram"]), length))
        code_points = _codes(level["gram"], length)
        counts = level["count"].to_numpy()
        levels.append(
            (
                hash_rows(code_points),
                hash_rows(code_points[:, :-1]),
                counts,
                counts - discount,
            )
        )
    hashes, context_hashes, counts, discounted_counts = map(
        np.concatenate, zip(*levels)
    )
    contexts, context_ids = np.unique(context_hashes, return_inverse=True)
    discounted_probs = discounted_counts / np.bincount(context_ids, counts)[context_ids]
    backoff_weights = np.maximum(
        1 - np.bincount(context_ids, discounted_probs), np.finfo(float).eps
    )
    return CharModel(
        SortedHashTable(hashes, discounted_probs),
        SortedHashTable(contexts, backoff_weights),
    )


def _codes(ngrams: pa.ChunkedArray, length: int) -> np.ndarray:
    return ngrams.to_numpy().astype(f"U{length}").view(np.uint32).reshape(-1, length)
