"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector is encoded as a 64-bit code: its sign bits after a learned rotation (Gong and Lazebnik's iterative
quantisation). Codes are split into four substrings, each with its own hash table. Two codes within a Hamming
radius must nearly match in at least one substring, so probing the buckets near the query's substrings retrieves
every code within that radius. The candidates are then re-ranked by exact distance.

The index is a single distributed structure. Each table is sharded by the leading bits of its substring, and a
query is routed only to the shards it probes. Each row belongs to one shard per table, regardless of the queries.
Skewed shards are split into parts by id, and each task streams the queries against the part it holds in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size

from daybreak.llm.arrays import lengths_to_offsets, concat_ranges
from daybreak.llm.columns import column
from daybreak.llm.sampling import bounded_sample
from daybreak.llm.tasks import with_computed_columns
from daybreak.operators.frames import union_all
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join
from daybreak.operators.ranking import top_n_per_group
from daybreak.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

SUBSTRINGS, SUBSTRING_BITS = 4, 16
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
SAMPLE_SIZE = 10_000
SHARD_BYTES = 16 << 20

_ROTATION_STEPS = 30
_SAMPLING_BITS = 20
_CALIBRATION_QUERIES = 200
_MAX_PARTITIONS = 100_000
# A shard can reach this many parts through random variation alone, without real skew.
_DEFAULT_PARTS = 2
_SHARD_KEYS = ["length", "table", "prefix"]


@dataclass(frozen=True)
class Codebook:
    """Maps vectors to binary codes."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Codebook":
        """Fit the rotation by alternately binarising the sample and minimising the quantisation error."""
        rotation = np.random.default_rng(seed).standard_normal(
            (sample.shape[1], CODE_BITS)
        )
        # Deduplicate on a coarse code first so that clusters of near-duplicate vectors do not bias the fit.
        coarse_codes = cls(_mean_vector(sample), rotation).encode(sample) >> (
            CODE_BITS - _SAMPLING_BITS
        )
        deduplicated = sample[np.unique(coarse_codes, return_index=True)[1]]
        centre = _mean_vector(deduplicated)
        centred = deduplicated - centre
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                centred.T @ np.sign(centred @ rotation), full_matrices=False
            )
            rotation = u @ vt
        return cls(centre, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit code for each vector."""
        return (
            np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


@dataclass(frozen=True)
class Layout:
    """Shard layout: ``shards`` holds the number of ``parts`` per shard, each about ``shard_bytes`` in size."""

    prefix_bits: int
    shard_bytes: int
    shards: DataFrame
    total_parts: int
    most_parts: int

    @classmethod
    def of(cls, rows: DataFrame, prefix_bits: int, shard_bytes: int) -> "Layout":
        """Compute the shard layout for the encoded ``rows``."""
        num_parts = expr(
            f"int(ceil(count(*) * 8 * greatest(length, {CODE_BITS}) / {shard_bytes})) AS parts"
        )
        shards = (
            _explode_by_table(rows, prefix_bits).groupBy(*_SHARD_KEYS).agg(num_parts)
        )
        return cls(
            prefix_bits,
            shard_bytes,
            *checkpoint_with_metrics(
                shards, "nvl(sum(parts), 0)", "nvl(max(parts), 0)"
            ),
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid ``rows`` (id, vector, code), with the initial Hamming radius for searches."""

    rows: DataFrame
    codebook: Codebook
    radius: int
    layout: Layout


class SubstringTable:
    """Hash table keyed on one substring. All ``codes`` must share that substring's first ``prefix_bits`` bits."""

    def __init__(self, codes: np.ndarray, table: int, prefix_bits: int = 0):
        self._codes = codes
        self._table = table
        self._bits = SUBSTRING_BITS - prefix_bits
        prefixes, keys = np.divmod(_extract_substring(codes, table), 1 << self._bits)
        self._prefix = prefixes[0]
        self._rows = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=1 << self._bits)
        self._starts = lengths_to_offsets(self._sizes)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of codes within ``radius`` bits of ``code``, excluding those an earlier table finds."""
        prefix, key = divmod(_extract_substring(code, self._table), 1 << self._bits)
        probes = (
            _bit_flip_masks(
                self._bits,
                _substring_radius(radius, self._table)
                - int(prefix ^ self._prefix).bit_count(),
            )
            ^ key
        )
        probes = probes[self._sizes[probes] > 0]
        candidates = self._rows[
            concat_ranges(self._starts[probes], self._sizes[probes])
        ]
        diff_bits = self._codes[candidates] ^ code
        is_match = np.bitwise_count(diff_bits) <= radius
        for prev_table in range(self._table):
            is_match &= np.bitwise_count(
                _extract_substring(diff_bits, prev_table)
            ) > _substring_radius(radius, prev_table)
        return candidates[is_match]


def build_index(
    vectors: DataFrame,
    *,
    neighbours: int = 10,
    recall: float = 0.97,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid rows, fitting the rotation and search radius on at most ``sample_size`` of them.

    The radius is the smallest that achieves the target ``recall`` for the true nearest ``neighbours`` in the
    sample. The full table is denser than the sample, so its neighbours are at least as close.

    A row is invalid if its id is null, or its vector is null, all zeros, or has a null or non-finite component.
    The codebook is fitted for the most common vector length. Vectors of any other length all get the same code,
    so they are searched exhaustively. Rows are deduplicated by id, keeping the smallest vector. Other columns are
    ignored, and empty input produces an empty index.
    """
    valid_df = checkpoint(_select_valid_vectors(vectors, id_column, vector_column))
    length_counts = (
        valid_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimensions, row_count = length_counts.first() or (1, 0)
    sample_df = bounded_sample(
        valid_df.filter(size("vector") == dimensions), row_count, sample_size, "id"
    )
    sample = _to_matrix(sample_df.toArrow()["vector"], dimensions)
    codebook = Codebook.fit(sample, seed)
    radius = _calibrate_radius(sample, codebook.encode(sample), neighbours, recall)

    rows = checkpoint(_with_codes(valid_df, codebook))
    prefix_bits = min(
        (8 * max(dimensions, CODE_BITS) * row_count // shard_bytes).bit_length(),
        SUBSTRING_BITS,
    )
    return VectorIndex(
        rows, codebook, radius, Layout.of(rows, prefix_bits, shard_bytes)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 10,
    *,
    radius: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each valid query's neighbours as ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.

    Distances are exact Euclidean distances in double precision; ties are broken by the smaller id. A query never
    matches its own id or a vector of a different length. Queries with too few matches are retried with a larger
    radius, so fewer than ``neighbours`` rows are returned only if the index has no more. Setting ``radius`` to
    ``CODE_BITS`` runs a brute-force search.
    """
    index, radius = _drop_redundant_duplicates(index, neighbours), (
        index.radius if radius is None else radius
    )
    pending = checkpoint(
        _with_codes(
            _select_valid_vectors(queries, id_column, vector_column), index.codebook
        )
    )
    results = []
    while radius < CODE_BITS:
        matches = checkpoint(_search_within_radius(index, pending, neighbours, radius))
        completed_ids = matches.filter(col("rank") == neighbours).selectExpr(
            "query_id AS id"
        )
        retryable = pending.filter(size("vector") == len(index.codebook.centre))
        pending, pending_count = checkpoint_with_count(
            retryable.join(completed_ids, "id", "left_anti")
        )
        if not pending_count:
            return union_all([*results, matches])
        results.append(
            matches.join(pending.selectExpr("id AS query_id"), "query_id", "left_anti")
        )
        radius += radius // 2 + SUBSTRINGS
    return union_all(
        [*results, _search_within_radius(index, pending, neighbours, CODE_BITS)]
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, neighbours: int = 10, **columns: str
) -> float:
    """Return the recall of :func:`search` against a brute-force search, or 1 if there are no true neighbours."""
    ground_truth = search(
        index, queries, neighbours, radius=CODE_BITS, **columns
    ).select("query_id", "neighbour_id")
    joined = ground_truth.join(
        search(index, queries, neighbours, **columns), ground_truth.columns, "left"
    )
    return joined.selectExpr("coalesce(try_divide(count(rank), count(*)), 1D)").first()[
        0
    ]


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    # One comparison rejects infinity, NaN and null: Spark sorts NaN above infinity, and a null makes the predicate null.
    return (
        vectors.select(
            column(id_column).cast("long").alias("id"),
            column(vector_column).alias("vector"),
        )
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _drop_redundant_duplicates(index: VectorIndex, neighbours: int) -> VectorIndex:
    """Cap the copies of each vector in a skewed index to avoid all-pairs comparisons between duplicates.

    Results are unchanged: ties are broken by the smaller id, so only the first ``neighbours`` copies other than
    the query itself can be returned.
    """
    if index.layout.most_parts <= _DEFAULT_PARTS:
        return index
    rows = checkpoint(
        top_n_per_group(
            index.rows, ["code", "vector"], ["id"], neighbours + 1, "copy"
        ).drop("copy")
    )
    return replace(
        index,
        rows=rows,
        layout=Layout.of(rows, index.layout.prefix_bits, index.layout.shard_bytes),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def _with_codes(rows: DataFrame, codebook: Codebook) -> DataFrame:
    def encode(vectors: pa.Array) -> list[np.ndarray]:
        codes = np.zeros(len(vectors), np.uint64)
        is_encodable = vectors.value_lengths().to_numpy() == len(codebook.centre)
        codes[is_encodable] = codebook.encode(
            _to_matrix(vectors.filter(is_encodable), len(codebook.centre))
        )
        return [codes.view(np.int64)]

    return with_computed_columns(rows, col("vector"), encode, "code long")


def _mean_vector(vectors: np.ndarray) -> np.ndarray:
    return vectors.sum(axis=0) / max(len(vectors), 1)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _calibrate_radius(
    sample: np.ndarray, codes: np.ndarray, neighbours: int, recall: float
) -> int:
    if len(sample) <= neighbours:
        return CODE_BITS
    hamming_distances = [
        np.bitwise_count(
            codes[np.argsort(_euclidean_distances(sample, vector))[1 : neighbours + 1]]
            ^ code
        )
        for vector, code in zip(sample[:_CALIBRATION_QUERIES], codes)
    ]
    return int(np.quantile(hamming_distances, recall, method="higher"))


def _extract_substring(codes: np.ndarray, table: int) -> np.ndarray:
    return (codes >> (SUBSTRING_BITS * table) & ((1 << SUBSTRING_BITS) - 1)).astype(
        np.int64
    )


def _substring_radius(radius: int, table: int) -> int:
    """Return the probe radius for ``table``. A code that exceeds it in every table must be outside ``radius``."""
    return (radius - table) // SUBSTRINGS


@cache
def _bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks of width ``num_bits`` with at most ``max_flips`` bits set."""
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << num_bits)).astype(int) <= max_flips
    )


def _explode_by_table(rows: DataFrame, prefix_bits: int) -> DataFrame:
    """Explode each row into one row per hash table and add the shard key columns."""
    prefix_expr = f"shiftrightunsigned(code, {SUBSTRING_BITS} * (table + 1) - {prefix_bits}) & {(1 << prefix_bits) - 1}"
    table_expr = f"explode(sequence(0, {SUBSTRINGS - 1})) AS table"
    return rows.selectExpr("*", "size(vector) AS length", table_expr).selectExpr(
        "*", f"{prefix_expr} AS prefix"
    )


def _routed(index: VectorIndex, queries: DataFrame, radius: int) -> DataFrame:
    """Replicate each query to every ``part`` of the shards it probes, and union with the index rows of those parts."""
    prefix_bits = index.layout.prefix_bits
    lookup_bytes = index.layout.total_parts * NARROW_ROW_BYTES
    masks = (
        ",".join(
            map(str, _bit_flip_masks(prefix_bits, _substring_radius(radius, table)))
        )
        for table in range(SUBSTRINGS)
    )
    masks_sql = ", ".join(
        f"CAST(array_remove(split('{table_masks}', ','), '') AS ARRAY<BIGINT>)"
        for table_masks in masks
    )
    probes = _explode_by_table(queries, prefix_bits).selectExpr(
        "*", f"explode(array({masks_sql})[table]) AS flip"
    )
    probes = lookup_join(
        probes.withColumn("prefix", expr("prefix ^ flip")),
        index.layout.shards,
        _SHARD_KEYS,
        "inner",
        lookup_bytes,
    )
    probed_shards = probes.select(*_SHARD_KEYS, "parts").distinct()
    rows = lookup_join(
        _explode_by_table(index.rows, prefix_bits),
        probed_shards,
        _SHARD_KEYS,
        "inner",
        lookup_bytes,
    )
    return rows.selectExpr(
        *_SHARD_KEYS,
        "pmod(hash(id), parts) AS part",
        "false AS asks",
        *index.rows.columns,
    ).union(
        probes.selectExpr(
            *_SHARD_KEYS, "explode(sequence(0, parts - 1))", "true", *index.rows.columns
        )
    )


def _search_within_radius(
    index: VectorIndex, queries: DataFrame, neighbours: int, radius: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Within each shard part, index rows are sorted before queries.
        for (length, table, _, _), runs in groupby(
            _iter_shard_runs(batches), itemgetter(0)
        ):
            local_index = None
            for is_query, group in groupby(
                (rows for _, rows in runs), lambda rows: rows["asks"][0].as_py()
            ):
                if not is_query:
                    ids, vectors, codes = _unpack_rows(
                        pa.concat_batches(list(group)), length
                    )
                    local_index = (
                        ids,
                        vectors,
                        SubstringTable(codes, table, prefix_bits),
                    )
                elif local_index:
                    yield from (
                        _find_nearest(
                            *local_index, _unpack_rows(rows, length), neighbours, radius
                        )
                        for rows in group
                    )

    prefix_bits = index.layout.prefix_bits
    num_partitions = min(2 * index.layout.total_parts + 1, _MAX_PARTITIONS)
    candidates = (
        _routed(index, queries, radius)
        .repartition(num_partitions, *_SHARD_KEYS, "part")
        .sortWithinPartitions(*_SHARD_KEYS, "part", "asks")
        .mapInArrow(
            search_partition, "query_id long, neighbour_id long, distance double"
        )
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], ["distance", "neighbour_id"], neighbours, "rank"
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield each contiguous run of index rows or of queries, keyed by shard and part."""
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[name]) for name in (*_SHARD_KEYS, "part", "asks")]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(batch)]
        ):
            yield keys[start, :-1].tolist(), batch[start:end]


def _unpack_rows(
    rows: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["id"].to_numpy(),
        _to_matrix(rows["vector"], length),
        rows["code"].to_numpy().view(np.uint64),
    )


def _find_nearest(
    ids: np.ndarray,
    vectors: np.ndarray,
    table: SubstringTable,
    queries: tuple,
    neighbours: int,
    radius: int,
) -> pa.RecordBatch:
    results = []
    for query_id, query, code in zip(*queries):
        candidates = table.within(code, radius)
        candidates = candidates[ids[candidates] != query_id]
        distances = _euclidean_distances(vectors[candidates], query)
        top_k = np.lexsort((ids[candidates], distances))[:neighbours]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.record_batch(
        [np.concatenate(arrays) for arrays in zip(*results)],
        ["query_id", "neighbour_id", "distance"],
    )
