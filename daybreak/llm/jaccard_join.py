"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see ``parity_sketch``).

1. Sketch every text. A text with more unique blocks than allowed differences cannot match any other and is
   pruned, which eliminates most of a corpus. Each remaining distinct text becomes a *node*.
2. Apply prefix filtering: with k differences allowed, two similar nodes share one of their k + 1 rarest blocks.
   Each such block defines a *bucket*. This excludes the frequent blocks that boilerplate produces.
3. Split buckets into tiles of bounded size, and filter each tile's pairs by Hamming distance.
4. Verify the remaining candidate pairs against the texts.

Grouping does not need edges between nodes that are already connected, so each node is first compared with one central
neighbour, and tiles then compare only across components. This keeps the work linear for a cluster of near duplicates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from daybreak.llm.columns import WORD_PATTERN, column
from daybreak.llm.components import connected_components
from daybreak.llm.parity_sketch import JaccardSimilarity
from daybreak.llm.tasks import with_computed_columns
from daybreak.llm.workspace import Workspace
from daybreak.operators.frames import union_all
from daybreak.operators.joins import lookup_join, disable_broadcast
from daybreak.operators.ranking import top_n_per_group
from daybreak.sources.scratch import checkpoint

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
TILE_SIZE = 512

# Initial limit on candidates per node in each tile, and its multiplier per round for buckets that exceed the limit.
FIRST_PROPOSALS, PROPOSAL_GROWTH = 4, 16

# Counting all blocks is the largest shuffle. Bands share no blocks, so they run in rounds to limit executor disk usage.
BAND_ROUNDS = 3

_UNLIMITED_CANDIDATES = 2**31
_BITMAP_WORDS = 1 << 21
_IS_LINKED = "jaccard IS NOT NULL"


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    tile_side: int = TILE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id),
    ``component_size``, ``text_digest`` and ``leads`` (whether the text is identical to that of the smallest id).

    Words are split on ASCII whitespace, and A-Z are lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``.

    Text that is null or has no words matches nothing. Ids may be duplicated or null: every input row produces
    an output row, and ``component_id`` is null only if all ids in the component are. Other columns are ignored,
    texts are never truncated, and empty input gives an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(
            workspace,
            docs,
            _similarity(shingle_words, threshold),
            tile_side,
            id_column,
            text_column,
        )
        components = join.nodes.join(join.components(), "node", "left")
        groups = components.selectExpr(
            "digest", "unhex(hex(coalesce(component, node))) AS group"
        )
        rows = workspace.stage(
            lookup_join(join.rows, groups, ["digest"]).withColumn(
                "group", coalesce("group", "digest")
            )
        )
        representatives = (
            rows.filter("n_shingles > 0")
            .groupBy("group")
            .agg(
                expr("min(struct(id IS NULL, id, digest)) AS leader"),
                count("*").alias("size"),
            )
        )
        return checkpoint(
            lookup_join(rows, representatives, ["group"]).selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(leader.id, id) AS component_id",
                "coalesce(size, 1L) AS component_size",
                "digest AS text_digest",
                "coalesce(leader.digest = digest, true) AS leads",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all input columns unchanged.

    Rows in singleton components, including texts without words, bypass the shuffle.
    """
    groups = group_near_duplicates(
        docs,
        shingle_words=shingle_words,
        threshold=threshold,
        id_column=id_column,
        text_column=text_column,
    )
    duplicates = groups.filter("component_size > 1").selectExpr(
        "text_digest AS digest", "leads"
    )
    packed = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        column(id_column).alias("id"),
        _digest(column(text_column)).alias("digest"),
        coalesce(column(text_column).rlike(WORD_PATTERN), lit(False)).alias(
            "has_words"
        ),
    )
    flagged = _add_bitmap_filter_flag(packed, duplicates)
    is_candidate = col("likely") & col("has_words")
    deduplicated = top_n_per_group(
        flagged.filter(is_candidate), ["digest"], [asc_nulls_last("id")], 1, "position"
    )
    representatives = deduplicated.join(
        duplicates.filter("NOT leads").select("digest").distinct(),
        "digest",
        "left_anti",
    )
    return (
        flagged.filter(~is_candidate)
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def link_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    tile_side: int = TILE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all near-duplicate pairs of distinct texts, using the rules of :func:`group_near_duplicates`.

    Returns the links (``text_id``, a larger ``other_text_id``, ``jaccard``) and a mapping from ``doc_id`` to
    ``text_id``, the smallest id among documents with identical text. The number of links is quadratic in
    the size of a near-duplicate cluster, so prefer grouping when individual pairs are not needed.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(
            workspace,
            docs,
            _similarity(shingle_words, threshold),
            tile_side,
            id_column,
            text_column,
        )
        text_ids = workspace.stage(
            join.rows.groupBy("digest").agg(F.min("id").alias("text_id"))
        )
        nodes_with_ids, links = join.nodes.join(text_ids, "digest"), join.all_links()
        for side in ("low", "high"):
            links = lookup_join(
                links,
                nodes_with_ids.selectExpr(f"node AS {side}", f"text_id AS {side}_id"),
                [side],
                "inner",
            )
        links = links.selectExpr("sort_array(array(low_id, high_id)) AS ids", "jaccard")
        return (
            checkpoint(
                links.selectExpr(
                    "ids[0] AS text_id", "ids[1] AS other_text_id", "jaccard"
                )
            ),
            checkpoint(
                lookup_join(join.rows, text_ids, ["digest"]).selectExpr(
                    "id AS doc_id", "text_id"
                )
            ),
        )


class _SimilarityJoin:
    """State of one similarity join: a narrow projection of all ``rows``, the candidate ``nodes``, and their buckets."""

    def __init__(
        self,
        workspace: Workspace,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        tile_side: int,
        id_column: str,
        text_column: str,
    ):
        self._work = workspace
        self._similarity = similarity
        self._tile_side = tile_side
        text = coalesce(column(text_column), lit("")).cast("binary")
        texts = docs.select(
            column(id_column).alias("id"),
            text.alias("text"),
            _digest(text).alias("digest"),
        )
        with Workspace(docs.sparkSession) as temp_workspace:
            sketches = temp_workspace.stage(
                _compute_sketches(texts, similarity, with_bits=False)
                .selectExpr(
                    "id",
                    "digest",
                    "n_shingles",
                    "posexplode_outer(sketches) AS (place, sketch)",
                )
                .selectExpr("*", "monotonically_increasing_id() AS entry")
            )
            self.rows = workspace.stage(
                sketches.filter("coalesce(place, 0) = 0").select(
                    "id", "digest", "n_shingles"
                )
            )
            band_batches = (
                sketches.filter(f"sketch.band % {BAND_ROUNDS} = {i}")
                for i in range(BAND_ROUNDS)
            )
            digests = union_all(
                [
                    workspace.stage(_find_candidate_digests(batch))
                    for batch in band_batches
                ]
            )
        candidates = _semi_join_on_digest(texts.drop("id"), digests)
        nodes = _compute_sketches(
            candidates.dropDuplicates(["digest"]), similarity, with_bits=True
        )
        self.nodes = workspace.stage(
            nodes.withColumn("node", monotonically_increasing_id())
        )
        self._members = workspace.stage(_find_bucket_members(self.nodes))

    def components(self) -> DataFrame:
        """Compute the connected components of the nodes, skipping pairs already known to be connected."""
        checked_pairs = self._verify(_find_central_neighbours(self._members))
        labels = checked_pairs.filter(_IS_LINKED).selectExpr(
            "node", "partner AS component"
        )
        members = self._members
        max_candidates = FIRST_PROPOSALS
        while True:
            tiles = self._compare(members.join(labels, "node", "left"), max_candidates)
            verified = self._verify(
                _distinct_pairs(tiles).join(checked_pairs, ["low", "high"], "left_anti")
            )
            checked_pairs = checked_pairs.select(*verified.columns).union(verified)
            if max_candidates == FIRST_PROPOSALS or verified.filter(_IS_LINKED).count():
                labels = connected_components(
                    checked_pairs.filter(_IS_LINKED), self._work
                )
            pending_buckets = tiles.filter("held_back").select("key").distinct()
            if pending_buckets.isEmpty():
                return labels
            members = self._work.stage(
                lookup_join(members, pending_buckets, ["key"], "left_semi")
            )
            max_candidates *= PROPOSAL_GROWTH

    def all_links(self) -> DataFrame:
        """Return every pair of similar nodes."""
        tiles = self._compare(
            self._members.withColumn("component", col("node")), _UNLIMITED_CANDIDATES
        )
        return self._verify(_distinct_pairs(tiles)).filter(_IS_LINKED)

    def _compare(self, members: DataFrame, max_candidates: int) -> DataFrame:
        """Return each tile's bucket ``key``, its candidate ``pairs``, and ``held_back``, true if they were truncated."""
        members = self._work.stage(
            members.selectExpr(
                "key", "node", "band", "coalesce(component, node) AS component"
            )
        )
        sketches = self.nodes.selectExpr("node", "n_shingles", "inline(sketches)").drop(
            "keys", "differences"
        )
        sliced = lookup_join(
            _assign_slices(members, self._tile_side),
            disable_broadcast(sketches),
            ["node", "band"],
            "inner",
        )
        tiles = (
            sliced.selectExpr(
                "*", "explode(sequence(0, partner_slices - 1)) AS partner_slice"
            )
            .groupBy(
                "key",
                least("slice", "partner_slice"),
                greatest("slice", "partner_slice"),
            )
            .agg(
                expr(
                    "collect_list(struct(node, component, slice, n_shingles, bits)) AS tile"
                )
            )
        )
        similarity = self._similarity

        def generate_pairs(batch: pa.Array) -> list[tuple]:
            return list(
                zip(
                    *(
                        _generate_candidate_pairs(
                            tile.values, similarity, max_candidates
                        )
                        for tile in batch
                    )
                )
            )

        schema = "pairs array<struct<low: long, high: long>>, held_back boolean"
        return self._work.stage(
            with_computed_columns(tiles, col("tile"), generate_pairs, schema).select(
                "key", "pairs", "held_back"
            )
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Add the exact ``jaccard`` similarity to each (``low``, ``high``) node pair, or null if below the threshold."""
        similarity, with_texts = self._similarity, pairs
        for side in ("low", "high"):
            with_texts = lookup_join(
                with_texts,
                self.nodes.selectExpr(f"node AS {side}", f"text AS {side}_text"),
                [side],
                "inner",
            )

        def verify_batch(texts: pa.StructArray) -> list[list]:
            return [
                list(
                    map(
                        similarity.jaccard_if_similar,
                        *(field.to_pylist() for field in texts.flatten()),
                    )
                )
            ]

        verified = with_computed_columns(
            with_texts, struct("low_text", "high_text"), verify_batch, "jaccard double"
        )
        return self._work.stage(verified.select(*pairs.columns, "jaccard"))


def _similarity(shingle_words: int, threshold: float) -> JaccardSimilarity:
    return JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_sketches(
    texts: DataFrame, similarity: JaccardSimilarity, with_bits: bool
) -> DataFrame:
    def sketch_text(text: bytes) -> tuple[int, list[tuple]]:
        hashes, sketches = similarity.hashes(text), []
        for band, max_differences in similarity.bands(len(hashes)):
            bits = similarity.bits(hashes, band) if with_bits else None
            sketches.append(
                (
                    band,
                    max_differences,
                    similarity.block_keys(hashes, band, max_differences),
                    bits,
                )
            )
        return len(hashes), sketches

    schema = "n_shingles long, sketches array<struct<band: int, differences: long, keys: array<long>, bits: binary>>"
    return with_computed_columns(
        texts,
        col("text"),
        lambda batch: list(zip(*map(sketch_text, batch.to_pylist()))),
        schema,
    )


def _find_candidate_digests(sketches: DataFrame) -> DataFrame:
    """Return the digests of texts that share enough blocks, in at least one band, to possibly have a match."""
    unique_block_counts = (
        sketches.selectExpr("entry", "explode(sketch.keys) AS key")
        .groupBy("key")
        .agg(count("*").alias("holders"), F.min("entry").alias("entry"))
        .filter("holders = 1")
        .groupBy("entry")
        .agg(count("*").alias("own_blocks"))
    )
    difference_limits = sketches.select("entry", "digest", "sketch.differences")
    with_counts = difference_limits.join(
        disable_broadcast(unique_block_counts), "entry", "left"
    )
    return (
        with_counts.filter("coalesce(own_blocks, 0) <= differences")
        .select("digest")
        .distinct()
    )


def _semi_join_on_digest(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join on ``digest``, with a bitmap prefilter that drops most non-matching rows before the shuffle."""
    return lookup_join(
        _add_bitmap_filter_flag(texts, wanted).filter("likely").drop("likely"),
        wanted,
        ["digest"],
        "left_semi",
    )


def _add_bitmap_filter_flag(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``likely``, a single-hash Bloom filter flag that is true for every ``digest`` in ``wanted`` and few others.

    The bitmap has a fixed size, so it can be broadcast. Saturation only raises the false positive rate.
    """
    word_index = expr(f"pmod(shiftright(xxhash64(digest), 6), {_BITMAP_WORDS}) AS word")
    bit_mask = expr("shiftleft(1L, int(xxhash64(digest) & 63))")
    bitmap = wanted.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    might_contain = bit_mask.bitwiseAND(coalesce("bits", lit(0))) != 0
    joined = rows.select("*", word_index).join(broadcast(bitmap), "word", "left")
    return joined.select(*rows.columns, might_contain.alias("likely"))


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the shared blocks among each node's rarest, with the node's count of unique blocks as ``own_blocks``."""
    sketches = nodes.selectExpr("node", "inline(sketches)")
    keys = sketches.selectExpr("node", "band", "differences", "explode(keys) AS key")
    shared_keys = (
        keys.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    ranked = lookup_join(
        disable_broadcast(keys), disable_broadcast(shared_keys), ["key"]
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node, band ORDER BY holders NULLS FIRST, key) AS rarity",
        "count_if(holders IS NULL) OVER (PARTITION BY node, band) AS own_blocks",
    )
    return ranked.filter("holders > 1 AND rarity <= differences + 1").select(
        "key", "node", "band", "own_blocks"
    )


def _find_central_neighbours(members: DataFrame) -> DataFrame:
    """Pair each node with the ``partner`` that has the fewest unique blocks across its buckets, dropping self-pairs."""
    centres = members.groupBy("key").agg(
        expr("min(struct(own_blocks, node)) AS centre")
    )
    return (
        lookup_join(members, centres, ["key"], "inner")
        .groupBy("node")
        .agg(F.min("centre")["node"].alias("partner"))
        .filter("partner != node")
        .selectExpr(
            "*", "least(node, partner) AS low", "greatest(node, partner) AS high"
        )
    )


def _assign_slices(members: DataFrame, tile_side: int) -> DataFrame:
    """Assign each member of a multi-component bucket a ``slice``, to be compared with the first ``partner_slices`` slices.

    A bucket's largest component gets the last slices, which need not be compared with each other.
    """
    buckets = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            expr("max(struct(count, component)) AS main"), F.sum("count").alias("total")
        )
        .filter("total > main.count")
        .selectExpr(
            "key",
            "main.component AS main_component",
            f"ceil(main.count / {tile_side}) AS main_slices",
            f"ceil((total - main.count) / {tile_side}) AS other_slices",
        )
    )
    in_main = "component = main_component"
    hash_expr = "xxhash64(key, node)"
    return lookup_join(members, buckets, ["key"], "inner").selectExpr(
        *members.columns,
        f"IF({in_main}, other_slices + pmod({hash_expr}, main_slices), pmod({hash_expr}, other_slices)) AS slice",
        f"IF({in_main}, other_slices, other_slices + main_slices) AS partner_slices",
    )


def _generate_candidate_pairs(
    tile: pa.StructArray, similarity: JaccardSimilarity, max_candidates: int
) -> tuple[list[tuple[int, int]], bool]:
    """Return each node's closest cross-component pairs within the Hamming bound, and whether the list was truncated."""
    *numeric_fields, bits = tile.sort(by="node").flatten()
    nodes, components, slices, sizes = (values.to_numpy() for values in numeric_fields)
    sketches = np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(
        len(nodes), -1
    )
    is_single_slice = slices.min() == slices.max()
    pairs, truncated = [], False
    for high in range(1, len(nodes)):
        lows = np.flatnonzero(
            (components[:high] != components[high])
            & (is_single_slice | (slices[:high] != slices[high]))
        )
        distances = np.bitwise_count(sketches[lows] ^ sketches[high]).sum(
            axis=1, dtype=np.int64
        )
        excess = distances - similarity.most_differences(sizes[lows] + sizes[high])
        candidates = lows[excess <= 0][np.argsort(excess[excess <= 0], kind="stable")]
        pairs += [
            (low, int(nodes[high]))
            for low in nodes[candidates[:max_candidates]].tolist()
        ]
        truncated |= len(candidates) > max_candidates
    return pairs, truncated


def _distinct_pairs(tiles: DataFrame) -> DataFrame:
    return disable_broadcast(tiles.selectExpr("inline(pairs)").distinct())
