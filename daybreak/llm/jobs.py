"""Corpus processing jobs. Each takes a SparkSession and a data directory and returns a report DataFrame.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding, label). See each operator's docstring for how it
handles nulls, duplicate rows and empty input.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from daybreak.llm import (
    clustering,
    credentials,
    exact_dedup,
    jaccard_join,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    sharding,
    tokenizing,
    toxicity,
    vector_codes,
)
from daybreak.llm.columns import lower_ascii
from daybreak.llm.workspace import Workspace
from daybreak.operators.joins import lookup_join
from daybreak.operators.ranking import with_row_number
from daybreak.sources.tables import table_path

NUM_SHARDS = 8
WEIGHT_CYCLE = 3
NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100
END_OF_DOCUMENT_ID = 1
NUM_CLUSTERS = 16
DIMENSIONS = 64

# 20% holdout split. Models must not train on these labels, which are reserved for measuring accuracy.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# Phrases that explicitly name a license, keyed by label.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    ranked_sources = with_row_number(
        sources, "corpus", [asc_nulls_last("source")], "position"
    )
    return ranked_sources.selectExpr(
        "source", f"(position - 1) % {WEIGHT_CYCLE} + 1 AS weight"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document (``taken``) for a corpus-sized mix capped at three epochs."""
    docs = read_corpus_table(spark, data_dir)
    mixed_df = mixing.mix_sources(docs, build_cyclic_weights(docs))
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and its retained row. The digest is informational only."""
    digest = sha2(lower_ascii(coalesce("text", lit(""))), 256)
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    duplicate_groups = exact_dedup.find_exact_duplicates(docs, keep_text=False)
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards and report each one's position and post-shuffle size and checksum.

    Shards are balanced by row count (``rows``). Assignment is not key-based, so ``grown_shard`` is null.
    """
    sharded_df = sharding.shuffle_into_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    )
    return sharded_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout split."""
    return toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity ``score``, ``predicted`` label and holdout flag."""
    docs = read_corpus_table(spark, data_dir)
    return toxicity.score_toxicity(
        docs, fit_toxicity(spark, docs, data_dir), with_restored=False
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.TOXICITY_THRESHOLD}) AS predicted",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, with Euclidean distance as ``score``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, neighbours=NUM_NEIGHBOURS)
    neighbours_df = neighbours.search(
        index, vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )
    return neighbours_df.selectExpr(
        "query_id", "rank", "neighbour_id AS vec_id", "distance AS score"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded_df = tokenizing.encode_texts(
        read_corpus_table(spark, data_dir), tokenizing.load_transducer(model_path)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have Jaccard similarity >= 0.9."""
    groups = jaccard_join.group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, its confidence and whether it was rejected as a poor fit."""
    docs = read_corpus_table(spark, data_dir)
    model = language.fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "nearest_language AS lang_pred",
        "confidence AS score",
        "cross_entropy",
        f"language = '{language.UNDETERMINED}' AS rejected",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ``BASE_PHRASES`` match positions and the labels of all matched templates."""
    base_templates = [
        licenses.LicenseTemplate(label, "base", phrase)
        for label, phrase in BASE_PHRASES.items()
    ]
    scanned_df = licenses.scan_licenses(
        read_corpus_table(spark, data_dir),
        base_templates + licenses.load_standard_templates(),
    )
    return scanned_df.withColumn(
        "base", expr("filter(licenses, found -> found.template = 'base')")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest for ``BASE_SECRET_KINDS``, plus all spans as ``kind:start:end``."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return credentials.scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_secrets(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's four-byte hex code, squared error, per-label total error and the codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantiser = vector_codes.fit_quantiser(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = vector_codes.compress_vectors(vectors, quantiser).selectExpr(
        "vec_id", "code", "error", "struct(label) AS label"
    )
    encoded_df = Workspace(spark).stage(encoded_df)
    label_errors = encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, quantiser.codebooks.flat)).encode()
    ).hexdigest()
    return lookup_join(encoded_df, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and report each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read_corpus_table(spark, data_dir), END_OF_DOCUMENT_ID, tokenizer_path
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's cluster, squared distance and centroid digest, with per-cluster and total inertia."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    model = clustering.fit_clusters(vectors, NUM_CLUSTERS, DIMENSIONS)
    assignments = clustering.assign_clusters(vectors, model).select(
        "vec_id", "cluster", "distance"
    )
    assignments = Workspace(spark).stage(assignments)
    # The unpartitioned window and both broadcasts only handle one row per cluster.
    summaries = (
        assignments.groupBy("cluster")
        .agg(F.sum("distance").alias("cluster_inertia"))
        .join(broadcast(model.table(spark)), "cluster")
        .selectExpr(
            "cluster",
            "cluster_inertia",
            "sum(cluster_inertia) OVER () AS inertia",
            "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
        )
    )
    return assignments.join(broadcast(summaries), "cluster").select(
        *assignments.columns, *summaries.columns[1:]
    )
