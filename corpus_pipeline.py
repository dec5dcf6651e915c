"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but the
last preserve the input schema. Empty input produces empty output; each stage documents how it handles
nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from daybreak.llm import exact_dedup, jaccard_join, jobs, mixing, tokenizing, toxicity
from daybreak.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Nothing is dropped
    unless the labels cover both classes.
    """
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(spark, docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, Jaccard threshold 0.8), keeping the smallest id per cluster.

    Null texts and texts without words never match and are kept. Duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that each source's share of words matches its weight.

    A null source counts as a source, and a null text has zero words. Duplicate rows each count towards
    their source and can each be sampled.
    """
    packed_df = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    return mixing.repeat_rows(
        mixing.mix_sources(packed_df, jobs.build_cyclic_weights(docs))
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and check the round trip. Null text has no ids."""
    encoded_df = tokenizing.encode_texts(docs, tokenizing.load_transducer())
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Each output is released once the next is written, so at most two copies of the corpus exist at a time.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.stage(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.release()
        previous_workspace = workspace
    return docs
