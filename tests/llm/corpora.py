"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "re", "he", "in", "ed", "ing", "ly", "st", "ou"],
    "bb": [
        "sch",
        "ein",
        "ung",
        "keit",
        "ver",
        "ge",
        "ü",
        "ß",
        "ach",
        "pf",
        "zu",
        "ber",
    ],
    "cc": ["é", "eau", "ment", "que", "oi", "è", "elle", "aux", "ç", "vi", "pa", "tre"],
}

# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_NAMES = (
    "id",
    "row",
    "record",
    "node",
    "digit",
    "digest",
    "draw",
    "origin",
    "segment",
    "plan",
    "source_key",
    "key_hash",
    "position",
    "others",
    "label",
    "toxic",
    "vector",
    "code",
    "a.b",
    "odd`name",
)


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of doc_id, text and optionally lang and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        padded, "doc_id long, text string, lang string, source string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def preserves_clashing_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def write_data_dir(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def seeded_hash(seed: int, *values: int | str | None) -> int:
    """Compute Spark's ``xxhash64(seed, ...)`` over longs and strings as an unsigned integer."""
    hash_value = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    for value in values:
        if value is not None:
            encoded = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little")
            )
            hash_value = xxhash.xxh64_intdigest(encoded, hash_value)
    return hash_value
