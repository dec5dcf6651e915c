"""Column expressions for text, and helpers that add columns without colliding with existing names."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column that is safe to decode: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Uses the much faster ``lower`` for pure ASCII text, where it is equivalent."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(text.rlike(r"\A[\x00-\x7F]*+\z"), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of ``struct_col`` as top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "record")
    return (
        df.withColumn(temp_name, struct_col)
        .withColumns({name: col(temp_name)[name] for name in names})
        .drop(temp_name)
    )
