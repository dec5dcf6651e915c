"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

Documents are first grouped by byte length. Each pass splits every group on the next segment of bytes,
the radix *digit*. A document is resolved once it is alone in its group or its text is exhausted, so
duplicates are compared byte for byte with no risk of hash collisions. Segments grow quickly:
the first pass resolves nearly all unique documents, and three passes cover 270 kB.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
)

from daybreak.llm.columns import column, lower_ascii
from daybreak.operators.frames import union_all
from daybreak.sources.scratch import checkpoint, checkpoint_with_count

FIRST_SEGMENT_BYTES = 256
SEGMENT_GROWTH_FACTOR = 32

_MAX_TEXT_BYTES = 2**31 - 1
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep_text: bool = True,
    first_digit_bytes: int = FIRST_SEGMENT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, and mark the largest id of each group as kept.

    Adds ``keep_id``, ``group_size`` and ``kept``, replacing any input columns with those names. If ``keep_text``
    is false, the text column is dropped, which avoids checkpointing the whole corpus between passes.

    Null text is treated as empty. Exactly one row per group is ``kept``, even if several tie for the
    largest id; null ids sort lowest. Ids need not be unique, and texts of any length are compared
    in full. Empty input gives an empty result.
    """
    active = docs.select(
        struct(*(column(name) for name in docs.columns if name != text_column)).alias(
            "others"
        ),
        column(id_column).alias("id"),
        column(text_column).alias("text"),
        coalesce(octet_length(column(text_column)), lit(0)).cast("long").alias("node"),
        lit(0).cast("long").alias("tie_break"),
    )
    resolved = []
    start = 0
    width = first_digit_bytes
    unresolved = True
    while unresolved:
        end = min(start + width, _MAX_TEXT_BYTES)
        pass_result = _split_groups(active, start, end)
        if not keep_text:
            pass_result = pass_result.withColumn(
                "text", expr("IF(node IS NULL, NULL, text)")
            )
        pass_result, unresolved = checkpoint_with_count(pass_result, "node IS NOT NULL")
        resolved.append(pass_result.filter("node IS NULL"))
        active = pass_result.filter("node IS NOT NULL").drop(*_RESULT_COLUMNS)
        start, width = end, width * SEGMENT_GROWTH_FACTOR

    passthrough_columns = [
        (col("text") if name == text_column else col("others")[name]).alias(name)
        for name in docs.columns
        if name.lower() not in _RESULT_COLUMNS and (keep_text or name != text_column)
    ]
    return union_all(resolved).select(*passthrough_columns, *_RESULT_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all input columns unchanged."""
    other_columns = [name for name in docs.columns if name != text_column]
    row_struct = struct(*map(column, other_columns)).alias("row")
    packed = docs.select(
        row_struct, column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    output_columns = [
        (col("row")[name] if name in other_columns else col("text")).alias(name)
        for name in docs.columns
    ]
    return find_exact_duplicates(packed).filter("kept").select(*output_columns)


def _split_groups(active: DataFrame, start: int, end: int) -> DataFrame:
    """Split each ``node`` group on the bytes from ``start`` to ``end``. Resolved rows get a null ``node``.

    Groups are counted with partial aggregation, and adaptive query execution splits skewed join
    partitions, so no task has to hold an entire group.
    """
    segmented = active.withColumn("digit", _text_segment(start, end))
    # Tie-breakers only exist after the first pass, so that pass cannot pick a row to keep or resolve a duplicate group.
    winner_expr = (
        "max(struct(id, tie_break))"
        if start
        else "struct(max(id) AS id, 0L AS tie_break)"
    )
    exhausted_expr = f"coalesce(octet_length(text), 0) <= {end}" if start else "false"
    groups = checkpoint(
        segmented.groupBy("node", "digit")
        .agg(count("*").alias("members"), expr(winner_expr).alias("winner"))
        .filter("members > 1")
        .withColumn("child", monotonically_increasing_id())
    )
    return segmented.join(groups, ["node", "digit"], "left").selectExpr(
        "others",
        "id",
        "text",
        f"IF({exhausted_expr}, NULL, child) AS node",
        "monotonically_increasing_id() AS tie_break",
        "IF(child IS NULL, id, winner.id) AS keep_id",
        "coalesce(members, 1L) AS group_size",
        "child IS NULL OR tie_break = winner.tie_break AS kept",
    )


def _text_segment(start: int, end: int) -> Column:
    # The first ``end`` characters cover at least ``end`` bytes, and lowercasing them never splits a multibyte character.
    prefix = lower_ascii(substring(coalesce("text", lit("")), 1, end))
    return substring(prefix.cast("binary"), start + 1, end - start)
