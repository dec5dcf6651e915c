"""Row numbering and top-N selection for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DateType

from daybreak.functions.expressions import to_columns
from daybreak.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each non-null ``group_col`` value.

    A ``row_number`` window would sort a whole day or pool in one task. This uses a distributed sort
    instead, and offsets each partition by the group's row count in the preceding partitions.
    The checkpoint fixes the partitioning so that task retries produce the same numbers.
    Rows that tie on ``order_by`` land in the same partition, so the sort key should be nearly unique.
    """
    position_exprs = [
        "spark_partition_id() AS slice",
        "monotonically_increasing_id() AS place",
    ]
    sorted_df = checkpoint(
        df.orderBy(group_col, *order_by).selectExpr("*", *position_exprs)
    )
    offsets_df = _compute_slice_offsets(sorted_df, group_col)
    if isinstance(df.schema[group_col].dataType, DateType):
        # Safe to broadcast: sorted groups are contiguous, so there is at most one offset per partition plus one per day.
        offsets_df = broadcast(offsets_df)
    return sorted_df.join(offsets_df, [group_col, "slice"]).selectExpr(
        *df.columns, f"place + shift AS {output_col}"
    )


def _compute_slice_offsets(sorted_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the offset (``shift``) from consecutive ``place`` IDs to row numbers, per group and partition."""
    running_total_expr = f"sum(size) OVER (PARTITION BY {group_col} ORDER BY slice)"
    return (
        sorted_df.groupBy(group_col, "slice")
        .agg(*to_columns("count(*) AS size", "min(place) AS first_place"))
        .selectExpr(
            group_col,
            "slice",
            f"{running_total_expr} - size - first_place + 1 AS shift",
        )
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``output_col``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``n`` rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {n}")
