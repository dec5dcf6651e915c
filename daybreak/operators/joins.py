"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_BYTES = 128 << 20

# Conservative in-memory size estimate for a row with a few ID and numeric columns.
NARROW_ROW_BYTES = 256

# Hashes do not compress, so keep only three bytes: enough to distinguish nearly all keys in a partition.
_HASH_MASK = (1 << 24) - 1


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to ``table`` on ``join_keys``. Null keys never match.

    ``table`` is broadcast only if it is small, according to ``table_bytes`` if given or Spark's own
    estimate if not. Otherwise adaptive query execution (AQE) splits the skewed partitions. AQE does
    this only when both sides come directly from a shuffle and nothing downstream depends on the
    join's partitioning, so a table aggregated by the same keys would silently disable it.
    Adding a hash to the join keys forces dedicated shuffles and lets the sort compare integers
    rather than IDs with a long common prefix. If ``table_bytes`` shows that each partition of
    ``table`` is small, a shuffle hash join avoids the sort entirely.
    """
    if table_bytes is not None:
        if table_bytes <= MAX_BROADCAST_BYTES:
            return facts.join(broadcast(table), list(join_keys), how)
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        fits_shuffle_hash = table_bytes <= num_partitions * MAX_BROADCAST_BYTES
        table = (
            table.hint("shuffle_hash")
            if fits_shuffle_hash
            else disable_broadcast(table)
        )
    hash_col = "key_hash"
    while hash_col in (*facts.columns, *table.columns):
        hash_col += "_"
    hash_expr = f"{short_hash_expr(*join_keys)} AS {hash_col}"
    return (
        facts.selectExpr("*", hash_expr)
        .join(table.selectExpr("*", hash_expr), [hash_col, *join_keys], how)
        .drop(hash_col)
    )


def short_hash_expr(*keys: str) -> str:
    """Return SQL for a short hash of ``keys``, used as the leading sort key when a sort only groups equal keys."""
    return f"xxhash64({', '.join(keys)}) & {_HASH_MASK}"


def gather(rows: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Compute ``aggregations`` per ``key``, including list aggregations, for which Spark sorts the rows.

    Partition ``rows`` by ``key`` first. Partial aggregation of lists does not reduce the shuffle size, and more
    partitions mean more partial lists to merge.
    """
    return (
        rows.groupBy(expr(f"{short_hash_expr(key)} AS key_hash"), key)
        .agg(*aggregations)
        .drop("key_hash")
    )


def aggregate_selected_groups(
    rows: DataFrame, groups: DataFrame, count: int, *aggregations: Column
) -> DataFrame:
    """Aggregate ``rows`` for only the keys in ``groups``, where ``count`` is the number of groups.

    Other keys are filtered out before the shuffle if ``groups`` can be broadcast, and after aggregation otherwise.
    """
    keys = groups.columns
    if count * NARROW_ROW_BYTES // 2 < MAX_BROADCAST_BYTES:
        return (
            rows.join(broadcast(groups), keys, "left_semi")
            .groupBy(*keys)
            .agg(*aggregations)
        )
    return rows.groupBy(*keys).agg(*aggregations).join(disable_broadcast(groups), keys)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size Spark would underestimate, e.g. after an ``explode``."""
    return rows.hint("merge")


def is_broadcastable_map(mapping_df: DataFrame) -> bool:
    """Return whether a DataFrame of keys and string values has unique keys and is small enough to broadcast."""
    key, value = mapping_df.columns
    within_size_limit = f"{_hash_table_bytes_expr(key, value)} <= {MAX_BROADCAST_BYTES}"
    return mapping_df.selectExpr(
        f"count({key}) = count(DISTINCT {key}) AND {within_size_limit}"
    ).first()[0]


def estimate_table_bytes(table: DataFrame, *texts: str) -> int:
    """Estimate ``table_bytes`` for :func:`lookup_join` from the given string columns of ``table``."""
    return table.selectExpr(_hash_table_bytes_expr(*texts)).first()[0]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a ``table`` of ID and string columns is small enough to broadcast."""
    return estimate_table_bytes(table, *table.columns) <= MAX_BROADCAST_BYTES


def _hash_table_bytes_expr(*texts: str) -> str:
    # In addition to its strings, each entry needs about 96 bytes for row headers and its hash table slot.
    return f"coalesce(sum(96 + octet_length(concat_ws('', {', '.join(texts)}))), 0)"
