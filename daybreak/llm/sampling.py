"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(
    df: DataFrame, row_count: int, sample_size: int, key: str
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``row_count`` rows, selected and ordered by a hash of the unique ``key``.

    Filtering first sends only about ``2 * sample_size`` rows to the final task, regardless of the partition count.
    """
    hash_bucket = pmod(xxhash64(key), lit(max(row_count, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )
