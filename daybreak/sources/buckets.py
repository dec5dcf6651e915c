"""Bucketed date partitions, which let identically bucketed tables be joined or combined without a shuffle.

Spark only supports bucketed reads and writes through its catalog. The catalog entries created here are external
tables that point to the store's directories, own no files, and are dropped after use.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from daybreak.functions.expressions import to_columns, text

# Each bucket is read by a single task. It is skewed if it exceeds both this size and this multiple of the mean size.
SKEWED_BUCKET_BYTES = 256 << 20
SKEW_FACTOR = 2


class BucketSpec(NamedTuple):
    """Bucketing scheme that assigns rows to ``count`` buckets by hashing ``columns``."""

    count: int
    columns: Sequence[str]

    def gather(self, df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        """Rebalance ``df`` so that each bucket is written as one file, or several if it is large."""
        bucket_id = pmod(F.hash(*self.columns), self.count)
        return (
            df.withColumn("bucket", bucket_id)
            .hint("rebalance", *partition_columns, "bucket")
            .drop("bucket")
        )

    def write(self, df: DataFrame, partition_columns: Sequence[str], path: str) -> None:
        """Write ``df`` as bucketed Parquet to a new directory at ``path``."""
        with _temp_catalog_table(df.sparkSession) as table_name:
            df.write.bucketBy(self.count, *self.columns).saveAsTable(
                table_name, "parquet", None, partition_columns, path=path
            )

    def skewed_days(self, spark: SparkSession, path: str) -> set[str]:
        """Return the days under ``path`` on which a hot key has skewed a bucket. Only file sizes are read."""
        day_expr, bucket_expr = (
            f"regexp_extract(path, {text(r'=([^/=]+)/[^/]+_([0-9]+)[^/]+$')}, {group})"
            for group in (1, 2)
        )
        skewed = (
            spark.read.load(path, "binaryFile", recursiveFileLookup=True)
            .groupBy(*to_columns(f"{day_expr} AS day", f"{bucket_expr} AS bucket"))
            .agg(F.sum("length").alias("size"))
            .groupBy("day")
            .agg(
                *to_columns(
                    "max(size) AS largest", f"sum(size) / {self.count} AS share"
                )
            )
            .filter(f"largest > greatest({SKEW_FACTOR} * share, {SKEWED_BUCKET_BYTES})")
        )
        return {row.day for row in skewed.collect()}

    @contextmanager
    def table(
        self,
        spark: SparkSession,
        schema: StructType,
        day_column: str,
        root: str,
        paths_by_day: Mapping[str, str],
    ) -> Iterator[DataFrame]:
        """Yield the given bucketed partitions under ``root`` as one table, valid only inside the ``with`` block."""
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({day_column}) "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS LOCATION {text(root)}"
            )
            partition_specs = (
                f"PARTITION ({day_column} = '{day}') LOCATION {text(path)}"
                for day, path in paths_by_day.items()
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            # A union preserves its inputs' bucketing only if their columns have no table qualifier. Aliasing drops
            # the qualifier, and the metadata stops the optimizer from removing the aliases as redundant.
            aliases = (
                col(column).alias(column, metadata={"buckets": self.count})
                for column in schema.names
            )
            yield spark.table(table_name).select(*aliases)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"daybreak_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
