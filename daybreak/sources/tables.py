"""Read input tables from a data directory with one Parquet file or directory per table, named ``TABLE.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.sources import schemas


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schemas.get_schema_ddl(table)).parquet(
        table_path(data_dir, table)
    )
