"""Readers for exported CSV files that may have been modified manually or by spreadsheet tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.store import READ_OPTIONS


def read_csv_by_header(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings by header name, ignoring column order, case and surrounding whitespace.

    All files must have the same header; a mismatch fails the read.
    """
    df = spark.read.options(enforceSchema="false", **READ_OPTIONS["csv"]).csv(
        list(paths)
    )
    normalized_names = [name.strip().lower() for name in df.columns]
    if missing_columns := [
        column for column in columns if column not in normalized_names
    ]:
        raise ValueError(f"the header has no column {', '.join(missing_columns)}")
    return df.toDF(*normalized_names).select(*columns)


def read_csv_permissive(
    spark: SparkSession, path: str, schema: StructType, day_column: str | None
) -> DataFrame:
    """Read the CSV files under ``path``, if it exists, in permissive mode. ``day_column`` comes from the partition path.

    Malformed values become null, and files that are corrupt or have a mismatched header are skipped.
    """
    permissive_options = {
        "mode": "PERMISSIVE",
        "enforceSchema": False,
        "ignoreCorruptFiles": True,
        "recursiveFileLookup": True,
    }
    file_schema = StructType([field for field in schema if field.name != day_column])
    paths = [path] if HadoopFileSystem(spark, path).exists(path) else []
    day_expr = f"try_cast(regexp_extract(_metadata.file_path, '/{day_column}=([^/]+)/[^/]+$') AS DATE) AS {day_column}"
    df = spark.read.load(
        paths, "csv", file_schema, **READ_OPTIONS["csv"] | permissive_options
    )
    return df.selectExpr(
        *(day_expr if name == day_column else name for name in schema.names)
    )
