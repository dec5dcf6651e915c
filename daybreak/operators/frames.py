"""General DataFrame helpers."""

from collections.abc import Container, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

AMOUNT_SUFFIXES = ("_cad", "total_nav", "unit_price", "unit_price_after")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls.

    Unioning several inputs and aggregating once takes a single shuffle with partial aggregation,
    whereas aggregating each input and joining the results would take several.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few ``rows`` and a DDL schema, without using a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1)


def cast_amounts_to_double(df: DataFrame, also: Container[str] = ()) -> DataFrame:
    """Cast columns ending in one of ``AMOUNT_SUFFIXES``, and any listed in ``also``, to double."""
    amount_columns = [
        name for name in df.columns if name.endswith(AMOUNT_SUFFIXES) or name in also
    ]
    return df.withColumns(
        {name: expr(f"CAST({name} AS DOUBLE)") for name in amount_columns}
    )
