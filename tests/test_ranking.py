import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, row_number

from daybreak.operators.breaks import create_exceptions, quantity_breaks
from daybreak.operators.ranking import with_row_number
from tests.sessions import configured


@pytest.mark.parametrize("group", ["day", "name"])
def test_row_numbers_across_partitions_match_window_function(spark, group):
    df = spark.range(20_000).selectExpr(
        "id",
        "date_add(DATE'2026-01-05', CAST(IF(id % 2 = 0, 3, id % 7) AS INT)) AS day",
        "IF(id % 2 = 0, 'hot', CAST(id % 500 AS STRING)) AS name",
        "IF(id % 11 = 0, NULL, hash(id) % 50) AS value",
    )
    order_by = [desc_nulls_last("value"), "id"]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_row_number(df, group, order_by, "n")
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy(group).orderBy(*order_by))
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_duplicate_breaks_get_consecutive_ids_across_partitions(spark):
    positions_df = spark.range(20_000).selectExpr(
        "DATE'2026-01-05' AS feed_date",
        "'P' AS pool_id",
        "'S' AS security_id",
        "CAST(1 AS DECIMAL(19,4)) AS quantity",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exceptions_df = create_exceptions(
            quantity_breaks(positions_df, positions_df.limit(0)).withColumnRenamed(
                "feed_date", "run_date"
            )
        )
        rows = exceptions_df.selectExpr(
            "break_id", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row.break_id for row in rows) == sorted(
        f"BRK20260105{number:04d}" for number in range(1, 20_001)
    )
    assert len({row.task for row in rows}) > 4
