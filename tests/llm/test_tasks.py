import pytest
from pyspark.sql.functions import col

from daybreak.llm.tasks import BATCH_BYTES, with_computed_columns
from tests.sessions import configured

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 3 * BATCH_BYTES])
def test_arrow_batch_size_uses_default_unless_session_overrides_it(spark, own_limit):
    def measure_batch_bytes(texts):
        return [[len(texts) * TEXT_BYTES] * len(texts)]

    df = spark.range(200, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    with configured(spark, {BATCH_SETTING: str(3 * BATCH_BYTES)}):
        if own_limit is None:
            spark.conf.unset(BATCH_SETTING)
        batch_sizes_df = with_computed_columns(
            df, col("text"), measure_batch_bytes, "bytes long", max_bytes=1 << 30
        )
        row_count, max_batch_bytes = batch_sizes_df.selectExpr(
            "count(*)", "max(bytes)"
        ).first()
    assert row_count == 200
    assert max_batch_bytes == pytest.approx(
        own_limit or BATCH_BYTES, abs=2 * TEXT_BYTES
    )
