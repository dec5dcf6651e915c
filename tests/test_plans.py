"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from daybreak.operators import joins
from daybreak.operators.holdings import compute_client_holdings
from daybreak.plans.book import Book
from daybreak.plans.controls import jobs as controls
from daybreak.plans.intake.jobs import feed_gate
from daybreak.plans.intake.loading import bucket_books, load_feeds, open_store
from daybreak.plans.quality import jobs as quality
from daybreak.plans.reporting.jobs import daily_ops_pack
from daybreak.plans.triage.jobs import break_evidence
from daybreak.sources import buckets
from daybreak.sources.scratch import get_checkpoint_dir
from daybreak.sources.tables import read_table
from tests.building import MON, TUE, make_pool, make_position
from tests.sessions import LARGE_DATA_SETTINGS, configured


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plans of checkpointed or written DataFrames, which a job's final plan does not include."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    save = DataFrameWriter.save

    def with_plan_capture(action, get_df):
        def wrapper(target, *args):
            captured_plans.append(
                get_df(target)._jdf.queryExecution().executedPlan().toString()
            )
            return action(target, *args)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", with_plan_capture(save, lambda writer: writer._df)
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_plans


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    facts_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    lookup_df = (
        spark.range(300_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    with configured(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "40"}
    ):
        assert "skew=true" not in final_plan(
            facts_df.join(lookup_df, "key", "left").selectExpr("max(payload * count)")
        )
        assert "skew=true" in final_plan(
            joins.lookup_join(facts_df, lookup_df, ["key"]).selectExpr(
                "max(payload * count)"
            )
        )


def test_daily_run_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, data_dirs, plans
):
    book = Book.open(spark, data_dirs["awkward"])
    dfs = (
        book.quality,
        book.breaks,
        book.triage(book.exceptions),
        book.holdings(book.nav),
        book.cash_checks,
    )
    assert len(plans) >= 3
    for plan in [*plans, *map(final_plan, dfs)]:
        assert not re.findall(
            r"Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
        )


def test_single_day_ops_pack_pushes_date_filter_to_custodian_scan(spark, data, plans):
    folder = data(
        pools=[make_pool("P")],
        internal_positions=[make_position(day, "P", "S", 1) for day in (MON, TUE)],
    )
    daily_ops_pack(spark, folder, day=TUE)
    scans = re.findall(r"FileScan .*custodian_positions.*", "".join(plans))
    assert scans and all(f"EqualTo(feed_date,{TUE})" in scan for scan in scans)


def test_client_holdings_for_skewed_pool_span_multiple_partitions(spark):
    allocations_df = spark.range(50_000).selectExpr(
        "CAST(id AS STRING) AS client_id",
        "'P' AS pool_id",
        "CAST(id AS DECIMAL(19,4)) AS units_held",
    )
    nav_df = spark.sql(
        f"SELECT DATE'{MON}' AS nav_date, 'P' AS pool_id, CAST(2 AS DECIMAL(34,6)) AS unit_price"
    )
    partition_ids = (
        compute_client_holdings(allocations_df, nav_df, [MON])
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
    )
    assert len(partition_ids.unique()) > 2


def test_recent_trades_limit_is_applied_before_shuffle(spark, data_dirs):
    book = Book.open(spark, data_dirs["awkward"])
    assert re.search(
        r"WindowGroupLimit .*, 6, Partial", final_plan(book.triage(book.exceptions))
    )


def test_latest_day_control_pushes_down_date_filter_and_prunes_columns(
    spark, data_dirs
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(controls.duplicate_prices(spark, data_dirs["ordinary"]))
    assert re.search(r"PushedFilters: \[.*EqualTo\(feed_date,", plan)
    assert (
        "ReadSchema: struct<feed_date:date,security_id:string,price_date:date>" in plan
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
