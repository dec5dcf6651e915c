"""Spark session setup and concurrent execution of independent jobs."""

import os
import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Skew join handling and output file sizing both depend on adaptive query execution (AQE).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small partitions: rows holding a daily time series are few and small, but expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams must never drop late data, so state is unbounded and has to be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, such as the one Spark would generate to parse all six feeds at once.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs have many stages in common; these settings let them reuse the compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_JOBS = 8


def start_session() -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName("daybreak").config(map=SETTINGS).getOrCreate()


def start_local_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session tuned for a single machine."""
    cores = cores or os.cpu_count()
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        # Without native libraries, Hadoop spawns a subprocess for every local file it creates.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
        + (
            " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = (
        SparkSession.builder.appName("daybreak")
        .config(map=SETTINGS | local_settings)
        .getOrCreate()
    )
    # Disable .crc sidecar files, which would double the number of subprocesses. Parquet has its own checksums.
    spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)
    return spark


def run_in_parallel(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
