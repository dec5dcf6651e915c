"""Checkpoints and scratch space in the session's checkpoint directory, which survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession

from daybreak.functions.expressions import to_columns
from daybreak.sources.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daybreak-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return HadoopFileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` in the checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metric_exprs: str) -> tuple:
    """Checkpoint ``df`` and return it, followed by each aggregate in ``metric_exprs``, observed in the same pass."""
    observation = Observation()
    metric_columns = (
        column.alias(str(index))
        for index, column in enumerate(to_columns(*metric_exprs))
    )
    checkpointed_df = checkpoint(df.observe(observation, *metric_columns))
    metrics = observation.get
    return checkpointed_df, *(metrics[str(index)] for index in range(len(metric_exprs)))


def checkpoint_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with the number of rows matching ``condition``."""
    return checkpoint_with_metrics(df, f"count(IF({condition}, 1, NULL))")
