from pathlib import Path

from daybreak.llm import workspace
from daybreak.llm.workspace import Workspace


def test_overlapping_writes_restore_shuffle_cleanup_config(spark):
    first, second = (workspace._shuffle_cleanup_enabled(spark) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(workspace._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(workspace._SHUFFLE_CLEANUP_CONF) == "false"


def test_workspace_releases_only_its_own_tables(spark):
    released = Workspace(spark)
    retained = Workspace(spark)
    files = [
        ws.stage(spark.range(1, numPartitions=1)).inputFiles()[0]
        for ws in (released, retained)
    ]
    released.release()
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [
        False,
        True,
    ]
