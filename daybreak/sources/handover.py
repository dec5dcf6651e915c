"""Sync a store's fixed paths with a manifest, using idempotent steps that can be retried after a crash.

Moving multiple directories is not atomic, so the manifest is committed first and records the moves. The next writer
to open the store completes any that are pending. All old directories are moved out before any new one is moved in,
so external readers never see a mix of old and new rows.

The ``_READY`` marker at the store root is removed before the moves and recreated after them with the new manifest
version (the *edition*). A reader that sees the same version before and after reading has read a complete snapshot.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from daybreak.errors import RefusedError
from daybreak.sources.files import HadoopFileSystem

CURRENT_DIR = "current"
READY_MARKER = "_READY"


def swap_folders(
    fs: HadoopFileSystem,
    root: str,
    manifest_path: str,
    leaving: Sequence[str],
    arriving: Mapping[str, str],
) -> None:
    """Archive the ``leaving`` directories as superseded writes, then move each ``arriving`` one to its target.

    Directories are relative to ``root``. Handles interrupted moves, which can occur on storage that renames by copying.
    """
    ready_marker = f"{root}/{READY_MARKER}"
    cleared_marker = f"{manifest_path}.cleared"
    if not fs.exists(cleared_marker):
        if fs.exists(ready_marker):
            fs.move(ready_marker, f"{manifest_path}.{uuid.uuid4().hex}.replaces")
        for source in leaving:
            if fs.exists(f"{root}/{source}"):
                table_name, _, partition_suffix = source.rpartition(f"/{CURRENT_DIR}")
                fs.move(
                    f"{root}/{source}",
                    f"{root}/{table_name}/write={uuid.uuid4().hex}{partition_suffix}",
                )
        fs.create(cleared_marker, b"")
    if not fs.exists(ready_marker):
        for source, target in arriving.items():
            fs.move_rest(f"{root}/{source}", f"{root}/{target}")
        fs.create_text(ready_marker, PurePosixPath(manifest_path).stem)


@contextmanager
def one_edition(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the current version, raising if the fixed paths are not ready or change during the ``with`` block."""
    fs = HadoopFileSystem(spark, str(root))
    ready_marker = f"{root}/{READY_MARKER}"
    if not fs.exists(ready_marker):
        raise RefusedError(
            f"nothing is ready at the fixed paths of {root}; any job on that store completes them"
        )
    version = fs.read_text(ready_marker)
    try:
        yield version
    finally:
        if not fs.exists(ready_marker) or fs.read_text(ready_marker) != version:
            raise RefusedError(
                f"the fixed paths of {root} changed while they were being read; read them again"
            )
