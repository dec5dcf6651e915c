"""Publishing is atomic: after a crash at any step, the fixed paths recover to all old rows or all new rows."""

import shutil
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest

from daybreak.errors import RefusedError
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.handover import one_edition
from daybreak.sources.store import Store, StoreReader, Table
from tests.building import MON, THU, TUE, WED

DAILY_TABLE = Table("out/daily", "day", "csv", fixed_path=True)
UNPARTITIONED_TABLE = Table("out/whole", format="csv", fixed_path=True)
OLD_ROWS = {"kept", "old Tuesday", "old Wednesday", "old whole"}
NEW_ROWS = {"kept", "new Tuesday", "new Thursday", "new whole"}


def publish_old(store: Store) -> None:
    daily_df = store.spark.sql(
        f"VALUES (DATE'{MON}', 'kept'), (DATE'{TUE}', 'old Tuesday'), (DATE'{WED}', 'old Wednesday') AS rows(day, text)"
    )
    store.publish(
        DAILY_TABLE.replace(daily_df),
        UNPARTITIONED_TABLE.replace(store.spark.sql("SELECT 'old whole' AS text")),
    )


def publish_new(store: Store) -> None:
    daily_df = store.spark.sql(
        f"VALUES (DATE'{TUE}', 'new Tuesday'), (DATE'{THU}', 'new Thursday') AS rows(day, text)"
    )
    unpartitioned_df = store.spark.sql("SELECT 'new whole' AS text")
    store.publish(
        DAILY_TABLE.withdraw([WED]),
        DAILY_TABLE.replace(daily_df, [TUE, THU]),
        UNPARTITIONED_TABLE.replace(unpartitioned_df),
    )


def read_files_directly(root: Path) -> set[str]:
    return {
        line
        for file in root.glob("out/*/current/**/*.csv")
        for line in file.read_text().splitlines()[1:]
    }


def read_consistent_snapshot(spark, root: Path) -> set[str] | None:
    with suppress(RefusedError), one_edition(spark, root):
        return read_files_directly(root)


def read_via_store(store: Store) -> set[str]:
    return {
        row.text
        for row in store.read(DAILY_TABLE)
        .select("text")
        .union(store.read(UNPARTITIONED_TABLE))
        .collect()
    }


def test_publish_is_atomic_after_crash_at_any_step(spark, store, tmp_path, monkeypatch):
    """Simulate a crash at each move or create by copying the store just before the operation runs."""
    publish_old(store)
    crash_dirs, call_counter = [], count()

    def snapshot_before(operation):
        def wrapper(*args):
            crash_dirs.append(
                shutil.copytree(
                    tmp_path / "store", tmp_path / f"wreck-{next(call_counter)}"
                )
            )
            operation(*args)

        return wrapper

    with monkeypatch.context() as patch:
        for method_name in ("move", "create"):
            patch.setattr(
                HadoopFileSystem,
                method_name,
                snapshot_before(getattr(HadoopFileSystem, method_name)),
            )
        publish_new(store)

    # Ten steps: write the manifest, move the ready marker and three folders out, create a progress marker,
    # then move three folders and the ready marker in.
    assert [read_consistent_snapshot(spark, crash_dir) for crash_dir in crash_dirs] == [
        OLD_ROWS
    ] * 2 + [None] * 8
    for crash_dir, expected in zip(crash_dirs, [OLD_ROWS] + [NEW_ROWS] * 9):
        assert (
            read_files_directly(crash_dir) <= OLD_ROWS
            or read_files_directly(crash_dir) <= NEW_ROWS
        )
        reopened = Store(spark, crash_dir)
        assert (
            read_consistent_snapshot(spark, crash_dir)
            == read_via_store(reopened)
            == expected
        )


@pytest.mark.parametrize("failing", [1, 5])
def test_same_store_instance_recovers_from_partial_move(
    store, tmp_path, monkeypatch, failing
):
    publish_old(store)
    original_move = HadoopFileSystem.move
    call_counter = count()

    def copy_and_fail(fs, path, target):
        if next(call_counter) != failing:
            return original_move(fs, path, target)
        shutil.copytree(
            path.removeprefix("file:"),
            target.removeprefix("file:"),
            ignore=lambda _, names: names,
        )
        raise OSError("made-up crash")

    monkeypatch.setattr(HadoopFileSystem, "move", copy_and_fail)
    with pytest.raises(OSError, match="made-up"):
        publish_new(store)
    partial_rows = read_files_directly(tmp_path / "store")
    assert (
        StoreReader(store.spark, store.root).has(UNPARTITIONED_TABLE)
        and read_files_directly(tmp_path / "store") == partial_rows
    )
    assert read_via_store(store) == read_files_directly(tmp_path / "store") == NEW_ROWS


def test_snapshot_read_raises_only_when_fixed_path_tables_change(spark, store):
    publish_old(store)
    with one_edition(spark, store.root):
        store.publish(notes={"unrelated": 1})
    with pytest.raises(RefusedError, match="changed while"), one_edition(
        spark, store.root
    ):
        publish_new(store)


def test_empty_partition_is_written_as_header_only_csv(spark, store, tmp_path):
    store.publish(
        DAILY_TABLE.replace(
            spark.sql(f"SELECT DATE'{MON}' AS day, 'x' AS text, 1 AS n").limit(0), [MON]
        )
    )
    assert [
        file.read_text() for file in tmp_path.glob("store/out/daily/current/*/*.csv")
    ] == ["text,n\n"]
    assert store.read(DAILY_TABLE).collect() == []
