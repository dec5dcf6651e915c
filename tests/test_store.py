from datetime import date

import pytest
from pyspark.errors import PySparkException

from daybreak.errors import RefusedError
from daybreak.sources.exports import read_csv_by_header
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.store import Store, Table
from tests.awkward import NAMES
from tests.building import MON, TUE, WED

DAILY = Table("daily", "day")
OTHER = Table("other", "day")
WHOLE = Table("whole")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day DATE, n INT")


def read_sorted_rows(
    store: Store, table: Table, days: list[date] | None = None
) -> list[tuple]:
    return sorted(map(tuple, store.read(table, days).collect()))


def test_replace_overwrites_only_given_partitions_and_clears_those_without_rows(
    store, rows
):
    store.publish(DAILY.replace(rows((MON, 1), (TUE, 2), (WED, 3))))
    store.publish(DAILY.replace(rows((TUE, 20)), [TUE, WED]))
    assert read_sorted_rows(store, DAILY) == [(MON, 1), (TUE, 20)]
    assert read_sorted_rows(store, DAILY, [WED]) == []
    assert store.days(DAILY) == {MON, TUE, WED}


def test_append_drop_partition_and_full_overwrite(store, rows):
    store.publish(DAILY.append(rows((MON, 1))))
    store.publish(DAILY.append(rows((MON, 2), (TUE, 3))))
    assert read_sorted_rows(store, DAILY) == [(MON, 1), (MON, 2), (TUE, 3)]
    store.publish(DAILY.withdraw([MON]))
    assert store.days(DAILY) == {TUE}
    store.publish(DAILY.replace(rows((WED, 4))))
    assert read_sorted_rows(store, DAILY) == [(WED, 4)]


def test_failed_write_leaves_all_tables_unchanged(spark, store, rows):
    store.publish(
        DAILY.replace(rows((MON, 1))), OTHER.replace(rows((MON, 1))), notes={"n": 1}
    )
    failing_df = rows((MON, 2)).selectExpr(
        "day", "IF(n = 2, raise_error('made-up failure'), n) AS n"
    )
    with pytest.raises(PySparkException):
        store.publish(
            DAILY.replace(rows((MON, 2))), OTHER.replace(failing_df), notes={"n": 2}
        )
    reopened = Store(spark, store.root)
    assert (
        read_sorted_rows(reopened, DAILY)
        == read_sorted_rows(reopened, OTHER)
        == [(MON, 1)]
    )
    assert reopened.note("n") == 1


def test_table_can_be_overwritten_from_its_own_snapshot(store, rows):
    store.publish(WHOLE.replace(rows((MON, 1))))
    snapshot_df = store.read(WHOLE)
    store.publish(WHOLE.replace(snapshot_df.selectExpr("day", "n + 1 AS n")))
    assert read_sorted_rows(store, WHOLE) == [(MON, 2)]
    assert snapshot_df.first().n == 1


def test_write_is_superseded_once_all_its_partitions_are_unreferenced(store, rows):
    store.publish(DAILY.replace(rows((MON, 1), (TUE, 2))))
    first_write_dir = store.folders(DAILY)[0].rpartition("/")[0]
    store.publish(DAILY.replace(rows((MON, 3)), [MON]))
    assert store.superseded_folders() == []
    store.publish(DAILY.withdraw([TUE]))
    assert store.superseded_folders() == [first_write_dir]


def test_commits_are_visible_across_store_instances(spark, store, rows):
    Store(spark, store.root).publish(DAILY.replace(rows((MON, 1))))
    store.publish(DAILY.replace(rows((TUE, 2)), [TUE]))
    assert read_sorted_rows(store, DAILY) == [(MON, 1), (TUE, 2)]


def test_writes_overlay_external_data_without_modifying_source(
    spark, store, rows, tmp_path
):
    source = str(tmp_path / "source")
    rows((MON, 1), (TUE, 2), (WED, 3)).write.parquet(source)
    store.adopt({DAILY: (None, "day DATE, n INT")})
    for _ in range(2):
        store.adopt(
            {
                DAILY: (source, "day DATE, n INT"),
                OTHER: (str(tmp_path / "absent"), "day DATE, n INT"),
            }
        )
        store.publish(DAILY.replace(rows((TUE, 20)), [TUE, WED]))
    assert read_sorted_rows(store, DAILY) == [(MON, 1), (TUE, 20)]
    assert read_sorted_rows(store, DAILY, [TUE]) == [(TUE, 20)]
    assert read_sorted_rows(store, OTHER) == []
    assert spark.read.parquet(source).count() == 3


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_preserves_strings(spark, store, file_format):
    values = [*NAMES, None, '"', "\r", "a\rb", "\t", '\\"', "\ufeffa", "x" * 50_000]
    table = Table("names", format=file_format)
    store.publish(
        table.replace(
            spark.createDataFrame(
                [(name, n) for n, name in enumerate(values)], "name STRING, n INT"
            )
        )
    )
    assert [row.name for row in store.read(table).orderBy("n").collect()] == values


def test_reading_missing_table_raises(store):
    with pytest.raises(RefusedError, match="no table daily"):
        store.read(DAILY)


def test_manifest_is_never_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.create_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "first"


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "edited.csv"
    path.write_text('note, Severity ,BREAK_TYPE\n"a, b",high,X\n')
    assert read_csv_by_header(
        spark, [str(path)], ["break_type", "severity"]
    ).collect() == [("X", "high")]
    with pytest.raises(ValueError, match="status"):
        read_csv_by_header(spark, [str(path)], ["status"])


def test_days_changed_returns_partitions_modified_since_version(store, rows):
    store.publish(
        DAILY.replace(rows((MON, 1), (TUE, 2), (WED, 3))), WHOLE.replace(rows())
    )
    daily_version = store.stamp(DAILY)
    unpartitioned_version = store.stamp(WHOLE)
    assert (
        store.days_changed(DAILY, daily_version)
        == store.days_changed(WHOLE, unpartitioned_version)
        == set()
    )
    store.publish(
        DAILY.replace(rows(), [TUE]), DAILY.withdraw([WED]), WHOLE.replace(rows())
    )
    assert store.days_changed(DAILY, daily_version) == {TUE, WED}
    assert (
        store.days_changed(WHOLE, unpartitioned_version)
        is store.days_changed(DAILY, None)
        is None
    )
