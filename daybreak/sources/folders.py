"""Read CSV deliveries from a drop folder.

Files are matched at any depth as ``FOLDER/[DELIVERY/]TABLE[.PIECE].csv[.gz]``, where FOLDER is a
yyyyMMdd date or ``reference``. A redelivery goes into a subdirectory with a higher number, and a
large file may be split into numbered pieces. Each line holds one record.

In a watched drop folder, the sender completes a delivery by adding ``delivery.end``, which lists its
file names, one per line. The marker, and any file that arrives after it, must be created atomically,
for example by writing it under a temporary name and then renaming it.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from daybreak.functions.expressions import to_columns, text, translate
from daybreak.operators.joins import NARROW_ROW_BYTES, lookup_join
from daybreak.sources.files import HadoopFileSystem
from daybreak.sources.schemas import FEED_SCHEMAS, MASTER_SCHEMAS
from daybreak.sources.scratch import checkpoint_with_count, create_scratch_dir

# Maps alternative file names to table names.
FILE_ALIASES = {"clients": "client_master"}
END_MARKER = "delivery.end"

# FOLDER/[DELIVERY], with a capture group for each. An eight-digit name is a date, never a delivery number.
DELIVERY_FOLDER_PATTERN = r"/([0-9]{8}|reference)(?:/(?![0-9]{8}/)(-?[0-9]{1,10}))?"

_FILE_PATTERN = r"(\w+)(?:\.([0-9]{1,6}))?\.csv(?:\.gz)?"
_PATH_PATTERN = text(f"{DELIVERY_FOLDER_PATTERN}/{_FILE_PATTERN}$")


class DeliveryStatus(NamedTuple):
    """A delivery's missing file names (``awaited``) and the ``paths`` of its table files."""

    awaited: list[str]
    paths: list[str]


def check_delivery_status(fs: HadoopFileSystem, delivery_dir: str) -> DeliveryStatus:
    """Check a delivery's files against its end marker. If the marker is absent, report only the marker as missing."""
    if not fs.exists(f"{delivery_dir}/{END_MARKER}"):
        return DeliveryStatus([END_MARKER], [])
    expected_files = {
        name.strip("\ufeff \t")
        for name in fs.read_text(f"{delivery_dir}/{END_MARKER}").splitlines()
    } - {""}
    known_tables = {*FEED_SCHEMAS, *MASTER_SCHEMAS, *FILE_ALIASES}
    paths = (
        f"{delivery_dir}/{name}"
        for name in expected_files
        if re.fullmatch(_FILE_PATTERN, name) and name.split(".")[0] in known_tables
    )
    return DeliveryStatus(
        sorted(expected_files.difference(fs.names(delivery_dir))), sorted(paths)
    )


def read_drop_folder(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the files under ``paths`` into a DataFrame with the ``feed_lines`` schema.

    The text is snapshotted once, so validation and loading see the same lines even if a sender
    replaces a file in between. Large files are read and numbered in parallel. Line IDs start at 1
    and continue across all pieces of a delivered file.
    """
    folder_expr, delivery_expr, table_expr, piece_expr = (
        f"nullif(regexp_extract(path, {_PATH_PATTERN}, {group}), '')"
        for group in (1, 2, 3, 4)
    )
    lines_df = (
        spark.read.text(list(paths), recursiveFileLookup=True)
        .filter(f"_metadata.file_path RLIKE {_PATH_PATTERN}")
        .selectExpr(
            "value AS line_text",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS slice",
            "monotonically_increasing_id() AS place",
        )
        .selectExpr(
            "*",
            f"coalesce({translate(table_expr, FILE_ALIASES)}, {table_expr}) || '.csv' AS file_name",
        )
    )
    snapshot_path = f"{create_scratch_dir(spark)}/lines"
    lines_df.write.parquet(snapshot_path)
    lines_df = spark.read.schema(lines_df.schema).parquet(snapshot_path)
    line_offset_expr = "sum(size) OVER (PARTITION BY folder, delivery, file_name ORDER BY piece, path, slice) - size"
    splits_df, split_count = checkpoint_with_count(
        lines_df.groupBy("path", "slice", "file_name")
        .agg(*to_columns("count(*) AS size", "min(place) AS first_place"))
        .selectExpr(
            "*",
            f"{folder_expr} AS folder",
            f"coalesce(CAST({delivery_expr} AS INT), 1) AS delivery",
            f"coalesce(CAST({piece_expr} AS INT), 0) AS piece",
        )
        .selectExpr(
            "path",
            "slice",
            "folder",
            "delivery",
            "piece",
            f"{line_offset_expr} - first_place + 1 AS shift",
        )
    )
    return lookup_join(
        lines_df,
        splits_df,
        ["path", "slice"],
        "inner",
        table_bytes=split_count * NARROW_ROW_BYTES,
    ).selectExpr(
        "place + shift AS line_id",
        "folder",
        "delivery",
        "file_name",
        "piece",
        "line_text",
    )
