"""Streaming ingestion of a drop folder matches a batch load and never loads an incomplete delivery."""

import gzip
import os
from pathlib import Path

import pytest

from daybreak.cli import main
from daybreak.plans.reporting.outputs import escalate_failed_steps
from daybreak.sources.folders import END_MARKER
from daybreak.sources.schemas import FEED_SCHEMAS
from daybreak.streaming.inbox import watch_inbox
from daybreak.streaming.runner import Pace


@pytest.fixture
def drop(tmp_path) -> Path:
    (tmp_path / "drop box").mkdir()
    return tmp_path / "drop box"


@pytest.fixture
def watch(spark, drop, store):
    """Return a function that ingests new files and reports each delivery's state and its date's stored trade quantity."""

    def process_available(trigger: Pace = Pace()) -> dict:
        report = (
            watch_inbox(spark, drop, store.root, trigger)
            .filter("feed = 'trades'")
            .collect()
        )
        return {
            (row.feed_date, row.delivery): (row.state, row.control_total)
            for row in report
        }

    return process_available


def write_delivery(
    folder: Path,
    *quantities,
    with_end_marker: bool = True,
    pending_files: tuple[str, ...] = (),
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for feed, columns in FEED_SCHEMAS.items():
        lines = (
            ["quantity", *map(str, quantities)]
            if feed == "trades"
            else [",".join(columns)]
        )
        (folder / f"{feed}.csv").write_text("\n".join(lines))
    if with_end_marker:
        write_end_marker(folder, *pending_files)


def write_end_marker(folder: Path, *extra_files: str) -> None:
    (folder / END_MARKER).write_text(
        "\r\n".join([*(f"{feed}.csv" for feed in FEED_SCHEMAS), *extra_files, ""])
    )


def test_cli_watch_succeeds_on_empty_drop_folder(spark, drop, store, capsys):
    assert main(["--store", store.root, "watch", "--drop", str(drop)], spark) == 0
    assert "state" in capsys.readouterr().out
