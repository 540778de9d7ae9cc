"""Tests that streams reach the same state regardless of input order, batching, duplicates and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fundlake.operators.pages import filter_valid_fetches
from fundlake.sources.tables import read_table
from fundlake.streaming import landing, monitoring, panels
from fundlake.streaming.runner import BatchOutput
from tests import builders as b

# Maps each streaming job to (input tables, {quarantine name: an expected rejection reason}).
STREAMING_JOBS = {
    panels.stream_panel_append: (
        ["long_files"],
        {"streamed_long_records": "ragged_record"},
    ),
    panels.stream_panel_upsert: (
        ["panel_rows"],
        {"streamed_panel_lines": "bad_period"},
    ),
    panels.stream_fund_growth: (["return_rows"], {}),
    landing.stream_page_ingest: (["table_pages"], {"streamed_pages": "too_short"}),
    landing.stream_archive_members: (["downloads"], {"streamed_members": "unsafe"}),
    monitoring.stream_fetch_health: (["table_pages"], {}),
    monitoring.stream_audit_coverage: (["index_pages", "landed_files"], {}),
}

# These jobs keep IDs in state, which must be stored in RocksDB (checkpointed as changelog files), not on the heap.
STATEFUL_JOBS = {
    panels.stream_panel_append,
    monitoring.stream_fetch_health,
    monitoring.stream_audit_coverage,
}


def inject_failure_before_commit(monkeypatch) -> None:
    original_exit = BatchOutput.__exit__

    def exit_then_fail(*args):
        original_exit(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(BatchOutput, "__exit__", exit_then_fail)


def land_long_file(folder: Path, name: str, value: int) -> Path:
    """Atomically move a single-record long-format CSV into a site's folder to simulate a completed download."""
    path = folder / f"s{b.SITE_ID}" / "long" / "2025" / name
    temp_file = folder.with_name("draft")
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_file.write_text(f"PERIODO,valor\n202501,{value}\n")
    return temp_file.rename(path)


def test_landed_files_are_appended_once_regardless_of_modification_time(
    spark, tmp_path, out_dir
):
    folder = tmp_path / "año 1%"
    land_long_file(folder, "a.csv", 1)
    land_long_file(folder, "notes.txt", 9)
    panels.stream_panel_append(spark, "", out_dir, folder=str(folder))
    os.utime(land_long_file(folder, "b ñ.csv", 2), (10**9, 10**9))
    panel = panels.stream_panel_append(spark, "", out_dir, folder=str(folder))
    assert sorted(panel.select("site_id", "value").collect()) == [
        (b.SITE_ID, 1),
        (b.SITE_ID, 2),
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, out_dir):
    folder = tmp_path / "landed"

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(
            out_dir, "checkpoints", "streamed_panel", "commits", str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    land_long_file(folder, "a.csv", 1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            panels.stream_panel_append,
            spark,
            "",
            out_dir,
            folder=str(folder),
            every="1 second",
        )
        try:
            wait_for_batch(0)
            land_long_file(folder, "b.csv", 2)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.value for row in future.result().collect()) == [1, 2]
