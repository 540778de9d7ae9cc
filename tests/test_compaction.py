"""Tests that compaction preserves a keyed table's rows and removes its dependency on earlier versions."""

import shutil
from pathlib import Path

import pytest

from fundlake.sinks.keyed import KeyedTable, compact, read_current_snapshot
from fundlake.sinks.layouts import BY_MONTH
from tests.support import assert_rows_equal

KEYS = ["site_id", "period"]
CURRENT_ROWS = [(1, "202501", 9), (1, "202501", 9), (2, "202412", None), (2, "bad", 4)]


def figures(spark, *rows: tuple):
    return spark.createDataFrame(
        rows, "site_id long, period string, value int"
    ).coalesce(1)


@pytest.fixture
def corrected(spark, tmp_path) -> str:
    """Create a table whose second version overwrites one month and deletes another, and return its path."""
    path = str(tmp_path / "figures")
    table = KeyedTable(spark, path, KEYS, BY_MONTH)
    table.upsert(figures(spark, (1, "202501", 1), (1, "202502", 2), *CURRENT_ROWS[2:]))
    corrections = figures(spark, *CURRENT_ROWS[:2])
    table.upsert(corrections, examined=corrections.select("site_id"))
    return path


def test_snapshots_match_before_and_after_compaction(spark, corrected):
    before_df = read_current_snapshot(spark, corrected)
    assert [compact(spark, corrected), compact(spark, corrected)] == [2, 2]
    after_df = read_current_snapshot(spark, corrected)
    assert_rows_equal(before_df, CURRENT_ROWS)
    assert_rows_equal(after_df, CURRENT_ROWS)
    assert "Join" not in after_df._jdf.queryExecution().executedPlan().toString()


def test_compacted_table_supports_upserts_without_earlier_versions(
    spark, corrected, tmp_path
):
    version_dir = f"version={compact(spark, corrected)}"
    standalone_dir = tmp_path / "alone"
    shutil.copytree(Path(corrected, version_dir), standalone_dir / version_dir)
    for path in (corrected, str(standalone_dir)):
        updated_df = KeyedTable(spark, path, KEYS, BY_MONTH).upsert(
            figures(spark, (1, "202501", 5))
        )
        assert_rows_equal(updated_df, [(1, "202501", 5), *CURRENT_ROWS[2:]])


def test_compact_rejects_directory_without_keyed_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no keyed table"):
        compact(spark, str(tmp_path))
