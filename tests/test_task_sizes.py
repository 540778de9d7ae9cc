"""Tests that task count, not task size, grows with the input and that jobs avoid unnecessary shuffles."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake import partitioning
from fundlake.functions.arrow import arrow_map
from fundlake.operators import pages, releases
from fundlake.plans import panels, publishing
from fundlake.sinks.keyed import KeyedTable
from fundlake.sinks.output import JobOutput
from tests import builders as b
from tests.support import assert_rows_equal, write_tables

NUM_TABLES = 480
TASK_BYTES = 80_000


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size so that the test tables need dozens of tasks."""
    monkeypatch.setattr(partitioning, "_TASK_BYTES", TASK_BYTES)


@pytest.fixture(scope="module")
def many_tables_dir(tmp_path_factory) -> str:
    """Write a panel of many small tables that pass reconciliation, each covering three periods."""
    rows = []
    for table_index in range(NUM_TABLES):
        for n, period in enumerate(["202401", "202412", "202501"]):
            lines = [
                (agent, "MMUSD", f"i{n + offset}", 1.0 + offset)
                for agent in "AB"
                for offset in range(4)
            ]
            rows += b.load(
                3 * table_index + n, period, lines, stem=f"cuadro_{table_index}"
            )
    return write_tables(tmp_path_factory.mktemp("many_tables"), panel_rows=rows)


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("megabytes", [1, 10**3, 10**4, 10**5, 10**7])
def test_partition_size_is_bounded_for_any_input_size(megabytes):
    assert megabytes / partitioning.estimate_num_partitions(megabytes * 1024**2) <= 500


@pytest.fixture
def written(monkeypatch):
    """Capture the physical ``plan`` and the largest partition's ``share`` of rows for each keyed table written."""
    write_stats = {}
    original_append = KeyedTable._append

    def spy_append(table, df, *args, **kwargs):
        plan = df._jdf.queryExecution().executedPlan().toString()
        write_stats[table._path.rpartition("/")[2]] = SimpleNamespace(
            plan=plan, share=largest_task_share(df)
        )
        return original_append(table, df, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "_append", spy_append)
    return write_stats


def test_panel_history_shuffles_stored_rows_once(
    spark, small_tasks, many_tables_dir, written
):
    assert (
        publishing.panel_history(spark, many_tables_dir).count() == NUM_TABLES * 3 * 8
    )
    # One exchange shuffles the rows; the other shuffles the table keys.
    assert written["panel_history"].plan.count("Exchange") == 2
    assert max(stats.share for stats in written.values()) < 0.1


@pytest.mark.parametrize("crowded_rows", [0, 10**9])
def test_history_versions_are_independent_of_skew_threshold(
    spark, tables, monkeypatch, crowded_rows
):
    monkeypatch.setattr("fundlake.operators.groups._MIN_CROWDED_ROWS", crowded_rows)
    loads = [
        (0, [1.0]),
        (1, [0.25, 0.75]),
        (2, [9.0]),
        (2, [1.0]),
        (3, []),
        (4, [1.0]),
        (5, [None]),
        (6, [None]),
    ]
    rows = []
    for load_id, (hour, values) in enumerate(loads):
        lines = [
            ("A", "MMUSD", None, 5.0),
            *[("A", "MMUSD", "Bonos", value) for value in values],
        ]
        rows += b.load(load_id, "202501", lines, landed_at=b.moment(hour)) * 2
    versions = publishing.panel_history(spark, tables(panel_rows=rows))
    assert_rows_equal(
        versions.select("load_id", "valid_from", "valid_to", "value"),
        [
            (0, b.moment(0), b.moment(3), 1.0),
            (5, b.moment(4), b.moment(5), 1.0),
            (6, b.moment(5), None, None),
        ],
    )


def test_incremental_batch_preserves_history_of_other_tables_in_its_key_range(
    spark, tables, out_dir
):
    def write_batch(stems: str, hour: int) -> str:
        line = ("A", "MMUSD", "Bonos", float(hour))
        landed_at = b.moment(hour)
        loads = [
            b.load(
                hour * 1000 + ord(stem),
                "202501",
                [line],
                stem=stem,
                landed_at=landed_at,
            )
            for stem in stems
        ]
        return tables(panel_rows=[row for load in loads for row in load])

    publishing.panel_history(spark, write_batch("abc", 1), out_dir)
    versions = publishing.panel_history(spark, write_batch("ac", 2), out_dir)
    assert_rows_equal(
        versions.select("stem", "value"),
        [("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", 1.0), ("c", 2.0)],
    )


def test_panel_release_validates_and_writes_in_small_tasks(
    spark, small_tasks, many_tables_dir, written, capsys
):
    decisions = publishing.panel_release(spark, many_tables_dir)
    assert_rows_equal(
        decisions.groupBy("state").agg(F.sum("lines")),
        [("current", NUM_TABLES * 3 * 8)],
    )
    assert written["published_panel"].share < 0.2
    releases.load_breaks(
        spark.read.parquet(f"{many_tables_dir}/panel_rows.parquet")
    ).explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_job_output_limits_arrow_batch_size(spark, out_dir):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    documents = spark.range(3000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x")
    )
    with JobOutput(spark, out_dir):
        batch_stats = documents.mapInArrow(
            measure_batches, "rows bigint, bytes bigint"
        ).collect()
    assert sum(batch.rows for batch in batch_stats) == 3000
    assert max(batch.bytes for batch in batch_stats) < 3 * 1024**2
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_arrow_map_bounds_results_held_in_memory(spark):
    class TrackedList(list):
        alive = 0

        def __del__(self):
            TrackedList.alive -= 1

    def make_tracked_list(number: int) -> list:
        TrackedList.alive += 1
        return TrackedList([number, TrackedList.alive])

    results = (
        spark.range(1000, numPartitions=1)
        .select(arrow_map(make_tracked_list, "array<bigint>", F.col("id")))
        .collect()
    )
    numbers, live_counts = zip(*[row[0] for row in results])
    assert numbers == tuple(range(1000))
    assert max(live_counts) < 100


def test_page_panel_writes_pages_and_cells_in_small_tasks(
    spark, small_tasks, tables, written
):
    table_html = "<table><tr><th>Tipo<th>A" + "<tr><td>Bonos<td>1,5" * 20 + "</table>"
    fetches = [
        b.make_fetch(n, b.visit(1, None), str(n // 2), b.page(table=table_html))
        for n in range(2000)
    ]
    data_dir = tables(table_pages=fetches + fetches[:100])
    assert_rows_equal(
        panels.page_panel(spark, data_dir).groupBy("fetch_id").count(),
        [(n, 20) for n in range(1, 2000, 2)],
    )
    assert written["raw_pages"].share < 0.1 and written["page_panel"].share < 0.1
    assert (
        largest_task_share(
            pages.get_latest_pages(
                spark.read.parquet(f"{data_dir}/table_pages.parquet")
            )
        )
        < 0.1
    )
