"""Tests for the query plan properties that let jobs scale to large and skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundlake.operators import groups
from fundlake.operators.versions import deduplicate_by_key
from fundlake.partitioning import prepare_for_skew_join
from fundlake.plans import assets, pages, panel_quality, panels, portfolios, returns
from fundlake.sources.tables import stream_table
from fundlake.storage import Scratch
from tests import builders as b
from tests.support import assert_rows_equal

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
PANEL_JOBS = [
    panels.panel_upsert,
    panels.export_wide_tables,
    panel_quality.panel_revisions,
    panel_quality.panel_total_check,
    panel_quality.panel_share_check,
    portfolios.portfolio_weights,
    portfolios.allocation_change_12m,
    portfolios.portfolio_turnover,
    portfolios.top_holdings,
    portfolios.portfolio_overlap,
]
ASSET_JOBS = [
    assets.asset_headers,
    assets.assets_load,
    assets.assets_summary,
    assets.market_shares,
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_skewed_group_is_distributed_across_tasks(spark, session_settings):
    session_settings(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 5000).otherwise(-1)
    )
    sized_df = groups.Groups(df, ["key"]).apply(
        lambda subset, add_aggs: add_aggs(subset, ["key"], size=F.count("*")), df
    )
    hot_key_counts = (
        sized_df.withColumn("task", F.spark_partition_id())
        .filter("size = 30000")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in hot_key_counts) == 30_000
    assert max(row["count"] for row in hot_key_counts) < 10_000


def test_row_numbering_distributes_skewed_group_across_tasks(spark, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, -1).otherwise(F.col("id") % 50)
    )
    with Scratch(spark) as staging:
        numbered_rows = (
            groups.with_row_number(df, ["key"], "id", staging)
            .select("*", F.spark_partition_id())
            .collect()
        )
    expected = {n: n + 1 if n < 2000 else (n - 2000) // 50 + 1 for n in range(3000)}
    assert {row.id: row.position for row in numbered_rows} == expected
    assert (
        max(Counter(row[-1] for row in numbered_rows if row.key == -1).values()) < 1500
    )


def test_aqe_splits_hot_key_in_join_with_aggregate(spark, session_settings, plan_of):
    size_configs = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    session_settings(
        NO_BROADCAST | {f"spark.sql.adaptive.{name}": "10k" for name in size_configs}
    )
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1)
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key").filter(
        "id + count < 100"
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_stream_drops_duplicates_before_stateful_shuffle(spark, tables, tmp_path):
    files = [b.make_long_file(n, "") for n in range(100)] + [
        b.make_long_file(7, "")
    ] * 5000
    deduplicated_df = deduplicate_by_key(
        stream_table(spark, tables(long_files=files), "long_files", 1), ["file_id"]
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        100,
        0,
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (pages.table_links, 0),
        (pages.workbook_links, 0),
        (pages.page_number_rewrite, 1),
        (panel_quality.panel_share_check, 1),
        (panel_quality.panel_revisions, 1),
        (panel_quality.panel_anomaly_scores, 1),
        (portfolios.portfolio_turnover, 2),
        (portfolios.allocation_change_12m, 2),
        (assets.market_shares, 1),
        (assets.assets_reconciliation, 1),
        (assets.assets_forecast, 1),
        (returns.drawdown_episodes, 2),
        (returns.rolling_risk, 2),
        (returns.fund_correlations, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_shuffle_count(spark, sample_dir, plan_of, job, shuffles):
    assert (
        plan_of(job(spark, sample_dir)).count("Exchange hashpartitioning") == shuffles
    )


@pytest.mark.parametrize(
    "job",
    [
        pages.decode_pages,
        pages.page_number_rewrite,
        pages.detect_page_charset,
        assets.money_weighted_return,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, small_dir, plan_of, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", plan_of(job(spark, small_dir))
    )


def test_pages_are_parsed_once_after_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(pages.number_rejects(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "EqualNullSafe(status,200)" in plan and "url" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_aqe(spark, session_settings, how):
    session_settings(
        NO_BROADCAST
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    left_df = spark.range(3000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 ELSE nullif(id, 1) END")
    )
    right_df = spark.range(2000).select(
        F.expr("id div 2").alias("key"), F.col("id").alias("value")
    )
    joined_df = groups.salted_join(left_df, right_df, ["key"], how)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how).collect())
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    hot_rows_by_task = Counter(task for key, task in key_partitions if key == 0)
    assert max(hot_rows_by_task.values()) < hot_rows_by_task.total() / 3
    assert groups.salted_join(left_df.limit(0), right_df, ["key"], how).isEmpty()
