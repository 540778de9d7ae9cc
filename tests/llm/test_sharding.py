"""Tests that keys are evenly distributed, move only to new shards when resharding, and get contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.llm import queries
from fundlake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    compute_shard,
    write_shards,
)
from tests.llm.support import collect_sorted, table
from tests.support import read_dicts


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys
    ]


def test_manifest_covers_every_document(spark, sample_dir):
    rows = collect_sorted(queries.shard_manifest(spark, sample_dir))
    texts = sorted(
        (doc["doc_id"], doc["text"].encode())
        for doc in read_dicts(f"{sample_dir}/documents.parquet")
    )
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)


def test_resharding_moves_proportional_share_of_rows_only_to_new_shards(spark):
    move_counts = (
        find_rows_to_move(spark.range(100_000), 40, 50, key="id")
        .groupBy("new_shard")
        .count()
        .collect()
    )
    assert sorted(row.new_shard for row in move_counts) == list(range(40, 50))
    assert all(1800 < row["count"] < 2200 for row in move_counts)


def test_assignment_is_independent_of_partitioning_and_integer_key_type(spark):
    long_keys_df = spark.range(500, numPartitions=1)
    int_keys_df = spark.range(499, -1, -1, 7).select(F.col("id").cast("int"))
    assert collect_sorted(assign_shards(long_keys_df, 3, key="id")) == collect_sorted(
        assign_shards(int_keys_df, 3, key="id")
    )


def test_slot_assignment_for_skewed_null_key_is_split_across_tasks(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys_df = spark.range(9000, numPartitions=16).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id")
    )
    sharded_df = assign_shards(
        keys_df.withColumns({"slot": F.lit("x"), "size": F.lit(1), "first": F.lit(2)}),
        4,
    )
    rows = sharded_df.collect()
    assert len(rows) == 9000 and sharded_df.columns == [
        "doc_id",
        "slot",
        "size",
        "first",
        "shard",
    ]
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert_contiguous_slots(rows)
    assert (
        max(
            len(read_dicts(file.removeprefix("file://")))
            for file in sharded_df.inputFiles()
        )
        < 2000
    )


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    docs_df = table(spark, [(doc_id, None) for doc_id in range(30)])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.filter(F.col("shard") == compute_shard("doc_id", 3)).count() == 30


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 5).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        compute_shard("doc_id", 0)
