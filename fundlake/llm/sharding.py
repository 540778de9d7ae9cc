"""Assign rows to shards using jump consistent hashing.

The algorithm from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014), needs no
hash ring or lookup table: the shard depends only on the key and the shard count. When shards are added,
only the rows assigned to the new shards move.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.columns import make_temp_column_name
from fundlake.storage import materialize

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the zero-based shard of each 64-bit key. Each key takes about ``ln(num_shards)`` iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        target = (
            (shard_ids[active] + 1.0)
            * (2.0**31 / ((state >> np.uint64(33)) + np.uint64(1)))
        ).astype(np.int64)
        in_range = target < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = target[in_range]
    return shard_ids


def _hash_key(key: str) -> Column:
    # Cast to string so that widening a numeric key column does not change shard assignments.
    return F.xxhash64(F.col(key).cast("string"))


def compute_shard(key: str, num_shards: int) -> Column:
    """Return the shard for each value of the ``key`` column. Nulls are hashed like any other key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(_hash_key(key))


def assign_shards(df: DataFrame, num_shards: int, *, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots are ordered by key hash, which gives a deterministic pseudo-random order. Rows with the same key
    share a shard and get consecutive slots in arbitrary order. No task has to hold an entire shard or key:
    rows are range-partitioned evenly, and each partition's numbering is offset by the preceding row count.
    """
    hash_col, input_partition_col, partition_col, row_id_col, offset_col = (
        make_temp_column_name() for _ in range(5)
    )
    sharded = df.withColumns(
        {
            hash_col: _hash_key(key),
            input_partition_col: F.spark_partition_id(),
            "shard": compute_shard(key, num_shards),
        }
    )
    sort_cols = ["shard", hash_col, key, input_partition_col]
    partitioned = (
        sharded.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(hash_col, input_partition_col)
    )
    id_columns = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    numbered = materialize(partitioned.withColumns(id_columns), "shards")

    sizes = numbered.groupBy("shard", partition_col).agg(
        F.count("*").alias("size"), F.min(row_id_col).alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("size")
    offsets = sizes.select(
        "shard", partition_col, (preceding_rows - F.col("first")).alias(offset_col)
    )
    # Safe to broadcast: partitions are ordered by shard, so there are fewer offsets than partitions plus shards.
    joined = numbered.join(F.broadcast(offsets), ["shard", partition_col]).select(
        numbered["*"], offset_col
    )
    return joined.withColumn("slot", F.col(row_id_col) + F.col(offset_col)).drop(
        partition_col, row_id_col, offset_col
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``. Large shards are split across multiple files."""
    df.withColumn("shard", compute_shard(key, num_shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    sharded = df.withColumns(
        {
            "shard": compute_shard(key, num_shards),
            "new_shard": compute_shard(key, new_num_shards),
        }
    )
    return sharded.filter(F.col("shard") != F.col("new_shard"))
