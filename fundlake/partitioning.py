"""Helpers for cases where Spark's default partitioning performs poorly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a join side when its measured size is at most this threshold.
BROADCAST_BYTES = 10 * 1024**2

# Estimated in-memory size of a row of keys, labels and numbers, and the target data size per task.
ROW_BYTES = 200
_TASK_BYTES = 100 * 1024**2

# Above this many partitions, Spark by default sorts each input split in memory for the shuffle.
# Partitions can grow to several times the target size before that sort is worth its cost.
_UNSORTED_TASKS = 200
_TASK_STRETCH = 5


def estimate_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size in bytes, including binary columns."""
    binary_size_aggs = [
        F.sum(F.octet_length(name))
        for name, data_type in rows.dtypes
        if data_type == "binary"
    ]
    row_count, *binary_sizes = rows.agg(F.count("*"), *binary_size_aggs).first()
    return row_count, row_count * ROW_BYTES + sum(filter(None, binary_sizes))


def estimate_num_partitions(size: int) -> int:
    """Return the number of partitions needed for ``size`` bytes while keeping partition size bounded."""
    target_partitions = math.ceil(size / _TASK_BYTES)
    return max(
        min(target_partitions, _UNSORTED_TASKS),
        math.ceil(target_partitions / _TASK_STRETCH),
    )


def repartition_by_size(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for rows that occupy or expand to ``size`` bytes in memory.

    Spark coalesces shuffle partitions by compressed size, down to one per core, so the data each
    task has to sort would otherwise grow with the table.
    """
    num_partitions = estimate_num_partitions(size)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, num_cores), *keys)
        if num_partitions > 1
        else rows.repartition(*keys)
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, by ``keys`` if given or else round-robin.

    Spark sizes partitions by compressed bytes and would otherwise process such data in a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance aggregated rows before joining them to a DataFrame whose join keys may be skewed.

    Spark splits a skewed partition only when both sides of the join come directly from a shuffle.
    """
    return aggregated.hint("rebalance")
