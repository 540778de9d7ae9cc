"""Run a multi-step analysis per group with a single shuffle, handling skewed groups separately.

Once rows are partitioned by the group keys, windows and aggregations within a group need no further
shuffle. This is the cheapest plan for groups that fit in one task. The few skewed groups are detected
up front and use a separate plan, in which each step shuffles by its own finer-grained keys.
"""

import logging
from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.partitioning import (
    estimate_size,
    repartition_by_size,
    estimate_num_partitions,
)
from fundlake.storage import Scratch, materialize

# A group is skewed if it exceeds both this fraction of an average task's rows and the minimum row count.
_MAX_TASK_FRACTION = 0.25
_MIN_CROWDED_ROWS = 10_000

# Salted keys are hash-partitioned, so an even load needs several salts per task. The count is capped because
# every task emits the set of salts it saw; Spark's skew handling splits partitions that are still too large.
_SALTS_PER_TASK = 4
_MAX_SALTS = 4096

# Salts must be deterministic on recomputation, which rules out hashing sums of doubles and collected arrays.
_STABLE_TYPES = {"int", "bigint", "string"}

_log = logging.getLogger(__name__)


class GroupAggregator(Protocol):
    """A callable that computes aggregates grouped by ``keys`` and adds them to every row of the group."""

    def __call__(
        self, rows: DataFrame, keys: list[str], **aggregates: Column
    ) -> DataFrame: ...


Analysis = Callable[[DataFrame, GroupAggregator], DataFrame]


def _tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_salt(rows: DataFrame, num_salts: Column) -> Column:
    return F.pmod(
        F.xxhash64(
            *[name for name, data_type in rows.dtypes if data_type in _STABLE_TYPES]
        ),
        num_salts,
    )


def attach_by_window(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates using a window. Implements :class:`GroupAggregator` for groups that fit in one task."""
    group_window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: aggregate.over(group_window) for name, aggregate in aggregates.items()}
    )


def attach_by_salted_join(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates using a salted join. Implements :class:`GroupAggregator` for groups of any size."""
    num_salts = min(_SALTS_PER_TASK * _tasks(rows), _MAX_SALTS)
    salted = rows.withColumn("salt", _compute_salt(rows, F.lit(num_salts)))
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys, "salt").alias("part")
    aggregated = aggregated.withColumn("salt", F.explode("salt")).select(
        join_key, *aggregates
    )
    return salted.select(*rows.columns, join_key).join(aggregated, "part").drop("part")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows``, which may have hot keys, to ``other``, which has few rows per key.

    Each key's salt count is proportional to its row count (nearly always one), and ``other`` is replicated per salt.
    Pass ``sizes``, the row ``count`` per key, to avoid recounting; it may omit rare keys.
    """
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    row_fraction = F.col("count") / sizes.agg(F.sum("count")).scalar()
    salt_counts = sizes.select(
        *keys, F.ceil(row_fraction * _SALTS_PER_TASK * _tasks(rows)).alias("salts")
    )
    # Safe to broadcast at any row count: the fractions sum to one, so fewer than four keys per task get multiple salts.
    hot_keys = F.broadcast(salt_counts.filter(F.col("salts") > 1))
    num_salts = F.coalesce("salts", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").select(
        *rows.columns, _compute_salt(rows, num_salts).alias("salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = other.join(hot_keys, keys, "left").select(
        *other.columns, exploded_salt.alias("salt")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def with_row_number(
    rows: DataFrame, keys: list[str], order_by: str, staging: Scratch
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``, for groups of any size.

    Rows are range-partitioned into roughly equal partitions. Each partition is numbered independently,
    then offset by the group's row count in the preceding partitions.
    """
    range_keys = [*keys, "range"]
    partitioned = staging.stage(
        rows.repartitionByRange(*keys, order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("range")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.alias("before"))
    )
    position = F.col("before") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(order_by)
    )
    return partitioned.join(offsets, range_keys).select(
        *rows.columns, position.cast("int").alias("position")
    )


class Groups:
    """Group a table by non-null ``keys``, detecting skew and estimating size from key and binary columns on creation.

    The number of tasks scales with the table size. Only the keys of skewed groups are collected to the
    driver, and there are at most four per task.
    """

    def __init__(self, table: DataFrame, keys: list[str]):
        self._keys = keys
        row_count, self._size = estimate_size(table)
        skew_threshold = max(
            _MAX_TASK_FRACTION
            * row_count
            / max(_tasks(table), estimate_num_partitions(self._size)),
            _MIN_CROWDED_ROWS,
        )
        skewed_groups = (
            table.groupBy(*keys).count().filter(F.col("count") > skew_threshold)
        )
        self._crowded = (
            skewed_groups.withColumn("hash", F.xxhash64(*keys)).collect()
            if row_count > skew_threshold
            else []
        )

    def apply(
        self, analysis: Analysis, rows: DataFrame, if_crowded: Analysis | None = None
    ) -> DataFrame:
        """Run ``analysis`` on rows of the table. It must process each group independently.

        If ``analysis`` sorts whole groups, pass an equivalent that does not as ``if_crowded`` for the skewed
        groups. Those groups are materialised first because the analysis reads them several times.
        """
        if not self._crowded:
            return analysis(
                repartition_by_size(rows, self._keys, self._size), attach_by_window
            )
        _log.info(
            "Dividing %d crowded groups by %s",
            len(self._crowded),
            ", ".join(self._keys),
        )
        is_skewed = F.xxhash64(*self._keys).isin(
            [group["hash"] for group in self._crowded]
        )
        # The hash identifies skewed groups; filtering on the key values as well enables predicate pushdown.
        pushdown_filter = reduce(
            and_,
            [
                F.col(key).isin({group[key] for group in self._crowded})
                for key in self._keys
            ],
        )
        skewed_rows = materialize(
            rows.filter(pushdown_filter & is_skewed), "crowded-groups"
        )
        non_skewed_result = analysis(
            repartition_by_size(
                rows.filter(~(pushdown_filter & is_skewed)), self._keys, self._size
            ),
            attach_by_window,
        )
        return non_skewed_result.unionByName(
            (if_crowded or analysis)(skewed_rows, attach_by_salted_join)
        )
