"""Deduplicate rows by key, keeping one of each key's versions or duplicates.

These use aggregates rather than window functions: partial aggregation reduces each key to one row
per task before the shuffle, so a skewed key with a third of all rows costs no more than any other.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortOrder = Sequence[str | Column]


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _one_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("picked")).select(*keys, "picked.*")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Prune unneeded columns before calling."""
    return _one_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row per key according to ``order_by``. Prune unneeded columns before calling."""
    return _one_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key, in a batch DataFrame or over the lifetime of a stream.

    Streaming deduplication shuffles every row to the task holding its key's state, with no partial
    aggregation. Streams are therefore deduplicated within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "place", pa.array(range(len(batch)), pa.int64())
            )
            yield batch.take(
                indexed.group_by(keys)
                .aggregate([("place", "min")])["place_min"]
                .combine_chunks()
            )

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(keys)
