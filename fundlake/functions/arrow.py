"""Apply a small Python helper to columns in Arrow batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# As Python objects, parsed pages take many times their size in Arrow, so only this many are alive at once.
_SLICE_ROWS = 64

# A Python worker holds several batches at once, and Spark would fill each with up to 64 MB of documents.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024**2


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in small batches while the block runs, unless the session has chosen their size."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONF, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)


def arrow_map(helper: Callable, returns: str, *columns: Column) -> Column:
    """``helper`` applied to the columns' values, with null wherever one of them is null."""
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def on_slice(arrays: tuple[pa.Array, ...], start: int) -> pa.Array:
        rows = zip(*[array.slice(start, _SLICE_ROWS).to_pylist() for array in arrays])
        return pa.array(
            [None if None in row else helper(*row) for row in rows], arrow_type
        )

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                on_slice(arrays, start)
                for start in range(0, len(arrays[0]) or 1, _SLICE_ROWS)
            ]
        )

    apply.__name__ = helper.__name__.lstrip("_")
    # Catalyst copies a deterministic call into every filter on its result, parsing each page again.
    return F.arrow_udf(apply, data_type).asNondeterministic()(*columns)
