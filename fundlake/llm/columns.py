"""Column helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Mappers allocate several numbers per byte or word, so batches are sliced to about this size to limit memory use.
_SLICE_BYTES = 1 << 21

TextBatchMapper = Callable[[Iterator[pa.Array]], Iterator[pa.Array | list]]


def _iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
        ):
            yield texts[start:end]


def map_texts(mapper: TextBatchMapper, return_type: str, text: Column | str) -> Column:
    """Apply ``mapper`` as an Arrow UDF. It receives a task's texts in slices and yields one value per text for each slice.

    The mapper's input is always valid UTF-8 with no nulls, and a text is never split across slices.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(values, arrow_type) for values in mapper(_iter_slices(batches))
        )

    apply.__name__ = mapper.__name__.lstrip("_")
    # Mark the UDF nondeterministic so that Catalyst does not duplicate it in every filter on its result.
    return F.arrow_udf(apply, data_type).asNondeterministic()(
        F.make_valid_utf8(null_to_empty(text))
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions in the body reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    temp_col = make_temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
