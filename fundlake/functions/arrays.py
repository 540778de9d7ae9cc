"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_first(items: Column, count: int) -> Column:
    """Drop the first ``count`` elements of an array."""
    return F.slice(items, count + 1, F.array_size(items))


def total(numbers: Column, data_type: str = "double") -> Column:
    """Sum the non-null elements of an array, returning 0 if there are none."""
    return F.aggregate(
        F.array_compact(numbers), F.lit(0).cast(data_type), lambda acc, x: acc + x
    )


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def stack_rows(rows: Iterable[tuple[Column | str, ...]]) -> Column:
    """Generate one row per tuple of columns. Unlike ``unpivot``, this preserves the input partitioning."""
    rows = list(rows)
    return F.stack(F.lit(len(rows)), *chain.from_iterable(rows))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown, leaving its value unchanged.

    Use this for a new column that is filtered on later. Catalyst pushes a filter below a projection by
    inlining the expression at every reference in the filter, which it cannot do with a generator.
    """
    return F.explode(F.array(expr))
