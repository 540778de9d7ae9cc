"""Partition layouts for stored tables."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PartitionLayout:
    """Partition columns, each defined by a name and the SQL expression that computes it.

    With ``gather``, rows are rebalanced by partition before writing. This avoids a small file per task in
    fine-grained layouts while still splitting a skewed partition across tasks. Coarse layouts skip the shuffle.
    """

    folders: dict[str, str]
    gather: bool = False

    def place(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to ``df``."""
        return df.withColumns(
            {name: F.expr(expression) for name, expression in self.folders.items()}
        )

    def without(self, excluded_cols: set[str]) -> Self:
        """Return a copy without the partition columns named in, or derived from, ``excluded_cols``."""
        remaining_exprs = {
            name: expression
            for name, expression in self.folders.items()
            if excluded_cols.isdisjoint([name, *re.findall(r"\w+", expression)])
        }
        return replace(self, folders=remaining_exprs)

    def writer(
        self, df: DataFrame, *, keep_other_folders: bool, order: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Build a writer that overwrites either the whole target or only the partitions present in ``df``.

        Rows within each file are sorted by ``order``.
        """
        output_df = self.place(df)
        if self.gather:
            output_df = output_df.hint("rebalance", *self.folders)
        if order:
            output_df = output_df.sortWithinPartitions(*self.folders, *order)
        mode = "dynamic" if keep_other_folders else "static"
        return (
            output_df.write.partitionBy(*self.folders)
            .mode("overwrite")
            .option("partitionOverwriteMode", mode)
        )


_YEAR = "try_cast(substring(period, 1, 4) AS int)"

UNPARTITIONED = PartitionLayout({})
BY_YEAR = PartitionLayout({"year": _YEAR})
BY_MONTH = PartitionLayout(
    {"year": _YEAR, "month": "substring(period, 5, 2)"}, gather=True
)
BY_PERIOD = PartitionLayout({"year": _YEAR, "period": "period"}, gather=True)
BY_DATASET_AND_YEAR = PartitionLayout({"dataset": "dataset", "year": _YEAR})
BY_DATASET_AND_MONTH = PartitionLayout(
    {"dataset": "dataset", "month": "try_cast(left(period, 6) AS int)"}, gather=True
)
BY_YEAR_AND_SITE = PartitionLayout({"year": _YEAR, "site": "site_id"}, gather=True)
