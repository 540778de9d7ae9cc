"""Read and write CSV directories for spreadsheet users, in a format that round-trips losslessly."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.sinks.layouts import UNPARTITIONED, PartitionLayout

# Use RFC 4180 quoting instead of Spark's backslash escapes, and preserve whitespace around labels.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_log = logging.getLogger(__name__)


def round_half_even(rows: DataFrame, decimals: int) -> DataFrame:
    """Round all double columns for display, using half-even (banker's) rounding."""
    return rows.withColumns(
        {
            name: F.bround(name, decimals)
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )


def write_csv(
    rows: DataFrame,
    path: str,
    layout: PartitionLayout = UNPARTITIONED,
    *,
    keep_other_folders: bool = True,
) -> None:
    """Write UTF-8 CSV with a header and ``.`` as the decimal separator, overwriting the target partitions.

    Partitioning does not preserve row order, so each partitioned file is sorted by all columns, left to right.
    """
    sort_columns = rows.columns if layout.folders else ()
    layout.writer(
        rows, keep_other_folders=keep_other_folders, order=sort_columns
    ).options(**_CSV_OPTIONS).csv(path)
    _log.info("Wrote %s", path)


def write_csv_years(
    rows: DataFrame, path: str, layout: PartitionLayout, years: Iterable[int]
) -> None:
    """Overwrite entire year partitions so no stale months remain. ``layout`` must partition by year first."""
    for year in years:
        year_rows = rows.filter(F.col("period").startswith(str(year)))
        write_csv(
            year_rows,
            f"{path}/year={year}",
            layout.without({"year"}),
            keep_other_folders=False,
        )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read :func:`write_csv` output, failing on a malformed record or a header that does not match ``schema``."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    rows = reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
    return rows.select(*StructType.fromDDL(schema).names)
