"""Validate and parse the wide CSV files that earlier runs landed in the data directory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import csv_text
from fundlake.functions.arrays import drop_first, with_pushdown_barrier
from fundlake.functions.charsets import is_utf8, strict_utf8
from fundlake.functions.numbers import plain_number
from fundlake.functions.periods import PERIOD_PATTERN
from fundlake.functions.text import metric_name
from fundlake.operators.versions import get_last_per_key

LANDED_TABLE_KEYS = ["site_id", "dataset", "period", "stem"]

# A table file is always directly under its period directory, regardless of the parent layout.
_TABLE_PATH_PATTERN = rf"/({PERIOD_PATTERN})/([^/]+)\.csv\z"
HEADER_RECORDS = 2


def table_files(files: DataFrame) -> DataFrame:
    """Filter to table files and extract ``period`` and ``stem`` from their paths."""
    return files.filter(F.col("path").rlike(_TABLE_PATH_PATTERN)).withColumns(
        {
            "period": F.regexp_extract("path", _TABLE_PATH_PATTERN, 1),
            "stem": F.regexp_extract("path", _TABLE_PATH_PATTERN, 2),
        }
    )


def build_inventory(files: DataFrame) -> DataFrame:
    """Return the file count, total size and latest modification time per landed table and period."""
    grouped = table_files(files).groupBy(*LANDED_TABLE_KEYS)
    return grouped.agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def _parse_csv_records() -> Column:
    return csv_text.records(strict_utf8(F.col("content")))


def validate_table_files(files: DataFrame) -> DataFrame:
    """Return the table files, with a rejection ``reason`` for those that are not UTF-8 or lack two header records."""
    has_header = csv_text.has_min_records(strict_utf8(F.col("content")), HEADER_RECORDS)
    reason = F.when(~is_utf8(F.col("content")), "not_utf8").when(
        ~has_header, "no_header"
    )
    return table_files(files).withColumn("reason", reason)


def wide_tables(files: DataFrame) -> DataFrame:
    """Parse the latest file per table and period, dropping it if it has no data records or value columns.

    ``agents`` and ``metrics`` hold the two header records as arrays, and ``body`` holds the data records.
    """
    versions = table_files(files).select(
        *LANDED_TABLE_KEYS, "modified_at", "path", "content"
    )
    latest = get_last_per_key(versions, LANDED_TABLE_KEYS, ["modified_at", "path"])
    parsed = latest.select(
        *LANDED_TABLE_KEYS, with_pushdown_barrier(_parse_csv_records()).alias("records")
    )
    agents = csv_text.fields(F.get("records", 0))
    return parsed.filter(
        (F.array_size("records") > HEADER_RECORDS) & (F.array_size(agents) > 1)
    ).select(
        *LANDED_TABLE_KEYS,
        agents.alias("agents"),
        F.transform(csv_text.fields(F.get("records", 1)), metric_name).alias("metrics"),
        drop_first(F.col("records"), HEADER_RECORDS).alias("body"),
    )


def long_panel(tables: DataFrame) -> DataFrame:
    """Unpivot :func:`wide_tables` to one row per record and value column; the first header sets the column count."""
    col_no = F.col("col_no")
    rows = tables.select("*", F.posexplode("body").alias("row_no", "record"))
    rows = rows.withColumn("fields", csv_text.split_record(F.col("record")))
    return rows.withColumn(
        "col_no", F.explode(F.sequence(F.lit(1), F.array_size("agents") - 1))
    ).select(
        *LANDED_TABLE_KEYS,
        "row_no",
        "col_no",
        F.get("agents", col_no).alias("agent"),
        F.get("metrics", col_no).alias("metric"),
        csv_text.get_field("fields", 0).alias("instrument"),
        plain_number(F.get("fields", col_no)).alias("value"),
    )


def instruments() -> Column:
    """Return the sorted, distinct instrument labels of a :func:`wide_tables` row."""
    labels = F.transform(
        "body", lambda record: csv_text.get_field(csv_text.split_record(record), 0)
    )
    return F.sort_array(F.array_distinct(F.array_compact(labels)))


def detect_header_changes(tables: DataFrame) -> DataFrame:
    """Return the periods in which a table's agents differ from those of its previous landed period."""
    agents = F.sort_array(
        F.array_distinct(F.array_compact(drop_first(F.col("agents"), 1)))
    )
    table_window = Window.partitionBy("site_id", "dataset", "stem").orderBy("period")
    with_previous = tables.select(
        *LANDED_TABLE_KEYS, agents.alias("agents")
    ).withColumns(
        {
            "previous_period": F.lag("period").over(table_window),
            "previous": F.lag("agents").over(table_window),
        }
    )
    return with_previous.filter(F.col("agents") != F.col("previous")).select(
        "site_id",
        "dataset",
        "stem",
        "period",
        "previous_period",
        F.array_except("agents", "previous").alias("added"),
        F.array_except("previous", "agents").alias("removed"),
    )
