"""Parse the fund sheets of the assets workbooks, detecting each sheet's header row.

:func:`parse_sheet_rows` groups cells into rows and classifies them in a single pass. The other
functions only select from those rows, which stay partitioned by sheet for downstream analyses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import plain_number
from fundlake.functions.periods import parse_sheet_month
from fundlake.functions.text import number_repeats, trim_whitespace
from fundlake.operators.groups import GroupAggregator, Groups
from fundlake.vocabulary import FUNDS

SHEET_KEYS = ["site_id", "fund"]

# A fund's sheet name is SHEET_PREFIX plus the fund letter, and its header row starts with DATE_HEADING.
SHEET_PREFIX = "Activos Fondo Tipo "
DATE_HEADING = "FECHA"


def _assemble_rows(cells: DataFrame) -> DataFrame:
    """Group ``cells`` into rows, adding the first column's ``text`` and, for header candidates, ``columns``."""
    rows = cells.groupBy(*SHEET_KEYS, "row_no").agg(
        F.max(F.when(F.col("col_no") == 0, F.col("text"))).alias("text"),
        F.collect_list(F.struct("col_no", "text")).alias("cells"),
    )
    headings = F.sort_array(
        F.filter("cells", lambda cell: trim_whitespace(cell["text"]) != "")
    )
    rows = rows.withColumn(
        "headings", F.when(F.col("text").contains(DATE_HEADING), headings)
    )
    rows = rows.withColumn(
        "names",
        F.transform("headings.text", lambda text: F.upper(trim_whitespace(text))),
    )
    columns = F.arrays_zip(
        F.col("headings.col_no").alias("col_no"),
        number_repeats(F.col("names")).alias("name"),
    )
    return rows.withColumn("columns", columns).drop("headings", "names")


def _classify_rows(cells: DataFrame, attach: GroupAggregator) -> DataFrame:
    row_no = F.col("row_no")
    header_row = F.col("header.row_no")
    month = F.col("month")
    header_candidate = F.when(F.col("columns").isNotNull(), F.struct(row_no, "columns"))
    rows = attach(_assemble_rows(cells), SHEET_KEYS, header=F.min(header_candidate))
    rows = rows.withColumn(
        "month", F.when(row_no > header_row, parse_sheet_month(F.col("text")))
    )
    rows = attach(rows, [*SHEET_KEYS, "month"], first_of_month=F.min(row_no))
    role = (
        F.when(header_row.isNull(), "no_header")
        .when(row_no < header_row, "title")
        .when(row_no == header_row, "header")
        .when(month.isNull(), "undated")
        .when(row_no > F.col("first_of_month"), "repeated_month")
        .otherwise("month")
    )
    return rows.select(
        *SHEET_KEYS,
        row_no,
        role.alias("role"),
        month,
        "text",
        "cells",
        "header.columns"
    )


def parse_sheet_rows(asset_cells: DataFrame) -> DataFrame:
    """Parse the five fund sheets into rows with their ``cells``, ``month`` and the sheet's header ``columns``.

    ``role`` is ``title``, ``header``, ``month``, ``repeated_month`` or ``undated``, or ``no_header``
    for all rows of a sheet without a header.
    """
    cells = asset_cells.filter(
        F.col("sheet").isin(*[SHEET_PREFIX + fund for fund in FUNDS])
    )
    cells = cells.select(
        "site_id", F.substring("sheet", -1, 1).alias("fund"), "row_no", "col_no", "text"
    )
    return Groups(cells, SHEET_KEYS).apply(_classify_rows, cells)


def _filter_by_role(rows: DataFrame, *roles: str) -> DataFrame:
    return rows.filter(F.col("role").isin(*roles))


def sheets_without_header(rows: DataFrame) -> DataFrame:
    """Return the fund sheets with no detected header row."""
    return _filter_by_role(rows, "no_header").select(*SHEET_KEYS).distinct()


def extract_column_names(rows: DataFrame) -> DataFrame:
    """Return the ``name`` of each column with a heading, trimmed and uppercased, with duplicates numbered."""
    columns = _filter_by_role(rows, "header").select(
        *SHEET_KEYS, F.col("row_no").alias("header_row"), F.inline("columns")
    )
    name = F.when(F.col("col_no") == 0, DATE_HEADING).otherwise(F.col("name"))
    return columns.select(*SHEET_KEYS, "col_no", "header_row", name.alias("name"))


def find_skipped_rows(rows: DataFrame) -> DataFrame:
    """Return the rows below the header that have no date or a duplicate month, with the ``reason``."""
    return (
        _filter_by_role(rows, "undated", "repeated_month")
        .withColumnRenamed("role", "reason")
        .drop("columns")
    )


def extract_monthly_assets(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per fund, month and named column; ``assets`` is null for missing or non-numeric cells."""
    col_no = F.col("col_no")
    month_rows = _filter_by_role(rows, "month").withColumn(
        "texts", F.map_from_entries("cells")
    )
    unpivoted = month_rows.select(
        *SHEET_KEYS, "month", "texts", F.inline("columns")
    ).filter(col_no > 0)
    return unpivoted.select(
        *SHEET_KEYS,
        "month",
        col_no,
        "name",
        plain_number(F.col("texts")[col_no]).alias("assets")
    )
