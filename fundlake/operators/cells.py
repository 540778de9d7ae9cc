"""Explode the ``grid`` of each page into rows.

Labels and headers are extracted together with their cells, which avoids a shuffle. The row-level
transformations preserve all other input columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions import grids
from fundlake.functions.numbers import NumberParser, local_number


def explode_cells(pages: DataFrame) -> DataFrame:
    """Return one row per grid cell, with ``row_no``, ``col_no``, ``is_header`` and ``text``."""
    grid = F.col("grid")
    rows = pages.withColumn("header_rows", grids.header_rows(grid))
    rows = rows.select(
        "*", F.posexplode(F.concat(grid["header"], grid["body"])).alias("row_no", "row")
    )
    cells = rows.select("*", F.posexplode("row").alias("col_no", "text"))
    return cells.withColumn("is_header", F.col("row_no") < F.col("header_rows")).drop(
        "grid", "row", "header_rows"
    )


def count_cells(pages: DataFrame) -> int:
    """Count the body cells across all grids."""
    grid = F.col("grid")
    return (
        pages.agg(
            F.sum(grids.body_rows(grid).cast("bigint") * grids.width(grid))
        ).first()[0]
        or 0
    )


def value_cells(
    pages: DataFrame,
    number_parser: NumberParser = local_number,
    skip_empty_rows: bool = False,
) -> DataFrame:
    """Return one row per body cell, excluding the label column.

    Adds its ``row_no`` and ``col_no`` in the grid, its ``line_no`` in the body, the row's ``label``,
    the column's ``first_header`` and ``second_header``, the cell's ``text`` and its ``value``.
    """
    rows = pages.select(
        "*", "grid.header", F.posexplode("grid.body").alias("line_no", "row")
    )
    if skip_empty_rows:
        rows = rows.filter(grids.has_text(F.col("row")))
    rows = rows.withColumns(
        {"row_no": F.col("line_no") + F.array_size("header"), "label": F.get("row", 0)}
    )
    cells_with_headers = F.arrays_zip(
        F.get("header", 0).alias("first_header"),
        F.coalesce(F.get("header", 1), F.array()).alias("second_header"),
        F.col("row").alias("text"),
    )
    cells = rows.select(
        "*", F.posexplode(cells_with_headers).alias("col_no", "cell")
    ).filter(F.col("col_no") > 0)
    value = number_parser(F.col("cell.text"))
    return cells.select("*", "cell.*", value.alias("value")).drop(
        "grid", "header", "row", "cell"
    )


def with_numeric_values(pages: DataFrame) -> DataFrame:
    """Add each grid's ``figures`` and a checksum: their count (``numbers``) and sum of absolute values (``total``)."""
    non_null_values = F.array_compact(F.flatten("figures"))
    checksum = {
        "numbers": F.array_size(non_null_values).cast("bigint"),
        "total": F.aggregate(
            non_null_values, F.lit(0.0), lambda acc, x: acc + F.abs(x)
        ),
    }
    return pages.withColumn("figures", grids.figures(F.col("grid"))).withColumns(
        checksum
    )


def count_non_numeric_patterns(pages: DataFrame) -> DataFrame:
    """Count non-numeric value cells by dataset and text pattern (``shape``), with digit runs replaced by ``9``."""
    unparsed_cells = value_cells(pages).filter(
        F.col("text").isNotNull() & F.col("value").isNull()
    )
    unparsed_cells = unparsed_cells.select(
        "dataset", "fetch_id", "row_no", "col_no", "text"
    ).distinct()
    return unparsed_cells.groupBy(
        "dataset", F.regexp_replace("text", "[0-9]+", "9").alias("shape")
    ).agg(
        F.count("*").alias("cells"),
        F.count_distinct("fetch_id").alias("pages"),
        F.min("text").alias("example"),
    )
