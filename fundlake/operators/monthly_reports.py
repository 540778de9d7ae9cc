"""Extract specific monthly tables from the aggregate portfolios dataset.

A :class:`ReportSpec` defines how to find its table on the month's index page and which table shapes
it supports. The remaining functions convert the matched tables into rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions import csv_text, grids
from fundlake.functions.arrays import (
    drop_first,
    with_pushdown_barrier,
    find_first,
    stack_rows,
)
from fundlake.functions.numbers import comma_decimal_number
from fundlake.functions.text import contains_all, metric_name, number_repeats
from fundlake.operators import links
from fundlake.operators.cells import value_cells
from fundlake.operators.pages import join_links_to_pages, missing_grid_reason, with_grid
from fundlake.operators.reshape import flatten_header, split_header, wide_column_name

MONTH_KEYS = ["site_id", "period"]

# URL substrings that identify any generated table, the spreadsheet-style page and the
# diversification report, followed by the labels of the index page rows that link to per-fund tables.
_TABLE_URL_MARKERS = ("genera_xsl",)
_SPREADSHEET_URL_MARKERS = ("genera_xsl2xls.php",)
DIVERSIFICATION_SIGNATURE = "rep3div"
_ROW_LABELS = {fund: f"Fondo {fund}" for fund in v.FUNDS} | {v.TOTAL: "Total de Fondos"}

# The spreadsheet-style page has an amount and a share column for each of these, in this order.
_POSITIONAL_FUNDS = [*v.FUNDS, v.TOTAL]

_PERIOD_HEADER = "PERIODO"


@dataclass(frozen=True)
class ReportSpec:
    """Specification of a monthly report made up of a single table or one table per fund.

    ``parts`` maps each table name to its link predicate. ``address`` lists the substrings common to all
    their URLs, so other pages need not be decoded. ``fits`` checks whether a grid has a supported shape.
    """

    name: str
    parts: dict[str, links.AnchorPredicate]
    address: tuple[str, ...] = ()
    fits: Callable[[Column], Column] = lambda grid: grid.isNotNull()


def _has_two_headers(grid: Column) -> Column:
    return grids.header_rows(grid) == 2


def _match_by_url(url_markers: tuple[str, ...]) -> links.AnchorPredicate:
    return lambda anchor: contains_all(anchor["href"], url_markers)


def _match_by_row_label(label: str) -> links.AnchorPredicate:
    def predicate(anchor: Column) -> Column:
        has_label = F.exists(
            anchor["row_labels"], lambda text: F.lower(text) == label.lower()
        )
        return contains_all(anchor["href"], _TABLE_URL_MARKERS) & has_label

    return predicate


FIRST_TABLE = ReportSpec(
    "first_table", {"table": links.is_titled_html}, fits=_has_two_headers
)
FUND_PORTFOLIOS = ReportSpec(
    "fund_portfolios",
    {"table": _match_by_url(_SPREADSHEET_URL_MARKERS)},
    _SPREADSHEET_URL_MARKERS,
    lambda grid: grids.width(grid) <= 1 + len(_POSITIONAL_FUNDS) * len(v.METRICS),
)
WIDE_FUND_PORTFOLIOS = ReportSpec(
    "wide_fund_portfolios", FUND_PORTFOLIOS.parts, _SPREADSHEET_URL_MARKERS
)
ADMINISTRATOR_PORTFOLIOS = ReportSpec(
    "administrator_portfolios",
    {fund: _match_by_row_label(label) for fund, label in _ROW_LABELS.items()},
    _TABLE_URL_MARKERS,
    _has_two_headers,
)


def diversification(signature: str = DIVERSIFICATION_SIGNATURE) -> ReportSpec:
    """Build the spec for the diversification report whose URL contains ``signature``."""
    url_markers = (*links.TABLE_URL_MARKERS[v.AGGREGATE_PORTFOLIOS], signature)
    return ReportSpec(
        "diversification", {"table": _match_by_url(url_markers)}, url_markers
    )


def get_report_pages(
    report: ReportSpec, index_pages: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return one row per site, period and ``part`` with the page's ``html``, an ``outcome`` and a ``reason``.

    The outcome is ``no_data`` if the index page has no matching link and ``error`` if the index or the
    linked table cannot be read. ``grid`` is null unless the outcome is ``ok``.
    """
    current_index_pages = links.get_current_index_pages(
        index_pages.filter(F.col("dataset") == v.AGGREGATE_PORTFOLIOS)
    )
    part_urls = stack_rows(
        (F.lit(name), links.find_first_url(predicate))
        for name, predicate in report.parts.items()
    )
    report_links = links.with_anchors(current_index_pages).select(
        *MONTH_KEYS,
        "index_id",
        F.col("anchors").isNotNull().alias("index_read"),
        part_urls.alias("part", "url"),
    )
    pages = with_grid(
        join_links_to_pages(
            report_links, fetches.filter(contains_all(F.col("url"), report.address))
        )
    )
    grid, reason = F.col("grid"), F.col("reason")
    pages = pages.withColumn(
        "reason",
        F.when(~F.col("index_read"), "no_index")
        .when(F.col("url").isNull(), "no_link")
        .when(F.col("fetch_id").isNull(), "no_page")
        .when(grid.isNull(), missing_grid_reason("no_table"))
        .when(~report.fits(grid), "unexpected_shape"),
    )
    outcome = (
        F.when(reason.isNull(), "ok")
        .when(reason == "no_link", "no_data")
        .otherwise("error")
    )
    return pages.select(
        *MONTH_KEYS,
        "part",
        "fetch_id",
        outcome.alias("outcome"),
        "reason",
        "html",
        F.when(reason.isNull(), grid).alias("grid"),
    )


def build_panel_by_headers(pages: DataFrame) -> DataFrame:
    """Unpivot tables with fund and metric header rows into a long panel, keeping null values."""
    return value_cells(pages).select(
        *MONTH_KEYS,
        "row_no",
        "col_no",
        F.col("label").alias("instrument"),
        F.col("first_header").alias("fund"),
        metric_name(F.col("second_header")).alias("metric"),
        "value",
    )


def _extract_numeric_cells(pages: DataFrame) -> DataFrame:
    return value_cells(pages, comma_decimal_number).filter(F.col("value").isNotNull())


def with_unnamed_as_labels(pages: DataFrame) -> DataFrame:
    """Treat every column with an empty header cell as an additional label column.

    These columns yield no values; their first non-null text fills in a missing row label. Column positions are preserved.
    """

    def is_label_column(col_no: Column) -> Column:
        return (col_no == 0) | F.exists(
            "grid.header", lambda header_row: F.get(header_row, col_no).isNull()
        )

    def coalesce_labels(row: Column) -> Column:
        label = F.get(
            F.filter(
                row, lambda text, col_no: text.isNotNull() & is_label_column(col_no)
            ),
            0,
        )
        return F.transform(
            row,
            lambda text, col_no: F.when(col_no == 0, label).when(
                ~is_label_column(col_no), text
            ),
        )

    return pages.withColumn(
        "grid",
        F.col("grid").withField("body", F.transform("grid.body", coalesce_labels)),
    )


def build_panel_by_position(pages: DataFrame) -> DataFrame:
    """Unpivot spreadsheet-style pages into a long panel, deriving fund and metric from column position."""
    value_index = F.col("col_no") - 1
    return _extract_numeric_cells(pages).select(
        *MONTH_KEYS,
        "row_no",
        "col_no",
        F.col("label").alias("instrument"),
        F.get(
            F.lit(_POSITIONAL_FUNDS), F.floor(value_index / len(v.METRICS)).cast("int")
        ).alias("fund"),
        F.get(F.lit(list(v.METRICS)), value_index % len(v.METRICS)).alias("metric"),
        "value",
    )


def build_panel_by_administrator(pages: DataFrame) -> DataFrame:
    """Unpivot per-fund tables with administrator and metric header rows into a long panel."""
    administrator, metric = split_header(
        flatten_header(F.col("first_header"), F.col("second_header"))
    )
    return _extract_numeric_cells(pages).select(
        *MONTH_KEYS,
        F.col("part").alias("fund"),
        "row_no",
        "col_no",
        administrator.alias("administrator"),
        metric.alias("metric"),
        F.col("label").alias("instrument"),
        "value",
    )


def build_wide_table_by_position(pages: DataFrame) -> DataFrame:
    """Return the non-empty rows of spreadsheet-style pages, with an amount and a share column per fund."""
    column_names = [
        wide_column_name(f"fondo_{fund}", metric)
        for fund in v.FUNDS
        for metric in v.METRICS
    ]
    rows = pages.select(
        *MONTH_KEYS,
        F.posexplode(F.filter("grid.body", grids.has_text)).alias("line_no", "row"),
    )
    return rows.select(
        *MONTH_KEYS,
        "line_no",
        F.get("row", 0).alias("instrument"),
        *[
            comma_decimal_number(F.get("row", col_no)).alias(name)
            for col_no, name in enumerate(column_names, start=1)
        ],
    )


def with_single_header(pages: DataFrame) -> DataFrame:
    """Use only the first row of each grid as its header, number duplicate column names and drop empty rows."""
    header = F.col("grid.header")
    body = F.col("grid.body")
    grid = F.struct(
        F.array(number_repeats(header[0])).alias("header"),
        F.filter(F.concat(drop_first(header, 1), body), grids.has_text).alias("body"),
    )
    return pages.withColumn("grid", F.when(F.col("grid").isNotNull(), grid))


def build_panel_by_column_name(pages: DataFrame) -> DataFrame:
    """Unpivot :func:`with_single_header` tables into a long panel, keeping null values."""
    return value_cells(pages, comma_decimal_number).select(
        *MONTH_KEYS,
        "line_no",
        "col_no",
        F.col("label").alias("instrument"),
        F.col("first_header").alias("heading"),
        "value",
    )


def to_csv_with_period() -> Column:
    """Serialise a :func:`with_single_header` table to CSV, appending the period as the last column."""

    def append_period(record: Column, record_no: Column) -> Column:
        return F.array_append(
            record, F.when(record_no == 0, _PERIOD_HEADER).otherwise(F.col("period"))
        )

    records = grids.grid_to_csv_records(
        F.col("grid"), grids.figures(F.col("grid"), comma_decimal_number)
    )
    return csv_text.build_csv_document(F.transform(records, append_period))


def concat_csv_by_column_name(panel: DataFrame) -> DataFrame:
    """Concatenate all months of :func:`build_panel_by_column_name` into one ``csv`` document per site.

    Columns are the site's column names in order of appearance, left empty for months that lack them.
    A site has one page per month, so the document size is bounded by the number of months.
    """
    line_keys = ["period", "line_no", "instrument"]
    cells = panel.withColumn(
        "heading", F.coalesce("heading", F.format_string("(column %d)", "col_no"))
    )
    occurrence = F.row_number().over(
        Window.partitionBy("site_id", *line_keys, "heading").orderBy("col_no")
    )
    cells = cells.repartition(*MONTH_KEYS).withColumn(
        "column", F.struct("heading", occurrence.alias("occurrence"))
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("col_no", "column", "value")))
    lines = cells.groupBy("site_id", *line_keys).agg(sorted_cells.alias("cells"))
    sites = lines.groupBy("site_id").agg(
        F.sort_array(F.collect_list(F.struct(*line_keys, "cells"))).alias("lines")
    )
    headers = F.transform(
        F.filter("lines", lambda line: line["line_no"] == 0),
        lambda line: line["cells"]["column"],
    )
    sites = sites.withColumn(
        "columns", with_pushdown_barrier(F.array_distinct(F.flatten(headers)))
    )

    def build_record(line: Column) -> Column:
        def get_cell_value(column: Column) -> Column:
            return find_first(line["cells"], lambda cell: cell["column"] == column)[
                "value"
            ].cast("string")

        key_fields = F.array(
            *[csv_text.quoted(line[name].cast("string")) for name in line_keys]
        )
        return F.concat(key_fields, F.transform("columns", get_cell_value))

    header = F.concat(F.lit(line_keys), F.transform("columns.heading", csv_text.quoted))
    records = F.array_prepend(F.transform("lines", build_record), header)
    return sites.select("site_id", csv_text.build_csv_document(records).alias("csv"))
