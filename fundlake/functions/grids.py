"""A page's first table as a rectangular grid of cell texts, and expressions over such grids.

Where a cell lands depends on the spans of all cells before it, so the layout of one page is a loop
in Python. Everything done with the grid afterwards is a native expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions import csv_text
from fundlake.functions.arrays import drop_first
from fundlake.functions.arrow import arrow_map
from fundlake.functions.markup import attributes, cell_text, iter_tags
from fundlake.functions.numbers import NumberParser, local_number

GRID_SCHEMA = "struct<header: array<array<string>>, body: array<array<string>>>"

# A few bytes of markup can ask for more positions than one row of a table can hold. Such a page is
# refused as a whole; no grid is ever shortened.
_GRID_CELL_LIMIT = 20_000_000
_ROW_END_TAGS = frozenset(
    {"/tr", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}
)

_Cell = tuple[str, str, list[str]]


def _parse_table_rows(page: str) -> list[list[_Cell]]:
    """The first table's cells as (tag, attributes, text pieces); a table inside a cell is its text."""
    rows, row, pieces, depth = [], None, None, 0
    for tag, source, text in iter_tags(page):
        if depth == 1 and tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append((tag, source, pieces := []))
        elif depth == 1 and tag in ("/td", "/th"):
            pieces = None
        elif depth == 1 and tag == "tr":
            rows.append(row := [])
            pieces = None
        elif depth == 1 and tag in _ROW_END_TAGS:
            row = pieces = None
        elif depth == 1 and (tag == "/table" or tag == "table" and pieces is None):
            break
        elif tag == "table":
            depth += 1
        elif tag == "/table" and depth:
            depth -= 1
        if pieces is not None:
            pieces.append(" " + text if tag == "br" else text)
    return rows


def _parse_cell_span(declared: dict[str, str], name: str) -> int:
    digits = declared.get(name, "").strip()
    return (
        int(min(max(float(digits), 1), _GRID_CELL_LIMIT)) if digits.isdecimal() else 1
    )


def _first_table(page: str) -> dict | None:
    rows = _parse_table_rows(page)
    if not any(rows):
        return None
    filled: list[dict[int, str | None]] = [{} for _ in rows]
    for row_no, row in enumerate(rows):
        line, col_no = filled[row_no], 0
        for _, source, pieces in row:
            while col_no in line:
                col_no += 1
            line[col_no] = text = cell_text(pieces)
            if source and "span" in source.lower():
                declared = attributes(source)
                colspan = _parse_cell_span(declared, "colspan")
                if colspan > 1 and (col_no + colspan) * len(rows) >= _GRID_CELL_LIMIT:
                    return {"header": [], "body": []}
                for spanned in filled[
                    row_no : row_no + _parse_cell_span(declared, "rowspan")
                ]:
                    for position in range(col_no, col_no + colspan):
                        spanned.setdefault(position, text)
    columns = range(max(max(line, default=0) for line in filled) + 1)
    texts = [list(map(line.get, columns)) for line in filled]
    header_rows = (
        2 if len(rows) > 1 and any(tag == "th" for tag, _, _ in rows[1]) else 1
    )
    return {"header": texts[:header_rows], "body": texts[header_rows:]}


def page_grid(page: Column) -> Column:
    """The page's first table as ``header`` and ``body`` rows of equal width; null if it has no cell.

    A cell's text fills all positions that it spans. The header is the first row, and the second too
    if that has a ``th`` of its own. A table whose spans cannot be laid out has no rows at all.
    """
    return arrow_map(_first_table, GRID_SCHEMA, page)


def header_rows(grid: Column) -> Column:
    """The number of header rows: one or two."""
    return F.array_size(grid["header"])


def body_rows(grid: Column) -> Column:
    """The number of body rows, empty ones included."""
    return F.array_size(grid["body"])


def width(grid: Column) -> Column:
    """The number of columns, the label column included."""
    return F.array_size(grid["header"][0])


def has_text(row: Column) -> Column:
    """Whether any cell of a row has text."""
    return F.array_max(row).isNotNull()


def figures(grid: Column, read_number: NumberParser = local_number) -> Column:
    """The body's cells right of the label column, row by row, as numbers or null."""
    return F.transform(
        grid["body"], lambda row: F.transform(drop_first(row, 1), read_number)
    )


def grid_to_csv_records(grid: Column, numbers: Column) -> Column:
    """The grid's rows as CSV fields: headers and labels as they are, and its :func:`figures` as plain numbers."""

    def record(row: Column, values: Column) -> Column:
        return F.array_prepend(
            values.cast("array<string>"), csv_text.quoted(F.get(row, 0))
        )

    header = F.transform(grid["header"], lambda row: F.transform(row, csv_text.quoted))
    return F.concat(header, F.zip_with(grid["body"], numbers, record))
