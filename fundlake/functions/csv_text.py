"""Read and write CSV documents stored in a column.

Spark's CSV source requires one schema for all files and does not expose record positions. These
documents vary in column count, have up to two header records and are indexed by record number, so
they are split into arrays instead. All quantifiers are possessive, which keeps matching linear.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.text import non_empty, replace_all

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_RECORD_PATTERN = r'[^"\r\n]++(?=\r?\n)'
_RECORD_PATTERN = (
    rf"{_UNQUOTED_RECORD_PATTERN}|(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)


def records(document: Column) -> Column:
    """Split a CSV document into records, skipping the byte order mark and empty lines."""
    return F.regexp_extract_all(
        document, F.lit(rf"(?!\A{BYTE_ORDER_MARK})(?:{_RECORD_PATTERN})"), 0
    )


def has_min_records(document: Column, count: int) -> Column:
    """Check whether a document has at least ``count`` records without scanning the rest."""
    return document.rlike(
        rf"\A{BYTE_ORDER_MARK}?+(?:(?:\r?\n)*+(?>{_RECORD_PATTERN})){{{count}}}"
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace_all(
        F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1"), {'""': '"'}
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, preserving empty strings; use :func:`get_field` to read one."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def get_field(field_values: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index in a :func:`split_record` array, or null if empty or missing."""
    return non_empty(F.get(field_values, index))


def fields(record: Column) -> Column:
    """Split a record into fields, converting empty strings to null."""
    return F.transform(split_record(record), non_empty)


def quoted(text: Column) -> Column:
    """Escape text as a CSV field, quoting only when necessary."""
    quoted_text = F.concat(F.lit('"'), replace_all(text, {'"': '""'}), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)


def build_csv_document(rows: Column) -> Column:
    """Build a CSV document from an array of arrays of :func:`quoted` fields, with a UTF-8 BOM for spreadsheets."""

    def format_record(row: Column) -> Column:
        # Write a single empty field as "", because an empty line is not parsed as a record.
        return F.coalesce(non_empty(F.array_join(row, ",", "")), F.lit('""'))

    return F.concat(
        F.lit(BYTE_ORDER_MARK),
        F.array_join(F.transform(rows, format_record), "\n"),
        F.lit("\n"),
    )
