"""Tests for charset, CSV and JSON handling in columns. All malformed inputs are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.functions import charsets, csv_text
from fundlake.functions.json_text import list_strings
from fundlake.functions.text import number_repeats
from fundlake.plans.pages import decode_pages, detect_page_charset
from tests import builders as b
from tests.support import assert_maps, evaluate

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
csv_tables = st.lists(
    st.lists(st.text('a,"\r\n ñ', max_size=5), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)


def read_document(document):
    return F.transform(csv_text.records(document), csv_text.fields)


def with_nulls(table):
    return [[field or None for field in row] for row in table]


@hypothesis_settings
@given(st.lists(csv_tables, min_size=30))
def test_parses_stdlib_csv_writer_output(spark, tables):
    def to_csv(table):
        csv.writer(buffer := io.StringIO(newline="")).writerows(table)
        return buffer.getvalue()

    assert evaluate(spark, read_document, map(to_csv, tables)) == list(
        map(with_nulls, tables)
    )


@hypothesis_settings
@given(st.lists(csv_tables, min_size=30))
def test_csv_documents_round_trip(spark, tables):
    def round_trip(rows):
        return read_document(
            csv_text.build_csv_document(
                F.transform(rows, lambda row: F.transform(row, csv_text.quoted))
            )
        )

    assert evaluate(spark, round_trip, tables, "array<array<string>>") == list(
        map(with_nulls, tables)
    )


def test_parses_malformed_and_very_wide_csv(spark):
    cases = {
        '5" disco,b\n\r\n\nc': [['5" disco', "b"], ["c"]],
        'a,"sin cierre\nb': [["a", "sin cierre\nb"]],
        '\N{BYTE ORDER MARK}"a"\n': [["a"]],
        "\N{BYTE ORDER MARK}": [],
    }
    assert_maps(spark, read_document, cases)
    wide_record = ",".join(['"a""b"'] * 50_000)
    assert evaluate(spark, read_document, [wide_record]) == [[['a"b'] * 50_000]]


def test_list_strings_extracts_only_strings_from_valid_json_arrays(spark):
    mixed_array = json.dumps(["a", 1, None, True, ["b"], {"c": "d"}, 'ñ"\\', ""])
    invalid = [
        '["a"] x',
        '["a",]',
        "['a']",
        "[NaN]",
        '["a", 01]',
        '["a"]}',
        '["a"],"end":true}',
    ]
    invalid += ["{}", "null", '"a"', "", None]
    assert_maps(
        spark,
        list_strings,
        {mixed_array: ["a", 'ñ"\\', ""], " [] ": []} | dict.fromkeys(invalid),
    )


def test_duplicate_headers_get_numeric_suffixes(spark):
    assert evaluate(
        spark, number_repeats, [["A", None, "A", None, "a", "A"]], "array<string>"
    ) == [["A", None, "A_2", None, "a", "A_3"]]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.binary(max_size=6), st.text(max_size=3), st.binary(max_size=3)),
        min_size=100,
    )
)
def test_lossy_utf8_drops_only_invalid_bytes(spark, parts):
    contents = [prefix + text.encode() + suffix for prefix, text, suffix in parts]
    assert evaluate(spark, charsets.lossy_utf8, contents, "binary") == [
        c.decode(errors="ignore") for c in contents
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("auto", ["año", "año"]), ("strict", ["año", None]), ("ignore", ["año", "ao"])],
)
def test_decoding_modes(spark, tables, mode, expected):
    index = b.visit(1, "")
    data_dir = tables(
        table_pages=[
            b.make_fetch(1, index, "a", "año"),
            b.make_fetch(2, index, "b", "año".encode("latin-1")),
        ]
    )
    assert [
        row.html for row in sorted(decode_pages(spark, data_dir, mode=mode).collect())
    ] == expected


def test_undeclared_charsets_are_inferred_from_other_pages(spark, tables):
    training_page = b.page("Inversión según el año: índice “más” débil – 5 €")
    held_out = {
        "latin-1": "Composición de títulos pequeños",
        "windows-1252": "Posición “líquida” – total",
        "iso-8859-15": "Depósitos en € del año",
        "cp850": "Custodia única, emisión según país",
        "mac-roman": "Clasificación por tamaño y vehículo",
    }
    contents = [text.encode(charset) for charset, text in held_out.items()]
    truncated_utf8 = "Señal de emisión ñ".encode()[:-1]
    page_with_charset = '<meta charset="ISO-8859-1">año'.encode("latin-1")
    payloads = [*contents, truncated_utf8, training_page, page_with_charset, None]
    rows = [
        b.make_fetch(n, b.visit(1, ""), "a", content)
        for n, content in enumerate(payloads)
    ]
    predictions = sorted(
        detect_page_charset(spark, tables(table_pages=rows + rows)).collect()
    )
    assert [(row.charset, row.html) for row in predictions] == [
        *held_out.items(),
        ("utf-8", "Señal de emisión \N{REPLACEMENT CHARACTER}"),
    ]
    assert all(0.5 < row.confidence <= 1 for row in predictions)
