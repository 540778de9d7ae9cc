"""Tests for extracting titles, table grids and anchors from the malformed HTML typical of published pages."""

from pyspark.sql import functions as F

from fundlake.functions.anchors import extract_anchors, page_hrefs, resolve_urls
from fundlake.functions.grids import page_grid
from fundlake.functions.markup import extract_heading
from fundlake.operators import pages
from tests.support import evaluate


def extract_grid(spark, page):
    (grid,) = evaluate(spark, page_grid, [page])
    return grid and tuple(grid)


def anchors_of(spark, page):
    return evaluate(
        spark,
        lambda html: extract_anchors(html, F.lit("https://h.example/a/b.php")),
        [page],
    )[0]


def test_slugs(spark):
    slug_by_title = {
        "Cuadro Nº 1: Inversión  de los Fondos – Año 2020": "cuadro_no_1_inversion_de_los_fondos_ano_2020",
        "Cuadro N° 1": "cuadro_n_1",
        "A - B": "a_-_b",
        "Emisi&amp;oacute;n<br>neta": "emision_neta",
        "../../x": "x",
        "***&amp;***": None,
        "x" * 200: "x" * 180,
    }
    html_pages = [
        f"<!-- <h3>no</h3> --><H3 class=t>{title}</H3><h3>no</h3>"
        for title in slug_by_title
    ]
    pages_df = spark.createDataFrame(html_pages, "string")
    assert [
        row.slug for row in pages.with_slug(pages_df.toDF("html")).collect()
    ] == list(slug_by_title.values())


def test_spans_are_expanded_and_clipped_at_table_end(spark):
    page = "<table><tr><th rowspan=2>T<th colspan=2>A<tr><th>x<th>y<tr><td>a<td rowspan=5>1<td>2<tr><td>b<td>3<td>4"
    assert extract_grid(spark, page) == (
        [["T", "A", "A", None], ["T", "x", "y", None]],
        [["a", "1", "2", None], ["b", "1", "3", "4"]],
    )


def test_header_rowspan_alone_does_not_create_second_header_row(spark):
    assert extract_grid(spark, "<table><tr><th rowspan=2>T<th>A<tr><td>1</table>") == (
        [["T", "A"]],
        [["T", "1"]],
    )


def test_nested_table_is_flattened_to_cell_text(spark):
    page = "<table><td>a <table><tr><td>b</td></tr></table> c</td><td>d</table><table><tr><td>otra"
    assert extract_grid(spark, page) == ([["a b c", "d"]], [])


def test_malformed_spans_default_to_one_and_wide_spans_expand_fully(spark):
    header, _ = extract_grid(
        spark, f"<table><tr><td colspan=0>a<td colspan=x rowspan={'9' * 5000}>b"
    )
    assert header == [["a", "b"]]
    assert extract_grid(spark, "<table><tr><td colspan=1500>a<td>b") == (
        [[*"a" * 1500, "b"]],
        [],
    )


def test_removes_dot_segments_from_absolute_and_relative_anchor_urls(spark):
    url_by_href = {
        "//other.example/a/../x": "https://other.example/x",
        "https://other.example/a/./b/../../../x?y=/../z": "https://other.example/x?y=/../z",
        "http://other.example/a//b/..": "http://other.example/a//",
        "http://other.example/.well/..known/.": "http://other.example/.well/..known/",
        "./c/../../d": "https://h.example/d",
    }
    anchors = anchors_of(spark, "".join(f"<a href='{href}'>" for href in url_by_href))
    assert {anchor.href: anchor.url for anchor in anchors} == url_by_href
    button_hrefs = ["https://other.example/a/../x.xls", "//other.example/a/../x.xls"]
    resolved = evaluate(
        spark,
        lambda hrefs: resolve_urls(F.lit("https://h.example"), hrefs),
        [button_hrefs],
        "array<string>",
    )
    assert resolved == [[button_hrefs[0], "https://other.example/x.xls"]]


def test_extracts_anchors_and_headings_from_large_pages(spark):
    filler = "<abbr title='<a href=no><h3>'>1 < 2<!-- <a href=no> --><h33>" * 20_000
    page = f"{filler}<A href=1><script><a href=no></script>{filler}<h3>uno <b>dos</H3><a\nhref='2>"
    assert evaluate(spark, page_hrefs, [page, "", None]) == [["1", "'2"], [], None]
    assert evaluate(
        spark, lambda html: extract_heading(html)["title"], [page, filler, "<h3>"]
    ) == ["uno dos", None, ""]


def test_grid_is_null_for_pages_without_cells(spark):
    pages_without_cells = [
        "<script>'<table><td>x'</script>",
        "<!-- <table><td>x",
        "<table><tr></table><td>x",
        "",
        None,
    ]
    assert evaluate(spark, page_grid, pages_without_cells) == [None] * len(
        pages_without_cells
    )


def test_preserves_query_parameters_resembling_html_entities(spark):
    anchors = anchors_of(
        spark,
        "<A HREF=../c.php?a=1&amp;param=2&copy=3&param=4 href=no><a href='http://['><a name=x>",
    )
    assert [anchor.url for anchor in anchors] == [
        "https://h.example/c.php?a=1&param=2&copy=3&param=4",
        "http://[",
    ]


def test_anchor_context_includes_trailing_text(spark):
    page = """<div class="tab-pane" id=p><ul><li>uno <a href=1></a>&amp; <b>dos</b><li><a href=2>tres</ul></div>
        <table><tr><td><a href=3></a><td> Fondo<br>A <tr><td><a href=4></table>"""
    assert [
        (anchor.pane_ids, anchor.row_labels, anchor.item_text)
        for anchor in anchors_of(spark, page)
    ] == [
        (["p"], [], "uno & dos"),
        (["p"], [], "tres"),
        ([], ["Fondo A"], None),
        ([], [], None),
    ]


def test_number_normalisation_preserves_markup(spark):
    markup = (
        '<p title="a>1.000"><!-- 1,5 --><style>0.125</style><script>"</p>1,5"</script>'
    )
    page_df = spark.createDataFrame([f"1,5{markup}2.000 < 3,5 &amp; 7"], "string").toDF(
        "html"
    )
    assert pages.normalise_page_numbers(page_df).collect() == [
        (f"1.5{markup}2000 < 3.5 &amp; 7", 3)
    ]
