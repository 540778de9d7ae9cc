"""Tests for main text extraction from semantic, non-semantic and malformed HTML. All inline pages are synthetic."""

import html
import re
from itertools import product

from fundlake.llm import queries
from fundlake.llm.html_extraction import (
    BlockRules,
    extract_main_text,
    get_main_text,
    classify_by_context,
)
from tests.llm.support import (
    LONG_TEXT,
    collect_sorted,
    create_documents_df,
    get_physical_plan,
    table,
)
from tests.support import assert_rows_equal, read_dicts

FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night and by morning it was at the doors of the town."] * 3
)
SECOND_PARAGRAPH = " ".join(
    ["It is not known when the water will fall, but the mayor has asked for calm."] * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


def extract_text_lines(
    spark, pages: list, rules: BlockRules = BlockRules()
) -> list[list[str]]:
    rows = collect_sorted(
        create_documents_df(spark, pages).select("doc_id", get_main_text("text", rules))
    )
    return [row[1].split("\n") if row[1] else [] for row in rows]


def article_blocks(page: str) -> list[str]:
    parts = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    return list(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
                for part in parts
            ),
        )
    )


def resolve_context_labels(labels: str, edge_label: str) -> str:
    def resolve_label(index: int) -> str:
        left = (edge_label + labels[: index + 1])[::-1]
        right = labels[index:] + edge_label
        neighbour_is_good = [side.lstrip("SN")[0] == "G" for side in (left, right)]
        neighbour_is_not_bad = [side.lstrip("S")[0] != "B" for side in (left, right)]
        return "G" if any(neighbour_is_good) and all(neighbour_is_not_bad) else "B"

    return "".join(map(resolve_label, range(len(labels))))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = read_dicts(f"{sample_dir}/pages.parquet")
    expected_texts = ["\n".join(article_blocks(page["html"])) for page in pages]
    result_df = queries.page_texts(spark, sample_dir)
    assert_rows_equal(
        result_df,
        [
            (page["page_id"], page["url"], text, len(text))
            for page, text in zip(pages, expected_texts)
        ],
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("cut_blocks(") == 1
    )


def test_text_heuristics_alone_meet_recall_and_precision_thresholds(spark, sample_dir):
    pages = [page["html"] for page in read_dicts(f"{sample_dir}/pages.parquet")]
    actual = extract_text_lines(spark, pages, BlockRules(trust_markup=False))
    expected = list(map(article_blocks, pages))
    correct_chars = sum(
        len(block)
        for blocks, article in zip(actual, expected)
        for block in blocks
        if block in article
    )
    assert correct_chars >= 0.97 * sum(
        len(block) for blocks in expected for block in blocks
    )
    assert correct_chars >= 0.93 * sum(
        len(block) for blocks in actual for block in blocks
    )


def test_ambiguous_blocks_inherit_label_from_nearest_classified_neighbours(spark):
    cases = [
        ("".join(labels), edge_label)
        for size in range(6)
        for labels in product("GBNS", repeat=size)
        for edge_label in "GB"
    ]
    cases_df = table(spark, cases, "labels string, edge string")
    resolved_df = cases_df.select(
        "labels", "edge", classify_by_context(cases_df.labels, cases_df.edge)
    )
    assert_rows_equal(
        resolved_df, [(*case, resolve_context_labels(*case)) for case in cases]
    )


def test_removes_boilerplate_by_markup_and_keeps_article_content(spark):
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar"><form>
        <header><h1>Site</h1>{MENU}</header><div id="cookieNotice">{SECOND_PARAGRAPH}</div>
        <main><p>Back to all stories<article><header><h1><a href="/x">Flood</a></h1><p>By someone</header>
        <p>Short.<p class="ad">Buy now<p>{FIRST_PARAGRAPH}<script>x = "</p>"</script><!-- <p>old -->
        <p>A &amp;amp; B&nbsp;&#233;&#x21; <b>bo</b>ld<br>next <span class="sponsored">ad <span>x</span> y</span>end
        <br> <br>After two breaks<p hidden>secret<p><a href="/y">A paragraph that is one link</a>
        <ul><li>one<li>two</ul><table><tr><td>1<td>2</table>{MENU}<form><label>Mail</label></form>
        <section class="comments"><p>{SECOND_PARAGRAPH}</section><article>{SECOND_PARAGRAPH}</article></article></main>
        <aside><article>{SECOND_PARAGRAPH}</article></aside><footer>{SECOND_PARAGRAPH}</form>"""
    expected_blocks = ["Flood", "Short.", FIRST_PARAGRAPH, "A &amp; B é! bold next end"]
    expected_blocks += ["After two breaks", "A paragraph that is one link"]
    assert extract_text_lines(spark, [page]) == [
        [*expected_blocks, "one", "two", "1", "2"]
    ]


def test_falls_back_to_length_link_density_and_stop_words_without_semantic_markup(
    spark,
):
    keywords = " ".join(["cheap flights hotels insurance"] * 5)
    page = f"""<div>{MENU}</div><div>Sign in</div><div><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><div>A caption</div><p>{SECOND_PARAGRAPH}</p>
        <p>The end.</p></div><div>Print</div><div>{keywords}</div><div>© 2020</div><article>Teaser</article>"""
    assert extract_text_lines(spark, [page]) == [
        ["Flood", FIRST_PARAGRAPH, "A caption", SECOND_PARAGRAPH, "The end."]
    ]


def test_drops_prose_outside_headline_container(spark):
    page = f"<div><p>{SECOND_PARAGRAPH}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div></div><div>{SECOND_PARAGRAPH}"
    site_title_page = (
        f"<div><h1>Site</h1><p>A motto</div>{MENU}<div><p>{FIRST_PARAGRAPH}</div>"
    )
    assert extract_text_lines(spark, [page, site_title_page]) == [
        ["Flood", FIRST_PARAGRAPH, FIRST_PARAGRAPH, FIRST_PARAGRAPH],
        [FIRST_PARAGRAPH],
    ]


def test_drops_long_comments_but_keeps_article_body_after_summary(spark):
    long_comments_page = (
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div><div>"
        + f"<div><p>{SECOND_PARAGRAPH}</div>" * 5
    )
    summary_page = f"<div><h1>Flood</h1><p>{SECOND_PARAGRAPH}</div><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div>"
    assert extract_text_lines(spark, [long_comments_page, summary_page]) == [
        ["Flood", FIRST_PARAGRAPH, FIRST_PARAGRAPH],
        ["Flood", SECOND_PARAGRAPH, FIRST_PARAGRAPH, FIRST_PARAGRAPH],
    ]


def test_boilerplate_heading_removes_only_its_section(spark):
    cases = {
        f"<div><p>{FIRST_PARAGRAPH}<h3>12 Comments</h3><div><h4>Ana</h4><p>{SECOND_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}</div>": [
            FIRST_PARAGRAPH
        ],
        f"<article><p>{FIRST_PARAGRAPH}<div><h2><b>Kommentare (3)</b></h2><p>{SECOND_PARAGRAPH}</div><div><p>{FIRST_PARAGRAPH}": [
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH,
        ],
        f"<article><p>{FIRST_PARAGRAPH}<h2>Related posts:</h2><p>{SECOND_PARAGRAPH}<h2>Later</h2><p>{FIRST_PARAGRAPH}": [
            FIRST_PARAGRAPH,
            "Later",
            FIRST_PARAGRAPH,
        ],
        f"<article><h1>Comments</h1><h2>Comments on a flood</h2><p>{FIRST_PARAGRAPH}": [
            "Comments",
            "Comments on a flood",
            FIRST_PARAGRAPH,
        ],
    }
    assert extract_text_lines(spark, list(cases)) == list(cases.values())


def test_handles_malformed_and_very_long_pages(spark):
    lines = [f"line {number}" for number in range(30_000)]
    cases = {
        "just  text": ["just text"],
        "</div></p><article><p>cut <a href='": ["cut"],
        "<article>a < b <script>never closed": ["a < b"],
        f"<nav>{MENU}</nav><article></article>": [],
        MENU: [],
        "<div>" * 5000 + "deep": ["deep"],
        f"<p>{LONG_TEXT}": [LONG_TEXT],
        "<article><p><b>" + "<p><b>".join(lines): lines,
    }
    assert extract_text_lines(spark, list(cases)) == list(cases.values())


def test_keeps_short_paragraphs_adjacent_to_content_across_many_sections(spark):
    section = f"<div><p>{FIRST_PARAGRAPH}<p>The end.</div><div><p>Print</div>{MENU}"
    assert extract_text_lines(spark, [section * 20_000]) == [
        [FIRST_PARAGRAPH, "The end."] * 20_000
    ]


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    pages_df = table(
        spark,
        [(None, None, 1), (None, None, 1), (1, "", 1)],
        "page_id long, html string, text int",
    )
    assert_rows_equal(
        extract_main_text(pages_df), [(None, "", 0), (None, "", 0), (1, "", 0)]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
