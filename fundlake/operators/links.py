"""Extract links from index pages.

A page's anchors are stored as an array in page order, so filtering and numbering them needs no shuffle.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions.anchors import extract_anchors, resolve_urls, extract_site_root
from fundlake.functions.arrays import find_first
from fundlake.functions.periods import closes_quarter, is_period
from fundlake.functions.text import contains_all, lookup
from fundlake.operators.attempts import is_successful
from fundlake.operators.versions import SortOrder, get_last_per_key
from fundlake.partitioning import repartition_across_cores

AnchorPredicate = Callable[[Column], Column]

PUBLICATION_KEYS = ["site_id", "dataset", "period"]
VISIT_ORDER = ["fetched_at", "index_id"]

# Markers that identify links on the sites: table URL substrings by dataset, the title of a link to
# an HTML table, the id prefix of statement tabs, and the script pattern of a workbook button.
TABLE_URL_MARKERS = {
    v.AGGREGATE_PORTFOLIOS: ("genera_xsl_v2.0.php",),
    v.DETAILED_PORTFOLIOS: ("genera_desagregada_xsl_v2.0.php",),
    v.STATEMENTS: ("loadCuadroFecuFondo.php", "tipo=html"),
}
HTML_TITLE = "Html"
STATEMENT_TAB = "idu_"
WORKBOOK_BUTTON_PATTERN = r"document\.location\.href='([^']+\.xls)'"


def is_titled_html(anchor: Column) -> Column:
    """Check whether the anchor's title marks it as a link to the HTML version of a table."""
    return anchor["title"] == HTML_TITLE


def points_to_table(href: Column) -> Column:
    """Check whether ``href`` contains the table URL markers for the row's ``dataset``."""
    return lookup(
        F.col("dataset"),
        {
            dataset: contains_all(href, markers)
            for dataset, markers in TABLE_URL_MARKERS.items()
        },
    )


def is_table_url(datasets: tuple[str, ...]) -> Column:
    """Check whether the row's ``url`` contains the table URL markers for any of ``datasets``."""
    return reduce(
        or_,
        [
            contains_all(F.col("url"), TABLE_URL_MARKERS[dataset])
            for dataset in datasets
        ],
    )


def in_index_id_range(visits: DataFrame) -> Column:
    """Check whether ``index_id`` is within the min/max range of ``visits``; scans can use this for data skipping."""
    return F.col("index_id").between(
        visits.agg(F.min("index_id")).scalar(), visits.agg(F.max("index_id")).scalar()
    )


def _is_published_table(anchor: Column) -> Column:
    in_statement_tab = F.exists(
        anchor["pane_ids"], lambda pane_id: pane_id.startswith(STATEMENT_TAB)
    )
    has_expected_markup = F.when(
        F.col("dataset") == v.STATEMENTS, in_statement_tab
    ).otherwise(is_titled_html(anchor))
    return points_to_table(anchor["href"]) & has_expected_markup


def with_anchors(index_pages: DataFrame, item_texts: bool = False) -> DataFrame:
    """Replace ``html`` with the extracted ``anchors``, which is null if the fetch failed.

    URLs are resolved against the page URL for statement indexes and against the site root otherwise.
    """
    base_url = F.when(F.col("dataset") == v.STATEMENTS, F.col("url")).otherwise(
        extract_site_root(F.col("url"))
    )
    anchors = extract_anchors(
        F.when(is_successful(), F.col("html")), base_url, item_texts
    )
    return index_pages.withColumn("anchors", anchors).drop("html")


def find_first_url(predicate: AnchorPredicate) -> Column:
    """Return the URL of the first element of ``anchors`` that matches ``predicate``, or null."""
    return find_first(F.col("anchors"), predicate)["url"]


def get_latest_visits(
    index_pages: DataFrame, order_by: SortOrder = VISIT_ORDER
) -> DataFrame:
    """Return the last visit per publication by ``order_by``, repartitioned across all cores for parsing."""
    return repartition_across_cores(
        get_last_per_key(
            index_pages.filter(is_period(F.col("period"))), PUBLICATION_KEYS, order_by
        ),
        "index_id",
    )


def get_current_index_pages(index_pages: DataFrame) -> DataFrame:
    """Return each publication's latest successfully fetched index page, falling back to its latest failed visit."""
    return get_latest_visits(index_pages, [is_successful(), *VISIT_ORDER])


def extract_published_links(index_pages: DataFrame) -> DataFrame:
    """Return one row per link to a published table, numbered in page order, with the visit timestamp."""
    dataset = F.col("dataset")
    period = F.col("period")
    is_reporting_period = F.when(
        dataset == v.STATEMENTS, closes_quarter(period)
    ).otherwise(is_period(period))
    pages = with_anchors(
        index_pages.filter(
            is_successful() & dataset.isin(*v.PAGE_DATASETS) & is_reporting_period
        )
    )
    links = pages.select(
        "*",
        F.posexplode(F.filter("anchors", _is_published_table)).alias(
            "position", "anchor"
        ),
    )
    return links.select(
        "index_id",
        (F.col("position") + 1).alias("link_no"),
        *PUBLICATION_KEYS,
        "anchor.url",
        F.col("fetched_at").alias("visited_at"),
    )


def explode_anchors(index_pages: DataFrame) -> DataFrame:
    """Explode successfully fetched index pages to one row per anchor, with the fields link predicates can use."""
    anchor = F.col("anchor")
    pages = with_anchors(index_pages.filter(is_successful()), item_texts=True)
    return pages.select(
        "*", F.posexplode("anchors").alias("position", "anchor")
    ).select(
        "index_id",
        (F.col("position") + 1).alias("anchor_no"),
        *PUBLICATION_KEYS,
        "anchor.href",
        "anchor.url",
        "anchor.title",
        F.try_element_at(anchor["pane_ids"], F.lit(-1)).alias("pane_id"),
        F.try_element_at(anchor["row_labels"], F.lit(-1)).alias("row_label"),
        "anchor.item_text",
    )


def find_link_by_phrase(index_pages: DataFrame, phrase: str) -> DataFrame:
    """Find the first table link whose list item contains ``phrase`` on each successfully fetched aggregate portfolio index."""
    pages = with_anchors(
        index_pages.filter(
            is_successful() & (F.col("dataset") == v.AGGREGATE_PORTFOLIOS)
        ),
        item_texts=True,
    )
    return pages.withColumn("anchors", F.filter("anchors", _is_published_table)).select(
        "index_id",
        "site_id",
        "period",
        F.coalesce(F.array_size("anchors"), F.lit(0)).alias("candidates"),
        find_first_url(lambda anchor: anchor["item_text"].contains(phrase)).alias(
            "url"
        ),
    )


def extract_workbook_buttons(index_pages: DataFrame) -> DataFrame:
    """Return one row per workbook button; ``kept`` flags the last button for each file name on a page."""
    pages = index_pages.filter(is_successful() & (F.col("dataset") == v.WORKBOOK_LIST))
    hrefs = F.regexp_extract_all("html", F.lit(WORKBOOK_BUTTON_PATTERN), 1)
    pages = pages.withColumn(
        "urls", resolve_urls(extract_site_root(F.col("url")), hrefs)
    )
    pages = pages.withColumn(
        "names", F.transform("urls", lambda url: F.substring_index(url, "/", -1))
    )

    def build_button_struct(file_name: Column, position: Column) -> Column:
        later_names = F.slice("names", position + 2, F.array_size("names"))
        return F.struct(
            (position + 1).alias("link_no"),
            F.col("site_id"),
            F.get("urls", position).alias("url"),
            file_name.alias("file_name"),
            (~F.array_contains(later_names, file_name)).alias("kept"),
        )

    return pages.select("index_id", F.inline(F.transform("names", build_button_struct)))
