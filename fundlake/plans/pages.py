"""Standalone jobs for each page cleaning step, from link extraction and decoding to cell parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import cells, charset_detection, links, pages
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_repartitioned, read_table

DIVERSIFICATION_PHRASE = "Diversificación de instrumentos financieros"


def _read_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    successful_pages = pages.get_successful_pages(
        read_table(spark, data_dir, "table_pages")
    )
    return successful_pages.select("fetch_id", "html").dropDuplicates(["fetch_id"])


def table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the absolute URLs of the tables published on each index page, in page order."""
    return links.extract_published_links(
        read_repartitioned(spark, data_dir, "index_pages")
    ).drop("visited_at")


def link_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every index page link with its title, tab, table row and list item, to help write link matching rules."""
    return links.explode_anchors(read_repartitioned(spark, data_dir, "index_pages"))


def links_by_list_phrase(
    spark: SparkSession, data_dir: str, *, phrase: str = DIVERSIFICATION_PHRASE
) -> DataFrame:
    """Find a report's link on each index page by its list item text, which is more stable than its URL."""
    return links.find_link_by_phrase(
        read_repartitioned(spark, data_dir, "index_pages"), phrase
    )


def workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks linked from buttons on the statistics pages, with their output file names."""
    return links.extract_workbook_buttons(read_table(spark, data_dir, "index_pages"))


def decode_pages(
    spark: SparkSession, data_dir: str, *, mode: str = "auto"
) -> DataFrame:
    """Decode the bytes of every page into clean text; ``mode`` is ``auto``, ``strict`` or ``ignore``."""
    return pages.decode(read_table(spark, data_dir, "table_pages"), mode)


def detect_page_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely charset of non-UTF-8 pages that do not declare one, and decode them with it."""
    fetches = read_table(spark, data_dir, "table_pages")
    return charset_detection.guess_charsets(
        fetches, charset_detection.count_non_ascii_characters(fetches)
    )


def accepted_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the first valid response for each link of a visit, and quarantine rejected attempts with their verdict."""
    with JobOutput(spark, out_dir) as out:
        attempts = out.table("page_tries").replace(
            pages.validate_attempts(read_table(spark, data_dir, "table_pages"))
        )
        out.quarantine("page_tries", attempts.filter(F.col("verdict") != "ok"))
        return pages.resolve_link_outcomes(attempts)


def page_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title and the filename-safe slug derived from it."""
    pages_with_slug = pages.with_slug(
        pages.get_successful_pages(read_repartitioned(spark, data_dir, "table_pages"))
    )
    return pages_with_slug.select("fetch_id", "title", "slug").distinct()


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables within a visit that would overwrite each other because their titles produce the same slug."""
    return pages.find_slug_collisions(read_table(spark, data_dir, "table_pages"))


def page_number_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise locale-formatted numbers in each page's visible text to dot decimals, leaving markup unchanged."""
    return pages.normalise_page_numbers(_read_distinct_pages(spark, data_dir))


def table_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each page's first table into cells with a common schema; pages without a table are quarantined."""
    parsed = pages.with_grid(_read_distinct_pages(spark, data_dir))
    with JobOutput(spark, out_dir) as out:
        grids = out.table("page_grids").replace(parsed.drop("html"))
        pages_without_grid = grids.filter(F.col("grid").isNull())
        out.quarantine(
            "page_grids",
            pages_without_grid.select(
                "fetch_id", pages.missing_grid_reason("no_table")
            ),
        )
        return cells.explode_cells(grids).select(
            "fetch_id", "row_no", "col_no", "is_header", "text"
        )


def number_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the value cells that fail numeric parsing, grouped by text pattern."""
    successful_pages = pages.get_successful_pages(
        read_repartitioned(spark, data_dir, "table_pages")
    )
    return cells.count_non_numeric_patterns(pages.with_grid(successful_pages))
