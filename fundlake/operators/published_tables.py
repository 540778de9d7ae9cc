"""Parse the tables linked from index pages and select which ones to save."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions import csv_text, grids
from fundlake.operators.cells import with_numeric_values
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.operators.pages import LINK_KEYS, join_links_to_pages, with_grid_and_slug

SAVED_TABLE_KEYS = [*PUBLICATION_KEYS, "stem"]

# Fallback file stem, based on link position, for a table whose title yields no slug.
_UNTITLED_STEM = "cuadro_%02d"
_LINK_ORDER = ["visited_at", "index_id", "link_no"]


def parse_linked_tables(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Parse each linked page once and record its ``outcome`` (ok, no_table or failed).

    Each row has the page's ``html`` and ``slug``, and its table as ``grid`` and ``csv``, with shape and checksum.
    Repeated links to a page within a visit collapse into one row, with their positions in ``link_nos``.
    """
    grid = F.col("grid")
    links_by_page = links.repartition(*LINK_KEYS).groupBy(
        *links.drop("link_no").columns
    )
    pages = join_links_to_pages(
        links_by_page.agg(F.collect_list("link_no").alias("link_nos")), fetches
    )
    derived_columns = {
        "outcome": F.when(F.col("fetch_id").isNull(), "failed")
        .when(grid.isNull(), "no_table")
        .otherwise("ok"),
        "header_rows": grids.header_rows(grid),
        "body_rows": grids.body_rows(grid),
        "width": grids.width(grid),
        "csv": csv_text.build_csv_document(
            grids.grid_to_csv_records(grid, F.col("figures"))
        ),
    }
    return (
        with_numeric_values(with_grid_and_slug(pages))
        .withColumns(derived_columns)
        .drop("title", "figures")
    )


def expand_table_links(tables: DataFrame) -> DataFrame:
    """Explode :func:`parse_linked_tables` output to one row per link and add the file ``stem``."""
    stem = F.when(
        F.col("fetch_id").isNotNull(),
        F.coalesce("slug", F.format_string(_UNTITLED_STEM, "link_no")),
    )
    return (
        tables.withColumn("link_no", F.explode("link_nos"))
        .withColumn("stem", stem)
        .drop("link_nos", "slug")
    )


def get_latest_page_per_stem(tables: DataFrame, *columns: str) -> DataFrame:
    """Return the given ``columns`` of the latest page per stem, and the number of other tables it ``replaced``.

    Pages that contain a table take precedence, then the latest visit, then the last link.
    """
    has_table = F.col("outcome") == "ok"
    links_by_stem = (
        expand_table_links(tables)
        .filter(F.col("stem").isNotNull())
        .groupBy(*SAVED_TABLE_KEYS)
    )
    return links_by_stem.agg(
        F.max_by(F.struct(*columns), F.struct(has_table, *_LINK_ORDER)).alias("page"),
        (F.count_if(has_table) - 1).alias("replaced"),
    ).select(*SAVED_TABLE_KEYS, "page.*", "replaced")
