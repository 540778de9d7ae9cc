"""Ingest the datasets that are published as HTML tables, writing a page backup and a cleaned CSV per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions.periods import (
    QUARTER_END_MONTHS,
    Years,
    closes_quarter,
    build_period_filter,
)
from fundlake.operators.cells import value_cells
from fundlake.operators.links import (
    PUBLICATION_KEYS,
    is_table_url,
    extract_published_links,
    in_index_id_range,
)
from fundlake.operators.published_tables import (
    expand_table_links,
    parse_linked_tables,
    get_latest_page_per_stem,
)
from fundlake.sinks.files import build_file_entry, site_folder_name
from fundlake.sinks.layouts import BY_DATASET_AND_YEAR, BY_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_repartitioned, read_table

_LINK_KEYS = ["index_id", "link_no"]


def _file(site_folder: Column, extension: str) -> Column:
    """Build the file entry for a page's ``html`` or ``csv`` column.

    The path is ``s{site}/{dataset}/{year}/{extension}/{period}/{stem}.{extension}``.
    """
    year = F.substring("period", 1, 4)
    file_name = F.concat("stem", F.lit(f".{extension}"))
    return build_file_entry(
        site_folder,
        F.col("dataset"),
        year,
        extension,
        F.col("period"),
        file_name,
        content=F.col(extension),
    )


def read_linked_tables(
    data_dir: str, visits: DataFrame, fetch_filter: Column
) -> DataFrame:
    """Run :func:`parse_linked_tables` for the given visits; ``fetch_filter`` prunes unneeded fetches from the scan."""
    fetches = read_table(visits.sparkSession, data_dir, "table_pages").filter(
        fetch_filter
    )
    return parse_linked_tables(extract_published_links(visits), fetches)


def save_tables(
    out: JobOutput, tables: DataFrame, visits: DataFrame, site_folders: bool = True
) -> DataFrame:
    """Write the staged tables to files and replace the links for the visited periods in ``page_links``.

    Return the updated table. Links are recorded only after their files are written. ``kept`` flags the
    link whose table was written to the CSV, and failed links are recorded too.
    """
    site_folder = site_folder_name() if site_folders else F.lit(None)
    files = F.array(_file(site_folder, "html"), _file(site_folder, "csv"))
    latest_pages = get_latest_page_per_stem(tables, *_LINK_KEYS, "html", "csv")
    saved = out.save_files(
        latest_pages.select(*_LINK_KEYS, "replaced", files.alias("files"))
    )
    is_kept = F.col("replaced").isNotNull() & (F.col("outcome") == "ok")
    links = (
        expand_table_links(tables)
        .drop("html", "csv", "grid")
        .join(saved, _LINK_KEYS, "left")
        .withColumn("kept", is_kept)
    )
    return out.keyed("page_links", PUBLICATION_KEYS, BY_DATASET_AND_YEAR).upsert(
        links, examined=visits
    )


def _read_tables(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    period: str | None,
    years: Years | None,
) -> tuple[DataFrame, DataFrame]:
    """Return a dataset's index page visits for the given periods, and the tables they link to."""
    visit_filter = build_period_filter(period, years) & (F.col("dataset") == dataset)
    fetch_filter = is_table_url((dataset,))
    if (period, years) != (None, None):
        fetch_filter &= in_index_id_range(
            read_table(spark, data_dir, "index_pages").filter(visit_filter)
        )
    visits = read_repartitioned(spark, data_dir, "index_pages").filter(visit_filter)
    return visits, read_linked_tables(data_dir, visits, fetch_filter)


def _land_dataset(
    out: JobOutput, data_dir: str, dataset: str, period: str | None, years: Years | None
) -> DataFrame:
    visits, tables = _read_tables(out.spark, data_dir, dataset, period, years)
    links = save_tables(out, out.stage(tables.drop("grid")), visits)
    return links.filter(
        build_period_filter(period, years) & (F.col("dataset") == dataset)
    )


def ingest_aggregate_portfolios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Ingest the monthly aggregated portfolios and return the outcome of every published link.

    ``numbers`` and ``total`` are a checksum of the linked table. Tables with the same title map to the
    same file, and ``kept`` flags the one that was written.
    """
    with JobOutput(spark, out_dir) as out:
        links = _land_dataset(out, data_dir, v.AGGREGATE_PORTFOLIOS, period, years)
    return links.select(
        *_LINK_KEYS,
        "site_id",
        "period",
        "outcome",
        "fetch_id",
        "stem",
        "numbers",
        "total",
        "kept",
    )


def ingest_detailed_portfolios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Ingest the monthly security-level portfolios and return the shape and checksum of each CSV written."""
    with JobOutput(spark, out_dir) as out:
        links = _land_dataset(out, data_dir, v.DETAILED_PORTFOLIOS, period, years)
    return links.filter("kept").select(
        "site_id",
        "period",
        "stem",
        "fetch_id",
        "replaced",
        "header_rows",
        "body_rows",
        "width",
        "numbers",
        "total",
    )


def ingest_financial_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Ingest the quarterly financial statements and return all values from the files written.

    Passing a month that is not a quarter end raises ``ValueError``; visits for such months are quarantined.
    """
    period_filter = build_period_filter(period, years)
    if period is not None and period[4:] not in ("", *QUARTER_END_MONTHS):
        raise ValueError(
            f"statements are published for quarter closes only, not for {period}"
        )
    with JobOutput(spark, out_dir) as out:
        visits, tables = _read_tables(spark, data_dir, v.STATEMENTS, period, years)
        invalid_visits = visits.filter(
            ~closes_quarter(F.col("period")).eqNullSafe(True)
        )
        out.quarantine(
            "statement_visits",
            invalid_visits.drop("html").withColumn(
                "reason", F.lit("not_a_quarter_close")
            ),
        )
        tables = out.stage(tables)
        out.meanwhile(save_tables, out, tables, visits)
        figures = value_cells(get_latest_page_per_stem(tables, "grid")).select(
            "site_id",
            "period",
            "stem",
            "row_no",
            "col_no",
            F.col("label").alias("account"),
            F.col("first_header").alias("agent"),
            F.col("second_header").alias("metric"),
            "value",
        )
        stored = out.keyed("statement_figures", ["site_id", "period"], BY_YEAR).upsert(
            figures, examined=visits
        )
        return stored.filter(period_filter)
