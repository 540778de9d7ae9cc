"""Build multi-month reports from selected tables of the aggregated portfolios.

Each job upserts its months into a table, exports them as CSV, and reports each month as ``ok``,
``no_data`` or ``error``. A failed month does not block the others and returns no rows, even if an earlier
run stored data for it. With ``append``, all months stored so far are also written to a single CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import Years, build_period_filter, extract_year
from fundlake.operators import monthly_reports as reports
from fundlake.operators.links import in_index_id_range
from fundlake.operators.monthly_reports import MONTH_KEYS, ReportSpec
from fundlake.sinks.csv_folders import write_csv_years
from fundlake.sinks.files import build_file_entry, site_folder_name
from fundlake.sinks.layouts import BY_MONTH, BY_YEAR, BY_YEAR_AND_SITE, PartitionLayout
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table

_BY_MONTH_AND_FUND = PartitionLayout(BY_MONTH.folders | {"part": "fund"}, gather=True)


def _file(
    report: ReportSpec,
    extension: str,
    content: Column,
    overwrite_only: Column | bool = False,
) -> Column:
    """Build a page's ``files`` column for ``s{site}/{report}/{year}/{extension}/{part}_{period}.{extension}``."""
    file_name = F.format_string(f"%s_%s.{extension}", "part", "period")
    path = (
        site_folder_name(),
        report.name,
        F.substring("period", 1, 4),
        extension,
        file_name,
    )
    return F.array(
        build_file_entry(*path, content=content, only_replaces=overwrite_only)
    ).alias("files")


def _ingest_report_pages(
    out: JobOutput, data_dir: str, report: ReportSpec, years: Years | None
) -> DataFrame:
    """Find and parse the report's pages, back them up and report the outcome of each."""
    visits = read_table(out.spark, data_dir, "index_pages").filter(
        build_period_filter(years=years)
    )
    fetches = read_table(out.spark, data_dir, "table_pages")
    if years is not None:
        fetches = fetches.filter(in_index_id_range(visits))
    pages = out.stage(reports.get_report_pages(report, visits, fetches))
    out.meanwhile(out.save_files, pages.select(_file(report, "html", F.col("html"))))
    out.report(f"{report.name}_outcomes", pages.drop("html", "grid"), BY_YEAR)
    return pages


def _store_report(
    out: JobOutput,
    report: ReportSpec,
    pages: DataFrame,
    report_df: DataFrame,
    years: Years | None,
    append: bool = False,
    layout: PartitionLayout = BY_MONTH,
) -> DataFrame:
    stored = out.keyed(report.name, MONTH_KEYS, BY_YEAR).upsert(
        report_df, examined=pages
    )
    processed_years = [
        year
        for (year,) in pages.select(extract_year(F.col("period"))).distinct().collect()
    ]
    out.meanwhile(
        write_csv_years,
        stored,
        f"{out.root}/reports/{report.name}",
        layout,
        processed_years,
    )
    if append:
        out.report(f"{report.name}_appended", stored)
    return stored.filter(build_period_filter(years=years))


def first_table_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
) -> DataFrame:
    """Build a long-format panel by fund and metric from each month's first table, with one CSV per site and year."""
    report = reports.FIRST_TABLE
    with JobOutput(spark, out_dir) as out:
        pages = _ingest_report_pages(out, data_dir, report, years)
        by_site_year = pages.groupBy(
            "site_id", extract_year(F.col("period")).alias("year")
        )
        out.report(
            "first_table_months",
            by_site_year.agg(
                F.count_if(F.col("outcome") == "ok").alias("months_loaded")
            ),
        )
        return _store_report(
            out,
            report,
            pages,
            reports.build_panel_by_headers(pages),
            years,
            layout=BY_YEAR_AND_SITE,
        )


def fund_portfolio_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
    append: bool = False,
    unnamed_as_labels: bool = False,
) -> DataFrame:
    """Build a long-format panel by fund from each month's spreadsheet-style page, naming columns by position.

    With ``unnamed_as_labels``, columns with an empty header cell are treated as labels rather than numeric values.
    """
    with JobOutput(spark, out_dir) as out:
        pages = _ingest_report_pages(out, data_dir, reports.FUND_PORTFOLIOS, years)
        panel_df = reports.build_panel_by_position(
            reports.with_unnamed_as_labels(pages) if unnamed_as_labels else pages
        )
        return _store_report(
            out, reports.FUND_PORTFOLIOS, pages, panel_df, years, append
        )


def fund_portfolio_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
    append: bool = False,
    unnamed_as_labels: bool = False,
) -> DataFrame:
    """Write each month's spreadsheet-style page as a wide table with amount and share columns for each fund.

    With ``unnamed_as_labels``, columns with an empty header cell are treated as labels rather than numeric values.
    """
    with JobOutput(spark, out_dir) as out:
        pages = _ingest_report_pages(out, data_dir, reports.WIDE_FUND_PORTFOLIOS, years)
        wide_df = reports.build_wide_table_by_position(
            reports.with_unnamed_as_labels(pages) if unnamed_as_labels else pages
        )
        return _store_report(
            out, reports.WIDE_FUND_PORTFOLIOS, pages, wide_df, years, append
        )


def administrator_portfolio_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
    append: bool = False,
) -> DataFrame:
    """Build a long-format panel by fund and administrator, locating each fund's table by its index page row."""
    report = reports.ADMINISTRATOR_PORTFOLIOS
    with JobOutput(spark, out_dir) as out:
        pages = _ingest_report_pages(out, data_dir, report, years)
        return _store_report(
            out,
            report,
            pages,
            reports.build_panel_by_administrator(pages),
            years,
            append,
            _BY_MONTH_AND_FUND,
        )


def diversification_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
    append: bool = False,
    signature: str = reports.DIVERSIFICATION_SIGNATURE,
) -> DataFrame:
    """Ingest the monthly diversification report, matching columns by name to handle schema drift.

    The report is the table whose URL contains ``signature``. Each site's appended CSV,
    ``s{site}/diversification/appended.csv``, contains the union of the columns from all its months.
    """
    report = reports.diversification(signature)
    with JobOutput(spark, out_dir) as out:
        pages = reports.with_single_header(
            _ingest_report_pages(out, data_dir, report, years)
        )
        wide_csv_files = _file(
            report,
            "csv",
            F.coalesce(reports.to_csv_with_period(), F.lit("")),
            F.col("grid").isNull(),
        )
        out.meanwhile(out.save_files, pages.select(wide_csv_files))
        stored = out.keyed(report.name, MONTH_KEYS, BY_YEAR).upsert(
            reports.build_panel_by_column_name(pages), examined=pages
        )
        if append:
            site_csvs = (
                pages.select("site_id")
                .distinct()
                .join(reports.concat_csv_by_column_name(stored), "site_id", "left")
            )
            path = (site_folder_name(), report.name, "appended.csv")
            csv = F.col("csv")
            file_entry = build_file_entry(
                *path, content=F.coalesce(csv, F.lit("")), only_replaces=csv.isNull()
            )
            out.save_files(site_csvs.select(F.array(file_entry).alias("files")))
        return stored.filter(build_period_filter(years=years))
