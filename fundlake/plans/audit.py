"""Audit the data folder against the sites' published tables and the catalogues' expected tables.

``folder`` reads a directory tree instead of the ``landed_files`` table, such as the ``files``
folder written by the landing jobs. ``site`` filters a job to one site, and supplies the site ID when
the folder's paths do not include one. ``catalogue`` overrides the ``catalogues`` table with the JSON
files in such a tree, or with a single ``.json`` file shared by all sites and datasets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import Years, build_period_filter
from fundlake.operators import audit, catalogues, landed
from fundlake.operators.families import assign_table_families, with_family_sizes
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.sinks.csv_folders import round_half_even
from fundlake.sinks.files import build_file_entry, site_folder_name
from fundlake.sinks.layouts import BY_DATASET_AND_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.folders import (
    build_site_filter,
    read_shared_catalogue,
    read_catalogues,
    read_landed_files,
)
from fundlake.sources.tables import read_repartitioned, read_table
from fundlake.vocabulary import PAGE_DATASETS

# Default last month to audit, fixed so that reruns are reproducible.
# The CLI passes the current month from the system clock instead.
CURRENT_MONTH = "202602"


def _build_scope_filter(
    dataset: str | None, years: Years | None, site: int | None = None
) -> Column:
    if dataset not in (None, *PAGE_DATASETS):
        raise ValueError(
            f"dataset must be one of {', '.join(PAGE_DATASETS)}: {dataset!r}"
        )
    return (
        build_period_filter(years=years)
        & build_site_filter(site)
        & F.col("dataset").isin([dataset] if dataset else list(PAGE_DATASETS))
    )


def _read_table_files(
    spark: SparkSession, data_dir: str, folder: str | None, site: int | None
) -> DataFrame:
    return landed.table_files(read_landed_files(spark, data_dir, folder, site))


def _compute_coverage(
    data_dir: str, files: DataFrame, in_scope: Column, current_month: str
) -> DataFrame:
    index_pages = read_table(files.sparkSession, data_dir, "index_pages")
    return audit.compute_monthly_coverage(
        index_pages.filter(in_scope), files.filter(in_scope), current_month
    )


def _load_catalogues(
    data_dir: str, catalogue: str | None, site: int | None, coverage: DataFrame
) -> DataFrame:
    if catalogue is not None and catalogue.endswith(".json"):
        return read_shared_catalogue(coverage, catalogue)
    return read_catalogues(coverage.sparkSession, data_dir, catalogue, site)


def audit_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    years: Years | None = None,
    current_month: str = CURRENT_MONTH,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """Compare published and landed table counts for each month and assign a coverage status."""
    in_scope = _build_scope_filter(dataset, years, site)
    coverage = _compute_coverage(
        data_dir,
        _read_table_files(spark, data_dir, folder, site),
        in_scope,
        current_month,
    )
    with JobOutput(spark, out_dir) as out:
        stored = out.keyed("audit", PUBLICATION_KEYS, BY_DATASET_AND_YEAR).upsert(
            coverage
        )
    return stored.filter(in_scope & (F.col("period") <= current_month))


def audit_completeness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    years: Years | None = None,
    current_month: str = CURRENT_MONTH,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """Aggregate monthly coverage into yearly totals and a completeness percentage."""
    in_scope = _build_scope_filter(dataset, years, site)
    coverage = _compute_coverage(
        data_dir,
        _read_table_files(spark, data_dir, folder, site),
        in_scope,
        current_month,
    )
    with JobOutput(spark, out_dir) as out:
        yearly = out.keyed("completeness", ["site_id", "dataset", "year"]).upsert(
            audit.compute_yearly_completeness(coverage)
        )
        out.report("completeness", round_half_even(yearly, 1))
    with_period = yearly.withColumn("period", F.col("year").cast("string"))
    return with_period.filter(in_scope & (F.col("period") <= current_month)).drop(
        "period"
    )


def audit_missing_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    years: Years | None = None,
    current_month: str = CURRENT_MONTH,
    folder: str | None = None,
    site: int | None = None,
    catalogue: str | None = None,
    include_missing: bool = False,
) -> DataFrame:
    """List the catalogued tables missing from each incomplete month, and report unusable catalogues.

    Months with no landed files are missing every table, and are included only with ``include_missing``.
    """
    in_scope = _build_scope_filter(dataset, years, site)
    files = _read_table_files(spark, data_dir, folder, site)
    status_filter = F.col("status").isin(
        ["INCOMPLETE", "MISSING"] if include_missing else ["INCOMPLETE"]
    )
    with JobOutput(spark, out_dir) as out:
        coverage = out.stage(
            _compute_coverage(data_dir, files, in_scope, current_month)
        )
        catalogues_df = _load_catalogues(data_dir, catalogue, site, coverage)
        out.report(
            "catalogue_problems", catalogues.catalogue_problems(catalogues_df, coverage)
        )
        missing = audit.missing_tables(
            coverage.filter(status_filter),
            catalogues.get_expected_stems(catalogues_df),
            files,
        )
        stored = out.keyed("missing_tables", PUBLICATION_KEYS).upsert(
            audit.build_missing_file_list(missing, out.scratch), coverage
        )
        out.report(
            "missing_tables", stored.orderBy("period", "stem", "site_id", "dataset")
        )
    return stored.filter(in_scope & (F.col("period") <= current_month))


def audit_renamed_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    years: Years | None = None,
    current_month: str = CURRENT_MONTH,
    folder: str | None = None,
    site: int | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Find tables flagged as missing that landed under another number or title and need not be refetched."""
    in_scope = _build_scope_filter(dataset, years, site)
    files = _read_table_files(spark, data_dir, folder, site)
    with JobOutput(spark, out_dir) as out:
        coverage_future = out.meanwhile(
            out.stage, _compute_coverage(data_dir, files, in_scope, current_month)
        )
        families = out.stage(
            assign_table_families(landed.wide_tables(files), out.scratch)
        )
        coverage = coverage_future.result()
        expected = catalogues.get_expected_stems(
            _load_catalogues(data_dir, catalogue, site, coverage)
        )
        missing = audit.missing_tables(
            coverage.filter(F.col("status") == "INCOMPLETE"), expected, files
        )
        renamed = out.stage(audit.renamed_tables(missing, expected, files, families))
        stored = out.keyed("renamed_tables", PUBLICATION_KEYS).upsert(
            renamed, examined=coverage
        )
    return stored.filter(in_scope & (F.col("period") <= current_month))


def publication_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Report the lag from period end to first listing, and whether tables were added later, to help schedule runs."""
    return audit.get_first_listings(
        read_repartitioned(spark, data_dir, "index_pages").filter(
            _build_scope_filter(dataset, years)
        )
    )


def landed_items(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """List the landed tables for each period, regardless of folder layout."""
    return landed.build_inventory(read_landed_files(spark, data_dir, folder, site))


def catalogue_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """Write the names of each period's non-empty tables to ``s{site}/{dataset}/catalogues/{period}.json``."""
    files = _read_table_files(spark, data_dir, folder, site)
    file_name = F.concat("period", F.lit(".json"))
    file_entry = build_file_entry(
        site_folder_name(),
        F.col("dataset"),
        "catalogues",
        file_name,
        content=F.to_json("stems"),
    )
    with JobOutput(spark, out_dir) as out:
        catalogues_df = out.keyed("catalogues", PUBLICATION_KEYS).upsert(
            catalogues.build_period_catalogues(files), examined=files
        )
        out.save_files(catalogues_df.select(F.array(file_entry).alias("files")))
        return catalogues_df


def catalogue_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load the expected table names from the JSON catalogues, quarantining any that are not JSON arrays."""
    catalogues_df = read_catalogues(spark, data_dir, folder)
    with JobOutput(spark, out_dir) as out:
        out.quarantine("catalogues", catalogues.find_invalid_catalogues(catalogues_df))
        return catalogues.get_expected_stems(catalogues_df)


def header_drift(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Detect changes in a table's agent headers between consecutive landed periods, which can break a time series."""
    return landed.detect_header_changes(
        landed.wide_tables(read_landed_files(spark, data_dir, folder))
    )


def table_families(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Track each table across number and title changes, so that its history can be kept under one name."""
    tables = landed.wide_tables(read_landed_files(spark, data_dir, folder))
    with JobOutput(spark, out_dir) as out:
        return out.table("table_families").replace(
            with_family_sizes(assign_table_families(tables, out.scratch))
        )
