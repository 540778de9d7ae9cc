"""End-to-end monthly close for one data folder: land, catalogue, audit and reshape."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import Years, validate_period, build_period_filter
from fundlake.operators import audit, catalogues, landed
from fundlake.operators.landed import HEADER_RECORDS, LANDED_TABLE_KEYS
from fundlake.operators.links import PUBLICATION_KEYS, is_table_url, in_index_id_range
from fundlake.operators.panel import line_count_aggs
from fundlake.partitioning import repartition_across_cores
from fundlake.plans.audit import CURRENT_MONTH
from fundlake.plans.page_landing import save_tables, read_linked_tables
from fundlake.sinks.files import build_file_entry, site_folder_name
from fundlake.sinks.layouts import BY_DATASET_AND_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.folders import (
    to_catalogues,
    list_tree,
    build_site_filter,
    read_shared_catalogue,
    with_content,
)
from fundlake.sources.tables import read_repartitioned, read_table
from fundlake.vocabulary import PAGE_DATASETS


def _land_published_tables(
    out: JobOutput, data_dir: str, in_scope: Column, site: int | None
) -> DataFrame:
    """Land the published tables and return the folder's table files, with ``header_rows`` where known.

    Files no longer published for a processed period stay on disk, but are excluded from this and later runs.
    """
    index_pages = read_table(out.spark, data_dir, "index_pages").filter(in_scope)
    repartitioned_pages = read_repartitioned(out.spark, data_dir, "index_pages").filter(
        in_scope
    )
    tables = read_linked_tables(
        data_dir,
        repartitioned_pages,
        is_table_url(PAGE_DATASETS) & in_index_id_range(index_pages),
    )
    links = save_tables(
        out, out.stage(tables.drop("grid")), index_pages, site_folders=site is None
    ).filter(in_scope)
    out.report(
        "failed_links",
        links.filter("outcome != 'ok'").select(
            *PUBLICATION_KEYS, "index_id", "url", "outcome"
        ),
    )

    listing = landed.table_files(list_tree(out.spark, out.files_dir, site)).filter(
        build_site_filter(site)
    )
    files = out.stage(
        listing.join(
            links.filter("kept").select(*LANDED_TABLE_KEYS, "header_rows"),
            LANDED_TABLE_KEYS,
            "left",
        )
    )
    unlinked = files.filter(F.col("header_rows").isNull()).select(
        *LANDED_TABLE_KEYS, "path"
    )
    superseded = unlinked.join(
        index_pages.select(*PUBLICATION_KEYS).distinct(), PUBLICATION_KEYS, "left_semi"
    )
    superseded = out.keyed("superseded_files", PUBLICATION_KEYS).upsert(
        superseded, examined=index_pages
    )
    one_header_files = files.filter(F.col("header_rows") < HEADER_RECORDS).select(
        *LANDED_TABLE_KEYS, "path", F.lit("one_header_row")
    )
    out.report(
        "files_left_out",
        superseded.filter(in_scope)
        .withColumn("reason", F.lit("superseded"))
        .union(one_header_files),
    )
    return out.stage(files.join(superseded, "path", "left_anti"))


def _write_catalogues(out: JobOutput, files: DataFrame, site: int | None) -> DataFrame:
    """Write the file stems of each dataset's earliest period to its ``catalogue.json``, and read the catalogues back."""
    root = site_folder_name() if site is None else F.lit(None)
    file_entry = build_file_entry(
        root, F.col("dataset"), "catalogue.json", content=F.to_json("stems")
    )
    catalogues_df = catalogues.get_earliest_catalogues(files)
    path = F.concat(F.lit("/"), file_entry["path"]).alias("path")
    written = out.save_files(
        catalogues_df.select(
            "site_id", "dataset", path, F.array(file_entry).alias("files")
        )
    )
    return to_catalogues(with_content(written, out.files_dir))


def _upsert_panel(out: JobOutput, files: DataFrame, examined: DataFrame) -> DataFrame:
    two_header_files = files.filter(
        F.coalesce("header_rows", F.lit(HEADER_RECORDS)) == HEADER_RECORDS
    )
    tables = out.stage(
        landed.wide_tables(
            with_content(
                repartition_across_cores(two_header_files, "path"), out.files_dir
            )
        )
    )
    return out.keyed("closed_panel", LANDED_TABLE_KEYS, BY_DATASET_AND_YEAR).upsert(
        landed.long_panel(tables), examined
    )


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
    current_month: str = CURRENT_MONTH,
    folder: str | None = None,
    site: int | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Land the published tables, audit the folder against its catalogues and build the long-format panel from it.

    ``folder`` defaults to ``files`` in the output directory. With ``site``, it holds only that site's data and its
    paths omit the site. A dataset's catalogue lists the tables of its earliest period, unless ``catalogue`` points
    to a JSON file to use instead. Returns each audited month with its missing tables and a checksum of its panel.
    """
    in_scope = (
        build_period_filter(period, years)
        & build_site_filter(site)
        & F.col("dataset").isin(*PAGE_DATASETS)
    )
    is_due = F.col("period") <= validate_period(current_month)
    index_pages = read_table(spark, data_dir, "index_pages").filter(in_scope)
    with JobOutput(spark, out_dir, folder) as out:
        all_files = _land_published_tables(out, data_dir, in_scope, site)
        files = all_files.filter(in_scope)
        coverage = out.stage(
            audit.compute_monthly_coverage(index_pages, files, current_month).filter(
                in_scope
            )
        )
        processed_keys = reduce(
            DataFrame.union,
            [df.select(*PUBLICATION_KEYS) for df in (index_pages, files, coverage)],
        )
        panel_future = out.meanwhile(_upsert_panel, out, files, processed_keys)

        catalogues_df = (
            _write_catalogues(out, all_files, site)
            if catalogue is None
            else read_shared_catalogue(coverage, catalogue)
        )
        out.report(
            "catalogue_problems", catalogues.catalogue_problems(catalogues_df, coverage)
        )
        missing = audit.missing_tables(
            coverage.filter("status = 'INCOMPLETE'"),
            catalogues.get_expected_stems(catalogues_df),
            files,
        )
        missing_stems = missing.groupBy(*PUBLICATION_KEYS).agg(
            F.sort_array(F.collect_list("stem")).alias("missing_stems")
        )
        closed_months = (
            coverage.select(*PUBLICATION_KEYS, "published", "landed", "status")
            .join(missing_stems, PUBLICATION_KEYS, "left")
            .join(
                panel_future.result()
                .filter(in_scope)
                .groupBy(*PUBLICATION_KEYS)
                .agg(*line_count_aggs()),
                PUBLICATION_KEYS,
                "left",
            )
            .withColumn("missing_stems", F.coalesce("missing_stems", F.array()))
            .fillna(0, ["lines", "numbers", "total"])
        )
        return (
            out.keyed("closed_months", PUBLICATION_KEYS)
            .upsert(closed_months)
            .filter(in_scope & is_due)
        )
