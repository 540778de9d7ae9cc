"""Build, merge and export the long-format panel of period, agent, metric, instrument and value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import Years, build_period_filter
from fundlake.functions.text import metric_name
from fundlake.operators import landed, long_files, pages, panel
from fundlake.operators.cells import count_cells, value_cells
from fundlake.operators.reshape import to_long, to_wide, wide_column_name
from fundlake.partitioning import ROW_BYTES, repartition_by_size
from fundlake.sinks.csv_folders import read_csv, write_csv
from fundlake.sinks.keyed import KeyedTable
from fundlake.sinks.layouts import BY_DATASET_AND_YEAR, BY_PERIOD, BY_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.folders import (
    build_site_filter,
    read_landed_files,
    read_long_files,
)
from fundlake.sources.tables import read_table
from fundlake.vocabulary import FUNDS, METRICS

_WIDE_ROW_KEYS = [*panel.TABLE_PERIOD_KEYS, "instrument"]


def get_panel_table(out: JobOutput) -> KeyedTable:
    """Return the merge target for deliveries; each delivery rewrites only the published tables it changes."""
    return out.keyed("current_panel", panel.TABLE_PERIOD_KEYS, BY_PERIOD)


def build_long_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """Unpivot the landed CSVs with two header rows, from ``landed_files`` or under ``folder``, into one panel."""
    scope_filter = build_period_filter(period, years) & build_site_filter(site)
    with JobOutput(spark, out_dir) as out:
        files = out.stage(
            landed.validate_table_files(
                read_landed_files(spark, data_dir, folder, site)
            ).filter(scope_filter)
        )
        out.quarantine(
            "wide_files",
            files.select("path", *landed.LANDED_TABLE_KEYS, "reason").dropna(
                subset="reason"
            ),
        )
        panel_df = landed.long_panel(landed.wide_tables(files))
        return (
            out.keyed("long_panel", landed.LANDED_TABLE_KEYS, BY_DATASET_AND_YEAR)
            .upsert(panel_df, examined=files)
            .filter(scope_filter)
        )


def append_long_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Union the long-format CSV files of all layouts into one panel, using the latest version of each file."""
    with JobOutput(spark, out_dir) as out:
        files = out.stage(
            long_files.get_latest_files(read_long_files(spark, data_dir, folder))
        )
        out.quarantine("long_records", long_files.get_rejected_records(files))
        return out.table("appended_panel", BY_YEAR).replace(
            long_files.parse_panel_records(files)
        )


def page_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Build a long-format panel directly from raw pages, using the latest valid version of each table."""
    period_filter = build_period_filter(period, years)
    fetches = read_table(spark, data_dir, "table_pages").filter(period_filter)
    with JobOutput(spark, out_dir) as out:
        out.meanwhile(
            out.keyed(
                "raw_pages", pages.FETCH_COLUMNS, BY_DATASET_AND_YEAR
            ).add_missing,
            fetches,
        )
        tables = out.stage(
            pages.with_grid(pages.get_latest_pages(fetches)).drop("html")
        )
        pages_without_grid = tables.filter(F.isnull("grid")).select(
            "fetch_id", *pages.URL_KEYS, pages.missing_grid_reason("no_cells")
        )
        out.quarantine(
            "pages", pages.get_rejected_fetches(fetches).unionByName(pages_without_grid)
        )
        # Repartition first: one input split of grids explodes into millions of cells, and the writer
        # sorts each task's cells by output partition.
        repartitioned = repartition_by_size(
            tables, ["fetch_id"], count_cells(tables) * ROW_BYTES
        )
        cells = value_cells(repartitioned, skip_empty_rows=True).select(
            "fetch_id",
            "row_no",
            "col_no",
            *pages.URL_KEYS,
            F.col("first_header").alias("agent"),
            metric_name(F.col("second_header")).alias("metric"),
            F.col("label").alias("instrument"),
            "value",
        )
        stored = out.keyed("page_panel", pages.URL_KEYS, BY_DATASET_AND_YEAR).upsert(
            cells, examined=tables
        )
        return stored.filter(period_filter).drop("url")


def panel_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered rows into the stored panel and return it.

    A revised table fully replaces its earlier version and a late-arriving older version is ignored, so
    deliveries can be merged in any order and safely replayed after an interrupted run.
    """
    deliveries = read_table(spark, data_dir, "panel_rows")
    with JobOutput(spark, out_dir) as out:
        out.quarantine("panel_lines", panel.get_invalid_period_lines(deliveries))
        return (
            get_panel_table(out)
            .merge(panel.filter_valid_period_lines(deliveries), panel.merge_deliveries)
            .drop("landed_at")
        )


def _read_wide_tables(spark: SparkSession, folder: str) -> DataFrame:
    value_columns_ddl = ", ".join(
        f"{wide_column_name(fund, metric)} double"
        for fund in FUNDS
        for metric in METRICS
    )
    wide_df = read_csv(
        spark,
        folder,
        f"site_id bigint, stem string, period string, instrument string, {value_columns_ddl}",
    )
    # Spark's CSV reader parses empty strings as null. These labels are never null, so restore the empty strings.
    return wide_df.fillna("", ["stem", "instrument"])


def export_wide_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the current panel to one column per fund and metric, write it as CSV and return the data read back."""
    wide_df = panel.analyse_current(
        read_table(spark, data_dir, "panel_rows"),
        lambda df, _: to_wide(df, _WIDE_ROW_KEYS),
        wanted=F.col("instrument").isNotNull() & F.col("agent").isin(*FUNDS),
    )
    with JobOutput(spark, out_dir) as out:
        folder = f"{out.root}/reports/wide_tables"
        write_csv(wide_df, folder, BY_YEAR, keep_other_folders=False)
    return _read_wide_tables(spark, folder)


def import_wide_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot a folder of exported wide tables, which users may have corrected, back to long format."""
    long_df = to_long(_read_wide_tables(spark, folder), _WIDE_ROW_KEYS, drop_nulls=True)
    return long_df.withColumns({"agent": F.upper("agent"), "metric": F.upper("metric")})
