"""Ingest the datasets that are published as files: unit values, daily prices and monthly balances.

Each ``save_`` function writes the files, upserts the outcomes (including failures) into a table and
returns that table. Its ``row_filter`` receives rows with a site and a period and selects the ones to
process. It is applied after deduplicating to one row per key, so a hot site cannot skew a join
inside the filter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions.archives import is_archive
from fundlake.functions.periods import Years, build_period_filter, extract_year
from fundlake.operators import downloads as ops
from fundlake.operators.downloads import FUND_YEAR_KEYS, SITE_PERIOD_KEYS
from fundlake.sinks.files import build_file_entry, site_folder_name
from fundlake.sinks.layouts import BY_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _save_archives(
    out: JobOutput,
    archives: DataFrame,
    backup_path: list,
    member_folder: list,
    members_agg: Column,
) -> DataFrame:
    """Write each archive to ``backup_path`` and its members to ``member_folder``; return one row per archive.

    ``members_agg`` is the aggregate expression for the ``members`` column of the result.
    """
    content = F.col("content")
    member_entry = build_file_entry(*member_folder, F.col("member"), content=content)
    file_entry = F.when(
        is_archive(), build_file_entry(*backup_path, content=content)
    ).otherwise(member_entry)
    size = F.when(is_archive(), 0).otherwise(F.length(content))
    saved = out.save_files(
        archives.withColumns({"bytes": size, "files": F.array(file_entry)}).drop(
            "content"
        )
    )
    return saved.groupBy(*SITE_PERIOD_KEYS, "outcome", "download_id").agg(
        members_agg.alias("members"),
        F.sum("bytes").alias("bytes"),
        F.sort_array(F.collect_list(F.get("unwritable", 0))).alias("unwritable"),
    )


def save_unit_values(
    out: JobOutput, downloads: DataFrame, row_filter: RowFilter = _identity
) -> DataFrame:
    """Write ``s{site}/valores_cuota/{year}/valores_cuota_{fund}_{year}.csv`` byte for byte."""
    content = F.col("content")
    path = F.when(
        content.isNotNull(),
        F.format_string(f"%1$s/{v.UNIT_VALUES}_%2$s_%1$s.csv", "period", "fund"),
    )
    yearly_files = row_filter(
        ops.summarise_unit_value_downloads(downloads)
    ).withColumns(
        {
            "path": path,
            "bytes": F.length(content).cast("bigint"),
            "sha256": F.sha2(content, 256),
            "files": F.array(
                build_file_entry(
                    site_folder_name(), v.UNIT_VALUES, path, content=content
                )
            ),
        }
    )
    return out.keyed("unit_value_files", FUND_YEAR_KEYS, BY_YEAR).upsert(
        out.save_files(yearly_files.drop("content"))
    )


def save_price_archives(
    out: JobOutput, downloads: DataFrame, row_filter: RowFilter = _identity
) -> DataFrame:
    """Write ``s{site}/precios_if/{year}/{month}/zip/p{day}.zip`` and extract it to ``../txt/{day}/``."""
    period = F.col("period")
    folder = [
        site_folder_name(),
        v.DAILY_PRICES,
        F.substring(period, 1, 4),
        F.substring(period, 5, 2),
    ]
    archives = ops.unpack_price_archives(
        row_filter(ops.select_preferred_price_downloads(downloads))
    )
    backup_path = [*folder, "zip", ops.price_archive_name(period)]
    saved = _save_archives(
        out, archives, backup_path, [*folder, "txt", period], F.count("member")
    )
    days = row_filter(ops.generate_expected_price_days(downloads)).join(
        saved, SITE_PERIOD_KEYS, "left"
    )
    days = days.fillna({"outcome": "not_tried", "members": 0, "bytes": 0})
    return out.keyed("price_days", SITE_PERIOD_KEYS, BY_YEAR).upsert(days)


def save_balance_archives(
    out: JobOutput, downloads: DataFrame, row_filter: RowFilter = _identity
) -> DataFrame:
    """Write ``s{site}/balance_d1/{year}/zip/balance_d1_{period}.zip`` and extract it to ``../csv/{period}/``."""
    period = F.col("period")
    folder = [site_folder_name(), v.MONTHLY_BALANCES, F.substring(period, 1, 4)]
    backup_path = [
        *folder,
        "zip",
        F.format_string(f"{v.MONTHLY_BALANCES}_%s.zip", period),
    ]
    archives = ops.unpack_balance_archives(
        row_filter(ops.select_preferred_balance_downloads(downloads))
    )
    months = _save_archives(
        out,
        archives,
        backup_path,
        [*folder, "csv", period],
        F.sort_array(F.collect_list("member")),
    )
    return out.keyed("balance_months", SITE_PERIOD_KEYS, BY_YEAR).upsert(months)


def ingest_unit_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
    fund: str | None = None,
) -> DataFrame:
    """Ingest the yearly unit value files for one fund or all funds; ``path`` is null for years that failed."""
    if fund not in (None, *v.FUNDS):
        raise ValueError(f"fund must be one of {', '.join(v.FUNDS)}: {fund!r}")
    scope_filter = build_period_filter(years=years) & F.col("fund").isin(
        [fund] if fund else list(v.FUNDS)
    )
    downloads = ops.filter_unit_value_downloads(
        read_table(spark, data_dir, "downloads")
    ).filter(scope_filter)
    with JobOutput(spark, out_dir) as out:
        files = save_unit_values(out, downloads).filter(scope_filter)
    year = extract_year(F.col("period")).alias("year")
    return files.select(
        "site_id",
        "fund",
        year,
        "attempts",
        "failures",
        "download_id",
        "path",
        "bytes",
        "sha256",
    )


def ingest_daily_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Years | None = None,
) -> DataFrame:
    """Ingest the daily price archives and report an outcome for every weekday of each year with download attempts."""
    period_filter = build_period_filter(years=years)
    outcome = F.col("outcome")
    with JobOutput(spark, out_dir) as out:
        days = save_price_archives(
            out, read_table(spark, data_dir, "downloads").filter(period_filter)
        )
        yearly_counts = days.groupBy("site_id", F.year("day").alias("year")).agg(
            F.count_if(outcome == "ok").alias("successes"),
            F.count_if(~outcome.isin("ok", "not_tried")).alias("failures"),
            F.count_if(outcome == "not_tried").alias("not_tried"),
        )
        out.report("price_years", yearly_counts)
    return days.filter(period_filter).select(
        "site_id", "day", "source", "outcome", "download_id", "members", "bytes"
    )


def ingest_monthly_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Ingest the monthly balance archives and return each month's outcome and extracted files."""
    period_filter = build_period_filter(period, years)
    with JobOutput(spark, out_dir) as out:
        months = save_balance_archives(
            out, read_table(spark, data_dir, "downloads").filter(period_filter)
        )
    return months.filter(period_filter).select(
        *SITE_PERIOD_KEYS, "outcome", "download_id", "members", "bytes"
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of every downloaded archive with size and checksum, flagging unsafe and corrupt ones."""
    archives = ops.filter_archive_downloads(read_table(spark, data_dir, "downloads"))
    entries = ops.explode_archive_entries(archives.select("download_id", "content"))
    return entries.select(
        "download_id", "member_no", "member", "kind", "bytes", "sha256"
    ).distinct()
