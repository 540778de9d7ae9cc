"""Select the preferred download for each day, month or year, and unpack archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake import vocabulary as v
from fundlake.functions import periods
from fundlake.functions.archives import (
    is_archive,
    is_extracted,
    classify_member,
    unpack_archives,
)
from fundlake.operators.attempts import HTTP_NOT_FOUND, is_successful
from fundlake.operators.versions import get_last_per_key
from fundlake.partitioning import repartition_across_cores

DOWNLOAD_ORDER = ["fetched_at", "download_id"]
SITE_PERIOD_KEYS = ["site_id", "period"]
FUND_YEAR_KEYS = ["site_id", "fund", "period"]

# The sites' folder names for January to December.
MONTH_FOLDERS = [
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
]


def is_zip_response() -> Column:
    """Return whether a download succeeded with a ZIP content type."""
    return is_successful() & F.col("content_type").rlike("(?i)zip").eqNullSafe(True)


def filter_unit_value_downloads(downloads: DataFrame) -> DataFrame:
    """Keep unit value downloads with a four-digit year and a known fund, filling null funds with the default."""
    yearly_downloads = downloads.filter(
        (F.col("dataset") == v.UNIT_VALUES) & F.col("period").rlike(r"\A[0-9]{4}\z")
    )
    return yearly_downloads.fillna(v.DEFAULT_FUND, ["fund"]).filter(
        F.col("fund").isin(*v.FUNDS)
    )


def unit_value_files(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download for each fund and year, ignoring later failures."""
    content = F.coalesce("content", F.lit(b"")).alias("content")
    successful = (
        filter_unit_value_downloads(downloads)
        .filter(is_successful())
        .select(*FUND_YEAR_KEYS, *DOWNLOAD_ORDER, content)
    )
    return get_last_per_key(successful, FUND_YEAR_KEYS, DOWNLOAD_ORDER).drop(
        "fetched_at"
    )


def summarise_unit_value_downloads(downloads: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``failures`` per fund and year, and join the latest successful download, if any."""
    attempts = (
        filter_unit_value_downloads(downloads)
        .select(*FUND_YEAR_KEYS, "download_id", "status")
        .distinct()
    )
    counts = attempts.groupBy(*FUND_YEAR_KEYS).agg(
        F.count("*").alias("attempts"), F.count_if(~is_successful()).alias("failures")
    )
    return counts.join(
        unit_value_files(downloads).hint("merge"), FUND_YEAR_KEYS, "left"
    )


def _filter_price_downloads(downloads: DataFrame) -> DataFrame:
    price_downloads = downloads.filter(F.col("dataset") == v.DAILY_PRICES).withColumn(
        "day", periods.compact_date(F.col("period"))
    )
    return price_downloads.filter(F.col("day").isNotNull())


def price_archive_name(period: Column) -> Column:
    """Build the price archive file name for a ``YYYYMMDD`` period."""
    return F.concat(F.lit("p"), period, F.lit(".zip"))


def generate_expected_price_days(downloads: DataFrame) -> DataFrame:
    """Generate every weekday and its archive's ``source`` path for each site and year with price downloads."""
    years = (
        _filter_price_downloads(downloads)
        .select("site_id", F.year("day").alias("year"))
        .distinct()
    )
    days = repartition_across_cores(years, "site_id").select(
        "site_id", F.explode(periods.weekdays_of_year(F.col("year"))).alias("day")
    )
    period = F.replace(F.col("day").cast("string"), F.lit("-"))
    month_folder = F.element_at(F.lit(MONTH_FOLDERS), F.month("day"))
    source = F.concat_ws(
        "/", F.substring(period, 1, 4), month_folder, price_archive_name(period)
    )
    return days.withColumns({"period": period, "source": source})


def select_preferred_price_downloads(downloads: DataFrame) -> DataFrame:
    """Select each weekday's latest successful download, falling back to its latest attempt with null ``content``."""
    weekday_downloads = _filter_price_downloads(downloads).filter(
        periods.is_weekday(F.col("day"))
    )
    content = F.when(is_successful(), F.coalesce("content", F.lit(b""))).alias(
        "content"
    )
    attempts = weekday_downloads.select(
        *SITE_PERIOD_KEYS, "day", "status", *DOWNLOAD_ORDER, content
    )
    return get_last_per_key(
        attempts, SITE_PERIOD_KEYS, [is_successful(), *DOWNLOAD_ORDER]
    ).drop("fetched_at")


def unpack_price_archives(days: DataFrame) -> DataFrame:
    """Unpack :func:`select_preferred_price_downloads` output, adding ``outcome`` and a row per extracted ``member``."""
    status = F.col("status")
    outcome = (
        F.when(F.col("readable"), "ok")
        .when(is_successful(), "corrupt")
        .when(status == HTTP_NOT_FOUND, "absent")
        .when(status.isNull(), "error")
        .otherwise("warning")
    )
    return _with_members(days).withColumn("outcome", outcome).drop("status", "readable")


def select_preferred_balance_downloads(downloads: DataFrame) -> DataFrame:
    """Return every attempted balance period with its latest successful ZIP download.

    ``download_id`` and ``content`` are null if there is no such download or the period is invalid.
    """
    is_valid = periods.is_period(F.col("period")) & is_zip_response()
    attempts = downloads.filter(F.col("dataset") == v.MONTHLY_BALANCES).select(
        *SITE_PERIOD_KEYS,
        "status",
        "fetched_at",
        F.when(is_valid, F.col("download_id")).alias("download_id"),
        F.when(is_valid, F.coalesce("content", F.lit(b""))).alias("content"),
    )
    order_by = [F.col("download_id").isNotNull(), is_successful(), *DOWNLOAD_ORDER]
    return get_last_per_key(attempts, SITE_PERIOD_KEYS, order_by).drop("fetched_at")


def unpack_balance_archives(months: DataFrame) -> DataFrame:
    """Unpack :func:`select_preferred_balance_downloads` output, adding ``outcome`` and a row per extracted ``member``."""
    outcome = (
        F.when(~periods.is_period(F.col("period")), "bad_period")
        .when(~is_successful(), "failed")
        .when(F.col("download_id").isNull(), "not_zip")
        .when(~F.col("readable"), "corrupt")
        .otherwise("ok")
    )
    return (
        _with_members(months).withColumn("outcome", outcome).drop("status", "readable")
    )


def _with_members(archives: DataFrame) -> DataFrame:
    return (
        unpack_archives(archives).filter(is_archive() | is_extracted()).drop("is_last")
    )


def filter_archive_downloads(downloads: DataFrame) -> DataFrame:
    """Keep the successful downloads of datasets published as archives."""
    return downloads.filter(
        is_successful() & F.col("dataset").isin(v.DAILY_PRICES, v.MONTHLY_BALANCES)
    )


def explode_archive_entries(archives: DataFrame) -> DataFrame:
    """Return one row per archive entry, or a single row of kind ``corrupt`` for an unreadable archive.

    Adds ``member_no``, ``member``, ``kind`` and ``is_last``. File entries also get ``bytes``, ``sha256``
    and their own ``content`` in place of the archive's.
    """
    entries = (
        unpack_archives(archives)
        .filter(~(is_archive() & F.col("readable")))
        .drop("readable")
    )
    kind = F.when(is_archive(), "corrupt").otherwise(classify_member(F.col("member")))
    content = F.when(kind == "file", F.col("content"))
    return entries.withColumns(
        {
            "kind": kind,
            "content": content,
            "bytes": F.length(content).cast("bigint"),
            "sha256": F.sha2(content, 256),
        }
    )
