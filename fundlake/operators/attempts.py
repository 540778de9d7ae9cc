"""Classify and count attempts to fetch pages and files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.versions import deduplicate_by_key

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def is_successful() -> Column:
    """Return whether ``status`` is 200; false rather than null if there was no response."""
    return F.col("status").eqNullSafe(HTTP_OK)


def count_outcomes() -> list[Column]:
    """Return aggregates that split ``attempts`` into ``ok``, ``absent`` (404), ``warnings`` and ``errors`` (no response)."""
    status = F.col("status")
    return [
        F.count("*").alias("attempts"),
        F.count_if(status == HTTP_OK).alias("ok"),
        F.count_if(status == HTTP_NOT_FOUND).alias("absent"),
        F.count_if(~status.isin(HTTP_OK, HTTP_NOT_FOUND)).alias("warnings"),
        F.count_if(status.isNull()).alias("errors"),
    ]


def compute_yearly_coverage(fetches: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count attempts by outcome, and items requested and retrieved, per site, dataset and year.

    An item is a link from one index page visit, or the file for one period and fund.
    """
    group_keys = ["site_id", "dataset", "year"]
    common_columns = [
        "site_id",
        "dataset",
        F.substring("period", 1, 4).alias("year"),
        "status",
    ]
    attempts = fetches.select(
        *common_columns, "fetch_id", "index_id", "url"
    ).unionByName(
        downloads.select(*common_columns, "download_id", "period", "fund"),
        allowMissingColumns=True,
    )
    item_counts = (
        attempts.distinct()
        .groupBy(*group_keys, "index_id", "url", "period", "fund")
        .agg(*count_outcomes())
    )
    yearly_counts = item_counts.groupBy(*group_keys).agg(
        *[
            F.sum(name).alias(name)
            for name in ("attempts", "ok", "absent", "warnings", "errors")
        ],
        F.count("*").alias("wanted"),
        F.count_if(F.col("ok") > 0).alias("obtained"),
    )
    return yearly_counts.withColumn(
        "coverage_pct", 100 * F.col("obtained") / F.col("wanted")
    )


def compute_hourly_fetch_metrics(fetches: DataFrame) -> DataFrame:
    """Aggregate outcomes, retries and bytes per site, dataset and clock hour, for batch or streaming input."""
    ts = F.col("fetched_at")
    # Build the hour from the timestamp's fields, because date_trunc would convert through the session time zone.
    hour = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    projected = fetches.select(
        "fetch_id",
        "site_id",
        "dataset",
        hour.alias("hour_start"),
        "status",
        "attempt",
        F.coalesce(F.length("content"), F.lit(0)).alias("bytes"),
    )
    return (
        deduplicate_by_key(projected, ["fetch_id"])
        .groupBy("site_id", "dataset", "hour_start")
        .agg(
            *count_outcomes(),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.sum("bytes").alias("bytes"),
        )
    )
