"""Reconcile published tables against landed and expected tables.

``files`` always refers to the output of :func:`fundlake.operators.landed.table_files`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.anchors import page_hrefs
from fundlake.functions.periods import (
    validate_period,
    is_period,
    period_end_date,
    periods_of_year,
    extract_year,
)
from fundlake.operators.attempts import is_successful
from fundlake.operators.groups import salted_join, with_row_number
from fundlake.operators.landed import LANDED_TABLE_KEYS
from fundlake.operators.links import (
    PUBLICATION_KEYS,
    VISIT_ORDER,
    get_latest_visits,
    points_to_table,
)
from fundlake.operators.versions import deduplicate_by_key
from fundlake.partitioning import prepare_for_skew_join
from fundlake.storage import Scratch
from fundlake.vocabulary import PAGE_DATASETS


def _filter_auditable(df: DataFrame) -> DataFrame:
    return df.filter(F.col("dataset").isin(*PAGE_DATASETS) & is_period(F.col("period")))


def _count_links_per_visit(index_pages: DataFrame) -> DataFrame:
    """Count the table ``links`` in each visit; the count is null if the page fetch failed."""
    pages = _filter_auditable(index_pages).withColumn(
        "hrefs", page_hrefs(F.when(is_successful(), F.col("html")))
    )
    return pages.select(
        *PUBLICATION_KEYS,
        *VISIT_ORDER,
        F.array_size(F.filter("hrefs", points_to_table)).alias("links"),
    )


def status() -> Column:
    """Derive a period's audit status from its ``published`` and ``landed`` counts."""
    published = F.col("published")
    landed = F.col("landed")
    return (
        F.when(published == 0, "EMPTY")
        .when(published == landed, "OK")
        .when(landed == 0, "MISSING")
        .otherwise("INCOMPLETE")
    )


def count_tables_per_period(index_pages: DataFrame, files: DataFrame) -> DataFrame:
    """Count each period's distinct landed tables and the table links on its latest index page.

    Both inputs may be batch or streaming. They are unioned and aggregated rather than joined, so either
    may arrive first. ``index_read`` is false if there is no visit or the latest one failed.
    """
    visits = _count_links_per_visit(index_pages).select(
        *PUBLICATION_KEYS, F.struct(*VISIT_ORDER, "links").alias("visit")
    )
    landed_tables = deduplicate_by_key(
        _filter_auditable(files).select(*LANDED_TABLE_KEYS), LANDED_TABLE_KEYS
    )
    by_period = visits.unionByName(landed_tables, allowMissingColumns=True).groupBy(
        *PUBLICATION_KEYS
    )
    return by_period.agg(
        F.max("visit")["links"].alias("links"), F.count("stem").alias("landed")
    ).select(
        *PUBLICATION_KEYS,
        F.col("links").isNotNull().alias("index_read"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("published"),
        "landed",
    )


def compute_monthly_coverage(
    index_pages: DataFrame, files: DataFrame, current_month: str
) -> DataFrame:
    """Audit every month through ``current_month`` in each year that has a visit or a landed table."""
    counts = count_tables_per_period(
        get_latest_visits(_filter_auditable(index_pages)), files
    )
    period_entries = F.collect_list(
        F.struct("period", F.struct("index_read", "published", "landed"))
    )
    years = counts.groupBy(
        "site_id", "dataset", extract_year(F.col("period")).alias("year")
    )
    years = years.agg(F.map_from_entries(period_entries).alias("seen"))
    months = years.withColumn("period", F.explode(periods_of_year(F.col("year"))))
    period_stats = F.col("seen")[F.col("period")]
    months = months.filter(F.col("period") <= validate_period(current_month)).select(
        *PUBLICATION_KEYS,
        F.coalesce(period_stats["index_read"], F.lit(False)).alias("index_read"),
        F.coalesce(period_stats["published"], F.lit(0)).alias("published"),
        F.coalesce(period_stats["landed"], F.lit(0)).alias("landed"),
    )
    missing_count = F.when(F.col("published") > 0, F.col("published") - F.col("landed"))
    return months.withColumns({"status": status(), "missing": missing_count})


def compute_yearly_completeness(coverage: DataFrame) -> DataFrame:
    """Roll up monthly coverage by year, with landed tables as a percentage of published tables."""
    published = F.sum("published")
    landed = F.sum("landed")
    return coverage.groupBy(
        "site_id", "dataset", extract_year(F.col("period")).alias("year")
    ).agg(
        F.count("*").alias("months"),
        F.count_if(F.col("landed") > 0).alias("months_loaded"),
        F.count_if(F.col("status").isin("MISSING", "INCOMPLETE")).alias("months_short"),
        published.alias("published"),
        landed.alias("landed"),
        F.when(published > 0, 100 * landed / published)
        .otherwise(0.0)
        .alias("completeness_pct"),
    )


def missing_tables(
    months: DataFrame, expected: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the ``expected`` stems that have not landed for each of the audited ``months``."""
    required = salted_join(
        expected, months.select(*PUBLICATION_KEYS), ["site_id", "dataset"]
    ).select(*LANDED_TABLE_KEYS)
    return required.join(
        files.select(*LANDED_TABLE_KEYS).distinct(), LANDED_TABLE_KEYS, "left_anti"
    )


def build_missing_file_list(missing: DataFrame, staging: Scratch) -> DataFrame:
    """Add ``file_name`` and a per-month row number, ordered by stem, to the output of :func:`missing_tables`."""
    return with_row_number(
        missing.withColumn("file_name", F.concat("stem", F.lit(".csv"))),
        PUBLICATION_KEYS,
        "stem",
        staging,
    )


def renamed_tables(
    missing: DataFrame, expected: DataFrame, files: DataFrame, families: DataFrame
) -> DataFrame:
    """Match the output of :func:`missing_tables` to unexpected tables of the same family and month.

    ``landed_as`` is the lexicographically smallest matching stem.
    """
    stem_keys = ["site_id", "dataset", "stem"]
    family_keys = [*PUBLICATION_KEYS, "family"]
    unexpected = (
        files.select(*LANDED_TABLE_KEYS)
        .distinct()
        .join(expected, stem_keys, "left_anti")
    )
    replacements = (
        unexpected.join(families, stem_keys)
        .groupBy(*family_keys)
        .agg(F.min("stem").alias("landed_as"))
    )
    return (
        missing.join(families, stem_keys)
        .join(prepare_for_skew_join(replacements), family_keys)
        .select(*LANDED_TABLE_KEYS, "family", "landed_as")
    )


def get_first_listings(index_pages: DataFrame) -> DataFrame:
    """Return when each visited period was first seen listing tables, with its first and last nonzero link counts.

    ``delay_days`` is measured from the period's last day. All metrics except ``visits`` are null if no
    visit found a table link.
    """
    listing = F.when(F.col("links") > 0, F.struct(*VISIT_ORDER, "links"))
    first_listing = F.min(listing)
    last_listing = F.max(listing)
    return (
        _count_links_per_visit(index_pages)
        .groupBy(*PUBLICATION_KEYS)
        .agg(
            F.count("*").alias("visits"),
            first_listing["fetched_at"].alias("first_listed_at"),
            F.datediff(
                first_listing["fetched_at"], period_end_date(F.col("period"))
            ).alias("delay_days"),
            first_listing["links"].alias("first_links"),
            last_listing["links"].alias("last_links"),
        )
    )
