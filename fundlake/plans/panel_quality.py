"""Data quality checks for the delivered panel: revisions, completeness and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import panel, panel_checks
from fundlake.sources.tables import read_table


def panel_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values changed, added or removed by the latest revision of each table."""
    return panel.detect_revisions(read_table(spark, data_dir, "panel_rows"))


def panel_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each table's history, as ranges to backfill."""
    return panel.find_period_gaps(read_table(spark, data_dir, "panel_rows"))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months to refetch from each site, with the number of tables missing each month."""
    return panel.get_months_to_refetch(panel_period_gaps(spark, data_dir))


def panel_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published totals that do not match the sum across agents or across instruments."""
    return panel_checks.total_breaks(read_table(spark, data_dir, "panel_rows"))


def panel_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published percentages that do not match the published amounts, which can indicate a parsing error."""
    return panel_checks.share_breaks(read_table(spark, data_dir, "panel_rows"))


def instrument_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of instrument labels to their most common spelling.

    The analyses match labels exactly, so each variant appears there as a holding that was sold and repurchased.
    """
    return panel_checks.find_spelling_variants(
        read_table(spark, data_dir, "panel_rows")
    )


def panel_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each value by its deviation from its own history and its peers, to prioritise likely errors for review."""
    return panel_checks.compute_anomaly_scores(
        read_table(spark, data_dir, "panel_rows")
    )


def approx_panel_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct instruments and series delivered per period, per year and overall."""
    return panel.estimate_cardinality(read_table(spark, data_dir, "panel_rows"))
