"""Validate each delivered load independently and select the load to publish for each table and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.groups import Groups
from fundlake.operators.panel import LOAD_KEYS, LOAD_ORDER, TABLE_PERIOD_KEYS
from fundlake.operators.panel_checks import check_shares, check_totals
from fundlake.vocabulary import AMOUNT


def load_breaks(lines: DataFrame) -> DataFrame:
    """Return the reconciliation breaks within each load of deduplicated ``lines``; ``check`` is total or share."""
    load_groups = Groups(lines, LOAD_KEYS)
    amounts = lines.filter(F.col("metric") == AMOUNT)
    total_breaks = load_groups.apply(
        lambda df, _: check_totals(df, LOAD_KEYS), amounts
    ).withColumn("check", F.lit("total"))
    share_breaks = load_groups.apply(
        lambda df, attach: check_shares(df, attach, LOAD_KEYS), lines
    )
    return total_breaks.unionByName(
        share_breaks.withColumn("check", F.lit("share")), allowMissingColumns=True
    )


def validate_loads(lines: DataFrame, breaks: DataFrame) -> DataFrame:
    """Count lines and breaks per load. A load is valid (``sound``) if it has a non-null value and no breaks."""
    check = F.col("check")
    lines_and_breaks = lines.select(*LOAD_KEYS, "value").unionByName(
        breaks.select(*LOAD_KEYS, check), allowMissingColumns=True
    )
    return lines_and_breaks.groupBy(*LOAD_KEYS).agg(
        F.count_if(check.isNull()).alias("lines"),
        F.count_if(check == "total").alias("total_breaks"),
        F.count_if(check == "share").alias("share_breaks"),
        ((F.count("value") > 0) & (F.count(check) == 0)).alias("sound"),
    )


def held_loads(validation_results: DataFrame) -> DataFrame:
    """Return the loads that failed validation, with the ``reason``."""
    reason = F.when(
        F.col("total_breaks") + F.col("share_breaks") > 0, "breaks"
    ).otherwise("no_figures")
    return (
        validation_results.filter(~F.col("sound"))
        .drop("sound")
        .withColumn("reason", reason)
    )


def select_release_loads(validation_results: DataFrame) -> DataFrame:
    """Select the latest valid load for each table and period.

    Break counts refer to the latest load, valid or not, and ``state`` shows whether that load was selected.
    """
    is_valid = F.col("sound")
    version = F.struct(*LOAD_ORDER)

    def get_latest_value(column_name: str) -> Column:
        return F.max_by(column_name, version)

    def get_released_value(column_name: str) -> Column:
        return F.max_by(column_name, F.when(is_valid, version))

    return validation_results.groupBy(*TABLE_PERIOD_KEYS).agg(
        F.count("*").alias("loads"),
        F.count_if(~is_valid).alias("held"),
        get_latest_value("total_breaks").alias("total_breaks"),
        get_latest_value("share_breaks").alias("share_breaks"),
        get_released_value("load_id").alias("released_load_id"),
        F.coalesce(get_released_value("lines"), F.lit(0)).alias("lines"),
        F.when(get_latest_value("sound"), "current")
        .when(F.bool_or(is_valid), "fallback")
        .otherwise("withheld")
        .alias("state"),
        get_released_value("landed_at").alias("landed_at"),
    )


def get_released_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the lines of the loads selected by :func:`select_release_loads`."""
    released_keys = (
        decisions.withColumnRenamed("released_load_id", "load_id")
        .select(*LOAD_KEYS)
        .hint("shuffle_hash")
    )
    return (
        Groups(lines, LOAD_KEYS)
        .apply(lambda df, _: df.join(released_keys, LOAD_KEYS), lines)
        .select(*lines.columns)
    )
