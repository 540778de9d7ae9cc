"""Current snapshot, revisions and period gaps of the long-format panel.

A load is one delivery of one table for one period, and the latest load supersedes all earlier ones.
``deliveries`` may contain lines from any loads; the stored current panel is also a valid input.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import finite_or_null
from fundlake.functions.periods import (
    is_period,
    period_at,
    period_to_month_index,
    periods_between,
)
from fundlake.operators.groups import Analysis, GroupAggregator, Groups

TABLE_KEYS = ["site_id", "stem"]
TABLE_PERIOD_KEYS = [*TABLE_KEYS, "period"]
SERIES_KEYS = [*TABLE_KEYS, "agent", "metric", "instrument"]
LOAD_ORDER = ["landed_at", "load_id"]
LOAD_KEYS = [*TABLE_PERIOD_KEYS, *LOAD_ORDER]
LINE_KEYS = ["load_id", "line_no"]

# Within a table and period, rows that match on these columns are duplicates.
_DEDUP_KEYS = [*LOAD_ORDER, "line_no"]

# HyperLogLog sketches with 2^14 buckets take 8 kB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_valid_period_lines(deliveries: DataFrame) -> DataFrame:
    """Return the lines that have a valid period."""
    return deliveries.filter(is_period(F.col("period")))


def get_invalid_period_lines(deliveries: DataFrame) -> DataFrame:
    """Return the distinct lines that have an invalid period."""
    return (
        deliveries.filter(~is_period(F.col("period")))
        .distinct()
        .withColumn("reason", F.lit("bad_period"))
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates([*TABLE_PERIOD_KEYS, *_DEDUP_KEYS])


def get_distinct_lines(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated lines of all loads with a valid period, with non-finite values set to null.

    The lines of a load are co-located so that their repeated labels compress well in the shuffle and in files.
    """
    lines = Groups(deliveries, LOAD_KEYS).apply(
        lambda df, _: _deduplicate_lines(df), filter_valid_period_lines(deliveries)
    )
    return lines.withColumn("value", finite_or_null(F.col("value")))


def _load_version_key() -> Column:
    return F.struct(*LOAD_ORDER)


def _flag_current_by_sorting(lines: DataFrame) -> DataFrame:
    """Deduplicate and add ``is_current`` in one pass; the sort puts the latest load first and makes duplicates adjacent."""
    latest_first_window = Window.partitionBy(*TABLE_PERIOD_KEYS).orderBy(
        *map(F.desc, LOAD_ORDER), "line_no"
    )
    cumulative_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matches_latest_load = [
        F.col(name) == F.first(name).over(cumulative_window) for name in LOAD_ORDER
    ]
    matches_previous_row = [
        F.col(name).eqNullSafe(F.lag(name).over(latest_first_window))
        for name in _DEDUP_KEYS
    ]
    flagged = lines.withColumns(
        {
            "is_current": reduce(and_, matches_latest_load),
            "is_copy": reduce(and_, matches_previous_row),
        }
    )
    return flagged.filter(~F.col("is_copy")).drop("is_copy")


def _flag_current_by_aggregating(
    lines: DataFrame, attach: GroupAggregator
) -> DataFrame:
    """Deduplicate and add ``is_current`` for a table too large to sort in one task.

    Duplicates are dropped before they are shuffled.
    """
    with_latest_version = attach(
        _deduplicate_lines(lines), TABLE_PERIOD_KEYS, newest=F.max(_load_version_key())
    )
    return with_latest_version.withColumn(
        "is_current", _load_version_key() == F.col("newest")
    ).drop("newest")


def _analyse(groups: Groups, lines: DataFrame, analysis: Analysis) -> DataFrame:
    """Run an analysis on the deduplicated lines, with ``is_current`` added and non-finite values set to null."""
    return groups.apply(
        lambda df, attach: analysis(_flag_current_by_sorting(df), attach),
        lines.withColumn("value", finite_or_null(F.col("value"))),
        if_crowded=lambda df, attach: analysis(
            _flag_current_by_aggregating(df, attach), attach
        ),
    )


def analyse_current(
    deliveries: DataFrame,
    analysis: Analysis,
    wanted: Column | None = None,
    within: list[str] = TABLE_PERIOD_KEYS,
) -> DataFrame:
    """Run an analysis on the current lines, optionally filtered by ``wanted``, with non-finite values set to null.

    ``within`` gives the partition keys: table and period, or just the table if the analysis compares periods.
    Selecting the latest load, deduplicating and all analysis steps then share one shuffle. The filter is
    applied before that shuffle, and a placeholder row is added per load so that a load with no matching
    lines still supersedes its predecessor.
    """
    if wanted is None:
        rows = filter_valid_period_lines(deliveries)
    else:
        load_placeholders = deliveries.select(
            *TABLE_PERIOD_KEYS, *LOAD_ORDER
        ).distinct()
        rows = filter_valid_period_lines(deliveries.filter(wanted)).unionByName(
            load_placeholders, allowMissingColumns=True
        )

    def apply_to_current_lines(lines: DataFrame, attach: GroupAggregator) -> DataFrame:
        return analysis(
            lines.filter(F.col("is_current") & F.col("line_no").isNotNull()).drop(
                "is_current"
            ),
            attach,
        )

    return _analyse(Groups(deliveries, within), rows, apply_to_current_lines)


def get_current_lines(deliveries: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Return the deduplicated lines of the latest load per table and valid period, with non-finite values set to null."""
    return analyse_current(deliveries, lambda lines, _: lines, wanted)


def merge_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into the stored current panel. The merge is idempotent and independent of delivery order."""
    return get_current_lines(stored.unionByName(deliveries))


def line_count_aggs() -> list[Column]:
    """Return aggregates for the row count (``lines``), non-null count (``numbers``) and sum of absolute values (``total``)."""
    total = F.coalesce(F.sum(F.abs("value")), F.lit(0.0))
    return [
        F.count("*").alias("lines"),
        F.count("value").alias("numbers"),
        total.alias("total"),
    ]


def summarise_loads(panel: DataFrame) -> DataFrame:
    """Compute :func:`line_count_aggs` for each load of the current panel."""
    return panel.groupBy(*TABLE_PERIOD_KEYS, "load_id", "landed_at").agg(
        *line_count_aggs()
    )


def _diff_latest_loads(lines: DataFrame, attach: GroupAggregator) -> DataFrame:
    diff_keys = [*TABLE_PERIOD_KEYS, "agent", "metric", "instrument"]
    is_current, value, old_value, new_value = map(
        F.col, ("is_current", "value", "old_value", "new_value")
    )
    lines = attach(
        lines,
        TABLE_PERIOD_KEYS,
        previous=F.max(F.when(~is_current, _load_version_key())),
    )
    last_two_loads = lines.filter(
        (_load_version_key() >= F.col("previous")) & F.col("instrument").isNotNull()
    )
    comparison = last_two_loads.groupBy(*diff_keys).agg(
        F.bool_and(is_current).alias("only_new"),
        F.bool_and(~is_current).alias("only_old"),
        F.round(F.sum(F.when(~is_current, value)), 6).alias("old_value"),
        F.round(F.sum(F.when(is_current, value)), 6).alias("new_value"),
    )
    change_type = (
        F.when(F.col("only_new"), "added")
        .when(F.col("only_old"), "removed")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return comparison.select(
        *diff_keys, change_type.alias("change"), old_value, new_value
    ).filter(F.col("change").isNotNull())


def detect_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the values added, removed or changed between the two latest loads of each table and period."""
    return _analyse(
        Groups(deliveries, TABLE_PERIOD_KEYS),
        filter_valid_period_lines(deliveries),
        _diff_latest_loads,
    )


def find_period_gaps(deliveries: DataFrame) -> DataFrame:
    """Return the ranges of missing months between each table's first and last period."""
    month = F.col("month")
    previous_month = F.col("previous")
    table_periods = filter_valid_period_lines(
        deliveries.select(*TABLE_PERIOD_KEYS).distinct()
    )
    table_periods = table_periods.withColumn(
        "month", period_to_month_index(F.col("period"))
    )
    table_periods = table_periods.withColumn(
        "previous", F.lag(month).over(Window.partitionBy(*TABLE_KEYS).orderBy(month))
    )
    return table_periods.filter(month - previous_month > 1).select(
        "site_id",
        "stem",
        period_at(previous_month + 1).alias("gap_from"),
        period_at(month - 1).alias("gap_to"),
        (month - previous_month - 1).alias("months"),
    )


def get_months_to_refetch(gaps: DataFrame) -> DataFrame:
    """Expand :func:`find_period_gaps` output to one row per site and month, with the number of ``tables`` missing it."""
    missing_months = gaps.select(
        "site_id",
        F.explode(periods_between(F.col("gap_from"), F.col("gap_to"))).alias("period"),
    )
    return missing_months.groupBy("site_id", "period").agg(F.count("*").alias("tables"))


def estimate_cardinality(deliveries: DataFrame) -> DataFrame:
    """Count lines and estimate distinct instruments and series per period, per year and overall.

    HyperLogLog sketches are built once per period, then merged for the yearly and overall estimates.
    """
    period = F.col("period")
    has_instrument = F.col("instrument").isNotNull()
    hashed_keys = {
        "instruments": F.xxhash64("instrument"),
        "series": F.xxhash64(*SERIES_KEYS),
    }
    sketches = (
        filter_valid_period_lines(deliveries)
        .groupBy(period)
        .agg(
            F.count("*").alias("lines"),
            *[
                F.hll_sketch_agg(F.when(has_instrument, key), _HLL_LG_CONFIG_K).alias(
                    name
                )
                for name, key in hashed_keys.items()
            ],
        )
    )
    spans = sketches.withColumn(
        "span", F.explode(F.array(period, F.substring(period, 1, 4), F.lit("ALL")))
    )
    return spans.groupBy("span").agg(
        F.sum("lines").alias("lines"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in hashed_keys
        ],
    )
