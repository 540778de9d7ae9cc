"""Build the SCD Type 2 history of the panel: every version of each value, with its validity interval."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.arrays import stack_rows
from fundlake.operators.groups import Groups
from fundlake.operators.panel import LOAD_KEYS, LOAD_ORDER, TABLE_PERIOD_KEYS
from fundlake.partitioning import prepare_for_skew_join

_LABEL_COLUMNS = ["agent", "metric", "instrument"]
VALUE_KEYS = [*TABLE_PERIOD_KEYS, *_LABEL_COLUMNS]


def _get_load_validity_intervals(lines: DataFrame) -> DataFrame:
    """Return each load that took effect, with the time it was superseded (``replaced_at``)."""
    loads = lines.groupBy(*TABLE_PERIOD_KEYS, "landed_at").agg(
        F.max("load_id").alias("load_id")
    )
    load_window = Window.partitionBy(*TABLE_PERIOD_KEYS).orderBy("landed_at")
    return loads.withColumn("replaced_at", F.lead("landed_at").over(load_window))


def _get_effective_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from the loads in :func:`_get_load_validity_intervals` and add ``replaced_at``, in one sorted pass."""
    latest_first_window = Window.partitionBy(*TABLE_PERIOD_KEYS).orderBy(
        *map(F.desc, LOAD_ORDER)
    )
    cumulative_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    effective_load = F.when(
        ~F.col("later").eqNullSafe(F.col("landed_at")), F.struct("load_id", "later")
    )
    annotated_lines = lines.withColumn(
        "later", F.lag("landed_at").over(latest_first_window)
    )
    annotated_lines = annotated_lines.withColumn(
        "winner", F.last(effective_load, ignorenulls=True).over(cumulative_window)
    )
    effective_lines = annotated_lines.filter(
        F.col("load_id") == F.col("winner.load_id")
    )
    return effective_lines.select(
        *lines.columns, F.col("winner.later").alias("replaced_at")
    )


def _build_versions_by_sorting(lines: DataFrame) -> DataFrame:
    """Build versions from :func:`_get_effective_lines` output by merging consecutive loads with the same value.

    Rows are sorted latest first so that each run's end time can be forward-filled to its earliest load.
    """
    landed_at, replaced_at, value = map(F.col, ("landed_at", "replaced_at", "value"))
    latest_first_window = Window.partitionBy(*VALUE_KEYS).orderBy(F.desc(landed_at))
    same_load_window = latest_first_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    cumulative_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def matches_adjacent(current: Column, adjacent: Column) -> Column:
        return current.eqNullSafe(adjacent.over(latest_first_window))

    labelled_lines = lines.filter(F.col("instrument").isNotNull())
    per_load_columns = {
        "value": F.round(F.sum(value).over(same_load_window), 6),
        "is_repeat": matches_adjacent(landed_at, F.lag(landed_at)),
    }
    load_values = labelled_lines.withColumns(per_load_columns).filter(
        ~F.col("is_repeat")
    )
    boundary_flags = {
        "ends": ~(
            matches_adjacent(replaced_at, F.lag(landed_at))
            & matches_adjacent(value, F.lag(value))
        ),
        "starts": ~(
            matches_adjacent(landed_at, F.lead(replaced_at))
            & matches_adjacent(value, F.lead(value))
        ),
    }
    valid_to = F.last(F.when(F.col("ends"), replaced_at), ignorenulls=True).over(
        cumulative_window
    )
    versions = (
        load_values.withColumns(boundary_flags)
        .withColumn("valid_to", valid_to)
        .filter("starts")
    )
    return versions.select(
        *VALUE_KEYS, landed_at.alias("valid_from"), "valid_to", "load_id", "value"
    )


def _build_versions_by_aggregating(lines: DataFrame) -> DataFrame:
    """Build versions for tables too large to sort in one task.

    Each value emits a +1 event when loaded and a -1 event when replaced. Simultaneous events for an unchanged
    value cancel out in the aggregation, so only actual changes are sorted, however often a table is reloaded.
    """
    labelled_lines = lines.filter(F.col("instrument").isNotNull())
    load_values = labelled_lines.groupBy(*LOAD_KEYS, *_LABEL_COLUMNS).agg(
        F.round(F.sum("value"), 6).alias("value")
    )
    deltas = stack_rows([("landed_at", F.lit(1)), ("replaced_at", F.lit(-1))]).alias(
        "moment", "step"
    )
    events = (
        prepare_for_skew_join(load_values)
        .join(prepare_for_skew_join(_get_load_validity_intervals(lines)), LOAD_KEYS)
        .select(*VALUE_KEYS, "value", "load_id", deltas)
    )
    changes = (
        events.filter(F.col("moment").isNotNull())
        .groupBy(*VALUE_KEYS, "value", "moment")
        .agg(F.sum("step").alias("step"), F.max("load_id").alias("load_id"))
        .filter(F.col("step") != 0)
    )
    valid_to = F.lead("moment").over(
        Window.partitionBy(*VALUE_KEYS, "value").orderBy("moment")
    )
    versions = changes.withColumn("valid_to", valid_to).filter(F.col("step") > 0)
    return versions.select(
        *VALUE_KEYS, F.col("moment").alias("valid_from"), "valid_to", "load_id", "value"
    )


def build_value_history(
    lines: DataFrame, table_periods: DataFrame | None = None
) -> DataFrame:
    """Return one row per value key and run of consecutive loads with the same value, from deduplicated ``lines``.

    ``table_periods``, if given, filters the result and must be distinct. All steps share one shuffle of the lines.
    """

    def filter_table_periods(df: DataFrame) -> DataFrame:
        # Use an inner join: Catalyst would push a semi join below the shared shuffle, adding another shuffle.
        return (
            df
            if table_periods is None
            else df.join(table_periods.hint("shuffle_hash"), TABLE_PERIOD_KEYS)
        )

    return Groups(lines, TABLE_PERIOD_KEYS).apply(
        lambda df, _: _build_versions_by_sorting(
            filter_table_periods(_get_effective_lines(df))
        ),
        lines,
        if_crowded=lambda df, _: filter_table_periods(
            _build_versions_by_aggregating(df)
        ),
    )


def is_valid_at(as_of: Column) -> Column:
    """Return whether a version was current at the ``as_of`` timestamp."""
    return (F.col("valid_from") <= as_of) & ~(F.col("valid_to") <= as_of).eqNullSafe(
        True
    )
