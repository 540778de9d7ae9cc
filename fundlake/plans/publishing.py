"""Publish tables that pass reconciliation and maintain the panel's point-in-time history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import history, panel, releases
from fundlake.operators.panel import LOAD_KEYS, TABLE_PERIOD_KEYS
from fundlake.sinks.layouts import BY_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import read_table


def panel_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each table's latest load whose totals and shares reconcile, and withhold the other loads.

    A table is ``current`` if its latest load is published, ``fallback`` if an older one is, and ``withheld`` if
    no load reconciles. Each run re-evaluates every table present in ``panel_rows``, using only those input lines.
    """
    panel_rows = read_table(spark, data_dir, "panel_rows")
    with JobOutput(spark, out_dir) as out:
        out.quarantine("panel_lines", panel.get_invalid_period_lines(panel_rows))
        lines = out.stage(panel.get_distinct_lines(panel_rows))
        breaks = out.stage(releases.load_breaks(lines))
        out.quarantine("load_breaks", breaks)
        validation_results = out.stage(releases.validate_loads(lines, breaks))
        out.quarantine("held_loads", releases.held_loads(validation_results))
        decisions = out.stage(releases.select_release_loads(validation_results))
        published_table = out.keyed("published_panel", TABLE_PERIOD_KEYS, BY_YEAR)
        published_table.upsert(
            releases.get_released_lines(lines, decisions), examined=decisions
        )
        return (
            out.keyed("releases", TABLE_PERIOD_KEYS).upsert(decisions).drop("landed_at")
        )


def _parse_utc_timestamp(text: str) -> Column:
    timestamp = datetime.fromisoformat(text)
    utc_timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return F.lit(utc_timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def panel_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: str | None = None
) -> DataFrame:
    """Store every version of each panel value with its validity interval, so past reports can be reproduced.

    Lines from all runs are retained, so late-arriving and partial loads are placed correctly in the history.
    Pass ``as_of``, an ISO timestamp (UTC unless it has an offset), to return a point-in-time snapshot.
    """
    as_of_filter = (
        F.lit(True)
        if as_of is None
        else history.is_valid_at(_parse_utc_timestamp(as_of))
    )
    panel_rows = read_table(spark, data_dir, "panel_rows")
    with JobOutput(spark, out_dir) as out:
        out.quarantine("panel_lines", panel.get_invalid_period_lines(panel_rows))
        valid_lines = panel.filter_valid_period_lines(panel_rows)
        lines_table = out.keyed("delivered_lines", LOAD_KEYS, BY_YEAR)
        lines_table.merge(
            valid_lines,
            lambda existing, incoming: panel.get_distinct_lines(
                existing.unionByName(incoming)
            ),
        )
        affected_keys = out.stage(valid_lines.select(*TABLE_PERIOD_KEYS).distinct())
        versions = history.build_value_history(
            lines_table.rows_near(affected_keys), affected_keys
        )
        return (
            out.keyed("panel_history", TABLE_PERIOD_KEYS, BY_YEAR)
            .upsert(versions, examined=affected_keys)
            .filter(as_of_filter)
        )
