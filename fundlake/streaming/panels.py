"""Incrementally update the panel and fund growth metrics as files and rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import long_files, panel, returns
from fundlake.operators.versions import deduplicate_by_key
from fundlake.plans.panels import get_panel_table
from fundlake.sinks.layouts import BY_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.folders import stream_long_files
from fundlake.sources.tables import stream_table
from fundlake.streaming.runner import BATCH_BYTES, BatchOutput, run_stream


def stream_panel_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append long-format CSV files to the panel as they land, deduplicating redelivered files.

    Reads the ``long_files`` table, or the ``.csv`` files under ``folder`` if it is given.
    """
    if folder is None:
        files = deduplicate_by_key(
            stream_table(spark, data_dir, "long_files", batch_bytes), ["file_id"]
        )
    else:
        files = stream_long_files(spark, folder, batch_bytes)

    def append_batch(output: BatchOutput, batch_df: DataFrame) -> None:
        new_files = output.stage(batch_df)
        output.quarantine(
            "streamed_long_records", long_files.get_rejected_records(new_files)
        )
        output.append(
            "streamed_panel", long_files.parse_panel_records(new_files), BY_YEAR
        )

    with JobOutput(spark, out_dir) as output:
        run_stream(output, "streamed_panel", files, append_batch, every)
        return output.table("streamed_panel", BY_YEAR).read(
            long_files.parse_panel_records(files)
        )


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert incoming rows into the stored panel and return a summary of the current loads."""
    panel_rows = stream_table(spark, data_dir, "panel_rows", batch_bytes)

    def merge_batch(output: BatchOutput, batch_df: DataFrame) -> None:
        output.quarantine(
            "streamed_panel_lines", panel.get_invalid_period_lines(batch_df)
        )
        get_panel_table(output).merge(
            panel.filter_valid_period_lines(batch_df), panel.merge_deliveries
        )

    with JobOutput(spark, out_dir) as output:
        run_stream(output, "current_panel", panel_rows, merge_batch, every)
        return panel.summarise_loads(get_panel_table(output).read(panel_rows))


def stream_fund_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each fund's growth, peak and maximum drawdown as return rows arrive in any order.

    A late-arriving month changes every later point on the growth curve, so monthly returns are stored
    and the metrics are recomputed from them for the sites in each micro-batch.
    """
    return_rows = stream_table(spark, data_dir, "return_rows", batch_bytes)

    def compute_metrics(monthly_returns: DataFrame) -> DataFrame:
        return returns.compute_growth_to_date(
            returns.build_return_series(monthly_returns)
        )

    def upsert_batch(output: BatchOutput, batch_df: DataFrame) -> None:
        new_returns = output.stage(returns.parse_monthly_returns(batch_df))
        returns_table = output.keyed("return_months", ["site_id", "month"])
        returns_table.merge(
            new_returns,
            lambda existing, updates: returns.deduplicate_months(
                existing.unionByName(updates)
            ),
        )
        output.keyed("fund_growth", returns.SERIES_KEYS).upsert(
            compute_metrics(
                returns_table.rows_of(new_returns.select("site_id").distinct())
            )
        )

    with JobOutput(spark, out_dir) as output:
        run_stream(output, "fund_growth", return_rows, upsert_batch, every)
        snapshot = output.keyed("fund_growth", returns.SERIES_KEYS).read(
            compute_metrics(returns.parse_monthly_returns(return_rows))
        )
    return snapshot.filter(F.col("months") > 0)
