"""Monitor fetch health and audit coverage while runs are in progress.

Counts are kept in Spark's state store, and each micro-batch writes only the rows that changed. No
watermark is set because late data must always be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.periods import validate_period
from fundlake.operators import audit
from fundlake.operators.attempts import compute_hourly_fetch_metrics
from fundlake.operators.landed import table_files
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.partitioning import repartition_across_cores
from fundlake.plans.audit import CURRENT_MONTH
from fundlake.sinks.layouts import BY_DATASET_AND_YEAR, PartitionLayout
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import stream_table
from fundlake.streaming.runner import BATCH_BYTES, BatchOutput, run_stream

_HOURLY_KEYS = ["site_id", "dataset", "hour_start"]
_BY_MONTH_OF_HOUR = PartitionLayout(
    {"year": "year(hour_start)", "month": "month(hour_start)"}, gather=True
)


def _upsert_stream_counts(
    output: JobOutput,
    name: str,
    counts: DataFrame,
    keys: list[str],
    layout: PartitionLayout,
    every: str | None,
) -> DataFrame:
    def upsert_batch(batch_output: BatchOutput, batch_df: DataFrame) -> None:
        batch_output.keyed(name, keys, layout).upsert(batch_df)

    run_stream(output, name, counts, upsert_batch, every, mode="update")
    return output.keyed(name, keys, layout).read(counts)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain hourly counts of successes, failures and retries per site and dataset."""
    hourly_metrics = compute_hourly_fetch_metrics(
        stream_table(spark, data_dir, "table_pages", batch_bytes)
    )
    with JobOutput(spark, out_dir) as output:
        return _upsert_stream_counts(
            output,
            "fetch_health",
            hourly_metrics,
            _HOURLY_KEYS,
            _BY_MONTH_OF_HOUR,
            every,
        )


def stream_audit_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    current_month: str = CURRENT_MONTH,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Reconcile published and landed table counts as index pages and files arrive.

    Months after ``current_month`` are stored but excluded from the result until ``current_month`` reaches them.
    """
    is_due = F.col("period") <= validate_period(current_month)
    # Repartition because a micro-batch is often a single file, which would otherwise be parsed by one task.
    index_pages = repartition_across_cores(
        stream_table(spark, data_dir, "index_pages", batch_bytes), "index_id"
    )
    files = table_files(stream_table(spark, data_dir, "landed_files", batch_bytes))
    coverage = (
        audit.count_tables_per_period(index_pages, files)
        .withColumn("status", audit.status())
        .drop("index_read")
    )
    with JobOutput(spark, out_dir) as output:
        return _upsert_stream_counts(
            output, "live_audit", coverage, PUBLICATION_KEYS, BY_DATASET_AND_YEAR, every
        ).filter(is_due)
