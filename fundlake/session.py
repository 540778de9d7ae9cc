"""Build a Spark session tuned for this library. Job results do not depend on these settings."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Broadcast based on AQE runtime statistics only. Static estimates use the compressed input size,
    # which is a poor predictor of the size after exploding into cells and lines.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of compressed pages expands to about 100,000 cells, enough for several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Java's built-in case mapping is sufficient for headings and labels; ICU's takes seconds to load per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Jobs and micro-batches repeat many small plans. Cache their generated code and share it across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fundlake").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
