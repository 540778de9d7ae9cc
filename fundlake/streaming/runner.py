"""Run a streaming query into an output directory, either continuously or until all available data is processed."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundlake.sinks.layouts import PartitionLayout
from fundlake.sinks.output import JobOutput

# Each micro-batch adds files to the tables it updates, so default to large batches to limit the file count.
BATCH_BYTES = 64 * 1024**3

# Late rows must never be dropped, so state grows without bound. Use RocksDB to keep it on executor disk
# instead of the heap, and changelog checkpointing so that each batch persists only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()

_log = logging.getLogger(__name__)


class BatchOutput(JobOutput):
    """Output of one micro-batch. Appends go to ``batch={id}`` directories, which a replay overwrites."""

    def __init__(self, spark: SparkSession, out_dir: str, batch_id: int):
        super().__init__(spark, out_dir)
        self._folder = f"batch={batch_id}"

    def append(self, name: str, rows: DataFrame, layout: PartitionLayout) -> None:
        """Asynchronously write rows to an append-only table."""
        self.meanwhile(self.table(f"{name}/{self._folder}", layout).replace, rows)

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Asynchronously quarantine rejected rows alongside those from earlier batches."""
        super().quarantine(f"{name}/{self._folder}", rows)


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with temporary defaults for unset state store configs, which the query copies on start."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    output: JobOutput,
    name: str,
    stream_df: DataFrame,
    write_fn: Callable[[BatchOutput, DataFrame], None],
    every: str | None,
    mode: str = "append",
) -> None:
    """Call ``write_fn`` on each new micro-batch of ``stream_df`` until all available data is processed.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until it is stopped.
    Offsets and state are checkpointed in ``checkpoints/{name}``, next to the output tables.
    An interrupted batch is replayed after a restart, so ``write_fn`` must be idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with BatchOutput(output.spark, output.root, batch_id) as batch_output:
            write_fn(batch_output, batch_df)
        _log.info("Finished batch %d of %s", batch_id, name)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = _start_query(
        output.spark,
        writer.option("checkpointLocation", f"{output.root}/checkpoints/{name}"),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
