"""Manage the output directory of a job run."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundlake.functions.arrow import small_batches
from fundlake.sinks.csv_folders import write_csv
from fundlake.sinks.files import write_files
from fundlake.sinks.keyed import KeyedTable
from fundlake.sinks.layouts import UNPARTITIONED, PartitionLayout
from fundlake.sinks.tables import ParquetTable
from fundlake.storage import Scratch, make_unique_path


class JobOutput:
    """Context manager for a job's outputs, written to four directories under ``out_dir``::

        tables/      Parquet tables
        files/       page backups, archives and other individually named files
        reports/     human-readable CSV reports
        quarantine/  rows rejected by the latest run, with the rejection reason

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``, and ``files_dir`` overrides the
    location of ``files/``. Reports and quarantined rows are written asynchronously; exiting the ``with`` block
    waits for them and raises their errors. Inside it, documents are sent to Python in :func:`small_batches`.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        files_dir: str | None = None,
    ):
        self.spark = spark
        self.root = out_dir or make_unique_path(spark, "output")
        self.files_dir = files_dir or f"{self.root}/files"
        self.scratch = Scratch(spark)
        self._threads = ThreadPoolExecutor()
        self._started: list[Future] = []
        self._settings = ExitStack()

    def __enter__(self) -> Self:
        self._settings.enter_context(small_batches(self.spark))
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._settings, self.scratch:
            self._threads.shutdown()
        if exc_type is None:
            for future in self._started:
                future.result()

    def meanwhile(self, func: Callable, *args) -> Future:
        """Run ``func`` in a background thread that inherits the caller's job group."""
        self._started.append(
            self._threads.submit(inheritable_thread_target(self.spark)(func), *args)
        )
        return self._started[-1]

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse across outputs; the result is valid until the ``with`` block exits."""
        return self.scratch.stage(df)

    def table(self, name: str, layout: PartitionLayout = UNPARTITIONED) -> ParquetTable:
        """Return the Parquet table ``name``, which each run fully overwrites. It need not exist yet."""
        return ParquetTable(self.spark, f"{self.root}/tables/{name}", layout)

    def keyed(
        self, name: str, keys: list[str], layout: PartitionLayout = UNPARTITIONED
    ) -> KeyedTable:
        """Return the keyed table ``name``, in which each run replaces only the ``keys`` it processed."""
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", keys, layout)

    def save_files(self, df: DataFrame) -> DataFrame:
        """Write each row's ``files``, then stage and return the remaining data; see :func:`write_files`."""
        return self.stage(write_files(df, self.files_dir))

    def report(
        self, name: str, df: DataFrame, layout: PartitionLayout = UNPARTITIONED
    ) -> None:
        """Write a CSV report asynchronously."""
        self.meanwhile(write_csv, df, f"{self.root}/reports/{name}", layout)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected rows to quarantine asynchronously."""
        self.meanwhile(
            ParquetTable(self.spark, f"{self.root}/quarantine/{name}").replace, df
        )
