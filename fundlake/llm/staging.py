"""Staging of intermediate tables for multi-step operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundlake.storage import HadoopPath, Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def lean_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a :class:`Scratch` in which each step's shuffle files are deleted once its table is written.

    Spark otherwise keeps them until the next garbage collection, so shuffle files accumulate on disk across steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as staging:
            yield staging
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def load_or_build(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table committed in ``folder``, first writing the result of ``build`` if there is none.

    Each attempt writes to its own subfolder, and the ``_FINISHED`` marker file records the one that completed.
    """
    marker = HadoopPath(spark, f"{folder}/_FINISHED")
    if not (attempt_id := marker.read_text()):
        attempt_id = uuid.uuid4().hex
        build().write.parquet(f"{folder}/{attempt_id}")
        marker.write_text(attempt_id)
    return spark.read.parquet(f"{folder}/{attempt_id}")
