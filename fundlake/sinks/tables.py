"""Plain partitioned Parquet tables that are fully overwritten on each run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.sinks.layouts import UNPARTITIONED, PartitionLayout
from fundlake.storage import HadoopPath

_log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that does not require a Python worker."""
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


class ParquetTable:
    """A single-writer Parquet table."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout = UNPARTITIONED
    ):
        self._spark = spark
        self._path = path
        self._layout = layout

    def scan(self, schema: StructType) -> DataFrame:
        """Read the table with ``schema`` plus its partition columns; a missing table reads as empty."""
        empty_df = self._layout.place(create_empty_df(self._spark, schema))
        if not HadoopPath(self._spark, self._path).exists():
            return empty_df
        df = self._spark.read.schema(empty_df.schema).parquet(self._path)
        # Partition paths cannot distinguish "" from null. String partition values are never null, so restore "".
        return df.fillna("", list(self._layout.folders)) if self._layout.folders else df

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the table using the schema of ``template_df``."""
        return self.scan(template_df.schema).select(*template_df.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self._layout.writer(df, keep_other_folders=False).parquet(self._path)
        _log.info("Wrote %s", self._path)
        return self.read(df)
