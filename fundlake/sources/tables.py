"""Readers for the input tables at ``{data_dir}/{name}.parquet``, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fundlake.partitioning import repartition_across_cores

SCHEMAS = {
    "run_requests": """
        request_id bigint, site_id bigint, dataset string, period string, year_from int, year_to int,
        fund string, requested_at timestamp_ntz""",
    "index_pages": """
        index_id bigint, site_id bigint, dataset string, period string, url string,
        fetched_at timestamp_ntz, status int, html string""",
    "table_pages": """
        fetch_id bigint, index_id bigint, site_id bigint, dataset string, period string, url string,
        attempt int, fetched_at timestamp_ntz, status int, error string, content binary""",
    "downloads": """
        download_id bigint, site_id bigint, dataset string, period string, fund string,
        fetched_at timestamp_ntz, status int, content_type string, error string, content binary""",
    "landed_files": "path string, site_id bigint, dataset string, modified_at timestamp_ntz, content binary",
    "catalogues": "catalogue_id bigint, site_id bigint, dataset string, body string",
    "long_files": "file_id bigint, site_id bigint, path string, landed_at timestamp_ntz, body string",
    "panel_rows": """
        load_id bigint, line_no int, site_id bigint, stem string, period string, fund string, agent string,
        metric string, instrument string, value double, landed_at timestamp_ntz""",
    "return_rows": """
        site_id bigint, row_no int, date_text string,
        ret_a string, ret_b string, ret_c string, ret_d string, ret_e string""",
    "asset_cells": "site_id bigint, sheet string, row_no int, col_no int, text string",
    "administrators": "name string, list_no int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning across all cores if it has too few input splits.

    A month of pages compresses into a single split. Large tables are never shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df)
        if df.rdd.getNumPartitions() <= num_cores // 2
        else df
    )


def build_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    """Build a file stream reader that reads up to ``batch_bytes`` per micro-batch, but at least one file."""
    # By default Spark ignores files over a week older than the newest, which could skip files moved in late.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read a table's files as a stream."""
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    return build_stream_reader(spark, SCHEMAS[name], batch_bytes).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
