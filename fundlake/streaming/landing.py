"""Streaming jobs that parse fetched pages and extract archives, keeping the latest version per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.grids import body_rows
from fundlake.operators import downloads, pages
from fundlake.operators.cells import with_numeric_values
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.operators.versions import get_last_per_key
from fundlake.sinks.keyed import MergeFunction
from fundlake.sinks.layouts import BY_DATASET_AND_MONTH, BY_DATASET_AND_YEAR
from fundlake.sinks.output import JobOutput
from fundlake.sources.tables import stream_table
from fundlake.streaming.runner import BATCH_BYTES, BatchOutput, run_stream
from fundlake.vocabulary import DAILY_PRICES

_MEMBER_KEYS = [*PUBLICATION_KEYS, "member"]


def _merge_latest_by_key(keys: list[str], order_by: list[str]) -> MergeFunction:
    return lambda existing, updates: get_last_per_key(
        existing.unionByName(updates), keys, order_by
    )


def _parse_tables(fetches: DataFrame) -> DataFrame:
    parsed = with_numeric_values(
        pages.with_grid_and_slug(pages.get_latest_pages(fetches))
    ).drop("html", "figures")
    return parsed.withColumn("body_rows", body_rows(F.col("grid"))).fillna(
        0, ["body_rows", "numbers", "total"]
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate, parse and assign slugs to incoming pages, keeping the latest valid version of each table.

    Each table is one row of ``current_tables`` with its cells in the ``grid`` column, so a newer page
    replaces all of its cells atomically.
    """
    fetches = stream_table(spark, data_dir, "table_pages", batch_bytes)

    def ingest_batch(output: BatchOutput, batch_df: DataFrame) -> None:
        output.quarantine("streamed_pages", pages.get_rejected_fetches(batch_df))
        backups = output.keyed("page_backups", pages.FETCH_COLUMNS, BY_DATASET_AND_YEAR)
        output.meanwhile(backups.add_missing, pages.filter_valid_fetches(batch_df))
        tables = output.keyed("current_tables", pages.URL_KEYS, BY_DATASET_AND_MONTH)
        tables.merge(
            output.stage(_parse_tables(batch_df)),
            _merge_latest_by_key(pages.URL_KEYS, pages.FETCH_ORDER),
        )

    with JobOutput(spark, out_dir) as output:
        run_stream(output, "current_tables", fetches, ingest_batch, every)
        snapshot = output.keyed(
            "current_tables", pages.URL_KEYS, BY_DATASET_AND_MONTH
        ).read(_parse_tables(fetches))
    return snapshot.select(
        *pages.URL_KEYS, "fetch_id", "slug", "body_rows", "numbers", "total"
    )


def _extract_archive_entries(files: DataFrame) -> DataFrame:
    archives = downloads.filter_archive_downloads(files).filter(
        (F.col("dataset") == DAILY_PRICES) | downloads.is_zip_response()
    )
    return downloads.explode_archive_entries(
        archives.select(*PUBLICATION_KEYS, *downloads.DOWNLOAD_ORDER, "content")
    )


def _members(entries: DataFrame) -> DataFrame:
    extracted = entries.filter((F.col("kind") == "file") & F.col("is_last"))
    return extracted.select(
        *_MEMBER_KEYS, *downloads.DOWNLOAD_ORDER, "bytes", "sha256", "content"
    )


def stream_archive_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Extract archives as they are downloaded and upsert their members, keeping the latest version of each."""
    files = stream_table(spark, data_dir, "downloads", batch_bytes)

    def extract_batch(output: BatchOutput, batch_df: DataFrame) -> None:
        entries = output.stage(_extract_archive_entries(batch_df))
        rejected = entries.filter(
            F.col("kind").isin("corrupt", "unsafe")
        ).withColumnRenamed("kind", "reason")
        output.quarantine(
            "streamed_members",
            rejected.select("download_id", *_MEMBER_KEYS, "reason").distinct(),
        )
        members = output.keyed("archive_members", _MEMBER_KEYS, BY_DATASET_AND_MONTH)
        members.merge(
            _members(entries),
            _merge_latest_by_key(_MEMBER_KEYS, downloads.DOWNLOAD_ORDER),
        )

    with JobOutput(spark, out_dir) as output:
        run_stream(output, "archive_members", files, extract_batch, every)
        snapshot = output.keyed(
            "archive_members", _MEMBER_KEYS, BY_DATASET_AND_MONTH
        ).read(_members(_extract_archive_entries(files)))
    return snapshot.select(*_MEMBER_KEYS, "download_id", "bytes", "sha256")
