"""Read a directory tree ``{root}/s{site_id}/{dataset}/...`` as an input table.

A single-site tree may omit the site level.

Spark's ``binaryFile`` source skips empty files, which the audits must count, and holds the entire
file listing on the driver. This module instead lists the tree on the executors and repartitions by path
before reading, so the load stays balanced even when file counts are skewed across sites.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.charsets import strict_utf8
from fundlake.partitioning import repartition_across_cores
from fundlake.sources.tables import read_table, build_stream_reader
from fundlake.storage import HadoopPath, resolve_filesystem, materialize

# List one level at a time down to the period directories; below that, each task lists its subtrees recursively.
_PARALLEL_LISTING_DEPTH = 5
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64

_SITE_DATASET_PATTERN = r"\A(?:/s(-?[0-9]+)(?=/))?+/([^/]+)/"
_DEFAULT_SITE_ID = 0
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRY_SCHEMA = (
    "path string, is_folder boolean, modified_at timestamp_ntz, bytes bigint"
)
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "bytes": pa.int64(),
    }
)


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each directory in ``entries`` with its contents."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if not entry["is_folder"]:
                yield entry
                continue
            selector = fs.FileSelector(
                root + entry["path"], allow_not_found=True, recursive=recursive
            )
            for info in filesystem.get_file_info(selector):
                yield {
                    "path": info.path.removeprefix(root),
                    "is_folder": not info.is_file,
                    "modified_at": info.mtime_ns and info.mtime_ns // 1000,
                    "bytes": info.size,
                }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_entries(batches), _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _ARROW_ENTRY_SCHEMA)

    return entries.mapInArrow(list_folders, _ENTRY_SCHEMA)


def _read_file_content(path: Column, uri: str) -> Column:
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = resolve_filesystem(uri)

        def read_file(relative_path: str) -> bytes:
            with filesystem.open_input_stream(
                root + relative_path, compression=None
            ) as stream:
                return stream.read()

        for paths in batches:
            for chunk in batched(paths.to_pylist(), _FILES_PER_BATCH):
                yield pa.array(map(read_file, chunk), pa.binary())

    return F.arrow_udf(read_files, "binary")(path)


def _select_dataset_files(files: DataFrame, site: int | None = None) -> DataFrame:
    """Filter to files under a dataset directory and parse ``site_id`` and ``dataset`` from their paths."""
    path_site, dataset = (
        F.regexp_extract("path", _SITE_DATASET_PATTERN, group) for group in (1, 2)
    )
    site_id = F.when(
        path_site == "", F.lit(site or _DEFAULT_SITE_ID).cast("bigint")
    ).otherwise(path_site.try_cast("bigint"))
    return files.filter(F.col("path").rlike(_SITE_DATASET_PATTERN)).withColumns(
        {"site_id": site_id, "dataset": dataset}
    )


def build_site_filter(site: int | None) -> Column:
    """Build a predicate on ``site_id`` that matches every row if ``site`` is None."""
    return F.lit(True) if site is None else F.col("site_id") == site


def list_tree(spark: SparkSession, folder: str, site: int | None = None) -> DataFrame:
    """List dataset files, one per row, with ``path``, ``site_id``, ``dataset``, ``modified_at`` and ``bytes``.

    Paths are relative to ``folder``, which is treated as empty if missing. Paths without a site use ``site``, or 0.
    The listing is materialized eagerly, so all of a job's outputs and task retries see the same files.
    """
    uri = HadoopPath(spark, folder).qualified()
    entries = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"), F.lit(True).alias("is_folder")
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = repartition_across_cores(
            _expand_folders(entries, uri, recursive=False), "path"
        )
    files = (
        _expand_folders(entries, uri, recursive=True)
        .filter(~F.col("is_folder"))
        .drop("is_folder")
    )
    return repartition_across_cores(
        materialize(_select_dataset_files(files, site), "listing"), "path"
    )


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column read from each ``path`` under ``folder``; files are opened only if it is used."""
    return files.withColumn(
        "content",
        _read_file_content(
            F.col("path"), HadoopPath(files.sparkSession, folder).qualified()
        ),
    )


def read_tree(spark: SparkSession, folder: str, site: int | None = None) -> DataFrame:
    """Read the files listed by :func:`list_tree`, including their ``content``."""
    return with_content(list_tree(spark, folder, site), folder)


def read_landed_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """Read ``landed_files``, or the tree at ``folder``, with sizes in ``bytes``, optionally filtered by ``site``."""
    if folder is not None:
        return read_tree(spark, folder, site).filter(build_site_filter(site))
    files = read_table(spark, data_dir, "landed_files").filter(build_site_filter(site))
    return files.withColumn("bytes", F.length("content").cast("bigint"))


def _to_long_files(files: DataFrame) -> DataFrame:
    body = strict_utf8(F.col("content")).alias("body")
    return files.select(
        F.xxhash64("path").alias("file_id"), "site_id", "path", "landed_at", body
    )


def read_long_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the ``long_files`` table, or the ``.csv`` files under ``folder`` with path hashes as IDs."""
    if folder is None:
        return read_table(spark, data_dir, "long_files")
    files = read_tree(spark, folder).filter(F.col("path").endswith(".csv"))
    return _to_long_files(files.withColumnRenamed("modified_at", "landed_at"))


def stream_long_files(spark: SparkSession, folder: str, batch_bytes: int) -> DataFrame:
    """Stream the ``.csv`` files under ``folder`` as ``long_files`` rows; Spark processes each path once."""
    uri = HadoopPath(spark, folder).qualified()
    reader = build_stream_reader(spark, _BINARY_FILE_SCHEMA, batch_bytes).format(
        "binaryFile"
    )
    files = reader.load(uri, recursiveFileLookup=True, pathGlobFilter="*.csv").select(
        F.substr("path", F.lit(len(uri) + 1)).alias("path"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("landed_at"),
        "content",
    )
    return _to_long_files(_select_dataset_files(files))


def to_catalogues(files: DataFrame) -> DataFrame:
    """Convert files with their content to the ``catalogues`` schema, using path hashes as IDs."""
    body = strict_utf8(F.col("content")).alias("body")
    return files.select(
        F.xxhash64("path").alias("catalogue_id"), "site_id", "dataset", body
    )


def read_catalogues(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    site: int | None = None,
) -> DataFrame:
    """Read ``catalogues``, or the ``.json`` files under ``folder``, optionally filtered by ``site``."""
    if folder is None:
        return read_table(spark, data_dir, "catalogues").filter(build_site_filter(site))
    return to_catalogues(
        read_tree(spark, folder, site).filter(
            build_site_filter(site) & F.col("path").endswith(".json")
        )
    )


def read_shared_catalogue(site_datasets: DataFrame, path: str) -> DataFrame:
    """Read one JSON file as the catalogue for every given site and dataset; raise ``ValueError`` if it is missing."""
    if not HadoopPath(site_datasets.sparkSession, path).exists():
        raise ValueError(f"there is no catalogue at {path}")
    return to_catalogues(
        with_content(
            site_datasets.select(
                "site_id", "dataset", F.lit("").alias("path")
            ).distinct(),
            path,
        )
    )
