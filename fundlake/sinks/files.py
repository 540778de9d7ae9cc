"""Write documents with custom file names, which Spark's writers do not support."""

import errno
import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.storage import HadoopPath, resolve_filesystem

# Errors caused by an invalid path: too long, malformed, or a file where a directory is expected and vice versa.
_INVALID_PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.EINVAL,
    errno.EILSEQ,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
}

# File systems that expose partially written files; object stores expose a file only once it is complete.
_NON_ATOMIC_FILESYSTEMS = {"local", "hdfs"}


def build_file_entry(
    *path_parts: Column | str, content: Column, only_replaces: Column | bool = False
) -> Column:
    """Build an element of the ``files`` column. Strings in ``path_parts`` are literals; null content is skipped.

    With ``only_replaces``, the file is written only if it already exists.
    """
    path = F.concat_ws("/", *[F.lit(part) for part in path_parts]).alias("path")
    return F.struct(
        path,
        content.cast("binary").alias("content"),
        F.lit(only_replaces).alias("only_replaces"),
    )


def site_folder_name() -> Column:
    """Return the directory name for each row's site."""
    return F.concat(F.lit("s"), F.col("site_id").cast("string"))


def _write_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
    write_path = temp_path if filesystem.type_name in _NON_ATOMIC_FILESYSTEMS else path
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if write_path != path:
        try:
            filesystem.move(write_path, path)
        except (OSError, ValueError):
            filesystem.delete_file(write_path)
            raise


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``files`` (an array of :func:`build_file_entry` structs) under ``folder``.

    Returns the rows with ``files`` replaced by ``unwritable``, the paths that would escape ``folder``
    or that the file system rejects as invalid. Any other error fails the task. Writes happen when the
    result is evaluated and are atomic per file, so task retries and reruns are idempotent.
    """
    uri = HadoopPath(rows.sparkSession, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        ensure_dir = lru_cache(filesystem.create_dir)

        def write_or_reject(path: str, content: bytes, only_replaces: bool) -> bool:
            if path.startswith("/") or ".." in path.split("/"):
                return True
            if only_replaces and not filesystem.get_file_info(f"{root}/{path}").is_file:
                return False
            try:
                ensure_dir(posixpath.dirname(f"{root}/{path}"))
                _write_atomically(filesystem, f"{root}/{path}", content)
            except (OSError, ValueError) as error:
                if (
                    isinstance(error, OSError)
                    and error.errno not in _INVALID_PATH_ERRNOS
                ):
                    raise
                return True
            return False

        for batch in batches:
            rejected_paths = [
                [
                    file["path"]
                    for file in files.as_py() or ()
                    if file["content"] is not None and write_or_reject(**file)
                ]
                for files in batch["files"]
            ]
            yield batch.append_column(
                "unwritable", pa.array(rejected_paths, pa.list_(pa.string()))
            ).drop_columns("files")

    schema = (
        rows.drop("files")
        .withColumn("unwritable", F.lit(None).cast("array<string>"))
        .schema
    )
    return rows.mapInArrow(write_partition, schema)
