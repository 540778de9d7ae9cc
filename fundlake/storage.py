"""Shared file system utilities for staging data and accessing individual files."""

import atexit
import os
import re
import tempfile
import uuid
from contextlib import closing
from functools import cache
from typing import Self

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> str:
    """Return a temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fundlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the library's directory on shared storage; local sessions fall back to a temporary directory."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{(shared_dir or _get_local_temp_folder()).rstrip('/')}/fundlake"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under :func:`get_shared_folder`."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class HadoopPath:
    """A path resolved the same way as in Spark's readers and writers, with file operations they do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically on every executor."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def count_children(self) -> int:
        """Count this directory's immediate children; return 0 if it does not exist."""
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def child_names(self) -> list[str]:
        """List the names of this directory's immediate children; return an empty list if it does not exist."""
        return (
            [child.getPath().getName() for child in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file at this path."""
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class ManagedFolder(HadoopPath):
    """A library-owned directory with a new random name, and therefore the only kind the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)


def materialize(df: DataFrame, prefix: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, in the shared directory by default, and read it back.

    Unlike a :class:`Scratch` table, it is not cleaned up, so a lazily evaluated result can safely depend on it.
    """
    path = path or make_unique_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A dedicated directory for intermediate tables, deleted when the ``with`` block exits.

    A staged table truncates lineage, supports repeated reads with column pruning, and
    survives executor loss.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the staging area and read it back."""
        return materialize(df, "staged", f"{self._folder.path}/{uuid.uuid4().hex}")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :meth:`HadoopPath.qualified` URI to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
