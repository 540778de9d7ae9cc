"""Unpack ZIP archives stored in a binary column into one row per entry."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ENTRY_SCHEMA = (
    "member_no int, member string, content binary, is_last boolean, readable boolean"
)

# Flush buffered entries once they reach this uncompressed size, regardless of compression ratio.
_BATCH_BYTES = 16 * 1024 * 1024

# Errors raised for corrupt or encrypted archives and unsupported compression methods.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _read_contents(archive: zipfile.ZipFile) -> Iterable[bytes]:
    """Return the contents of all entries, raising up front if any entry is unreadable."""
    if sum(entry.file_size for entry in archive.infolist()) <= _BATCH_BYTES:
        return list(map(archive.read, archive.infolist()))
    for entry in archive.infolist():
        archive.read(entry)
    return map(archive.read, archive.infolist())


def _iter_entries(zip_bytes: bytes | None) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        contents = _read_contents(archive)
    except _ARCHIVE_READ_ERRORS:
        yield 0, None, zip_bytes, None, False
        return
    yield 0, None, zip_bytes, None, True
    for member_no, (entry, content) in enumerate(
        zip(archive.infolist(), contents), start=1
    ):
        yield member_no, entry.filename, content, archive.getinfo(
            entry.filename
        ) is entry, True


def unpack_archives(archives_df: DataFrame) -> DataFrame:
    """Return each input row with ``member_no`` 0, plus one row per entry in ``content`` if all are ``readable``.

    Entry rows hold the entry's name in ``member`` and its bytes in ``content``; ``is_last`` is false if a later
    entry with the same name would overwrite it. Only one uncompressed entry has to fit in memory at a time.
    """
    passthrough_schema = archives_df.drop("content").schema
    entry_schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(entry_schema)

    def build_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*rows)
        passthrough = batch.drop_columns("content").take(list(row_indices))
        entries = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_schema)
        ]
        return pa.record_batch(
            [*passthrough.columns, *entries],
            [*passthrough.schema.names, *arrow_schema.names],
        )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for row_index, content in enumerate(batch["content"]):
                for entry in _iter_entries(content.as_py()):
                    rows.append((row_index, *entry))
                    buffered_bytes += len(entry[2] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_batch(batch, rows)

    return archives_df.mapInArrow(
        unpack, StructType([*passthrough_schema, *entry_schema])
    )


def classify_member(name: Column) -> Column:
    """Classify a member name as ``unsafe`` (possible path traversal), ``folder`` or ``file``."""
    return (
        F.when(name.startswith("/") | name.contains(".."), "unsafe")
        .when(name.endswith("/"), "folder")
        .otherwise("file")
    )


def is_archive() -> Column:
    """Check whether an :func:`unpack_archives` row represents the archive itself."""
    return F.col("member_no") == 0


def is_extracted() -> Column:
    """Check whether extraction would leave an :func:`unpack_archives` row on disk.

    This holds for files with a safe path that no later entry overwrites.
    """
    return (
        ~is_archive() & F.col("is_last") & (classify_member(F.col("member")) == "file")
    )
