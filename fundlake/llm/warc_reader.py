"""Read WARC files of any size in parallel, without an index and without relying on magic bytes alone.

A task that starts in the middle of a file cannot distinguish a real record from an archive embedded in
a payload. That requires following the chain of records from the start of the file, in three steps:

1. Scan each file split for candidate records and the offsets of their successors.
2. Use pointer jumping to find the candidates reachable from offset 0. Within a split this runs on
   arrays; across a file's splits it takes a number of self-joins logarithmic in the split count.
3. Read each split starting from its first reachable record.
"""

import io
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlake.llm.warc_records import Archive
from fundlake.storage import Scratch, resolve_filesystem, materialize

SPLIT_BYTES = 4 << 20

_TASK_BYTES = 128 << 20
_BUFFER_BYTES = 1 << 18

# Flush a batch once about this many uncompressed bytes are buffered, regardless of the compression ratio.
_BATCH_BYTES = 16 << 20
_HEADER_BYTES = 2000

_CANDIDATES_SCHEMA = "path string, offset long, successor long, jump long"
_RECORDS_SCHEMA = "path string, offset long, headers map<string, string>, http_headers string, payload binary, error string"


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Archive, str, int, int]]:
    """Yield the open archive, ``path``, ``start`` and ``end`` for each row."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, ranges in groupby(rows, key=lambda row: row["path"]):
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            archive = Archive(io.BufferedReader(file, _BUFFER_BYTES), file.size())
            for row in ranges:
                yield archive, path, row["start"], min(row["end"], file.size())


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not in ``offsets`` (sorted ascending)."""
    next_indices = np.searchsorted(offsets[:-1], successors)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, path, start, end in _open_ranges(batches):
        if candidates := list(archive.candidates(start, end)):
            offsets, successors = np.array(candidates, np.int64).T
            columns = [
                [path] * len(candidates),
                offsets,
                successors,
                _find_exit_offsets(offsets, successors),
            ]
            yield pa.record_batch(
                columns, names=["path", "offset", "successor", "jump"]
            )


def _iter_records(archive: Archive, path: str, offset: int, end: int) -> Iterator[dict]:
    while offset < end:
        location = {"path": path, "offset": offset}
        try:
            records, offset = archive.read(offset)
        except ValueError as error:
            yield location | {"error": str(error)}
            return
        for headers, block in records:
            if headers.get("content-type", "").startswith("application/http"):
                http_headers, _, payload = block.partition(b"\r\n\r\n")
                yield location | {
                    "headers": headers,
                    "http_headers": http_headers.decode("latin-1"),
                    "payload": payload,
                }
            else:
                yield location | {"headers": headers, "payload": block}


def _find_reachable_offsets(
    files: DataFrame, candidates: DataFrame, n_rounds: int, staging: Scratch
) -> DataFrame:
    """Find the offsets where the record chain from the start of each file enters a split or ends."""
    reachable = files.select("path", F.lit(0).cast("long").alias("offset"))
    targets = (
        candidates.select("path", F.col("jump").alias("offset"))
        .union(reachable)
        .distinct()
    )
    jumps = candidates.join(targets, ["path", "offset"], "left_semi").select(
        "path", "offset", "jump"
    )
    for _ in range(n_rounds):
        jumps = staging.stage(jumps)
        reachable = staging.stage(
            reachable.union(
                reachable.join(jumps, ["path", "offset"]).select("path", "jump")
            )
        )
        next_jumps = jumps.toDF("path", "jump", "onward")
        jumps = jumps.join(next_jumps, ["path", "jump"]).select(
            "path", "offset", F.col("onward").alias("jump")
        )
    return reachable


def read_warc(
    spark: SparkSession, folder: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under ``folder``, recursively.

    Each row has the record's ``path`` and ``offset``, its ``headers`` keyed by lowercase name, and its content
    block as ``payload``, with ``http_headers`` split off for HTTP messages. A corrupt or truncated file yields
    an ``error`` row at the failing offset; the rest of that file cannot be verified and is skipped.
    Empty files and folders produce no rows. Each record or gzip member must fit in memory.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select("path", "length").where("length > 0")
    total_bytes, max_bytes = (
        files.agg(F.sum("length"), F.max("length")).fillna(0).first()
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
    )

    def build_split_ranges(starts: DataFrame) -> DataFrame:
        ranges = starts.withColumn(
            "end", F.col("start") - F.col("start") % split_bytes + split_bytes
        )
        return ranges.repartition(n_partitions).sortWithinPartitions("path", "start")

    split_start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    with Scratch(spark) as staging:
        splits = build_split_ranges(files.select("path", split_start.alias("start")))
        candidates = staging.stage(
            splits.mapInArrow(_find_candidates, _CANDIDATES_SCHEMA)
        )
        reachable = _find_reachable_offsets(
            files,
            candidates,
            (max(max_bytes - 1, 0) // split_bytes).bit_length(),
            staging,
        )
        first_offsets = reachable.groupBy(
            "path", F.expr(f"offset div {split_bytes:d}")
        ).agg(F.min("offset").alias("start"))
        entry_points = materialize(
            first_offsets.select("path", "start"), "warc-entries"
        )

    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for archive_range in _open_ranges(batches)
            for record in _iter_records(*archive_range)
        ):
            buffer.append(record)
            buffered_bytes += len(record.get("payload", b"")) + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return build_split_ranges(entry_points).mapInArrow(read_records, _RECORDS_SCHEMA)
