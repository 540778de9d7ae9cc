"""Write a table of pages to WARC files, deduplicating large payloads, and restore the table from them."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import null_to_empty
from fundlake.operators.groups import attach_by_salted_join, salted_join
from fundlake.storage import HadoopPath, resolve_filesystem, materialize

# Below this size a revisit record would save too little to be worth the reference.
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_PAGE_ID_PATTERN = "^<urn:x-page:(-?[0-9]+):"


def _build_record_id(page_id: Column) -> Column:
    return F.format_string("<urn:x-page:%s:%s>", page_id, "digest")


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _build_record(date: datetime, min_revisit_bytes: int) -> Column:
    size = F.length("payload")
    is_revisit = (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(F.col("page_id")),
        "WARC-Date": f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit(_PLACEHOLDER_URL)),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id(F.col("original"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    return F.concat(
        _build_header("WARC/1.1", fields), http_header, payload, F.lit(b"\r\n\r\n")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    gzip_level: int | None = 6,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to an empty or new ``folder``.

    The payload is the UTF-8 encoded page, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id`` is stored as a response, and
    the others as revisit records that refer to it. Rows tied on that id are all responses, and a null id ranks
    lowest. A null URL becomes ``about:blank``, and line breaks in URLs are escaped. Other columns are ignored.
    Each record is timestamped with ``date`` (default: now) and is a gzip member unless ``gzip_level`` is None.

    Each task writes one file atomically, under a name that is stable across retries. Returns each file's
    ``path``, ``n_records`` and ``n_bytes``; empty input produces no WARC files.
    """
    target = HadoopPath(pages.sparkSession, folder)
    if target.count_children():
        raise ValueError(f"{folder} is not empty")
    uri = target.qualified()
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if (first_record := next(records, None)) is None:
            return
        fs, root = resolve_filesystem(uri)
        name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        tmp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
        fs.create_dir(root)
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for n_records, record in enumerate(chain([first_record], records), 1):
                file.write(
                    record
                    if gzip_level is None
                    else gzip.compress(record, gzip_level, mtime=0)
                )
            file_stats = {
                "path": f"{uri}/{name}",
                "n_records": n_records,
                "n_bytes": file.tell(),
            }
        fs.move(tmp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([file_stats])

    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    hashed_payloads = payloads.withColumn("digest", F.sha1("payload"))
    records = attach_by_salted_join(
        hashed_payloads, ["digest"], original=F.max("page_id")
    )
    records = records.select(
        _build_record(date or datetime.now(UTC), min_revisit_bytes).alias("record")
    )
    files = materialize(
        records.mapInArrow(
            write_partition, "path string, n_records long, n_bytes long"
        ),
        "warc-files",
    )
    HadoopPath(pages.sparkSession, f"{folder}/_SUCCESS").write_text("")
    return files


def parse_archived_pages(records: DataFrame) -> DataFrame:
    """Parse pages from the records written by :func:`write_warc`; a corrupt archive fails the job.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a revisit), ``payload``
    (null for a revisit), and ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) of the full payload. For a
    response these two are computed from the bytes read, and for a revisit they are taken from its headers.
    """
    headers = F.col("headers")
    read_error = F.raise_error(
        F.format_string("%s at offset %d: %s", "path", "offset", "error")
    )
    is_response = headers["warc-type"] == "response"
    declared_bytes = F.regexp_extract(
        "http_headers", r"(?im)^Content-Length: *([0-9]+)", 1
    ).try_cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    is_page = F.when(
        F.col("error").isNull(), headers["warc-type"].isin("response", "revisit")
    ).otherwise(read_error)
    return records.filter(is_page).select(
        F.regexp_extract(headers["warc-record-id"], _PAGE_ID_PATTERN, 1)
        .try_cast("long")
        .alias("page_id"),
        F.nullif(headers["warc-target-uri"], F.lit(_PLACEHOLDER_URL)).alias("url"),
        headers["warc-type"].alias("record_type"),
        F.regexp_extract(headers["warc-refers-to"], _PAGE_ID_PATTERN, 1)
        .try_cast("long")
        .alias("refers_to"),
        F.when(is_response, F.col("payload")).alias("payload"),
        F.when(is_response, F.length("payload").cast("long"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html`` via :func:`parse_archived_pages`, resolving revisits by digest.

    A null page is restored as an empty string. ``html`` is null only for a revisit whose payload is missing
    from ``records``, for example when only part of an archive is read.
    """
    pages = materialize(parse_archived_pages(records), "warc-pages")
    join_keys = ["payload_digest"]
    responses = pages.filter(F.col("record_type") == "response")
    revisits = pages.filter(F.col("record_type") == "revisit").select(
        "page_id", "url", *join_keys
    )
    resolved = salted_join(
        revisits,
        responses.select(*join_keys, "payload").dropDuplicates(join_keys),
        join_keys,
        "left",
    )
    columns = "page_id", "url", F.col("payload").cast("string").alias("html")
    return responses.select(*columns).union(resolved.select(*columns))
