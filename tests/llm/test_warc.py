"""Tests for WARC round trips and for reading only the contiguous records from the start of a file."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fundlake.llm import queries, queries_sql
from fundlake.llm.warc_pages import parse_archived_pages, restore_pages, write_warc
from fundlake.llm.warc_reader import read_warc
from fundlake.llm.warc_records import Archive
from tests.llm.support import LONG_TEXT, assert_matches_corpus_sql, prose, table
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string, payload int, digest int"


def record(record_id: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def stored_member(content: bytes) -> bytes:
    """Build an uncompressed gzip member, so a nested archive remains visible in the raw bytes."""
    return gzip.compress(content, 0)


def make_nested_archive(wrap) -> tuple[bytes, dict[str, bytes]]:
    """Build an archive of 30 records, where every third contains a nested archive spanning several splits."""
    inner = b"".join(
        wrap(record(f"inner{i}", prose(i, 20).encode())) for i in range(12)
    )
    blocks = {
        f"outer{i}": inner if i % 3 == 0 else prose(i, i).encode() for i in range(30)
    }
    return (
        b"".join(wrap(record(record_id, block)) for record_id, block in blocks.items()),
        blocks,
    )


def test_sample_round_trip_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.archive_round_trip(spark, sample_dir),
        sample_dir,
        queries_sql.ARCHIVED_PAGES_SQL,
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, gzip_level):
    at_limit = "é" * 500
    below_limit = "x" * 999
    embedded_record = record("quoted", b"abc").decode()
    pages = [
        (1, "http://a/", at_limit, "revisit", 7),
        (None, "http://b/", at_limit, "revisit", 7),
        (7, "http://c/", at_limit, "response", None),
        (7, "http://c/", at_limit, "response", None),
        (2, "http://d/", below_limit, "response", None),
        (3, "http://e/ñ", below_limit, "response", None),
        (4, None, None, "response", None),
        (5, "http://f/", "", "response", None),
        (-6, "http://g/", "\r\n\r\n" + embedded_record, "response", None),
        (8, "http://h/", LONG_TEXT, "response", None),
    ]
    files = write_warc(
        table(spark, [(*page[:3], 0, 0) for page in pages], PAGES_SCHEMA),
        str(tmp_path),
        gzip_level=gzip_level,
    )
    assert sum(file.n_records for file in files.collect()) == len(pages)

    def make_expected_row(page_id, url, html, record_type, refers_to):
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        return (
            page_id,
            url,
            record_type,
            refers_to,
            stored_payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )

    records = read_warc(spark, str(tmp_path))
    assert_rows_equal(
        parse_archived_pages(records), [make_expected_row(*page) for page in pages]
    )
    assert_rows_equal(
        restore_pages(records),
        [(page_id, url, html or "") for page_id, url, html, *_ in pages],
    )


def test_revisit_without_response_is_restored_with_null_html(spark, tmp_path):
    write_warc(
        table(
            spark,
            [(page_id, "http://a/", "x" * 1000, 0, 0) for page_id in (1, 2)],
            PAGES_SCHEMA,
        ),
        str(tmp_path),
    )
    revisits = read_warc(spark, str(tmp_path)).filter(
        "headers['warc-type'] = 'revisit'"
    )
    assert_rows_equal(restore_pages(revisits), [(1, "http://a/", None)])


def test_crlf_in_url_cannot_inject_header(spark, tmp_path):
    write_warc(
        table(spark, [(1, "http://a/\r\nWARC-Type: revisit", "x", 0, 0)], PAGES_SCHEMA),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.warc.gz")
    assert (
        b"\r\nWARC-Target-URI: http://a/%0D%0AWARC-Type: revisit\r\n"
        in gzip.decompress(file.read_bytes())
    )


def test_nested_records_are_candidates_but_are_not_returned(spark, tmp_path):
    expected = []
    for name, wrap in (("plain.warc", bytes), ("packed.warc.gz", stored_member)):
        content, blocks = make_nested_archive(wrap)
        assert (
            len(
                list(
                    Archive(io.BytesIO(content), len(content)).candidates(
                        0, len(content)
                    )
                )
            )
            == 30 + 10 * 12
        )
        (tmp_path / name).write_bytes(content)
        expected += [(name, *item) for item in blocks.items()]
    records = read_warc(spark, str(tmp_path), split_bytes=700).collect()
    actual = [
        (Path(row.path).name, row.headers["warc-record-id"], row.payload)
        for row in records
    ]
    assert sorted(actual) == sorted(expected)


def test_ignores_nested_record_with_same_end_offset_as_outer_record(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        record("host", b"x" * 100 + record("false", b"y")[:-4]) + record("next", b"")
    )
    records = read_warc(spark, str(tmp_path), split_bytes=150).collect()
    assert sorted(row.headers["warc-record-id"] for row in records) == ["host", "next"]


def test_reports_corruption_at_first_invalid_record_offset(spark, tmp_path):
    # The archives are deliberately corrupted for this test.
    first = record("one", b"1" * 300)
    second = record("two", b"2" * 300)
    files = {
        "cut.warc": first + second[:-9],
        "junk.warc": first + b"junk" + second,
        "cut.warc.gz": stored_member(first) + stored_member(second)[:-3],
        "foreign.warc": b"no archive",
        "one_member.warc.gz": gzip.compress(first + second),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = read_warc(spark, str(tmp_path), split_bytes=256)
    assert sorted(
        (Path(row.path).name, row.offset, row.error is None)
        for row in records.collect()
    ) == [
        ("cut.warc", 0, True),
        ("cut.warc", len(first), False),
        ("cut.warc.gz", 0, True),
        ("cut.warc.gz", len(stored_member(first)), False),
        ("foreign.warc", 0, False),
        ("junk.warc", 0, True),
        ("junk.warc", len(first), False),
        ("one_member.warc.gz", 0, True),
        ("one_member.warc.gz", 0, True),
    ]
    with pytest.raises(PySparkException, match="at offset"):
        parse_archived_pages(records).collect()


def test_empty_input_yields_no_records_and_non_empty_output_dir_is_rejected(
    spark, out_dir
):
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert write_warc(empty_df, out_dir).isEmpty()
    records = read_warc(spark, out_dir)
    assert parse_archived_pages(records).isEmpty() and restore_pages(records).isEmpty()
    with pytest.raises(ValueError, match="not empty"):
        write_warc(empty_df, out_dir)
