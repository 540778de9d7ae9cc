"""Detect WARC (ISO 28500) record boundaries in uncompressed files and files with one gzip member per record."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_TRAILER = b"\r\n\r\n"
_VERSION_RE = re.compile(rb"WARC/\d\.\d+\r\n")
_HEADER_FIELD_RE = re.compile(rb"([!-9;-~]+):(.*)\r\n|[ \t](.*)\r\n")
_READ_BYTES = 1 << 13


def _read_headers(file: BinaryIO) -> dict[str, str] | None:
    """Read the record headers at the current position, keyed by lowercase name; return None if invalid."""
    if not _VERSION_RE.fullmatch(file.readline(16)):
        return None
    headers, name = {}, ""
    while match := _HEADER_FIELD_RE.fullmatch(line := file.readline()):
        if match[1]:
            name = match[1].decode().lower()
            headers[name] = match[2].decode(errors="replace").strip()
        elif name:
            headers[name] += " " + match[3].decode(errors="replace").strip()
    return (
        headers
        if line == b"\r\n"
        and re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        else None
    )


def _scan_record(file: BinaryIO, size: int) -> tuple[dict[str, str], int, int] | None:
    """Seek past the current record and return its headers, block offset and block length, or None if invalid."""
    if (headers := _read_headers(file)) is None:
        return None
    start = file.tell()
    length = int(headers["content-length"])
    file.seek(min(start + length, size))
    return (headers, start, length) if file.read(len(_TRAILER)) == _TRAILER else None


def _read_record(file: BinaryIO, size: int) -> tuple[dict[str, str], bytes]:
    if (frame := _scan_record(file, size)) is None:
        raise ValueError("no whole record starts here")
    headers, start, length = frame
    file.seek(start)
    return headers, file.read(length + len(_TRAILER))[:length]


class Archive:
    """Random-access reader for an open WARC file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record that starts in the byte range.

        An archive embedded in a payload yields false positives that are indistinguishable from real records.
        """
        magic = _GZIP_MAGIC if self._compressed else _MAGIC
        self._file.seek(start)
        for match in re.finditer(
            re.escape(magic), self._file.read(end - start + len(magic) - 1)
        ):
            self._file.seek(start + match.start())
            if self._passes_record():
                yield start + match.start(), self._file.tell()

    def read(self, offset: int) -> tuple[list[tuple[dict[str, str], bytes]], int]:
        """Return the ``(headers, block)`` pairs of the record or gzip member at ``offset``, and the next offset.

        Raises ``ValueError`` if the archive is corrupt or truncated at that offset.
        """
        self._file.seek(offset)
        if not self._compressed:
            return [_read_record(self._file, self._size)], self._file.tell()
        content = b"".join(self._inflated())
        member, records = io.BytesIO(content), []
        while member.tell() < len(content):
            records.append(_read_record(member, len(content)))
        return records, self._file.tell()

    def _passes_record(self) -> bool:
        if not self._compressed:
            return _scan_record(self._file, self._size) is not None
        try:
            for _ in self._inflated():
                pass
        except ValueError:
            return False
        return True

    def _inflated(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (chunk := self._file.read(_READ_BYTES)):
                raise ValueError("the gzip member here is cut short")
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise ValueError("no sound gzip member starts here") from error
        self._file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
