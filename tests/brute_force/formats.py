"""Reference parsers for numbers, dates, CSV, ZIP and HTML, independent of the code under test."""

import csv
import html
import io
import math
import re
import unicodedata
import zipfile
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser

WHITESPACE = " \t\r\n"
NUMBER_PATTERN = re.compile(r"\b\d{1,3}(\.\d{3})*(,\d+)?\b|\b\d+,\d+\b")


def group_by(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def is_valid_period(text) -> bool:
    return (
        bool(text and re.fullmatch("[1-9][0-9]{5}", text)) and 1 <= int(text[4:]) <= 12
    )


def parse_date(
    text: str, pattern: str = r"(\d{4})-(\d\d)-(\d\d)(?: \d\d:\d\d:\d\d)?"
) -> date | None:
    match = re.fullmatch(pattern, text, re.ASCII)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_plain_number(text) -> float | None:
    text = (text or "").strip(WHITESPACE)
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def normalize_separators(text: str) -> str:
    return text.translate({ord("."): None, ord(","): "."})


def rewritten(text: str) -> str:
    return NUMBER_PATTERN.sub(lambda match: normalize_separators(match[0]), text)


def local_number(text) -> float | None:
    return parse_plain_number(rewritten(text or ""))


def parse_lenient_number(text) -> float | None:
    return parse_plain_number(normalize_separators(text or ""))


def metric(text):
    return text and text.replace("MMUS$", "MMUSD").replace("%Fondo", "PCT")


def decode_utf8(content) -> str | None:
    try:
        return (content or b"").decode()
    except UnicodeDecodeError:
        return None


def at(items: list, index: int):
    return items[index] if index < len(items) else None


def parse_csv_records(text: str) -> list[list]:
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [[field or None for field in record] for record in reader if record]


def read_zip_entries(content) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (entry.filename, archive.open(entry).read()) for entry in archive.infolist()
        ]
    except Exception:
        return None


def extract_safe_members(content) -> dict[str, bytes]:
    return {
        name: data
        for name, data in read_zip_entries(content) or []
        if not re.search(r"^/|/$|\.\.", name)
    }


def charset(content: bytes) -> str:
    if decode_utf8(content) is not None:
        return "utf-8"
    return "windows-1252" if b"windows-1252" in content.lower() else "latin-1"


def decode_page(content: bytes) -> str:
    return content.decode(charset(content), "replace").translate(
        {0xA0: " ", 0xC2: None}
    )


class Node:
    """An element in a parsed HTML tree."""

    def __init__(self, tag: str, attributes: dict, parent):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.ancestors = [parent, *parent.ancestors] if parent else []

    def get(self, name: str) -> str:
        return self.attributes.get(name) or ""

    def find(self, *tags: str) -> list["Node"]:
        elements = [child for child in self.children if isinstance(child, Node)]
        return [
            node
            for child in elements
            for node in [child] * (child.tag in tags) + child.find(*tags)
        ]

    def pieces(self, line_break: str = "") -> list[str]:
        fragments = [
            child.pieces(line_break) if isinstance(child, Node) else [child]
            for child in self.children
        ]
        return [line_break] if self.tag == "br" else sum(fragments, [])

    def cell_text(self) -> str | None:
        return re.sub(r"\s+", " ", "".join(self.pieces(" "))).strip() or None


class _TreeBuilder(HTMLParser):
    _ENDED_BY = {"li": "li", "tr": "tr", "td": "td th", "th": "td th"}

    def __init__(self):
        super().__init__()
        self.root = self.open = Node("", {}, None)
        self.in_text = False

    def _end(self, tags: list[str], boundary_tags: tuple[str, ...] = ()):
        self.in_text = False
        for node in [self.open, *self.open.ancestors]:
            if node.tag in tags:
                self.open = node.ancestors[0]
            if node.tag in (*tags, *boundary_tags):
                return

    def handle_starttag(self, tag, attrs):
        self._end(self._ENDED_BY.get(tag, "").split(), ("ul", "ol", "table"))
        self.open.children.append(node := Node(tag, dict(reversed(attrs)), self.open))
        if tag not in ("br", "img", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        self._end([tag])

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(
                (self.open.children.pop() if self.in_text else "") + data
            )
            self.in_text = True


def parse_html(text: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(text or "")
    builder.close()
    return builder.root


class Grid:
    """The first HTML table in a page, with row and column spans expanded. Falsy if it is missing or empty."""

    def __init__(self, text: str):
        tables = parse_html(text).find("table")
        rows = [row.find("td", "th") for row in tables[0].find("tr")] if tables else []
        cells = {}
        for row_no, row in enumerate(rows):
            for cell in row:
                start_col = next(
                    col_no for col_no in range(10**6) if (row_no, col_no) not in cells
                )
                for row_offset in range(
                    min(int(cell.get("rowspan") or 1), len(rows) - row_no)
                ):
                    for col_offset in range(int(cell.get("colspan") or 1)):
                        cells.setdefault(
                            (row_no + row_offset, start_col + col_offset),
                            cell.cell_text(),
                        )
        self.width = max((col_no + 1 for _, col_no in cells), default=0)
        self.rows = (
            [[cells.get((r, c)) for c in range(self.width)] for r in range(len(rows))]
            if cells
            else []
        )
        self.header_rows = (
            2 if rows[1:] and "th" in [cell.tag for cell in rows[1]] else 1
        )
        self.body = self.rows[self.header_rows :]

    def __bool__(self) -> bool:
        return self.width > 0

    def value_cells(self):
        """Yield (row_no, col_no, label, first header, second header, text) for each value cell."""
        for row_no, row in enumerate(self.body, start=self.header_rows):
            for col_no in range(1, self.width):
                subheader = self.rows[1][col_no] if self.header_rows == 2 else None
                yield row_no, col_no, row[0], self.rows[0][col_no], subheader, row[
                    col_no
                ]

    def checksum(self) -> tuple[int, float]:
        numbers = [
            n
            for *_, text in self.value_cells()
            if (n := local_number(text)) is not None
        ]
        return len(numbers), math.fsum(map(abs, numbers))


def title(text: str) -> str | None:
    headings = parse_html(text).find("h3")
    return (
        " ".join(
            fragment.strip() for fragment in headings[0].pieces() if fragment.strip()
        )
        if headings
        else None
    )


def slug(text: str | None) -> str | None:
    ascii_chars = [
        c
        for c in unicodedata.normalize("NFKD", html.unescape(text or "").strip())
        if c.isascii()
    ]
    sanitized = "".join(
        "_" if c.isspace() else c
        for c in ascii_chars
        if c.isalnum() or c.isspace() or c in "_-"
    )
    return re.sub("_+", "_", sanitized).lower()[:180].strip("_") or None
