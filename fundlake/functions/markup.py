"""Parse tags, attributes and titles from HTML pages, tolerating malformed markup."""

import html
import re
import unicodedata
from collections.abc import Iterable, Iterator
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.arrow import arrow_map

MAX_SLUG_LENGTH = 180

# Matches a comment, script, style, tag (groups: name and attributes) or declaration, any of which
# may be unclosed in a truncated page. The pattern behaves the same in Python and Spark.
MARKUP_PATTERN = (
    r"<(?is:!--.*?(?:-->|(?!.))"
    r"|script(?=[\s/>]).*?(?:</script\s*>|(?!.))"
    r"|style(?=[\s/>]).*?(?:</style\s*>|(?!.))"
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?][^>]*+>?)"
)
_MARKUP_RE = re.compile(MARKUP_PATTERN)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ATTRIBUTE_ENTITY_RE = re.compile(r"&(#?[0-9A-Za-z]++(?:;|(?!=)))")


def iter_tags(page: str) -> Iterator[tuple[str | None, str | None, str]]:
    """Iterate over tags as (lower-case name, raw attributes, following text).

    End tags keep their slash (``/td``). Each comment, script or style counts as one unnamed tag.
    """
    parts = _MARKUP_RE.split(page)
    return zip(
        [name and name.lower() for name in parts[1::3]], parts[2::3], parts[3::3]
    )


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode only complete entities, so that ``&copy=1`` and ``&param`` are preserved in URLs."""
    return (
        html.unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]
    )


def attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lower-case name, decoding entities and keeping the first duplicate."""
    return {
        name.lower(): _ATTRIBUTE_ENTITY_RE.sub(
            _decode_attribute_entity, double_quoted or single_quoted or unquoted
        )
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE_RE.findall(raw_attrs)
        )
    }


def cell_text(fragments: Iterable[str]) -> str | None:
    """Join a cell's text fragments, decoding entities and collapsing whitespace."""
    return " ".join(html.unescape("".join(fragments)).split()) or None


def _build_skip_to_tag_pattern(name: str) -> str:
    """Build a regex that matches all text and markup before the next ``name`` tag."""
    return rf"(?:[^<]++|(?!<(?i:{name})(?![^\s/>]))(?:{MARKUP_PATTERN}|<))*+"


def extract_start_tags(page: Column, name: str) -> Column:
    """Extract and concatenate all ``name`` start tags in a page."""
    # The first two capture groups belong to the skipped markup.
    return F.array_join(
        F.regexp_extract_all(
            page, F.lit(rf"\G{_build_skip_to_tag_pattern(name)}({MARKUP_PATTERN})"), 3
        ),
        "",
    )


def _heading(element: str) -> dict | None:
    if not element:
        return None
    fragments = [html.unescape(text).strip() for _, _, text in iter_tags(element)]
    title = " ".join(filter(None, fragments))
    decomposed = unicodedata.normalize("NFKD", html.unescape(title).strip())
    return {
        "title": title,
        "plain": decomposed.encode("ascii", "ignore").decode().lower(),
    }


def extract_heading(page: Column) -> Column:
    """Extract the first ``h3`` text as ``title`` and its lower-case ASCII form as ``plain``; null if there is none.

    Some sites double-encode entities in titles, so they are decoded a second time for ``plain``.
    """
    element = F.regexp_extract(
        page,
        rf"\A{_build_skip_to_tag_pattern('h3')}({_build_skip_to_tag_pattern('/h3')})",
        3,
    )
    return arrow_map(_heading, "struct<title: string, plain: string>", element)


def slug(ascii_title: Column) -> Column:
    """Slugify an ASCII title into a safe file name of letters, digits, ``_`` and ``-``; null if the slug is empty."""
    words = F.regexp_replace(ascii_title, r"[^\w\s\x1c-\x1f-]", "")
    truncated = F.substring(
        F.regexp_replace(words, r"[\s\x1c-\x1f_]+", "_"), 1, MAX_SLUG_LENGTH
    )
    return F.nullif(F.btrim(truncated, F.lit("_")), F.lit(""))
