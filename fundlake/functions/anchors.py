"""Extract anchors from HTML pages, with the surrounding context needed to identify each link."""

import html
import re
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import urljoin

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.arrow import arrow_map
from fundlake.functions.markup import (
    attributes,
    cell_text,
    extract_start_tags,
    iter_tags,
)

ANCHORS_SCHEMA = """array<struct<
    href: string, url: string, title: string, pane_ids: array<string>, row_labels: array<string>, item_text: string
>>"""

# Container tags tracked for anchor context. Each maps to the open elements its start tag implicitly
# closes, and the scope boundaries beyond which neither its start nor its end tag has any effect.
_CONTAINER_CLOSE_RULES = {
    "div": ((), ()),
    "ul": ((), ()),
    "ol": ((), ()),
    "li": (("li",), ("ul", "ol")),
    "table": ((), ()),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_SITE_ROOT_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"
_ABSOLUTE_URL_RE = re.compile(_SITE_ROOT_PATTERN)
_HOST_AND_PATH_RE = re.compile(rf"({_SITE_ROOT_PATTERN})(?=[^?#]*/\.)(/[^?#]*)")


@dataclass(eq=False)
class _Element:
    """A container element and its index range in the page's tag list."""

    tag: str
    attributes: dict[str, str]
    start: int
    end: int | None = None
    cells: list = field(default_factory=list)


def _close_element(
    stack: list[_Element],
    target_tags: tuple[str, ...],
    scope_tags: tuple[str, ...],
    position: int,
) -> None:
    """Close the innermost open element in ``target_tags`` and its descendants, stopping at ``scope_tags``."""
    for depth in reversed(range(len(stack))):
        if stack[depth].tag in scope_tags:
            return
        if stack[depth].tag in target_tags:
            while len(stack) > depth:
                stack.pop().end = position
            return


def _find_anchors_with_containers(
    page_tags: list,
) -> list[tuple[dict[str, str], list[_Element]]]:
    """Return each anchor's attributes and its enclosing containers, outermost first."""
    stack, anchors = [], []
    for position, (tag, raw_attrs, _) in enumerate(page_tags):
        if tag == "a":
            anchors.append((attributes(raw_attrs), stack.copy()))
        elif tag in _CONTAINER_CLOSE_RULES:
            _close_element(stack, *_CONTAINER_CLOSE_RULES[tag], position)
            element = _Element(
                tag, attributes(raw_attrs) if tag == "div" else {}, position
            )
            if tag == "td" and stack and stack[-1].tag == "tr":
                stack[-1].cells.append(element)
            stack.append(element)
        elif tag and tag[0] == "/" and tag[1:] in _CONTAINER_CLOSE_RULES:
            _close_element(
                stack, (tag[1:],), _CONTAINER_CLOSE_RULES[tag[1:]][1], position
            )
    return anchors


def _remove_dot_segments(address: re.Match) -> str:
    resolved, segments = [], address[2].split("/")[1:]
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return "/".join([address[1], *resolved, *[""] * (segments[-1] in (".", ".."))])


def _resolve_href(base: str, href: str) -> str:
    try:
        # urljoin does not normalise the path when the href includes a host.
        return _HOST_AND_PATH_RE.sub(_remove_dot_segments, urljoin(base, href))
    except ValueError:
        return href


def _resolve_all(base: str, hrefs: list[str]) -> list[str]:
    return [
        href if _ABSOLUTE_URL_RE.match(href) else _resolve_href(base, href)
        for href in hrefs
    ]


def _anchors(page: str, base: str, item_texts: bool) -> list[dict]:
    page_tags = list(iter_tags(page))

    @cache
    def get_label(cell: _Element) -> str | None:
        return cell_text(
            " " + text if tag == "br" else text
            for tag, _, text in page_tags[cell.start : cell.end]
        )

    @cache
    def get_item_text(item: _Element) -> str | None:
        return (
            html.unescape(
                "".join(text for _, _, text in page_tags[item.start : item.end])
            )
            if item_texts
            else None
        )

    return [
        {
            "href": anchor["href"],
            "url": _resolve_href(base, anchor["href"]),
            "title": anchor.get("title"),
            "pane_ids": [
                elem.attributes.get("id")
                for elem in ancestors
                if "tab-pane" in elem.attributes.get("class", "").split()
            ],
            "row_labels": [
                get_label(elem.cells[1]) for elem in ancestors if len(elem.cells) > 1
            ],
            "item_text": next(
                (
                    get_item_text(elem)
                    for elem in reversed(ancestors)
                    if elem.tag == "li"
                ),
                None,
            ),
        }
        for anchor, ancestors in _find_anchors_with_containers(page_tags)
        if "href" in anchor
    ]


def extract_anchors(page: Column, base: Column, item_texts: bool = True) -> Column:
    """Extract anchors that have an ``href`` in document order, ignoring comments and scripts.

    ``url`` is the ``href`` resolved against ``base``. ``pane_ids`` holds the ids of the enclosing tab
    panes, and ``row_labels`` the text of the second ``td`` in each enclosing table row.
    ``item_text`` is the text of the nearest enclosing list item, or null if ``item_texts`` is false.
    """
    return arrow_map(_anchors, ANCHORS_SCHEMA, page, base, F.lit(item_texts))


def _hrefs(page: str) -> list[str]:
    anchors = (
        attributes(raw_attrs) for tag, raw_attrs, _ in iter_tags(page) if tag == "a"
    )
    return [anchor["href"] for anchor in anchors if "href" in anchor]


def page_hrefs(page: Column) -> Column:
    """Return just the ``href`` values of :func:`extract_anchors`, sending only the anchor tags to Python."""
    return arrow_map(_hrefs, "array<string>", extract_start_tags(page, "a"))


def resolve_urls(base: Column, hrefs: Column) -> Column:
    """Resolve an array of ``hrefs`` against ``base``, leaving absolute and malformed URLs unchanged."""
    return arrow_map(_resolve_all, "array<string>", base, hrefs)


def extract_site_root(url: Column) -> Column:
    """Extract the scheme and host of a URL."""
    return F.regexp_extract(url, _SITE_ROOT_PATTERN, 0)
