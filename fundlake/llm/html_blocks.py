"""Split an HTML page into visible text blocks, annotated with features from the markup."""

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column

from fundlake.functions.markup import attributes, iter_tags
from fundlake.llm.columns import map_texts

# HTML tag categories: headings, block-level, void, invisible and boilerplate elements.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Elements that are implicitly closed by a start tag from the same group.
_SIBLING_TAGS = {
    name: group
    for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, _HEADING_TAGS)
    for name in group
}
_SIBLING_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in classes, ids and roles that indicate boilerplate, excluding modifiers such as "has-sidebar".
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?<!tag[-_])(?<!category[-_])"
    r"(ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|footer"
    r"|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply"
    r"|share|sidebar|social|sponsored|subscribe)(?![a-z])"
)
# Headings of reader comments and recommendations in English, German, French and Spanish, with an optional count.
_BOILERPLATE_HEADING_RE = re.compile(
    r"(?i)(\d+ )?((readers?['’]? |user )?comments?|replies|leave a (comment|reply)|related (articles|posts|stories)"
    r"|(leser)?kommentare?|ähnliche artikel|commentaires?|articles similaires|comentarios?|artículos relacionados)"
    r"( ?\(\d+\))? ?:?"
)
_HIDDEN_STYLE_RE = re.compile(r"(?i)display\s*:\s*none")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")

OUTSIDE, MAIN, ARTICLE = range(3)

_BLOCK_SCHEMA = "text: string, link_chars: int, tag: string, family: int, furniture: boolean, region: int, headed: boolean"

# Boilerplate levels, in increasing confidence. Some sites wrap the whole page in a form, so an article inside
# a form counts as content, as does a heading inside an article's header.
_CONTENT, _FORM, _ARTICLE_HEADER, _CERTAIN = range(4)


class _Element(NamedTuple):
    """An open element and the state that its children inherit."""

    name: str = ""
    block: str = ""
    number: int = 0
    parent: int = 0
    region: int = OUTSIDE
    furniture: int = _CONTENT
    unseen: bool = False
    link: bool = False
    headed: bool = False

    def child(self, name: str, raw_attrs: str, tag_idx: int) -> Self:
        attrs = attributes(raw_attrs) if raw_attrs else {}
        boilerplate_level = self.furniture
        region = self.region
        if name == "main" or attrs.get("role") == "main":
            boilerplate_level = _CONTENT
            region = max(region, MAIN)
        elif name == "article" and region == ARTICLE:
            # Treat a nested article as a comment on the outer article.
            boilerplate_level = _CERTAIN
        elif name == "article" or attrs.get("itemprop") == "articleBody":
            boilerplate_level = (
                _CONTENT if boilerplate_level == _FORM else boilerplate_level
            )
            region = ARTICLE
        elif name in _HEADING_TAGS and boilerplate_level == _ARTICLE_HEADER:
            boilerplate_level = _CONTENT
        if attrs or name in _BOILERPLATE_TAGS:
            boilerplate_level = max(
                boilerplate_level, _get_boilerplate_level(name, attrs, region)
            )
        is_hidden = (
            name in _INVISIBLE_TAGS
            or "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_RE.search(attrs["style"])
        )
        if name in _BLOCK_TAGS:
            block_fields = name, tag_idx, self.number
        else:
            block_fields = (self.block, self.number, self.parent)
            is_hidden = is_hidden or boilerplate_level > self.furniture
        in_link = self.link or name == "a" and "href" in attrs
        return _Element(
            name,
            *block_fields,
            region,
            boilerplate_level,
            bool(self.unseen or is_hidden),
            in_link,
            self.headed,
        )


def _get_boilerplate_level(name: str, attrs: dict[str, str], region: int) -> int:
    attr_values = " ".join(
        attrs[key] for key in ("class", "id", "role") if key in attrs
    )
    keywords = {
        *_BOILERPLATE_NAME_RE.findall(
            _CAMEL_CASE_BOUNDARY_RE.sub("-", attr_values).lower()
        )
    } | {name} & _BOILERPLATE_TAGS
    if not keywords or name in ("html", "body", "main"):
        return _CONTENT
    if keywords == {"header"} and region != OUTSIDE:
        return _CONTENT if name in _HEADING_TAGS else _ARTICLE_HEADER
    return _FORM if keywords == {"form"} else _CERTAIN


class _ElementStack:
    """A stack of open elements that tolerates missing or unmatched end tags."""

    def __init__(self):
        self.stack, self._open = [_Element()], Counter()

    def start(self, name: str, raw_attrs: str, tag_idx: int) -> None:
        if name in _BLOCK_TAGS:
            self.end("p")
            while self.stack[-1].block in _SIBLING_TAGS.get(name, ()):
                self.end(self.stack[-1].block)
        elif name == "a":
            self.end("a")
        if name == "h1" and not self.stack[-1].furniture:
            self.stack[-1] = self.stack[-1]._replace(headed=True)
        if name not in _VOID_TAGS and not (
            name in _INVISIBLE_TAGS and raw_attrs.endswith("/")
        ):
            element = self.stack[-1].child(name, raw_attrs, tag_idx)
            # Formatting tags are often left unclosed. They change no state, so their end tags should not close anything.
            if element[1:] != self.stack[-1][1:] or self._open[name]:
                self.stack.append(element)
                self._open[name] += 1

    def end(self, name: str) -> None:
        for _ in range(len(self.stack) if self._open[name] else 0):
            closed = self.stack.pop().name
            self._open[closed] -= 1
            if closed == name:
                return


class _Section(NamedTuple):
    """A section running from a heading to the end of its parent or the next heading of equal or higher rank."""

    heading: str
    parent: int
    depth: int

    def holds(self, element: _Element, stack: list[_Element]) -> bool:
        in_parent = len(stack) > self.depth and stack[self.depth].number == self.parent
        return in_parent and not (
            element.block in _HEADING_TAGS and element.block <= self.heading
        )


def _detect_boilerplate_section(
    text: str, element: _Element, stack: list[_Element]
) -> _Section | None:
    """Return the section that a block starts if it is a comments or recommendations heading, otherwise None."""
    if (
        element.block == "h1"
        or element.block not in _HEADING_TAGS
        or not _BOILERPLATE_HEADING_RE.fullmatch(text)
    ):
        return None
    return _Section(
        element.block,
        element.parent,
        bisect_left(stack, element.parent, key=lambda entry: entry.number),
    )


def _blocks(page: str) -> Iterator[tuple]:
    elements = _ElementStack()
    fragments = []
    link_chars = 0
    element = None
    section = None
    sibling_groups: dict[tuple[str, int], int] = {}
    for tag_idx, (tag, raw_attrs, trailing_text) in enumerate(
        [*iter_tags("<html>" + page.removeprefix("\ufeff")), ("hr", "", "")]
    ):
        name = tag.removeprefix("/") if tag else ""
        if name in _BLOCK_TAGS or name == "br" and fragments[-1:] == ["\n"]:
            if text := " ".join("".join(fragments).split()):
                if not (section and section.holds(element, elements.stack)):
                    section = _detect_boilerplate_section(text, element, elements.stack)
                group_id = sibling_groups.setdefault(
                    (element.block, element.parent), len(sibling_groups)
                )
                yield text, link_chars, element.block, group_id, bool(
                    element.furniture or section
                ), element.region, element.headed
            fragments, link_chars = [], 0
        elif name == "br":
            fragments.append("\n")
        if tag == name:
            elements.start(name, raw_attrs, tag_idx)
        elif tag:
            elements.end(name)
        if (
            trailing_text
            and not elements.stack[-1].unseen
            and not (name == "br" and trailing_text.isspace())
        ):
            element = elements.stack[-1]
            fragments.append(html.unescape(trailing_text).replace("\n", " "))
            link_chars += len(fragments[-1].strip()) if element.link else 0


def extract_blocks(page: Column | str) -> Column:
    """Extract the visible text blocks in document order, decoding HTML entities and collapsing whitespace.

    A block ends at a block-level tag or two consecutive line breaks. Its fields are ``text``, ``link_chars``,
    ``tag``, ``family`` (a zero-based id shared by blocks with the same tag and parent), ``furniture`` (whether an
    element or heading marks it as boilerplate, such as menus, adverts or comments), ``region`` (``ARTICLE``, ``MAIN``
    or ``OUTSIDE``, in order of precedence) and ``headed`` (whether an ``h1`` has started in an enclosing element).
    """

    def parse_pages(slices: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [list(_blocks(page_html)) for page_html in pages.to_pylist()]
            for pages in slices
        )

    return map_texts(parse_pages, f"array<struct<{_BLOCK_SCHEMA}>>", page)
