"""Lenient HTML parser that produces an element tree and a list of text blocks in document order."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

# Tags grouped by parsing and rendering behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr
    """.split())
_SKIPPED_TAGS = frozenset("""
    audio button canvas datalist iframe label noembed noframes noscript object script select style
    svg template textarea title video
    """.split())
_NON_BREAKING_TAGS = (_INLINE_TAGS | _SKIPPED_TAGS | _VOID_TAGS) - {"hr"}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fast-path patterns for common tag syntax. All other markup falls back to HTMLParser, as do the
# start tags of elements whose content it may treat as raw text.
_SPACE = r"[ \t\n\r\f]"
_NAME = r"[a-zA-Z][-.:_a-zA-Z0-9]*+"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'=>][^\s>]*+)"""
_RAW_TEXT = (
    "(?i:iframe|noembed|noframes|noscript|plaintext|script|style|textarea|title|xmp)"
)
_START_TAG = (
    rf"(?!{_RAW_TEXT})({_NAME})((?:{_SPACE}++{_NAME}(?:={_VALUE})?)*){_SPACE}*+(/?)"
)
_TEXT_AND_TAG = re.compile(rf"([^<]*+)<(?:/({_NAME})|{_START_TAG})>")
_ATTRIBUTE = re.compile(rf"({_NAME})(?:=({_VALUE}))?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, numbered in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    number: int
    box: "Element | None" = None  # nearest non-inline element: itself or an ancestor
    in_link: bool = False
    unread: bool = False


# The text between two line-breaking tags, as (enclosing element, text fragment) pairs.
Block = list[tuple[Element, str]]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (root first) and its visible text blocks, with entities decoded."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.elements, [block for block in parser.blocks if block]


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", {}, None, 0)
        root.box = root
        self.elements, self.blocks = [root], [[]]
        self._innermost = root
        self._open_tags = defaultdict(int)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _NON_BREAKING_TAGS:
            if not self._innermost.unread:
                self._end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._innermost.tag == "a":
            self._close_one()
        if tag in _VOID_TAGS:
            return
        parent = self._innermost
        attributes = dict(attrs) if attrs else {}
        element = Element(tag, attributes, parent, len(self.elements))
        element.box = parent.box if tag in _INLINE_TAGS else element
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if (
            parent.unread
            or tag in _SKIPPED_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            element.unread = True
        self.elements.append(element)
        self._innermost = element
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return self._end_block() if tag in ("p", "br") else None
        # An inline end tag other than </a>, such as a stray </b>, never closes an enclosing block.
        while (
            tag not in _INLINE_TAGS or self._innermost.tag in _INLINE_TAGS or tag == "a"
        ) and (self._close_one().tag != tag):
            pass

    def handle_data(self, data: str) -> None:
        if not self._innermost.unread:
            self.blocks[-1].append((self._innermost, data))

    def parse_starttag(self, i: int) -> int:
        """Parse a run of common tags and text with one regex match per tag instead of several."""
        html, pos = self.rawdata, i
        while match := _TEXT_AND_TAG.match(html, pos):
            text, end_tag, start_tag, raw_attrs, self_closing = match.groups()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag.lower())
            else:
                handler = (
                    self.handle_startendtag if self_closing else self.handle_starttag
                )
                handler(
                    start_tag.lower(), _parse_attributes(raw_attrs) if raw_attrs else []
                )
            pos = match.end()
        return pos if pos > i else super().parse_starttag(i)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Advance without tracking line numbers, which are never used."""
        return j

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (box := self._innermost.box).tag == "p" or box.tag in tags_to_close:
            while self._close_one() is not box:
                pass

    def _close_one(self) -> Element:
        element, self._innermost = self._innermost, self._innermost.parent
        self._open_tags[element.tag] -= 1
        if element.box is element and not element.unread:
            self._end_block()
        return element

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def _parse_attributes(raw_attrs: str) -> list[tuple[str, str | None]]:
    pairs = []
    for name, value in _ATTRIBUTE.findall(raw_attrs):
        unquoted = value[1:-1] if value.startswith(('"', "'")) else value
        pairs.append((name.lower(), unescape(unquoted) if value else None))
    return pairs


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style and _HIDDEN_STYLE.search(style))
    )
