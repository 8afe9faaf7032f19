"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestor
containers with decaying weights. Container scores are then discounted by link density. The
highest-scoring container is selected, along with any siblings that appear to continue the article.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from stationml.llm.arrays import make_sliced_udf
from stationml.llm.html_tree import HEADING_TAGS, Block, Element, parse_page
from stationml.llm.tables import text_or_empty

# Tags, roles and class or id keywords that indicate boilerplate.
_CLUTTER_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CLUTTER_WORDS = frozenset("""
    ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Tags and keywords that indicate article content.
_ARTICLE_TAGS = frozenset(("article", "main"))
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | frozenset("body content main text".split())
# Elements that form all or part of a paragraph, as opposed to containers of paragraphs.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption li ol p pre ul".split()
)
_LINE_TAGS = HEADING_TAGS | frozenset(
    "li p td".split()
)  # Can be a single link without being a menu

_NAMING_ATTRIBUTES = frozenset(("class", "id", "role"))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 2.0
_SIBLING_SHARE = 0.2  # Minimum fraction of the best score needed to include a sibling
_LEAST_SIBLING_SCORE = 4.0  # High enough to exclude a line or two of small print
_MENU_DENSITY = 0.5  # Link density above which a container is treated as a link list


class _Paragraph(NamedTuple):
    box: Element
    text: str
    link_chars: int


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's `main_text`. Rows are processed independently, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Unclosed and unmatched tags
    are tolerated, and there is no limit on nesting depth or page length.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in htmls.to_pylist()], pa.string())

    return pages.withColumn(
        text_col, make_sliced_udf(lambda: extract, "string")(text_or_empty(html_col))
    )


def main_text(html: str) -> str:
    """Return a page's article text and headings in document order, with normalised whitespace."""
    elements, blocks = parse_page(html)
    paragraphs = _extract_paragraphs(blocks, _find_boilerplate(elements, blocks))
    article_elements = _PageScores(elements, paragraphs).article() if paragraphs else ()
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.box in article_elements
    )


def _attribute_words(element: Element) -> set[str]:
    if _NAMING_ATTRIBUTES.isdisjoint(element.attributes):
        return set()
    attribute_text = " ".join(
        [element.attributes.get(name) or "" for name in _NAMING_ATTRIBUTES]
    )
    return {word.lower() for word in _NAME_WORD.findall(attribute_text)}


def _totals(
    elements: list[Element], own: defaultdict[Element, int]
) -> defaultdict[Element, int]:
    """Roll up the per-element counts in ``own`` into subtree totals, in place."""
    for element in reversed(elements[1:]):
        if element in own:
            own[element.parent] += own[element]
    return own


def _holders(elements: Iterable[Element], tag: str) -> set[Element]:
    """Return the elements with the given tag and all their ancestors."""
    ancestors_or_self = set()
    for element in [node for node in elements if node.tag == tag]:
        while element is not None and element not in ancestors_or_self:
            ancestors_or_self.add(element)
            element = element.parent
    return ancestors_or_self


def _count_non_link_chars(
    elements: list[Element], blocks: list[Block]
) -> defaultdict[Element, int]:
    """Count the non-link characters in each element's subtree."""
    char_counts = defaultdict(int)
    for element, text in (fragment for block in blocks for fragment in block):
        char_counts[element] += 0 if element.in_link else len(text.strip())
    return _totals(elements, char_counts)


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return menus, headers, adverts, forms, comments and similar elements, with descendants."""
    contains_main = _holders(elements, "main")
    contains_h1 = _holders(elements, "h1")
    char_counts = None
    boilerplate = set()
    in_article = set()
    in_code = set()
    for element in elements[1:]:
        if element.parent in boilerplate:
            boilerplate.add(element)
            continue
        if element.tag == "pre" or element.parent in in_code:
            in_code.add(element)
            continue
        keywords = _attribute_words(element)
        if (
            element.parent in in_article
            or element.tag == "article"
            or keywords & _STORY_WORDS
        ):
            in_article.add(element)
        boilerplate_hints = keywords & _CLUTTER_WORDS
        if element.tag in _CLUTTER_TAGS:
            boilerplate_hints.add(element.tag)
        if (
            not boilerplate_hints
            or element in contains_main
            or element.tag in ("html", "body")
        ):
            continue
        # Articles have headers too, and some pages wrap everything in a form or a "has-sidebar".
        if boilerplate_hints == {"header"}:
            is_content = element.tag in HEADING_TAGS or (
                element in contains_h1 and element in in_article
            )
        elif element in contains_h1:
            char_counts = char_counts or _count_non_link_chars(elements, blocks)
            is_content = 2 * char_counts[element] > char_counts[elements[0]]
        else:
            is_content = False
        if not is_content:
            boilerplate.add(element)
    return boilerplate


def _extract_paragraphs(
    blocks: list[Block], boilerplate: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for block in blocks:
        fragments = [
            (element, text) for element, text in block if element not in boilerplate
        ]
        if fragments and (
            text := _normalise_whitespace("".join([text for _, text in fragments]))
        ):
            non_link_parts = [
                text for element, text in fragments if not element.in_link
            ]
            non_link_text = (
                _normalise_whitespace(" ".join(non_link_parts))
                if len(non_link_parts) < len(fragments)
                else text
            )
            paragraphs.append(
                _Paragraph(
                    fragments[0][0].box, text, max(len(text) - len(non_link_text), 0)
                )
            )
    return paragraphs


def _normalise_whitespace(text: str) -> str:
    """Trim the text and collapse whitespace to single spaces, splitting only when needed."""
    text = text.strip()
    # The ASCII space is the only whitespace character that counts as printable.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


class _PageScores:
    """Content scores for the elements that contain a page's paragraphs."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]) -> None:
        char_counts, link_char_counts = defaultdict(int), defaultdict(int)
        raw_scores = defaultdict(float)
        self.own_points = {}
        for container, text, link_chars in paragraphs:
            char_counts[container] += len(text)
            link_char_counts[container] += link_chars
            score = (
                min(len(text) / 25, 1)
                + len(text) / 100
                + sum(map(text.count, ",，、،"))
            )
            while container.tag in _TEXT_TAGS:
                container = container.parent.box
            self.own_points[container] = self.own_points.get(container, 0) + score
            for weight, ancestor in zip(
                _ANCESTOR_SHARES, _iter_enclosing_blocks(container)
            ):
                raw_scores[ancestor] += score * weight

        char_counts = _totals(elements, char_counts)
        text_elements = [node for node in elements if node in char_counts]
        link_char_counts = _totals(text_elements, link_char_counts)
        self.density = {
            node: link_char_counts[node] / char_counts[node] for node in text_elements
        }
        self.titles = _holders(text_elements, "h1")
        self.scores = {
            container: total * (1 - self.density[container])
            for container, total in raw_scores.items()
        }
        self.children = defaultdict(list)
        for element in self.density:
            self.children[element.parent].append(element)

    def article(self) -> set[Element]:
        """Return the best container, related siblings and their descendants, except link lists."""
        best = max(
            self.scores,
            key=lambda container: self.scores[container] * self._bonus(container),
        )
        if not self.scores[best]:
            return set()
        article_root = next(
            (
                container
                for container in _iter_enclosing_blocks(best)
                if container.tag == "article"
            ),
            best,
        )
        is_complete = article_root.tag in _ARTICLE_TAGS
        while (
            article_root.parent is not None
            and len(self.children[article_root.parent]) == 1
        ):
            article_root = article_root.parent
            is_complete = is_complete or article_root.tag in _ARTICLE_TAGS
        min_score = max(self.scores[best] * _SIBLING_SHARE, _LEAST_SIBLING_SCORE)
        selected = {
            sibling
            for sibling in self.children[article_root.parent]
            if sibling is article_root
            or self._goes_on(sibling, article_root, is_complete, min_score)
        }
        for element, density in self.density.items():
            if element.parent in selected and (
                element.tag in _LINE_TAGS or density <= _MENU_DENSITY
            ):
                selected.add(element)
        return selected

    def _bonus(self, container: Element) -> float:
        """Return a score multiplier that rewards article hints and having both h1 and p children."""
        is_titled = {"h1", "p"} <= {child.tag for child in self.children[container]}
        return _ARTICLE_BONUS ** (_has_article_hint(container) + is_titled)

    def _goes_on(
        self, sibling: Element, article_root: Element, is_complete: bool, least: float
    ) -> bool:
        """Return whether a sibling is the article's title or a continuation of its text."""
        if sibling.tag == "h1":
            return article_root not in self.titles
        if self.density[sibling] > _MENU_DENSITY:
            return False
        if _is_same_kind(sibling, article_root):
            return True
        if is_complete or (
            article_root in self.titles and sibling.number < article_root.number
        ):
            return False
        if sibling.tag in _TEXT_TAGS:
            return True
        # Count only direct paragraphs, since teasers and comments each have their own container.
        while sibling not in self.own_points and len(self.children[sibling]) == 1:
            (sibling,) = self.children[sibling]
        if article_root not in self.titles and _has_article_hint(article_root.parent):
            return sibling in self.own_points
        return self.own_points.get(sibling, 0) * (1 - self.density[sibling]) >= least


def _iter_enclosing_blocks(element: Element | None) -> Iterator[Element]:
    """Yield an element followed by its block-level ancestors."""
    while element is not None:
        yield element
        element = element.parent and element.parent.box


def _has_article_hint(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or not _ARTICLE_WORDS.isdisjoint(
        _attribute_words(element)
    )


def _is_same_kind(element: Element, other: Element) -> bool:
    """Return whether two elements share a tag and class. Only sections may match without a class."""
    css_class = element.attributes.get("class")
    class_matches = css_class == other.attributes.get("class") and (
        bool(css_class) or element.tag == "section"
    )
    return element.tag == other.tag and class_matches
