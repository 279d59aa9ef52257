"""Remove boilerplate subtrees from a single page and extract the remaining article text.

Frequency counts detect content repeated across a site. They miss boilerplate that differs on every page, such as reader
comments, and find nothing on sites with only one or two pages. Those cases rely on markup heuristics.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection
from itertools import accumulate

from feedwharf.llm.html_outline import BLOCK_TAGS, Element, Outline

# Tags that never contain article content, except for a header inside the article or a form that wraps the page.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

# Keywords that mark a headline container, such as ``post-header``, as article content.
CONTENT_KEYWORDS = frozenset("article content entry post story".split())

# On pages without a marked-up article, a container with multiple links is a menu if its link density reaches this.
MENU_LINK_DENSITY = 0.7

# Tags used for article prose. These elements can repeat across many pages and still be article content.
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)

# Text repeated inside a site's articles is removed unless it exceeds both this length and half of the article.
# In that case the article itself is duplicated.
MAX_NOTICE_LENGTH = 300

ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Page:
    """A parsed HTML page. ``seed`` is mixed into every subtree hash, so subtrees from different sites do not match."""

    def __init__(self, html: str, seed: int = 0):
        outline = Outline(html, seed)
        self._pieces = outline.pieces
        self._elements = outline.elements
        self._whole = Element("", "", 0, len(self._pieces))
        self._headlines, self._articles, self._mains, self._links = (
            _TagPositions([element for element in self._elements if element.tag == tag])
            for tag in ("h1", "article", "main", "a")
        )
        self._size = _Sizes([len(fragment.strip()) for fragment in self._pieces])
        self._furniture = [
            element for element in self._elements if self._is_furniture(element)
        ]
        self._template: list[Element] = []
        self._marked = self._marked_article(self._size.without(self._furniture))
        if not self._marked:
            self._furniture += self._menus()

    def subtrees(self) -> list[Element]:
        """Return the candidate site template blocks: all blocks except the marked-up article and its ancestors."""
        blocks = (element for element in self._elements if element.tag in BLOCK_TAGS)
        return [
            block
            for block in blocks
            if not (self._marked and block.holds(self._marked))
        ]

    def delete_template(
        self, recurring_hashes: Collection[int], sitewide_hashes: Collection[int]
    ) -> int:
        """Remove template subtrees by hash and return the number of characters removed.

        ``sitewide_hashes`` occur on nearly all of the site's pages. ``recurring_hashes`` occur on many, and only remove
        containers outside the article, since a paragraph shared by several articles is content in each of them.
        """
        containers, prose = [], []
        for block in (
            block for block in self.subtrees() if block.digest in recurring_hashes
        ):
            if self._may_be_prose(block):
                prose += [block] if block.digest in sitewide_hashes else []
            elif (
                block.digest in sitewide_hashes
                or block.attributes
                or block.tag in BOILERPLATE_TAGS
            ):
                containers.append(block)
        size = self._size.without(containers)
        is_notice = sum(map(size, _outermost(prose))) <= max(
            MAX_NOTICE_LENGTH, size(self._marked or self._whole) / 2
        )
        self._template = containers + prose if is_notice else containers
        return sum(map(self._size, _outermost(self._template)))

    def article_text(self) -> str:
        """Return the whitespace-normalized article text, excluding the removed template and boilerplate elements."""
        removed = _outermost(self._template + self._furniture)
        fragments = self._pieces.copy()
        article = self._marked or self._unmarked_article(self._size.without(removed))
        for element in removed:
            fragments[element.start : element.end] = [""] * (
                element.end - element.start
            )
        return " ".join("".join(fragments[article.start : article.end]).split())

    def _is_furniture(self, element: Element) -> bool:
        if element.tag not in BOILERPLATE_TAGS and not (
            element.attributes and _has_boilerplate_attributes(element)
        ):
            return False
        if self._headlines.count_in(element) and self._is_in_content(element):
            return False
        return (
            element.tag in BOILERPLATE_TAGS and element.tag != "form"
        ) or not self._is_wrapper(element)

    def _is_in_content(self, element: Element) -> bool:
        has_content_keyword = not CONTENT_KEYWORDS.isdisjoint(
            _words(element.attributes)
        )
        return (
            has_content_keyword
            or self._articles.cover(element)
            or self._mains.cover(element)
        )

    def _menus(self) -> list[Element]:
        non_link_size = self._size.without(self._links.elements)
        paragraphs = _TagPositions(
            [elem for elem in self._elements if elem.tag == "p" and non_link_size(elem)]
        )
        return [
            container
            for container in self._elements
            if container.tag not in PROSE_TAGS and self._links.count_in(container) > 1
            if non_link_size(container)
            <= (1 - MENU_LINK_DENSITY) * self._size(container)
            if not (
                paragraphs.count_in(container)
                or self._headlines.count_in(container)
                or paragraphs.cover(container)
            )
        ]

    def _is_wrapper(self, element: Element) -> bool:
        """Check whether an element wraps the main content, such as a form or a ``has-sidebar`` container."""
        if self._mains.count_in(element) or (
            self._articles.count_in(element) and self._headlines.count_in(element)
        ):
            return True
        content_markers = (
            self._headlines if self._headlines.elements else self._articles
        )
        return self._is_most(element) and 0 < content_markers.count_in(element) == len(
            content_markers.elements
        )

    def _may_be_prose(self, block: Element) -> bool:
        if self._marked:
            return self._marked.holds(block)
        return block.tag in PROSE_TAGS or (
            block.tag not in BOILERPLATE_TAGS and self._is_most(block)
        )

    def _is_most(self, element: Element) -> bool:
        return 2 * self._size(element) > self._size(self._whole)

    def _marked_article(self, size: "_Sizes") -> Element | None:
        """Return the largest ``article`` with a headline, falling back to one that contains most of the text."""
        articles = sorted(filter(size, self._articles.elements), key=size, reverse=True)
        content_root = max(self._mains.elements, key=size, default=self._whole)
        dominant_articles = (
            article for article in articles if 2 * size(article) > size(content_root)
        )
        return next(filter(self._headlines.count_in, articles), None) or next(
            dominant_articles, None
        )

    def _unmarked_article(self, size: "_Sizes") -> Element:
        """Return ``main``, else the headline's nearest ancestor with over a third of the other text, else the page."""
        if mains := list(filter(size, self._mains.elements)):
            return max(mains, key=size)
        if headline := next(filter(size, self._headlines.elements), None):
            threshold = size(headline) + (size(self._whole) - size(headline)) / 3
            blocks = (
                block
                for block in self._elements
                if block.holds(headline) and size(block) > threshold
            )
            return next(blocks, self._whole)
        return self._whole


class _Sizes:
    """Prefix-sum lookup of an element's text length in characters."""

    def __init__(self, fragment_lengths: list[int]):
        self._by_piece = fragment_lengths
        self._ends = [0, *accumulate(fragment_lengths)]

    def __call__(self, element: Element) -> int:
        return self._ends[element.end] - self._ends[element.start]

    def without(self, elements: list[Element]) -> "_Sizes":
        fragment_lengths = self._by_piece.copy()
        for element in _outermost(elements):
            fragment_lengths[element.start : element.end] = [0] * (
                element.end - element.start
            )
        return _Sizes(fragment_lengths)


class _TagPositions:
    """Position index of the elements with a given tag, for containment queries."""

    def __init__(self, elements: list[Element]):
        self.elements = elements
        self._outermost = _outermost(elements)
        self._starts = sorted(element.start for element in elements)

    def count_in(self, element: Element) -> int:
        return bisect_left(self._starts, element.end) - bisect_left(
            self._starts, element.start
        )

    def cover(self, element: Element) -> bool:
        idx = bisect_right(
            self._outermost, element.start, key=lambda other: other.start
        )
        return idx > 0 and self._outermost[idx - 1].holds(element)


def _has_boilerplate_attributes(element: Element) -> bool:
    """Check whether an element's attributes mark it as boilerplate or hidden."""
    for name, value in ATTRIBUTE.findall(element.attributes):
        name = name.lower()
        if name in ("class", "id", "role") and not BOILERPLATE_KEYWORDS.isdisjoint(
            _words(value)
        ):
            return True
        if name == "hidden" or (name == "style" and HIDDEN_STYLE.search(value)):
            return True
    return False


def _words(attribute_text: str) -> list[str]:
    return [word.lower() for word in NAME_WORD.findall(attribute_text)]


def _outermost(elements: list[Element]) -> list[Element]:
    """Return the elements that are not nested in any of the others, in document order."""
    roots: list[Element] = []
    for element in sorted(elements, key=lambda element: (element.start, -element.end)):
        if not roots or not roots[-1].holds(element):
            roots.append(element)
    return roots
