"""Lenient HTML parser that extracts text fragments and the elements spanning them, each with a subtree hash."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Raw text elements, whose content is neither markup nor visible text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Void elements, which have no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose start and end tags act as word boundaries.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)

# Elements present in every document, even when their tags are omitted.
DOCUMENT_STRUCTURE_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Matches a comment, declaration, raw text element or tag. Unclosed markup consumes the rest, keeping matching linear.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*+>?
        | ({"|".join(RAW_TAGS)})(?=[\s/>]) {ATTRIBUTES} (?: (?<=/)> | .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z) )
        | (/?)([a-z][^\s/>]*+)({ATTRIBUTES})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text fragments from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: str
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


class Outline:
    """A parsed page: its unescaped text fragments (``pieces``) and the ``elements`` that contain text, in post-order.

    An element's ``digest`` hashes the tags and words in its subtree, plus the tags of its ancestors. Attributes are
    excluded because they vary across pages in otherwise identical menus.
    """

    def __init__(self, html: str, seed: int = 0):
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0, digest=seed)]
        self._open_blocks = [self._open[0]]
        self._open_tags: Counter[str] = Counter()

        parts = MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(slash))
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        self.pieces.append(text := unescape(text))
        if words := text.split():
            self._open[-1].content.append(" ".join(words))

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.pieces.append(" ")
        if tag in VOID_TAGS or tag in DOCUMENT_STRUCTURE_TAGS:
            return
        if is_end_tag:
            # An unmatched inline end tag must not close the enclosing block.
            while (
                self._open_tags[tag]
                and (is_block or self._open[-1].tag not in BLOCK_TAGS)
                and self._close() != tag
            ):
                pass
            return
        while is_block and self._open_blocks[-1].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        if (
            is_block
            or not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            path_hash = xxhash.xxh3_64_intdigest(tag.encode(), self._open[-1].digest)
            self._open.append(
                Element(tag, attributes, len(self.pieces), digest=path_hash)
            )
            self._open_tags[tag] += 1
            if is_block:
                self._open_blocks.append(self._open[-1])

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
        if element.content:
            element.end = len(self.pieces)
            element.digest = xxhash.xxh3_64_intdigest(
                "\n".join(element.content).encode(), element.digest
            )
            self._open[-1].content.append(f"<{element.digest}>")
            self.elements.append(element)
        return element.tag
