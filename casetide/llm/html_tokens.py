"""Tokenize an HTML page into block elements and text blocks, each hashed with its DOM path."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifiers such as "has-sidebar" or "category-social" describe an element's properties, not its role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by role.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_FLOW_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_TABLE_TAGS = set("caption table tbody td tfoot th thead tr".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that commonly indicate boilerplate around an article.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright foot footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share side sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Keywords common in the headings of sections that follow an article.
_TRAILER_WORDS = set(
    "advertisement comment comments related replies reply responses sponsored".split()
)


@dataclass(eq=False)
class Element:
    """A block element spanning the page's text blocks in the range ``[first, end)``.

    ``kind`` is a hash of its path, tag and class/id/role words. ``token`` also distinguishes containers
    of the same kind by position. ``hints`` holds the tag and keywords that flag it as boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    kind: int = 0
    token: int = 0
    named: bool = False
    hints: Set[str] = frozenset()
    article: "Element | None" = None
    first: int = 0
    end: int = 0

    @property
    def is_box(self) -> bool:
        """Whether this is a layout container rather than a text element such as a paragraph or list."""
        return self.tag not in _TEXT_FLOW_TAGS

    @property
    def is_panel(self) -> bool:
        """Whether this is a standalone layout container rather than a table element."""
        return self.is_box and self.tag not in _TABLE_TAGS

    def covers(self, other: "Element") -> bool:
        """Return whether this element contains every text block of ``other``."""
        return self.first <= other.first and other.end <= self.end


class Block(NamedTuple):
    text: str
    linked_chars: int
    element: Element
    token: int

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def opens_trailer(self) -> bool:
        """Whether this is a post-article heading such as "Reader comments" or "Related stories"."""
        return self.is_heading and not _TRAILER_WORDS.isdisjoint(
            _NAME_WORD.findall(self.text.lower())
        )


@dataclass
class Page:
    """A parsed page. ``tokens`` lists all elements and blocks in document order, parents before children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Tokenize a page of any size and depth, tolerating missing or unmatched end tags and truncated input."""
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _extract_attribute_words(attributes: str) -> list[str]:
    """Return the lowercased words in the class, id and role attributes, ignoring modifiers."""
    values = _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
    return [word.lower() for word in _NAME_WORD.findall(values)]


class _PageParser:
    def __init__(self):
        self._open = [Element("body")]
        self._page = Page(elements=self._open.copy())
        self._open_tags = Counter()
        self._kinds = Counter()
        self._texts = []
        self._linked_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric character references: eight digits already exceed the Unicode range,
            # and thousands would hit Python's integer string conversion limit.
            text = unescape(_LONG_NUMBER.sub(r"&#\1", text))
        self._texts.append(text)
        self._linked_chars += len(text) if self._in_link else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _NON_TEXT_TAGS:
            return
        words = _extract_attribute_words(attributes) if attributes else []
        hints = _BOILERPLATE_TAGS.intersection([tag]) | _BOILERPLATE_WORDS.intersection(
            words
        )
        if self._open[-1].article:
            # A header inside an article is content, while nested articles are comments or teasers.
            hints = hints - {"header"} | {tag} & {"article"}
        if attributes and _HIDDEN.search(attributes):
            hints.add("hidden")
        self._in_link |= tag == "a"
        if tag in _INLINE_TAGS and not hints and tag != self._open[-1].tag:
            return
        self._end_block()
        if tag in ("br", "hr") or attributes.endswith("/") and tag not in _INLINE_TAGS:
            return
        while tag not in _INLINE_TAGS and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        self._enter(
            Element(tag, self._open[-1], named=bool(words), hints=hints),
            " ".join([tag, *words]),
        )

    def end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag] or tag in ("p", "br"):
            self._end_block()
            self._in_link = False
        if self._open_tags[tag]:
            while self._close().tag != tag:
                continue

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._close()
        return self._page

    def _enter(self, element: Element, signature: str) -> None:
        element.kind = element.token = _hash(f"<{signature}", element.parent.token)
        if element.is_box:
            element.token = _hash(f"<{self._kinds[element.kind]}", element.kind)
            self._kinds[element.kind] += 1
        element.article = (
            element if element.tag == "article" else element.parent.article
        )
        element.first = len(self._page.blocks)
        self._open.append(element)
        self._open_tags[element.tag] += 1
        self._page.elements.append(element)
        self._page.tokens.append(element.token)

    def _close(self) -> Element:
        element = self._open.pop()
        element.end = len(self._page.blocks)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            block = Block(
                text,
                min(self._linked_chars, len(text)),
                self._open[-1],
                _hash(text, self._open[-1].token),
            )
            self._page.blocks.append(block)
            self._page.tokens.append(block.token)
        self._texts, self._linked_chars = [], 0
