"""Parse HTML into text blocks with shallow text features (Kohlschütter et al., 2010).

The parser never fails on malformed markup and runs in linear time: unclosed elements are closed
with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not markup, and elements whose content is not prose.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Tags and class, id or role keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Elements that are part of the text flow and are not treated as containers.
_FLOW_TAGS = _HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long digit strings in int(), so treat these references as invalid up front.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{64,};?")
_MIN_WRAPPER_WORDS = 40
_BY_NAME, _BY_MAIN_TAG, _BY_ARTICLE_TAG = 1, 2, 3


class Block(NamedTuple):
    """The text between two block-level tags, with its features.

    ``placement`` is 1 inside the region marked up as main content, -1 outside that region or in
    boilerplate such as navigation, ads and comments, and 0 when the markup gives no signal.
    ``core`` is 1 inside the container with the most non-link body text.
    """

    text: str
    words: int
    link_density: float
    heading: int
    placement: int
    core: int


@dataclass(eq=False, repr=False)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    content: int = 0
    holds_main: bool = False
    holds_title: bool = False
    all_blocks: int = 0
    all_words: float = 0
    own_words: float = 0
    core: bool = False


def extract_text_blocks(page: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(page)
    _propagate_boilerplate_flags(parser.elements)
    candidates = [block for block in parser.blocks if not block.element.furniture]
    max_rank = max(
        (block.element.content for block in candidates if block.plain_words), default=0
    )
    for block in candidates:
        if block.element.content >= max_rank:
            _find_container(block.element).own_words += block.plain_words
    max(parser.elements, key=lambda element: element.own_words).core = True
    for element in parser.elements[1:]:
        element.core |= element.parent.core
    return [
        Block(
            text,
            word_count,
            link_density,
            int(element.block.tag in _HEADING_TAGS),
            (
                -1
                if element.furniture or element.content < max_rank
                else int(max_rank > 0)
            ),
            int(element.core),
        )
        for element, text, word_count, link_density in parser.blocks
    ]


class _RawBlock(NamedTuple):
    element: _Element
    text: str
    words: int
    link_density: float

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


class _BlockParser:
    """Split a page into text blocks and record its elements, parents before children."""

    def __init__(self) -> None:
        root = _Element("")
        root.block = root.container = root
        self.current = root
        self.elements = [root]
        self.open_tags = Counter()
        self.pieces: list[tuple[str, _Element]] = []
        self.blocks: list[_RawBlock] = []
        self.after_break = False

    def read(self, page: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(page, pos):
            self._text(page[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not match[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, pos
                )
                pos = end_tag.start() if end_tag else len(page)
            elif tag:
                self._start(tag, match[3])
        self._text(page[pos:])
        self._flush()

    def _text(self, raw: str) -> None:
        if raw and not self.current.unseen:
            text = (
                html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append((text, self.current))
            self.after_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.current.block.tag, ()):
            self._end(self.current.block.tag)
        if tag in BLOCK_TAGS or (tag == "br" and self.after_break):
            self._flush()
        if tag == "br":
            self._text(" ")
            self.after_break = True
        if tag in VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self.current
        element = _Element(
            tag, parent, parent.block, parent.container, parent.unseen, parent.link
        )
        if tag in BLOCK_TAGS:
            element.block = element
            element.container = parent.container if tag in _FLOW_TAGS else element
        if tag not in ("html", "body"):
            _classify_element(element, attributes)
        self.elements.append(element)
        self.current = element
        self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
        while self.open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return
            if closed.tag in BLOCK_TAGS:
                self._flush()

    def _flush(self) -> None:
        if not self.pieces:
            return
        fragments, self.pieces = self.pieces, []
        if words := "".join(text for text, _ in fragments).split():
            sizes = [len(text.strip()) for text, _ in fragments]
            link_chars = sum(
                n for n, (_, node) in zip(sizes, fragments, strict=True) if node.link
            )
            element = fragments[sizes.index(max(sizes))][1]
            self.blocks.append(
                _RawBlock(element, " ".join(words), len(words), link_chars / sum(sizes))
            )
            element.all_blocks += 1
            element.all_words += self.blocks[-1].plain_words


def _find_container(element: _Element) -> _Element:
    """Return the enclosing container, treating a ``div`` with one text block as a paragraph."""
    block = element.block
    is_paragraph = block.tag == "div" and block.all_blocks == 1
    return block.parent.container if is_paragraph else block.container


def _classify_element(element: _Element, attributes: str) -> None:
    """Set an element's flags and content rank from its own tag and attributes."""
    tag, keywords = element.tag, set()
    if attributes:
        attrs = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        labels = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = {word.lower() for word in _NAME_WORD_PATTERN.findall(labels)}
        element.unseen |= "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        element.link |= tag == "a" and "href" in attrs
    element.unseen |= tag in HIDDEN_TAGS
    element.furniture = tag in BOILERPLATE_TAGS or not keywords.isdisjoint(
        BOILERPLATE_NAMES
    )
    element.holds_main, element.holds_title = tag == "main", tag == "h1"
    keyword_rank = (
        _BY_NAME * (tag in BLOCK_TAGS - _FLOW_TAGS) if keywords & CONTENT_NAMES else 0
    )
    element.content = {"article": _BY_ARTICLE_TAG, "main": _BY_MAIN_TAG}.get(
        tag, keyword_rank
    )


def _propagate_boilerplate_flags(elements: list[_Element]) -> None:
    """Propagate boilerplate flags and content ranks from parents to children.

    An element that wraps the article is not flagged as boilerplate by its own tag or attributes.
    """
    for element in reversed(elements[1:]):
        element.parent.all_blocks += element.all_blocks
        element.parent.all_words += element.all_words
        element.parent.holds_main |= element.holds_main
        element.parent.holds_title |= element.holds_title
    min_words = max(elements[0].all_words / 3, _MIN_WRAPPER_WORDS)
    for element in elements[1:]:
        parent = element.parent
        is_wrapper = element.holds_main or (
            element.holds_title and element.all_words >= min_words
        )
        is_headline = (
            element.tag == "h1" and parent.content and not parent.parent.furniture
        )
        is_boilerplate = parent.furniture or (element.furniture and not is_wrapper)
        element.furniture = is_boilerplate and not is_headline
        element.content = max(element.content, parent.content)
