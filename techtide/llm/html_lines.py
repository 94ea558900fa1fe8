"""Parse possibly malformed HTML into lines of text, classified by their markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not visible page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Elements that contain body text when nested inside an article.
_PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Tags, and tokens in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|textarea|title|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Character references far outside the Unicode range; the longest would make ``unescape`` raise.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Role(IntEnum):
    """Markup-based classification of a line. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    PROSE = 2


class Line(NamedTuple):
    """The text of one block, with character references decoded and whitespace collapsed."""

    text: str
    role: Role


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    unseen: bool = False
    # Boilerplate nesting depth, including this element.
    furniture: int = 0
    content: bool = False
    link: bool = False


@lru_cache(maxsize=4096)
def _child(parent: _Element, tag: str, attribute_text: str) -> _Element:
    """Build a child element from its parent's state and its own tag and attributes."""
    pairs = _ATTRIBUTE.findall(attribute_text.lower())
    attributes = {key: value.strip("\"'") for key, value in pairs}
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    names = {
        name
        for label in labels
        if not label.startswith(("has-", "no-", "with-", "tag-", "category-"))
        for name in re.split("[-_]", label)
    }
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
    # Ignore names on <html> and <body> (page layout) and inside <pre> (syntax highlighting).
    check_names = tag not in ("html", "body") and parent.block != "pre"
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or (check_names and not names.isdisjoint(_BOILERPLATE_NAMES))
        or (not parent.content and (tag == "header" or "header" in labels))
    )
    style = attributes.get("style", "").replace(" ", "")
    hidden = "hidden" in attributes or "display:none" in style
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.unseen
        or hidden
        or tag in _HIDDEN_TAGS
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        0 if is_main else parent.furniture + is_boilerplate,
        parent.content or is_main or is_article,
        parent.link or tag == "a",
    )


class _BlockParser:
    """Collects text into blocks while tracking the stack of open elements."""

    def __init__(self):
        self.blocks: list[tuple[str, _Element, bool]] = []
        self._open, self._depths = [_Element()], Counter()
        self._pieces: list[str] = []
        self._outside_links = False

    def text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            if not (element.link or self._outside_links):
                self._outside_links = any(map(str.isalnum, self._pieces[-1]))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br" and self._open[-1].block == "p":
                self.end("p")
        for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if implied_tag in self._open[-1][:2]:
                self.end(implied_tag)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attribute_text.endswith("/")
        ):
            self._open.append(_child(self._open[-1], tag, attribute_text))
            self._depths[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._depths[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                only_links = not self._outside_links and any(map(str.isalnum, text))
                self.blocks.append((text, self._open[-1], only_links))
            self._pieces, self._outside_links = [], False


def _count_article_wrappers(elements: list[_Element]) -> int:
    """Count the elements wrapping the article that were misclassified as boilerplate.

    A form, an unclosed menu or a layout container named after its sidebar can wrap the article.
    This is detected when removing boilerplate would drop all of the page's text or its headline.
    """
    content = [elem for elem in elements if elem.content]
    retained_tags = {elem.block for elem in elements if not elem.furniture}
    if not retained_tags or "h1" in {elem.block for elem in content} - retained_tags:
        return min((elem.furniture for elem in content), default=0)
    return 0


def read_lines(html: str) -> list[Line]:
    """Extract and classify the visible lines of a page, in document order.

    Paragraphs, headings and similar blocks inside an article or main element are prose. A line is
    boilerplate if it is marked up as a menu, advert, comment or similar, contains only links, or
    falls outside the article on a page that has one. All other lines are unmarked.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    for index in range(0, len(parts), _MARKUP.groups + 1):
        text, *markup = parts[index : index + _MARKUP.groups + 1]
        if text:
            parser.text(text)
        match markup:
            case [_, "/", tag, _]:
                parser.end(tag.lower())
            case [_, "", tag, attribute_text]:
                parser.start(tag.lower(), attribute_text)
    parser.end_block()
    elements = [elem for _, elem, _ in parser.blocks]
    wrapper_depth = _count_article_wrappers(elements)
    has_article = any(
        elem.content and elem.furniture == wrapper_depth for elem in elements
    )

    def classify_line(elem: _Element, only_links: bool) -> Role:
        if elem.furniture > wrapper_depth:
            return Role.FURNITURE
        if elem.content and elem.block in _PROSE_TAGS:
            return Role.PROSE
        outside_article = has_article and not elem.content
        return Role.FURNITURE if outside_article or only_links else Role.UNMARKED

    return [
        Line(text, classify_line(elem, only_links))
        for text, elem, only_links in parser.blocks
    ]
