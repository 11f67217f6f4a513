"""Fault-tolerant parsing of HTML into block-level elements and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags, split into prose content and page layout.
PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header html main "
    "menu nav section summary table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_ADVERT_NAMES = frozenset("ad ads advert advertisement".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Maps a start tag to the open elements it implicitly closes, besides paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# An item or cell nested in one of these does not implicitly close an outer item or cell.
_ITEM_SCOPES = ("dl", "ol", "table", "ul")
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Truncate to eight digits: that exceeds every code point, and int() rejects very long strings.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``path`` hashes its and its ancestors' tags and attribute words."""

    tag: str
    path: int
    parent: Self | None = field(repr=False)
    position: int
    is_named: bool = False
    is_furniture: bool = False
    article: Self | None = field(default=None, repr=False)
    chars: int = 0
    link_chars: int = 0
    links: int = 0


class TextBlock(NamedTuple):
    """Text between two block boundaries. ``token`` hashes the text and its element's path."""

    element: Element
    text: str
    token: int
    position: int
    plain_chars: int


class _SkippedElement:
    """An element whose content is skipped. It closes as in a browser, even without an end tag."""

    def __init__(self, tag: str) -> None:
        self.tag, self.open_tags = tag, Counter([tag])

    def is_ended_by_start(self, tag: str) -> bool:
        if self.tag == "p":
            return tag in _BLOCK_TAGS
        is_nested = any(self.open_tags[scope] for scope in _ITEM_SCOPES)
        return self.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()) and not is_nested


class Page:
    """A page's ``elements`` and ``blocks`` in document order, without scripts or hidden content."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", 0, None, 0)]
        self.blocks = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._unread, self._after_break = None, False
        parts = iter(_MARKUP_PATTERN.split(html))
        self._text(next(parts))
        for _, closing_slash, tag, attributes, text in zip(*[parts] * 5):
            if tag and closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._unread:
                self._text(text)
        self._end_block()
        self._mark_furniture()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._unread and self._unread.is_ended_by_start(tag):
            self._unread = None
        if self._unread:
            self._unread.open_tags[tag] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._text(" ")
            self._after_break = True
        elif (
            tag in _SKIPPED_TAGS
            or _is_hidden(tag, attributes)
            or _is_inline_ad(tag, attributes)
        ):
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._unread = _SkippedElement(tag)
        elif tag in _BLOCK_TAGS:
            self._open(tag, _extract_attribute_words(attributes))
        elif "-" in tag and not _BOILERPLATE_NAMES.isdisjoint(words := tag.split("-")):
            self._open(tag, words)
        elif tag == "a":
            self._in_link = True
            self._current.links += 1

    def _end_tag(self, tag: str) -> None:
        if skipped := self._unread:
            if skipped.open_tags[tag]:
                skipped.open_tags[tag] -= 1
                self._unread = skipped if skipped.open_tags[skipped.tag] else None
                return
            if not self._open_tags[tag]:
                return
            self._unread = None
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._end_block()
            target_depth = self._open_tags[tag] - 1
            while 0 <= target_depth < self._open_tags[tag]:
                self._close()

    def _open(self, tag: str, names: list[str]) -> None:
        self._end_block()
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            (top := self._current.tag) == "p" or top in HEADINGS or top in tags_to_close
        ):
            self._close()
        path = _hash(" ".join([f"<{tag}", *names]), self._current.path)
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
            names
        )
        position = self._position()
        self._current = Element(
            tag, path, self._current, position, bool(names), is_boilerplate
        )
        self._current.article = (
            self._current if tag == "article" else self._current.parent.article
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self) -> None:
        self._open_tags[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False

    def _text(self, text: str) -> None:
        self._after_break = self._after_break and text.isspace()
        if "&#" in text:
            text = _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)
        self._pieces.append(unescape(text))
        self._link_chars += self._in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._current
            link_chars = min(self._link_chars, len(text))
            token = _hash(text, element.path)
            self.blocks.append(
                TextBlock(
                    element, text, token, self._position(), len(text) - link_chars
                )
            )
            element.chars += len(text)
            element.link_chars += link_chars
        self._pieces, self._link_chars = [], 0

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _mark_furniture(self) -> None:
        """Set boilerplate flags: clear article wrappers, flag menus, propagate to descendants."""
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links
        first_by_tag = {element.tag: element for element in reversed(descendants)}
        for element in _iter_with_ancestors(
            *map(first_by_tag.get, ("body", "main", "article", "h1"))
        ):
            element.is_furniture &= 2 * element.chars <= root.chars
        # On a main content wrapper, a name like "has-sidebar" describes layout, not boilerplate.
        article = next(
            (el.article for el in descendants if el.tag == "h1" and el.article), None
        )
        for element in _iter_with_ancestors(
            first_by_tag.get("body"), first_by_tag.get("main"), article
        ):
            element.is_furniture &= element.tag in _BOILERPLATE_TAGS
        for element in descendants:
            is_menu = (
                element.links >= _MENU_LINKS
                and element.tag in ("div", "ul", "ol")
                and element.link_chars >= _MENU_LINK_SHARE * element.chars
                and 2 * element.chars <= root.chars
            )
            element.is_furniture |= is_menu or element.parent.is_furniture


def _iter_with_ancestors(*elements: Element | None) -> Iterator[Element]:
    """Yield each element followed by its ancestors."""
    for element in elements:
        while element:
            yield element
            element = element.parent


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }


def _extract_attribute_words(source: str) -> list[str]:
    """Return the words in class, id and role, ignoring digits because they vary between pages."""
    if not source:
        return []
    attributes = _parse_attributes(source)
    values = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    return sorted({name.lower() for name in _NAME_PATTERN.findall(values)})


def _is_inline_ad(tag: str, source: str) -> bool:
    if tag in _BLOCK_TAGS or "ad" not in source.lower():
        return False
    return not _ADVERT_NAMES.isdisjoint(
        _parse_attributes(source).get("class", "").lower().split()
    )


def _is_hidden(tag: str, source: str) -> bool:
    """Return whether an element is hidden. Exempts ``body`` and ``html``, which scripts unhide."""
    source = source.lower()
    if tag in ("body", "html") or ("hidden" not in source and "none" not in source):
        return False
    attributes = _parse_attributes(source)
    style = attributes.get("style", "").replace(" ", "")
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
