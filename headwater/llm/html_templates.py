"""Site template inference using equivalence classes (Arasu and Garcia-Molina, 2003).

A token identifies an element or text block at a given path. Tokens with the same occurrence count
on every page of a host form an equivalence class: they come from the same part of a template.
Classes that are frequent, contain markup and nest properly make up the template, and all other text
is variable content in its slots. The article is the slot with the most text across the host, with a
preference for the slot that follows the headline.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from headwater.llm.html_pages import HEADINGS, PROSE_TAGS, TextBlock, Element, Page

TOKEN_SCHEMA = """
    token bigint, parent bigint, slot bigint, tag string, uses bigint, position bigint, chars bigint
"""
TEMPLATE_SCHEMA = """
    classes array<array<bigint>>, doubtful array<bigint>, records array<bigint>,
    inserts array<bigint>, slots array<bigint>, weights array<double>
"""
# Authors also repeat text, so a line within variable content is ambiguous below this page count.
_MIN_PAGES_PER_LINE = 12
# Weight multiplier for the lead paragraph's slot, and the minimum length of a lead paragraph.
_LEAD_FACTOR, _PARAGRAPH_CHARS = 5, 60
_TEXT_TAG = ""
_CELL_TAGS = frozenset("table tbody td tfoot th thead tr".split())


class TokenStats(NamedTuple):
    """Per-host aggregates for a token. ``vector`` is a hash of its per-page occurrence counts."""

    token: int
    parent: int
    slot: int
    tag: str
    vector: int
    pages: int
    uses: int
    position: float
    chars: int


def extract_page_tokens(page: Page) -> list[list]:
    """Return one ``TOKEN_SCHEMA`` row for each distinct token in a page.

    ``chars`` is the text length excluding links, headings and boilerplate. A text token counts its
    own text, and a slot counts all text assigned to it.
    """
    rows, slots = {}, _map_elements_to_slots(page)
    for element in page.elements[1:]:
        row = [
            element.path,
            element.parent.path,
            element.path,
            element.tag,
            0,
            element.position,
            0,
        ]
        rows.setdefault(element.path, row)[4] += 1
    for block in page.blocks:
        slot = slots[block.element].path
        row = [block.token, block.element.path, slot, _TEXT_TAG, 0, block.position, 0]
        rows.setdefault(block.token, row)[4] += 1
        if not block.element.is_furniture and block.element.tag not in HEADINGS:
            for token in rows.keys() & (block.token, slot):
                rows[token][6] += block.plain_chars
    return list(rows.values())


@dataclass(frozen=True)
class Template:
    """The structure shared by a host's pages. Empty for hosts with too few pages.

    ``classes`` lists the tokens of each valid equivalence class in order. ``doubtful`` marks the
    ambiguous lines among them, which are kept when inside the article. ``records`` are repeated
    elements with multiple fields, such as comments and teasers. ``inserts`` are leaf divs that
    occur at most once per page; among paragraphs they are treated as ads or notices. ``weights``
    measure the amount of variable text in each of the ``slots``.
    """

    classes: Sequence[Sequence[int]] = ()
    doubtful: Sequence[int] = ()
    records: Sequence[int] = ()
    inserts: Sequence[int] = ()
    slots: Sequence[int] = ()
    weights: Sequence[float] = ()

    @classmethod
    def deduce(cls, tokens: Sequence[TokenStats]) -> Self:
        """Infer the template from the frequent tokens of one host."""
        by_token = {token.token: token for token in tokens}
        by_vector = defaultdict(list)
        for token in sorted(tokens, key=lambda token: (token.position, token.token)):
            by_vector[token.vector].append(token)
        classes = [
            members
            for members in by_vector.values()
            if _is_valid_class(members, by_token)
        ]

        text_tokens = [
            token for members in classes for token in members if token.tag == _TEXT_TAG
        ]
        embedded_tokens = (
            t
            for t in text_tokens
            if _get_occurrence_vector(by_token, t.parent) != t.vector
        )
        chars = {
            token.token: token.chars
            for token in tokens
            if token.tag != _TEXT_TAG and token.chars
        }
        for token in text_tokens:
            if token.slot in chars:
                chars[token.slot] -= token.chars
        singleton_divs = (t for t in tokens if t.tag == "div" and t.uses == t.pages)
        parents = {token.parent for token in tokens if token.tag != _TEXT_TAG}
        return cls(
            classes=[[token.token for token in members] for members in classes],
            doubtful=[
                t.token for t in embedded_tokens if t.pages < _MIN_PAGES_PER_LINE
            ],
            records=[
                members[0].token
                for members in classes
                if _is_record_class(members, by_token)
            ],
            inserts=[
                token.token for token in singleton_divs if token.token not in parents
            ],
            slots=list(chars),
            weights=[
                _content_weight(chars[key], by_token[key].pages, by_token[key].uses)
                for key in chars
            ],
        )

    def refined(self, section: Self, page: Page) -> Self:
        """Return the template for a page that is also covered by the ``section`` template.

        If this template contains the slot of the page's article, the two are merged. Otherwise the
        section has its own layout, and its template is used alone.
        """
        texts = set(self.main_blocks(page))
        slots = _map_elements_to_slots(page)
        known_slots = set(self.slots)
        article = [
            b
            for b in page.blocks
            if b.text in texts and slots[b.element].path in known_slots
        ]
        if all(block.element.tag in HEADINGS for block in article):
            return section
        anchor_block = max(
            article, key=lambda b: (b.element.tag == "h1", b.plain_chars)
        )
        if anchor_block.token in section._fixed_tokens(page):
            # The section holds duplicates of one article, which would be mistaken for template.
            return self
        known_tokens = {token for members in self.classes for token in members}
        return replace(
            self,
            classes=[*self.classes, *section.classes],
            doubtful=[
                *self.doubtful,
                *(t for t in section.doubtful if t not in known_tokens),
            ],
            records=[
                *self.records,
                *(t for t in section.records if t not in known_tokens),
            ],
            inserts=[
                *self.inserts,
                *(t for t in section.inserts if t not in known_slots),
            ],
            slots=[*section.slots, *self.slots],
            weights=[*section.weights, *self.weights],
        )

    def main_blocks(self, page: Page) -> list[str]:
        """Return the article's text blocks: its headline and the content of the top-ranked slot."""
        fixed, excluded = self._fixed_tokens(page), set()
        for element in page.elements:
            if (
                element.is_furniture
                or element.path in self.records
                or element.parent in excluded
            ):
                excluded.add(element)
        content = [block for block in page.blocks if block.element not in excluded]
        variable_blocks = [block for block in content if block.token not in fixed]
        if not variable_blocks:
            # An article duplicated across many pages looks like template, so retry without classes.
            return replace(self, classes=()).main_blocks(page) if content else []

        # Without a template, a headline inside a header is indistinguishable from the site name.
        eligible = page.blocks if self.classes else variable_blocks
        titles = [b for b in eligible if b.element.tag == "h1" and b.token not in fixed]
        containers = self._article(page, variable_blocks, titles, excluded)
        subtree = _get_subtree_elements(page, containers)
        drop_tokens = fixed.difference(self.doubtful)
        body = [
            b for b in content if b.element in subtree and b.token not in drop_tokens
        ]
        prose_start = next((b.position for b in body if b.element.tag == "p"), math.inf)
        selected = {
            b
            for b in body
            if b.position < prose_start or b.element.path not in self.inserts
        }
        inner_titles = [
            b for b in page.blocks if b.element.tag == "h1" and b.element in subtree
        ]
        if inner_titles and (
            containers[0].tag == "article" or inner_titles[0].token not in fixed
        ):
            selected.add(inner_titles[0])
        elif body and not inner_titles:
            preceding = (
                b for b in variable_blocks if b.position < containers[0].position
            )
            selected.update([b for b in preceding if b.element.tag == "h1"][-1:])
        return [
            block.text for block in sorted(selected, key=lambda block: block.position)
        ]

    def _fixed_tokens(self, page: Page) -> set[int]:
        """Return the tokens of all classes that appear on the page in full, in template order."""
        positions = {
            element.path: element.position for element in reversed(page.elements)
        }
        positions.update(
            (block.token, block.position) for block in reversed(page.blocks)
        )
        fixed = set()
        for members in self.classes:
            matches = [positions[token] for token in members if token in positions]
            if len(matches) == len(members) and matches == sorted(matches):
                fixed.update(members)
        return fixed

    def _article(
        self,
        page: Page,
        blocks: list[TextBlock],
        titles: list[TextBlock],
        excluded: set[Element],
    ) -> list[Element]:
        """Return the article's container element, or the same-path siblings it is split across."""
        slots = _map_elements_to_slots(page)
        chars = Counter()
        chars_by_path = Counter()
        for block in blocks:
            size = 1 if block.element.tag in HEADINGS else block.plain_chars
            chars[slots[block.element]] += size
            chars_by_path[slots[block.element].path] += size
        counts = Counter(element.path for element in chars)
        weights = {
            path: _content_weight(size, 1, counts[path])
            for path, size in chars_by_path.items()
        }
        weights.update(zip(self.slots, self.weights))
        lead_slot = slots.get(_find_lead_paragraph(blocks, titles))

        candidates = [element for element in page.elements if element not in excluded]
        preferred = _get_subtree_elements(
            page, (el for el in candidates if el.tag in ("article", "main"))
        )
        if (
            lead_slot
            and titles
            and titles[0].element in _get_subtree_elements(page, [lead_slot])
        ):
            preferred.add(lead_slot)

        def ranking_key(element: Element) -> tuple:
            factor = _LEAD_FACTOR if element is lead_slot else 1
            weight = weights.get(element.path, -1)
            return element in preferred, factor * weight, factor * chars[element]

        best = ancestor = max(candidates, key=ranking_key)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor or not best.is_named:
            return [ancestor or best]
        return [
            el for el in candidates if (el.path, el.parent) == (best.path, best.parent)
        ]


def _content_weight(chars: int, pages: int, occurrences: int) -> float:
    """Return the geometric mean of chars per page and per occurrence, to downweight short texts."""
    return max(chars, 0) / math.sqrt(pages * occurrences)


def _find_lead_paragraph(
    blocks: list[TextBlock], titles: list[TextBlock]
) -> Element | None:
    """Return the first paragraph-length block's element after the title (or ``h2`` if untitled)."""
    headings = titles or [b for b in blocks if b.element.tag == "h2"]
    start = headings[0].position if headings else math.inf
    body_blocks = (
        b for b in blocks if b.position > start and b.element.tag not in HEADINGS
    )
    return next(
        (b.element for b in body_blocks if b.plain_chars >= _PARAGRAPH_CHARS), None
    )


def _get_occurrence_vector(tokens: dict[int, TokenStats], token: int) -> int | None:
    return tokens[token].vector if token in tokens else None


def _is_valid_class(members: list[TokenStats], tokens: dict[int, TokenStats]) -> bool:
    """Return whether a class has multiple tokens, includes markup and has at most one parent."""
    markup = [token for token in members if token.tag != _TEXT_TAG]
    parent_vectors = {_get_occurrence_vector(tokens, t.parent) for t in markup} - {
        members[0].vector,
        None,
    }
    return len(members) > 1 and bool(markup) and len(parent_vectors) <= 1


def _is_record_class(members: list[TokenStats], tokens: dict[int, TokenStats]) -> bool:
    """Return whether a class repeats within a page and has multiple fields but no heading."""
    first, *rest = members
    fields = [token.tag for token in rest if token.tag != _TEXT_TAG]
    is_repeated = first.parent in tokens and first.uses > tokens[first.parent].uses
    has_fields = len(fields) > 1 and HEADINGS.isdisjoint(fields)
    return is_repeated and has_fields and first.tag in ("article", "div", "li")


def _map_elements_to_slots(page: Page) -> dict[Element, Element]:
    """Map each element to the slot element that its text is assigned to.

    Prose elements and plain table cells inherit their parent's slot, as do sections and leaf
    elements that repeat as siblings.
    """
    root, *descendants = page.elements
    parents = {element.parent for element in descendants}
    sibling_counts = Counter((element.parent, element.path) for element in descendants)
    slots = {root: root}
    for element in descendants:
        tag, is_leaf = element.tag, element not in parents
        is_repeated = (
            sibling_counts[element.parent, element.path] > 1
            and element.parent.tag != "body"
        )
        inherits_slot = (
            tag in PROSE_TAGS
            or (tag in _CELL_TAGS and (is_leaf or tag != "td"))
            or (is_repeated and (is_leaf or tag == "section"))
        )
        slots[element] = slots[element.parent] if inherits_slot else element
    return slots


def _get_subtree_elements(page: Page, roots: Iterable[Element]) -> set[Element]:
    subtree = set(roots)
    subtree.update(element for element in page.elements if element.parent in subtree)
    return subtree
