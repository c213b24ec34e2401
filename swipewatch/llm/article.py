"""Main content extraction: find the template slot that contains a page's article and extract its text.

Not all non-template content is article text: ads, teasers and reader comments also vary between pages. The
template records the mean prose length of each slot across the host's pages, and the first slot with enough prose is
selected. This locates very short articles in the same slot as the host's longer ones, regardless of tag names.
Only pages without a template fall back to their own prose and markup.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from operator import attrgetter

from swipewatch.llm.markup import CONTENT, HEADER, PROSE_TAGS, Block, Element, Page

# Minimum prose length of a candidate article slot, relative to the slot with the most prose.
MIN_PROSE_RATIO = 1 / 3
# Minimum prose length for a slot in the same family to count as a continuation of the article.
MIN_CONTINUATION_CHARS = 200
# Link density above which a list or container is a menu. Applies only when the article has no element of its own.
MENU_LINK_DENSITY = 0.6
# Maximum length of a signature line (author name or date) next to a headline or reader comment.
MAX_SIGNATURE_CHARS = 60

_POSITION = attrgetter("position")


def count_prose_chars_by_slot(page: Page) -> Counter[Element]:
    """Count a page's prose characters per slot, excluding menus, marked boilerplate and reader comments."""
    comment_positions = _find_comment_positions(page)
    prose_chars = Counter()
    for block in page.blocks:
        if block.prose and block.position not in comment_positions:
            prose_chars[block.owner.slot] += block.prose
    return prose_chars


def extract_article_text(
    page: Page, variable_blocks: Sequence[Block], mean_prose: Mapping[int, float]
) -> str:
    """Extract the article text, given the non-template blocks and the mean prose length of matched elements."""
    # A template is needed to distinguish the static site header from the variable article header.
    content = [
        block
        for block in variable_blocks
        if block.owner.kind <= (HEADER if mean_prose else CONTENT)
    ]
    slots = (not mean_prose and _find_article_element(page)) or _find_article_slots(
        page, content, mean_prose
    )
    variable_positions = set(map(_POSITION, variable_blocks))
    comment_positions = _find_comment_positions(page)

    def is_boilerplate(block: Block) -> bool:
        """Return true for static template text, except recurring headings, paragraphs or labels of the article."""
        container = block.owner.box
        is_standalone = block.owner is container or (
            container.tag == "div" and not _blocks_within(variable_blocks, container)
        )
        return (
            block.position not in variable_positions
            and is_standalone
            and not container.repeats
        )

    def is_article_block(block: Block) -> bool:
        is_lead = block.owner.tag in PROSE_TAGS or len(block.text) > MAX_SIGNATURE_CHARS
        return (
            block.owner.kind == CONTENT or (block.owner.kind == HEADER and is_lead)
        ) and not is_boilerplate(block)

    if page.root in slots:
        article_blocks = _remove_menus(list(filter(is_article_block, content)))
    else:
        article_blocks = [
            block
            for slot in slots
            for block in _blocks_within(page.blocks, slot)
            if is_article_block(block)
        ]
        if article_blocks and not any(
            block.owner.tag == "h1" for block in article_blocks
        ):
            article_blocks[:0] = _find_headline_and_lead(
                [block for block in content if block.position < slots[0].start]
            )
    return " ".join(
        block.text
        for block in article_blocks
        if block.position not in comment_positions
    )


def _find_article_slots(
    page: Page, content: Sequence[Block], mean_prose: Mapping[int, float]
) -> list[Element]:
    """Return the first slot with enough prose at or after the headline, plus any continuation slots."""
    main = next(
        (element for element in page.elements if element.tag == "main"), page.root
    )
    headlines = (
        block for block in _blocks_within(content, main) if block.owner.tag == "h1"
    )
    headline = min(headlines, key=lambda block: block.owner.kind, default=None)
    page_prose = count_prose_chars_by_slot(page)
    min_position = headline.position if headline else 0
    scores = {
        slot: mean_prose.get(slot.token, page_prose[slot])
        for slot in page.elements
        if slot.slot is slot
        and slot.kind == CONTENT
        and main.holds(slot.start)
        and slot.end >= min_position
        if not slot.n_chars or _blocks_within(content, slot)
    }
    if not scores:
        return []
    top_slot = max(scores, key=scores.get)
    min_score = MIN_PROSE_RATIO * scores[top_slot]
    first = next(
        slot
        for slot in scores
        if slot is top_slot or (scores[slot] >= min_score and slot is not page.root)
    )

    # An ancestor that starts with the headline is the full article, even if its text spans several containers.
    ancestor = first
    while not (ancestor.holds(min_position) and ancestor.holds(top_slot.start)):
        ancestor = ancestor.parent
    if (
        ancestor is not first
        and ancestor is not page.root
        and _blocks_within(content, ancestor)[0] is headline
    ):
        return [ancestor]
    continuations = (
        slot
        for slot in scores
        if slot.family == first.family and slot.start > first.end
    )
    return [
        first,
        *(
            slot
            for slot in continuations
            if first.name or page_prose[slot] >= max(min_score, MIN_CONTINUATION_CHARS)
        ),
    ]


def _blocks_within(blocks: Sequence[Block], element: Element) -> Sequence[Block]:
    return blocks[
        bisect_left(blocks, element.start, key=_POSITION) : bisect_left(
            blocks, element.end, key=_POSITION
        )
    ]


def _find_article_element(page: Page) -> list[Element]:
    """Return the page's only ``article`` element, or the longest one containing a headline or most of the text."""
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and element.kind == CONTENT
    ]
    if len(articles) > 1:
        articles = [
            element
            for element in articles
            if element.has_landmark or 2 * element.n_chars > page.root.n_chars
        ]
    return (
        [max(articles, key=lambda element: (element.has_landmark, element.n_chars))]
        if articles
        else []
    )


def _remove_menus(blocks: Sequence[Block]) -> list[Block]:
    """Drop lists and slots with high link density. Linked headings and paragraphs within prose are kept."""

    def get_group_key(block: Block) -> Element:
        return block.owner.parent if block.owner.tag == "li" else block.owner.slot

    excess_link_chars = Counter()
    for block in blocks:
        excess_link_chars[
            get_group_key(block)
        ] += block.n_linked - MENU_LINK_DENSITY * len(block.text)
    return [block for block in blocks if excess_link_chars[get_group_key(block)] <= 0]


def _find_comment_positions(page: Page) -> set[int]:
    """Return the block positions of reader comments: repeated containers after the body, each with a signature line.

    Containers marked up as part of the article, or whose signature lines are numbered sequentially, are excluded.
    """
    entries_by_family = defaultdict(list)
    positions = set()
    for element in page.elements:
        is_unmarked = element.tag in ("div", "li") and element.slot.tag != "article"
        if (
            element.repeats
            and element.n_chars
            and element.has_children
            and (is_unmarked or element.tag == "article")
        ):
            entries_by_family[element.family].append(element)
    for entries in entries_by_family.values():
        entry_blocks, last = [
            _blocks_within(page.blocks, entry) for entry in entries
        ], entries[-1]
        signatures = [
            _extract_signature(blocks[0], blocks[-1]) for blocks in entry_blocks
        ]
        if not all(signatures) or any(entry.has_landmark for entry in entries):
            continue
        body = [
            block
            for block in page.blocks
            if block.owner.tag == "p" or block.prose > MAX_SIGNATURE_CHARS
        ]
        is_numbered = all(
            str(n) in re.findall(r"[1-9]\d*", line)
            for n, line in enumerate(signatures, 1)
        )
        body_continues = any(
            block.prose and block.position > last.end
            for block in _blocks_within(body, last.parent.box)
        )
        if (
            body
            and body[0].position < entries[0].start
            and not is_numbered
            and not body_continues
        ):
            positions.update(
                block.position for blocks in entry_blocks for block in blocks
            )
    return positions


def _extract_signature(first: Block, last: Block) -> str:
    """Return the short standalone line at the start or end of an entry, or an empty string if there is none."""
    for block in (first, last) if first.owner.family != last.owner.family else ():
        is_standalone = block.owner.tag in ("address", "article", "div") or (
            block.owner.tag == "p" and block.owner.name
        )
        if is_standalone and len(block.text) <= MAX_SIGNATURE_CHARS:
            return block.text
    return ""


def _find_headline_and_lead(preceding_blocks: Sequence[Block]) -> list[Block]:
    """Return the last ``h1`` before the article slot and the paragraphs that follow it."""
    headlines = [block.owner for block in preceding_blocks if block.owner.tag == "h1"]
    start = headlines[-1].start if headlines else float("inf")
    return [
        block
        for block in preceding_blocks
        if block.position > start and block.owner.tag in ("h1", "p")
    ]
