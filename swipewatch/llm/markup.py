"""Tokenize an HTML page into the start and end of each block element and the text blocks between them.

A token is a hash of its content and its ancestor path, so the same tag or text gets different tokens in different
contexts, such as a menu and an article. Similar sibling containers are distinguished by their relative position.
Malformed markup is parsed on a best-effort basis and never raises an error.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# HTML elements grouped by parsing behavior. Other elements are inline, unless their name contains a hyphen.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that structure body text. All other block elements are layout containers.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Open elements that a start tag implicitly closes. Every block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Tags and keywords that indicate boilerplate. A class, id or role matches only if all its other words are layout
# terms, so "share-bar" matches but "share-price" does not.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container entry form global icons inner item left links list
    main page panel post posts primary right secondary section site slot top unit wrap wrapper""".split()
)
CONTENT, HEADER, FURNITURE = range(3)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block element. ``start`` and ``end`` are indices into the page's tokens.

    ``family`` is a hash of its path, and ``repeats`` is true if that path occurs more than once on the page.
    ``token`` also encodes its position among similar sibling containers. ``box`` is the nearest layout container,
    possibly the element itself, and ``slot`` is the container its text is attributed to.
    """

    tag: str
    name: str
    kind: int
    parent: Element | None
    start: int
    end: int = 0
    n_chars: int = 0
    has_children: bool = False
    has_landmark: bool = False
    family: int = 0
    repeats: bool = False
    token: int = 0
    box: Element | None = None
    slot: Element | None = None

    def holds(self, position: int) -> bool:
        return self.start <= position <= self.end


@dataclass
class Block:
    """Whitespace-normalized text between block boundaries or line breaks. ``n_linked`` counts characters in links."""

    position: int
    owner: Element
    text: str
    n_linked: int

    @property
    def prose(self) -> int:
        """The number of characters outside links, or 0 if the owning element is not classified as content."""
        return (
            max(0, len(self.text) - self.n_linked) if self.owner.kind == CONTENT else 0
        )


class Page:
    """A parsed HTML page with its ``tokens``, ``elements`` and text ``blocks``, each in document order."""

    def __init__(self, source: bytes) -> None:
        self.root = Element("body", "", CONTENT, None, start=0)
        self.tokens, self.elements, self.blocks = [0], [self.root], []
        self._current, self._open = self.root, Counter()
        self._texts = []
        self._n_linked = 0
        self._in_link = False
        # Track the inline element whose text is being skipped: its tag, nesting depth and enclosing block element.
        self._muting, self._muted_depth, self._muted_in = "", 0, self.root
        self._read(
            _OVERLONG_REFERENCE.sub(
                "\N{REPLACEMENT CHARACTER}", source.decode("utf-8-sig", "replace")
            )
        )
        for element in self.elements[1:]:
            # A form, "sidebar-layout" or unclosed menu that wraps the whole page is not boilerplate.
            if (
                element.has_landmark
                and 2 * element.n_chars > self.root.n_chars
                and element.kind == FURNITURE
            ):
                element.kind = CONTENT
            element.kind = max(element.kind, element.parent.kind)
        self._assign_roles()

    def _assign_roles(self) -> None:
        """Assign tokens, ``box`` and ``slot`` after parsing, since they depend on an element's siblings."""
        self.root.box = self.root.slot = self.root
        for element in self.elements[1:]:
            element.family = _token(
                f"<{element.tag} {element.name} {element.has_children}",
                element.parent.family,
            )
        path_counts = Counter([element.family for element in self.elements])
        sibling_counts = Counter(
            [(element.parent, element.family) for element in self.elements]
        )
        seen = Counter()
        for element in self.elements[1:]:
            parent = element.parent
            is_container = element.tag not in PROSE_TAGS
            ordinal = ""
            n_similar = sibling_counts[parent, element.family]
            is_repeated_item = n_similar > 1 and (
                element.name or element.tag == "section" or not element.has_children
            )
            is_slot = (
                is_container
                and parent.slot.tag != "article"
                and (element.tag == "article" or not is_repeated_item)
            )
            if is_slot and n_similar > 1:
                seen[parent, element.family] += 1
                ordinal = f"{seen[parent, element.family]} of {n_similar}"
            element.box, element.slot = element if is_container else parent.box, (
                element if is_slot else parent.slot
            )
            element.token = self.tokens[element.start] = _token(
                f"{element.family} {ordinal}", parent.token
            )
            element.repeats = path_counts[element.family] > 1
        for element in self.elements:
            self.tokens[element.end] = element.token ^ 1
        for block in self.blocks:
            self.tokens[block.position] = _token(f">{block.text}", block.owner.token)

    def _read(self, source: str) -> None:
        offset = 0
        while match := _MARKUP.search(source, offset):
            self._text(source[offset : match.start()])
            offset, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in _BREAK_TAGS:
                self._end_block()
            elif closing:
                self._end_tag(tag)
            elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    source, offset
                )
                offset = end_match.start() if end_match else len(source)
            elif tag and tag not in _VOID_TAGS:
                self._start_tag(tag, attributes)
        self._text(source[offset:])
        self._end_block()
        while self._current:
            self._close()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._muted_depth:
            self._texts.append(html.unescape(raw_text))
            self._n_linked += len(self._texts[-1].strip()) if self._in_link else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        name, kind = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            self._current = Element(tag, name, kind, self._current, len(self.tokens))
            self._open[tag] += 1
            self.elements.append(self._current)
            self.tokens.append(0)
        elif self._muted_depth:
            self._muted_depth += tag == self._muting
        elif (
            kind == FURNITURE and not attributes.endswith("/") and not self._open["pre"]
        ):
            self._muting, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            n_open = self._open[tag]
            while n_open and self._open[tag] == n_open:
                self._close()
        elif self._muted_depth:
            self._muted_depth -= tag == self._muting
        elif tag == "a":
            self._in_link = False

    def _close(self) -> None:
        element = self._current
        parent = self._current.parent
        element.end = len(self.tokens)
        self.tokens.append(0)
        self._open[element.tag] -= 1
        self._current = parent
        if element is self._muted_in:
            self._muted_depth = 0
        if element.tag in ("li", "nav", "p"):
            self._in_link = False
        if parent:
            parent.n_chars += element.n_chars
            parent.has_children = True
            parent.has_landmark |= element.has_landmark or element.tag in ("main", "h1")

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                Block(len(self.tokens), self._current, text, self._n_linked)
            )
            self.tokens.append(0)
            self._current.n_chars += len(text)
        self._texts, self._n_linked = [], 0


def _token(content: str, parent_hash: int) -> int:
    return xxhash.xxh64_intdigest(content.encode(), parent_hash) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's normalized name, which is stable across pages, and the kind inferred from its markup."""
    names = []
    kind = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else HEADER if tag == "header" else CONTENT
    )
    if attributes:
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
            kind = FURNITURE
        # Ignore names on inline elements so they never remove words from a sentence. Also ignore heading ids, which
        # are generated from the heading text.
        if tag in _BLOCK_TAGS or "-" in tag:
            keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
            names = " ".join(values.get(key, "") for key in keys).split()
    return (
        (_SERIAL_NUMBER.sub("", names[0]), max(kind, *map(_classify_name, names)))
        if names
        else ("", kind)
    )


def _classify_name(name: str) -> int:
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
    return (
        HEADER
        if words == {"header"}
        else FURNITURE if words and words <= _BOILERPLATE_WORDS else CONTENT
    )
