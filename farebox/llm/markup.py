"""Parse possibly malformed HTML into elements and a sequence of tag and text fragments."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Inline elements, block-level text elements, and void elements (which have no content).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset("blockquote br dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that can appear inside a paragraph, but whose content is not part of the page text.
EMBEDDED_TAGS = frozenset("button iframe noscript select svg template".split())
# Characters per word, used to estimate word counts for languages written without spaces.
MAX_WORD_LENGTH = 16


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Word counts exclude descendants, and the root has an empty name."""

    name: str
    attributes: str
    parent: Element | None
    in_link: bool = False
    words: int = 0
    linked_words: int = 0


class Fragment(NamedTuple):
    """A tag of `element`, or a run of `count` words directly inside it."""

    element: Element
    is_tag: bool
    count: int
    text: str


class Page:
    """A parsed HTML page.

    `elements` lists parents before their children. `pieces` holds the tag and text fragments,
    excluding comments, scripts and styles.
    """

    def __init__(self, html: str):
        self._current = Element("", "", None)
        self._open = Counter()
        self.elements, self.pieces = [self._current], []
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, closing, name, attributes = match.groups()
            if name is not None:
                name = name.lower()
                element = (
                    self._close(name) if closing else self._begin(name, attributes)
                )
                separator = "" if name in INLINE_TAGS else " "
                self.pieces.append(
                    Fragment(element or self._leaf(name), True, 1, separator)
                )
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            words = (text := unescape(text)).split()
            count = max(len(words), sum(map(len, words)) // MAX_WORD_LENGTH)
            if self._current.in_link:
                self._current.linked_words += count
            else:
                self._current.words += count
            self.pieces.append(Fragment(self._current, False, count, text))

    def _leaf(self, name: str, attributes: str = "") -> Element:
        parent = self._current
        self.elements.append(
            Element(name, attributes, parent, parent.in_link or name == "a")
        )
        return self.elements[-1]

    def _close(self, name: str) -> Element | None:
        """Close the innermost open `name` element, if any, along with its unclosed descendants."""
        while self._open[name]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.name] -= 1
            if closed.name == name:
                return closed
        return None

    def _begin(self, name: str, attributes: str) -> Element:
        if name in VOID_TAGS or name == "svg" and attributes.endswith("/"):
            return self._leaf(name)
        if name not in INLINE_TAGS and name not in EMBEDDED_TAGS:
            self._close("p")
        if name in ("a", "li") and self._current.name == name:
            self._close(name)
        self._current = self._leaf(name, attributes)
        self._open[name] += 1
        return self._current
