"""Classify the elements of a web page as boilerplate or main content based on its markup.

Markup hints are often unreliable. A form or a class such as sidebar-right may wrap the whole page,
and an article element may be a teaser or a user comment. A hint is therefore trusted only if it is
consistent with where the page's text and headline are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from farebox.llm.markup import EMBEDDED_TAGS, INLINE_TAGS, PROSE_TAGS, Element, Page

# Tags that group related text blocks, and all tags with their own token name; the rest are "other".
LIST_TAGS = frozenset("dl figure ol table tbody tr ul".split())
KNOWN_TAGS = (
    INLINE_TAGS
    | PROSE_TAGS
    | LIST_TAGS
    | {"article", "body", "div", "img", "main", "section"}
)

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies footer gdpr masthead nav navbar newsletter pagination popup promo "
    "replies sidebar sponsored toolbar widget".split()
)
# Words that may also name a topic. They indicate boilerplate only if all other words in the label
# are NEUTRAL_WORDS, or if the element is mostly links.
AMBIGUOUS_WORDS = frozenset(
    "alert banner consent dialog header menu modal navigation notice related share social sponsor "
    "subscribe".split()
)
NEUTRAL_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content icons inline inner left "
    "links list main media page panel post posts right section site stories this top wrap "
    "wrapper".split()
)
LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# A class such as has-sidebar or comments-open describes an element's contents, not what it is.
MODIFIER_LABEL_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]|comments[-_](?:open|closed|enabled)"
)
LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
MAIN_ROLE_PATTERN = re.compile(
    r"""\b(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody)\b"""
)
# One part of a page dominates another if their ratio of non-link words exceeds this value.
DOMINANCE_RATIO = 4


class Token(NamedTuple):
    """A tag of `element`, or a run of `count` words inside it.

    For a tag, `name` is the element's name, "links" for a block that is mostly links, or
    "furniture" for a collapsed boilerplate subtree. For text, it is "a" inside a link, otherwise
    the enclosing block's name. `in_content` is None if the markup identifies no main content.
    """

    is_tag: bool
    name: str
    in_content: bool | None
    count: int
    text: str
    element: Element


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _sum_subtrees(
    page: Page, value_fn: Callable[[Element], int], stop_at: Collection[Element] = ()
) -> Counter:
    """Sum `value_fn` over each subtree. Totals of `stop_at` elements do not propagate upward."""
    sums = Counter()
    for element in reversed(page.elements):
        sums[element] += value_fn(element)
        if element not in stop_at:
            sums[element.parent] += sums[element]
    return sums


def _collect_subtrees(page: Page, roots: Collection[Element]) -> set[Element]:
    collected = set(roots)
    collected.update(
        element for element in page.elements if element.parent in collected
    )
    return collected


def _is_main(element: Element) -> bool:
    return element.name == "main" or bool(MAIN_ROLE_PATTERN.search(element.attributes))


def _is_hidden(element: Element) -> bool:
    flags = QUOTED_VALUE_PATTERN.sub("", element.attributes).split()
    hidden = "hidden" in flags or DISPLAY_NONE_PATTERN.search(element.attributes)
    return (
        element.name in EMBEDDED_TAGS
        or bool(hidden)
        and element.name not in ("html", "body")
    )


def _has_boilerplate_label(
    element: Element, is_link_heavy: bool, in_landmark: bool
) -> bool:
    """Return whether an element's class, id or role identifies it as boilerplate."""
    for label in " ".join(LABEL_ATTRIBUTE_PATTERN.findall(element.attributes)).split():
        words = set(map(str.lower, LABEL_WORD_PATTERN.findall(label)))
        # An article's own header holds its headline, so it is not boilerplate.
        ambiguous = words & AMBIGUOUS_WORDS - ({"header"} if in_landmark else set())
        is_confirmed = ambiguous and (
            is_link_heavy or words <= ambiguous | NEUTRAL_WORDS
        )
        if (
            is_confirmed or words & BOILERPLATE_WORDS
        ) and not MODIFIER_LABEL_PATTERN.search(label):
            return element.name not in ("html", "body")
    return False


def _find_boilerplate(page: Page, link_heavy: Collection[Element]) -> set[Element]:
    """Return the elements flagged as boilerplate, excluding wrappers around the main content."""
    hidden = set(filter(_is_hidden, page.elements))
    main_elements = set(filter(_is_main, page.elements)) - _collect_subtrees(
        page, hidden
    )
    landmarks = {
        element for element in page.elements if element.name == "article"
    } | main_elements
    in_landmark = _collect_subtrees(page, landmarks)
    flagged = {
        element
        for element in page.elements
        if (
            element.name in BOILERPLATE_TAGS
            and not (element.name == "header" and element in in_landmark)
        )
        or (
            element.attributes
            and _has_boilerplate_label(
                element, element in link_heavy, element in in_landmark
            )
        )
    }
    main_counts = _sum_subtrees(page, main_elements.__contains__)
    flagged = {element for element in flagged if not main_counts[element]} | hidden

    word_counts = _sum_subtrees(page, lambda element: element.words, flagged)
    headline_counts = _sum_subtrees(page, lambda element: element.name == "h1", flagged)
    landmark_counts = _sum_subtrees(
        page, lambda element: element in landmarks and word_counts[element] > 0, flagged
    )
    definite_boilerplate = _collect_subtrees(
        page, hidden | {e for e in flagged if e.name in BOILERPLATE_TAGS - {"form"}}
    )
    root = page.elements[0]

    def wraps_content(element: Element) -> bool:
        if headline_counts[element]:
            return word_counts[element] > word_counts[root]
        rest_is_content = (
            landmark_counts[root]
            or headline_counts[root]
            and word_counts[root] > DOMINANCE_RATIO**2
        )
        return (
            word_counts[element]
            > DOMINANCE_RATIO * max(word_counts[root], DOMINANCE_RATIO)
            and not rest_is_content
        )

    candidates = (
        e for e in page.elements if e in flagged and e not in definite_boilerplate
    )
    wrappers = filter(wraps_content, candidates)
    wrapper = max(
        wrappers, key=lambda e: (headline_counts[e] > 0, word_counts[e]), default=None
    )
    return flagged.difference(iter_self_and_ancestors(wrapper))


def _find_content(
    page: Page, boilerplate: set[Element]
) -> tuple[list[Element], list[Element]]:
    """Return the main content elements and the nested articles treated as user replies."""
    excluded = _collect_subtrees(page, boilerplate)
    retained = [element for element in page.elements if element not in excluded]
    articles = {element for element in retained if element.name == "article"}
    own_word_counts = _sum_subtrees(
        page, lambda element: element.words, boilerplate | articles
    )
    # An article with no text of its own is only a wrapper, so its children are not replies.
    in_article = _collect_subtrees(
        page, [article for article in articles if own_word_counts[article]]
    )
    replies = [article for article in articles if article.parent in in_article]
    word_counts = _sum_subtrees(
        page, lambda element: element.words, boilerplate.union(replies)
    )

    main_elements = [
        element for element in retained if word_counts[element] and _is_main(element)
    ]
    scope = max(main_elements, key=word_counts.get, default=page.elements[0])
    eligible = (
        _collect_subtrees(page, [scope]) | set(iter_self_and_ancestors(scope))
    ) & articles.difference(replies)
    headline = next((element for element in retained if element.name == "h1"), None)
    for article in eligible.intersection(iter_self_and_ancestors(headline)):
        if own_word_counts[article] and (
            not main_elements
            or DOMINANCE_RATIO**2 * word_counts[article] >= word_counts[scope]
        ):
            return [article], replies
    min_words = max(word_counts[scope] / (2 if main_elements else DOMINANCE_RATIO), 1)
    return [
        article for article in eligible if own_word_counts[article] >= min_words
    ] or main_elements, replies


def tokenize_html(html: str, trust_marks: bool = True) -> list[Token]:
    """Tokenize a page. If `trust_marks` is false, skip boilerplate and main content detection."""
    page = Page(html)
    excess_link_words = _sum_subtrees(
        page, lambda element: element.linked_words - element.words
    )
    link_heavy = {
        element for element in page.elements if excess_link_words[element] > 0
    }
    boilerplate = _find_boilerplate(page, link_heavy) if trust_marks else set()
    content, replies = _find_content(page, boilerplate) if trust_marks else ([], [])
    excluded = _collect_subtrees(page, boilerplate.union(replies))
    in_content = _collect_subtrees(page, content)

    block_names = {None: "body"}
    for element in page.elements:
        is_block = element.name in KNOWN_TAGS and element.name not in INLINE_TAGS
        block_names[element] = element.name if is_block else block_names[element.parent]
    tokens, collapsed = [], set()
    for element, is_tag, count, text in page.pieces:
        if element in excluded:
            if element in collapsed or element.parent in excluded:
                continue
            name = "furniture"
            collapsed.add(element)
        elif not is_tag:
            name = "a" if element.in_link else block_names[element]
        elif element in link_heavy and element.name not in INLINE_TAGS:
            name = "links"
        else:
            name = element.name if element.name in KNOWN_TAGS else "other"
        is_content = (
            (element.parent if is_tag else element) in in_content if content else None
        )
        tokens.append(Token(is_tag, name, is_content, count, text, element))
    return tokens


def tokens_to_text(tokens: list[Token]) -> str:
    """Join the tokens' text, with single spaces between words and between blocks."""
    return " ".join("".join([token.text for token in tokens]).split())
