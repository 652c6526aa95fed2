"""Tokenize an HTML page into a flat list of tags and text nodes, each linked to its enclosing element.

The scan runs in linear time and tolerates unclosed elements, unmatched end tags and truncated pages.
"""

import heapq
import html
import operator
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)

# Block elements that contain other blocks, as opposed to paragraphs, headings and list items.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Void elements have no content. Raw text elements may contain anything up to their end tag, but it is not page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")

# Open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is detected by tag name and by keywords in class, id or role. Headers only count outside articles.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset({"article", "entry", "post", "story"})

# Word count multiplier for containers with a title when selecting the core content.
_TITLE_BONUS = 4

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the maximum code point, and thousands would hit Python's integer parsing limit.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Class names such as "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. After parsing, counts include descendants and flags are inherited from ancestors."""

    name: str
    parent: "Element | None" = None
    container: "Element | None" = None
    block: str = "body"
    in_link: bool = False
    classes: str = ""
    in_landmark: bool = False
    landmark: str = ""
    furniture: bool = False
    n_words: int = 0
    n_titles: int = 0
    n_paragraphs: int = 0
    n_leads: int = 0

    def holder(self) -> "Element":
        """Return this element if it is a container, otherwise its nearest container ancestor."""
        return (
            self
            if self.name in _CONTAINER_TAGS or self.container is None
            else self.container
        )


class Token(NamedTuple):
    """A start or end ``tag``, or a ``text`` node with its character references still encoded."""

    element: Element
    tag: str
    text: str = ""
    n_words: int = 0


class Page(NamedTuple):
    """A parsed page: tokens in document order and two content regions as sets of elements.

    ``article`` is identified by semantic markup and may be empty. ``core`` is the region with the highest text density.
    """

    tokens: list[Token]
    article: set[Element]
    core: set[Element]


def _create_element(name: str, raw_attributes: str, parent: Element) -> Element:
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    block = name if name in BLOCK_TAGS else parent.block
    in_link = parent.in_link or name == "a"
    element = Element(
        name, parent, parent.holder(), block, in_link, attributes.get("class", "")
    )
    names = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    words = (
        {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        if names
        else set()
    )
    if (role := attributes.get("role", name)) in ("article", "main"):
        element.landmark = role
    element.in_landmark = parent.in_landmark or bool(element.landmark)
    is_header = (name == "header" or "header" in words) and words.isdisjoint(
        _ARTICLE_KEYWORDS
    )
    element.furniture = name not in ("html", "body") and bool(
        name in _BOILERPLATE_TAGS
        or (is_header and not element.in_landmark)
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or "hidden" in attributes
        or ("style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
    return element


def _scan(page: str) -> tuple[list[Token], list[Element]]:
    current = Element("")
    tokens, elements, open_counts, position = [], [current], Counter(), 0

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    while position < len(page):
        match = _MARKUP_PATTERN.search(page, position)
        if text := page[position : match.start() if match else None]:
            tokens.append(Token(current, "", text, len(text.split())))
            current.n_words += 0 if current.in_link else tokens[-1].n_words
        position = match.end() if match else len(page)
        if not match or not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            tokens.append(
                Token(close_element(name) if open_counts[name] else current, name)
            )
        elif name in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if match[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            )
        else:
            if name in BLOCK_TAGS and name != "br":
                while current.block == "p" or current.block in _IMPLIED_END_TAGS.get(
                    name, ()
                ):
                    close_element(current.block)
            elements.append(_create_element(name, match[3], current))
            tokens.append(Token(elements[-1], name))
            if name not in _VOID_TAGS and not (
                name == "svg" and match[3].endswith("/")
            ):
                current = elements[-1]
                open_counts[name] += 1
    return tokens, elements


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Aggregate counts up the tree and propagate boilerplate flags down, except from main content wrappers."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.n_titles += element.name == "h1"
        element.n_paragraphs += element.name == "p"
        element.n_leads += element.landmark == "main" or bool(
            element.landmark and element.n_titles
        )
        parent = element.parent
        parent.n_words += element.n_words
        parent.n_titles += element.n_titles
        parent.n_paragraphs += element.n_paragraphs
        parent.n_leads += element.n_leads
    for element in descendants:
        has_most_content = (
            element.n_titles
            and element.n_paragraphs > 1
            and 2 * element.n_words > root.n_words
        )
        is_content_wrapper = element.n_leads if root.n_leads else has_most_content
        element.furniture = element.parent.furniture or (
            element.furniture and not is_content_wrapper
        )


def _find_article_elements(elements: list[Element]) -> list[Element]:
    """Find the longest non-teaser article, preferring one with the page title, or fall back to the main element."""
    landmarks = [
        element for element in elements if element.landmark and not element.furniture
    ]
    n_boilerplate_words = sum(
        el.n_words for el in elements[1:] if el.furniture and not el.parent.furniture
    )
    min_words = (elements[0].n_words - n_boilerplate_words) / 2
    articles = [
        el
        for el in landmarks
        if el.landmark == "article" and (el.n_titles or el.n_words >= min_words)
    ]
    candidates = articles or [el for el in landmarks if el.landmark == "main"]
    return heapq.nlargest(1, candidates, key=lambda el: (el.n_titles > 0, el.n_words))


def _find_core_elements(tokens: list[Token], elements: list[Element]) -> list[Element]:
    """Find the container with the most direct text (boosted by a title) and siblings with the same tag and classes."""
    word_counts = Counter({elements[0]: 0})
    for token in tokens:
        if token.n_words and not (token.element.furniture or token.element.in_link):
            word_counts[token.element.holder()] += token.n_words
    title_containers = {
        el.container for el in elements if el.name == "h1" and el.container.n_paragraphs
    }
    best = max(
        word_counts,
        key=lambda el: word_counts[el]
        * (_TITLE_BONUS if el in title_containers else 1),
    )
    if not best.classes and best.name != "section":
        return [best]
    sibling_key = operator.attrgetter("parent", "name", "classes")
    return [el for el in elements if sibling_key(el) == sibling_key(best)]


def _with_descendants(roots: list[Element], elements: list[Element]) -> set[Element]:
    selected = set(roots)
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def parse_page(page: str) -> Page:
    """Tokenize a page and identify its boilerplate, article and core content."""
    tokens, elements = _scan(page)
    _propagate_boilerplate_flags(elements)
    return Page(
        tokens,
        *(
            _with_descendants(roots, elements)
            for roots in (
                _find_article_elements(elements),
                _find_core_elements(tokens, elements),
            )
        ),
    )


def split_into_blocks(tokens: list[Token]) -> list[range]:
    """Return the token index ranges between block tags."""
    boundaries = [
        -1,
        *(index for index, token in enumerate(tokens) if token.tag in BLOCK_TAGS),
        len(tokens),
    ]
    return [
        range(start + 1, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start + 1
    ]


def block_text(tokens: list[Token], block: range) -> str:
    """Return a block's text with boilerplate removed, character references decoded and whitespace collapsed."""
    texts = (
        token.text
        for token in tokens[block.start : block.stop]
        if token.text and not token.element.furniture
    )
    return " ".join(
        "".join(
            html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
            for text in texts
        ).split()
    )
