"""HTML tokenization into tags and text runs, each annotated with the context used to weight it.

Parsing is lenient and runs in linear time: it never fails, and an unclosed element is closed with its parent.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, takewhile
from typing import NamedTuple

# Inline elements, void elements (no content), and raw text elements (content is not parsed as markup).
_INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Boilerplate is identified by these elements, or by these keywords in a class, id or ARIA role.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Maps a content element to the boilerplate elements that are treated as plain wrappers when they contain it.
_WRAPPERS = {"article": ("form", "header", "nav"), "h1": ("form",)}
# Keywords for the article container, and qualifiers after which a class describes context (as in "has-sidebar").
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | ({_RAW_TEXT})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_CACHED_LENGTH = 300


class Token(NamedTuple):
    """A text run of ``words`` words, or a tag or whitespace if that is 0. A tag's ``text`` is the separator it emits.

    ``name`` is the element name for a tag. For text it is ``link``, ``furniture`` (boilerplate) or the enclosing block.
    ``marked`` comes from the page's markup: ``article``, ``outside`` (the content landmark), or empty.
    ``in_core`` is true if the token is in the container with the most body text.
    """

    name: str
    words: int
    text: str
    marked: str
    in_core: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    attributes: str = ""
    parent: _Element | None = None
    is_furniture: bool = False
    nearest_furniture: _Element | None = None
    landmark_rank: int = 0
    block: str = "body"
    in_link: bool = False
    words: int = 0
    marked: str = ""
    in_core: bool = False


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments. Boilerplate loses its inner tags and its text."""
    elements, events = _parse_html(page)
    _classify_elements(elements)
    tokens = []
    for element, text, word_count in events:
        if text is None:
            if not element.parent.is_furniture:
                separator = "" if element.name in _INLINE_ELEMENTS else " "
                tokens.append(
                    Token(
                        element.name,
                        0,
                        separator,
                        element.parent.marked,
                        element.in_core,
                    )
                )
        elif not element.is_furniture:
            name = (
                "" if not word_count else "link" if element.in_link else element.block
            )
            tokens.append(
                Token(name, word_count, text, element.marked, element.in_core)
            )
        elif word_count:
            tokens.append(
                Token("furniture", word_count, "", element.marked, element.in_core)
            )
    return tokens


def _parse_html(
    page: str,
) -> tuple[list[_Element], list[tuple[_Element, str | None, int]]]:
    """Return the elements and ``(element, text, word_count)`` events in document order. ``text`` is None for tags."""
    current = _Element("")
    elements = [current]
    events = []
    open_counts = Counter()
    parts = [*_MARKUP.split(page), *[None] * _MARKUP.groups]
    for text, _, slash, name, attributes in batched(parts, 1 + _MARKUP.groups):
        if text:
            text = _decode_entities(text)
            word_count = len(text.split())
            current.words += 0 if current.in_link else word_count
            events.append((current, text, word_count))
        if not name:
            continue
        name = name.lower()
        end_tag = name if slash else _find_implicitly_closed(name, current)
        # An inline end tag cannot close a block, as in <b><p>text</b>.
        while open_counts[end_tag] and (
            end_tag not in _INLINE_ELEMENTS or current.name in _INLINE_ELEMENTS
        ):
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            events.append((closed, None, 0))
            if closed.name == end_tag:
                break
        if (
            not slash
            or name == "br"
            or (name == "p" and events and events[-1][1] is not None)
        ):
            element = _open_element(
                name, attributes, current, open_counts["article"] > 0
            )
            elements.append(element)
            events.append((element, None, 0))
            if not (
                slash
                or name in _VOID_ELEMENTS
                or attributes.endswith(('"/', "'/", " /"))
                or attributes == "/"
            ):
                current = element
                open_counts[name] += 1
    return elements, events


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds the int conversion limit, so truncate it.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _find_implicitly_closed(name: str, current: _Element) -> str | None:
    """Return the name of the open element that this start tag implicitly closes, if any."""
    closes_block = current.block in _IMPLIED_END_TAGS.get(name, ()) or (
        current.block == "p"
        and name not in _INLINE_ELEMENTS
        and name not in _VOID_ELEMENTS
        and name not in ("button", "label", "svg")
    )
    return current.block if closes_block else None


def _open_element(
    name: str, attributes: str, parent: _Element, in_article: bool
) -> _Element:
    classify_tag = (
        _classify_start_tag_cached
        if len(attributes) <= _MAX_CACHED_LENGTH
        else _classify_start_tag
    )
    signals, rank = classify_tag(name, attributes)
    is_boilerplate = bool(signals - {"header"} if in_article else signals)
    # An ancestor of the main content is not boilerplate: it either wraps the whole page or was never closed.
    boilerplate_ancestor = parent if parent.is_furniture else parent.nearest_furniture
    if boilerplate_ancestor and (
        name == "main" or boilerplate_ancestor.name in _WRAPPERS.get(name, ())
    ):
        boilerplate_ancestor.is_furniture = False
    block = parent.block if name in _INLINE_ELEMENTS else name
    in_link = parent.in_link or (name == "a" and "href" in attributes)
    return _Element(
        name,
        attributes,
        parent,
        is_boilerplate,
        boilerplate_ancestor,
        rank,
        block,
        in_link,
    )


def _classify_start_tag(name: str, attributes: str) -> tuple[frozenset[str], int]:
    """Return a start tag's boilerplate signals and its landmark rank, from 0 to 4 (most likely the article)."""
    attr_values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    keywords = set()
    for label in " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        keywords.update(
            takewhile(
                lambda part: part not in _QUALIFIERS,
                map(str.lower, _NAME_PART.findall(label)),
            )
        )
    signals = set(keywords & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE_ELEMENTS)
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).lower().replace(" ", ""):
        signals.add("hidden")
    if name in ("html", "body", "main"):
        return frozenset(), 2 * (name == "main")
    return frozenset(signals), (
        4 if name == "article" else int(bool(keywords & _CONTENT_WORDS))
    )


_classify_start_tag_cached = lru_cache(maxsize=10_000)(_classify_start_tag)


def _accumulate_word_counts(
    root: _Element, candidates: list[_Element]
) -> dict[_Element, int]:
    """Propagate word counts to ancestors in place and return each container's body text word count.

    Body text is a container's own words plus those of its direct child blocks. ``candidates`` must list children first.
    """
    for element in candidates:
        if element.name in _INLINE_ELEMENTS:
            element.parent.words, element.words = (
                element.parent.words + element.words,
                0,
            )
    body_word_counts = {
        element: element.words
        for element in (*candidates, root)
        if element.name not in _INLINE_ELEMENTS
    }
    containers = {root: root}
    for element in reversed(candidates):
        containers[element] = (
            containers[element.parent] if element.name in _INLINE_ELEMENTS else element
        )
        body_word_counts[containers[element.parent]] += element.words
    for element in candidates:
        element.parent.words += element.words
    return body_word_counts


def _classify_elements(elements: list[_Element]) -> None:
    """Flag the content landmark and core container subtrees, chosen by word count excluding links and boilerplate."""
    root, *descendants = elements
    for element in descendants:
        element.is_furniture |= element.parent.is_furniture
    candidates = [
        element for element in reversed(descendants) if not element.is_furniture
    ]
    body_word_counts = _accumulate_word_counts(root, candidates)
    landmark = _find_content_landmark(candidates, root.words)
    root.marked = "outside" if landmark else ""
    for element in descendants:
        element.marked = (
            "article" * (element.name == "article")
            if element is landmark
            else element.parent.marked
        )
    eligible = (
        element
        for element, count in body_word_counts.items()
        if count and element.marked != "outside"
    )
    if core := max(eligible, key=body_word_counts.get, default=None):
        root.in_core = core is root
        for element in descendants:
            element.in_core = (
                element.parent.in_core
                or element is core
                or _are_matching_siblings(element, core)
            )


def _find_content_landmark(
    candidates: list[_Element], total_words: int
) -> _Element | None:
    """Return the most likely main content element, scored by word count times landmark rank.

    An element identified only by class or id must contain more than half of the page's words.
    """
    eligible = (
        element
        for element in candidates
        if element.landmark_rank > (element.words * 2 <= total_words)
    )
    return max(
        eligible,
        key=lambda element: element.words * element.landmark_rank,
        default=None,
    )


def _are_matching_siblings(left: _Element, right: _Element) -> bool:
    """Return whether two elements are siblings with the same start tag, which must have attributes or be a section."""
    is_distinctive = bool(left.attributes) or left.name == "section"
    return (
        left.parent is right.parent
        and is_distinctive
        and (left.name, left.attributes) == (right.name, right.attributes)
    )
