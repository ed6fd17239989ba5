"""Tokenize HTML into a flat sequence of tags and text runs. Malformed or truncated markup is parsed on a best-effort basis."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

TEXT, LINK_TEXT, FURNITURE = "#text", "#link", "#furniture"

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements that structure prose. Any other block element is treated as a layout container.
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr li ol p picture pre table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SELF_CLOSING_SUFFIXES = frozenset(["/", " /", '"/', "'/"])
_HEAD_TAGS = frozenset("base link meta noscript template".split())
_AUTO_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Elements whose content is never treated as page text.
_IGNORED_TAGS = frozenset("button head noscript select svg template".split())

# Boilerplate indicators: tag names, and keywords commonly used in class, id and role attributes.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar topbar".split()
)
_HEADER_WORDS = frozenset("head header".split())
# Layout words are skipped when finding a label's head word, so "ad-slot" resolves to "ad" but "related-work" to "work".
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content inner item items left links list panel posts "
    "right section slot stories text thread top unit widget wrap wrapper".split()
)
# Labels with these words describe content or its surroundings, as in "has-sidebar" or "entry-header".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NON_BOILERPLATE_TAGS = frozenset("body html main".split())
_PARAGRAPH_CHILD_TAGS = (
    INLINE_TAGS | _VOID_TAGS | _IGNORED_TAGS | _BOILERPLATE_TAGS | {"form"}
)

# Boilerplate confidence levels: no evidence, hinted at by part of a name, explicitly named, or certain.
_PLAIN, _HINTED, _NAMED, _CERTAIN = range(4)
# Minimum word count for a `_HINTED` element to be treated as prose.
_MIN_PROSE_WORDS = 20
# Longer names are replaced by their hash.
_MAX_NAME_CHARS = 64

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_RE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_LABEL_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Region:
    """The page root, a content element or a suspected boilerplate element, with its word counts.

    `furniture` is the name of the presumed boilerplate element (this one or an ancestor), or empty if there is none.
    """

    parent: Region | None
    tag: str = ""
    name: str = ""
    suspicion: int = _PLAIN
    words: int = 0
    link_words: int = 0
    furniture: str = ""


class Token(NamedTuple):
    """A tag such as `p` or `/p`, a run of `TEXT` or `LINK_TEXT`, or a collapsed boilerplate element (`FURNITURE`).

    `container` is the name of the innermost enclosing container, and `offset` is the token's start position in the page.
    For text, `size` is the word count, or the character count divided by 12 for writing systems without spaces.
    """

    kind: str
    container: str
    offset: int
    region: Region
    text: str = ""
    size: int = 1


class _Element(NamedTuple):
    name: str
    container: str
    region: Region
    unread: bool = False
    in_article: bool = False


def tokens(page: str) -> list[Token]:
    """Tokenize a page in order. Comments, scripts and styles are dropped; a hidden or ignored element becomes one token."""
    regions, page_tokens = [Region(None)], []
    stack = [_Element("", "", regions[0])]
    open_count = Counter()

    def close_element(tag: str) -> _Element:
        while True:
            element = stack.pop()
            open_count[element.name] -= 1
            if element.name == tag:
                return element

    def add_text_token(start: int, end: int) -> None:
        (_, container, region, *_), text = stack[-1], _unescape_html(page[start:end])
        words = text.split()
        size = max(len(words), len("".join(words)) // 12)
        if open_count["a"]:
            region.link_words += size
        else:
            region.words += size
        page_tokens.append(
            Token(
                LINK_TEXT if open_count["a"] else TEXT,
                container,
                start,
                region,
                text,
                size,
            )
        )

    position = 0
    for match in _MARKUP_RE.finditer(page):
        start, (slash, tag, attributes) = match.start(), match.group(
            "slash", "name", "attributes"
        )
        if position < start and not stack[-1].unread:
            add_text_token(position, start)
        position, tag = match.end(), tag and _shorten_name(tag.lower())
        if slash:
            if not (
                closed := close_element(tag) if open_count[tag] else stack[-1]
            ).unread:
                page_tokens.append(
                    Token(f"/{tag}", stack[-1].container, start, closed.region)
                )
        elif tag:
            if open_count["head"] and tag not in _HEAD_TAGS:
                close_element("head")
            if open_count["p"] and tag not in _PARAGRAPH_CHILD_TAGS:
                close_element("p")
            if tag in _AUTO_CLOSED_TAGS and stack[-1].name == tag:
                close_element(tag)
            parent = stack[-1]
            element = _build_element(tag, attributes, parent)
            if element.region is not parent.region:
                regions.append(element.region)
            if not parent.unread:
                page_tokens.append(
                    Token(
                        FURNITURE if element.unread else tag,
                        parent.container,
                        start,
                        element.region,
                    )
                )
            if tag not in _VOID_TAGS and attributes[-2:] not in _SELF_CLOSING_SUFFIXES:
                stack.append(element)
                open_count[tag] += 1
    if position < len(page) and not stack[-1].unread:
        add_text_token(position, len(page))
    _mark_boilerplate(regions)
    return page_tokens


def to_plain_text(token_span: Iterable[Token]) -> str:
    """Join the tokens' text and collapse whitespace to single spaces. Inline tags don't split words."""
    parts = (
        token.text or ("" if token.kind.lstrip("/") in INLINE_TAGS else " ")
        for token in token_span
    )
    return " ".join("".join(parts).split())


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating overlong numeric ones so that they can be parsed."""
    return html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text)


def _shorten_name(name: str) -> str:
    return (
        name
        if len(name) <= _MAX_NAME_CHARS
        else hashlib.sha256(name.encode()).hexdigest()
    )


def _build_element(tag: str, attribute_text: str, parent: _Element) -> _Element:
    is_text_tag = tag in INLINE_TAGS or tag in PROSE_TAGS
    is_plain = (
        is_text_tag
        and tag != "header"
        and not _RELEVANT_ATTRIBUTE_RE.search(attribute_text)
    )
    if is_plain or (parent.unread and tag not in _NON_BOILERPLATE_TAGS):
        return _Element(tag, *parent[1:])
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE_RE.findall(attribute_text)
    }
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    label_words = [
        [word.lower() for word in _LABEL_WORD_RE.findall(label)] for label in labels
    ]
    qualified_name = (
        f"{tag}.{_shorten_name('-'.join(label_words[0]))}" if label_words else tag
    )
    container = parent.container if is_text_tag else qualified_name
    if tag in _NON_BOILERPLATE_TAGS:
        return _Element(
            tag, container, Region(parent.region, tag), False, parent.in_article
        )

    label_words = [label for label in label_words if _MODIFIER_WORDS.isdisjoint(label)]
    in_article = (
        parent.in_article
        or tag == "article"
        or not all(map(_ARTICLE_WORDS.isdisjoint, label_words))
    )
    level = _boilerplate_level(tag, label_words, in_article)
    region = (
        Region(parent.region, tag, qualified_name, level)
        if level or tag == "article"
        else parent.region
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return _Element(
        tag, container, region, is_hidden or tag in _IGNORED_TAGS, in_article
    )


def _boilerplate_level(
    tag: str, labels: Sequence[Sequence[str]], in_article: bool
) -> int:
    """Return an element's boilerplate level. A label is classified by its last non-layout word; other words are only hints."""
    words = {word for label in labels for word in label}
    head_words = {
        next((word for word in label[::-1] if word not in _LAYOUT_WORDS), "")
        for label in labels
    }
    if tag in _BOILERPLATE_TAGS or not _COMMENT_WORDS.isdisjoint(head_words):
        return _CERTAIN
    is_contextual_boilerplate = (
        tag == "form"
        if in_article
        else tag == "header" or not _HEADER_WORDS.isdisjoint(words)
    )
    if is_contextual_boilerplate or not _BOILERPLATE_WORDS.isdisjoint(head_words):
        return _NAMED
    may_wrap_content = not in_article and (tag == "form" or "widget" in words)
    return (
        _HINTED
        if may_wrap_content or not _BOILERPLATE_WORDS.isdisjoint(words)
        else _PLAIN
    )


def _mark_boilerplate(regions: Sequence[Region]) -> None:
    """Mark suspected regions as boilerplate, except for the main article and `_HINTED` regions that contain prose.

    The main article is the longest one outside `_NAMED` boilerplate or, failing that, one inside it with more than half
    as many words as the rest of the page. Prose must be inside the main article; on a page without one, it must make up
    over two thirds of `main`, or of the page if there is no `main`.
    """
    root, *descendants = regions
    for region in reversed(descendants):
        if region.suspicion < _NAMED:
            region.parent.words += region.words
            region.parent.link_words += region.link_words
    max_level = {root: _PLAIN}
    for region in descendants:
        max_level[region] = (
            _PLAIN
            if region.tag in _NON_BOILERPLATE_TAGS
            else max(region.suspicion, max_level[region.parent])
        )
    articles = [
        region
        for region in descendants
        if region.tag == "article" and max_level[region] < _CERTAIN
    ]
    candidates = [
        region
        for region in articles
        if max_level[region] < _NAMED or 2 * region.words > root.words
    ]
    main_article = max(
        candidates,
        key=lambda region: (max_level[region] < _NAMED, region.words),
        default=None,
    )

    content_root = main_article or next(
        (region for region in descendants if region.tag == "main"), root
    )
    content_subtree = {content_root}
    for region in descendants:
        if region.parent in content_subtree:
            content_subtree.add(region)
        is_eligible = region in content_subtree and (
            content_root is main_article or 3 * region.words > 2 * content_root.words
        )
        is_content = (
            region.suspicion == _HINTED
            and is_eligible
            and region.words >= _MIN_PROSE_WORDS + region.link_words
        )
        if region is not main_article and region.tag not in _NON_BOILERPLATE_TAGS:
            region.furniture = (
                region.name
                if region.suspicion and not is_content
                else region.parent.furniture
            )
