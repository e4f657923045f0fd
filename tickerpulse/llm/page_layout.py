"""Elements and text blocks of a web page, and which of its elements are not part of an article.

Pages are read in one forward pass that takes time in proportion to their
length, whatever is left unclosed.  Names such as "sidebar" or "comments"
mark an element as something else than the article, but only as a hint: on
many sites the element around the whole page carries such a name.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# Elements whose content is never text of the page, up to their end tag.
_HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object"}
# Elements that are not part of an article.
_ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
# Elements that hold others.
_HOLDERS = _ASIDE | {
    "html", "body", "main", "article", "section", "div", "header", "form", "table", "ul", "ol", "dl", "figure", "details",
}
# Elements that begin a new block of text.
_BLOCKS = _HOLDERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "td", "th", "dt", "dd", "pre", "blockquote", "hr", "figcaption",
    "caption", "address", "summary",
}
# Parts of a class or id that mark an element as not part of the article.
_MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "sidebar", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "cookie", "cookies", "consent", "notice", "notices", "alert",
    "popup", "modal", "comment", "comments", "replies", "disqus", "share", "social", "related", "newsletter", "subscribe", "widget",
}
# Parts that turn a mark into a state of the layout, as in "has-sidebar" or "comments-open".
_STATES = {
    "has", "no", "not", "with", "without", "is", "show", "hide", "open", "closed", "enabled", "disabled", "on", "off", "fixed",
    "sticky", "left", "right", "layout",
}
_NO_MARK, _WEAK, _STRONG = 0, 1, 2

_OPEN = re.compile(r"<(?:(/?)([a-zA-Z][\w:-]*+)|(!--)|[!?/])")
_REST = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"']++))", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")


@dataclass
class Element:
    """An element that holds others: its name in the page's tree, and how likely it is no part of the article."""

    token: int
    parent: int
    tag: str
    mark: int


@dataclass
class Block:
    """A block of text and the element that holds it."""

    element: int
    text: str
    heading: bool


def token(parent: int, name: str) -> int:
    """A signed 64-bit number for something named ``name`` inside the element ``parent``."""
    value = xxhash.xxh64_intdigest(f"{parent} {name}".encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def _mark(tag: str, names: list[str], in_article: bool) -> int:
    """How strongly the tag and the names of an element tell that it is no part of the article."""
    if tag in ("html", "body", "main"):
        return _NO_MARK
    if tag in _ASIDE:
        return _STRONG
    found = _WEAK if tag == "form" else _STRONG if tag == "header" and not in_article else _NO_MARK
    for name in names:
        parts = {p.lower() for p in _PARTS.findall(name)}
        marked = parts & _MARKS or ("header" in parts and not in_article)
        if marked and tag != "article":
            found = max(found, _WEAK if parts & _STATES else _STRONG)
        elif tag == "article" and parts & {"comment", "comments"} and not parts & _STATES:
            found = _STRONG
    return found


def read_page(page: str | None) -> tuple[list[Element], list[Block]]:
    """All holding elements and all blocks of text in page order.

    The first element stands for the page itself.  Character references are
    decoded and white space inside a block becomes one blank.  Stray end tags
    are passed over, and an element ends with the one around it.
    """
    page = page or ""
    elements = [Element(0, -1, "", _NO_MARK)]
    blocks: list[Block] = []
    stack, open_tags = [0], Counter()
    text: list[str] = []
    heading = False

    def close_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(Block(stack[-1], joined, heading))

    def close(tag: str) -> None:
        while open_tags[tag]:
            ended = elements[stack.pop()].tag
            open_tags[ended] -= 1
            if ended == tag:
                break

    at, quotes = 0, True
    ends: dict[str, bool] = {}
    while (opened := _OPEN.search(page, at)) is not None:
        closing, name, comment = opened.groups()
        if comment:
            end = page.find("-->", opened.end() - 2) + 3
            end = end if end > 2 else len(page)
        else:
            rest = _REST.match(page, opened.end()) if quotes else None
            # After a quote that never ends, tags of this page end at the first bracket.
            quotes = rest is not None
            end = rest.end() if rest else page.find(">", opened.end()) + 1
            if not end:
                break
        text.append(page[at : opened.start()])
        attributes = page[opened.end() : end - 1]
        at, tag = end, (name or "").lower()
        if tag in _HIDDEN and not closing and not attributes.endswith("/"):
            if ends.get(tag, True):
                ended = re.compile(rf"</{tag}\b[^>]*+>", re.I).search(page, at)
                ends[tag] = ended is not None
                at = ended.end() if ended else len(page) if tag in ("script", "style") else at
            continue
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS:
            continue
        close_block()
        heading = tag == "h1" and not closing
        if tag not in ("html", "head"):
            close("head")
        if tag not in _HOLDERS:
            continue
        if closing:
            close(tag)
            continue
        if attributes.endswith("/"):
            continue
        names = " ".join("".join(x) for x in _NAMES.findall(attributes)).split()
        parent = elements[stack[-1]].token
        label = ".".join([tag, *(_DIGITS.sub("#", x) for x in names)])
        in_article = bool(open_tags["article"] or open_tags["main"])
        elements.append(Element(token(parent, label), stack[-1], tag, _mark(tag, names, in_article)))
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    text.append(page[at:])
    close_block()
    return elements, blocks


def article_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks outside of elements that are marked as no part of the article.

    A mark is overruled where the element holds the article after all: under
    a weak mark, if it has more text than stands outside of all marked
    elements; under a strong one, if the page's only headed article is in it.
    """
    # The nearest marked element around every element, itself included, and the marked elements inside each.
    nearest, inside = [0] * len(elements), {0: []}
    for i, element in enumerate(elements[1:], 1):
        nearest[i] = nearest[element.parent]
        if element.mark:
            inside[nearest[i]].append(i)
            nearest[i] = i
            inside[i] = []
    own, headed, total = Counter(), set(), 0
    article = Counter()
    around = [i if e.tag in ("article", "main") and e.mark == _NO_MARK else 0 for i, e in enumerate(elements)]
    for i, element in enumerate(elements[1:], 1):
        around[i] = around[i] or around[element.parent]
    for block in blocks:
        size, holder = len(block.text), nearest[block.element]
        total += size
        own[holder] += size
        if around[block.element]:
            article[holder] += size
        if block.heading:
            headed.add(holder)
    # Articles and headings further inside count for every marked element around them.
    reach, titled = Counter(article), set(headed)
    for i in sorted(inside, reverse=True)[:-1]:
        holder = nearest[elements[i].parent]
        reach[holder] += reach[i]
        if i in titled:
            titled.add(holder)
    shown, outside = {0}, own[0]
    waiting = list(inside[0])
    while waiting:
        i = waiting.pop()
        holds = i in headed or 2 * own[i] > total
        weak = elements[i].mark == _WEAK and own[i] > outside and holds
        only_article = i in titled and elements[i].tag not in _ASIDE and (not outside or not article[0] and reach[i] > outside)
        if weak or only_article:
            shown.add(i)
            outside += own[i]
            waiting += inside[i]
    return [b for b in blocks if nearest[b.element] in shown]
