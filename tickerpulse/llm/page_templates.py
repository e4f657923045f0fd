"""Main text of web pages by template deduction.

Pages of one host are mostly made from one template.  Every element and
every block of text of a page is a token; tokens that occur equally often in
the same pages of a host form an equivalence class.  Classes that enough
pages share make up the host's template: elements nest by the element around
them, and fixed wording stands in the order in which it comes on the pages.
What is left between the fixed tokens are the template's slots, and the main
text is what fills the slot that holds most of the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.page_layout import Block, Element, article_blocks, read_page, token
from tickerpulse.session import materialize

#: A class is part of the template if this many different pages of the host have it, and this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5
#: Wording that makes up more than this share of the text of its pages is a copied article, not a template.
WORDING_SHARE = 0.5
#: The main slot is the innermost article or main element with this share of the text in such elements, ...
SLOT_SHARE = 0.6
#: ... if they hold this share of all text; or else the innermost element of any kind with the last share.
ARTICLE_SHARE, OTHER_SLOT_SHARE = 0.3, 0.9
#: Places on a page are counted in this many steps from its start to its end.
_PLACES = 1_000_000

_TOKENS = "host string, page bigint, token bigint, kind int, n int, size bigint, place bigint"
# Kinds of tokens: the page as a whole, a block of text, an element, and an element that is meant to hold the article.
_PAGE, _WORDING, _ELEMENT, _ARTICLE = range(4)


def host(url: Column) -> Column:
    """The host part of a URL in lower case, an empty string if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _kind(element: Element) -> int:
    return _PAGE if element.parent < 0 else _ARTICLE if element.tag in ("article", "main") else _ELEMENT


def _sizes(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Characters of text inside every element."""
    sizes = [0] * len(elements)
    for block in blocks:
        sizes[block.element] += len(block.text)
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
    return sizes


def page_tokens(page: str | None) -> list[tuple[int, int, int, int, int]]:
    """(token, kind, times, size, place) of the elements with text and of the blocks of text that may be the article's."""
    elements, blocks = read_page(page)
    blocks = article_blocks(elements, blocks)
    found: dict[int, list[int]] = {}
    # How often an element is repeated differs by page, as does the length of a list; that it is there does not.
    for element, size in zip(elements, _sizes(elements, blocks)):
        if size or element.parent < 0:
            found.setdefault(element.token, [_kind(element), 1, 0, 0])[2] += size
    for i, block in enumerate(blocks):
        own = found.setdefault(token(elements[block.element].token, block.text), [_WORDING, 0, 0, i * _PLACES // len(blocks)])
        own[1] += 1
        own[2] += len(block.text)
    return [(k, *v) for k, v in found.items()]


def deduce_templates(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(host, slots, wording): the template of every host that has one.

    ``slots`` are the elements that hold most of the host's text, innermost
    first, and ``wording`` the fixed blocks of text in page order, both as
    tokens.  Equal pages of a host count once.  Occurrence vectors are
    compared by a hash that combines the pages in any order, so no task needs
    to see all pages of a host.
    """

    def read(batches):
        for batch in batches:
            for i, page in enumerate(batch.column(2)):
                rows = page_tokens(page.as_py())
                columns = np.array(rows, np.int64).T
                row = pa.array(np.full(len(rows), i))
                yield pa.record_batch({
                    "host": batch.column(0).take(row), "page": batch.column(1).take(row), "token": columns[0],
                    "kind": columns[1].astype(np.int32), "n": columns[2].astype(np.int32), "size": columns[3], "place": columns[4],
                })

    page = pages.select(host(F.col(url_column)).alias("host"), F.xxhash64(html_column).alias("page"), F.col(html_column).alias("html"))
    vectors = page.mapInArrow(read, _TOKENS).distinct().groupBy("host", "token", "kind").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.sum("size").alias("size"), F.sum("place").alias("place"),
    )
    vectors = materialize(vectors.filter(F.col("pages") >= TEMPLATE_PAGES), "page_tokens")
    whole = vectors.filter(F.col("kind") == _PAGE).select("host", F.col("pages").alias("all_pages"), F.col("size").alias("all_size"))
    member = F.struct((F.col("place") / F.col("pages")).alias("place"), "token")
    classes = vectors.filter(F.col("kind") != _PAGE).groupBy("host", "pages", "vector").agg(
        F.sum(F.when(F.col("kind") == _WORDING, F.col("size"))).alias("fixed"),
        F.collect_list(F.when(F.col("kind") == _WORDING, member)).alias("wording"),
        F.collect_list(F.when(F.col("kind") != _WORDING, F.struct("size", "kind", "token"))).alias("elements"),
    )
    share = F.col("pages") / F.col("all_pages")
    valid = classes.join(whole, "host").filter(share >= TEMPLATE_SHARE)
    copied = F.coalesce(F.col("fixed") > WORDING_SHARE * share * F.col("all_size"), F.lit(False))
    merged = valid.groupBy("host").agg(
        F.flatten(F.collect_list(F.when(~copied, F.col("wording")))).alias("wording"),
        F.flatten(F.collect_list("elements")).alias("elements"), F.first("all_size").alias("all_size"),
        F.sum(F.when(~copied, F.col("fixed"))).alias("fixed"),
    )
    # An element's text includes wording that is fixed; only the rest has to be in the slot.
    large = F.filter("elements", lambda e: e["size"] >= SLOT_SHARE * (F.col("all_size") - F.coalesce("fixed", F.lit(0))))
    return merged.select("host", F.transform(large, lambda e: e["token"]).alias("slots"), F.transform(F.array_sort("wording"), lambda w: w["token"]).alias("wording"))


def in_order(places: list[int]) -> set[int]:
    """Indexes of a longest strictly rising selection of ``places``."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, place in enumerate(places):
        at = bisect_left(tops, place)
        before.append(last[at - 1] if at else -1)
        tops[at:at + 1] = [place]
        last[at:at + 1] = [i]
    out, i = set(), last[-1] if last else -1
    while i >= 0:
        out.add(i)
        i = before[i]
    return out


def fill_of_main_slot(page: str | None, slots: set[int], wording: dict[int, int]) -> str:
    """The text that fills the main slot of a page, one block per line.

    ``slots`` and ``wording`` (token to its place) are those of the page's
    host.  Fixed wording counts as such where it stands in the template's
    order; a phrase that articles use here and there is theirs.
    """
    elements, blocks = read_page(page)
    blocks = article_blocks(elements, blocks)
    if wording:
        places = [wording.get(token(elements[b.element].token, b.text)) for b in blocks]
        known = [i for i, place in enumerate(places) if place is not None]
        # A block that the page repeats has one place, so later ones follow it by their number.
        times: Counter[int] = Counter()
        ranks = []
        for i in known:
            ranks.append(places[i] * len(blocks) + times[places[i]])
            times[places[i]] += 1
        fixed = {known[i] for i in in_order(ranks)}
        blocks = [b for i, b in enumerate(blocks) if i not in fixed]
    sizes = _sizes(elements, blocks)
    meant = [_kind(e) == _ARTICLE for e in elements]
    within = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        within[i] = meant[element.parent] or within[element.parent]
    of_articles = sum(sizes[i] for i, own in enumerate(meant) if own and not within[i])
    # Elements with over half of the text stand inside each other, so the last one is the innermost.
    named = [i for i, own in enumerate(meant) if own and sizes[i] >= max(SLOT_SHARE * of_articles, ARTICLE_SHARE * sizes[0], 1)]
    large = named or [i for i, size in enumerate(sizes) if size >= OTHER_SLOT_SHARE * sizes[0]]
    slot = ([i for i in large if elements[i].token in slots] or large)[-1]
    title = next((b.element for b in blocks if b.heading), None)
    if not named and title is not None:
        around = {title}
        while title > 0:
            title = elements[title].parent
            around.add(title)
        while slot not in around:
            slot = elements[slot].parent
    inside = [False] * len(elements)
    for i in range(slot, len(elements)):
        inside[i] = i == slot or inside[elements[i].parent]
    return "\n".join(b.text for b in blocks if inside[b.element])


def main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the blocks of the article, one per line; empty if a page has none.

    Character references are decoded and white space inside a block becomes
    one blank.  Pages of hosts without a template, and pages that lack its
    slots, are read by their own elements alone.  Null pages and null URLs
    are taken as empty.  A column named ``main_text`` is replaced.
    """
    found = materialize(deduce_templates(pages, url_column, html_column), "page_templates")

    @F.pandas_udf("string")
    def extract(page: pd.Series, slots: pd.Series, wording: pd.Series) -> pd.Series:
        out = []
        for p, s, w in zip(page, slots, wording):
            out.append(fill_of_main_slot(p, set(() if s is None else s), {} if w is None else {t: i for i, t in enumerate(w)}))
        return pd.Series(out, dtype=object)

    joined = pages.join(found, host(pages[url_column]) == found["host"], "left")
    return joined.select(
        *(pages[c] for c in pages.columns if c != "main_text"),
        extract(pages[html_column], found["slots"], found["wording"]).alias("main_text"),
    )
