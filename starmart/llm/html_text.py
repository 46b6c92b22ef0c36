"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped and every block of text becomes a line with its length.
Lengths are summed over a sliding window of lines.  Where the sum surges from
nothing, running text begins; where it dives back to nothing, it ends.  Menus,
adverts, forms and other surroundings count as stretches of empty lines, so
that the text between them stands out.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines in a window; as many empty lines end a stretch of text.
WINDOW = 3
#: On a page that does not mark its article, a stretch needs a window with this many characters, or the page's densest one.
SURGE = 40

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MAIN = frozenset(["article", "main"])
_SURROUNDINGS = frozenset("aside button dialog footer form head header menu nav select".split())
#: Words in the class, id or role of elements that stand around an article.
_SURROUNDING_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)


def _surrounds(name: str, attributes: str, in_article: bool) -> bool:
    if name in _SURROUNDINGS:
        return not (name == "header" and in_article)
    words = {w for groups in _HINTS.findall(attributes) for value in groups for w in re.split(r"[\s_-]+", value.lower())}
    return not words.isdisjoint(_SURROUNDING_WORDS)


def _lines(page: str) -> tuple[list[tuple[str, int, bool]], bool]:
    """(text, length outside links, inside the article) of each block in page order, and whether the page marks an article."""
    tokens = list(_TOKEN.finditer(page))
    names = [(m["name"] or "").lower() for m in tokens]
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for at, (m, name) in enumerate(zip(tokens, names, strict=True)):
        if name in _VOID or not name:
            continue
        if not m["close"]:
            opened.setdefault(name, []).append(at)
        elif opened.get(name):
            ends[opened[name].pop()] = at
    mains = [at for at, name in enumerate(names) if name in _MAIN and at in ends]
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked = links = 0
    article_end = skip_to = -1
    place = 0

    def flush() -> None:
        nonlocal text, linked
        block = " ".join(unescape("".join(text)).split())
        if block:
            lines.append((block, max(0, len(block) - linked), article_end > 0))
        text, linked = [], 0

    for at, (m, name) in enumerate(zip(tokens, names, strict=True)):
        if at < skip_to:
            continue
        if at > skip_to or skip_to < 0:
            piece = page[place : m.start()]
            text.append(piece)
            linked += len(piece) if links else 0
        place = m.end()
        if name == "a":
            links = 0 if m["close"] else 1
        if name in _INLINE and not m["close"] and at in ends and _surrounds(name, m["attributes"], article_end > 0):
            skip_to = ends[at]  # an advert or a button within a line
        if not name or name in _INLINE:
            continue
        flush()
        if at == article_end:
            article_end = -1
        if m["close"] or name in _VOID:
            continue
        end = ends.get(at, -1)
        holds_main = end > at and bisect_right(mains, end) > bisect_right(mains, at)
        own_main = name in _MAIN and article_end < 0
        if end > at and not holds_main and not own_main and name not in ("html", "body") and _surrounds(name, m["attributes"], article_end > 0):
            lines.extend([("", 0, article_end > 0)] * WINDOW)
            skip_to = end
        elif own_main and end > at:
            article_end = end
    text.append(page[place:])
    flush()
    return lines, bool(mains)


def main_text(page: str) -> str:
    """The text of a page's article: its blocks joined by one blank, character references decoded.

    On a page that marks its article, lines outside it count as empty and
    every stretch of text within it is kept.  Otherwise only stretches dense enough are.
    """
    lines, marked = _lines(page)
    if marked:
        lines = [(block, len(block), inside) if inside else ("", 0, inside) for block, _, inside in lines]
    sizes = [size for _, size, _ in lines] + [0] * WINDOW
    sums = [sum(sizes[at : at + WINDOW]) for at in range(len(lines))]
    least = 0 if marked else min(SURGE, max(sums, default=0))
    kept, at = [], 0
    while at < len(lines):
        if not sizes[at]:
            at += 1
            continue
        dive = next((k for k in range(at, len(lines)) if not sums[k]), len(lines))
        if max(sums[at:dive]) >= least:
            last = max(k for k in range(at, dive) if sizes[k])
            kept += [block for block, _, _ in lines[at : last + 1] if block]
        at = dive
    return " ".join(kept)


def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())


def page_text(html: Column) -> Column:
    """Main text of each whole page; null, empty and textless pages give an empty string."""
    return F.arrow_udf(_extract, "string")(html.cast("string"))


def extract_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` without its markup: ``html_col`` gives way to ``text_col``; rows and other columns stay as they are."""
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, page_text(F.col(html_col)).alias(text_col))
