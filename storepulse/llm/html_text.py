"""Main text of web pages.

The markup says what much of a page is: the article and its paragraphs on
one side, menus, footers, adverts and forms on the other.  What it leaves
open is decided by comparing the pages of a host: their text streams go into
shared suffix arrays, long passages that occur on several pages are
boilerplate, and what only one page says is its own text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.substring_dedup import RepeatedPassages, repeats
from storepulse.session import stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*?)>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)

# Elements whose content is never shown as text.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title"}
# Elements that are not part of an article, and class names, ids or roles that
# say the same of an element that holds others.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "head", *RAW}
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored",
}
MAIN = {"article", "main"}
CONTAINERS = {"article", "details", "div", "dl", "fieldset", "header", "ol", "section", "table", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tr", "ul",
}
INLINE_SPACE = {"br", "td", "th"}


def blocks(page: str | None) -> list[tuple[str, str]]:
    """Blocks of text in page order, each with its part of the page: ``main``,
    ``aside`` or ``open`` where the markup doesn't say.

    A name never hides the article: if the only article of a page stands in
    an element with the name of an aside, it still is the main part."""
    page, out, text, stack, at = page or "", [], [], [("", "open")], 0

    def close() -> None:
        words = " ".join("".join(text).split())
        if words:
            out.append((stack[-1][1], words))
        text.clear()

    while at < len(page):
        tag = MARKUP.search(page, at)
        if stack[-1][0] not in RAW:
            text.append(html.unescape(page[at : tag.start() if tag else len(page)]))
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in BLOCKS or name in RAW:
            close()
        elif name in INLINE_SPACE:
            text.append(" ")
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID and not tag[3].endswith("/"):
            if name in BLOCKS and stack[-1][0] == "p":
                stack.pop()  # a paragraph ends where the next block begins
            part = stack[-1][1]
            names = {w for m in NAMED.findall(tag[3]) for w in m.strip("\"'").lower().split()} if tag[3] else set()
            named = name in CONTAINERS and not ASIDE_NAMES.isdisjoint(names)
            if part == "aside" or name in ASIDE or (name == "header" and part == "open"):
                part = "aside"
            elif named:
                part = "named" if part in ("open", "named") else "aside"
            elif name in MAIN or "main" in names:
                part = "held" if part in ("named", "held") else "main"
            stack.append((name, part))
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                at = end.start() if end else len(page)
    close()
    found = any(part == "main" for part, _ in out)
    final = {"named": "aside", "held": "aside" if found else "main"}
    return [(final.get(part, part), words) for part, words in out]


def _streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies outside each page's article, and whether any of it is open
    on a page without one."""
    for batch in batches:
        rows = []
        for page, scope, source in batch.itertuples(index=False):
            found = blocks(source)
            needs = not any(p == "main" for p, _ in found) and any(p == "open" for p, _ in found)
            rows.append((page, scope, "\n".join(t for p, t in found if p != "main"), needs))
        yield pd.DataFrame(rows, columns=["doc_id", "scope", "text", "needs"])


def _unique(block: bytes, gone: list[tuple[int, int]], length: int) -> str:
    """A block without its boilerplate.  A passage counts if it fills the
    block or ``length`` bytes of it, and goes by whole words."""
    own, last = [], 0
    for begin, end in gone:
        begin, end = max(begin, 0), min(end, len(block))
        if end - begin < min(length, len(block)):
            continue
        if begin and block[begin - 1] != 32:
            begin = block.find(b" ", begin, end) % (len(block) + 1)
        if end < len(block) and block[end] != 32:
            end = block.rfind(b" ", begin, end)
        own.append(block[last : max(last, begin)])
        last = max(last, end)
    return " ".join(b" ".join([*own, block[last:]]).decode().split())


def _extract(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for source, ranges in zip(batch["html"], batch["ranges"], strict=True):
            found = blocks(source)
            kept = [t for p, t in found if p == "main"]
            if not kept:
                gone, at = sorted((r["begin"], r["end"]) for r in (ranges if ranges is not None else ())), 0
                for part, text in found:
                    data = text.encode()
                    if part == "open":
                        rest = _unique(data, [(a - at, b - at) for a, b in gone if a < at + len(data) and b > at], length)
                        kept += [rest] if rest else []
                    at += len(data) + 1
            texts.append("\n\n".join(kept))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def main_text(pages: DataFrame, how: RepeatedPassages = RepeatedPassages(length=100, across=True)) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each page.
    Blocks keep their order and are joined by an empty line; white space in a
    block becomes one space.  A page with an ``article`` or ``main`` element
    gives that element's blocks.  Any other page gives the blocks that
    nothing marks as an aside, less the passages of ``how.length`` bytes that
    also stand outside the article on another page of its host.  A NULL or
    empty page has an empty text, a NULL ``url`` is a host of its own, and
    repeated rows are treated as one page.  An empty table returns no rows.
    """
    own = pages.select("page_id", "url", "html")
    host = F.xxhash64(F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1)), F.lit("")))
    streams = stored(
        pages.select("page_id", host.alias("scope"), "html").mapInPandas(_streams, "doc_id long, scope long, text string, needs boolean"), "page-streams"
    )
    ranges = repeats(streams.select("doc_id", "text", "scope"), how).join(streams.filter("needs").select("doc_id").distinct(), "doc_id", "left_semi")
    ranges = stored(ranges, "page-boilerplate")
    extract = lambda rows: _extract(rows, how.length)
    result = "page_id long, url string, text string, n_chars long"
    if ranges.isEmpty():
        return own.withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType)).mapInPandas(extract, result)
    return own.join(ranges.withColumnRenamed("doc_id", "page_id"), "page_id", "left").mapInPandas(extract, result)
