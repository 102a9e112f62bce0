"""Main text of web pages by differencing pages of neighbouring URLs.

Pages of a site share their menus and notices. Pages are put in order of host and
URL path, each is paired with the neighbour whose URL begins most like its own, the
text lines of both are aligned by their longest common subsequence, and shared lines
are deleted.

Alignment alone would also delete an article that a site shows twice, and keep an
advert that it shows once. Markup therefore corrects it, line by line: menus, sidebars, forms
and the like are no content, and a page's longest ``article`` is, also where another page shows it too.
The alignment decides on everything else: on lines outside an article where there is none, and on further
articles, such as teasers that a site repeats on its pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: What markup says about a line.
CONTENT, OPEN, CHROME = 2, 1, 0
CONTENT_TAGS = {"article", "main"}
CHROME_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav",
    "noscript", "object", "script", "select", "style", "svg", "template", "textarea",
}
CHROME_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Words in a class or id that mark what is not the article.
CHROME_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class _Lines(HTMLParser):
    """Collects a page's text blocks, one line each, with what markup says about them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.kind = OPEN
        self.article = self.articles = 0
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []

    def _end_line(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append((line, self.kind, self.article))
            self.text = []

    def _enter(self, kind: int) -> None:
        if kind != self.kind:
            self._end_line()
            self.kind = kind

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        kind = self.kind
        if kind != CHROME:
            if tag in CONTENT_TAGS:
                kind = CONTENT
            elif tag in CHROME_TAGS and not (tag == "header" and kind == CONTENT):
                kind = CHROME  # an article's own header holds its title
            elif attrs and tag not in ("html", "body"):
                found = dict(attrs)
                names = re.split(r"[^a-z]+", f"{found.get('class') or ''} {found.get('id') or ''}".lower())
                if (found.get("role") or "").lower() in CHROME_ROLES or not CHROME_NAMES.isdisjoint(names) or "hidden" in found:
                    kind = CHROME
        self.open.append((tag, self.kind, self.article))
        self._enter(kind)
        if tag == "article" and kind == CONTENT and not self.article:
            self.articles += 1
            self.article = self.articles

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._enter(self.open[i][1])
                self.article = self.open[i][2]
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.kind != CHROME:
            self.text.append(data)
        elif data.strip():
            self.text.append(data)


def text_lines(html: str | None) -> list[tuple[str, int, int]]:
    """A page's text blocks in page order: (text, what markup says, number of the article or 0). White space inside a block is one space."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page._end_line()
    return page.lines


def _prefix_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Lengths of the longest common subsequences of ``a`` and every prefix of ``b``.

    Bit-parallel: a clear bit j of ``row`` marks where the length grows from prefix j to j + 1.
    """
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        if at := places.get(x):
            same = row & at
            row = ((row + same) | (row - same)) & full
    grown = np.unpackbits(np.frombuffer((~row & full).to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate(([0], np.cumsum(grown, dtype=np.int64)))


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence with ``b``, in memory linear in their lengths."""
    found: set[int] = set()
    work = [(0, len(a), 0, len(b))]
    while work:
        i, j, k, m = work.pop()
        while i < j and k < m and a[i] == b[k]:
            found.add(i)
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            found.add(j - 1)
            j, m = j - 1, m - 1
        if i == j or k == m:
            continue
        if j - i == 1:
            if a[i] in b[k:m]:
                found.add(i)
            continue
        half = (i + j) // 2
        ahead = _prefix_lengths(a[i:half], b[k:m])
        back = _prefix_lengths(a[half:j][::-1], b[k:m][::-1])[::-1]
        cut = k + int((ahead + back).argmax())
        work += [(i, half, k, cut), (half, j, cut, m)]
    return found


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _main_text(page: dict, before: dict | None, after: dict | None) -> str:
    """What the page does not share with its neighbour, as corrected by markup."""
    lines = page["lines"]
    near = [x for x in (before, after) if x and x["host"] == page["host"]]
    shared: set[int] = set()
    if near:
        other = max(near, key=lambda x: _common_start(x["path"], page["path"]))
        shared = common_lines([hash(line) for line, _, _ in lines], [hash(line) for line, _, _ in other["lines"]])
    if all(kind != CONTENT for _, kind, _ in lines):
        return "\n".join(line for i, (line, kind, _) in enumerate(lines) if kind == OPEN and i not in shared)
    sizes: Counter[int] = Counter()
    for line, kind, article in lines:
        if kind == CONTENT and article:
            sizes[article] += len(line)
    own = {article for i, (_, _, article) in enumerate(lines) if i not in shared}
    own |= {0, *(article for article, _ in sizes.most_common(1))}
    return "\n".join(line for line, kind, article in lines if kind == CONTENT and article in own)


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if there is none).

    Pages are sorted by host and path over all partitions and read in that order, so no
    host is gathered in one task; the first and last page of a partition have one
    neighbour instead of two. A page without neighbours on its host loses no line
    to alignment. Neighbours with the same lines are copies and are passed over: the
    nearest pages that differ count. A null html is an empty page, a null URL a host of its own.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    place = F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"^(?:(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    rows = pages.select("page_id", "url", F.lower(place[0]).alias("host"), place[1].alias("path"), F.col("html").cast("string").alias("html"))
    ordered = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")

    kind = to_arrow_type(rows.schema["page_id"].dataType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[dict]:
            for batch in batches:
                for i in range(0, batch.num_rows, 100):
                    for row in batch.slice(i, 100).to_pylist():
                        yield row | {"lines": text_lines(row.pop("html"))}

        def texts() -> Iterator[tuple]:
            before, last, run, waiting = None, None, None, []
            for page in chain(read(), [None]):
                # Copies in a row wait for the next page that differs from them.
                own = page and (page["host"], [line for line in page["lines"] if line[1] != CHROME])
                if own != run:
                    for copy in waiting:
                        yield copy["page_id"], copy["url"], _main_text(copy, before, page)
                    before, run, waiting = last, own, []
                if page:
                    if waiting:
                        page["lines"] = waiting[0]["lines"]
                    waiting.append(page)
                last = page

        done = texts()
        while part := [x for _, x in zip(range(500), done)]:
            ids, urls, found = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(urls, pa.string()), pa.array(found, pa.string())], ["page_id", "url", "text"])

    return ordered.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
