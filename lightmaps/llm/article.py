"""Extract the main text of web pages by the density of text in their element trees.

Every element gets a density: its characters for each tag in it, adjusted for links, whose text
counts against it.  An element's density sum adds up those of its children, and the element with the
largest sum lies in the article.  The lowest density on the way from it to the page's body is the
threshold: the article is the highest element on that way that still lies above it.  Where an article
is split, the other elements written like that one belong to it too.  Elements that by
their nature hold no article, such as menus, adverts and forms, are left out before, unless they wrap
the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements that are no part of an article.
CONTROLS = RAW | frozenset("button canvas object select svg template".split())
#: Elements that are no part of an article either, but may wrap one.
ASIDE = frozenset("aside dialog footer form head header menu nav".split())
#: Words in an element's class, id or role that say the same.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: How many times the text outside such elements one of them must hold to count as the page's wrapper.
WRAPS = 3
#: Share of the article's characters for each tag from which on another element is a part of it.
ALIKE = 0.25
#: Elements that hold one article, heading and all.
ARTICLE = frozenset(("article", "main"))
#: A start tag of the first kind ends an open element of the second kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that such an implied end does not reach out of.
CLOSED = frozenset("article body dl html ol section table td th ul".split())

#: Comments, declarations and tags.  Nothing is tried twice, so a tag that never ends costs no time and is text.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names like has-sidebar and no-comments, of elements that are beside such a part and not one.
BESIDE = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]+[a-z]+")


class Page:
    """The element tree in document order: element k's descendants are k + 1 .. end[k] - 1."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.end, marked = ["html"], [-1], [0], [False]
        #: Element and text, in page order; a space where a block or a line begins or ends.
        self.text: list[tuple[int, str]] = []
        self.open: Counter[str] = Counter()
        stack, at = [0], 0
        while found := MARKUP.search(source, at):
            if found.start() > at:
                self.text.append((stack[-1], source[at : found.start()]))
            at = found.end()
            name = (found[2] or "").lower()
            if found[1]:
                self._close(stack, (name,), ())
            elif name and name != "html":
                if name in ENDS:
                    self._close(stack, ENDS[name], CLOSED - {*ENDS[name]})
                elif name not in INLINE and name != "br":
                    self._close(stack, ("p",), CLOSED)
                if name not in INLINE:
                    self.text.append((stack[-1], " "))
                k = len(self.tag)
                self.tag.append(name)
                self.parent.append(stack[-1])
                self.end.append(k + 1)
                named = {w for value in NAMED.findall(found[3]) for w in re.findall("[a-z]+", BESIDE.sub(" ", value.lower()))} if found[3] else ()
                marked.append(name in ASIDE or name != "body" and not ASIDE_WORDS.isdisjoint(named))
                if name in RAW:
                    end = re.compile(rf"</{re.escape(name)}\s*>|\Z", re.I).search(source, at)
                    at = end.end()
                elif name not in VOID:
                    stack.append(k)
                    self.open[name] += 1
        if at < len(source):
            self.text.append((stack[-1], source[at:]))
        self._close(stack, ("html",), ())
        self.end[0] = len(self.tag)
        self._unwrap(marked)
        self.aside = [False]
        for k in range(1, len(self.tag)):
            self.aside.append(self.aside[self.parent[k]] or marked[k] or self.tag[k] in CONTROLS)

    def _unwrap(self, marked: list[bool]) -> None:
        """Take the marks off elements that wrap the page's text instead of standing beside it.

        Text counts for the innermost marked element around it, so long threads of single comments
        don't look like a page.  Links and controls don't count.
        """
        if not any(marked):
            return
        n = len(self.tag)
        mark, article, skip = [0] * n, [0] * n, [False] * n
        for k in range(1, n):
            up = self.parent[k]
            skip[k] = skip[up] or self.tag[k] == "a" or self.tag[k] in CONTROLS
            mark[k] = k if marked[k] else mark[up]
            article[k] = 0 if marked[k] else k if self.tag[k] in ARTICLE else article[up]
        held, written = Counter({0: 0}), Counter()
        for k, text in self.text:
            if not skip[k] and (size := len("".join(text.split()))):
                held[mark[k]] += size
                if article[k]:
                    written[article[k]] += size
        outside = held[0]
        for sizes, times in (written, 1), (held, WRAPS):
            if not sizes:
                continue
            inner = max(sizes, key=lambda k: (sizes[k], -k))
            around, k = [], mark[inner]
            while k:
                around.append(k)
                k = mark[self.parent[k]]
            for k in reversed(around):
                if marked[k]:
                    if sizes[inner] <= times * outside:
                        break
                    marked[k] = False
                    outside += held[k]

    def _close(self, stack: list[int], names: tuple[str, ...], barriers: Iterable[str]) -> None:
        """End the innermost open element of these names, and all in it, unless a barrier is in between."""
        if "html" not in names and not any(self.open[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if self.tag[stack[depth]] in names:
                for k in stack[depth:]:
                    self.end[k] = len(self.tag)
                self.open.subtract(self.tag[k] for k in stack[depth:])
                apart = any(self.tag[k] not in INLINE for k in stack[depth:])
                del stack[depth:]
                if apart:
                    self.text.append((stack[-1], " "))
                return
            if self.tag[stack[depth]] in barriers:
                return
        if "html" in names:
            for k in stack[1:]:
                self.end[k] = len(self.tag)
            del stack[1:]

    def densities(self) -> list[float]:
        """Characters for each tag; the more of them are links, the less they count."""
        n = len(self.tag)
        chars, linked, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
        in_link = [False] * n
        for k in range(1, n):
            in_link[k] = in_link[self.parent[k]] or self.tag[k] == "a"
        for k, text in self.text:
            if not self.aside[k]:
                size = len("".join(text.split()))
                chars[k] += size
                linked[k] += size * in_link[k]
        for k in range(n - 1, 0, -1):
            if not self.aside[k]:
                up = self.parent[k]
                chars[up] += chars[k]
                linked[up] += linked[k]
                tags[up] += tags[k] + 1
                links[up] += links[k] + (self.tag[k] == "a")
        self.chars, self.linked, self.tags = chars, linked, tags
        share = linked[0] / max(1, chars[0])
        out = []
        for c, lc, t, lt in zip(chars, linked, tags, links):
            t, plain = max(1, t), max(1, c - lc)
            base = log(c / plain * lc + share * c + e)
            out.append(c / t * max(0.0, log(max(1.0, c / max(1, lc) * t / max(1, lt)) + 1) / log(base + 1)) if c else 0.0)
        return out

    def article(self) -> int:
        """The element that holds the main text, or the largest part of it."""
        density = self.densities()
        total = [0.0] * len(density)
        for k in range(1, len(density)):
            total[self.parent[k]] += density[k]
        # An element with text of its own and no denser part stands for itself.
        best = max(range(len(density)), key=lambda k: (max(total[k], density[k] if self.end[k] == k + 1 else 0.0), -k))
        way = [best]
        while self.parent[way[-1]] > 0 and self.tag[way[-1]] != "body":
            way.append(self.parent[way[-1]])
        # Articles in an article, such as quoted ones, are part of it; a main element may hold several.
        for name in ("article", "main"):
            if found := [k for k in way if self.tag[k] == name]:
                return found[-1]
        threshold = min(density[k] for k in way)
        return next(k for k in reversed(way) if density[k] > threshold or k == best)

    def parts(self) -> list[bool]:
        """For each element, whether its own text is part of the article."""
        top = self.article()
        n = len(self.tag)
        plain = [c - lc for c, lc in zip(self.chars, self.linked)]
        least = ALIKE * plain[top] / max(1, self.tags[top])
        kept, k = [], 1 if top else 0
        while k < n:
            holds = k < top < self.end[k]
            fits = self.tag[k] == self.tag[top] if self.tag[top] in ARTICLE else self.tag[k] not in INLINE
            if k == top or fits and not holds and not self.aside[k] and plain[k] > self.linked[k] and plain[k] >= least * max(1, self.tags[k]):
                kept.append(k)
                k = self.end[k]
            else:
                k = self.end[k] if self.aside[k] else k + 1
        inside = [False] * n
        for k in kept:
            inside[k : self.end[k]] = [True] * (self.end[k] - k)
        if self.tag[top] not in ARTICLE:
            # Headings and short lines between two parts in the same element belong to the article.
            last: dict[int, int] = {}
            for k in kept:
                at = last.get(self.parent[k], k)
                while at < k:
                    if plain[at] > self.linked[at]:
                        inside[at : self.end[at]] = [True] * (self.end[at] - at)
                    at = self.end[at]
                last[self.parent[k]] = self.end[k]
        return inside

    def main_text(self) -> str:
        """The article's text: white space in a block becomes one space, and so do the blocks' ends."""
        inside = self.parts()
        # What stands between two parts leaves a space.
        return " ".join("".join(html.unescape(text) if inside[k] and not self.aside[k] else " " * (not inside[k]) for k, text in self.text).split())


def main_text(source: str | None) -> str:
    """The main text of a page, empty where there is none."""
    return Page(source).main_text() if source else ""


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html); other columns are ignored.

    Whole pages are read, broken markup included.  Null and empty pages have an empty text.  Repeated
    rows each get a row.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py()) for source in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(scan, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract_articles(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
