"""The main text of web pages.

Markup settles most of a page: what an ``article`` or ``main`` element holds is
its text, and menus, headers, footers, sidebars, notices, adverts, forms and
reader comments are not, wherever they stand.  A comment or a teaser may be an
``article`` itself; its names, or those of the elements around it, tell.

Pages without such an element keep the text that their host doesn't repeat.
The words outside articles, of all pages of a host, form one stream whose
suffixes are grouped by their first ``REPEATED`` words, as they would lie side
by side in a suffix array.  A run of so many words found on several pages is
boilerplate, and neighbouring ones join to its full length.  Shorter runs may be
ordinary phrases; they go only as whole blocks, alone or in a row, that several
pages have.  Grouping spreads a large host over all tasks, where sorting its
suffixes would take one.

NULL and empty pages have an empty text.  Repeated rows are one page when the
host's repeats are counted, as they show the same page twice.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import mix, runs, slices, spans, words_of
from placelens.session import run_folder

#: Words in a row that two pages of a host must share to count as boilerplate.
REPEATED = 20
#: The same for whole blocks.  A single heading or name may recur in the text of any page.
REPEATED_BLOCKS = 5

# Elements whose content is never text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "canvas", "math"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
# Elements that hold the text of a page.
_MAIN = {"article", "main"}
# Elements within a line of text; all others begin a block of their own.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks that hold lines of text, not other blocks.
_LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "caption", "figcaption"}
# Elements that end where the next one like it begins.
_IN_ROWS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# What a menu that was never closed can't hold.
_AFTER_MENU = {"p", "h1", "div", "section", "table"}

# Words in class, id and role that name adverts and the like on any element ...
_ADVERTS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "breadcrumb", "breadcrumbs", "consent", "cookie",
            "cookies", "newsletter", "pagination", "promo", "share", "sharing", "sponsor", "sponsored", "subscribe"}
# ... and those that name parts beside the text only on elements that hold others: a paragraph "social" may be about that.
_TEASERS = {"comment", "comments", "teaser", "teasers"}
_BESIDE = {"complementary", "disqus", "related", "sidebar"}
_PARTS = {"alert", "banner", "contentinfo", "footer", "menu", "modal", "nav", "navbar", "navigation", "notice", "notification",
          "popup", "social", "widget"}
# A name with one of these says something about the element's surroundings or subject, as in "has-sidebar".
_ABOUT = {"has", "no", "with", "without", "category", "tag"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)


@dataclass
class _Tag:
    """A tag with the place of its markup.  For one that opens an element: the number of the tag that ends the
    element, whether that tag is its own, and which main elements lie inside."""

    start: int
    stop: int
    name: str
    attributes: str
    closes: bool
    end: int
    closed: bool = False
    holds: frozenset = frozenset()


def _tags(html: str) -> list[_Tag]:
    tags, at = [], 0
    while m := _TAG.search(html, at):
        at, name, closes = m.end(), (m[2] or "").lower(), m[1] == "/"
        if name in _RAW and not closes:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at, name = end.end() if end else len(html), ""
        tags.append(_Tag(m.start(), at, name, m[3] or "", closes, sys.maxsize))
    return tags


def _match(tags: list[_Tag]) -> None:
    """Finds where each element ends.

    One that is never closed ends with the element around it.  Only their own tags close articles, so a stray closing
    tag inside one doesn't cut it short.
    """
    path: list[_Tag] = []
    counts = [Counter()]  # open elements by name, within each open article

    def end(at: int, closed: bool = False) -> None:
        tag = path.pop()
        if tag.name in _MAIN:
            counts.pop()
        counts[-1][tag.name] -= 1
        tag.end, tag.closed = at, closed
        if path:
            path[-1].holds |= tag.holds | ({tag.name} & _MAIN)

    for i, tag in enumerate(tags):
        if not tag.name or tag.name in _VOID or tag.name in ("html", "body"):
            continue
        if not tag.closes:
            if path and path[-1].name in _IN_ROWS and (path[-1].name == tag.name or (path[-1].name == "p" and tag.name not in _INLINE)):
                end(i)
            path.append(tag)
            counts[-1][tag.name] += 1
            if tag.name in _MAIN:
                counts.append(Counter())
        elif counts[-1][tag.name] or (tag.name in _MAIN and any(c[tag.name] for c in counts)):
            while path[-1].name != tag.name:
                end(i)
            end(i, True)
    while path:
        end(sys.maxsize)


def _is_aside(tag: _Tag, in_article: bool) -> bool:
    if "main" in tag.holds:
        return False
    # Some pages lie in one form as a whole.
    if tag.name in _ASIDE and not (tag.name == "form" and tag.holds) or (tag.name == "header" and not in_article):
        return True
    if not tag.attributes or tag.name in ("html", "body", "main"):
        return False
    named = {word for value in _NAMED.findall(tag.attributes) for name in value.lower().strip("\"'").split()
             if not _ABOUT & set(words := re.split(r"[^a-z0-9]+", name)) for word in words}
    if tag.name in _INLINE or tag.name in _LINES:
        beside = _ADVERTS
    elif tag.name == "article":
        beside = _ADVERTS | _TEASERS
    else:
        beside = _ADVERTS | _TEASERS | _BESIDE | (set() if tag.holds else _PARTS)
    return bool(named & beside) or bool(_HIDDEN.search(re.sub(r"""=\s*("[^"]*"|'[^']*')""", "=", tag.attributes)))


def split_page(html: str) -> tuple[list[str], list[str], list[str], bool]:
    """Blocks of text in articles, elsewhere, and in what isn't text; and whether the page has an article."""
    blocks: dict[str, list[str]] = {"article": [], "open": [], "aside": []}
    line: list[str] = []
    articles: list[_Tag] = []
    aside, found, at = None, False, 0

    def close() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks["aside" if aside else "article" if articles else "open"].append(text)
        line.clear()

    tags = _tags(html)
    _match(tags)
    for i, tag in enumerate(tags):
        line.append(html[at:tag.start])
        at = tag.stop
        if not tag.name:
            continue
        if tag.name == "br":
            line.append(" ")
        elif tag.name not in _INLINE:
            close()
        if aside and (aside.end <= i or (not aside.closed and not tag.closes and (
                (tag.name in _MAIN and not articles) or (aside.name in ("nav", "menu") and tag.name in _AFTER_MENU)))):
            close()
            aside = None
        while articles and articles[-1].end <= i:
            articles.pop()
        if aside or tag.closes or tag.name in _VOID:
            continue
        if _is_aside(tag, bool(articles)):
            close()
            aside = tag
        elif tag.name in _MAIN:
            articles.append(tag)
            found = True
    line.append(html[at:])
    close()
    return blocks["article"], blocks["open"], blocks["aside"], found


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        rows = [split_page(h) for h in part.column("html").to_pylist()]
        yield pa.record_batch({
            "row": part.column("row"), "host": part.column("host"), "page": part.column("page"),
            "text": pa.array(["\n".join(article) if found else None for article, _, _, found in rows], pa.string()),
            "open": pa.array([None if found else blocks for _, blocks, _, found in rows], pa.list_(pa.string())),
            "outside": pa.array(["\n".join([*blocks, *aside]) for _, blocks, aside, _ in rows], pa.string())})


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first words of every suffix and the first blocks of every block's, as one hash, with their place and length."""
    for part in slices(batches):
        words = words_of(part.column("text"))
        page = np.repeat(np.arange(len(part)), words.counts)
        heads = runs(words.hash, REPEATED)
        run = np.flatnonzero(np.arange(len(heads)) + REPEATED <= words.first[1:][page[:len(heads)]])
        # Blocks are lines.  As many are taken as have the least number of words together.
        opens = words.data[words.start - 1] == ord("\n")
        opens[words.first[:-1][words.counts > 0]] = True
        block = np.flatnonzero(opens)
        bounds = np.append(block, len(opens))
        ok = block + REPEATED_BLOCKS <= words.first[1:][page[block]]
        block = block[ok]
        end = bounds[np.searchsorted(bounds, block + REPEATED_BLOCKS)]
        blocks = spans(np.where(opens, mix(~words.hash), words.hash), block, end)
        at = np.concatenate([run, block])
        page = page[at]
        yield pa.record_batch({"host": part.column("host").take(pa.array(page)), "page": part.column("page").take(pa.array(page)),
                               "head": pa.array(np.concatenate([heads[run], blocks]).view(np.int64)),
                               "at": pa.array(at - words.first[page]),
                               "n": pa.array(np.concatenate([np.full(len(run), REPEATED), end - block]))})


def _unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for blocks, starts in zip(batch.column("open").to_pylist(), batch.column("starts").to_pylist()):
            gone = {i for s in starts or [] for i in range(s["at"], s["at"] + s["n"])}
            kept, at = [], 0
            for words in (re.findall(r"[^\x20\x09-\x0D]+", b) for b in blocks):
                kept.append(" ".join(w for i, w in enumerate(words, at) if i not in gone))
                at += len(words)
            texts.append("\n".join(k for k in kept if k))
        yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The other columns of ``pages`` with ``text``: blocks in page order, one to a line."""
    spark, at = pages.sparkSession, run_folder(pages.sparkSession, "pages")
    columns = [c for c in pages.columns if c not in (html, "text")]
    host = F.lower(F.regexp_extract(F.coalesce(pages[url], F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)", 1))
    rows = pages.select(F.struct(*(pages[c] for c in columns)).alias("row"), host.alias("host"),
                        F.xxhash64(pages[url], pages[html]).alias("page"), pages[html].alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    rows.mapInArrow(_parsed, f"row {kind}, host string, page long, text string, open array<string>, outside string"
                    ).write.option("compression", "zstd").parquet(f"{at}/parsed")
    parsed = spark.read.parquet(f"{at}/parsed")
    heads = lambda df, text: df.select("host", "page", text.alias("text")).mapInArrow(
        _suffixes, "host string, page long, head long, at long, n long")
    loose = parsed.where("open is not null")
    repeated = heads(parsed, F.col("outside")).groupBy("host", "head").agg(
        F.min("page").alias("a"), F.max("page").alias("b")).where("a != b").select("host", "head")
    covered = heads(loose, F.array_join("open", "\n")).join(repeated, ["host", "head"], "left_semi").groupBy("page").agg(
        F.collect_set(F.struct("at", "n")).alias("starts"))
    cleaned = loose.join(covered, "page", "left").select("row", "open", "starts").mapInArrow(_unique, f"row {kind}, text string")
    return parsed.where("open is null").select("row", "text").unionByName(cleaned).select("row.*", "text")
