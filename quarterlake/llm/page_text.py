"""Main text of web pages.

A page is read into blocks of text. Elements that are never part of an article (menus,
headers, forms, adverts, comments and the like) are left out by name, class or role. What
pages of a host repeat is found with suffix arrays: the token streams of a group of its pages
are laid end to end and their suffixes sorted, so that equal passages become neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarterlake.llm.url_rules import host_of
from quarterlake.session import new_run_dir

#: Up to so many large hosts, their sizes are sent to every task; beyond, they are joined by a shuffle.
BROADCAST_HOSTS = 100_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|select|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that hold no article text; inline ones, which do not end a block; and ones without content.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that mark such parts.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "search", "share",
         "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    for _, *values in _ATTRIBUTE.findall(attributes) if name not in ("html", "body", "article", "main") or "comment" in attributes else ():
        if not MARKS.isdisjoint(re.split(r"[^a-z]+", "".join(values).lower())):
            return True
    return False


def read_blocks(page: str) -> tuple[list[str], bool]:
    """See ``_read_blocks``. If all text lies in asides, articles in wrappers that only look like one count."""
    found = _read_blocks(page, False)
    return found if found[0] else _read_blocks(page, True)


def _read_blocks(page: str, open_wrappers: bool) -> tuple[list[str], bool]:
    """Blocks of text outside of asides, white space as single spaces; whether they are from an article.

    If the page has ``article`` or ``main`` elements with text, only their blocks count. An
    element that is never closed ends with the one around it. With ``open_wrappers`` an article
    is read even where the class, id or role of an element around it marks an aside.
    """
    blocks: list[tuple[str, bool]] = []
    text: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []  # name, inside an aside, inside an article
    aside, article, at = False, False, 0
    named = 0  # how many open elements are asides by their name

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((words, article))
        text.clear()

    for tag in _TOKEN.finditer(page):
        if not aside and tag.start() > at:
            text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE and not (name == "span" and _is_aside(name, tag[4])) and not any(e[0] == name for e in open_elements[-1:]):
            continue
        end_block()
        if tag[2]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    aside, article = open_elements[depth][1:]
                    named -= sum(e[0] in ASIDE for e in open_elements[depth:])
                    del open_elements[depth:]
                    break
        elif name not in EMPTY and name not in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and not tag[4].endswith("/") \
                or name not in EMPTY and _is_aside(name, tag[4]):
            open_elements.append((name, aside, article))
            named += name in ASIDE
            if open_wrappers and name in ("article", "main") and not named:
                aside = False
            aside = aside or _is_aside(name, tag[4])
            article = article or name in ("article", "main")
    if not aside:
        text.append(page[at:])
    end_block()
    main = [b for b, inside in blocks if inside]
    return (main, True) if main else ([b for b, _ in blocks], False)


def repeated_tokens(streams: list[np.ndarray], least_run: int, least_pages: int,
                    blocks: list[list[int]] | None = None) -> list[np.ndarray]:
    """For each stream of token numbers, which tokens lie in a run that ``least_pages`` distinct streams share.

    Suffixes are ranked by their first token and then, doubling, by twice as many, until
    ``least_run`` tokens are compared; equal ranks are then neighbours in the suffix array.
    Runs do not reach over the end of a stream, nor of its ``blocks`` if their lengths are
    given. Equal streams count once.
    """
    page = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    distinct = {s.tobytes(): i for i, s in reversed(list(enumerate(streams)))}
    same = np.array([distinct[s.tobytes()] for s in streams])
    flat = np.concatenate(streams) if streams else np.zeros(0, np.int64)
    n = len(flat)
    if n < least_run:
        return [np.zeros(len(s), bool) for s in streams]
    _, rank = np.unique(flat, return_inverse=True)
    width = 1
    while width < least_run:
        step = min(width, least_run - width)
        later = np.full(n, -1)
        later[:n - step] = rank[step:]
        _, rank = np.unique(rank.astype(np.int64) * (n + 1) + later + 1, return_inverse=True)
        width += step
    left = np.cumsum([length for own in blocks or [[len(s)] for s in streams] for length in own])
    whole = left[np.searchsorted(left, np.arange(n), "right")] - np.arange(n) >= least_run
    suffixes = np.flatnonzero(whole)
    order = suffixes[np.lexsort((same[page[suffixes]], rank[suffixes]))]
    new_run = np.r_[True, rank[order][1:] != rank[order][:-1]]
    new_page = new_run | np.r_[True, same[page[order]][1:] != same[page[order]][:-1]]
    group = np.cumsum(new_run) - 1
    often = np.bincount(group, weights=new_page) >= least_pages if len(order) else np.zeros(0, bool)
    change = np.zeros(n + 1, np.int64)
    starts = order[often[group]] if len(order) else order
    np.add.at(change, starts, 1)
    np.add.at(change, starts + least_run, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.split(covered, np.cumsum([len(s) for s in streams])[:-1])


def unique_text(pages: list[list[str]], articles: list[bool], least_run: int = 4) -> list[str]:
    """Texts of a group of pages of one host without what they repeat.

    Outside of articles a block goes if all of it lies in runs that a tenth of the pages share,
    three at least; sentences are never cut. Articles stay whole: what several hold is their text too, as in copies with a changed date.
    """
    numbers: dict[str, int] = {}
    streams = [np.array([numbers.setdefault(w, len(numbers)) for b in blocks for w in b.split(" ")], np.int64) for blocks in pages]
    lengths = [[b.count(" ") + 1 for b in blocks] for blocks in pages]
    repeated = repeated_tokens(streams, least_run, max(3, len(pages) // 10), lengths)
    out = []
    for blocks, is_article, covered in zip(pages, articles, repeated):
        kept, at = [], 0
        for block in blocks:
            end = at + block.count(" ") + 1
            if is_article or not covered[at:end].all():
                kept.append(block)
            at = end
        out.append(" ".join(kept))
    return out


def extract_text(pages: DataFrame, pages_per_group: int = 500) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page; empty if there is none.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by one. Pages are compared with others of their host, in groups of
    about ``pages_per_group`` so that a large host is spread over many tasks. Null html is
    empty; a null URL belongs to the host without a name. Repeated rows each give their text.
    """
    blocks_schema = "page_id long, url string, host string, blocks array<string>, is_article boolean"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [read_blocks(h or "") for h in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array([b for b, _ in found], pa.list_(pa.string())),
                     pa.array([a for _, a in found], pa.bool_())], ["page_id", "url", "host", "blocks", "is_article"])

    def clean(group: pa.Table) -> pa.Table:
        texts = unique_text(group.column("blocks").to_pylist(), group.column("is_article").to_pylist())
        return pa.table({"page_id": group.column("page_id"), "url": group.column("url"), "text": pa.array(texts, pa.string())})

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                           F.coalesce(host_of(F.col("url").cast("string")), F.lit("")).alias("host"), F.col("html").cast("string"))
    folder = new_run_dir(pages.sparkSession, "page_text")
    (columns.groupBy("host").agg(F.ceil(F.count("*") / pages_per_group).alias("groups")).where("groups > 1")
     .write.parquet(folder))
    large = pages.sparkSession.read.parquet(folder)
    if large.count() <= BROADCAST_HOSTS:
        large = F.broadcast(large)
    # One key for host and part: the parts of a large host go to different tasks.
    group = F.concat_ws(" ", "host", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))))
    return (columns.mapInArrow(read, blocks_schema).join(large, "host", "left").withColumn("group", group)
            .groupBy("group").applyInArrow(clean, "page_id long, url string, text string"))
