"""Main text of web pages: their articles, and what else a page does not share with the other pages of its host.

Elements labelled as menus, forms, adverts and the like are left out. Text inside a declared article stays word for
word: a sentence that many articles quote is part of each. The markup says nothing about text that stands beside the
article, or on a page without one. Its words are compared with those of the host's other pages: sentences that lie
wholly in runs of words found on several pages are boilerplate, the rest is the page's own.

The suffixes of these words are dealt out by their leading hash bits, so neither a large host nor a block that stands
on all its pages gathers in one task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written
from tripmart.llm.words import Block, mix, slices, whole, windows

#: A repeated run counts from so many words on so many pages of a host.
MIN_WORDS, MIN_PAGES = 5, 3
#: Bits of a run's hash that choose where it is counted.
DEALT_BITS = 10

#: Bytes that end a sentence or another part of a block.
_ENDS = np.isin(np.arange(256), list(b".!?:;|"))

#: A comment, a tag (end mark, name, attributes) or a declaration.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/][^>]*>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Elements whose content is no markup and no text of the page.
RAW = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
#: Elements that are never part of the article.
OUTSIDE = {"nav", "footer", "aside", "form", "noscript", "template", "svg", "math", "button", "select", "dialog", "menu", "object", "canvas",
           "audio", "video", "head", "datalist"}
ARTICLE = {"article", "main"}
#: Elements that begin and end a block of text.
BLOCKS = OUTSIDE | ARTICLE | {
    "p", "div", "section", "header", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody",
    "tfoot", "tr", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "fieldset", "hr", "body", "html", "center"}
#: Elements that part words without ending a block.
SPACES = {"br", "td", "th", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names that mark an element as no part of the article, as a whole class, id or role.
LABELS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices
    popup modal overlay newsletter subscribe subscription signup menu menus nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets related
    recommended recommendations share sharing social comment comments disqus replies reply respond footer masthead toolbar pagination pager login search
    contentinfo complementary skip hidden ad-slot ad-container ad-banner ad-wrapper cookie-banner cookie-notice cookie-consent newsletter-signup
    main-menu main-nav site-nav nav-menu nav-links site-header site-footer page-footer widget-area related-posts related-articles share-buttons
    social-share social-links comment-list comments-area comment-respond comment-form disqus-thread search-form skip-link""".split())
#: Elements that may omit their end tag: what ends them when it begins beside them, and the elements that hold them.
_ROWS = {"tr", "tbody", "thead", "tfoot"}
OPEN_ENDED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": (_ROWS, {"table"}),
              "td": ({"td", "th"} | _ROWS, {"table"}), "th": ({"td", "th"} | _ROWS, {"table"}), "option": ({"option", "optgroup"}, {"select", "datalist"})}


def _left_out(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in {"main", "body", "html"} or name == "article" and "comment" not in attributes:
        return False
    for key, *value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value).lower()
        if key in ("class", "id", "role") and not LABELS.isdisjoint(value.replace("_", "-").split()):
            return True
        if key == "style" and re.search(r"display\s*:\s*none", value) or key == "aria-hidden" and value == "true":
            return True
    return bool(re.search(r"(?:^|\s)hidden(?:\s|$)", _ATTRIBUTE.sub("", attributes)))


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """The page's blocks of text in order, each with whether it stands in an article.

    An element that is left out still gives its ``main``, and its ``article`` if the page has none elsewhere.
    """
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    articles, skipped, depth, at = 0, "", 0, 0
    around: tuple[str, int] | None = None  # the element left out around the present article
    place = 0  # 0 outside an article, 1 in an article, 2 in an article within an element that is left out

    def end_block() -> None:
        text = "".join(parts)
        parts.clear()
        if words := " ".join((html.unescape(text) if "&" in text else text).split()):
            found.append((words, place))

    while tag := _TAG.search(page, at):
        if not skipped and tag.start() > at:
            parts.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in RAW and not closes:
            end = re.compile(f"</{name}(?=[\\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped and name in ARTICLE and not (closes or articles or skipped in ("template", "article")) and not _left_out(name, tag[3], False):
            around, skipped = (skipped, depth), ""
            articles, place = 1, 1 if name == "main" else 2
            continue
        if skipped == "p" and name in BLOCKS:
            skipped = ""  # a paragraph ends where the next block begins
        elif skipped in OPEN_ENDED:
            beside, holders = OPEN_ENDED[skipped]
            if name in holders and not (closes and depth == 1):
                depth += -1 if closes else 1
                continue
            if depth > 1 or name not in beside | holders:
                continue
            ended, skipped = skipped, ""
            if closes and name == ended:
                continue
        elif skipped:
            depth += (name == skipped) * (-1 if closes else 1)
            skipped = skipped if depth else ""
            continue
        if name in BLOCKS:
            end_block()
        elif name in SPACES:
            parts.append(" ")
        if closes:
            articles = max(0, articles - (name in ARTICLE))
            if around and not articles:
                (skipped, depth), around = around, None
            place = place if articles else 0
        elif name not in VOID and _left_out(name, tag[3], articles > 0):
            end_block() if name in BLOCKS else None
            skipped, depth = name, 1
        elif name in ARTICLE:
            articles, place = articles + 1, place or 1
    if not skipped:
        parts.append(page[at:])
    end_block()
    declared = any(kind == 1 for _, kind in found)
    return [(text, kind > 0) for text, kind in found if kind < 2 or not declared]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of pages, each one row, so that what is found out about a group reaches it once."""
    for batch in batches:
        for part in slices(batch, "html"):
            found = [page_blocks(page.as_py() or "") for page in part.column("html")]
            blocks = pa.array([[text for text, _ in page] for page in found], pa.list_(pa.string()))
            inside = pa.array([[kind for _, kind in page] for page in found], pa.list_(pa.bool_()))
            pages = pa.StructArray.from_arrays([*part.select(["page_id", "url", "host"]).columns, blocks, inside], ["page_id", "url", "host", "blocks", "inside"])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(pages)], pa.int32()), pages)], ["pages"])


class _Words:
    """The words of a group's pages outside articles, and the ``runs`` of ``MIN_WORDS`` of them (hashes with the host) that start ``at`` a word."""

    def __init__(self, pages: list[dict]):
        self.text: Block = whole(pa.array(["\n".join(b for b, inside in zip(p["blocks"], p["inside"]) if not inside) for p in pages], pa.string()))
        self.starts, self.ends = self.text.words()
        self.row = self.text.row_of(self.starts)
        hosts = whole(pa.array([p["host"] or "" for p in pages], pa.string()))
        host = hosts.hashes(hosts.starts[:-1], hosts.starts[1:])
        runs, at = windows(self.text.hashes(self.starts, self.ends), self.row, MIN_WORDS)
        known = np.array([p["host"] is not None for p in pages], bool)[self.row[at]]
        self.at = at[known]
        self.runs = mix(runs[known] ^ host[self.row[self.at]])

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """The words that lie in a repeated run."""
        edges = np.zeros(len(self.starts) + 1, np.int64)
        at = self.at[np.isin(self.runs, repeated)]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + MIN_WORDS, -1)
        return np.cumsum(edges[:-1]) > 0

    def boilerplate(self, repeated: np.ndarray) -> np.ndarray:
        """The words of sentences that lie in repeated runs as a whole."""
        covered = self.covered(repeated)
        if not covered.any():
            return covered
        data, last = self.text.data, np.append(self.row[1:] != self.row[:-1], True)
        last |= _ENDS[data[self.ends - 1]] | (data[np.minimum(self.ends, len(data) - 1)] == ord("\n"))
        first = np.append(0, np.flatnonzero(last[:-1]) + 1)
        return np.repeat(np.logical_and.reduceat(covered, first), np.diff(np.append(first, len(last))))


def _hashes(found: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(found or []), np.uint64)


def _parts(group: int, runs: np.ndarray, counted: bool) -> pa.RecordBatch:
    """Sorted ``runs`` of a group, a row for each value of their leading bits."""
    part = (runs >> np.uint64(64 - DEALT_BITS)).astype(np.int32)
    edges = np.flatnonzero(np.diff(part, prepend=-1))
    found = [runs[a:b].tobytes() for a, b in zip(edges, np.append(edges[1:], len(runs)))]
    return pa.RecordBatch.from_arrays([pa.array(part[edges]), pa.array([group] * len(edges), pa.int64()), pa.array([counted] * len(edges), pa.bool_()),
                                       pa.array(found, pa.binary())], ["part", "group", "counted", "runs"])


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's runs by their leading bits, a run once per page up to ``MIN_PAGES``.

    With ``repeated`` runs given, only these are looked for, and of pages without an article only those count that have
    ``MIN_WORDS`` words in a row of their own: the copies of one page, which have none, don't make its text boilerplate.
    """
    for batch in batches:
        for group in batch.to_pylist():
            words = _Words(group["pages"])
            runs, row = words.runs, words.row[words.at]
            if "repeated" in group:
                repeated = _hashes(group["repeated"])
                own = np.append(0, np.cumsum(~words.covered(repeated)))
                alone = np.flatnonzero(own[MIN_WORDS:] - own[:-MIN_WORDS] == MIN_WORDS)
                alone = words.row[alone[words.row[alone] == words.row[alone + MIN_WORDS - 1]]]
                alone = np.append(alone, [k for k, page in enumerate(group["pages"]) if any(page["inside"])])
                shared = np.isin(runs, repeated)
                yield _parts(group["group"], np.unique(runs[shared]), False)
                wanted = shared & np.isin(row, alone)
                runs, row = runs[wanted], row[wanted]
            order = np.lexsort((row, runs))
            runs, row = runs[order], row[order]
            runs = runs[np.append(True, (runs[1:] != runs[:-1]) | (row[1:] != row[:-1]))[: len(runs)]]
            yield _parts(group["group"], runs[np.append(np.ones(MIN_PAGES, bool), runs[MIN_PAGES:] != runs[:-MIN_PAGES])[: len(runs)]], True)


def _repeated(table: pa.Table) -> pa.Table:
    """Per group, those of its runs that stand on ``MIN_PAGES`` pages that count."""
    runs, times = np.unique(_hashes(table.filter(table["counted"])["runs"].to_pylist()), return_counts=True)
    runs = runs[times >= MIN_PAGES]
    here = [np.intersect1d(_hashes([x]), runs).tobytes() for x in table["runs"].to_pylist()]
    return pa.table({"group": table["group"], "runs": pa.array(here, pa.binary())}).filter(pa.array([len(x) > 0 for x in here], pa.bool_()))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, group in enumerate(batch.select(["pages", "repeated"]).to_pylist()):
            pages, texts = group["pages"], []
            words = _Words(pages) if group["repeated"] else None
            gone = words.boilerplate(_hashes(group["repeated"])) if words else np.zeros(0, bool)
            edges = np.searchsorted(words.row, np.arange(len(pages) + 1)) if words else np.zeros(len(pages) + 1, int)
            for page, a, b in zip(pages, edges, edges[1:]):
                blocks = page["blocks"]
                if gone[a:b].any():
                    keep = iter((~gone[a:b]).tolist())
                    blocks = [block if inside else " ".join([word for word in block.split(" ") if next(keep)])
                              for block, inside in zip(blocks, page["inside"])]
                texts.append("\n".join([block for block in blocks if block]))
            rows = batch.column("pages")[k].values
            yield pa.RecordBatch.from_arrays([rows.field("page_id"), rows.field("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages(page_id, url, html)``.

    Blocks stand in page order with a line feed between them; character references are decoded and white space inside
    a block is one space. Without text, or with a null html, ``text`` is empty. Pages with a null or
    unreadable url belong to no host and are compared with none. Other columns are left out.
    """
    page_id = dict(pages.dtypes)["page_id"]
    host = F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host")
    parsed = pages.select("page_id", "url", host, "html").mapInArrow(
        _parse, f"pages array<struct<page_id: {page_id}, url: string, host: string, blocks: array<string>, inside: array<boolean>>>")
    groups = written(parsed.withColumn("group", F.monotonically_increasing_id()), "parsed-pages")

    def repeated(groups: DataFrame, name: str) -> DataFrame:
        runs = groups.mapInArrow(_dealt, "part int, group long, counted boolean, runs binary").groupBy("part").applyInArrow(_repeated, "group long, runs binary")
        return written(runs.groupBy("group").agg(F.collect_list("runs").alias("repeated")), name)

    shared = repeated(groups, "shared-runs")
    boilerplate = repeated(groups.join(shared, "group"), "boilerplate")
    return groups.join(boilerplate, "group", "left").select("pages", "repeated").mapInArrow(_extract, f"page_id {page_id}, url string, text string")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
