"""The main text of web pages: the article without the boilerplate around it.

Markup decides where it speaks: text inside an article or main element belongs to
the page, text inside menus, footers, forms, adverts, reader comments and the like
does not. What stands outside both is decided by a suffix array for each host: the
pages' words outside the article are laid end to end, and a run of ``MIN_RUN``
words or more that occurs on ``MIN_PAGES`` distinct pages is boilerplate. The runs
that are unique stay. Pages without an article count once if their open text is the
same, since copies of a page under several addresses do not make its text boilerplate.

The suffix array is only sorted to the depth that counts: suffixes that agree in
their first ``MIN_RUN`` words are neighbours in it, so grouping them by host and
the hash of these words finds the same runs, and a host with most of the pages is
spread over all tasks. Only hosts with a page that the markup leaves open need one;
all other pages are done after one look at them.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.storage import likely_in, row_locator, stored
from sparkprofile.llm.text_arrays import Runs, word_hashes

MIN_RUN = 6
MIN_PAGES = 3

MAIN, UNMARKED, MARKED = 0, 1, 2

_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*+)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
_MAIN_TAGS = {"article", "main"}
_MAIN_START = re.compile(r"<(?:article|main)[\s/>]", re.IGNORECASE)
#: Elements that never hold the article's text.
_BOILERPLATE_TAGS = {
    "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "template", "svg", "canvas", "object", "audio", "video",
}
#: Words of class, id and role that mark boilerplate anywhere, and those that do so outside the article only.
_BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "sponsor", "sponsored", "promo", "banner", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "gdpr", "popup",
    "modal", "newsletter", "subscribe", "share", "sharing", "social", "related", "recommended", "comment", "comments", "disqus",
    "pagination", "pager", "contentinfo", "complementary", "search", "alert", "notice", "notices", "widget",
}
_OUTER_WORDS = {"header", "masthead", "topbar", "toolbar", "login", "legal", "copyright"}
#: Words that stand beside these in the names of such elements; any other word makes it a name of the text's own.
_FURNITURE_WORDS = {
    "area", "article", "articles", "bar", "block", "box", "btn", "button", "buttons", "container", "entry", "feed", "form", "group",
    "icons", "inline", "inner", "item", "items", "links", "list", "media", "module", "panel", "post", "posts", "reader", "readers",
    "section", "signup", "slot", "stories", "thread", "unit", "user", "widgets", "wrap", "wrapper",
}
#: Elements whose id counts in the text; those of headings, sections and phrases are made from titles.
_NAMED_TAGS = {"div", "ul", "ol", "table"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _words(name: str) -> set[str]:
    return {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}


def _is_boilerplate(tag: str, attributes: str, inside_main: bool, in_text: bool) -> bool:
    """Whether an element is boilerplate; ``in_text``: the article's text may stand around it, so names must match whole."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not inside_main):
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    found = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower().split()) for m in _ATTRIBUTE.finditer(attributes)]
    titled = tag in _HEADINGS or in_text and (tag not in _NAMED_TAGS or any(k == "class" and "section" in names for k, names in found))
    names = [_words(name) for kind, own in found if kind != "id" or not titled for name in own]
    if not inside_main and any(words & _OUTER_WORDS for words in names):
        return True
    return any(words & _BOILERPLATE_WORDS and (not in_text or words <= _BOILERPLATE_WORDS | _FURNITURE_WORDS) for words in names)


def page_blocks(page: str) -> list[tuple[int, str]]:
    """(kind, text) of every block with text, in page order; kind is MAIN, UNMARKED or MARKED.

    White space inside a block is one space, character references are decoded. An
    element left open ends with the article, main or body element around it.
    """
    blocks, held = [], []
    no_main = not _MAIN_START.search(page)
    main = 0  # article and main elements around the text
    left, depth, inner = "", 0, 0  # the boilerplate element we are in, how deep, and article elements open inside it

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((MARKED if left else MAIN if main else UNMARKED, text))

    at = 0
    while found := _MARKUP.search(page, at):
        held.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag not in _INLINE:
            close()
        elif tag == "br":
            held.append(" ")
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif closing:
            if left and tag == left:
                depth -= 1
                if not depth:
                    close()
                    left = ""
            elif tag in _MAIN_TAGS and left and inner:
                inner -= 1
            elif tag in _MAIN_TAGS and main:
                left, main = "", main - 1
            elif tag == "body":
                left = ""
        elif tag not in _VOID and not found[3].endswith("/"):
            if left:
                depth += tag == left
                inner += tag in _MAIN_TAGS
            elif _is_boilerplate(tag, found[3], main > 0, main > 0 or no_main):
                close()
                left, depth, inner = tag, 1, 0
            elif tag in _MAIN_TAGS:
                main += 1
    held.append(page[at:])
    close()
    return blocks


def _parsed(batches):
    for batch in batches:
        pages = [page_blocks(p or "") for p in batch.column("html").to_pylist()]
        blocks = pa.array(
            [[{"kind": k, "text": t} for k, t in p] for p in pages], pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())]))
        )
        yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("host"), blocks], names=["page", "host", "blocks"])


def _decided(batches):
    """The text of every page that the markup decides; null for the others."""
    for batch in batches:
        texts = []
        for page in batch.column("html").to_pylist():
            blocks = page_blocks(page or "")
            texts.append(None if any(k == UNMARKED for k, _ in blocks) else "\n".join(t for k, t in blocks if k == MAIN))
        yield pa.RecordBatch.from_arrays([*batch.select(["page", "host"]).columns, pa.array(texts, pa.string())], names=["page", "host", "text"])


def _suffixes(min_run: int):
    def suffixes(batches):
        """The first words of every suffix of the page's words outside the article."""
        for batch in batches:
            rows, places, keys = [], [], []
            for i, blocks in enumerate(batch.column("blocks").to_pylist()):
                text = " ".join(b["text"] for b in blocks if b["kind"] != MAIN)
                words, _ = word_hashes(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
                at = np.arange(max(0, len(words) - min_run + 1))
                rows.append(np.full(len(at), i))
                places.append(at)
                keys.append(Runs(words)(at, at + min_run).view(np.int64))
            take = pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(take) for c in ("page", "host", "witness")),
                 pa.array(np.concatenate(places).astype(np.int32) if rows else []), pa.array(np.concatenate(keys) if rows else [])],
                names=["page", "host", "witness", "place", "suffix"],
            )

    return suffixes


def _joined(min_run: int):
    def join(batches):
        for batch in batches:
            texts = []
            for blocks, repeated in zip(batch.column("blocks").to_pylist(), batch.column("repeated").to_pylist()):
                covered = {p + i for p in repeated or () for i in range(min_run)}
                kept, at = [], 0
                for b in blocks:
                    if b["kind"] == MAIN:
                        kept.append(b["text"])
                        continue
                    words = b["text"].split(" ")
                    if b["kind"] == UNMARKED:
                        kept.append(" ".join(w for i, w in enumerate(words, at) if i not in covered))
                    at += len(words)
                texts.append("\n".join(t for t in kept if t))
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], names=["page", "text"])

    return join


def main_text(pages: DataFrame, min_run: int = MIN_RUN, min_pages: int = MIN_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by line feeds; a page without main text has an empty text,
    as has null html. Pages without url count as one host. Repeated rows, and pages
    without an article whose open text is the same, are one page when runs are
    counted, and each has its text. Other columns are ignored.
    """
    page = F.struct("page_id", "url", row_locator("page_id", "url", "html").alias("locator"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    kind = "struct<page_id:%s,url:%s,locator:bigint>" % tuple(dict(pages.dtypes)[c] for c in ("page_id", "url"))
    located = pages.select(page.alias("page"), host.alias("host"), "html")
    decided = stored(located.mapInArrow(_decided, f"page {kind}, host string, text string"), "page-decided")
    result = lambda texts: texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
    hosts = decided.where("text is null").select(F.xxhash64("host").alias("host_key"))
    if hosts.isEmpty():
        return result(decided)
    of_hosts = likely_in(located.withColumn("host_key", F.xxhash64("host")), hosts, "host_key").select("page", "host", "html")
    parsed = stored(
        of_hosts.mapInArrow(
            _parsed, f"page {kind}, host string, blocks array<struct<kind:int,text:string>>"
        ),
        "page-blocks",
    )
    # Only pages with text that the markup leaves open need the runs; every page is evidence for them.
    undecided = F.exists("blocks", lambda b: b["kind"] == UNMARKED)
    open_texts = F.transform(F.filter("blocks", lambda b: b["kind"] == UNMARKED), lambda b: b["text"])
    copied = undecided & ~F.exists("blocks", lambda b: b["kind"] == MAIN)
    suffixes = stored(
        parsed.where(F.exists("blocks", lambda b: b["kind"] != MAIN))
        .withColumn("witness", F.when(copied, F.xxhash64(open_texts)).otherwise(F.col("page.locator")))
        .mapInArrow(_suffixes(min_run), f"page {kind}, host string, witness long, place int, suffix long"),
        "page-suffixes",
    )
    runs = stored(
        suffixes.select("host", "suffix", "witness").distinct().groupBy("host", "suffix").count()
        .where(F.col("count") >= min_pages).select("host", "suffix"),
        "page-runs",
    )
    repeated = (
        suffixes.join(parsed.where(undecided).select("page.locator").distinct(), F.col("page.locator") == F.col("locator"), "left_semi")
        .join(runs, ["host", "suffix"]).groupBy("page.locator").agg(F.collect_set("place").alias("repeated"))
    )
    joined = (
        parsed.where(undecided).withColumn("locator", F.col("page.locator")).join(repeated, "locator", "left")
        .select("page", "blocks", "repeated").mapInArrow(_joined(min_run), f"page {kind}, text string")
    )
    return result(decided.where("text is not null").select("page", "text").unionByName(joined))
