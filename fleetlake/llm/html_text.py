"""Main text of web pages, with site templates removed.

Each page is parsed once to hash its element subtrees outside the article.
Spark counts on how many pages of a host each subtree occurs, where pages with
the same text count once: copies of a page are no template. Subtrees that
recur on many pages of their host are its template and are deleted when the
pages are parsed for their text; an article inside them stays.

Elements that are never main text (menus, forms, scripts and the like) go by
name or class on every host. An article inside of one goes too, unless it holds
most of the page's text: then the element was the page's frame. Where articles
hold little of the text, they are teasers, and what is around them counts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import run_folder
from fleetlake.llm.joins import small_side
from fleetlake.llm.text_arrays import limit_batches

#: A subtree is template if at least so many pages of its host have it, and so large a share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1

RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
DROPPED = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
#: Class names of such elements, alone or with the usual words before and after (``site-footer``, ``comment-list``).
DROPPED_CLASSES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sidebar", "social", "sponsored", "subscribe",
}
CLASS_FRAME = re.compile(r"^(?:(?:site|page|global|main)[-_])?([a-z]+?)(?:[-_](?:area|bar|block|box|container|content|links|list|section|widget|wrapper))*$")
#: Articles with a smaller share of the text than this are teasers.
ARTICLE_SHARE = 0.2
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul",
} | DROPPED
CONTENT = {"article", "main"}
#: Elements that end an open element of the given name.
ENDS_OPEN = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S,
)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    name: str
    digest: int
    dropped: bool
    article: int
    first_block: int


def _unwanted(name: str, attributes: str) -> bool:
    if name in DROPPED:
        return True
    if name in ("html", "body") or not attributes:
        return False
    names = (c for m in CLASS.finditer(attributes) for c in (m[1] or m[2] or m[3] or "").lower().split())
    return any((m := CLASS_FRAME.match(c)) and m[1] in DROPPED_CLASSES for c in names)


class Page:
    """Text blocks and subtree hashes of one page; ``template`` holds hashes to delete."""

    def __init__(self, source: str, template: frozenset[int] = frozenset()):
        self.template = template
        #: Number of the article that a block lies in (0 for none) and its text.
        self.blocks: list[tuple[int, str]] = []
        #: Per article number, whether it lies in an unwanted element or is one.
        self.hidden = [False]
        self.subtrees: set[int] = set()
        self.text: list[str] = []
        self.stack = [Element("", 0, False, 0, 0)]
        self.open: dict[str, int] = {}
        at = 0
        while m := TAG.search(source, at):
            self._add(source[at : m.start()])
            at = m.end()
            name = (m[2] or m[5] or "").lower()
            if not name:
                continue
            if m[1] or m[4]:
                self._close(name)
                continue
            attributes = m[3] or m[6] or ""
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(source, at)
                at = end.end() if end and not attributes.endswith("/") else (at if attributes.endswith("/") else len(source))
            else:
                self._open(name, attributes)
        self._add(source[at:])
        while len(self.stack) > 1:
            self._pop()
        self._flush()

    def _add(self, text: str) -> None:
        top = self.stack[-1]
        if text and not top.dropped:
            self.text.append(text)
        if not top.article and not text.isspace():
            top.digest = xxhash.xxh3_64_intdigest(text, top.digest)

    def _flush(self) -> None:
        if self.text:
            if text := " ".join(html.unescape("".join(self.text)).split()):
                self.blocks.append((self.stack[-1].article, text))
            self.text = []

    def _open(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._flush()
            if self.open.get("p"):
                self._close("p")
        ended = ENDS_OPEN.get(name)
        if ended and self.stack[-1].name in (name, ended):
            self._pop()
        if name in VOID:
            self.text.append(" ")
            return
        top = self.stack[-1]
        self.open[name] = self.open.get(name, 0) + 1
        start = xxhash.xxh3_64_intdigest(name)
        dropped, article = top.dropped or _unwanted(name, attributes), top.article
        if name in CONTENT and (dropped or not article):
            self.hidden.append(dropped)
            dropped, article = False, len(self.hidden) - 1
        self.stack.append(Element(name, start, dropped, article, len(self.blocks)))

    def _close(self, name: str) -> None:
        if self.open.get(name):
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        top = self.stack[-1]
        if top.name in BLOCKS or top.digest in self.template:
            self._flush()
        self.stack.pop()
        self.open[top.name] -= 1
        if not top.article:
            self.subtrees.add(top.digest)
            if top.digest in self.template:
                self.blocks[top.first_block :] = [block for block in self.blocks[top.first_block :] if block[0]]
            above = self.stack[-1]
            above.digest = xxhash.xxh3_64_intdigest(top.digest.to_bytes(8, "little"), above.digest)
        return top.name

    def main_text(self) -> str:
        """The blocks of the page's articles, or all wanted ones if it marks none but teasers."""
        sizes = [0] * len(self.hidden)
        for article, text in self.blocks:
            sizes[article] += len(text)
        shown = {a for a, hidden in enumerate(self.hidden) if not hidden}
        longest = max(range(len(sizes)), key=sizes.__getitem__)
        if sizes[longest] > sum(sizes[a] for a in shown):
            shown.add(longest)
        if sum(sizes[a] for a in shown if a) > ARTICLE_SHARE * sizes[0]:
            shown.discard(0)
        return "\n\n".join(text for article, text in self.blocks if article in shown)


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct subtrees, and a null one that counts the page; ``text`` is a hash of its text."""
    for batch in batches:
        host, text, digest = [], [], []
        for own, source in zip(batch.column("host").to_pylist(), batch.column("source"), strict=True):
            page = Page(source.as_py() or "")
            found = [None, *map(_signed, page.subtrees)]
            digest += found
            host += [own] * len(found)
            text += [_signed(xxhash.xxh3_64_intdigest("\n".join(block for _, block in page.blocks)))] * len(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(host, pa.string()), pa.array(text, pa.int64()), pa.array(digest, pa.int64())], ["host", "text", "subtree"]
        )


def _extract(source: pa.Array, template: pa.Array) -> pa.Array:
    known: dict[tuple, frozenset[int]] = {}
    out = []
    for page, hashes in zip(source, template.to_pylist(), strict=True):
        key = tuple(hashes or ())
        if key not in known:
            known = {key: frozenset(h & (1 << 64) - 1 for h in key)}
        out.append(Page(page.as_py() or "", known[key]).main_text())
    return pa.array(out, pa.string())


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host the hashes of its template subtrees; ``pages`` has ``host`` and ``source``."""
    subtrees = pages.mapInArrow(_subtrees, "host string, text long, subtree long").distinct()
    counts = subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n"))
    folder = run_folder(pages.sparkSession, "site-templates")
    counts.where(f"subtree is null or n >= {TEMPLATE_PAGES}").write.parquet(f"{folder}/counts")
    counts = pages.sparkSession.read.parquet(f"{folder}/counts")
    total = counts.where("subtree is null").select("host", F.col("n").alias("pages"))
    often = counts.where("subtree is not null").join(total, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    often.groupBy("host").agg(F.array_sort(F.collect_list("subtree")).alias("template")).write.parquet(f"{folder}/templates")
    return pages.sparkSession.read.parquet(f"{folder}/templates")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "main_text") -> DataFrame:
    """All rows and columns of ``pages`` and the main text as ``out_col``; empty if there is none.

    The text's blocks are joined by an empty line. Null pages count as empty.
    Pages without a URL or host count as pages of one host without a name. A
    column that already has the name ``out_col`` is replaced.
    """
    limit_batches(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)", 1), F.lit("")))
    templates = site_templates(pages.select(host.alias("host"), F.col(html_col).alias("source")))
    templates = small_side(templates.select(F.col("host").alias("__host"), F.col("template").alias("__template")))
    joined = pages.join(templates, host == F.col("__host"), "left")
    text = F.arrow_udf(_extract, "string")(F.col(html_col), F.col("__template"))
    return joined.withColumn(out_col, text).drop("__host", "__template")
