"""Main text of HTML pages, with a wrapper induced from the pages of each host.

The DOM trees of a host's pages are aligned with those of a few of them by simple
tree matching.  A node whose text stays the same on nearly all pages is part
of the host's template; nodes whose text varies are slots that hold content.
Extraction drops template nodes and whatever an element's name, role or class
marks as menu, advert, form, comment or the like.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, join_side, materialised, read_text_table, text_batches
from panelquant.llm.urls import url_host

# A node is template if its text is on this share of the host's different pages, of which there must be enough.
TEMPLATE_SHARE = 0.9
MIN_PAGES = 3
# On fewer pages than this, only pages that share at most half of their texts count, as the others may be versions of one article.
MANY_PAGES = 10
# Each hash picks two pages of a host to align the others with, so a text that one of them lacks is still found.
PICKS = 2
# Deeper elements share their ancestor's node; their text is kept all the same.
TREE_DEPTH = 100

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody
    tfoot thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a start tag of the same group ends, unless one of the fences stands between.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}
SKIPPED_TAGS = frozenset("""script style noscript template head nav footer aside form button select textarea iframe object svg
    dialog menu""".split())
SKIPPED_ROLES = frozenset("navigation contentinfo complementary search form dialog alert alertdialog menu menubar".split())
SKIPPED_WORDS = frozenset("""ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice notices newsletter subscribe subscription signup sidebar menu nav navbar navigation breadcrumb
    breadcrumbs footer comment comments commentlist disqus reply replies share sharing social related recommended popup modal
    widget pagination""".split())
NAME_WORDS = re.compile(r"[a-z]+")
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


@dataclass
class Node:
    """A block element; siblings with one label and no blocks inside are folded into one node with all their texts."""

    label: str
    texts: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)

    def packed(self) -> list:
        return [self.label, self.texts, [c.packed() for c in self.children]]

    def all_texts(self) -> set[int]:
        return set(self.texts).union(*(c.all_texts() for c in self.children))

    @staticmethod
    def unpacked(parts: list) -> Node:
        return Node(parts[0], parts[1], [Node.unpacked(c) for c in parts[2]])


@dataclass
class _Open:
    tag: str
    skipped: bool
    article: bool
    node: Node
    text: list[str] = field(default_factory=list)


class PageParser(HTMLParser):
    """Collects a page's text blocks in order, as (text, in an article), and the tree of its block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.blocks: list[tuple[str, bool]] = []
        self.open = [_Open("", False, False, self.root)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        if tag in VOID_TAGS:
            self.handle_data(" ")
            if tag in BLOCK_TAGS:
                self._flush()
            return
        above = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}"
        marked = self._marked(tag, given, names, above.article)
        if tag not in BLOCK_TAGS and not marked and tag not in SKIPPED_TAGS:
            if tag in ("td", "th"):
                self.handle_data(" ")
            return
        self._flush()
        label = tag + ("." + ".".join(names.split()) if names.strip() else "")
        node = Node(label) if len(self.open) < TREE_DEPTH else above.node
        if node is not above.node and not above.skipped:
            above.node.children.append(node)
        article = (above.article or tag in ("article", "main") or given.get("role") in ("main", "article")) and not marked
        self.open.append(_Open(tag, above.skipped or marked, article, node))

    @staticmethod
    def _marked(tag: str, given: dict[str, str], names: str, in_article: bool) -> bool:
        if tag in SKIPPED_TAGS or given.get("role") in SKIPPED_ROLES or "hidden" in given:
            return True
        if tag in ("html", "body", "article", "main") and "comment" not in names.lower():
            return False
        words = set(NAME_WORDS.findall(CAPITAL.sub(" ", names).lower())) if names.strip() else set()
        # A header inside an article holds its title.
        return bool(words & SKIPPED_WORDS) or not in_article and (
            tag == "header" or given.get("role") == "banner" or "header" in words)

    def _end_implied(self, tag: str) -> None:
        if tag in IMPLIED_ENDS:
            ended, fences = IMPLIED_ENDS[tag]
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in fences:
                    return
                if self.open[i].tag in ended:
                    return self._close(i)
        elif self.open[-1].tag == "p":
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                return self._close(i)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.open[-1].text.append(data)

    def _flush(self) -> None:
        top = self.open[-1]
        text = " ".join("".join(top.text).split())
        top.text.clear()
        if text:
            self.blocks.append((text, top.article))
            top.node.texts.append(checksum(text))

    def _close(self, level: int) -> None:
        while len(self.open) > level:
            self._flush()
            self.open.pop()
            siblings = self.open[-1].node.children
            if len(siblings) > 1 and siblings[-1].label == siblings[-2].label and not (siblings[-1].children or siblings[-2].children):
                siblings[-2].texts += siblings.pop().texts

    def parse(self, page: str) -> PageParser:
        self.feed(page)
        if self.rawdata.startswith("<!--"):  # a comment without an end reaches to the end of the page
            self.feed("-->")
        self.close()
        self._close(1)
        self._flush()
        return self


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Size and pairs of the largest order-preserving match of two trees whose roots correspond."""
    best: list[list[tuple[int, list]]] = [[(0, [])] * (len(b.children) + 1)]
    for x in a.children:
        row = [(0, [])]
        for j, y in enumerate(b.children):
            found = max(row[j], best[-1][j + 1], key=lambda m: m[0])
            if x.label == y.label:
                size, pairs = match_trees(x, y)
                if size + best[-1][j][0] > found[0]:
                    found = size + best[-1][j][0], [best[-1][j][1], pairs]
            row.append(found)
        best.append(row)
    size, pairs = best[-1][-1]
    return size + 1, [(a, b), pairs]


def _pairs(nested: list) -> Iterator[tuple[Node, Node]]:
    for part in nested:
        if isinstance(part, tuple):
            yield part
        else:
            yield from _pairs(part)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, "html"):
        trees = [json.dumps(PageParser().parse(x or "").root.packed(), separators=(",", ":"))
                 for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], ["host", "tree"])


def _same_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, text, pages): on how many pages of the batch a text stands in the node aligned with one of the host's picked trees."""
    for batch in batches:
        counts: dict[tuple[str, int], int] = {}
        picked: dict[str, list[Node]] = {}
        for host, tree, n, picks in zip(*(batch.column(c).to_pylist() for c in ("host", "tree", "n", "picks"))):
            if host not in picked:
                picked[host] = [Node.unpacked(json.loads(x)) for x in picks]
            page, found = Node.unpacked(json.loads(tree)), set()
            for pick, packed in zip(picked[host], picks):
                if n < MANY_PAGES and packed == tree:
                    continue
                pairs = list(_pairs(match_trees(pick, page)[1]))
                same = {t for a, b in pairs for t in set(a.texts).intersection(b.texts)}
                if n >= MANY_PAGES or 2 * len(same) <= len(page.all_texts()):
                    found |= same
            for text in found:
                counts[host, text] = counts.get((host, text), 0) + 1
        yield pa.RecordBatch.from_pydict({"host": pa.array([k[0] for k in counts], pa.string()),
                                          "text": pa.array([k[1] for k in counts], pa.int64()),
                                          "pages": pa.array(list(counts.values()), pa.int64())})


def induce_templates(pages: DataFrame) -> DataFrame:
    """(host, template) for hosts of ``pages`` (host, html) with constant texts; ``template`` holds their checksums.

    Pages with equal trees and texts count once, so copies of one article
    don't turn it into a template.
    """
    trees = materialised(in_arrow(pages.select("host", "html"), _trees, "host string, tree string").distinct())
    picks = [pick("tree", F.xxhash64(F.lit(i), "tree")) for i in range(PICKS) for pick in (F.min_by, F.max_by)]
    hosts = materialised(trees.groupBy("host").agg(F.count("*").alias("n"), F.array_distinct(F.array(*picks)).alias("picks"))
                         .where(F.col("n") >= MIN_PAGES))
    aligned = trees.join(join_side(hosts), "host")
    same = in_arrow(aligned, _same_texts, "host string, text long, pages long").groupBy("host", "text").agg(
        F.sum("pages").alias("pages"))
    return (same.join(hosts.select("host", "n"), "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("n"))
            .groupBy("host").agg(F.collect_list("text").alias("template")))


def main_text(page: str, template: set[int] = frozenset()) -> str:
    """The page's content blocks, joined by an empty line; those in an article if it has one."""
    blocks = PageParser().parse(page).blocks
    article = any(inside for _, inside in blocks)
    return "\n\n".join(text for text, inside in blocks
                       if inside == article and not (template and checksum(text) in template))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, "html"):
        texts = [main_text(x or "", set(t or ())) for x, t in zip(batch.column("html").to_pylist(),
                                                                 batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) per row of ``pages``; null or empty html gives an empty text."""
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"), url_host(F.col(url_col).cast("string")).alias("host"))
    templates = materialised(induce_templates(rows))
    return in_arrow(rows.join(join_side(templates), "host", "left").select("page_id", "url", "html", "template"), _extract,
                    "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(read_text_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
