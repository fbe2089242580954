"""The main text of web pages, by composite text density.

An article has many characters and few tags or links; menus and footers are the other way
round. Every element of a page gets a density: its characters per tag, lowered by the share
that links have in it. The densities of an element's children add up to its sum, and the
element with the largest sum is the heart of the article. Neighbours join it if they are at
least as dense as the thinnest element on the way from there to the body, or if the page says
that they belong to the same article.

What a page itself marks as something else (navigation, forms, adverts, reader comments and
the like) is left out before anything is measured.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import slices

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+\Z""",
    re.S,
)
NAMES = re.compile(r"""(?i)\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup, and never part of an article.
RAW = set("script style textarea title xmp iframe noembed noframes noscript template svg math canvas object audio video".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# What the start of an element ends: an open element of these names, up to the first of the others.
ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
NOT_ARTICLE = set("nav aside footer form menu dialog button select head".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
# Words in a class or id by which pages name such parts.
PARTS = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion promoted banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar sidebars aside footer masthead topbar toolbar cookie cookies consent gdpr notice notices alert "
    "comment comments disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login "
    "popup modal overlay pagination pager paywall widget widgets".split()
)
ARTICLE = ("article", "main")


class Node:
    __slots__ = ("tag", "parent", "chars", "tags", "link_chars", "links", "out", "density", "total", "children", "whole")

    def __init__(self, tag: str, parent: Node | None, out: bool = False):
        self.tag, self.parent, self.out, self.whole = tag, parent, out, False
        self.chars = self.tags = self.link_chars = self.links = 0
        self.density = self.total = 0.0
        self.children: list[Node] = []


def marked_out(tag: str, attributes: str, within: str | None) -> bool:
    """Whether a page marks an element as no part of its article."""
    if tag in NOT_ARTICLE:
        return True
    if tag == "header" and within is None:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for m in NAMES.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = re.split(r"[-_]+", word)
                # "ad-slot" and "post-comments" are such parts; "has-sidebar" and "no-ads" speak of others.
                if not PARTS.isdisjoint(parts) and parts[0] not in ("has", "no", "with", "without", "is", "not"):
                    return True
    return False


def parse(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The elements of a page in order, and its texts, each with the element that holds it.

    A text of ``"\\n"`` is the edge of a block. Unclosed and stray tags are taken as browsers
    take them, as far as it matters for text.
    """
    root = Node("", None)
    nodes, texts, stack = [root], [], [root]
    articles: list[str] = []
    at = 0
    skip = None

    def close(to: int) -> None:
        for node in stack[to:]:
            if node.tag in ARTICLE:
                articles.pop()
        del stack[to:]

    for m in TAG.finditer(html):
        if m.start() < at:
            continue
        if m.start() > at:
            texts.append((stack[-1], html[at:m.start()]))
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            texts.append((stack[-1], " " if tag == "br" else "\n"))
        if m[1] or m[4]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    close(i)
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break  # a late end of bold or a link leaves the blocks since then open
            continue
        if tag in ITEMS:
            ended, until = ITEMS[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in until:
                    break
                if stack[i].tag in ended:
                    close(i)
        elif tag not in INLINE and tag not in VOID or tag == "hr":
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p":
                    close(i)
                    break
                if stack[i].tag not in INLINE:
                    break
            if tag == "body":
                close(next((i for i, n in enumerate(stack) if n.tag == "head"), len(stack)))
        attributes = m[3] or m[6] or ""
        if tag in RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        parent = stack[-1]
        node = Node(tag, parent, parent.out or marked_out(tag, attributes, articles[-1] if articles else None))
        nodes.append(node)
        parent.children.append(node)
        stack.append(node)
        if tag in ARTICLE:
            articles.append(tag)
    if at < len(html):
        texts.append((stack[-1], html[at:]))
    return nodes, texts


def measure(nodes: list[Node], texts: list[tuple[Node, str]]) -> None:
    """Fill in every element's density and the sum of its children's."""
    for node, text in texts:
        node.chars += len(text.strip())
    for node in reversed(nodes):  # children come after their parents
        if node.out:
            continue
        if node.tag == "a":
            node.link_chars, node.links = node.chars, node.links + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.links += node.links
    body = nodes[0]
    linked = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars and not node.out:
            tags, links = max(1, node.tags), max(1, node.links)
            unlinked = node.chars / max(1, node.link_chars) * tags / links
            usual = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + linked * node.chars + math.e)
            # One is added to both logarithms' arguments: a page without links has nothing to adjust for.
            node.density = node.chars / tags * math.log(1 + unlinked) / math.log(1 + usual)
            if node.parent:
                node.parent.total += node.density


def choose(nodes: list[Node]) -> None:
    """Mark what belongs to the article as ``whole``."""
    live = [n for n in nodes if n.chars and not n.out]
    if not live:
        return
    heart = max(live, key=lambda n: n.total)
    path = [heart]
    while path[-1].parent:
        path.append(path[-1].parent)
    article = next((n for n in path if n.tag in ARTICLE), None)
    inside = [n for n in live if n.tag == "article"] or [n for n in live if n.tag == "main"]
    if article is None and inside:
        article = max(inside, key=lambda n: n.chars)
        if 2 * article.chars < heart.chars:
            article = None
    if article:
        article.whole = True
        return
    heart.whole = True
    least = min((n.density for n in path if n.tag not in ("", "html")), default=0)
    for node in path[1:]:
        for child in node.children:
            heading = child.tag == "h1"
            if not child.out and (heading or child.density >= least and 2 * child.link_chars < child.chars):
                child.whole = child.whole or child not in path


def main_text(html: str) -> str:
    """The blocks of the article, one a line, with character references decoded."""
    nodes, texts = parse(html)
    measure(nodes, texts)
    choose(nodes)
    for node in nodes[1:]:
        node.whole = node.whole or node.parent.whole
    # References are decoded after the tags are gone, so "&lt;p&gt;" stays text.
    text = "".join("\n" if t == "\n" else re.sub(r"\s+", " ", unescape(t)) for node, t in texts if t == "\n" or node.whole and not node.out)
    return "\n".join(line for block in text.split("\n") if (line := " ".join(block.split())))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, the main text, and its code points.

    Null or empty html, or a page without an article, gives an empty text. Repeated rows, and
    rows without a page_id, each keep their own result.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
