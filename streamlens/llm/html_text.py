"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by
the share that are links.  The element whose children's densities sum highest
holds the article; it grows to the parents that are still as dense as the
body.  The lowest density on its path to the body is the threshold for the rest
of the page: every other element that reaches it belongs to the text too, and
so do the headings above what is kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# Never part of an article, wherever they stand.
FURNITURE = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe svg "
    "object dialog menu".split())
# Names, or parts of names, in class, id or role attributes that hint at furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer comment comments disqus cookie cookies cookie-notice cookie-banner consent newsletter subscribe "
    "share sharing social related recommended popup modal pagination pager toolbar".split())
CLOSED_BY = {  # an open element on the left ends where one on the right begins
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                   "nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
CLOSING = frozenset().union(*CLOSED_BY.values())
NAME_PARTS = re.compile("[^a-z]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPES = frozenset("table ul ol dl body html article section div td th".split())


class _Node:
    __slots__ = ("tag", "parent", "items", "chars", "tags", "link_chars", "link_tags", "density", "total", "furniture",
                 "kept", "named", "hinted")

    def __init__(self, tag: str, parent: _Node | None, furniture: bool):
        self.tag, self.parent, self.furniture, self.kept = tag, parent, furniture, False
        self.named = self.hinted = False  # whether a whole name, or a part of one, is that of furniture
        self.items: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _TreeBuilder(HTMLParser):
    """Builds the element tree; forgiving about tags that are never closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("body", None, False)]
        self.at = self.nodes[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            while self.at.tag in FURNITURE and self.at.parent and tag == "body":
                self.at = self.at.parent  # a head that was never closed
            return
        node = self.at  # close what this tag ends, looking no further than the nearest scope
        while tag in CLOSING and node.parent and (node.tag not in SCOPES or node.tag in CLOSED_BY):
            if tag in CLOSED_BY.get(node.tag, ()):
                self.at = node.parent
                break
            node = node.parent
        furniture = self.at.furniture or tag in FURNITURE or (
            tag == "header" and not self._inside("article", "main"))
        node = _Node(tag, self.at, furniture)
        if tag not in HEADINGS | {"article", "main"}:
            names = {w for k, v in attrs if v and k in ("class", "id", "role") for w in v.lower().split()}
            node.named = not names.isdisjoint(FURNITURE_NAMES)
            node.hinted = node.named or any(not FURNITURE_NAMES.isdisjoint(NAME_PARTS.split(w)) for w in names)
        self.at.items.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def _inside(self, *tags: str) -> bool:
        node = self.at
        while node:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in SCOPES and tag in INLINE | {"p", "li"}:
                return  # an end tag without a start here
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.furniture:
            self.at.items.append(data)


def _judge_hints(nodes: list[_Node]) -> None:
    """Drop elements that their names call furniture, unless they hold the article.

    An element holds it if it has an article or main element or a first-level
    heading inside or, where only a part of its name speaks against it, most of
    the page's text."""
    chars = dict.fromkeys(nodes, 0)
    holds: set[_Node] = set()
    for node in reversed(nodes):
        if node.furniture:
            continue
        chars[node] += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if node.parent:
            chars[node.parent] += chars[node]
            if node in holds or node.tag in ("article", "main", "h1"):
                holds.add(node.parent)
    for node in nodes:
        node.furniture = node.furniture or bool(node.parent and node.parent.furniture) or (
            node.hinted and node not in holds and (node.named or 2 * chars[node] <= chars[nodes[0]]))


def _measure(nodes: list[_Node]) -> None:
    """Counts and densities; ``nodes`` lists parents before their children."""
    for node in reversed(nodes):
        if node.furniture:
            continue
        node.chars += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    site = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars and not node.furniture:
            links, plain = max(1, node.link_chars), max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + site * node.chars + math.e)
            ratio = node.chars / links * max(1, node.tags) / max(1, node.link_tags)
            node.density = max(0.0, node.chars / max(1, node.tags) * math.log(max(1.0, ratio)) / max(1.0, math.log(base + 1)))
            if node.parent:
                node.parent.total += node.density


def _within_marked(node: _Node, path: set[_Node]) -> bool:
    """Whether an element stands in the article or main element that holds the best one."""
    while node:
        if node.tag in ("article", "main"):
            return node in path
        node = node.parent
    return False


def _keep(nodes: list[_Node], best: _Node) -> None:
    """Mark ``best`` and what else is dense enough; ``nodes`` lists parents before their children."""
    path, node = {best}, best
    while node.parent:
        node = node.parent
        path.add(node)
    threshold = min(n.density for n in path)
    marked = any(n.tag in ("article", "main") for n in path)  # then only further articles can belong to it
    for node in nodes:
        node.kept = node is best or bool(node.parent and node.parent.kept) or (
            node not in path and node.chars > 0 and node.density >= threshold
            and (not marked or node.tag == "article" or _within_marked(node, path)))
    within: set[_Node] = set()  # elements inside headings
    for node in nodes:
        if node.parent and (node.parent.tag in HEADINGS or node.parent in within):
            within.add(node)
    above = False  # whether the text that follows is kept
    for node in reversed(nodes):
        if node.furniture or node in within:
            continue
        if node.tag in HEADINGS:
            node.kept = node.kept or above
        elif any(isinstance(x, str) and x.strip() for x in node.items):
            above = node.kept
    for node in nodes:
        node.kept = node.kept or bool(node.parent and node.parent.kept)


def _blocks(root: _Node) -> list[str]:
    """The kept text of each block in page order, white space collapsed."""
    blocks: list[list[str]] = [[]]
    stack: list[tuple[_Node, int]] = [(root, 0)]
    while stack:
        node, at = stack.pop()
        if at == 0 and node.tag not in INLINE:
            blocks.append([])
        while at < len(node.items):
            item = node.items[at]
            at += 1
            if isinstance(item, str):
                if node.kept:
                    blocks[-1].append(item)
            elif item.tag == "br":
                blocks[-1].append(" ")
            elif not item.furniture:
                stack.append((node, at))
                stack.append((item, 0))
                break
        else:
            if node.tag not in INLINE:
                blocks.append([])
    texts = (" ".join("".join(b).split()) for b in blocks)
    return [t for t in texts if t]


def main_text(html: str | None) -> str:
    """The article of a page: blocks joined by blank lines; empty if the page has no text."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    nodes = builder.nodes
    _judge_hints(nodes)
    _measure(nodes)
    body = nodes[0]
    best = max((n for n in nodes if not n.furniture), key=lambda n: n.total)
    if not best.total:
        best = body
    # Parents as dense as the body belong to the article.
    while best.parent and best.tag not in ("article", "main") and (
            best.parent is not body and best.parent.density >= body.density or best.tag in INLINE | {"p"}):
        best = best.parent
    _keep(nodes, best)
    return "\n\n".join(_blocks(body))


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text in ``out`` instead of the markup.

    Null and empty pages, and pages without text, give an empty string.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html, out)]
    return pages.select(*kept, extract(F.col(html)).alias(out))
