"""Main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, lowered
where much of it is link text. The node whose children's densities add up to
most holds the main text. On the way from the body down to it, neighbours are
kept if they are at least as dense as the thinnest node of that way, so that an
article in several containers stays whole.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
# Never part of an article, nor is what they hold.
DROPPED = frozenset("aside button canvas dialog footer head iframe input menu nav noscript object script select "
                    "style svg template textarea title".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                          "search".split())
# Words in the class or id of containers that hold something else than the article.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment commentlist comments "
                          "consent cookie cookies copyright disqus footer gdpr login menu nav navbar navigation newsletter "
                          "pagination sidebar signup sponsored subscribe".split())
# The same of containers that may just as well be a part of it. They go if they
# hold little text, or much of it is links.
DOUBTFUL_NAMES = frozenset("banner modal notice notices popup promo promoted related respond share sharing social sponsor toolbar "
                           "widget".split())
LITTLE_TEXT = 200
MARKS = ("article", "main", "h1")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {"p", "blockquote", "pre"}  # blocks of text, which are no containers
MARKED_WEIGHT = 10  # of text beside a mark, when looking for the article
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                             "header hr main menu nav ol p pre section table ul".split())
SAME_CLOSES = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr", "th": "tr", "option": "select"}
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


class Node:
    __slots__ = ("tag", "parent", "depth", "children", "chars", "tags", "link_chars", "link_tags", "density", "dropped", "named", "first", "last")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, named: str, first: int):
        self.tag, self.parent, self.dropped, self.named, self.first, self.last = tag, parent, dropped, named, first, first
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class Page(HTMLParser):
    """The tree of a page, and its text in pieces. Each node knows the first
    piece that it holds and the one after its last."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.root = self.node = Node("html", None, False, "", 0)
        self.open: defaultdict[str, list[int]] = defaultdict(list)  # depths of the open elements of each tag
        self.feed(html)
        self.close()
        while self.node:
            self._leave()
        self._settle_doubts()
        self._drop_named()

    def _leave(self) -> None:
        node, self.node = self.node, self.node.parent
        node.last = len(self.pieces)
        if self.node:
            self.open[node.tag].pop()

    def _close(self, tag: str, within: str = "") -> None:
        """Leave the nearest open ``tag``, unless one of ``within`` is nearer."""
        depth = self.open[tag][-1] if self.open[tag] else 0
        if depth and not any(self.open[x] and self.open[x][-1] > depth for x in within.split()):
            while self.node.depth >= depth:
                self._leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            while self.node.parent:
                self._leave()
            return
        if tag in CLOSES_PARAGRAPH:
            self._close("p", "article table button")
        elif tag in SAME_CLOSES:
            self._close(tag, SAME_CLOSES[tag])
        if tag not in INLINE and not self.node.dropped:
            self.pieces.append(" ")
        if tag in VOID:
            self.node.tags += 1
            return
        own = dict(attrs)
        dropped = self.node.dropped or self._drops(tag, own)
        self.node, parent = Node(tag, self.node, dropped, self._is_named(tag, own), len(self.pieces)), self.node
        parent.children.append(self.node)
        self.open[tag].append(self.node.depth)

    def _drops(self, tag: str, attrs: dict[str, str | None]) -> bool:
        return tag in DROPPED or tag == "header" and not self._in_article() or "hidden" in attrs and tag not in MARKS

    def _is_named(self, tag: str, attrs: dict[str, str | None]) -> str:
        """Whether its names say that it holds something else than the article:
        ``yes``, ``maybe`` or nothing. A block of text is only known by a class
        of its own, as ids of headings and paragraphs tell their topic."""
        if tag == "form" or not attrs:
            return "yes" if tag == "form" else ""
        if tag in PROSE:
            return "yes" if DROPPED_NAMES & set((attrs.get("class") or "").lower().split()) else ""
        names = {x.lower() for k in ("class", "id") for x in _NAMES(attrs.get(k) or "")}
        if names & DROPPED_NAMES or (attrs.get("role") or "").lower() in DROPPED_ROLES or (
                "header" in names and tag not in MARKS and not self._in_article()):
            return "yes"
        return "maybe" if names & DOUBTFUL_NAMES else ""

    def _settle_doubts(self) -> None:
        """Decide on containers with doubtful names by what they hold."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(x for x in node.children if not x.dropped)
        text, links = {}, {}
        for node in reversed(nodes):
            text[node] = node.chars + sum(text.get(x, 0) for x in node.children)
            links[node] = text[node] if node.tag == "a" else sum(links.get(x, 0) for x in node.children)
            if node.named == "maybe" and text[node] >= LITTLE_TEXT and 3 * links[node] <= text[node]:
                node.named = ""

    def _drop_named(self) -> None:
        """Drop named containers and forms, except those around the article.

        They cut the page into zones, as do articles inside them. The article
        is in the zone with most text outside links and headings, where text
        counts ``MARKED_WEIGHT`` times in a zone with one of ``MARKS``, and as
        many times less in a named one.
        """
        root = self.root
        text, marked, named, open_nodes = {root: 0}, set(), [], [(root, root, True)]
        while open_nodes:
            node, zone, counts = open_nodes.pop()
            counts = counts and node.tag != "a" and node.tag not in HEADINGS
            if node.named and node.tag not in MARKS:
                named.append(node)
                zone = node
            elif node.tag in ("article", "main") and zone is not root:
                zone = node
            if node.tag in MARKS and not (node.named and zone is node):
                marked.add(zone)
            text[zone] = text.get(zone, 0) + (node.chars if counts else 0)
            open_nodes.extend((x, zone, counts) for x in reversed(node.children) if not x.dropped)
        if not named:
            return
        around, node = set(), max(text, key=lambda z: text[z] * (MARKED_WEIGHT if z in marked else 1) / (MARKED_WEIGHT if z.named else 1))
        while node:
            around.add(node)
            node = node.parent
        for node in named:
            if node not in around:
                node.dropped = True
                self.pieces[node.first:node.last] = [""] * (node.last - node.first)

    def _in_article(self) -> bool:
        return bool(self.open["article"] or self.open["main"])

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag not in ("html", "body"):
            self._close(tag)
        if tag not in INLINE and not self.node.dropped:
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self.node.dropped:
            self.pieces.append(data)
            self.node.chars += len(data.strip())


def _measure(root: Node) -> list[Node]:
    """Densities of all nodes that aren't dropped; these nodes, parents first."""
    nodes = [root]
    for node in nodes:
        nodes.extend(x for x in node.children if not x.dropped)
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    share = root.link_chars / root.chars if root.chars else 0.0
    for node in nodes:
        if node.chars:
            chars, tags = node.chars, max(node.tags, 1)
            links, others = max(node.link_chars, 1), max(chars - node.link_chars, 1)
            base = math.log(chars / others * node.link_chars + share * chars + math.e)
            node.density = chars / tags * math.log(max(chars / links * tags / max(node.link_tags, 1), 1)) / math.log(base + 1)
    return nodes


def main_text(html: str | None) -> str:
    """The page's main text, on one line. Empty without html or text."""
    if not html:
        return ""
    page = Page(html)
    nodes = _measure(page.root)
    best = max(nodes, key=lambda n: sum(x.density for x in n.children) or (0.0 if n.children else n.density / 2))
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    # An element that the page itself marks as the article is taken whole.
    marked = [n for n in way if n.tag in ("article", "main")]
    if marked:
        best = marked[-1]
        way = way[way.index(best):]
    least = min(n.density for n in way)
    kept: list[tuple[int, int]] = [(best.first, best.last)]
    for below, node in zip(way, way[1:]):
        # Beside the densest container itself, headings and paragraphs go on with its text.
        kept.extend((x.first, x.last) for x in node.children
                    if x is not below and not x.dropped and x.chars and not marked
                    and (x.density >= least or below is best and x.tag in PROSE and 2 * x.link_chars <= x.chars))
    return " ".join(" ".join("".join(page.pieces[a:b]) for a, b in sorted(kept)).split())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            part = batch.slice(first, 200)
            texts = [main_text(html) for html in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)``, one row per row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; a form or container named like one of
    them stays if the article is in it. Character references are decoded; white
    space within a block and between blocks becomes one space. Null, empty and
    broken html give what text they have. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(_extract, "id long, url string, text string, n_chars long").toDF(id_col, url_col, "text", "n_chars")
