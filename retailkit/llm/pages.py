"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template.  All pages of a host are
aligned with some others of it by simple tree matching: children are matched in
order so that as many nodes as possible have a partner with the same tag.  Text
that a partner repeats is constant in that pair; text that varies fills a slot.
How many of a host's pairs repeat a text decides whether it belongs to the
template.  This wrapper, a set of constant texts for each host, is then applied to
every page of the host: its text is what stands in slots, without those whose
element says that they are something else than the article (menus, footers,
adverts, forms, comments and so on).

Two pages may carry the same article.  So pairs that are alike nearly throughout
say nothing about the template, and inside an ``article`` or ``main`` element a
text must be repeated by most pairs of a host, and by several, to be left out.

Pages are aligned as outlines, which hold checksums in place of texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.common import fixed, whole

GROUP = 8  # different pages of a host that are aligned with each other, on average
ALIKE = 0.8  # part of a page's text from which on two pages count as copies
REPEATED = 0.1  # part of a host's pairs that must repeat a text of its template
REPEATED_INSIDE = 0.5  # the same inside an article,
PAIRS_INSIDE = 8  # and the least number of such pairs
STRETCH = 16  # children of the shorter of two lists that are aligned at a time
LEVELS = 100  # levels of a page that are aligned one by one
WRAPPER_ROWS = 50_000  # hosts whose wrappers are sent to every task; beyond that they are joined by a shuffle

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|itemprop|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"

# Elements without content, with raw text, and set within a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title template noscript iframe svg select xmp".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that are not part of an article, and words of class, id or role that say so.
ASIDE = frozenset("nav header footer aside form button dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer form header menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(("article", "main"))
CLOSED_BY = {"p": frozenset("p div ul ol table section article h1 h2 h3 h4 h5 h6 blockquote pre form".split()), "li": frozenset(("li",)), "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")), "option": frozenset(("option",))}


@dataclass
class Node:
    """An element, or a text if ``tag`` is empty; ``shape`` is a hash of all tags from here down, ``content`` of the texts too."""

    tag: str
    text: str = ""
    aside: bool = False
    shape: int = 0
    content: int = 0
    children: list[Node] = field(default_factory=list)


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE or tag in RAW:
        return True
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true":
            return True
        if not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def parse(html: str) -> Node:
    """The page as a tree; missing and stray end tags are tolerated."""
    root = Node("html")
    open_nodes, at = [root], 0
    while found := _TOKEN.match(html, at):
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            if not found[0].startswith(("<!", "<?")):
                open_nodes[-1].children.append(Node("", unescape(found[0])))
        elif closing:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == tag:
                    del open_nodes[i:]
                    break
                if tag in INLINE and open_nodes[i].tag not in INLINE:
                    break  # the end of a style does not end the block around it
        elif tag not in ("html", "body"):
            block = len(open_nodes) - 1
            while open_nodes[block].tag in INLINE:
                block -= 1
            if tag in CLOSED_BY.get(open_nodes[block].tag, ()):
                del open_nodes[block:]
            node = Node(tag, aside=_is_aside(tag, attributes))
            open_nodes[-1].children.append(node)
            if tag in RAW and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID and not attributes.endswith("/"):
                open_nodes.append(node)
    return _joined(root)


def _joined(root: Node) -> Node:
    """The tree with the text of each block in one piece, whatever styles are set within it."""
    order = [root]
    for node in order:
        order += node.children
    for node in reversed(order):
        merged: list[Node] = []
        for c in node.children:
            if c.tag in INLINE and not c.aside and not any(g.tag for g in c.children):
                c = Node("", "".join(g.text for g in c.children))
            if merged and not c.tag and not merged[-1].tag:
                merged[-1].text += c.text
            else:
                merged.append(c)
        node.children = merged
    return root


def _single(nodes: list[Node]) -> dict[int, int]:
    """Places of the nodes whose content no other one has, by content."""
    counts = Counter(n.content for n in nodes)
    return {n.content: i for i, n in enumerate(nodes) if counts[n.content] == 1}


def _anchors(a: list[Node], b: list[Node]) -> list[tuple[int, int]]:
    """Places of children that occur once in each of two lists with the same content: the most that are in order in both."""
    places = _single(b)
    ends: list[int] = []  # the least place in b that ends a chain of each length
    chains: list[tuple] = []
    for content, i in _single(a).items():
        if (j := places.get(content)) is not None:
            at = bisect_left(ends, j)
            ends[at : at + 1] = [j]
            chains[at : at + 1] = [(i, j, chains[at - 1] if at else None)]
    out, chain = [], chains[-1] if chains else None
    while chain:
        i, j, chain = chain
        out.append((i, j))
    return out[::-1]


def _stretches(a: list[Node], b: list[Node]):
    """Stretches of two lists of children to be aligned with each other; together they hold every child.

    Long lists are cut at their anchors.  Where none is left, both are cut into
    equally many parts, few children of the shorter list in each.
    """
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        anchors = _anchors(a, b) if min(len(a), len(b)) > 1 and max(len(a), len(b)) > STRETCH else []
        if anchors:
            i = j = 0
            for x, y in [*anchors, (len(a), len(b))]:
                if i < x and j < y:
                    todo.append((a[i:x], b[j:y]))
                if x < len(a):
                    yield a[x : x + 1], b[y : y + 1]
                i, j = x + 1, y + 1
        else:
            parts = -(-min(len(a), len(b)) // STRETCH)
            for k in range(parts):
                yield tuple(n[len(n) * k // parts : len(n) * (k + 1) // parts] for n in (a, b))


def _matched(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes of two trees that pair up in order under paired parents, and the text pairs among them."""
    if not a.tag:
        return 1 + (a.text == b.text), [(a, b)]
    total, pairs = 1, []
    if a.shape == b.shape:  # every node has its partner
        for x, y in zip(a.children, b.children):
            size, found = _matched(x, y)
            total += size
            pairs += found
        return total, pairs
    for mine, others in _stretches(a.children, b.children):
        # best[j]: the best pairing of the children of a so far with the first j children of b
        best: list[tuple[int, tuple]] = [(0, ())] * (len(others) + 1)
        for x in mine:
            row = [best[0]]
            for j, y in enumerate(others):
                choice = max(best[j + 1], row[j], key=lambda c: c[0])
                if x.tag == y.tag and x.aside == y.aside:
                    size, found = _matched(x, y)
                    if best[j][0] + size > choice[0]:
                        choice = (best[j][0] + size, (best[j][1], found))
                row.append(choice)
            best = row
        size, chain = best[-1]
        total += size
        while chain:
            chain, own = chain
            pairs += own
    return total, pairs


def _folded(root: Node) -> Node:
    """The tree with at most :data:`LEVELS` levels: texts from further down are children of the last one."""
    level = [root]
    for _ in range(LEVELS):
        level = [c for n in level for c in n.children]
    for node in level:
        texts, stack = [], node.children[::-1]
        while stack:
            below = stack.pop()
            stack += below.children[::-1]
            if not below.tag:
                texts.append(below)
        node.children = texts
    return root


def _constant(text: str) -> int:
    return crc32(" ".join(text.split()).encode("utf-8", "surrogatepass"))


def outline(html: str) -> str:
    """A page's elements in order, each with ``)`` after its children, and for each text its checksum and length.

    Elements that are no part of an article are marked by ``-`` and have no children.
    """
    out: list[str] = []
    stack: list[Node | None] = [_folded(parse(html))]
    while stack:
        node = stack.pop()
        if node is None:
            out.append(")")
        elif node.tag:
            out.append(("-" if node.aside else "+") + node.tag)
            stack += [None] if node.aside else [None, *reversed(node.children)]
        elif size := len(node.text.strip()):
            out.append(f"{_constant(node.text)}:{size}")
    return " ".join(out)


def _tree(outlined: str) -> Node:
    """The tree of an outline, with the hashes that alignment needs."""
    root = Node("")
    path, order = [root], []
    for part in outlined.split(" "):
        if part == ")":
            path.pop()
            continue
        node = Node(part[1:], aside=part[0] == "-") if part[0] in "+-" else Node("", part)
        path[-1].children.append(node)
        order.append(node)
        if node.tag:
            path.append(node)
    for node in reversed(order):
        node.shape = hash((node.tag, node.aside, *(c.shape for c in node.children)))
        node.content = hash((node.tag, node.aside, node.text, *(c.content for c in node.children)))
    return root.children[0]


def _length(texts) -> int:
    return sum(int(t.partition(":")[2]) for t in texts)


def _texts(root: Node) -> list[str]:
    order = [root]
    for node in order:
        order += node.children
    return [n.text for n in order if not n.tag]


def repeated_texts(outlines: list[str]) -> list[list[int]]:
    """For each pair of neighbours among different pages the checksums of texts that both have in the same place.

    The last page is the first one's neighbour.  Pairs of copies are left out.
    """
    trees = [_tree(o) for o in sorted(set(outlines))]
    sizes = [_length(_texts(t)) for t in trees]
    out = []
    for i in range(len(trees) if len(trees) > 2 else len(trees) - 1):
        j = (i + 1) % len(trees)
        same = [a.text for a, b in _matched(trees[i], trees[j])[1] if a.text == b.text]
        if _length(same) <= ALIKE * min(sizes[i], sizes[j]):
            out.append(sorted({int(t.partition(":")[0]) for t in same}))
    return out


def main_text(html: str, wrapper: frozenset[int] = frozenset(), inside: frozenset[int] = frozenset()) -> str:
    """Text in the slots of a page, white space within it as one space, blocks joined by one.

    ``wrapper`` holds the template's texts, ``inside`` those that it has within articles.
    """
    root = parse(html)
    out: list[str] = []
    stack = [(root, False)]
    regions = []
    while stack:  # outermost article or main elements, if any, hold all content
        node, _ = stack.pop()
        if node.tag in MAIN and not node.aside:
            regions.append(node)
        elif not node.aside:
            stack += [(c, False) for c in reversed(node.children)]
    stack = [(n, False) for n in reversed(regions or [root])]
    while stack:
        node, done = stack.pop()
        if not node.tag:
            if _constant(node.text) not in (inside if regions else wrapper):
                out.append(node.text)
        elif done or node.tag in VOID:
            out.append("" if node.tag == "wbr" else " ")
        elif not node.aside:
            edge = [] if node.tag in INLINE else [(node, True)]
            if edge:
                out.append(" ")
            stack += edge + [(c, False) for c in reversed(node.children)]
        elif node.tag not in INLINE:
            out.append(" ")
    return " ".join("".join(out).split())


def _sized(few: DataFrame) -> DataFrame:
    """Rows per host, for a join: sent to every task if their number is bounded, else left to a shuffle."""
    few = fixed(few)
    return F.broadcast(few) if few.count() <= WRAPPER_ROWS else few


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    A NULL or empty page, or one without an article, has an empty text.  Pages
    without a host are read without a wrapper.  Repeated rows are each returned.
    """
    host = F.regexp_extract("url", _HOST, 1)
    rows = pages.select("page_id", "url", whole(F.col("html")).alias("html"), F.when(host != "", F.lower(host)).alias("host"))

    @F.pandas_udf("string")
    def outlined(html: pd.Series) -> pd.Series:
        return html.map(outline)

    @F.pandas_udf("array<array<long>>")
    def repeated(groups: pd.Series) -> pd.Series:
        return groups.map(lambda outlines: repeated_texts(list(outlines)))

    @F.pandas_udf("string")
    def extracted(html: pd.Series, wrapper: pd.Series, inside: pd.Series) -> pd.Series:
        texts = lambda w: frozenset(() if w is None else w)
        return pd.Series([main_text(h, texts(w), texts(i)) for h, w, i in zip(html, wrapper, inside)], dtype=object)

    outlines = fixed(rows.where("host IS NOT NULL").select("host", outlined("html").alias("outline")))
    hosts = outlines.groupBy(F.col("host").alias("of")).agg(F.ceil(F.approx_count_distinct("outline") / GROUP).alias("groups"))
    # Copies fall into one group and count once; so groups are small, however many pages a host has.
    group = F.pmod(F.xxhash64("outline"), F.col("groups")).alias("group")
    groups = outlines.join(_sized(hosts), F.col("host") == F.col("of")).groupBy("host", group).agg(F.collect_set("outline").alias("outlines"))
    pairs = fixed(groups.where(F.size("outlines") > 1).select("host", F.explode(repeated("outlines")).alias("texts")))

    counts = pairs.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
    counts = counts.join(_sized(pairs.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("pairs"))), F.col("host") == F.col("of"))
    inside = F.when((F.col("n") >= REPEATED_INSIDE * F.col("pairs")) & (F.col("n") >= PAIRS_INSIDE), F.col("text"))
    template = counts.where(F.col("n") >= REPEATED * F.col("pairs")).groupBy("of").agg(F.collect_list("text").alias("wrapper"), F.collect_list(inside).alias("inside"))
    known = rows.join(_sized(template), F.col("host") == F.col("of"), "left")
    return known.select("page_id", "url", extracted("html", "wrapper", "inside").alias("text"))
