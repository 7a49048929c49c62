"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where much of its text sits
inside links.  Articles are runs of dense siblings, so the element whose children have the
largest density sum holds the article; menus and link lists score low however long they are.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
DROPPED_TAGS = frozenset("head script style noscript template button select textarea iframe object svg "
                         "canvas audio video".split())
#: Page furniture, unless the page's main text lies in it.
FURNITURE_TAGS = frozenset("nav header footer aside form dialog menu".split())
#: Class and id words of page furniture, matched as the first or last word of a name.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment "
                          "comments consent cookie cookies disqus footer gdpr header login masthead menu "
                          "modal nav navbar navigation newsletter notice pagination popup promo related "
                          "share sharing sidebar social sponsor sponsored subscribe widget".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation "
                          "search".split())
#: A start tag on the left ends an open element on the right, as browsers do.
P_ENDERS = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 "
                     "h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
            "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("article aside body div dl main nav ol section table td th ul".split())
ARTICLES = ("article", "main")


class Node:
    """An element with its text so far; ``parts`` mixes text and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "chars", "tags", "link_chars", "link_tags", "density",
                 "furniture", "article", "plain", "in_articles")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.furniture = self.article = False
        self.plain = self.in_articles = 0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def _named_furniture(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        value = (value or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value in DROPPED_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = re.split(r"[-_]+", word)
                if (parts[0] in DROPPED_NAMES or parts[-1] in DROPPED_NAMES) and parts[0] not in ("no", "has", "with"):
                    return True
    return False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.top = Node("html", None)
        self.order = [self.root]  # parents come before their children

    def _close(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        node = self.top
        while node is not self.root and node.tag not in scopes | frozenset(tags):
            node = node.parent
        if node is not self.root and node.tag in tags:
            self.top = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in P_ENDERS:
            self._close(("p",), SCOPES)
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], SCOPES - set(SIBLINGS[tag]))
        if tag == "html":
            return
        if tag == "body" and self.top.tag == "head":
            self.top = self.top.parent
        node = Node(tag, self.top, self.top.dropped or tag in DROPPED_TAGS)
        if tag in ARTICLES:
            node.article = tag == "main" or not _named_furniture(attrs)
        elif tag != "body":
            node.furniture = tag in FURNITURE_TAGS or _named_furniture(attrs)
        self.top.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.top = node

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag not in ("html", "body"):
            self._close((tag,), frozenset() if tag not in INLINE else SCOPES)

    def handle_data(self, data: str) -> None:
        if not self.top.dropped:
            self.top.parts.append(data)


def _is_inline(part: str | Node) -> bool:
    """Whether a part of an element runs on in its text: no block in it, and nothing dropped."""
    stack = [part]
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            if item.dropped or item.furniture or item.tag not in INLINE and item.tag != "br":
                return False
            stack.extend(item.parts)
    return True


def _wrap_loose_text(nodes: list[Node]) -> list[Node]:
    """Give each run of text that lies directly in the page or its body a block of its own."""
    wrapped = False
    for top in [node for node in nodes if node.tag in ("html", "body") and not node.dropped]:
        if not any(isinstance(p, str) and p.strip() for p in top.parts):
            continue
        parts: list[str | Node] = []
        for inline, run in groupby(top.parts, _is_inline):
            run = list(run)
            if inline and any(isinstance(p, str) and p.strip() for p in run):
                block = Node("p", top)
                block.parts = run
                for child in block.children():
                    child.parent = block
                run = [block]
            parts += run
        top.parts, wrapped = parts, True
    if not wrapped:
        return nodes
    order, stack = [], [nodes[0]]
    while stack:
        order.append(stack.pop())
        stack.extend(reversed(order[-1].children()))
    return order


def _drop_furniture(nodes: list[Node]) -> None:
    """Drop page furniture, but no wrapper around most unlinked text of the page or of its articles."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.plain += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.plain = 0
        if node.article:
            node.in_articles = node.plain
        if node.parent is not None:
            node.parent.plain += node.plain
            node.parent.in_articles += node.in_articles
    root = nodes[0]
    for node in nodes[1:]:
        wraps = 2 * node.plain > root.plain or 2 * node.in_articles >= max(root.in_articles, 1)
        node.dropped = node.dropped or node.parent.dropped or node.furniture and not wraps


def _measure(nodes: list[Node]) -> None:
    """Count characters and tags bottom-up, then turn them into densities."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.chars += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    root = nodes[0]
    page_links = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.dropped or not node.chars:
            continue
        tags, plain = max(node.tags, 1), max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + page_links * node.chars + math.e)
        links = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
        node.density = max(0.0, node.chars / tags * math.log(max(links, 1.0)) / base)


def _text(top: Node) -> str:
    """Text of ``top`` in page order; block edges and line breaks separate words."""
    out: list[str] = []
    stack: list[str | Node] = [top]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.dropped:
            edge = [] if item.tag in INLINE else [" "]
            stack.extend([*edge, *reversed(item.parts), *edge])
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article text of one page; empty for a null page or one without text.

    The element with the largest sum of child densities is chosen (the outermost on ties) and
    widened to the article or main element around it.  Without such an element, the lowest
    density on its path from the page's top is the threshold that other branches must reach to
    belong to the text as well.
    """
    if not html:
        return ""
    parser = _TreeBuilder()
    parser.feed(html)
    parser.close()
    nodes = _wrap_loose_text(parser.order)
    _drop_furniture(nodes)
    _measure(nodes)
    sums = {node: sum(c.density for c in node.children()) or node.density for node in nodes
            if node.chars and not node.dropped}
    if not sums:
        return ""
    best = max(sums, key=sums.__getitem__)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    for node in reversed(path):
        if node.tag in ARTICLES:
            return _text(node)
    threshold = min(node.density for node in path)
    inside = set(path)
    texts = []
    stack = [nodes[0]]
    while stack:
        node = stack.pop()
        if node is best or node not in inside and node.density >= threshold and not node.dropped:
            texts.append(_text(node))
        elif node in inside:
            own = "".join(p for p in node.parts if isinstance(p, str)).strip()
            if own and node.tag not in ("html", "body"):
                texts.append(_text(node))
            else:
                stack.extend(reversed(node.children()))
    return " ".join(t for t in texts if t)


@F.arrow_udf(StringType())
def _extract(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def extract_main_text(html: Column | str) -> Column:
    """Main text of the page in column ``html``: decoded, white space folded, never null."""
    return _extract(F.col(html) if isinstance(html, str) else html)
