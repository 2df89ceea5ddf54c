"""Main text of web pages by composite text density.

A page's tags become a tree. What is never article text is left out of it: scripts,
styles, forms, menus, page headers and footers, sidebars, and elements whose class, id
or role names an advert, a notice or reader comments. Every other node gets its density,
the characters outside links per tag, and the sum of its children's densities. The node
with the highest sum is where most text lies side by side; it is the main text, together
with the ``article`` or ``main`` element around it if there is one. Nodes beside the path
from ``body`` to it belong to the text too if they are as dense as the path's thinnest
node, so a heading above the paragraphs' container is not lost.

Within the main text nothing is dropped. Each block element is a block of its own; white
space inside a block becomes one space, and blocks are joined by an empty line. A null
or empty page, and one without text, gives an empty text. Pages of any length are read
whole, in time that grows with their length. Broken markup is read as browsers do:
an open paragraph ends where the next begins, and a comment without an end hides the
rest. Rows are judged one by one, so repeated rows give equal texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comment, declaration, end tag or start tag with its attributes. No part is tried twice.
TOKEN = re.compile(
    r"""<(?:!--(?:.*?-->|.*+)|[!?][^>]*+>?|/(?P<end>[a-zA-Z][^\s/>]*+)[^>]*+>?"""
    r"""|(?P<start>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>"'][^\s>]*+|))*+)>?)""",
    re.DOTALL)
NAMING = re.compile(
    r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+)|(?=[\s/]|$))""",
    re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their end tag, never markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Elements that never hold article text.
NOISE = frozenset("""head script style noscript template iframe object svg canvas nav footer aside form
    button select textarea input dialog menu noembed noframes title""".split())
# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu
    nav ol p pre search section summary table caption thead tbody tfoot tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements nested deeper than this stand beside each other, as in browsers.
MAX_DEPTH = 512
# What a start tag ends if it is still open, and the elements that this does not reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
        **{name: ({"thead", "tbody", "tfoot"}, {"table"}) for name in ("thead", "tbody", "tfoot")}}
NO_LIMIT: frozenset[str] = frozenset(("button", "td", "th", "table", "object"))

# Words in a class, id or role that name page parts beside the article.
COMMENT_WORDS = frozenset("comment comments reply replies disqus respond".split())
PART_WORDS = COMMENT_WORDS | frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored
    promo promotion banner cookie cookies consent gdpr notice notification alert popup modal overlay
    newsletter subscribe signup login sidebar complementary navigation nav navbar menu breadcrumb
    breadcrumbs pagination pager footer contentinfo header masthead toolbar search share sharing social
    related recommended recommendations widget""".split())


class Node:
    """An element; ``parts`` are its texts and child elements in page order."""

    __slots__ = ("name", "words", "parts", "parent", "depth", "chars", "tags", "density", "total",
                 "whole")

    def __init__(self, name: str, words: frozenset[str], parent: Node | None):
        self.name, self.words, self.parent = name, words, parent
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list[str | Node] = []


def naming_words(attributes: str) -> frozenset[str]:
    """The lower-case words in an element's class, id and role; ``hidden`` if it is not shown."""
    found: set[str] = set()
    for name, value in NAMING.findall(attributes):
        if name.lower() == "hidden":
            found.add("hidden")
        else:
            found.update(part.lower() for part in NAME_PARTS.findall(value))
    return frozenset(found)


def parse(html: str) -> Node:
    """The page's tree. Elements left open end with the element around them."""
    root = node = Node("html", frozenset(), None)
    open_names = {"html": 1}
    place = 0

    def close_to(target: Node) -> Node:
        current = node
        while current is not target:
            open_names[current.name] -= 1
            current = current.parent
        return current

    def innermost(names: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> Node | None:
        if not any(open_names.get(name) for name in names):
            return None
        current = node
        while current is not root and current.name not in limits:
            if current.name in names:
                return current
            current = current.parent
        return None

    while True:
        token = TOKEN.search(html, place)
        text = html[place:token.start()] if token else html[place:]
        if text:
            node.parts.append(unescape(text) if "&" in text else text)
        if not token:
            return root
        place = token.end()
        name = token["start"]
        if name is None:
            name = (token["end"] or "").lower()
            if name and (found := innermost({name}, frozenset())) is not None:
                node = close_to(found.parent)
            continue
        name = name.lower()
        if name in ("html", "body") and open_names.get(name):
            continue
        if name in ENDS:
            ended = innermost(*ENDS[name])
        else:
            ended = innermost({"p"}, NO_LIMIT) if name in BLOCKS else None
        if ended is not None:
            node = close_to(ended.parent)
        attributes = token["attributes"]
        child = Node(name, naming_words(attributes) if attributes else frozenset(), node)
        node.parts.append(child)
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, place)
            place = end.start() if end else len(html)
            if end:
                place = html.find(">", place) + 1 or len(html)
        elif name not in VOID and not attributes.endswith("/") and child.depth < MAX_DEPTH:
            node = child
            open_names[name] = open_names.get(name, 0) + 1


def in_order(root: Node) -> list[Node]:
    """All nodes, each before its children."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [part for part in node.parts if type(part) is Node]
    return found


def drop_noise(root: Node) -> None:
    """Takes page parts that are no article text out of the tree."""
    nodes = in_order(root)
    # Whether an element is or holds an article; a page part's name does not count around one.
    for node in reversed(nodes):
        node.whole = node.name == "main" or node.name == "article" and not node.words & PART_WORDS or any(
            type(part) is Node and part.whole for part in node.parts)
    waiting = [(root, False)]
    while waiting:
        node, inside = waiting.pop()
        inside = inside or node.name in ("article", "main")
        kept: list[str | Node] = []
        for part in node.parts:
            if type(part) is Node:
                words = part.words
                titled = part.name == "header" and inside
                if (part.name in NOISE or part.name == "header" and not inside or "hidden" in words
                        or words & COMMENT_WORDS and part.name not in ("body", "main")
                        or words & PART_WORDS and not (part.whole or titled or part.name in HEADINGS
                                                       or part.name == "body")):
                    kept.append(" ")
                    continue
                waiting.append((part, inside))
            kept.append(part)
        node.parts = kept


def measure(nodes: list[Node]) -> None:
    """Sets the density of every node and the sum of its children's."""
    linked = set()
    for node in nodes:
        if node.name == "a" or node.parent in linked:
            linked.add(node)
    for node in reversed(nodes):
        node.chars = node.total = 0
        node.tags = 1
        direct = 0
        for part in node.parts:
            if type(part) is Node:
                node.chars += part.chars
                node.tags += part.tags
                if part.name in BLOCKS:
                    node.total += part.density
                else:
                    direct += part.chars
            elif node not in linked:
                direct += len(part.strip())
                node.chars += len(part.strip())
        node.density = node.chars / node.tags
        # Text beside a node's blocks counts as one more child.
        if node.total:
            node.total += direct / node.tags


def main_nodes(root: Node) -> set[Node]:
    """The densest subtree and the nodes beside its path that are dense enough."""
    drop_noise(root)
    nodes = in_order(root)
    measure(nodes)
    best = max(nodes, key=lambda node: node.total)
    if not best.total:
        return {root}
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    around = [k for k, node in enumerate(path) if node.name in ("article", "main")]
    start = path[around[0]] if around else best
    threshold = min(node.density for node in path if node is best or node.name != "html")
    chosen = {start}
    below = start
    for node in path[path.index(start) + 1:]:
        chosen.update(part for part in node.parts if type(part) is Node and part is not below
                      and part.density >= threshold and part.chars)
        below = node
    return chosen


def blocks(root: Node, chosen: set[Node]) -> Iterator[str]:
    """The text of each block within the chosen nodes, in page order."""
    texts: list[str] = []
    # Elements still to read; None ends a block, and the flag says whether text counts.
    waiting: list[tuple[str | Node | None, bool]] = [(root, False)]
    while waiting:
        part, counts = waiting.pop()
        if part is None:
            if text := " ".join("".join(texts).split()):
                yield text
            texts = []
        elif type(part) is str:
            if counts:
                texts.append(part)
        else:
            counts = counts or part in chosen
            if part.name in ("br", "td", "th"):
                texts.append(" ")
            block = part.name in BLOCKS
            if block:
                waiting.append((None, counts))
            waiting += [(inner, counts) for inner in reversed(part.parts)]
            if block:
                waiting.append((None, counts))


def page_text(html: str | None) -> str:
    """The main text of one page."""
    if not html:
        return ""
    root = parse(html)
    return "\n\n".join(blocks(root, main_nodes(root)))


def main_text(html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
