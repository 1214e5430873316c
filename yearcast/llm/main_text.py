"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not. Its tag, its class and id
words and the shape of its own text speak for either, and so does its parent: potentials
connect each node with the one above. Messages passed up and then down the tree (sum-product)
give every node's exact probability of being main text. The weights are trained on labelled
pages by raising the likelihood of their labels, which needs the same marginals.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from importlib import resources

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never shown as part of an article, whatever the model says. Forms
# aren't among them, because some pages stand inside one as a whole.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "textarea", "select", "option", "button", "iframe", "svg", "object", "canvas"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
# Elements that run inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?P<close>>|\Z)|<(?=[a-zA-Z/])[^>]*(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LABEL = re.compile(r"\bdata-main\b(=no\b)?", re.I)


@dataclass
class Node:
    """A block element: its parent's number, tag, names and own text."""

    parent: int
    tag: str
    names: list[str]
    labelled: bool = False
    hidden: bool = False
    chars: int = 0
    linked: int = 0
    ended: bool = False
    features: list[str] = field(default_factory=list)


def parsed(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements of a page, parents first, and its blocks of text with their nodes.

    Node 0 is the page. Unclosed tags at the end are dropped, as browsers do.
    """
    nodes, blocks = [Node(-1, "#page", [])], []
    open_nodes, links, parts = [0], 0, []
    open_tags: Counter[str] = Counter()

    def close() -> str:
        tag = nodes[open_nodes.pop()].tag
        open_tags[tag] -= 1
        return tag

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            node = nodes[open_nodes[-1]]
            node.chars += len(text)
            node.ended |= text[-1] in '.!?…:;"”»'
            blocks.append((open_nodes[-1], text))

    def text(piece: str) -> None:
        parts.append(piece)
        if links:
            nodes[open_nodes[-1]].linked += len(piece.strip())

    at = 0
    while m := TOKEN.search(page, at):
        if m.start() > at:
            text(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or not m["close"]:
            nodes[0].labelled |= m[0].startswith("<!") and bool(LABEL.search(m[0]))
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m["end"] else 1
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if m["end"]:
            if open_tags[tag]:
                while close() != tag:
                    pass
            continue
        while nodes[open_nodes[-1]].tag == "p" or nodes[open_nodes[-1]].tag in ENDS.get(tag, ()):
            close()
        if tag in VOID:
            continue
        above = nodes[open_nodes[-1]]
        names = [n for found in NAMES.findall(m["rest"]) for n in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(found)).lower())]
        label = LABEL.search(m["rest"])
        nodes.append(Node(open_nodes[-1], tag, names, not label[1] if label else above.labelled, above.hidden or tag in HIDDEN))
        links = 0
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not m["rest"].endswith("/"):
            open_nodes.append(len(nodes) - 1)
            open_tags[tag] += 1
    if at < len(page):
        text(page[at:])
    flush()
    for node in nodes:
        if not node.hidden:  # a control or script says nothing about the text around it
            node.features = _features(node)
    return nodes, blocks


def _features(node: Node) -> list[str]:
    found = ["any", f"tag {node.tag}"] + [f"name {n}" for n in set(node.names)]
    if node.chars:
        found.append(f"chars {min(4, int(math.log10(node.chars) * 2))}")
        found.append(f"linked {node.linked * 3 // max(1, node.chars)}")
        found.append(f"ended {node.ended}")
    return found


@dataclass(frozen=True)
class Model:
    """Log potentials: what a feature adds for main text, and those of (parent, child) labels."""

    weights: dict[str, float]
    links: dict[tuple[int, int], float]

    def marginals(self, nodes: list[Node]) -> tuple[list[float], dict[tuple[int, int], float]]:
        """Each node's probability of being main text, and the expected number of each pair of
        parent and child labels."""
        n = len(nodes)
        own = [sum(self.weights.get(f, 0.0) for f in node.features) for node in nodes]
        pair = {k: math.exp(v) for k, v in self.links.items()}
        # Messages are scaled to sum to 1. Children follow their parents, so one pass back
        # gathers all that comes from below.
        below = [[1.0, math.exp(max(-30.0, min(30.0, x)))] for x in own]
        up = [(0.5, 0.5)] * n
        for i in range(n - 1, 0, -1):
            low, high = below[i]
            a, b = (pair[p, 0] * low + pair[p, 1] * high for p in (0, 1))
            up[i] = (a / (a + b), b / (a + b))
            above = below[nodes[i].parent]
            above[0] *= up[i][0]
            above[1] *= up[i][1]
            scale = above[0] + above[1]
            above[0] /= scale
            above[1] /= scale
        belief = [0.0] * n
        belief[0] = below[0][1] / (below[0][0] + below[0][1])
        expected = dict.fromkeys(self.links, 0.0)
        for i in range(1, n):
            parent = belief[nodes[i].parent]
            joint = {}
            for p, here in ((0, 1 - parent), (1, parent)):
                total = pair[p, 0] * below[i][0] + pair[p, 1] * below[i][1]
                for c in (0, 1):
                    joint[p, c] = here * pair[p, c] * below[i][c] / total
                    expected[p, c] += joint[p, c]
            belief[i] = joint[0, 1] + joint[1, 1]
        return belief, expected


def trained(pages: list[str], rounds: int = 150, rate: float = 0.3, shrink: float = 0.003) -> Model:
    """Model fitted to pages whose main elements carry the attribute ``data-main``.

    An element inside a marked one is main text too, unless it or one between them has
    ``data-main=no``. In a declaration such as ``<!doctype html data-main>`` the attribute marks the
    page itself, for text outside all elements. Each round moves every weight towards
    the difference between its observed and its expected count, scaled by past steps.
    """
    trees = [parsed(p)[0] for p in pages]
    weights: dict[str, float] = defaultdict(float)
    links = {(p, c): 0.0 for p in (0, 1) for c in (0, 1)}
    seen: dict[object, float] = defaultdict(lambda: 1e-8)
    for _ in range(rounds):
        slopes: dict[object, float] = defaultdict(float)
        model = Model(weights, links)
        for nodes in trees:
            belief, expected = model.marginals(nodes)
            for node, p in zip(nodes, belief):
                for f in node.features:
                    slopes[f] += node.labelled - p
            for pair, n in expected.items():
                slopes[pair] -= n
            for node in nodes[1:]:
                slopes[int(nodes[node.parent].labelled), int(node.labelled)] += 1
        for key, slope in slopes.items():
            table = links if isinstance(key, tuple) else weights
            slope -= shrink * len(trees) * table[key]
            seen[key] += slope**2
            table[key] += rate * slope / math.sqrt(seen[key])
    return Model(dict(weights), links)


@functools.cache
def default_model() -> Model:
    """Model trained on the labelled pages that come with the library."""
    pages = resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    return trained([p for p in re.split(r"(?m)^<!-- page -->$", pages) if p.strip()])


def main_text(page: str | None, model: Model) -> str:
    """Blocks of main text in page order, joined by blank lines; empty for null pages."""
    nodes, blocks = parsed(page or "")
    belief, _ = model.marginals(nodes)
    return "\n\n".join(text for i, text in blocks if belief[i] > 0.5 and not nodes[i].hidden)


def extracted(html_column: Column, model: Model | None = None) -> Column:
    """Main text of a column of pages; empty for null and empty pages."""
    model = model or default_model()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, model) for p in pages], dtype="object")

    return extract(html_column)
