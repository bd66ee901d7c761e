"""Main text of web pages, by a tree-structured graphical model over the page's blocks.

Every block element is a node that is either main text or not.  Its own look
(tag, class names, share of link text, length) speaks for one or the other, and so do
its parent and children: neighbours in the tree tend to agree.  Sum-product messages from
the leaves up and from the root down give each block's exact probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.llm.storage import for_python

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style head title template noscript svg iframe object canvas select textarea button".split())
#: An opening tag ends these open elements, unless a container stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol dl table body html article section div main aside nav".split())
KEEPS_PARAGRAPH = INLINE | VOID | HIDDEN - {"head"}

TAG_GROUPS = ["p pre blockquote figcaption", "h1 h2 h3 h4 h5 h6", "li ul ol dl dt dd menu", "table tbody thead tr td th",
              "article main", "nav", "header", "footer", "aside", "form fieldset dialog", "div section figure"]
#: Words in class, id and role that tell what a block is for.
UNWANTED_NAMES = re.compile(
    r"(?i)(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|bread\w*|side-?bar\w*|widget\w*|foot\w*|comment\w*|repl(?:y|ies)|"
    r"disqus|cookie\w*|consent|notice\w*|banner\w*|alert\w*|pop-?up|modal|form|search|login|sign-?up|newsletter|subscri\w*|share|social|related|"
    r"recommend\w*|complementary|contentinfo|navigation|copyright|legal|disclaimer|toolbar|pag(?:er|ination)|tags?|masthead|top-?bar)(?:$|[^a-z])")
WANTED_NAMES = re.compile(r"(?i)(?:^|[^a-z])(?:article\w*|content|post|story|entry|body-?text|main|text|page-?body)(?:$|[^a-z])")
#: Marks the main text of a labelled page: "1" starts it, "0" ends it for an inner element.
LABEL = "data-main-text"


@dataclass
class Node:
    tag: str
    parent: int
    names: str = ""
    label: str | None = None
    own: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """The tree of block elements of a page and its text blocks in page order."""
    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.count = Counter(html=1)
        self.hidden = 0
        self.pieces: list[str] = []

    def _end_block(self):
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces = []
            if text:
                self.blocks.append((self.open[-1][1], text))

    def _pop(self, size: int):
        while len(self.open) > size:
            tag, _ = self.open[-1]
            if tag not in INLINE:
                self._end_block()
            self.open.pop()
            self.count[tag] -= 1
            self.hidden -= tag in HIDDEN

    def _close(self, tags: set[str], within: frozenset = frozenset()):
        if any(self.count[t] for t in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in tags:
                    return self._pop(k)
                if self.open[k][0] in within:
                    return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self._close({"head"})
            return
        if tag not in KEEPS_PARAGRAPH:
            self._close({"head"})
            self._close({"p"}, CONTAINERS)
        if tag in CLOSES:
            self._close(CLOSES[tag], CONTAINERS)
        if tag not in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            elif tag not in VOID:
                self._end_block()
        if tag in VOID:
            return
        node = self.open[-1][1]
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            got = dict(attrs)
            self.nodes.append(Node(tag, node, " ".join(filter(None, (got.get("class"), got.get("id"), got.get("role")))), got.get(LABEL)))
            node = len(self.nodes) - 1
        self.open.append((tag, node))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._close({tag})

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)
            size = len(data.strip())
            self.nodes[self.open[-1][1]].own += size
            if self.count["a"]:
                self.nodes[self.open[-1][1]].linked += size


def parse_page(html: str | None) -> Page:
    page = Page()
    page.feed(html or "")
    page.close()
    page._pop(1)
    page._end_block()
    return page


_TAG_COLUMN = {tag: k for k, group in enumerate(TAG_GROUPS) for tag in group.split()}


def node_features(nodes: list[Node]) -> np.ndarray:
    own = [n.own for n in nodes]
    linked = [n.linked for n in nodes]
    for k in range(len(nodes) - 1, 0, -1):  # children stand after their parents
        own[nodes[k].parent] += own[k]
        linked[nodes[k].parent] += linked[k]
    rows = np.zeros((len(nodes), len(TAG_GROUPS) + 6))
    for k, n in enumerate(nodes):
        if n.tag in _TAG_COLUMN:
            rows[k, _TAG_COLUMN[n.tag]] = 1
        if n.names:
            rows[k, -6] = UNWANTED_NAMES.search(n.names) is not None
            rows[k, -5] = WANTED_NAMES.search(n.names) is not None
    size = np.array(own, float)
    rows[:, -4] = np.array(linked) / np.maximum(size, 1)
    rows[:, -3] = np.log1p(size) / 5
    rows[:, -2] = size == 0
    rows[:, -1] = 1
    return rows


@dataclass
class PageModel:
    weights: np.ndarray
    #: Log potentials by the parent's and the child's state (0: other, 1: main text).
    agreement: np.ndarray


def main_text_chances(nodes: list[Node], model: PageModel) -> np.ndarray:
    """Each node's exact probability of being main text: messages go up the tree, then down."""
    tie = np.exp(model.agreement).tolist()
    (t00, t01), (t10, t11) = tie
    yes = (1 / (1 + np.exp(-np.clip(node_features(nodes) @ model.weights, -30, 30)))).tolist()
    up1, up0 = list(yes), [1 - y for y in yes]
    sent: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        a, b = t00 * up0[k] + t01 * up1[k], t10 * up0[k] + t11 * up1[k]
        sent[k] = a / (a + b), b / (a + b)
        p = nodes[k].parent
        x, y = up0[p] * sent[k][0], up1[p] * sent[k][1]
        up0[p], up1[p] = x / (x + y), y / (x + y)
    for k in range(1, len(nodes)):
        p = nodes[k].parent
        a, b = up0[p] / max(sent[k][0], 1e-300), up1[p] / max(sent[k][1], 1e-300)
        x, y = up0[k] * (a * t00 + b * t10), up1[k] * (a * t01 + b * t11)
        up0[k], up1[k] = x / (x + y), y / (x + y)
    return np.array(up1)


def fit_page_model(pages: list[str], steps: int = 30) -> PageModel:
    """Learn from pages whose main text is marked with the attribute ``data-main-text``."""
    features, labels, ties = [], [], np.ones((2, 2))
    for html in pages:
        nodes = parse_page(html).nodes
        state = []
        for n in nodes:
            state.append(int(n.label) if n.label in ("0", "1") else state[n.parent] if n.parent >= 0 else 0)
        features.append(node_features(nodes))
        labels += state
        for n, s in zip(nodes[1:], state[1:]):
            ties[state[n.parent], s] += 1
    x, y = np.concatenate(features), np.array(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method for a logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) + 0.5 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(x.shape[1]), slope)
    ties /= ties.sum()
    return PageModel(weights, np.log(ties / np.outer(ties.sum(1), ties.sum(0))))


def main_text(html: str | None, model: PageModel) -> str:
    page = parse_page(html)
    chances = main_text_chances(page.nodes, model)
    return " ".join(text for node, text in page.blocks if chances[node] > 0.5)


def extract_main_text(pages: DataFrame, model: PageModel, html_col: str = "html") -> DataFrame:
    """Add ``text``: the page's main text, whole, without menus, notices, comments and markup.

    Character references are decoded and white space becomes one space.  A page that is null,
    empty or without main text gives an empty string.  All rows and other columns stay; a
    column named ``text`` is replaced.
    """
    return for_python(pages).withColumn("text", _extractor(model)(F.col(html_col)))


def _extractor(model: PageModel) -> Callable:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda html: main_text(html, model)).astype(object)
    return extract
