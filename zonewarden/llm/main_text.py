"""Extract the main text of web pages with a probabilistic model of their element tree.

Every block element of a page is either main text or not.  How likely that is
depends on the element itself (its tag, names, links and amount of text) and,
through parent-child potentials, on what its parent is.  Sum-product message
passing, up from the leaves and down from the root, gives each element's exact
marginal probability.  The weights are trained by gradient ascent on labelled
example pages.

Texts of elements that are more likely main text than not are joined in page
order.  Scripts, styles and form controls never count as text.  A null, empty
or text-free page gives an empty text.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.llm.labelled_pages import LAYOUTS, filled
from zonewarden.sources.tables import read_table

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
             "strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
SILENT = set("button canvas datalist head iframe math noscript object option script select style svg template textarea title".split())
#: Tags that can stand in a head; any other, or text, ends one that was not closed.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: An opening tag ends an open element of the same kind before these.
CLOSES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "tr": {"table"},
          "option": {"select"}}
NAMES = {
    "frame": re.compile(r"nav|menu|head|masthead|logo|foot|copyright|contentinfo|breadcrumb|pagina|top-?bar|tool-?bar|search"),
    "aside": re.compile(r"side|widget|related|recommend|share|social|tags|popular|complementary|right|left"),
    "advert": re.compile(r"\b(ad|ads|adv)\b|advert|promo|sponsor|banner|affiliate"),
    "notice": re.compile(r"cookie|consent|notice|alert|popup|modal|overlay|newsletter|subscri|sign-?up|log-?in|gdpr|paywall|disclaimer"),
    "comment": re.compile(r"comment|respon[ds]|repl(y|ies)|discuss|disqus"),
    "main": re.compile(r"article|content(?!info)|post|entry|story|main|text|body"),
}


class Element:
    """A block element: its features, children and pieces of own text in page order."""

    __slots__ = ("tag", "parent", "children", "features", "text", "linked", "main", "names")

    def __init__(self, tag: str, parent: Element | None, attributes: dict) -> None:
        self.tag, self.parent, self.children, self.text, self.linked = tag, parent, [], 0, 0
        own = " ".join(str(attributes.get(k) or "") for k in ("id", "class", "role")).lower()
        self.names = [k for k, pattern in NAMES.items() if own and pattern.search(own)]
        self.main = (parent is not None and parent.main or "data-main" in attributes) and "data-not" not in attributes
        if parent is not None:
            parent.children.append(self)


class _Page(HTMLParser):
    """Reads a page into elements (parents first) and blocks of text, each with its element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html", None, {})
        self.elements, self.open, self.blocks, self.pieces, self.links, self.silent = [root], [root], [], [], 0, []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.pieces = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent = []
        if tag in SILENT:
            self.silent.append(tag)
        if self.silent:
            return
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        if tag in EMPTY or tag in ("html", "body"):
            return
        if self.open[-1].tag == "p":
            self.open.pop()
        elif tag in CLOSES:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                if i < len(self.open) and self.open[i].tag in CLOSES[tag] or i >= len(self.open):
                    break
        self.open.append(Element(tag, self.open[-1], dict(attributes)))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            return
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.end_block()
        self.links = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.pieces.append(data)
            size = len(data.strip())
            self.open[-1].text += size
            self.open[-1].linked += size * self.links


def read_page(html: str | None) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Block elements, parents before children, and the page's blocks of text in order."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    for e in reversed(page.elements):  # amounts of text include what lies below
        if e.parent is not None:
            e.parent.text += e.text
            e.parent.linked += e.linked
    for e in page.elements:
        share = e.linked / e.text if e.text else 0
        e.features = ["any", "tag " + e.tag, "length %d" % ((e.text >= 40) + (e.text >= 200)), *e.names,
                      "linked" if share > 0.6 else "some links" if share > 0.25 else "few links"]
        if e.parent is None:
            e.features.append("root")
    return page.elements, page.blocks


def _log_add(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def marginals(elements: list[Element], weights: dict[str, float]) -> tuple[list[float], list[tuple[float, float]]]:
    """Each element's probability of being main text, and of being it with and without its parent being it.

    ``weights`` holds a log-potential for each feature of a main element, and "both" and "below" for a main element
    whose parent is or is not main.
    """
    n, at = len(elements), {id(e): i for i, e in enumerate(elements)}
    parent = [at[id(e.parent)] if e.parent is not None else -1 for e in elements]
    own = [sum(weights.get(f, 0.0) for f in e.features) for e in elements]
    both, below = weights.get("both", 0.0), weights.get("below", 0.0)
    up, message = own[:], [(0.0, 0.0)] * n  # log-odds with all below; what an element tells its parent in either state
    for i in range(n - 1, 0, -1):
        message[i] = (_log_add(0.0, up[i] + below), _log_add(0.0, up[i] + both))
        up[parent[i]] += message[i][1] - message[i][0]
    odds, pairs = up[:], [(0.0, 0.0)] * n
    for i in range(1, n):
        rest = odds[parent[i]] - (message[i][1] - message[i][0])  # the parent, without what this element told it
        with_main, without = rest + up[i] + both, up[i] + below
        total = _log_add(_log_add(0.0, rest), _log_add(with_main, without))
        pairs[i] = (exp(with_main - total), exp(without - total))
        odds[i] = _log_add(with_main, without) - _log_add(0.0, rest)
    return [1 / (1 + exp(-max(-500.0, min(500.0, o)))) for o in odds], pairs


@lru_cache(maxsize=1)
def trained_weights(copies: int = 3, steps: int = 60, rate: float = 0.5, decay: float = 0.002) -> dict[str, float]:
    """Weights that make the labels of the example pages likely."""
    rng = random.Random(1)
    pages = [read_page(filled(layout, rng))[0] for layout in LAYOUTS for _ in range(copies)]
    weights, squares = defaultdict(float), defaultdict(lambda: 1e-3)
    for _ in range(steps):
        slope = defaultdict(float)
        for elements in pages:
            probabilities, pairs = marginals(elements, weights)
            for e, p, (with_main, without) in zip(elements, probabilities, pairs):
                for f in e.features:
                    slope[f] += e.main - p
                if e.parent is not None:
                    slope["both"] += (e.main and e.parent.main) - with_main
                    slope["below"] += (e.main and not e.parent.main) - without
        for f, g in slope.items():
            g = g / len(pages) - decay * weights[f]
            squares[f] += g * g
            weights[f] += rate * g / squares[f] ** 0.5
    return dict(weights)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Blocks of main text in page order, with an empty line between them."""
    elements, blocks = read_page(html)
    if not blocks:
        return ""
    likely = {id(e) for e, p in zip(elements, marginals(elements, weights)[0]) if p >= 0.5}
    return "\n\n".join(text for e, text in blocks if id(e) in likely)


def extracted(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) as page_id, url and text."""
    weights = trained_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html, weights) for html in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extracted(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
