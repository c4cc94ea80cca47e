"""Main text of web pages: boosted trees over DOM nodes, decoded so that ancestors and descendants agree.

A page becomes a tree of block elements whose leaves are runs of text. The trees score each node for
holding main text, from its element and attribute names, its depth, the length, link and mark-up density
of its subtree, and its siblings. Decoding picks the most likely set of nodes in which nothing lies
below a rejected node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .boosted_trees import BoostedTrees, fit_trees
from .page_layouts import PageMaker

#: Elements without text of their own: never shown, or parts of forms.
SILENT = frozenset("script style template noscript title button select textarea datalist svg annotation annotation-xml iframe object canvas audio video".split())
#: Silent elements that may hold others of their kind.
NESTING = frozenset("svg object template canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var"
    " math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
#: Names that mark an inline element as an advert. Inline elements are no nodes, so the trees don't judge them.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertisements sponsored".split())
#: What an opening element ends if it is still open.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that have a feature of their own.
NAMED = ("#text", "article", "main", "nav", "header", "footer", "aside", "form", "p", "h1", "h2", "li", "ul", "table", "blockquote", "pre")
#: Made-up pages that the trees are fitted on.
TRAINING_PAGES = 900
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _name_words(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """The words of the attributes that name an element's purpose."""
    names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
    return tuple(w.lower() for w in _NAME_WORD.findall(names))


class PageTree(HTMLParser):
    """The block elements and text runs of a page, in page order; a node's parent comes before it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words = ["#page"], [-1], [()]
        self.text: list[list[str] | None] = [None]
        self.chars, self.linked = [0], [0]
        self.inline_tags = [0]
        self.stack, self.links = [0], [0]
        self.open: Counter[str] = Counter()
        self.silent = ""
        self.silenced: Counter[str] = Counter()
        self.leaf = -1
        self.feed(html)
        if self.rawdata.startswith("<!--"):
            # A comment without an end reaches to the end of the page.
            self.rawdata = ""
        self.close()

    def _add(self, tag: str, words: tuple[str, ...]) -> int:
        for column, value in ((self.tag, tag), (self.parent, self.stack[-1]), (self.words, words), (self.text, None), (self.chars, 0), (self.linked, 0), (self.inline_tags, 0)):
            column.append(value)
        return len(self.tag) - 1

    def _end(self, tags: tuple[str, ...]) -> None:
        if any(self.open[t] for t in tags):
            while self.tag[self.stack[-1]] not in tags:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        self.open[self.tag[self.stack.pop()]] -= 1
        self.links.pop()
        self.leaf = -1

    def _speak(self) -> None:
        self.silent = ""
        self.silenced.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag != "body":
                self.silenced[tag] += tag in NESTING or self.silent in INLINE and tag not in VOID
                return
            self._speak()
        if tag in SILENT or tag in INLINE and not ADVERT_NAMES.isdisjoint(_name_words(attrs)):
            self.silent = tag
        elif tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
        elif tag in INLINE:
            self.inline_tags[self.stack[-1]] += 1
            self.links[-1] += tag == "a"
        else:
            if self.open["p"] and self.tag[self.stack[-1]] == "p":
                self._pop()
            if tag in ENDED_BY:
                inner = self.tag[self.stack[-1]]
                if inner in ENDED_BY[tag]:
                    self._end((inner,))
                    if tag == "tr" and inner != "tr" and self.tag[self.stack[-1]] == "tr":
                        self._pop()
            self.stack.append(self._add(tag, _name_words(attrs)))
            self.links.append(0)
            self.open[tag] += 1
            self.leaf = -1

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if self.silenced[tag]:
                self.silenced[tag] -= 1
                return
            if tag == self.silent:
                self._speak()
                return
            if self.silent not in INLINE or not self.open[tag]:
                return
            # The block around an inline element ends, and the element with it.
            self._speak()
        if tag == "a":
            self.links[-1] = max(0, self.links[-1] - 1)
        elif tag not in INLINE and tag not in VOID:
            self._end((tag,))

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.leaf < 0:
            if not data.strip():
                return
            self.leaf = self._add("#text", ())
            self.text[self.leaf] = []
        self.text[self.leaf].append(data)
        self.chars[self.leaf] += len(data)
        if self.links[-1]:
            self.linked[self.leaf] += len(data)


def node_features(tree: PageTree, word_odds: dict[str, float]) -> np.ndarray:
    """(node x feature) of one page."""
    n = len(tree.tag)
    parent = tree.parent
    chars, linked, inline, nodes, stops, leaves = tree.chars[:], tree.linked[:], tree.inline_tags[:], [1] * n, [0] * n, [0] * n
    before, depth, worst, best, own = [0] * n, [0] * n, [0.0] * n, [0.0] * n, [0.0] * n
    near = [""] * n
    seen = 0
    for i in range(n):
        odds = [word_odds.get(w, 0.0) for w in tree.words[i]]
        own[i] = sum(odds)
        p = parent[i]
        if p >= 0:
            depth[i] = depth[p] + 1
            worst[i], best[i] = min(worst[p], own[i]), max(best[p], own[i])
            near[i] = tree.tag[i] if tree.tag[i] in NAMED[1:8] else near[p]
        before[i] = seen
        seen += tree.chars[i]
        if tree.text[i] is not None:
            leaves[i] = 1
            stops[i] = sum(part.count(".") + part.count(",") for part in tree.text[i])
    for i in range(n - 1, 0, -1):
        p = parent[i]
        for column in (chars, linked, inline, nodes, stops, leaves):
            column[p] += column[i]
    siblings, alike, place, earlier = [0] * n, Counter(), [0] * n, [0] * n
    for i in range(1, n):
        place[i], earlier[i] = siblings[parent[i]], before[i] - before[parent[i]]
        siblings[parent[i]] += 1
        alike[parent[i], tree.tag[i]] += 1
    columns = np.array([chars, linked, inline, nodes, stops, leaves, before, depth, worst, best, own, place, earlier], float)
    chars, linked, inline, nodes, stops, leaves, before = columns[:7]
    up = np.maximum(np.array(parent), 0)
    size = np.maximum(chars, 1)
    named = np.array([[t == name for name in NAMED] + [c == name for name in NAMED[1:8]] for t, c in zip(tree.tag, near, strict=True)], float)
    extra = [
        linked / size, nodes / size, inline / size, stops / size, chars / np.maximum(leaves, 1), chars / max(seen, 1), chars / size[up],
        before / max(seen, 1), (before + chars) / max(seen, 1), np.array(siblings)[up], [alike[p, t] for p, t in zip(parent, tree.tag, strict=True)], linked[up] / size[up],
    ]
    return np.concatenate((columns, np.array(extra), named.T)).T


def choose_nodes(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of nodes in which every chosen node's parent is chosen too.

    A rejected subtree counts as 0; a chosen node adds its own log odds and what its children gain.
    """
    gain = log_odds.tolist()
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    chosen = np.zeros(len(parent), bool)
    for i, p in enumerate(parent):
        chosen[i] = gain[i] > 0 and (p < 0 or chosen[p])
    return chosen


@dataclass
class PageModel:
    word_odds: dict[str, float]
    trees: BoostedTrees

    def extract(self, pages: list[str | None]) -> list[str]:
        """Main texts of whole pages, empty where there is none."""
        trees = [PageTree(p or "") for p in pages]
        if not trees:
            return []
        odds = self.trees.predict(np.concatenate([node_features(t, self.word_odds) for t in trees]))
        out, at = [], 0
        for tree in trees:
            chosen = choose_nodes(tree.parent, odds[at : at + len(tree.tag)])
            at += len(tree.tag)
            out.append(" ".join(" ".join("".join(tree.text[i]) for i in np.flatnonzero(chosen) if tree.text[i] is not None).split()))
        return out


@lru_cache(maxsize=1)
def page_model(pages: int = TRAINING_PAGES, seed: int = 3) -> PageModel:
    """Fit the attribute words' odds and the trees on made-up pages, in a few seconds."""
    maker = PageMaker(seed)
    trees = [PageTree(maker.page()) for _ in range(pages)]
    labels, seen = [], {0: Counter(), 1: Counter()}
    for tree in trees:
        # A node holds main text if a leaf below it does; such text is written with the letter m.
        holds = [t is not None and "m" in "".join(t) for t in tree.text]
        for i in range(len(holds) - 1, 0, -1):
            holds[tree.parent[i]] |= holds[i]
        labels.append(np.array(holds, float))
        for words, held in zip(tree.words, holds, strict=True):
            seen[held].update(words)
    odds = {w: float(np.log((seen[1][w] + 1) / (seen[0][w] + 1))) for w in {*seen[0], *seen[1]}}
    return PageModel(odds, fit_trees(np.concatenate([node_features(t, odds) for t in trees]), np.concatenate(labels)))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", batch_pages: int = 256) -> DataFrame:
    """``pages`` without ``html_col``, but with the main text of each whole page in ``text_col``.

    Character references are decoded, white space becomes single spaces, and blocks follow in page order.
    A null or empty page, or one without main text, gives the empty text. A column already called
    ``text_col`` is replaced.
    """
    model = page_model()
    pages = pages.drop(text_col) if text_col != html_col else pages
    others = [c for c in pages.columns if c != html_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, batch_pages):
                part = batch.slice(low, batch_pages)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(model.extract(part.column(html_col).to_pylist()), pa.string())], names=[*others, text_col])

    return pages.mapInArrow(run, StructType([*(pages.schema[c] for c in others), *StructType.fromDDL(f"`{text_col}` string")]))
