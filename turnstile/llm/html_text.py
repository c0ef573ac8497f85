"""The main text of web pages, by a probabilistic model over the tree of their elements.

Every block element and every run of text is a node with one of three states: frame (holds the article and
other things), content, or clutter. Nodes are judged by their names and text, and each depends on its
parent. Messages passed up and then down the tree (sum-product) give each run's exact probability of being
content. All probabilities are counts from labelled pages.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from turnstile.llm.labelled_pages import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
EMPTY = frozenset(("hr",))
HIDDEN = frozenset("iframe noscript object script select style svg template textarea title".split())
# A start tag ends an open element of these names, up to the nearest of the second group.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "tr": ("tr", "table"), "option": ("option", "form")}
ENDS = {k: (a.split(), b.split()) for k, (a, b) in ENDS.items()}
TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*)|[!?/])")
ATTRIBUTES = re.compile(r"""(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+""")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
FRAME, CONTENT, CLUTTER = range(3)


@dataclass
class Tree:
    """Nodes in page order; parents come before their children."""

    parents: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    marks: list[str] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, parent: int, features: tuple[str, ...], mark: str = "", text: str | None = None) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.marks.append(mark)
        self.texts.append(text)
        return len(self.parents) - 1


def _looks(text: str, linked: int) -> tuple[str, ...]:
    """What a run of text tells without its words."""
    size = min(5, len(text).bit_length() - 4) if len(text) > 15 else 0
    return (f"size {size}", f"linked {2 * linked > len(text)}", f"sentence {text[-1] in '.!?…:;\"”»'}",
            f"rights {'©' in text}")


def _named(names: list[str]) -> list[str]:
    """The words in an element's names; a word with others in one name says less than one by itself."""
    return sorted({f"{'name' if x.isalpha() else 'part'} {w}" for x in names for w in WORD.findall(x)})


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Where each tag starts and ends, whether it closes an element, its name in lower case, and its attributes.

    Hidden elements and comments are one tag as a whole. Each place of the page is looked at a fixed number of times: once
    a quote has no end, quotes don't matter any more, and once nothing ends a tag, the rest is text.
    """
    at, quotes = 0, True
    while tag := TAG.search(page, at):
        name = (tag[2] or "").lower()
        if tag[0] == "<!--":
            end = page.find("-->", tag.end()) + 3
            end = end if end > 2 else len(page)
        else:
            end = ATTRIBUTES.match(page, tag.end()).end() if quotes and name else page.find(">", tag.end())
            if end == len(page):
                quotes, end = False, page.find(">", tag.end())
            if end < 0:
                return
            end += 1
        attributes = page[tag.end():end - 1] if name else ""
        if name in HIDDEN and not tag[1]:
            close = re.compile(rf"</{name}\b", re.I).search(page, end)
            end = page.find(">", close.end()) + 1 if close else 0
            end = end or len(page)
        yield tag.start(), end, bool(tag[1]), name, attributes
        at = end


class OpenElements:
    """The open block elements of a page, with the places of each name among them."""

    def __init__(self, root: int):
        self.stack = [("", root)]
        self.places: dict[str, list[int]] = defaultdict(list)

    def push(self, name: str, node: int) -> None:
        self.places[name].append(len(self.stack))
        self.stack.append((name, node))

    def close(self, names: Sequence[str], limits: Sequence[str] = ()) -> None:
        """End the nearest element of one of the names, and those inside it, unless a limit is nearer."""
        nearest = max((self.places[x][-1] for x in names if self.places[x]), default=0)
        if nearest and all(self.places[x][-1] < nearest for x in limits if self.places[x]):
            while len(self.stack) > nearest:
                self.places[self.stack.pop()[0]].pop()


def parse(page: str) -> Tree:
    """Build the tree of block elements and text runs; white space in a run becomes single blanks."""
    tree = Tree()
    open_ = OpenElements(tree.add(-1, ("tag root",)))
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_run() -> None:
        nonlocal linked, in_link
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                tree.add(open_.stack[-1][1], _looks(text, linked), text=text)
        parts.clear()
        linked, in_link = 0, False

    def add_text(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    for start, end, closing, name, attributes in tags(page):
        add_text(page[at:start])
        at = end
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_run()
            if closing:
                open_.close([name])
                continue
            if open_.stack[-1][0] == "p":
                open_.close(["p"])
            elif name in ENDS:
                open_.close(*ENDS[name])
            names = " ".join(m[1] or m[2] or m[3] or "" for m in NAMES.finditer(attributes)).lower().split()
            mark = "main" if "data-main" in attributes else "extra" if "data-extra" in attributes else ""
            node = tree.add(open_.stack[-1][1], (f"tag {name}", *_named(names)), mark)
            if name not in EMPTY:
                open_.push(name, node)
    add_text(page[at:])
    end_run()
    return tree


class ContentModel:
    """Chances of features by state, and of states by the parent's state."""

    def __init__(self, pages: list[str]):
        seen = [Counter() for _ in range(3)]
        moves = [Counter() for _ in range(3)]
        for page in pages:
            tree = parse(page)
            states = self._states(tree)
            for parent, state, features in zip(tree.parents, states, tree.features, strict=True):
                seen[state].update(features)
                seen[state][""] += 1
                if parent >= 0:
                    moves[states[parent]][state] += 1
        known = set().union(*seen)
        # Features that no labelled page has say nothing.
        self.chances = {f: tuple((seen[s][f] + 0.5) / (seen[s][""] + 1) for s in range(3)) for f in known}
        self.moves = [[(moves[a][b] + 0.1) / (sum(moves[a].values()) + 0.3) for b in range(3)] for a in range(3)]

    @staticmethod
    def _states(tree: Tree) -> list[int]:
        states = []
        for parent, mark in zip(tree.parents, tree.marks, strict=True):
            above = states[parent] if parent >= 0 else CLUTTER
            states.append(CONTENT if mark == "main" else CLUTTER if mark == "extra" else above)
        for k in range(len(states) - 1, 0, -1):
            if states[k] in (FRAME, CONTENT) and states[tree.parents[k]] == CLUTTER:
                states[tree.parents[k]] = FRAME
        return states

    def content_chances(self, tree: Tree) -> list[float]:
        """The probability of each node to be content, given the whole page."""
        (ff, fc, fx), (cf, cc, cx), (xf, xc, xx) = self.moves
        own, up = [], []
        for features in tree.features:
            f = c = x = 1.0
            for name in features:
                if name in self.chances:
                    a, b, d = self.chances[name]
                    f, c, x = f * a, c * b, x * d
            total = f + c + x
            own.append([f / total, c / total, x / total] if total > 0 else [1 / 3] * 3)
        up = [(1.0, 1.0, 1.0)] * len(own)
        for k in range(len(own) - 1, 0, -1):  # children come after parents, so own[k] has all messages from below
            f, c, x = own[k]
            a, b, d = ff * f + fc * c + fx * x, cf * f + cc * c + cx * x, xf * f + xc * c + xx * x
            up[k] = a, b, d
            above = own[tree.parents[k]]
            above[0] *= a
            above[1] *= b
            above[2] *= d
            total = math.fsum(above) or 1.0
            above[0], above[1], above[2] = above[0] / total, above[1] / total, above[2] / total
        for k in range(1, len(own)):  # own becomes the marginal, from the parent's without this node's own message
            f, c, x = (p / m if m else 0.0 for p, m in zip(own[tree.parents[k]], up[k], strict=True))
            node = own[k]
            node[0] *= f * ff + c * cf + x * xf
            node[1] *= f * fc + c * cc + x * xc
            node[2] *= f * fx + c * cx + x * xx
            total = math.fsum(node) or 1.0
            node[0], node[1], node[2] = node[0] / total, node[1] / total, node[2] / total
        return [node[1] for node in own]

    def main_text(self, page: str | None) -> str:
        """The runs that are more likely content than not, in page order, with an empty line between them."""
        tree = parse(page or "")
        chances = self.content_chances(tree)
        return "\n\n".join(t for t, p in zip(tree.texts, chances, strict=True) if t and p > 0.5)


@functools.cache
def default_model() -> ContentModel:
    return ContentModel(labelled_pages())


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add `text` to `pages`: the article of each page's whole html; other columns stay.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left out.
    A null or empty page, or one without an article, gives an empty text.
    """
    columns = [c for c in pages.columns if c != "text"]
    pages = pages.select(*columns)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = default_model()
        for batch in batches:
            texts = [model.main_text(x.as_py()) for x in batch.column(column)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(extract, f"{schema}, text string")
