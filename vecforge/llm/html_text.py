"""Main text of web pages from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks. Each has a number of words and a
link density, its own and its neighbours', and the kind of page part its markup
names, if any. Markup that calls most of the page a side matter, such as a form
around everything, is not believed. A decision tree trained on the table below decides which blocks
are part of the article.

Inside a block, white space becomes one space; kept blocks are joined by line
breaks. NULL and empty pages, and pages without an article, give an empty text.
Unclosed and unmatched tags are tolerated; only an unclosed script, style sheet,
text area or title takes the rest of the page with it, as in browsers. Pages may be
of any length; repeated rows give equal texts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from vecforge.llm.batches import annotate

#: Elements whose content is no text of the page. A head has no text but that of such elements.
SILENT = "script style noscript template svg math iframe object canvas textarea select button title"
#: Silent elements that run to the page's end if they are not closed.
RAW = frozenset("script style textarea title".split())
#: Silent elements that hold none of their own kind: a second start tag shows that the first is unclosed.
SINGLE = frozenset("select button".split())
#: Elements inside a line of text; all other tags end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset({"article", "main"})
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog figcaption".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body-?text|content|entry|main|post|story)(?:$|[\s_-])", re.I)

#: What follows a tag's name; quotes only count after an equals sign.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<silent>{'|'.join(SILENT.split())})\b{ATTRIBUTES}>|<[!?][^>]*(?:>|$)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>{ATTRIBUTES})(?:>|$)", re.S | re.I)
SILENT_ENDS = {t: re.compile(rf"</{t}\s*>" + (rf"|(?=<{t}\b)" if t in SINGLE else ""), re.I) for t in SILENT.split()}
#: A part with more than this share of the page's words is no side matter, whatever it is called.
MOST = 0.75
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Labelled blocks: words, link density, words before, link density before, words after, link density
#: after, part named by the markup (-1 page furniture, 0 none, 1 article), and whether it is main text.
LABELLED = [
    (80, 0.0, 60, 0.0, 70, 0.0, 1, 1), (1, 0.0, 40, 0.0, 55, 0.0, 1, 1), (2, 0.0, 12, 0.0, 9, 0.0, 1, 1),
    (9, 0.0, 8, 1.0, 90, 0.0, 1, 1), (12, 0.0, 2, 1.0, 30, 0.0, 1, 1), (25, 0.3, 40, 0.0, 40, 0.1, 1, 1),
    (3, 1.0, 50, 0.0, 40, 0.0, 1, 1), (60, 0.0, 1, 0.0, 12, 0.0, 1, 1), (5, 0.0, 70, 0.0, 0, 0.0, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (3, 1.0, 4, 1.0, 30, 0.0, -1, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, -1, 0), (30, 0.0, 60, 0.0, 0, 0.0, -1, 0), (14, 0.0, 2, 0.0, 0, 0.0, -1, 0),
    (45, 0.0, 50, 0.0, 60, 0.0, -1, 0), (120, 0.1, 80, 0.0, 9, 0.5, -1, 0), (6, 0.5, 20, 0.0, 3, 1.0, -1, 0),
    (70, 0.0, 55, 0.0, 80, 0.0, 0, 1), (40, 0.0, 90, 0.0, 35, 0.0, 0, 1), (28, 0.1, 45, 0.0, 50, 0.0, 0, 1),
    (8, 0.0, 60, 0.0, 75, 0.0, 0, 1), (6, 0.0, 50, 0.0, 40, 0.1, 0, 1), (33, 0.05, 2, 1.0, 40, 0.0, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0), (3, 1.0, 2, 1.0, 60, 0.0, 0, 0), (5, 0.0, 3, 1.0, 2, 1.0, 0, 0),
    (4, 0.0, 0, 0.0, 3, 1.0, 0, 0), (40, 0.8, 10, 0.6, 12, 0.9, 0, 0), (12, 0.6, 40, 0.0, 9, 0.7, 0, 0),
    (7, 0.0, 4, 1.0, 0, 0.0, 0, 0), (25, 0.7, 60, 0.0, 50, 0.0, 0, 0),
    (40, 0.0, 45, 0.0, 2, 0.0, 0, 1), (60, 0.0, 30, 0.0, 12, 0.0, 0, 1), (35, 0.0, 2, 1.0, 3, 0.0, 0, 1), (90, 0.0, 0, 0.0, 0, 0.0, 0, 1),
    (24, 0.0, 9, 0.0, 14, 0.0, 0, 1), (5, 0.0, 40, 0.0, 90, 0.0, 0, 1), (3, 0.0, 25, 0.0, 30, 0.0, 0, 1), (12, 0.0, 30, 0.0, 60, 0.0, 0, 1),
    (10, 0.0, 60, 0.0, 0, 0.0, 0, 0), (14, 0.0, 8, 0.0, 0, 0.0, 0, 0), (8, 0.0, 1, 1.0, 30, 0.0, 0, 0), (11, 0.0, 1, 1.0, 9, 0.0, 0, 0),
]


@dataclass
class Part:
    """An element that is open, what its markup calls it, and the words in it."""

    tag: str
    kind: int
    words: int = 0


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    part: int


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with what the markup says about their place."""
    blocks: list[tuple[str, int, int, list[Part]]] = []
    open_parts: list[Part] = []
    pieces: list[tuple[str, bool]] = []
    links = 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in pieces)).split())
        if text:
            linked = sum(len(p.split()) for p, inside in pieces if inside)
            words = len(text.split())
            for part in open_parts:
                part.words += words
            blocks.append((text, words, linked, [p for p in open_parts if p.kind]))
        pieces.clear()

    at = 0
    unclosed: set[str] = set()
    while m := TOKEN.search(page, at):
        if m.start() > at:
            pieces.append((page[at : m.start()], links > 0))
        at = m.end()
        if m["silent"] and (silent := m["silent"].lower()) not in unclosed:
            end = SILENT_ENDS[silent].search(page, at)
            if end:
                # An empty match is the next start tag, and the text up to there is the page's.
                at = end.end() if end[0] else at
            elif silent in RAW:
                at = len(page)
            else:
                unclosed.add(silent)
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = 0 if m["close"] else 1
        elif tag not in INLINE:
            finish()
            links = 0
            if tag in VOID or m["rest"].endswith("/"):
                continue
            if m["close"]:
                # Close the element and all that was left open inside it.
                for k in range(len(open_parts) - 1, -1, -1):
                    if open_parts[k].tag == tag:
                        del open_parts[k:]
                        break
            elif tag not in ("p", "li", "html", "head", "body"):
                names = " ".join("".join(n) for n in NAMES.findall(m["rest"]))
                if tag in ASIDE_TAGS or ASIDE_NAMES.search(names):
                    open_parts.append(Part(tag, -1))
                else:
                    open_parts.append(Part(tag, int(tag in ARTICLE_TAGS or bool(ARTICLE_NAMES.search(names)))))
    if at < len(page):
        pieces.append((page[at:], links > 0))
    finish()
    most = MOST * sum(words for _, words, _, _ in blocks)

    def kind(parts: list[Part]) -> int:
        kinds = [p.kind for p in parts if p.kind > 0 or p.words <= most]
        return -1 if -1 in kinds else max(kinds, default=0)

    return [Block(text, words, linked, kind(parts)) for text, words, linked, parts in blocks]


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, in the order of the columns of ``LABELLED``."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks])
    none = np.zeros((1, 2))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), [[b.part] for b in blocks]])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | float:
    """A decision tree: (column, cut, tree up to the cut, tree above) or the share of main text."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (np.inf, 0, 0.0)
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for cut in (values[1:] + values[:-1]) / 2:
            sides = y[x[:, column] <= cut], y[x[:, column] > cut]
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            best = min(best, (impurity, column, float(cut)))
    _, column, cut = best
    low = x[:, column] <= cut
    if low.all() or not low.any():
        return share
    return column, cut, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def decide(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """Whether each row is main text."""
    if isinstance(tree, float):
        return np.full(len(x), tree > 0.5)
    column, cut, low, high = tree
    return np.where(x[:, column] <= cut, decide(low, x), decide(high, x))


def extractor() -> Callable[[pa.Array], pa.Array]:
    """A function from a batch of pages to their main texts."""
    table = np.array(LABELLED, dtype=float)
    tree = grow_tree(table[:, :-1], table[:, -1])

    def main_text(page: str | None) -> str:
        blocks = text_blocks(page or "")
        if not blocks:
            return ""
        kept = decide(tree, features(blocks))
        return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)

    return lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add each page's main text."""
    return annotate(pages, html, output, StringType(), extractor)
