"""Main text of web pages by a minimum cut.

A page is cut into blocks of text. A logistic classifier, trained on a small
table of labelled kinds of blocks, prices each block as article or as
boilerplate: those prices are the capacities from the source and to the sink.
Neighbouring blocks, and successive blocks in the same parent element, are
tied together, more strongly the closer they lie in the document tree. The
minimum cut then separates the article from menus, headers, footers, sidebars,
notices, adverts, forms and comments.

Null and empty pages give an empty text. Comments, scripts and other raw text
that nothing closes go on to the end of the page, as in browsers; any other
hidden element that is never closed hides nothing, and an svg or math element
closed in its own tag is empty. Pages are read whole.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never shown as text: those that hold no markup, and others.
RAW = "script|style|noscript|title|iframe|textarea"
HIDDEN = frozenset("template svg math select button object canvas audio video".split())
#: Those that end where the next one of their kind begins.
_NOT_NESTED = frozenset("select button".split())
#: Elements and words in class, id or role that speak for an article.
ARTICLE_HINTS = frozenset("article main content post entry story articlebody postbody maincontent articlecontent postcontent entrycontent text prose".split())
#: Elements and words in class, id or role that speak against it.
OTHER_HINTS = frozenset(
    "nav navbar navigation menu menubar header masthead banner footer foot aside sidebar complementary contentinfo form search login signup "
    "subscribe newsletter ad ads adv advert advertisement advertising sponsor sponsored promo promotion cookie cookies consent notice alert "
    "popup modal overlay comment comments disqus reply replies respond share sharing social related recommended breadcrumb breadcrumbs "
    "pagination pager toolbar widget tags copyright legal dialog".split()
)
#: Kinds of blocks: hint of the nearest element that has one (1 article, -1 other), share of linked
#: text, words, ends like a sentence, is a heading; then 1 for article text and 0 for the rest.
LABELLED_BLOCKS = [
    (1, 0.0, 60, 1, 0, 1), (1, 0.0, 12, 1, 0, 1), (1, 0.0, 1, 1, 0, 1), (1, 0.0, 1, 0, 0, 1), (1, 0.0, 8, 0, 1, 1), (1, 0.2, 40, 1, 0, 1),
    (1, 1.0, 6, 0, 0, 1), (1, 0.9, 12, 1, 0, 1), (1, 0.0, 3, 0, 0, 1), (1, 0.0, 200, 0, 0, 1), (1, 0.5, 9, 1, 0, 1), (1, 0.0, 2, 0, 1, 1),
    (0, 0.0, 60, 1, 0, 1), (0, 0.1, 35, 1, 0, 1), (0, 0.0, 15, 1, 0, 1), (0, 0.0, 9, 0, 1, 1), (0, 0.0, 120, 0, 0, 1), (0, 0.0, 6, 1, 0, 1),
    (0, 1.0, 1, 0, 0, 0), (0, 1.0, 3, 0, 0, 0), (0, 0.9, 8, 0, 0, 0), (0, 0.0, 2, 0, 0, 0), (0, 1.0, 12, 0, 0, 0), (0, 0.7, 5, 0, 0, 0),
    (-1, 1.0, 1, 0, 0, 0), (-1, 1.0, 4, 0, 0, 0), (-1, 0.0, 8, 1, 0, 0), (-1, 0.0, 40, 1, 0, 0), (-1, 0.0, 3, 0, 1, 0), (-1, 0.3, 12, 1, 0, 0),
    (-1, 0.0, 1, 0, 0, 0), (-1, 0.0, 90, 1, 0, 0), (-1, 0.0, 200, 1, 0, 0), (-1, 0.5, 20, 0, 0, 0), (-1, 0.0, 15, 0, 0, 0), (-1, 0.0, 6, 1, 1, 0),
]
#: Strength of the tie between neighbours in the same element; it halves with each level between them.
TIE = 0.5

# What follows an element's name in its tag; a quotation begins only after an equals sign.
_GIVEN = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){_GIVEN}(?<=/)>"
    rf"|<(?P<raw>{RAW})(?=[\s/>]|\Z){_GIVEN}(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<given>{_GIVEN})>|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
_EDGES = {name: re.compile(rf"<(/?){name}(?=[\s/>]){_GIVEN}>", re.IGNORECASE) for name in HIDDEN}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_VOID = frozenset("hr".split())


def _features(hint: float, linked: float, words: float, sentence: float, heading: float) -> tuple[float, ...]:
    return 1.0, hint, linked, min(np.log1p(words), 5.0), sentence, heading


def train_prices(rows: list[tuple] = LABELLED_BLOCKS, steps: int = 3000) -> np.ndarray:
    """Weights of a logistic classifier with a light penalty, by gradient descent."""
    x = np.array([_features(*row[:-1]) for row in rows])
    y = np.array([row[-1] for row in rows])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        weights -= 0.3 * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 0.002 * weights)
    return weights


def _hint(name: str, given: str) -> int:
    """1 or -1 if the element's name, class, id or role speaks for article or other text, else 0."""
    words = [name]
    if given and name not in ("html", "body"):  # their classes describe the site
        for found in _NAMED.findall(given):
            words += re.split(r"[^a-z]+", "".join(found).lower())
    if not OTHER_HINTS.isdisjoint(words):
        return -1
    return 0 if ARTICLE_HINTS.isdisjoint(words) else 1


def hidden_parts(page: str, name: str) -> dict[int, int]:
    """Where each closed element of this name begins and ends."""
    parts, begun = {}, []
    for edge in _EDGES[name].finditer(page):
        if edge[1]:
            if begun:
                parts[begun.pop()] = edge.end()
        elif edge[0][-2] != "/" or name not in ("svg", "math"):
            if name in _NOT_NESTED:
                begun.clear()
            begun.append(edge.start())
    return parts


def blocks(page: str) -> list[tuple[str, tuple, int, int]]:
    """Text, features, depth and parent element of each block with text, in page order."""
    out, stack, pieces = [], [("", 0, 0)], []  # open elements: name, nearest hint, number
    linked, number, in_link, heading = 0, 0, False, False

    def end_block() -> None:
        nonlocal linked, pieces
        text = " ".join("".join(pieces).split())
        if text:
            words = text.count(" ") + 1
            sentence = text[-1] in ".!?…。»”\"'"
            out.append((text, _features(stack[-1][1], min(1.0, linked / len(text)), words, sentence, heading), len(stack), stack[-1][2]))
        linked, pieces = 0, []

    hidden: dict[str, dict[int, int]] = {}
    place = 0
    while token := _TOKEN.match(page, place):
        place = token.end()
        text, name = token["text"], token["name"]
        if text is not None:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if in_link else 0
        elif name:
            name = name.lower()
            if name == "a":
                in_link = not token["close"]
            elif name in HIDDEN:
                if not token["close"]:
                    if name not in hidden:
                        hidden[name] = hidden_parts(page, name)
                    place = hidden[name].get(token.start(), place)
            elif name == "br":
                pieces.append(" ")
            elif name in BLOCKS:
                end_block()
                if token["close"]:
                    at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                    if at:
                        del stack[at:]
                elif name not in _VOID:
                    if stack[-1][0] == "p" or stack[-1][0] == name == "li":  # these end where the next block begins
                        stack.pop()
                    number += 1
                    stack.append((name, _hint(name, token["given"]) or stack[-1][1], number if name != "p" else stack[-1][2]))
                heading = stack[-1][0] in ("h1", "h2", "h3", "h4", "h5", "h6")
                in_link = False
    end_block()
    return out


def source_side(source: list[float], sink: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut, by shortest augmenting paths.

    source and sink: capacities from the source and to the sink; ties: undirected edges.
    """
    spare = [a - b for a, b in zip(source, sink)]  # what is left after each node's own path
    room: list[dict[int, float]] = [{} for _ in spare]
    for a, b, strength in ties:
        room[a][b] = room[a].get(b, 0.0) + strength
        room[b][a] = room[b].get(a, 0.0) + strength
    tiny = 1e-9
    stuck: set[int] = set()  # no sink can be reached from here any more
    for start in range(len(spare)):
        while spare[start] > tiny and start not in stuck:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > tiny and b not in came and b not in stuck:
                        came[b] = a
                        if spare[b] < -tiny:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                stuck.update(came)
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(spare[start], -spare[end], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            spare[start] -= flow
            spare[end] += flow
    reached = {i for i, s in enumerate(spare) if s > tiny}
    queue = deque(reached)
    while queue:
        a = queue.popleft()
        for b, free in room[a].items():
            if free > tiny and b not in reached:
                reached.add(b)
                queue.append(b)
    return [i in reached for i in range(len(spare))]


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The article's blocks, one per line."""
    found = blocks(page) if page else []
    if not found:
        return ""
    scores = np.array([f for _, f, _, _ in found]) @ weights
    ties, last = [], {}
    for i, (_, _, depth, parent) in enumerate(found):
        if i:
            before = found[i - 1]
            ties.append((i - 1, i, TIE if before[3] == parent else TIE * 0.5 ** (1 + abs(before[2] - depth))))
        if last.get(parent, i - 1) != i - 1:
            ties.append((last[parent], i, TIE))
        last[parent] = i
    kept = source_side(np.logaddexp(0, scores).tolist(), np.logaddexp(0, -scores).tolist(), ties)
    return "\n".join(text for (text, *_), keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add the main text of each page as the column text."""
    weights = train_prices()

    @F.pandas_udf("string")
    def extracted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(lambda page: main_text(page, weights))

    return pages.withColumn("text", extracted(F.coalesce(F.col(f"`{column}`"), F.lit(""))))
