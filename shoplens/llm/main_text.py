"""Main text of web pages: content blocks separated from boilerplate by a minimum cut.

A page is read as a sequence of text blocks with the elements around them. A
small linear classifier scores each block (positive: content) by its length, its
sentences, its tag, the share of links and what the elements around it say. The
scores become capacities to the two terminals of a graph, neighbouring blocks and
blocks of one parent element are joined by smoothness edges that weaken with their
distance in the element tree, and the maximum flow gives the labelling with the
least total cost. Where a page names its article, the names settle most blocks;
where it does not, the cut keeps headings and short lines among paragraphs and
drops lone sentences among links. Pages are independent, so the work is one pass
without shuffle.

Defined results for odd input: null or empty html and pages without content give
an empty text; unclosed elements, comments and quotes end with the page; repeated
rows are extracted one by one; an empty table gives an empty result. The result
column replaces a column of the same name.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table

_SKIPPED = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:{_SKIPPED})(?:\s+[^\s=>\"'/]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'))?)*\s*/>"
    rf"|<({_SKIPPED})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=>\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f][\"'\u2019\u201d\u00bb)]*(?:\s|\Z)")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "html head body main article section nav header footer aside form fieldset menu dialog div p blockquote pre "
    "h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot caption tr td th figure figcaption address details "
    "summary center hgroup search".split()
)
_VOID_BREAKS = frozenset(("br", "hr"))
_LINK_TAGS = frozenset(("a", "button", "label", "option"))
#: Elements, and words in class, id or role, that mark everything inside as content or boilerplate.
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset(("head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "search"))
#: A form around one of these is the wrapper of a whole page, as some server frameworks write it.
PAGE_PARTS = frozenset(("main", "article", "nav", "h1"))
CONTENT_WORDS = frozenset("article main content post entry story".split())
BOILERPLATE_WORDS = frozenset(
    "nav navigation navbar menu header footer sidebar aside ad ads advert adverts advertisement advertising sponsor "
    "sponsored banner promo promotion cookie cookies consent gdpr notice notices alert comment comments reply replies "
    "disqus share sharing social related recommended breadcrumb breadcrumbs newsletter subscribe subscription signup "
    "login search widget popup modal overlay pagination pager copyright contentinfo complementary toolbar masthead".split()
)

ANCESTOR_SCORE = 6.0
LINK_SCORE = -4.0
LENGTH_SCORE = 1.5
SHORT_SCORE = -0.5
SENTENCE_SCORE = 0.5
TAG_SCORES = {"p": 0.25, "blockquote": 0.25, "pre": 0.25, "li": -0.25, "td": -0.25, "th": -0.25}
SMOOTHNESS = 1.0


@dataclass
class Block:
    """One run of text: its words, the share inside links, its tag, and the ids of the elements around it."""

    text: str
    linked: float
    path: tuple[int, ...]
    tag: str
    cue: int = 0


def _read_attributes(attributes: str) -> tuple[bool, set[str]]:
    """Whether an element is hidden, and the words of its class, id and role."""
    hidden, words = False, set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            words.update(word.lower() for word in _WORDS.findall(value))
        elif name == "hidden":
            hidden |= value.lower() not in ("false", "until-found")
        elif name == "aria-hidden":
            hidden |= value.strip().lower() == "true"
        elif name == "style":
            hidden |= bool(_INVISIBLE.search(value))
    return hidden, words


def _cue(tag: str, attributes: str, outer: int) -> int:
    """1 inside content, 0 unknown, -1 inside what a name calls boilerplate, -2 inside a boilerplate tag or hidden.

    Names of wrappers often tell only what the page has besides its text, so an
    article or main element inside is content again; nothing overrules -2.
    """
    hidden, words = _read_attributes(attributes) if attributes else (False, set())
    if outer == -2 or tag in BOILERPLATE_TAGS or hidden:
        return -2
    if tag == "main":
        return 1
    if words & BOILERPLATE_WORDS and tag not in ("body", "html"):
        return -1
    if tag in CONTENT_TAGS:
        return 1
    if words & CONTENT_WORDS:
        return min(outer, 0) or 1
    return outer


def split_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with references decoded and white space collapsed."""
    blocks: list[Block] = []
    elements: list[tuple[str, str, int]] = []
    open_elements: list[tuple[str, int]] = []
    wrappers: set[int] = set()
    parts: list[str] = []
    links = linked = size = end = 0

    def close_block() -> None:
        nonlocal linked, size
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag = open_elements[-1][0] if open_elements else ""
            blocks.append(Block(text, linked / max(size, 1), tuple(e[1] for e in open_elements), tag))
        parts.clear()
        linked = size = 0

    def add(piece: str) -> None:
        nonlocal linked, size
        parts.append(piece)
        length = len(piece.strip())
        size += length
        linked += length if links else 0

    for token in _TOKEN.finditer(page):
        if token.start() > end:
            add(page[end : token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if tag in _VOID_BREAKS:
            parts.append(" ")
        elif tag in _LINK_TAGS:
            links = 0 if token[2] else 1
        elif tag in BLOCK_TAGS:
            close_block()
            if token[2]:
                if any(e[0] == tag for e in open_elements):
                    while open_elements.pop()[0] != tag:
                        pass
            else:
                if open_elements and open_elements[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                    open_elements.pop()
                if tag in PAGE_PARTS:
                    wrappers.update(number for name, number in open_elements if name == "form")
                elements.append((tag, token[4], open_elements[-1][1] if open_elements else 0))
                open_elements.append((tag, len(elements)))
    if end < len(page):
        add(page[end:])
    close_block()
    cues = [0]
    for number, (tag, attributes, parent) in enumerate(elements, 1):
        cues.append(_cue("div" if number in wrappers else tag, attributes, cues[parent]))
    for block in blocks:
        block.cue = cues[block.path[-1]] if block.path else 0
    return blocks


def block_score(block: Block) -> float:
    """Cost of calling the block boilerplate minus the cost of calling it content."""
    words = block.text.count(" ") + 1
    length = LENGTH_SCORE * min(words / 20, 2) if words > 5 else SHORT_SCORE
    looks = length + SENTENCE_SCORE * bool(_SENTENCE.search(block.text)) + TAG_SCORES.get(block.tag, 0)
    return ANCESTOR_SCORE * max(block.cue, -1) + LINK_SCORE * block.linked * (block.cue <= 0) + looks


def smoothness_edges(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Edges between consecutive blocks and between consecutive blocks of one parent element."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        parent = block.path[:-1]
        for j in {i - 1, last.get(parent, i - 1)} - {-1}:
            other = blocks[j].path
            shared = next((k for k, (a, b) in enumerate(zip(block.path, other, strict=False)) if a != b), min(len(block.path), len(other)))
            apart = max(len(block.path), len(other)) - shared
            edges.append((j, i, SMOOTHNESS / max(apart, 1) ** 2))
        last[parent] = i
    return edges


def minimum_cut(scores: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Labels that minimize the scores given up plus the weights of edges between different labels.

    A node whose score outweighs all its edges keeps its own label in every
    minimum cut; settling those first leaves only doubtful nodes to the flow.
    """
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    label: list[bool | None] = [None] * len(scores)
    queue = deque(range(len(scores)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(scores[i]) >= sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                scores[j] += weight if label[i] else -weight
                queue.append(j)
            near[i] = {}
    doubtful = [i for i, known in enumerate(label) if known is None]
    if doubtful:
        content = _source_side({i: scores[i] for i in doubtful}, near)
        for i in doubtful:
            label[i] = i in content
    return [bool(x) for x in label]


def _source_side(scores: dict[int, float], near: Sequence[dict[int, float]]) -> set[int]:
    """Nodes still reachable from the source after a maximum flow along shortest paths."""
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in scores} | {source: {}, sink: {}}
    for i, score in scores.items():
        a, b = (source, i) if score > 0 else (i, sink)
        room[a][b] = abs(score)
        room[b][a] = 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-12 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return set(came)
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The content blocks of a page in order, joined by one space."""
    blocks = split_blocks(page or "")
    content = minimum_cut([block_score(b) for b in blocks], smoothness_edges(blocks))
    return " ".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def extract_main_text(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the column ``out`` holding the main text of ``source``."""
    extract = F.pandas_udf(lambda column: pd.Series([main_text(page) for page in column], dtype=object), "string")
    return pages.withColumn(out, extract(F.col(source)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the table."""
    pages = extract_main_text(load_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
