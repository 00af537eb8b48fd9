"""Main text of web pages by minimum-cut labelling of their blocks.

A page is a row of text blocks.  A linear classifier says how strongly each block alone looks like
content or like boilerplate; that is the capacity of its edge to the source or to the sink.  Blocks that
follow each other are joined by an edge, the stronger the closer they stand in the document tree.  The
minimum cut is the labelling with the least total cost, and the source's side is the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")

HIDDEN = frozenset("script style noscript template iframe object svg canvas head title select option button textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# Evidence for content (above 0) or boilerplate (below 0) of a block.
CONTENT_TAGS = {"article": 4.0, "main": 2.0}
BOILERPLATE_TAGS = {"nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "header": -12.0}
CONTENT_NAMES = dict.fromkeys("article content entry main post story text".split(), 2.0)
BOILERPLATE_NAMES = dict.fromkeys(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer gdpr login menu modal nav navbar"
    " navigation newsletter notice notification pagination popup promo related replies respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split(), -12.0)
BASE = 0.5
LINKED = -6.0  # times the share of characters in links
LONG_TEXT, LONG_CHARS = 2.0, 200  # reached in proportion to the length
SENTENCE = 0.5
NEAR, FAR = 1.0, 0.25  # edges between neighbours with the same parent, and others


@dataclass
class Element:
    name: str
    evidence: float
    hidden: bool = False


@dataclass
class Block:
    evidence: float
    parent: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def score(self) -> float:
        """The classifier: above 0 for content, below 0 for boilerplate."""
        long = min(len(self.text) / LONG_CHARS, 1) * LONG_TEXT
        return BASE + self.evidence + LINKED * min(self.linked / len(self.text), 1) + long + SENTENCE * (self.text[-1] in ".!?…\"”»")


def _evidence(name: str, attributes: str, above: float, in_article: bool) -> float:
    found = CONTENT_TAGS.get(name, 0.0)
    if not (name == "header" and in_article):  # the heading of an article belongs to it
        found += BOILERPLATE_TAGS.get(name, 0.0)
    if attributes and name not in ("html", "body"):
        for value in NAMES.findall(attributes):
            words = WORDS.findall("".join(value).lower())
            found += min((BOILERPLATE_NAMES[w] for w in words if w in BOILERPLATE_NAMES), default=max((CONTENT_NAMES.get(w, 0.0) for w in words), default=0.0))
    return above + found


def read_blocks(page: str) -> list[Block]:
    """The blocks with text of a page in order; hidden elements and markup are left out."""
    root = Element("", 0.0)
    open_, blocks, at = [root], [], 0
    serial, parents = 0, [0]
    current = Block(0.0, 0)

    def add(text: str) -> None:
        if text and not open_[-1].hidden:
            current.parts.append(text)
            if any(e.name == "a" for e in open_[-3:]):
                current.linked += len(text.strip())

    def cut() -> None:
        nonlocal current
        if current.parts:
            current.text = " ".join(html.unescape("".join(current.parts)).split())
            if current.text:
                blocks.append(current)
        current = Block(open_[-1].evidence, parents[-2] if open_[-1].name in ("p", "li") and len(parents) > 1 else parents[-1])

    while True:
        tag = TAG.search(page, at)
        add(page[at : tag.start()] if tag else page[at:])
        if tag is None:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name), 0)
            if depth:
                del open_[depth:], parents[depth:]
        else:
            if name in CLOSES_PARAGRAPH:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name not in INLINE), 0)
                if depth and open_[depth].name == "p":
                    del open_[depth:], parents[depth:]
            if name not in VOID:
                serial += 1
                above = open_[-1]
                in_article = any(e.name in ("article", "main") for e in open_)
                open_.append(Element(name, _evidence(name, tag[3], above.evidence, in_article), above.hidden or name in HIDDEN))
                parents.append(serial)
                if name in ("script", "style"):  # their text may hold anything that looks like a tag
                    end = re.compile(rf"</{name}\b", re.I).search(page, at)
                    at = end.start() if end else len(page)
        if name not in INLINE:
            cut()
    cut()
    return blocks


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A score above 0 is the capacity from the source, one below 0 that to the sink; ``edges`` join two
    nodes both ways.  Flow is sent along shortest paths, all of one length at a time.
    """
    count = len(scores)
    source, sink = count, count + 1
    room: list[dict[int, float]] = [{} for _ in range(count + 2)]
    for node, score in enumerate(scores):
        a, b = (source, node) if score > 0 else (node, sink)
        room[a][b], room[b][a] = abs(score), 0.0
    for a, b, capacity in edges:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + capacity
    while True:
        level, layer = {source: 0}, [source]
        while layer and sink not in level:
            following = []
            for a in layer:
                for b, left in room[a].items():
                    if left > 1e-9 and b not in level:
                        level[b] = level[a] + 1
                        following.append(b)
            layer = following
        if sink not in level:
            return [node in level for node in range(count)]
        untried = {node: iter(list(room[node])) for node in level}
        path = [source]
        while path:
            if path[-1] == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = path[: next(i for i, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= 1e-9) + 1]
                continue
            a = path[-1]
            b = next((b for b in untried[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if b is None:
                path.pop()
            else:
                path.append(b)


def main_text(page: str) -> str:
    """The article of a page, with an empty line between blocks."""
    blocks = read_blocks(page)
    edges = [(i, i + 1, NEAR if a.parent == b.parent else FAR) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    content = minimum_cut([block.score() for block in blocks], edges)
    return "\n\n".join(block.text for block, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    A null or empty page, and one without an article, has an empty text.  Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by two line feeds.  Rows
    are read one by one, so repeated rows and null ids change nothing; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    found = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return found.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
