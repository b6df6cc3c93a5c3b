"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks, the stretches of text between block-level tags. The
field labels each block as main text or not, from the tags and class words above it and from
its own text; neighbouring blocks support each other. It is trained on the labelled pages in
``html_training_pages.html`` and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import pkgutil
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import rows_of

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S | re.I)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPLIT = re.compile(r"[^a-z]+")
_SPACES = re.compile(r"\s+")
# A start tag ends an open element of these kinds.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th"},
         "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "body": {"head"}}


@dataclass
class Block:
    text: str
    above: tuple[str, ...]
    links: int
    marks: tuple[str, ...] = field(default=())


def _names(attributes: str) -> list[str]:
    return [w for m in _NAMES.finditer(attributes) for w in _SPLIT.split(" ".join(filter(None, m.groups())).lower()) if w]


def blocks(page: str, marked: bool = False) -> list[Block]:
    """Leaf blocks in page order: references decoded, white space runs as one space, trimmed.
    Blocks without text are left out. ``above`` holds the tags and class words around a block."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], str]] = []
    parts: list[str] = []
    links, in_link, at = 0, 0, 0

    def close():
        nonlocal links
        text = _SPACES.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if text:
            above = tuple(dict.fromkeys(w for _, words, _ in stack for w in words))
            found.append(Block(text, above, links, tuple(m for *_, m in stack if m) if marked else ()))
        parts.clear()
        links = 0

    # A tag that the page never closes ends it: beyond the last ">" there is none to search for.
    closed = page.rfind(">") + 1
    rest = _UNFINISHED.search(page, closed)
    page = page[:rest.start()] if rest else page
    for m in _MARKUP.finditer(page, 0, max(closed, 0)):
        if m.start() > at:
            parts.append(page[at:m.start()])
            links += in_link * (m.start() - at)
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                in_link = int(not m[2])
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        in_link = 0
        if m[2]:
            if any(tag == name for tag, *_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in _VOID:
            while stack and stack[-1][0] in _ENDS.get(name, ()):
                stack.pop()
            words = [name, *(f".{w}" for w in _names(m[4]))] if m[4] else [name]
            mark = next((k for k in ("main", "other") if marked and re.search(rf"(?:^|\s){k}\b(?!-|=)", re.sub(r"\"[^\"]*\"", "", m[4] or ""))), "")
            stack.append((name, tuple(words), mark))
    parts.append(page[at:])
    close()
    return found


def features(block: Block) -> list[str]:
    text = block.text
    n = len(text)
    return ["bias", *block.above, f"length {min(6, n.bit_length() // 2)}",
            f"links {min(3, 4 * block.links // max(1, n))}",
            "sentence" if text[-1:] in ".!?" and n > 40 else "no sentence",
            "rights" if "©" in text else "no rights"]


class Field:
    """A two-label chain: weights of each feature and of each pair of neighbouring labels."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]], steps: int = 300, penalty: float = 0.02):
        self.number = {f: i for i, f in enumerate(sorted({f for x, _ in pages for b in x for f in b}))}
        self.weights = np.zeros((len(self.number), 2))
        self.pairs = np.zeros((2, 2))
        coded = [([[self.number[f] for f in b] for b in x], y) for x, y in pages if y]
        for step in range(steps):
            slope, pair_slope = -penalty * self.weights, -penalty * self.pairs
            for x, y in coded:
                emit = np.array([self.weights[b].sum(axis=0) for b in x])
                forward, backward = emit.copy(), np.zeros_like(emit)
                for i in range(1, len(x)):
                    forward[i] += np.logaddexp(*(forward[i - 1][:, None] + self.pairs))
                for i in range(len(x) - 2, -1, -1):
                    backward[i] = np.logaddexp(*(self.pairs + emit[i + 1] + backward[i + 1]).T)
                whole = np.logaddexp(*forward[-1])
                for i, b in enumerate(x):
                    slope[b] += np.eye(2)[y[i]] - np.exp(forward[i] + backward[i] - whole)
                    if i:
                        pair_slope -= np.exp(forward[i - 1][:, None] + self.pairs + emit[i] + backward[i] - whole)
                        pair_slope[y[i - 1], y[i]] += 1
            rate = 0.05 / (1 + step / 100)
            self.weights += rate * slope
            self.pairs += rate * pair_slope

    def decode(self, page: list[Block]) -> list[int]:
        """The most probable labels, 1 for main text."""
        best, back = (0.0, 0.0), []
        (stay0, go1), (go0, stay1) = self.pairs.tolist()
        for i, block in enumerate(page):
            zero = one = 0.0
            for f in features(block):
                if (k := self.number.get(f)) is not None:
                    zero += self._rows[k][0]
                    one += self._rows[k][1]
            if i:
                a, b, c, d = best[0] + stay0, best[1] + go0, best[0] + go1, best[1] + stay1
                back.append((int(b > a), int(d > c)))
                best = max(a, b) + zero, max(c, d) + one
            else:
                best = zero, one
        label = int(best[1] > best[0])
        labels = [label] if page else []
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return labels[::-1]

    @property
    def _rows(self) -> list[list[float]]:
        if "rows" not in self.__dict__:
            self.rows = self.weights.tolist()
        return self.rows


@lru_cache
def trained_field() -> Field:
    """The field fitted to the labelled pages of the package."""
    source = pkgutil.get_data(__package__, "html_training_pages.html").decode()
    pages = []
    for page in re.findall(r"<page>(.*?)</page>", source, re.S):
        found = blocks(page, marked=True)
        pages.append(([features(b) for b in found], [int(b.marks[-1:] == ("main",)) for b in found]))
    return Field(pages)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    The text is that of the main blocks in page order, joined by single spaces. It is empty for
    null or empty pages and for those without main text. Repeated rows are extracted each;
    further columns are ignored; an empty table gives no rows.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    shipped = pages.sparkSession.sparkContext.broadcast(trained_field())

    def run(batches):
        for batch in batches:
            texts = []
            for source, in rows_of([batch], "html"):
                found = blocks(source or "")
                texts.append(" ".join(b.text for b, main in zip(found, shipped.value.decode(found)) if main))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        run, f"page_id {id_type}, url string, text string, n_chars long")
