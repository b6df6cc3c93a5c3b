"""Benchmark passages in documents, found by greedy string tiling.

Runs of a few words that a document shares with a benchmark item are seeds. Where an item's
seeds could cover enough of it, the longest common runs are marked one after another, never
overlapping, by running Karp-Rabin hashes; the marked share of the item decides. The order of
the runs does not matter, so shuffled passages are found too. Items are taken in blocks of
bounded size, each shipped to all tasks: documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.llm.shared import keep_rows, rows_of, utf8

BLOCK = 20_000  # items searched in one pass over the documents
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORDS = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.decode("utf-8", "replace").lower().encode().translate(_WORDS).split()


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


def run_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash (modulo 2^64) of every run of ``size`` ids, by doubling: a run's hash
    comes from those of its two halves."""
    if len(ids) < size:
        return np.empty(0, np.uint64)
    level, length = ids.astype(np.uint64) + np.uint64(1), 1
    done, covered = None, 0
    while True:
        if size & length:
            if done is None:
                done = level
            else:
                n = len(level) - covered
                done = done[:n] * np.uint64(pow(int(_BASE), length, 1 << 64)) + level[covered:]
            covered += length
        if covered == size:
            return done[:len(ids) - size + 1]
        level = level[:-length] * np.uint64(pow(int(_BASE), length, 1 << 64)) + level[length:]
        length *= 2


def tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: ``(start in item, start in text, length)`` of the longest common runs of
    at least ``shortest`` words, longest first, none overlapping another in item or text."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found, size = [], len(item)
    while size >= shortest:
        theirs, ours = run_hashes(text, size), run_hashes(item, size)
        places: dict[int, list[int]] = {}
        for at in np.flatnonzero(np.isin(theirs, ours)):
            places.setdefault(int(theirs[at]), []).append(int(at))
        for i in range(len(ours)) if places else ():
            for j in places.get(int(ours[i]), ()):
                if (free_item[i:i + size].all() and free_text[j:j + size].all()
                        and np.array_equal(item[i:i + size], text[j:j + size])):
                    free_item[i:i + size] = free_text[j:j + size] = False
                    found.append((i, j, size))
                    break
        # The next length that can match is bounded by the longest run still free.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free_item.view(np.int8), [0]))))
        size = min(size - 1, max((edges[1::2] - edges[::2]).tolist(), default=0))
    return found


class Items:
    """One block of benchmark items, indexed by their seeds."""

    def __init__(self, rows: list[tuple], seed_words: int, coverage: float):
        self.seed, self.coverage = seed_words, coverage
        self.numbers, self.names, self.words = _Numbers(), [], []
        for name, text in rows:
            words = words_of((text or "").encode("utf-8", "replace"))
            if len(words) >= seed_words:
                self.names.append(name)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words]))
        hashes = [run_hashes(w, seed_words) for w in self.words]
        flat = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        self.seeds = flat[order]
        self.owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]

    def __bool__(self) -> bool:
        return bool(self.names)

    def matches(self, text: bytes) -> Iterator[tuple]:
        """``(item_id, covered share, runs)`` of every item that the text holds."""
        words = words_of(text)
        if len(words) < self.seed or not self.names:
            return
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        hashes = run_hashes(ids, self.seed)
        known = np.concatenate(([0], np.cumsum(ids >= 0)))
        hashes = np.unique(hashes[known[self.seed:] - known[:-self.seed] == self.seed])
        low, high = np.searchsorted(self.seeds, hashes, "left"), np.searchsorted(self.seeds, hashes, "right")
        hits = [np.arange(a, b) for a, b in zip(low, high) if b > a]
        if not hits:
            return
        hits = np.concatenate(hits)
        for k in np.unique(self.owner[hits]):
            item = self.words[k]
            reach = np.zeros(len(item), bool)
            for at in self.place[hits[self.owner[hits] == k]]:
                reach[at:at + self.seed] = True
            if reach.sum() >= self.coverage * len(item):
                found = tiles(item, ids, self.seed)
                share = sum(t[2] for t in found) / len(item)
                if share >= self.coverage:
                    yield self.names[k], share, len(found)


def _blocks(benchmark: DataFrame, seed_words: int, coverage: float) -> Iterator[Items]:
    rows = []
    for row in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == BLOCK:
            yield Items(rows, seed_words, coverage)
            rows = []
    yield Items(rows, seed_words, coverage)


def contaminated(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents that hold a benchmark item: ``doc_id, item_id, coverage, runs``.

    An item (``item_id, text``) is held when common runs of at least ``seed_words`` words cover
    the share ``coverage`` of its words; shorter items are ordinary phrases and never match.
    Null and empty texts hold nothing; repeated rows are reported each; further columns are
    ignored; with an empty table there are no rows.
    """
    doc_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(doc_type)), ("item_id", to_arrow_type(item_type)),
                        ("coverage", pa.float64()), ("runs", pa.int64())])
    source, found = docs.select("doc_id", utf8().alias("body")), None
    for block in _blocks(benchmark, seed_words, coverage):
        shipped = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches, shipped=shipped):
            items = shipped.value
            for batch in batches:
                rows = [(doc_id, *m) for doc_id, text in rows_of([batch], "doc_id", "body") for m in items.matches(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        part = source.mapInArrow(run, f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, "
                                      "coverage double, runs long")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.5) -> DataFrame:
    """``docs`` with all columns, less the rows that :func:`contaminated` would report."""
    for block in _blocks(benchmark, seed_words, coverage):
        shipped = docs.sparkSession.sparkContext.broadcast(block)
        docs = keep_rows(docs, lambda text, shipped=shipped: any(True for _ in shipped.value.matches(text)))
    return docs
