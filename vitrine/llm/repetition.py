"""Periodic runs of words, by recompression.

Alternate compression of blocks (``aaa``) and of pairs turns the words of many texts into one
run-length grammar whose names depend on what they stand for alone: equal stretches get equal
names but for their edges. How far two places agree is then found by climbing while both
stand at the start of a name and coming down at the first difference, a few comparisons a
level. A run of four periods ``p`` holds three matches ``p`` in a row, so it meets the grid of
every third multiple of ``p``; each grid point that agrees with the word ``p`` on is extended
both ways. All texts of a block climb together, as whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.shared import mixed, rows_of, utf8

BLOCK = 400_000  # words whose grammar is built at once, but for longer single texts
POINTS = 1_000_000  # grid points that are extended together
RUNS = "array<struct<start: long, length: long, period: long>>"


class Level(NamedTuple):
    """One string of the grammar and how the next one names it."""

    names: np.ndarray    # negative: the end of a text, never joined with anything
    parent: np.ndarray   # the place in the next string
    first: np.ndarray    # the first place of each name of the next string, and the length
    blocks: bool         # joined blocks of one name, else pairs


def recompress(names: np.ndarray) -> list[Level]:
    """Strings of the grammar from the words (``names``) up to one name for each text."""
    levels, done, turn = [], int((names < 0).sum()), 0
    texts = int(((names >= 0) & np.append(True, names[:-1] < 0)).sum()) if len(names) else 0
    while True:
        same = (names[1:] == names[:-1]) & (names[1:] >= 0)
        if same.any():
            names = _named(levels, names, np.append(True, ~same), True)
        if len(names) <= done + texts:
            return [*levels, Level(names, np.arange(len(names)), np.arange(len(names) + 1), False)]
        turn += 1  # each name opens or closes pairs, by a coin of its own
        opens = (mixed(names.astype(np.uint64) * np.uint64(2) + np.uint64(turn << 40)) >> np.uint64(63)).astype(bool)
        joined = opens[:-1] & ~opens[1:] & (names[:-1] >= 0) & (names[1:] >= 0)
        if joined.any():
            names = _named(levels, names, np.append(True, ~joined), False)


def _named(levels: list[Level], names: np.ndarray, starts: np.ndarray, blocks: bool) -> np.ndarray:
    """The next string: one name for each stretch that begins at ``starts``."""
    first = np.append(np.flatnonzero(starts), len(names))
    levels.append(Level(names, np.cumsum(starts) - 1, first, blocks))
    head, size = names[first[:-1]], np.diff(first)
    second = size if blocks else np.where(size > 1, names[first[1:] - 1] + 1, 0)
    text = head >= 0
    keys = head[text] * (int(second.max()) + 1) + second[text]
    out = head.copy()
    out[text] = np.unique(keys, return_inverse=True)[1]
    return out


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    return [Level(x.names[::-1], (len(x.first) - 2 - x.parent)[::-1], (len(x.names) - x.first)[::-1], x.blocks)
            for x in levels]


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For how many words a text reads the same from places ``a`` and ``b`` on. While both stand at
    the start of a name they climb; else they pass what is left of it, if it is the same. Where
    they differ, they come down: at most one step a level remains."""
    begin, a, b = a, a.copy(), b.copy()
    stop = np.full(len(a), len(levels) - 1)
    up = np.arange(len(a))
    for k, level in enumerate(levels[:-1]):
        x, y = a[up], b[up]
        px, py = level.parent[x], level.parent[y]
        inside = np.flatnonzero((level.first[px] != x) | (level.first[py] != y))
        if len(inside):
            x1, y1 = x[inside], y[inside]
            left, right = level.first[px[inside] + 1] - x1, level.first[py[inside] + 1] - y1
            equal = level.names[x1] == level.names[y1]
            step = np.where(equal, np.minimum(left, right), 0)
            x[inside], y[inside] = x1 + step, y1 + step
            ended = inside[~equal | (left != right)]
            done = np.zeros(len(up), bool)
            done[ended] = True
            a[up], b[up] = x, y
            stop[up[done]] = k
            up, x, y = up[~done], x[~done], y[~done]
        a[up], b[up] = level.parent[x], level.parent[y]
    for k in range(len(levels) - 2, -1, -1):
        level, down = levels[k], np.flatnonzero(stop > k)
        px, py = a[down], b[down]
        x, y = level.first[px], level.first[py]
        step = np.minimum(level.first[px + 1] - x, level.first[py + 1] - y) if level.blocks else 1
        step = np.where(level.names[x] == level.names[y], step, 0)
        a[down], b[down] = x + step, y + step
    return a - begin


def periodic_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text (word numbers), its runs as rows ``start, length, period``, by start and
    period: stretches of at least 6 words and 4 periods that no neighbour extends."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    ends = np.cumsum(sizes + 1) + 1  # every text lies between two ends of texts
    names = np.concatenate([[-1 - len(texts)], *(part for i in order for part in (texts[i], [-1 - i]))]).astype(np.int64)
    found = [np.empty((0, 3), np.int64) for _ in texts]
    if not len(sizes) or sizes[0] < 6:
        return found
    levels = recompress(names)
    backwards, last = mirrored(levels), len(names) - 1

    def extended(at: np.ndarray, period: np.ndarray) -> np.ndarray:
        inside = np.searchsorted(ends, at, "right") == np.searchsorted(ends, at + period, "right")
        at, period = at[inside], period[inside]
        after = agreement(levels, at, at + period)
        before = agreement(backwards, last - at, last - at - period) - 1
        length = before + after + period
        return np.unique(np.stack([at - before, length, period], 1)[length >= np.maximum(6, 4 * period)], axis=0)

    # The longest texts come first, so those with room for four periods are a prefix.
    room = ends[np.searchsorted(-sizes, -np.maximum(6, 4 * np.arange(1, sizes[0] // 4 + 1)), "right") - 1]
    runs, grid, ahead, held = [], [], [], 0
    for p, end in enumerate(room.tolist(), 1):
        hits = np.flatnonzero(names[:end - p:3 * p] == names[p:end:3 * p]) * (3 * p)
        grid.append(hits)
        ahead.append(np.full(len(hits), p))
        held += len(hits)
        if held >= POINTS or p == len(room):
            runs.append(extended(np.concatenate(grid), np.concatenate(ahead)))
            grid, ahead, held = [], [], 0
    # The same stretch also repeats with every multiple of its period; the smallest comes first.
    runs = np.unique(np.concatenate(runs), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
    owner = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - sizes - 1)[owner]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], owner))]
    cuts = np.searchsorted(np.sort(owner), np.arange(len(texts) + 1))
    for place, i in enumerate(order):
        found[i] = runs[cuts[place]:cuts[place + 1]]
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run repeats after its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id``, the periodic ``runs`` of words and the ``collapsed`` text of every row of
    ``docs`` (``doc_id, text``; other columns are ignored).

    Words are what ASCII white space separates, numbered from 0. A run has the smallest period
    its stretch repeats with, at least 6 words and four periods, and is as long as that period
    lasts; runs come by start, then period. The collapsed text keeps the first period of each
    run. Null, empty and wordless texts have no runs and an empty collapsed text; repeated rows
    are searched each; an empty table gives no rows. Texts are never split: the longest one
    bounds a task's memory.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        number = {w: i for i, w in enumerate(set().union(*texts))}
        runs = periodic_runs([np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts])
        rows = np.concatenate(runs)
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(run_type)))
        plain = [collapsed(t, r).decode("utf-8", "replace") for t, r in zip(texts, runs)]
        return pa.RecordBatch.from_arrays([ids, lists, pa.array(plain, pa.string())], ["doc_id", "runs", "collapsed"])

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            first, texts, size = 0, [], 0
            for text, in rows_of([batch], "body"):
                texts.append(text.split())
                size += len(texts[-1])
                if size >= BLOCK:
                    yield searched(batch.column("doc_id").slice(first, len(texts)), texts)
                    first, texts, size = first + len(texts), [], 0
            if texts:
                yield searched(batch.column("doc_id").slice(first), texts)

    return docs.select("doc_id", utf8().alias("body")).mapInArrow(run, f"doc_id {doc_type}, runs {RUNS}, collapsed string")
